"""What weather does to trips, and what late or revised weather data changes.

Readings are matched to trips by the joins of :mod:`tempest.operators.temporal`
or by (city, day); readings of one city and time are reduced to one row first,
so repeated readings never multiply the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.functions import hazards as H
from tempest.functions.payload import FIELD_NAMES
from tempest.functions.time import minutes_between
from tempest.operators.keyed import first_per_key, upsert_latest
from tempest.operators.temporal import asof_join, nearest_join
from tempest.plans import ingest
from tempest.session import checkpoint_dir
from tempest.sources.tables import read_table

READING_KEY = ["city", "observed_at"]
HAZARD_COLUMNS = ["rain_1h_mm", "wind_speed_ms", "visibility_m"]


def _first_readings(readings: DataFrame) -> DataFrame:
    """One reading per city and time: the one with the smallest id."""
    return first_per_key(readings, READING_KEY, ["id"], HAZARD_COLUMNS)


def weather_lateness_cost(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Minutes of lateness that each hazard adds over hazard-free departures.

    An arrived trip takes the reading nearest to its departure within an hour.
    Its extra minutes are its lateness less the mean lateness of hazard-free
    trips from the same city; hazardous trips from cities without such trips are
    left out. A trip counts in full under each of its hazards and once under
    'Any Hazard'.
    """
    arrived = (trips.where(F.col("arrival_time").isNotNull() & F.col("actual_arrival_time").isNotNull())
               .select("origin_city", "departure_time",
                       minutes_between("arrival_time", "actual_arrival_time").cast("double")
                       .alias("late_minutes")))
    matched = nearest_join(arrived, _first_readings(readings), ("origin_city", "departure_time"),
                           tuple(READING_KEY), HAZARD_COLUMNS, matched_as="matched_at")
    found = [F.when(F.col("wind_speed_ms") >= H.HIGH_WIND_MS, F.lit("High Wind")),
             F.when(F.col("rain_1h_mm") >= H.MODERATE_RAIN_MM, F.lit("Heavy Rain")),
             F.when(F.col("visibility_m") < H.LOW_VISIBILITY_M, F.lit("Low Visibility")),
             F.when(H.is_adverse(), F.lit("Any Hazard"))]
    labelled = (matched.where("matched_at IS NOT NULL")
                .select("origin_city", "late_minutes", F.array_compact(F.array(*found)).alias("hazards")))
    baseline = (labelled.where(F.size("hazards") == 0)
                .groupBy("origin_city").agg(F.avg("late_minutes").alias("baseline")))
    extra = F.col("late_minutes") - F.col("baseline")
    return (labelled.where(F.size("hazards") > 0).join(baseline, "origin_city")
            .select(F.explode("hazards").alias("hazard"), extra.alias("extra"))
            .groupBy("hazard")
            .agg(F.count("*").alias("trips"), F.avg("extra").alias("mean_extra_minutes"),
                 F.sum("extra").alias("total_extra_minutes"),
                 (F.stddev_samp("extra") / F.sqrt(F.count("*"))).alias("standard_error")))


def weather_lateness_cost_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return weather_lateness_cost(read_table(spark, folder, "trips"),
                                 read_table(spark, folder, "weather_readings"))


WEATHER_LATENESS_COST_SQL = """
WITH r AS (SELECT * FROM weather_readings WHERE city IS NOT NULL AND observed_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY city, observed_at ORDER BY id) = 1),
t AS (SELECT row_number() OVER () AS n, * FROM trips
      WHERE arrival_time IS NOT NULL AND actual_arrival_time IS NOT NULL),
m AS (
  SELECT t.origin_city,
         (epoch_us(t.actual_arrival_time) - epoch_us(t.arrival_time)) / 60000000.0 AS late_minutes,
         coalesce(r.wind_speed_ms >= 10, false) AS wind, coalesce(r.rain_1h_mm >= 5, false) AS rain,
         coalesce(r.visibility_m < 1000, false) AS fog
  FROM t JOIN r ON r.city = t.origin_city
   AND r.observed_at BETWEEN t.departure_time - INTERVAL 1 HOUR AND t.departure_time + INTERVAL 1 HOUR
  QUALIFY row_number() OVER (PARTITION BY t.n
                             ORDER BY abs(epoch_us(r.observed_at) - epoch_us(t.departure_time)),
                                      r.observed_at) = 1),
b AS (SELECT origin_city, avg(late_minutes) AS baseline FROM m
      WHERE NOT (wind OR rain OR fog) GROUP BY 1),
e AS (SELECT m.*, late_minutes - baseline AS extra FROM m JOIN b USING (origin_city)),
h AS (SELECT 'High Wind' AS hazard, extra FROM e WHERE wind
      UNION ALL SELECT 'Heavy Rain', extra FROM e WHERE rain
      UNION ALL SELECT 'Low Visibility', extra FROM e WHERE fog
      UNION ALL SELECT 'Any Hazard', extra FROM e WHERE wind OR rain OR fog)
SELECT hazard, count(*) AS trips, avg(extra) AS mean_extra_minutes, sum(extra) AS total_extra_minutes,
       stddev_samp(extra) / sqrt(count(*)) AS standard_error
FROM h GROUP BY hazard
"""


def trip_weather_exposure(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """The worst weather reported at either end of each trip while it was under way.

    A trip is under way from its departure to its actual, else its planned
    arrival, both included. Readings are first summed up per city and time,
    then met through (city, day), so a busy city is split by day. Trips with an
    unknown end, or one before the departure, meet no reading.
    """
    per_time = (readings.where("city IS NOT NULL AND observed_at IS NOT NULL")
                .groupBy("city", "observed_at")
                .agg(F.count("*").alias("n"), F.count_if(H.is_adverse()).alias("adverse"),
                     F.max("wind_speed_ms").alias("wind"), F.max("rain_1h_mm").alias("rain"),
                     F.min("visibility_m").alias("visibility"))
                .withColumn("day", F.to_date("observed_at")))
    first, last = readings.agg(F.min(F.to_date("observed_at")), F.max(F.to_date("observed_at"))).first()
    # The journey is the key: equal trips share it, and NULL fields of a struct compare as equal.
    journeys = trips.select("trip_id", F.struct(
        "origin_city", "destination_city", F.col("departure_time").alias("start"),
        F.coalesce("actual_arrival_time", "arrival_time").alias("end")).alias("journey"))
    from_day = F.greatest(F.to_date("journey.start"), F.lit(first))
    to_day = F.least(F.to_date("journey.end"), F.lit(last))
    places = F.array_distinct(F.array_compact(F.array("journey.origin_city", "journey.destination_city")))
    stays = (journeys.select("journey").distinct()
             .where(F.col("journey.end") >= F.col("journey.start")).where(from_day <= to_day)
             .withColumn("day", F.explode(F.sequence(from_day, to_day)))
             .withColumn("city", F.explode(places)))
    met = (stays.join(per_time, ["city", "day"])
           .where(F.col("observed_at").between(F.col("journey.start"), F.col("journey.end")))
           .groupBy("journey")
           .agg(F.sum("n").alias("n"), F.sum("adverse").alias("adverse"), F.max("wind").alias("wind"),
                F.max("rain").alias("rain"), F.min("visibility").alias("visibility")))
    return (journeys.join(met, "journey", "left")
            .select("trip_id", F.coalesce("n", F.lit(0)).alias("readings"),
                    F.coalesce("adverse", F.lit(0)).alias("adverse_readings"),
                    F.col("wind").alias("max_wind_speed_ms"), F.col("rain").alias("max_rain_1h_mm"),
                    F.col("visibility").alias("min_visibility_m")))


def trip_weather_exposure_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return trip_weather_exposure(read_table(spark, folder, "trips"),
                                 read_table(spark, folder, "weather_readings"))


TRIP_WEATHER_EXPOSURE_SQL = """
WITH t AS (SELECT row_number() OVER () AS n, *, coalesce(actual_arrival_time, arrival_time) AS until
           FROM trips)
SELECT any_value(t.trip_id) AS trip_id, count(r.observed_at) AS readings,
       count(*) FILTER (WHERE r.rain_1h_mm >= 5 OR r.wind_speed_ms >= 10 OR r.visibility_m < 1000)
         AS adverse_readings,
       max(r.wind_speed_ms) AS max_wind_speed_ms, max(r.rain_1h_mm) AS max_rain_1h_mm,
       min(r.visibility_m) AS min_visibility_m
FROM t LEFT JOIN weather_readings r
  ON (r.city = t.origin_city OR r.city = t.destination_city)
 AND r.observed_at BETWEEN t.departure_time AND t.until
GROUP BY t.n
"""


def trip_weather_restatement(trips: DataFrame, stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Trips whose departure weather changes once the landed payloads are loaded.

    A load only adds readings, so a trip changes exactly when one of the new
    readings lies at or before its departure and after the stored match. Only
    trips that find a new reading are matched to the stored ones.
    """
    checkpoint_dir(trips.sparkSession)
    candidates = ingest.load_candidates(ingest.stage_raw_latest(raw))
    fresh = (ingest.new_readings(stored, candidates, ingest.DEFAULT_LOAD_TIME)
             .select(*READING_KEY, *HAZARD_COLUMNS).checkpoint())
    place = ("origin_city", "departure_time")
    new = asof_join(trips.select("trip_id", *place), fresh, place, tuple(READING_KEY),
                    {c: f"new_{c}" for c in HAZARD_COLUMNS}, matched_as="new_observed_at")
    both = asof_join(new.where("new_observed_at IS NOT NULL"), _first_readings(stored), place,
                     tuple(READING_KEY), {c: f"old_{c}" for c in HAZARD_COLUMNS},
                     matched_as="old_observed_at")
    levels = {state: H.risk_level(*[f"{state}_{c}" for c in HAZARD_COLUMNS]) for state in ("old", "new")}
    return (both.where("old_observed_at IS NULL OR new_observed_at > old_observed_at")
            .select("trip_id", *place, "old_observed_at", "new_observed_at",
                    levels["old"].alias("old_risk_level"), levels["new"].alias("new_risk_level"),
                    (levels["old"] != levels["new"]).alias("risk_changed")))


def trip_weather_restatement_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return trip_weather_restatement(*[read_table(spark, folder, name)
                                      for name in ("trips", "weather_readings", "weather_raw")])


def outdated_readings_audit(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored readings that the latest version of their payload contradicts.

    Loads keep the first version of a reading that they saw. Each stored row
    with a city is held against the latest accepted document of its city and
    time; ``changed_fields`` names the columns that differ. NULL equals NULL only.
    """
    fields = [c for c in FIELD_NAMES if c not in READING_KEY]
    latest = upsert_latest(ingest.load_candidates(ingest.stage_raw_latest(raw)), READING_KEY,
                           ["updated_at", "doc_id"], ["updated_at", *fields])
    latest = latest.select(*READING_KEY, F.col("updated_at").alias("revised_at"),
                           *[F.col(c).alias(f"new_{c}") for c in fields])
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in fields]))
    return (stored.join(latest, READING_KEY)
            .select("id", *READING_KEY, "revised_at", differing.alias("changed_fields"),
                    (F.col("new_temp_c") - F.col("temp_c")).cast("decimal(18,6)").alias("temp_change_c"))
            .where(F.size("changed_fields") > 0))


def outdated_readings_audit_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return outdated_readings_audit(read_table(spark, folder, "weather_readings"),
                                   ingest.raw_by_document(spark, folder))
