"""Delivery trips joined to the weather at their origin and destination.

The two temporal joins come from :mod:`tempest.operators.temporal`:
``asof_join`` (the latest reading at or before a time, at any age) and
``nearest_join`` (the closest reading within a tolerance, before or after).
Filters on trips are applied before the joins so they reach the scan; the
readings are never cut by the trips' window, because the look-back of the
as-of join is unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.functions import hazards as H
from tempest.functions.time import (DEFAULT_AS_OF, minutes_between, seconds_between,
                                    trailing_cutoff)
from tempest.operators.aggregate import latest_per_key, mean
from tempest.operators.temporal import HOUR_SECONDS, asof_join, nearest_join
from tempest.sources.tables import read_table

WEATHER_COLUMNS = ["temp_c", "wind_speed_ms", "rain_1h_mm", "visibility_m", "condition_main"]


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def late_condition() -> F.Column:
    """The actual arrival is known and strictly after the planned one."""
    return F.col("actual_arrival_time").isNotNull() & (F.col("actual_arrival_time") > F.col("arrival_time"))


# ---------------------------------------------------------------- joins

def departure_weather_asof(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Every trip with its origin city's latest reading at or before departure."""
    left = trips.select("trip_id", "origin_city", "departure_time")
    return asof_join(left, readings, ("origin_city", "departure_time"), ("city", "observed_at"),
                     WEATHER_COLUMNS, matched_as="matched_observed_at")


def departure_weather_asof_from_tables(spark, folder):
    return departure_weather_asof(*_tables(spark, folder, "trips", "weather_readings"))


DEPARTURE_WEATHER_ASOF_SQL = """
SELECT t.trip_id, t.origin_city, t.departure_time, r.observed_at AS matched_observed_at,
       r.temp_c, r.wind_speed_ms, r.rain_1h_mm, r.visibility_m, r.condition_main
FROM trips t ASOF LEFT JOIN
     (SELECT * FROM weather_readings WHERE city IS NOT NULL AND observed_at IS NOT NULL) r
  ON t.origin_city = r.city AND t.departure_time >= r.observed_at
"""


def nearest_reading_within_hour(trips: DataFrame, readings: DataFrame,
                                tolerance_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Every trip with its origin city's reading nearest to departure within the tolerance."""
    left = trips.select("trip_id", "origin_city", "departure_time")
    joined = nearest_join(left, readings, ("origin_city", "departure_time"), ("city", "observed_at"),
                          WEATHER_COLUMNS, matched_as="matched_observed_at",
                          tolerance_seconds=tolerance_seconds)
    return joined.select("trip_id", "origin_city", "departure_time", "matched_observed_at",
                         seconds_between("departure_time", "matched_observed_at").alias("gap_seconds"),
                         *WEATHER_COLUMNS)


def nearest_reading_within_hour_from_tables(spark, folder):
    return nearest_reading_within_hour(*_tables(spark, folder, "trips", "weather_readings"))


NEAREST_READING_WITHIN_HOUR_SQL = """
WITH c AS (
  SELECT t.trip_id, r.observed_at, r.temp_c, r.wind_speed_ms, r.rain_1h_mm, r.visibility_m,
         r.condition_main,
         row_number() OVER (PARTITION BY t.trip_id
                            ORDER BY abs(epoch(r.observed_at) - epoch(t.departure_time)),
                                     r.observed_at) AS rn
  FROM trips t JOIN weather_readings r
    ON r.city = t.origin_city
   AND r.observed_at BETWEEN t.departure_time - INTERVAL 1 HOUR AND t.departure_time + INTERVAL 1 HOUR)
SELECT t.trip_id, t.origin_city, t.departure_time, c.observed_at AS matched_observed_at,
       CAST(epoch(c.observed_at) - epoch(t.departure_time) AS BIGINT) AS gap_seconds,
       c.temp_c, c.wind_speed_ms, c.rain_1h_mm, c.visibility_m, c.condition_main
FROM trips t LEFT JOIN c ON c.trip_id = t.trip_id AND c.rn = 1
"""


def trips_with_delays(trips: DataFrame, delays: DataFrame) -> DataFrame:
    """Each delay report with its trip; a trip repeats once per report."""
    t = trips.select("trip_id", "origin_city", "departure_time", "arrival_time",
                     "actual_arrival_time")
    return (delays.join(t, "trip_id", "inner")
            .select("delay_id", "trip_id", "origin_city", "departure_time", "arrival_time",
                    "actual_arrival_time", "delay_minutes", "delay_reason", "recorded_at"))


def trips_with_delays_from_tables(spark, folder):
    return trips_with_delays(*_tables(spark, folder, "trips", "delays"))


TRIPS_WITH_DELAYS_SQL = """
SELECT d.delay_id, d.trip_id, t.origin_city, t.departure_time, t.arrival_time,
       t.actual_arrival_time, d.delay_minutes, d.delay_reason, d.recorded_at
FROM delays d JOIN trips t ON t.trip_id = d.trip_id
"""


def late_trips(trips: DataFrame) -> DataFrame:
    """Trips that arrived strictly after the planned arrival, with lateness in seconds."""
    return (trips.where(late_condition())
            .select("trip_id", "origin_city", "destination_city", "arrival_time",
                    "actual_arrival_time",
                    seconds_between("arrival_time", "actual_arrival_time").alias("late_seconds")))


def late_trips_from_tables(spark, folder):
    return late_trips(read_table(spark, folder, "trips"))


LATE_TRIPS_SQL = """
SELECT trip_id, origin_city, destination_city, arrival_time, actual_arrival_time,
       CAST(epoch(actual_arrival_time) - epoch(arrival_time) AS BIGINT) AS late_seconds
FROM trips WHERE actual_arrival_time IS NOT NULL AND actual_arrival_time > arrival_time
"""


# ---------------------------------------------------------------- reports

def trip_departure_weather(trips: DataFrame, readings: DataFrame, as_of=DEFAULT_AS_OF,
                           days: int = 30) -> DataFrame:
    """Recent trips with the last known origin weather, labelled Adverse or Normal.

    The window cuts trips only; the join may reach readings of any age.
    """
    recent = (trips.where(F.col("departure_time") >= trailing_cutoff(as_of, days))
              .select("trip_id", "origin_city", "destination_city", "departure_time",
                      "arrival_time"))
    joined = asof_join(recent, readings, ("origin_city", "departure_time"), ("city", "observed_at"),
                       {"temp_c": "departure_temp", "condition_main": "departure_condition",
                        "rain_1h_mm": "departure_rain", "wind_speed_ms": "departure_wind",
                        "visibility_m": "departure_visibility"},
                       matched_as="_matched")
    return (joined.drop("_matched")
            .withColumn("weather_risk_level",
                        H.risk_level("departure_rain", "departure_wind", "departure_visibility"))
            .orderBy(F.col("departure_time").desc(), "trip_id"))


def trip_departure_weather_from_tables(spark, folder, as_of=DEFAULT_AS_OF):
    return trip_departure_weather(*_tables(spark, folder, "trips", "weather_readings"), as_of)


TRIP_DEPARTURE_WEATHER_SQL = """
SELECT t.trip_id, t.origin_city, t.destination_city, t.departure_time, t.arrival_time,
       r.temp_c AS departure_temp, r.condition_main AS departure_condition,
       r.rain_1h_mm AS departure_rain, r.wind_speed_ms AS departure_wind,
       r.visibility_m AS departure_visibility,
       CASE WHEN r.rain_1h_mm >= 5 OR r.wind_speed_ms >= 10 OR r.visibility_m < 1000
            THEN 'Adverse Weather' ELSE 'Normal Weather' END AS weather_risk_level
FROM (SELECT * FROM trips WHERE departure_time >= DATE '2025-12-01' - INTERVAL 30 DAY) t
ASOF LEFT JOIN (SELECT * FROM weather_readings WHERE city IS NOT NULL AND observed_at IS NOT NULL) r
  ON t.origin_city = r.city AND t.departure_time >= r.observed_at
"""


def delayed_trip_weather(trips: DataFrame, delays: DataFrame, readings: DataFrame,
                         as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Recent late trips, once per delay report, with lateness and the nearest weather.

    Each trip is matched to its reading once, before the join to the delay
    reports multiplies it; ``delay_minutes`` is the measured lateness, not
    the minutes the driver reported.
    """
    late = (trips.where(late_condition()
                        & (F.col("departure_time") >= trailing_cutoff(as_of, days)))
            .select("trip_id", "origin_city", "destination_city", "departure_time",
                    "arrival_time", "actual_arrival_time"))
    joined = nearest_join(late, readings, ("origin_city", "departure_time"), ("city", "observed_at"),
                          {"condition_main": "weather_condition", "rain_1h_mm": "rain_1h_mm",
                           "wind_speed_ms": "wind_speed_ms", "visibility_m": "visibility_m"},
                          matched_as="_matched")
    reasons = delays.select("trip_id", "delay_reason")
    return (joined.join(reasons, "trip_id", "inner")
            .select("trip_id", "origin_city", "destination_city", "departure_time",
                    (F.col("actual_arrival_time") - F.col("arrival_time")).alias("delay_duration"),
                    minutes_between("arrival_time", "actual_arrival_time").alias("delay_minutes"),
                    "delay_reason", "weather_condition", "rain_1h_mm", "wind_speed_ms",
                    "visibility_m",
                    H.is_adverse().alias("extreme_weather_present"))
            .orderBy(F.col("delay_minutes").desc(), "trip_id"))


def delayed_trip_weather_from_tables(spark, folder, as_of=DEFAULT_AS_OF):
    return delayed_trip_weather(*_tables(spark, folder, "trips", "delays", "weather_readings"), as_of)


DELAYED_TRIP_WEATHER_SQL = """
WITH t AS (SELECT * FROM trips
           WHERE actual_arrival_time IS NOT NULL AND actual_arrival_time > arrival_time
             AND departure_time >= DATE '2025-12-01' - INTERVAL 30 DAY),
c AS (
  SELECT t.trip_id, r.*,
         row_number() OVER (PARTITION BY t.trip_id
                            ORDER BY abs(epoch(r.observed_at) - epoch(t.departure_time)),
                                     r.observed_at) AS rn
  FROM t JOIN weather_readings r
    ON r.city = t.origin_city
   AND r.observed_at BETWEEN t.departure_time - INTERVAL 1 HOUR AND t.departure_time + INTERVAL 1 HOUR)
SELECT t.trip_id, t.origin_city, t.destination_city, t.departure_time,
       t.actual_arrival_time - t.arrival_time AS delay_duration,
       (epoch_us(t.actual_arrival_time) - epoch_us(t.arrival_time)) / 60000000.0 AS delay_minutes,
       d.delay_reason, c.condition_main AS weather_condition, c.rain_1h_mm, c.wind_speed_ms,
       c.visibility_m,
       coalesce(c.rain_1h_mm >= 5 OR c.wind_speed_ms >= 10 OR c.visibility_m < 1000, false)
         AS extreme_weather_present
FROM t JOIN delays d ON d.trip_id = t.trip_id
LEFT JOIN c ON c.trip_id = t.trip_id AND c.rn = 1
"""


def destination_arrival_weather(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Weather at the destination at planned arrival (latest reading at or before it)."""
    left = trips.select("trip_id", "destination_city", "arrival_time")
    joined = asof_join(left, readings, ("destination_city", "arrival_time"), ("city", "observed_at"),
                       ["condition_main", "rain_1h_mm", "wind_speed_ms", "visibility_m"],
                       matched_as="matched_observed_at")
    return joined.withColumn("arrival_adverse", H.is_adverse())


def destination_arrival_weather_from_tables(spark, folder):
    return destination_arrival_weather(*_tables(spark, folder, "trips", "weather_readings"))


DESTINATION_ARRIVAL_WEATHER_SQL = """
SELECT t.trip_id, t.destination_city, t.arrival_time, r.observed_at AS matched_observed_at,
       r.condition_main, r.rain_1h_mm, r.wind_speed_ms, r.visibility_m,
       coalesce(r.rain_1h_mm >= 5 OR r.wind_speed_ms >= 10 OR r.visibility_m < 1000, false)
         AS arrival_adverse
FROM trips t ASOF LEFT JOIN
     (SELECT * FROM weather_readings WHERE city IS NOT NULL AND observed_at IS NOT NULL) r
  ON t.destination_city = r.city AND t.arrival_time >= r.observed_at
"""


def trips_with_departure_class(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """All trip columns plus the as-of departure reading and its risk level."""
    joined = asof_join(trips, readings, ("origin_city", "departure_time"), ("city", "observed_at"),
                       {c: f"dep_{c}" for c in WEATHER_COLUMNS}, matched_as="dep_observed_at")
    return joined.withColumn("weather_risk_level",
                             H.risk_level("dep_rain_1h_mm", "dep_wind_speed_ms", "dep_visibility_m"))


def route_weather_risk(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Per route, the share of adverse departures and of late arrivals."""
    routed = trips.where(F.col("origin_city").isNotNull() & F.col("destination_city").isNotNull())
    classed = trips_with_departure_class(routed, readings)
    arrived = F.col("actual_arrival_time").isNotNull()
    return (classed.groupBy("origin_city", "destination_city")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("weather_risk_level") == "Adverse Weather").alias("adverse_departures"),
                 F.count_if(arrived).alias("arrived_trips"),
                 F.count_if(late_condition()).alias("late_trips"))
            .withColumn("adverse_share", F.col("adverse_departures") / F.col("trips"))
            .withColumn("late_share", F.when(F.col("arrived_trips") > 0,
                                             F.col("late_trips") / F.col("arrived_trips")))
            .orderBy("origin_city", "destination_city"))


def route_weather_risk_from_tables(spark, folder):
    return route_weather_risk(*_tables(spark, folder, "trips", "weather_readings"))


def _asof_cte(where: str = "") -> str:
    return f"""
WITH a AS (
  SELECT t.*, r.observed_at AS dep_observed_at, r.condition_main AS dep_condition_main,
         CASE WHEN r.rain_1h_mm >= 5 OR r.wind_speed_ms >= 10 OR r.visibility_m < 1000
              THEN 'Adverse Weather' ELSE 'Normal Weather' END AS weather_risk_level
  FROM (SELECT * FROM trips {where}) t ASOF LEFT JOIN
       (SELECT * FROM weather_readings WHERE city IS NOT NULL AND observed_at IS NOT NULL) r
    ON t.origin_city = r.city AND t.departure_time >= r.observed_at)
"""


ROUTE_WEATHER_RISK_SQL = _asof_cte(
    "WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL") + """
SELECT origin_city, destination_city, count(*) AS trips,
       count(*) FILTER (WHERE weather_risk_level = 'Adverse Weather') AS adverse_departures,
       count(actual_arrival_time) AS arrived_trips,
       count(*) FILTER (WHERE actual_arrival_time > arrival_time) AS late_trips,
       count(*) FILTER (WHERE weather_risk_level = 'Adverse Weather') / count(*) AS adverse_share,
       CASE WHEN count(actual_arrival_time) > 0 THEN
         count(*) FILTER (WHERE actual_arrival_time > arrival_time) / count(actual_arrival_time)
       END AS late_share
FROM a GROUP BY 1, 2
"""


def driver_adverse_exposure(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Per driver, trips started in adverse weather and how many of those ended late."""
    classed = trips_with_departure_class(trips, readings)
    adverse = F.col("weather_risk_level") == "Adverse Weather"
    return (classed.groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(adverse).alias("adverse_departures"),
                 F.count_if(late_condition()).alias("late_trips"),
                 F.count_if(adverse & late_condition()).alias("adverse_late_trips"))
            .orderBy(F.col("driver_id").asc_nulls_last()))


def driver_adverse_exposure_from_tables(spark, folder):
    return driver_adverse_exposure(*_tables(spark, folder, "trips", "weather_readings"))


DRIVER_ADVERSE_EXPOSURE_SQL = _asof_cte() + """
SELECT driver_id, count(*) AS trips,
       count(*) FILTER (WHERE weather_risk_level = 'Adverse Weather') AS adverse_departures,
       count(*) FILTER (WHERE actual_arrival_time > arrival_time) AS late_trips,
       count(*) FILTER (WHERE weather_risk_level = 'Adverse Weather'
                          AND actual_arrival_time > arrival_time) AS adverse_late_trips
FROM a GROUP BY 1
"""


def late_rate_by_condition(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Share of arrived trips that were late, by the condition at departure."""
    arrived = trips.where(F.col("actual_arrival_time").isNotNull())
    classed = trips_with_departure_class(arrived, readings)
    late = late_condition()
    return (classed.groupBy(F.col("dep_condition_main").alias("departure_condition"))
            .agg(F.count(F.lit(1)).alias("arrived_trips"),
                 F.count_if(late).alias("late_trips"),
                 F.avg(F.when(late, minutes_between("arrival_time", "actual_arrival_time")))
                 .alias("avg_late_minutes"))
            .withColumn("late_share", F.col("late_trips") / F.col("arrived_trips"))
            .select("departure_condition", "arrived_trips", "late_trips", "late_share",
                    "avg_late_minutes")
            .orderBy(F.col("departure_condition").asc_nulls_last()))


def late_rate_by_condition_from_tables(spark, folder):
    return late_rate_by_condition(*_tables(spark, folder, "trips", "weather_readings"))


LATE_RATE_BY_CONDITION_SQL = _asof_cte("WHERE actual_arrival_time IS NOT NULL") + """
SELECT dep_condition_main AS departure_condition, count(*) AS arrived_trips,
       count(*) FILTER (WHERE actual_arrival_time > arrival_time) AS late_trips,
       count(*) FILTER (WHERE actual_arrival_time > arrival_time) / count(*) AS late_share,
       avg(CASE WHEN actual_arrival_time > arrival_time
                THEN (epoch_us(actual_arrival_time) - epoch_us(arrival_time)) / 60000000.0 END)
         AS avg_late_minutes
FROM a GROUP BY 1
"""


def delay_reason_by_weather(trips: DataFrame, delays: DataFrame, readings: DataFrame) -> DataFrame:
    """Recorded delay reasons cross-tabulated against the departure weather class."""
    classed = trips_with_departure_class(trips.select("trip_id", "origin_city", "departure_time"),
                                         readings).select("trip_id", "weather_risk_level")
    return (delays.join(classed, "trip_id", "inner")
            .withColumn("reason", F.lower(F.regexp_replace(F.col("delay_reason"), r"^\s+|\s+$", "")))
            .withColumn("reason", F.when(F.col("reason").isNull() | (F.col("reason") == ""),
                                         F.lit("unknown")).otherwise(F.col("reason")))
            .groupBy("reason", "weather_risk_level")
            .agg(F.count(F.lit(1)).alias("delay_rows"),
                 F.sum("delay_minutes").alias("reported_minutes"))
            .orderBy("reason", "weather_risk_level"))


def delay_reason_by_weather_from_tables(spark, folder):
    return delay_reason_by_weather(*_tables(spark, folder, "trips", "delays", "weather_readings"))


DELAY_REASON_BY_WEATHER_SQL = _asof_cte() + """
SELECT coalesce(nullif(lower(regexp_replace(d.delay_reason, '^\\s+|\\s+$', '', 'g')), ''), 'unknown')
         AS reason,
       a.weather_risk_level, count(*) AS delay_rows, sum(d.delay_minutes) AS reported_minutes
FROM delays d JOIN a ON a.trip_id = d.trip_id
GROUP BY 1, 2
"""


def trip_weather_coverage(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Per origin, trips with any earlier reading and with one within an hour."""
    left = trips.select("trip_id", "origin_city", "departure_time")
    prior = asof_join(left, readings, ("origin_city", "departure_time"), ("city", "observed_at"),
                      [], matched_as="_prior").select("trip_id", "_prior")
    near = nearest_join(left, readings, ("origin_city", "departure_time"), ("city", "observed_at"),
                        [], matched_as="_near").select("trip_id", "_near")
    return (left.join(prior, "trip_id").join(near, "trip_id")
            .groupBy("origin_city")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count("_prior").alias("with_prior_reading"),
                 F.count("_near").alias("with_reading_within_hour"))
            .withColumn("coverage_share", F.col("with_reading_within_hour") / F.col("trips"))
            .orderBy(F.col("origin_city").asc_nulls_last()))


def trip_weather_coverage_from_tables(spark, folder):
    return trip_weather_coverage(*_tables(spark, folder, "trips", "weather_readings"))


TRIP_WEATHER_COVERAGE_SQL = _asof_cte() + """,
n AS (SELECT DISTINCT t.trip_id FROM trips t JOIN weather_readings r
        ON r.city = t.origin_city
       AND r.observed_at BETWEEN t.departure_time - INTERVAL 1 HOUR AND t.departure_time + INTERVAL 1 HOUR)
SELECT a.origin_city, count(*) AS trips, count(a.dep_observed_at) AS with_prior_reading,
       count(n.trip_id) AS with_reading_within_hour, count(n.trip_id) / count(*) AS coverage_share
FROM a LEFT JOIN n ON n.trip_id = a.trip_id
GROUP BY 1
"""


def delay_weather_correlation(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Per origin, Pearson correlation of lateness with rain and with wind at departure.

    ``pairs_*`` counts trips whose matched reading has the measure; the
    correlation uses those whose lateness is known too (a trip can have an
    actual arrival but no planned one).
    """
    arrived = (trips.where(F.col("actual_arrival_time").isNotNull() & F.col("origin_city").isNotNull())
               .select("trip_id", "origin_city", "departure_time",
                       minutes_between("arrival_time", "actual_arrival_time").alias("late_minutes")))
    joined = nearest_join(arrived, readings, ("origin_city", "departure_time"), ("city", "observed_at"),
                          ["rain_1h_mm", "wind_speed_ms"], matched_as="_m")

    def corr_of(measure: str):
        x = F.col(measure).cast("double")
        both = x.isNotNull() & F.col("late_minutes").isNotNull()
        xm = F.when(both, x)
        ym = F.when(both, F.col("late_minutes"))
        return [F.count(x).alias(f"_n_{measure}"), F.count_if(both).alias(f"_b_{measure}"),
                F.covar_pop(xm, ym).alias(f"_c_{measure}"),
                F.var_pop(xm).alias(f"_vx_{measure}"), F.var_pop(ym).alias(f"_vy_{measure}")]

    agg = joined.groupBy("origin_city").agg(*corr_of("rain_1h_mm"), *corr_of("wind_speed_ms"))

    def pick(measure: str):
        vx, vy = F.col(f"_vx_{measure}"), F.col(f"_vy_{measure}")
        ok = (F.col(f"_b_{measure}") >= 2) & (vx > 0) & (vy > 0)
        # Pearson r = cov / sqrt(var_x * var_y), guarded so no zero is ever divided by.
        return F.when(ok, F.col(f"_c_{measure}") / F.sqrt(F.when(ok, vx * vy)))

    return (agg.select("origin_city",
                       F.col("_n_rain_1h_mm").alias("pairs_rain"), pick("rain_1h_mm").alias("corr_rain"),
                       F.col("_n_wind_speed_ms").alias("pairs_wind"),
                       pick("wind_speed_ms").alias("corr_wind"))
            .orderBy("origin_city"))


def delay_weather_correlation_from_tables(spark, folder):
    return delay_weather_correlation(*_tables(spark, folder, "trips", "weather_readings"))


DELAY_WEATHER_CORRELATION_SQL = """
WITH t AS (SELECT trip_id, origin_city, departure_time,
                  (epoch_us(actual_arrival_time) - epoch_us(arrival_time)) / 60000000.0 AS late_minutes
           FROM trips WHERE actual_arrival_time IS NOT NULL AND origin_city IS NOT NULL),
c AS (
  SELECT t.trip_id, r.rain_1h_mm, r.wind_speed_ms,
         row_number() OVER (PARTITION BY t.trip_id
                            ORDER BY abs(epoch(r.observed_at) - epoch(t.departure_time)),
                                     r.observed_at) AS rn
  FROM t JOIN weather_readings r
    ON r.city = t.origin_city
   AND r.observed_at BETWEEN t.departure_time - INTERVAL 1 HOUR AND t.departure_time + INTERVAL 1 HOUR),
j AS (SELECT t.origin_city, t.late_minutes, CAST(c.rain_1h_mm AS DOUBLE) AS rain,
             CAST(c.wind_speed_ms AS DOUBLE) AS wind
      FROM t LEFT JOIN c ON c.trip_id = t.trip_id AND c.rn = 1)
SELECT origin_city, count(rain) AS pairs_rain,
       CASE WHEN count(rain + late_minutes) >= 2
                 AND var_pop(CASE WHEN late_minutes IS NOT NULL THEN rain END) > 0
                 AND var_pop(CASE WHEN rain IS NOT NULL THEN late_minutes END) > 0
            THEN corr(late_minutes, rain) END AS corr_rain,
       count(wind) AS pairs_wind,
       CASE WHEN count(wind + late_minutes) >= 2
                 AND var_pop(CASE WHEN late_minutes IS NOT NULL THEN wind END) > 0
                 AND var_pop(CASE WHEN wind IS NOT NULL THEN late_minutes END) > 0
            THEN corr(late_minutes, wind) END AS corr_wind
FROM j GROUP BY origin_city
"""


def departure_risk_score(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Score each scheduled trip by the hazards of its origin's current weather.

    The current reading per city is a partial aggregate (one row per city),
    joined to the pending trips on the city.
    """
    status = F.lower(F.regexp_replace(F.col("status"), r"^\s+|\s+$", ""))
    pending = trips.where(F.col("actual_arrival_time").isNull() & (status == "scheduled"))
    current = (latest_per_key(readings.where(F.col("city").isNotNull()), ["city"],
                              [F.col("observed_at"), F.col("id")],
                              ["observed_at", "wind_speed_ms", "rain_1h_mm", "visibility_m", "temp_c"])
               .withColumnRenamed("city", "_city"))
    joined = pending.join(current, pending["origin_city"] == current["_city"], "left")
    factors = H.risk_factors()
    return (joined.select("trip_id", "origin_city", "departure_time",
                          F.col("observed_at").alias("reading_observed_at"),
                          factors.alias("risk_factors"))
            .withColumn("risk_score", F.size("risk_factors").cast("int"))
            .orderBy(F.col("risk_score").desc(), "departure_time", "trip_id"))


def departure_risk_score_from_tables(spark, folder):
    return departure_risk_score(*_tables(spark, folder, "trips", "weather_readings"))


DEPARTURE_RISK_SCORE_SQL = """
WITH r AS (SELECT * FROM weather_readings WHERE city IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY city ORDER BY observed_at DESC NULLS LAST, id DESC) = 1),
s AS (SELECT t.trip_id, t.origin_city, t.departure_time, r.observed_at AS reading_observed_at,
             list_filter([CASE WHEN r.wind_speed_ms >= 10 THEN 'High Wind' END,
                          CASE WHEN r.rain_1h_mm >= 5 THEN 'Heavy Rain' END,
                          CASE WHEN r.visibility_m < 1000 THEN 'Low Visibility' END,
                          CASE WHEN r.temp_c >= 35 THEN 'Extreme Heat' END],
                         lambda x: x IS NOT NULL) AS risk_factors
      FROM trips t LEFT JOIN r ON r.city = t.origin_city
      WHERE t.actual_arrival_time IS NULL AND lower(trim(t.status)) = 'scheduled')
SELECT *, CAST(len(risk_factors) AS INTEGER) AS risk_score FROM s
"""


def weather_adjusted_eta(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Planned arrival of unfinished trips moved by the mean lateness of past
    trips on the same route under the same departure weather class."""
    classed = trips_with_departure_class(
        trips.select("trip_id", "origin_city", "destination_city", "departure_time",
                     "arrival_time", "actual_arrival_time"), readings)
    history = (classed.where(F.col("actual_arrival_time").isNotNull()
                             & F.col("origin_city").isNotNull()
                             & F.col("destination_city").isNotNull())
               .groupBy("origin_city", "destination_city", "weather_risk_level")
               .agg(F.count(F.lit(1)).alias("history_trips"),
                    mean(seconds_between("arrival_time", "actual_arrival_time")).alias("mean_late_seconds")))
    open_trips = classed.where(F.col("actual_arrival_time").isNull())
    joined = open_trips.join(history, ["origin_city", "destination_city", "weather_risk_level"], "left")
    shift = F.round(F.col("mean_late_seconds")).cast("long")
    return (joined.select("trip_id", "origin_city", "destination_city", "arrival_time",
                          "weather_risk_level",
                          F.coalesce(F.col("history_trips"), F.lit(0)).cast("long").alias("history_trips"),
                          "mean_late_seconds",
                          F.when(F.col("mean_late_seconds").isNull(), F.col("arrival_time"))
                          .otherwise(F.timestamp_add("SECOND", shift, F.col("arrival_time")))
                          .alias("adjusted_arrival"))
            .orderBy("trip_id"))


def weather_adjusted_eta_from_tables(spark, folder):
    return weather_adjusted_eta(*_tables(spark, folder, "trips", "weather_readings"))


WEATHER_ADJUSTED_ETA_SQL = _asof_cte() + """,
h AS (SELECT origin_city, destination_city, weather_risk_level, count(*) AS history_trips,
             avg((epoch_us(actual_arrival_time) - epoch_us(arrival_time)) / 1000000.0) AS mean_late_seconds
      FROM a WHERE actual_arrival_time IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.trip_id, a.origin_city, a.destination_city, a.arrival_time, a.weather_risk_level,
       coalesce(h.history_trips, 0) AS history_trips, h.mean_late_seconds,
       a.arrival_time + to_seconds(CAST(round(coalesce(h.mean_late_seconds, 0)) AS BIGINT)) AS adjusted_arrival
FROM a LEFT JOIN h USING (origin_city, destination_city, weather_risk_level)
WHERE a.actual_arrival_time IS NULL
"""


def delay_quantiles_approx(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of arrival lateness per route."""
    qs = F.percentile_approx(F.col("late_minutes"), [0.5, 0.95], accuracy)
    return (trips.where(F.col("actual_arrival_time").isNotNull() & F.col("origin_city").isNotNull()
                        & F.col("destination_city").isNotNull())
            .withColumn("late_minutes", minutes_between("arrival_time", "actual_arrival_time"))
            .groupBy("origin_city", "destination_city")
            .agg(F.count(F.lit(1)).alias("trips"), qs.alias("_q"))
            .select("origin_city", "destination_city", "trips",
                    F.col("_q")[0].alias("p50_late_minutes"), F.col("_q")[1].alias("p95_late_minutes"))
            .orderBy("origin_city", "destination_city"))


def delay_quantiles_approx_from_tables(spark, folder):
    return delay_quantiles_approx(read_table(spark, folder, "trips"))


def route_risk_trend(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Per route and week of departure (weeks start on Monday, UTC), trips,
    adverse departures and late arrivals, to see whether a route gets worse.

    Same classification as ``route_weather_risk``; the week is a plain
    grouping column, so the aggregate stays partial under a hot route.
    """
    routed = trips.where(F.col("origin_city").isNotNull() & F.col("destination_city").isNotNull()
                         & F.col("departure_time").isNotNull())
    classed = trips_with_departure_class(routed, readings)
    week = F.date_trunc("week", F.to_date("departure_time")).cast("date")
    arrived = F.col("actual_arrival_time").isNotNull()
    return (classed.groupBy("origin_city", "destination_city", week.alias("week_start"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("weather_risk_level") == "Adverse Weather").alias("adverse_departures"),
                 F.count_if(arrived).alias("arrived_trips"),
                 F.count_if(late_condition()).alias("late_trips"))
            .withColumn("adverse_share", F.col("adverse_departures") / F.col("trips"))
            .withColumn("late_share", F.when(F.col("arrived_trips") > 0,
                                             F.col("late_trips") / F.col("arrived_trips")))
            .orderBy("origin_city", "destination_city", "week_start"))


def route_risk_trend_from_tables(spark, folder):
    return route_risk_trend(*_tables(spark, folder, "trips", "weather_readings"))


ROUTE_RISK_TREND_SQL = _asof_cte(
    "WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL AND departure_time IS NOT NULL") + """
SELECT origin_city, destination_city, CAST(date_trunc('week', departure_time) AS DATE) AS week_start,
       count(*) AS trips,
       count(*) FILTER (WHERE weather_risk_level = 'Adverse Weather') AS adverse_departures,
       count(actual_arrival_time) AS arrived_trips,
       count(*) FILTER (WHERE actual_arrival_time > arrival_time) AS late_trips,
       count(*) FILTER (WHERE weather_risk_level = 'Adverse Weather') / count(*) AS adverse_share,
       CASE WHEN count(actual_arrival_time) > 0 THEN
         count(*) FILTER (WHERE actual_arrival_time > arrival_time) / count(actual_arrival_time)
       END AS late_share
FROM a GROUP BY 1, 2, 3
"""
