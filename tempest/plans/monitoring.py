"""Data-quality and operations checks over the pipeline's tables.

Configuration and record audits list one row per offending record with every
issue that applies; the ingestion monitors count per city and day. Body
equality uses a SHA-256 digest of ``raw_json`` so that large bodies are not
shuffled whole; a digest collision is far less likely than a hardware fault.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.functions import hazards as H
from tempest.functions.payload import (FIELDS, node_at, nodes_column, parse_payload,
                                       requested_name, http_status)
from tempest.functions.time import as_date, ntz_literal, seconds_between
from tempest.operators.aggregate import mean
from tempest.operators.components import components
from tempest.operators.temporal import last_value
from tempest.plans.ingest import keep_rows
from tempest.session import checkpoint_dir
from tempest.sources.tables import read_table

_TRIM = r"^\s+|\s+$"


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, _TRIM, "")


def _blank(c: Column) -> Column:
    return c.isNull() | (_trimmed(c) == "")


def _issues(*pairs: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in pairs]))


def _body_digest() -> Column:
    return F.sha2(F.col("raw_json"), 256)


# ---------------------------------------------------------------- audits

def city_config_check(cities: DataFrame) -> DataFrame:
    """City list rows with untrimmed or clashing names, no country or bad coordinates."""
    norm = F.lower(_trimmed(F.col("name")))
    clashes = (cities.groupBy(norm.alias("_norm")).agg(F.count(F.lit(1)).alias("_same")))
    lat, lon = F.col("lat"), F.col("lon")
    checked = cities.join(clashes, norm.eqNullSafe(clashes["_norm"]), "left")
    issues = _issues(
        (F.col("name") != _trimmed(F.col("name")), "name_not_trimmed"),
        (F.col("_same") >= 2, "duplicate_name"),
        (_blank(F.col("country")), "missing_country"),
        (lat.isNull() | lon.isNull() | ~lat.between(-90, 90) | ~lon.between(-180, 180),
         "bad_coordinates"))
    return (checked.select("city_id", "name", issues.alias("issues"))
            .where(F.size("issues") > 0).orderBy("city_id"))


def city_config_check_from_tables(spark, folder):
    return city_config_check(read_table(spark, folder, "cities"))


def trip_records_audit(trips: DataFrame) -> DataFrame:
    """Trips whose places or times cannot be right, with every issue found."""
    dep = F.col("departure_time")
    issues = _issues(
        (_blank(F.col("origin_city")), "missing_origin"),
        (_blank(F.col("destination_city")), "missing_destination"),
        (dep.isNull(), "missing_departure"),
        (F.coalesce(F.col("arrival_time") < dep, F.lit(False)), "arrival_before_departure"),
        (F.coalesce(F.col("actual_arrival_time") < dep, F.lit(False)), "actual_before_departure"))
    return (trips.select("trip_id", issues.alias("issues"))
            .where(F.size("issues") > 0).orderBy("trip_id"))


def trip_records_audit_from_tables(spark, folder):
    return trip_records_audit(read_table(spark, folder, "trips"))


def delay_records_audit(delays: DataFrame, trips: DataFrame) -> DataFrame:
    """Delay reports that point to no trip, repeat another report, or lack minutes or reason.

    Repeats are found by counting each (trip, minutes, reason, time)
    combination (a partial aggregate) and joining the count back null-safely,
    so a heavily repeated report is never gathered in one window.
    """
    same = ["trip_id", "delay_minutes", "delay_reason", "recorded_at"]
    groups = (delays.groupBy(*same).agg(F.count(F.lit(1)).alias("_copies"))
              .select(*[F.col(c).alias(f"_g_{c}") for c in same], "_copies"))
    cond = None
    for c in same:
        part = delays[c].eqNullSafe(groups[f"_g_{c}"])
        cond = part if cond is None else cond & part
    known = trips.select(F.col("trip_id").alias("_known")).distinct()
    checked = (delays.join(groups, cond, "left")
               .join(known, F.col("trip_id") == F.col("_known"), "left"))
    issues = _issues(
        (F.col("_known").isNull(), "orphan"),
        (F.col("_copies") >= 2, "repeated_report"),
        (F.col("delay_minutes").isNull(), "missing_minutes"),
        (_blank(F.col("delay_reason")), "missing_reason"))
    return (checked.select("delay_id", "trip_id", issues.alias("issues"))
            .where(F.size("issues") > 0).orderBy("delay_id"))


def delay_records_audit_from_tables(spark, folder):
    return delay_records_audit(read_table(spark, folder, "delays"), read_table(spark, folder, "trips"))


# ---------------------------------------------------------------- readings health

def data_freshness_per_city(readings: DataFrame, as_of_ts=_dt.datetime(2025, 12, 1)) -> DataFrame:
    """Each city's latest observation and load time, and how stale it is."""
    return (readings.where(F.col("city").isNotNull())
            .groupBy("city")
            .agg(F.max("observed_at").alias("last_observed_at"),
                 F.max("ingested_at").alias("last_ingested_at"),
                 F.count(F.lit(1)).alias("reading_count"))
            .withColumn("staleness_seconds", seconds_between("last_observed_at", ntz_literal(as_of_ts)))
            .orderBy(F.col("staleness_seconds").desc(), "city"))


def data_freshness_per_city_from_tables(spark, folder):
    return data_freshness_per_city(read_table(spark, folder, "weather_readings"))


DATA_FRESHNESS_PER_CITY_SQL = """
SELECT city, max(observed_at) AS last_observed_at, max(ingested_at) AS last_ingested_at,
       count(*) AS reading_count,
       CAST(epoch(TIMESTAMP '2025-12-01 00:00:00') - epoch(max(observed_at)) AS BIGINT)
         AS staleness_seconds
FROM weather_readings WHERE city IS NOT NULL GROUP BY city
"""


def ingestion_lag_stats(readings: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per city, the delay between observation and load."""
    lag = seconds_between("observed_at", "ingested_at")
    return (readings.where(F.col("observed_at").isNotNull() & F.col("ingested_at").isNotNull())
            .withColumn("_lag", lag)
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias("reading_count"), mean("_lag").alias("avg_lag_seconds"),
                 F.max("_lag").alias("max_lag_seconds"),
                 F.count_if(F.col("_lag") > late_after_seconds).alias("late_rows"))
            .orderBy(F.col("city").asc_nulls_last()))


def ingestion_lag_stats_from_tables(spark, folder):
    return ingestion_lag_stats(read_table(spark, folder, "weather_readings"))


INGESTION_LAG_STATS_SQL = """
SELECT city, count(*) AS reading_count,
       avg(epoch(ingested_at) - epoch(observed_at)) AS avg_lag_seconds,
       CAST(max(epoch(ingested_at) - epoch(observed_at)) AS BIGINT) AS max_lag_seconds,
       count(*) FILTER (WHERE epoch(ingested_at) - epoch(observed_at) > 3600) AS late_rows
FROM weather_readings WHERE observed_at IS NOT NULL AND ingested_at IS NOT NULL
GROUP BY city
"""


def readings_quality_profile(readings: DataFrame) -> DataFrame:
    """Daily completeness: rows, missing cities and measures, repeated keys.

    Rows are first reduced per key (city, observed_at); a day's figures are
    then sums over its keys, so repeated keys need no join back.
    """
    per_key = (readings.groupBy("city", "observed_at")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.count_if(F.col("temp_c").isNull()).alias("_t"),
                    F.count_if(F.col("wind_speed_ms").isNull()).alias("_w"),
                    F.count_if(F.col("visibility_m").isNull()).alias("_v"),
                    F.count_if(F.col("rain_1h_mm").isNull()).alias("_r")))
    return (per_key.groupBy(F.to_date("observed_at").alias("date"))
            .agg(F.sum("_n").alias("rows"),
                 F.sum(F.when(F.col("city").isNull(), F.col("_n")).otherwise(0)).alias("null_city"),
                 F.sum("_t").alias("null_temp"), F.sum("_w").alias("null_wind"),
                 F.sum("_v").alias("null_visibility"), F.sum("_r").alias("null_rain"),
                 F.sum(F.when(F.col("_n") >= 2, F.col("_n")).otherwise(0)).alias("repeated_key_rows"))
            .select("date", *[F.col(c).cast("long") for c in
                              ["rows", "null_city", "null_temp", "null_wind", "null_visibility",
                               "null_rain", "repeated_key_rows"]])
            .orderBy(F.col("date").asc_nulls_last()))


def readings_quality_profile_from_tables(spark, folder):
    return readings_quality_profile(read_table(spark, folder, "weather_readings"))


READINGS_QUALITY_PROFILE_SQL = """
WITH k AS (SELECT city, observed_at, count(*) AS n FROM weather_readings GROUP BY ALL)
SELECT CAST(r.observed_at AS DATE) AS date, count(*) AS rows,
       count(*) FILTER (WHERE r.city IS NULL) AS null_city,
       count(*) FILTER (WHERE temp_c IS NULL) AS null_temp,
       count(*) FILTER (WHERE wind_speed_ms IS NULL) AS null_wind,
       count(*) FILTER (WHERE visibility_m IS NULL) AS null_visibility,
       count(*) FILTER (WHERE rain_1h_mm IS NULL) AS null_rain,
       count(*) FILTER (WHERE k.n >= 2) AS repeated_key_rows
FROM weather_readings r JOIN k ON r.city IS NOT DISTINCT FROM k.city
                                AND r.observed_at IS NOT DISTINCT FROM k.observed_at
GROUP BY 1
"""


def readings_gap_detection(readings: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Holes in each city's series: successive readings more than ``gap_minutes`` apart."""
    times = (readings.where(F.col("city").isNotNull() & F.col("observed_at").isNotNull())
             .select("city", "observed_at").distinct())
    with_prev = last_value(times, "city", "observed_at", F.col("observed_at"), "gap_start")
    gap = seconds_between("gap_start", "observed_at")
    return (with_prev.where(gap > gap_minutes * 60)
            .select("city", "gap_start", F.col("observed_at").alias("gap_end"),
                    gap.alias("gap_seconds"))
            .orderBy("city", "gap_start"))


def readings_gap_detection_from_tables(spark, folder):
    return readings_gap_detection(read_table(spark, folder, "weather_readings"))


READINGS_GAP_DETECTION_SQL = """
WITH t AS (SELECT DISTINCT city, observed_at FROM weather_readings
           WHERE city IS NOT NULL AND observed_at IS NOT NULL),
p AS (SELECT city, lag(observed_at) OVER (PARTITION BY city ORDER BY observed_at) AS gap_start,
             observed_at AS gap_end FROM t)
SELECT city, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM p WHERE epoch(gap_end) - epoch(gap_start) > 3600
"""


def adverse_weather_episodes(readings: DataFrame, max_gap_minutes: int = 180) -> DataFrame:
    """Runs of consecutive adverse readings per city, with start, end and peaks.

    A reading opens an episode when it is adverse and the previous reading
    of its city is missing, not adverse, or too far back. Every adverse
    reading then belongs to the latest opening at or before it, which is a
    carried value, not a running count over the whole city.
    """
    base = (readings.where(F.col("city").isNotNull() & F.col("observed_at").isNotNull())
            .select("city", "observed_at", "wind_speed_ms", "rain_1h_mm",
                    H.is_adverse().alias("_adverse")))
    prev = last_value(base, "city", "observed_at",
                      F.struct(F.col("observed_at").alias("t"), F.col("_adverse").alias("a")), "_prev")
    opens = F.col("_adverse") & (
        F.col("_prev").isNull() | ~F.col("_prev.a")
        | (seconds_between(F.col("_prev.t"), F.col("observed_at")) > max_gap_minutes * 60))
    marked = prev.withColumn("_open", F.when(opens, F.col("observed_at")))
    grouped = last_value(marked, "city", "observed_at", F.col("_open"), "episode_start", inclusive=True)
    return (grouped.where(F.col("_adverse"))
            .groupBy("city", "episode_start")
            .agg(F.max("observed_at").alias("episode_end"), F.count(F.lit(1)).alias("readings"),
                 F.max("wind_speed_ms").alias("max_wind_speed_ms"),
                 F.max("rain_1h_mm").alias("max_rain_1h_mm"))
            .orderBy("city", "episode_start"))


def adverse_weather_episodes_from_tables(spark, folder):
    return adverse_weather_episodes(read_table(spark, folder, "weather_readings"))


ADVERSE_WEATHER_EPISODES_SQL = """
WITH b AS (SELECT city, observed_at, wind_speed_ms, rain_1h_mm,
                  coalesce(rain_1h_mm >= 5 OR wind_speed_ms >= 10 OR visibility_m < 1000, false) AS adv
           FROM weather_readings WHERE city IS NOT NULL AND observed_at IS NOT NULL),
p AS (SELECT *, lag(observed_at) OVER w AS pt, lag(adv) OVER w AS pa
      FROM b WINDOW w AS (PARTITION BY city ORDER BY observed_at)),
s AS (SELECT *, CASE WHEN adv AND (pt IS NULL OR NOT pa OR epoch(observed_at) - epoch(pt) > 10800)
                     THEN 1 ELSE 0 END AS opens FROM p),
g AS (SELECT *, sum(opens) OVER (PARTITION BY city ORDER BY observed_at) AS ep FROM s)
SELECT city, min(observed_at) AS episode_start, max(observed_at) AS episode_end, count(*) AS readings,
       max(wind_speed_ms) AS max_wind_speed_ms, max(rain_1h_mm) AS max_rain_1h_mm
FROM g WHERE adv GROUP BY city, ep
"""


# ---------------------------------------------------------------- landing health

def ingestion_completeness(cities: DataFrame, raw: DataFrame, start=_dt.date(2025, 6, 1),
                           end=_dt.date(2025, 12, 1)) -> DataFrame:
    """Per active city and day in [start, end), landed fetches against the cadence.

    Landed rows are reduced to counts per requested name and day before the
    join, and the calendar is generated per city (cities times days), so
    days with no fetch show up with zero.
    """
    start, end = as_date(start), as_date(end)
    landed = (raw.where((F.col("updated_at") >= ntz_literal(start)) & (F.col("updated_at") < ntz_literal(end)))
              .select(requested_name().alias("_name"), F.to_date("updated_at").alias("date"),
                      "doc_id", "updated_at", _body_digest().alias("_body"))
              .distinct()
              .groupBy("_name", "date").agg(F.count(F.lit(1)).alias("received_fetches")))
    days = F.sequence(F.lit(start), F.date_sub(F.lit(end), 1))
    calendar = (cities.where(F.col("active"))
                .select("city_id", "name", "fetch_minutes", F.explode(days).alias("date")))
    joined = calendar.join(landed, (calendar["name"] == landed["_name"]) & (calendar["date"] == landed["date"]),
                           "left").drop(landed["date"])
    expected = F.floor(F.lit(1440) / F.col("fetch_minutes")).cast("int")
    return (joined.select("city_id", "name", "date", expected.alias("expected_fetches"),
                          F.coalesce("received_fetches", F.lit(0)).cast("long").alias("received_fetches"))
            .withColumn("completeness", F.col("received_fetches") / F.col("expected_fetches"))
            .orderBy("city_id", "date"))


def ingestion_completeness_from_tables(spark, folder):
    return ingestion_completeness(read_table(spark, folder, "cities"), read_table(spark, folder, "weather_raw"))


def duplicate_payload_audit(raw: DataFrame) -> DataFrame:
    """Documents landed more than once, with exact repeats and distinct bodies."""
    per_version = (raw.groupBy("doc_id", _body_digest().alias("_body"), "updated_at")
                   .agg(F.count(F.lit(1)).alias("_n")))
    return (per_version.groupBy("doc_id")
            .agg(F.sum("_n").alias("landed_rows"), F.count(F.lit(1)).alias("_versions"),
                 F.countDistinct("_body").alias("distinct_bodies"),
                 F.min("updated_at").alias("first_updated_at"),
                 F.max("updated_at").alias("last_updated_at"))
            .where(F.col("landed_rows") >= 2)
            .select("doc_id", F.col("landed_rows").cast("long"),
                    (F.col("landed_rows") - F.col("_versions")).cast("long").alias("exact_repeats"),
                    F.col("distinct_bodies").cast("long"), "first_updated_at", "last_updated_at")
            .orderBy(F.col("landed_rows").desc(), "doc_id"))


def duplicate_payload_audit_from_tables(spark, folder):
    return duplicate_payload_audit(read_table(spark, folder, "weather_raw"))


DUPLICATE_PAYLOAD_AUDIT_SQL = """
SELECT doc_id, count(*) AS landed_rows,
       count(*) - count(DISTINCT (raw_json, updated_at)) AS exact_repeats,
       count(DISTINCT raw_json) AS distinct_bodies, min(updated_at) AS first_updated_at,
       max(updated_at) AS last_updated_at
FROM weather_raw GROUP BY doc_id HAVING count(*) >= 2
"""


def fetch_error_summary(raw: DataFrame) -> DataFrame:
    """Landed error responses and unreadable bodies per requested city, day and kind."""
    v = parse_payload("raw_json")
    parsed = raw.select(requested_name().alias("requested_name"),
                        F.to_date("updated_at").alias("date"), v.alias("_v"))
    status = http_status(F.col("_v"))
    kind = (F.when(F.col("_v").isNull(), F.lit("not_json"))
            .when(status.isNotNull() & (status != "200"), status))
    return (keep_rows(parsed.select("requested_name", "date", kind.alias("error_kind")),
                      F.col("error_kind").isNotNull())
            .groupBy("requested_name", "date", "error_kind")
            .agg(F.count(F.lit(1)).alias("error_rows"))
            .orderBy("requested_name", "date", "error_kind"))


def fetch_error_summary_from_tables(spark, folder):
    return fetch_error_summary(read_table(spark, folder, "weather_raw"))


def _json_type(n: Column) -> Column:
    t = F.schema_of_variant(n)
    return (F.when(n.isNull(), F.lit("absent"))
            .when(t == "VOID", F.lit("null"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def payload_field_profile(raw: DataFrame) -> DataFrame:
    """Per day, field and JSON type, how many object bodies carried that field so."""
    nodes = (raw.select(F.to_date("updated_at").alias("date"), parse_payload("raw_json").alias("_v"))
             .select("date", nodes_column(F.col("_v")).alias("_s"), F.col("_v").isNotNull().alias("_obj")))
    pairs = F.array(*[F.struct(F.lit(path).alias("field"), _json_type(node_at(F.col("_s"), i)).alias("t"))
                      for i, (_, path, _) in enumerate(FIELDS)])
    return (keep_rows(nodes, F.col("_obj"))
            .select("date", F.explode(pairs).alias("_p"))
            .groupBy("date", F.col("_p.field").alias("field"), F.col("_p.t").alias("value_type"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("date", "field", "value_type"))


def payload_field_profile_from_tables(spark, folder):
    return payload_field_profile(read_table(spark, folder, "weather_raw"))


def _answered_names(raw: DataFrame) -> DataFrame:
    """Per landed JSON object, the name asked for and the name in the answer."""
    bodies = keep_rows(raw.select(requested_name().alias("requested_name"), parse_payload("raw_json").alias("_v")),
                       F.col("_v").isNotNull())
    name = F.try_variant_get("_v", "$.name", "variant")
    return (bodies.select("requested_name", name.alias("_n"))
            .select("requested_name", F.when(F.schema_of_variant("_n") == "STRING",
                                             F.try_variant_get("_n", "$", "string")).alias("returned_name")))


def city_name_reconciliation(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Requested names against the names the service answers with."""
    pairs = (_answered_names(raw).groupBy("requested_name", "returned_name")
             .agg(F.count(F.lit(1)).alias("payload_rows")))
    configured = cities.select(F.col("name").alias("_cfg")).where(F.col("_cfg").isNotNull()).distinct()
    return (pairs.join(configured, pairs["requested_name"] == configured["_cfg"], "left")
            .select("requested_name", "returned_name", "payload_rows",
                    F.col("_cfg").isNotNull().alias("in_config"),
                    F.when(F.col("returned_name").isNotNull(),
                           F.col("requested_name") == F.col("returned_name")).alias("same_text"))
            .orderBy("requested_name", "returned_name"))


def city_name_reconciliation_from_tables(spark, folder):
    return city_name_reconciliation(read_table(spark, folder, "weather_raw"),
                                    read_table(spark, folder, "cities"))


CITY_NAME_RECONCILIATION_SQL = """
WITH p AS (
  SELECT regexp_extract(doc_id, '^(.*)_[^_]*$', 1, 's') AS requested_name,
         CASE WHEN json_type(raw_json, '$.name') = 'VARCHAR' THEN raw_json ->> '$.name' END AS returned_name
  FROM (SELECT doc_id, CASE WHEN json_valid(raw_json) THEN raw_json END AS raw_json FROM weather_raw)
  WHERE json_type(raw_json) = 'OBJECT')
SELECT requested_name, returned_name, count(*) AS payload_rows,
       requested_name IN (SELECT name FROM cities WHERE name IS NOT NULL) AS in_config,
       requested_name = returned_name AS same_text
FROM p GROUP BY 1, 2
"""


def city_name_dimension(cities: DataFrame, raw: DataFrame, readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Every spelling of a city in any table, with the configured city it means.

    Names mean one place when they differ only in case and surrounding
    spaces, or when the service answered one with the other, and so on from
    name to name. A place takes the smallest ``city_id`` configured for it;
    places that are not configured, such as depots, have none. NULL and blank
    names are left out. All tables are reduced to distinct names before
    names are linked.
    """
    answers = _answered_names(raw).distinct().checkpoint()
    zero, no = F.lit(0).cast("long"), F.lit(False)

    def names(df: DataFrame, *columns: str, ends=zero, stored=no) -> DataFrame:
        return df.select(F.explode(F.array(*columns)).alias("name"), ends.alias("_ends"), stored.alias("_stored"))

    def place(name: str) -> Column:
        return F.lower(F.trim(F.col(name)))

    spellings = (names(cities, "name").union(names(answers, "requested_name", "returned_name"))
                 .union(names(readings, "city", stored=F.lit(True)))
                 .union(names(trips, "origin_city", "destination_city", ends=F.lit(1).cast("long")))
                 .where(F.trim("name") != "").groupBy("name")
                 .agg(F.sum("_ends").alias("trip_ends"), F.max("_stored").alias("has_readings"))
                 .withColumn("_place", place("name")))
    links = (answers.where((F.trim("requested_name") != "") & (F.trim("returned_name") != ""))
             .select(place("requested_name").alias("a"), place("returned_name").alias("b")))
    roots = components(links).withColumnRenamed("node", "_place")

    def rooted(df: DataFrame) -> DataFrame:
        return df.join(roots, "_place", "left").withColumn("root", F.coalesce("root", "_place"))

    configured = (rooted(cities.where((F.trim("name") != "") & F.col("city_id").isNotNull())
                         .select("city_id", "name", place("name").alias("_place")))
                  .groupBy("root").agg(F.min(F.struct("city_id", "name")).alias("_city")))
    return (rooted(spellings).join(configured, "root", "left")
            .select("name", F.col("_city.city_id").alias("city_id"), F.col("_city.name").alias("city_name"),
                    "trip_ends", "has_readings"))


def city_name_dimension_from_tables(spark, folder):
    checkpoint_dir(spark)
    return city_name_dimension(*[read_table(spark, folder, name)
                                 for name in ("cities", "weather_raw", "weather_readings", "trips")])


CITY_NAME_DIMENSION_SQL = f"""
WITH RECURSIVE pairs AS ({CITY_NAME_RECONCILIATION_SQL}),
names AS (
  SELECT name, sum(ends) AS trip_ends, bool_or(stored) AS has_readings, lower(trim(name, ' ')) AS place
  FROM (SELECT name, 0 AS ends, false AS stored FROM cities
        UNION ALL SELECT requested_name, 0, false FROM pairs UNION ALL SELECT returned_name, 0, false FROM pairs
        UNION ALL SELECT city, 0, true FROM weather_readings
        UNION ALL SELECT origin_city, 1, false FROM trips UNION ALL SELECT destination_city, 1, false FROM trips)
  WHERE trim(name, ' ') <> '' GROUP BY name),
links AS (
  SELECT lower(trim(requested_name, ' ')) AS a, lower(trim(returned_name, ' ')) AS b FROM pairs
  WHERE trim(requested_name, ' ') <> '' AND trim(returned_name, ' ') <> ''),
reach AS (
  SELECT DISTINCT place, place AS other FROM names
  UNION
  SELECT r.place, l.b FROM reach r JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) l ON r.other = l.a),
best AS (
  SELECT r.place, min(struct_pack(city_id := c.city_id, name := c.name)) AS city
  FROM reach r JOIN cities c ON lower(trim(c.name, ' ')) = r.other WHERE c.city_id IS NOT NULL GROUP BY r.place)
SELECT n.name, b.city.city_id AS city_id, b.city.name AS city_name, CAST(n.trip_ends AS BIGINT) AS trip_ends,
       n.has_readings
FROM names n LEFT JOIN best b USING (place)
"""


def distinct_documents_daily_approx(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct documents per requested city and day (HyperLogLog++).

    The sketch is mergeable, so the estimate costs a fixed few KB per group
    whatever the volume; at 2% relative standard deviation about 99% of
    estimates fall within 5% of the exact count. It is clamped to
    [1, landed_rows].
    """
    return (raw.select(requested_name().alias("requested_name"), F.to_date("updated_at").alias("date"),
                       "doc_id")
            .groupBy("requested_name", "date")
            .agg(F.count(F.lit(1)).alias("landed_rows"),
                 F.approx_count_distinct("doc_id", rsd).alias("_approx"))
            .select("requested_name", "date", "landed_rows",
                    F.least(F.greatest(F.col("_approx"), F.lit(1)), F.col("landed_rows"))
                    .cast("long").alias("approx_documents"))
            .orderBy("requested_name", "date"))


def distinct_documents_daily_approx_from_tables(spark, folder):
    return distinct_documents_daily_approx(read_table(spark, folder, "weather_raw"))


CITY_CONFIG_CHECK_SQL = """
WITH n AS (SELECT lower(trim(name)) AS k, count(*) AS c FROM cities GROUP BY 1),
x AS (
  SELECT city_id, name,
         list_filter([CASE WHEN name <> trim(name) THEN 'name_not_trimmed' END,
                      CASE WHEN n.c >= 2 THEN 'duplicate_name' END,
                      CASE WHEN country IS NULL OR trim(country) = '' THEN 'missing_country' END,
                      CASE WHEN lat IS NULL OR lon IS NULL OR lat NOT BETWEEN -90 AND 90
                                OR lon NOT BETWEEN -180 AND 180 THEN 'bad_coordinates' END],
                     lambda x: x IS NOT NULL) AS issues
  FROM cities LEFT JOIN n ON lower(trim(cities.name)) = n.k)
SELECT * FROM x WHERE len(issues) > 0
"""

TRIP_RECORDS_AUDIT_SQL = """
SELECT * FROM (
  SELECT trip_id,
         list_filter([CASE WHEN origin_city IS NULL OR trim(origin_city) = '' THEN 'missing_origin' END,
                      CASE WHEN destination_city IS NULL OR trim(destination_city) = ''
                           THEN 'missing_destination' END,
                      CASE WHEN departure_time IS NULL THEN 'missing_departure' END,
                      CASE WHEN arrival_time < departure_time THEN 'arrival_before_departure' END,
                      CASE WHEN actual_arrival_time < departure_time THEN 'actual_before_departure' END],
                     lambda x: x IS NOT NULL) AS issues
  FROM trips) WHERE len(issues) > 0
"""

DELAY_RECORDS_AUDIT_SQL = """
WITH g AS (SELECT trip_id, delay_minutes, delay_reason, recorded_at, count(*) AS c
           FROM delays GROUP BY ALL)
SELECT * FROM (
  SELECT d.delay_id, d.trip_id,
         list_filter([CASE WHEN d.trip_id IS NULL OR d.trip_id NOT IN (SELECT trip_id FROM trips
                                                                        WHERE trip_id IS NOT NULL)
                           THEN 'orphan' END,
                      CASE WHEN g.c >= 2 THEN 'repeated_report' END,
                      CASE WHEN d.delay_minutes IS NULL THEN 'missing_minutes' END,
                      CASE WHEN d.delay_reason IS NULL OR trim(d.delay_reason) = ''
                           THEN 'missing_reason' END],
                     lambda x: x IS NOT NULL) AS issues
  FROM delays d JOIN g ON d.trip_id IS NOT DISTINCT FROM g.trip_id
   AND d.delay_minutes IS NOT DISTINCT FROM g.delay_minutes
   AND d.delay_reason IS NOT DISTINCT FROM g.delay_reason
   AND d.recorded_at IS NOT DISTINCT FROM g.recorded_at) WHERE len(issues) > 0
"""

INGESTION_COMPLETENESS_SQL = """
WITH r AS (SELECT DISTINCT doc_id, raw_json, updated_at FROM weather_raw
           WHERE updated_at >= TIMESTAMP '2025-06-01' AND updated_at < TIMESTAMP '2025-12-01'),
c AS (SELECT regexp_extract(doc_id, '^(.*)_[^_]*$', 1) AS name, CAST(updated_at AS DATE) AS date,
             count(*) AS n FROM r GROUP BY 1, 2),
d AS (SELECT CAST(unnest(generate_series(DATE '2025-06-01', DATE '2025-11-30', INTERVAL 1 DAY)) AS DATE)
             AS date)
SELECT k.city_id, k.name, d.date, CAST(1440 // k.fetch_minutes AS INTEGER) AS expected_fetches,
       coalesce(c.n, 0) AS received_fetches,
       coalesce(c.n, 0) / (1440 // k.fetch_minutes) AS completeness
FROM cities k CROSS JOIN d LEFT JOIN c ON c.name = k.name AND c.date = d.date
WHERE k.active
"""
