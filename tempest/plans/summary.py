"""Summaries that a load brings up to date without reading history.

A summary is stored as sums that merge: each load appends what its own rows add
up to per city and day, in a folder named after the load, and readers add the
parts. A load so touches only the days it has rows for, and repeating it changes
nothing. ``compact`` writes the parts as one into a new folder, which then
replaces the old one for readers and loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.functions.payload import requested_name
from tempest.functions.time import month_start
from tempest.plans import ingest
from tempest.session import checkpoint_dir, scratch_path
from tempest.sources.tables import path_exists, read_table

DAY = ["city", "date"]
_MEANS = {"temp": "temp_c", "humidity": "humidity_pct", "wind": "wind_speed_ms"}
#: Size of a sketch, as a power of two; 12 gives a standard error of 1.6 %.
SKETCH_SIZE = 12


def daily_sums(readings: DataFrame) -> DataFrame:
    """What readings add up to per city and UTC day, in columns that merge."""
    return readings.groupBy("city", F.to_date("observed_at").alias("date")).agg(
        F.count("*").alias("reading_count"), F.min("temp_c").alias("min_temp_c"), F.max("temp_c").alias("max_temp_c"),
        *[F.sum(column).cast("decimal(38,6)").alias(f"{name}_sum") for name, column in _MEANS.items()],
        *[F.count(column).alias(f"{name}_n") for name, column in _MEANS.items()])


def merged_sums(parts: DataFrame) -> DataFrame:
    """One row for each city and day from the parts of all loads."""
    totals = ["reading_count", *[f"{name}_{part}" for part in ("sum", "n") for name in _MEANS]]
    return parts.groupBy(*DAY).agg(
        F.min("min_temp_c").alias("min_temp_c"), F.max("max_temp_c").alias("max_temp_c"),
        *[F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in totals])


def daily_summary(sums: DataFrame) -> DataFrame:
    """The daily report from merged sums: counts, extremes and means."""
    mean = {name: (F.col(f"{name}_sum").cast("double") / F.nullif(F.col(f"{name}_n"), F.lit(0)))
            for name in _MEANS}
    return sums.select(*DAY, "reading_count", mean["temp"].alias("avg_temp_c"), "min_temp_c", "max_temp_c",
                       mean["humidity"].alias("avg_humidity_pct"), mean["wind"].alias("avg_wind_speed_ms"))


def stored_summary(spark: SparkSession, path: str) -> DataFrame:
    """The daily report over everything loaded so far."""
    return daily_summary(merged_sums(spark.read.parquet(path)))


def _add_part(part: DataFrame, path: str, load: str) -> None:
    folder = f"{path.rstrip('/')}/load={load}"
    if not path_exists(part.sparkSession, f"{folder}/_SUCCESS"):
        part.write.mode("append").parquet(folder)


def refresh_daily_summary(added: DataFrame, path: str, load: str) -> DataFrame:
    """Add the readings of one load to the summary at ``path``; return the days that changed.

    Each of these days comes with its number of readings and mean temperature
    before the load. ``load`` names the load; repeating it adds nothing and
    returns the same days.
    """
    spark = added.sparkSession
    checkpoint_dir(spark)
    part = daily_sums(added).checkpoint()
    _add_part(part, path, load)
    parts = spark.read.parquet(path).join(F.broadcast(part.select(*DAY)) if part.count() < 100_000
                                          else part.select(*DAY), DAY, "left_semi")
    before = daily_summary(merged_sums(parts.where(F.col("load").cast("string") != load))).select(
        *DAY, F.col("reading_count").alias("old_reading_count"), F.col("avg_temp_c").alias("old_avg_temp_c"))
    return (daily_summary(merged_sums(parts)).join(before, DAY, "left")
            .select(*DAY, F.coalesce("old_reading_count", F.lit(0)).alias("old_reading_count"), "reading_count",
                    "old_avg_temp_c", "avg_temp_c", "min_temp_c", "max_temp_c", "avg_humidity_pct",
                    "avg_wind_speed_ms"))


def compact(spark: SparkSession, path: str, out: str) -> None:
    """Write the summary at ``path`` to the new folder ``out`` as a single part."""
    merged_sums(spark.read.parquet(path)).write.mode("errorifexists").parquet(f"{out.rstrip('/')}/load=compacted")


def daily_summary_refresh_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the stored readings, load the landed payloads, and return the days that changed."""
    stored = read_table(spark, folder, "weather_readings")
    path = scratch_path(spark, "daily-summary")
    _add_part(daily_sums(stored), path, "before")
    candidates = ingest.load_candidates(ingest.stage_raw_latest(ingest.raw_by_document(spark, folder)))
    return refresh_daily_summary(ingest.new_readings(stored, candidates, ingest.DEFAULT_LOAD_TIME), path, "after")


def document_sketches(raw: DataFrame) -> DataFrame:
    """Landed rows and a sketch of the distinct documents, per requested city and day."""
    return (raw.groupBy(requested_name().alias("requested_name"), F.to_date("updated_at").alias("date"))
            .agg(F.count("*").alias("landed_rows"), F.hll_sketch_agg("doc_id", SKETCH_SIZE).alias("documents")))


def distinct_documents(sketches: DataFrame, period: F.Column) -> DataFrame:
    """Approximate distinct documents per requested city and ``period``, an expression of ``date``.

    A document that lands on several days counts once. Sketches of any days
    merge, so no period needs the landed rows again.
    """
    return (sketches.groupBy("requested_name", period.alias("period"))
            .agg(F.sum("landed_rows").alias("landed_rows"),
                 F.hll_sketch_estimate(F.hll_union_agg("documents")).alias("estimate"))
            .select("requested_name", "period", "landed_rows",
                    F.least(F.greatest("estimate", F.lit(1)), "landed_rows").alias("approx_documents")))


def distinct_documents_monthly_approx_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct documents per requested city and month, from stored daily sketches."""
    path = scratch_path(spark, "document-sketches")
    document_sketches(read_table(spark, folder, "weather_raw")).write.parquet(path)
    return distinct_documents(spark.read.parquet(path), month_start("date"))


DISTINCT_DOCUMENTS_MONTHLY_SQL = r"""
SELECT regexp_replace(doc_id, '_[^_]*$', '') AS requested_name, date_trunc('month', updated_at)::DATE AS period,
       count(*) AS landed_rows, count(DISTINCT doc_id) AS documents
FROM weather_raw GROUP BY 1, 2
"""
