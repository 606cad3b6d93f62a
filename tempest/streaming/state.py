"""Staged documents and hourly city weather, kept current by keyed state.

Two streams follow each other, each with its own checkpoint:

1. Landed payloads are grouped by ``doc_id``. The state holds each document's
   last version and every hour of a city that one of its versions observed. A
   batch logs the documents that it touches.
2. Logged documents are grouped by the hours they name. The state holds the
   documents of each hour, so a revised, moved or now unusable document updates
   its hours without any history being read. Each update logs the hour anew.

Both are plain aggregations, so the state stays inside Spark's state store, split
by key, and no row passes through Python. A batch costs what it brings, whatever
has landed before, and a busy city is split by hour. Versions decide, not the
order of arrival, so results don't depend on batches, and observations count at
any age. Logs are partitioned by batch: a replayed batch replaces what it wrote,
and readers take the newest entry of each key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.functions.payload import FIELD_NAMES
from tempest.functions.time import floor_time
from tempest.operators.aggregate import mean
from tempest.operators.keyed import first_per_key, upsert_latest
from tempest.plans import ingest
from tempest.streaming.jobs import BATCH, start_batches
from tempest.streaming.landing import landed_stream

SNAPSHOT = ("temp_c decimal(18,6), feels_like_c decimal(18,6), humidity_pct int, wind_speed_ms decimal(18,6), "
            "rain_1h_mm decimal(18,6), condition_main string, condition_description string")
SNAPSHOT_VALUES = [part.split()[0] for part in SNAPSHOT.split(", ")]
DOCUMENT = ("doc_id string, updated_at timestamp_ntz, raw_json string, city string, observed_at timestamp_ntz, "
            f"{SNAPSHOT}, places array<struct<city: string, hour: timestamp_ntz>>, {BATCH} long")
HOUR = ("city string, hour timestamp_ntz, readings long, avg_temp_c double, max_wind_speed_ms decimal(18,6), "
        f"max_rain_1h_mm decimal(18,6), last_updated timestamp_ntz, {SNAPSHOT}, {BATCH} long")
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _place() -> Column:
    return F.struct("city", floor_time("observed_at", 3600).alias("hour"))


def _documents(landed: DataFrame) -> DataFrame:
    """The last version of each document and the ``places`` of all its versions;
    ``city`` is NULL where the last one can't be loaded."""
    parsed = ingest.with_parsed(landed)
    usable = F.col("reject_reason").isNull()
    city = F.substring("city", 1, ingest.MAX_CITY_LENGTH)
    rows = (parsed.select("doc_id", "raw_json", "updated_at", "reject_reason", *FIELD_NAMES)
            .select("doc_id", "raw_json", "updated_at", F.when(usable, city).alias("city"),
                    F.when(usable, F.col("observed_at")).alias("observed_at"), *SNAPSHOT_VALUES))
    rows = ingest.keep_rows(rows, F.lit(True))  # keeps the optimizer from moving the parser into the aggregate
    last = F.struct("updated_at", "raw_json", "city", "observed_at", *SNAPSHOT_VALUES)
    return (rows.groupBy("doc_id")
            .agg(F.max(last).alias("last"), F.collect_set(F.when(F.col("city").isNotNull(), _place())).alias("places"))
            .select("doc_id", "last.*", "places"))


def _hours(documents: DataFrame) -> DataFrame:
    """The ``documents`` of each hour of a city, one entry per change. A document that
    left keeps an entry without values, so that an older one can't bring it back."""
    stays = F.col("place").eqNullSafe(_place())
    entry = F.struct("doc_id", BATCH, "updated_at", *[F.when(stays, F.col(c)).alias(c)
                                                      for c in ("observed_at", *SNAPSHOT_VALUES)])
    return (documents.withColumn("place", F.explode("places"))
            .select(F.col("place.city").alias("city"), F.col("place.hour").alias("hour"), entry.alias("entry"))
            .groupBy("city", "hour").agg(F.collect_set("entry").alias("documents")))


def _hour_values(hours: DataFrame) -> DataFrame:
    """What the documents of each hour add up to. Of several documents for one time
    the first landed counts, as in a load."""
    values = ["observed_at", *SNAPSHOT_VALUES]
    entries = hours.select("city", "hour", F.explode("documents").alias("entry")).select("city", "hour", "entry.*")
    present = upsert_latest(entries, ["city", "hour", "doc_id"], [BATCH], ["updated_at", *values])
    first = first_per_key(present, ["city", "hour", "observed_at"], ["updated_at", "doc_id"], SNAPSHOT_VALUES)
    return (first.groupBy("city", "hour")
            .agg(F.count("observed_at").alias("readings"), mean("temp_c").alias("avg_temp_c"),
                 F.max("wind_speed_ms").alias("max_wind_speed_ms"), F.max("rain_1h_mm").alias("max_rain_1h_mm"),
                 F.max(F.struct(F.col("observed_at").alias("last_updated"), *SNAPSHOT_VALUES)).alias("last"))
            .select("city", "hour", "readings", "avg_temp_c", "max_wind_speed_ms", "max_rain_1h_mm", "last.*"))


def _run(rows: DataFrame, out_dir: str, name: str, trigger: str | None, finish=lambda batch: batch) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        (finish(batch).withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(f"{out_dir}/{name}"))

    rows.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return start_batches(rows, write, f"{out_dir}/_checkpoints/{name}", trigger, "update")


def run_document_stream(spark: SparkSession, landing_dir: str, out_dir: str, trigger: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the documents under ``out_dir`` current from the landing folder.

    Without ``trigger`` the stream takes what has landed and stops; with one, such
    as ``"15 minutes"``, it keeps running.
    """
    return _run(_documents(landed_stream(spark, landing_dir, max_files_per_trigger)), out_dir, "documents", trigger)


def run_hour_stream(spark: SparkSession, out_dir: str, trigger: str | None = None) -> StreamingQuery:
    """Keep the hours under ``out_dir`` current from its documents, which must have been started."""
    documents = spark.readStream.schema(DOCUMENT).parquet(f"{out_dir}/documents")
    return _run(_hours(documents), out_dir, "hours", trigger, _hour_values)


def staged_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last version of each document."""
    return ingest.stage_raw_latest(spark.read.schema(DOCUMENT).parquet(f"{out_dir}/documents"))


def _present_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    log = spark.read.schema(HOUR).parquet(f"{out_dir}/hours")
    values = [c for c in log.columns if c not in ("city", "hour", BATCH)]
    return upsert_latest(log, ["city", "hour"], [BATCH], values).where("readings > 0")


def hourly_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readings, mean temperature and peak wind and rain of each city and hour."""
    return _present_hours(spark, out_dir).select(
        "city", F.col("hour").alias("window_start"), "readings", "avg_temp_c", "max_wind_speed_ms", "max_rain_1h_mm")


def current_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest observation of each city."""
    return upsert_latest(_present_hours(spark, out_dir), ["city"], ["last_updated"], ["last_updated", *SNAPSHOT_VALUES])
