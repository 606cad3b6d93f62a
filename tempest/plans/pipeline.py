"""The scheduled run: fetch, stage, load, with one retry on failure.

Tables live under one folder: ``weather_raw`` (append-only landed rows),
``weather_readings`` (typed readings), ``rejects``. A run appends what it
fetched to the raw table first, so the fetch never repeats, then loads what no
load has finished yet: the raw table is read as a stream that stops when it has
caught up, and the stream's checkpoint, ``load_progress``, remembers how far
loads have come. New keys are appended to the readings table, rejected
documents are written with their reason. Because the load recomputes "new
keys" against the table as it is, a rerun after a failure completes the work
without duplicating any reading.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tempest.plans import ingest
from tempest.schemas import READING_COLUMNS, WEATHER_RAW, WEATHER_READINGS
from tempest.session import checkpoint_dir, scratch_path
from tempest.sources.tables import path_exists, read_table, table_path

T = TypeVar("T")
READING_KEY = ["city", "observed_at"]


def _append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def _append_readings(rows: DataFrame, stored: DataFrame, path: str) -> None:
    """Append new rows to the readings table at ``path``.

    Files are sorted by city and time, so Parquet min/max statistics let city
    and time filters skip row groups.
    """
    rows = rows.select(*READING_COLUMNS)
    if "month" in stored.columns:
        (rows.withColumn("month", F.trunc(F.to_date("observed_at"), "month"))
         .hint("rebalance", "month").sortWithinPartitions("city", "observed_at")
         .write.mode("append").partitionBy("month").parquet(path))
    else:
        _append(rows.sortWithinPartitions("city", "observed_at"), path)


COUNTS = ["documents_scanned", "rejected", "inserted", "already_present", "superseded"]


def load_documents(raw: DataFrame, stored: DataFrame, load_time: _dt.datetime,
                   append: Callable[[DataFrame], None], reject: Callable[[DataFrame], None]) -> dict:
    """Stage and load landed rows; returns how many documents met which end.

    ``append`` gets the new readings, with ids, and ``reject`` the refused
    documents with their reason. The counts are taken while rows are written,
    so no table is read again for them: documents whose key was stored are those
    that were neither refused nor counted under a new key.
    """
    checkpoint_dir(raw.sparkSession)
    scanned, added = Observation(), Observation()
    parsed = ingest.with_parsed(ingest.stage_raw_latest(raw)).observe(
        scanned, F.count(F.lit(1)).alias("documents_scanned"),
        F.count("reject_reason").alias("rejected")).checkpoint(eager=True)
    fresh = ingest.new_readings(stored, ingest.accepted_rows(parsed), load_time, count_as="documents").observe(
        added, F.count(F.lit(1)).alias("inserted"), F.coalesce(F.sum("documents"), F.lit(0)).alias("documents")
    ).checkpoint(eager=True)
    append(ingest.with_new_ids(stored, fresh))
    reject(ingest.keep_rows(parsed, F.col("reject_reason").isNotNull())
           .select("doc_id", "updated_at", "raw_json", "reject_reason",
                   F.lit(load_time).cast("timestamp_ntz").alias("load_time")))
    counts = scanned.get | added.get
    under_new_keys = counts.pop("documents")
    return counts | {"already_present": counts["documents_scanned"] - counts["rejected"] - under_new_keys,
                     "superseded": under_new_keys - counts["inserted"]}


def _log_rejects(rejects: DataFrame, path: str) -> None:
    """Append the rejects that this load is the first to see."""
    spark = rejects.sparkSession
    if path_exists(spark, path):
        seen = spark.read.parquet(path).select("doc_id", "updated_at")
        rejects = rejects.join(seen, ["doc_id", "updated_at"], "left_anti").checkpoint()
    _append(rejects, path)


def load_folder(spark: SparkSession, folder: str, load_time: _dt.datetime, replay: bool = False) -> dict:
    """Load what landed in the folder's raw table since the last load into its readings table.

    A load that broke off is taken up again with the same rows. ``replay`` reads
    the whole raw table and leaves the progress as it is. Returns the counts.
    """
    readings_path = table_path(folder, "weather_readings")
    if not path_exists(spark, readings_path):
        spark.createDataFrame([], WEATHER_READINGS).write.mode("errorifexists").parquet(readings_path)
    total = dict.fromkeys(COUNTS, 0)

    def load(raw: DataFrame, _: int = 0) -> None:
        stored = read_table(raw.sparkSession, folder, "weather_readings")
        counts = load_documents(raw, stored, load_time, lambda rows: _append_readings(rows, stored, readings_path),
                                lambda rows: _log_rejects(rows, table_path(folder, "rejects")))
        total.update({name: total[name] + counts[name] for name in COUNTS})

    if replay:
        load(ingest.raw_by_document(spark, folder))
        return total
    # As a pattern, the path may name a folder or a single file.
    landed = spark.readStream.schema(WEATHER_RAW).parquet(f"{table_path(folder, 'weather_raw')}*")
    (landed.writeStream.foreachBatch(load).option("checkpointLocation", f"{folder.rstrip('/')}/load_progress")
     .trigger(availableNow=True).start().awaitTermination())
    return total


def create_readings_table(readings: DataFrame, name: str, buckets: int) -> None:
    """Save readings as the catalog table ``name``, in buckets by city and time.

    Loads into such a table find stored keys where they lie: only the new rows
    are shuffled. A bucket should stay within what one task can read.
    """
    (readings.select(*READING_COLUMNS).repartition(buckets, *READING_KEY).write
     .bucketBy(buckets, *READING_KEY).sortBy(*READING_KEY).format("parquet").saveAsTable(name))


def load_readings_table(raw: DataFrame, name: str, load_time: _dt.datetime, rejects_path: str) -> dict:
    """Load landed rows into a table of ``create_readings_table``; returns the counts."""
    spark = raw.sparkSession
    stored = spark.table(name)
    return load_documents(raw, stored, load_time,
                          lambda rows: rows.repartition(*READING_KEY).write.insertInto(name),
                          lambda rows: _log_rejects(rows, rejects_path))


def backfill_from_rejects(spark: SparkSession, folder: str, rejects_out: str,
                          load_time: _dt.datetime) -> dict:
    """Load what earlier loads refused and the present parser accepts.

    The last version of each document in ``load_rejects`` is judged anew. New
    keys are appended to the readings table, stored readings stay as they are.
    Documents still refused are written with their present reason to
    ``rejects_out``, a new table that replaces ``load_rejects`` for readers.
    Readings are appended first, so a rerun after a failure loses no document.
    Returns the number of documents scanned, inserted, already present,
    superseded by another document of their key, and still rejected.
    """
    checkpoint_dir(spark)
    stored = read_table(spark, folder, "weather_readings")
    staged = ingest.stage_raw_latest(read_table(spark, folder, "load_rejects"))
    parsed = ingest.with_parsed(staged).checkpoint(eager=True)
    report = ingest.report_from_parsed(stored, parsed).first().asDict()
    report["still_rejected"] = report.pop("rejected")
    fresh = ingest.new_readings(stored, ingest.accepted_rows(parsed), load_time).checkpoint(eager=True)
    _append_readings(ingest.with_new_ids(stored, fresh), stored, table_path(folder, "weather_readings"))
    (parsed.where("reject_reason IS NOT NULL")
     .select("doc_id", "raw_json", "updated_at", "reject_reason",
             F.lit(load_time).cast("timestamp_ntz").alias("rejected_at"))
     .write.mode("errorifexists").parquet(rejects_out))
    return report


def _retried(step: Callable[[], T], retries: int, delay_seconds: float) -> T:
    """The step's result; a failing step is repeated after a pause."""
    for _ in range(retries):
        try:
            return step()
        except Exception:
            time.sleep(delay_seconds)
    return step()


def scheduled_run(spark: SparkSession, folder: str, landed: DataFrame, run_time: _dt.datetime,
                  retries: int = 1, retry_delay_seconds: float = 300.0) -> dict:
    """Append this round's fetched rows to the raw table, then load; both are retried once.

    Fetched rows are written to a checkpoint first, so a retried append or load
    never calls the service again.
    """
    checkpoint_dir(spark)
    fetched = _retried(lambda: landed.checkpoint(eager=True), retries, retry_delay_seconds)
    # A row that a broken append has written already is the same document again, which staging removes.
    _retried(lambda: _append(fetched, table_path(folder, "weather_raw")), retries, retry_delay_seconds)
    return _retried(lambda: load_folder(spark, folder, run_time), retries, retry_delay_seconds)


def scheduled_weather_run_from_tables(spark: SparkSession, folder: str,
                                      run_time: _dt.datetime = _dt.datetime(2025, 12, 1)) -> DataFrame:
    """One scheduled round over a copy of the folder's tables: replay the fetch
    of every active city, stage and load; returns the run's row accounting."""
    from tempest.sources.fetch import replay_fetch

    work = scratch_path(spark, "scheduled-run")
    read_table(spark, folder, "weather_raw").write.parquet(table_path(work, "weather_raw"))
    (read_table(spark, folder, "weather_readings")
     .withColumn("month", F.trunc(F.to_date("observed_at"), "month"))
     .write.partitionBy("month").parquet(table_path(work, "weather_readings")))
    landed = replay_fetch(read_table(spark, folder, "cities"), read_table(spark, work, "weather_raw"),
                          run_time).checkpoint(eager=True)
    report = scheduled_run(spark, work, landed, run_time, retry_delay_seconds=0)
    return spark.createDataFrame([tuple(int(report[c]) for c in COUNTS)],
                                 ", ".join(f"{c} bigint" for c in COUNTS))


def stage_into(spark: SparkSession, staged_path: str, landed: DataFrame) -> dict:
    """Upsert landed rows into the staged table (last write wins per doc_id).

    The staged table only ever grows: a run appends the versions that beat
    what is staged, partitioned by the observation day in the doc_id, and
    ``staged_view`` keeps the latest version per doc_id on read (a partial
    aggregate). Only the days the landed rows touch are read. Returns
    ``{"inserted": n, "modified": m}``: new documents, and staged documents
    whose version changed.
    """
    from tempest.functions.payload import doc_id_day

    checkpoint_dir(spark)
    incoming = landed.select("doc_id", "raw_json", "updated_at").withColumn("obs_day", doc_id_day())
    incoming = ingest.upsert_latest(incoming, ["doc_id", "obs_day"], ["updated_at", "raw_json"],
                                    ["raw_json", "updated_at"]).checkpoint(eager=True)
    days = [r[0] for r in incoming.select("obs_day").distinct().collect()]
    if path_exists(spark, staged_path):
        stored = staged_view(spark, staged_path, keep_day=True)
        current = stored.where(F.col("obs_day").isin([d for d in days if d is not None])
                               | (F.col("obs_day").isNull() if None in days else F.lit(False)))
    else:
        current = incoming.limit(0)
    before = current.select("doc_id", F.col("updated_at").alias("_u0"), F.col("raw_json").alias("_r0"))
    newer = (incoming.join(before, "doc_id", "left")
             .where(F.col("_u0").isNull()
                    | (F.struct("updated_at", "raw_json") > F.struct("_u0", "_r0")))
             .checkpoint(eager=True))
    counts = newer.agg(F.count_if(F.col("_u0").isNull()).alias("inserted"),
                       F.count_if(F.col("_u0").isNotNull()).alias("modified")).first().asDict()
    (newer.select("doc_id", "raw_json", "updated_at", "obs_day").hint("rebalance", "obs_day")
     .write.mode("append").partitionBy("obs_day").parquet(staged_path))
    return {k: int(v) for k, v in counts.items()}


def staged_view(spark: SparkSession, staged_path: str, keep_day: bool = False) -> DataFrame:
    """The staged documents: the latest appended version of each doc_id."""
    log = spark.read.parquet(staged_path)
    keys = ["doc_id", "obs_day"] if keep_day else ["doc_id"]
    return ingest.upsert_latest(log, keys, ["updated_at", "raw_json"], ["raw_json", "updated_at"])


def compact_staged(spark: SparkSession, staged_path: str, out: str) -> None:
    """Write the staged table to the new folder ``out`` without outdated versions.

    The new table has one file or few for each day instead of one for each run.
    It replaces the old one for readers and for ``stage_into``; nothing is deleted.
    """
    (staged_view(spark, staged_path, keep_day=True).hint("rebalance", "obs_day")
     .write.mode("errorifexists").partitionBy("obs_day").parquet(out))


def archive_old_rows(spark: SparkSession, table: str, archive: str, live_out: str,
                     time_col: str, as_of, retention_days: int) -> int:
    """Move rows older than the retention cut-off out of ``table``.

    Old rows are appended to ``archive`` in a part named after the table they
    came from; the remaining rows are written to ``live_out``, a new folder
    that replaces ``table`` for readers. Nothing is deleted. A rerun on the
    same table adds only the rows that its part lacks, be it because the first
    run broke off or because rows arrived since; a repeated row counts as
    often as it occurs. Returns the number of rows over the age limit.
    """
    checkpoint_dir(spark)
    old, kept = ingest.split_by_age(spark.read.parquet(table), time_col, as_of, retention_days)
    old = old.checkpoint(eager=True)
    part = f"{archive.rstrip('/')}/moved_from={hashlib.sha256(table.rstrip('/').encode()).hexdigest()[:16]}"
    missing = old
    if path_exists(spark, part):
        missing = old.exceptAll(spark.read.schema(old.schema).parquet(part)).checkpoint(eager=True)
    if not missing.isEmpty():
        missing.write.mode("append").parquet(part)
    kept.write.mode("errorifexists").parquet(live_out)
    return old.count()


def rebuild_history(spark: SparkSession, raw_path: str, out_path: str,
                    run_minutes: int = ingest.RUN_MINUTES) -> int:
    """Write the readings table the scheduled runs would have built from the
    landed history (see ``ingest.batchwise_history_rebuild``); returns its rows."""
    checkpoint_dir(spark)
    raw = spark.read.schema(WEATHER_RAW).parquet(raw_path)
    rebuilt = ingest.batchwise_history_rebuild(raw, run_minutes).checkpoint(eager=True)
    (rebuilt.withColumn("month", F.trunc(F.to_date("observed_at"), "month"))
     .hint("rebalance", "month").sortWithinPartitions("city", "observed_at")
     .write.mode("errorifexists").partitionBy("month").parquet(out_path))
    return rebuilt.count()


def _work_folder(spark: SparkSession, folder: str, *names: str) -> str:
    """A folder of this run's own, with copies of the named tables."""
    work = scratch_path(spark, "tables")
    for name in names:
        read_table(spark, folder, name).write.parquet(table_path(work, name))
    return work


def staged_table_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the landed payloads into a new staged table; return its documents."""
    staged = table_path(scratch_path(spark, "staged"), "staged")
    stage_into(spark, staged, read_table(spark, folder, "weather_raw"))
    return staged_view(spark, staged).select("doc_id", "raw_json", "updated_at")


def rejects_table_from_tables(spark: SparkSession, folder: str,
                              load_time: _dt.datetime = ingest.DEFAULT_LOAD_TIME) -> DataFrame:
    """Load the landed payloads into a copy of the tables; return the rejects table."""
    work = _work_folder(spark, folder, "weather_raw", "weather_readings")
    load_folder(spark, work, load_time)
    return spark.read.parquet(table_path(work, "rejects")).select(
        "doc_id", "updated_at", "raw_json", "reject_reason")


def loaded_readings_from_tables(spark: SparkSession, folder: str,
                                load_time: _dt.datetime = ingest.DEFAULT_LOAD_TIME) -> DataFrame:
    """Load the landed payloads into a copy of the tables; return the readings table."""
    work = _work_folder(spark, folder, "weather_raw", "weather_readings")
    load_folder(spark, work, load_time)
    return read_table(spark, work, "weather_readings").select(*READING_COLUMNS)


def backfilled_readings_from_tables(spark: SparkSession, folder: str,
                                    load_time: _dt.datetime = ingest.DEFAULT_LOAD_TIME) -> DataFrame:
    """Reload earlier rejects into a copy of the tables; return the readings table."""
    work = _work_folder(spark, folder, "load_rejects", "weather_readings")
    backfill_from_rejects(spark, work, table_path(work, "still_rejected"), load_time)
    return read_table(spark, work, "weather_readings").select(*READING_COLUMNS)


def rebuilt_history_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the readings table rebuilt from all landed payloads; return it."""
    out = table_path(scratch_path(spark, "rebuilt"), "weather_readings")
    rebuild_history(spark, table_path(folder, "weather_raw"), out)
    return spark.read.parquet(out).drop("month")


def _archived(spark: SparkSession, folder: str, name: str, time_col: str, as_of, days: int) -> DataFrame:
    work = scratch_path(spark, "archive")
    archive_old_rows(spark, table_path(folder, name), f"{work}/archive", f"{work}/live", time_col, as_of, days)
    schema = read_table(spark, folder, name).schema
    if not path_exists(spark, f"{work}/archive"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{work}/archive").select(*schema.names)


def archived_readings_from_tables(spark: SparkSession, folder: str, as_of=ingest.DEFAULT_AS_OF,
                                  retention_days: int = 90) -> DataFrame:
    """Move old readings to an archive beside a new live table; return the archive."""
    return _archived(spark, folder, "weather_readings", "observed_at", as_of, retention_days)


def archived_payloads_from_tables(spark: SparkSession, folder: str, as_of=ingest.DEFAULT_AS_OF,
                                  retention_days: int = 90) -> DataFrame:
    """Move old landed payloads to an archive beside a new live table; return the archive."""
    return _archived(spark, folder, "weather_raw", "updated_at", as_of, retention_days)
