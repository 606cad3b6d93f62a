"""Staging and loading: landed payloads to the typed readings table.

The load follows two opposite conflict rules on purpose:

* **staging** keeps the *last* version of each ``doc_id`` (greatest
  ``updated_at``, then greatest body), replacing the payload whole;
* **loading** keeps the *first* reading of each ``(city, observed_at)``:
  stored keys never change, and among new candidates for one key the
  earliest ``updated_at`` (then smallest ``doc_id``) wins.

Bodies that cannot become a reading are not allowed to fail the load: each
gets one reject reason and goes to a rejects table. Everything is a plain
DataFrame plan; the ``run_*`` jobs add the writes.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.functions.payload import (FIELD_NAMES, field_value, node, nodes_column,
                                      parse_payload, reject_reason, rounded_column, type_code,
                                      types_column, value_columns)
from tempest.functions.time import (DEFAULT_AS_OF, floor_time, ntz_literal, trailing_cutoff)
from tempest.operators.keyed import assign_ids, first_per_key, insert_if_absent, upsert_latest
from tempest.schemas import READING_COLUMNS
from tempest.sources.tables import read_table

# Load time used when a caller does not give one: the cut date of the shipped tables.
DEFAULT_LOAD_TIME = _dt.datetime(2025, 12, 1)
MAX_CITY_LENGTH = 50
RUN_MINUTES = 15
#: Payloads that one task stages, on average.
ROWS_PER_TASK = 100_000


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_raw")


def raw_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table with all versions of a document in one task, ready to be staged.

    Staging sorts whole payloads. The number of tasks follows the number of rows,
    so a task sorts no more of a larger table, however well its files are packed.
    """
    raw = _raw(spark, folder)
    tasks = raw.count() // ROWS_PER_TASK
    if tasks <= spark.sparkContext.defaultParallelism:
        return raw.repartition("doc_id")
    return raw.repartition(tasks, "doc_id")


# ---------------------------------------------------------------- staging

def stage_raw_latest(raw: DataFrame) -> DataFrame:
    """One staged document per ``doc_id``: the last version landed.

    Ties on ``updated_at`` go to the greater body in code-point order, so
    the result is independent of row order and exact repeats count once.
    Bodies pass through byte for byte, unparsed.
    """
    return upsert_latest(raw, ["doc_id"], ["updated_at", "raw_json"],
                         ["raw_json", "updated_at"])


def stage_raw_latest_from_tables(spark, folder):
    return stage_raw_latest(raw_by_document(spark, folder))


STAGE_RAW_LATEST_SQL = """
SELECT doc_id, arg_max(raw_json, (updated_at, raw_json)) AS raw_json, max(updated_at) AS updated_at
FROM weather_raw GROUP BY doc_id
"""


def with_parsed(docs: DataFrame, more: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Add the 17 flattened fields, ``_object`` and ``reject_reason``.

    ``more`` lists further fields as column, path and kind; they don't count for the reason.

    Built as stacked projections (body, then each field's node, then its
    type, then values and the reason) so every path lookup runs once per
    row. Types, rounded numbers and the reason go through array functions, which
    keeps each generated method small enough for the JVM to compile; it runs
    methods of more than 8,000 bytes in its interpreter.
    """
    parsed = (docs.withColumn("_v", parse_payload("raw_json"))
              .withColumn("_s", nodes_column(F.col("_v"))))
    typed = parsed.withColumn("_t", types_column(F.col("_s")))
    rounded = typed.withColumn("_r", rounded_column(F.col("_s"), F.col("_t")))
    valued = rounded.select("*", *value_columns(F.col("_s"), F.col("_t"), F.col("_r")), *[
        field_value(node(F.col("_v"), path), type_code(node(F.col("_v"), path)), kind).alias(name)
        for name, path, kind in more])
    return (valued.withColumn("reject_reason",
                              reject_reason(F.col("_v"), F.col("_s"), F.col("_t"), F.col("_r")))
            .withColumn("_object", F.col("_v").isNotNull())
            .drop("_v", "_s", "_t", "_r"))


def keep_rows(df: DataFrame, condition) -> DataFrame:
    """Rows where ``condition`` holds, without a Filter operator.

    A filter on the reject reason would be pushed below the projections that
    compute it, inlining the whole payload parse into one predicate that is
    too large to compile. Exploding a zero-or-one element array selects the
    same rows and leaves the projections where they are.
    """
    return (df.withColumn("_keep", F.explode(F.when(condition, F.array(F.lit(True)))))
            .drop("_keep"))


def flatten_payloads(raw: DataFrame) -> DataFrame:
    """Each landed body that is a JSON object, as the 17 typed reading fields."""
    return (keep_rows(with_parsed(raw), F.col("_object"))
            .select("doc_id", "updated_at", *FIELD_NAMES))


def flatten_payloads_from_tables(spark, folder):
    return flatten_payloads(_raw(spark, folder))


def reject_invalid_payloads(raw: DataFrame) -> DataFrame:
    """Staged documents that cannot become a reading, each with its first reason."""
    return (keep_rows(with_parsed(stage_raw_latest(raw)), F.col("reject_reason").isNotNull())
            .select("doc_id", "updated_at", "raw_json", "reject_reason"))


def reject_invalid_payloads_from_tables(spark, folder):
    return reject_invalid_payloads(raw_by_document(spark, folder))


# ---------------------------------------------------------------- loading

def accepted_rows(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted documents of ``with_parsed`` output as reading rows.

    The city is cut to 50 characters; acceptance guarantees that anything
    beyond 50 characters is trailing spaces, so the cut never changes a
    name's visible text.
    """
    accepted = keep_rows(parsed, F.col("reject_reason").isNull())
    city = F.when(F.length("city") > MAX_CITY_LENGTH, F.substring("city", 1, MAX_CITY_LENGTH)) \
        .otherwise(F.col("city"))
    return accepted.withColumn("city", city).select("doc_id", "updated_at", *extra, *FIELD_NAMES)


def conform_readings(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): staged documents as typed reading rows, and the
    documents that cannot become one with their reject reason."""
    parsed = with_parsed(staged)
    rejected = (keep_rows(parsed, F.col("reject_reason").isNotNull())
                .select("doc_id", "updated_at", "raw_json", "reject_reason"))
    return accepted_rows(parsed), rejected


def load_candidates(staged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted staged documents as reading rows (see ``accepted_rows``)."""
    return accepted_rows(with_parsed(staged), extra)


def new_readings(stored: DataFrame, candidates: DataFrame, load_time, count_as: str | None = None) -> DataFrame:
    """Rows to append: one per candidate key not stored yet, without ids.

    The first candidate per key wins (earliest ``updated_at``, then smallest
    ``doc_id``); keys already stored are removed by an anti join. ``count_as``
    names a column for the number of candidates of the key.
    """
    keys = ["city", "observed_at"]
    first = first_per_key(candidates, keys, ["updated_at", "doc_id"],
                          ["updated_at", "doc_id", *[c for c in FIELD_NAMES if c not in keys]], count_as)
    stored_keys = stored.where(F.col("city").isNotNull() & F.col("observed_at").isNotNull())
    fresh = insert_if_absent(stored_keys, first, keys)
    return fresh.withColumn("ingested_at", ntz_literal(load_time))


def next_id(stored: DataFrame) -> int:
    """The greatest stored id (0 for an empty table): one number to the driver."""
    value = stored.agg(F.max("id")).first()[0]
    return int(value or 0)


def with_new_ids(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Number new rows after the greatest stored id, deterministically."""
    return assign_ids(fresh, next_id(stored), floor_time("observed_at", 3600),
                      ["observed_at", "city"]).select(*READING_COLUMNS)


def load_readings(stored: DataFrame, raw: DataFrame, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """The readings table after loading the staged payloads: stored rows
    unchanged, plus one new row per new key."""
    fresh = new_readings(stored, load_candidates(stage_raw_latest(raw)), load_time)
    return stored.select(*READING_COLUMNS).unionByName(with_new_ids(stored, fresh))


def load_readings_from_tables(spark, folder, load_time=DEFAULT_LOAD_TIME):
    return load_readings(read_table(spark, folder, "weather_readings"), raw_by_document(spark, folder), load_time)


def replay_raw_history_from_tables(spark, folder, load_time=DEFAULT_LOAD_TIME):
    """Reprocess all staged history: gaps are filled, nothing is duplicated.

    The same plan as a load over the whole raw table; replaying its output
    again adds no rows, whatever the load time.
    """
    return load_readings_from_tables(spark, folder, load_time)


def load_run_report(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Row accounting of one load: every staged document is counted once, as
    rejected, inserted, already present or superseded."""
    return report_from_parsed(stored, with_parsed(stage_raw_latest(raw)))


def report_from_parsed(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """``load_run_report`` over staged documents already run through ``with_parsed``.

    Documents are first counted per key, the rejected ones as one more key, so
    that each is parsed once and only counts meet the stored keys.
    """
    keys = ["city", "observed_at"]
    taken = F.col("reject_reason").isNull()
    marked = keep_rows(staged.select(
        taken.alias("_taken"), F.when(taken, F.substring("city", 1, MAX_CITY_LENGTH)).alias("city"),
        F.when(taken, F.col("observed_at")).alias("observed_at")), F.lit(True))
    stored_keys = (stored.where(F.col("city").isNotNull() & F.col("observed_at").isNotNull())
                   .select(*keys).distinct().withColumn("_stored", F.lit(True)))
    per_key = (marked.groupBy("_taken", *keys).agg(F.count(F.lit(1)).alias("_docs"))
               .join(stored_keys, keys, "left"))
    docs, new = F.col("_docs"), F.col("_taken") & F.col("_stored").isNull()
    counts = {"documents_scanned": docs, "rejected": F.when(~F.col("_taken"), docs), "inserted": F.when(new, 1),
              "already_present": F.when(F.col("_stored"), docs), "superseded": F.when(new, docs - 1)}
    return per_key.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in counts.items()])


def load_run_report_from_tables(spark, folder):
    return load_run_report(read_table(spark, folder, "weather_readings"), raw_by_document(spark, folder))


# ---------------------------------------------------------------- history rebuild

def batchwise_history_rebuild(raw: DataFrame, run_minutes: int = RUN_MINUTES) -> DataFrame:
    """The readings table the scheduled loads would have built from empty.

    Landed rows fall into runs by ``updated_at`` floored to ``run_minutes``.
    Replaying the runs one by one is not needed: in run ``r`` a document is
    considered exactly when it landed a row in ``r``, with its best version
    within ``r``; a key is fixed by the first run holding an accepted
    document for it, and within that run by the earliest ``updated_at``,
    then the smallest ``doc_id``. So the whole history reduces to two
    grouped aggregates, and ``ingested_at`` is the end of the fixing run.
    """
    run_start = floor_time("updated_at", run_minutes * 60)
    per_run = upsert_latest(raw.withColumn("_run", run_start), ["doc_id", "_run"],
                            ["updated_at", "raw_json"], ["raw_json", "updated_at"])
    candidates = load_candidates(per_run, extra=("_run",))
    keys = ["city", "observed_at"]
    first = first_per_key(candidates, keys, ["_run", "updated_at", "doc_id"],
                          ["_run", *[c for c in FIELD_NAMES if c not in keys]])
    rebuilt = first.withColumn("ingested_at",
                               F.col("_run") + F.expr(f"INTERVAL {run_minutes} MINUTES")).drop("_run")
    with_ids = assign_ids(rebuilt, 0, floor_time("observed_at", 3600), ["observed_at", "city"])
    return with_ids.select("id", "city", "country", "observed_at", "temp_c", "feels_like_c",
                           "humidity_pct", "wind_speed_ms", "visibility_m", "rain_1h_mm",
                           "condition_main", "condition_description", "ingested_at")


def batchwise_history_rebuild_from_tables(spark, folder):
    return batchwise_history_rebuild(_raw(spark, folder))


# ---------------------------------------------------------------- retention

def split_by_age(df: DataFrame, time_col: str, as_of, retention_days: int):
    """(archived, kept): rows older than midnight ``retention_days`` before
    ``as_of``, and all others (a NULL time stays)."""
    cutoff = trailing_cutoff(as_of, retention_days)
    old = F.col(time_col) < cutoff
    return df.where(old), df.where(~old | F.col(time_col).isNull())


def readings_retention_archive(readings: DataFrame, as_of=DEFAULT_AS_OF,
                               retention_days: int = 90) -> DataFrame:
    """Readings older than the retention period: the rows to archive."""
    archived, _ = split_by_age(readings, "observed_at", as_of, retention_days)
    return archived.select("id", "city", "country", "observed_at", "temp_c", "feels_like_c",
                           "pressure_hpa", "humidity_pct", "wind_speed_ms", "wind_deg", "cloud_pct",
                           "visibility_m", "rain_1h_mm", "snow_1h_mm", "condition_main",
                           "condition_description", "ingested_at")


def readings_retention_archive_from_tables(spark, folder, as_of=DEFAULT_AS_OF, retention_days=90):
    return readings_retention_archive(read_table(spark, folder, "weather_readings"), as_of,
                                      retention_days)


def raw_retention_archive(raw: DataFrame, as_of=DEFAULT_AS_OF, retention_days: int = 90) -> DataFrame:
    """Landed payloads older than the retention period: the rows to move to cold storage."""
    archived, _ = split_by_age(raw, "updated_at", as_of, retention_days)
    return archived.select("doc_id", "raw_json", "updated_at")


def raw_retention_archive_from_tables(spark, folder, as_of=DEFAULT_AS_OF, retention_days=90):
    return raw_retention_archive(_raw(spark, folder), as_of, retention_days)
