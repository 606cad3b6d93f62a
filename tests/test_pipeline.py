import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from tempest.plans import ingest, pipeline
from tempest.schemas import LOAD_REJECTS, WEATHER_RAW, WEATHER_READINGS
from tempest.sources.tables import read_table


def _tmp(spark, name):
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex[:8]}"


def _body(temp):
    # A made-up service response for the tests.
    return json.dumps({"name": "Lagos", "dt": 1761998400, "main": {"temp": temp}})


def test_stage_into_counts_inserted_and_modified(spark):
    t0 = dt.datetime(2025, 11, 1, 12)
    path = _tmp(spark, "staged")
    first = spark.createDataFrame([("Lagos_1761998400", _body(1), t0), ("Accra_1761998400", _body(2), t0)],
                                  WEATHER_RAW)
    assert pipeline.stage_into(spark, path, first) == {"inserted": 2, "modified": 0}
    later = spark.createDataFrame([("Lagos_1761998400", _body(3), t0 + dt.timedelta(minutes=15)),
                                   ("Accra_1761998400", _body(0), t0 - dt.timedelta(hours=1)),
                                   ("Lome_1761998400", _body(4), t0)], WEATHER_RAW)
    assert pipeline.stage_into(spark, path, later) == {"inserted": 1, "modified": 1}
    staged = {r.doc_id: r.raw_json for r in pipeline.staged_view(spark, path).collect()}
    assert staged == {"Lagos_1761998400": _body(3), "Accra_1761998400": _body(2),
                      "Lome_1761998400": _body(4)}
    assert pipeline.stage_into(spark, path, later) == {"inserted": 0, "modified": 0}

    compacted = _tmp(spark, "compacted")
    pipeline.compact_staged(spark, path, compacted)
    assert {r.doc_id: r.raw_json for r in spark.read.parquet(compacted).collect()} == staged
    assert pipeline.stage_into(spark, compacted, later) == {"inserted": 0, "modified": 0}


def test_archive_moves_old_rows_once(spark, sf_tiny):
    table, archive = _tmp(spark, "live"), _tmp(spark, "archive")
    live_out, live_again = _tmp(spark, "live-1"), _tmp(spark, "live-2")
    source = read_table(spark, sf_tiny, "weather_readings")
    source.write.parquet(table)
    total = source.count()
    moved = pipeline.archive_old_rows(spark, table, archive, live_out, "observed_at", "2025-12-01", 90)
    assert moved > 0
    live = spark.read.parquet(live_out)
    assert live.count() + spark.read.parquet(archive).count() == total
    assert live.where(F.col("observed_at") < F.lit("2025-09-02").cast("timestamp_ntz")).count() == 0
    assert pipeline.archive_old_rows(spark, live_out, archive, live_again, "observed_at",
                                     "2025-12-01", 90) == 0
    assert spark.read.parquet(archive).count() == moved
    # a rerun of the same move does not archive the rows twice
    pipeline.archive_old_rows(spark, table, archive, _tmp(spark, "live-3"), "observed_at", "2025-12-01", 90)
    assert spark.read.parquet(archive).count() == moved


def test_archive_keeps_rows_that_arrive_after_a_move(spark, sf_tiny):
    table, archive, live = _tmp(spark, "live"), _tmp(spark, "archive"), _tmp(spark, "live-1")
    source = read_table(spark, sf_tiny, "weather_readings")
    source.write.parquet(table)
    pipeline.archive_old_rows(spark, table, archive, live, "observed_at", "2025-12-01", 90)
    late = source.orderBy("observed_at").limit(1).withColumn("id", F.lit(10 ** 9).cast("long"))
    late.union(late).write.mode("append").parquet(live)
    again = _tmp(spark, "live-2")
    assert pipeline.archive_old_rows(spark, live, archive, again, "observed_at", "2025-12-01", 90) == 2
    both = spark.read.parquet(archive).select(*source.columns).union(spark.read.parquet(again))
    assert both.exceptAll(source.union(late).union(late)).isEmpty()
    assert both.count() == source.count() + 2


def test_scheduled_run_twice_adds_nothing_the_second_time(spark, sf_tiny):
    folder = _tmp(spark, "run")
    for name in ("weather_raw", "weather_readings"):
        read_table(spark, sf_tiny, name).write.parquet(f"{folder}/{name}.parquet")
    from tempest.sources.fetch import replay_fetch
    run = dt.datetime(2025, 12, 1)
    landed = replay_fetch(read_table(spark, sf_tiny, "cities"), read_table(spark, sf_tiny, "weather_raw"),
                          run).checkpoint(eager=True)
    pipeline.scheduled_run(spark, folder, landed, run, retry_delay_seconds=0)
    after_first = read_table(spark, folder, "weather_readings").count()
    report = pipeline.scheduled_run(spark, folder, landed, run + dt.timedelta(minutes=15),
                                    retry_delay_seconds=0)
    assert report["inserted"] == 0
    assert read_table(spark, folder, "weather_readings").count() == after_first


def test_rebuild_history_writes_one_row_per_key(spark, sf_tiny):
    out = _tmp(spark, "rebuilt")
    n = pipeline.rebuild_history(spark, f"{sf_tiny}/weather_raw.parquet", out)
    table = spark.read.parquet(out)
    assert table.count() == n
    assert table.select("city", "observed_at").distinct().count() == n


def test_rejects_are_written_once(spark, sf_tiny):
    folder = _tmp(spark, "rejects")
    read_table(spark, sf_tiny, "weather_raw").write.parquet(f"{folder}/weather_raw.parquet")
    first = pipeline.load_folder(spark, folder, dt.datetime(2025, 12, 1))
    pipeline.load_folder(spark, folder, dt.datetime(2025, 12, 2), replay=True)
    assert spark.read.parquet(f"{folder}/rejects.parquet").count() == first["rejected"] > 0


def test_backfill_adds_new_keys_once_and_keeps_what_is_still_refused(spark):
    t0 = dt.datetime(2025, 11, 1, 12)
    folder = _tmp(spark, "backfill")
    good = json.dumps({"name": "Accra", "dt": 1761998400, "main": None})
    # Made-up rejects: a stored key, a new key listed twice, and a cut-off body.
    rejects = [("Lagos_1761998400", _body(9), t0, "old reason", t0), ("Accra_1761998400", good, t0, None, t0),
               ("Accra_1761998400", good, t0, None, t0 + dt.timedelta(hours=1)),
               ("Lome_1761998400", '{"name": "Lo', t0, "old reason", t0)]
    spark.createDataFrame(rejects, LOAD_REJECTS).write.parquet(f"{folder}/load_rejects.parquet")
    raw = spark.createDataFrame([("Lagos_1761998400", _body(1), t0)], WEATHER_RAW)
    stored = ingest.load_readings(spark.createDataFrame([], WEATHER_READINGS), raw)
    stored.write.parquet(f"{folder}/weather_readings.parquet")
    before = stored.collect()

    report = pipeline.backfill_from_rejects(spark, folder, f"{folder}/left", t0)
    assert report == {"documents_scanned": 3, "inserted": 1, "already_present": 1, "superseded": 0,
                      "still_rejected": 1}
    after = read_table(spark, folder, "weather_readings").collect()
    assert len(after) == 2 and before[0] in after and {r.city for r in after} == {"Lagos", "Accra"}
    left = spark.read.parquet(f"{folder}/left").collect()
    assert [r.doc_id for r in left] == ["Lome_1761998400"] and left[0].reject_reason != "old reason"
    assert pipeline.backfill_from_rejects(spark, folder, f"{folder}/left-2", t0)["inserted"] == 0


def test_a_load_reads_only_what_no_load_has_finished(spark):
    t0 = dt.datetime(2025, 11, 1, 12)
    folder = _tmp(spark, "increments of a table")
    path = f"{folder}/weather_raw.parquet"

    def land(name, when):
        body = _body(1).replace("Lagos", name)
        spark.createDataFrame([(f"{name}_1761998400", body, when)], WEATHER_RAW).write.mode("append").parquet(path)

    land("Lagos", t0)
    assert pipeline.load_folder(spark, folder, t0)["inserted"] == 1
    assert pipeline.load_folder(spark, folder, t0)["documents_scanned"] == 0
    # A row that lands later counts as new, however old its time is.
    land("Accra", t0 - dt.timedelta(days=90))
    report = pipeline.load_folder(spark, folder, t0)
    assert (report["documents_scanned"], report["inserted"]) == (1, 1)
    assert pipeline.load_folder(spark, folder, t0, replay=True)["already_present"] == 2
    assert read_table(spark, folder, "weather_readings").count() == 2


def test_a_broken_load_is_taken_up_again(spark, monkeypatch):
    t0 = dt.datetime(2025, 11, 1, 12)
    folder = _tmp(spark, "broken")
    spark.createDataFrame([("Lagos_1761998400", _body(1), t0), ("Lome_1", "{", t0)], WEATHER_RAW) \
        .write.parquet(f"{folder}/weather_raw.parquet")
    log = pipeline._log_rejects
    monkeypatch.setattr(pipeline, "_log_rejects", lambda *_: 1 / 0)
    with pytest.raises(Exception):
        pipeline.load_folder(spark, folder, t0)
    monkeypatch.setattr(pipeline, "_log_rejects", log)
    # the reading was appended before the load broke; its document is read again and found present
    assert pipeline.load_folder(spark, folder, t0) == {
        "documents_scanned": 2, "rejected": 1, "inserted": 0, "already_present": 1, "superseded": 0}
    assert pipeline.load_folder(spark, folder, t0)["documents_scanned"] == 0


def test_counts_of_a_load_equal_the_report(spark, sf_tiny):
    folder = _tmp(spark, "counts")
    for name in ("weather_raw", "weather_readings"):
        read_table(spark, sf_tiny, name).write.parquet(f"{folder}/{name}.parquet")
    expected = ingest.load_run_report_from_tables(spark, sf_tiny).first().asDict()
    assert pipeline.load_folder(spark, folder, dt.datetime(2025, 12, 1)) == expected


def test_a_bucketed_table_loads_without_moving_stored_readings(spark, sf_tiny, monkeypatch):
    stored, raw = read_table(spark, sf_tiny, "weather_readings"), read_table(spark, sf_tiny, "weather_raw")
    name = f"readings_{uuid.uuid4().hex[:8]}"
    pipeline.create_readings_table(stored, name, 8)
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        candidates = ingest.load_candidates(ingest.stage_raw_latest(raw))
        plan = ingest.new_readings(spark.table(name), candidates, dt.datetime(2025, 12, 1)) \
            ._jdf.queryExecution().executedPlan().toString()
        side = plan[plan.index("LeftAnti"):]
        scan = [line for line in side.splitlines() if "FileScan" in line and "Bucketed: true" in line]
        assert len(scan) == 1
        above = side[:side.index(scan[0])].splitlines()
        depth = lambda line: len(line) - len(line.lstrip(" :+-*"))
        branch = next(i for i in range(len(above) - 1, -1, -1) if depth(above[i]) <= depth(above[1]))
        assert not any("Exchange" in line for line in above[branch:])
        pipeline.load_readings_table(raw, name, dt.datetime(2025, 12, 1), _tmp(spark, "rejects"))
        again = pipeline.load_readings_table(raw, name, dt.datetime(2025, 12, 2), _tmp(spark, "rejects"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    columns = [c for c in ingest.READING_COLUMNS if c != "id"]
    expected = ingest.load_readings(stored, raw, dt.datetime(2025, 12, 1)).select(*columns)
    got = spark.table(name).select(*columns)
    assert again["inserted"] == 0 and got.exceptAll(expected).isEmpty() and got.count() == expected.count()
