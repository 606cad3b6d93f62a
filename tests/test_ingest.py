import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from tempest.plans import ingest as I
from tempest.schemas import WEATHER_RAW, WEATHER_READINGS
from tests.oracle import assert_same, duck

T0 = dt.datetime(2025, 11, 1, 12, 0, 0)


def body(**kw):
    # A made-up service response for the tests; ``...`` removes a key.
    base = {"name": "Lagos", "dt": 1761998400, "sys": {"country": "NG"},
            "coord": {"lat": 6.45, "lon": 3.4},
            "main": {"temp": 31.2, "feels_like": 36.05, "pressure": 1009, "humidity": 84},
            "wind": {"speed": 11.3, "deg": 220}, "clouds": {"all": 90}, "visibility": 800,
            "rain": {"1h": 6.5}, "weather": [{"main": "Rain", "description": "heavy rain"}]}
    for k, v in kw.items():
        if v is ...:
            base.pop(k, None)
        else:
            base[k] = v
    return json.dumps(base)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, WEATHER_RAW)


def empty_readings(spark):
    return spark.createDataFrame([], WEATHER_READINGS)


def test_stage_keeps_last_version_and_ties_to_greater_body(spark):
    rows = [("Lagos_1", body(visibility=1), T0), ("Lagos_1", body(visibility=2), T0 + dt.timedelta(1)),
            ("Accra_1", "b", T0), ("Accra_1", "a", T0), ("Accra_1", "a", T0)]
    got = {r.doc_id: r.raw_json for r in I.stage_raw_latest(raw_df(spark, rows)).collect()}
    assert got == {"Lagos_1": body(visibility=2), "Accra_1": "b"}


def test_stage_is_idempotent(spark, sf_tiny):
    staged = I.stage_raw_latest_from_tables(spark, sf_tiny)
    again = I.stage_raw_latest(staged)
    assert sorted(staged.collect()) == sorted(again.collect())


def test_stage_matches_sql(spark, sf_small):
    assert_same(I.stage_raw_latest_from_tables(spark, sf_small), duck(sf_small, I.STAGE_RAW_LATEST_SQL))


def flat_one(spark, text):
    rows = I.flatten_payloads(raw_df(spark, [("x_1", text, T0)])).collect()
    return rows[0] if rows else None


def test_flatten_minimal_payload_defaults_rain_and_snow(spark):
    r = flat_one(spark, json.dumps({"name": "Lagos", "dt": 4102444800}))
    assert r.city == "Lagos" and r.observed_at == dt.datetime(2100, 1, 1)
    assert float(r.rain_1h_mm) == 0 and float(r.snow_1h_mm) == 0
    assert r.temp_c is None and r.condition_main is None and r.visibility_m is None


@pytest.mark.parametrize("rain,expected", [(..., 0.0), ({}, 0.0), ({"3h": 9}, 0.0),
                                           ({"1h": None}, None), ({"1h": "2.5"}, 2.5), (None, 0.0)])
def test_flatten_rain_default_only_when_absent(spark, rain, expected):
    r = flat_one(spark, body(rain=rain))
    assert (None if r.rain_1h_mm is None else float(r.rain_1h_mm)) == expected


def test_flatten_rounding_and_types(spark):
    r = flat_one(spark, body(main={"temp": 1.23456789, "humidity": 12.5, "pressure": "1012",
                                   "feels_like": True}))
    assert float(r.temp_c) == 1.234568
    assert r.humidity_pct == 13 and r.pressure_hpa == 1012
    assert r.feels_like_c is None


def test_flatten_weather_array_first_item_or_null(spark):
    two = flat_one(spark, body(weather=[{"main": "A", "description": "a"}, {"main": "B"}]))
    assert two.condition_main == "A"
    assert flat_one(spark, body(weather=[])).condition_main is None
    assert flat_one(spark, body(weather=...)).condition_description is None


def test_flatten_skips_non_objects(spark):
    rows = [("a_1", "<html>502</html>", T0), ("b_1", '{"name": "x", "dt": 1', T0), ("c_1", "[1]", T0)]
    assert I.flatten_payloads(raw_df(spark, rows)).count() == 0


# Made-up payloads, each broken in one way for the test.
REJECT_CASES = [
    ("<html>bad gateway</html>", "bad_json"),
    (body(dt=...), "missing_time"),
    (body(dt="1761998400"), "missing_time"),
    (body(dt=1761998400000), "bad_time"),
    (body(name=...), "missing_city"),
    (body(name="   "), "missing_city"),
    (body(name="x" * 51), "city_too_long"),
    (body(sys={"country": "NIGERI"}), "country_too_long"),
    (body(main={"temp": 20, "pressure": 2 ** 31}), "out_of_range"),
    (body(main={"temp": "hot"}), "bad_type"),
    (body(name=5), "bad_type"),
    (body(visibility=True), "bad_type"),
]


@pytest.mark.parametrize("text,reason", REJECT_CASES)
def test_reject_reason(spark, text, reason):
    got = I.reject_invalid_payloads(raw_df(spark, [("x_1", text, T0)])).collect()
    assert [r.reject_reason for r in got] == [reason]


def test_accepted_payloads_give_no_reject(spark):
    rows = [("a_1", body(), T0), ("b_1", body(name="x" * 50 + "   "), T0),
            ("c_1", body(main={}, wind=None, weather=[]), T0)]
    assert I.reject_invalid_payloads(raw_df(spark, rows)).count() == 0


def test_load_cuts_trailing_spaces_and_keeps_first_write(spark):
    rows = [("A_1", body(name="x" * 50 + "  "), T0),
            ("B_1", body(name="Lagos", visibility=5), T0 + dt.timedelta(hours=1)),
            ("C_1", body(name="Lagos", visibility=7), T0)]
    out = I.load_readings(empty_readings(spark), raw_df(spark, rows), T0).collect()
    by_city = {r.city: r for r in out}
    assert set(by_city) == {"x" * 50, "Lagos"}
    assert by_city["Lagos"].visibility_m == 7
    assert len({r.id for r in out}) == 2


def test_load_never_changes_stored_rows_and_is_idempotent(spark, sf_tiny):
    from tempest.sources.tables import read_table
    stored = read_table(spark, sf_tiny, "weather_readings")
    raw = read_table(spark, sf_tiny, "weather_raw")
    first = I.load_readings(stored, raw, T0).cache()
    assert first.count() == stored.count() + first.where(F.col("ingested_at") == F.lit(T0)).count()
    assert stored.exceptAll(first).count() == 0
    assert first.exceptAll(stored).count() == first.count() - stored.count()
    again = I.load_readings(first, raw, dt.datetime(2026, 1, 1))
    assert again.count() == first.count()
    ids = first.select("id")
    assert ids.distinct().count() == ids.count()


def test_load_report_law(spark, sf_small):
    r = I.load_run_report_from_tables(spark, sf_small).first()
    assert r.documents_scanned == r.rejected + r.inserted + r.already_present + r.superseded
    staged = I.stage_raw_latest_from_tables(spark, sf_small).count()
    assert r.documents_scanned == staged
    loaded = I.load_readings_from_tables(spark, sf_small).count()
    from tempest.sources.tables import read_table
    assert loaded - read_table(spark, sf_small, "weather_readings").count() == r.inserted


def test_parser_is_small_enough_for_the_jvm_to_compile(spark, sf_tiny):
    plan = I.with_parsed(I._raw(spark, sf_tiny))._jdf.queryExecution().executedPlan()
    code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(plan)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000


def test_load_report_parses_each_document_once(spark, sf_tiny):
    plan = I.load_run_report_from_tables(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "parseJson" in line or "parse_json" in line]) == 1


def test_load_report_counts_each_fate(spark):
    rows = [("A_1", body(), T0), ("B_1", body(), T0), ("C_1", body(name="Accra"), T0), ("D_1", "{broken", T0),
            ("E_1", body(name="Accra"), T0), ("F_1", "[]", T0)]
    stored = I.load_readings(empty_readings(spark), raw_df(spark, rows[:1]), T0)
    assert tuple(I.load_run_report(stored, raw_df(spark, rows)).first()) == (6, 2, 1, 2, 1)
    assert tuple(I.load_run_report(stored, raw_df(spark, [])).first()) == (0, 0, 0, 0, 0)


def test_larger_raw_tables_are_staged_in_more_tasks(spark, sf_tiny, monkeypatch):
    rows = I._raw(spark, sf_tiny).count()
    monkeypatch.setattr(I, "ROWS_PER_TASK", rows // 20)
    assert I.raw_by_document(spark, sf_tiny).rdd.getNumPartitions() >= 20


def test_batchwise_rebuild_first_run_fixes_values(spark):
    run1 = dt.datetime(2025, 11, 1, 12, 3)
    run2 = dt.datetime(2025, 11, 1, 12, 20)
    rows = [("Lagos_1", body(visibility=1), run1), ("Lagos_1", body(visibility=2), run2),
            ("Lagos_2", body(dt=1761998400 + 900, visibility=3), run2)]
    out = sorted(I.batchwise_history_rebuild(raw_df(spark, rows)).collect(), key=lambda r: r.observed_at)
    assert [r.visibility_m for r in out] == [1, 3]
    assert out[0].ingested_at == dt.datetime(2025, 11, 1, 12, 15)
    assert out[1].ingested_at == dt.datetime(2025, 11, 1, 12, 30)


def test_batchwise_rebuild_keys_match_full_load(spark, sf_small):
    from tempest.sources.tables import read_table
    raw = read_table(spark, sf_small, "weather_raw")
    rebuilt = I.batchwise_history_rebuild(raw).select("city", "observed_at")
    full = I.new_readings(empty_readings(spark), I.load_candidates(I.stage_raw_latest(raw)), T0)
    assert sorted(rebuilt.collect()) == sorted(full.select("city", "observed_at").collect())


def test_retention_split_is_a_partition(spark, sf_small):
    from tempest.sources.tables import read_table
    readings = read_table(spark, sf_small, "weather_readings")
    archived, kept = I.split_by_age(readings, "observed_at", "2025-12-01", 90)
    assert archived.count() + kept.count() == readings.count()
    again, _ = I.split_by_age(kept, "observed_at", "2025-12-01", 90)
    assert again.count() == 0
