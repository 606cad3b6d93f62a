import datetime as dt

import pytest

from tempest.plans import monitoring as M
from tempest.schemas import WEATHER_RAW
from tests.oracle import assert_same, duck

CASES = [
    ("data_freshness_per_city", M.data_freshness_per_city_from_tables, M.DATA_FRESHNESS_PER_CITY_SQL),
    ("ingestion_lag_stats", M.ingestion_lag_stats_from_tables, M.INGESTION_LAG_STATS_SQL),
    ("readings_quality_profile", M.readings_quality_profile_from_tables, M.READINGS_QUALITY_PROFILE_SQL),
    ("readings_gap_detection", M.readings_gap_detection_from_tables, M.READINGS_GAP_DETECTION_SQL),
    ("adverse_weather_episodes", M.adverse_weather_episodes_from_tables, M.ADVERSE_WEATHER_EPISODES_SQL),
    ("duplicate_payload_audit", M.duplicate_payload_audit_from_tables, M.DUPLICATE_PAYLOAD_AUDIT_SQL),
    ("city_config_check", M.city_config_check_from_tables, M.CITY_CONFIG_CHECK_SQL),
    ("trip_records_audit", M.trip_records_audit_from_tables, M.TRIP_RECORDS_AUDIT_SQL),
    ("delay_records_audit", M.delay_records_audit_from_tables, M.DELAY_RECORDS_AUDIT_SQL),
    ("city_name_reconciliation", M.city_name_reconciliation_from_tables, M.CITY_NAME_RECONCILIATION_SQL),
    ("city_name_dimension", M.city_name_dimension_from_tables, M.CITY_NAME_DIMENSION_SQL),
    ("ingestion_completeness", M.ingestion_completeness_from_tables, M.INGESTION_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_monitor_matches_sql(spark, sf_small, name, fn, sql):
    assert_same(fn(spark, sf_small), duck(sf_small, sql))


@pytest.mark.parametrize("name,fn,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_monitor_matches_sql_on_odd_rows(spark, data_root, name, fn, sql):
    folder = f"{data_root}/odd"
    assert_same(fn(spark, folder), duck(folder, sql))


T0 = dt.datetime(2025, 11, 2, 10, 0)


def test_fetch_error_kinds(spark):
    # Made-up service responses: an HTML error page, a 404 as a number,
    # a 429 as a string, a good body and a body without cod.
    rows = [("Lagos_", "<html>502 Bad Gateway</html>", T0),
            ("Lagos_", '{"cod": 404, "message": "city not found"}', T0),
            ("Lagos_", '{"cod": "429", "message": "too many"}', T0),
            ("Lagos_1", '{"cod": 200, "dt": 1, "name": "Lagos"}', T0),
            ("Lagos_2", '{"dt": 2, "name": "Lagos"}', T0)]
    got = M.fetch_error_summary(spark.createDataFrame(rows, WEATHER_RAW)).collect()
    assert sorted((r.requested_name, r.error_kind, r.error_rows) for r in got) == \
        [("Lagos", "404", 1), ("Lagos", "429", 1), ("Lagos", "not_json", 1)]


def test_payload_field_profile_types(spark):
    rows = [("a_1", '{"name": "A", "dt": 1, "main": null, "rain": {"1h": null}, "weather": []}', T0),
            ("b_1", '{"name": 5, "dt": "x", "main": {"temp": true}, "weather": [{"main": {}}]}', T0),
            ("c_1", "not json", T0)]
    got = {(r.field, r.value_type): r.rows
           for r in M.payload_field_profile(spark.createDataFrame(rows, WEATHER_RAW)).collect()}
    assert got[("name", "string")] == 1 and got[("name", "number")] == 1
    assert got[("dt", "number")] == 1 and got[("dt", "string")] == 1
    assert got[("main.temp", "absent")] == 1 and got[("main.temp", "boolean")] == 1
    assert got[("rain.1h", "null")] == 1 and got[("rain.1h", "absent")] == 1
    assert got[("weather[0].main", "object")] == 1
    per_field = {}
    for (field, _), n in got.items():
        per_field[field] = per_field.get(field, 0) + n
    assert set(per_field.values()) == {2}


def test_distinct_documents_close_to_exact(spark, sf_small):
    from pyspark.sql import functions as F
    from tempest.functions.payload import requested_name
    from tempest.sources.tables import read_table
    raw = read_table(spark, sf_small, "weather_raw")
    exact = (raw.groupBy(requested_name().alias("requested_name"), F.to_date("updated_at").alias("date"))
             .agg(F.countDistinct("doc_id").alias("exact")))
    got = M.distinct_documents_daily_approx(raw).join(exact, ["requested_name", "date"])
    rows = got.collect()
    close = sum(1 for r in rows if abs(r.approx_documents - r.exact) <= 0.05 * r.exact)
    assert close >= 0.95 * len(rows)
    assert all(1 <= r.approx_documents <= r.landed_rows for r in rows)


@pytest.mark.parametrize("name,fn,sql", CASES[6:], ids=[c[0] for c in CASES[6:]])
def test_audit_matches_sql_on_odd_rows(spark, data_root, name, fn, sql):
    folder = f"{data_root}/odd"
    assert_same(fn(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("query", [M.payload_field_profile, M.fetch_error_summary,
                                   lambda raw: M._answered_names(raw).distinct()])
def test_each_body_is_parsed_once(spark, query):
    plan = query(spark.createDataFrame([], WEATHER_RAW))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("parse_json" in line or "parseJson" in line for line in plan.splitlines()) == 1
