import datetime as dt
import json

import pytest

from tempest.plans import impact, ingest, logistics
from tempest.schemas import TRIPS, WEATHER_RAW, WEATHER_READINGS
from tempest.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    (impact.weather_lateness_cost_from_tables, impact.WEATHER_LATENESS_COST_SQL),
    (impact.trip_weather_exposure_from_tables, impact.TRIP_WEATHER_EXPOSURE_SQL),
]
NOON = dt.datetime(2025, 11, 1, 12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=["lateness_cost", "exposure"])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    assert_same(query(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}", sql))


def test_restatement_equals_the_joins_before_and_after_a_load(spark, sf_small):
    trips, stored, raw = [read_table(spark, sf_small, n) for n in ("trips", "weather_readings", "weather_raw")]
    found = {r.trip_id: (r.old_observed_at, r.new_observed_at)
             for r in impact.trip_weather_restatement(trips, stored, raw).collect()}
    before, after = [{r.trip_id: r.matched_observed_at
                      for r in logistics.departure_weather_asof(trips, readings).collect()}
                     for readings in (stored, ingest.load_readings(stored, raw))]
    assert found and found == {t: (before[t], after[t]) for t in after if before[t] != after[t]}


def _landed(spark, *temps):
    # Made-up service responses for one city and time, a later one for each temperature.
    return spark.createDataFrame(
        [("Lagos_1761998400", json.dumps({"name": "Lagos", "dt": 1761998400, "wind": {"speed": 12},
                                          "main": {"temp": temp}}), NOON + dt.timedelta(minutes=i))
         for i, temp in enumerate(temps)], WEATHER_RAW)


def test_new_reading_restates_only_later_departures(spark):
    stored = spark.createDataFrame([], WEATHER_READINGS)
    trips = spark.createDataFrame(
        [(i, city, None, NOON + dt.timedelta(minutes=m), None, None, None, None, None)
         for i, city, m in [(1, "Lagos", 5), (2, "Lagos", -5), (3, None, 5), (4, "Accra", 5)]], TRIPS)
    rows = impact.trip_weather_restatement(trips, stored, _landed(spark, 20)).collect()
    assert [(r.trip_id, r.old_observed_at, r.new_observed_at, r.old_risk_level, r.risk_changed)
            for r in rows] == [(1, None, NOON, "Normal Weather", True)]


def test_audit_names_the_fields_that_a_later_version_changed(spark):
    stored = ingest.load_readings(spark.createDataFrame([], WEATHER_READINGS), _landed(spark, 20))
    assert impact.outdated_readings_audit(stored, _landed(spark, 20)).isEmpty()
    row = impact.outdated_readings_audit(stored, _landed(spark, 20, 21.5)).first()
    assert (row.changed_fields, float(row.temp_change_c)) == (["temp_c"], 1.5)
    assert row.revised_at == NOON + dt.timedelta(minutes=1)
