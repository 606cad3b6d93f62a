"""Hand-built rows at the boundaries of each report's rules."""

import datetime as dt
from decimal import Decimal

import pytest

from tempest.plans import logistics as L
from tempest.plans import reports as R
from tempest.schemas import DELAYS, TRIPS, WEATHER_READINGS

AS_OF = dt.date(2025, 12, 1)
T = dt.datetime(2025, 11, 28, 12, 0)
from tempest.plans import ingest


def readings(spark, rows):
    """Made-up readings for the tests. rows: dicts of fields; missing fields are NULL."""
    full = []
    for i, r in enumerate(rows):
        base = {f.name: None for f in WEATHER_READINGS.fields}
        base.update({"id": i + 1, "city": "Lagos", "observed_at": T, "ingested_at": T})
        base.update(r)
        for k in ("temp_c", "wind_speed_ms", "rain_1h_mm", "feels_like_c", "lat", "lon", "snow_1h_mm"):
            if base[k] is not None:
                base[k] = Decimal(str(base[k]))
        full.append(tuple(base[f.name] for f in WEATHER_READINGS.fields))
    return spark.createDataFrame(full, WEATHER_READINGS)


def test_daily_mean_skips_null_but_count_does_not(spark):
    df = readings(spark, [{"temp_c": 10, "id": 1}, {"temp_c": None, "id": 2, "observed_at": T + dt.timedelta(minutes=1)},
                          {"temp_c": 20, "id": 3, "observed_at": T + dt.timedelta(minutes=2)}])
    (row,) = R.daily_weather_trends(df, AS_OF).collect()
    assert row.avg_temp_c == 15 and row.reading_count == 3


def test_trailing_window_starts_at_midnight_and_has_no_end(spark):
    cutoff = dt.datetime(2025, 11, 24)
    df = readings(spark, [{"observed_at": cutoff, "wind_speed_ms": 12},
                          {"observed_at": cutoff - dt.timedelta(seconds=1), "wind_speed_ms": 12},
                          {"observed_at": dt.datetime(2026, 1, 5), "wind_speed_ms": 12}])
    got = sorted(r.observed_at for r in R.wind_alerts(df, AS_OF).collect())
    assert got == [cutoff, dt.datetime(2026, 1, 5)]


def test_condition_share_rounds_half_away_from_zero(spark):
    rows = [{"condition_main": "Rain" if i == 0 else "Clear", "observed_at": T + dt.timedelta(minutes=i)}
            for i in range(32)]
    got = {r.condition_main: r.percentage for r in R.condition_frequency(readings(spark, rows), AS_OF).collect()}
    assert got == {"Rain": Decimal("3.13"), "Clear": Decimal("96.88")}
    three = [{"condition_main": c, "observed_at": T + dt.timedelta(minutes=i)} for i, c in enumerate("abc")]
    assert {r.percentage for r in R.condition_frequency(readings(spark, three), AS_OF).collect()} == \
        {Decimal("33.33")}


@pytest.mark.parametrize("fn,field,values,expected", [
    (R.wind_alerts, "wind_speed_ms", [9.99, 10, 15, None], ["High", "Severe"]),
    (R.rain_alerts, "rain_1h_mm", [0, 0.01, 5, 10], ["Light Rain", "Moderate Rain", "Heavy Rain"]),
    (R.temperature_alerts, "temp_c", [-3, 5, 5.01, 30, 35],
     ["Very Cold", "Very Cold", "Very Hot", "Extreme Heat"]),
    (R.visibility_alerts, "visibility_m", [199, 200, 1000, None], ["Severe - Dense Fog", "Poor - Fog/Mist"]),
])
def test_alert_thresholds(spark, fn, field, values, expected):
    rows = [{field: v, "observed_at": T + dt.timedelta(minutes=i)} for i, v in enumerate(values)]
    out = fn(readings(spark, rows), AS_OF).collect()
    label = out[0].__fields__[-1] if out else None
    got = [r[label] for r in sorted(out, key=lambda r: r.observed_at)]
    assert got == expected


def test_extremes_as_computed_and_as_intended(spark):
    one = {"wind_speed_ms": 12, "rain_1h_mm": 6}
    assert R.repeated_extremes(readings(spark, [one]), AS_OF).count() == 0
    twice = readings(spark, [dict(one, city=None, id=1), dict(one, city=None, id=2)])
    (row,) = R.repeated_extremes(twice, AS_OF).collect()
    assert row.risk_factors == ["High Wind", "High Wind"]
    (row,) = R.combined_extremes(readings(spark, [one]), AS_OF).collect()
    assert row.risk_factors == ["High Wind", "Heavy Rain"]


def test_snapshot_keeps_a_city_with_old_readings_and_null_city(spark):
    df = readings(spark, [{"city": "Old", "observed_at": dt.datetime(2024, 11, 1), "temp_c": 1},
                          {"city": None, "observed_at": T, "temp_c": 2, "id": 7},
                          {"city": None, "observed_at": T, "temp_c": 3, "id": 9},
                          {"city": None, "observed_at": None, "temp_c": 4, "id": 11}])
    got = {r.city: r.temp_c for r in R.current_weather_snapshot(df).collect()}
    assert got == {"Old": Decimal("1.000000"), None: Decimal("3.000000")}


def trips(spark, rows):
    cols = [f.name for f in TRIPS.fields]
    full = []
    for r in rows:
        base = dict.fromkeys(cols)
        base.update(r)
        full.append(tuple(base[c] for c in cols))
    return spark.createDataFrame(full, TRIPS)


def test_unmatched_origin_is_normal_weather(spark):
    t = trips(spark, [{"trip_id": 1, "origin_city": "Depot 9", "departure_time": T},
                      {"trip_id": 2, "origin_city": "Lagos", "departure_time": T}])
    r = readings(spark, [{"observed_at": T - dt.timedelta(days=90), "rain_1h_mm": 7}])
    got = {row.trip_id: (row.departure_rain, row.weather_risk_level)
           for row in L.trip_departure_weather(t, r, AS_OF).collect()}
    assert got == {1: (None, "Normal Weather"), 2: (Decimal("7.000000"), "Adverse Weather")}


def test_delayed_trip_once_per_delay_with_measured_minutes(spark):
    arrive = T + dt.timedelta(hours=2)
    t = trips(spark, [{"trip_id": 1, "origin_city": "Lagos", "departure_time": T, "arrival_time": arrive,
                       "actual_arrival_time": arrive + dt.timedelta(seconds=90)},
                      {"trip_id": 2, "origin_city": "Lagos", "departure_time": T, "arrival_time": arrive,
                       "actual_arrival_time": arrive},
                      {"trip_id": 3, "origin_city": "Lagos", "departure_time": T, "arrival_time": arrive}])
    d = spark.createDataFrame([(1, 1, 500, "weather", T), (2, 1, 7, "traffic", T), (3, 2, 9, "x", T),
                               (4, 3, 9, "x", T)], DELAYS)
    r = readings(spark, [{"observed_at": T + dt.timedelta(minutes=50), "visibility_m": 800}])
    got = L.delayed_trip_weather(t, d, r, AS_OF).collect()
    assert sorted(row.delay_reason for row in got) == ["traffic", "weather"]
    assert {row.delay_minutes for row in got} == {1.5}
    assert {row.extreme_weather_present for row in got} == {True}


def test_broken_payloads_get_one_reason_each(spark):
    # Made-up bodies, damaged on purpose.
    good = '{"name": "Lagos", "dt": 1761998400, "main": {"pressure": 1000}}'
    bodies = {
        "good": (good, None),
        "spaces": ("  " + good + "\n", None),
        "tail": (good + " xyz", "bad_json"),
        "two": (good + good, "bad_json"),
        "list": (good + ", " + good, "bad_json"),
        "early": ('{"name": "Lagos", "dt": -99999999999999}', "bad_type"),
        "early, no city": ('{"dt": -99999999999999}', "missing_city"),
        "closed early": ('{"name":"Lagos","dt":1700000000}] x}', "bad_json"),
        "large fraction": ('{"name": "Lagos", "dt": 99999999999999.5}', "missing_time"),
        "huge": ('{"name": "Lagos", "dt": 99999999999999999999999}', "bad_time"),
        "fraction": ('{"name": "Lagos", "dt": 1.5}', "missing_time"),
        "nan": (good.replace("1000", '"NaN"'), "bad_type"),
        "infinite": (good.replace("1000", '"Infinity"'), "bad_type"),
        "large": (good.replace("1000", "99999999999"), "out_of_range"),
    }
    raw = spark.createDataFrame([(k, v[0]) for k, v in bodies.items()], "doc_id string, raw_json string")
    got = {r.doc_id: r.reject_reason for r in ingest.with_parsed(raw).select("doc_id", "reject_reason").collect()}
    assert got == {k: v[1] for k, v in bodies.items()}
