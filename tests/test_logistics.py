import pytest

from tempest.plans import logistics as L
from tests.oracle import assert_rank, assert_same, duck

CASES = [
    ("departure_weather_asof", L.departure_weather_asof_from_tables, L.DEPARTURE_WEATHER_ASOF_SQL),
    ("nearest_reading_within_hour", L.nearest_reading_within_hour_from_tables,
     L.NEAREST_READING_WITHIN_HOUR_SQL),
    ("trips_with_delays", L.trips_with_delays_from_tables, L.TRIPS_WITH_DELAYS_SQL),
    ("late_trips", L.late_trips_from_tables, L.LATE_TRIPS_SQL),
    ("trip_departure_weather", L.trip_departure_weather_from_tables, L.TRIP_DEPARTURE_WEATHER_SQL),
    ("delayed_trip_weather", L.delayed_trip_weather_from_tables, L.DELAYED_TRIP_WEATHER_SQL),
    ("destination_arrival_weather", L.destination_arrival_weather_from_tables,
     L.DESTINATION_ARRIVAL_WEATHER_SQL),
    ("route_weather_risk", L.route_weather_risk_from_tables, L.ROUTE_WEATHER_RISK_SQL),
    ("driver_adverse_exposure", L.driver_adverse_exposure_from_tables, L.DRIVER_ADVERSE_EXPOSURE_SQL),
    ("late_rate_by_condition", L.late_rate_by_condition_from_tables, L.LATE_RATE_BY_CONDITION_SQL),
    ("delay_reason_by_weather", L.delay_reason_by_weather_from_tables, L.DELAY_REASON_BY_WEATHER_SQL),
    ("trip_weather_coverage", L.trip_weather_coverage_from_tables, L.TRIP_WEATHER_COVERAGE_SQL),
    ("delay_weather_correlation", L.delay_weather_correlation_from_tables,
     L.DELAY_WEATHER_CORRELATION_SQL),
    ("departure_risk_score", L.departure_risk_score_from_tables, L.DEPARTURE_RISK_SCORE_SQL),
    ("weather_adjusted_eta", L.weather_adjusted_eta_from_tables, L.WEATHER_ADJUSTED_ETA_SQL),
    ("route_risk_trend", L.route_risk_trend_from_tables, L.ROUTE_RISK_TREND_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_trip_query_matches_sql(spark, sf_small, name, fn, sql):
    assert_same(fn(spark, sf_small), duck(sf_small, sql))


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_trip_query_matches_sql_on_odd_rows(spark, data_root, name, fn, sql):
    folder = f"{data_root}/odd"
    assert_same(fn(spark, folder), duck(folder, sql))


def test_lateness_quantiles_are_close_in_rank(spark, sf_small):
    exact = duck(sf_small, """
        SELECT origin_city, destination_city, list((epoch_us(actual_arrival_time) - epoch_us(arrival_time)) / 6e7) AS late
        FROM trips WHERE actual_arrival_time IS NOT NULL AND origin_city IS NOT NULL AND destination_city IS NOT NULL
        GROUP BY 1, 2""").set_index(["origin_city", "destination_city"]).late
    got = L.delay_quantiles_approx_from_tables(spark, sf_small).collect()
    assert len(got) == len(exact)
    for row in got:
        late = exact[row.origin_city, row.destination_city]
        assert row.trips == len(late)
        assert_rank(late, row.p50_late_minutes, 0.5)
        assert_rank(late, row.p95_late_minutes, 0.95)
