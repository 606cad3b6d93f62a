import pytest

from tempest.plans import reports as R
from tests.oracle import assert_rank, assert_same, duck

CASES = [
    ("daily_weather_trends", R.daily_weather_trends_from_tables, R.DAILY_WEATHER_TRENDS_SQL),
    ("hourly_weather_profile", R.hourly_weather_profile_from_tables, R.HOURLY_WEATHER_PROFILE_SQL),
    ("condition_frequency", R.condition_frequency_from_tables, R.CONDITION_FREQUENCY_SQL),
    ("wind_alerts", R.wind_alerts_from_tables, R.WIND_ALERTS_SQL),
    ("rain_alerts", R.rain_alerts_from_tables, R.RAIN_ALERTS_SQL),
    ("temperature_alerts", R.temperature_alerts_from_tables, R.TEMPERATURE_ALERTS_SQL),
    ("visibility_alerts", R.visibility_alerts_from_tables, R.VISIBILITY_ALERTS_SQL),
    ("alerts_feed", R.alerts_feed_from_tables, R.ALERTS_FEED_SQL),
    ("daily_alert_counts", R.daily_alert_counts_from_tables, R.DAILY_ALERT_COUNTS_SQL),
    ("combined_extremes", R.combined_extremes_from_tables, R.COMBINED_EXTREMES_SQL),
    ("repeated_extremes", R.repeated_extremes_from_tables, R.REPEATED_EXTREMES_SQL),
    ("current_weather_snapshot", R.current_weather_snapshot_from_tables,
     R.CURRENT_WEATHER_SNAPSHOT_SQL),
    ("seven_day_comparison", R.seven_day_comparison_from_tables, R.SEVEN_DAY_COMPARISON_SQL),
    ("monthly_city_climate", R.monthly_city_climate_from_tables, R.MONTHLY_CITY_CLIMATE_SQL),
    ("temperature_anomalies", R.temperature_anomalies_from_tables, R.TEMPERATURE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_small, name, fn, sql):
    assert_same(fn(spark, sf_small), duck(sf_small, sql))


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, data_root, name, fn, sql):
    folder = f"{data_root}/odd"
    assert_same(fn(spark, folder), duck(folder, sql))


def test_month_partitioned_table_gives_same_report_and_prunes(spark, sf_small):
    import tempfile

    from pyspark.sql import functions as F

    from tempest.sources.tables import read_table
    folder = tempfile.mkdtemp(prefix="run-")
    (read_table(spark, sf_small, "weather_readings")
     .withColumn("month", F.trunc(F.to_date("observed_at"), "month"))
     .write.partitionBy("month").parquet(f"{folder}/weather_readings.parquet"))
    flat = R.daily_weather_trends_from_tables(spark, sf_small)
    parted = R.daily_weather_trends_from_tables(spark, folder)
    assert sorted(map(str, flat.collect())) == sorted(map(str, parted.collect()))
    plan = parted._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_temperature_quantiles_are_close_in_rank(spark, sf_small):
    exact = duck(sf_small, """SELECT city, list(CAST(temp_c AS DOUBLE)) AS t FROM weather_readings
                              WHERE city IS NOT NULL AND temp_c IS NOT NULL GROUP BY 1""").set_index("city").t
    got = R.temperature_quantiles_approx_from_tables(spark, sf_small).collect()
    assert len(got) == len(exact)
    for row in got:
        assert row.readings == len(exact[row.city])
        for found, q in ((row.p10_temp_c, 0.1), (row.p50_temp_c, 0.5), (row.p90_temp_c, 0.9)):
            assert_rank(exact[row.city], found, q)
