import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from tempest.plans import models as Mo
from tempest.sources.tables import read_table


def _held_out(spark, folder):
    trips = read_table(spark, folder, "trips")
    readings = read_table(spark, folder, "weather_readings")
    feats = Mo.trip_features(trips, readings)
    cut = F.lit(Mo.DEFAULT_SPLIT).cast("timestamp_ntz")
    test = feats.where(F.col("departure_time") >= cut).select("trip_id", "label", "late_minutes").toPandas()
    train = feats.where(F.col("departure_time") < cut).select("late_minutes").toPandas()
    return trips, readings, test, train


def _auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.rank()
    pos = labels == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_late_trip_model_ranks_better_than_chance(spark, sf_small):
    trips, readings, test, _ = _held_out(spark, sf_small)
    scored = Mo.late_trip_model(trips, readings).toPandas()
    assert len(scored) == len(test) and scored.trip_id.is_unique
    assert scored.late_probability.between(0, 1).all()
    m = test.merge(scored, on="trip_id")
    assert _auc(m.late_probability, m.label) >= 0.5
    again = Mo.late_trip_model(trips, readings).toPandas()
    assert again.sort_values("trip_id").late_probability.tolist() == \
        scored.sort_values("trip_id").late_probability.tolist()


def test_lateness_regression_beats_training_median(spark, sf_small):
    trips, readings, test, train = _held_out(spark, sf_small)
    pred = Mo.lateness_regression_model(trips, readings).toPandas()
    assert len(pred) == len(test) and pred.predicted_late_minutes.notna().all()
    m = test.merge(pred, on="trip_id")
    baseline = (m.late_minutes - train.late_minutes.median()).abs().mean()
    assert (m.late_minutes - m.predicted_late_minutes).abs().mean() <= baseline + 1e-9


def test_forecast_one_row_per_city_an_hour_ahead(spark, sf_small):
    readings = read_table(spark, sf_small, "weather_readings")
    out = Mo.next_hour_temperature_forecast(readings).toPandas()
    cities = readings.where("city is not null and temp_c is not null").select("city").distinct().count()
    assert len(out) == cities
    assert ((out.forecast_at - out.last_observed_at) == pd.Timedelta(hours=1)).all()
    assert out.forecast_temp_c.notna().all()


def test_forecast_beats_the_last_temperature(spark):
    def temperature(when):
        return 15 + when.day % 5 + 8 * math.sin(2 * math.pi * when.hour / 24)

    start = dt.datetime(2025, 10, 1)
    hours = [start + dt.timedelta(hours=h) for h in range(20 * 24)]
    rows = (spark.createDataFrame([(i, "Lagos", t, temperature(t)) for i, t in enumerate(hours)],
                                  "id long, city string, observed_at timestamp_ntz, temp_c double")
            .withColumn("temp_c", F.col("temp_c").cast("decimal(18,6)")))
    for hour in (2, 9, 16):
        last = dt.datetime(2025, 10, 18, hour)
        made = Mo.next_hour_temperature_forecast(rows.where(F.col("observed_at") <= F.lit(last))).first()
        actual = temperature(last + dt.timedelta(hours=1))
        assert made.last_observed_at == last
        assert abs(float(made.forecast_temp_c) - actual) < 0.5 * abs(temperature(last) - actual)
