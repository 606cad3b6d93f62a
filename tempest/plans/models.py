"""Learned estimates for dispatch: late-arrival risk, expected lateness and a
next-hour temperature forecast.

Features come from the same joins the reports use (the as-of departure
reading), so training and scoring see identical inputs. Fitting runs on
Spark: target encodings and medians are grouped aggregates, the classifier
is Spark ML's distributed logistic regression.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.functions import hazards as H
from tempest.functions.time import minutes_between, ntz_literal
from tempest.operators.temporal import asof_join
from tempest.plans.logistics import WEATHER_COLUMNS
from tempest.sources.tables import read_table

# Trips departing before this instant train the models; later ones are scored.
DEFAULT_SPLIT = _dt.datetime(2025, 11, 1)


def trip_features(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Labelled trips with route, departure hour and as-of departure weather."""
    arrived = trips.where(F.col("actual_arrival_time").isNotNull()).select(
        "trip_id", "origin_city", "destination_city", "departure_time", "arrival_time",
        "actual_arrival_time")
    joined = asof_join(arrived, readings, ("origin_city", "departure_time"), ("city", "observed_at"),
                       WEATHER_COLUMNS, matched_as="dep_observed_at")
    hour = F.coalesce(F.hour("departure_time"), F.lit(0)).cast("double")
    return joined.select(
        "trip_id", "origin_city", "destination_city", "departure_time",
        # late only when the actual arrival is known to be after the planned one
        F.coalesce(F.col("actual_arrival_time") > F.col("arrival_time"), F.lit(False))
        .cast("double").alias("label"),
        minutes_between("arrival_time", "actual_arrival_time").alias("late_minutes"),
        F.sin(hour * (2 * math.pi / 24)).alias("hour_sin"),
        F.cos(hour * (2 * math.pi / 24)).alias("hour_cos"),
        F.coalesce(F.col("rain_1h_mm").cast("double"), F.lit(0.0)).alias("rain"),
        F.coalesce(F.col("wind_speed_ms").cast("double"), F.lit(0.0)).alias("wind"),
        (F.coalesce(F.col("visibility_m").cast("double"), F.lit(10000.0)) / 1000).alias("visibility_km"),
        F.coalesce(F.col("temp_c").cast("double"), F.lit(15.0)).alias("temp"),
        F.col("dep_observed_at").isNull().cast("double").alias("no_reading"),
        H.is_adverse().cast("double").alias("adverse"),
        H.risk_level().alias("weather_risk_level"))


def _materialised_features(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Features computed once and checkpointed to the shared folder, so the
    as-of join is not recomputed by every training pass and by scoring."""
    from tempest.session import checkpoint_dir
    checkpoint_dir(trips.sparkSession)
    return trip_features(trips, readings).checkpoint(eager=True)


def _split(features: DataFrame, split_at):
    before = F.col("departure_time") < ntz_literal(split_at)
    return features.where(before), features.where(~before)


def late_trip_model(trips: DataFrame, readings: DataFrame, split_at=DEFAULT_SPLIT) -> DataFrame:
    """Probability that each recent arrived trip is late, from a logistic
    regression trained on earlier trips over the departure weather (adverse
    flag, rain, wind, visibility) and the departure hour as a point on a
    24-hour circle.

    Route late rates were tried as target encodings and left out: on
    held-out trips they fitted noise and lowered the ranking quality. A model
    fitted to the earlier training trips must rank the later ones better than
    chance, or every trip gets the plain late rate.
    """
    features = _materialised_features(trips, readings)
    train, test = _split(features, split_at)
    inputs = ["adverse", "rain", "wind", "visibility_km", "hour_sin", "hour_cos"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)])
    if not _ranks_better_than_chance(pipeline, train):
        rate = train.agg(F.avg("label")).first()[0]
        return test.select("trip_id", F.lit(0.5 if rate is None else rate).alias("late_probability"))
    from pyspark.ml.functions import vector_to_array
    return pipeline.fit(train).transform(test).select(
        "trip_id", vector_to_array("probability")[1].alias("late_probability"))


def _ranks_better_than_chance(pipeline: Pipeline, train: DataFrame, fitted_share: float = 0.7) -> bool:
    """Whether the area under the ROC curve on the last training trips beats 0.5 by two standard errors."""
    at = F.unix_micros(F.col("departure_time").cast("timestamp"))
    split = train.select(F.percentile_approx(at, fitted_share)).first()[0]
    if split is None:
        return False
    early, late = train.where(at <= split), train.where(at > split)
    counts = [df.agg(F.count_if(F.col("label") == v).alias("n")).first().n for df in (early, late) for v in (1.0, 0.0)]
    if not all(counts):
        return False
    area = BinaryClassificationEvaluator(labelCol="label").evaluate(pipeline.fit(early).transform(late))
    late_trips, others = counts[2:]
    return area - 0.5 > 2 * math.sqrt((late_trips + others + 1) / (12 * late_trips * others))


def late_trip_model_from_tables(spark, folder):
    return late_trip_model(read_table(spark, folder, "trips"), read_table(spark, folder, "weather_readings"))


def lateness_regression_model(trips: DataFrame, readings: DataFrame, split_at=DEFAULT_SPLIT,
                              shrink_trips: float = 200.0, accuracy: int = 10_000) -> DataFrame:
    """Expected lateness in minutes of recent arrived trips.

    Absolute error is minimised by a median, so the estimate is the training
    median, moved toward the median of the trip's departure weather class by
    n / (n + ``shrink_trips``) for a class of n training trips. Lateness has
    a long right tail and a small weather effect; shrinking keeps a thin
    class from pulling estimates away from the robust overall median.
    Medians are mergeable approximate-percentile aggregates.
    """
    features = _materialised_features(trips, readings)
    train, test = _split(features, split_at)
    median = F.percentile_approx("late_minutes", 0.5, accuracy)
    overall = train.agg(median).first()[0]
    overall = 0.0 if overall is None else float(overall)
    per_class = (train.groupBy("weather_risk_level")
                 .agg(F.count(F.lit(1)).alias("_n"), median.alias("_m")))
    weight = F.col("_n") / (F.col("_n") + F.lit(shrink_trips))
    estimate = F.lit(overall) + (F.col("_m") - F.lit(overall)) * weight
    scored = test.join(per_class, "weather_risk_level", "left")
    return scored.select("trip_id", F.coalesce(estimate, F.lit(overall)).cast("double")
                         .alias("predicted_late_minutes"))


def lateness_regression_model_from_tables(spark, folder):
    return lateness_regression_model(read_table(spark, folder, "trips"),
                                     read_table(spark, folder, "weather_readings"))


def hourly_climatology(readings: DataFrame) -> DataFrame:
    """Mean temperature per city and UTC hour of day over all history."""
    return (readings.where(F.col("city").isNotNull() & F.col("observed_at").isNotNull()
                           & F.col("temp_c").isNotNull())
            .groupBy("city", F.hour("observed_at").alias("hour_of_day"))
            .agg(F.avg(F.col("temp_c").cast("double")).alias("mean_temp"),
                 F.count(F.lit(1)).alias("readings")))


def next_hour_temperature_forecast(readings: DataFrame, min_readings: int = 3) -> DataFrame:
    """Each city's temperature one hour after its latest reading.

    The latest temperature is moved by the city's typical change between
    that hour of day and the next (the difference of two hour-of-day means),
    which follows the daily cycle; a city with fewer than ``min_readings``
    readings in either hour keeps its latest temperature.
    """
    from tempest.operators.aggregate import latest_per_key
    latest = latest_per_key(readings.where(F.col("city").isNotNull() & F.col("temp_c").isNotNull()
                                           & F.col("observed_at").isNotNull()),
                            ["city"], [F.col("observed_at"), F.col("id")], ["observed_at", "temp_c"])
    clim = hourly_climatology(readings).where(F.col("readings") >= min_readings)
    now = clim.select("city", "hour_of_day", F.col("mean_temp").alias("_now"))
    nxt = clim.select("city", ((F.col("hour_of_day") + 23) % 24).alias("hour_of_day"),
                      F.col("mean_temp").alias("_next"))
    joined = (latest.withColumn("hour_of_day", F.hour("observed_at"))
              .join(now, ["city", "hour_of_day"], "left").join(nxt, ["city", "hour_of_day"], "left"))
    change = F.coalesce(F.col("_next") - F.col("_now"), F.lit(0.0))
    return (joined.select("city", F.col("observed_at").alias("last_observed_at"),
                          F.col("temp_c").alias("last_temp_c"),
                          (F.col("observed_at") + F.expr("INTERVAL 1 HOUR")).alias("forecast_at"),
                          (F.col("temp_c").cast("double") + change).alias("forecast_temp_c"))
            .orderBy("city"))


def next_hour_temperature_forecast_from_tables(spark, folder):
    return next_hour_temperature_forecast(read_table(spark, folder, "weather_readings"))
