"""Weather reports over the readings table.

Each report is a function of the readings DataFrame (plus parameters) and a
``*_from_tables(spark, folder, ...)`` twin that scans the table first.
Trailing windows start at midnight ``days`` days before ``as_of`` and have no
upper bound; the cut-off is a TIMESTAMP_NTZ literal, so it reaches the
Parquet scan as a pushed filter. Strings are compared exactly, and a NULL
city is a group of its own, as in SQL ``GROUP BY``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempest.functions import hazards as H
from tempest.functions.time import DEFAULT_AS_OF, month_start, trailing_cutoff
from tempest.operators.aggregate import latest_per_key, mean, percentage
from tempest.sources.tables import read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_readings")


def trailing(readings: DataFrame, as_of, days: int) -> DataFrame:
    """Rows observed at or after midnight ``days`` days before ``as_of``.

    A readings table partitioned by ``month`` (first day of the observation
    month) also gets the matching month predicate, so whole partitions are
    skipped instead of every file's footer being read.
    """
    kept = readings.where(F.col("observed_at") >= trailing_cutoff(as_of, days))
    if "month" in readings.columns:
        import datetime as _dt
        from tempest.functions.time import as_date
        first = as_date(as_of) - _dt.timedelta(days=days)
        kept = kept.where(F.col("month") >= F.lit(first.replace(day=1)))
    return kept


# ---------------------------------------------------------------- trends

def daily_weather_trends(readings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Temperature, humidity and wind per city and UTC day over the trailing window."""
    return (trailing(readings, as_of, days)
            .groupBy("city", F.to_date("observed_at").alias("date"))
            .agg(mean("temp_c").alias("avg_temp_c"),
                 F.min("temp_c").alias("min_temp_c"),
                 F.max("temp_c").alias("max_temp_c"),
                 mean("humidity_pct").alias("avg_humidity_pct"),
                 mean("wind_speed_ms").alias("avg_wind_speed_ms"),
                 F.count(F.lit(1)).alias("reading_count"))
            .orderBy(F.col("city").asc_nulls_last(), F.col("date").desc_nulls_first()))


def daily_weather_trends_from_tables(spark, folder, as_of=DEFAULT_AS_OF):
    return daily_weather_trends(_readings(spark, folder), as_of)


DAILY_WEATHER_TRENDS_SQL = """
SELECT city, CAST(observed_at AS DATE) AS date,
       avg(temp_c) AS avg_temp_c, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
       avg(humidity_pct) AS avg_humidity_pct, avg(wind_speed_ms) AS avg_wind_speed_ms,
       count(*) AS reading_count
FROM weather_readings
WHERE observed_at >= DATE '2025-12-01' - INTERVAL 30 DAY
GROUP BY 1, 2
"""


def hourly_weather_profile(readings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Averages per city and UTC hour of day, pooled across the trailing window's days."""
    return (trailing(readings, as_of, days)
            .groupBy("city", F.hour("observed_at").alias("hour_of_day"))
            .agg(mean("temp_c").alias("avg_temp_c"),
                 mean("humidity_pct").alias("avg_humidity_pct"),
                 mean("wind_speed_ms").alias("avg_wind_speed_ms"),
                 F.count(F.lit(1)).alias("reading_count"))
            .orderBy(F.col("city").asc_nulls_last(), "hour_of_day"))


def hourly_weather_profile_from_tables(spark, folder, as_of=DEFAULT_AS_OF):
    return hourly_weather_profile(_readings(spark, folder), as_of)


HOURLY_WEATHER_PROFILE_SQL = """
SELECT city, CAST(hour(observed_at) AS INTEGER) AS hour_of_day,
       avg(temp_c) AS avg_temp_c, avg(humidity_pct) AS avg_humidity_pct,
       avg(wind_speed_ms) AS avg_wind_speed_ms, count(*) AS reading_count
FROM weather_readings
WHERE observed_at >= DATE '2025-12-01' - INTERVAL 7 DAY
GROUP BY 1, 2
"""


def condition_frequency(readings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Count and percentage share of each condition within its city.

    The share divides by the city's total, a window over the already
    aggregated groups (a few rows per city), not over the readings.
    """
    counts = (trailing(readings, as_of, days)
              .groupBy("city", "condition_main", "condition_description")
              .agg(F.count(F.lit(1)).alias("occurrence_count")))
    per_city = Window.partitionBy("city")
    return (counts.withColumn("_total", F.sum("occurrence_count").over(per_city))
            .withColumn("percentage", percentage("occurrence_count", "_total"))
            .drop("_total")
            .orderBy(F.col("city").asc_nulls_last(), F.col("occurrence_count").desc()))


def condition_frequency_from_tables(spark, folder, as_of=DEFAULT_AS_OF):
    return condition_frequency(_readings(spark, folder), as_of)


CONDITION_FREQUENCY_SQL = """
SELECT city, condition_main, condition_description, count(*) AS occurrence_count,
       CAST(round(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY city), 2) AS DECIMAL(38,2)) AS percentage
FROM weather_readings
WHERE observed_at >= DATE '2025-12-01' - INTERVAL 30 DAY
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- alerts

def wind_alerts(readings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Readings with wind of at least 10 m/s, labelled High or Severe."""
    return (trailing(readings, as_of, days)
            .where(F.col("wind_speed_ms") >= H.HIGH_WIND_MS)
            .select("city", "observed_at", "temp_c", "wind_speed_ms", "wind_deg",
                    "condition_main", "condition_description",
                    H.wind_severity().alias("wind_severity"))
            .orderBy(F.col("wind_speed_ms").desc(), F.col("observed_at").desc()))


def wind_alerts_from_tables(spark, folder, as_of=DEFAULT_AS_OF):
    return wind_alerts(_readings(spark, folder), as_of)


WIND_ALERTS_SQL = """
SELECT city, observed_at, temp_c, wind_speed_ms, wind_deg, condition_main, condition_description,
       CASE WHEN wind_speed_ms >= 15 THEN 'Severe' ELSE 'High' END AS wind_severity
FROM weather_readings
WHERE observed_at >= DATE '2025-12-01' - INTERVAL 7 DAY AND wind_speed_ms >= 10
"""


def rain_alerts(readings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Readings with any rain in the last hour, labelled by intensity."""
    return (trailing(readings, as_of, days)
            .where(F.col("rain_1h_mm") > 0)
            .select("city", "observed_at", "temp_c", "rain_1h_mm", "wind_speed_ms",
                    "humidity_pct", "visibility_m", "condition_description",
                    H.rain_intensity().alias("rain_intensity"))
            .orderBy(F.col("rain_1h_mm").desc(), F.col("observed_at").desc()))


def rain_alerts_from_tables(spark, folder, as_of=DEFAULT_AS_OF):
    return rain_alerts(_readings(spark, folder), as_of)


RAIN_ALERTS_SQL = """
SELECT city, observed_at, temp_c, rain_1h_mm, wind_speed_ms, humidity_pct, visibility_m,
       condition_description,
       CASE WHEN rain_1h_mm >= 10 THEN 'Heavy Rain' WHEN rain_1h_mm >= 5 THEN 'Moderate Rain'
            ELSE 'Light Rain' END AS rain_intensity
FROM weather_readings
WHERE observed_at >= DATE '2025-12-01' - INTERVAL 7 DAY AND rain_1h_mm > 0
"""


def temperature_alerts(readings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Readings at or above 30 C or at or below 5 C, labelled by severity."""
    return (trailing(readings, as_of, days)
            .where((F.col("temp_c") >= H.VERY_HOT_C) | (F.col("temp_c") <= H.VERY_COLD_C))
            .select("city", "observed_at", "temp_c", "feels_like_c", "humidity_pct",
                    "condition_main", H.temp_severity().alias("temp_severity"))
            .orderBy(F.col("city").asc_nulls_last(), F.col("observed_at").desc()))


def temperature_alerts_from_tables(spark, folder, as_of=DEFAULT_AS_OF):
    return temperature_alerts(_readings(spark, folder), as_of)


TEMPERATURE_ALERTS_SQL = """
SELECT city, observed_at, temp_c, feels_like_c, humidity_pct, condition_main,
       CASE WHEN temp_c >= 35 THEN 'Extreme Heat' WHEN temp_c >= 30 THEN 'Very Hot'
            ELSE 'Very Cold' END AS temp_severity
FROM weather_readings
WHERE observed_at >= DATE '2025-12-01' - INTERVAL 7 DAY AND (temp_c >= 30 OR temp_c <= 5)
"""


def visibility_alerts(readings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Readings with visibility under 1000 m, labelled by fog level."""
    return (trailing(readings, as_of, days)
            .where(F.col("visibility_m") < H.LOW_VISIBILITY_M)
            .select("city", "observed_at", "visibility_m", "condition_main",
                    "condition_description", "rain_1h_mm", "humidity_pct",
                    H.visibility_level().alias("visibility_level"))
            .orderBy(F.col("visibility_m").asc(), F.col("observed_at").desc()))


def visibility_alerts_from_tables(spark, folder, as_of=DEFAULT_AS_OF):
    return visibility_alerts(_readings(spark, folder), as_of)


VISIBILITY_ALERTS_SQL = """
SELECT city, observed_at, visibility_m, condition_main, condition_description, rain_1h_mm,
       humidity_pct,
       CASE WHEN visibility_m < 200 THEN 'Severe - Dense Fog' ELSE 'Poor - Fog/Mist' END
         AS visibility_level
FROM weather_readings
WHERE observed_at >= DATE '2025-12-01' - INTERVAL 7 DAY AND visibility_m < 1000
"""


def alert_rows(readings: DataFrame) -> DataFrame:
    """Every wind, rain, temperature and visibility alert of each reading row.

    One pass over the readings: each row explodes into the alerts it raises,
    instead of scanning the table once per alert kind and unioning.
    """
    alerts = [F.when(cond, F.struct(F.lit(kind).alias("alert_type"), sev.alias("severity"),
                                    F.col(measure).cast("double").alias("value"),
                                    (sev == F.lit(top)).alias("is_top")))
              for kind, measure, cond, sev, top in H.alert_specs()]
    return (readings.select("city", "observed_at",
                            F.explode(F.array_compact(F.array(*alerts))).alias("_a"))
            .select("city", "observed_at", "_a.alert_type", "_a.severity", "_a.value", "_a.is_top"))


def alerts_feed(readings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """The four alert reports of the trailing window as one feed."""
    return (alert_rows(trailing(readings, as_of, days))
            .select("city", "observed_at", "alert_type", "severity", "value")
            .orderBy(F.col("observed_at").desc(), F.col("city").asc_nulls_last(), "alert_type"))


def alerts_feed_from_tables(spark, folder, as_of=DEFAULT_AS_OF):
    return alerts_feed(_readings(spark, folder), as_of)


ALERT_ROWS_SQL = """
WITH r AS (SELECT * FROM weather_readings {where})
SELECT city, observed_at, 'wind' AS alert_type,
       CASE WHEN wind_speed_ms >= 15 THEN 'Severe' ELSE 'High' END AS severity,
       CAST(wind_speed_ms AS DOUBLE) AS value
FROM r WHERE wind_speed_ms >= 10
UNION ALL
SELECT city, observed_at, 'rain',
       CASE WHEN rain_1h_mm >= 10 THEN 'Heavy Rain' WHEN rain_1h_mm >= 5 THEN 'Moderate Rain'
            ELSE 'Light Rain' END, CAST(rain_1h_mm AS DOUBLE)
FROM r WHERE rain_1h_mm > 0
UNION ALL
SELECT city, observed_at, 'temperature',
       CASE WHEN temp_c >= 35 THEN 'Extreme Heat' WHEN temp_c >= 30 THEN 'Very Hot'
            ELSE 'Very Cold' END, CAST(temp_c AS DOUBLE)
FROM r WHERE temp_c >= 30 OR temp_c <= 5
UNION ALL
SELECT city, observed_at, 'visibility',
       CASE WHEN visibility_m < 200 THEN 'Severe - Dense Fog' ELSE 'Poor - Fog/Mist' END,
       CAST(visibility_m AS DOUBLE)
FROM r WHERE visibility_m < 1000
"""

ALERTS_FEED_SQL = ALERT_ROWS_SQL.format(
    where="WHERE observed_at >= DATE '2025-12-01' - INTERVAL 7 DAY")


def daily_alert_counts(readings: DataFrame) -> DataFrame:
    """Alerts per city, UTC day and alert type over all history, for a dashboard."""
    return (alert_rows(readings)
            .groupBy("city", F.to_date("observed_at").alias("date"), "alert_type")
            .agg(F.count(F.lit(1)).alias("alert_rows"),
                 F.count_if(F.col("is_top")).alias("top_severity_rows"))
            .orderBy(F.col("city").asc_nulls_last(), F.col("date").desc_nulls_first(), "alert_type"))


def daily_alert_counts_from_tables(spark, folder):
    return daily_alert_counts(_readings(spark, folder))


DAILY_ALERT_COUNTS_SQL = """
SELECT city, CAST(observed_at AS DATE) AS date, alert_type, count(*) AS alert_rows,
       count(*) FILTER (WHERE severity IN ('Severe', 'Heavy Rain', 'Extreme Heat',
                                           'Severe - Dense Fog')) AS top_severity_rows
FROM (""" + ALERT_ROWS_SQL.format(where="") + """) a
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- extremes

_EXTREME_COLUMNS = ["city", "observed_at", "temp_c", "wind_speed_ms", "rain_1h_mm",
                    "visibility_m", "condition_description"]


def combined_extremes(readings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7,
                      min_factors: int = 2) -> DataFrame:
    """Readings showing at least ``min_factors`` hazards at once, every hazard listed."""
    return (trailing(readings, as_of, days)
            .select(*_EXTREME_COLUMNS, H.risk_factors().alias("risk_factors"))
            .where(F.size("risk_factors") >= min_factors)
            .orderBy(F.col("observed_at").desc()))


def combined_extremes_from_tables(spark, folder, as_of=DEFAULT_AS_OF):
    return combined_extremes(_readings(spark, folder), as_of)


COMBINED_EXTREMES_SQL = """
SELECT city, observed_at, temp_c, wind_speed_ms, rain_1h_mm, visibility_m, condition_description,
       list_filter([CASE WHEN wind_speed_ms >= 10 THEN 'High Wind' END,
                    CASE WHEN rain_1h_mm >= 5 THEN 'Heavy Rain' END,
                    CASE WHEN visibility_m < 1000 THEN 'Low Visibility' END,
                    CASE WHEN temp_c >= 35 THEN 'Extreme Heat' END], lambda x: x IS NOT NULL)
         AS risk_factors
FROM weather_readings
WHERE observed_at >= DATE '2025-12-01' - INTERVAL 7 DAY
  AND (coalesce(wind_speed_ms >= 10, false)::INT + coalesce(rain_1h_mm >= 5, false)::INT
       + coalesce(visibility_m < 1000, false)::INT + coalesce(temp_c >= 35, false)::INT) >= 2
"""


def repeated_extremes(readings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7,
                      min_rows: int = 2) -> DataFrame:
    """Hazardous readings grouped on their shown columns, kept when a group
    holds at least ``min_rows`` rows; each row contributes its first hazard.

    Labels are counted per group first, so a hot group is reduced map-side
    and never gathered row by row; the label list is rebuilt from at most
    four (label, count) pairs.
    """
    hazardous = (trailing(readings, as_of, days)
                 .select(*_EXTREME_COLUMNS, H.first_hazard().alias("_label"))
                 .where(F.col("_label").isNotNull()))
    per_label = hazardous.groupBy(*_EXTREME_COLUMNS, "_label").agg(F.count(F.lit(1)).alias("_n"))
    return (per_label.groupBy(*_EXTREME_COLUMNS)
            .agg(F.sum("_n").alias("_rows"),
                 F.sort_array(F.collect_list(F.struct("_label", "_n"))).alias("_labels"))
            .where(F.col("_rows") >= min_rows)
            .select(*_EXTREME_COLUMNS,
                    F.flatten(F.transform("_labels", lambda x: F.array_repeat(x["_label"], x["_n"].cast("int"))))
                    .alias("risk_factors"))
            .orderBy(F.col("observed_at").desc()))


def repeated_extremes_from_tables(spark, folder, as_of=DEFAULT_AS_OF):
    return repeated_extremes(_readings(spark, folder), as_of)


REPEATED_EXTREMES_SQL = """
SELECT city, observed_at, temp_c, wind_speed_ms, rain_1h_mm, visibility_m, condition_description,
       list_sort(array_agg(label)) AS risk_factors
FROM (
  SELECT *, CASE WHEN wind_speed_ms >= 10 THEN 'High Wind' WHEN rain_1h_mm >= 5 THEN 'Heavy Rain'
                 WHEN visibility_m < 1000 THEN 'Low Visibility' WHEN temp_c >= 35 THEN 'Extreme Heat'
            END AS label
  FROM weather_readings
  WHERE observed_at >= DATE '2025-12-01' - INTERVAL 7 DAY
) r
WHERE label IS NOT NULL
GROUP BY city, observed_at, temp_c, wind_speed_ms, rain_1h_mm, visibility_m, condition_description
HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- snapshots

SNAPSHOT_VALUES = ["temp_c", "feels_like_c", "humidity_pct", "wind_speed_ms", "rain_1h_mm",
                   "condition_main", "condition_description"]


def current_weather_snapshot(readings: DataFrame) -> DataFrame:
    """The latest reading of each city over all history (ties: greatest id)."""
    latest = latest_per_key(readings, ["city"], [F.col("observed_at"), F.col("id")],
                            ["observed_at", *SNAPSHOT_VALUES])
    return (latest.select("city", F.col("observed_at").alias("last_updated"), *SNAPSHOT_VALUES)
            .orderBy(F.col("city").asc_nulls_last()))


def current_weather_snapshot_from_tables(spark, folder):
    return current_weather_snapshot(_readings(spark, folder))


CURRENT_WEATHER_SNAPSHOT_SQL = """
SELECT city, observed_at AS last_updated, temp_c, feels_like_c, humidity_pct, wind_speed_ms,
       rain_1h_mm, condition_main, condition_description
FROM (SELECT *, row_number() OVER (PARTITION BY city
                                   ORDER BY observed_at DESC NULLS LAST, id DESC) AS rn
      FROM weather_readings) r
WHERE rn = 1
"""


# ---------------------------------------------------------------- history

def daily_stats(readings: DataFrame) -> DataFrame:
    return (readings.groupBy("city", F.to_date("observed_at").alias("date"))
            .agg(mean("temp_c").alias("avg_temp_c"), F.count(F.lit(1)).alias("reading_count")))


def seven_day_comparison(readings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Each city's daily mean temperature next to the same weekday a week earlier.

    Daily statistics are computed once (only the dates the report needs:
    the window and the week before it) and joined to themselves shifted by
    seven days; the join is between two small aggregates.
    """
    from tempest.functions.time import as_date
    import datetime as _dt

    start = as_date(as_of) - _dt.timedelta(days=days)
    needed = readings.where(F.col("observed_at") >= trailing_cutoff(as_of, days + 7))
    daily = daily_stats(needed).where(F.col("date").isNotNull())
    current = daily.where(F.col("date") >= F.lit(start))
    prior = daily.select(F.col("city").alias("_pcity"), F.date_add("date", 7).alias("_pdate"),
                         F.col("avg_temp_c").alias("prior_avg_temp_c"),
                         F.col("reading_count").alias("prior_reading_count"))
    joined = current.join(prior, current["city"].eqNullSafe(prior["_pcity"])
                          & (current["date"] == prior["_pdate"]), "left")
    return (joined.select("city", "date", "avg_temp_c", "reading_count", "prior_avg_temp_c",
                          "prior_reading_count",
                          (F.col("avg_temp_c") - F.col("prior_avg_temp_c")).alias("temp_change"))
            .orderBy(F.col("city").asc_nulls_last(), F.col("date").desc()))


def seven_day_comparison_from_tables(spark, folder, as_of=DEFAULT_AS_OF):
    return seven_day_comparison(_readings(spark, folder), as_of)


SEVEN_DAY_COMPARISON_SQL = """
WITH d AS (SELECT city, CAST(observed_at AS DATE) AS date, avg(temp_c) AS avg_temp_c,
                  count(*) AS reading_count
           FROM weather_readings WHERE observed_at IS NOT NULL GROUP BY 1, 2)
SELECT c.city, c.date, c.avg_temp_c, c.reading_count, p.avg_temp_c AS prior_avg_temp_c,
       p.reading_count AS prior_reading_count, c.avg_temp_c - p.avg_temp_c AS temp_change
FROM d c LEFT JOIN d p ON c.city IS NOT DISTINCT FROM p.city AND p.date = c.date - 7
WHERE c.date >= DATE '2025-12-01' - 30
"""


def monthly_city_climate(readings: DataFrame) -> DataFrame:
    """Monthly climate per city over all history, with the count of hazardous readings."""
    hazard = H.any_of([cond for _, cond in H.hazard_rules()])
    return (readings.groupBy("city", month_start("observed_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("reading_count"),
                 mean("temp_c").alias("avg_temp_c"),
                 F.min("temp_c").alias("min_temp_c"),
                 F.max("temp_c").alias("max_temp_c"),
                 mean("wind_speed_ms").alias("avg_wind_speed_ms"),
                 F.count_if(hazard).alias("hazard_readings"))
            .orderBy(F.col("city").asc_nulls_last(), "month"))


def monthly_city_climate_from_tables(spark, folder):
    return monthly_city_climate(_readings(spark, folder))


MONTHLY_CITY_CLIMATE_SQL = """
SELECT city, CAST(date_trunc('month', observed_at) AS DATE) AS month, count(*) AS reading_count,
       avg(temp_c) AS avg_temp_c, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
       avg(wind_speed_ms) AS avg_wind_speed_ms,
       count(*) FILTER (WHERE wind_speed_ms >= 10 OR rain_1h_mm >= 5 OR visibility_m < 1000
                        OR temp_c >= 35) AS hazard_readings
FROM weather_readings GROUP BY 1, 2
"""


def temperature_anomalies(readings: DataFrame, threshold: float = 4.0,
                          min_rows: int = 10) -> DataFrame:
    """Readings whose temperature lies more than ``threshold`` standard
    deviations from the mean of their city and UTC hour of day.

    The per-group mean and deviation are an aggregate joined back on
    (city, hour), rather than a window, so a hot city is reduced map-side.
    """
    base = readings.where(F.col("city").isNotNull() & F.col("observed_at").isNotNull()
                          & F.col("temp_c").isNotNull()) \
        .withColumn("_hour", F.hour("observed_at"))
    stats = (base.groupBy("city", "_hour")
             .agg(F.count(F.lit(1)).alias("_n"), mean("temp_c").alias("mean_temp"),
                  F.stddev_samp(F.col("temp_c").cast("double")).alias("stddev_temp"))
             .where((F.col("_n") >= min_rows) & (F.col("stddev_temp") > 0)))
    return (base.join(stats, ["city", "_hour"])
            .withColumn("z_score", (F.col("temp_c").cast("double") - F.col("mean_temp")) / F.col("stddev_temp"))
            .where(F.abs("z_score") > threshold)
            .select("city", "observed_at", "temp_c", "mean_temp", "stddev_temp", "z_score")
            .orderBy(F.abs("z_score").desc()))


def temperature_anomalies_from_tables(spark, folder, threshold: float = 4.0):
    return temperature_anomalies(_readings(spark, folder), threshold)


TEMPERATURE_ANOMALIES_SQL = """
WITH b AS (SELECT *, hour(observed_at) AS h FROM weather_readings
           WHERE city IS NOT NULL AND observed_at IS NOT NULL AND temp_c IS NOT NULL),
s AS (SELECT city, h, count(*) AS n, avg(temp_c) AS mean_temp,
             stddev_samp(CAST(temp_c AS DOUBLE)) AS stddev_temp FROM b GROUP BY 1, 2)
SELECT b.city, b.observed_at, b.temp_c, s.mean_temp, s.stddev_temp,
       (CAST(b.temp_c AS DOUBLE) - s.mean_temp) / s.stddev_temp AS z_score
FROM b JOIN s USING (city, h)
WHERE s.n >= 10 AND s.stddev_temp > 0
  AND abs((CAST(b.temp_c AS DOUBLE) - s.mean_temp) / s.stddev_temp) > 4
"""


def temperature_quantiles_approx(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per city.

    ``percentile_approx`` keeps a mergeable sketch per group, so the cost
    does not grow with a hot city; with ``accuracy`` 10,000 the rank error is
    at most 1/10,000 of the group's rows.
    """
    qs = F.percentile_approx(F.col("temp_c").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return (readings.where(F.col("city").isNotNull() & F.col("temp_c").isNotNull())
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias("readings"), qs.alias("_q"))
            .select("city", "readings", F.col("_q")[0].alias("p10_temp_c"),
                    F.col("_q")[1].alias("p50_temp_c"), F.col("_q")[2].alias("p90_temp_c"))
            .orderBy("city"))


def temperature_quantiles_approx_from_tables(spark, folder):
    return temperature_quantiles_approx(_readings(spark, folder))
