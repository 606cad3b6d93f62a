"""Weather hazard rules shared by the alert reports and the trip joins.

Thresholds are the pipeline's own alert levels (metric units: m/s, mm, m,
degrees C). A NULL measure never triggers a rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert thresholds: wind in m/s, rain in mm over the last hour,
# visibility in metres, temperature in degrees C.
HIGH_WIND_MS = 10
SEVERE_WIND_MS = 15
MODERATE_RAIN_MM = 5
HEAVY_RAIN_MM = 10
LOW_VISIBILITY_M = 1000
DENSE_FOG_M = 200
VERY_HOT_C = 30
EXTREME_HEAT_C = 35
VERY_COLD_C = 5

# Hazard labels of the combined-extremes reports, in the order they are listed.
HAZARDS = ("High Wind", "Heavy Rain", "Low Visibility", "Extreme Heat")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def hazard_rules(wind="wind_speed_ms", rain="rain_1h_mm", visibility="visibility_m",
                 temp="temp_c") -> list[tuple[str, Column]]:
    """(label, condition) for each hazard, in listing order."""
    return [
        ("High Wind", _c(wind) >= HIGH_WIND_MS),
        ("Heavy Rain", _c(rain) >= MODERATE_RAIN_MM),
        ("Low Visibility", _c(visibility) < LOW_VISIBILITY_M),
        ("Extreme Heat", _c(temp) >= EXTREME_HEAT_C),
    ]


def any_of(rules: Sequence[Column]) -> Column:
    """Three-valued OR of the rules, with unknown read as false."""
    return F.coalesce(reduce(lambda a, b: a | b, rules), F.lit(False))


def is_adverse(rain="rain_1h_mm", wind="wind_speed_ms", visibility="visibility_m") -> Column:
    """Adverse travelling weather: heavy rain, high wind or low visibility.

    Temperature plays no part; an unmatched or unknown reading is not adverse.
    """
    return any_of([_c(rain) >= MODERATE_RAIN_MM, _c(wind) >= HIGH_WIND_MS,
                   _c(visibility) < LOW_VISIBILITY_M])


def risk_level(rain="rain_1h_mm", wind="wind_speed_ms", visibility="visibility_m") -> Column:
    return F.when(is_adverse(rain, wind, visibility), F.lit("Adverse Weather")) \
        .otherwise(F.lit("Normal Weather"))


def risk_factors(**cols) -> Column:
    """Every hazard a reading shows, in listing order; ``[]`` when none."""
    rules = hazard_rules(**cols)
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for label, cond in rules]))


def first_hazard(**cols) -> Column:
    """The first hazard a reading shows, NULL when none."""
    rules = hazard_rules(**cols)
    expr = None
    for label, cond in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def classify(bands: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """Ordered labelling: the first true band wins."""
    expr = None
    for cond, label in bands:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


# The four alert kinds: (alert_type, measure column, qualifying test, severity label, top label).
def wind_severity(wind="wind_speed_ms") -> Column:
    return classify([(_c(wind) >= SEVERE_WIND_MS, "Severe")], "High")


def rain_intensity(rain="rain_1h_mm") -> Column:
    return classify([(_c(rain) >= HEAVY_RAIN_MM, "Heavy Rain"),
                     (_c(rain) >= MODERATE_RAIN_MM, "Moderate Rain")], "Light Rain")


def temp_severity(temp="temp_c") -> Column:
    return classify([(_c(temp) >= EXTREME_HEAT_C, "Extreme Heat"),
                     (_c(temp) >= VERY_HOT_C, "Very Hot")], "Very Cold")


def visibility_level(visibility="visibility_m") -> Column:
    return classify([(_c(visibility) < DENSE_FOG_M, "Severe - Dense Fog")], "Poor - Fog/Mist")


def alert_specs() -> list[tuple[str, str, Column, Column, str]]:
    """(alert_type, measure, qualifies, severity, highest severity label)."""
    return [
        ("wind", "wind_speed_ms", F.col("wind_speed_ms") >= HIGH_WIND_MS,
         wind_severity(), "Severe"),
        ("rain", "rain_1h_mm", F.col("rain_1h_mm") > 0, rain_intensity(), "Heavy Rain"),
        ("temperature", "temp_c",
         (F.col("temp_c") >= VERY_HOT_C) | (F.col("temp_c") <= VERY_COLD_C),
         temp_severity(), "Extreme Heat"),
        ("visibility", "visibility_m", F.col("visibility_m") < LOW_VISIBILITY_M,
         visibility_level(), "Severe - Dense Fog"),
    ]
