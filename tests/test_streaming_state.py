import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from tempest.schemas import WEATHER_RAW
from tempest.streaming import state

START = dt.datetime(2025, 11, 1)


def _payloads():
    """Made-up responses: revised, renamed, later unusable, late and repeated ones."""
    rng = random.Random(2)
    rows = []
    for _ in range(400):
        city, hour = rng.choice(["Lagos", "Accra", "São Paulo"]), rng.randint(0, 30)
        seconds = int((START + dt.timedelta(minutes=20 * hour)).replace(tzinfo=dt.timezone.utc).timestamp())
        body = {"name": rng.choice([city] * 5 + ["Lagos", "x" * 51]), "dt": seconds + rng.choice([0] * 6 + [3600]),
                "main": {"temp": rng.randint(0, 400) / 10}, "wind": {"speed": rng.choice([None, 3, 12.5])}}
        text = rng.choice([json.dumps(body)] * 9 + ["{broken"])
        rows.append((f"{city}_{seconds}", text, START + dt.timedelta(minutes=rng.randint(0, 50))))
    return rows + rows[:20]


def _same(got, expected):
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.select(*got.columns).collect()))


def test_no_landed_row_passes_through_python(spark):
    documents = state._documents(spark.createDataFrame(_payloads(), WEATHER_RAW))
    hours = state._hours(documents.withColumn(state.BATCH, F.lit(0)))
    plan = hours._jdf.queryExecution().analyzed().toString()
    assert plan.count("Aggregate") == 2 and "Python" not in plan and "TransformWithState" not in plan
