"""As-of and nearest joins against a brute-force search on small built inputs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.operators.temporal import asof_join, last_value, nearest_join

BASE = dt.datetime(2025, 11, 1)
LEFT = T.StructType([T.StructField("lid", T.LongType()), T.StructField("k", T.StringType()),
                     T.StructField("t", T.TimestampNTZType())])
RIGHT = T.StructType([T.StructField("k", T.StringType()), T.StructField("t", T.TimestampNTZType()),
                      T.StructField("v", T.IntegerType())])


def make_case(seed: int):
    rnd = random.Random(seed)
    keys = ["a", "b", "B", "a ", None]

    def ts():
        # minute grid over three days, sometimes NULL; collisions are wanted
        return None if rnd.random() < 0.05 else BASE + dt.timedelta(minutes=rnd.randrange(0, 3 * 1440, 7))

    right, seen = [], set()
    for _ in range(rnd.randrange(0, 60)):
        k, t = rnd.choice(keys), ts()
        if k is not None and t is not None and (k, t) in seen:
            continue
        seen.add((k, t))
        right.append((k, t, None if rnd.random() < 0.2 else rnd.randrange(100)))
    left = [(i, rnd.choice(keys), ts()) for i in range(rnd.randrange(1, 60))]
    # exact hits and far-away lookups
    for k, t, _ in right[:5]:
        left.append((len(left), k, t))
    left.append((len(left), "a", BASE + dt.timedelta(days=90)))
    return left, right


def brute_asof(left, right):
    out = {}
    for lid, k, t in left:
        best = None
        if k is not None and t is not None:
            for rk, rt, v in right:
                if rk == k and rt is not None and rt <= t and (best is None or rt > best[0]):
                    best = (rt, v)
        out[lid] = best
    return out


def brute_nearest(left, right, tol):
    out = {}
    for lid, k, t in left:
        best = None
        if k is not None and t is not None:
            for rk, rt, v in right:
                if rk != k or rt is None:
                    continue
                d = abs((rt - t).total_seconds())
                if d <= tol and (best is None or (d, rt) < (best[0], best[1])):
                    best = (d, rt, v)
        out[lid] = None if best is None else (best[1], best[2])
    return out


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("bucket", [3600, 6 * 3600, 86400])
def test_asof_matches_brute_force(spark, seed, bucket):
    left, right = make_case(seed)
    ldf = spark.createDataFrame(left, LEFT)
    rdf = spark.createDataFrame(right, RIGHT)
    got = asof_join(ldf, rdf, ("k", "t"), ("k", "t"), ["v"], matched_as="m", bucket_seconds=bucket).collect()
    assert len(got) == len(left)
    expected = brute_asof(left, right)
    assert {r.lid: (None if r.m is None else (r.m, r.v)) for r in got} == expected


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("bucket", [3600, 86400])
def test_nearest_matches_brute_force(spark, seed, bucket):
    left, right = make_case(seed)
    ldf = spark.createDataFrame(left, LEFT)
    rdf = spark.createDataFrame(right, RIGHT)
    got = nearest_join(ldf, rdf, ("k", "t"), ("k", "t"), ["v"], matched_as="m",
                       tolerance_seconds=3600, bucket_seconds=bucket).collect()
    assert len(got) == len(left)
    expected = brute_nearest(left, right, 3600)
    assert {r.lid: (None if r.m is None else (r.m, r.v)) for r in got} == expected


def test_nearest_edges_and_ties(spark):
    t0 = dt.datetime(2025, 11, 1, 10, 0)
    left = [(1, "a", t0), (2, "b", t0), (3, "c", t0), (4, "d", t0)]
    right = [("a", t0 - dt.timedelta(minutes=20), 1), ("a", t0 + dt.timedelta(minutes=5), 2),
             ("b", t0 - dt.timedelta(minutes=10), 3), ("b", t0 + dt.timedelta(minutes=10), 4),
             ("c", t0 + dt.timedelta(hours=1), 5),
             ("d", t0 + dt.timedelta(hours=1, seconds=1), 6)]
    got = {r.lid: r.v for r in nearest_join(spark.createDataFrame(left, LEFT),
                                            spark.createDataFrame(right, RIGHT),
                                            ("k", "t"), ("k", "t"), ["v"], matched_as="m").collect()}
    assert got == {1: 2, 2: 3, 3: 5, 4: None}


def test_asof_keeps_null_fields_of_latest_reading(spark):
    t0 = dt.datetime(2025, 11, 1, 10, 0)
    left = [(1, "a", t0), (2, "a", t0 + dt.timedelta(days=200))]
    right = [("a", t0 - dt.timedelta(hours=2), 12), ("a", t0 - dt.timedelta(hours=1), None)]
    got = {r.lid: (r.m, r.v) for r in asof_join(spark.createDataFrame(left, LEFT),
                                                spark.createDataFrame(right, RIGHT),
                                                ("k", "t"), ("k", "t"), ["v"], matched_as="m").collect()}
    assert got == {1: (t0 - dt.timedelta(hours=1), None), 2: (t0 - dt.timedelta(hours=1), None)}


def test_joins_plan_without_pairwise_join(spark, sf_tiny):
    from tempest.plans.logistics import departure_weather_asof_from_tables, nearest_reading_within_hour_from_tables
    for fn in (departure_weather_asof_from_tables, nearest_reading_within_hour_from_tables):
        plan = fn(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("seed", range(4))
def test_last_value_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = sorted({(rnd.choice("xy"), BASE + dt.timedelta(minutes=rnd.randrange(0, 5 * 1440, 13)))
                   for _ in range(80)})
    vals = [(k, t, None if rnd.random() < 0.3 else rnd.randrange(50)) for k, t in rows]
    df = spark.createDataFrame(vals, "k string, t timestamp_ntz, v int")
    for inclusive in (False, True):
        got = {(r.k, r.t): r.p for r in last_value(df, "k", "t", F.col("v"), "p", inclusive=inclusive,
                                                   bucket_seconds=6 * 3600).collect()}
        for k, t, _ in vals:
            prior = [v for kk, tt, v in vals if kk == k and (tt < t or (inclusive and tt == t)) and v is not None]
            prior_t = [tt for kk, tt, v in vals if kk == k and (tt < t or (inclusive and tt == t)) and v is not None]
            expect = prior[prior_t.index(max(prior_t))] if prior_t else None
            assert got[(k, t)] == expect


def test_session_time_zone_changes_nothing(spark, sf_small):
    from tempest.plans import logistics, reports
    before = sorted(map(str, reports.daily_weather_trends_from_tables(spark, sf_small).collect()))
    joins = sorted(map(str, logistics.nearest_reading_within_hour_from_tables(spark, sf_small).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(str, reports.daily_weather_trends_from_tables(spark, sf_small).collect())) == before
        assert sorted(map(str, logistics.nearest_reading_within_hour_from_tables(spark, sf_small).collect())) == joins
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hot_key_matches_duckdb_and_is_split_by_bucket(spark):
    import duckdb
    from pyspark.sql import functions as F

    # Generated rows: city "hot" holds nine readings and trips in ten.
    readings = (spark.range(0, 20000)
                .select(F.when(F.col("id") % 10 == 0, "cold").otherwise("hot").alias("k"),
                        F.timestamp_add("SECOND", (F.col("id") * 7919 % 5_184_000),
                                        F.lit(BASE).cast("timestamp_ntz")).alias("t"),
                        (F.col("id") % 97).cast("int").alias("v"))
                .dropDuplicates(["k", "t"]))
    trips = (spark.range(0, 5000)
             .select(F.col("id").alias("lid"),
                     F.when(F.col("id") % 10 == 0, "cold").otherwise("hot").alias("k"),
                     F.timestamp_add("SECOND", (F.col("id") * 104729 % 5_300_000) - 50_000,
                                     F.lit(BASE).cast("timestamp_ntz")).alias("t")))
    joined = asof_join(trips, readings, ("k", "t"), ("k", "t"), ["v"], matched_as="m")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_k" in plan and "_b" in plan
    got = sorted((r.lid, r.m, r.v) for r in joined.collect())

    con = duckdb.connect()
    con.register("l", trips.toPandas())
    con.register("r", readings.toPandas())
    expected = sorted(tuple(None if x != x else x for x in row) for row in con.execute(
        "SELECT l.lid, r.t, r.v FROM l ASOF LEFT JOIN r ON l.k = r.k AND l.t >= r.t").fetchall())
    assert len(got) == 5000
    assert [(a, None if b is None else b.replace(tzinfo=None), c) for a, b, c in got] == \
        [(a, None if b is None else b.to_pydatetime() if hasattr(b, "to_pydatetime") else b,
          None if c is None else int(c)) for a, b, c in expected]


def test_hot_key_nearest_matches_duckdb(spark):
    import duckdb
    from pyspark.sql import functions as F

    # Generated rows: city "hot" holds nine readings and trips in ten.
    readings = (spark.range(0, 20000)
                .select(F.when(F.col("id") % 10 == 0, "cold").otherwise("hot").alias("k"),
                        F.timestamp_add("SECOND", (F.col("id") * 7919 % 5_184_000),
                                        F.lit(BASE).cast("timestamp_ntz")).alias("t"),
                        (F.col("id") % 97).cast("int").alias("v"))
                .dropDuplicates(["k", "t"]))
    trips = (spark.range(0, 5000)
             .select(F.col("id").alias("lid"),
                     F.when(F.col("id") % 10 == 0, "cold").otherwise("hot").alias("k"),
                     F.timestamp_add("SECOND", (F.col("id") * 104729 % 5_300_000) - 50_000,
                                     F.lit(BASE).cast("timestamp_ntz")).alias("t")))
    joined = nearest_join(trips, readings, ("k", "t"), ("k", "t"), ["v"], matched_as="m",
                          tolerance_seconds=600, bucket_seconds=3600)
    got = sorted((r.lid, r.v) for r in joined.collect())
    con = duckdb.connect()
    con.register("l", trips.toPandas())
    con.register("r", readings.toPandas())
    rows = con.execute("""
        SELECT l.lid, c.v FROM l LEFT JOIN (
          SELECT l.lid, r.v, row_number() OVER (PARTITION BY l.lid
                   ORDER BY abs(epoch(r.t) - epoch(l.t)), r.t) AS rn
          FROM l JOIN r ON r.k = l.k AND r.t BETWEEN l.t - INTERVAL 600 SECOND AND l.t + INTERVAL 600 SECOND
        ) c ON c.lid = l.lid AND c.rn = 1""").fetchall()
    expected = sorted((a, None if b is None or b != b else int(b)) for a, b in rows)
    assert got == expected
