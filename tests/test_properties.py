"""Property tests: staging and loading against brute-force Python versions."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tempest.plans import ingest
from tempest.schemas import WEATHER_RAW, WEATHER_READINGS

T0 = dt.datetime(2025, 11, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["A_1", "A_2", "a_1", "B_1 "]),
              st.sampled_from(["x", "y", "z", "{}", '{"b": 1}']),
              st.integers(0, 3).map(lambda m: T0 + dt.timedelta(minutes=m))),
    min_size=0, max_size=12)


def brute_stage(rows):
    best = {}
    for doc, body, ts in rows:
        if doc not in best or (ts, body) > (best[doc][1], best[doc][0]):
            best[doc] = (body, ts)
    return sorted((d, b, t) for d, (b, t) in best.items())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_stage_is_last_write_wins_in_any_order(spark, rows):
    df = spark.createDataFrame(rows, WEATHER_RAW)
    got = sorted(tuple(r) for r in ingest.stage_raw_latest(df).collect())
    assert got == brute_stage(rows)
    reversed_df = spark.createDataFrame(list(reversed(rows)), WEATHER_RAW).repartition(3)
    assert sorted(tuple(r) for r in ingest.stage_raw_latest(reversed_df).collect()) == got
    again = ingest.stage_raw_latest(ingest.stage_raw_latest(df).unionByName(df))
    assert sorted(tuple(r) for r in again.collect()) == got


def _body(name, dt_value, vis):
    # Made-up service responses for the property test.
    return '{"name": "%s", "dt": %d, "visibility": %d}' % (name, dt_value, vis)


load_strategy = st.lists(
    st.tuples(st.sampled_from(["Lagos_1", "LAGOS_1", "Accra_1", "Lagos_2"]),
              st.sampled_from(["Lagos", "Accra"]),
              st.sampled_from([1761998400, 1761999300]),
              st.integers(0, 9),
              st.integers(0, 3).map(lambda m: T0 + dt.timedelta(minutes=m))),
    min_size=1, max_size=10)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=load_strategy)
def test_load_first_write_wins_matches_brute_force(spark, rows):
    raw = [(doc, _body(name, d, vis), ts) for doc, name, d, vis, ts in rows]
    staged = brute_stage(raw)
    import json
    candidates = {}
    for doc, body, ts in staged:
        b = json.loads(body)
        key = (b["name"], b["dt"])
        cand = (ts, doc, b["visibility"])
        if key not in candidates or cand < candidates[key]:
            candidates[key] = cand
    expected = sorted((name, T0.replace(year=1970, month=1, day=1) + dt.timedelta(seconds=d), c[2])
                      for (name, d), c in candidates.items())
    empty = spark.createDataFrame([], WEATHER_READINGS)
    out = ingest.load_readings(empty, spark.createDataFrame(raw, WEATHER_RAW), T0).collect()
    assert sorted((r.city, r.observed_at, r.visibility_m) for r in out) == expected
    assert sorted(r.id for r in out) == list(range(1, len(out) + 1))
