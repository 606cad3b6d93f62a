"""Temporal joins on (key, time) without pairwise comparisons.

Spark has no public as-of join and rejects a correlated "nearest row"
subquery, and the obvious range join compares every pair in a key. Both
joins here instead union the two sides and let one window pass find each
left row's neighbours, so the work is a shuffle and a sort.

Skew: a window partitioned by the key alone would put a hot key (one city
may hold a third of all rows) in a single task. Both joins partition by
(key, time bucket) instead, which splits a hot key into as many tasks as
it has buckets:

* the as-of join seeds each bucket with the last right row of any earlier
  bucket, found by a window over one summary row per (key, bucket), so a
  match of any age is still found;
* the nearest join copies right rows lying within the tolerance of a
  bucket edge into the neighbouring bucket, so every candidate within the
  tolerance of a left row shares its partition.

Right rows with a NULL key or time never match (``=`` never matches NULL);
left rows with a NULL key or time are kept, unmatched.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempest.functions.time import epoch_micros

DAY_SECONDS = 86_400
HOUR_SECONDS = 3_600


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def _columns_spec(columns: Sequence[str] | Mapping[str, str]) -> list[tuple[str, str]]:
    if isinstance(columns, Mapping):
        return list(columns.items())
    return [(c, c) for c in columns]


def _prepare(left: DataFrame, right: DataFrame, left_on: tuple[str, str],
             right_on: tuple[str, str], columns, matched_as: str):
    lkey, ltime = left_on
    rkey, rtime = right_on
    spec = _columns_spec(columns)
    left_cols = left.columns
    clash = {out for _, out in spec} | {matched_as}
    if clash & set(left_cols):
        raise ValueError(f"output columns already on the left side: {sorted(clash & set(left_cols))}")
    packed_right = F.struct(F.col(rtime).alias(matched_as),
                            *[F.col(src).alias(out) for src, out in spec])
    lrows = left.select(F.col(lkey).alias("_k"), F.col(ltime).alias("_t"),
                        F.struct(*[F.col(c) for c in left_cols]).alias("_l"))
    matchable = F.col("_k").isNotNull() & F.col("_t").isNotNull()
    l_ok = lrows.where(matchable)
    l_null = lrows.where(~matchable)
    rrows = (right.where(F.col(rkey).isNotNull() & F.col(rtime).isNotNull())
             .select(F.col(rkey).alias("_k"), F.col(rtime).alias("_t"), packed_right.alias("_r")))
    out_cols = [f"_l.{c}" for c in left_cols] + [f"_m.{matched_as}"] + [f"_m.{out}" for _, out in spec]
    return l_ok, l_null, rrows, out_cols


def _finish(matched: DataFrame, l_null: DataFrame, out_cols: list[str], r_type) -> DataFrame:
    unmatched = l_null.select("_l", F.lit(None).cast(r_type).alias("_m"))
    return matched.select("_l", "_m").unionByName(unmatched).select(*out_cols)


def asof_join(left: DataFrame, right: DataFrame, left_on: tuple[str, str],
              right_on: tuple[str, str], columns, matched_as: str = "matched_at",
              bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Backward as-of left join: each left row gets the right row of the same
    key with the greatest time at or before its own, however old.

    One output row per left row: the left columns, then ``matched_as`` (the
    matched right time, NULL when none) and the chosen right ``columns``
    (a list, or a mapping of right name to output name). The right row is
    carried whole, so a NULL field of the latest row is never filled from
    an older one. Among right rows tied on key and time the greatest row
    wins, which keeps the result deterministic.
    """
    l_ok, l_null, rrows, out_cols = _prepare(left, right, left_on, right_on, columns, matched_as)
    r_type = rrows.schema["_r"].dataType
    lb = l_ok.withColumn("_b", _bucket(F.col("_t"), bucket_seconds))
    rb = rrows.withColumn("_b", _bucket(F.col("_t"), bucket_seconds))

    # Buckets that hold left rows, and the last right row of every bucket.
    need = lb.select("_k", "_b").distinct()
    last_in_bucket = rb.groupBy("_k", "_b").agg(F.max(F.struct("_t", "_r")).alias("_s"))
    by_key = Window.partitionBy("_k").orderBy("_b", "_o").rowsBetween(Window.unboundedPreceding, -1)
    seeds = (need.select("_k", "_b", F.lit(0).alias("_o"), F.lit(None).cast(r_type).alias("_s"))
             .unionByName(last_in_bucket.select("_k", "_b", F.lit(1).alias("_o"),
                                                F.col("_s._r").alias("_s")))
             .withColumn("_seed", F.last("_s", ignorenulls=True).over(by_key))
             .where((F.col("_o") == 0) & F.col("_seed").isNotNull())
             .select("_k", "_b", F.lit(None).cast("timestamp_ntz").alias("_t"),
                     F.lit(0).alias("_o"), F.lit(None).cast(l_ok.schema["_l"].dataType).alias("_l"),
                     F.col("_seed").alias("_r")))

    # Only right rows in buckets that hold left rows can be a match.
    rkeep = rb.join(need, ["_k", "_b"], "left_semi")
    rows = (lb.select("_k", "_b", "_t", F.lit(2).alias("_o"), "_l",
                      F.lit(None).cast(r_type).alias("_r"))
            .unionByName(rkeep.select("_k", "_b", "_t", F.lit(1).alias("_o"),
                                      F.lit(None).cast(l_ok.schema["_l"].dataType).alias("_l"), "_r"))
            .unionByName(seeds))
    w = (Window.partitionBy("_k", "_b").orderBy(F.col("_t").asc_nulls_first(), "_o", "_r")
         .rowsBetween(Window.unboundedPreceding, 0))
    matched = (rows.withColumn("_m", F.last("_r", ignorenulls=True).over(w))
               .where(F.col("_o") == 2))
    return _finish(matched, l_null, out_cols, r_type)


def nearest_join(left: DataFrame, right: DataFrame, left_on: tuple[str, str],
                 right_on: tuple[str, str], columns, matched_as: str = "matched_at",
                 tolerance_seconds: int = HOUR_SECONDS,
                 bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Nearest-in-time left join within ``tolerance_seconds``, both ends included.

    The right row of the same key closest in time to the left row, before or
    after, wins; on a tie the earlier one. No candidate within the tolerance
    leaves the right columns NULL. One output row per left row.
    """
    if bucket_seconds < tolerance_seconds:
        raise ValueError("bucket_seconds must be at least tolerance_seconds")
    l_ok, l_null, rrows, out_cols = _prepare(left, right, left_on, right_on, columns, matched_as)
    r_type = rrows.schema["_r"].dataType
    l_type = l_ok.schema["_l"].dataType
    lb = l_ok.withColumn("_b", _bucket(F.col("_t"), bucket_seconds))
    tol = F.expr(f"INTERVAL {tolerance_seconds} SECONDS")
    rb = rrows.withColumn("_b", F.explode(F.array_distinct(F.array(
        _bucket(F.col("_t") - tol, bucket_seconds),
        _bucket(F.col("_t"), bucket_seconds),
        _bucket(F.col("_t") + tol, bucket_seconds)))))
    need = lb.select("_k", "_b").distinct()
    rkeep = rb.join(need, ["_k", "_b"], "left_semi")
    rows = (lb.select("_k", "_b", "_t", F.lit(2).alias("_o"), "_l",
                      F.lit(None).cast(r_type).alias("_r"))
            .unionByName(rkeep.select("_k", "_b", "_t", F.lit(1).alias("_o"),
                                      F.lit(None).cast(l_type).alias("_l"), "_r")))
    order = [F.col("_t"), F.col("_o"), F.col("_r")]
    w_prev = (Window.partitionBy("_k", "_b").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, 0))
    w_next = Window.partitionBy("_k", "_b").orderBy(*order)
    micros = tolerance_seconds * 1_000_000
    cand = (rows.withColumn("_p", F.last("_r", ignorenulls=True).over(w_prev))
            .withColumn("_n", F.expr("lead(_r, 1) IGNORE NULLS").over(w_next))
            .where(F.col("_o") == 2)
            .withColumn("_dp", F.timestamp_diff("MICROSECOND", F.col(f"_p.{matched_as}"), F.col("_t")))
            .withColumn("_dn", F.timestamp_diff("MICROSECOND", F.col("_t"), F.col(f"_n.{matched_as}"))))
    p_ok = F.col("_dp") <= micros
    n_ok = F.col("_dn") <= micros
    pick = (F.when(p_ok & (~F.coalesce(n_ok, F.lit(False)) | (F.col("_dp") <= F.col("_dn"))), F.col("_p"))
            .when(n_ok, F.col("_n")))
    matched = cand.withColumn("_m", pick)
    return _finish(matched, l_null, out_cols, r_type)


def last_value(df: DataFrame, key: str, time: str, value: Column, out: str,
               inclusive: bool = False, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` of the same key in time order,
    strictly before each row (or up to and including it when ``inclusive``).

    Rows need a non-NULL key and time. Windows run per (key, time bucket),
    and each bucket starts from the last value of the nearest earlier bucket
    (a window over one summary row per bucket), so a hot key is split by
    bucket and values of any age are carried.
    """
    v_type = df.select(value.alias("v")).schema["v"].dataType
    rows = df.withColumn("_b", _bucket(F.col(time), bucket_seconds)).withColumn("_v", value)
    per_bucket = rows.groupBy(key, "_b").agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), F.col(time))).alias("_s"))
    carry = per_bucket.select(key, "_b", F.last("_s", ignorenulls=True).over(
        Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    end = 0 if inclusive else -1
    w = Window.partitionBy(key, "_b").orderBy(time).rowsBetween(Window.unboundedPreceding, end)
    within = rows.withColumn("_in", F.last("_v", ignorenulls=True).over(w))
    return (within.join(carry, [key, "_b"], "left")
            .withColumn(out, F.coalesce(F.col("_in"), F.col("_carry")).cast(v_type))
            .drop("_b", "_v", "_in", "_carry"))


def running_totals(left: DataFrame, events: DataFrame, left_on: tuple[Column, Column],
                   events_on: tuple[Column, Column], totals: Mapping[str, tuple[str, Column]],
                   inclusive: bool = True, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add to each left row what the events of its key add up to by its time.

    ``totals`` maps a new column to ``("sum" or "max", value)``. Events at the
    very time of a left row count when ``inclusive``. A NULL key or time
    matches nothing, and rows without events get NULL. Like the as-of join, this
    is one window pass for each (key, time bucket), and every bucket starts from
    the totals of all earlier ones, so a hot key is split by time.
    """
    reduce = {name: {"sum": F.sum, "max": F.max}[how](name) for name, (how, _) in totals.items()}
    row = F.struct(*left.columns)
    keyed = left.select(left_on[0].alias("_k"), left_on[1].alias("_t"), row.alias("_l"))
    matchable = F.col("_k").isNotNull() & F.col("_t").isNotNull()
    bucket = _bucket(F.col("_t"), bucket_seconds).alias("_b")
    rows = keyed.where(matchable).select("*", bucket, F.lit(1 if inclusive else -1).alias("_o"))
    happened = (events.select(events_on[0].alias("_k"), events_on[1].alias("_t"),
                              *[value.alias(name) for name, (_, value) in totals.items()])
                .where(matchable).select("*", bucket, F.lit(0).alias("_o")))
    need = rows.select("_k", "_b", F.lit(True).alias("_need")).distinct()
    per_bucket = happened.groupBy("_k", "_b").agg(*[total.alias(name) for name, total in reduce.items()])
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = (per_bucket.join(need, ["_k", "_b"], "full")
              .select("_k", "_b", "_need", F.lit(-2).alias("_o"),
                      *[total.over(earlier).alias(name) for name, total in reduce.items()])
              .where("_need").drop("_need"))
    so_far = (Window.partitionBy("_k", "_b").orderBy(F.col("_t").asc_nulls_first(), "_o")
              .rowsBetween(Window.unboundedPreceding, 0))
    met = (rows.unionByName(happened.join(need.drop("_need"), ["_k", "_b"], "left_semi"), allowMissingColumns=True)
           .unionByName(before, allowMissingColumns=True)
           .select("_l", *[total.over(so_far).alias(name) for name, total in reduce.items()])
           .where("_l IS NOT NULL"))
    return (met.unionByName(keyed.where(~matchable).select("_l"), allowMissingColumns=True)
            .select("_l.*", *totals))
