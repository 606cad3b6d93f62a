"""Keyed merges: last-write-wins staging, first-write-wins loading, fresh ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def upsert_latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple (last write wins).

    ``rows`` is the union of what is stored and what arrived; the result does
    not depend on row order, and applying it again changes nothing. A
    ``max`` over a struct is a partial aggregate, so hot keys are reduced
    before the shuffle.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values if c not in order])
    return (rows.groupBy(*keys).agg(F.max(packed).alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values]))


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per key: the one with the least ``order`` tuple (first write wins).

    ``count_as`` names a column for the number of rows of the key.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values if c not in order])
    counted = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    return (rows.groupBy(*keys).agg(F.min(packed).alias("_w"), *counted)
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values], *([count_as] if count_as else [])))


def insert_if_absent(stored_keys: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The incoming rows whose key is not stored yet (an anti join on the keys)."""
    return incoming.join(stored_keys.select(*keys).distinct(), list(keys), "left_anti")


def assign_ids(df: DataFrame, start: int, bucket: Column, order: Sequence[str],
               id_col: str = "id") -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` deterministically and without
    a single-partition sort.

    Rows are counted per ``bucket`` (e.g. the hour of the observation); a
    window over those few counts gives each bucket its offset, and a
    ``row_number`` within the bucket (ordered by ``order``) finishes the
    number. The same input always gets the same ids, so a retried load
    writes identical rows.
    """
    b = df.withColumn("_bucket", bucket)
    offsets = (b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(
                   F.sum("_n").over(Window.orderBy(F.col("_bucket").asc_nulls_first())
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("_n"))
    within = Window.partitionBy("_bucket").orderBy(*order)
    return (b.join(offsets, b["_bucket"].eqNullSafe(offsets["_bucket"])).drop(offsets["_bucket"])
            .withColumn(id_col, (F.lit(start) + F.col("_off") + F.row_number().over(within)).cast("long"))
            .drop("_bucket", "_off"))
