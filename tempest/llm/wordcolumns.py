"""Column expressions on the words of a text, for jobs that stay inside Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column, separator: str = r"[\x20\x09-\x0D]+") -> Column:
    """The words between separators; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def word_shingles(words: Column, width: int) -> Column:
    """Hash of every ``width`` consecutive words; none if there are fewer."""
    return bound(words, lambda w: F.when(
        F.size(w) >= width,
        F.transform(F.sequence(F.lit(1), F.size(w) - (width - 1)),
                    lambda i: F.xxhash64(F.slice(w, i, width)))
    ).otherwise(F.array().cast("array<long>")))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast only for a table counted to be small; else Spark shuffles both sides."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df
