"""Spread the rows of keys that very many documents hold over many tasks.

Jobs that look for text in several documents compare the owners of each key (a
word sequence) in a window, and one window runs in one task. A line that a
third of all documents hold would keep that task busy for hours. A sample of
documents shows such keys. Their rows are then compared in parts: that other
documents hold them, too, is known. A key that the sample misses is compared
whole, so the sample decides where rows are compared, never the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.storage import saved
from tempest.llm.wordcolumns import broadcast_if_small

SAMPLED_DOCUMENTS = 5_000
#: Keys that so many of the sampled documents hold are frequent.
FREQUENT = 25
PARTS = 1_000


def sample_of(docs: DataFrame) -> DataFrame:
    """About ``SAMPLED_DOCUMENTS`` rows, chosen by a hash of ``doc_id``."""
    share = min(1_000_000, SAMPLED_DOCUMENTS * 1_000_000 // max(docs.count(), 1) + 1)
    return docs.filter(f"doc_id is not null and pmod(xxhash64(doc_id), 1000000) < {share}")


def frequent_keys(listed: DataFrame, key: str, owner: str) -> DataFrame:
    """Keys that many rows of a sample hold, among them two owners at least."""
    counts = listed.groupBy(key).agg(F.count("*").alias("n"), F.min(owner).alias("least"), F.max(owner).alias("most"))
    return saved(counts.filter(f"n >= {FREQUENT} and least <> most").select(key), "frequent")


def in_parts(rows: DataFrame, frequent: DataFrame, key: str, owner: str) -> DataFrame:
    """Add ``frequent``, and ``part``, in which all rows of one owner and key meet.

    Other keys have one part, so there a window over key and part sees every owner.
    """
    marked = broadcast_if_small(frequent.withColumn("frequent", F.lit(True)))
    return (rows.join(marked, key, "left").withColumn("frequent", F.col("frequent").isNotNull())
            .withColumn("part", F.when(F.col("frequent"), F.pmod(F.xxhash64(owner), F.lit(PARTS))).otherwise(0)))
