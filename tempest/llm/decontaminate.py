"""Find benchmark items inside documents.

A test item is short and may sit anywhere in a long document, so similarity of
whole texts says nothing; what counts is how much of the item a document
contains. Items are partitioned by size. In each partition, an item's MinHash
sketch is its smallest shingle hashes, as many as a document may lack plus
one: whatever contains enough of the item must contain one of them. That finds
every candidate, without parameters to tune. Exact shingle containment then
decides. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm.storage import saved
from tempest.llm.wordcolumns import broadcast_if_small, split_words, word_shingles
from tempest.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINED_PERCENT = 80


def _shingles(text: Column) -> Column:
    """Shingles of the lower-case words; punctuation doesn't count."""
    return word_shingles(split_words(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), SHINGLE_WORDS)


def find_contamination(docs: DataFrame, benchmark: DataFrame,
                       percent: int = CONTAINED_PERCENT) -> DataFrame:
    """Pairs of a document and a benchmark item of which it contains ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Returns ``doc_id``, ``item_id``,
    ``n_item`` (distinct shingles of the item) and ``n_shared``. Null texts and
    texts under five words match nothing. Repeated rows give one pair.
    """
    items = saved(
        benchmark.filter("item_id is not null")
        .select("item_id", F.array_distinct(_shingles(F.col("text"))).alias("shingles"))
        .filter("size(shingles) > 0")
        .select("item_id", "shingles", F.size("shingles").alias("n_item"),
                F.floor(F.log2(F.size("shingles"))).cast("int").alias("size_class")), "items")
    # the largest item of a partition, 2 ** (size_class + 1) - 1, sets the sketch size for all in it
    sketch_size = F.expr(
        f"int((shiftleft(2, size_class) - 1) * {100 - percent} div 100) + 1")
    sketches = items.select("item_id", F.explode(
        F.slice(F.sort_array("shingles"), F.lit(1), sketch_size)).alias("shingle"))
    found = docs.filter("doc_id is not null").select("doc_id", "text")
    candidates = saved(
        found.select("doc_id", F.explode(_shingles(F.col("text"))).alias("shingle"))
        .join(broadcast_if_small(sketches), "shingle").select("doc_id", "item_id").distinct(),
        "candidates")
    whole = items.select("item_id", "n_item", F.explode("shingles").alias("shingle"))
    return (
        found.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", F.explode(F.array_distinct(_shingles(F.col("text")))).alias("shingle"))
        .join(broadcast_if_small(whole), "shingle")
        .dropDuplicates(["doc_id", "item_id", "shingle"])
        .groupBy("doc_id", "item_id", "n_item").agg(F.count("*").alias("n_shared"))
        .join(candidates, ["doc_id", "item_id"], "left_semi")
        .filter(F.col("n_shared") * 100 >= F.col("n_item") * percent)
        .select("doc_id", "item_id", F.col("n_item").cast("long"), "n_shared"))


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leave out the documents that contain a benchmark item."""
    return docs.join(find_contamination(docs, benchmark).select("doc_id").distinct(),
                     "doc_id", "left_anti")


def contamination_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in ``documents``."""
    return find_contamination(read_table(spark, folder, "documents"),
                              read_table(spark, folder, "benchmark"))
