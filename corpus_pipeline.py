"""Turn ``documents`` into token ids for training, in five stages.

Documents of poor quality go first, then all but one of each class of near
copies, then those that contain benchmark items. What remains gets surrogates
for personal data and is encoded. Each stage writes a table that the next one
reads, so a lost executor costs a task, not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm.bpe import encode_and_decode
from tempest.llm.decontaminate import without_contamination
from tempest.llm.ngram_join import one_of_each_class
from tempest.llm.pii import replace_pii, surrogate_key
from tempest.llm.quality_classifier import quality_scores
from tempest.llm.storage import saved
from tempest.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return quality_scores(docs).filter("accepted").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class: five-word shingles, similarity 0.8."""
    return one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that contain no item of ``benchmark``."""
    return without_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data and secrets."""
    hidden = replace_pii(docs, surrogate_key()).drop("n_entities")
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids and their number; the text they decode to stands as ``text``."""
    return (encode_and_decode(docs).withColumnRenamed("decoded", "text")
            .withColumn("n_tokens", F.size("ids").cast("long"))
            .select(*docs.columns, "ids", "n_tokens"))


STAGES = [
    ("quality", drop_poor_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; return what the last one wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
