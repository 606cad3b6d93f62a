"""Remove word sequences that an earlier document has, too.

Comparing every window of 13 words with all others would shuffle the whole
corpus as window names. Recompression finds the few windows worth comparing.
Each round names adjacent pairs of symbols: a hash puts every symbol on the
left or right side, and a left one followed by a right one becomes one new
symbol. The decision depends on the two symbols alone, equal neighbours in a
run never pair, and names are hashes that all tasks agree on. So equal
word sequences get equal symbols inside, whatever stands around them.

After two rounds a symbol covers at most four words and depends on at most
three to either side. Each window is represented by one such symbol with its
surroundings. Spark groups these names: a window whose representative occurs
in one document only is no repeat. The names of the remaining windows decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempest.llm.frequent import frequent_keys, in_parts, sample_of
from tempest.llm.storage import saved
from tempest.llm.textkernel import (
    Words,
    mix,
    pieces,
    stretch_hashes,
    window_sums,
)
from tempest.llm.wordcolumns import broadcast_if_small
from tempest.sources.tables import read_table

WINDOW_WORDS = 13
ROUNDS = 2
#: Words beside a symbol that can decide its limits, after two rounds.
CONTEXT = 3
LONGEST_SYMBOL = 4


def _symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where the symbols of all texts start and end, after all rounds."""
    names, starts = words.hashes, np.arange(len(words.hashes))
    first = np.zeros(len(names) + 1, bool)
    first[words.bounds] = True
    for k in range(ROUNDS):
        left = mix(names + np.uint64(k)) & np.uint64(1) == 0
        pairs = np.zeros(len(names), bool)
        pairs[:-1] = left[:-1] & ~left[1:] & ~first[starts[1:]]
        merged = names.copy()
        at = np.flatnonzero(pairs)
        merged[at] = mix(names[at] * np.uint64(3) + mix(names[at + 1]))
        kept = np.ones(len(names), bool)
        kept[at + 1] = False
        names, starts = merged[kept], starts[kept]
    return starts, np.append(starts[1:], len(words.hashes))


def window_names(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window inside one text: its first word, its name, and its representative's name."""
    count = len(words.hashes)
    owners = words.owners()
    places = np.arange(max(0, count - WINDOW_WORDS + 1))
    places = places[owners[places] == owners[places + WINDOW_WORDS - 1]]
    if not len(places):
        return places, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    sums = window_sums(words.hashes)
    starts, ends = _symbols(words)
    context = stretch_hashes(sums, np.maximum(starts - CONTEXT, 0), np.minimum(ends + CONTEXT, count))
    low = np.searchsorted(starts, places + CONTEXT)
    high = np.searchsorted(ends, places + WINDOW_WORDS - CONTEXT, "right")
    least = np.full(len(places), np.iinfo(np.uint64).max, np.uint64)
    for k in range(WINDOW_WORDS - 2 * CONTEXT):
        at = low + k
        inside = at < high
        least[inside] = np.minimum(least[inside], context[at[inside]])
    return places, stretch_hashes(sums, places, places + WINDOW_WORDS), least


def _chosen(names: np.ndarray, wanted: list[int] | None) -> np.ndarray:
    """Which of the names are wanted."""
    return np.isin(names.view(np.int64), np.array(wanted or [], np.int64))


def _listed(docs: DataFrame, windows: bool) -> DataFrame:
    """Distinct names in each document: representatives, or windows.

    Where ``docs`` has a column ``shared``, only windows with such a representative count.
    """
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"))
            places, own, symbols = window_names(words)
            limits = np.searchsorted(places, words.bounds)
            wanted = batch.column("shared").to_pylist() if "shared" in batch.schema.names else None
            found, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                part = slice(limits[i], limits[i + 1])
                values = symbols[part]
                if windows:
                    values = own[part] if wanted is None else own[part][_chosen(values, wanted[i])]
                if doc_id is not None and len(values):
                    values = np.unique(values).view(np.int64)
                    found.append(values)
                    ids.append(np.full(len(values), doc_id))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), pa.array(np.concatenate(ids))], ["name", "doc_id"])

    return docs.mapInArrow(names, "name long, doc_id long")


def _named_twice(names: DataFrame, frequent: DataFrame) -> DataFrame:
    """The names of each document that another row has, too, as ``shared``."""
    by_name = Window.partitionBy("name", "part").orderBy("doc_id")
    other = F.col("frequent") | F.lag("doc_id").over(by_name).isNotNull() | F.lead("doc_id").over(by_name).isNotNull()
    return (in_parts(names, frequent, "name", "doc_id").withColumn("other", other).filter("other")
            .groupBy("doc_id").agg(F.collect_list("name").alias("shared")))


def _named_earlier(names: DataFrame, frequent: DataFrame) -> DataFrame:
    """The names of each document that one with a smaller ``doc_id`` has, as ``repeated``.

    The first owners in the parts of a frequent name are few; the first of them is the name's.
    """
    by_name = Window.partitionBy("name", "part").orderBy("doc_id")
    found = saved(in_parts(names, frequent, "name", "doc_id")
                  .withColumn("earlier", F.first("doc_id").over(by_name) < F.col("doc_id"))
                  .filter("earlier or frequent").select("name", "doc_id", "earlier"), "windows")
    firsts = found.filter("not earlier").groupBy("name").agg(F.min("doc_id").alias("least"))
    return (found.join(broadcast_if_small(firsts), "name", "left").filter("earlier or doc_id > least")
            .groupBy("doc_id").agg(F.collect_list("name").alias("repeated")))


def _keep_rest() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"))
            places, own, _ = window_names(words)
            limits = np.searchsorted(places, words.bounds)
            removed, texts = [], []
            rows = zip(batch.column("text").to_pylist(), batch.column("repeated").to_pylist())
            for i, (text, repeated) in enumerate(rows):
                parts = (text or "").encode().split()
                if repeated:
                    part = slice(limits[i], limits[i + 1])
                    starts = places[part][_chosen(own[part], repeated)] - words.bounds[i]
                    change = np.zeros(len(parts) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + WINDOW_WORDS, -1)
                    covered = np.cumsum(change[:-1]) > 0
                    parts = [w for w, gone in zip(parts, covered.tolist()) if not gone]
                removed.append(int(words.bounds[i + 1] - words.bounds[i]) - len(parts))
                texts.append(b" ".join(parts).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(words.bounds)),
                 pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])

    return keep


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """Remove each word inside a 13-word window that a document with a smaller ``doc_id`` has.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Rows with the same ``doc_id`` take nothing from each other. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the
    kept words joined by one space. Windows are judged on the input, not on
    what is left. Null, empty and short texts lose nothing, nor do rows
    without ``doc_id``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sample = sample_of(docs)

    def frequent(windows: bool) -> DataFrame:
        return frequent_keys(_listed(sample, windows), "name", "doc_id")

    shared = _named_twice(_listed(docs, windows=False), frequent(windows=False))
    windows = _listed(docs.join(shared, "doc_id", "left"), windows=True)
    repeated = _named_earlier(windows, frequent(windows=True))
    return docs.join(repeated, "doc_id", "left").mapInArrow(
        _keep_rest(), "doc_id long, n_words long, n_removed long, text string")


def repeated_words_removed_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a digest of what is left of each of ``documents``."""
    return remove_repeated_words(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
