"""Quality classifier that needs no labelled documents.

Overlapping heuristics vote on each document: poor, good or no opinion. Their
votes are counted over all documents, and expectation-maximisation estimates
how accurate each heuristic is, from how they agree. That gives every voting
pattern a posterior chance of good quality. These posterior labels, on a
bounded sample, train a linear scorer over hashed word endings, which then
judges every document, also where heuristics have no opinion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructType

from tempest.llm.textkernel import Words, mix, pieces, prefix_sums, stretch_hashes
from tempest.sources.tables import read_table

#: About so many documents train the scorer.
TRAINING_DOCUMENTS = 20_000
BUCKETS = 1 << 14
#: Share of a text's words (or letters) at which a heuristic votes good or poor.
HEURISTICS = {
    "words with symbols": (0.02, 0.15),
    "words with exclamation marks": (0.05, 0.3),
    "capital letters": (0.2, 0.5),
    "words equal to the one before": (0.05, 0.25),
    "table bars": (0.01, 0.1),
    "words seen before in the text": (0.8, 0.95),
}
MIN_WORDS = 5
FALSE_ALARMS = 0.01

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&<>{}[]\\^~=")] = True
#: Letters fall into capitals and others, digits into one class; other bytes stand for themselves.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91] = 65
_SHAPE[97:123] = 97
_SHAPE[128:] = 97
_SHAPE[48:58] = 48


def _per_text(words: Words, flags: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[words.bounds[1:]] - total[words.bounds[:-1]]


def _shares(words: Words) -> np.ndarray:
    """One row for each heuristic: its share in each text."""
    data, counts = words.data, np.maximum(np.diff(words.bounds), 1)

    def having(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[words.ends] > total[words.starts]

    def letters(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[words.offsets[1:]] - total[words.offsets[:-1]]

    owners = words.owners()
    again = np.zeros(len(owners), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owners[1:] == owners[:-1])
    distinct = np.array([len(np.unique(words.hashes[a:b]))
                         for a, b in zip(words.bounds[:-1], words.bounds[1:])], float)
    capitals = letters((data >= 65) & (data < 91))
    small = letters((data >= 97) & (data < 123))
    return np.stack([
        _per_text(words, having(_SYMBOLS[data])) / counts,
        _per_text(words, having(data == ord("!"))) / counts,
        capitals / np.maximum(capitals + small, 1),
        _per_text(words, again) / counts,
        _per_text(words, having(data == ord("|"))) / counts,
        1 - distinct / counts,
    ])


def _votes(words: Words) -> np.ndarray:
    """1 for poor, 0 for good, -1 for no opinion: a row for each heuristic."""
    limits = np.array(list(HEURISTICS.values()))
    shares = _shares(words)
    votes = np.where(shares >= limits[:, 1:], 1, np.where(shares <= limits[:, :1], 0, -1))
    votes[:, np.diff(words.bounds) < MIN_WORDS] = -1
    return votes


def _buckets(words: Words) -> np.ndarray:
    """Hashed shape of each word's ending, apart for words equal to the one before."""
    shapes = _SHAPE[words.data]
    hashes = stretch_hashes(prefix_sums(shapes), np.maximum(words.starts, words.ends - 3), words.ends)
    owners = words.owners()
    again = np.zeros(len(hashes), np.uint64)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owners[1:] == owners[:-1])
    return (mix(hashes + again) % np.uint64(BUCKETS)).astype(np.int64)


def vote_posteriors(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Chance of good quality for each pattern of votes, by expectation-maximisation.

    Documents are good or poor in one of several ways, one for each heuristic
    to start from. In each of these classes, a heuristic votes with rates of
    its own, independently of the others; rates and classes are estimated in
    turns. What marks the good class is that no heuristic calls more than
    ``FALSE_ALARMS`` of it poor.
    """
    alarms = patterns == 1
    poor = np.where(alarms.any(axis=1, keepdims=True), 0.9 * alarms, 0.05 / patterns.shape[1])
    poor /= np.maximum(1, alarms.sum(axis=1, keepdims=True))
    chance = np.column_stack([1 - poor.sum(axis=1), poor])
    for _ in range(steps):
        weight = counts[:, None] * chance
        scores = np.tile(np.log(weight.sum(axis=0) + 1e-3), (len(patterns), 1))
        for votes in patterns.T:
            rates = np.stack([weight[votes == v].sum(axis=0) + 0.01 for v in (-1, 0, 1)])
            rates /= rates.sum(axis=0)
            rates[2, 0] = min(rates[2, 0], FALSE_ALARMS)
            scores += np.log(rates)[votes + 1]
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
    return chance[:, 0]


def _pattern_code(votes: np.ndarray) -> np.ndarray:
    return ((votes + 1) * 3 ** np.arange(len(votes))[:, None]).sum(axis=0)


def _count_patterns(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many documents have each pattern; at most 3 ** heuristics rows reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(3 ** len(HEURISTICS), np.int64)
        for batch in pieces(batches, "text"):
            total += np.bincount(_pattern_code(_votes(Words(batch.column("text")))), minlength=len(total))
        codes = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(total[codes])], ["code", "n"])

    rows = (docs.select("text").mapInArrow(count, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")).collect())
    return np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], float)


def _fit(sample: DataFrame, posterior: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on bucket shares; the last is the intercept."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, shares, sizes, targets = [], [], [], []
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"))
            target = posterior[_pattern_code(_votes(words))]
            found = _buckets(words)
            for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                if b - a >= MIN_WORDS:
                    own, n = np.unique(found[a:b], return_counts=True)
                    buckets.append(own.astype(np.int32))
                    shares.append((n / (b - a)).astype(np.float32))
                    sizes.append(len(own))
                    targets.append(target[i])
        weights = np.zeros(BUCKETS + 1)
        if targets:
            column, share, goal = np.concatenate(buckets), np.concatenate(shares), np.array(targets)
            row = np.repeat(np.arange(len(sizes)), sizes)
            speed = np.full(BUCKETS + 1, 1e-8)
            for _ in range(400):
                score = np.bincount(row, share * weights[column], len(sizes)) + weights[-1]
                error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - goal
                slope = np.append(np.bincount(column, share * error[row], BUCKETS), error.sum())
                slope = slope / len(sizes) + 1e-6 * weights
                speed += slope ** 2
                weights -= 0.5 * slope / np.sqrt(speed)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tolist()])], ["weights"])

    row = sample.repartition(1).mapInArrow(fit, "weights array<double>").first()
    return np.array(row[0]) if row else np.zeros(BUCKETS + 1)


def quality_scores(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``quality``, from 0 (poor) to 1 (good), and ``accepted`` to each document.

    All other columns stay. Texts of under five words, null ones included,
    give no ground for a verdict: they get 1 and are accepted. Training reads
    about ``TRAINING_DOCUMENTS`` documents, chosen by a hash of
    ``doc_id`` and text; votes are counted over all.
    """
    docs = docs.drop("quality", "accepted")
    names = docs.columns
    codes, counts = _count_patterns(docs)
    posterior = np.ones(3 ** len(HEURISTICS))
    if len(codes):
        patterns = codes[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3 - 1
        posterior[codes] = vote_posteriors(patterns, counts)
    share = min(1.0, TRAINING_DOCUMENTS / max(counts.sum(), 1))
    weights = _fit(docs.filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text"), posterior)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"))
            count = np.diff(words.bounds)
            value = _per_text(words, weights[_buckets(words)]) / np.maximum(count, 1) + weights[-1]
            quality = np.where(count < MIN_WORDS, 1, 1 / (1 + np.exp(-np.clip(value, -30, 30))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(quality), pa.array(quality >= threshold)],
                [*names, "quality", "accepted"])

    schema = StructType([*docs.schema]).add("quality", DoubleType()).add("accepted", BooleanType())
    return docs.mapInArrow(score, schema)


def quality_scores_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of each of ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_scores(docs).select("doc_id", "quality", "accepted")
