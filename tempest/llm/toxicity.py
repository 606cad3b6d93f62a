"""Toxicity scores from a factorization machine over hashed terms.

Terms are the lower-case words of a text and their beginnings, hashed. Besides
a weight for each term, the machine learns a short vector for each; the inner
product of two vectors is the weight of both terms occurring together, so a
harmless word next to an insult can count although neither decides alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tempest.llm.textkernel import LETTER_BYTES, Words, mix, pieces, stretch_hashes
from tempest.sources.tables import read_table

#: At most about so many labelled documents train the model.
TRAINING_DOCUMENTS = 30_000
BUCKETS = 1 << 20
#: Terms that tell the classes apart best enter the model.
TERMS = 1024
FACTORS = 4
PREFIX_BYTES = 6
THRESHOLD = 0.7


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of each text, and the text that each belongs to."""
    words = Words(column, fold=True, word_bytes=LETTER_BYTES)
    owners = words.owners()
    long = np.flatnonzero(words.ends - words.starts > PREFIX_BYTES)
    starts = words.starts[long]
    prefixes = mix(stretch_hashes(words.sums, starts, starts + PREFIX_BYTES) + np.uint64(1))
    terms = np.concatenate([words.hashes, prefixes]) % np.uint64(BUCKETS)
    return terms.astype(np.int64), np.concatenate([owners, owners[long]])


def _distinct(terms: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(owners * BUCKETS + terms)
    return both % BUCKETS, both // BUCKETS


def _select(terms: np.ndarray, toxic: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Buckets whose rate in toxic texts departs most surely from that in the others."""
    rate = labels.mean()
    seen = np.bincount(terms, minlength=BUCKETS)
    hits = np.bincount(terms[toxic], minlength=BUCKETS)
    surprise = (hits - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1)
    best = np.argsort(-np.abs(surprise), kind="stable")[:TERMS]
    return best[np.abs(surprise[best]) > 2]


def _train(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, size: int) -> dict:
    """Fit weights and vectors by gradient steps scaled for each parameter.

    Both classes count the same in total, so that a score over 0.5 means that a
    text looks more like toxic texts than like others, however rare they are.
    """
    rate = labels.mean()
    importance = np.where(labels == 1, 0.5 / rate, 0.5 / (1 - rate)).astype(np.float32)
    present = np.zeros((len(labels), size), np.float32)
    present[rows, columns] = 1
    rng = np.random.default_rng(7)
    model = {"bias": np.zeros(1, np.float32),
             "weights": np.zeros(size, np.float32),
             "factors": rng.normal(0, 0.01, (size, FACTORS)).astype(np.float32)}
    speed = {k: np.full(v.shape, 1e-6, np.float32) for k, v in model.items()}
    for _ in range(30):
        for part in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 512)):
            x, y = present[part], labels[part]
            sums = x @ model["factors"]
            value = _value(model["bias"], x @ model["weights"], sums, x @ model["factors"] ** 2)
            error = ((1 / (1 + np.exp(-np.clip(value, -30, 30))) - y)
                     * importance[part] / len(y)).astype(np.float32)
            pull = x.T @ error
            slopes = {"bias": error.sum(keepdims=True),
                      "weights": pull + 1e-5 * model["weights"],
                      "factors": x.T @ (error[:, None] * sums) - pull[:, None] * model["factors"]
                      + 1e-4 * model["factors"]}
            for k, slope in slopes.items():
                speed[k] += slope ** 2
                model[k] -= 0.2 * slope / np.sqrt(speed[k])
    return model


def _value(bias: np.ndarray, linear: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> np.ndarray:
    return bias + linear + 0.5 * (sums ** 2 - squares).sum(axis=1)


def training_sample(labelled: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of about ``TRAINING_DOCUMENTS`` rows that have both.

    Rows are chosen by a hash of ``doc_id`` and ``text``, so copies of a text
    are thinned out like all others.
    """
    labelled = (labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
                .filter("toxic in (0, 1) and text is not null"))
    share = min(1.0, TRAINING_DOCUMENTS / max(labelled.count(), 1))
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(share * 1_000_000)
    return labelled.filter(chosen).select("text", "toxic")


def fit_toxicity(labelled: DataFrame) -> dict:
    """Learn from the ``training_sample`` of rows with ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    With no rows, or rows of one class only, the model scores every text with
    the rate it saw.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, rows, labels, count = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], 0
        for batch in pieces(batches, "text"):
            own, owners = _distinct(*_terms(batch.column("text")))
            terms.append(own)
            rows.append(owners + count)
            labels.append(batch.column("toxic").to_numpy())
            count += batch.num_rows
        labels = np.concatenate([*labels, np.zeros(0, np.int32)]).astype(np.float32)
        found, row = np.concatenate(terms), np.concatenate(rows)
        chosen = np.zeros(0, np.int64)
        rate = (labels.sum() + 0.5) / (count + 1)
        model = {"bias": np.log([rate / (1 - rate)]), "weights": np.zeros(0), "factors": np.zeros((0, FACTORS))}
        if 0 < labels.sum() < count:
            chosen = _select(found, labels[row] == 1, labels)
        if len(chosen):
            place = np.full(BUCKETS, -1)
            place[chosen] = np.arange(len(chosen))
            used = place[found] >= 0
            model = _train(row[used], place[found[used]], labels, len(chosen))
        values = [chosen, model["bias"], model["weights"], model["factors"].ravel()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([v.astype(float).tolist()], pa.list_(pa.float64())) for v in values],
            ["terms", "bias", "weights", "factors"])

    row = training_sample(labelled).repartition(1).mapInArrow(
        fit, "terms array<double>, bias array<double>, weights array<double>, factors array<double>").first() or ([], [0.0], [], [])
    return {"terms": np.array(row[0], np.int64), "bias": np.array(row[1]), "weights": np.array(row[2]),
            "factors": np.array(row[3]).reshape(-1, FACTORS)}


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """Add ``score``, from 0 to 1, to each row; null and empty texts have no terms and get a low one."""
    docs = docs.drop("score")
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(BUCKETS, -1, np.int32)
        place[model["terms"]] = np.arange(len(model["terms"]))
        for batch in pieces(batches, "text"):
            terms, owners = _terms(batch.column("text"))
            used = place[terms] >= 0
            terms, owners = _distinct(terms[used], owners[used])
            at, count = place[terms], batch.num_rows
            factors = model["factors"][at]

            def gather(values: np.ndarray) -> np.ndarray:
                return np.bincount(owners, values, count)

            sums = np.stack([gather(f) for f in factors.T], axis=1)
            squares = np.stack([gather(f ** 2) for f in factors.T], axis=1)
            value = _value(model["bias"], gather(model["weights"][at]), sums, squares)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(value, -30, 30))))],
                [*names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema]).add("score", DoubleType()))


def toxicity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Score ``documents`` with a model that never saw the labels of a held-out third."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.filter("not held_out").join(labels, "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
