"""The manifest against a tree built level by level in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tempest.llm import merkle_manifest as mm

SCHEMA = "doc_id long, source string, text string, root string, tree string, place long, digest string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, fanout):
    """Root, and for every node its siblings level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % fanout
            proofs[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + fanout])))
            at[i] = place // fanout
        nodes = [_hash(*nodes[k:k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def _rows(sizes):
    rng = random.Random(3)
    rows = [(i * 7 - 50, source, rng.choice(["", "é", "a\nb", None, "x" * i]))
            for source, size in sizes.items() for i in range(size)]
    return rows + [(-50, "b", "again"), (-50, "b", "again"), (None, "b", "no id")]


def _expected(rows, fanout):
    leaf = lambda row: _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf(row), row[0]))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([x[1] for x in sorted(by_source[s])], fanout) for s in order}
    root, above = _tree([trees[s][0] for s in order], fanout)
    return sorted((str(x[2]), x[1], trees[s][0], root, trees[s][1][i] + above[k])
                  for k, s in enumerate(order) for i, x in enumerate(sorted(by_source[s])))


@pytest.mark.parametrize("fanout,block", [(3, 4), (3, 9), (2, 2), (3, 4096)])
def test_every_proof_matches(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(mm, "BLOCK_LEAVES", block)
    rows = _rows({None: 1, "b": 101, "é": 10, "a": 3, "Z": 28})
    docs = spark.createDataFrame([(*r, "x", "y", 1, "z") for r in rows], SCHEMA).repartition(5)
    got = mm.merkle_manifest(docs, mm.leaf_digest("doc_id", "source", "text"), keep=["place"], fanout=fanout)
    got = got.withColumn("folded", mm.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in got) \
        == _expected(rows, fanout)
    assert {r.folded for r in got} == {r.root for r in got} and {r.place for r in got} == {1}


def test_one_row_and_no_row(spark):
    docs = spark.createDataFrame([(1, "a", "t", "", "", 1, "")], SCHEMA)
    row = mm.merkle_manifest(docs, mm.leaf_digest("text")).first()
    assert row.leaf == row.subroot == row.root == _hash("1:t") and row.proof == []
    assert mm.merkle_manifest(docs.limit(0), mm.leaf_digest("text")).isEmpty()
