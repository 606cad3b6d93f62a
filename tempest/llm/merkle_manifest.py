"""A Merkle manifest of a dataset: one root, and for every row a proof that it belongs to it.

Each row is a leaf. The leaves of a source, in order of ``doc_id``, form a tree
in which every ``fanout`` consecutive nodes are hashed into one, and the roots
of the sources form a tree on top. Who has the root can check a single row with
the siblings on its way up, without the rest of the data.

The trees are built by a butterfly exchange. Leaves are dealt into partitions,
aligned blocks of a power of ``fanout``, and each hashes its own subtree. Then,
round by round, groups of ``fanout`` blocks at the same place in neighbouring
subtrees swap their subtree roots, and every one of them hashes the parent. The
work is redundant, but after the last round each block knows the root and all
siblings above it, and nothing has to be handed down again. A round moves a few
hashes for each block. Texts are read once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempest.llm.storage import saved
from tempest.llm.wordcolumns import bound

BLOCK_LEAVES = 4096
_PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*columns: Column | str) -> Column:
    """Hash of a row's values: each with its length in bytes before it, ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    told = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*told), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _siblings(nodes: Column, at: Column, fanout: int) -> Column:
    """The nodes hashed together with the one at place ``at`` (from 0), before and after it."""
    place = at % fanout
    return F.struct(_joined(F.slice(nodes, at - place + 1, place)).alias("before"),
                    _joined(F.slice(nodes, at + 2, fanout - 1 - place)).alias("after"))


def _levels(leaves: Column, lone: Column, height: int, fanout: int) -> Column:
    """All levels of a block's subtree, leaves first. A ``lone`` block ends at its first single node."""
    def parents(nodes: Column) -> Column:
        last = F.floor((F.size(nodes) - 1) / fanout).cast("int")
        return F.transform(F.sequence(F.lit(0), last),
                           lambda i: F.sha2(_joined(F.slice(nodes, i * fanout + 1, fanout)), 256))

    def grow(levels: Column, _: Column) -> Column:
        return bound(F.element_at(levels, -1), lambda top: F.when(lone & (F.size(top) == 1), levels)
                     .otherwise(F.concat(levels, F.array(parents(top)))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(height)), F.array(leaves), grow)


def _blocks(nodes: DataFrame, height: int, fanout: int) -> DataFrame:
    """Deal ``tree``, ``key``, ``digest`` and ``kept`` into aligned blocks of each tree.

    Rows are sorted into ranges, and the number of a tree's rows in earlier
    ranges gives each row its place, so a tree of any size is spread over tasks.
    """
    nodes = saved(nodes, "hashed")  # sorting into ranges reads its input twice
    ranges = saved(nodes.repartitionByRange("tree", "key", "digest")
                   .withColumn("part", F.spark_partition_id()), "leaves")
    parts = Window.partitionBy("tree")
    earlier = parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (ranges.groupBy("tree", "part").agg(F.count("*").alias("n"))
              .select("tree", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
                      F.sum("n").over(parts).alias("n_leaves")))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy("key", "digest")) - 1
    size = fanout ** height
    return saved(
        ranges.withColumn("place", place).join(counts, ["tree", "part"])
        .withColumn("place", F.col("offset") + F.col("place"))
        .groupBy("tree", F.expr(f"place div {size}").alias("block"),
                 F.expr(f"(n_leaves + {size - 1}) div {size}").alias("n_blocks"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "kept"))).alias("leaves")), "blocks")


def _swap(states: DataFrame, span: int, fanout: int) -> DataFrame:
    """One round: blocks learn the roots of the ``span`` blocks wide subtrees beside their own.

    Where a tree's last subtree is short, its blocks also answer for the places it lacks.
    """
    subtree, offset = F.expr(f"block div {span}"), F.expr(f"block % {span}")
    width = lambda tree: F.least(F.lit(span), F.col("n_blocks") - tree * span)
    first = subtree - subtree % fanout

    def places(tree: Column) -> Column:
        return F.when((tree * span < F.col("n_blocks")) & (offset < width(tree)),
                      F.transform(F.sequence(offset, width(tree) - 1, width(subtree)), lambda x: tree * span + x))

    sent = states.select(
        "tree", "n_blocks", F.struct(subtree.alias("subtree"), "root").alias("found"),
        F.explode(F.flatten(F.array_compact(F.array(*[places(first + k) for k in range(fanout)])))).alias("to"),
        "block", "path")
    met = sent.groupBy("tree", "n_blocks", F.col("to").alias("block")).agg(
        F.sort_array(F.collect_list("found"))["root"].alias("roots"),
        F.first(F.when(F.col("to") == F.col("block"), F.col("path")), ignorenulls=True).alias("path"),
        F.first(F.when(F.col("to") == F.col("block"), F.col("found.root")), ignorenulls=True).alias("root"))
    grows = F.col("n_blocks") > span
    return met.select(
        "tree", "n_blocks", "block",
        F.when(grows, F.sha2(_joined(F.col("roots")), 256)).otherwise(F.col("root")).alias("root"),
        F.when(grows, F.concat("path", F.array(_siblings(F.col("roots"), subtree % fanout, fanout))))
        .otherwise(F.col("path")).alias("path"))


def _exchange(nodes: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """The blocks of all trees with their levels, and what each learns from the others.

    The second table has ``tree``, ``block``, the tree's ``root`` and the
    ``path`` of siblings above the block.
    """
    height = max(1, int(math.log(BLOCK_LEAVES, fanout)))
    blocks = _blocks(nodes, height, fanout)
    blocks = blocks.withColumn("levels", _levels(F.col("leaves.digest"), F.col("n_blocks") == 1, height, fanout))
    states = saved(blocks.select("tree", "n_blocks", "block", F.element_at(F.element_at("levels", -1), 1).alias("root"),
                                 F.array().cast(_PATH).alias("path")), "subtrees")
    widest, span = states.agg(F.max("n_blocks")).first()[0] or 0, 1
    while span < widest:
        states = saved(_swap(states, span, fanout), "subtrees")
        span *= fanout
    return blocks, states.drop("n_blocks")


def _proven(blocks: DataFrame, above: DataFrame, fanout: int) -> DataFrame:
    """The leaves of all blocks, each with its siblings up to the end of the block's ``path``."""
    steps = F.array(*[F.lit(fanout ** k) for k in range(int(math.log(BLOCK_LEAVES, fanout)) + 2)])

    def proof(at: Column) -> Column:
        inside = F.transform(F.slice("levels", 1, F.size("levels") - 1), lambda nodes, k: _siblings(
            nodes, F.floor(at / F.get(steps, k)).cast("int"), fanout))
        return F.concat(inside, F.col("path"))

    leaves = F.transform("leaves", lambda leaf, at: F.struct(
        leaf["kept"].alias("kept"), leaf["digest"].alias("digest"), proof(at).alias("proof")))
    others = [c for c in above.columns if c not in ("tree", "block", "path")]
    return (blocks.join(above, ["tree", "block"]).select(*others, F.explode(leaves).alias("leaf"))
            .select(*others, "leaf.*"))


def merkle_manifest(docs: DataFrame, leaf: Column, group: str = "source", order: str = "doc_id",
                    keep: Sequence[str] = (), fanout: int = 3) -> DataFrame:
    """Each row's leaf hash, its group's root, the root of all, and the proof.

    ``leaf`` is a row's hash, for instance ``leaf_digest`` of its columns. Returns
    the columns ``order`` and ``keep``, then ``leaf``, ``subroot``, ``root`` and
    ``proof``: for each level from the leaf up, the hashes joined ``before`` and
    ``after`` its own. Every run of ``fanout`` nodes becomes one, the last run even
    if it has one node, while a level has several. Groups come in order, null
    first; rows by ``order``, then by leaf, so repeated rows each have their leaf.
    An empty table gives an empty result.
    """
    nodes = docs.select(F.struct(F.col(group).alias("group")).alias("tree"), F.col(order).alias("key"),
                        leaf.alias("digest"), F.struct(order, *keep).alias("kept"))
    blocks, inner = _exchange(nodes, fanout)
    groups = inner.filter("block = 0").select(
        F.struct(F.lit(0).alias("group")).alias("tree"), F.col("tree").alias("key"),
        F.col("root").alias("digest"), F.col("tree").alias("kept"))
    outer = _proven(*_exchange(groups, fanout), fanout).select(
        F.col("kept").alias("tree"), "root", F.col("proof").alias("outer"))
    above = (inner.withColumnRenamed("root", "subroot").join(outer, "tree")
             .select("tree", "block", "subroot", "root", F.concat("path", "outer").alias("path")))
    return _proven(blocks, above, fanout).select("kept.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of a proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(
        F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One hash for all siblings of a proof, from the leaf up."""
    return F.sha2(_joined(F.transform(proof, lambda level: F.concat(level["before"], level["after"]))), 256)
