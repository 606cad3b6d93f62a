"""Similarity join of documents on word n-grams through a token-group matrix.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold. Comparing all pairs is out of the question, and so is listing all
linked pairs of a large family of near copies. The join works in these steps:

1. Documents with equal sets count as one set.
2. A set can only link if nearly all of its tokens occur in other sets, too:
   the rest of the corpus is one group, and its token union bounds the overlap.
   This is tested on a sample of the token space, chosen by token hash and so
   the same for all sets, and drops most documents without missing a link;
   those that pass are tested on all their tokens.
3. The remaining sets are dealt into small groups of similar sets by two
   min-hashes of their shared tokens and compared inside them. That joins
   nearly all of a family of near copies, however large, in linear time.
4. Each family found so, and each group of sets without links, is a group of
   the token-group matrix, which holds its token union. The tokens a set shares
   with the union of another group bound its overlap with every member. So do the
   tokens that no other set has: a set with many of them can only link with one that
   has few, and many near copies that just miss each other don't look for each other.
   Only groups whose bounds reach the threshold are opened, and there the exact
   similarity with each member decides.
5. Links are reduced to one edge a set and group, which keeps connectivity,
   and connected components give each document its class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempest.llm.frequent import frequent_keys, in_parts, sample_of
from tempest.llm.storage import saved
from tempest.llm.textkernel import mix, pieces, shingle_sets
from tempest.operators.components import components
from tempest.sources.tables import read_table

GROUP_SIZE = 256
#: Sets of fewer tokens are tested on all tokens, others on a share of the token space:
#: first all sets against the corpus, then the few that remain against groups.
SMALL_SET = 128
CORPUS_SHARE = 0.25
GROUP_SHARE = 0.5


def _limit(size: int, share: float) -> np.uint64:
    """Hashes up to this limit are in the tested part of the token space."""
    return np.uint64(2**64 - 1 if size < SMALL_SET or share == 1 else int(2**64 * share))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _largest_partner(size: int, percent: int) -> int:
    return size * 100 // percent


def _profiles(docs: DataFrame, width: int, percent: int, fold: bool) -> DataFrame:
    """Each document's set size, set fingerprint and number of tested tokens."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            rows = np.zeros((4, batch.num_rows), np.int64)
            for i, tokens in enumerate(shingle_sets(batch.column("text"), width, fold)):
                if len(tokens):
                    limit = _limit(_largest_partner(len(tokens), percent), CORPUS_SHARE)
                    rows[:, i] = (len(tokens), mix(tokens).sum().view(np.int64),
                                  mix(~tokens).sum().view(np.int64),
                                  np.searchsorted(tokens, limit, "right"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *map(pa.array, rows)],
                ["doc_id", "n_shingles", "set_key", "set_check", "n_tested"])

    return docs.mapInArrow(profile, "doc_id long, n_shingles long, set_key long, "
                                    "set_check long, n_tested long")


def _tokens(docs: DataFrame, width: int, percent: int, fold: bool, share: float,
            key: str | None = None) -> DataFrame:
    """Tokens in the tested part of the token space, with the set's fingerprint or the
    column ``key``; ``tested`` marks those that count towards the set's own bound.

    A set that one task meets again is not listed again.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in pieces(batches, "text"):
            keys = None if key is None else batch.column(key).to_pylist()
            found = [[np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]]
            for i, tokens in enumerate(shingle_sets(batch.column("text"), width, fold)):
                if not len(tokens):
                    continue
                own = int(mix(tokens).sum().view(np.int64)) if keys is None else keys[i]
                if own in met:
                    continue
                met.add(own)
                part = tokens[:np.searchsorted(tokens, _limit(len(tokens), share), "right")]
                found[0].append(part)
                found[1].append(np.full(len(part), own, np.int64))
                found[2].append(part <= _limit(_largest_partner(len(tokens), percent), share))
            tokens, own, tested = map(np.concatenate, found)
            yield pa.RecordBatch.from_arrays([_signed(tokens), pa.array(own), pa.array(tested)],
                                             ["token", "owner", "tested"])

    return docs.mapInArrow(listed, "token long, owner long, tested boolean")


def _missing(percent: int) -> F.Column:
    """How many tokens of a set a linked partner can lack."""
    return F.expr(f"n_shingles * {100 - percent} div 100")


def _linkable(tokens: DataFrame, frequent: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Sets of which enough tested tokens occur in other sets (``n_shared``), with two ``signatures``.

    ``frequent`` tokens are known to occur in several sets.

    A signature is a min-hash over the shared tokens alone: an edit that no
    other text has can't set a near copy apart from its family.
    """
    by_token = Window.partitionBy("token", "part").orderBy("owner")
    whole = by_token.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = (
        in_parts(tokens, frequent, "token", "owner").withColumn("previous", F.lag("owner").over(by_token))
        .withColumn("least", F.first("owner").over(whole))
        .withColumn("most", F.last("owner").over(whole))
        .filter("tested and (frequent or least <> most) and (previous is null or previous <> owner)")
        .groupBy(F.col("owner").alias("set_key"))
        .agg(F.count("*").alias("n_shared"),
             F.array(F.min("token"), F.min(F.xxhash64("token"))).alias("signatures")))
    return (sets.join(shared, "set_key")
            .filter(F.col("n_shared") >= F.col("n_tested") - _missing(percent)))


def _dealt(sets: DataFrame, which: int) -> DataFrame:
    """``doc_id`` and ``home``, a group of similar sets: those that share a signature, split at
    random where they are more than a group may hold. ``n`` is the number that share it."""
    sets = sets.select("doc_id", F.col("signatures")[which].alias("signature"))
    sizes = sets.groupBy("signature").agg(F.count("*").alias("n"))
    part = F.expr(f"pmod(xxhash64(doc_id, {which}), (n + {GROUP_SIZE - 1}) div {GROUP_SIZE})")
    return sets.join(sizes, "signature").select("doc_id", F.xxhash64("signature", part).alias("home"), "n")


def _qualifying(tokens: DataFrame, homes: DataFrame, percent: int) -> DataFrame:
    """Pairs of a set and a larger group (``home``) whose token union covers enough of the set.

    ``tokens`` are the sets' tokens with ``tested``; ``homes`` gives each set's own
    group and its size. Of two linked sets in different groups, the one in the
    smaller group finds the other, so a large family doesn't look for its stragglers.
    A group that qualifies has one of any tokens that are more than a partner
    can lack, so only each set's tokens in the fewest groups look for groups.
    Tokens that a member shares with no set at all (``least_own`` in each member, or
    more) add to the union of a pair, which rules out further groups.
    All tested tokens then give the bound.
    """
    matrix = (tokens.join(homes.select("doc_id", "size", "home", "least_own"), "doc_id")
              .select("token", "size", "home", "least_own").distinct())
    tested = tokens.filter("tested").select("doc_id", "token")
    sets = homes.join(tested.groupBy("doc_id").agg(F.count("*").alias("n_tested")), "doc_id")
    rarest = Window.partitionBy("doc_id").orderBy("n_homes", "token")
    candidates = (
        tested.join(matrix.groupBy("token").agg(F.count("*").alias("n_homes")), "token")
        .withColumn("place", F.row_number().over(rarest))
        .join(sets.select("doc_id", "n_shingles", "n_shared", F.struct("size", "home").alias("own")), "doc_id")
        .filter((F.col("place") <= _missing(percent) + 1) & (F.col("n_homes") > 1))
        .join(matrix, "token").filter(F.struct("size", "home") > F.col("own"))
        .filter(F.expr(f"{percent} * (n_shingles + least_own) <= 100 * n_shared")).select("doc_id", "home").distinct())
    return (candidates.join(tested, "doc_id").join(matrix, ["token", "home"])
            .groupBy("doc_id", "home").agg(F.count("*").alias("n_bound"))
            .join(sets.select("doc_id", "n_shingles", "n_tested"), "doc_id")
            .filter(F.col("n_bound") >= F.col("n_tested") - _missing(percent))
            .select("doc_id", "home"))


class _Group:
    """The sets of one group, indexed by token, and which of them are known to be linked."""

    def __init__(self, ids: list[int], sets: list[np.ndarray]) -> None:
        self.ids, self.roots = ids, {x: x for x in ids}
        self.sizes = np.array([len(x) for x in sets])
        flat = np.concatenate(sets)
        order = np.argsort(flat, kind="stable")
        self.tokens, self.owners = flat[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def root(self, x: int) -> int:
        while self.roots[x] != x:
            self.roots[x] = self.roots[self.roots[x]]
            x = self.roots[x]
        return x

    def linked(self, tokens: np.ndarray, percent: int) -> list[int]:
        """Members that a set of tokens links with."""
        low = np.searchsorted(self.tokens, tokens, "left")
        count = np.searchsorted(self.tokens, tokens, "right") - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        common = np.bincount(self.owners[at], minlength=len(self.ids))
        union = self.sizes + len(tokens) - common
        return [self.ids[i] for i in np.flatnonzero(100 * common >= percent * union)]

    def join(self, members: list[int]) -> None:
        for other in members[1:]:
            self.roots[self.root(other)] = self.root(members[0])

    def edges(self) -> list[tuple[int, int]]:
        return [(x, self.root(x)) for x in self.roots if self.root(x) != x]


def _compare(width: int, percent: int, fold: bool):
    """Exact comparison of the sets that opened a group with its members.

    Rows come sorted by group, members first. Memory holds the members of one
    group; the others stream by. Where none do, the members are compared with each other.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, sets, group = None, [], [], None

        def close() -> list[tuple[int, int]]:
            if group is None and len(ids) > 1:
                inner = _Group(ids, sets)
                for tokens in sets:
                    inner.join(inner.linked(tokens, percent))
                return inner.edges()
            return group.edges() if group else []

        for batch in pieces(batches, "text"):
            edges: list[tuple[int, int]] = []
            rows = zip(batch.column("home").to_pylist(), batch.column("member").to_pylist(),
                       batch.column("doc_id").to_pylist(),
                       shingle_sets(batch.column("text"), width, fold))
            for home, member, doc_id, tokens in rows:
                if home != at:
                    edges += close()
                    at, ids, sets, group = home, [], [], None
                if member:
                    ids.append(doc_id)
                    sets.append(tokens)
                    continue
                group = group or _Group(ids, sets)
                linked = group.linked(tokens, percent)
                if linked:
                    edges.append((doc_id, linked[0]))
                    group.join(linked)
            yield _edge_batch(edges)
        yield _edge_batch(close())

    return compare


def _edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([e[k] for e in edges], pa.int64()) for k in (0, 1)], ["a", "b"])


def ngram_classes(docs: DataFrame, width: int = 5, percent: int = 80,
                  fold: bool = True) -> DataFrame:
    """Class of each document under n-gram similarity.

    ``docs`` has ``doc_id`` (integer, unique) and ``text``; other columns are
    ignored. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that links lead to. ``fold`` lower-cases A-Z. Null and
    wordless texts have no shingles and link with nothing; shorter texts than
    ``width`` words have one shingle. A row without ``doc_id`` is returned
    with a null class. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    profiles = saved(_profiles(docs, width, percent, fold), "profiles")
    keys = ["set_key", "set_check", "n_shingles"]
    sets = (profiles.filter("n_shingles > 0 and doc_id is not null").groupBy(keys)
            .agg(F.min("doc_id").alias("doc_id"), F.first("n_tested").alias("n_tested")))

    def linkable_of(docs: DataFrame, sets: DataFrame, share: float, key: str | None = None) -> DataFrame:
        frequent = frequent_keys(_tokens(sample_of(docs), width, percent, fold, share, key), "token", "owner")
        return _linkable(_tokens(docs, width, percent, fold, share, key), frequent, sets, percent)

    linkable = linkable_of(docs, sets, CORPUS_SHARE)
    texts = saved(docs.join(linkable.select("doc_id", "n_shingles"), "doc_id"), "linkable")

    # the same test on all tokens, among what is left
    left = texts.select("doc_id", "n_shingles", F.col("doc_id").alias("set_key"),
                        F.col("n_shingles").alias("n_tested"))
    left = linkable_of(texts, left, 1, "doc_id")
    texts = saved(texts.join(left.select("doc_id", "n_shared", "signatures"), "doc_id"), "similar")

    def compared(rows: DataFrame) -> DataFrame:
        """Links found in ``home``, ``member``, ``doc_id``: one edge a set and group."""
        rows = (rows.join(texts.select("doc_id", "text"), "doc_id")
                .repartition("home").sortWithinPartitions("home", F.desc("member"))
                .select("home", "member", "doc_id", "text"))
        return saved(rows.mapInArrow(_compare(width, percent, fold), "a long, b long"), "links")

    # Families of near copies come together inside small groups, dealt twice.
    dealt = [_dealt(texts, which) for which in (0, 1)]
    inside = [compared(homes.filter("n > 1").select("home", F.lit(True).alias("member"), "doc_id"))
              for homes in dealt]
    family = components(inside[0].union(inside[1])).select(F.col("node").alias("doc_id"), "root")
    # A large family is then one group; other sets stay in the group they were compared in.
    large = family.groupBy("root").agg(F.count("*").alias("n")).filter(F.col("n") >= GROUP_SIZE // 4).select("root")
    home = F.when(F.col("root").isNull(), F.col("home")).otherwise(F.xxhash64("root"))
    homes = saved(texts.select("doc_id", "n_shingles", "n_shared").join(dealt[0].select("doc_id", "home"), "doc_id")
                  .join(family.join(large, "root"), "doc_id", "left")
                  .select("doc_id", "n_shingles", "n_shared", home.alias("home")), "homes")
    homes = homes.join(homes.groupBy("home").agg(
        F.count("*").alias("size"), F.min(F.col("n_shingles") - F.col("n_shared")).alias("least_own")), "home")
    tokens = saved(_tokens(texts, width, percent, fold, GROUP_SHARE, "doc_id")
                   .withColumnRenamed("owner", "doc_id"), "tokens")
    opened = saved(_qualifying(tokens, homes, percent), "opened")
    wanted = (homes.select("home", F.expr(f"(size + {GROUP_SIZE - 1}) div {GROUP_SIZE}").alias("parts")).distinct()
              .join(opened.select("home").distinct(), "home"))
    visits = (
        opened.join(wanted, "home").select(
            "home", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("member"),
            "doc_id")
        .unionByName(homes.join(wanted, "home").select(
            "home", F.expr("pmod(xxhash64(doc_id), parts)").alias("part"), F.lit(True).alias("member"), "doc_id")))
    across = compared(visits.select(F.xxhash64("home", "part").alias("home"), "member", "doc_id"))

    edges = inside[0].union(inside[1]).union(across)
    roots = components(edges)
    classes = (sets.select(*keys, F.col("doc_id").alias("node")).join(roots, "node", "left")
               .select(*keys, F.coalesce("root", "node").alias("root")))
    return (profiles.join(classes, keys, "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")))


def ngram_classes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near copies in ``documents``: four-word shingles, similarity 0.85."""
    return ngram_classes(read_table(spark, folder, "documents"), width=4, percent=85)


def one_of_each_class(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each class of near copies.

    Of rows with the same ``doc_id`` and text one is kept. Where one ``doc_id``
    has several texts, the first in order is compared. The others are kept, as
    are all rows without ``doc_id``: no class can name them.
    """
    reused = saved(docs.filter("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"))
                   .filter("n > 1").select("doc_id"), "reused-ids")
    distinct = docs.join(reused, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    ranked = saved(distinct.select(F.struct(*docs.columns).alias("row"), place.alias("place")), "reused")
    compared = docs.join(reused, "doc_id", "left_anti").unionByName(ranked.filter("place = 1").select("row.*"))
    copies = ngram_classes(compared, width, percent).filter("component_id < doc_id").select("doc_id")
    return (compared.join(copies, "doc_id", "left_anti")
            .unionByName(ranked.filter("place > 1").select("row.*")))
