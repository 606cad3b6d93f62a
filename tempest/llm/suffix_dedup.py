"""Remove byte strings that occur twice in the corpus, with suffix arrays.

A suffix array of the whole corpus fits nowhere, and most text repeats
nothing. So documents first give the names of a few 200-byte strings: the one
with the smallest hash in each 400-byte window. If a window occurs elsewhere,
so does its representative. Only stretches around representatives that occur
twice go on, with similar documents in the same shard.

Each shard sorts its suffixes by Larsson-Sadakane refinement: groups of equal
prefixes are split by the ranks of what follows, twice as far each time.
Common prefixes follow Kasai: where the neighbour of a suffix is the successor
of its predecessor's neighbour, their common prefix is one byte shorter, and
only the others are compared. Neighbours that share 400 bytes are repeats. What
is left, one string of each class, is merged across shards by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempest.llm.frequent import frequent_keys, in_parts, sample_of
from tempest.llm.storage import saved
from tempest.llm.textkernel import (
    pieces,
    prefix_sums,
    sliding_minimum,
    stretch_hashes,
    text_bytes,
)
from tempest.sources.tables import read_table

REPEAT_BYTES = 400
NAMED_BYTES = 200
SHARD_BYTES = 1_500_000
#: Text that a shared representative brings along, at most on average.
BYTES_PER_NAME = 250
#: Shards whose remaining strings are merged in one group.
MERGED_SHARDS = 4


SPAN = REPEAT_BYTES - NAMED_BYTES + 1


def _windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the 200-byte strings, the least in the window at each start, and the texts' offsets."""
    data, offsets = text_bytes(batch.column("text"))
    places = np.arange(max(0, len(data) - NAMED_BYTES + 1))
    names = stretch_hashes(prefix_sums(data), places, places + NAMED_BYTES)
    return names, sliding_minimum(names, SPAN), offsets


def _representatives(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """For each text, the representative's name of the window at each start."""
    _, least, offsets = _windows(batch)
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield least[start:max(start, end - REPEAT_BYTES + 1)].view(np.int64)


def _names(docs: DataFrame) -> DataFrame:
    """Distinct representatives of each document; ``twice`` if one has several places in it."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            names, least, offsets = _windows(batch)
            change = np.zeros(len(least) + 1, np.int64)
            long = np.flatnonzero(np.diff(offsets) >= REPEAT_BYTES)
            np.add.at(change, offsets[long], 1)
            np.add.at(change, offsets[long + 1] - REPEAT_BYTES + 1, -1)
            # a string represents a window if no window around it has only smaller ones
            margin = np.zeros(SPAN - 1, np.uint64)
            most = ~sliding_minimum(~np.concatenate(
                [margin, np.where(np.cumsum(change[:-1]) > 0, least, 0).astype(np.uint64), margin]), SPAN)
            places = np.flatnonzero((most[:len(names)] == names) & (most[:len(names)] > 0)) \
                if len(least) else np.zeros(0, np.int64)
            owners = np.searchsorted(offsets, places, "right") - 1
            sort = np.lexsort((names[places], owners))
            own, owners = names[places][sort], owners[sort]
            new = np.append(True, (own[1:] != own[:-1]) | (owners[1:] != owners[:-1]))[:len(own)]
            heads = np.flatnonzero(new)
            counts = np.diff(np.append(heads, len(own)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[heads].view(np.int64)),
                 batch.column("doc_id").take(pa.array(owners[heads])), pa.array(counts > 1)],
                ["name", "doc_id", "twice"])

    return docs.mapInArrow(listed, "name long, doc_id long, twice boolean").filter("doc_id is not null")


def _stretches(docs: DataFrame) -> DataFrame:
    """The parts of each document that windows with a ``shared`` representative cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            rows: list[tuple] = []
            table = zip(batch.column("doc_id").to_pylist(), batch.column("shard").to_pylist(),
                        batch.column("shared").to_pylist(), offsets, _representatives(batch))
            for doc_id, shard, shared, offset, names in table:
                starts = np.flatnonzero(np.isin(names, np.array(shared, np.int64))) if shared else []
                if len(starts):
                    breaks = np.flatnonzero(np.diff(starts) > REPEAT_BYTES)
                    firsts = starts[np.append(0, breaks + 1)]
                    ends = starts[np.append(breaks, len(starts) - 1)] + REPEAT_BYTES
                    rows += [(doc_id, shard, int(a), data[offset + a:offset + b].tobytes())
                             for a, b in zip(firsts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in
                 enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "shard", "place", "bytes"])

    return docs.mapInArrow(cut, "doc_id long, shard long, place long, bytes binary")


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` bytes."""
    size = len(data)
    padded = np.append(data, np.zeros(8, np.uint8))
    keys = np.zeros(size, np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | padded[k:k + size]
    order = np.argsort(keys)
    keys = keys[order]
    slots, ranks, reach = np.arange(size), np.empty(size, np.int64), 8
    places = order
    while True:
        new = np.append(True, keys[1:] != keys[:-1])
        ranks[places] = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        slots = slots[~(new & np.append(new[1:], True))]
        if not len(slots) or reach >= depth:
            return order
        places = order[slots]
        after = np.where(places + reach < size, ranks[np.minimum(places + reach, size - 1)] + 1, 0)
        keys = ranks[places] * (size + 1) + after
        sort = np.argsort(keys)
        keys, places = keys[sort], places[sort]
        order[slots] = places
        reach *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it.

    ``ends`` says for each place where its stretch of text ends.
    """
    sums = prefix_sums(data)

    def compared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.zeros(len(a), np.int64), np.minimum(ends[a] - a, ends[b] - b)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = stretch_hashes(sums, a, a + middle) == stretch_hashes(sums, b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    before = np.full(len(data), -2)
    before[order[1:]] = order[:-1]
    places = np.sort(order[1:])
    other = before[places]
    inherits = np.zeros(len(places), bool)
    inherits[1:] = (places[1:] == places[:-1] + 1) & (other[1:] == other[:-1] + 1)
    own = np.flatnonzero(~inherits)
    lengths = np.zeros(len(places), np.int64)
    lengths[own] = compared(places[own], other[own])
    heads = np.maximum.accumulate(np.where(inherits, 0, np.arange(len(places))))
    lengths = lengths[heads] - (places - places[heads])
    again = np.flatnonzero(lengths < 0)
    lengths[again] = compared(places[again], other[again])
    by_place = np.zeros(len(data), np.int64)
    by_place[places] = lengths
    return np.append(0, by_place[order[1:]])


def _sort_shard(buckets: int):
    """Repeats inside a shard, and one string of each class for the merge across shards."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        texts = table.column("bytes").to_pylist()
        lengths = np.array([len(x) for x in texts])
        offsets = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(texts), np.uint8)
        stretch = np.repeat(np.arange(len(texts)), lengths)
        ends = (offsets + lengths)[stretch]
        order = suffix_array(data, REPEAT_BYTES)
        order = order[ends[order] - order >= REPEAT_BYTES]
        same = common_prefixes(data, order, ends) >= REPEAT_BYTES
        repeated = same | np.append(same[1:], False)

        doc_ids, places = table.column("doc_id").to_numpy(), table.column("place").to_numpy()
        inside = np.sort(order[repeated])
        heads = np.flatnonzero(np.append(True, (np.diff(inside) > 1) | (np.diff(stretch[inside]) > 0))) \
            if len(inside) else inside
        first, last = inside[heads], inside[np.append(heads[1:], len(inside)) - 1] if len(inside) else inside
        at = stretch[first]
        rows = [{"bucket": int(table.column("shard")[0].as_py()) % buckets, "ids": doc_ids[at].tobytes(),
                 "places": (places[at] + first - offsets[at]).astype(np.int32).tobytes(),
                 "lasts": (places[at] + last - offsets[at]).astype(np.int32).tobytes()}]

        one = order[~same]
        single = ~repeated[~same]
        keys = stretch_hashes(prefix_sums(data), one, one + REPEAT_BYTES)
        at = stretch[one]
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        sort = np.lexsort((keys, bucket))
        limits = np.searchsorted(bucket[sort], np.arange(buckets + 1))
        where = np.where(single, places[at] + one - offsets[at], -1)
        for k in range(buckets):
            part = sort[limits[k]:limits[k + 1]]
            if len(part):
                own, index = np.unique(at[part], return_inverse=True)
                rows.append({"bucket": k, "keys": keys[part].tobytes(), "ids": doc_ids[own].tobytes(),
                             "index": index.astype(np.int32).tobytes(),
                             "places": where[part].astype(np.int32).tobytes()})
        return pa.Table.from_pylist(rows, _SHARD_ROWS)

    return run


_SHARD_ROWS = pa.schema([("bucket", pa.int64()), *((c, pa.binary()) for c in
                                                      ("keys", "ids", "index", "places", "lasts"))])


def _merge_shards(table: pa.Table) -> pa.Table:
    """Runs of repeated starts: those found inside a shard pass through; a string left over
    counts if another shard has it, too. Each sorted list is searched in the common one."""
    rows = table.to_pylist()
    ids, firsts, lasts = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    lists = [np.frombuffer(r["keys"], np.uint64) for r in rows if r["keys"] is not None]
    merged = np.sort(np.concatenate([np.zeros(0, np.uint64), *lists]))
    common = np.unique(merged[1:][merged[1:] == merged[:-1]])
    for row in rows:
        own, places = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["places"], np.int32)
        if row["keys"] is None:
            ids.append(own)
            firsts.append(places)
            lasts.append(np.frombuffer(row["lasts"], np.int32))
        elif len(common):
            keys = np.frombuffer(row["keys"], np.uint64)
            at = np.minimum(np.searchsorted(common, keys), len(common) - 1)
            hit = (common[at] == keys) & (places >= 0)
            ids.append(own[np.frombuffer(row["index"], np.int32)[hit]])
            firsts.append(places[hit])
            lasts.append(places[hit])
    return pa.table({"doc_id": np.concatenate(ids), "first": np.concatenate(firsts),
                     "last": np.concatenate(lasts)})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        rows = []
        for doc_id, text, firsts, lasts in zip(*(batch.column(c).to_pylist()
                                                 for c in ("doc_id", "text", "firsts", "lasts"))):
            data = (text or "").encode()
            removed = spans = 0
            if firsts:
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, firsts, 1)
                np.add.at(change, np.array(lasts) + REPEAT_BYTES, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed = int(gone.sum())
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                data = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((doc_id, len(data) + removed, removed, spans, data))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove every byte inside a 400-byte string that starts anywhere else, too.

    ``docs`` has ``doc_id`` (integer, unique) and ``text``; other columns are
    ignored. All places of a repeated string go, in the same document, too;
    strings are judged on the input. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining bytes,
    which can end inside a character. Null, empty and short texts lose
    nothing, nor do rows without ``doc_id``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    frequent = frequent_keys(_names(sample_of(docs)), "name", "doc_id")
    by_name = Window.partitionBy("name", "part").orderBy("doc_id")
    shared = saved(
        in_parts(_names(docs), frequent, "name", "doc_id")
        .withColumn("other", F.col("frequent") | F.lag("doc_id").over(by_name).isNotNull()
                    | F.lead("doc_id").over(by_name).isNotNull())
        .filter("twice or other").groupBy("doc_id")
        .agg(F.collect_list("name").alias("shared"), F.min("name").alias("family"),
             (F.count("*") * BYTES_PER_NAME).alias("size")), "shared")

    # similar documents share a shard; families larger than a shard are split at random
    families = shared.groupBy("family").agg(F.sum("size").alias("family_size"))
    shards = (shared.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES + 1
    part = F.expr(f"pmod(xxhash64(doc_id), family_size div {SHARD_BYTES} + 1)")
    placed = (shared.join(families, "family")
              .select("doc_id", "shared", F.pmod(F.xxhash64("family", part), F.lit(shards)).alias("shard")))

    repeats = (
        _stretches(docs.join(placed, "doc_id", "left"))
        .groupBy("shard").applyInArrow(
            _sort_shard(shards // MERGED_SHARDS + 1), "bucket long, keys binary, ids binary, index binary, places binary, lasts binary")
        .groupBy("bucket").applyInArrow(_merge_shards, "doc_id long, first int, last int")
        .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
        .select("doc_id", F.col("runs.first").alias("firsts"), F.col("runs.last").alias("lasts")))
    return docs.join(repeats, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes_removed_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a digest of what is left of each of ``documents``."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
