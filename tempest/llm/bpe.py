"""Byte-level BPE encoding and decoding of whole texts.

The tokenizer comes from a ``tokenizer.json`` file of the common format. A
text is cut at special tokens, then into words by the byte-level split
pattern. A word is encoded with a contiguous rank array: its parts and the
merge rank of each adjacent pair lie side by side; the smallest rank is found
by a scan, its boundary deleted and the two neighbouring ranks refreshed.
Words too long for repeated scans keep the same order of merges in a heap.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tempest.llm.textkernel import pieces
from tempest.sources.tables import read_table

#: The split pattern of byte-level BPE tokenizers.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NO_MERGE = 1 << 62
SCANNED_PARTS = 200
CACHED_WORDS = 300_000


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a vocabulary file."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Tokenizer(dict):
    """Encodes and decodes texts; as a dict, it remembers the ids of words it met."""

    def __init__(self, definition: bytes) -> None:
        super().__init__()
        spec = json.loads(definition)
        letters = _byte_letters()
        to_byte = {letter: b for b, letter in enumerate(letters)}
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, k in vocab.items():
            self.pieces[k] = bytes(to_byte[c] for c in token)
        for token, k in self.special.items():
            self.pieces[k] = token.encode()
        self.byte_ids = [vocab[letter] for letter in letters]
        self.pairs = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.pairs[vocab[left], vocab[right]] = rank << 32 | vocab[left + right]
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") \
            if self.special else None

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        parts = [self.byte_ids[b] for b in word.encode()]
        ids = tuple((self._scan if len(parts) <= SCANNED_PARTS else self._heap)(parts))
        if len(word) < 100:
            self[word] = ids
        return ids

    def _scan(self, parts: list[int]) -> list[int]:
        def rank(i: int) -> int:
            return self.pairs.get((parts[i], parts[i + 1]), NO_MERGE)

        ranks = [rank(i) for i in range(len(parts) - 1)]
        while ranks and (least := min(ranks)) < NO_MERGE:
            i = ranks.index(least)
            parts[i] = least & 0xFFFFFFFF
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(i - 1)
            if i < len(ranks):
                ranks[i] = rank(i)
        return parts

    def _heap(self, parts: list[int]) -> list[int]:
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < size:
                merge = self.pairs.get((parts[i], parts[after[i]]))
                if merge is not None:
                    heapq.heappush(heap, (merge >> 32, i, merge, parts[i], parts[after[i]]))

        for i in range(size):
            offer(i)
        while heap:
            _, i, merge, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= size or parts[j] != right:
                continue
            parts[i], parts[j] = merge & 0xFFFFFFFF, -1
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, special tokens in it included."""
        found = []
        for k, part in enumerate(self.cut.split(text) if self.cut else [text]):
            found.append([(self.special[part],)] if k % 2 else map(self.__getitem__, SPLIT.findall(part)))
        return np.fromiter(chain.from_iterable(chain.from_iterable(found)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


_loaded: dict[int, Tokenizer] = {}


def _tokenizer(definition) -> Tokenizer:
    """The tokenizer of a broadcast definition; a worker builds it once."""
    key = hash(definition.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Tokenizer(definition.value)
    return _loaded[key]


def _definition(spark: SparkSession, tokenizer_file: str | None):
    """Read the tokenizer file on the driver and send it, a few MB at most, to the executors."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_and_decode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Replace ``text`` by its token ``ids`` and by ``decoded``, the text they stand for.

    Other columns stay, except those named ``ids`` or ``decoded``. A null text
    counts as empty and has no ids. ``tokenizer_file`` defaults to the
    byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = docs.drop("ids", "decoded")
    definition = _definition(docs.sparkSession, tokenizer_file)
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in pieces(batches, "text"):
            ids = [tokenizer.encode(text or "") for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            decoded = pa.array([tokenizer.decode(x.tolist()) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), lists, decoded],
                                             [*kept, "ids", "decoded"])

    schema = docs.select(kept).schema.add("ids", ArrayType(IntegerType())).add("decoded", "string")
    return docs.select(*kept, "text").mapInArrow(run, schema)


def token_digests_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_and_decode(docs).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
