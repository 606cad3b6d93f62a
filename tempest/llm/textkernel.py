"""Vectorised text kernels shared by the jobs on documents.

A column of texts arrives as one Arrow buffer. These helpers find its words
and hash words, word windows and byte windows with array operations, so a
task handles millions of words a second without a Python object per word.

Words are maximal runs of bytes other than space and 0x09-0x0D. Those bytes
never occur inside a UTF-8 sequence, so working on bytes gives the same words
as working on characters. Hashes are 64 bits wide and the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
WORD_BYTES = ~_SPACE
#: Bytes of letters: a-z, A-Z and every byte of a character beyond ASCII.
LETTER_BYTES = np.zeros(256, bool)
LETTER_BYTES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(
    0, 2**64, 256, dtype=np.uint64)
_BASE = 0xD1342543DE82EF95 - 2
_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, up to ``size`` of them."""
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size + size // 4, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0][:size], _powers[1][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and the last ends."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about 2 MB of text, or one longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + PIECE_BYTES, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums that give the hash of any stretch of ``data`` in one subtraction."""
    powers, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:-1], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte stretches [start, end)."""
    _, inverses = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts])


class Words:
    """The words of a column of texts, in order.

    ``hashes``, ``starts`` and ``ends`` have one entry for each word;
    the words of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, column: pa.Array, fold: bool = False,
                 word_bytes: np.ndarray = WORD_BYTES) -> None:
        data, offsets = text_bytes(column)
        self.data = _LOWER[data] if fold else data
        self.offsets = offsets
        inside = word_bytes[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
        after = np.concatenate([inside[1:], [False]]) if len(data) else inside
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.sums = prefix_sums(self.data)
        self.hashes = stretch_hashes(self.sums, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, width: int) -> np.ndarray:
        """Hash of the ``width`` words from each word on; valid inside one text only."""
        count = len(self.hashes) - width + 1
        if count <= 0:
            return np.zeros(0, np.uint64)
        total = np.zeros(count, np.uint64)
        for k in range(width):
            total = total * np.uint64(_BASE) + self.hashes[k:k + count]
        return mix(total)


def shingle_sets(column: pa.Array, width: int, fold: bool) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer than ``width`` words has its whole sequence as its one
    shingle; a text without words has none.
    """
    words = Words(column, fold)
    windows = words.windows(width)
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if last - first >= width:
            yield np.unique(windows[first:last - width + 1])
        elif last > first:
            total = np.uint64(last - first)
            for value in words.hashes[first:last]:
                total = mix(np.array([total]) * np.uint64(_BASE) + value)[0]
            yield np.array([total], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def window_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums over hashes, for ``stretch_hashes`` of any run of them."""
    powers, _ = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return sums


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1:width - 1 + count])
