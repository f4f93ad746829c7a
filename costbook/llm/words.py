"""Words of whole text columns as numpy arrays.

Arrow hands a text column over as one run of UTF-8 bytes with offsets. Word
borders in these operators are always ASCII characters, so words are found and
hashed on the bytes themselves, for all texts of a block at once, without
making a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
SEGMENT_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C1B)  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def fold_table(separators: Iterable[int], lower: bool = False) -> np.ndarray:
    """What each byte counts as in a word: 0 for a separator, lower-case letters for A-Z if `lower`."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words of letters, digits and everything beyond ASCII, in lower case.
LETTERS = fold_table([*range(48), *range(58, 65), *range(91, 97), *range(123, 128)], lower=True)
#: Words of everything but white space, as written.
PRINTED = fold_table([32, *range(9, 14)])
PRINTED[0] = 1  # a NUL inside a text is part of a word


@dataclass
class Words:
    """Words of a block of texts: byte borders, hash, and each text's first word (one entry more than texts)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes of text; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            done = total[row - 1] if row else 0
            after = max(row + 1, int(np.searchsorted(total, done + limit, side="right")))
            yield batch.slice(row, after - row)
            row = after


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each text's offset in them; a null is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and len(column) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0] if len(column) else np.zeros(1, np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse."""
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, SEGMENT_BYTES + 1)
        _powers, _inverses = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, b)]) for b in (BASE, BASE_INVERSE))
    return _powers, _inverses


def hash_spans(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of codes[start:end] for each span; spans are sorted and don't overlap."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + SEGMENT_BYTES, side="right")))
        size = int(end[to - 1] - low)
        power, inverse = powers(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_VALUES[codes[low : low + size]] * power[:size], out=sums[1:])
        a, b = start[at:to] - low, end[at:to] - low
        out[at:to] = (sums[b] - sums[a]) * inverse[a]
        at = to
    return mix(out)


def find_words(column: pa.Array, table: np.ndarray, kinds: np.ndarray | None = None) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of each text, all bytes and the texts' offsets.

    With `kinds`, a word also ends where the next byte is of another kind.
    """
    data, offsets = text_bytes(column)
    codes = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = codes != 0
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    if kinds is not None and len(data):
        kind = kinds[data]
        border[1:-1] |= kind[1:] != kind[:-1]
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
    return Words(start, end, hash_spans(codes, start, end), np.searchsorted(start, offsets)), data, offsets


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each n consecutive values; values of neighbouring texts must be told apart by the caller."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * BASE + hashes[i : i + count]
    return mix(out)


def window_fits(words: Words, n: int) -> np.ndarray:
    """Whether the n words from each position on lie in one text."""
    count = max(0, len(words.hash) - n + 1)
    last = np.repeat(words.first[1:], np.diff(words.first))[:count]
    return np.arange(count) + n <= last


def count_by_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each text's offset and the next."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


class HashLookup:
    """Finds 64-bit hashes in a sorted list; a bitmap turns most strangers away first."""

    BITS = 20

    def __init__(self, hashes: np.ndarray):
        self.sorted = np.unique(hashes)
        self.seen = np.zeros(1 << self.BITS, bool)
        self.seen[(self.sorted >> np.uint64(64 - self.BITS)).astype(np.int64)] = True

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """The positions of `hashes` that hold a listed value."""
        if not len(self.sorted):
            return np.zeros(0, np.int64)
        maybe = np.flatnonzero(self.seen[(hashes >> np.uint64(64 - self.BITS)).astype(np.int64)])
        near = np.minimum(np.searchsorted(self.sorted, hashes[maybe]), len(self.sorted) - 1)
        return maybe[self.sorted[near] == hashes[maybe]]
