"""Words of whole Arrow text columns as numpy arrays.

Texts are handled as UTF-8 bytes: a word is a run of bytes outside a set of
ASCII separators, so characters beyond ASCII always belong to words and are
never cut.  Every word gets a 64-bit hash from running sums of a polynomial
over the bytes, which makes hashing a word, or only its first bytes, a
subtraction; no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Texts are taken in runs of about this many bytes, which bounds the memory of
# the arrays made from them (a single longer text is a run of its own).
RUN_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(32)

# Texts can be long, so fewer rows travel to Python at a time than Spark's usual 10,000.
ROWS_AT_ONCE = 1000

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII but digits and lower-case letters; upper case is lowered first.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# The kind of each byte: small letters and characters beyond ASCII "a", capitals "A",
# digits "0"; marks and white space stand for themselves.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[ord("a"):ord("z") + 1] = _KIND[128:] = ord("a")
_KIND[ord("A"):ord("Z") + 1] = ord("A")
_KIND[ord("0"):ord("9") + 1] = ord("0")


def bound_batches(spark: SparkSession) -> None:
    """Let no more than ``ROWS_AT_ONCE`` rows travel to Python together in this session."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ROWS_AT_ONCE:
        spark.conf.set(key, ROWS_AT_ONCE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> _SHIFT)) * _MIX_1
    x = (x ^ (x >> _SHIFT)) * _MIX_2
    return x ^ (x >> _SHIFT)


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to n."""
    global _powers
    if len(_powers[0]) <= n:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(max(n, RUN_BYTES * 2) + 1, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


@dataclass
class Words:
    """Words of a run of texts, in order."""

    start: np.ndarray       # first byte of each word
    end: np.ndarray         # byte after each word
    first: np.ndarray       # index of each text's first word; one entry more than texts
    sums: np.ndarray        # running polynomial sums over the bytes

    def __len__(self) -> int:
        return len(self.start)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, most_bytes: int | None = None) -> np.ndarray:
        """64-bit hash of each word, or of its first ``most_bytes`` bytes."""
        end = self.end if most_bytes is None else np.minimum(self.end, self.start + most_bytes)
        raw = (self.sums[end] - self.sums[self.start]) * _power_tables(len(self.sums))[1][self.start]
        return mix(raw + (end - self.start).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; null is the empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def give_back_memory() -> None:
    """Return freed memory to the system; a worker that lives on would hold what its largest batch took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)          # in the GNU C library
    if trim:
        trim(0)


def runs(texts: pa.Array, most_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``most_bytes`` bytes together."""
    _, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, stop
        row = stop
    give_back_memory()


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True) -> Words:
    """Words of every text; ``lower`` folds A-Z only."""
    raw, offsets = text_bytes(texts)
    return split_bytes(LOWER[raw] if lower else raw, offsets, separators)


def split_bytes(raw: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE) -> Words:
    """Words of texts given as bytes and offsets."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    edge = np.zeros(len(raw) + 1, bool)          # a text begins here
    edge[offsets] = True
    word = inside[raw]
    before = np.concatenate(([False], word))
    after = np.concatenate((word, [False]))
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    powers = _power_tables(len(raw) + 1)[0]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[:len(raw)], out=sums[1:])
    return Words(start, end, np.searchsorted(start, offsets), sums)


def split_shapes(texts: pa.Array) -> Words:
    """The shapes of all words: "Hello!!" is "Aa!", as is "Ada!"."""
    raw, offsets = text_bytes(texts)
    kinds = _KIND[raw]
    kept = np.ones(len(kinds) + 1, bool)
    kept[1:-1] = kinds[1:] != kinds[:-1]
    kept[offsets] = True                              # a text's first byte, whatever stands before it
    return split_bytes(kinds[kept[:-1]], np.concatenate(([0], np.cumsum(kept[:-1])))[offsets])


def per_text_sum(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the words' values in each text."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[first[1:]] - total[first[:-1]]
