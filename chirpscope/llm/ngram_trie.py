"""A two-level n-gram trie in Elias-Fano form.

Words that serve as context stand in the first level, their successors in the
second.  Both levels, and the pointers from one to the other, are rising rows of
numbers, stored as low bytes and a bit row of the high parts.  A level is a flat
buffer, so a saved trie is mapped into memory and not parsed.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# Codes 1 to 255 stand for logarithms from LEAST_LOG to 0; 0 is "not in the trie".
LEAST_LOG = -8.0


def quantise(log10: np.ndarray) -> np.ndarray:
    return np.clip(np.rint((log10 - LEAST_LOG) / -LEAST_LOG * 254) + 1, 1, 255).astype(np.uint8)


def probability(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10.0 ** ((codes.astype(float) - 1) / 254 * -LEAST_LOG + LEAST_LOG), 0.0)


class Rising:
    """A row of 64-bit numbers that never fall."""

    def __init__(self, n: int, low_bytes: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bytes, self._low, self._high = n, low_bytes, low, high
        places = np.flatnonzero(np.unpackbits(high))                     # of the ones: high part + index
        self.high = (places - np.arange(n)).astype(np.uint64)

    @classmethod
    def of(cls, values: np.ndarray) -> Rising:
        values = values.astype(np.uint64)
        n = len(values)
        spread = int(values[-1]) // n if n else 0
        low_bytes = min(7, max(0, (spread.bit_length() + 7) // 8))
        high = values >> np.uint64(8 * low_bytes)
        bits = np.zeros(int(high[-1]) + n + 1 if n else 1, np.uint8)
        bits[high.astype(np.int64) + np.arange(n)] = 1
        low = values.view(np.uint8).reshape(-1, 8)[:, :low_bytes]
        return cls(n, low_bytes, np.ascontiguousarray(low), np.packbits(bits))

    def low(self, at: np.ndarray | slice) -> np.ndarray:
        wide = np.zeros((len(self._low[at]), 8), np.uint8)
        wide[:, :self.low_bytes] = self._low[at]
        return wide.view(np.uint64).ravel()

    def all(self) -> np.ndarray:
        return (self.high << np.uint64(8 * self.low_bytes)) | self.low(slice(None))

    def dump(self) -> bytes:
        return struct.pack("<qqq", self.n, self.low_bytes, len(self._high)) + self._low.tobytes() + self._high.tobytes()

    @classmethod
    def load(cls, data, at: int) -> tuple[Rising, int]:
        n, low_bytes, size = struct.unpack_from("<qqq", data, at)
        at += 24
        low = np.frombuffer(data, np.uint8, n * low_bytes, at).reshape(n, low_bytes)
        high = np.frombuffer(data, np.uint8, size, at + n * low_bytes)
        return cls(n, low_bytes, low, high), at + n * low_bytes + size


@dataclass
class Trie:
    """Contexts with their counts; for each, its successors' codes in order of their hashes."""

    contexts: Rising
    first: Rising              # where each context's successors begin; one entry more than contexts
    successors: Rising         # rank of the context in the upper, hash of the word in the lower half
    counts: np.ndarray
    codes: np.ndarray

    @classmethod
    def build(cls, contexts: np.ndarray, counts: np.ndarray, rank: np.ndarray, words: np.ndarray,
              pair_counts: np.ndarray, discount: float) -> Trie:
        """Contexts rise; so do pairs, by context rank and then by the word's 32-bit hash.

        A pair's value is its discounted share of the context's count.
        """
        first = np.searchsorted(rank, np.arange(len(contexts) + 1))
        shares = np.log10(np.maximum(pair_counts - discount, 1e-9) / np.maximum(counts[rank], 1))
        return cls(Rising.of(contexts), Rising.of(first), Rising.of((rank.astype(np.uint64) << np.uint64(32)) | words.astype(np.uint64)),
                   counts.astype(np.int64), quantise(shares))

    def dump(self) -> bytes:
        return b"".join([x.dump() for x in (self.contexts, self.first, self.successors)]) + self.counts.tobytes() + self.codes.tobytes()

    @classmethod
    def load(cls, data) -> Trie:
        """``data``: bytes, or a file mapped into memory."""
        at, parts = 0, []
        for _ in range(3):
            part, at = Rising.load(data, at)
            parts.append(part)
        counts = np.frombuffer(data, np.int64, parts[0].n, at)
        return cls(*parts, counts, np.frombuffer(data, np.uint8, parts[2].n, at + 8 * parts[0].n))

    def look_up(self, contexts: np.ndarray, rank: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count and number of successors of each context; code of each pair (``rank`` into ``contexts``, word)."""
        if not self.contexts.n:
            return np.zeros(len(contexts), np.int64), np.zeros(len(contexts), np.int64), np.zeros(len(words), np.uint8)
        known, first = self.contexts.all(), self.first.all().astype(np.int64)
        at = np.minimum(np.searchsorted(known, contexts), len(known) - 1)
        there = known[at] == contexts
        wanted = (at[rank].astype(np.uint64) << np.uint64(32)) | words.astype(np.uint64)
        rows = self.successors.all()
        place = np.searchsorted(rows, wanted)                            # the successor search within the context
        inside = there[rank] & (place < first[at[rank] + 1])
        place = np.minimum(place, max(len(rows) - 1, 0))
        found = inside & (rows[place] == wanted) if len(rows) else inside & False
        return (np.where(there, self.counts[at], 0), np.where(there, first[at + 1] - first[at], 0),
                np.where(found, self.codes[place] if len(rows) else 0, 0).astype(np.uint8))
