"""Repeated stretches of words inside a text: where they are, and the text without the repeats.

A run is a stretch of words in which words ``period`` apart are equal, repeated
often enough, that cannot be made longer.  Every such run holds several places of the
grid ``0, period, 2 * period, ...``, and they carry equal words; these places are the
candidates.  How far the words at a candidate and one period later go on agreeing, to
the right and to the left, gives the whole run.

The extensions come from a run-length grammar of the words, built by recompression:
blocks of one symbol become one symbol, then chosen pairs of neighbours do, in turn, until one is
left.  Equal passages are compressed alike except at their ends, so two places are
compared by climbing from symbol to symbol until the symbols differ and coming down
again to the first word that does: a few steps for each level, however long the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chirpscope.llm.textwords import WHITE_SPACE, bound_batches, mix, runs, split_words, text_bytes

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))
# Places whose extensions are looked up together.
AT_ONCE = 1 << 18


@dataclass
class Level:
    """The symbols of one level of the grammar, and how the next level groups them."""

    symbols: np.ndarray
    parent: np.ndarray      # the symbol of the next level that each one belongs to
    first: np.ndarray       # first symbol of each group; one entry more than groups
    blocks: bool            # groups are blocks of one symbol, not pairs

    def mirrored(self) -> Level:
        """The same level read from right to left."""
        return Level(self.symbols[::-1], len(self.first) - 2 - self.parent[::-1], len(self.symbols) - self.first[::-1], self.blocks)

    def left(self, at: np.ndarray) -> np.ndarray:
        """Symbols from here to the end of the group."""
        return self.first[self.parent[at] + 1] - at


def compress(symbols: np.ndarray) -> list[Level]:
    """Levels of a run-length grammar of ``symbols``, whole numbers from 0, up to a single symbol."""
    levels: list[Level] = []
    fresh, turn = int(symbols.max(initial=0)) + 1, 0
    while len(symbols) > 1:
        blocks = turn % 2 == 0
        turn += 1
        if blocks:
            starts = np.concatenate(([True], symbols[1:] != symbols[:-1]))
        else:                                          # a symbol stands left or right in a pair, by its hash
            right = (mix(symbols.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1)).astype(bool)
            starts = np.concatenate(([True], right[:-1] | ~right[1:]))
        begin = np.flatnonzero(starts)
        if len(begin) == len(symbols):
            continue
        first = np.append(begin, len(symbols))
        size = np.diff(first)
        grouped = size > 1
        beside = size[grouped] if blocks else symbols[begin[grouped] + 1]
        rules, number = np.unique(symbols[begin[grouped]] * (max(fresh, len(symbols)) + 1) + beside, return_inverse=True)
        named = symbols[begin]
        named[grouped] = fresh + number
        levels.append(Level(symbols, np.cumsum(starts) - 1, first, blocks))
        symbols, fresh = named, fresh + len(rules)
    return levels


def common_length(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from ``a`` on equal those from ``b`` on, for arrays of different places.

    The last symbol of the sequence must occur nowhere else in it.
    """
    begin, a, b = a, a.copy(), b.copy()
    climbing, differing = np.arange(len(a)), []
    for level in levels:
        x, y = a[climbing], b[climbing]
        more_x, more_y = level.left(x), level.left(y)
        inside = (level.first[level.parent[x]] != x) | (level.first[level.parent[y]] != y)
        same = level.symbols[x] == level.symbols[y]
        step = np.where(inside & same, np.minimum(more_x, more_y), 0)
        a[climbing], b[climbing] = x, y = x + step, y + step
        stop = inside & ~(same & (more_x == more_y))
        differing.append(climbing[stop])
        climbing, x, y = climbing[~stop], x[~stop], y[~stop]
        a[climbing], b[climbing] = level.parent[x], level.parent[y]
    down = np.zeros(0, int)
    for k in range(len(levels) - 1, -1, -1):
        level = levels[k]
        if len(down):
            x, y = level.first[a[down]], level.first[b[down]]
            step = np.minimum(level.left(x), level.left(y)) if level.blocks else 1
            step = np.where(level.symbols[x] == level.symbols[y], step, 0)
            a[down], b[down] = x + step, y + step
        down = np.concatenate([down, differing[k]])
    return a - begin


def _grid_places(words: np.ndarray, period: int, repeats: int) -> np.ndarray:
    """Places of the period's grid from which ``repeats`` in a row have equal words."""
    grid = words[::period]
    same = grid[1:] == grid[:-1]
    for _ in range(repeats - 2):
        same = same[1:] & same[:len(same) - 1]         # one step more of the grid each time
    return np.flatnonzero(same) * period


def find_runs(symbols: np.ndarray, longest: int, repeats: int, least: int) -> np.ndarray:
    """Rows of start, length and smallest period of every run, by start and period.

    ``symbols`` begins and ends with symbols that occur once; ``longest`` bounds the length of a run.
    """
    levels = compress(symbols)
    back = [level.mirrored() for level in levels]
    n, found = len(symbols), [np.zeros((0, 3), np.int64)]
    # The last run found at each place.  Within it, a multiple of its period only gives the same run again.
    known_period, known_end = np.ones(n, np.int64), np.zeros(n, np.int64)
    low = 1
    while low <= longest // repeats:
        high = min(2 * low - 1, longest // repeats)
        places = [_grid_places(symbols, q, repeats) for q in range(low, high + 1)]
        at, period = np.concatenate(places), np.repeat(np.arange(low, high + 1), [len(p) for p in places])
        new = (at + period >= known_end[at]) | (period % known_period[at] != 0)
        at, period = at[new], period[new]
        for k in range(0, len(at), AT_ONCE):
            i, q = at[k:k + AT_ONCE], period[k:k + AT_ONCE]
            start = i - common_length(back, n - i - q, n - i)
            length = i + q + common_length(levels, i, i + q) - start
            whole = length >= np.maximum(least, repeats * q)
            some = np.unique(np.stack([start, length, q], 1)[whole], axis=0)
            found.append(some)
            inside = np.repeat(some[:, 0] - np.cumsum(some[:, 1]) + some[:, 1], some[:, 1]) + np.arange(some[:, 1].sum())
            known_period[inside], known_end[inside] = np.repeat(some[:, 2], some[:, 1]), np.repeat(some[:, 0] + some[:, 1], some[:, 1])
        low = high + 1
    all_runs = np.unique(np.concatenate(found), axis=0)
    if len(all_runs):                                  # a multiple of the smallest period has the same start and length
        all_runs = all_runs[np.concatenate(([True], (all_runs[1:, :2] != all_runs[:-1, :2]).any(1)))]
    return all_runs[np.lexsort((all_runs[:, 2], all_runs[:, 0]))]


def _apart(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words as whole numbers with a symbol of its own before, between and after texts, and where each text begins."""
    begins = np.cumsum(sizes) - sizes + np.arange(1, len(sizes) + 1)
    out = np.zeros(len(words) + len(sizes) + 1, np.int64)
    edges = np.append(begins - 1, len(out) - 1)
    out[edges] = np.arange(len(edges))
    inner = np.ones(len(out), bool)
    inner[edges] = False
    out[inner] = np.unique(words, return_inverse=True)[1] + len(edges)
    return out, begins


def runs_of_texts(texts: pa.Array, repeats: int = 4, least: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Text number of every run, and rows of its start, length and period in words."""
    words = split_words(texts, WHITE_SPACE, lower=False)
    sizes, hashes = np.diff(words.first), words.hashes()
    # Few texts have equal words at regular distances; only those get a grammar.
    candidate = np.zeros(len(hashes) + 1, bool)
    for q in range(1, int(sizes.max(initial=0)) // repeats + 1):
        candidate[_grid_places(hashes, q, repeats)] = True
    chosen = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(candidate)))[words.first]))
    chosen = chosen[sizes[chosen] >= least]
    if not len(chosen):
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    symbols, begins = _apart(np.concatenate([hashes[words.first[d]:words.first[d + 1]] for d in chosen]), sizes[chosen])
    found = find_runs(symbols, int(sizes[chosen].max()), repeats, least)
    of = np.searchsorted(begins, found[:, 0], "right") - 1
    found[:, 0] -= begins[of]
    return chosen[of], found


def collapse(text: bytes, found: np.ndarray) -> bytes:
    """The words outside runs and of the first period of runs, joined by single spaces."""
    words = text.split()
    if len(found):
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, found[:, 0] + found[:, 2], 1)
        np.add.at(edge, found[:, 0] + found[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
    return b" ".join(words)


def find_repetition(docs: DataFrame, text: str = "text", repeats: int = 4, least: int = 6) -> DataFrame:
    """Add ``runs`` (start, length and smallest period in words, by start and period) and ``collapsed``.

    A run repeats its period at least ``repeats`` times and has at least ``least`` words;
    words are separated by ASCII white space.  ``collapsed`` is the text without the repeats.
    Rows stay as they are, repeated ones too; columns of those two names are replaced.  A null or
    empty text has no runs and collapses to the empty text; an empty table stays empty.  A text of any
    length is taken whole, in memory proportional to its length.
    """
    if repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    kept = docs.drop("runs", "collapsed")
    bound_batches(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            for a, b in runs(texts):
                of, found = runs_of_texts(texts[a:b], repeats, least)
                raw, offsets = text_bytes(texts[a:b])
                raw, ends = raw.tobytes(), np.searchsorted(of, np.arange(b - a + 1))
                short = pa.array([collapse(raw[i:j], found[k:m]) for i, j, k, m in
                                  zip(offsets[:-1], offsets[1:], ends[:-1], ends[1:], strict=True)], pa.binary())
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(found[:, k]) for k in range(3)], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, lists, short.cast(pa.string())],
                                                 [*batch.schema.names, "runs", "collapsed"])

    return kept.mapInArrow(search, T.StructType([*kept.schema.fields, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]))
