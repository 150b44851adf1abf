"""Merge rules of byte-pair vocabularies, and the check whether two tokens may stand side by side.

A byte-pair encoder starts from single symbols and keeps merging the
neighbouring pair of the best rank, the leftmost first among equals.  A row of
tokens is that encoder's result exactly when every token is reached by merging
its own symbols, and no merge across the border of two neighbours would have
come before the merges inside them.  The border is checked by replaying the
merges at the right edge of the left token and at the left edge of the right
token in the order of their ranks.
"""

from __future__ import annotations

from collections.abc import Callable

NEVER = float("inf")
REMEMBERED_PAIRS = 150_000


class _Pairs(dict):
    """Whether the two tokens of a pair may be neighbours, found when first asked; emptied when full."""

    def __init__(self, find: Callable[[str, str], bool]):
        self.find = find

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        found = self[pair] = self.find(*pair)
        return found


class MergeRules:
    """``rank(left, right)`` gives the rank of merging two symbols, or None."""

    def __init__(self, rank: Callable[[str, str], float | None]):
        self.rank = rank
        self._split: dict[str, tuple[str, str, float] | None] = {}
        self._edges: dict[str, tuple[list, list]] = {}
        self.fits = _Pairs(lambda left, right: self._replay(self._edge(left)[1], self._edge(right)[0]))

    def merge_all(self, symbols: list[str]) -> tuple[list[str], tuple[str, str, float] | None]:
        """Merge to the end; also gives the last merge made."""
        last = None
        while len(symbols) > 1:
            best, at = None, -1
            for i in range(len(symbols) - 1):
                r = self.rank(symbols[i], symbols[i + 1])
                if r is not None and (best is None or r < best):
                    best, at = r, i
            if best is None:
                break
            last = (symbols[at], symbols[at + 1], best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols, last

    def split(self, token: str) -> tuple[str, str, float] | None:
        """The last merge that makes a token of several symbols; None if merging does not reach it."""
        if token not in self._split:
            parts, last = self.merge_all(list(token))
            self._split[token] = last if len(parts) == 1 else None
        return self._split[token]

    def reached(self, token: str) -> bool:
        return len(token) == 1 or self.split(token) is not None

    def _edge(self, token: str) -> tuple[list, list]:
        """For the left and the right edge: the symbols that stand there in turn, each with the rank that ends it."""
        found = self._edges.get(token)
        if found is None:
            found = ([(token, NEVER)], [(token, NEVER)])
            for side in (0, 1):
                part = token
                while len(part) > 1:
                    merge = self.split(part)
                    part = merge[side]
                    found[side].append((part, merge[2]))
                found[side].reverse()
            self._edges[token] = found
        return found

    def fit(self, left: str, right: str) -> bool:
        """Whether the encoder can leave ``left`` and ``right`` as neighbours."""
        return self.fits[left, right]

    def _replay(self, ends: list, begins: list) -> bool:
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = ends[i], begins[j]
            r = self.rank(x, y)
            if r is not None and r < x_until and r <= y_until:
                return False
            if x_until == NEVER and y_until == NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1
