"""Shards of nearly equal size that keep equal texts together.

Rows with the same text form a group that is never split; groups are ordered by
the text's digest, and each shard is a stretch of that order.  The driver looks
for the smallest capacity with which such stretches suffice: a binary search,
each step checked by filling shards greedily.  It does so on the sizes of cells
(groups whose digests begin alike), never on all groups.  Where a cell could hide
a better cut, Spark counts it again in finer cells, until the best packing of
whole cells is as good as any packing could be.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpscope.session import ensure_rdd_checkpoint_dir

# Rows numbered by one task.
ROWS_PER_UNIT = 100_000
FIRST_DIGITS, MORE_DIGITS = 3, 2


class Cells:
    """Sizes of neighbouring stretches of groups, in order."""

    def __init__(self, rows: list[tuple[str, int, int, int]]):
        """rows: first digits of the digest, size, size of the largest group, groups."""
        self.rows = sorted(rows)
        self.largest = np.array([r[2] for r in self.rows], np.int64)
        self.groups = np.array([r[3] for r in self.rows], np.int64)
        self.upto = np.concatenate(([0], np.cumsum([r[1] for r in self.rows], dtype=np.int64)))

    @property
    def total(self) -> int:
        return int(self.upto[-1])

    def fill(self, capacity: int, begin: int = 0) -> int:
        """The cell after the last whole one that fits into a shard beginning with cell ``begin``."""
        return int(np.searchsorted(self.upto, self.upto[begin] + capacity, "right")) - 1

    def whole(self, capacity: int, shards: int, begin: int = 0) -> list[int] | None:
        """Where each shard ends if cells stay whole; None if they do not fit."""
        ends = []
        for _ in range(shards):
            begin = self.fill(capacity, begin)
            ends.append(begin)
        return ends if begin == len(self.rows) else None

    def divided(self, capacity: int, shards: int) -> list[int] | None:
        """The cells cut if all but the largest group of a cell could be cut anywhere; None if even so they do not fit."""
        at, cut = 0, []
        for _ in range(shards):
            target = at + capacity
            if target >= self.total:
                return cut
            cell = int(np.searchsorted(self.upto, target, "right")) - 1
            room, size, most = target - self.upto[cell], self.upto[cell + 1] - self.upto[cell], self.largest[cell]
            if self.groups[cell] == 1:
                left = size
            else:
                left = max(size - room, most if most > room else 0)
                if room:
                    cut.append(cell)
            at = int(self.upto[cell + 1] - left)
        return None


def smallest_capacity(packs, least: int, most: int) -> int:
    """The smallest capacity in the range for which ``packs`` finds a packing."""
    while least < most:
        middle = (least + most) // 2
        least, most = (least, middle) if packs(middle) is not None else (middle + 1, most)
    return least


def level(cells: Cells, capacity: int, shards: int) -> list[int]:
    """Shard ends near equal shares of what is left, none above the capacity."""
    ends, begin = [], 0
    for left in range(shards, 0, -1):
        target = cells.upto[begin] + (cells.total - cells.upto[begin]) / left
        end = int(np.searchsorted(cells.upto, target, "left"))
        if end > begin and end <= len(cells.rows) and target - cells.upto[end - 1] < cells.upto[end] - target:
            end -= 1
        top = cells.fill(capacity, begin)
        end = min(max(end, begin), top)
        if cells.whole(capacity, left - 1, end) is None:             # what is left must still fit
            end = smallest_capacity(lambda e: cells.whole(capacity, left - 1, e), end, top)
        ends.append(end)
        begin = end
    return ends


def plan(groups: DataFrame, shards: int) -> tuple[int, list[str]]:
    """The smallest capacity, and the digest with which each shard but the first begins.

    ``groups`` has ``digest`` (lower-case hex) and ``size``.
    """
    def count(rows: DataFrame, digits: int) -> list[tuple]:
        cells = rows.groupBy(F.substring("digest", 1, digits).alias("cell"))
        return [tuple(r) for r in cells.agg(F.sum("size"), F.max("size"), F.count(F.lit(1))).collect()]

    cells = Cells(count(groups, FIRST_DIGITS))
    while True:
        least = max(-(-cells.total // shards), int(cells.largest.max(initial=0)))
        low = smallest_capacity(lambda c: cells.divided(c, shards), least, cells.total)
        high = smallest_capacity(lambda c: cells.whole(c, shards), low, cells.total)
        if low == high:
            break
        finer: dict[int, list[str]] = {}
        for a, b in zip(_early_ends(cells, low, shards), cells.whole(high, shards), strict=True):
            for cell in range(max(0, a - 1), min(b + 1, len(cells.rows))):
                if cells.groups[cell] > 1:
                    finer.setdefault(len(cells.rows[cell][0]), []).append(cells.rows[cell][0])
        split = {name for names in finer.values() for name in names}
        rows = [r for r in cells.rows if r[0] not in split]
        for digits, names in finer.items():
            rows += count(groups.where(F.substring("digest", 1, digits).isin(sorted(set(names)))), digits + MORE_DIGITS)
        cells = Cells(rows)
    ends = level(cells, high, shards)
    names = [r[0] for r in cells.rows]
    return high, [names[e] if e < len(names) else "~" for e in ends[:-1]]


def _early_ends(cells: Cells, capacity: int, shards: int) -> list[int]:
    """Shard ends if whole cells are packed with too small a capacity: no later than those of any packing that fits."""
    ends, begin = [], 0
    for _ in range(shards):
        begin = max(cells.fill(capacity, begin), begin)
        ends.append(begin)
    return ends


def shard_by_size(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's ``shard`` (0 to ``shards`` - 1) and ``slot``, its place in the shard counted from 0.

    Also gives the key, the text's ``size`` (UTF-8 bytes and 8 for the key), its
    ``digest`` and ``text_crc32``.  A null text counts as the empty text.  The
    largest shard is as small as whole groups in their order allow; a group larger
    than an equal share has a shard to itself, and with fewer groups than shards
    some shards stay empty.
    """
    spark = docs.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), (F.octet_length(whole) + 8).cast("long").alias("size"),
                       F.crc32(whole).alias("text_crc32"), F.md5(whole).alias("digest")).checkpoint()
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    _, begins = plan(groups, shards)
    placed = rows.withColumn("shard", sum((F.col("digest") >= b).cast("int") for b in begins) if begins else F.lit(0))
    units = rows.count() // (shards * ROWS_PER_UNIT) + 8
    placed = placed.withColumn("unit", F.pmod(F.xxhash64(key, "digest"), F.lit(units)))
    counts = placed.groupBy("shard", "unit").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "unit", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "unit").orderBy(key, "digest"))
    return (placed.withColumn("inside", inside).join(offsets, ["shard", "unit"])
            .select(F.col(key), "size", "text_crc32", "digest", "shard", (F.col("offset") + F.col("inside") - 1).alias("slot")))
