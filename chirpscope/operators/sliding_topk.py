"""Exact top-k over sliding windows from per-minute top-k lists, in O(log16 L) aggregations.

Input: one row per minute holding that minute's top-k items, each item a
struct whose natural ascending order is the ranking order (e.g. negated
count first, then text).  Because the top k of a union equals the top k
of the union of the parts' top k -- and taking distinct items makes the
merge idempotent -- a window may be covered by overlapping blocks.

Level j holds, for every start minute m, the top k of minutes
[m, m + 16^j).  Level j + 1 merges sixteen level-j lists; it is built by one
fan-out and one aggregation over level j (no self-joins), so each level
costs rows ~ minutes of the capture, independent of the number of posts.
A window of L minutes ending at E is covered by ceil(L / s) blocks of
size s = 16^J <= L starting at E - L, E - L + s, ..., with the last block
moved to start at E - s.  Windows that hold no item do not appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FANOUT = 16


def _merged(lists: Column) -> Column:
    """All items of the collected lists, distinct, in ranking order."""
    return F.array_sort(F.array_distinct(F.flatten(lists)))


def _top(merged: Column, k: int, dedupe_key: str | None) -> Column:
    """First ``k`` items; with ``dedupe_key`` only the first (best) item per key value.

    ``merged`` must be a column reference: the key lookup reads it once per
    kept item, which is cheap for a column and costly for an expression.
    """
    if not dedupe_key:
        return F.slice(merged, 1, k)
    keys = F.transform(merged, lambda x: x[dedupe_key])
    best_keys = F.slice(F.array_distinct(keys), 1, k)
    return F.transform(best_keys, lambda key: F.element_at(merged, F.array_position(keys, key).cast("int")))


def _merge_level(df: DataFrame, group: Column, k: int, dedupe_key: str | None) -> DataFrame:
    merged = df.groupBy(group).agg(_merged(F.collect_list("items")).alias("_merged"))
    return merged.select(merged.columns[0], _top(F.col("_merged"), k, dedupe_key).alias("items"))


def sliding_top_k(minute_lists: DataFrame, length_minutes: int, k: int,
                  dedupe_key: str | None = None) -> DataFrame:
    """``minute, items`` (per-minute top-k arrays) -> ``end_minute, items`` per window.

    ``dedupe_key`` keeps only the best item per value of that struct field
    (for rankings of keys whose value varies between minutes).
    """
    level, size = minute_lists.select(F.col("minute").alias("start"), "items"), 1
    while size * FANOUT <= length_minutes:
        offsets = F.array(*[F.lit(t * size) for t in range(FANOUT)])
        fanned = (level.select(F.explode(offsets).alias("_o"), "start", "items")
                       .select((F.col("start") - F.col("_o")).alias("start"), "items"))
        level = _merge_level(fanned, F.col("start"), k, dedupe_key)
        size *= FANOUT
    blocks = -(-length_minutes // size)
    # block starting at x serves windows E with x = E - L + t*size (t < blocks-1) or x = E - size
    ends = [F.lit(length_minutes - t * size) for t in range(blocks - 1)] + [F.lit(size)]
    fanned = (level.select(F.explode(F.array_distinct(F.array(*ends))).alias("_d"), "start", "items")
                   .select((F.col("start") + F.col("_d")).alias("end_minute"), "items"))
    windows = _merge_level(fanned, F.col("end_minute"), k, dedupe_key)
    return windows.where(F.size("items") > 0)
