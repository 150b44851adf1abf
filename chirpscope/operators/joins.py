"""Joins against dimension tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables above this many rows are joined with a shuffle instead.
DEFAULT_BROADCAST_ROW_LIMIT = 2_000_000
DEFAULT_BROADCAST_BYTE_LIMIT = 256 << 20


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT, row_bytes: Column | None = None,
                    max_bytes: int = DEFAULT_BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Persist ``df``, measure it, and mark it for broadcast only when it has at most ``max_rows``.

    ``row_bytes`` estimates the size of a row for tables whose rows vary in
    size; their sum must then be within ``max_bytes`` too.

    The count is a real measurement of the side about to be copied to every
    executor; a larger table is returned unmarked so Spark plans a
    shuffle join for it instead.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    size = kept.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.lit(0) if row_bytes is None else row_bytes).alias("bytes")).first()
    if size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes:
        return F.broadcast(kept)
    return kept
