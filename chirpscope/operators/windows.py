"""Sliding event-time windows built from one-minute panes.

A window of ``length`` minutes ends on every whole UTC minute E and holds
rows with ``E - length <= ts < E``.  A row in minute m (its epoch minute)
is in exactly the windows ending m+1 .. m+length.  Jobs first reduce rows
to per-minute panes (a partial aggregate), then fan the small panes out to
their windows, instead of copying every raw row ``length`` times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpscope.functions.timecols import minute_ts


def fan_out_to_windows(panes: DataFrame, length_minutes: int,
                       minute_col: str = "minute", end_col: str = "end_minute") -> DataFrame:
    """Add ``end_minute`` for every window ending after the pane's minute within ``length``."""
    minute = F.col(minute_col)
    return panes.withColumn(end_col, F.explode(F.sequence(minute + 1, minute + F.lit(length_minutes))))


def with_window_bounds(df: DataFrame, length_minutes: int,
                       end_col: str = "end_minute") -> DataFrame:
    """Add ``window_start`` and ``window_end`` timestamps from an epoch end minute."""
    return (df.withColumn("window_start", minute_ts(F.col(end_col) - F.lit(length_minutes)))
              .withColumn("window_end", minute_ts(F.col(end_col))))


def covered_window_ends(minutes: DataFrame, key_cols: list[str], length_minutes: int,
                        minute_col: str = "minute") -> DataFrame:
    """Distinct (key, window end) pairs of windows holding at least one of the key's minutes.

    Each key's minutes are merged into islands whose window ranges overlap
    (gaps-and-islands), so every output row is produced once, with no
    duplicate fan-out to remove.  ``minutes`` must hold one row per
    (key, minute).  A key's rows are at most the minutes of the capture.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*key_cols).orderBy(minute_col)
    prev = F.lag(minute_col).over(w)
    starts_island = (prev.isNull() | (F.col(minute_col) - prev >= F.lit(length_minutes))).cast("int")
    islands = (minutes
               .withColumn("_new", starts_island)
               .withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy(*key_cols, "_island")
               .agg(F.min(minute_col).alias("_first"), F.max(minute_col).alias("_last")))
    ends = F.sequence(F.col("_first") + 1, F.col("_last") + F.lit(length_minutes))
    return islands.select(*key_cols, F.explode(ends).alias("end_minute"))
