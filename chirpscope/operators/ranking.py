"""Top-k per group.

``row_number() <= k`` over a window partitioned by the group lets Spark
plan a partial ``WindowGroupLimit`` before the shuffle, so each map task
sends at most k rows per group no matter how large or skewed the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``; add a 1-based rank."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k)
              .withColumn(rank_col, F.col(rank_col).cast("int")))


def top_k_overall(df: DataFrame, order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` (``TakeOrderedAndProject``-style: each task keeps k rows)."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))
