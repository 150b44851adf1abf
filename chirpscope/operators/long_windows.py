"""Exact top-k charts over long windows sliding by one minute, and the spells keys spend in them.

Copying every minute's counts to each window that holds it costs as many copies
as a window has minutes.  Here the minutes are grouped into blocks of about a
24th of a window.  For all windows that end in one block, a key's total over the
blocks every such window holds is a lower bound of its count, and its total over
the blocks any of them touches is an upper bound.  Keys whose upper bound is
below the k-th largest lower bound are in none of these charts.  Only the others
are counted minute by minute, by what enters and leaves the window.  A count is
thus copied about 25 times for the bounds and twice for the charts, however long
the window is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpscope.operators.ranking import top_k_per_group

BLOCKS_PER_WINDOW = 24


def block_minutes(length_minutes: int) -> int:
    """The longest block that divides a window into at least ``BLOCKS_PER_WINDOW`` parts, or one minute."""
    most = max(1, length_minutes // BLOCKS_PER_WINDOW)
    return max(d for d in range(1, most + 1) if length_minutes % d == 0)


def chart_candidates(panes: DataFrame, key: str, length_minutes: int, k: int) -> DataFrame:
    """block, key, before: the keys that can be among the top ``k`` of a window ending in the block.

    Block b has the windows ending b * size + 1 to b * size + size; ``before`` is
    the key's count in the window that ends where the block starts.  Keys whose
    bounds tie with the k-th stay.
    """
    size = block_minutes(length_minutes)
    blocks = length_minutes // size
    totals = panes.groupBy(F.floor(F.col("minute") / size).alias("block"), key).agg(F.sum("n").alias("n"))
    age = F.col("age")
    bounds = (totals.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(blocks))))
              .groupBy((F.col("block") + age).alias("block"), key)
              .agg(F.sum("n").alias("most"), F.sum(F.when(age > 0, F.col("n")).otherwise(0)).alias("before"),
                   F.sum(F.when((age > 0) & (age < blocks), F.col("n")).otherwise(0)).alias("least")))
    kth = (top_k_per_group(bounds.select("block", "least"), ["block"], [F.desc("least")], k)
           .where(F.col("rank") == k).select("block", F.col("least").alias("needed")))
    # one row for each block of the capture; a shuffle by block would put all keys of a block in one task
    return (bounds.join(F.broadcast(kth), "block", "left").where(F.col("most") >= F.coalesce("needed", F.lit(0)))
            .select("block", key, "before"))


def sliding_charts(panes: DataFrame, key: str, length_minutes: int, k: int) -> DataFrame:
    """``minute, key, n`` -> ``end_minute, rank, key, n``: the top ``k`` keys of every window, ties by key.

    ``panes`` holds one row per minute and key and is read three times, so pass a
    stored table.  Windows end from the minute after the first pane to the minute
    after the last; a window without any pane has no rows.
    """
    size = block_minutes(length_minutes)
    candidates = chart_candidates(panes, key, length_minutes, k)
    moves = F.array(F.struct((F.col("minute") + 1).alias("end_minute"), F.col("n").alias("change")),
                    F.struct((F.col("minute") + 1 + length_minutes).alias("end_minute"), (-F.col("n")).alias("change")))
    changes = (panes.select(key, F.explode(moves).alias("move")).select(key, "move.*")
               .withColumn("block", F.floor((F.col("end_minute") - 1) / size))
               .join(candidates.select("block", key), ["block", key], "left_semi"))
    start = F.col("block") * size
    every_end = candidates.select("block", key, F.explode(F.sequence(start + 1, start + size)).alias("end_minute"),
                                  F.when(F.col("end_minute") == start + 1, F.col("before")).otherwise(0).alias("change"))
    so_far = Window.partitionBy("block", key).orderBy("end_minute")
    counts = (every_end.unionByName(changes).groupBy("block", key, "end_minute").agg(F.sum("change").alias("change"))
              .withColumn("n", F.sum("change").over(so_far)).where(F.col("n") > 0))
    span = panes.agg(F.max("minute").alias("last"))
    shown = counts.join(F.broadcast(span), F.col("end_minute") <= F.col("last") + 1)  # one row
    return top_k_per_group(shown, ["end_minute"], [F.desc("n"), F.asc(key)], k).select("end_minute", "rank", key, "n")


def chart_spells(charts: DataFrame, key: str) -> DataFrame:
    """key, first_end, last_end, best_rank, peak_n for each longest run of successive charts holding the key.

    A key has at most one row per minute of the capture here, whatever its count.
    """
    in_order = Window.partitionBy(key).orderBy("end_minute")
    return (charts.withColumn("run", F.col("end_minute") - F.row_number().over(in_order))
            .groupBy(key, "run")
            .agg(F.min("end_minute").alias("first_end"), F.max("end_minute").alias("last_end"),
                 F.min("rank").alias("best_rank"), F.max("n").alias("peak_n"))
            .drop("run"))
