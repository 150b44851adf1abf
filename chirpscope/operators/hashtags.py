"""Hashtag occurrences, minute panes and sliding-window counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpscope.functions.text import hashtag_list
from chirpscope.functions.timecols import epoch_minute, minute_ts
from chirpscope.operators.ranking import top_k_per_group
from chirpscope.operators.windows import fan_out_to_windows, with_window_bounds

TRENDING_WINDOW_MINUTES = 5
TRENDING_TOP_K = 25


def extract_hashtags(posts: DataFrame, *extra_cols: str) -> DataFrame:
    """One row per hashtag occurrence: post_id, ts, ordinal (1-based), hashtag.

    Only rows whose text contains ``#`` are split (a cheap filter that the
    Parquet scan can evaluate first).  Repeated input rows repeat.
    """
    text = F.col("text")
    return (posts
            .where(text.isNotNull() & text.contains("#"))
            .select("post_id", "ts", *extra_cols,
                    F.posexplode(hashtag_list(text)).alias("_pos", "hashtag"))
            .select("post_id", "ts", *extra_cols,
                    (F.col("_pos") + 1).cast("int").alias("ordinal"), "hashtag"))


def minute_panes(occurrences: DataFrame) -> DataFrame:
    """Occurrences per (epoch minute, hashtag): ``minute, hashtag, n``."""
    return (occurrences
            .groupBy(epoch_minute("ts").alias("minute"), "hashtag")
            .agg(F.count(F.lit(1)).alias("n")))


def minute_counts(occurrences: DataFrame) -> DataFrame:
    """Tumbling one-minute counts: window_start, window_end, hashtag, n."""
    return (minute_panes(occurrences)
            .select(minute_ts("minute").alias("window_start"),
                    minute_ts(F.col("minute") + 1).alias("window_end"),
                    "hashtag", "n"))


def window_counts_from_panes(panes: DataFrame,
                             length_minutes: int = TRENDING_WINDOW_MINUTES) -> DataFrame:
    """Sum minute panes into windows of ``length_minutes`` sliding by one minute.

    Returns ``end_minute, hashtag, n`` (epoch minutes; see ``with_window_bounds``).
    """
    return (fan_out_to_windows(panes, length_minutes)
            .groupBy("end_minute", "hashtag")
            .agg(F.sum("n").alias("n")))


def window_counts(occurrences: DataFrame,
                  length_minutes: int = TRENDING_WINDOW_MINUTES) -> DataFrame:
    """Sliding counts: window_start, window_end, hashtag, n."""
    counts = window_counts_from_panes(minute_panes(occurrences), length_minutes)
    return with_window_bounds(counts, length_minutes).select("window_start", "window_end", "hashtag", "n")


def top_hashtags_per_window(counts: DataFrame, k: int = TRENDING_TOP_K) -> DataFrame:
    """Top ``k`` hashtags of every window by count, ties by hashtag (code points)."""
    ranked = top_k_per_group(counts, ["window_end"], [F.desc("n"), F.asc("hashtag")], k)
    return ranked.select("window_start", "window_end", "rank", "hashtag", "n")
