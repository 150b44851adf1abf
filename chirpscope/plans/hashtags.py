"""Hashtag jobs: occurrences, minute and sliding counts, trends and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpscope.functions.text import hashtag_list
from chirpscope.functions.timecols import epoch_minute, minute_ts, utc_date
from chirpscope.operators import hashtags as H
from chirpscope.operators.long_windows import chart_spells, sliding_charts
from chirpscope.operators.ranking import top_k_overall, top_k_per_group
from chirpscope.operators.windows import fan_out_to_windows, with_window_bounds
from chirpscope.session import ensure_rdd_checkpoint_dir
from chirpscope.sources import tables


def _occurrences(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return H.extract_hashtags(tables.posts(spark, data_dir), *extra)


def hashtag_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag occurrence of every post (post_id, ts, ordinal, hashtag)."""
    return _occurrences(spark, data_dir)


def hashtag_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag counts per one-minute tumbling window of creation time."""
    return H.minute_counts(_occurrences(spark, data_dir))


def hashtag_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag counts over 5-minute windows sliding by one minute."""
    return H.window_counts(_occurrences(spark, data_dir))


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending hashtags: the 25 most used per 5-minute window sliding by a minute."""
    return H.top_hashtags_per_window(H.window_counts(_occurrences(spark, data_dir)))


def top_hashtags_overall(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most used hashtags over the whole capture."""
    counts = _occurrences(spark, data_dir).groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))
    return top_k_overall(counts, [F.desc("n"), F.asc("hashtag")], k).select("rank", "hashtag", "n")


def hashtag_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct authors per UTC day and hashtag."""
    occ = _occurrences(spark, data_dir, "user_id")
    return (occ.groupBy(utc_date("ts").alias("day"), "hashtag")
               .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("n_users")))


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First appearance of each hashtag and its occurrences within the first hour.

    Occurrences are first reduced to counts per (hashtag, second), so a hot
    hashtag costs at most one row per second of the capture downstream.
    """
    per_ts = (_occurrences(spark, data_dir)
              .groupBy("hashtag", "ts").agg(F.count(F.lit(1)).alias("n")))
    first = per_ts.groupBy("hashtag").agg(F.min("ts").alias("first_ts"), F.sum("n").alias("n_total"))
    within = F.col("ts") < F.col("first_ts") + F.expr("INTERVAL 1 HOUR")
    return (per_ts.join(first, "hashtag")
                  .groupBy("hashtag", "first_ts", "n_total")
                  .agg(F.sum(F.when(within, F.col("n")).otherwise(F.lit(0))).alias("n_first_hour"))
                  .select("hashtag", "first_ts", "n_total", "n_first_hour"))


def hashtag_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags sharing a lower-cased form with at least one other spelling."""
    from pyspark.sql import Window

    counts = (_occurrences(spark, data_dir)
              .where(F.col("hashtag") != "")
              .groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("folded", F.lower("hashtag")))
    w = Window.partitionBy("folded")
    return (counts.withColumn("n_variants", F.count(F.lit(1)).over(w))
                  .withColumn("n_folded", F.sum("n").over(w))
                  .where(F.col("n_variants") >= 2)
                  .select("hashtag", "folded", "n", "n_variants", "n_folded"))


def language_top_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags per language (null language is its own group)."""
    counts = (_occurrences(spark, data_dir, "lang")
              .groupBy("lang", "hashtag").agg(F.count(F.lit(1)).alias("n")))
    ranked = top_k_per_group(counts, ["lang"], [F.desc("n"), F.asc("hashtag")], k)
    return ranked.select("lang", "rank", "hashtag", "n")


def hashtag_window_change(spark: SparkSession, data_dir: str,
                          length_minutes: int = H.TRENDING_WINDOW_MINUTES) -> DataFrame:
    """Sliding count of each hashtag and its change from the previous window.

    A minute pane m is in windows ending m+1 .. m+L and therefore is the
    previous-window count of windows ending m+2 .. m+L+1, so one fan-out
    over offsets 1 .. L+1 yields both numbers in a single aggregation.
    """
    panes = H.minute_panes(_occurrences(spark, data_dir))
    fanned = panes.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(length_minutes + 1))))
    current = F.when(F.col("_k") <= length_minutes, F.col("n")).otherwise(F.lit(0))
    previous = F.when(F.col("_k") >= 2, F.col("n")).otherwise(F.lit(0))
    agg = (fanned.groupBy((F.col("minute") + F.col("_k")).alias("end_minute"), "hashtag")
                 .agg(F.sum(current).alias("n"), F.sum(previous).alias("n_prev")))
    return agg.select(minute_ts("end_minute").alias("window_end"), "hashtag", "n", "n_prev",
                      (F.col("n") - F.col("n_prev")).alias("change"))


# Sketch precision for distinct counts per window: 2^14 registers keeps the
# relative standard error near 0.8%.
DISTINCT_SKETCH_LG_K = 14


def approx_distinct_hashtags(spark: SparkSession, data_dir: str,
                             length_minutes: int = H.TRENDING_WINDOW_MINUTES) -> DataFrame:
    """Approximate distinct hashtags per sliding window from mergeable minute sketches.

    Each minute is summarised once as an HLL sketch; a window unions the
    sketches of its minutes, so raw occurrences are never copied per window.
    """
    occ = _occurrences(spark, data_dir)
    minute_sketches = (occ.groupBy(epoch_minute("ts").alias("minute"))
                          .agg(F.count(F.lit(1)).alias("n"),
                               # the sketch ignores empty strings; a fixed prefix keeps the
                               # empty hashtag countable and the mapping one-to-one
                               F.hll_sketch_agg(F.concat(F.lit("#"), "hashtag"), DISTINCT_SKETCH_LG_K)
                                .alias("sketch")))
    windows = (fan_out_to_windows(minute_sketches, length_minutes)
               .groupBy("end_minute")
               .agg(F.sum("n").alias("n_occurrences"),
                    F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("approx_distinct")))
    return (with_window_bounds(windows, length_minutes)
            .select("window_start", "window_end", "n_occurrences",
                    F.col("approx_distinct").cast("long").alias("approx_distinct")))


# Heavy hitters: every hashtag with at least ``share`` of all occurrences is
# reported, none below half that share, and counts are within half the share
# of the total.
HEAVY_HITTER_SHARE = 0.001
HEAVY_HITTER_ITEMS_TRACKED = 100_000
HEAVY_HITTER_BUCKETS = 64


def approx_top_hashtags(spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE,
                        buckets: int = HEAVY_HITTER_BUCKETS) -> DataFrame:
    """Heavy-hitter hashtags with approximate counts from bounded-size frequent-items sketches.

    Hashtags are split by hash into ``buckets`` disjoint sets, each
    summarised by its own sketch, so no single task merges every map
    task's sketch.  A bucket's count error is bounded by a small fraction
    of its own total, hence of the overall total; items are kept when their
    estimate reaches 3/4 of ``share`` of the overall total, which meets
    both reporting bounds.
    """
    from pyspark.sql import Window

    max_reported = int(2 / share)
    occ = _occurrences(spark, data_dir)
    per_bucket = occ.groupBy(F.pmod(F.xxhash64("hashtag"), F.lit(buckets)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        # items carry a fixed prefix so the empty hashtag is tracked like any other
        F.expr(f"approx_top_k(concat('#', hashtag), {max_reported}, {HEAVY_HITTER_ITEMS_TRACKED})").alias("items"))
    # one row per bucket, so the overall total is a window over at most ``buckets`` rows
    with_total = per_bucket.withColumn("total", F.sum("n").over(Window.partitionBy()))
    cut = F.col("total") * F.lit(0.75 * share)
    return (with_total.select("total", F.explode("items").alias("item"))
                      .where(F.col("item.count") >= cut)
                      .select(F.expr("substring(item.item, 2)").alias("hashtag"),
                              F.col("item.count").cast("long").alias("n_est")))


def _row_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posts row, the sorted set of its distinct non-empty hashtags (two or more)."""
    posts = tables.posts(spark, data_dir)
    tags = F.array_sort(F.array_distinct(F.filter(hashtag_list("text"), lambda t: t != "")))
    return (posts.where(F.col("text").contains("#"))
                 .select(tags.alias("tags"))
                 .where(F.size("tags") >= 2))


def hashtag_pairs(tag_sets: DataFrame) -> DataFrame:
    """One row per unordered pair (tag_a < tag_b) of a row's tag set."""
    size = F.size("tags")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), size - 1),
        lambda i: F.transform(F.slice("tags", i + 1, size - i),
                              lambda b: F.struct(F.element_at("tags", i).alias("tag_a"), b.alias("tag_b")))))
    return tag_sets.select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of posts rows in which two hashtags appear together."""
    return (hashtag_pairs(_row_tag_sets(spark, data_dir))
            .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_rows")))


def hashtag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected topics: each hashtag with the smallest hashtag of its co-occurrence component."""
    from chirpscope.operators.graph import connected_components

    vertices = (_occurrences(spark, data_dir).where(F.col("hashtag") != "")
                .select(F.col("hashtag").alias("v")).distinct())
    edges = (hashtag_pairs(_row_tag_sets(spark, data_dir)).distinct()
             .select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst")))
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("c").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "c").select(F.col("v").alias("hashtag"), F.col("c").alias("component"), "size")


def hashtag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of hashtags in the co-occurrence graph (weights = rows together)."""
    from chirpscope.operators.graph import weighted_pagerank

    pairs = hashtag_cooccurrence(spark, data_dir).select(
        F.col("tag_a").alias("a"), F.col("tag_b").alias("b"), F.col("n_rows").cast("double").alias("w"))
    ranks = weighted_pagerank(pairs)
    return ranks.select(F.col("v").alias("hashtag"), "rank", F.col("degree").cast("long").alias("degree"))


# A burst: at least BURST_MIN_COUNT occurrences in an hour and at least
# BURST_FACTOR times the tag's mean hourly count over the BURST_BASELINE_HOURS before.
BURST_MIN_COUNT = 10
BURST_FACTOR = 4.0
BURST_BASELINE_HOURS = 6


def hashtag_bursts(spark: SparkSession, data_dir: str, min_count: int = BURST_MIN_COUNT,
                   factor: float = BURST_FACTOR, baseline_hours: int = BURST_BASELINE_HOURS) -> DataFrame:
    """Hashtag-hours whose count jumps well above the tag's trailing hourly mean.

    Only hours with all their baseline hours inside the capture are judged.  A
    tag unseen in those has a baseline of 0 and no ratio, and counts as a burst
    from ``min_count`` occurrences on.

    Hourly counts are fanned out to the next ``baseline_hours`` hours as
    baseline contributions, so current and trailing sums come from one
    aggregation with no join.
    """
    hour = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000))
    hourly = _occurrences(spark, data_dir).groupBy(hour.alias("h"), "hashtag").agg(F.count(F.lit(1)).alias("n"))
    first = _occurrences(spark, data_dir).agg(F.min(hour)).first()[0]
    fanned = hourly.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(baseline_hours))))
    sums = (fanned.groupBy((F.col("h") + F.col("_k")).alias("h"), "hashtag")
                  .agg(F.sum(F.when(F.col("_k") == 0, F.col("n")).otherwise(F.lit(0))).alias("n"),
                       F.sum(F.when(F.col("_k") > 0, F.col("n")).otherwise(F.lit(0))).alias("_prev")))
    baseline = F.col("_prev") / F.lit(float(baseline_hours))
    judged = sums.where(F.col("h") >= F.lit(first) + baseline_hours)
    return (judged.where((F.col("n") >= min_count) & (F.col("n") >= F.lit(factor) * baseline))
                .select(F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "hashtag", "n",
                        baseline.alias("baseline"),
                        F.when(baseline > 0, F.col("n") / baseline).alias("ratio")))


DAY_MINUTES = 24 * 60


def hashtag_trend_spells(spark: SparkSession, data_dir: str, length_minutes: int = DAY_MINUTES,
                         k: int = H.TRENDING_TOP_K) -> DataFrame:
    """Every spell a hashtag spent among the ``k`` most used of the preceding 24 hours.

    The chart moves on by one minute at a time; a spell ends when one chart lacks
    the hashtag.  Minute counts are stored first, so the posts are read once.
    """
    ensure_rdd_checkpoint_dir(spark)
    panes = H.minute_panes(_occurrences(spark, data_dir)).checkpoint()
    spells = chart_spells(sliding_charts(panes, "hashtag", length_minutes, k), "hashtag")
    return spells.select("hashtag", minute_ts("first_end").alias("first_end"), minute_ts("last_end").alias("last_end"),
                         "best_rank", "peak_n")
