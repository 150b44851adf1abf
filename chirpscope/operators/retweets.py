"""Retweet observations and sliding-window rankings of retweeted posts.

A retweet row carries the original's retweet count at capture time.  The
reference trend report keeps the 300-minute window sliding by one minute
(the window length is a parameter everywhere).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpscope.functions.text import newline_to_space
from chirpscope.functions.timecols import epoch_minute
from chirpscope.operators.ranking import top_k_per_group
from chirpscope.operators.sliding_topk import sliding_top_k
from chirpscope.operators.windows import covered_window_ends, with_window_bounds

RETWEET_WINDOW_MINUTES = 300
RETWEET_TOP_K = 3


def _pair_order() -> list:
    """Largest retweet count first, ties by text (code points)."""
    return [F.desc("retweet_count"), F.asc("text")]


def observations(posts: DataFrame) -> DataFrame:
    """post_id, ts, original_id, retweet_count, text (newlines as spaces) per retweet row."""
    rs = F.col("retweeted_status")
    return (posts
            .where(rs.isNotNull() & rs["retweet_count"].isNotNull() & F.col("text").isNotNull())
            .select("post_id", "ts",
                    rs["post_id"].alias("original_id"),
                    rs["retweet_count"].alias("retweet_count"),
                    newline_to_space("text").alias("text")))


def original_observations(posts: DataFrame) -> DataFrame:
    """ts, original_id, retweet_count per retweet row that names its original, whatever its text."""
    rs = F.col("retweeted_status")
    return (posts.where(rs["post_id"].isNotNull() & rs["retweet_count"].isNotNull())
                 .select("ts", rs["post_id"].alias("original_id"), rs["retweet_count"].alias("retweet_count")))


# The account whose post a retweet passes on stands first in its text.
RETWEETED_HANDLE = "^RT @([A-Za-z0-9_]+):"


def retweets_by_account(posts: DataFrame) -> DataFrame:
    """handle (lower case), user_id, original_id, retweet_count per retweet row that names an account."""
    rs = F.col("retweeted_status")
    return (posts.where(rs.isNotNull() & F.col("text").startswith("RT @"))
                 .select(F.lower(F.regexp_extract("text", RETWEETED_HANDLE, 1)).alias("handle"), "user_id",
                         rs["post_id"].alias("original_id"), rs["retweet_count"].alias("retweet_count"))
                 .where("handle != ''"))


def account_reach(retweets: DataFrame) -> DataFrame:
    """handle, n_retweets, n_retweeters, n_originals, reach (each original's largest count, added up).

    Each row becomes two records, one for its author and one for its original.  They are
    reduced by account and id first, so an account that a third of all rows retweet is spread over
    all tasks, and its ids are then only counted.
    """
    person, original = F.lit(0), F.lit(1)
    records = F.array(F.struct(person.alias("kind"), F.col("user_id").alias("id"), F.lit(None).cast("int").alias("most")),
                      F.struct(original.alias("kind"), F.col("original_id").alias("id"), F.col("retweet_count").alias("most")))
    ids = (retweets.select("handle", F.explode(records).alias("r")).groupBy("handle", "r.kind", "r.id")
           .agg(F.count(F.lit(1)).alias("n"), F.max("r.most").alias("most")))
    known = F.col("id").isNotNull()
    is_original = F.col("kind") == original
    return ids.groupBy("handle").agg(
        F.sum(F.when(~is_original, F.col("n"))).alias("n_retweets"), F.count_if(~is_original & known).alias("n_retweeters"),
        F.count_if(is_original & known).alias("n_originals"),
        F.coalesce(F.sum(F.when(is_original & known, F.col("most").cast("long"))), F.lit(0)).alias("reach"))


def _pair_minutes(obs: DataFrame) -> DataFrame:
    """Distinct (minute, retweet_count, text); a hot pair collapses map-side."""
    return obs.select(epoch_minute("ts").alias("minute"), "retweet_count", "text").distinct()


def window_distinct_pairs(obs: DataFrame, length_minutes: int = RETWEET_WINDOW_MINUTES) -> DataFrame:
    """Distinct (retweet_count, text) pairs held by every sliding window.

    Each pair's minutes are merged into islands of overlapping window
    ranges, so every output row is generated exactly once.
    """
    covered = covered_window_ends(_pair_minutes(obs), ["retweet_count", "text"], length_minutes)
    return (with_window_bounds(covered, length_minutes)
            .select("window_start", "window_end", "retweet_count", "text"))


def top_pairs_per_window(obs: DataFrame, length_minutes: int = RETWEET_WINDOW_MINUTES,
                         k: int = RETWEET_TOP_K) -> DataFrame:
    """Top ``k`` distinct (retweet_count, text) pairs of every sliding window.

    Every pane (minute) is first cut to its own top ``k`` pairs.  That is
    exact: a pair in a window's top k is in the top k of each pane holding
    it, since the pane's better pairs are also in the window.  The window
    rankings are then merged from those short lists, so the work after the
    first aggregation depends on the minutes of the capture, not on how
    many rows the feed holds.
    """
    pane_top = top_k_per_group(_pair_minutes(obs), ["minute"], _pair_order(), k)
    return top_pairs_from_pane_tops(pane_top, length_minutes, k)


def top_pairs_from_pane_tops(pane_top: DataFrame, length_minutes: int, k: int) -> DataFrame:
    """Window rankings from per-minute top-k pairs (``minute, retweet_count, text``).

    Uses ``sliding_top_k``: log16(length) small aggregations over
    per-minute lists instead of copying every candidate to every window.
    """
    item = F.struct((-F.col("retweet_count").cast("long")).alias("neg_count"), F.col("text").alias("text"))
    lists = pane_top.groupBy("minute").agg(F.array_sort(F.collect_list(item)).alias("items"))
    windows = sliding_top_k(lists, length_minutes, k)
    ranked = windows.select("end_minute", F.posexplode("items").alias("_pos", "_item")).select(
        "end_minute", (F.col("_pos") + 1).cast("int").alias("rank"),
        (-F.col("_item.neg_count")).cast("int").alias("retweet_count"), F.col("_item.text").alias("text"))
    return (with_window_bounds(ranked, length_minutes)
            .select("window_start", "window_end", "rank", "retweet_count", "text"))


def top_originals_per_window(obs: DataFrame, length_minutes: int = RETWEET_WINDOW_MINUTES,
                             k: int = RETWEET_TOP_K) -> DataFrame:
    """Top ``k`` originals per window by largest observed count, with their row counts.

    Per minute, originals are cut to the top ``k`` by their largest count
    (exact, since a window's maximum is the maximum of some minute it
    holds), and window rankings are merged from those lists with
    ``sliding_top_k``.  Row counts of the winners are then exact sums over
    each window: every winning (window, original) adds a zero-count probe
    row at the window's last minute to that original's minute series, and a
    range frame of ``length`` minutes sums the series at the probes.  The
    work is linear in panes plus winners; a hot original costs at most two
    rows per minute of the capture.
    """
    from pyspark.sql import Window

    panes = (obs.groupBy(epoch_minute("ts").alias("minute"), "original_id")
                .agg(F.max("retweet_count").alias("max_count"), F.count(F.lit(1)).alias("n_rows")))
    pane_top = top_k_per_group(panes, ["minute"], [F.desc("max_count"), F.asc("original_id")], k)
    item = F.struct((-F.col("max_count").cast("long")).alias("neg_max"), F.col("original_id").alias("original_id"))
    lists = pane_top.groupBy("minute").agg(F.array_sort(F.collect_list(item)).alias("items"))
    winners = (sliding_top_k(lists, length_minutes, k, dedupe_key="original_id")
               .select("end_minute", F.posexplode("items").alias("_pos", "_item"))
               .select("end_minute", (F.col("_pos") + 1).cast("int").alias("rank"),
                       F.col("_item.original_id").alias("original_id"),
                       (-F.col("_item.neg_max")).cast("int").alias("max_count")))
    series = (panes.join(winners.select("original_id").distinct(), "original_id", "left_semi")
                   .select("original_id", "minute", "n_rows",
                           F.lit(None).cast("long").alias("end_minute")))
    probes = winners.select("original_id", (F.col("end_minute") - 1).alias("minute"),
                            F.lit(0).cast("long").alias("n_rows"), "end_minute")
    frame = Window.partitionBy("original_id").orderBy("minute").rangeBetween(-(length_minutes - 1), 0)
    counted = (series.unionByName(probes)
               .withColumn("_sum", F.sum("n_rows").over(frame))
               .where(F.col("end_minute").isNotNull())
               .select("end_minute", "original_id", F.col("_sum").alias("n_rows")))
    out = winners.join(counted, ["end_minute", "original_id"])
    return (with_window_bounds(out, length_minutes)
            .select("window_start", "window_end", "rank", "original_id", "max_count", "n_rows"))


def growth(posts: DataFrame) -> DataFrame:
    """How each original's captured retweet count evolved, in one aggregation.

    ``first_count`` / ``last_count`` are the largest counts among rows at
    the first / last timestamp, picked with struct ordering so no second
    pass over the rows is needed.
    """
    rs = F.col("retweeted_status")
    obs = posts.where(rs["post_id"].isNotNull()).select(
        rs["post_id"].alias("original_id"), "ts", rs["retweet_count"].alias("c"))
    # earliest ts first, then non-null counts before nulls, then the largest count
    first_key = F.struct(F.col("ts"), F.col("c").isNull(), -F.col("c").cast("long"))
    # latest ts first, then non-null counts, then the largest count
    last_key = F.struct(F.col("ts"), F.col("c").isNotNull(), F.col("c"))
    agg = obs.groupBy("original_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min("c").alias("min_count"), F.max("c").alias("max_count"),
        F.min(F.struct(first_key.alias("k"), F.col("c").alias("v"))).alias("_first"),
        F.max(F.struct(last_key.alias("k"), F.col("c").alias("v"))).alias("_last"))
    in_feed = (posts.select(F.col("post_id").alias("original_id"))
                    .join(agg.select("original_id"), "original_id", "left_semi")
                    .distinct()
                    .withColumn("in_feed", F.lit(True)))
    return (agg.join(in_feed, "original_id", "left")
               .select("original_id", "n_rows", "first_ts", "last_ts", "min_count", "max_count",
                       F.col("_first.v").alias("first_count"), F.col("_last.v").alias("last_count"),
                       F.coalesce("in_feed", F.lit(False)).alias("in_feed")))
