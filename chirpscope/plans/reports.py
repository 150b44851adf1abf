"""The trend report: per window, the top hashtags block then the most retweeted block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpscope.functions.text import hashtag_list, newline_to_space
from chirpscope.functions.timecols import epoch_minute, local_label, minute_ts
from chirpscope.operators import hashtags as H
from chirpscope.operators import retweets as R
from chirpscope.operators.ranking import top_k_per_group
from chirpscope.session import ensure_rdd_checkpoint_dir
from chirpscope.sources import tables

REPORT_ZONE = "America/Los_Angeles"
RULE = "-" * 46
RETWEET_HEADING = "most retweeted Tweets in this time window:"


def window_ends(posts: DataFrame) -> DataFrame:
    """Every whole minute E with min(ts) < E <= (max(ts) truncated to the minute) + 1 minute.

    A single global min/max, then one row per minute of the capture.
    """
    bounds = (posts.where(F.col("text").isNotNull())
                   .agg(F.min(epoch_minute("ts")).alias("lo"), F.max(epoch_minute("ts")).alias("hi")))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo") + 1, F.col("hi") + 1)).alias("end_minute"))


def hashtag_blocks(posts: DataFrame, length: int, k: int) -> DataFrame:
    counts = H.window_counts_from_panes(H.minute_panes(H.extract_hashtags(posts)), length)
    return top_k_per_group(counts, ["end_minute"], [F.desc("n"), F.asc("hashtag")], k)


def retweet_blocks(posts: DataFrame, length: int, k: int) -> DataFrame:
    top = R.top_pairs_per_window(R.observations(posts), length, k)
    return top.withColumn("end_minute", epoch_minute("window_end"))


def render(ends: DataFrame, hashtag_top: DataFrame, retweet_top: DataFrame,
           hashtag_window: int = H.TRENDING_WINDOW_MINUTES, k_hashtags: int = H.TRENDING_TOP_K,
           k_retweets: int = R.RETWEET_TOP_K, zone: str = REPORT_ZONE) -> DataFrame:
    """window_end, line_no, line for every window end in ``ends`` (empty blocks included)."""
    h = hashtag_top.join(ends, "end_minute", "left_semi")
    r = retweet_top.join(ends, "end_minute", "left_semi")
    nh = h.groupBy("end_minute").agg(F.count(F.lit(1)).cast("int").alias("nh"))
    nr = r.groupBy("end_minute").agg(F.count(F.lit(1)).cast("int").alias("nr"))
    sized = (ends.join(nh, "end_minute", "left").join(nr, "end_minute", "left")
                 .fillna(0, ["nh", "nr"]))
    start_label = local_label(minute_ts(F.col("end_minute") - hashtag_window), zone)
    end_label = local_label(minute_ts(F.col("end_minute")), zone)
    heading = F.concat(F.lit(f"Top {k_hashtags} hashtags captured from "), start_label, F.lit(" to "),
                       end_label, F.lit(" (Pacific Time):"))
    parts = [
        sized.select("end_minute", F.lit(1).alias("line_no"), heading.alias("line")),
        h.select("end_minute", (F.col("rank") + 1).alias("line_no"),
                 F.format_string("(%d,%s)", F.col("n"), F.col("hashtag")).alias("line")),
        sized.select("end_minute", (F.col("nh") + 2).alias("line_no"),
                     F.lit(f"{k_retweets} {RETWEET_HEADING}").alias("line")),
        r.join(nh, "end_minute", "left").fillna(0, ["nh"]).select(
            "end_minute", (F.col("nh") + 2 + F.col("rank")).alias("line_no"),
            F.concat(F.col("text"), F.lit(" (retweeted "), F.col("retweet_count").cast("string"),
                     F.lit(" times)")).alias("line")),
        sized.select("end_minute", (F.col("nh") + F.col("nr") + 3).alias("line_no"), F.lit(RULE).alias("line")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(minute_ts("end_minute").alias("window_end"), F.col("line_no").cast("int").alias("line_no"),
                      "line")


KIND_HASHTAG, KIND_RETWEET, KIND_MINUTE = "h", "r", "m"


def report_panes(posts: DataFrame) -> DataFrame:
    """One pass over the posts: per-minute panes of everything the report needs.

    Every row with text emits tagged records -- one per hashtag occurrence,
    one retweet (count, text) pair when it is a retweet, and one minute
    marker -- that go through a single partial aggregation keyed by
    (kind, minute, key, count).  The report's three consumers read this one
    shuffle output, so the text column is scanned once.
    """
    rows = posts.where(F.col("text").isNotNull())
    rs = F.col("retweeted_status")
    is_pair = rs.isNotNull() & rs["retweet_count"].isNotNull()
    record = "struct<kind:string,key:string,retweet_count:int>"
    tags = F.transform(hashtag_list("text"),
                       lambda t: F.struct(F.lit(KIND_HASHTAG).alias("kind"), t.alias("key"),
                                          F.lit(None).cast("int").alias("retweet_count")))
    pair = F.when(is_pair, F.array(F.struct(F.lit(KIND_RETWEET).alias("kind"),
                                            newline_to_space("text").alias("key"),
                                            rs["retweet_count"].alias("retweet_count"))))
    marker = F.array(F.struct(F.lit(KIND_MINUTE).alias("kind"), F.lit(None).cast("string").alias("key"),
                              F.lit(None).cast("int").alias("retweet_count")))
    records = F.concat(F.when(F.col("text").contains("#"), tags).otherwise(F.array().cast(f"array<{record}>")),
                       F.coalesce(pair, F.array().cast(f"array<{record}>")), marker)
    return (rows.select(epoch_minute("ts").alias("minute"), F.explode(records).alias("r"))
                .groupBy(F.col("r.kind").alias("kind"), "minute", F.col("r.key").alias("key"),
                         F.col("r.retweet_count").alias("retweet_count"))
                .agg(F.count(F.lit(1)).alias("n")))


def trend_report_lines(posts: DataFrame, hashtag_window: int = H.TRENDING_WINDOW_MINUTES,
                       k_hashtags: int = H.TRENDING_TOP_K,
                       retweet_window: int = R.RETWEET_WINDOW_MINUTES,
                       k_retweets: int = R.RETWEET_TOP_K) -> DataFrame:
    # Materialise the panes once: each consumer filters on a grouping key,
    # which the optimizer would otherwise push below the aggregation,
    # turning one scan of the posts into three.
    ensure_rdd_checkpoint_dir(posts.sparkSession)
    panes = report_panes(posts).checkpoint()
    minutes = panes.where(F.col("kind") == KIND_MINUTE)
    bounds = minutes.agg(F.min("minute").alias("lo"), F.max("minute").alias("hi"))
    ends = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo") + 1, F.col("hi") + 1)).alias("end_minute"))
    tag_panes = panes.where(F.col("kind") == KIND_HASHTAG).select("minute", F.col("key").alias("hashtag"), "n")
    tag_top = top_k_per_group(H.window_counts_from_panes(tag_panes, hashtag_window), ["end_minute"],
                              [F.desc("n"), F.asc("hashtag")], k_hashtags)
    pairs = panes.where(F.col("kind") == KIND_RETWEET).select("minute", "retweet_count", F.col("key").alias("text"))
    pane_top = top_k_per_group(pairs, ["minute"], [F.desc("retweet_count"), F.asc("text")], k_retweets)
    rt_top = (R.top_pairs_from_pane_tops(pane_top, retweet_window, k_retweets)
              .withColumn("end_minute", epoch_minute("window_end")))
    return render(ends, tag_top, rt_top, hashtag_window, k_hashtags, k_retweets)


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines per window: top 25 hashtags (5 minutes) and top 3 retweets (300 minutes)."""
    return trend_report_lines(tables.posts(spark, data_dir))


def write_report(lines: DataFrame, out_dir: str) -> None:
    """Write the report as text to a new folder: windows in order, lines in order within a window.

    A window's block is never split over part files.  Fails when the folder exists.
    """
    (lines.repartitionByRange("window_end")
          .sortWithinPartitions("window_end", "line_no")
          .select("line").write.text(out_dir))


# The end of a block's time range, and the two kinds of ranked lines.  A text may itself
# hold "(retweeted 5 times)"; only the last such ending is the report's.
RANGE_END = r" to (\d\d)/(\d\d)/(\d{4}) (\d\d):(\d\d):(\d\d) \(Pacific Time\):\z"
HASHTAG_LINE = r"(?s)\A\((\d+),(.*)\)\z"
RETWEET_LINE = r"(?s)\A(.*) \(retweeted (-?\d+) times\)\z"


def read_report(spark: SparkSession, path: str, zone: str = REPORT_ZONE) -> DataFrame:
    """Written trend reports as ranking rows: window_end, kind, rank, n, value.

    ``kind`` is 'hashtag' or 'retweet', ``rank`` the line's position in its list.
    The rule that closes a block serves as the record separator, so a block is one
    input record wherever Spark splits the files, and nothing is shuffled.  Only
    newline characters end lines.  Blocks with empty lists give no rows; an empty
    report gives none.  A block without a readable time range fails the job.  A
    time that clocks repeat in autumn is taken as the earlier one.
    """
    blocks = spark.read.text(path, lineSep=RULE + "\n").select(F.split("value", "\n", -1).alias("lines"))
    month, day, year, hour, minute, second = [
        F.regexp_extract(F.col("lines")[0], RANGE_END, i).cast("int") for i in range(1, 7)]
    is_heading = F.transform("lines", lambda line: line.endswith(RETWEET_HEADING) & ~line.startswith("("))
    rows = (blocks.select(F.make_timestamp(year, month, day, hour, minute, second, F.lit(zone)).alias("window_end"),
                          (F.array_position(is_heading, True) - 1).alias("middle"), F.posexplode("lines").alias("at", "line"))
            .where((F.col("at") > 0) & (F.col("at") != F.col("middle")) & (F.col("line") != "")))
    is_tag = F.col("at") < F.col("middle")

    def part(tag_group: int, retweet_group: int):
        return F.when(is_tag, F.regexp_extract("line", HASHTAG_LINE, tag_group)).otherwise(
            F.regexp_extract("line", RETWEET_LINE, retweet_group))

    return rows.select("window_end", F.when(is_tag, "hashtag").otherwise("retweet").alias("kind"),
                       F.when(is_tag, F.col("at")).otherwise(F.col("at") - F.col("middle")).cast("int").alias("rank"),
                       part(1, 2).cast("long").alias("n"), part(2, 1).alias("value"))
