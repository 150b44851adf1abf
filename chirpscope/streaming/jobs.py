"""Streaming jobs over the landed feed.

Each ``*_stream`` function starts a query that reads landed post files
with the fixed schema, keeps per-minute sums in hourly parts in ``<out_dir>/panes``
and maintains result tables under ``out_dir``; ``checkpoint`` is the
query's checkpoint folder (a shared location on a cluster).  With
``available_now`` the call processes everything landed so far and
returns the finished query; otherwise it returns the running query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpscope.functions.timecols import epoch_minute
from chirpscope.operators import hashtags as H
from chirpscope.operators import retweets as R
from chirpscope.operators import sentiment as S
from chirpscope.operators.ranking import top_k_per_group
from chirpscope.operators.spatial import locate
from chirpscope.operators.states import with_state_code
from chirpscope.operators.windows import with_window_bounds
from chirpscope.plans import feed as feed_jobs
from chirpscope.plans import reports
from chirpscope.plans.sentiment import geo_filter, geo_scores, sentiment_panes, windows_from_sentiment_panes
from chirpscope.sources.json_lines import is_json_path, parse_posts
from chirpscope.streaming.feed import Door, read_line_stream, read_post_stream, run
from chirpscope.streaming.tables import PartitionedTable, RunningTable, read_newest, read_parts

# Windows ending at most this many minutes before the largest ts read are
# treated as final by the report stream.
FINAL_AFTER_MINUTES = 10


def _hour(minute_col) -> F.Column:
    return F.floor(minute_col / F.lit(60))


@contextmanager
def _kept(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` persisted while it is used several times."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _minute_sums(path: str, keys: list[str], sums: list[str]) -> RunningTable:
    """Sums by minute and ``keys`` over all batches, in hourly parts."""
    return RunningTable(path, lambda rows: rows.groupBy("minute", *keys).agg(*(F.sum(c).alias(c) for c in sums)),
                        _hour(F.col("minute")))


def _end_hours_touched(panes: DataFrame, length_minutes: int) -> list[int]:
    """Window-end hours whose windows hold a minute of ``panes`` (a short list per batch)."""
    m = F.col("minute")
    hours = panes.select(F.explode(F.sequence(_hour(m + 1), _hour(m + length_minutes))).alias("h")).distinct()
    return sorted(r.h for r in hours.collect())


def _pane_hours_needed(end_hours: list[int], length_minutes: int) -> list[int]:
    span = -(-length_minutes // 60)
    return sorted({h - d for h in end_hours for d in range(span + 1)})


def _start(spark, source, checkpoint, handle, files_per_batch, available_now, processing_time, read=read_post_stream,
           take: Callable[[DataFrame], DataFrame] | None = None):
    """Start a stream whose batches hold what ``take`` keeps of the posts.

    A batch is read with all its columns whatever its job uses, so a job says here what it needs.
    """
    door = Door(handle)
    posts = read(spark, source, files_per_batch)
    rows = take(posts) if take else posts
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(door)
    query = run(writer, available_now, processing_time)
    query.door = door
    return query


def _read_or_empty(table: RunningTable, session: SparkSession, parts: list[int], schema: str) -> DataFrame:
    stored = table.read(session, parts)
    return stored if stored is not None else session.createDataFrame([], schema)


# ---------------------------------------------------------------- hashtags

def hashtag_trend_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         length_minutes: int = H.TRENDING_WINDOW_MINUTES, k: int = H.TRENDING_TOP_K,
                         files_per_batch: int | None = None, available_now: bool = True,
                         processing_time: str | None = None):
    """Sliding hashtag counts (``window_counts``) and top-k (``top_hashtags``) kept current."""
    panes_t = _minute_sums(f"{out_dir}/panes", ["hashtag"], ["n"])
    counts_t = PartitionedTable(f"{out_dir}/window_counts", ["end_hour"], gather=True)
    top_t = PartitionedTable(f"{out_dir}/top_hashtags", ["end_hour"], gather=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with _kept(H.minute_panes(batch)) as new:
            panes_t.add(new, batch_id)
            hours = _end_hours_touched(new, length_minutes)
        if not hours:
            return
        panes = panes_t.read(session, _pane_hours_needed(hours, length_minutes))
        counts = (H.window_counts_from_panes(panes, length_minutes)
                  .withColumn("end_hour", _hour(F.col("end_minute")))
                  .where(F.col("end_hour").isin(hours)))
        counts_t.replace(with_window_bounds(counts, length_minutes)
                         .select("window_start", "window_end", "hashtag", "n", "end_hour"))
        # ranked as stored: an hour's windows lie together, so few rows travel
        top = H.top_hashtags_per_window(counts_t.read(session, hours), k)
        top_t.replace(top.withColumn("end_hour", _hour(epoch_minute("window_end"))))

    return _start(spark, source, checkpoint, handle, files_per_batch, available_now, processing_time,
                  take=lambda posts: H.extract_hashtags(posts).select("ts", "hashtag"))


# ---------------------------------------------------------------- retweets

RETWEET_PANE_SCHEMA = "minute bigint, retweet_count int, text string"
HASHTAG_PANE_SCHEMA = "minute bigint, hashtag string, n bigint"


def _highest_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """The k highest distinct pairs of every minute: no window's ranking needs more."""
    return top_k_per_group(pairs.distinct(), ["minute"], [F.desc("retweet_count"), F.asc("text")], k).drop("rank")


def _retweet_panes(path: str, k: int) -> RunningTable:
    return RunningTable(path, lambda rows: _highest_pairs(rows, k), _hour(F.col("minute")))


def _retweet_pairs(batch: DataFrame, k: int) -> DataFrame:
    return _highest_pairs(R.observations(batch).select(epoch_minute("ts").alias("minute"), "retweet_count", "text"), k)


def _retweet_top_for_hours(pane_top: DataFrame, hours: list[int], length_minutes: int, k: int) -> DataFrame:
    """``end_minute, rank, retweet_count, text`` for windows ending in ``hours``, from each minute's highest pairs."""
    top = R.top_pairs_from_pane_tops(pane_top, length_minutes, k)
    return (top.withColumn("end_minute", epoch_minute("window_end"))
               .where(_hour(F.col("end_minute")).isin(hours))
               .select("end_minute", "rank", "retweet_count", "text"))


def top_retweet_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       length_minutes: int = R.RETWEET_WINDOW_MINUTES, k: int = R.RETWEET_TOP_K,
                       files_per_batch: int | None = None, available_now: bool = True,
                       processing_time: str | None = None):
    """Top-k distinct (retweet_count, text) pairs per sliding window (``top_retweets``)."""
    panes_t = _retweet_panes(f"{out_dir}/panes", k)
    top_t = PartitionedTable(f"{out_dir}/top_retweets", ["end_hour"], gather=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with _kept(_retweet_pairs(batch, k)) as new:
            panes_t.add(new, batch_id)
            hours = _end_hours_touched(new, length_minutes)
        if not hours:
            return
        with _kept(panes_t.read(session, _pane_hours_needed(hours, length_minutes))) as pane_top:
            top = _retweet_top_for_hours(pane_top, hours, length_minutes, k)
            top_t.replace(with_window_bounds(top, length_minutes)
                          .withColumn("end_hour", _hour(F.col("end_minute")))
                          .select("window_start", "window_end", "rank", "retweet_count", "text", "end_hour"))

    return _start(spark, source, checkpoint, handle, files_per_batch, available_now, processing_time,
                  take=lambda posts: posts.select("post_id", "ts", "text", "retweeted_status"))


# ---------------------------------------------------------------- sentiment

def geo_sentiment_stream(spark: SparkSession, source: str, synsets: DataFrame, out_dir: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True,
                         processing_time: str | None = None):
    """Score English geotagged posts in the box; rows (``scores``) and text lines (``lines``) per batch.

    The lexicon is compiled once when the stream starts.  Every batch's
    output is keyed by its batch id, so a replayed batch overwrites itself.
    """
    lexicon = S.lexicon_lookup(synsets)
    scores_t = PartitionedTable(f"{out_dir}/scores", ["batch_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        scores_t.replace(geo_scores(batch, lexicon).withColumn("batch_id", F.lit(batch_id)))
        # the lines are written from the stored scores: posts are scored once, and into few files
        scored = scores_t.read(batch.sparkSession, [batch_id])
        if scored is None:
            scored = batch.sparkSession.createDataFrame([], "score double, latitude double, longitude double")
        line = F.concat_ws(",", F.col("score").cast("string"), F.col("latitude").cast("string"),
                           F.col("longitude").cast("string"))
        scored.select(line.alias("value")).write.mode("overwrite").text(f"{out_dir}/lines/batch_id={batch_id}")

    return _start(spark, source, checkpoint, handle, files_per_batch, available_now, processing_time,
                  take=lambda posts: geo_filter(posts).select("post_id", "ts", "text", "lang", "geo"))


def sentiment_window_stream(spark: SparkSession, source: str, synsets: DataFrame, out_dir: str, checkpoint: str,
                            length_minutes: int = H.TRENDING_WINDOW_MINUTES, lang: str = "en",
                            files_per_batch: int | None = None, available_now: bool = True,
                            processing_time: str | None = None):
    """Mean sentiment per sliding window (``windows``), recomputed for touched hours."""
    lexicon = S.lexicon_lookup(synsets)
    panes_t = _minute_sums(f"{out_dir}/panes", [], ["n", "total", "n_positive", "n_negative"])
    windows_t = PartitionedTable(f"{out_dir}/windows", ["end_hour"], gather=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with _kept(sentiment_panes(S.score_rows(batch, lexicon, "ts"))) as new:
            panes_t.add(new, batch_id)
            hours = _end_hours_touched(new, length_minutes)
        if not hours:
            return
        panes = panes_t.read(session, _pane_hours_needed(hours, length_minutes))
        windows = (windows_from_sentiment_panes(panes, length_minutes)
                   .withColumn("end_hour", _hour(epoch_minute("window_end")))
                   .where(F.col("end_hour").isin(hours)))
        windows_t.replace(windows)

    return _start(spark, source, checkpoint, handle, files_per_batch, available_now, processing_time,
                  take=lambda posts: posts.where((F.col("lang") == lang) & F.col("text").isNotNull()).select("ts", "text"))


def state_sentiment_stream(spark: SparkSession, source: str, synsets: DataFrame, regions: DataFrame,
                           state_codes: DataFrame, out_dir: str, checkpoint: str,
                           files_per_batch: int | None = None, available_now: bool = True,
                           processing_time: str | None = None):
    """Running count, sum and mean of the scores of each state (``states``)."""
    lexicon = S.lexicon_lookup(synsets)

    def totals(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("state_code").agg(F.sum("n_posts").alias("n_posts"), F.sum("total").alias("total"))
                .withColumn("avg_score", F.col("total") / F.col("n_posts")))

    states_t = RunningTable(f"{out_dir}/states", totals)

    def handle(batch: DataFrame, batch_id: int) -> None:
        located = with_state_code(locate(batch, regions), state_codes)
        new = (S.score_rows(located, lexicon, "state_code")
               .groupBy("state_code").agg(F.count(F.lit(1)).alias("n_posts"), F.sum("score").alias("total")))
        with _kept(new):
            states_t.add(new, batch_id)

    return _start(spark, source, checkpoint, handle, files_per_batch, available_now, processing_time,
                  take=lambda posts: geo_filter(posts).select("text", "latitude", "longitude"))


# ---------------------------------------------------------------- ingest

def ingest_posts(spark: SparkSession, source: str, table_dir: str, quarantine_dir: str, checkpoint: str,
                 files_per_batch: int | None = None, available_now: bool = True,
                 processing_time: str | None = None):
    """Append usable landed rows to the posts table and quarantine the rest with a reason.

    Both outputs are keyed by batch id; the checkpoint records which files
    were taken, so a restart never takes a file twice.  A feed landed as JSON lines is
    parsed line by line: one that is no post goes to quarantine as ``bad_line``.
    """
    from_lines = is_json_path(source)
    accepted_t = PartitionedTable(table_dir, ["batch_id"])
    quarantine_t = PartitionedTable(quarantine_dir, ["batch_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        posts = parse_posts(batch) if from_lines else batch.withColumn("bad_line", F.lit(None).cast("string"))
        with _kept(posts.select("*", feed_jobs.rejection_reason("bad_line").alias("reason"), F.lit(batch_id).alias("batch_id"))) as rows:
            accepted_t.replace(rows.where(F.col("reason").isNull()).drop("bad_line", "reason"))
            quarantine_t.replace(rows.where(F.col("reason").isNotNull()))

    return _start(spark, source, checkpoint, handle, files_per_batch, available_now, processing_time,
                  read_line_stream if from_lines else read_post_stream)


# ---------------------------------------------------------------- first deliveries

def first_delivery_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str, remember_hours: int = 24,
                          files_per_batch: int | None = None, available_now: bool = True, processing_time: str | None = None):
    """Append every post once to a table, with its delivery of earliest ``received_at``.

    Rows with the same post_id are deliveries of one post.  One that arrives more than
    ``remember_hours`` after the post was kept may be kept again; no post is too late, however
    old its ts.  The table itself is the memory: a batch looks up its post_ids among the
    days in reach, and since ids grow with time, file statistics leave few rows to read.
    """
    table = PartitionedTable(table_dir, ["day", "batch_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _kept(batch) as rows:
            seen = rows.agg(F.min("post_id").alias("low"), F.max("post_id").alias("high"), F.min("received_at").alias("since")).first()
            if seen["since"] is None:
                return
            row = F.struct(*rows.columns)
            first = rows.groupBy("post_id").agg(F.min_by(row, "received_at").alias("_row")).select("_row.*")
            stored = read_parts(batch.sparkSession, table_dir)
            if stored is not None:
                memory = F.make_dt_interval(F.lit(0), F.lit(remember_hours))
                earlier = (stored.where((F.col("batch_id") < batch_id) & F.col("post_id").between(seen["low"], seen["high"])
                                        & (F.col("day") >= F.to_date(F.lit(seen["since"]) - memory)))
                           .select(F.col("post_id").alias("_id"), F.col("received_at").alias("_kept_at")))
                again = (F.col("post_id") == F.col("_id")) & (F.col("_kept_at") >= F.col("received_at") - memory)
                first = first.join(earlier, again, "left_anti")
            table.replace(first.withColumn("day", F.to_date("received_at")).withColumn("batch_id", F.lit(batch_id)))

    return _start(spark, source, checkpoint, handle, files_per_batch, available_now, processing_time)


# ---------------------------------------------------------------- late rows

def late_post_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     allowance_minutes: int = FINAL_AFTER_MINUTES, files_per_batch: int | None = None,
                     available_now: bool = True, processing_time: str | None = None):
    """Side output of rows that arrive after their windows were final.

    A row is late when its ts is before (largest ts of earlier batches -
    allowance): a watermarked window stream would already have closed its
    windows.  Rows: post_id, ts, received_at, watermark, minutes_late, batch_id.
    """
    bounds_t = RunningTable(f"{out_dir}/bounds", lambda rows: rows.agg(F.max("max_ts").alias("max_ts")))
    late_t = PartitionedTable(f"{out_dir}/late", ["batch_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _kept(batch) as rows:
            split_late(rows, batch_id)

    def split_late(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        bounds_t.add(batch.agg(F.max("ts").alias("max_ts")).where(F.col("max_ts").isNotNull()), batch_id)
        earlier = bounds_t.read(session, before=batch_id)
        allowance = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(allowance_minutes))
        seen = earlier.select((F.col("max_ts") - allowance).alias("watermark")).first() if earlier is not None else None
        watermark = seen["watermark"] if seen else None
        late = (batch.withColumn("watermark", F.lit(watermark).cast("timestamp"))
                     .where(F.col("ts") < F.col("watermark"))
                    .select("post_id", "ts", "received_at", "watermark",
                            ((F.unix_micros("watermark") - F.unix_micros("ts")) / F.lit(60e6)).alias("minutes_late"))
                    .withColumn("batch_id", F.lit(batch_id)))
        late_t.replace(late)

    return _start(spark, source, checkpoint, handle, files_per_batch, available_now, processing_time,
                  take=lambda posts: posts.select("post_id", "ts", "received_at"))


# ---------------------------------------------------------------- trend report

def trend_report_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        hashtag_window: int = H.TRENDING_WINDOW_MINUTES, k_hashtags: int = H.TRENDING_TOP_K,
                        retweet_window: int = R.RETWEET_WINDOW_MINUTES, k_retweets: int = R.RETWEET_TOP_K,
                        final_after_minutes: int = FINAL_AFTER_MINUTES, files_per_batch: int | None = None,
                        available_now: bool = True, processing_time: str | None = None):
    """Trend report lines (``report``) for windows that are final, re-rendered when late rows change them.

    A window end E is final once E <= (largest ts read, to the minute) + 1
    minute - ``final_after_minutes``.  Each batch re-renders the window-end
    hours it touched and the hours the finality frontier moved across,
    replacing those hour partitions of the report table.
    """
    tags_t = _minute_sums(f"{out_dir}/hashtag_panes", ["hashtag"], ["n"])
    rts_t = _retweet_panes(f"{out_dir}/retweet_panes", k_retweets)
    bounds_t = RunningTable(f"{out_dir}/bounds", lambda rows: rows.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    report_t = PartitionedTable(f"{out_dir}/report", ["end_hour"], gather=True)
    longest = max(hashtag_window, retweet_window)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # the batch feeds several writes; read its files once
        with _kept(batch) as rows:
            render_batch(rows, batch_id)

    def render_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with _kept(H.minute_panes(H.extract_hashtags(batch))) as tags, _kept(_retweet_pairs(batch, k_retweets)) as pairs:
            tags_t.add(tags, batch_id)
            rts_t.add(pairs, batch_id)
        texts = batch.where(F.col("text").isNotNull())
        bounds_t.add(texts.agg(F.min(epoch_minute("ts")).alias("lo"), F.max(epoch_minute("ts")).alias("hi"))
                     .where(F.col("lo").isNotNull()), batch_id)
        bounds, earlier = bounds_t.read(session), bounds_t.read(session, before=batch_id)
        if bounds is None:
            return
        b, prev = bounds.first(), earlier.first()
        frontier = b.hi + 1 - final_after_minutes
        prev_frontier = prev.hi + 1 - final_after_minutes if prev else b.lo
        mins = texts.select(epoch_minute("ts").alias("minute"))
        dirty = set(_end_hours_touched(mins, longest))
        dirty |= set(range(prev_frontier // 60, frontier // 60 + 1))
        if prev:
            # a post from before the first one so far adds windows back to its minute, most of them empty
            dirty |= set(range((b.lo + 1) // 60, prev.lo // 60 + 1))
        hours = sorted(dirty)
        ends = (session.range(b.lo + 1, min(b.hi + 1, frontier) + 1).select(F.col("id").alias("end_minute"))
                .where(_hour(F.col("end_minute")).isin(hours)))
        tag_panes = _read_or_empty(tags_t, session, _pane_hours_needed(hours, hashtag_window), HASHTAG_PANE_SCHEMA)
        tag_counts = (H.window_counts_from_panes(tag_panes, hashtag_window)
                      .where(_hour(F.col("end_minute")).isin(hours)))
        tag_top = top_k_per_group(tag_counts, ["end_minute"], [F.desc("n"), F.asc("hashtag")], k_hashtags)
        pane_top = _read_or_empty(rts_t, session, _pane_hours_needed(hours, retweet_window), RETWEET_PANE_SCHEMA)
        rt_top = _retweet_top_for_hours(pane_top, hours, retweet_window, k_retweets)
        lines = reports.render(ends, tag_top, rt_top, hashtag_window, k_hashtags, k_retweets)
        report_t.replace(lines.withColumn("end_hour", _hour(epoch_minute("window_end"))))

    return _start(spark, source, checkpoint, handle, files_per_batch, available_now, processing_time,
                  take=lambda posts: posts.select("post_id", "ts", "text", "retweeted_status"))


def read_result(spark: SparkSession, path: str, drop: tuple[str, ...] = ("end_hour", "batch_id")) -> DataFrame:
    """A result table without the columns it is filed by; of running totals, the newest."""
    df = spark.read.parquet(path)
    if "slot" in df.columns:
        df = read_newest(spark, path)
    return df.drop(*[c for c in drop if c in df.columns])


__all__ = [
    "hashtag_trend_stream", "top_retweet_stream", "geo_sentiment_stream", "sentiment_window_stream",
    "state_sentiment_stream", "ingest_posts", "first_delivery_stream", "late_post_stream", "trend_report_stream", "read_result",
]
