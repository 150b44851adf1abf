"""Feed-health jobs: landing, duplicate deliveries, volume and arrival delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirpscope.functions.timecols import delay_seconds, floor_hour, floor_minute
from chirpscope.schemas import POSTS
from chirpscope.sources import tables

REASON_BAD_LINE = "bad line"
REASON_NULL_TEXT = "null text"
REASON_NULL_LANG = "null lang"


def rejection_reason(bad_line: str | None = None) -> Column:
    """Why a landed row cannot be used by the jobs (text checked before lang), or null.

    ``bad_line`` names a column that is set where a line could not be read as a post at all.
    """
    unread = F.lit(False) if bad_line is None else F.col(bad_line).isNotNull()
    return (F.when(unread, F.lit(REASON_BAD_LINE))
             .when(F.col("text").isNull(), F.lit(REASON_NULL_TEXT))
             .when(F.col("lang").isNull(), F.lit(REASON_NULL_LANG)))


def accepted(posts: DataFrame) -> DataFrame:
    return posts.where(rejection_reason().isNull()).select(*POSTS.fieldNames())


def quarantined(posts: DataFrame) -> DataFrame:
    return posts.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def posts_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the landed feed the jobs can use (repeated deliveries kept).

    The continuous form, which appends accepted rows to the posts table and
    quarantines the rest, is ``chirpscope.streaming.jobs.ingest_posts``.
    """
    return accepted(tables.posts(spark, data_dir))


def _row_fingerprint(schema: StructType) -> list[Column]:
    """Two independent hashes of a whole row, with a null marker for each column and each field in it."""
    names = [n for f in schema.fields
             for n in (f.name, *(f"{f.name}.{x.name}" for x in getattr(f.dataType, "fields", [])))]
    parts = [x for n in names for x in (F.col(n), F.isnull(n))]
    return [F.xxhash64(*parts), F.hash(*parts)]


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_ids delivered more than once, and whether all their copies are identical.

    One aggregation per post_id keeps only counts, arrival bounds and the
    smallest and largest 96-bit row fingerprint: copies are identical
    exactly when the two fingerprints agree (up to a hash collision, about
    one in 2^96 per pair).  Whole rows are never shuffled or collected.
    """
    posts = tables.posts(spark, data_dir)
    h64, h32 = _row_fingerprint(POSTS)
    fp = F.struct(h64.alias("a"), h32.alias("b"))
    agg = (posts.groupBy("post_id")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
                     F.min(fp).alias("_lo"), F.max(fp).alias("_hi")))
    return (agg.where(F.col("n_rows") > 1)
               .select("post_id", "n_rows", "first_received", "last_received",
                       (F.col("_lo") == F.col("_hi")).alias("identical")))


def posts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, retweets and geotagged rows per minute of creation time and language."""
    return (tables.posts(spark, data_dir)
            .groupBy(floor_minute("ts").alias("minute"), "lang")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count("retweeted_status").alias("n_retweets"),
                 F.count("geo").alias("n_geo")))


# percentile_approx accuracy: rank error at most n / accuracy.
LAG_ACCURACY = 10_000


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-delay percentiles per UTC hour of creation, to size lateness allowances."""
    posts = tables.posts(spark, data_dir).withColumn("delay", delay_seconds("received_at", "ts"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], LAG_ACCURACY)
    return (posts.groupBy(floor_hour("ts").alias("hour"))
                 .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"), F.max("delay").alias("max_delay"))
                 .select("hour", "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                         F.col("_q")[2].alias("p99"), "max_delay"))


def prolific_authors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most rows, with their share of the feed and text repetition.

    A high share with few distinct texts marks an automated account.  The
    feed total comes from a scalar subquery, so no row is joined to it.
    """
    from chirpscope.operators.ranking import top_k_overall

    posts = tables.posts(spark, data_dir)
    total = posts.agg(F.count(F.lit(1))).scalar()
    per_user = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                            F.countDistinct("text").alias("n_distinct_texts"))
    top = top_k_overall(per_user, [F.desc("n_rows"), F.asc("user_id")], k)
    return top.select("rank", "user_id", "n_rows", "n_distinct_texts",
                      (F.col("n_rows") / total).alias("share"))
