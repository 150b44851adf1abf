"""Geographic jobs: region placement, state roll-ups and the chart export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpscope.functions.text import hashtag_list
from chirpscope.functions.timecols import floor_hour
from chirpscope.operators import sentiment as S
from chirpscope.operators import score_lines as P
from chirpscope.operators.ranking import top_k_per_group
from chirpscope.operators.spatial import locate, nearest
from chirpscope.operators.states import resolve_addresses, with_state_code
from chirpscope.plans.sentiment import geo_filter
from chirpscope.sources import tables

CHART_HEADER = ["State", "Sentiment Score"]


def _points(posts: DataFrame) -> DataFrame:
    return (posts.withColumn("latitude", F.col("geo.latitude"))
                 .withColumn("longitude", F.col("geo.longitude"))
                 .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))


def point_to_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geotagged posts placed in regions (smallest region_id on overlap)."""
    pts = _points(tables.posts(spark, data_dir)).select("post_id", "ts", "latitude", "longitude")
    return locate(pts, tables.regions(spark, data_dir)).select(
        "post_id", "ts", "latitude", "longitude", "region_id", "state_name", "country")


# How far off a coast or border a point still gets an answer, in degrees.
NEAREST_LIMIT = 0.25


def nearest_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geotagged posts in no region but within a quarter of a degree of one, placed in the nearest."""
    pts = _points(tables.posts(spark, data_dir)).select("post_id", "ts", "latitude", "longitude")
    regions = tables.regions(spark, data_dir)
    outside = locate(pts, regions, keep_unmatched=True).where(F.col("region_id").isNull()).select(*pts.columns)
    return nearest(outside, regions, NEAREST_LIMIT)


def _located_geo_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """English posts in the box, placed in a region (before scoring, to score fewer rows)."""
    return locate(geo_filter(tables.posts(spark, data_dir)), tables.regions(spark, data_dir))


def _lexicon(spark, data_dir, mode: str = "insert") -> DataFrame:
    return S.lexicon_lookup(tables.synsets(spark, data_dir), mode)


def _state_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """English posts of US states that have a state code."""
    return with_state_code(_located_geo_rows(spark, data_dir), tables.state_codes(spark, data_dir))


def sentiment_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean post sentiment per US state code."""
    return S.mean_scores(_state_posts(spark, data_dir), _lexicon(spark, data_dir), "state_code")


def state_mood_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lexicon words move each US state's mean sentiment, and by how much."""
    return S.word_contributions(_state_posts(spark, data_dir), _lexicon(spark, data_dir), "state_code")


def sentiment_by_state_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean post sentiment per US state with the corrected lexicon (each sense at its own rank)."""
    return S.mean_scores(_state_posts(spark, data_dir), _lexicon(spark, data_dir, "rank"), "state_code")


def chart_json(state_means: DataFrame, value_col: str = "avg_score") -> DataFrame:
    """One row, one column ``json``: header pair then [state_code, mean] by state_code.

    The collected list holds one entry per state code, a set bounded by the
    state-code table.
    """
    entries = F.array_sort(F.collect_list(F.struct("state_code", F.col(value_col).alias("v"))))
    header = '[["{}", "{}"]'.format(*CHART_HEADER)

    def quoted(c):
        # a JSON string literal: serialise a one-element array and drop the brackets
        return F.regexp_replace(F.to_json(F.array(c)), r"^\[|\]$", "")

    def item(e):
        return F.concat(F.lit(", ["), quoted(e["state_code"]), F.lit(", "), e["v"].cast("string"), F.lit("]"))

    body = F.array_join(F.transform(entries, item), "")
    return state_means.agg(F.concat(F.lit(header), F.coalesce(body, F.lit("")), F.lit("]")).alias("json"))


def state_chart_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """State means as the one-line JSON array the map chart reads."""
    return chart_json(sentiment_by_state(spark, data_dir))


def write_chart_json(chart: DataFrame, out_dir: str) -> None:
    """Write the single chart line as a text file (one part) in a new folder."""
    chart.coalesce(1).write.text(out_dir)


def region_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment per region of every country, before any state-code filter."""
    return S.mean_scores(_located_geo_rows(spark, data_dir), _lexicon(spark, data_dir), "region_id", "state_name", "country")


def hourly_state_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment per US state code and UTC hour."""
    hourly = _state_posts(spark, data_dir).withColumn("hour", floor_hour("ts"))
    return S.mean_scores(hourly, _lexicon(spark, data_dir), "state_code", "hour")


# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_state_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of post sentiment per US state."""
    q = F.percentile_approx("score", [0.5, 0.9], QUANTILE_ACCURACY)
    return (S.score_rows(_state_posts(spark, data_dir), _lexicon(spark, data_dir), "state_code")
            .groupBy("state_code").agg(F.count(F.lit(1)).alias("n_posts"), q.alias("_q"))
            .select("state_code", "n_posts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def state_top_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags among geotagged posts of each US state."""
    posts = tables.posts(spark, data_dir).where(F.col("text").contains("#"))
    located = with_state_code(locate(_points(posts), tables.regions(spark, data_dir)),
                              tables.state_codes(spark, data_dir))
    counts = (located.select("state_code", F.explode(hashtag_list("text")).alias("hashtag"))
                     .groupBy("state_code", "hashtag").agg(F.count(F.lit(1)).alias("n")))
    return top_k_per_group(counts, ["state_code"], [F.desc("n"), F.asc("hashtag")], k).select(
        "state_code", "rank", "hashtag", "n")


# Scored-point lines and geocoder answers.

def score_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the scored-point file, parsed, with a reason when invalid."""
    return P.parse(tables.score_lines(spark, data_dir))


def address_to_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoder addresses resolved to US state codes by the address rule."""
    rows = tables.geocodes(spark, data_dir).where(F.col("address").isNotNull())
    return resolve_addresses(rows, tables.state_codes(spark, data_dir)).select(
        "latitude", "longitude", "address", "state_name", "state_code")


def point_totals(lines: DataFrame) -> DataFrame:
    """Valid lines pre-aggregated per exact point: latitude, longitude, n_lines, total.

    A hot point (many lines at one location) becomes a single row before
    any join, so joins by point never see skew.
    """
    return (P.valid_points(lines)
            .groupBy("latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("score").alias("total")))


def answered_points(geocodes: DataFrame) -> DataFrame:
    """One geocoder answer per point: the smallest non-null address."""
    return (geocodes.where(F.col("address").isNotNull())
            .groupBy("latitude", "longitude").agg(F.min("address").alias("address")))


def _state_means(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("state_code")
                .agg(F.sum("n_lines").alias("n_lines"), F.sum("total").alias("_total"))
                .select("state_code", "n_lines", (F.col("_total") / F.col("n_lines")).alias("avg_score")))


def state_means_via_geocoder(lines: DataFrame, geocodes: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Mean score per state: lines -> geocoder address -> address rule -> state code."""
    joined = point_totals(lines).join(answered_points(geocodes), ["latitude", "longitude"])
    return _state_means(resolve_addresses(joined, state_codes))


def state_means_via_regions(lines: DataFrame, regions: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Mean score per state: lines -> offline region join -> state code."""
    return _state_means(with_state_code(locate(point_totals(lines), regions), state_codes))


def score_lines_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """State roll-up of the scored-point file through the geocoder's addresses."""
    return state_means_via_geocoder(tables.score_lines(spark, data_dir), tables.geocodes(spark, data_dir),
                                    tables.state_codes(spark, data_dir))


def score_lines_by_region_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """State roll-up of the scored-point file with the offline region join."""
    return state_means_via_regions(tables.score_lines(spark, data_dir), tables.regions(spark, data_dir),
                                   tables.state_codes(spark, data_dir))


def geocode_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of valid lines that the geocoder never answered, with their line counts."""
    answered = answered_points(tables.geocodes(spark, data_dir)).select("latitude", "longitude")
    return (point_totals(tables.score_lines(spark, data_dir))
            .join(answered, ["latitude", "longitude"], "left_anti")
            .select("latitude", "longitude", "n_lines"))
