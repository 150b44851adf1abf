"""Text and sentiment jobs: cleaning, tokens, lexicon lookups and post scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpscope.functions.geo import CONTINENTAL_BOX, Box, in_box
from chirpscope.functions.text import clean_text, hashtag_list, tokens, tokens_of_clean
from chirpscope.functions.timecols import epoch_minute
from chirpscope.operators import sentiment as S
from chirpscope.operators.hashtags import TRENDING_WINDOW_MINUTES
from chirpscope.operators.ranking import top_k_overall
from chirpscope.operators.windows import fan_out_to_windows, with_window_bounds
from chirpscope.sources import tables

ENGLISH = "en"


def _posts(spark, data_dir) -> DataFrame:
    return tables.posts(spark, data_dir)


def _lexicon(spark, data_dir) -> DataFrame:
    return S.lexicon_lookup(tables.synsets(spark, data_dir))


def _english(posts: DataFrame) -> DataFrame:
    return posts.where((F.col("lang") == ENGLISH) & F.col("text").isNotNull())


def text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text with contractions, URLs, mentions, hashtags, RT and punctuation removed."""
    return (_posts(spark, data_dir).where(F.col("text").isNotNull())
            .select("post_id", "ts", "lang", clean_text("text").alias("clean")))


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word list of each post (empty words kept)."""
    return (_posts(spark, data_dir).where(F.col("text").isNotNull())
            .select("post_id", "ts", "lang", tokens_of_clean(clean_text("text")).alias("tokens")))


def token_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon score of every token of every post (0 when unknown or empty)."""
    toks = S.token_rows(_posts(spark, data_dir), "post_id", "ts")
    return S.score_tokens(toks, _lexicon(spark, data_dir)).select("post_id", "ts", "token_no", "token", "score")


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment of every post row: mean of its token scores."""
    return S.score_rows(_posts(spark, data_dir), _lexicon(spark, data_dir), "post_id", "ts", "lang")


def phrase_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """English posts scored with the lexicon's multi-word entries read as one word."""
    return S.score_phrases(_english(_posts(spark, data_dir)), _lexicon(spark, data_dir), "post_id", "ts")


HAPPY_EMOTICONS = (":)", ":-)")
SAD_EMOTICONS = (":(", ":-(")
# A mean of token scores this close to zero is rounding, not sentiment.
NEUTRAL_SCORE = 1e-9


def emoticon_mood(text: str) -> Column:
    """'happy' or 'sad' by the emoticons typed; null for texts with both or neither."""
    def holds(emoticons):
        return reduce(Column.__or__, [F.col(text).contains(e) for e in emoticons])

    happy, sad = holds(HAPPY_EMOTICONS), holds(SAD_EMOTICONS)
    return F.when(happy & ~sad, "happy").when(sad & ~happy, "sad")


def sentiment_emoticon_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How lexicon scores of English posts agree with the emoticons in them, per mood.

    Cleaning deletes emoticons before scoring, so they are independent evidence of
    how far the scores can be trusted.
    """
    posts = _english(_posts(spark, data_dir)).withColumn("mood", emoticon_mood("text")).where("mood IS NOT NULL")
    scored = S.score_rows(posts, _lexicon(spark, data_dir), "mood")
    positive, negative = F.col("score") > NEUTRAL_SCORE, F.col("score") < -NEUTRAL_SCORE
    return scored.groupBy("mood").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(positive).alias("n_positive"),
        F.count_if(negative).alias("n_negative"), F.count_if(~positive & ~negative).alias("n_zero"),
        F.avg("score").alias("avg_score"))


def geo_filter(posts: DataFrame, box: Box = CONTINENTAL_BOX, lang: str = ENGLISH) -> DataFrame:
    """English posts with text whose point lies inside ``box``."""
    lat, lon = F.col("geo.latitude"), F.col("geo.longitude")
    return (posts.where(F.col("text").isNotNull() & (F.col("lang") == lang) & in_box(lat, lon, box))
                 .withColumn("latitude", lat).withColumn("longitude", lon))


def geo_language_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """English geotagged posts inside the rough continental box."""
    return geo_filter(_posts(spark, data_dir)).select("post_id", "ts", "text", "latitude", "longitude")


def geo_scores(posts: DataFrame, lexicon: DataFrame, *extra: str) -> DataFrame:
    """post_id, ts, score, latitude, longitude of English posts in the box."""
    rows = geo_filter(posts)
    return S.score_rows(rows, lexicon, "post_id", "ts", "latitude", "longitude", *extra).select(
        "post_id", "ts", "score", "latitude", "longitude", *extra)


def geo_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score English geotagged posts in the continental box."""
    return geo_scores(_posts(spark, data_dir), _lexicon(spark, data_dir))


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post count and mean score per one-degree cell (for a heat map)."""
    scored = geo_sentiment(spark, data_dir)
    return (scored.groupBy(F.floor("latitude").cast("int").alias("cell_lat"),
                           F.floor("longitude").cast("int").alias("cell_lon"))
                  .agg(F.count(F.lit(1)).alias("n_posts"), F.avg("score").alias("avg_score")))


def _english_tokens(spark, data_dir) -> DataFrame:
    return S.token_rows(_english(_posts(spark, data_dir)), "post_id")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every non-empty English word and whether the lexicon knows it."""
    counts = (_english_tokens(spark, data_dir).where(F.col("token") != "")
              .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    lex = _lexicon(spark, data_dir)
    return (counts.join(lex, counts["token"] == lex["word"], "left")
                  .select("token", "n", F.col("word").isNotNull().alias("in_lexicon")))


def unknown_words_top(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent English words the lexicon lacks."""
    unknown = word_counts(spark, data_dir).where(~F.col("in_lexicon"))
    return top_k_overall(unknown, [F.desc("n"), F.asc("token")], k).select("rank", "token", "n")


def unknown_word_context_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word the lexicon lacks: English rows containing it and their mean score."""
    lex = _lexicon(spark, data_dir)
    rows = (_english(_posts(spark, data_dir)).withColumn("_tokens", tokens("text"))
            .withColumn("_distinct", F.array_distinct(F.filter("_tokens", lambda t: t != ""))))
    # only the row's distinct words travel with its score, not every token
    scored = S.score_rows(rows, lex, "_distinct", tokens_col="_tokens")
    per_token = scored.select(F.explode("_distinct").alias("token"), "score")
    unknown = per_token.join(lex, per_token["token"] == lex["word"], "left_anti")
    return unknown.groupBy("token").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("score").alias("avg_score"))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of post tokens the lexicon knows, per language."""
    toks = S.token_rows(_posts(spark, data_dir), "lang")
    lex = _lexicon(spark, data_dir)
    flagged = toks.join(lex, toks["token"] == lex["word"], "left")
    agg = flagged.groupBy("lang").agg(
        F.count(F.when(F.col("token_no") == 1, F.lit(1))).alias("n_rows"),
        F.count(F.lit(1)).alias("n_tokens"),
        F.count(F.when(F.col("token") == "", F.lit(1))).alias("n_empty"),
        F.count(F.when(F.col("word").isNotNull(), F.lit(1))).alias("n_known"))
    return agg.withColumn("known_share", F.col("n_known") / F.col("n_tokens"))


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment of the English posts carrying each hashtag (per occurrence)."""
    rows = _english(_posts(spark, data_dir)).where(F.col("text").contains("#"))
    scored = S.score_rows(rows.withColumn("_tags", hashtag_list("text")), _lexicon(spark, data_dir), "_tags")
    return (scored.select(F.explode("_tags").alias("hashtag"), "score")
                  .groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("avg_score")))


def sentiment_panes(scored: DataFrame) -> DataFrame:
    """Per-minute partial sums of scored rows: minute, n, total, n_positive, n_negative."""
    return (scored.groupBy(epoch_minute("ts").alias("minute"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"),
                       F.count(F.when(F.col("score") > 0, F.lit(1))).alias("n_positive"),
                       F.count(F.when(F.col("score") < 0, F.lit(1))).alias("n_negative")))


def windows_from_sentiment_panes(panes: DataFrame,
                                 length_minutes: int = TRENDING_WINDOW_MINUTES) -> DataFrame:
    agg = (fan_out_to_windows(panes, length_minutes)
           .groupBy("end_minute")
           .agg(F.sum("n").alias("n_posts"), F.sum("total").alias("_total"),
                F.sum("n_positive").alias("n_positive"), F.sum("n_negative").alias("n_negative")))
    return (with_window_bounds(agg, length_minutes)
            .select("window_start", "window_end", "n_posts",
                    (F.col("_total") / F.col("n_posts")).alias("avg_score"), "n_positive", "n_negative"))


def sentiment_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean English sentiment per 5-minute window sliding by one minute."""
    scored = S.score_rows(_english(_posts(spark, data_dir)), _lexicon(spark, data_dir), "ts")
    return windows_from_sentiment_panes(sentiment_panes(scored))
