"""Retweet jobs: observations, distinct pairs per window, most retweeted posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpscope.operators import retweets as R
from chirpscope.sources import tables


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.observations(tables.posts(spark, data_dir))


def retweet_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One observation per retweet row: the original's count with the retweet's text."""
    return _obs(spark, data_dir)


def retweet_window_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (retweet_count, text) pairs of each 300-minute window sliding by one minute."""
    return R.window_distinct_pairs(_obs(spark, data_dir), R.RETWEET_WINDOW_MINUTES)


def top_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 distinct (retweet_count, text) pairs per 300-minute sliding window."""
    return R.top_pairs_per_window(_obs(spark, data_dir), R.RETWEET_WINDOW_MINUTES, R.RETWEET_TOP_K)


def top_retweets_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 distinct pairs per 5-minute sliding window."""
    return R.top_pairs_per_window(_obs(spark, data_dir), 5, R.RETWEET_TOP_K)


def top_retweeted_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 originals per 300-minute window by their largest observed retweet count."""
    return R.top_originals_per_window(R.original_observations(tables.posts(spark, data_dir)), R.RETWEET_WINDOW_MINUTES, R.RETWEET_TOP_K)


def retweet_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per retweeted original: rows, first/last times and counts, and whether it is in the feed."""
    return R.growth(tables.posts(spark, data_dir))


def retweeted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which accounts are retweeted: how often, by how many people and how far their posts were passed on."""
    return R.account_reach(R.retweets_by_account(tables.posts(spark, data_dir)))
