"""Lexicon jobs: validation, senses, per-(word, pos) vectors and word scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpscope.operators import lexicon as L
from chirpscope.sources import tables


def _synsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.synsets(spark, data_dir)


def lexicon_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed data line of the lexicon with its reason."""
    return L.validate(_synsets(spark, data_dir))


def lexicon_senses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word sense with its score; a malformed line fails the job."""
    return L.senses(_synsets(spark, data_dir))


def lexicon_pos_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sense vector (insert order) and rank-weighted score per (word, pos)."""
    return L.pos_scores(L.senses(_synsets(spark, data_dir)), "insert")


def lexicon_pos_scores_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sense vector with each sense at its own rank, and its score, per (word, pos)."""
    return L.pos_scores(L.senses(_synsets(spark, data_dir)), "rank")


def lexicon_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-score table (insert-order vectors) used to score post text."""
    return L.compile_word_scores(_synsets(spark, data_dir), "insert")


def lexicon_word_scores_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word scores from vectors with each sense at its own rank."""
    return L.compile_word_scores(_synsets(spark, data_dir), "rank")


class MalformedLexiconError(ValueError):
    """The lexicon file has malformed data lines; nothing was written."""


def write_word_scores(spark: SparkSession, synsets: DataFrame, out_path: str,
                      mode: str = "insert") -> int:
    """Compile ``synsets`` and replace the word-score table at ``out_path`` whole.

    Fails before writing anything when a data line is malformed.  Returns
    the number of words written.
    """
    bad = L.validate(synsets).orderBy("line_no").limit(20).collect()
    if bad:
        listed = ", ".join(f"{r.line_no} ({r.reason})" for r in bad)
        raise MalformedLexiconError(f"malformed lexicon lines: {listed}")
    scores = L.compile_word_scores(synsets, mode)
    scores.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).count()
