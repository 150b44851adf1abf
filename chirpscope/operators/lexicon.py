"""Compile the sense lexicon (one row per line of a tab-separated file) into word scores.

Lines whose ``pos`` is null, empty or starts with ``#`` are blank or
comment lines and are skipped.  Each data line lists ``word#rank`` terms;
a sense scores ``pos_score - neg_score``.  Per (word, pos) the sense
scores form a vector by rank whose rank-weighted mean is the (word, pos)
score; a word's score is 100 times the mean over the parts of speech
n, a, r and v it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts of speech that contribute to a word's score.
SCORED_POS = ["n", "a", "r", "v"]
SCORE_SCALE = 100.0

REASON_MISSING_SCORE = "missing score"
REASON_MISSING_TERMS = "missing terms"
REASON_BAD_TERM = "bad term"


def data_lines(synsets: DataFrame) -> DataFrame:
    """Drop blank and comment lines."""
    pos = F.col("pos")
    return synsets.where(pos.isNotNull() & (pos != "") & ~pos.startswith("#"))


def _term_list(terms) -> Column:
    return F.split(terms, " ", -1)


def _bad_term(term: Column) -> Column:
    word = F.substring_index(term, "#", 1)
    rank_text = F.split_part(term, F.lit("#"), F.lit(2))
    rank = rank_text.try_cast("int")
    whole = rank_text.rlike(r"^[0-9]+\z") & rank.isNotNull() & (rank >= 1)
    return ~term.contains("#") | (word == "") | ~whole


def malformed_reason() -> Column:
    """Why a data line is malformed (first reason that applies), or null."""
    terms = F.col("terms")
    return (F.when(F.col("pos_score").isNull() | F.col("neg_score").isNull(), F.lit(REASON_MISSING_SCORE))
             .when(terms.isNull() | (terms == ""), F.lit(REASON_MISSING_TERMS))
             .when(F.exists(_term_list(terms), _bad_term), F.lit(REASON_BAD_TERM)))


def validate(synsets: DataFrame) -> DataFrame:
    """One row per malformed data line: line_no, pos, reason."""
    return (data_lines(synsets)
            .select("line_no", "pos", malformed_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def senses(synsets: DataFrame) -> DataFrame:
    """One row per term of each data line: line_no, pos, synset_id, term_no, word, rank, score.

    A malformed line fails the job (the check rides on the ``word`` column,
    which every consumer reads, so it cannot be pruned away).
    """
    lines = data_lines(synsets).withColumn("_reason", malformed_reason())
    exploded = lines.select(
        "line_no", "pos", "synset_id", "_reason",
        (F.col("pos_score") - F.col("neg_score")).alias("score"),
        F.posexplode(_term_list(F.col("terms"))).alias("_pos", "_term"))
    failure = F.raise_error(F.concat(F.lit("malformed lexicon line "), F.col("line_no").cast("string"),
                                     F.lit(": "), F.col("_reason")))
    word = F.when(F.col("_reason").isNotNull(), failure).otherwise(F.substring_index("_term", "#", 1))
    rank_text = F.split_part(F.col("_term"), F.lit("#"), F.lit(2))
    return exploded.select(
        "line_no", "pos", "synset_id",
        (F.col("_pos") + 1).cast("int").alias("term_no"),
        word.cast("string").alias("word"),
        rank_text.try_cast("int").alias("rank"),
        "score")


def _rank_weighted_mean(vec: Column) -> Column:
    """sum(v_i / i) / sum(1 / i), i = 1 .. len(vec), summed left to right."""
    num = F.aggregate(F.transform(vec, lambda x, i: x / (i + 1)), F.lit(0.0), lambda a, b: a + b)
    den = F.aggregate(F.transform(vec, lambda x, i: F.lit(1.0) / (i + 1)), F.lit(0.0), lambda a, b: a + b)
    return num / den


def _insert_step(acc: Column, s: Column) -> Column:
    """Pad with zeros to rank - 1 entries, then insert the score at position rank."""
    r = s["rank"]
    short = F.size(acc) < r - 1
    padded = F.when(short, F.concat(acc, F.array_repeat(F.lit(0.0), r - 1 - F.size(acc)))).otherwise(acc)
    return F.array_insert(padded, r, s["score"])


def _set_step(acc: Column, s: Column) -> Column:
    """Pad with zeros to rank entries, then set position rank (later senses win)."""
    r = s["rank"]
    padded = F.when(F.size(acc) < r, F.concat(acc, F.array_repeat(F.lit(0.0), r - F.size(acc)))).otherwise(acc)
    return F.transform(padded, lambda x, i: F.when(i + 1 == r, s["score"]).otherwise(x))


def pos_scores(sense_rows: DataFrame, mode: str = "insert") -> DataFrame:
    """Sense vector and rank-weighted score per (word, pos).

    ``mode='insert'`` reproduces building the vector by inserting each sense
    at its rank in file order (line_no, term_no), which shifts later entries;
    ``mode='rank'`` puts every sense at its own rank, the latest one winning.
    A (word, pos) group holds only that word's senses in the lexicon.
    """
    step = {"insert": _insert_step, "rank": _set_step}[mode]
    grouped = sense_rows.groupBy("word", "pos").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "term_no", "rank", "score"))).alias("_senses"),
        F.count(F.lit(1)).cast("int").alias("n_senses"))
    empty = F.array().cast("array<double>")
    vec = F.aggregate(F.col("_senses"), empty, step)
    return (grouped.select("word", "pos", vec.alias("senses"), "n_senses")
                   .withColumn("score", _rank_weighted_mean(F.col("senses"))))


def word_scores(pos_score_rows: DataFrame) -> DataFrame:
    """word, n_pos, score = 100 * mean of the word's n/a/r/v scores."""
    return (pos_score_rows.where(F.col("pos").isin(*SCORED_POS))
            .groupBy("word")
            .agg(F.count(F.lit(1)).cast("int").alias("n_pos"),
                 (F.lit(SCORE_SCALE) * F.avg("score")).alias("score")))


def compile_word_scores(synsets: DataFrame, mode: str = "insert") -> DataFrame:
    return word_scores(pos_scores(senses(synsets), mode))
