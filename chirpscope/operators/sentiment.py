"""Score post text against the compiled lexicon.

A post's score is the sum of its token scores divided by its number of
tokens; unknown and empty tokens add 0 but count in the divisor.  Tokens
are looked up with a broadcast hash join against the word table, whose
size is counted first.  Scores are regrouped per input row with a
per-row id taken right after the scan, so repeated deliveries of a post
stay separate rows; tokens of one row sit in one task, so the partial
aggregate collapses them to one row before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpscope.functions.text import tokens
from chirpscope.operators.joins import sized_broadcast
from chirpscope.operators.lexicon import compile_word_scores


def lexicon_lookup(synsets: DataFrame, mode: str = "insert") -> DataFrame:
    """``word, word_score`` ready to join (broadcast when its counted size allows)."""
    words = compile_word_scores(synsets, mode).select("word", F.col("score").alias("word_score"))
    return sized_broadcast(words)


def token_rows(rows: DataFrame, *carry: str, tokens_col: str | None = None) -> DataFrame:
    """One row per token of each row with text: carry columns, token_no (1-based), token.

    ``tokens_col`` names a column already holding the row's tokens, so text
    that was tokenised before is not cleaned a second time.
    """
    words = F.col(tokens_col) if tokens_col else tokens("text")
    return (rows.where(F.col("text").isNotNull())
                .select(*carry, F.posexplode(words).alias("_pos", "token"))
                .withColumn("token_no", (F.col("_pos") + 1).cast("int"))
                .drop("_pos"))


def score_tokens(toks: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``score``: the word's score, or 0 for unknown and empty tokens."""
    joined = toks.join(lexicon, toks["token"] == lexicon["word"], "left")
    return joined.withColumn("score", F.coalesce(F.col("word_score"), F.lit(0.0))).drop("word", "word_score")


def mean_scores(rows: DataFrame, lexicon: DataFrame, *keys: str) -> DataFrame:
    """keys, ``n_posts`` and ``avg_score``: the mean of the scores of each group's rows with text.

    A row's score is the sum of its tokens' scores, each divided by the row's number of
    tokens, so the mean is summed straight from tokens and no row is put together again.
    """
    listed = rows.where(F.col("text").isNotNull()).select(*keys, tokens("text").alias("_words"))
    toks = listed.select(*keys, F.size("_words").alias("_n"), F.posexplode("_words").alias("_pos", "token"))
    return (score_tokens(toks, lexicon).groupBy(*keys)
            .agg(F.count_if(F.col("_pos") == 0).alias("n_posts"), F.sum(F.col("score") / F.col("_n")).alias("_sum"))
            .select(*keys, "n_posts", (F.col("_sum") / F.col("n_posts")).alias("avg_score")))


def word_contributions(rows: DataFrame, lexicon: DataFrame, key: str) -> DataFrame:
    """What each lexicon word adds to the mean score of a group: key, word, n_uses, contribution.

    A group's contributions add up to its ``mean_scores``.  Each row also sends one mark
    (a null word), so the groups' sizes come from the same pass.  ``key`` must have few values.
    """
    listed = rows.where(F.col("text").isNotNull()).select(key, tokens("text").alias("_words"))
    marked = F.concat("_words", F.array(F.lit(None).cast("string")))
    toks = listed.select(key, F.size("_words").alias("_n"), F.explode(marked).alias("_token"))
    known = toks.join(lexicon, toks["_token"] == lexicon["word"], "left").where(F.col("word").isNotNull() | F.col("_token").isNull())
    sums = known.groupBy(key, "word").agg(F.count(F.lit(1)).alias("n_uses"), F.sum(F.col("word_score") / F.col("_n")).alias("_sum"))
    n_rows = F.max(F.when(F.col("word").isNull(), F.col("n_uses"))).over(Window.partitionBy(key))
    return (sums.select("*", n_rows.alias("_rows")).where(F.col("word").isNotNull())
            .select(key, "word", "n_uses", (F.col("_sum") / F.col("_rows")).alias("contribution")))


def score_phrases(rows: DataFrame, lexicon: DataFrame, *carry: str) -> DataFrame:
    """One row per input row with text: carry columns, n_words, phrases, score.

    From left to right, the longest run of two or more tokens that make a lexicon word when joined by
    ``_`` counts as one word; where there is none the token alone does.  Tokens are looked
    up first; runs are tried only from tokens that begin a longer entry, up to its length.  Tokens
    that are no word and begin none just count, and don't travel to be put in order.
    """
    listed = (rows.where(F.col("text").isNotNull())
              .select(F.monotonically_increasing_id().alias("_row"), *carry, tokens("text").alias("_words")))
    # the first token stays in any case, so that every row does
    at = (listed.select("_row", *carry, "_words", F.posexplode("_words").alias("_pos", "_one"))
          .join(_beginnings(lexicon), F.col("_one") == F.col("_begin"), "left")
          .where((F.col("_pos") == 0) | F.col("_begin").isNotNull()))
    size, alone = F.size("_words"), F.struct(F.lit(1).alias("n"), F.lit(None).cast("string").alias("word"))
    lengths = F.sequence(F.lit(1), F.least("_longest", size - F.col("_pos")))
    runs = F.transform(lengths, lambda n: F.struct(n.alias("n"), F.when(n > 1, F.array_join(F.slice("_words", F.col("_pos") + 1, n), "_")).alias("word")))
    tried = (at.select("_row", *carry, size.alias("_size"), "_pos", "_alone",
                       F.explode(F.when(F.col("_longest") > 1, runs).otherwise(F.array(alone))).alias("_try"))
             .select("_row", *carry, "_size", "_pos", "_alone", F.col("_try.n").alias("_length"), F.col("_try.word").alias("_tried")))
    found = tried.join(lexicon, tried["_tried"] == lexicon["word"], "left").where((F.col("_length") == 1) | F.col("word").isNotNull())
    # in text order, the longest first
    one = F.struct("_pos", (-F.col("_length")).alias("n"), F.coalesce("word_score", "_alone", F.lit(0.0)).alias("score"), F.col("_tried").alias("word"))
    start = F.struct(F.lit(0).alias("next"), F.lit(0).alias("joined"), F.lit(0.0).alias("total"), F.array().cast("array<string>").alias("phrases"))

    def take(so_far, w):
        phrases = F.when(w["n"] < -1, F.array_append(so_far["phrases"], w["word"])).otherwise(so_far["phrases"])
        taken = F.struct((w["_pos"] - w["n"]).alias("next"), (so_far["joined"] - w["n"] - 1).alias("joined"),
                         (so_far["total"] + w["score"]).alias("total"), phrases.alias("phrases"))
        return F.when(w["_pos"] < so_far["next"], so_far).otherwise(taken)

    read = found.groupBy("_row", *carry, "_size").agg(F.array_sort(F.collect_list(one)).alias("_words"))
    return (read.select(*carry, "_size", F.aggregate("_words", start, take).alias("_read"))
            .select(*carry, (F.col("_size") - F.col("_read.joined")).alias("n_words"), "_read.phrases", "_read.total")
            .select(*carry, "n_words", "phrases", (F.col("total") / F.col("n_words")).alias("score")))


def _beginnings(lexicon: DataFrame) -> DataFrame:
    """Tokens that are a word or begin a multi-word one: ``_begin``, its own score ``_alone``, ``_longest``.

    ``_longest`` is how many tokens such an entry can span.  A token may itself hold ``_``, so
    an entry begins with each of its parts from the left.
    """
    parts = F.split("word", "_", -1)
    begins = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.struct(
        F.array_join(F.slice(parts, F.lit(1), n), "_").alias("begin"), (F.size(parts) - n + 1).alias("longest")))
    runs = lexicon.where(F.col("word").contains("_")).select(F.explode(begins).alias("_run"))
    rows = (lexicon.select(F.col("word").alias("_begin"), F.col("word_score").alias("_alone"), F.lit(1).alias("_longest"))
            .unionByName(runs.select(F.col("_run.begin").alias("_begin"), F.lit(None).cast("double").alias("_alone"), F.col("_run.longest").alias("_longest"))))
    return sized_broadcast(rows.groupBy("_begin").agg(F.max("_alone").alias("_alone"), F.max("_longest").alias("_longest")))


def score_rows(rows: DataFrame, lexicon: DataFrame, *carry: str, tokens_col: str | None = None) -> DataFrame:
    """One row per input row with text: carry columns, n_tokens, score."""
    with_id = rows.where(F.col("text").isNotNull()).withColumn("_row", F.monotonically_increasing_id())
    scored = score_tokens(token_rows(with_id, "_row", *carry, tokens_col=tokens_col), lexicon)
    # _row is unique, so carrying columns as extra grouping keys changes no
    # group and keeps the aggregate hash-based
    return (scored.groupBy("_row", *carry)
                  .agg(F.count(F.lit(1)).cast("int").alias("n_tokens"),
                       F.sum("score").alias("_sum"))
                  .select(*carry, "n_tokens", (F.col("_sum") / F.col("n_tokens")).alias("score")))
