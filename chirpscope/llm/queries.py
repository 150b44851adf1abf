"""The corpus operators applied to a folder of tables.

Each function takes a session and a folder holding ``documents.parquet`` and the
tables named in its docstring, handles every row and whole texts, and returns
one row for each document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpscope.llm import (centroids, divergence, factorization, labelled, language, language_model, naive_bayes_svm, order_minhash, periodic_runs,
                            phrase_index, sentencepieces, sharding, shingle_join, token_counts)
from chirpscope.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text) -> F.Column:
    return F.sha2(text.cast("binary"), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat ten words in a row of a ``benchmark`` text, and how many of their words do.

    ``n_near_items`` also counts texts whose ten words stand close together in another order.
    """
    index = phrase_index.build_index(read_table(spark, data_dir, "documents"))
    found = phrase_index.search(index, read_table(spark, data_dir, "benchmark"), slack=2)
    items = F.array_sort(F.array_distinct("matches.phrase"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        _sha256(F.array_join(items, ",")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_phrases").cast("long").alias("n_near_items"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every text and the text they decode to, as digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = sentencepieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"), decoded="decoded")
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                        _sha256(F.array_join(F.col("piece_ids").cast("array<string>"), ",")).alias("ids_sha256"),
                        _sha256(F.col("decoded")).alias("decoded_sha256"))


def token_budget(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Token counts of every text, whether it exceeds the limit, and how much of it fits."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"), limit)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")


def byte_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Documents in shards of nearly equal bytes; equal texts share a shard."""
    placed = sharding.shard_by_size(read_table(spark, data_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def typical_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic repetition rules, and whether a text's make-up is typical of a language of the corpus."""
    fails = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = divergence.keep_typical(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"), fails)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "char_distance", "word_distance")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a text is good; a quarter of the labels is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    known = read_table(spark, data_dir, "labels").where(labelled.fold("doc_id", 4) != 2)
    scored = naive_bayes_svm.score_quality(docs, docs, known)
    return scored.select("doc_id", F.coalesce(labelled.fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a text is toxic; a fifth of the labels is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    known = read_table(spark, data_dir, "labels").where(labelled.fold("doc_id", 5) != 0)
    scored = factorization.score_toxicity(docs, docs, known)
    return scored.select("doc_id", F.coalesce(labelled.fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language from its text, its page's markup and address, and its host."""
    docs = read_table(spark, data_dir, "documents")
    return language.identify(docs, language.places_of_pages(read_table(spark, data_dir, "pages")))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near-duplicate texts, and which document of a class to keep."""
    return order_minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each text under a model of six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(labelled.fold("doc_id", 7) == 2, F.lit(False))
    scored = language_model.score_texts(docs, ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repetition_digests(docs: DataFrame) -> DataFrame:
    """The longest run of repeated words of every text, and digests of all runs and of the text without its repeats."""
    found = periodic_runs.find_repetition(docs.select("doc_id", "text"))
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    return (found.select("*", F.when(F.size("runs") > 0, longest).alias("top"))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"), (-F.col("top.n")).alias("length"),
                    F.col("top.period").alias("period"), F.floor(1000 * -F.col("top.n") / F.col("top.period")).alias("exponent_milli"),
                    _sha256(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")).alias("runs_sha256"),
                    _sha256(F.col("collapsed")).alias("collapsed_sha256")))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector of ``embeddings`` with its cluster, its squared distance from the centroid and how close clusters are."""
    return centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))


def similar_text_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the least document that can be reached over texts nine tenths alike."""
    return shingle_join.join_similar(read_table(spark, data_dir, "documents"))
