"""A training corpus from raw documents: drop bad and foreign texts, keep one of each
group of near duplicates, drop benchmark leaks, encode.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that the one
before kept.  All but the last return the columns of the documents as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpscope.llm import language, naive_bayes_svm, order_minhash, phrase_index, sentencepieces
from chirpscope.llm.queries import tokenizer_file
from chirpscope.session import scratch_folder
from chirpscope.sources.tables import read_table

# Names a row by its content; equal rows share it, and so they share every verdict.
ROW = "_row"


def _with_row(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return _with_row(docs).join(rejected.select(ROW).distinct(), ROW, "left_anti").select(*docs.columns)


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model finds more likely good than bad."""
    scored = naive_bayes_svm.score_quality(docs, docs, read_table(spark, data_dir, "labels"), score="_quality")
    return scored.where(F.col("_quality") >= 0.5).select(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is one of the corpus's and fairly certain."""
    places = language.places_of_pages(read_table(spark, data_dir, "pages"))
    judged = language.identify(_with_row(docs), places, key=ROW, place_key="doc_id")
    return _without(docs, judged.where(~F.col("kept")))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates, that of the least id."""
    classes = order_minhash.near_duplicates(docs).where("first").groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    keyed = docs.withColumn("_digest", F.md5(F.coalesce("text", F.lit(""))))
    same = keyed["doc_id"].eqNullSafe(classes["doc_id"]) & (keyed["_digest"] == classes["digest"])
    kept = keyed.join(classes, same).select(*(keyed[c] for c in keyed.columns), "_rows")
    if not classes.where("_rows > 1").isEmpty():                         # the same row came several times
        kept = kept.where("_rows = 1").union(kept.where("_rows > 1").dropDuplicates(["doc_id", "_digest"]))
    return kept.select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no ten words in a row of a benchmark text."""
    index = phrase_index.build_index(_with_row(docs), key=ROW)
    found = phrase_index.search(index, read_table(spark, data_dir, "benchmark"), key=ROW)
    return _without(docs, found.where("n_hit > 0"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids, and whether these decode to the same text."""
    coded = sentencepieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"), decoded="_decoded")
    return coded.withColumn("round_trip", F.col("_decoded") == F.coalesce("text", F.lit(""))).drop("_decoded")


STAGES = [
    ("quality classifier", good_texts),
    ("language identification", known_languages),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    folder = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
