"""Labelled samples and hashed terms for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpscope.llm.textwords import bound_batches, runs

# Gives, for a run of texts, the text number and the 64-bit hash of every term in it.
Terms = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
_DOCS_AT_ONCE = 512


@dataclass
class Sample:
    """Distinct terms of each sampled text, as numbers into ``terms``."""

    terms: np.ndarray
    rows: list[np.ndarray]
    labels: np.ndarray


def fold(key: str, of: int) -> Column:
    """A row's fold by the CRC-32 of its key's decimal text."""
    return F.crc32(F.col(key).cast("string")) % of


def sample_terms(docs: DataFrame, labels: DataFrame, label: str, extract: Terms, max_rows: int, least_texts: int,
                 key: str = "doc_id", text: str = "text") -> Sample:
    """Terms of about ``max_rows`` labelled texts, drawn by a hash of the key.

    A key labelled several times counts once, with its highest label.  Terms found
    in fewer than ``least_texts`` of the sampled texts are left out.  The drawn
    labels are few by construction and go to the documents, which are not shuffled.
    """
    bound_batches(docs.sparkSession)
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    share = min(1.0, max_rows / max(1, known.count()))
    drawn = (known.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))
             .groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("_label")))
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(drawn), "_key")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(batch.column(0)):
                of, terms = extract(batch.column(0)[a:b])
                order = np.lexsort((terms, of))
                of, terms = of[order], terms[order]
                new = np.concatenate(([True], (of[1:] != of[:-1]) | (terms[1:] != terms[:-1]))) if len(of) else np.zeros(0, bool)
                ends = np.searchsorted(of[new], np.arange(b - a + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[a:b], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), terms[new].view(np.int64))],
                    ["label", "terms"])

    table = texts.select("_text", "_label").mapInArrow(distinct, "label int, terms array<bigint>").toArrow().combine_chunks()
    if not table.num_rows:
        return Sample(np.zeros(0, np.uint64), [], np.zeros(0, int))
    lists = table.column("terms").combine_chunks()
    flat = lists.flatten().to_numpy().view(np.uint64)
    terms, number, count = np.unique(flat, return_inverse=True, return_counts=True)
    keep = count >= least_texts
    renamed = np.where(keep, np.cumsum(keep) - 1, -1)[number]
    ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
    rows = [r[r >= 0] for r in (renamed[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))]
    return Sample(terms[keep], rows, table.column("label").to_numpy())


def prefix_table(terms: np.ndarray) -> np.ndarray:
    """Which 22-bit hash prefixes the known terms have; most words are unknown, and this tells it without a search."""
    table = np.zeros(1 << 22, bool)
    table[(terms >> np.uint64(42)).astype(np.int64)] = True
    return table


def present_terms(texts: pa.Array, extract: Terms, terms: np.ndarray, prefixes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For blocks of texts: text number and term number of each known term present, each once, and the texts.

    ``prefixes`` is the ``prefix_table`` of ``terms``.
    """
    for a, b in runs(texts):
        for first in range(a, b, _DOCS_AT_ONCE):
            n = min(_DOCS_AT_ONCE, b - first)
            of, found = extract(texts[first:first + n])
            seen = np.zeros((n, len(terms)), bool)
            if len(terms):
                maybe = prefixes[(found >> np.uint64(42)).astype(np.int64)]
                of, found = of[maybe], found[maybe]
                at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                hit = terms[at] == found
                seen[of[hit], at[hit]] = True
            yield *np.nonzero(seen), n


def score_texts(docs: DataFrame, model, extract: Terms, text: str, score: str) -> DataFrame:
    """Add ``model.probabilities`` of every whole text; the rest of the row stays as it is."""
    kept = docs.drop(score)
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        prefixes = prefix_table(own.terms)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            scores = [own.probabilities(of, term, n) for of, term, n in present_terms(texts, extract, own.terms, prefixes)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([*scores, np.zeros(0)]))],
                                             [*batch.schema.names, score])

    return kept.mapInArrow(score_all, T.StructType([*kept.schema.fields, T.StructField(score, T.DoubleType())]))


def sums(of: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum of the values that belong to each of n texts."""
    return np.bincount(of, values, n)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray, rounds: int = 100) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Newton steps on smoothed labels)."""
    good = int(labels.sum())
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x = np.stack([margins, np.ones_like(margins)], 1)
    w = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - target) + 1e-6 * w)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])
