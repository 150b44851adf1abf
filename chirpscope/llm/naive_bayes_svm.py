"""Text quality by naive Bayes support vectors.

Terms are words, word shapes ("Aa!"), pairs of neighbouring shapes and "the same
word again".  Each term present is scaled by the logarithm of how much more
often good texts hold it than bad ones; a linear support vector machine on these
values is fitted by dual coordinate descent.  The fit sees a bounded sample of
labelled texts; every whole text is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chirpscope.llm.labelled import Sample, fit_sigmoid, sample_terms, score_texts, sigmoid, sums
from chirpscope.llm.textwords import mix, split_shapes, split_words


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every term."""
    words, shapes = split_words(texts), split_shapes(texts)
    of, word, shape = words.text_of_word(), words.hashes(), shapes.hashes()
    inner = np.flatnonzero(of[1:] == of[:-1]) if len(of) else np.zeros(0, int)
    again = inner[word[inner] == word[inner + 1]]
    pairs = mix(shape[inner] * np.uint64(3) + shape[inner + 1])
    return (np.concatenate([of, of, of[inner], of[again]]),
            np.concatenate([word, mix(shape + np.uint64(1)), pairs, np.full(len(again), 7, np.uint64)]))


@dataclass
class QualityModel:
    terms: np.ndarray
    weights: np.ndarray        # of a present term, with its log-count ratio
    bias: float
    slope: float
    offset: float

    def margins(self, of: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        return sums(of, self.weights[term], n) / np.sqrt(np.maximum(1, np.bincount(of, minlength=n))) + self.bias

    def probabilities(self, of: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        return sigmoid(self.slope * self.margins(of, term, n) + self.offset)


def fit(sample: Sample, penalty: float = 1.0, passes: int = 12, smoothing: float = 1.0) -> QualityModel:
    """Without texts of both kinds the model gives every text the share of good ones (1/2 if there are none)."""
    good = sample.labels > 0
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(sample.terms, np.zeros(len(sample.terms)), 0.0, 1.0, float(np.log(share / (1 - share))))
    counts = [smoothing + np.bincount(np.concatenate([r for r, g in zip(sample.rows, good, strict=True) if g == kind]),
                                      minlength=len(sample.terms)) for kind in (True, False)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    rows = [(r, ratio[r] / np.sqrt(max(1, len(r)))) for r in sample.rows]
    sign = np.where(good, 1.0, -1.0)
    most = penalty * np.where(good, len(good) / (2 * good.sum()), len(good) / (2 * (~good).sum()))
    norm = np.array([x @ x + 1 for _, x in rows])
    weights, bias, alpha = np.zeros(len(sample.terms)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            r, x = rows[i]
            slack = sign[i] * (weights[r] @ x + bias) - 1
            new = min(max(alpha[i] - slack / norm[i], 0.0), most[i])
            step, alpha[i] = (new - alpha[i]) * sign[i], new
            if step:
                weights[r] += step * x
                bias += step
    margins = np.array([weights[r] @ x + bias for r, x in rows])
    return QualityModel(sample.terms, weights * ratio, bias, *fit_sigmoid(margins, good.astype(float)))


def score_quality(docs: DataFrame, training: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                  text: str = "text", score: str = "score", max_rows: int = 8000, least_texts: int = 3) -> DataFrame:
    """Add the probability that a text is good, learned from ``labels`` of texts in ``training``.

    Null and empty texts get the score of a text without terms.  About ``max_rows``
    labelled texts are drawn for the fit.
    """
    model = fit(sample_terms(training, labels, label, terms, max_rows, least_texts, key, text))
    return score_texts(docs, model, terms, text, score)
