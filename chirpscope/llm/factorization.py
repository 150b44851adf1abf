"""Toxicity by a factorization machine over hashed terms.

A term has a weight of its own and a short vector; two terms in one text add the
product of their vectors, so a pair such as an insult and the mention of a group
can count for more than both do apart.  Terms are whole words and the first four
bytes of words, which catch inflected forms.  Fitted by stochastic gradient steps
on a bounded sample of labelled texts; every whole text is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chirpscope.llm.labelled import Sample, fit_sigmoid, sample_terms, score_texts, sigmoid, sums
from chirpscope.llm.textwords import NOT_ALPHANUMERIC, mix, split_words


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, NOT_ALPHANUMERIC)
    of = words.text_of_word()
    longer = words.end - words.start > 4
    return (np.concatenate([of, of[longer]]),
            np.concatenate([words.hashes(), mix(words.hashes(4)[longer] + np.uint64(1))]))


@dataclass
class ToxicityModel:
    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, of: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        pairs = sum(sums(of, v[term], n) ** 2 - sums(of, v[term] ** 2, n) for v in self.vectors.T)
        return self.bias + sums(of, self.weights[term], n) + pairs / 2

    def probabilities(self, of: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        return sigmoid(self.slope * self.margins(of, term, n) + self.offset)


def telling_beside_others(sample: Sample, bad: np.ndarray, good: np.ndarray, deviations: float, least: int = 16) -> np.ndarray:
    """Which terms differ between toxic and other texts among the texts that hold some other term.

    Terms found in ``least`` toxic texts are tried, beside those also found in as many
    others, as shares of fewer texts cannot be compared this way.  With so many
    pairs some differ by chance, so the difference must be surer the more terms there are.
    """
    often, toxic = np.flatnonzero(bad >= least), sample.labels > 0
    found = np.zeros(len(sample.terms), bool)
    if not len(often):
        return found
    place = np.full(len(sample.terms), -1)
    place[often] = np.arange(len(often))
    held = np.zeros((len(toxic), len(often)), np.float32)
    for row, r in zip(held, sample.rows, strict=True):
        row[place[r[bad[r] >= least]]] = 1
    kinds, needed = (held[toxic], held[~toxic]), np.sqrt(deviations ** 2 + 2 * np.log(len(often)))
    for a in range(0, len(often), 256):
        some = often[a:a + 256]
        n_bad, n_good = (np.maximum(1, n[some])[:, None] for n in (bad, good))
        both_bad, both_good = (k[:, a:a + 256].T @ k for k in kinds)
        share = (both_bad + both_good + 1) / (n_bad + n_good + 2)
        error = np.sqrt(share * (1 - share) * (1 / n_bad + 1 / n_good))
        found[often] |= ((np.abs(both_bad / n_bad - both_good / n_good) >= needed * error) & (good[some] >= least)[:, None]).any(0)
    return found


def telling(sample: Sample, deviations: float) -> Sample:
    """The sample with only those terms whose share among toxic texts differs from that among the others,
    in all texts or in those that hold some other term.

    A long text holds thousands of terms; were the many that say nothing kept, their
    chance weights would add up to more than one insult.
    """
    toxic = sample.labels > 0
    count = lambda kind: np.bincount(np.concatenate([np.zeros(0, int), *(r for r, t in zip(sample.rows, toxic, strict=True) if t == kind)]),
                                     minlength=len(sample.terms))
    bad, good, n_bad, n_good = count(True), count(False), max(1, toxic.sum()), max(1, (~toxic).sum())
    share = (bad + good + 1) / (n_bad + n_good + 2)
    far = np.abs(bad / n_bad - good / n_good) >= deviations * np.sqrt(share * (1 - share) * (1 / n_bad + 1 / n_good))
    far |= telling_beside_others(sample, bad, good, deviations)
    number = np.where(far, np.cumsum(far) - 1, -1)
    return Sample(sample.terms[far], [r[r >= 0] for r in (number[r] for r in sample.rows)], sample.labels)


def fit(sample: Sample, factors: int = 4, passes: int = 8, rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """AdaGrad steps on the logistic loss; texts of the rarer kind weigh more.

    Without texts of both kinds every text gets the share of toxic ones.
    """
    toxic, draw = sample.labels > 0, np.random.default_rng(0)
    n = len(sample.terms)
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    model = ToxicityModel(sample.terms, float(np.log(share / (1 - share))), np.zeros(n), np.zeros((n, factors)))
    if toxic.all() or not toxic.any():
        return model
    model.vectors = draw.normal(0, 0.01, (n, factors))
    seen, seen_v, seen_b = np.full(n, 1e-6), np.full((n, factors), 1e-6), 1e-6
    weigh = np.where(toxic, (~toxic).sum() / toxic.sum(), 1.0) ** 0.5
    for _ in range(passes):
        for i in draw.permutation(len(toxic)):
            r = sample.rows[i]
            v = model.vectors[r]
            total = v.sum(0)
            margin = model.bias + model.weights[r].sum() + (total @ total - (v * v).sum()) / 2
            error = weigh[i] * (1 / (1 + np.exp(-min(max(margin, -30), 30))) - toxic[i])
            if abs(error) < 1e-3:
                continue
            g, gv = error + decay * model.weights[r], error * (total - v) + decay * v
            seen[r] += g * g
            seen_v[r] += gv * gv
            seen_b += error * error
            model.weights[r] -= rate * g / np.sqrt(seen[r])
            model.vectors[r] -= rate / 10 * gv / np.sqrt(seen_v[r])
            model.bias -= rate * error / np.sqrt(seen_b)
    margins = np.array([model.margins(np.zeros(len(r), int), r, 1)[0] for r in sample.rows])
    model.slope, model.offset = fit_sigmoid(margins, toxic.astype(float))
    return model


def score_toxicity(docs: DataFrame, training: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id",
                   text: str = "text", score: str = "score", max_rows: int = 8000, least_texts: int = 4, deviations: float = 4.0) -> DataFrame:
    """Add the probability that a text is toxic, learned from ``labels`` of texts in ``training``.

    Null and empty texts get the score of a text without terms.  About ``max_rows``
    labelled texts are drawn for the fit; ``deviations`` (standard errors) tells
    how sure a term's difference between the kinds must be.
    """
    model = fit(telling(sample_terms(training, labels, label, terms, max_rows, least_texts, key, text), deviations))
    return score_texts(docs, model, terms, text, score)
