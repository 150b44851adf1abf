"""Runs of repeated words against a search of all periods, on small made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from chirpscope.llm import periodic_runs as P


def all_runs(words, repeats=4, least=6):
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least, repeats * q):
                found.setdefault((start, end - start), q)
            start = end - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def without_repeats(words, found):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in found))


def some_text(draw):
    words = []
    while len(words) < draw.choice([3, 20, 80, 200]):
        unit = [draw.choice("abc") for _ in range(draw.choice([1, 1, 2, 3, 5, 9]))]
        words += unit * draw.choice([1, 1, 2, 4, 5, 9]) + unit[:draw.randrange(len(unit))]
    return words


def test_common_length_equals_direct_comparison():
    draw = np.random.default_rng(3)
    for size in (2, 3, 10, 60, 400):
        for letters in (1, 2, 5):
            text = np.concatenate([[0], draw.integers(2, 2 + letters, size), [1]])
            a, b = (x.ravel() for x in np.meshgrid(*[np.arange(len(text))] * 2) )
            a, b = a[a != b][:20_000], b[a != b][:20_000]
            direct = [next(k for k in range(len(text)) if max(i, j) + k == len(text) or text[i + k] != text[j + k]) for i, j in zip(a, b, strict=True)]
            assert P.common_length(P.compress(text), a, b).tolist() == direct


@pytest.mark.parametrize("repeats,least", [(4, 6), (2, 2), (3, 1)])
def test_runs_equal_a_search_of_all_periods(repeats, least):
    draw = random.Random(repeats)
    texts = [some_text(draw) for _ in range(400)] + [["a"] * 3000, ["a", "b"] * 700 + ["a"] * 900, []]
    of, found = P.runs_of_texts(pa.array([" ".join(t) for t in texts]), repeats, least)
    for number, words in enumerate(texts):
        assert [tuple(r) for r in found[of == number].tolist()] == all_runs(words, repeats, least)


def test_rows_keep_their_columns_and_lose_their_repeats(spark):
    draw = random.Random(5)
    texts = [" \t".join(some_text(draw)) + "\n" for _ in range(60)]
    texts += [None, "", " \n ", texts[0], "é ü " * 9, "Ab ab " * 8, "x " * 40_000, "one two three"]
    docs = spark.createDataFrame([(i, t, f"old {i}", None) for i, t in enumerate(texts)], "doc_id long, text string, runs string, size int")
    for r in P.find_repetition(docs).collect():
        words = (texts[r.doc_id] or "").split()
        expected = all_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        assert r.text == texts[r.doc_id] and r.size is None
        assert [tuple(x) for x in r.runs] == expected
        assert r.collapsed == (without_repeats(words, expected) if len(words) < 10_000 else "x")
    assert P.find_repetition(docs.limit(0)).columns == ["doc_id", "text", "size", "runs", "collapsed"]
    assert P.find_repetition(docs.limit(0)).count() == 0
