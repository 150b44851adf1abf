"""Multi-word lexicon entries found in made-up posts."""

import random

import pytest
from pyspark.sql import functions as F

from chirpscope.operators import sentiment as S
from chirpscope.plans import geo

WORDS = {"well_known": 20.0, "good": 50.0, "known": 3.0, "new_york": 1.0, "new_york_city": 7.0, "york_city_hall": 9.0, "a__b": 4.0, "x_y_z": 6.0, "z": 2.0}


def direct(text, words=WORDS):
    tokens, found, total, n, at = text.split(" "), [], 0.0, 0, 0
    while at < len(tokens):
        size = next((k for k in range(len(tokens) - at, 1, -1) if "_".join(tokens[at:at + k]) in words), 1)
        entry = "_".join(tokens[at:at + size])
        found += [entry] * (size > 1)
        total, n, at = total + words.get(entry, 0.0), n + 1, at + size
    return n, found, round(total / n, 9)


@pytest.mark.parametrize("text,n,phrases,score", [
    ("a well known good", 3, ["well_known"], 70 / 3),
    ("new york city hall", 2, ["new_york_city"], 3.5),          # the longest from the left, so not york_city_hall
    ("new york york city hall", 2, ["new_york", "york_city_hall"], 5.0),
    ("Well known", 2, [], 1.5),
    ("well known well known", 2, ["well_known", "well_known"], 20.0),
    ("x_y z", 1, ["x_y_z"], 6.0),                               # a token may hold part of an entry already
    ("a  b", 1, ["a__b"], 4.0),                                 # and an entry may span an empty token
    ("", 1, [], 0.0),
])
def test_longest_entries_from_the_left(spark, monkeypatch, text, n, phrases, score):
    monkeypatch.setattr(S, "tokens", lambda c: F.split(F.col(c), " ", -1))     # the texts here are clean already
    lexicon = spark.createDataFrame(list(WORDS.items()), "word string, word_score double")
    row = S.score_phrases(spark.createDataFrame([(text,)], "text string"), lexicon).first()
    assert (row.n_words, row.phrases, row.score) == (n, phrases, pytest.approx(score))
    assert direct(text) == (n, phrases, pytest.approx(score))


def test_random_texts_read_as_word_by_word(spark, monkeypatch):
    monkeypatch.setattr(S, "tokens", lambda c: F.split(F.col(c), " ", -1))
    draw = random.Random(2)
    pieces = ["well", "known", "good", "new", "york", "city", "hall", "a", "", "b", "x", "y", "z", "x_y"]
    texts = [" ".join(draw.choice(pieces) for _ in range(draw.randrange(1, 30))) for _ in range(800)]
    lexicon = spark.createDataFrame(list(WORDS.items()), "word string, word_score double")
    rows = S.score_phrases(spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "id int, text string"), lexicon, "id").collect()
    assert {r.id: (r.n_words, r.phrases, round(r.score, 9)) for r in rows} == {i: direct(t) for i, t in enumerate(texts)}


def test_runs_are_tried_only_where_an_entry_begins(spark):
    lexicon = spark.createDataFrame(list(WORDS.items()), "word string, word_score double")
    longest = {r["_begin"]: r["_longest"] for r in S._beginnings(lexicon).collect()}
    assert {b: n for b, n in longest.items() if n > 1} == {
        "well": 2, "new": 3, "new_york": 2, "york": 3, "york_city": 2, "a": 3, "a_": 2, "x": 3, "x_y": 2}
    assert longest["good"] == longest["known"] == 1 and "city" not in longest


def test_contributions_add_up_to_the_mean(spark, sf001):
    added = geo.state_mood_words(spark, sf001).groupBy("state_code").agg(F.sum("contribution").alias("total"))
    means = geo.sentiment_by_state(spark, sf001).join(added, "state_code", "left").collect()
    assert means and all(r.avg_score == pytest.approx(r.total or 0, abs=1e-9) for r in means)
