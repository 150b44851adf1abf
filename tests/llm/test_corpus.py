"""Corpus operators on small made-up texts, with null, empty and repeated rows among them."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chirpscope.llm import alike_texts, divergence, factorization, labelled, language, naive_bayes_svm, order_minhash, phrase_index, sharding
from chirpscope.llm.ngram_trie import Trie, probability

SCHEMA = "doc_id long, text string, lang string, source string"


def words(draw, n, stem="w"):
    return [f"{stem}{draw.randrange(400)}" for _ in range(n)]


def test_phrases_are_found_where_they_stand(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"x, ONE {item[4:]} y"), (2, "one two three"), (3, None), (3, item[:-7]), (4, "ten nine eight seven six five four three two one")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "three"), (9, None), (10, "")], "item_id long, text string")
    for block_bytes in (60, 1 << 20):
        found = phrase_index.search(phrase_index.build_index(docs), items, slack=1, block_bytes=block_bytes).collect()
        got = sorted((r.doc_id, r.n_words, r.n_hit, sorted({m.phrase for m in r.matches}), "7" in r.near_phrases) for r in found)
        assert got == [(1, 13, 11, ["7", "8"], True), (2, 3, 1, ["8"], False), (3, 0, 0, [], False), (3, 10, 10, ["7", "8"], True), (4, 10, 1, ["8"], True)]


def test_near_copies_share_a_class(spark):
    draw = random.Random(1)
    base = words(draw, 200)
    near, moved = base.copy(), base[100:] + base[:100]
    near[50] = "changed"
    half = base[:100] + words(draw, 100, "v")
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(half)), (4, " ".join(base)), (5, None), (6, ""), (7, "too short"), (4, " ".join(base))]
    found = order_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(found.select("doc_id", "class_id").collect()) == {1: 1, 2: 1, 3: 3, 4: 1, 5: 5, 6: 5, 7: 7}
    assert sorted(r.doc_id for r in found.where("first").collect()) == [1, 3, 5, 7]
    row = lambda x: np.array([hash(w) for w in dict.fromkeys(x)], np.int64)
    assert order_minhash.aligned_share(row(base), row(base), 0.8) == 1 and order_minhash.aligned_share(row(base), row(moved), 0.8) == 0


def test_copies_with_edits_of_their_own_are_one_class(spark):
    draw = random.Random(5)
    base = words(draw, 400)
    texts = [base]
    for _ in range(12):                                  # alike to the base (0.82) but not to each other (0.66)
        texts.append(base.copy())
        for at in draw.sample(range(5, 395, 10), 8):
            texts[-1][at] = f"edit{draw.random()}"
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = order_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.class_id for r in found.collect()} == {0}


def edited(draw, text, n):
    text = text.copy()
    for at in draw.sample(range(5, 395, 10), n):
        text[at] = f"edit{draw.random()}"
    return text


def test_copies_far_from_the_centre_meet_each_other(spark, monkeypatch):
    monkeypatch.setattr(alike_texts, "BLOCK_TEXTS", 50)
    draw = random.Random(6)
    base = words(draw, 400)
    rows = [(1000 + i, " ".join(edited(draw, base, 3))) for i in range(20)]
    for i in range(0, 160, 2):                           # two versions alike (0.9), both too far from the base (0.78)
        version = edited(draw, base, 10)
        rows += [(i, " ".join(version)), (i + 1, " ".join(edited(draw, version, 4)))]
    found = order_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    classes = dict(found.select("doc_id", "class_id").collect())
    assert [i for i in range(0, 160, 2) if classes[i] != classes[i + 1]] == []


@pytest.mark.parametrize("sizes,shards", [([5] * 40, 4), ([90, 1, 1, 1, 1, 1, 1], 3), ([3], 4), (list(range(1, 60)), 7)])
def test_capacity_is_the_smallest_of_all_contiguous_cuts(spark, sizes, shards):
    rows = [(f"{i * 37 % 4096:03x}{i:029x}", s) for i, s in enumerate(sizes)]
    capacity, begins = sharding.plan(spark.createDataFrame(rows, "digest string, size long"), shards)
    ordered = [s for _, s in sorted(rows)]

    def fits(most):
        used, full = 1, 0
        for s in ordered:
            used, full = (used, full + s) if full + s <= most else (used + 1, s)
        return used <= shards

    assert capacity == next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))
    held = [0] * shards
    for digest, s in rows:
        held[sum(digest >= b for b in begins)] += s
    assert max(held) <= capacity


def test_shards_keep_equal_texts_together(spark):
    docs = spark.createDataFrame([(i, None if i % 9 == 0 else f"text {i % 50}") for i in range(300)], "doc_id long, text string")
    placed = sharding.shard_by_size(docs, 5)
    assert placed.groupBy("digest").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    by_shard = placed.groupBy("shard").agg(F.array_sort(F.collect_list("slot")).alias("slots")).collect()
    assert sum(len(r.slots) for r in by_shard) == 300 and all(r.slots == list(range(len(r.slots))) for r in by_shard)
    assert sharding.shard_by_size(docs.limit(0), 5).count() == 0


def test_repeated_windows_and_typical_texts(spark):
    draw = random.Random(2)
    good = [" ".join(["the", "of"][draw.randrange(2)] if draw.random() < .4 else w for w in words(draw, 200)) for _ in range(30)]
    odd = ["a b c d e a b c d e", "a a a a a a", None, "", "# | " * 200]
    rows = [(i, t, "en", "s") for i, t in enumerate([*good, *odd])]
    judged = {r.doc_id: r for r in divergence.keep_typical(spark.createDataFrame(rows, SCHEMA), F.col("n_words") < 5).collect()}
    assert [judged[i].n_repeat_words for i in range(30, 34)] == [10, 6, 0, 0]
    assert all(judged[i].kept for i in range(30)) and not any(judged[i].kept for i in (32, 33, 34))


def test_classifiers_learn_from_labels(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(words(draw, 60) + (["insult"] * (i % 3 == 0))) + ("!! THE!!" if i % 2 else ""), "en", "s") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 2 == 0), int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    known = labels.where(labelled.fold("doc_id", 4) != 2)
    for score, label, limit in ((naive_bayes_svm.score_quality, "quality", 0.5), (factorization.score_toxicity, "toxic", 0.5)):
        found = score(docs, docs, known).join(labels.where(labelled.fold("doc_id", 4) == 2), "doc_id").collect()
        assert np.mean([(r.score >= limit) == r[label] for r in found]) > 0.95
        assert all(0 <= r.score <= 1 for r in score(docs, docs, known.limit(0)).collect())


def test_models_used_in_turn_keep_their_own_terms(spark):
    draw = random.Random(6)
    docs = spark.createDataFrame([(i, " ".join(words(draw, 30) + ["insult"] * (i % 2))) for i in range(200)], "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    for _ in range(4):
        assert len({r.score for r in factorization.score_toxicity(docs, docs, labels.limit(0)).collect()}) == 1
        assert all((r.score >= 0.5) == r.doc_id % 2 for r in factorization.score_toxicity(docs, docs, labels).collect())


def test_words_toxic_only_together_are_learned(spark):
    draw = random.Random(8)                              # made-up words: "red" and "lamp" are each in half of both kinds
    signs = [["red", "lamp"], ["insult"], ["red"], ["lamp"]]
    rows = [(i, " ".join(words(draw, 30) + signs[i % 4])) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(600)], "doc_id long, toxic int")
    found = factorization.score_toxicity(docs, docs, labels).where("doc_id >= 600").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 < 2) for r in found]) > 0.95


def test_language_by_text_and_place(spark):
    english, german = "the cat and the dog of the house ", "der hund und die katze von dem haus "
    rows = [(i, (english if i % 2 else german) * 3, "en" if i % 2 else "de", "s") for i in range(40)]
    docs = spark.createDataFrame([*rows, (50, None, None, None), (51, "", "de", None), (52, "жщфъ" * 60, None, "s")], SCHEMA)
    pages = spark.createDataFrame([(0, "https://a.example/de/51.html?x=1", "<html lang='de'>"), (1, "bad", None)], "page_id long, url string, html string")
    found = {r.doc_id: r for r in language.identify(docs, language.places_of_pages(pages)).collect()}
    assert all(found[i].language == ("en" if i % 2 else "de") and found[i].kept for i in range(40))
    assert found[51].language == "de" and not found[52].kept and len(found) == 43


def test_rare_languages_are_known_too(spark):
    english, finnish = "the cat and the dog of the house ", "kissa ja koira ovat talossa yhdessä "
    rows = [(i, english, "en", "s") for i in range(900)]
    rows += [(900, finnish * 40, "fi", "s"), (901, finnish * 5, None, "s"), (902, "жщфъ " * 30, "ru", "s"), (903, english * 5, "xx", "s")]
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows, SCHEMA), language.places_of_pages(pages)).collect()}
    assert [(found[i].language, found[i].kept) for i in range(900, 904)] == [("fi", True), ("fi", True), ("ru", True), ("en", True)]


def test_texts_of_rare_languages_are_typical_of_their_own(spark):
    draw = random.Random(2)
    text = lambda common, stem: " ".join(common if draw.random() < .4 else w for w in words(draw, 150, stem))
    rows = [(i, text("the", "w"), "en", "s") for i in range(2500)]
    rows += [(3000 + i, text("ещё", "слово"), "ru", "s") for i in range(20)] + [(4000, text("και", "λέξη"), "el", "s"), (4001, "# | " * 200, "en", "s")]
    judged = divergence.keep_typical(spark.createDataFrame(rows, SCHEMA), F.col("n_words") < 5)
    assert [r.doc_id for r in judged.where("NOT kept").collect()] == [4001]


def test_trie_gives_back_what_it_holds(tmp_path):
    contexts, counts = np.array([3, 9, 2**63], np.uint64), np.array([4, 1, 10])
    rank, nexts, pairs = np.array([0, 0, 2]), np.array([5, 2**32 - 1, 7], np.uint32), np.array([1, 3, 10])
    (tmp_path / "trie").write_bytes(Trie.build(contexts, counts, rank, nexts, pairs, 0.5).dump())
    trie = Trie.load(np.memmap(tmp_path / "trie", np.uint8, "r"))
    count, successors, codes = trie.look_up(np.array([3, 4, 2**63], np.uint64), np.array([0, 0, 1, 2]), np.array([5, 6, 5, 7], np.uint32))
    assert count.tolist() == [4, 0, 10] and successors.tolist() == [2, 0, 1]
    assert probability(codes) == pytest.approx([0.125, 0, 0, 0.95], rel=0.04)
