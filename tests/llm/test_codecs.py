"""Token ids and counts against the vocabularies' own libraries.  All texts are made up for the test."""

import os
import random
from types import SimpleNamespace

import pytest

from chirpscope.llm import language_model, sentencepieces, token_counts

PARTS = [" ", "  ", "a", "th", "E", "he", "in", "▁", "\n", "\t", "é", "日本", "😀", "<s>", "<|endoftext|>", "0", "12", "!!",
         "ing", "\0", "́", "ß", "'s", "'re", "Σ", "İ", " ", "²", "한"]


def texts(n):
    draw = random.Random(3)
    return ["", " ", "a" * 5000, *("".join(draw.choices(PARTS, k=draw.randint(1, 12))) for _ in range(n))]


@pytest.fixture(scope="module")
def folder():
    path = os.environ.get("TOKENIZER_DIR")
    return path or pytest.skip("TOKENIZER_DIR is not set")


def test_pieces_equal_the_library(folder):
    import sentencepiece

    path = os.path.join(folder, "piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), sentencepieces.codec(path)
    for text in texts(3000):
        ids = own.encode(text)
        assert ids == library.encode(text)
        assert own.decode(ids) == library.decode(ids)
    assert own.decode([230, 65, 5, 1000]) == library.decode([230, 65, 5, 1000])


def test_pieces_are_looked_up_only_where_one_begins():
    scores = ["a", "b", "c", "ab", "abc", "abcabc"]
    codec = sentencepieces.PieceCodec([(text, float(-i), "normal") for i, text in enumerate(scores)], 0)
    tree, asked = codec.automaton, []
    codec.automaton = SimpleNamespace(longest_prefix=lambda ahead: asked.append(ahead) or tree.longest_prefix(ahead))
    assert codec.encode_stretch("abcabcabc") == [5, 4]
    assert asked == ["abcabc", "abc"]


def test_counts_equal_the_library_at_every_prefix(folder):
    import tokenizers

    path = os.path.join(folder, "word_bpe_49k.json")
    library, own = tokenizers.Tokenizer.from_file(path), token_counts.counter(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for text in texts(3000):
        assert own.count(text) == count(text)
    word = "unbelievably"
    assert own.prefix_table(word) == [count(word[:k]) for k in range(len(word) + 1)]
    text = "Three quick heblein, then <|endoftext|> more"
    for budget in range(8):
        cut = own.cut_for(text, budget)
        assert count(text[:cut]) <= budget and all(count(text[:k]) > budget for k in range(cut + 1, min(cut + 3, len(text))))


def test_odd_rows_keep_their_columns(spark, folder):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 6), (None, "a b", None)], "doc_id long, text string, n_tokens long")
    counted = token_counts.count_tokens(docs, os.path.join(folder, "word_bpe_49k.json"), 1)
    assert sorted(r.n_tokens for r in counted.collect()) == [0, 0, 2]
    coded = sentencepieces.encode_texts(docs, os.path.join(folder, "piece_bpe_32k.model"), decoded="back").collect()
    assert sorted((r.back, len(r.piece_ids)) for r in coded) == [("", 0), ("", 0), ("a b", 2)]
    assert sentencepieces.encode_texts(docs.limit(0), "unused").count() == 0


def test_language_model_equals_direct_counts(spark):
    import math

    docs = spark.createDataFrame([(1, "a b a", True), (2, None, True), (3, "a c", False), (3, "A b", True)], "doc_id long, text string, learn boolean")
    rows = {(r.doc_id, r.n_tokens, r.learned): r for r in language_model.score_texts(docs, docs["learn"]).collect()}
    # learned tokens: a b a end, end, a b end: 8 of 3 kinds
    held = rows[3, 3, False]
    assert (held.train_tokens, held.n_known) == (8, 2)
    assert held.base_score == pytest.approx(sum(math.log10(x / 12) for x in (4, 1, 4)))
    single = {"a": 4 / 12, "c": 1 / 12, "end": 4 / 12}
    first = (2 - .75) / 3 + .75 * 2 / 3 * single["a"]                    # two of three texts begin with "a"
    expected = math.log10(first) + math.log10(.75 * 2 / 3 * single["c"]) + math.log10(single["end"])
    assert held.score == pytest.approx(expected, abs=0.05)
    assert language_model.score_texts(docs.limit(0), docs["learn"]).count() == 0
