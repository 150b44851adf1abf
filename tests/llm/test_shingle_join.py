"""Similar sets of shingles against a comparison of all pairs, on small made-up texts."""

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa

from chirpscope.llm import alike_texts
from chirpscope.llm import shingle_join as J


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def similar(a, b):
    return bool(a) and 100 * len(a & b) >= 90 * len(a | b)


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        at = draw.randrange(len(words) + 1)
        words[at:at + draw.randrange(2)] = [f"e{draw.randrange(10**6)}"] * draw.randrange(2)
    return words


def families(draw, n):
    """Texts of 1 to 400 words with groups of copies, many of them just above or below the limit."""
    texts = []
    while len(texts) < n:
        base = [f"w{draw.randrange(300)}" for _ in range(draw.choice([1, 2, 3, 5, 11, 12, 13, 14, 20, 40, 90, 200, 400]))]
        texts += [" ".join(edited(draw, base, draw.randrange(1 + len(base) // 25 + 1))) for _ in range(draw.choice([1, 2, 5, 9]))]
    return texts


def test_similar_sets_share_a_signature():
    draw = random.Random(7)
    near = 0
    for _ in range(1500):
        n = draw.choice([*range(1, 40), 100, 300, 1000])
        a = set(range(n))
        lost = draw.randrange(n // 10 + 1)
        b = set(draw.sample(sorted(a), n - lost)) | {-1 - i for i in range(draw.randrange(n // 10 + 1))}
        sets = [np.sort(J.mix(np.array(sorted(x), np.int64).view(np.uint64))) for x in (a, b)]
        found, ends = J.signatures(np.concatenate(sets), np.array([0, len(a), len(a) + len(b)]), Fraction(9, 10))
        if similar(a, b):
            near += 1
            assert set(found[:ends[1]].tolist()) & set(found[ends[1]:].tolist()), (len(a), len(b), len(a & b))
    assert near > 500


def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    draw = random.Random(3)
    texts = [*families(draw, 500), None, None, "", " \n", "One", "one ", "one\ttwo", "x " * 30_000, "x  " * 20_000, "a b c a b c a"]
    texts += texts[:5]
    draw.shuffle(texts)
    sets = [shingles(t) for t in texts]
    least = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if least[i] != least[j] and similar(a, sets[j]):
                low, high = sorted((least[i], least[j]))
                least = [low if x == high else x for x in least]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, node string, class int")
    expected = {(i, len(s), c) for i, (s, c) in enumerate(zip(sets, least, strict=True))}
    for block in (1000, 4):
        monkeypatch.setattr(alike_texts, "BLOCK_TEXTS", block)
        assert {tuple(r) for r in J.join_similar(docs).collect()} == expected
    assert J.join_similar(docs.limit(0)).count() == 0


def test_sets_of_texts():
    sets, begins = J.shingle_sets(pa.array(["a b c d", None, "A  b", "b a b a b"]), 3)
    assert np.diff(begins).tolist() == [2, 0, 1, 2] and len(set(sets.tolist())) == 5


def test_outlines_never_differ_in_more_cells_than_sets_do_in_shingles():
    draw = np.random.default_rng(5)
    for size in (1, 30, 700, 3000):
        for changed in (0, 1, size // 10, size):
            a = draw.integers(0, 2**63, size).astype(np.uint64)
            b = np.concatenate([a[changed:], draw.integers(0, 2**63, changed + size // 9).astype(np.uint64)])
            cells, ends = alike_texts.outlines(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
            parts = [cells[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True)]
            x, y = (p.reshape(-1, min(map(len, parts))).sum(0, dtype=np.uint8) for p in parts)
            assert (x != y).sum() <= 2 * changed + size // 9
