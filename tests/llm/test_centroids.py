"""Clusters against direct k-means on small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from chirpscope.llm import centroids as C

SCHEMA = "vec_id long, embedding array<float>, label int"


def direct(rows, k, size, scale, rounds, seed):
    kept = {i: [math.floor(scale * x) for x in v] for i, v, _ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) and abs(x) < 1000 for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    middle = [kept[i] for i in order[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for turn in range(rounds + 1):
        nearest = {i: min((far(v, c), n) for n, c in enumerate(middle)) for i, v in kept.items()}
        if turn < rounds:
            for n in range(len(middle)):
                own = [kept[i] for i in kept if nearest[i][1] == n]
                if own:
                    middle[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    own = {n: sum(d for d, m in nearest.values() if m == n) for n in range(len(middle))}
    return {(i, n, d, own[n], sum(own.values()), hashlib.sha256(",".join(map(str, middle[n])).encode()).hexdigest()) for i, (d, n) in nearest.items()}


@pytest.mark.parametrize("k,spread", [(1, 9), (8, 3), (40, 2), (300, 3)])
def test_tree_finds_the_nearest_of_smallest_number(k, spread):
    draw = np.random.default_rng(k)
    middle, vectors = draw.integers(-spread, spread, (k, 4)), draw.integers(-spread - 2, spread + 2, (3000, 4))
    far = ((vectors[:, None] - middle) ** 2).sum(2)
    number, distance = C.VantageTree.build(middle).nearest(vectors)
    assert (number == far.argmin(1)).all() and (distance == far.min(1)).all()      # argmin takes the first of equals


@pytest.mark.parametrize("k,rounds", [(8, 10), (3, 2), (50, 4)])
def test_clusters_equal_direct_means(spark, k, rounds):
    draw = np.random.default_rng(2)
    size, nan, inf = 5, float("nan"), float("inf")
    rows = [(i, [float(np.float32(x)) for x in np.round(draw.normal(i % 4, .3, size), 2)], 0) for i in range(400)]
    rows += [(500 + i, v, None) for i, v in enumerate([None, [], [1.0] * 4, [1.0] * 6, [1.0, None, 1.0, 1.0, 1.0], [nan] * 5, [1.0, inf, 0.0, 0.0, 0.0],
                                                       [3e38] * 5, rows[0][1], rows[0][1], [0.0] * 5, [-0.0] * 5])]
    found = C.cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=k, size=size, scale=16, rounds=rounds)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == 404 and set(got) == direct(rows, k, size, 16, rounds, 3)


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)
    assert [r.cluster for r in C.cluster_vectors(rows, size=2).collect()] == [0, 0]
    assert C.cluster_vectors(rows, size=3).count() == 0 and C.cluster_vectors(rows.limit(0), size=2).count() == 0
