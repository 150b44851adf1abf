"""Graph loops against brute force, and the learned jobs against their accuracy goals."""

import numpy as np
import pytest

from chirpscope.operators.graph import connected_components, weighted_pagerank


def test_components_small_graph(spark):
    # two chains and an isolated vertex; labels are the smallest member
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "a"), ("x", "z"), ("z", "y")], "src string, dst string")
    vertices = spark.createDataFrame([(v,) for v in "abcdxyzq"], "v string")
    got = {r.v: r.c for r in connected_components(vertices, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "z": "x", "q": "q"}


def test_pagerank_matches_linear_solve(spark):
    pairs = [("a", "b", 3.0), ("a", "c", 1.0), ("b", "c", 2.0), ("c", "d", 5.0), ("d", "e", 1.0), ("e", "a", 0.5)]
    got = {r.v: (r.rank, r.degree) for r in weighted_pagerank(
        spark.createDataFrame(pairs, "a string, b string, w double")).collect()}
    names = sorted(got)
    idx = {n: i for i, n in enumerate(names)}
    W = np.zeros((len(names), len(names)))
    for a, b, w in pairs:
        W[idx[a], idx[b]] += w
        W[idx[b], idx[a]] += w
    P = W / W.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * P.T, np.full(len(names), 0.15 / len(names)))
    for n in names:
        assert got[n][0] == pytest.approx(exact[idx[n]], rel=1e-8)
    assert got["a"][1] == 3 and got["e"][1] == 2
    assert sum(v[0] for v in got.values()) == pytest.approx(1.0)


def test_pagerank_is_close_after_ten_rounds(spark):
    # on a long path with uneven weights plain rounds still miss the ranks by several percent then
    n = 12
    weights = [1.0 + 9.0 * (i % 2) for i in range(n - 1)]
    pairs = [(f"v{i:02d}", f"v{i + 1:02d}", w) for i, w in enumerate(weights)] + [("v00", "v11", 40.0)]
    W = np.zeros((n, n))
    for a, b, w in pairs:
        W[int(a[1:]), int(b[1:])] = W[int(b[1:]), int(a[1:])] = w
    P = W / W.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(np.eye(n) - 0.85 * P.T, np.full(n, 0.15 / n))
    shares = W.sum(axis=1) / W.sum()
    plain = 0.85 * shares + 0.15 / n
    first_miss = np.abs(plain - exact).sum()
    for _ in range(10):
        plain = 0.15 / n + 0.85 * P.T @ plain
    ranks = weighted_pagerank(spark.createDataFrame(pairs, "a string, b string, w double"), tolerance=1.0)
    miss = sum(abs(r["rank"] - exact[int(r.v[1:])]) for r in ranks.collect())
    assert miss < 0.02 * first_miss < np.abs(plain - exact).sum()
