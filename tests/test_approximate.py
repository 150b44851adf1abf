"""Approximate jobs stay within their stated error bounds of exact answers."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from chirpscope.operators.sentiment import lexicon_lookup, score_rows
from chirpscope.plans import feed, geo, hashtags, reference_sql
from chirpscope.sources import tables
from tests.oracle import duckdb_frame

OCC_SQL = reference_sql("hashtag_extract")


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = duckdb_frame(f"""
        WITH o AS ({OCC_SQL})
        SELECT (epoch_us(ts) // 60000000) + k AS e, count(*) AS n, count(DISTINCT hashtag) AS d
        FROM o, range(1, 6) AS r(k) GROUP BY 1""", sf001)
    expected = {int(r.e): (int(r.n), int(r.d)) for r in exact.itertuples()}
    got = hashtags.approx_distinct_hashtags(spark, sf001).select(
        (F.unix_seconds("window_end") / 60).cast("long").alias("e"), "n_occurrences", "approx_distinct").collect()
    assert len(got) == len(expected)
    for r in got:
        n, d = expected[r.e]
        assert r.n_occurrences == n
        assert abs(r.approx_distinct - d) <= 0.05 * d


def test_heavy_hitters_bounds(spark, sf001):
    exact = duckdb_frame(f"WITH o AS ({OCC_SQL}) SELECT hashtag, count(*) AS n FROM o GROUP BY hashtag", sf001)
    counts = dict(zip(exact.hashtag, exact.n))
    total = sum(counts.values())
    got = {r.hashtag: r.n_est for r in hashtags.approx_top_hashtags(spark, sf001).collect()}
    for tag, n in counts.items():
        if n >= 0.001 * total:
            assert tag in got
    for tag, est in got.items():
        assert counts[tag] >= 0.0005 * total
        assert abs(est - counts[tag]) <= 0.0005 * total


def _rank_ok(values_sorted, value, q, tolerance):
    n = len(values_sorted)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values_sorted) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tolerance * n


def test_state_quantiles_rank_bounds(spark, sf001):
    scores = defaultdict(list)
    for r in score_rows(geo._state_posts(spark, sf001), lexicon_lookup(tables.synsets(spark, sf001)), "state_code").collect():
        scores[r.state_code].append(r.score)
    for r in geo.approx_state_sentiment_quantiles(spark, sf001).collect():
        values = sorted(scores[r.state_code])
        assert r.n_posts == len(values)
        assert _rank_ok(values, r.p50, 0.5, 0.01) and _rank_ok(values, r.p90, 0.9, 0.01)


def test_arrival_lag_rank_bounds(spark, sf001):
    exact = duckdb_frame("""
        SELECT epoch_us(ts) // 3600000000 AS h, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM posts""",
                         sf001)
    delays = defaultdict(list)
    for h, d in zip(exact.h, exact.delay):
        delays[int(h)].append(float(d))
    rows = feed.arrival_lag_quantiles(spark, sf001).withColumn(
        "h", (F.unix_seconds("hour") / 3600).cast("long")).collect()
    assert len(rows) == len(delays)
    for r in rows:
        values = sorted(delays[r.h])
        assert r.n_rows == len(values) and abs(r.max_delay - values[-1]) < 1e-6
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            near = min(values, key=lambda x: abs(x - v))
            assert abs(near - v) < 1e-6 and _rank_ok(values, near, q, 0.01)
