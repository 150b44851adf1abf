"""Charts over long windows equal plain counting of every window."""

import random
from collections import Counter

import pytest

from chirpscope.operators.long_windows import block_minutes, chart_spells, sliding_charts

SCHEMA = "minute long, tag string, n long"


def plain_charts(panes, length, k):
    first, last = min(m for m, _, _ in panes), max(m for m, _, _ in panes)
    rows = []
    for end in range(first + 1, last + 2):
        counts = Counter()
        for minute, tag, n in panes:
            if end - length <= minute < end:
                counts[tag] += n
        best = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:k]
        rows += [(end, rank, tag, n) for rank, (tag, n) in enumerate(best, 1)]
    return sorted(rows)


@pytest.mark.parametrize(("length", "k"), [(48, 3), (7, 2), (72, 40), (1, 1), (47, 3)])
def test_charts_equal_plain_counting(spark, length, k):
    draw = random.Random(length)
    # rare tags tie often, one tag is in most minutes, and a gap longer than a window empties the charts
    panes = [(m, f"t{t}", draw.randint(1, 3)) for m in [*range(-60, 90), *range(200, 260)] for t in range(30)
             if draw.random() < (0.8 if t == 0 else 0.04)]
    charts = sliding_charts(spark.createDataFrame(panes, SCHEMA), "tag", length, k)
    assert sorted(map(tuple, charts.collect())) == plain_charts(panes, length, k)


def test_blocks_divide_the_window():
    assert [block_minutes(n) for n in (1440, 300, 48, 47, 5)] == [60, 12, 2, 1, 1]


def test_a_spell_ends_when_one_chart_lacks_the_key(spark):
    charts = spark.createDataFrame([(1, 2, "a", 5), (2, 1, "a", 6), (4, 3, "a", 9), (2, 2, "b", 1)],
                                   "end_minute long, rank int, tag string, n long")
    assert sorted(map(tuple, chart_spells(charts, "tag").collect())) == [
        ("a", 1, 2, 1, 6), ("a", 4, 4, 3, 9), ("b", 2, 2, 2, 1)]


def test_no_counts_give_no_charts(spark):
    assert sliding_charts(spark.createDataFrame([], SCHEMA), "tag", 60, 3).count() == 0
