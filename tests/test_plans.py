"""Physical plan shape: JVM-only expressions, measured broadcasts, no pairwise joins."""

import contextlib
import io

import pytest

from chirpscope.plans import feed, geo, hashtags, lexicon, reports, retweets, sentiment

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [hashtags.top_hashtags, hashtags.hashtag_window_change, hashtags.approx_distinct_hashtags,
        hashtags.hashtag_cooccurrence, retweets.top_retweets, retweets.top_retweeted_originals,
        retweets.retweet_window_distinct, lexicon.lexicon_build, sentiment.post_sentiment,
        sentiment.geo_sentiment, geo.point_to_region, geo.sentiment_by_state, geo.score_lines_by_state,
        geo.score_lines_by_region_state, feed.duplicate_deliveries, reports.trend_report]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_pairwise_join(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)
    assert not any(node in text for node in PAIRWISE)


def test_lexicon_and_regions_are_broadcast(spark, sf0001):
    text = plan_text(geo.sentiment_by_state(spark, sf0001))
    assert text.count("BroadcastHashJoin") >= 3  # region cells, state codes, word scores


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    text = plan_text(hashtags.top_hashtags(spark, sf0001))
    assert "StringContains(text,#)" in text
    assert "ReadSchema: struct<ts:timestamp,text:string>" in text


def test_top_k_limits_before_exchange(spark, sf0001):
    text = plan_text(hashtags.top_hashtags(spark, sf0001))
    assert "WindowGroupLimit" in text
