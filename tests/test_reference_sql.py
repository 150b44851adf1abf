"""Every job with reference SQL returns exactly what the SQL returns (sf0.01)."""

import pytest

from chirpscope.plans import feed, geo, hashtags, lexicon, reference_sql, reference_sql_names, reports, retweets, sentiment
from tests.oracle import assert_matches

MODULES = [hashtags, retweets, lexicon, sentiment, geo, feed, reports]


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    assert_matches(df, reference_sql(name), sf001)


ODD_SAFE = ["hashtag_extract", "top_hashtags", "hashtag_window_change", "hashtag_cooccurrence",
            "hashtag_case_variants", "language_top_hashtags", "retweet_observations", "top_retweets",
            "top_retweeted_originals", "retweet_growth", "text_clean", "text_tokens", "geo_language_filter",
            "lexicon_validate", "point_to_region", "score_lines_parse", "address_to_state",
            "score_lines_by_state", "score_lines_by_region_state", "geocode_misses", "posts_ingest",
            "duplicate_deliveries", "posts_per_minute", "trend_report", "retweeted_accounts", "nearest_region",
            "hashtag_trend_spells"]


def test_lexicon_jobs_fail_on_malformed_lines(spark, odd):
    assert job("lexicon_validate")(spark, odd).count() > 0
    with pytest.raises(Exception, match="malformed lexicon line"):
        job("lexicon_build")(spark, odd).collect()


SCORING = ["text_clean", "token_scores", "post_sentiment", "geo_sentiment", "geo_grid_density", "word_counts",
           "unknown_word_context_score", "lexicon_coverage", "hashtag_sentiment", "sentiment_per_window",
           "sentiment_by_state", "sentiment_by_state_ranked", "region_sentiment", "hourly_state_sentiment",
           "state_top_hashtags", "state_mood_words", "sentiment_emoticon_check"]


@pytest.fixture(scope="module")
def odd_posts_clean_lexicon(tmp_path_factory, odd, sf001):
    """The odd posts, regions and geocoder tables with the well-formed lexicon."""
    folder = tmp_path_factory.mktemp("odd-with-lexicon")
    import os
    for name in ("posts", "regions", "state_codes", "score_lines", "geocodes"):
        os.symlink(os.path.join(odd, f"{name}.parquet"), folder / f"{name}.parquet")
    os.symlink(os.path.join(sf001, "synsets.parquet"), folder / "synsets.parquet")
    return str(folder)
