"""Report and chart files as they lie on disk, and reports read back into rankings."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chirpscope.plans import reports
from chirpscope.plans.geo import chart_json, write_chart_json
from chirpscope.schemas import POSTS

# Posts made up for the test: odd hashtags, and texts that look like lines of a report.
TEXTS = [
    ("2026-05-04 06:59:30", "#a) #a) #(b,c", None),
    ("2026-05-04 07:00:10", "RT @x: -- (retweeted 5 times)", 7),
    ("2026-05-04 07:00:20", "RT @y: 3 most retweeted Tweets in this time window:\r", 9),
    ("2026-05-04 07:03:00", "", 2),
    ("2026-05-04 07:03:00", "-" * 46 + "\nnext #", 1),
]


@pytest.fixture()
def posts(spark):
    rows = [(i, None, None, 1, text, "en", None, None if n is None else (100 + i, n)) for i, (_, text, n) in enumerate(TEXTS)]
    times = spark.createDataFrame([(i, ts) for i, (ts, _, _) in enumerate(TEXTS)], "post_id long, at string")
    # all columns are nullable here, since times are joined afterwards
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POSTS.fields)
    return (spark.createDataFrame(rows, schema).drop("ts").join(times, "post_id")
            .withColumn("ts", F.to_timestamp("at")).drop("at"))


def written_lines(folder: str) -> list[str]:
    parts = sorted(Path(folder).glob("part-*"))
    return b"".join(p.read_bytes() for p in parts).decode().split("\n")


def test_report_file_holds_windows_and_lines_in_order(spark, posts, tmp_path):
    lines = reports.trend_report_lines(posts)
    reports.write_report(lines, str(tmp_path / "report"))
    expected = [r.line for r in lines.orderBy("window_end", "line_no").collect()]
    assert written_lines(tmp_path / "report") == [*expected, ""]
    assert expected[0] == "Top 25 hashtags captured from 05/03/2026 23:55:00 to 05/04/2026 00:00:00 (Pacific Time):"
    assert expected[1:5] == ["(2,a))", "(1,(b)", "3 most retweeted Tweets in this time window:", "-" * 46]


def test_an_existing_report_is_never_replaced(spark, posts, tmp_path):
    lines = reports.trend_report_lines(posts)
    reports.write_report(lines, str(tmp_path / "report"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        reports.write_report(lines, str(tmp_path / "report"))


def test_report_read_back_gives_the_rankings(spark, posts, tmp_path):
    reports.write_report(reports.trend_report_lines(posts), str(tmp_path / "report"))
    got = reports.read_report(spark, str(tmp_path / "report"))
    last = got.where(F.col("window_end") == F.lit("2026-05-04 07:04:00").cast("timestamp"))
    assert [tuple(r)[1:] for r in last.orderBy("kind", "rank").collect()] == [
        ("hashtag", 1, 2, "a)"), ("hashtag", 2, 1, ""), ("hashtag", 3, 1, "(b"),
        ("retweet", 1, 9, "RT @y: 3 most retweeted Tweets in this time window:\r"),
        ("retweet", 2, 7, "RT @x: -- (retweeted 5 times)"), ("retweet", 3, 2, "")]
    assert got.select("window_end").distinct().count() == 5


def test_blocks_are_whole_however_files_are_split(spark, posts, tmp_path):
    reports.write_report(reports.trend_report_lines(posts).coalesce(1), str(tmp_path / "report"))
    whole = sorted(map(tuple, reports.read_report(spark, str(tmp_path / "report")).collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        split = reports.read_report(spark, str(tmp_path / "report"))
        assert split.rdd.getNumPartitions() > 5
        assert sorted(map(tuple, split.collect())) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_chart_file_is_one_line_of_json(spark, tmp_path):
    means = spark.createDataFrame([("TX", 2, 1.5), ("CA", 1, -0.25)], "state_code string, n_posts long, avg_score double")
    write_chart_json(chart_json(means), str(tmp_path / "chart"))
    text, end = written_lines(tmp_path / "chart")
    assert end == "" and "CA" in text and text.index("CA") < text.index("TX")
    assert isinstance(json.loads(text), list)
