"""Streams over small hand-built feeds: late rows, restarts and replayed batches.

All posts here are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chirpscope.operators import hashtags as H
from chirpscope.operators import retweets as R
from chirpscope.plans import feed
from chirpscope.plans.reports import trend_report_lines
from chirpscope.schemas import POSTS
from chirpscope.sources.files import write_posts_json
from chirpscope.streaming import jobs
from chirpscope.streaming.tables import PartitionedTable, RunningTable

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 4, 0, 0, tzinfo=UTC)


def post(pid, minutes, text, lag_minutes=0.0, rt=None, lang="en", geo=None):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (pid, ts, ts + dt.timedelta(minutes=lag_minutes), 7, text, lang, geo,
            None if rt is None else (900 + pid % 3, rt))


BATCHES = [
    [post(1, 0, "#a #b"), post(2, 1, "#a"), post(3, 2, "RT @x: hi", rt=5), post(4, 30, "#c #a"),
     post(5, 31, "RT @y: yo\nthere", rt=9)],
    [post(6, 60, "#b"), post(7, 61, "#b #b"), post(8, 3, "#a late", lag_minutes=59),
     post(9, 62, "RT @x: hi", rt=6), post(10, 65, None), post(11, 66, "no lang", lang=None)],
    [post(12, 200, "#d"), post(13, 1, "#z very late", lag_minutes=199), post(14, 201, "RT @z: new", rt=2),
     post(5, 31, "RT @y: yo\nthere", lag_minutes=170, rt=9)],
]


def land(spark, folder, index):
    """Write batch ``index`` as its own file, stamped later than earlier batches."""
    path = os.path.join(folder, f"part-{index:03d}")
    spark.createDataFrame(BATCHES[index], POSTS).coalesce(1).write.parquet(path)
    stamp = 1_700_000_000 + index * 100
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))


def all_rows(spark, upto=len(BATCHES)):
    return spark.createDataFrame([r for b in BATCHES[:upto] for r in b], POSTS)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def feed_dir(tmp_path):
    d = tmp_path / "landing"
    d.mkdir()
    return str(d)


def test_hashtag_stream_counts_late_rows_and_survives_restart(spark, feed_dir, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, feed_dir, 0)
    land(spark, feed_dir, 1)
    jobs.hashtag_trend_stream(spark, feed_dir, out, ckpt, files_per_batch=1)
    land(spark, feed_dir, 2)
    jobs.hashtag_trend_stream(spark, feed_dir, out, ckpt, files_per_batch=1)
    expected = H.top_hashtags_per_window(H.window_counts(H.extract_hashtags(all_rows(spark))))
    assert same_rows(jobs.read_result(spark, f"{out}/top_hashtags"), expected)
    counts = jobs.read_result(spark, f"{out}/window_counts")
    assert same_rows(counts, H.window_counts(H.extract_hashtags(all_rows(spark))))


def test_replayed_batch_leaves_tables_unchanged(spark, feed_dir, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i in range(3):
        land(spark, feed_dir, i)
    jobs.hashtag_trend_stream(spark, feed_dir, out, ckpt, files_per_batch=1)
    before = jobs.read_result(spark, f"{out}/top_hashtags").collect()
    panes = sorted(map(tuple, jobs.read_result(spark, f"{out}/panes").collect()))
    # forget that the last batch was committed, as after a crash between write and commit
    for name in ("2", ".2.crc"):
        marker = os.path.join(ckpt, "commits", name)
        if os.path.exists(marker):
            os.remove(marker)
    jobs.hashtag_trend_stream(spark, feed_dir, out, ckpt, files_per_batch=1)
    after = jobs.read_result(spark, f"{out}/top_hashtags").collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    assert sorted(map(tuple, jobs.read_result(spark, f"{out}/panes").collect())) == panes
    assert same_rows(jobs.read_result(spark, f"{out}/panes"), H.minute_panes(H.extract_hashtags(all_rows(spark))))


def test_retweet_stream_matches_batch(spark, feed_dir, tmp_path):
    for i in range(3):
        land(spark, feed_dir, i)
    out = str(tmp_path / "out")
    jobs.top_retweet_stream(spark, feed_dir, out, str(tmp_path / "ckpt"), length_minutes=60, files_per_batch=1)
    expected = R.top_pairs_per_window(R.observations(all_rows(spark)), 60, 3)
    assert same_rows(jobs.read_result(spark, f"{out}/top_retweets"), expected)


def test_trend_report_stream_renders_final_windows(spark, feed_dir, tmp_path):
    for i in range(3):
        land(spark, feed_dir, i)
    out = str(tmp_path / "out")
    jobs.trend_report_stream(spark, feed_dir, out, str(tmp_path / "ckpt"), retweet_window=60, files_per_batch=1)
    got = jobs.read_result(spark, f"{out}/report")
    batch = trend_report_lines(all_rows(spark), retweet_window=60)
    last_final = T0 + dt.timedelta(minutes=201 + 1 - 10)
    assert same_rows(got, batch.where(F.col("window_end") <= F.lit(last_final)))


def test_ingest_quarantines_and_takes_each_file_once(spark, feed_dir, tmp_path):
    table, quarantine, ckpt = (str(tmp_path / n) for n in ("table", "quarantine", "ckpt"))
    land(spark, feed_dir, 0)
    land(spark, feed_dir, 1)
    jobs.ingest_posts(spark, feed_dir, table, quarantine, ckpt)
    land(spark, feed_dir, 2)
    jobs.ingest_posts(spark, feed_dir, table, quarantine, ckpt)
    jobs.ingest_posts(spark, feed_dir, table, quarantine, ckpt)
    rows = all_rows(spark)
    assert same_rows(spark.read.parquet(table).drop("batch_id"), feed.accepted(rows))
    reasons = sorted(r.reason for r in spark.read.parquet(quarantine).collect())
    assert reasons == ["null lang", "null text"]


def test_late_side_output(spark, feed_dir, tmp_path):
    for i in range(3):
        land(spark, feed_dir, i)
    out = str(tmp_path / "out")
    jobs.late_post_stream(spark, feed_dir, out, str(tmp_path / "ckpt"), files_per_batch=1)
    late = {r.post_id: r.batch_id for r in spark.read.parquet(f"{out}/late").collect()}
    # post 8 (minute 3) lands after minute 31 was seen; posts 13 and 5 after minute 66
    assert late == {8: 1, 13: 2, 5: 2}


def test_batches_keep_only_what_their_job_reads(spark, feed_dir, tmp_path, monkeypatch):
    land(spark, feed_dir, 0)
    frame = type(spark.range(1))
    persist, kept = frame.persist, []
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    jobs.late_post_stream(spark, feed_dir, str(tmp_path / "late"), str(tmp_path / "late-ckpt"))
    assert kept == [["post_id", "ts", "received_at"]]
    jobs.trend_report_stream(spark, feed_dir, str(tmp_path / "report"), str(tmp_path / "report-ckpt"), retweet_window=60)
    assert not {"user_id", "received_at", "geo"} & {c for columns in kept[1:] for c in columns}


def test_batches_are_read_with_only_what_their_job_needs(spark, feed_dir, tmp_path, monkeypatch):
    land(spark, feed_dir, 0)
    read = []
    monkeypatch.setattr(jobs, "Door", lambda work: lambda batch, batch_id: read.append((batch.columns, batch.count())))
    monkeypatch.setattr(jobs.S, "lexicon_lookup", lambda synsets: synsets)
    jobs.hashtag_trend_stream(spark, feed_dir, str(tmp_path / "tags"), str(tmp_path / "tags-ckpt"))
    jobs.sentiment_window_stream(spark, feed_dir, None, str(tmp_path / "mood"), str(tmp_path / "mood-ckpt"))
    jobs.geo_sentiment_stream(spark, feed_dir, None, str(tmp_path / "geo"), str(tmp_path / "geo-ckpt"))
    jobs.state_sentiment_stream(spark, feed_dir, None, None, None, str(tmp_path / "states"), str(tmp_path / "states-ckpt"))
    assert read == [(["ts", "hashtag"], 5), (["ts", "text"], 5), (["post_id", "ts", "text", "lang", "geo"], 0),
                    (["text", "latitude", "longitude"], 0)]


def test_window_counts_are_ranked_as_stored(spark, feed_dir, tmp_path, monkeypatch):
    land(spark, feed_dir, 0)
    frame = type(spark.range(1))
    persist, kept = frame.persist, []
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    out = str(tmp_path / "out")
    jobs.hashtag_trend_stream(spark, feed_dir, out, str(tmp_path / "ckpt"))
    assert kept == [["minute", "hashtag", "n"]]
    expected = H.top_hashtags_per_window(H.window_counts(H.extract_hashtags(all_rows(spark, 1))))
    assert same_rows(jobs.read_result(spark, f"{out}/top_hashtags"), expected)


def test_scores_of_a_batch_are_stored_in_few_files(spark, feed_dir, tmp_path, monkeypatch):
    batches = [[post(i, i, "good day", geo=(40.0, -100.0)) for i in range(40)], [post(90, 90, "no place")]]
    for index, rows in enumerate(batches):
        path = os.path.join(feed_dir, f"part-{index}")
        spark.createDataFrame(rows, POSTS).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_700_000_000 + index * 100,) * 2)
    lexicon = spark.createDataFrame([("good", 1.0)], "word string, word_score double")
    monkeypatch.setattr(jobs.S, "lexicon_lookup", lambda synsets: lexicon)
    out = str(tmp_path / "out")
    jobs.geo_sentiment_stream(spark, feed_dir, None, out, str(tmp_path / "ckpt"), files_per_batch=1)
    scores, lines = spark.read.parquet(f"{out}/scores"), spark.read.text(f"{out}/lines")
    assert len(scores.inputFiles()) == 1 and scores.count() == 40
    assert [r.value for r in lines.collect()] == ["0.5,40.0,-100.0"] * 40
    assert sorted(n for n in os.listdir(f"{out}/lines") if n.startswith("batch_id")) == ["batch_id=0", "batch_id=1"]


def test_a_batch_keeps_the_highest_retweets_of_each_minute(spark):
    rows = [post(i, i % 2, f"RT @x: {i}", rt=i) for i in range(10)] * 2
    kept = jobs._retweet_pairs(spark.createDataFrame(rows, POSTS), 3)
    assert sorted(r.retweet_count for r in kept.collect()) == [4, 5, 6, 7, 8, 9]


def test_report_gains_the_windows_before_a_very_late_first_post(spark, feed_dir, tmp_path):
    for index, minutes in enumerate((1200, 0)):
        path = os.path.join(feed_dir, f"part-{index}")
        spark.createDataFrame([post(index, minutes, "#a")], POSTS).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_700_000_000 + index * 100,) * 2)
    out = str(tmp_path / "out")
    jobs.trend_report_stream(spark, feed_dir, out, str(tmp_path / "ckpt"), retweet_window=60, files_per_batch=1)
    got = jobs.read_result(spark, f"{out}/report")
    posts = spark.read.schema(POSTS).option("recursiveFileLookup", "true").parquet(feed_dir)
    final = T0 + dt.timedelta(minutes=1200 + 1 - 10)
    assert same_rows(got, trend_report_lines(posts, retweet_window=60).where(F.col("window_end") <= F.lit(final)))


def test_running_sums_read_no_more_files_after_many_batches(spark, tmp_path):
    table = RunningTable(str(tmp_path / "sums"), lambda rows: rows.groupBy("minute").agg(F.sum("n").alias("n")),
                         F.floor(F.col("minute") / 60))
    files = []
    for batch in [*range(12), 11]:                                       # the last one comes again
        table.add(spark.createDataFrame([(5, 1), (60 * batch, 1)], "minute long, n long"), batch)
        files.append(len(table.read(spark, [0]).inputFiles()))
    assert files[-1] <= files[2] <= 2
    assert dict(table.read(spark).collect()) == {5: 12} | {60 * b: 1 for b in range(12)}
    assert dict(table.read(spark, [0], before=11).collect()) == {0: 1, 5: 11}
    assert table.read(spark, [99]) is None


def test_gathered_write_leaves_one_small_file_per_partition(spark, tmp_path):
    rows = spark.range(4000).select("id", (F.col("id") % 5).alias("hour")).repartition(8)
    PartitionedTable(str(tmp_path / "hours"), ["hour"], gather=True).replace(rows)
    kept = spark.read.parquet(str(tmp_path / "hours"))
    assert len(kept.inputFiles()) == 5 and kept.count() == 4000


def test_posts_landed_as_json_lines_stream_like_parquet(spark, feed_dir, tmp_path):
    rows = all_rows(spark)
    write_posts_json(rows, f"{feed_dir}/first.jsonl")
    out = str(tmp_path / "out")
    jobs.hashtag_trend_stream(spark, f"{feed_dir}/*.jsonl", out, str(tmp_path / "ckpt"))
    assert same_rows(jobs.read_result(spark, f"{out}/window_counts"), H.window_counts(H.extract_hashtags(rows)))
