"""The feed landed as JSON lines, first deliveries, and stopping a stream.  All posts and lines are made up."""

import datetime as dt
import json
import os
import random
import signal
import threading
import time

from pyspark.sql import functions as F

from chirpscope.plans import feed
from chirpscope.schemas import POSTS
from chirpscope.sources.files import write_posts_json
from chirpscope.sources.json_lines import parse_posts
from chirpscope.streaming import jobs
from chirpscope.streaming.feed import run_until_stopped

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 4, 0, 0, 0, 123456, tzinfo=UTC)


def post(pid, text="hi", lang="en", geo=None, rt=None, after=0.0):
    return (pid, T0, T0 + dt.timedelta(hours=after), 7, text, lang, geo, rt)


ROWS = [post(1, 'quote " brace } , { \\ "post_id": 9'), post(2, "two\nlines\r\n\ttab   😀"), post(3, None), post(4, lang=None), post(5, None, None),
        post(6, geo=(None, None)), post(7, geo=(1.5, None)), post(8, rt=(None, 3)), post(9, rt=(2**60, None)), post(9, rt=(2**60, None)), post(10, "")]
GOOD = '{"post_id":%d,"ts":"2026-05-04T00:00:00.5+02:00","received_at":"2026-05-04T00:00:01Z","user_id":7,"text":"x","lang":"en"}'
BAD = ["", " ", "null", "5", "[]", "{}", GOOD % 1 + GOOD % 2, GOOD % 1 + "," + GOOD % 2, GOOD[:40], "[" + GOOD % 1 + "]", (GOOD % 1).replace(":7", ':"seven"'),
       (GOOD % 1).replace("2026-05", "2026-55"), (GOOD % 1).replace('"user_id":7,', ""), (GOOD % 1).replace('"x"', '{"a":1') , "not json"]


def test_only_whole_posts_are_read(spark):
    lines = [GOOD % 41, " " + GOOD % 42 + " ", (GOOD % 43)[:-1] + ',"extra":[1]}', *BAD]
    rows = parse_posts(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    assert [r.post_id for r in rows] == [41, 42, 43] + [None] * len(BAD)
    assert [r.bad_line for r in rows] == [None] * 3 + BAD
    assert rows[0].ts.astimezone(UTC) == dt.datetime(2026, 5, 3, 22, 0, 0, 500000, tzinfo=UTC)


def land(folder, name, lines, stamp):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (stamp, stamp))


def multiset(df):
    return sorted(map(repr, df.select(*POSTS.fieldNames()).collect()))


def test_json_feed_survives_bad_lines_and_restarts(spark, tmp_path):
    posts = spark.createDataFrame(ROWS, POSTS)
    write_posts_json(posts.coalesce(1), str(tmp_path / "once"))
    good = [x for p in (tmp_path / "once").glob("*.json") for x in p.read_text(encoding="utf-8").split("\n") if x]
    landing = tmp_path / "landing"
    landing.mkdir()
    table, quarantine, ckpt = (str(tmp_path / n) for n in ("table", "quarantine", "ckpt"))
    run = lambda: jobs.ingest_posts(spark, f"{landing}/*.jsonl", table, quarantine, ckpt, files_per_batch=1)
    land(landing, "a.jsonl", good[:4] + BAD, 1_700_000_000)
    land(landing, "b.jsonl", good[4:7], 1_700_000_100)
    run()
    land(landing, "c.jsonl", good[7:], 1_700_000_200)
    run()
    run()
    assert multiset(spark.read.parquet(table)) == multiset(feed.accepted(posts))
    aside = spark.read.parquet(quarantine)
    assert dict(aside.groupBy("reason").count().collect()) == {"bad line": len(BAD), "null text": 2, "null lang": 1}
    assert sorted(r.bad_line for r in aside.where("reason = 'bad line'").collect()) == sorted(BAD)


def test_each_post_is_kept_once(spark, tmp_path):
    draw = random.Random(4)
    deliveries = sorted((post(draw.randrange(60), text=f"{i}", after=draw.random() * 20) for i in range(300)), key=lambda r: r[2])
    late = post(3, "a day later", after=60)
    for portions in (2, 5):
        landing, out, ckpt = (str(tmp_path / f"{n}{portions}") for n in ("landing", "out", "ckpt"))
        for k in range(portions + 1):
            part = [late] if k == portions else deliveries[len(deliveries) * k // portions:len(deliveries) * (k + 1) // portions]
            spark.createDataFrame(part, POSTS).coalesce(2).write.mode("append").parquet(landing)
            jobs.first_delivery_stream(spark, landing, out, ckpt)            # stopped and started again after each portion
        got = spark.read.parquet(out).select("post_id", "text").collect()
        first = {}
        for r in deliveries:
            first.setdefault(r[0], r[4])
        assert sorted((r.post_id, r.text) for r in got) == sorted([*first.items(), (3, "a day later")])


def test_signal_lets_the_running_batch_finish(spark, tmp_path):
    landing, out, begun = str(tmp_path / "landing"), str(tmp_path / "out"), threading.Event()
    for k in range(3):
        spark.createDataFrame([post(k)], POSTS).coalesce(1).write.mode("append").parquet(landing)

    def slow(batch, batch_id):
        begun.set()
        time.sleep(3)
        batch.write.mode("overwrite").parquet(f"{out}/{batch_id}")

    def ask():
        begun.wait(60)
        os.kill(os.getpid(), signal.SIGTERM)

    start = lambda once: jobs._start(spark, landing, str(tmp_path / "ckpt"), slow, 1, once, "100 milliseconds")
    threading.Thread(target=ask).start()
    run_until_stopped(start(False))
    assert sorted(os.listdir(out)) == ["0"] and sorted(p for p in os.listdir(tmp_path / "ckpt/commits") if p.isdigit()) == ["0"]
    start(True)                                                              # the rest, and nothing twice
    assert spark.read.parquet(f"{out}/*").count() == 3 and json.loads(open(tmp_path / "ckpt/metadata").read())["id"]
