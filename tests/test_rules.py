"""Hand-worked cases of the text, lexicon, address, box and window rules."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chirpscope.functions.geo import in_box
from chirpscope.functions.text import clean_text, hashtag_list, tokens
from chirpscope.functions.timecols import local_label
from chirpscope.operators import graph, spatial
from chirpscope.operators import hashtags as H
from chirpscope.operators import lexicon as L
from chirpscope.operators import retweets as R
from chirpscope.operators.score_lines import parse
from chirpscope.operators.states import address_state_name
from chirpscope.plans import feed
from chirpscope.schemas import POSTS, SYNSETS

UTC = dt.timezone.utc


def one_col(spark, values, name="text"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


@pytest.mark.parametrize("text,tags", [
    ("#a #a #A", ["a", "a", "A"]),
    ("#a,#b.#c:#d", ["a", "b", "c", "d"]),
    ("#a#b", ["ab"]),
    ("# x", [""]),
    ("x#y (#z)", []),
    ("#wow! #…", ["wow!", "…"]),
    ("#tab\t#nl\n#x", ["tab", "nl", "x"]),
])
def test_hashtag_rule(spark, text, tags):
    assert one_col(spark, [text]).select(hashtag_list("text")).first()[0] == tags


@pytest.mark.parametrize("text,words", [
    ("RT @bob: it's good http://t.co/x1 #fun", ["it", "good"]),
    ("good @bob day", ["good", "", "day"]),
    ("good\nday", ["goodday"]),
    ("don't Good", ["dont", "Good"]),
    ("'sad' day", ["ad", "day"]),
    ("it’s well-known", ["its", "wellknown"]),
    ("#café ok", ["é", "ok"]),
    ("!!!", [""]),
    ("", [""]),
    ("éRT stays, RT goes", ["éRT", "stays", "", "goes"]),
])
def test_token_rule(spark, text, words):
    assert one_col(spark, [text]).select(tokens("text")).first()[0] == words


def test_clean_keeps_case_and_fuses_words(spark):
    got = one_col(spark, ["Hello\tWorld_x-y"]).select(clean_text("text")).first()[0]
    assert got == "HelloWorldxy"


def synset_rows(spark, rows):
    full = [(i + 1, pos, sid, ps, ns, terms, "") for i, (pos, sid, ps, ns, terms) in enumerate(rows)]
    return spark.createDataFrame(full, SYNSETS)


@pytest.fixture()
def small_lexicon(spark):
    return synset_rows(spark, [
        ("a", 1, 0.25, 0.0, "good#2"),
        ("a", 2, 0.5, 0.0, "good#1"),
        ("n", 3, 0.75, 0.0, "good#1"),
        ("a", 4, 0.0, 0.5, "bad#1 awful#2"),
    ])


def test_insert_order_vectors(spark, small_lexicon):
    rows = {(r.word, r.pos): r for r in L.pos_scores(L.senses(small_lexicon), "insert").collect()}
    assert rows[("good", "a")].senses == [0.5, 0.0, 0.25]
    assert rows[("good", "a")].score == pytest.approx(7 / 22)
    assert rows[("awful", "a")].senses == [0.0, -0.5]


def test_rank_vectors(spark, small_lexicon):
    rows = {(r.word, r.pos): r for r in L.pos_scores(L.senses(small_lexicon), "rank").collect()}
    assert rows[("good", "a")].senses == [0.5, 0.25]
    assert rows[("good", "a")].score == pytest.approx(5 / 12)


@pytest.mark.parametrize("mode,expected", [
    ("insert", {"good": 53.409091, "bad": -50.0, "awful": -16.666667}),
    ("rank", {"good": 58.333333, "bad": -50.0, "awful": -16.666667}),
])
def test_word_scores(spark, small_lexicon, mode, expected):
    got = {r.word: r.score for r in L.compile_word_scores(small_lexicon, mode).collect()}
    assert set(got) == set(expected)
    for word, score in expected.items():
        assert got[word] == pytest.approx(score, abs=1e-6)


def test_modes_agree_when_ranks_ascend(spark):
    lex = synset_rows(spark, [("v", 1, 0.5, 0.0, "run#1 go#1"), ("v", 2, 0.0, 0.25, "run#2"),
                              ("n", 3, 0.125, 0.0, "run#1")])
    a = {r.word: r.score for r in L.compile_word_scores(lex, "insert").collect()}
    b = {r.word: r.score for r in L.compile_word_scores(lex, "rank").collect()}
    assert a == pytest.approx(b)


def test_validate_reasons(spark):
    lex = spark.createDataFrame([
        (1, "# comment", None, None, None, None, None),
        (2, "", None, None, None, None, None),
        (3, None, None, None, None, None, None),
        (4, "a", 1, None, 0.0, "x#1", ""),
        (5, "a", 2, 0.0, 0.0, "", ""),
        (6, "a", 3, 0.0, 0.0, "x#0", ""),
        (7, "a", 4, 0.0, 0.0, "#1", ""),
        (8, "a", 5, 0.0, 0.0, "x#1  y#2", ""),
        (9, "a", 6, 0.0, 0.0, "x#1 y#2", ""),
    ], SYNSETS)
    got = {r.line_no: r.reason for r in L.validate(lex).collect()}
    assert got == {4: "missing score", 5: "missing terms", 6: "bad term", 7: "bad term", 8: "bad term"}


@pytest.mark.parametrize("address,state", [
    ("Main St, Austin, Texas, 78701, United States of America", "Texas"),
    ("Main St, Austin, Texas, United States of America", "Texas"),
    ("Main St, Austin, Texas, 78701;78702, United States of America", "Texas"),
    ("Main St, Austin, Texas, 78701-1234, United States of America", "78701-1234"),
    ("Austin, Texas, United States of America", None),
    ("King St, Toronto, Ontario, Canada", None),
    ("Main St, Austin, Texas , 78701, United States of America", "Texas "),
])
def test_address_rule(spark, address, state):
    got = one_col(spark, [address], "address").select(address_state_name(F.col("address"))).first()[0]
    assert got == state


def test_box_ends_included(spark):
    df = spark.createDataFrame([(25.5, -125.0), (49.0, -67.0), (25.49, -100.0), (40.0, -66.99), (None, -100.0)],
                               "lat double, lon double")
    got = [r[0] for r in df.select(in_box(F.col("lat"), F.col("lon"))).collect()]
    assert got == [True, True, False, False, False]


def test_score_line_parsing(spark):
    lines = ["0.0,29.8,-77.6", "1.0E-5,30.9,-101.5", "", "0.0,35.3,", "1,2,3,4",
             "-9.75,+1.5,2e3", "0.0,43.1,-110.", "1.0E,2,3", " 1,2,3"]
    got = [(r.valid, r.reason, r.score) for r in parse(one_col(spark, lines, "line")).collect()]
    assert got == [(True, None, 0.0), (True, None, 1.0e-5), (False, "empty", None),
                   (False, "not a number", None), (False, "field count", None), (True, None, -9.75),
                   (True, None, 0.0), (False, "not a number", None), (False, "not a number", None)]


def post(pid, ts, text, rt=None, lang="en"):
    return (pid, ts, ts, 1, text, lang, None, None if rt is None else (None, rt))


def test_minute_and_window_edges(spark):
    t0 = dt.datetime(2026, 5, 4, 0, 0, tzinfo=UTC)
    rows = [post(1, t0, "#a"), post(2, t0 + dt.timedelta(seconds=59), "#a"),
            post(3, t0 + dt.timedelta(minutes=1), "#a")]
    occ = H.extract_hashtags(spark.createDataFrame(rows, POSTS))
    counts = {r.window_end.replace(tzinfo=None): r.n for r in H.window_counts(occ).collect()}
    base = dt.datetime(2026, 5, 4, 0, 0)
    assert counts == {base + dt.timedelta(minutes=k): (2 if k == 1 else 3 if k <= 5 else 1) for k in range(1, 7)}


def test_retweet_pairs_rank_distinct(spark):
    t0 = dt.datetime(2026, 5, 4, 0, 0, 30, tzinfo=UTC)
    rows = [post(1, t0, "A", 10), post(2, t0, "A", 10), post(3, t0, "A", 11), post(4, t0, "B", 9),
            post(5, t0, "C", 8)]
    top = R.top_pairs_per_window(R.observations(spark.createDataFrame(rows, POSTS)), 300, 3)
    first = top.where(F.col("window_end") == F.lit(dt.datetime(2026, 5, 4, 0, 1, tzinfo=UTC))).orderBy("rank")
    assert [(r.retweet_count, r.text) for r in first.collect()] == [(11, "A"), (10, "A"), (9, "B")]
    ends = [r.window_end.replace(tzinfo=None) for r in top.select("window_end").distinct().collect()]
    assert max(ends) == dt.datetime(2026, 5, 4, 5, 0)


def test_pane_pruned_top_equals_plain_ranking(spark, sf001):
    """Cutting panes to their top k first gives the same result as ranking all distinct pairs."""
    from pyspark.sql import Window
    from chirpscope.sources import tables
    obs = R.observations(tables.posts(spark, sf001))
    fast = R.top_pairs_per_window(obs, 30, 3)
    plain = (R.window_distinct_pairs(obs, 30)
             .withColumn("rank", F.row_number().over(
                 Window.partitionBy("window_end").orderBy(F.desc("retweet_count"), F.asc("text"))))
             .where("rank <= 3").withColumn("rank", F.col("rank").cast("int"))
             .select("window_start", "window_end", "rank", "retweet_count", "text"))
    assert fast.exceptAll(plain).count() == 0 and plain.exceptAll(fast).count() == 0


def test_chart_json_header_and_order(spark, sf001):
    from chirpscope.plans import geo
    doc = json.loads(geo.state_chart_json(spark, sf001).first()["json"])
    means = {r.state_code: r.avg_score for r in geo.sentiment_by_state(spark, sf001).collect()}
    assert doc[0] == ["State", "Sentiment Score"]
    assert [c for c, _ in doc[1:]] == sorted(means)
    for code, value in doc[1:]:
        assert value == pytest.approx(means[code])


def test_chart_json_empty(spark):
    from chirpscope.plans.geo import chart_json
    empty = spark.createDataFrame([], "state_code string, avg_score double")
    assert json.loads(chart_json(empty).first()["json"]) == [["State", "Sentiment Score"]]


def test_numbers_ranks_and_zip_codes_end_where_the_text_ends(spark):
    lines = spark.createDataFrame([("0.0,29.8,-77.6",), ("0.0,29.8,-77.6\n",), ("0.0,29.8,-77.6\r",)], "line string")
    assert sorted(r.line for r in parse(lines).where("valid").collect()) == ["0.0,29.8,-77.6"]
    terms = spark.createDataFrame([(1, "a", 1, 0.5, 0.0, "good#1"), (2, "a", 2, 0.5, 0.0, "bad#1\r")],
                                  "line_no long, pos string, synset_id long, pos_score double, neg_score double, terms string")
    assert [r.line_no for r in L.validate(terms).collect()] == [2]


def test_retweets_without_text_count_for_their_original(spark):
    ts = dt.datetime(2026, 5, 4, tzinfo=UTC)
    posts = spark.createDataFrame([(1, ts, None, (7, 5)), (2, ts, "RT @a: b", (7, 4)), (3, ts, "RT @a: b", (None, 9))],
                                  "post_id long, ts timestamp, text string, retweeted_status struct<post_id:long,retweet_count:int>")
    top = R.top_originals_per_window(R.original_observations(posts), 1, 3).collect()
    assert [(r.original_id, r.max_count, r.n_rows) for r in top] == [(7, 5, 2)]


def test_copies_that_differ_in_a_null_field_are_not_identical(spark, tmp_path):
    ts = dt.datetime(2026, 5, 4, tzinfo=UTC)
    row = lambda pid, geo: (pid, ts, ts, 1, "x", "en", geo, None)
    rows = [row(1, (5.0, None)), row(1, (None, 5.0)), row(2, (5.0, None)), row(2, (5.0, None))]
    spark.createDataFrame(rows, POSTS).write.parquet(str(tmp_path / "posts.parquet"))
    found = {r.post_id: r.identical for r in feed.duplicate_deliveries(spark, str(tmp_path)).collect()}
    assert found == {1: False, 2: True}


def test_label_does_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    at = spark.sql("select timestamp_seconds(1774776600) ts")          # 02:30 Pacific, an hour skipped in Berlin
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert at.select(local_label("ts", "America/Los_Angeles")).first()[0] == "03/29/2026 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_long_border_is_indexed_and_tested_once(spark):
    import math

    n = 20_000
    ring = [(10 + 3 * math.cos(2 * math.pi * i / n), 10 + 3 * math.sin(2 * math.pi * i / n)) for i in range(n)]
    regions = spark.createDataFrame([(1, "Disc", "Nowhere", ring)], "region_id int, state_name string, country string, "
                                    "ring array<struct<longitude:double,latitude:double>>")
    points = spark.createDataFrame([(10.0, 10.0), (12.9, 10.0), (13.1, 10.0), (12.2, 12.2), (10.0, 7.2)], "latitude double, longitude double")
    located = spatial.locate(points, regions)
    assert sorted((r.latitude, r.longitude) for r in located.collect()) == [(10.0, 7.2), (10.0, 10.0), (12.9, 10.0)]
    of_points, _ = located._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation", 1)
    assert of_points.count("aggregate(") == 1   # a point counts crossings once; the rest is the stored index


def test_region_with_several_names_takes_the_smallest(spark):
    def square(west, south, size):
        return [(west, south), (west + size, south), (west + size, south + size), (west, south + size), (west, south)]

    rings = [(1, "Quebec", "Canada", square(0.0, 0.0, 4.0)), (1, "Maryland", "United States of America", square(1.0, 1.0, 1.0)),
             (2, "Ontario", "Canada", square(1.0, 1.0, 1.0))]
    regions = spark.createDataFrame(rings, "region_id int, state_name string, country string, ring array<struct<longitude:double,latitude:double>>")
    points = spark.createDataFrame([(3.0, 3.0), (1.5, 1.5)], "latitude double, longitude double")
    found = {r.latitude: (r.region_id, r.state_name, r.country) for r in spatial.locate(points, regions).collect()}
    assert found == {3.0: (1, "Maryland", "United States of America"), 1.5: (2, "Ontario", "Canada")}


def test_pagerank_without_edges_is_empty(spark):
    assert graph.weighted_pagerank(spark.createDataFrame([], "a string, b string, w long")).count() == 0
