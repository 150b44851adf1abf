"""Raw file readers: the tab-separated lexicon keeps file order; score lines read as text."""

from pyspark.sql import functions as F

from chirpscope.operators import lexicon as L
from chirpscope.sources import files


def test_synset_file_round_trip(spark, tmp_path):
    # a made-up lexicon in the tab-separated layout, with a comment and a blank line
    lines = [
        "# invented lexicon",
        "a\t1\t0.25\t0\tgood#2\tof high quality",
        "",
        "a\t2\t0.5\t0\tgood#1\t",
        "n\t3\t0.75\t0\tgood#1",
        "a\t4\t0\t0.5\tbad#1 awful#2\tnot good",
    ]
    path = tmp_path / "lexicon.tsv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    synsets = files.read_synset_file(spark, str(path))
    rows = synsets.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 2, 3, 4, 5, 6]
    assert rows[0].pos == "# invented lexicon" and rows[0].terms is None
    assert rows[2].pos == "" and rows[4].gloss is None
    scores = {r.word: r.score for r in L.compile_word_scores(synsets).collect()}
    assert round(scores["good"], 6) == 53.409091 and scores["bad"] == -50.0


def test_lexicon_lines_keep_their_numbers_over_splits_and_files(spark, tmp_path):
    # made-up comment lines in two part files, read in small splits
    for part, first in ((0, 1), (1, 301)):
        (tmp_path / f"part-{part:05d}").write_text("".join(f"# line {n}\n" for n in range(first, first + 300)), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        rows = files.read_synset_file(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.line_no, r.pos) for r in rows) == [(n, f"# line {n}") for n in range(1, 601)]


def test_score_line_text(spark, tmp_path):
    path = tmp_path / "lines.txt"
    path.write_text("0.0,29.8,-77.6\n1.0E-5,30.9,-101.5\n", encoding="utf-8")
    df = files.read_score_lines(spark, str(path))
    assert [r.line for r in df.collect()] == ["0.0,29.8,-77.6", "1.0E-5,30.9,-101.5"]


def test_score_line_format_is_java_double_text(spark):
    df = spark.createDataFrame([(0.0, 25.5, -125.0), (1e-4, 49.0, -67.0), (-9.75, 30.25, -100.5)],
                               "score double, latitude double, longitude double")
    got = [r[0] for r in df.select(files.score_line()).collect()]
    assert got == ["0.0,25.5,-125.0", "1.0E-4,49.0,-67.0", "-9.75,30.25,-100.5"]


def test_json_posts_read_with_fixed_schema(spark, tmp_path):
    # a made-up post in JSON-lines form
    path = tmp_path / "posts.jsonl"
    path.write_text('{"post_id": 1, "ts": "2026-05-04T00:00:00Z", "received_at": "2026-05-04T00:00:01Z", '
                    '"user_id": 2, "text": "#a hi", "lang": "en", "geo": null, "retweeted_status": null}\n',
                    encoding="utf-8")
    df = files.read_posts(spark, str(path))
    row = df.first()
    assert row.post_id == 1 and row.text == "#a hi" and df.where(F.col("geo").isNull()).count() == 1
