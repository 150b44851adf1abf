"""Command-line entry points: one command per job, given input locations and an output folder.

Run ``python -m chirpscope <command> --help``.  Table inputs may be
Parquet (``*.parquet``) or the raw file forms (JSON-lines posts, the
tab-separated lexicon, score-line text).  Without ``--master`` the
session's master comes from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import sys


from chirpscope.session import build_session
from chirpscope.sources import files
from chirpscope.streaming.feed import run_until_stopped


def _session(args):
    return build_session(master=args.master, app_name=f"chirpscope-{args.command}")


def cmd_compile_lexicon(spark, args):
    from chirpscope.plans.lexicon import write_word_scores

    n = write_word_scores(spark, files.read_synsets(spark, args.synsets), args.out, args.mode)
    print(f"wrote {n} word scores to {args.out}")


def cmd_geo_sentiment(spark, args):
    from chirpscope.operators.sentiment import lexicon_lookup
    from chirpscope.plans.sentiment import geo_scores

    scored = geo_scores(files.read_posts(spark, args.posts), lexicon_lookup(files.read_synsets(spark, args.synsets)))
    files.write_lines(scored.select(files.score_line().alias("line")), "line", args.out)


def cmd_trend_report(spark, args):
    from chirpscope.plans.reports import trend_report_lines, write_report

    write_report(trend_report_lines(files.read_posts(spark, args.posts)), args.out)


def cmd_read_report(spark, args):
    from chirpscope.plans.reports import read_report

    read_report(spark, args.report).write.parquet(args.out)


def _write_rollup(means, lines, out):
    from chirpscope.operators.score_lines import quarantine
    from chirpscope.plans.geo import chart_json, write_chart_json

    quarantine(lines).write.parquet(f"{out}/quarantine")
    means.write.parquet(f"{out}/means")
    write_chart_json(chart_json(means), f"{out}/chart")


def cmd_state_rollup(spark, args):
    from chirpscope.plans.geo import state_means_via_geocoder

    lines = files.read_score_lines(spark, args.lines)
    means = state_means_via_geocoder(lines, spark.read.parquet(args.geocodes), spark.read.parquet(args.state_codes))
    _write_rollup(means, lines, args.out)


def cmd_region_rollup(spark, args):
    from chirpscope.plans.geo import state_means_via_regions

    lines = files.read_score_lines(spark, args.lines)
    means = state_means_via_regions(lines, spark.read.parquet(args.regions), spark.read.parquet(args.state_codes))
    _write_rollup(means, lines, args.out)


def cmd_state_sentiment(spark, args):
    from chirpscope.operators import sentiment as S
    from chirpscope.operators.spatial import locate
    from chirpscope.operators.states import with_state_code
    from chirpscope.plans.geo import chart_json, write_chart_json
    from chirpscope.plans.sentiment import geo_filter
    from pyspark.sql import functions as F

    posts = files.read_posts(spark, args.posts)
    located = with_state_code(locate(geo_filter(posts), spark.read.parquet(args.regions)),
                              spark.read.parquet(args.state_codes))
    scored = S.score_rows(located, S.lexicon_lookup(files.read_synsets(spark, args.synsets)), "state_code")
    means = scored.groupBy("state_code").agg(F.count(F.lit(1)).alias("n_posts"), F.avg("score").alias("avg_score"))
    means.write.parquet(f"{args.out}/means")
    write_chart_json(chart_json(spark.read.parquet(f"{args.out}/means")), f"{args.out}/chart")


def cmd_ingest(spark, args):
    from chirpscope.streaming.jobs import ingest_posts

    query = ingest_posts(spark, args.source, args.table, args.quarantine, args.checkpoint,
                         available_now=args.once)
    if not args.once:
        run_until_stopped(query)


STREAMS = {
    "trends": "hashtag_trend_stream",
    "retweets": "top_retweet_stream",
    "trend-report": "trend_report_stream",
    "late": "late_post_stream",
    "posts-once": "first_delivery_stream",
    "geo-sentiment": "geo_sentiment_stream",
    "sentiment-windows": "sentiment_window_stream",
    "state-sentiment": "state_sentiment_stream",
}


def cmd_stream(spark, args):
    from chirpscope.streaming import jobs

    start = getattr(jobs, STREAMS[args.job])
    extra = []
    if args.job in ("geo-sentiment", "sentiment-windows", "state-sentiment"):
        extra.append(files.read_synsets(spark, args.synsets))
    if args.job == "state-sentiment":
        extra += [spark.read.parquet(args.regions), spark.read.parquet(args.state_codes)]
    query = start(spark, args.source, *extra, args.out, args.checkpoint, available_now=args.once,
                  files_per_batch=args.files_per_batch)
    if not args.once:
        run_until_stopped(query)


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="chirpscope", description=__doc__.splitlines()[0])
    p.add_argument("--master", default=None)
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("compile-lexicon", help="compile the sense lexicon into a word-score table")
    c.add_argument("--synsets", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--mode", choices=["insert", "rank"], default="insert")
    c.set_defaults(fn=cmd_compile_lexicon)

    c = sub.add_parser("geo-sentiment", help="score English geotagged posts; write score,lat,lon lines")
    c.add_argument("--posts", required=True)
    c.add_argument("--synsets", required=True)
    c.add_argument("--out", required=True)
    c.set_defaults(fn=cmd_geo_sentiment)

    c = sub.add_parser("trend-report", help="write the trend report text")
    c.add_argument("--posts", required=True)
    c.add_argument("--out", required=True)
    c.set_defaults(fn=cmd_trend_report)

    c = sub.add_parser("read-report", help="turn written trend reports back into a table of rankings")
    c.add_argument("--report", required=True)
    c.add_argument("--out", required=True)
    c.set_defaults(fn=cmd_read_report)

    for name, fn, key in (("state-rollup", cmd_state_rollup, "geocodes"), ("region-rollup", cmd_region_rollup, "regions")):
        c = sub.add_parser(name, help=f"mean score per state from score lines via {key}; chart JSON")
        c.add_argument("--lines", required=True)
        c.add_argument(f"--{key.replace('_', '-')}", dest=key, required=True)
        c.add_argument("--state-codes", dest="state_codes", required=True)
        c.add_argument("--out", required=True)
        c.set_defaults(fn=fn)

    c = sub.add_parser("state-sentiment", help="mean post sentiment per US state; chart JSON")
    for opt in ("posts", "synsets", "regions", "out"):
        c.add_argument(f"--{opt}", required=True)
    c.add_argument("--state-codes", dest="state_codes", required=True)
    c.set_defaults(fn=cmd_state_sentiment)

    c = sub.add_parser("ingest", help="land the feed into the posts table, quarantining unusable rows")
    for opt in ("source", "table", "quarantine", "checkpoint"):
        c.add_argument(f"--{opt}", required=True)
    c.add_argument("--once", action="store_true", help="process what has landed, then stop")
    c.set_defaults(fn=cmd_ingest)

    c = sub.add_parser("stream", help="run a streaming job over landed post files")
    c.add_argument("--job", choices=sorted(STREAMS), required=True)
    for opt in ("source", "out", "checkpoint"):
        c.add_argument(f"--{opt}", required=True)
    c.add_argument("--synsets")
    c.add_argument("--regions")
    c.add_argument("--state-codes", dest="state_codes")
    c.add_argument("--files-per-batch", dest="files_per_batch", type=int, default=None)
    c.add_argument("--once", action="store_true")
    c.set_defaults(fn=cmd_stream)
    return p


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = _session(args)
    try:
        args.fn(spark, args)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
