"""Readers and writers for the feed's raw file forms.

* posts: Parquet or JSON lines with the fixed post schema;
* the sense lexicon: a tab-separated text file where line order matters;
* the scored-point file: ``score,latitude,longitude`` text lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from chirpscope.schemas import POSTS, SYNSETS
from chirpscope.sources.json_lines import TEXT_TIMES, TIME_COLUMNS, is_json_path


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Landed posts (Parquet, or JSON lines when the path ends in .json/.jsonl) with the fixed schema."""
    return posts_through(spark.read, path)


def posts_through(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Posts at ``path`` through a batch or stream reader.

    JSON timestamps are ISO-8601 text with any fraction length (down to
    microseconds) and an offset; a value that does not parse fails the read.
    ``json_lines.parse_posts`` sets such lines aside instead.
    """
    if is_json_path(path):
        raw = reader.schema(TEXT_TIMES).option("mode", "FAILFAST").json(path)
        return raw.select(*[F.col(c).cast("timestamp").alias(c) if c in TIME_COLUMNS else F.col(c)
                            for c in POSTS.fieldNames()])
    return reader.schema(POSTS).parquet(path)


def write_posts_json(posts: DataFrame, out_dir: str) -> None:
    """Posts as JSON lines with microsecond ISO-8601 timestamps (readable by ``read_posts``)."""
    posts.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(out_dir)


def read_synset_file(spark: SparkSession, path: str) -> DataFrame:
    """The tab-separated lexicon file as the ``synsets`` table (1-based ``line_no`` kept).

    A line's number is its place in its split plus the lines of all splits before
    it, in order of file name and position.  Comment lines keep
    the whole line in ``pos``; blank lines have an empty ``pos``; their
    other fields are null.  Numeric fields that do not parse become null
    and are reported by the lexicon validation.
    """
    split = ["file", "start"]
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    before = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)  # one row for each split
    splits = (lines.groupBy(*split).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
              .select(*split, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift")))
    raw = lines.join(splits, split).select((F.col("id") + F.col("shift")).alias("line_no"), "line")
    fields = F.split(F.col("line"), "\t", -1)
    is_data = (F.col("line") != "") & ~F.col("line").startswith("#")

    def field(i: int, cast: str | None = None):
        value = F.get(fields, i)
        value = value.try_cast(cast) if cast else value
        return F.when(is_data, value)

    return raw.select(
        "line_no",
        F.when(is_data, F.get(fields, 0)).otherwise(F.col("line")).alias("pos"),
        field(1, "bigint").alias("synset_id"),
        field(2, "double").alias("pos_score"),
        field(3, "double").alias("neg_score"),
        field(4).alias("terms"),
        field(5).alias("gloss"),
    ).select(*SYNSETS.fieldNames())


def read_synsets(spark: SparkSession, path: str) -> DataFrame:
    """The lexicon as a table: Parquet when the path says so, else the tab-separated file."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SYNSETS).parquet(path)
    return read_synset_file(spark, path)


def read_score_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scored-point lines (Parquet table with a ``line`` column, or a text file/folder)."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("line")
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_lines(df: DataFrame, column: str, out_dir: str, mode: str = "errorifexists") -> None:
    """Write one text line per row as a folder of part files; write errors fail the job."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(out_dir)


def score_line(score: str = "score", lat: str = "latitude", lon: str = "longitude"):
    """``score,latitude,longitude`` with each number in Java's double text (0.0, -9.75, 1.0E-4)."""
    return F.concat_ws(",", F.col(score).cast("string"), F.col(lat).cast("string"), F.col(lon).cast("string"))
