"""Posts landed as JSON lines, parsed line by line so that one bad line stops nothing.

A line is a post when it holds exactly one JSON object whose fields have the types of
the posts table and whose ids and times are set.  A receiver that is cut off, or two
that write to one file, leave lines that end early or hold two objects; these are told apart here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpscope.schemas import POSTS

TIME_COLUMNS = ("ts", "received_at")
ALWAYS_SET = ("post_id", "ts", "received_at", "user_id")

# Times are read as text and cast, which keeps microseconds and accepts any offset.
TEXT_TIMES = T.StructType([T.StructField(f.name, T.StringType()) if f.name in TIME_COLUMNS else f for f in POSTS.fields])
_WHOLE_LINE = T.StructType([T.StructField("posts", T.ArrayType(TEXT_TIMES)), T.StructField("malformed", T.StringType())])


def is_json_path(path: str) -> bool:
    return path.rstrip("/").endswith((".json", ".jsonl"))


def parse_posts(lines: DataFrame, line: str = "value") -> DataFrame:
    """The columns of the posts table and ``bad_line``: the line itself where it is not a post, else null."""
    # as a list, a line with more than one object is either malformed or of another length
    listed = F.from_json(F.concat(F.lit('{"posts":['), F.col(line), F.lit("]}")), _WHOLE_LINE, {"columnNameOfCorruptRecord": "malformed"})
    parsed = lines.select(F.col(line).alias("_line"), listed.alias("_listed"))
    one = parsed.select("_line", F.when(F.col("_listed.malformed").isNull() & (F.size("_listed.posts") == 1), F.get("_listed.posts", F.lit(0))).alias("_post"))
    typed = one.select("_line", *(F.col(f"_post.{c}").try_cast("timestamp").alias(c) if c in TIME_COLUMNS else F.col(f"_post.{c}").alias(c)
                                  for c in POSTS.fieldNames()))
    whole = F.lit(True)
    for c in ALWAYS_SET:
        whole = whole & F.col(c).isNotNull()
    return typed.select(*(F.when(whole, F.col(c)).alias(c) for c in POSTS.fieldNames()), F.when(~whole, F.col("_line")).alias("bad_line"))
