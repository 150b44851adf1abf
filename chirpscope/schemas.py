"""Fixed schemas of the tables and files the jobs read."""

from pyspark.sql import types as T

GEO = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

RETWEETED = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("retweet_count", T.IntegerType()),
])

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("geo", GEO),
    T.StructField("retweeted_status", RETWEETED),
])

SYNSETS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("pos", T.StringType()),
    T.StructField("synset_id", T.LongType()),
    T.StructField("pos_score", T.DoubleType()),
    T.StructField("neg_score", T.DoubleType()),
    T.StructField("terms", T.StringType()),
    T.StructField("gloss", T.StringType()),
])

# Tab-separated lexicon file: the same fields without the line number.
SYNSET_FILE = T.StructType([f for f in SYNSETS.fields if f.name != "line_no"])

STATE_CODES = T.StructType([
    T.StructField("state_name", T.StringType()),
    T.StructField("state_code", T.StringType()),
])

VERTEX = T.StructType([
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])

REGIONS = T.StructType([
    T.StructField("region_id", T.IntegerType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("ring", T.ArrayType(VERTEX)),
])

SCORE_LINES = T.StructType([T.StructField("line", T.StringType())])

GEOCODES = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("address", T.StringType()),
])

TABLE_SCHEMAS = {
    "posts": POSTS,
    "synsets": SYNSETS,
    "state_codes": STATE_CODES,
    "regions": REGIONS,
    "score_lines": SCORE_LINES,
    "geocodes": GEOCODES,
}
