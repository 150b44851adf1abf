"""Parse the scored-point text file (``score,latitude,longitude`` per line).

The file is written by concurrent appenders, so lines can be cut short,
run together or empty.  A line is valid when it has exactly three
comma-separated fields and each is a plain decimal number (optional sign,
digits, optional fraction after a '.', optional exponent); invalid lines
are kept with a reason so they can be set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A decimal number as Java writes doubles, e.g. 0.0, -9.75, 1.0E-5.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

REASON_EMPTY = "empty"
REASON_FIELD_COUNT = "field count"
REASON_NOT_A_NUMBER = "not a number"


def parse(lines: DataFrame) -> DataFrame:
    """line, valid, reason, score, latitude, longitude (numbers null when invalid)."""
    line = F.col("line")
    fields = lines.select("line", F.split(line, ",", -1).alias("_f"))
    split = F.col("_f")
    numeric = F.forall(split, lambda f: f.rlike(NUMBER_PATTERN))
    reason = (F.when(line == "", F.lit(REASON_EMPTY))
               .when(F.size(split) != 3, F.lit(REASON_FIELD_COUNT))
               .when(~numeric, F.lit(REASON_NOT_A_NUMBER)))
    parsed = fields.select("line", "_f", reason.alias("reason"))
    valid = F.col("reason").isNull()

    def number(i: int):
        return F.when(valid, F.get(F.col("_f"), i).cast("double"))

    return parsed.select("line", valid.alias("valid"), "reason",
                         number(0).alias("score"), number(1).alias("latitude"), number(2).alias("longitude"))


def valid_points(lines: DataFrame) -> DataFrame:
    return parse(lines).where(F.col("valid")).select("score", "latitude", "longitude")


def quarantine(lines: DataFrame) -> DataFrame:
    return parse(lines).where(~F.col("valid")).select("line", "reason")
