"""Parquet tables that streaming jobs keep current."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class PartitionedTable:
    """A Parquet table at ``path`` partitioned by ``partition_cols``.

    ``replace`` overwrites only the partitions present in the written rows
    (dynamic partition overwrite), which makes keyed writes idempotent.  Where a write
    spans many partitions, ``gather`` brings the rows of each together first; otherwise
    every task would write a small file into every partition.
    """

    def __init__(self, path: str, partition_cols: list[str], gather: bool = False):
        self.path = path
        self.partition_cols = partition_cols
        self.gather = gather

    def replace(self, df: DataFrame) -> None:
        df = df.hint("rebalance", *self.partition_cols) if self.gather else df
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(*self.partition_cols).parquet(self.path))

    def read(self, spark: SparkSession, values: Iterable[int]) -> DataFrame | None:
        """The stored rows with these values of the first partition column; None if there are none."""
        return read_parts(spark, self.path, values, self.partition_cols[0])


class RunningTable:
    """What all batches so far add up to, kept in parts (such as hours) at ``path``.

    ``combine`` reduces rows of several batches to one batch's form; ``part`` says
    which part a combined row belongs to.  Every part keeps its last two versions in
    two slots: a batch combines its rows with the newest version from before it and
    writes the result into the other slot.  So a batch reads and writes only the
    parts it touches, each a single version however long the stream has run; a
    replayed batch starts from where it started the first time; and readers always
    find a whole version.
    """

    def __init__(self, path: str, combine: Callable[[DataFrame], DataFrame], part: Column | None = None):
        self.path = path
        self.combine = combine
        self.part = F.lit(0) if part is None else part

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch; they are read more than once."""
        parts = [r[0] for r in rows.select(self.part).distinct().collect()]
        if not parts:
            return
        stored = read_parts(rows.sparkSession, self.path, parts)
        if stored is None:
            out = self.combine(rows).withColumn("part", self.part).withColumn("slot", F.lit(0))
        else:
            newest = _newest_slots(stored.where(F.col("version") < batch_id))
            earlier = stored.join(newest, ["part", "slot"]).select(*rows.columns)
            taken = newest.withColumnRenamed("slot", "_taken")
            out = (self.combine(rows.unionByName(earlier)).withColumn("part", self.part).join(taken, "part", "left")
                   .withColumn("slot", F.lit(1) - F.coalesce("_taken", F.lit(1))).drop("_taken"))
        PartitionedTable(self.path, ["part", "slot"], gather=True).replace(out.withColumn("version", F.lit(batch_id).cast("long")))

    def read(self, spark: SparkSession, parts: Iterable[int] | None = None, before: int | None = None) -> DataFrame | None:
        """The newest version (from before batch ``before``) of all or the given parts; None if nothing is stored."""
        return read_newest(spark, self.path, parts, before)


def read_parts(spark: SparkSession, path: str, parts: Iterable[int] | None = None, column: str = "part") -> DataFrame | None:
    """All or the given parts of a partitioned table as stored; None if there is nothing yet."""
    # one pattern for all parts: those not written yet are simply not found
    folders = path if parts is None else f"{path}/{column}={{{','.join(map(str, parts))}}}"
    try:
        return spark.read.option("basePath", path).parquet(folders)
    except AnalysisException as e:
        # nothing written yet, or only empty batches; anything else is a fault
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _newest_slots(stored: DataFrame) -> DataFrame:
    """``part, slot`` of each part's newest version: one short row for each part read."""
    return F.broadcast(stored.groupBy("part").agg(F.max_by("slot", "version").alias("slot")))


def read_newest(spark: SparkSession, path: str, parts: Iterable[int] | None = None, before: int | None = None) -> DataFrame | None:
    """Rows of a ``RunningTable`` at ``path``."""
    stored = read_parts(spark, path, parts)
    if stored is None:
        return None
    versions = stored if before is None else stored.where(F.col("version") < before)
    return stored.join(_newest_slots(versions), ["part", "slot"]).drop("part", "slot", "version")
