"""Parquet tables of a data folder (``<data_dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpscope.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema; a type mismatch fails the read."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def synsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "synsets")


def state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_codes")


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "regions")


def score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_lines")


def geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geocodes")
