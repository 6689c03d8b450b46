"""Tables stored as Parquet below one root folder, and SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def query_scan(spark: SparkSession, sql: str, params: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run a SELECT with bound parameters over named DataFrames.

    ``params`` binds ``:name`` markers as literals; ``frames`` are referenced
    in the text as ``{name}``.
    """
    return spark.sql(sql, args=params or None, **frames)
