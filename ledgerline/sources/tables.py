"""Load the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Parquet keeps filters and column pruning at the scan, so callers select
    only the columns they use and Catalyst pushes the rest down.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
