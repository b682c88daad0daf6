"""Table access by name under a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; later selects and filters prune the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
