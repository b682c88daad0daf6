"""Secrets enter plans as scalar subqueries over a one-row DataFrame.

A key passed with ``lit`` is printed in plan text, the event log and any UI.
A value read from a locally built one-row relation is not: the plan shows only
the subquery, and Spark evaluates it once per query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


def secret_row(spark: SparkSession, values: dict[str, bytes]) -> DataFrame:
    """One-row DataFrame holding binary secrets, one column each."""
    names = list(values)
    schema = T.StructType([T.StructField(n, T.BinaryType(), False) for n in names])
    return spark.createDataFrame([tuple(bytearray(values[n]) for n in names)], schema)


def scalar(df: DataFrame, column: str) -> Column:
    """A column of a one-row DataFrame as a scalar-subquery Column."""
    return df.select(column).scalar()
