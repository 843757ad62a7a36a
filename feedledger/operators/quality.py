"""Data tests: unique and not-null checks returning the offending values or rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their count (empty = pass)."""
    return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL (empty = pass)."""
    return df.where(F.col(column).isNull())
