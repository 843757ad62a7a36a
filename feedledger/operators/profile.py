"""Snapshot profiling: shape, frequency tables, daily series, ranges, previews and top-k.

Counting uses partial (map-side) aggregation, so a value that holds a large share of the
rows costs one partial count per task before the shuffle.  Top-k uses a bounded
per-partition heap (``orderBy().limit(k)``) and only the k survivors are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedledger.functions.timeparse import parse_feed_timestamp


def table_shape(df: DataFrame) -> DataFrame:
    """Row count, column count and column names in table order."""
    names = df.columns
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(names)).cast("int").alias("n_columns"),
        F.array(*[F.lit(n) for n in names]).cast(T.ArrayType(T.StringType())).alias("column_names"))


def value_counts(df: DataFrame, column: str, name: str, *, keep_null: bool) -> DataFrame:
    """Rows per distinct value (compared as is), most frequent first, then by value."""
    src = df if keep_null else df.where(F.col(column).isNotNull())
    return (src.groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col(name).asc_nulls_last()))


def tag_counts(df: DataFrame, tags: str = "tags") -> DataFrame:
    """Tag occurrences, case-sensitive, repeats within a list counted; NULL elements form
    a NULL tag row, NULL or empty lists add nothing."""
    return value_counts(df.select(F.explode(tags).alias("tag")), "tag", "tag", keep_null=True)


def publication_time(df: DataFrame, column: str = "publication_date") -> Column:
    """Parsed publication time; text that does not parse counts as NULL."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return parse_feed_timestamp(F.col(column))
    return F.col(column)


def postings_per_day(df: DataFrame) -> DataFrame:
    day = F.to_date(publication_time(df))
    return (df.select(day.alias("day")).where(F.col("day").isNotNull())
            .groupBy("day").agg(F.count(F.lit(1)).alias("n")).orderBy("day"))


def publication_range(df: DataFrame) -> DataFrame:
    ts = publication_time(df)
    return df.agg(F.min(ts).alias("earliest"), F.max(ts).alias("latest"))


def preview(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First n rows in an explicit order (a distributed top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)


def top_k(counts: DataFrame, value: str, k: int) -> DataFrame:
    """The k most frequent values, ties by value in code-point order (NULL last), ranked
    1..k.  The window only ever sees the k survivors."""
    order = [F.col("n").desc(), F.col(value).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), value, "n")
