"""Approximate summaries with bounded error: sketches instead of exact distinct counts
and sorts, so the cost stays linear and the state per group stays small."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedledger.functions.salary import salary_estimate
from feedledger.plans.common import FeedTables
from feedledger.plans.marts_jobs import Warehouse

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_companies_by_pull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct employers per landed pull."""
    t = FeedTables(spark, tables_dir)
    return t.landed.groupBy("pull_id").agg(
        F.approx_count_distinct("company_name", DISTINCT_RSD).alias("n_companies"))


def approx_open_days_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days postings stay open."""
    f = Warehouse(FeedTables(spark, tables_dir)).fact_lifecycle
    ps = [0.5, 0.9, 0.99]
    q = f.agg(F.percentile_approx("job_open_days", ps, QUANTILE_ACCURACY).alias("q"))
    return q.select(F.posexplode("q").alias("i", "open_days")).select(
        F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("p"),
        F.col("open_days").cast("int").alias("open_days"))


def approx_salary_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the salary estimate per category over all landed rows."""
    t = FeedTables(spark, tables_dir)
    est = t.landed.select("category", salary_estimate(F.col("salary")).alias("e")).where(F.col("e").isNotNull())
    q = est.groupBy("category").agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx("e", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"))
    return q.select("category", "n", *[F.col("q")[i].cast("bigint").alias(n)
                                       for i, n in enumerate(["q25", "q50", "q75"])])


def approx_top_tags_by_pull(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent lower-cased tags of each landed pull.

    Counts are partial-aggregated per (pull, tag) before the shuffle, and the per-pull
    ranking keeps only k rows per pull in each task (a group limit), so a very large pull
    never has to be sorted whole."""
    t = FeedTables(spark, tables_dir)
    tags = t.landed.select("pull_id", F.explode("tags").alias("tag")).where(F.col("tag").isNotNull())
    counts = tags.groupBy("pull_id", F.lower("tag").alias("tag")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("pull_id").orderBy(F.col("n").desc(), F.col("tag"))
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")
