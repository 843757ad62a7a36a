"""Data-quality jobs over the landed tables and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedledger.functions.digests import digest_of_null
from feedledger.operators.quality import check_unique
from feedledger.operators.validate import NULL_VARIANT_TYPES
from feedledger.plans.common import FeedTables
from feedledger.plans.marts_jobs import Warehouse


def check_unique_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse keys that must be unique, with every value that repeats.  The company
    dimension fails for companies seen with several logos."""
    wh = Warehouse(FeedTables(spark, tables_dir))
    checks = [
        ("jobs_current", wh.current, "job_id"),
        ("fct_job_postings", wh.fact_active, "fct_job_posting_key"),
        ("dim_company", wh.dim_company, "dim_company_key"),
        ("dim_location", wh.dim_location, "dim_location_key"),
    ]
    out = None
    for name, df, col in checks:
        part = check_unique(df, col).select(F.lit(name).alias("table_name"),
                                            F.col("value").cast("string").alias("value"), "n")
        out = part if out is None else out.unionByName(part)
    return out


def check_not_null_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without a posting id, per landed pull and in the legacy staging table."""
    t = FeedTables(spark, tables_dir)
    landed = (t.landed.where(F.col("id").isNull()).groupBy("pull_id")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("pull_id").cast("string").alias("source"), "n"))
    raw_id = F.try_variant_get(F.try_parse_json("raw_data"), "$.id", "variant")
    missing = raw_id.isNull() | F.schema_of_variant(raw_id).isin(*NULL_VARIANT_TYPES)
    staged = (t.staging.where(missing).agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit("staging_raw").alias("source"), "n").where(F.col("n") > 0))
    return landed.unionByName(staged)


def duplicate_ids_by_pull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids landed more than once in one pull: how many rows, and how many distinct rows
    (all columns but line number and snapshot date; NULL equals NULL)."""
    t = FeedTables(spark, tables_dir)
    content = [c for c in t.landed.columns if c not in ("line_no", "snapshot_date", "pull_id", "id")]
    return (t.landed.where(F.col("id").isNotNull()).groupBy("pull_id", "id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct(*content)).alias("n_distinct"))
            .where(F.col("n_rows") > 1))


def dim_company_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose dimension key maps to several rows because of several logos."""
    dim = Warehouse(FeedTables(spark, tables_dir)).dim_company
    return (dim.where(F.col("dim_company_key") != digest_of_null()).groupBy("company_name")
            .agg(F.count(F.lit(1)).alias("n_logos"),
                 F.array_sort(F.collect_list("company_logo")).alias("logos"))
            .where(F.col("n_logos") > 1))


def warehouse_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every warehouse invariant with its violation count; all should pass."""
    wh = Warehouse(FeedTables(spark, tables_dir))
    log, v, fl, fa = wh.log, wh.versions, wh.fact_lifecycle, wh.fact_active
    w = Window.partitionBy("job_id").orderBy("meta_version")
    checks = {
        "log_key_unique": log.groupBy("job_id", "meta_insert_date").count().where("count > 1"),
        "one_current_per_posting": v.groupBy("job_id").agg(F.sum("meta_is_current").alias("c")).where("c != 1"),
        "versions_consecutive": v.select("job_id", (F.col("meta_version") != F.row_number().over(w)).alias("bad"))
            .where("bad").select("job_id").distinct(),
        "flags_sum_to_one": fl.where(F.col("meta_is_new") + F.col("meta_is_updated") + F.col("meta_is_deleted") != 1),
        "fact_keys_resolve": fa.join(wh.dim_company.select("dim_company_key").distinct(), "dim_company_key", "left_anti")
            .unionByName(fa.join(wh.dim_location.select("dim_location_key").distinct(), "dim_location_key", "left_anti"))
            .select("job_id").distinct(),
        "current_not_deleted": wh.current.where(F.col("meta_is_deleted") == 1),
    }
    out = None
    for name, bad in checks.items():
        part = bad.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check_name"), "violations", (F.col("violations") == 0).alias("passed"))
        out = part if out is None else out.unionByName(part)
    return out


# The same checks in DuckDB SQL, an independent test of the jobs above.
NULL_IDS_SQL = """
SELECT CAST(pull_id AS VARCHAR) AS source, count(*) AS n FROM postings_landed
WHERE id IS NULL GROUP BY pull_id
UNION ALL
SELECT 'staging_raw' AS source, n FROM (
  SELECT count(*) AS n FROM staging_raw
  WHERE NOT coalesce(json_valid(raw_data), false)
     OR json_type(raw_data, '$.id') IS NULL OR json_type(raw_data, '$.id') = 'NULL'
) s WHERE n > 0
"""

DUPLICATE_IDS_SQL = """
SELECT pull_id, id, count(*) AS n_rows,
  count(DISTINCT row(title, category, job_type, url, company_name, company_logo, publication_date,
                     candidate_required_location, salary, description, tags)) AS n_distinct
FROM postings_landed WHERE id IS NOT NULL
GROUP BY pull_id, id HAVING count(*) > 1
"""
