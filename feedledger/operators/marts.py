"""Star schema over the change log: company and location dimensions, the tag bridge, the
fact of active postings and the lifecycle fact.

Facts compute their dimension keys from their own attributes (a digest of the value), so
no lookup join is needed to build them; a NULL attribute gets the digest of NULL, which is
also the key of each dimension's UNKNOWN member.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedledger.functions.digests import key_digest
from feedledger.functions.timeparse import ts_lit

UNKNOWN = "UNKNOWN"

FACT_COLUMNS = [
    "fct_job_posting_key", "dim_company_key", "dim_location_key", "job_id", "title",
    "category", "url", "job_type", "publication_date", "salary", "tags",
]


def _ts(run_ts: dt.datetime):
    return ts_lit(run_ts)


def dim_company(versions: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Distinct (company, logo) pairs over all history, keyed by company only, plus UNKNOWN.

    A company seen with two logos keeps two rows under one key; joins that must not
    multiply facts reduce the dimension to distinct (key, name) first."""
    members = (
        versions.where(F.col("company").isNotNull())
        .select(F.col("company").alias("company_name"), "company_logo").distinct()
        .select(key_digest(F.col("company_name")).alias("dim_company_key"), "company_name", "company_logo")
    )
    unknown = members.sparkSession.range(1).select(
        key_digest(F.lit(None).cast("string")).alias("dim_company_key"),
        F.lit(UNKNOWN).alias("company_name"), F.lit(UNKNOWN).alias("company_logo"))
    return members.unionByName(unknown).withColumn("meta_insert_date", _ts(run_ts))


def dim_location(versions: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Distinct whole location strings over all history (not split on commas), plus UNKNOWN."""
    members = (
        versions.where(F.col("candidate_location").isNotNull())
        .select(F.col("candidate_location").alias("location_name")).distinct()
        .select(key_digest(F.col("location_name")).alias("dim_location_key"), "location_name")
    )
    unknown = members.sparkSession.range(1).select(
        key_digest(F.lit(None).cast("string")).alias("dim_location_key"),
        F.lit(UNKNOWN).alias("location_name"))
    return members.unionByName(unknown).withColumn("meta_insert_date", _ts(run_ts))


def bridge_tags(current: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One lower-cased row per tag occurrence of each active posting: repeats stay, nothing
    is trimmed, a NULL or empty list gives no row."""
    return current.select(
        F.col("meta_business_key_hash").alias("fct_job_posting_key"), "job_id",
        F.explode("tags").alias("tag"),
    ).select("fct_job_posting_key", "job_id", F.lower("tag").alias("tag"),
             _ts(run_ts).alias("meta_insert_date"))


def _keys(df: DataFrame) -> list:
    return [
        key_digest(F.col("job_id"), T.LongType()).alias("fct_job_posting_key"),
        key_digest(F.col("company")).alias("dim_company_key"),
        key_digest(F.col("candidate_location")).alias("dim_location_key"),
    ]


def fact_active(current: DataFrame) -> DataFrame:
    """Active postings with posting, company and location keys; description and logo are
    left out.  meta_insert_date is the version's load time."""
    return current.select(*_keys(current), "job_id", "title", "category", "url", "job_type",
                          "publication_date", "salary", "tags", "meta_insert_date")


def open_days(run_ts: dt.datetime) -> F.Column:
    """Calendar days from publication to the run if active, or to the tombstone's load
    time if deleted; not clamped at zero."""
    end = F.when(F.col("meta_is_deleted") == 0, _ts(run_ts)).otherwise(F.col("meta_insert_date"))
    return F.datediff(F.to_date(end), F.to_date("publication_date"))


def fact_lifecycle(versions: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every posting ever logged, in its latest state, with open days and exactly one of
    new (never changed), updated (a later version, re-listings included) or deleted."""
    cur = versions.where(F.col("meta_is_current") == 1)
    active = F.col("meta_is_deleted") == 0
    return cur.select(
        *_keys(cur), "job_id", "title", "category", "url", "job_type", "publication_date",
        "salary", "tags",
        F.lit(1).alias("meta_row"),
        open_days(run_ts).cast("int").alias("job_open_days"),
        F.col("meta_is_deleted").cast("int").alias("meta_is_deleted"),
        (active & (F.col("meta_version") > 1)).cast("int").alias("meta_is_updated"),
        (active & (F.col("meta_version") == 1)).cast("int").alias("meta_is_new"),
        F.col("meta_insert_date").alias("meta_insert_date_dwh"),
        _ts(run_ts).alias("meta_insert_date_fct"),
    )
