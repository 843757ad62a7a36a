"""Building small typed snapshots for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedledger.functions.timeparse import ts_lit
from feedledger.operators.validate import add_digests
from feedledger.plans.common import LOG_COLUMNS, LOG_SCHEMA

PAYLOAD_SCHEMA = (
    "job_id bigint, title string, category string, job_type string, url string, company string, "
    "company_logo string, publication_date timestamp_ntz, candidate_location string, salary string, "
    "description string, tags array<string>"
)

# A made-up posting; test cases vary single fields of it.
BASE = dict(
    title="Data Engineer", category="Data", job_type="full_time", url="https://jobs.example/1",
    company="Acme", company_logo="a.png", publication_date=dt.datetime(2025, 4, 1, 23, 30),
    candidate_location="USA, Canada", salary="$90,000", description="<p>Build pipelines</p>",
    tags=["SQL", "Spark"],
)

ORDER = ["job_id", "title", "category", "job_type", "url", "company", "company_logo",
         "publication_date", "candidate_location", "salary", "description", "tags"]


def posting(job_id: int, **changes) -> tuple:
    row = dict(BASE, job_id=job_id)
    row.update(changes)
    return tuple(row[c] for c in ORDER)


def snapshot(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Typed snapshot rows with their digests."""
    return add_digests(spark.createDataFrame(rows, PAYLOAD_SCHEMA))


def empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LOG_SCHEMA)


def as_set(df: DataFrame, cols: list[str] | None = None) -> set:
    cols = cols or df.columns
    out = set()
    for r in df.select(*cols).collect():
        out.add(tuple(tuple(v) if isinstance(v, list) else v for v in r))
    return out


def stamp(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return df.withColumn("meta_insert_date", ts_lit(run_ts))


def log_rows(df: DataFrame) -> DataFrame:
    return df.select(*LOG_COLUMNS)
