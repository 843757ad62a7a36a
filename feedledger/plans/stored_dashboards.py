"""Dashboards of a stored warehouse, computed by sessions that know only its folder."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.operators import marts
from feedledger.plans.common import LOG_COLUMNS, LOG_SCHEMA, FeedTables, stored_log
from feedledger.plans.daily_jobs import EmptySnapshotError, run_daily, unloaded_pulls
from feedledger.sources import warehouse
from feedledger.sources.log_store import LogStore

_COLUMNS = ", ".join(LOG_COLUMNS)

#: Newest row of each posting unless it is a tombstone.
CURRENT_VIEW = f"""
SELECT {_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY meta_insert_date DESC) AS newest FROM jobs_base
) WHERE newest = 1 AND meta_is_deleted = 0
"""

#: Every log row with its validity, current flag and version number.
VERSIONS_VIEW = f"""
SELECT {_COLUMNS}, meta_insert_date AS meta_valid_from,
       coalesce(next_date - INTERVAL 1 DAY, TIMESTAMP_NTZ '2999-12-31 23:59:59.999') AS meta_valid_to,
       next_date AS meta_valid_until, CAST(next_date IS NULL AS INT) AS meta_is_current, meta_version
FROM (
  SELECT *, lead(meta_insert_date) OVER (PARTITION BY job_id ORDER BY meta_insert_date) AS next_date,
         row_number() OVER (PARTITION BY job_id ORDER BY meta_insert_date) AS meta_version
  FROM jobs_base
)
"""

VIEWS = {"dwh_jobs_current": CURRENT_VIEW, "jobs_current": CURRENT_VIEW, "jobs_versioning": VERSIONS_VIEW}


def define_views(spark: SparkSession, folder: str) -> None:
    for name, sql in VIEWS.items():
        warehouse.define_view(spark, folder, name, sql)


def morning_dashboards(spark: SparkSession, folder: str) -> DataFrame:
    """(metric, day, value) of the warehouse in ``folder`` as its newest run left it: postings new,
    updated and deleted by day, mean open days, postings per publication day, open postings.
    Nothing is replayed; only the columns that the metrics need are read."""
    warehouse.open_names(spark, folder, LOG_SCHEMA)
    run_ts = LogStore(spark, f"{folder}/{warehouse.LOG}", LOG_SCHEMA).completed_runs()[-1]
    fact = marts.fact_lifecycle(spark.table("jobs_versioning"), run_ts)
    flags = F.explode(F.create_map(*(x for name in ("new", "updated", "deleted") for x in (F.lit(name), F.col(f"meta_is_{name}")))))
    by_day = (fact.select(F.to_date("meta_insert_date_dwh").alias("day"), flags.alias("metric", "flag"))
              .groupBy("metric", "day").agg(F.sum("flag").cast("double").alias("value")))
    days = F.count_distinct(F.to_date("publication_date"))
    kpis = fact.agg(F.avg("job_open_days").alias("avg_open_days"), (F.count("*") / days).alias("postings_per_day"))
    overall = kpis.select(F.explode(F.create_map(F.lit("avg_open_days"), "avg_open_days", F.lit("postings_per_day"), "postings_per_day")).alias("metric", "value"))
    current = spark.table("jobs_current").agg(F.count("*").cast("double").alias("value")).select(F.lit("open_postings").alias("metric"), "value")
    return by_day.unionByName(overall.unionByName(current).withColumn("day", F.lit(None).cast("date")))


def dashboards_from_stored_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboards after the loaded pulls and after each later daily run, every time in a new
    session that opens the stored warehouse by its names.  A refused run gives no rows."""
    t = FeedTables(spark, tables_dir)
    stored_log(t)
    define_views(spark, t.work_dir)
    pulls = [t.loaded_pulls[-1], *unloaded_pulls(t)]
    rows = []
    for pull in pulls:
        if pull is not pulls[0]:
            try:
                run_daily(spark, tables_dir, t.work_dir, pull)
            except EmptySnapshotError as refused:
                warnings.warn(str(refused))
                continue
        # a few rows a day of the feed
        rows += [(pull.pull_id, r.metric, r.day, r.value) for r in morning_dashboards(spark.newSession(), t.work_dir).collect()]
    return spark.createDataFrame(rows, "pull_id bigint, metric string, day date, value double")
