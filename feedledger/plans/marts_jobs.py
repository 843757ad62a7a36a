"""Warehouse views and mart tables derived from the change log.

Views (jobs_current, jobs_versioning) are recomputed from the stored log on read; mart
tables are written to the mart layer folder and registered under their names."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedledger.operators import history, marts
from feedledger.plans.common import LOG_COLUMNS, FeedTables, replayed_log
from feedledger.sources import published

VERSION_COLUMNS = LOG_COLUMNS + [
    "meta_valid_from", "meta_valid_to", "meta_valid_until", "meta_is_current", "meta_version",
]


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a query under a name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(t: FeedTables, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Rebuild a table in its layer folder and register it under its name; later sessions
    open it there with ``sources.published.open_table``."""
    out = published.publish(df, f"{t.work_dir}/{layer}/{name}")
    out.createOrReplaceTempView(name)
    return out


class Warehouse:
    """The postings warehouse after every loaded pull; run_ts is the last pull's time."""

    def __init__(self, t: FeedTables, run_ts: dt.datetime | None = None, log: DataFrame | None = None):
        self.t = t
        self.run_ts = run_ts or t.loaded_pulls[-1].pulled_at
        self._log = log

    @cached_property
    def log(self) -> DataFrame:
        """The change log: given, or replayed from every loaded pull and written once to
        the job folder (the views and marts below all read that copy)."""
        if self._log is not None:
            log = self._log
        else:
            log = self.t.materialize("jobs_base", replayed_log(self.t, self.t.loaded_pulls))
        return publish_view(log.select(*LOG_COLUMNS), "jobs_base")

    @cached_property
    def current(self) -> DataFrame:
        return publish_view(history.current_state(self.log).select(*LOG_COLUMNS), "jobs_current")

    @cached_property
    def versions(self) -> DataFrame:
        return publish_view(history.scd2_versions(self.log).select(*VERSION_COLUMNS), "jobs_versioning")

    @cached_property
    def dim_company(self) -> DataFrame:
        return publish_table(self.t, marts.dim_company(self.versions, self.run_ts), "dm", "dim_company")

    @cached_property
    def dim_location(self) -> DataFrame:
        return publish_table(self.t, marts.dim_location(self.versions, self.run_ts), "dm", "dim_location")

    @cached_property
    def bridge(self) -> DataFrame:
        return publish_table(self.t, marts.bridge_tags(self.current, self.run_ts), "dm", "bridge_job_tags")

    @cached_property
    def fact_active(self) -> DataFrame:
        return publish_table(self.t, marts.fact_active(self.current), "dm", "fct_job_postings")

    @cached_property
    def fact_lifecycle(self) -> DataFrame:
        return publish_table(self.t, marts.fact_lifecycle(self.versions, self.run_ts), "dm",
                             "fct_job_postings_lifecycle")

    @cached_property
    def current_mart(self) -> DataFrame:
        return publish_table(self.t, self.current, "dm", "dwh_jobs_current")


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(FeedTables(spark, tables_dir))


def current_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state: each posting's newest log row unless it is a tombstone (view
    jobs_current).  No lookback applies, so aged postings stay current."""
    return _wh(spark, tables_dir).current


def publish_current_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state republished unchanged in the mart layer as dwh_jobs_current."""
    return _wh(spark, tables_dir).current_mart


def scd2_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history (view jobs_versioning): every log row with validity, flag, version."""
    return _wh(spark, tables_dir).versions


def dim_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company dimension: distinct (company, logo) pairs keyed by company, plus UNKNOWN."""
    return _wh(spark, tables_dir).dim_company


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location dimension: distinct whole location strings, plus UNKNOWN."""
    return _wh(spark, tables_dir).dim_location


def bridge_job_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag bridge: one lower-cased row per tag occurrence of each active posting."""
    return _wh(spark, tables_dir).bridge


def fact_active_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact of active postings with posting, company and location keys."""
    return _wh(spark, tables_dir).fact_active


def fact_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per posting ever logged with open days and its new/updated/deleted flag."""
    return _wh(spark, tables_dir).fact_lifecycle
