"""Operational jobs on a stored warehouse: catching up pulls that only landed as files,
the daily refresh, a schema change of the log and the incremental lifecycle refresh."""

from __future__ import annotations

import datetime as dt
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedledger.functions.timeparse import ts_lit
from feedledger.operators import history, marts
from feedledger.operators.validate import NULL_VARIANT_TYPES, dedupe_per_pull, type_records
from feedledger.plans.common import (
    LOG_COLUMNS, LOG_SCHEMA, FeedTables, append_pull, apply_to_store, log_store, stored_log,
)
from feedledger.plans.ingest_jobs import load_raw_staging
from feedledger.plans.marts_jobs import Warehouse, publish_table
from feedledger.sources.landed_files import file_records
from feedledger.sources.log_store import LogStore, StaleRunError
from feedledger.sources.tables import Pull, pulls_with_files


class EmptySnapshotError(RuntimeError):
    """A pull with no records would tombstone every active posting; refused by default."""


def file_snapshots(t: FeedTables, pulls: list[Pull], extra: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """(de-duplicated typed rows with meta_insert_date, keys listed only in rejected
    records) for pulls that landed as raw files."""
    ids = [p.pull_id for p in pulls]
    files = t.files.where(F.col("pull_id").isin(ids))
    v = type_records(file_records(files), carry=["pull_id", "file_name"], extra=extra)
    runs = F.broadcast(t.pulls.select("pull_id", F.col("pulled_at").alias("meta_insert_date")))
    typed = v.valid.withColumnRenamed("position", "line_no")
    snaps = dedupe_per_pull(typed).join(runs, "pull_id")
    listed = (v.rejects.where(F.col("id").isNotNull()).select("pull_id", F.col("id").alias("job_id"))
              .distinct().join(runs, "pull_id").select("meta_insert_date", "job_id"))
    return snaps, listed


def unloaded_pulls(t: FeedTables) -> list[Pull]:
    """Pulls that landed files but were never loaded, in order.  One older than the last
    loaded pull can no longer be applied and is an error, not skipped."""
    pulls = pulls_with_files(t.pulls, t.files, loaded=False)
    stale = [p.pull_id for p in pulls if p.pulled_at <= t.loaded_pulls[-1].pulled_at]
    if stale:
        raise StaleRunError(f"pulls {stale} were not loaded before a newer pull was")
    return pulls


def catch_up(t: FeedTables, store: LogStore, pulls: list[Pull], extra: dict | None = None,
             force: bool = False) -> DataFrame:
    """Apply pulls that landed only as files, in order, on top of the stored log.  A pull
    without a record would close every posting and is refused unless forced."""
    if not pulls:
        return store.read()
    snaps, listed = file_snapshots(t, pulls, extra)
    snaps = t.materialize(f"file_snapshots_{uuid.uuid4().hex[:6]}", snaps)
    listing = {r[0] for r in snaps.select("meta_insert_date").distinct().collect()}
    empty = [p.pull_id for p in pulls if p.pulled_at not in listing]
    if empty and not force:
        raise EmptySnapshotError(f"pulls {empty} have no records; pass force=True to apply them")
    return apply_to_store(t, store, pulls, snapshots=snaps, listed=listed)


def catch_up_unloaded_pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of the loaded pulls, then every unloaded pull applied in time order from its
    raw files, each run appended and marked complete."""
    t = FeedTables(spark, tables_dir)
    stored_log(t)
    store = log_store(t)
    return catch_up(t, store, unloaded_pulls(t)).select(*LOG_COLUMNS)


def refresh(t: FeedTables, store: LogStore, pull: Pull, snapshot: DataFrame, listed: DataFrame,
            force: bool = False) -> dict[str, DataFrame]:
    """The daily job for one pull: append its delta to the log, then rebuild current state,
    versions and every mart.  An empty snapshot is refused unless forced; a retried run
    appends nothing and rebuilds the same marts."""
    if store.pending([pull.pulled_at]):
        if not force and snapshot.limit(1).count() == 0:
            raise EmptySnapshotError(f"pull {pull.pull_id} has no records; pass force=True to apply it")
        append_pull(t, store, pull.pulled_at, snapshot, listed.select("job_id"))
    wh = Warehouse(t, run_ts=pull.pulled_at, log=store.read())
    return {
        "jobs_base": wh.log,
        "jobs_current": wh.current,
        "dwh_jobs_current": wh.current_mart,
        "jobs_versioning": wh.versions,
        "dim_company": wh.dim_company,
        "dim_location": wh.dim_location,
        "bridge_job_tags": wh.bridge,
        "fct_job_postings": wh.fact_active,
        "fct_job_postings_lifecycle": wh.fact_lifecycle,
    }


def refresh_warehouse(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    """Daily job for the newest pull, with every earlier pull already applied: append its
    delta to the log and rebuild all views and marts.  Returns each table's row count."""
    t = FeedTables(spark, tables_dir)
    stored_log(t)
    store = log_store(t)
    later = unloaded_pulls(t)
    newest = later[-1] if later else None
    if newest is None:
        raise ValueError("no pull newer than the loaded ones")
    catch_up(t, store, later[:-1], force=force)
    snaps, listed = file_snapshots(t, [newest])
    snapshot = t.store(snaps.select(*[c for c in LOG_COLUMNS if c not in ("meta_insert_date", "meta_is_deleted")]), "daily_snapshot")
    tables = refresh(t, store, newest, snapshot, listed, force=force)
    rows = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def run_daily(spark: SparkSession, tables_dir: str, warehouse: str, pull: Pull) -> dict[str, DataFrame]:
    """One morning's job on the stored ``warehouse``, of which it knows only the folder: the
    pull's records replace the staging table, its delta is appended to the log, views and
    marts are refreshed.  An empty pull is refused before anything changes."""
    t = FeedTables(spark, tables_dir, work=warehouse)
    snaps, listed = file_snapshots(t, [pull])
    snapshot = t.materialize("daily_snapshot", snaps.select(*[c for c in LOG_COLUMNS if c not in ("meta_insert_date", "meta_is_deleted")]))
    if snapshot.isEmpty():
        raise EmptySnapshotError(f"pull {pull.pull_id} has no valid record")
    staged = load_raw_staging(spark, tables_dir, pull.pull_id, warehouse=warehouse)
    return {"jobs_raw": staged, **refresh(t, log_store(t), pull, snapshot, listed)}


def daily_warehouse_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job for every unloaded pull in turn, each on the tables that the one before
    left; returns the row counts of all tables after each run."""
    t = FeedTables(spark, tables_dir)
    stored_log(t)
    counts = []
    for pull in unloaded_pulls(t):
        try:
            tables = run_daily(spark, tables_dir, t.work_dir, pull)
        except EmptySnapshotError as refused:
            warnings.warn(str(refused))
            continue
        counts += [(pull.pull_id, name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, "pull_id bigint, table_name string, row_count bigint")


def source_ref_text(record) -> F.Column:
    """The record's source_ref value as JSON text (NULL when absent or JSON null)."""
    v = F.try_variant_get(record, "$.source_ref", "variant")
    return F.when(v.isNotNull() & ~F.schema_of_variant(v).isin(*NULL_VARIANT_TYPES), F.to_json(v))


def log_schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add a payload column (source_ref) to the log mid-history: earlier rows are not
    rewritten and read NULL, the column is not part of the content digest, so it creates
    no new versions; tombstones copy their state row's value."""
    t = FeedTables(spark, tables_dir)
    stored_log(t)
    wider = T.StructType(LOG_SCHEMA.fields + [T.StructField("source_ref", T.StringType(), True)])
    store = LogStore(spark, log_store(t).root, wider, cluster_by=t.spec.event_time)
    log = catch_up(t, store, unloaded_pulls(t), extra={"source_ref": source_ref_text(F.col("record"))})
    return log.select(*LOG_COLUMNS, "source_ref")


def incremental_lifecycle(fact: DataFrame, log: DataFrame, changed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Refresh the lifecycle fact after new log rows: re-derive only postings with new rows
    (from their whole history), and for the rest only move the open days and the fact's
    load time to the new run."""
    keys = changed.select("job_id").distinct()
    redo = marts.fact_lifecycle(history.scd2_versions(log.join(keys, "job_id", "left_semi")), run_ts)
    keep = fact.join(keys, "job_id", "left_anti").select(*fact.columns)
    moved = keep.withColumns({
        "job_open_days": F.when(F.col("meta_is_deleted") == 0,
                                F.datediff(F.lit(run_ts.date()), F.to_date("publication_date"))
                                ).otherwise(F.col("job_open_days")).cast("int"),
        "meta_insert_date_fct": ts_lit(run_ts),
    })
    return moved.unionByName(redo.select(*fact.columns)).select(*fact.columns)


def incremental_marts_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lifecycle fact after the catch-up runs, refreshed incrementally from the fact
    of the loaded pulls; equal to a rebuild from scratch."""
    t = FeedTables(spark, tables_dir)
    base_log = stored_log(t)
    first = Warehouse(t, run_ts=t.loaded_pulls[-1].pulled_at, log=base_log)
    fact0 = publish_table(t, first.fact_lifecycle, "dm", "fct_job_postings_lifecycle")
    later = unloaded_pulls(t)
    store = log_store(t)
    log = catch_up(t, store, later)
    if not later:
        return fact0
    run_ts = later[-1].pulled_at
    changed = log.where(F.col("meta_insert_date") > ts_lit(t.loaded_pulls[-1].pulled_at))
    return publish_table(t, incremental_lifecycle(fact0, log, changed, run_ts), "dm", "fct_job_postings_lifecycle")
