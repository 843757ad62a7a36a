"""Jobs over the change log: replay, one pull's delta and its parts, per-pull counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.operators import history
from feedledger.plans.common import (
    LOG_COLUMNS, RUNS_PER_COMMIT, FeedTables, apply_to_store, replayed_log, stored_log,
)
from feedledger.sources.log_store import LogStore
from feedledger.sources.tables import Pull


def replay_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the change log by applying every loaded pull in time order to an empty log.

    Pulls without landed rows (a failed attempt) are skipped; a partial pull is applied as
    it is, so the postings it missed get tombstones.  The log is written one folder per run,
    each run marked complete, and read back."""
    return stored_log(FeedTables(spark, tables_dir)).select(*LOG_COLUMNS)


def _history_before(t: FeedTables, pull: Pull) -> DataFrame:
    return replayed_log(t, [p for p in t.loaded_pulls if p.pulled_at < pull.pulled_at])


def _partial_pull(t: FeedTables) -> Pull:
    partial = {r.pull_id for r in t.pulls.where(F.col("status") == "partial").select("pull_id").collect()}
    for p in t.loaded_pulls:
        if p.pull_id in partial:
            return p
    return t.loaded_pulls[-1]


def pull_delta(t: FeedTables, pull: Pull) -> DataFrame:
    """Rows the pull appends to the log built from the loaded pulls before it."""
    listed = t.listed_of([pull]).select("job_id")
    return history.snapshot_delta(t.snapshot_rows(pull), _history_before(t, pull), pull.pulled_at,
                                  t.spec, listed_keys=listed).select(*LOG_COLUMNS)


def snapshot_delta(spark: SparkSession, tables_dir: str, pull_id: int | None = None) -> DataFrame:
    """New versions and tombstones one pull (default the last loaded) appends."""
    t = FeedTables(spark, tables_dir)
    return pull_delta(t, t.pull(pull_id))


def new_or_changed_for_pull(spark: SparkSession, tables_dir: str, pull_id: int | None = None) -> DataFrame:
    """Postings of a pull that are new or whose content changed against the comparison
    state (a logo-only change or a new spelling of the same date is no change)."""
    return snapshot_delta(spark, tables_dir, pull_id).where(F.col("meta_is_deleted") == 0)


def tombstones_for_pull(spark: SparkSession, tables_dir: str, pull_id: int | None = None) -> DataFrame:
    """Active postings a pull (default the partial pull) no longer lists, as tombstones."""
    t = FeedTables(spark, tables_dir)
    pull = t.pull(pull_id) if pull_id is not None else _partial_pull(t)
    return pull_delta(t, pull).where(F.col("meta_is_deleted") == 1)


def comparison_state(spark: SparkSession, tables_dir: str, pull_id: int | None = None) -> DataFrame:
    """The in-window active state a pull (default the last loaded) is compared against."""
    t = FeedTables(spark, tables_dir)
    pull = t.pull(pull_id)
    return history.comparison_state(_history_before(t, pull), pull.pulled_at, t.spec).select(*LOG_COLUMNS)


def delta_counts_by_pull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions and tombstones each applied pull appended (zero shown as 0)."""
    t = FeedTables(spark, tables_dir)
    log = stored_log(t)
    counts = log.groupBy("meta_insert_date").agg(
        F.sum(1 - F.col("meta_is_deleted")).alias("versions"),
        F.sum("meta_is_deleted").alias("tombstones"))
    runs = t.spark.createDataFrame([(p.pull_id, p.pulled_at) for p in t.loaded_pulls],
                                   "pull_id bigint, pulled_at timestamp_ntz")
    return (runs.join(counts, runs.pulled_at == counts.meta_insert_date, "left")
            .select("pull_id", "pulled_at",
                    F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
                    F.coalesce("tombstones", F.lit(0)).cast("bigint").alias("tombstones")))


def resume_replay(t: FeedTables, store: LogStore) -> DataFrame:
    """Finish a replay that stopped part-way: completed runs are kept, rows of a run that
    never completed are ignored, and the remaining loaded pulls are applied in order."""
    return apply_to_store(t, store, t.loaded_pulls, runs_per_commit=RUNS_PER_COMMIT).select(*LOG_COLUMNS)
