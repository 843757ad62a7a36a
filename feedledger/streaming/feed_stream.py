"""Streaming change detection: pulls are applied to the change log as they complete.

Landed posting rows stream into a staging area (one folder per micro-batch).  Pull
markers stream separately; a pull is applied only once it is marked loaded and its rows
are staged, whole and in run-time order, through the log store - which skips runs that
already completed, so a restarted stream never applies a pull twice.  Every applied row
is also written to a change feed with its kind (new, updated, deleted), which a
checkpointed streaming aggregation turns into daily counts.
"""

from __future__ import annotations

import warnings
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.functions.timeparse import ts_lits
from feedledger.operators.validate import dedupe_per_pull, type_landed_postings
from feedledger.plans.common import LOG_COLUMNS, LOG_SCHEMA, FeedTables, apply_to_store
from feedledger.sources import fs
from feedledger.sources.log_store import LogStore, run_id
from feedledger.sources.tables import Pull
from feedledger.streaming.sources import run_until_caught_up, table_stream

CHANGE_SCHEMA = "job_id bigint, meta_insert_date timestamp_ntz, kind string"
COUNTS_SCHEMA = "day date, new bigint, updated bigint, deleted bigint"


class FeedStream:
    """Folders of one streaming deployment under ``root``."""

    def __init__(self, t: FeedTables, root: str):
        self.t = t
        self.spark = t.spark
        self.root = root.rstrip("/")
        self.store = LogStore(self.spark, f"{self.root}/jobs_base", LOG_SCHEMA, cluster_by=t.spec.event_time)

    # -- staging of landed rows -------------------------------------------
    def _stage_rows(self, batch: DataFrame, batch_id: int) -> None:
        """Stage a micro-batch of landed rows, one folder per pull inside the batch's own
        folder (a replayed batch overwrites itself; reading a pull lists only its folders)."""
        batch.write.mode("overwrite").partitionBy("pull_id").parquet(f"{self.root}/landed/batch={batch_id}")

    def staged(self) -> DataFrame:
        schema = self.t.landed.schema
        if not fs.list_names(self.spark, f"{self.root}/landed"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.root}/landed").select(
            *[F.col(f.name).cast(f.dataType) for f in schema.fields])

    # -- applying complete pulls ------------------------------------------
    def _mark_ready(self, batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("loaded")).select("pull_id", "snapshot_date", "pulled_at", (F.col("status") == "failed").alias("failed")).write.mode(
            "overwrite").parquet(f"{self.root}/ready/batch={batch_id}")

    def ready_pulls(self) -> dict[Pull, bool]:
        """Marked pulls that the log has not completed, in order, and whether each one failed."""
        if not fs.list_names(self.spark, f"{self.root}/ready"):
            return {}
        rows = (self.spark.read.schema("pull_id bigint, snapshot_date date, pulled_at timestamp_ntz, failed boolean")
                .parquet(f"{self.root}/ready").select("pull_id", "snapshot_date", "pulled_at", "failed").distinct().orderBy("pulled_at").collect())
        done = set(self.store.completed_runs())
        return {Pull(*r[:3]): bool(r.failed) for r in rows if r.pulled_at not in done}

    def apply(self, ready: dict[Pull, bool]) -> None:
        """Apply the pulls in order, up to the first one without staged rows: it and all newer
        ones wait for the rows.  Failed pulls may have none and hold nothing back.  A pull that was marked only after a newer one had been applied
        is reported once and left out."""
        done = self.store.completed_runs()
        rows = self.staged().where(F.col("pull_id").isin([p.pull_id for p in ready]))
        listed = {r.pull_id for r in rows.select("pull_id").distinct().collect()}
        due = [p for p, failed in ready.items() if p.pull_id in listed or not failed]
        late = [p for p in due if done and p.pulled_at < done[-1]]
        self._report_late(late)
        pulls = list(takewhile(lambda p: p.pull_id in listed, (p for p in due if p not in late)))
        if pulls:
            typed = type_landed_postings(rows)
            runs = F.broadcast(self.spark.createDataFrame([(p.pull_id, p.pulled_at) for p in pulls],
                                                          "pull_id bigint, meta_insert_date timestamp_ntz"))
            snaps = dedupe_per_pull(typed.valid).join(runs, "pull_id")
            rejected = (typed.rejects.where(F.col("id").isNotNull()).select("pull_id", F.col("id").alias("job_id"))
                        .distinct().join(runs, "pull_id").select("meta_insert_date", "job_id"))
            apply_to_store(self.t, self.store, pulls, snapshots=snaps, listed=rejected)

    def _report_late(self, pulls: list[Pull]) -> None:
        known = fs.list_names(self.spark, f"{self.root}/late_pulls")
        for p in pulls:
            if str(p.pull_id) not in known:
                warnings.warn(f"pull {p.pull_id} was marked after a newer pull had been applied; it is left out")
                fs.write_text(self.spark, f"{self.root}/late_pulls/{p.pull_id}", str(p.pulled_at))

    def write_changes(self) -> None:
        """Change feed of every completed run that has none yet, also of runs applied before a
        stop: new (first row of a key), updated or deleted; one folder per run."""
        written = fs.list_names(self.spark, f"{self.root}/changes")
        runs = [r for r in self.store.runs_with_rows() if f"run={run_id(r)}" not in written]
        if not runs:
            return
        log = self.store.read().select("job_id", "meta_insert_date", "meta_is_deleted")
        added = log.where(F.col("meta_insert_date").isin(ts_lits(runs)))
        first = (log.join(added.select("job_id").distinct(), "job_id", "left_semi")
                 .groupBy("job_id").agg(F.min("meta_insert_date").alias("first_seen")))
        kind = (F.when(F.col("meta_is_deleted") == 1, "deleted")
                .when(F.col("meta_insert_date") == F.col("first_seen"), "new").otherwise("updated"))
        (added.join(first, "job_id").select("job_id", "meta_insert_date", kind.alias("kind"),
                                            F.date_format("meta_insert_date", "yyyyMMddHHmmssSSSSSS").alias("run"))
         .write.mode("overwrite").partitionBy("run").option("partitionOverwriteMode", "dynamic").parquet(f"{self.root}/changes"))

    # -- running ------------------------------------------------------------
    def run(self, folder: str) -> DataFrame:
        """Markers are read before rows: a marker follows its pull's last row, so every pull
        marked by then is staged whole once the rows are read."""
        run_until_caught_up(
            table_stream(self.spark, folder, "feed_pulls").writeStream
            .option("checkpointLocation", f"{self.root}/_checkpoints/pulls")
            .foreachBatch(self._mark_ready))
        pulls = self.ready_pulls()
        run_until_caught_up(
            table_stream(self.spark, folder, "postings_landed").writeStream
            .option("checkpointLocation", f"{self.root}/_checkpoints/landed")
            .foreachBatch(self._stage_rows))
        self.apply(pulls)
        self.write_changes()
        return self.store.read().select(*LOG_COLUMNS)

    def daily_counts(self) -> DataFrame:
        """Checkpointed streaming aggregation of the change feed into per-day counts; no rows
        before the first pull has been applied."""
        if not fs.exists(self.spark, f"{self.root}/changes"):
            return self.spark.createDataFrame([], COUNTS_SCHEMA)
        changes = (self.spark.readStream.format("parquet").schema(CHANGE_SCHEMA + ", run string")
                   .load(f"{self.root}/changes"))
        counts = changes.groupBy(F.to_date("meta_insert_date").alias("day")).agg(
            F.sum((F.col("kind") == "new").cast("bigint")).alias("new"),
            F.sum((F.col("kind") == "updated").cast("bigint")).alias("updated"),
            F.sum((F.col("kind") == "deleted").cast("bigint")).alias("deleted"))
        target = f"{self.root}/changes_by_day"

        def publish(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(target)

        run_until_caught_up(counts.writeStream.outputMode("complete")
                            .option("checkpointLocation", f"{self.root}/_checkpoints/changes_by_day")
                            .foreachBatch(publish))
        return self.spark.read.parquet(target)


def stream_snapshot_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log built by streaming pulls and their rows; equal to the batch replay."""
    t = FeedTables(spark, tables_dir)
    return FeedStream(t, f"{t.work_dir}/stream").run(tables_dir)


def stream_changes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new, updated and deleted counts kept up to date as pulls stream into the log."""
    t = FeedTables(spark, tables_dir)
    s = FeedStream(t, f"{t.work_dir}/stream")
    s.run(tables_dir)
    return s.daily_counts()
