"""Shared inputs of the postings jobs: the pull schedule, typed and de-duplicated
snapshots, the replayed change log and the warehouse folders."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedledger.functions.timeparse import ts_lits
from feedledger.operators.history import compacted, decide, snapshot_delta, with_payload
from feedledger.operators.late import likely
from feedledger.operators.validate import Validated, dedupe_per_pull, type_landed_postings
from feedledger.sources import fs, published
from feedledger.sources.log_store import LogStore, run_id
from feedledger.sources.tables import Pull, pull_schedule, read_table
from feedledger.spec import POSTINGS, FeedSpec

LOG_SCHEMA = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("job_type", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("company_logo", T.StringType()),
    T.StructField("publication_date", T.TimestampNTZType()),
    T.StructField("candidate_location", T.StringType()),
    T.StructField("salary", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("meta_insert_date", T.TimestampNTZType()),
    T.StructField("meta_hash", T.StringType()),
    T.StructField("meta_business_key_hash", T.StringType()),
    T.StructField("meta_is_deleted", T.IntegerType()),
])

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


@dataclass
class FeedTables:
    """The feed's tables in one folder, and the derived inputs most jobs share."""

    spark: SparkSession
    folder: str
    spec: FeedSpec = POSTINGS
    work: str | None = None
    _materialized: dict = field(default_factory=dict)

    @cached_property
    def pulls(self) -> DataFrame:
        return read_table(self.spark, self.folder, "feed_pulls")

    @cached_property
    def landed(self) -> DataFrame:
        return read_table(self.spark, self.folder, "postings_landed")

    @cached_property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.folder, "feed_files")

    @cached_property
    def staging(self) -> DataFrame:
        return read_table(self.spark, self.folder, "staging_raw")

    @cached_property
    def work_dir(self) -> str:
        return self.work or fs.fresh_folder(self.spark, "job")

    @cached_property
    def loaded_pulls(self) -> list[Pull]:
        """Loaded pulls with at least one landed row, in run-time order."""
        return pull_schedule(self.pulls, self.landed, loaded=True)

    def pull(self, pull_id: int | None = None, default: str = "last") -> Pull:
        pulls = self.loaded_pulls
        if pull_id is None:
            return pulls[-1] if default == "last" else pulls[0]
        for p in pulls:
            if p.pull_id == pull_id:
                return p
        raise ValueError(f"pull {pull_id} is not a loaded pull with rows")

    @cached_property
    def typed(self) -> Validated:
        return type_landed_postings(self.landed)

    def materialize(self, name: str, df: DataFrame) -> DataFrame:
        """Write once to the job's work folder and read back: cuts lineage, survives the
        loss of executors and lets later readers prune columns.  Each attempt has a folder of
        its own, so a new process can go on in the work folder of a stopped one."""
        if name not in self._materialized:
            self._materialized[name] = self.store(df, name)
        return self._materialized[name]

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """As ``materialize``, but anew each time."""
        path = f"{self.work_dir}/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _runs(self) -> DataFrame:
        """pull_id -> run time; one row per pull of the schedule, small by construction."""
        return F.broadcast(self.pulls.select("pull_id", F.col("pulled_at").alias("meta_insert_date")))

    def _rows_of(self, pulls: list[Pull]) -> DataFrame:
        """Landed rows of some pulls; the filter reaches the scan."""
        return self.landed.where(F.col("pull_id").isin([p.pull_id for p in pulls]))

    def snapshots_of(self, pulls: list[Pull]) -> DataFrame:
        """One typed row per (pull, posting) of the pulls, with the pull's run time as
        meta_insert_date; written once per job and set of pulls."""
        ids = ",".join(str(i) for i in sorted(p.pull_id for p in pulls))
        rows = dedupe_per_pull(type_landed_postings(self._rows_of(pulls)).valid).join(self._runs(), "pull_id")
        return self.materialize("snapshots-" + hashlib.sha1(ids.encode()).hexdigest()[:16], rows)

    def digests_of(self, pulls: list[Pull]) -> DataFrame:
        """As ``snapshots_of``, but only what change detection compares: run time, posting,
        publication date and digest.  No text leaves the task that reads it.  Of repeats in a
        pull the greatest digest counts, as in ``dedupe_per_pull``."""
        ids = ",".join(str(i) for i in sorted(p.pull_id for p in pulls))
        best = F.max(F.struct("meta_hash", "publication_date")).alias("best")
        rows = (type_landed_postings(self._rows_of(pulls)).valid.groupBy("pull_id", "job_id").agg(best)
                .join(self._runs(), "pull_id").select("meta_insert_date", "job_id", "best.publication_date", "best.meta_hash"))
        return self.materialize("digests-" + hashlib.sha1(ids.encode()).hexdigest()[:16], rows)

    def rows_for(self, decided: DataFrame, pulls: list[Pull]) -> DataFrame:
        """The typed rows of the pulls that ``decided`` copies, one per pull and posting."""
        runs = self._runs().withColumnRenamed("meta_insert_date", "source_date")
        wanted = decided.join(runs, "source_date").select("pull_id", F.col("job_id").alias("id"))
        found = likely(self._rows_of(pulls), wanted, ["pull_id", "id"])
        return dedupe_per_pull(type_landed_postings(found).valid).join(self._runs(), "pull_id")

    def listed_of(self, pulls: list[Pull]) -> DataFrame:
        """(meta_insert_date, job_id) of ids listed only in rows that failed validation."""
        return (type_landed_postings(self._rows_of(pulls)).rejects.where(F.col("id").isNotNull())
                .select("pull_id", F.col("id").alias("job_id")).distinct().join(self._runs(), "pull_id")
                .select("meta_insert_date", "job_id"))

    def snapshot_rows(self, pull: Pull) -> DataFrame:
        """The pull's de-duplicated typed rows (payload columns and digests)."""
        return self.snapshots_of([pull]).select(*[c for c in LOG_COLUMNS if c not in ("meta_insert_date", "meta_is_deleted")])


def replayed_log(t: FeedTables, pulls: list[Pull]) -> DataFrame:
    """The change log after applying ``pulls`` in order to an empty log (not stored)."""
    if not pulls:
        return t.spark.createDataFrame([], LOG_SCHEMA)
    decided = t.store(decide(t.digests_of(pulls), [p.pulled_at for p in pulls], listed_keys=t.listed_of(pulls), spec=t.spec), "decided")
    return with_payload(decided, t.rows_for(decided, pulls), spec=t.spec).select(*LOG_COLUMNS)


def log_store(t: FeedTables, name: str = "dwh/jobs_base", schema: T.StructType = LOG_SCHEMA) -> LogStore:
    return LogStore(t.spark, f"{t.work_dir}/{name}", schema, cluster_by=t.spec.event_time)


def apply_to_store(t: FeedTables, store: LogStore, pulls: list[Pull], snapshots: DataFrame | None = None,
                   listed: DataFrame | None = None, runs_per_commit: int | None = None) -> DataFrame:
    """Apply the pulls the store has not completed, in order; returns the stored log.

    A missing log is empty; completed runs are skipped, so a retry appends nothing; a
    pull older than the newest completed run is refused.  All runs are decided and their rows
    fetched at once.  With ``runs_per_commit``, that many
    runs are marked complete at a time, and a stop loses no more than those."""
    todo = store.pending([p.pulled_at for p in pulls])
    if not todo:
        return store.read()
    chosen = [p for p in pulls if p.pulled_at in set(todo)]
    prior_runs = store.completed_runs()
    prior = store.read() if prior_runs else None
    decided = t.store(decide(t.digests_of(chosen) if snapshots is None else snapshots, todo, prior, prior_runs, t.spec,
                             t.listed_of(chosen) if listed is None else listed), "decided")
    rows = t.rows_for(decided, chosen) if snapshots is None else snapshots
    delta = with_payload(decided, rows, prior, t.spec).select(*[f.name for f in store.schema.fields])
    step = runs_per_commit or len(todo)
    if step < len(todo):
        delta = t.store(delta, "delta")
    for runs in (todo[i:i + step] for i in range(0, len(todo), step)):
        store.append(delta.where(F.col("meta_insert_date").isin(ts_lits(runs))), runs)
    return store.read()


def state_folder(store: LogStore, run_ts: dt.datetime) -> str:
    return f"{store.root}_state/{run_id(run_ts)}"


def compared_state(t: FeedTables, store: LogStore, run_ts: dt.datetime) -> DataFrame:
    """The rows that a pull at ``run_ts`` can be compared with, as the newest completed run left
    them; made from the log if that run left none."""
    runs = store.completed_runs()
    if not runs:
        return store.read()
    kept = published.open_table(t.spark, state_folder(store, runs[-1]))
    if kept is not None and set(kept.columns) >= {f.name for f in store.schema.fields}:
        return kept
    return compacted(store.read(), run_ts, t.spec)


def append_pull(t: FeedTables, store: LogStore, run_ts: dt.datetime, snapshot: DataFrame, listed: DataFrame | None) -> None:
    """Compares one pull with the stored state, appends its delta to the log and leaves the state
    for the next run.  Rows of earlier runs are not read from the log."""
    state = compared_state(t, store, run_ts)
    delta = snapshot_delta(snapshot, state, run_ts, t.spec, listed_keys=listed)
    delta = t.store(delta.select(*[f.name for f in store.schema.fields]), "delta")
    store.append(delta, [run_ts])
    published.publish(compacted(state.unionByName(delta), run_ts, t.spec, changed=delta), state_folder(store, run_ts))


#: Runs that a replay of the whole history marks complete at a time.
RUNS_PER_COMMIT = 20


def stored_log(t: FeedTables) -> DataFrame:
    """The change log of every loaded pull, written one folder per run and read back."""
    key = "stored_log"
    if key not in t._materialized:
        t._materialized[key] = apply_to_store(t, log_store(t), t.loaded_pulls, runs_per_commit=RUNS_PER_COMMIT)
    return t._materialized[key]


def run_ts_of_last(t: FeedTables) -> dt.datetime:
    return t.loaded_pulls[-1].pulled_at
