"""The append-only change log on plain Parquet, one folder per run.

Plain Parquet has no transactions, so a run is published in two steps: its rows are
written to a fresh attempt folder, then a small marker file names the run and the folder
that holds its rows.  Readers only see runs with a marker, so the output of a run that
stopped half-way is never read, and a retried run writes to a new attempt folder.

Rules: a missing log is an empty log; a run that already completed is skipped (a retry
changes nothing); a run older than the newest completed run is refused.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedledger.sources import fs

RUN_FORMAT = "%Y%m%d%H%M%S%f"


def run_id(run_ts: dt.datetime) -> str:
    return run_ts.strftime(RUN_FORMAT)


class StaleRunError(ValueError):
    """A run older than the newest completed run was asked for."""


class LogStore:
    """A change log stored under ``root``: ``attempts/<uuid>/run_id=<id>/`` hold rows and
    each file in ``_runs/`` is the manifest of one append, marking its runs complete."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, cluster_by: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.cluster_by = cluster_by
        self._cache: list[dict] | None = None

    # -- reading ----------------------------------------------------------
    def _markers(self) -> list[dict]:
        if self._cache is None:
            names = [n for n in fs.list_names(self.spark, f"{self.root}/_runs") if n.endswith(".json")]
            out = []
            for n in names:
                out.extend(json.loads(fs.read_text(self.spark, f"{self.root}/_runs/{n}"))["runs"])
            self._cache = sorted(out, key=lambda m: m["run_ts"])
        return self._cache

    def completed_runs(self) -> list[dt.datetime]:
        return [dt.datetime.fromisoformat(m["run_ts"]) for m in self._markers()]

    def runs_with_rows(self) -> list[dt.datetime]:
        return [dt.datetime.fromisoformat(m["run_ts"]) for m in self._markers() if m["path"]]

    def read(self) -> DataFrame:
        """All rows of completed runs, with the declared schema (never inferred)."""
        paths = [m["path"] for m in self._markers() if m["path"]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    # -- writing ----------------------------------------------------------
    def pending(self, runs: list[dt.datetime]) -> list[dt.datetime]:
        """The runs still to apply, in order.  Completed runs are skipped; a run older
        than the newest completed run that is not itself completed is refused."""
        done = self.completed_runs()
        done_set = set(done)
        last = done[-1] if done else None
        todo = []
        for r in sorted(runs):
            if r in done_set:
                continue
            if last is not None and r < last:
                raise StaleRunError(f"run {r} is older than the last completed run {last}")
            todo.append(r)
        return todo

    def append(self, rows: DataFrame, runs: list[dt.datetime], one_run: bool = False) -> None:
        """Publish the rows of ``runs`` (each row's meta_insert_date names its run).  With
        ``one_run``, all rows belong to the only run given, whatever their load times are.

        Rows are written once, partitioned by run, into a fresh attempt folder; then one
        manifest naming every run and its folder is published in a single small write, so
        the runs of an append complete together or not at all.  Rows are range-partitioned
        by (run, key) first: a small run lands in one file, a large one (the first load)
        is still split over many tasks.  With ``cluster_by`` set, each file is ordered by
        that column so filters on it skip row groups.
        """
        runs = sorted(runs)
        if not runs:
            return
        todo = self.pending(runs)
        if todo != runs:
            raise StaleRunError("append() takes only pending runs; call pending() first")
        attempt = f"{self.root}/attempts/{uuid.uuid4().hex}"
        run_of_row = F.lit(run_id(runs[0])) if one_run else F.date_format("meta_insert_date", "yyyyMMddHHmmssSSSSSS")
        key = self.schema.fields[0].name
        out = rows.select(*[f.name for f in self.schema.fields]).withColumn(
            "run_id", run_of_row).repartitionByRange("run_id", key)
        if self.cluster_by:
            # Files ordered by event time: the lookback filter then skips whole row groups.
            out = out.sortWithinPartitions("run_id", self.cluster_by)
        out.write.partitionBy("run_id").mode("errorifexists").parquet(attempt)
        written = {n.split("=", 1)[1] for n in fs.list_names(self.spark, attempt) if n.startswith("run_id=")}
        manifest = {"runs": [
            {"run_ts": r.isoformat(), "path": f"{attempt}/run_id={run_id(r)}" if run_id(r) in written else ""}
            for r in runs]}
        fs.write_text(self.spark, f"{self.root}/_runs/{run_id(runs[0])}-{run_id(runs[-1])}.json",
                      json.dumps(manifest))
        self._cache = None
