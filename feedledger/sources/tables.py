"""Input tables of a feed warehouse, read from one folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (columns are pruned and filters pushed
    into the scan by Catalyst)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Pull:
    """One pull of the feed: its id, snapshot date and run time."""

    pull_id: int
    snapshot_date: dt.date
    pulled_at: dt.datetime


def pull_schedule(pulls: DataFrame, landed: DataFrame | None = None, *, loaded: bool | None = True,
                  with_rows_only: bool = True) -> list[Pull]:
    """The pulls to apply, in run-time order.

    The schedule is one row per pull attempt (a handful per day, independent of feed size),
    so it is small enough to bring to the driver and drive one write per run.
    ``loaded``: True keeps loaded pulls, False unloaded ones, None all.
    ``with_rows_only``: keep pulls with at least one landed row (needs ``landed``).
    """
    sel = pulls
    if loaded is not None:
        sel = sel.where(F.col("loaded") == F.lit(loaded))
    if with_rows_only and landed is not None:
        sel = sel.join(landed.select("pull_id").distinct(), "pull_id", "left_semi")
    rows = sel.select("pull_id", "snapshot_date", "pulled_at").orderBy("pulled_at", "pull_id").collect()
    return [Pull(r.pull_id, r.snapshot_date, r.pulled_at) for r in rows]


def pulls_with_files(pulls: DataFrame, files: DataFrame, *, loaded: bool | None = None) -> list[Pull]:
    """Pulls that have landed raw files, in run-time order."""
    sel = pulls.join(files.select("pull_id").distinct(), "pull_id", "left_semi")
    if loaded is not None:
        sel = sel.where(F.col("loaded") == F.lit(loaded))
    rows = sel.select("pull_id", "snapshot_date", "pulled_at").orderBy("pulled_at", "pull_id").collect()
    return [Pull(r.pull_id, r.snapshot_date, r.pulled_at) for r in rows]
