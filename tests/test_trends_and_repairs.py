"""Weekly trends and repairs of stored history against brute force."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedledger.operators import history
from feedledger.plans import daily_jobs, repair_jobs
from feedledger.plans.common import LOG_COLUMNS, LOG_SCHEMA, FeedTables, replayed_log, stored_log
from feedledger.plans.marts_jobs import Warehouse
from tests.helpers import as_set, posting


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def histories(spark, data_root):
    """The warehouse of a larger folder, and its versions by posting in time order."""
    wh = Warehouse(FeedTables(spark, os.path.join(data_root, "sf0.01")))
    found = defaultdict(list)
    for r in wh.versions.orderBy("job_id", "meta_insert_date").collect():
        found[r.job_id].append(r)
    return wh, found


def monday(at):
    return at.date() - dt.timedelta(days=at.weekday())


def newest(rows, at):
    return next((r for r in reversed(rows) if r.meta_insert_date <= at), None)


def brute_force_churn(found):
    want = defaultdict(Counter)
    for job, rows in found.items():
        for i, r in enumerate(rows):
            cell = want[r.company, monday(r.meta_insert_date)]
            if r.meta_is_deleted:
                cell["closed"] += 1
            elif i:
                cell["reopened" if rows[i - 1].meta_is_deleted else "changed"] += 1
            else:
                cell["opened"] += 1
                states = (newest(other, r.meta_insert_date) for k, other in found.items() if k != job)
                cell["reposted"] += r.company is not None and r.title is not None and any(
                    s and s.meta_is_deleted and (s.company, s.title) == (r.company, r.title) for s in states)
    return want


def churn_counts(df):
    return {(r.company, r.week): Counter({k: r[k] for k in ("opened", "reposted", "changed", "reopened", "closed") if r[k]}) for r in df.collect()}


def test_disagreements_of_files_and_rows(spark):
    # made-up files: one equal pair, one record too many, a changed title, null against empty text
    body = '{"id": 1, "title": "a", "tags": ["x"]}\n{"title": "a", "tags": ["x"], "id": "1"}\n{"id": 2, "title": "b"}\n{"id": 3, "title": ""}\n{broken\n{"id": 4}'
    files = spark.createDataFrame([(7, "f", "ndjson", None, body)], "pull_id long, file_name string, file_format string, landed_at timestamp_ntz, body string")
    rows = [(7, 1, "a", ["x"]), (7, 2, "B", None), (7, 3, None, None), (7, 4, None, None), (8, 5, None, None)]
    landed = spark.createDataFrame(rows, "pull_id long, id long, title string, tags array<string>").select(
        "*", *(F.lit(None).cast("string").alias(c) for c in repair_jobs.TEXT_FIELDS if c != "title"))
    assert as_set(repair_jobs.disagreements(files, landed)) == {(7, 1, 2, 1, 1), (7, 2, 1, 1, 0), (7, 3, 1, 1, 0)}


def test_withdrawing_partial_pulls_gives_the_log_without_them(spark, folder):
    t = FeedTables(spark, folder)
    partial = {r.pull_id for r in t.pulls.where("status = 'partial'").collect()}
    changes = repair_jobs.withdraw_partial_pulls(spark, folder)
    by_action = {a: as_set(changes.where(F.col("action") == a).select(*LOG_COLUMNS)) for a in ("remove", "add")}
    stored = as_set(stored_log(t).select(*LOG_COLUMNS))
    assert by_action["remove"] <= stored and not by_action["add"] & stored
    assert stored - by_action["remove"] | by_action["add"] == as_set(replayed_log(t, [p for p in t.loaded_pulls if p.pull_id not in partial]))


def test_backfilled_history_starts_with_versions_only(spark, folder):
    t = FeedTables(spark, folder)
    first = t.loaded_pulls[0].pulled_at
    found = defaultdict(list)
    for r in repair_jobs.backfill_legacy_history(spark, folder).orderBy("meta_insert_date").collect():
        found[r.job_id].append(r)
    early = {k: [r for r in rows if r.meta_insert_date < first] for k, rows in found.items()}
    assert any(early.values()) and not any(r.meta_is_deleted for rows in early.values() for r in rows)
    assert all(a.meta_hash != b.meta_hash for rows in early.values() for a, b in zip(rows, rows[1:]))
    # the pulls after it give the same as when they are applied one by one
    log = spark.createDataFrame([r for rows in early.values() for r in rows], LOG_SCHEMA)
    for p in t.loaded_pulls:
        delta = history.snapshot_delta(t.snapshot_rows(p), log, p.pulled_at, listed_keys=t.listed_of([p]).select("job_id"))
        log = spark.createDataFrame(log.unionByName(delta.select(*LOG_COLUMNS)).collect(), LOG_SCHEMA)
    assert as_set(log) == as_set(spark.createDataFrame([r for rows in found.values() for r in rows], LOG_SCHEMA))


def test_daily_runs_end_like_a_refresh(spark, folder):
    runs = daily_jobs.daily_warehouse_runs(spark, folder).collect()
    last = max(r.pull_id for r in runs)
    got = {r.table_name: r.row_count for r in runs if r.pull_id == last}
    assert got.pop("jobs_raw") > 0
    assert got == {r.table_name: r.row_count for r in daily_jobs.refresh_warehouse(spark, folder).collect()}
