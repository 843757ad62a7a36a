"""The stored comparison state, and dashboards that later sessions compute from a warehouse."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedledger.operators import history
from feedledger.plans import daily_jobs, dashboards, stored_dashboards
from feedledger.plans.common import LOG_SCHEMA, FeedTables, append_pull, compared_state, log_store, replayed_log
from feedledger.spec import POSTINGS


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_compacted_log_gives_the_same_state_later(spark):
    # made-up postings that change their publication date, also to earlier ones
    random.seed(4)
    start = dt.datetime(2026, 5, 1, 8)
    rows = []
    for key in range(60):
        for day in sorted(random.sample(range(90), random.randint(1, 6))):
            published = None if random.random() < 0.1 else start + dt.timedelta(days=day - random.choice([1, 1, 5, 30, 58, 70]))
            rows.append((key, published, start + dt.timedelta(days=day), f"{key}-{day}", int(random.random() < 0.3)))
    log = spark.createDataFrame(rows, "job_id long, publication_date timestamp_ntz, meta_insert_date timestamp_ntz, meta_hash string, meta_is_deleted int")

    def state(df, day):
        return sorted((r.job_id, r.meta_hash) for r in history.comparison_state(df, start + dt.timedelta(days=day), POSTINGS).collect())

    early = log.where(F.col("meta_insert_date") < F.lit(str(start + dt.timedelta(days=45))).cast("timestamp_ntz"))
    late = log.exceptAll(early)
    compact = history.compacted(early, start + dt.timedelta(days=45))
    assert compact.count() < early.count()
    for day in (45, 50, 70, 100):
        assert state(compact, day) == state(early, day)
    both = compact.unionByName(late)
    again = history.compacted(both, start + dt.timedelta(days=90), changed=late)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, history.compacted(log, start + dt.timedelta(days=90)).collect()), key=str)
    assert state(again, 95) == state(log, 95)


def test_pulls_applied_to_the_stored_state(spark, folder):
    t = FeedTables(spark, folder)
    store, pulls = log_store(t), t.loaded_pulls[:5]
    append_pull(t, store, pulls[0].pulled_at, t.snapshot_rows(pulls[0]), t.listed_of([pulls[0]]).select("job_id"))
    for p in pulls[1:]:
        assert not any("/jobs_base/" in f for f in compared_state(t, store, p.pulled_at).inputFiles())
        append_pull(t, store, p.pulled_at, t.snapshot_rows(p), t.listed_of([p]).select("job_id"))
    want = replayed_log(t, pulls)
    assert sorted(map(str, store.read().select(*want.columns).collect())) == sorted(map(str, want.collect()))


def test_dashboards_of_later_sessions(spark, folder):
    got = defaultdict(dict)
    for r in stored_dashboards.dashboards_from_stored_warehouse(spark, folder).collect():
        got[r.pull_id][r.metric, r.day] = r.value
    t = FeedTables(spark, folder)
    assert set(got) == {t.loaded_pulls[-1].pull_id, *(p.pull_id for p in daily_jobs.unloaded_pulls(t))}
    first, kpis = got[t.loaded_pulls[-1].pull_id], dashboards.posting_kpis(spark, folder).first()
    want = {(name, r.day): r[name] for r in dashboards.lifecycle_by_day(spark, folder).collect() for name in ("new", "updated", "deleted")}
    want |= {("avg_open_days", None): kpis.avg_open_days, ("postings_per_day", None): kpis.postings_per_day}
    open_postings = first.pop(("open_postings", None))
    assert first == pytest.approx(want) and open_postings > 0
    last = got[max(got)]
    counts = {r.table_name: r.row_count for r in daily_jobs.refresh_warehouse(spark, folder).collect()}
    assert last["open_postings", None] == counts["jobs_current"]
    assert sum(v for (name, _), v in last.items() if name in ("new", "updated", "deleted")) == counts["fct_job_postings_lifecycle"]


def test_stored_views_equal_the_built_ones(spark, folder):
    t = FeedTables(spark, folder)
    log = replayed_log(t, t.loaded_pulls[:3])
    log.createOrReplaceTempView("jobs_base")
    for sql, built in ((stored_dashboards.CURRENT_VIEW, history.current_state(log)), (stored_dashboards.VERSIONS_VIEW, history.scd2_versions(log))):
        view = spark.sql(sql)
        assert view.exceptAll(built.select(*view.columns)).isEmpty() and view.count() == built.count()
    assert {f.name for f in LOG_SCHEMA} <= set(spark.sql(stored_dashboards.CURRENT_VIEW).columns)
