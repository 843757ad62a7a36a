"""Job-level laws and brute-force checks over the small tables."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedledger.functions.timeparse import ts_lit
from feedledger.plans import (
    approx_jobs, daily_jobs, dashboards, history_jobs, ingest_jobs, quality_jobs, snapshot_jobs,
)
from feedledger.sources import published
from feedledger.plans.common import LOG_COLUMNS, FeedTables, log_store, stored_log
from feedledger.plans.marts_jobs import Warehouse
from feedledger.sources import writers
from tests.helpers import as_set


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_quality_report_passes(spark, folder):
    rows = quality_jobs.warehouse_quality_report(spark, folder).collect()
    assert len(rows) == 6 and all(r.passed for r in rows), rows


def test_lifecycle_laws(spark, folder):
    wh = Warehouse(FeedTables(spark, folder))
    fact = wh.fact_lifecycle.collect()
    assert len(fact) == wh.log.select("job_id").distinct().count()
    by_day = dashboards._flag_sums(wh.fact_lifecycle, F.col("meta_insert_date_dwh"), F.col("meta_is_new"),
                                   F.col("meta_is_updated"), F.col("meta_is_deleted")).collect()
    assert sum(r.new + r.updated + r.deleted for r in by_day) == len(fact)
    changes = dashboards.changes_by_day(spark, folder).collect()
    assert sum(r.new + r.updated + r.deleted for r in changes) == wh.log.count()


def test_current_equals_last_snapshot_without_lookback(spark, data_root):
    from feedledger.operators import history
    t = FeedTables(spark, os.path.join(data_root, "sf0.001"), spec=None)
    from feedledger.spec import POSTINGS
    t.spec = POSTINGS.with_lookback(None)
    pulls = t.loaded_pulls
    from feedledger.plans.common import replayed_log
    log = replayed_log(t, pulls)
    cur = history.current_state(log, t.spec)
    last = t.snapshot_rows(pulls[-1])
    cols = ["job_id", "meta_hash"]
    assert as_set(cur, cols) == as_set(last, cols)


def test_state_as_of_brute_force(spark, folder):
    t = FeedTables(spark, folder)
    wh = Warehouse(t)
    got = as_set(dashboards.state_as_of(spark, folder), ["as_of", "job_id", "meta_version"])
    v = wh.versions.collect()
    first, last = t.loaded_pulls[0].snapshot_date, t.loaded_pulls[-1].snapshot_date
    want = set()
    d = first
    while d <= last:
        inst = dt.datetime.combine(d, dt.time(12))
        for r in v:
            if r.meta_valid_from <= inst and (r.meta_valid_until is None or inst < r.meta_valid_until) \
                    and r.meta_is_deleted == 0:
                want.add((inst, r.job_id, r.meta_version))
        d += dt.timedelta(days=1)
    assert got == want


def test_tag_pairs_brute_force(spark, folder):
    wh = Warehouse(FeedTables(spark, folder))
    got = {(r.tag_a, r.tag_b): r.n for r in dashboards.tag_pairs(spark, folder).collect()}
    want = Counter()
    for r in wh.current.collect():
        tags = sorted({x.lower() for x in (r.tags or []) if x is not None})
        for i, a in enumerate(tags):
            for b in tags[i + 1:]:
                want[(a, b)] += 1
    assert got == dict(want)


def test_open_postings_by_pull_brute_force(spark, folder):
    t = FeedTables(spark, folder)
    got = {r.pull_id: (r.n_rows, r.n_ids, r.n_new, r.n_gone) for r in dashboards.open_postings_by_pull(spark, folder).collect()}
    ids = defaultdict(set)
    rows = Counter()
    for r in t.landed.select("pull_id", "id").collect():
        rows[r.pull_id] += 1
        if r.id is not None:
            ids[r.pull_id].add(r.id)
    seen, prev, want = set(), None, {}
    for p in t.loaded_pulls:
        cur = ids[p.pull_id]
        want[p.pull_id] = (rows[p.pull_id], len(cur), len(cur - seen), len(prev - cur) if prev is not None else 0)
        seen |= cur
        prev = cur
    assert got == want


def test_relisted_and_cohorts_brute_force(spark, folder):
    wh = Warehouse(FeedTables(spark, folder))
    hist = defaultdict(list)
    for r in wh.versions.collect():
        hist[r.job_id].append(r)
    want = {}
    for k, rows in hist.items():
        rows.sort(key=lambda r: r.meta_insert_date)
        after = [b for a, b in zip(rows, rows[1:]) if a.meta_is_deleted == 1]
        if after:
            want[k] = (len(after), max(b.meta_insert_date for b in after))
    got = {r.job_id: (r.n_relistings, r.last_relisted) for r in dashboards.relisted_postings(spark, folder).collect()}
    assert got == want
    cohorts = defaultdict(lambda: [0, set(), set()])
    size = Counter()
    for k, rows in hist.items():
        c = rows[0].meta_insert_date.date()
        size[c] += 1
        for r in rows:
            n = (r.meta_insert_date.date() - c).days
            if n >= 1:
                cohorts[(c, n)][1 if r.meta_is_deleted == 0 else 2].add(k)
    want_c = {key: (size[key[0]], len(v[1]), len(v[2])) for key, v in cohorts.items()}
    got_c = {(r.cohort_day, r.days_after): (r.cohort_size, r.updated, r.deleted)
             for r in dashboards.update_cohorts(spark, folder).collect()}
    assert got_c == want_c


def test_star_equals_flat(spark, folder):
    wh = Warehouse(FeedTables(spark, folder))
    got = {(r.company_name, r.location_name): r.n for r in dashboards.postings_by_company_location(spark, folder).collect()}
    flat = Counter((r.company if r.company is not None else "UNKNOWN",
                    r.candidate_location if r.candidate_location is not None else "UNKNOWN")
                   for r in wh.current.collect())
    assert got == dict(flat)
    for r in dashboards.star_vs_flat_tag_search(spark, folder).collect():
        assert r.n_like >= r.n_bridge


def test_catch_up_and_incremental_equal_rebuild(spark, folder):
    t = FeedTables(spark, folder)
    base = as_set(stored_log(t))
    store = log_store(t)
    later = daily_jobs.unloaded_pulls(t)
    log = daily_jobs.catch_up(t, store, later)
    first_unloaded = later[0].pulled_at
    assert as_set(log.where(F.col("meta_insert_date") < ts_lit(first_unloaded))) == base
    # A retried catch-up appends nothing.
    assert as_set(daily_jobs.catch_up(t, store, later)) == as_set(log)
    inc = daily_jobs.incremental_marts_refresh(spark, folder)
    full = Warehouse(t, run_ts=later[-1].pulled_at, log=log).fact_lifecycle
    assert as_set(inc) == as_set(full)


def test_refresh_is_idempotent_and_refuses_empty(spark, folder):
    t = FeedTables(spark, folder)
    stored_log(t)
    store = log_store(t)
    later = daily_jobs.unloaded_pulls(t)
    daily_jobs.catch_up(t, store, later[:-1])
    snaps, listed = daily_jobs.file_snapshots(t, [later[-1]])
    snapshot = snaps.select(*[c for c in LOG_COLUMNS if c not in ("meta_insert_date", "meta_is_deleted")])
    first = {k: v.count() for k, v in daily_jobs.refresh(t, store, later[-1], snapshot, listed).items()}
    again = {k: v.count() for k, v in daily_jobs.refresh(t, store, later[-1], snapshot, listed).items()}
    assert first == again
    with pytest.raises(daily_jobs.EmptySnapshotError):
        nxt = type(later[-1])(later[-1].pull_id + 1, later[-1].snapshot_date, later[-1].pulled_at + dt.timedelta(days=1))
        daily_jobs.refresh(t, store, nxt, snapshot.limit(0), listed.limit(0))


def test_log_schema_evolution_adds_no_versions(spark, folder):
    evolved = daily_jobs.log_schema_evolution(spark, folder)
    plain = daily_jobs.catch_up_unloaded_pulls(spark, folder)
    assert as_set(evolved.select(*LOG_COLUMNS)) == as_set(plain)
    t = FeedTables(spark, folder)
    first_unloaded = daily_jobs.unloaded_pulls(t)[0].pulled_at
    assert evolved.where((F.col("meta_insert_date") < ts_lit(first_unloaded)) & F.col("source_ref").isNotNull()).count() == 0


def test_resume_equals_uninterrupted(spark, folder):
    t = FeedTables(spark, folder)
    store = log_store(t)
    from feedledger.plans.common import apply_to_store
    pulls = t.loaded_pulls
    apply_to_store(t, store, pulls[:5])
    # Rows of the sixth run left behind by a stop before its commit.
    from feedledger.plans.common import replayed_log
    rows = replayed_log(t, pulls[:6]).where(F.col("meta_insert_date") == ts_lit(pulls[5].pulled_at))
    rows.withColumn("run_id", F.date_format("meta_insert_date", "yyyyMMddHHmmssSSSSSS")).limit(3) \
        .write.partitionBy("run_id").parquet(f"{store.root}/attempts/stopped")
    restarted = FeedTables(spark, folder, work=t.work_dir)  # as a new process would
    resumed = history_jobs.resume_replay(restarted, log_store(restarted))
    assert as_set(resumed) == as_set(history_jobs.replay_history(spark, folder))


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up text with quotes, commas, newlines and non-ASCII characters.
    rows = [(1, 'He said "hi", then\nleft; 北京 é 😀', ["a", "b,c"], dt.datetime(2026, 5, 3, 14, 22, 10))]
    df = spark.createDataFrame(rows, "id bigint, description string, tags array<string>, publication_date timestamp_ntz")
    writers.write_csv(df, f"{scratch}/out")
    back = writers.read_csv(spark, f"{scratch}/out", spark.createDataFrame(
        [], "id bigint, description string, tags string, publication_date timestamp_ntz").schema).collect()
    assert back[0].description == rows[0][1]
    assert json.loads(back[0].tags) == ["a", "b,c"]
    assert back[0].publication_date == rows[0][3]


def test_landing_rerun_replaces_only_its_date(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = FeedTables(spark, folder)
    recs = ingest_jobs._object_records(t.files).select("pull_id", "line")
    root = f"{t.work_dir}/landing"
    days = [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
    n = ingest_jobs.land_snapshot(recs, root, days[0])
    ingest_jobs.land_snapshot(recs, root, days[1])
    ingest_jobs.land_snapshot(recs.limit(0), root, days[0])
    assert spark.read.text(f"{root}/{days[0]}/ndjson").count() == 0
    assert spark.read.text(f"{root}/{days[1]}/ndjson").count() == n
    assert writers.read_back_json_arrays(spark, f"{root}/{days[1]}/json").count() == n


def test_staging_loads_replace_and_append(spark, folder, scratch):
    t = FeedTables(spark, folder)
    first, last = [p.pull_id for p in daily_jobs.unloaded_pulls(t)][::2]
    ingest_jobs.load_raw_staging(spark, folder, first, warehouse=scratch)
    a = ingest_jobs.load_raw_staging(spark, folder, last, warehouse=scratch)
    stored = published.open_table(spark, f"{scratch}/sta/jobs_raw")
    assert as_set(stored) == as_set(a) and a.select("source_date").distinct().count() == 1
    for times in (1, 2):
        app = ingest_jobs.append_raw_by_source_date(spark, folder, warehouse=scratch)
        assert app.count() == t.staging.count() + times * a.count()
    assert app.select("raw_id").distinct().count() == app.count()


def test_approximations_within_bounds(spark, folder):
    t = FeedTables(spark, folder)
    exact = {r.pull_id: r.c for r in t.landed.groupBy("pull_id").agg(F.count_distinct("company_name").alias("c")).collect()}
    for r in approx_jobs.approx_distinct_companies_by_pull(spark, folder).collect():
        assert abs(r.n_companies - exact[r.pull_id]) <= 0.05 * exact[r.pull_id] + 1e-9
    days = sorted(r.job_open_days for r in Warehouse(t).fact_lifecycle.collect())
    n = len(days)
    for r in approx_jobs.approx_open_days_quantiles(spark, folder).collect():
        ranks = [i + 1 for i, v in enumerate(days) if v == r.open_days]
        assert any(abs(k - r.p * n) <= 0.01 * n + 1 for k in ranks)


def test_profiles_follow_their_rules(spark, folder):
    top = snapshot_jobs.top_tags(spark, folder).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    counts = {r.tag: r.n for r in snapshot_jobs.tag_counts(spark, folder).collect() if r.tag is not None}
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:15]
    assert [(r.tag, r.n) for r in top] == ranked
    prev = snapshot_jobs.snapshot_preview(spark, folder).collect()
    assert len(prev) <= 5


def test_salary_changes_and_survival_brute_force(spark, folder):
    wh = Warehouse(FeedTables(spark, folder))
    hist = defaultdict(list)
    for r in wh.versions.collect():
        hist[r.job_id].append(r)
    want = set()
    for k, rows in hist.items():
        live = sorted([r for r in rows if r.meta_is_deleted == 0], key=lambda r: r.meta_insert_date)
        for a, b in zip(live, live[1:]):
            if a.salary != b.salary:
                want.add((k, b.meta_insert_date, a.salary, b.salary))
    got = {(r.job_id, r.changed_at, r.old_salary, r.new_salary) for r in dashboards.salary_changes(spark, folder).collect()}
    assert got == want
    run_ts = wh.run_ts
    surv = defaultdict(lambda: [0, 0])
    for k, rows in hist.items():
        rows.sort(key=lambda r: r.meta_insert_date)
        first = rows[0].meta_insert_date
        for d in dashboards.SURVIVAL_DAYS:
            at = first + dt.timedelta(days=d)
            if at <= run_ts:
                s = surv[(rows[0].category, d)]
                s[0] += 1
                s[1] += int([r for r in rows if r.meta_insert_date <= at][-1].meta_is_deleted == 0)
    got_s = {(r.category, r.days): [r.at_risk, r.still_open] for r in dashboards.posting_survival(spark, folder).collect()}
    assert got_s == dict(surv)
