"""A four-run history over nine postings that covers every change-detection rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedledger.operators import history, marts
from feedledger.functions.digests import digest_of_null
from tests.helpers import as_set, empty_log, log_rows, posting, snapshot, stamp

RUNS = [
    dt.datetime(2025, 4, 10, 8, 0), dt.datetime(2025, 4, 11, 8, 0),
    dt.datetime(2025, 4, 12, 7, 30), dt.datetime(2025, 4, 14, 8, 0),
]
B = "Senior Data Engineer"


def run_rows(r: int) -> list[tuple]:
    rows = [posting(1), posting(2, title=[None, B, None, None][r] or "Data Engineer")]
    if r < 2:
        rows.append(posting(3))
    if r != 1:
        rows.append(posting(4))
    if r >= 1:
        rows.append(posting(5, company_logo="b.png", tags=["SQL", "sql"]))
    rows.append(posting(6, company_logo="c.png" if r >= 1 else "a.png"))
    if r == 0:
        rows.append(posting(7, publication_date=dt.datetime(2025, 2, 9, 10, 0)))
    rows.append(posting(8, publication_date=dt.datetime(2025, 2, 8, 10, 0)))
    rows.append(posting(9, company=None, candidate_location=None, tags=[]))
    return rows


@pytest.fixture(scope="module")
def golden(spark):
    snaps = [snapshot(spark, run_rows(r)) for r in range(4)]
    log = empty_log(spark)
    for r, s in enumerate(snaps):
        delta = history.snapshot_delta(s, log, RUNS[r])
        log = spark.createDataFrame(log.unionByName(delta).collect(), log.schema)
    stamped = snaps[0].transform(lambda d: stamp(d, RUNS[0]))
    for r in range(1, 4):
        stamped = stamped.unionByName(stamp(snaps[r], RUNS[r]))
    folded = log_rows(history.replay_delta(stamped, RUNS))
    return log, folded


def test_fold_equals_pull_by_pull(golden):
    log, folded = golden
    assert as_set(log) == as_set(folded)


def test_log_and_current(golden):
    log, _ = golden
    rows = {(r.job_id, RUNS.index(r.meta_insert_date), r.meta_is_deleted) for r in log.collect()}
    assert rows == {
        (1, 0, 0), (2, 0, 0), (2, 1, 0), (2, 2, 0), (3, 0, 0), (3, 2, 1), (4, 0, 0), (4, 1, 1),
        (4, 2, 0), (5, 1, 0), (6, 0, 0), (7, 0, 0), (9, 0, 0),
    }
    cur = history.current_state(log)
    assert sorted(r.job_id for r in cur.collect()) == [1, 2, 4, 5, 6, 7, 9]


def test_tombstones_keep_their_values(golden):
    log, _ = golden
    for r in log.where("meta_is_deleted = 1").collect():
        assert r.company == "Acme" and r.category == "Data" and r.url == "https://jobs.example/1"


def test_validity_and_lifecycle(golden, spark):
    log, _ = golden
    v = history.scd2_versions(log)
    row = v.where("job_id = 2 AND meta_version = 2").collect()[0]
    assert row.meta_valid_from == dt.datetime(2025, 4, 11, 8, 0)
    assert row.meta_valid_to == dt.datetime(2025, 4, 11, 7, 30)
    assert row.meta_valid_until == dt.datetime(2025, 4, 12, 7, 30)
    assert v.where("meta_is_current = 1 AND job_id = 1").collect()[0].meta_valid_to == history.VALID_TO_OPEN
    fact = {r.job_id: r for r in marts.fact_lifecycle(v, RUNS[-1]).collect()}
    assert len(fact) == 8
    assert sum(r.meta_is_new for r in fact.values()) == 5
    assert sum(r.meta_is_updated for r in fact.values()) == 2
    assert sum(r.meta_is_deleted for r in fact.values()) == 1
    assert fact[1].job_open_days == 13 and fact[3].job_open_days == 11 and fact[7].job_open_days == 64
    assert fact[4].meta_is_updated == 1


def test_dimensions_and_bridge(golden):
    log, _ = golden
    v = history.scd2_versions(log)
    dc = marts.dim_company(v, RUNS[-1]).collect()
    assert sorted((r.company_name, r.company_logo) for r in dc) == [
        ("Acme", "a.png"), ("Acme", "b.png"), ("UNKNOWN", "UNKNOWN")]
    assert len({r.dim_company_key for r in dc if r.company_name == "Acme"}) == 1
    dl = marts.dim_location(v, RUNS[-1]).collect()
    assert len(dl) == 2
    cur = history.current_state(log)
    fa = {r.job_id: r for r in marts.fact_active(cur).collect()}
    unknown = [r.dim_company_key for r in dc if r.company_name == "UNKNOWN"][0]
    assert fa[9].dim_company_key == unknown
    assert fa[9].dim_location_key == [r.dim_location_key for r in dl if r.location_name == "UNKNOWN"][0]
    bridge = marts.bridge_tags(cur, RUNS[-1]).collect()
    assert len(bridge) == 12
    assert sorted(r.tag for r in bridge if r.job_id == 5) == ["sql", "sql"]
    assert not [r for r in bridge if r.job_id == 9]


def test_reapplying_a_pull_appends_nothing(golden, spark):
    log, _ = golden
    again = history.snapshot_delta(snapshot(spark, run_rows(3)), log, dt.datetime(2025, 4, 14, 9, 0))
    assert again.count() == 0


def test_unknown_member_key_is_digest_of_null(spark):
    assert spark.range(1).select(digest_of_null()).collect()[0][0] == "8d9c307cb7f3c4a32822a51922d1ceaa"


def test_listed_in_rejects_is_not_tombstoned(golden, spark):
    log, _ = golden
    rows = [r for r in run_rows(3) if r[0] != 1]
    listed = spark.createDataFrame([(1,)], "job_id bigint")
    delta = history.snapshot_delta(snapshot(spark, rows), log, dt.datetime(2025, 4, 15, 8, 0), listed_keys=listed)
    assert delta.where(F.col("job_id") == 1).count() == 0
    delta = history.snapshot_delta(snapshot(spark, rows), log, dt.datetime(2025, 4, 15, 8, 0))
    assert delta.where((F.col("job_id") == 1) & (F.col("meta_is_deleted") == 1)).count() == 1
