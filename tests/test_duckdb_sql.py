"""Jobs compared with independent DuckDB SQL over the same tables."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from feedledger.plans import dashboards, ingest_jobs, quality_jobs, snapshot_jobs

TABLES = ("feed_pulls", "postings_landed", "feed_files", "staging_raw")

CASES = [
    (ingest_jobs.type_and_validate_postings, ingest_jobs.TYPED_POSTINGS_SQL),
    (ingest_jobs.dedupe_pull_ids, ingest_jobs.DEDUPED_POSTINGS_SQL),
    (ingest_jobs.staging_preview, ingest_jobs.STAGING_PREVIEW_SQL),
    (snapshot_jobs.category_counts, snapshot_jobs.CATEGORY_COUNTS_SQL),
    (snapshot_jobs.location_counts, snapshot_jobs.LOCATION_COUNTS_SQL),
    (snapshot_jobs.tag_counts, snapshot_jobs.TAG_COUNTS_SQL),
    (snapshot_jobs.postings_per_day, snapshot_jobs.POSTINGS_PER_DAY_SQL),
    (snapshot_jobs.publication_range, snapshot_jobs.PUBLICATION_RANGE_SQL),
    (snapshot_jobs.table_shape, snapshot_jobs.TABLE_SHAPE_SQL),
    (snapshot_jobs.salary_estimates, snapshot_jobs.SALARY_ESTIMATES_SQL),
    (snapshot_jobs.salary_bands, snapshot_jobs.SALARY_BANDS_SQL),
    (dashboards.company_activity, dashboards.COMPANY_ACTIVITY_SQL),
    (dashboards.late_arrivals, dashboards.LATE_ARRIVALS_SQL),
    (dashboards.open_postings_by_pull, dashboards.OPEN_POSTINGS_BY_PULL_SQL),
    (snapshot_jobs.top_tags, snapshot_jobs.TOP_TAGS_SQL),
    (snapshot_jobs.top_locations, snapshot_jobs.TOP_LOCATIONS_SQL),
    (snapshot_jobs.locations_matching_remote, snapshot_jobs.LOCATIONS_MATCHING_REMOTE_SQL),
    (snapshot_jobs.salary_preview, snapshot_jobs.SALARY_PREVIEW_SQL),
    (quality_jobs.check_not_null_ids, quality_jobs.NULL_IDS_SQL),
    (quality_jobs.duplicate_ids_by_pull, quality_jobs.DUPLICATE_IDS_SQL),
]


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    got = Counter(tuple(norm(v) for v in r) for r in job(spark, path).collect())
    want = Counter(duck(path, sql))
    assert got == want
