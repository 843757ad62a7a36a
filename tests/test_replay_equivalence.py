"""The one-pass replay equals applying the pulls one by one with the declarative delta."""

import os

import pytest
from pyspark.sql import functions as F

from feedledger.operators import history
from feedledger.plans.common import LOG_COLUMNS, FeedTables, replayed_log
from tests.helpers import as_set, empty_log


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fold_equals_pull_by_pull(spark, data_root, folder):
    t = FeedTables(spark, os.path.join(data_root, folder))
    pulls = t.loaded_pulls
    folded = as_set(replayed_log(t, pulls))
    log = empty_log(spark)
    for p in pulls:
        delta = history.snapshot_delta(t.snapshot_rows(p), log, p.pulled_at,
                                       listed_keys=t.listed_of([p]).select("job_id"))
        log = spark.createDataFrame(log.unionByName(delta.select(*LOG_COLUMNS)).collect(), log.schema)
    assert as_set(log) == folded
    # Laws of the log: unique (key, run), every run a pull's time, no repeated digest in a row
    # of versions without a tombstone between them.
    rows = log.collect()
    assert len({(r.job_id, r.meta_insert_date) for r in rows}) == len(rows)
    assert {r.meta_insert_date for r in rows} <= {p.pulled_at for p in pulls}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r.job_id, r.meta_insert_date)):
        prev = by_key.get(r.job_id)
        if prev is not None and prev.meta_is_deleted == 0 and r.meta_is_deleted == 0:
            assert prev.meta_hash != r.meta_hash
        by_key[r.job_id] = r


def test_reapplying_last_pull_appends_nothing(spark, data_root):
    t = FeedTables(spark, os.path.join(data_root, "sf0.001"))
    pulls = t.loaded_pulls
    log = replayed_log(t, pulls)
    last = pulls[-1]
    again = history.snapshot_delta(t.snapshot_rows(last), log, last.pulled_at.replace(hour=last.pulled_at.hour + 1),
                                   listed_keys=t.listed_of([last]).select("job_id"))
    assert again.where(F.col("meta_is_deleted") == 0).count() == 0
