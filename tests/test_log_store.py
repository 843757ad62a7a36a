import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedledger.operators import history
from feedledger.plans.common import LOG_SCHEMA
from feedledger.sources import published
from feedledger.sources.log_store import LogStore, StaleRunError
from tests.helpers import as_set, log_rows, posting, snapshot, stamp

R1, R2, R3 = dt.datetime(2025, 4, 10, 8), dt.datetime(2025, 4, 11, 8), dt.datetime(2025, 4, 12, 8)


def _delta(spark, store, run, rows):
    snap = stamp(snapshot(spark, rows), run)
    prior_runs = store.completed_runs()
    return log_rows(history.replay_delta(snap, [run], prior=store.read() if prior_runs else None,
                                         prior_runs=prior_runs))


def test_missing_log_is_empty_and_runs_append(spark, scratch):
    store = LogStore(spark, f"{scratch}/log", LOG_SCHEMA)
    assert store.read().count() == 0 and store.completed_runs() == []
    store.append(_delta(spark, store, R1, [posting(1), posting(2)]), [R1])
    store.append(_delta(spark, store, R2, [posting(1)]), [R2])
    rows = {(r.job_id, r.meta_is_deleted) for r in store.read().collect()}
    assert rows == {(1, 0), (2, 0), (2, 1)}
    # A retried run is skipped; an older run is refused.
    assert store.pending([R1, R2]) == []
    with pytest.raises(StaleRunError):
        store.pending([dt.datetime(2025, 4, 10, 12)])


def test_incomplete_attempt_is_ignored(spark, scratch):
    store = LogStore(spark, f"{scratch}/log", LOG_SCHEMA)
    store.append(_delta(spark, store, R1, [posting(1)]), [R1])
    before = as_set(store.read())
    # Rows of a run that stopped before being marked complete.
    junk = _delta(spark, store, R2, [posting(5)])
    junk.withColumn("run_id", F.lit("20250411080000000000")).write.partitionBy("run_id").parquet(
        f"{scratch}/log/attempts/stopped")
    assert as_set(store.read()) == before
    assert store.pending([R2, R3]) == [R2, R3]


def test_empty_run_is_marked_complete(spark, scratch):
    store = LogStore(spark, f"{scratch}/log", LOG_SCHEMA)
    store.append(_delta(spark, store, R1, [posting(1)]), [R1])
    store.append(_delta(spark, store, R2, [posting(1)]), [R2])
    assert store.completed_runs() == [R1, R2]
    assert store.read().count() == 1


def test_one_run_can_hold_rows_of_many_load_times(spark, scratch):
    schema = T.StructType([T.StructField("job_id", T.LongType()), T.StructField("meta_insert_date", T.TimestampNTZType())])
    store = LogStore(spark, f"{scratch}/log", schema)
    times = [dt.datetime(2024, 1, day) for day in range(1, 20)]
    store.append(spark.createDataFrame(list(enumerate(times)), schema), times[-1:], one_run=True)
    assert store.completed_runs() == store.runs_with_rows() == times[-1:]
    assert sorted(r.meta_insert_date for r in store.read().collect()) == times


def test_rows_added_to_a_published_table_leave_open_readers_alone(spark, scratch):
    base = f"{scratch}/numbers"
    published.publish(spark.range(5), base)
    before = published.open_table(spark, base)
    folder = os.path.dirname(before.inputFiles()[0].removeprefix("file:"))
    files = sorted(os.listdir(folder))
    assert published.extend(spark.range(5, 8), base).count() == 8 == published.open_table(spark, base).count()
    assert sorted(os.listdir(folder)) == files and before.count() == 5
    published.publish(spark.range(2), base)
    assert published.open_table(spark, base).count() == 2
