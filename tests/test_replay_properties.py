"""Random small histories: the one-pass replay equals applying pulls one at a time."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedledger.functions.timeparse import ts_lit
from feedledger.operators import history
from tests.helpers import as_set, empty_log, log_rows, posting, snapshot, stamp

RUNS = [dt.datetime(2025, 4, 10, 8, 0) + dt.timedelta(days=9 * i, hours=i % 2) for i in range(5)]
BASE_DAY = dt.datetime(2025, 2, 1, 9, 0)

# One posting in one pull: absent, listed only in a rejected row, or listed with a title
# variant and a publication day offset (offsets span both sides of the lookback edge).
cell = st.one_of(
    st.just(None),
    st.just("rejected"),
    st.tuples(st.integers(0, 2), st.integers(0, 90)),
)
histories = st.lists(st.lists(cell, min_size=len(RUNS), max_size=len(RUNS)), min_size=1, max_size=5)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories)
def test_fold_equals_pull_by_pull(spark, hist):
    per_run = []
    listed = []
    for r, run in enumerate(RUNS):
        rows = []
        for k, cells in enumerate(hist, start=1):
            c = cells[r]
            if c == "rejected":
                listed.append((run, k))
            elif c is not None:
                variant, offset = c
                rows.append(posting(k, title=f"T{variant}", publication_date=BASE_DAY + dt.timedelta(days=offset)))
        per_run.append(rows)
    listed_df = spark.createDataFrame(listed, "meta_insert_date timestamp_ntz, job_id bigint")
    log = empty_log(spark)
    stamped = None
    for r, run in enumerate(RUNS):
        snap = snapshot(spark, per_run[r]) if per_run[r] else snapshot(spark, [posting(0)]).limit(0)
        keys = listed_df.where(F.col("meta_insert_date") == ts_lit(run)).select("job_id")
        delta = history.snapshot_delta(snap, log, run, listed_keys=keys)
        log = spark.createDataFrame(log.unionByName(log_rows(delta)).collect(), log.schema)
        s = stamp(snap, run)
        stamped = s if stamped is None else stamped.unionByName(s)
    folded = log_rows(history.replay_delta(stamped, RUNS, listed_keys=listed_df))
    assert as_set(folded) == as_set(log)
    # The same pulls in two batches: the second batch starts from the stored first part.
    first = log_rows(history.replay_delta(stamped.where(F.col("meta_insert_date") < ts_lit(RUNS[2])), RUNS[:2],
                                          listed_keys=listed_df))
    first = spark.createDataFrame(first.collect(), log.schema)
    rest = log_rows(history.replay_delta(stamped.where(F.col("meta_insert_date") >= ts_lit(RUNS[2])), RUNS[2:],
                                         prior=first, prior_runs=RUNS[:2], listed_keys=listed_df))
    assert as_set(first.unionByName(rest)) == as_set(log)
