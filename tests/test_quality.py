import datetime as dt

from feedledger.operators.quality import check_not_null, check_unique
from feedledger.plans import ingest_jobs
from feedledger.plans.common import FeedTables


def test_unique_and_not_null_checks(spark):
    # Two tiny made-up tables: ids 1 and NULL, and id 1 alone.
    first = spark.createDataFrame([(1,), (None,)], "id int")
    second = spark.createDataFrame([(1,)], "id int")
    assert check_unique(first, "id").count() == 0
    assert check_not_null(first, "id").count() == 1
    assert check_unique(second, "id").count() == 0 and check_not_null(second, "id").count() == 0
    dup = spark.createDataFrame([(1,), (1,), (None,), (None,)], "id int")
    assert [(r.value, r.n) for r in check_unique(dup, "id").collect()] == [(1, 2)]


def test_read_one_landed_day(spark, data_root):
    import os
    t = FeedTables(spark, os.path.join(data_root, "sf0.001"))
    recs = ingest_jobs._object_records(t.files).select("pull_id", "line")
    root = f"{t.work_dir}/landing"
    day = dt.date(2026, 1, 1)
    n = ingest_jobs.land_snapshot(recs, root, day)
    back = ingest_jobs.read_landed_day(spark, root, day)
    assert back.count() == n and back.where("record IS NULL").count() == 0
