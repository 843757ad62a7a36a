"""Streaming jobs equal their batch counterparts and survive a restart."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedledger.plans import dashboards, history_jobs, ingest_jobs
from feedledger.plans.common import FeedTables
from feedledger.streaming.feed_stream import FeedStream, stream_changes_by_day
from feedledger.streaming.files_stream import (
    ingest_files_stream, postings_per_publication_day_stream, stream_feed_files_ingest,
    stream_postings_per_publication_day,
)
from tests.helpers import as_set


def test_stream_log_equals_batch_and_restart_applies_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = FeedTables(spark, folder)
    s = FeedStream(t, f"{t.work_dir}/stream")
    log = as_set(s.run(folder))
    assert log == as_set(history_jobs.replay_history(spark, folder))
    counts = as_set(s.daily_counts())
    # Restart from the same checkpoints: no pull is applied or counted twice.
    again = FeedStream(t, f"{t.work_dir}/stream")
    assert as_set(again.run(folder)) == log
    assert as_set(again.daily_counts()) == counts
    assert counts == as_set(dashboards.changes_by_day(spark, folder))


def as_folders(folder, scratch, *names):
    """The tables again, each as a folder of two files."""
    for name in names:
        table = pq.read_table(f"{folder}/{name}.parquet")
        half = table.num_rows // 2
        os.makedirs(f"{scratch}/{name}.parquet")
        pq.write_table(table.slice(0, half), f"{scratch}/{name}.parquet/part-0.parquet")
        pq.write_table(table.slice(half), f"{scratch}/{name}.parquet/part-1.parquet")
    return scratch


def test_changes_are_counted_from_tables_that_are_folders(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    got = stream_changes_by_day(spark, as_folders(folder, scratch, "feed_pulls", "postings_landed"))
    assert as_set(got) == as_set(dashboards.changes_by_day(spark, folder))


def test_no_changes_before_the_first_loaded_pull(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    marks = pq.read_table(f"{folder}/feed_pulls.parquet")
    pq.write_table(marks.filter(pc.invert(marks["loaded"])), f"{scratch}/feed_pulls.parquet")
    pq.write_table(pq.read_table(f"{folder}/postings_landed.parquet"), f"{scratch}/postings_landed.parquet")
    got = stream_changes_by_day(spark, scratch)
    assert got.columns == ["day", "new", "updated", "deleted"] and got.collect() == []


def test_half_landed_pull_waits_and_a_stop_loses_no_changes(spark, data_root, scratch, monkeypatch):
    """Rows of one pull come in two files, its marker after both; the first run stops once the
    log is written."""
    folder = os.path.join(data_root, "sf0.001")
    rows, marks = pq.read_table(f"{folder}/postings_landed.parquet"), pq.read_table(f"{folder}/feed_pulls.parquet")
    t = FeedTables(spark, folder)
    split = t.loaded_pulls[5].pull_id
    half = pc.or_(pc.less(rows["pull_id"], split), pc.and_(pc.equal(rows["pull_id"], split), pc.less(rows["line_no"], 20)))
    pq.write_table(rows.filter(half), f"{scratch}/postings_landed.parquet")
    pq.write_table(marks.filter(pc.less(marks["pull_id"], split)), f"{scratch}/feed_pulls.parquet")

    def stop(self):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(FeedStream, "write_changes", stop)
        FeedStream(FeedTables(spark, scratch), f"{t.work_dir}/stream").run(scratch)
    assert len(FeedStream(t, f"{t.work_dir}/stream").store.completed_runs()) == 5
    pq.write_table(rows.filter(pc.invert(half)), f"{scratch}/postings_landed-2.parquet")
    pq.write_table(marks.filter(pc.greater_equal(marks["pull_id"], split)), f"{scratch}/feed_pulls-2.parquet")
    again = FeedStream(FeedTables(spark, scratch), f"{t.work_dir}/stream")
    assert as_set(again.run(scratch)) == as_set(history_jobs.replay_history(spark, folder))
    assert as_set(again.daily_counts()) == as_set(dashboards.changes_by_day(spark, folder))


def test_newer_pulls_wait_for_the_rows_of_an_older_one(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    rows = pq.read_table(f"{folder}/postings_landed.parquet")
    t = FeedTables(spark, folder)
    missing = pc.equal(rows["pull_id"], t.loaded_pulls[3].pull_id)
    pq.write_table(rows.filter(pc.invert(missing)), f"{scratch}/postings_landed.parquet")
    pq.write_table(pq.read_table(f"{folder}/feed_pulls.parquet"), f"{scratch}/feed_pulls.parquet")
    s = FeedStream(FeedTables(spark, scratch), f"{t.work_dir}/stream")
    s.run(scratch)
    assert s.store.completed_runs() == [p.pulled_at for p in t.loaded_pulls[:3]]
    pq.write_table(rows.filter(missing), f"{scratch}/postings_landed-2.parquet")
    assert as_set(s.run(scratch)) == as_set(history_jobs.replay_history(spark, folder))


def test_file_stream_equals_batch_in_small_batches(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    got = ingest_files_stream(spark, folder, scratch, max_files=1)
    want = ingest_jobs.ingest_feed_files(spark, folder)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    again = ingest_files_stream(spark, folder, scratch, max_files=1)
    assert again.count() == want.count()


def test_landed_files_are_read_from_a_table_that_is_a_folder(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    got = stream_feed_files_ingest(spark, as_folders(folder, scratch, "feed_files"))
    want = ingest_jobs.ingest_feed_files(spark, folder)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_landed_files_are_read_from_a_partitioned_table(spark, scratch):
    # Files and postings are made up for the test.
    rows = [(i, f"day-{i}.ndjson", "ndjson", f'{{"id": {10 + i}, "title": "Baker"}}\n{{"title": "no id"}}', i % 2) for i in range(4)]
    (spark.createDataFrame(rows, "pull_id bigint, file_name string, file_format string, body string, part int")
     .withColumn("landed_at", F.lit("2026-01-05 08:00:00").cast("timestamp_ntz"))
     .write.partitionBy("part").parquet(f"{scratch}/feed_files.parquet"))
    got = stream_feed_files_ingest(spark, scratch).select("file_name", "job_id", "title")
    assert sorted(map(tuple, got.collect())) == [(f"day-{i}.ndjson", 10 + i, "Baker") for i in range(4)]


def test_publication_day_stream_counts_late_rows(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    got = {r.day: r.n_postings for r in postings_per_publication_day_stream(spark, folder, scratch).collect()}
    t = FeedTables(spark, folder)
    want = {r.day: r.n for r in t.typed.valid.where(F.col("publication_date").isNotNull())
            .groupBy(F.to_date("publication_date").alias("day"))
            .agg(F.count_distinct("job_id").alias("n")).collect()}
    assert got == want


def test_publication_days_are_counted_from_a_table_that_is_a_folder(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    got = stream_postings_per_publication_day(spark, as_folders(folder, scratch, "postings_landed"))
    assert as_set(got) == as_set(stream_postings_per_publication_day(spark, folder))


def test_publication_days_are_counted_from_a_partitioned_table(spark, scratch):
    # Postings are made up for the test: one listed in both pulls, one without a date.
    rows = [(1, 10, "2026-01-02T08:00:00"), (2, 10, "2026-01-02T08:00:00"), (2, 11, "2026-01-02 23:59:59"),
            (2, 12, "2025-11-30T00:00:00"), (2, 13, None)]
    text = ["title", "category", "job_type", "url", "company_name", "company_logo", "candidate_required_location", "salary", "description"]
    (spark.createDataFrame(rows, "pull_id bigint, id bigint, publication_date string")
     .withColumns({"snapshot_date": F.lit("2026-01-05").cast("date"), "line_no": F.col("id"), "tags": F.array(F.lit("bread"))})
     .withColumns({c: F.lit("x") for c in text})
     .withColumn("part", F.col("pull_id").cast("int")).write.partitionBy("part").parquet(f"{scratch}/postings_landed.parquet"))
    got = {str(r.day): r.n_postings for r in stream_postings_per_publication_day(spark, scratch).collect()}
    assert got == {"2025-11-30": 1, "2026-01-02": 2}
