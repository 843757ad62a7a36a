"""Streaming ingest of raw landed files and streaming daily counts of postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.operators.validate import type_landed_postings
from feedledger.plans.common import FeedTables
from feedledger.plans.ingest_jobs import FILE_POSTING_COLUMNS, validated_files
from feedledger.streaming.sources import run_until_caught_up, table_stream


def ingest_files_stream(spark: SparkSession, folder: str, root: str, max_files: int | None = None) -> DataFrame:
    """Type landed files as they arrive: valid postings and rejects are written per
    micro-batch (a replayed batch overwrites its own folders), progress is checkpointed."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        v = validated_files(batch)
        v.valid.select(*FILE_POSTING_COLUMNS).write.mode("overwrite").parquet(f"{root}/postings/batch={batch_id}")
        v.rejects.write.mode("overwrite").parquet(f"{root}/rejects/batch={batch_id}")

    run_until_caught_up(table_stream(spark, folder, "feed_files", max_files).writeStream
                        .option("checkpointLocation", f"{root}/_checkpoints/files").foreachBatch(handle))
    return spark.read.parquet(f"{root}/postings").select(*FILE_POSTING_COLUMNS)


def stream_feed_files_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed files ingested as a stream; equal to the batch ingest."""
    t = FeedTables(spark, tables_dir)
    return ingest_files_stream(spark, tables_dir, f"{t.work_dir}/files_stream")


def postings_per_publication_day_stream(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Distinct postings per publication day over streamed landed rows.

    Day windows on event time; no watermark, because rows may land weeks after their
    publication day and must still count.  The (day, posting) pairs seen so far are the
    checkpointed state."""
    rows = type_landed_postings(table_stream(spark, folder, "postings_landed")).valid
    pairs = (rows.where(F.col("publication_date").isNotNull())
             .select(F.window("publication_date", "1 day").start.alias("w"), "job_id")
             .dropDuplicates(["w", "job_id"]))
    counts = pairs.groupBy("w").agg(F.count(F.lit(1)).alias("n_postings"))
    target = f"{root}/postings_per_day"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.to_date("w").alias("day"), "n_postings").write.mode("overwrite").parquet(target)

    run_until_caught_up(counts.writeStream.outputMode("complete")
                        .option("checkpointLocation", f"{root}/_checkpoints/per_day").foreachBatch(publish))
    return spark.read.parquet(target)


def stream_postings_per_publication_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming count of distinct postings per publication day, late rows included."""
    t = FeedTables(spark, tables_dir)
    return postings_per_publication_day_stream(spark, tables_dir, f"{t.work_dir}/pub_day_stream")
