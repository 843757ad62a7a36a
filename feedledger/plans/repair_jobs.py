"""Checks and corrections of stored history: loaded rows against archived files, the log
without pulls that were cut short, and history from before the first pull."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedledger.functions.timeparse import ts_lit
from feedledger.operators.validate import dedupe_per_pull, record_id, record_tags, type_records, variant_is_object
from feedledger.plans.common import LOG_COLUMNS, FeedTables, apply_to_store, log_store, stored_log
from feedledger.sources.landed_files import file_records
from feedledger.sources.tables import read_table

TEXT_FIELDS = ("title", "category", "job_type", "url", "company_name", "company_logo", "publication_date",
               "candidate_required_location", "salary", "description")


def reconcile_archived_pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings on which loaded rows and archived raw files of the same pull disagree, with
    the numbers of records, rows and equal pairs."""
    return disagreements(read_table(spark, tables_dir, "archived_files"), read_table(spark, tables_dir, "postings_landed"))


def disagreements(files: DataFrame, landed: DataFrame) -> DataFrame:
    record = F.col("record")
    records = file_records(files).where(F.col("reason").isNull() & variant_is_object(record)).select(
        "pull_id", record_id(record)[0].alias("id"), record_tags(record).alias("tags"),
        *(F.try_variant_get(record, f"$.{name}", "string").alias(name) for name in TEXT_FIELDS))
    pulls = [r.pull_id for r in files.select("pull_id").distinct().collect()]  # a part of the pull schedule

    def content(rows: DataFrame, side: int) -> DataFrame:
        """Records and rows are compared by a digest of all fields but the id."""
        fields = F.to_json(F.struct("tags", *TEXT_FIELDS), {"ignoreNullFields": "false"})
        return rows.select("pull_id", "id", F.sha2(fields.cast("binary"), 256).alias("content"),
                           F.lit(1 - side).alias("record"), F.lit(side).alias("row"))

    both = content(records, 0).unionAll(content(landed.where(F.col("pull_id").isin(pulls)), 1))
    return (both.groupBy("pull_id", "id", "content").agg(F.sum("record").alias("record"), F.sum("row").alias("row"))
            .groupBy("pull_id", "id").agg(F.sum("record").alias("n_records"), F.sum("row").alias("n_rows"),
                                          F.sum(F.least("record", "row")).alias("n_matched"))
            .where("n_matched < n_records OR n_matched < n_rows"))


def withdraw_partial_pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a corrected log, as if pulls that were cut short had never been applied, and
    return how it differs from the stored one: rows to remove and rows to add."""
    t = FeedTables(spark, tables_dir)
    partial = {r.pull_id for r in t.pulls.where("status = 'partial'").select("pull_id").collect()}
    stored = stored_log(t)
    corrected = apply_to_store(t, log_store(t, "dwh/jobs_base_corrected"), [p for p in t.loaded_pulls if p.pull_id not in partial])

    def marked(log: DataFrame) -> DataFrame:
        fields = F.to_json(F.struct(*LOG_COLUMNS), {"ignoreNullFields": "false"})
        return log.select(*LOG_COLUMNS, F.sha2(fields.cast("binary"), 256).alias("content"))

    same = ["job_id", "meta_insert_date", "content"]
    stored, corrected = marked(stored), marked(corrected)
    return (stored.join(corrected.select(*same), same, "left_anti").select(F.lit("remove").alias("action"), *LOG_COLUMNS)
            .unionAll(corrected.join(stored.select(*same), same, "left_anti").select(F.lit("add").alias("action"), *LOG_COLUMNS)))


def backfill_legacy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log with history from the legacy staging table before the first pull.  Its
    loads are slices, not full lists, so they only add versions; all loaded pulls follow."""
    t = FeedTables(spark, tables_dir)
    staged = t.staging.where(F.col("ingested_at") < ts_lit(t.loaded_pulls[0].pulled_at))
    parsed = F.try_parse_json("raw_data")
    typed = type_records(staged.select("ingested_at", "raw_id", F.lit(0).alias("position"), parsed.alias("record"),
                                       F.when(parsed.isNull(), "invalid JSON").alias("reason")), ["ingested_at", "raw_id"])
    t.materialize("legacy_rejects", typed.rejects)
    recent = F.to_date("publication_date") >= F.date_sub(F.to_date("ingested_at"), t.spec.lookback_days)
    loads = dedupe_per_pull(typed.valid.where(recent), ("ingested_at", "job_id"))
    before = F.lag("meta_hash").over(Window.partitionBy("job_id").orderBy("ingested_at"))
    versions = t.materialize("legacy_versions", (
        loads.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("meta_hash")))
        .withColumn("meta_insert_date", F.col("ingested_at")).withColumn("meta_is_deleted", F.lit(0)).select(*LOG_COLUMNS)))
    store = log_store(t)
    newest = versions.agg(F.max("meta_insert_date")).first()[0]
    if newest is not None:
        store.append(versions, [newest], one_run=True)
    return apply_to_store(t, store, t.loaded_pulls).select(*LOG_COLUMNS)
