"""Ingest jobs: typing landed rows, reading raw landed files, landing dated copies, the raw
staging table and the legacy CSV exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedledger.functions.timeparse import parse_feed_timestamp, ts_lit
from feedledger.operators.validate import (
    TYPED_COLUMNS, Validated, dedupe_per_pull, type_records, variant_is_object,
)
from feedledger.plans.common import FeedTables
from feedledger.sources import published, writers
from feedledger.sources.landed_files import file_records
from feedledger.sources.tables import Pull, pulls_with_files

FILE_POSTING_COLUMNS = [
    "pull_id", "file_name", "job_id", "title", "category", "job_type", "url", "company",
    "company_logo", "publication_date", "candidate_location", "salary", "description", "tags",
    "meta_hash", "meta_business_key_hash",
]

# Landed-file record columns in API names, for legacy exports.
API_COLUMNS = [
    ("job_id", "id"), ("title", "title"), ("category", "category"), ("job_type", "job_type"),
    ("url", "url"), ("company", "company_name"), ("company_logo", "company_logo"),
    ("publication_date", "publication_date"), ("candidate_location", "candidate_required_location"),
    ("salary", "salary"), ("description", "description"), ("tags", "tags"),
]

LEGACY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("job_type", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("company_name", T.StringType()),
    T.StructField("company_logo", T.StringType()), T.StructField("publication_date", T.TimestampNTZType()),
    T.StructField("candidate_required_location", T.StringType()), T.StructField("salary", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("tags", T.StringType()),
])


def type_and_validate_postings(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every valid landed row typed, with content and key digests; invalid rows go to the
    rejects table of the job folder (strict mode fails instead)."""
    t = FeedTables(spark, tables_dir)
    v = t.typed
    if strict:
        return v.strict()
    t.materialize("rejects", v.rejects)
    return v.valid.select(*TYPED_COLUMNS)


def dedupe_pull_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per (pull, posting id), chosen deterministically."""
    t = FeedTables(spark, tables_dir)
    return dedupe_per_pull(t.typed.valid).select(*TYPED_COLUMNS)


def validated_files(files: DataFrame) -> Validated:
    """Typed postings of raw landed files, with rejects carrying file, position and reason."""
    return type_records(file_records(files), carry=["pull_id", "file_name"])


def ingest_feed_files(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Read landed files of every format into typed postings; malformed records and files
    are written to the job's rejects table (or fail the job in strict mode)."""
    t = FeedTables(spark, tables_dir)
    v = validated_files(t.files)
    if strict:
        return v.strict().select(*FILE_POSTING_COLUMNS)
    t.materialize("file_rejects", v.rejects)
    return v.valid.select(*FILE_POSTING_COLUMNS)


def _object_records(files: DataFrame) -> DataFrame:
    """Records that parse as JSON objects (valid postings or not), with their JSON text."""
    recs = file_records(files)
    return recs.where(F.col("reason").isNull() & variant_is_object(F.col("record"))).withColumn(
        "line", F.to_json("record"))


def json_array_to_ndjson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Array and envelope landing files rewritten as NDJSON, one record per line with every
    field kept, written per snapshot date; returns (file_name, position, line)."""
    t = FeedTables(spark, tables_dir)
    arrays = t.files.where(F.col("file_format").isin("envelope", "json_array"))
    recs = file_records(arrays).where(F.col("position") > 0).where(F.col("record").isNotNull())
    dates = F.broadcast(t.pulls.select("pull_id", "snapshot_date"))
    out = recs.join(dates, "pull_id").select("snapshot_date", "file_name", "position",
                                             F.to_json("record").alias("line"))
    path = f"{t.work_dir}/landing_ndjson"
    out.select("snapshot_date", "line").write.partitionBy("snapshot_date").mode("overwrite").text(path)
    return out.select("file_name", "position", "line")


def land_snapshot(records: DataFrame, root: str, day: dt.date) -> int:
    """Land one pull's records under ``<root>/<day>/`` as NDJSON and as JSON arrays.
    Each copy replaces only that date's folder, also when there are no records."""
    lines = records.select("line")
    n = lines.count()
    writers.write_ndjson(lines, f"{root}/{day.isoformat()}/ndjson")
    writers.write_json_arrays(lines, f"{root}/{day.isoformat()}/json", n)
    return n


def read_landed_day(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """Records landed for one date (its NDJSON copy), one variant per record; only that
    date's folder is listed and read."""
    text = spark.read.text(f"{root}/{day.isoformat()}/ndjson")
    return text.select(F.try_parse_json("value").alias("record"))


def land_pull_files(spark: SparkSession, tables_dir: str, pull_ids: list[int] | None = None) -> DataFrame:
    """Land each pull's parseable records under a folder for its snapshot date, once as
    NDJSON and once as JSON arrays; returns the records written per date."""
    t = FeedTables(spark, tables_dir)
    pulls = pulls_with_files(t.pulls, t.files)
    if pull_ids is not None:
        pulls = [p for p in pulls if p.pull_id in set(pull_ids)]
    root = f"{t.work_dir}/landing"
    recs = t.materialize("landing_records", _object_records(t.files).select("pull_id", "line"))
    counts = []
    for p in pulls:
        n = land_snapshot(recs.where(F.col("pull_id") == p.pull_id), root, p.snapshot_date)
        counts.append((p.snapshot_date, n))
    return spark.createDataFrame(counts, "snapshot_date date, records bigint")


def _last_pull(t: FeedTables) -> Pull:
    row = t.pulls.orderBy(F.col("pulled_at").desc(), F.col("pull_id").desc()).limit(1).collect()[0]
    return Pull(row.pull_id, row.snapshot_date, row.pulled_at)


def _pull_by_id(t: FeedTables, pull_id: int | None) -> Pull:
    if pull_id is None:
        return _last_pull(t)
    row = t.pulls.where(F.col("pull_id") == pull_id).collect()[0]
    return Pull(row.pull_id, row.snapshot_date, row.pulled_at)


def unparseable_records(files: DataFrame) -> DataFrame:
    """Lines, files or elements of landed files that are not JSON objects, with reasons."""
    recs = file_records(files)
    return recs.where(F.col("reason").isNotNull() | ~variant_is_object(F.col("record"))).select(
        "pull_id", "file_name", "position",
        F.coalesce(F.col("reason"), F.lit("record is not an object")).alias("reason"))


def staged_records(files: DataFrame, pull: Pull, strict: bool = False) -> DataFrame:
    """A pull's records as untyped JSON text tagged with load time and source date;
    unparseable lines fail in strict mode."""
    recs = file_records(files.where(F.col("pull_id") == pull.pull_id))
    if strict:
        bad = unparseable_records(files.where(F.col("pull_id") == pull.pull_id)).limit(1).collect()
        if bad:
            raise ValueError(f"unparseable record in {bad[0].file_name} at {bad[0].position}")
    ok = recs.where(F.col("reason").isNull() & variant_is_object(F.col("record")))
    return ok.select(ts_lit(pull.pulled_at).alias("ingested_at"),
                     F.lit(pull.snapshot_date).alias("source_date"),
                     F.to_json("record").alias("raw_data"))


def load_raw_staging(spark: SparkSession, tables_dir: str, pull_id: int | None = None,
                     strict: bool = False, warehouse: str | None = None) -> DataFrame:
    """Replace the raw staging table (sta/jobs_raw) with one pull's records (default the last
    pull).  It is created if missing, and a rerun gives the same table.  ``warehouse`` is the
    folder of an existing warehouse; without it the job starts a new one."""
    t = FeedTables(spark, tables_dir, work=warehouse)
    pull = _pull_by_id(t, pull_id)
    rows = staged_records(t.files, pull, strict).select(
        F.monotonically_increasing_id().alias("raw_id"), "ingested_at", "source_date", "raw_data")
    if not strict:
        published.publish(unparseable_records(t.files.where(F.col("pull_id") == pull.pull_id)), f"{t.work_dir}/sta/jobs_raw_rejects")
    return published.publish(rows, f"{t.work_dir}/sta/jobs_raw")


def append_raw_by_source_date(spark: SparkSession, tables_dir: str, pull_id: int | None = None,
                              warehouse: str | None = None) -> DataFrame:
    """Append one pull's records to the legacy staging table tagged with the source date.
    New ids start above the table's largest id; a rerun on the same ``warehouse`` appends the
    records again.  A new warehouse starts with the rows of the legacy table."""
    t = FeedTables(spark, tables_dir, work=warehouse)
    pull, base = _pull_by_id(t, pull_id), f"{t.work_dir}/sta/jobs_raw_legacy"
    table = published.open_table(spark, base)
    if table is None:
        table = published.publish(t.staging.select(*writers.RAW_STAGING_SCHEMA.fieldNames()), base)
    top = table.agg(F.max("raw_id")).first()[0] or 0
    return published.extend(staged_records(t.files, pull).select(
        (F.lit(top + 1) + F.monotonically_increasing_id()).alias("raw_id"), "ingested_at", "source_date", "raw_data"), base)


def staging_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication date, job type and title projected out of the untyped staging payloads."""
    t = FeedTables(spark, tables_dir)
    v = F.try_parse_json("raw_data")
    obj = variant_is_object(v)
    return t.staging.select(
        "raw_id",
        F.when(obj, parse_feed_timestamp(F.try_variant_get(v, "$.publication_date", "string"))).alias("publication_date"),
        F.when(obj, F.try_variant_get(v, "$.job_type", "string")).alias("job_type"),
        F.when(obj, F.try_variant_get(v, "$.title", "string")).alias("title"),
    )


# ---------------------------------------------------------------------------
# Legacy publication-date slices (never fed to change detection)
# ---------------------------------------------------------------------------

def _api_names(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(a).alias(b) if a != "tags" else F.to_json("tags").alias("tags") for a, b in API_COLUMNS])


def _legacy_export(t: FeedTables, rows: DataFrame, name: str, data_day: dt.date) -> DataFrame:
    path = f"{t.work_dir}/legacy/{data_day.isoformat()}/{name}"
    writers.write_csv(_api_names(rows), path)
    return writers.read_csv(t.spark, path, LEGACY_SCHEMA)


def legacy_daily_slice_csv(spark: SparkSession, tables_dir: str, pull_id: int | None = None) -> DataFrame:
    """Postings of one pull (default the last loaded) published exactly two days before its
    date, exported as CSV under that data date and read back."""
    t = FeedTables(spark, tables_dir)
    p = t.pull(pull_id, default="last")
    day = p.snapshot_date - dt.timedelta(days=2)
    rows = t.snapshots_of([p]).where(F.to_date("publication_date") == F.lit(day))
    return _legacy_export(t, rows, "daily", day)


def legacy_historical_slice_csv(spark: SparkSession, tables_dir: str, pull_id: int | None = None) -> DataFrame:
    """Postings of one pull (default the first loaded) published three or more days before
    its date, exported as CSV and read back."""
    t = FeedTables(spark, tables_dir)
    p = t.pull(pull_id, default="first")
    day = p.snapshot_date - dt.timedelta(days=3)
    rows = t.snapshots_of([p]).where(F.to_date("publication_date") <= F.lit(day))
    return _legacy_export(t, rows, "historical", day)


def legacy_bootstrap_then_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy loading: the first pull's historical slice (no source date), then each later
    pull's daily slice tagged with its date, appended to a legacy staging table."""
    t = FeedTables(spark, tables_dir)
    pulls = t.loaded_pulls
    sched = spark.createDataFrame([(p.pull_id, p.snapshot_date, i == 0) for i, p in enumerate(pulls)],
                                  "pull_id bigint, sd date, first boolean")
    rows = t.snapshots_of(pulls).join(F.broadcast(sched), "pull_id")
    pub_day = F.to_date("publication_date")
    keep = (F.col("first") & (pub_day <= F.date_sub("sd", 3))) | (~F.col("first") & (pub_day == F.date_sub("sd", 2)))
    out = rows.where(keep).select(*[F.col(a).alias(b) if a != "tags" else F.to_json("tags").alias("tags")
                                    for a, b in API_COLUMNS],
                                  F.when(~F.col("first"), F.col("sd")).alias("source_date"))
    path = f"{t.work_dir}/sta/legacy_slices"
    out.write.mode("append").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


# ---------------------------------------------------------------------------
# Typed and de-duplicated postings in DuckDB SQL, independent tests of the jobs above
# ---------------------------------------------------------------------------

def _enc(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL THEN 'N' ELSE length({expr}) || ':' || {expr} END"


_TAGS_TEXT = "array_to_string(list_transform(tags, lambda e: " + _enc("e") + "), '')"

# Digest of the tracked columns in digest order, in DuckDB syntax.
CONTENT_DIGEST_SQL = "md5(concat(" + ", ".join([
    _enc("CAST(job_id AS VARCHAR)"), _enc("title"), _enc("company"), _enc("category"), _enc("url"),
    _enc("job_type"), _enc("strftime(publication_date, '%Y-%m-%d %H:%M:%S.%f')"),
    _enc("candidate_location"), _enc("salary"), _enc("description"),
    f"CASE WHEN tags IS NULL THEN 'N' ELSE length({_TAGS_TEXT}) || ':' || {_TAGS_TEXT} END",
]) + "))"

TYPED_POSTINGS_SQL = f"""
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(publication_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}')
         THEN try_strptime(replace(publication_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS pub
  FROM postings_landed
), typed AS (
  SELECT pull_id, snapshot_date, line_no, id AS job_id, title, category, job_type, url,
         company_name AS company, company_logo, CAST(pub AS TIMESTAMP) AS publication_date,
         candidate_required_location AS candidate_location, salary, description, tags
  FROM parsed
  WHERE id IS NOT NULL AND (publication_date IS NULL OR pub IS NOT NULL)
)
SELECT *, {CONTENT_DIGEST_SQL} AS meta_hash,
       md5({_enc("CAST(job_id AS VARCHAR)")}) AS meta_business_key_hash
FROM typed
"""

DEDUPED_POSTINGS_SQL = f"""
SELECT * FROM ({TYPED_POSTINGS_SQL}) t
QUALIFY row_number() OVER (PARTITION BY pull_id, job_id
                           ORDER BY meta_hash DESC, company_logo DESC NULLS LAST, line_no) = 1
"""

STAGING_PREVIEW_SQL = """
SELECT raw_id,
  CASE WHEN is_obj AND regexp_full_match(pd, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}')
       THEN CAST(try_strptime(replace(pd, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS publication_date,
  CASE WHEN is_obj THEN json_extract_string(raw_data, '$.job_type') END AS job_type,
  CASE WHEN is_obj THEN json_extract_string(raw_data, '$.title') END AS title
FROM (
  SELECT raw_id, raw_data,
         coalesce(json_valid(raw_data) AND json_type(raw_data) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_valid(raw_data) THEN json_extract_string(raw_data, '$.publication_date') END AS pd
  FROM staging_raw
) s
"""
