"""Profiles of one landed snapshot, salary readings and the notebook run as a job.

A snapshot is all landed rows of one pull (default the last loaded pull) as they landed:
repeats, NULL ids and raw text kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.functions.salary import has_bonus_words, salary_band, salary_estimate
from feedledger.operators import profile
from feedledger.plans.common import FeedTables


def _snapshot(spark: SparkSession, tables_dir: str, pull_id: int | None = None) -> DataFrame:
    t = FeedTables(spark, tables_dir)
    return t.landed.where(F.col("pull_id") == t.pull(pull_id).pull_id)


def table_shape(spark: SparkSession, tables_dir: str, pull_id: int | None = None) -> DataFrame:
    """Row count, column count and column names of one landed snapshot."""
    return profile.table_shape(_snapshot(spark, tables_dir, pull_id))


def category_counts(spark: SparkSession, tables_dir: str, pull_id: int | None = None) -> DataFrame:
    """Postings per non-NULL category, most frequent first."""
    return profile.value_counts(_snapshot(spark, tables_dir, pull_id), "category", "category", keep_null=False)


def location_counts(spark: SparkSession, tables_dir: str, pull_id: int | None = None) -> DataFrame:
    """Postings per whole location string, NULL included as its own row."""
    return profile.value_counts(_snapshot(spark, tables_dir, pull_id), "candidate_required_location",
                                "location", keep_null=True)


def tag_counts(spark: SparkSession, tables_dir: str, pull_id: int | None = None) -> DataFrame:
    """Tag occurrences, case-sensitive, repeats within a posting counted."""
    return profile.tag_counts(_snapshot(spark, tables_dir, pull_id))


def postings_per_day(spark: SparkSession, tables_dir: str, pull_id: int | None = None) -> DataFrame:
    """Postings per publication day; unparseable or NULL dates are left out."""
    return profile.postings_per_day(_snapshot(spark, tables_dir, pull_id))


def publication_range(spark: SparkSession, tables_dir: str, pull_id: int | None = None) -> DataFrame:
    """Earliest and latest publication time."""
    return profile.publication_range(_snapshot(spark, tables_dir, pull_id))


def snapshot_preview(spark: SparkSession, tables_dir: str, pull_id: int | None = None) -> DataFrame:
    """First five rows by id (NULL last), then line number."""
    return profile.preview(_snapshot(spark, tables_dir, pull_id),
                           [F.col("id").asc_nulls_last(), F.col("line_no").asc()], 5)


def top_tags(spark: SparkSession, tables_dir: str, pull_id: int | None = None, k: int = 15) -> DataFrame:
    """The k most frequent tags (case-sensitive, NULL excluded), ranked."""
    counts = profile.tag_counts(_snapshot(spark, tables_dir, pull_id)).where(F.col("tag").isNotNull())
    return profile.top_k(counts, "tag", k)


def top_locations(spark: SparkSession, tables_dir: str, pull_id: int | None = None, k: int = 20) -> DataFrame:
    """The k most frequent whole location strings (NULL counts as a value), ranked."""
    counts = profile.value_counts(_snapshot(spark, tables_dir, pull_id), "candidate_required_location",
                                  "location", keep_null=True)
    return profile.top_k(counts, "location", k)


def locations_matching_remote(spark: SparkSession, tables_dir: str, pull_id: int | None = None,
                              text: str = "remote") -> DataFrame:
    """Location counts whose text contains the given word in any case."""
    counts = location_counts(spark, tables_dir, pull_id)
    return counts.where(F.lower("location").contains(text.lower()))


def salary_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-number salary estimate for every landed row, by the digit rule."""
    t = FeedTables(spark, tables_dir)
    return t.landed.select("pull_id", "line_no", "id", "salary",
                           salary_estimate(F.col("salary")).alias("salary_usd_estimate"))


def salary_preview(spark: SparkSession, tables_dir: str, pull_id: int | None = None, n: int = 10) -> DataFrame:
    """First rows of a snapshot that have a salary estimate, by id then line number."""
    s = _snapshot(spark, tables_dir, pull_id).select(
        "id", "line_no", "salary", salary_estimate(F.col("salary")).alias("salary_usd_estimate"))
    s = s.where(F.col("salary_usd_estimate").isNotNull())
    return profile.preview(s, [F.col("id").asc_nulls_last(), F.col("line_no").asc()], n).select(
        "id", "salary", "salary_usd_estimate")


def salary_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum, mean and bonus flag read from each distinct salary text."""
    t = FeedTables(spark, tables_dir)
    texts = t.landed.where(F.col("salary").isNotNull()).select("salary").distinct()
    lo, hi, mean = salary_band(F.col("salary"))
    return texts.select("salary", lo.alias("salary_min"), hi.alias("salary_max"),
                        mean.alias("salary_mean"), has_bonus_words(F.col("salary")).alias("has_bonus"))


def snapshot_profile(spark: SparkSession, tables_dir: str, pull_id: int | None = None) -> DataFrame:
    """The exploration notebook as one job: load a snapshot, profile it, enrich salaries
    and write every summary to the job folder.  Returns one row per summary written with
    its row count and location."""
    t = FeedTables(spark, tables_dir)
    snap = t.landed.where(F.col("pull_id") == t.pull(pull_id).pull_id)
    enriched = snap.withColumn("salary_usd_estimate", salary_estimate(F.col("salary")))
    summaries = {
        "table_shape": profile.table_shape(snap),
        "category_counts": profile.value_counts(snap, "category", "category", keep_null=False),
        "location_counts": profile.value_counts(snap, "candidate_required_location", "location", keep_null=True),
        "tag_counts": profile.tag_counts(snap),
        "postings_per_day": profile.postings_per_day(snap),
        "publication_range": profile.publication_range(snap),
        "salary_preview": profile.preview(enriched.where(F.col("salary_usd_estimate").isNotNull()),
                                          [F.col("id").asc_nulls_last(), F.col("line_no").asc()], 10),
    }
    rows = []
    for name, df in summaries.items():
        path = f"{t.work_dir}/profile/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "summary string, n_rows bigint, path string")


# ---------------------------------------------------------------------------
# The same profiles in DuckDB SQL, independent tests of the jobs above
# ---------------------------------------------------------------------------

# The last loaded pull that has landed rows.
LAST_LOADED_PULL_SQL = """(SELECT pull_id FROM feed_pulls
  WHERE loaded AND pull_id IN (SELECT pull_id FROM postings_landed)
  ORDER BY pulled_at DESC LIMIT 1)"""

_PARSED_PUB = """CASE WHEN regexp_full_match(publication_date, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}')
  THEN CAST(try_strptime(replace(publication_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END"""

CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS n FROM postings_landed
WHERE pull_id = {LAST_LOADED_PULL_SQL} AND category IS NOT NULL
GROUP BY category ORDER BY n DESC, category
"""

LOCATION_COUNTS_SQL = f"""
SELECT candidate_required_location AS location, count(*) AS n FROM postings_landed
WHERE pull_id = {LAST_LOADED_PULL_SQL}
GROUP BY candidate_required_location ORDER BY n DESC, location NULLS LAST
"""

TAG_COUNTS_SQL = f"""
SELECT tag, count(*) AS n FROM (
  SELECT unnest(tags) AS tag FROM postings_landed WHERE pull_id = {LAST_LOADED_PULL_SQL}
) t GROUP BY tag ORDER BY n DESC, tag NULLS LAST
"""

POSTINGS_PER_DAY_SQL = f"""
SELECT CAST(p AS DATE) AS day, count(*) AS n FROM (
  SELECT {_PARSED_PUB} AS p FROM postings_landed WHERE pull_id = {LAST_LOADED_PULL_SQL}
) t WHERE p IS NOT NULL GROUP BY day ORDER BY day
"""

PUBLICATION_RANGE_SQL = f"""
SELECT min(p) AS earliest, max(p) AS latest FROM (
  SELECT {_PARSED_PUB} AS p FROM postings_landed WHERE pull_id = {LAST_LOADED_PULL_SQL}
) t
"""

TABLE_SHAPE_SQL = f"""
SELECT (SELECT count(*) FROM postings_landed WHERE pull_id = {LAST_LOADED_PULL_SQL}) AS n_rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'postings_landed') AS INTEGER) AS n_columns,
       (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns
         WHERE table_name = 'postings_landed') AS column_names
"""

_NUMS = "list_transform(regexp_extract_all(replace({s}, ',', ''), '[0-9]+'), lambda x: TRY_CAST(x AS BIGINT))"

SALARY_ESTIMATES_SQL = """
SELECT pull_id, line_no, id, salary,
  CASE WHEN salary IS NULL OR list_bool_or(list_transform(nums, lambda x: x IS NULL)) THEN NULL
       WHEN len(nums) = 0 THEN NULL
       WHEN len(nums) = 1 THEN nums[1]
       ELSE CAST((CAST(nums[1] AS HUGEINT) + nums[2]) // 2 AS BIGINT) END AS salary_usd_estimate
FROM (SELECT *, """ + _NUMS.format(s="lower(salary)") + """ AS nums FROM postings_landed) t
"""

SALARY_BANDS_SQL = """
SELECT salary,
  CASE WHEN bad THEN NULL ELSE nums[1] END AS salary_min,
  CASE WHEN bad THEN NULL ELSE coalesce(nums[2], nums[1]) END AS salary_max,
  CASE WHEN bad OR len(nums) = 0 THEN NULL
       ELSE CAST((CAST(nums[1] AS HUGEINT) + coalesce(nums[2], nums[1])) AS DOUBLE) / 2 END AS salary_mean,
  (contains(lower(salary), 'bonus') OR contains(lower(salary), 'performance')
   OR contains(lower(salary), 'commission')) AS has_bonus
FROM (
  SELECT salary, nums, coalesce(list_bool_or(list_transform(nums, lambda x: x IS NULL)), false) AS bad
  FROM (SELECT DISTINCT salary, """ + _NUMS.format(s="salary") + """ AS nums
        FROM postings_landed WHERE salary IS NOT NULL) d
) t
"""

TOP_TAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n FROM (
  SELECT tag, count(*) AS n FROM (
    SELECT unnest(tags) AS tag FROM postings_landed WHERE pull_id = {LAST_LOADED_PULL_SQL}
  ) t WHERE tag IS NOT NULL GROUP BY tag
) c QUALIFY rank <= 15
"""

TOP_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, location NULLS LAST) AS INTEGER) AS rank, location, n FROM (
  SELECT candidate_required_location AS location, count(*) AS n FROM postings_landed
  WHERE pull_id = {LAST_LOADED_PULL_SQL} GROUP BY candidate_required_location
) c QUALIFY rank <= 20
"""

LOCATIONS_MATCHING_REMOTE_SQL = f"""
SELECT candidate_required_location AS location, count(*) AS n FROM postings_landed
WHERE pull_id = {LAST_LOADED_PULL_SQL} AND contains(lower(candidate_required_location), 'remote')
GROUP BY candidate_required_location
"""

SALARY_PREVIEW_SQL = """
SELECT id, salary, salary_usd_estimate FROM (""" + SALARY_ESTIMATES_SQL + f""") e
WHERE pull_id = {LAST_LOADED_PULL_SQL} AND salary_usd_estimate IS NOT NULL
ORDER BY id NULLS LAST, line_no LIMIT 10
"""
