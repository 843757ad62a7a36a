"""Dashboard and behaviour analytics over the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedledger.functions.salary import salary_estimate
from feedledger.functions.timeparse import ts_lit
from feedledger.plans.common import FeedTables
from feedledger.plans.ingest_jobs import DEDUPED_POSTINGS_SQL
from feedledger.plans.marts_jobs import Warehouse


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(FeedTables(spark, tables_dir))


def _flag_sums(df: DataFrame, day: F.Column, new: F.Column, updated: F.Column, deleted: F.Column) -> DataFrame:
    return df.groupBy(F.to_date(day).alias("day")).agg(
        F.sum(new.cast("bigint")).alias("new"),
        F.sum(updated.cast("bigint")).alias("updated"),
        F.sum(deleted.cast("bigint")).alias("deleted"),
    )


def lifecycle_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings new, updated and deleted per day, each posting counted once in its latest
    state (on the day of that state); past days change as postings move on."""
    f = _wh(spark, tables_dir).fact_lifecycle
    return _flag_sums(f, F.col("meta_insert_date_dwh"), F.col("meta_is_new"),
                      F.col("meta_is_updated"), F.col("meta_is_deleted"))


def changes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row counted on its load day as new, updated or deleted; a day's counts
    never change once later pulls are applied."""
    v = _wh(spark, tables_dir).versions
    live = F.col("meta_is_deleted") == 0
    return _flag_sums(v, F.col("meta_insert_date"), live & (F.col("meta_version") == 1),
                      live & (F.col("meta_version") > 1), F.col("meta_is_deleted") == 1)


def posting_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days postings stay open, postings, publication days and postings per day."""
    f = _wh(spark, tables_dir).fact_lifecycle
    k = f.agg(F.avg("job_open_days").alias("avg_open_days"),
              F.count(F.lit(1)).alias("postings"),
              F.count_distinct(F.to_date("publication_date")).alias("publication_days"))
    return k.withColumn("postings_per_day", F.col("postings") / F.col("publication_days"))


def open_days_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category (NULL its own group): postings, deletions and mean open days."""
    f = _wh(spark, tables_dir).fact_lifecycle
    return f.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("meta_is_deleted").cast("bigint").alias("deleted"),
        F.avg("job_open_days").alias("avg_open_days"))


def salary_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category of active postings: postings, those with a salary estimate, and the
    mean estimate."""
    cur = _wh(spark, tables_dir).current
    est = salary_estimate(F.col("salary"))
    return cur.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.count(est).alias("n_estimated"),
        F.avg(est).alias("avg_estimate"))


def update_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first-load day: cohort size and how many postings were updated or deleted n days
    later."""
    v = _wh(spark, tables_dir).versions
    first = F.min("meta_insert_date").over(Window.partitionBy("job_id"))
    rows = v.select("job_id", "meta_is_deleted", F.to_date("meta_insert_date").alias("d"),
                    F.to_date(first).alias("cohort_day"))
    later = rows.withColumn("days_after", F.datediff("d", "cohort_day")).where("days_after >= 1")
    moves = later.groupBy("cohort_day", "days_after").agg(
        F.count_distinct(F.when(F.col("meta_is_deleted") == 0, F.col("job_id"))).alias("updated"),
        F.count_distinct(F.when(F.col("meta_is_deleted") == 1, F.col("job_id"))).alias("deleted"))
    sizes = v.where(F.col("meta_version") == 1).groupBy(
        F.to_date("meta_insert_date").alias("cohort_day")).agg(F.count(F.lit(1)).alias("cohort_size"))
    return moves.join(sizes, "cohort_day").select(
        "cohort_day", F.col("days_after").cast("int").alias("days_after"), "cohort_size",
        "updated", "deleted")


def active_at_noon(versions: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Postings active at 12:00 of each day in [first_day, last_day].

    Instead of joining versions to a table of instants, each live version generates the
    instants inside its own half-open validity [meta_valid_from, meta_valid_until); the
    output size is the answer size and no row is compared with instants it cannot hold."""
    noon = F.expr("INTERVAL 12 HOURS")
    start = F.to_date("meta_valid_from")
    start = F.when(F.col("meta_valid_from") <= F.to_timestamp_ntz(start) + noon, start).otherwise(F.date_add(start, 1))
    until = F.col("meta_valid_until")
    end = F.when(until.isNull(), F.lit(last_day)).otherwise(
        F.when(until > F.to_timestamp_ntz(F.to_date(until)) + noon, F.to_date(until)).otherwise(F.date_sub(F.to_date(until), 1)))
    lo = F.greatest(start, F.lit(first_day))
    hi = F.least(end, F.lit(last_day))
    live = versions.where(F.col("meta_is_deleted") == 0).select(
        "job_id", "meta_version", "title", lo.alias("lo"), hi.alias("hi")).where("lo <= hi")
    days = live.select(F.explode(F.sequence("lo", "hi")).alias("day"), "job_id", "meta_version", "title")
    return days.select((F.to_timestamp_ntz("day") + noon).alias("as_of"), "job_id", "meta_version", "title")


def state_as_of(spark: SparkSession, tables_dir: str, first_day: dt.date | None = None,
                last_day: dt.date | None = None) -> DataFrame:
    """Which postings were active at 12:00 of each day from the first to the last loaded
    pull's date (or the given days), from the versioned history."""
    t = FeedTables(spark, tables_dir)
    wh = Warehouse(t)
    first_day = first_day or t.loaded_pulls[0].snapshot_date
    last_day = last_day or t.loaded_pulls[-1].snapshot_date
    return active_at_noon(wh.versions, first_day, last_day)


def relisted_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings deleted and later listed again: how often, and the latest re-listing."""
    v = _wh(spark, tables_dir).versions
    prev_deleted = F.lag("meta_is_deleted").over(Window.partitionBy("job_id").orderBy("meta_insert_date"))
    after = v.select("job_id", "meta_insert_date", prev_deleted.alias("p")).where(F.col("p") == 1)
    return after.groupBy("job_id").agg(F.count(F.lit(1)).alias("n_relistings"),
                                       F.max("meta_insert_date").alias("last_relisted"))


def aged_out_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current postings the last pull no longer lists: they aged past the lookback, so no
    tombstone was ever written for them."""
    t = FeedTables(spark, tables_dir)
    cur = Warehouse(t).current
    last = t.loaded_pulls[-1].pull_id
    listed = t.landed.where(F.col("pull_id") == last).where(F.col("id").isNotNull()).select(F.col("id").alias("job_id"))
    return cur.join(listed, "job_id", "left_anti").select("job_id", "publication_date", "meta_insert_date")


def never_logged_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings seen in loaded pulls but never written to the change log (always older
    than the lookback, or undated)."""
    t = FeedTables(spark, tables_dir)
    log = Warehouse(t).log
    ids = [p.pull_id for p in t.loaded_pulls]
    runs = F.broadcast(t.pulls.select("pull_id", "pulled_at"))
    seen = t.typed.valid.where(F.col("pull_id").isin(ids)).join(runs, "pull_id").groupBy("job_id").agg(
        F.min("pulled_at").alias("first_seen"), F.count_distinct("pull_id").alias("n_pulls"))
    return seen.join(log.select("job_id"), "job_id", "left_anti")


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings first seen more than 48 hours after their publication time."""
    t = FeedTables(spark, tables_dir)
    rows = t.snapshots_of(t.loaded_pulls)
    first = rows.groupBy("job_id").agg(F.min_by(F.struct("meta_insert_date", "publication_date"),
                                                 "meta_insert_date").alias("f"))
    lag = F.timestamp_diff("MICROSECOND", F.col("publication_date"), F.col("first_seen")) / F.lit(3.6e9)
    return (first.select("job_id", F.col("f.publication_date").alias("publication_date"),
                         F.col("f.meta_insert_date").alias("first_seen"))
            .where(F.col("publication_date").isNotNull())
            .withColumn("lag_hours", lag.cast("double")).where(F.col("lag_hours") > 48))


def open_postings_by_pull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded pull: rows, distinct ids, ids never seen before and ids gone since the
    previous pull."""
    t = FeedTables(spark, tables_dir)
    pulls = t.loaded_pulls
    order = spark.createDataFrame([(p.pull_id, i) for i, p in enumerate(pulls)], "pull_id bigint, ord int")
    landed = t.landed.join(F.broadcast(order), "pull_id")
    sizes = landed.groupBy("pull_id", "ord").agg(F.count(F.lit(1)).alias("n_rows"),
                                                 F.count_distinct("id").alias("n_ids"))
    seen = landed.where(F.col("id").isNotNull()).select("id", "ord").distinct()
    w = Window.partitionBy("id").orderBy("ord")
    marks = seen.select("id", "ord", F.lead("ord").over(w).alias("next_ord"),
                        F.min("ord").over(Window.partitionBy("id")).alias("first_ord"))
    new = marks.where(F.col("ord") == F.col("first_ord")).groupBy("ord").agg(F.count(F.lit(1)).alias("n_new"))
    gone = (marks.where(F.col("next_ord").isNull() | (F.col("next_ord") != F.col("ord") + 1))
            .where(F.col("ord") + 1 < len(pulls))
            .groupBy((F.col("ord") + 1).alias("ord")).agg(F.count(F.lit(1)).alias("n_gone")))
    return (sizes.join(new, "ord", "left").join(gone, "ord", "left")
            .select("pull_id", "n_rows", "n_ids",
                    F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
                    F.coalesce("n_gone", F.lit(0)).cast("bigint").alias("n_gone")))


def company_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employer over all landed rows: rows, distinct postings and pulls present.

    Distinct counts shuffle on (company, value) before counting per company, so one very
    large employer is spread over many tasks rather than landing in one."""
    t = FeedTables(spark, tables_dir)
    return t.landed.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_postings"),
        F.count_distinct("pull_id").alias("n_pulls"))


def postings_by_company_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active postings by company and location through the star schema.

    Facts are counted per (company key, location key) first - partial aggregation before
    the shuffle, so one employer holding a large share of the postings costs one row per
    task - and only those counts meet the dimensions.  The company dimension is reduced to
    distinct (key, name) so two logos do not double-count."""
    wh = _wh(spark, tables_dir)
    per_keys = wh.fact_active.groupBy("dim_company_key", "dim_location_key").agg(F.count(F.lit(1)).alias("n"))
    comp = wh.dim_company.select("dim_company_key", "company_name").distinct()
    loc = wh.dim_location.select("dim_location_key", "location_name")
    return (per_keys.join(comp, "dim_company_key").join(loc, "dim_location_key")
            .groupBy("company_name", "location_name").agg(F.sum("n").alias("n")))


def postings_with_tag(spark: SparkSession, tables_dir: str, tag: str = "python") -> DataFrame:
    """Active postings carrying a tag, found through the bridge (exact match after
    lower-casing, no trimming); each posting once."""
    wh = _wh(spark, tables_dir)
    hits = wh.bridge.where(F.col("tag") == tag).select("job_id")
    return wh.current.join(hits, "job_id", "left_semi").select("job_id", "title")


# Tags compared between the bridge search and a substring search on the flat table.
SEARCH_TAGS = ("sql", "python", "react")


def star_vs_flat_tag_search(spark: SparkSession, tables_dir: str, tags: tuple[str, ...] = SEARCH_TAGS) -> DataFrame:
    """Exact tag search through the bridge against substring search on the flat active
    table (which also matches 'python ' and 'React.js')."""
    wh = _wh(spark, tables_dir)
    wanted = spark.createDataFrame([(x,) for x in tags], "tag string")
    bridge = (wh.bridge.where(F.col("tag").isin(list(tags))).select("tag", "job_id").distinct()
              .groupBy("tag").agg(F.count(F.lit(1)).alias("n_bridge")))
    probe = F.array(*[F.lit(x) for x in tags])
    flat = (wh.current.select("job_id", F.explode("tags").alias("e"))
            .select("job_id", F.explode(F.filter(probe, lambda p: F.lower("e").contains(p))).alias("tag"))
            .distinct().groupBy("tag").agg(F.count(F.lit(1)).alias("n_like")))
    return wanted.join(bridge, "tag", "left").join(flat, "tag", "left").select(
        "tag", F.coalesce("n_bridge", F.lit(0)).cast("bigint").alias("n_bridge"),
        F.coalesce("n_like", F.lit(0)).cast("bigint").alias("n_like"))


def tag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag co-occurrence among active postings: postings carrying each pair of tags.

    Pairs are formed inside each posting's own tag list (lower-cased, untrimmed, NULL
    dropped, de-duplicated, sorted), so no rows are joined with each other."""
    cur = _wh(spark, tables_dir).current
    tags = F.array_sort(F.array_distinct(F.filter(F.transform("tags", F.lower), lambda x: x.isNotNull())))
    per = cur.select(tags.alias("t")).where(F.size("t") >= 2)
    pairs = F.flatten(F.transform("t", lambda a, i: F.transform(
        F.slice("t", i + 2, F.size("t")), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return (per.select(F.explode(pairs).alias("p")).groupBy("p.tag_a", "p.tag_b")
            .agg(F.count(F.lit(1)).alias("n")))


# The same per-employer activity in DuckDB SQL, an independent test.
COMPANY_ACTIVITY_SQL = """
SELECT company_name, count(*) AS n_rows, count(DISTINCT id) AS n_postings,
       count(DISTINCT pull_id) AS n_pulls
FROM postings_landed GROUP BY company_name
"""


def salary_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose salary text changed from one version to the next, with both texts
    and both single-number estimates (NULL where no estimate can be read)."""
    v = _wh(spark, tables_dir).versions.where(F.col("meta_is_deleted") == 0)
    w = Window.partitionBy("job_id").orderBy("meta_insert_date")
    prev = v.select("job_id", "meta_insert_date", "meta_version", "salary",
                    F.lag("salary").over(w).alias("old_salary"),
                    F.lag("meta_version").over(w).alias("old_version"))
    changed = prev.where(F.col("old_version").isNotNull() & ~F.col("salary").eqNullSafe(F.col("old_salary")))
    return changed.select(
        "job_id", F.col("meta_insert_date").alias("changed_at"), "old_salary",
        F.col("salary").alias("new_salary"),
        salary_estimate(F.col("old_salary")).alias("old_estimate"),
        salary_estimate(F.col("salary")).alias("new_estimate"))


# Days after first being seen at which survival is reported.
SURVIVAL_DAYS = (7, 14, 30)


def posting_survival(spark: SparkSession, tables_dir: str, days: tuple[int, ...] = SURVIVAL_DAYS) -> DataFrame:
    """Per category: of the postings observable for d days after they were first seen, how
    many were open d days later, by the version valid at that instant (a posting that one
    short pull missed is open again with the next)."""
    wh = _wh(spark, tables_dir)
    return survival(wh.versions, wh.run_ts, days)


def survival(versions: DataFrame, run_ts: dt.datetime, days: tuple[int, ...] = SURVIVAL_DAYS) -> DataFrame:
    by_time = Window.partitionBy("job_id").orderBy("meta_insert_date")
    first = F.first("meta_insert_date").over(by_time)
    found = versions.select("meta_insert_date", "meta_valid_until", "meta_is_deleted", first.alias("first_seen"),
                            F.first("category").over(by_time).alias("category"))
    at = F.col("first_seen") + F.make_dt_interval(F.col("days"))
    valid = (F.col("meta_insert_date") <= at) & (F.col("meta_valid_until").isNull() | (F.col("meta_valid_until") > at))
    return (found.withColumn("days", F.explode(F.array(*map(F.lit, days)))).where(valid & (at <= ts_lit(run_ts)))
            .groupBy("category", "days").agg(F.count(F.lit(1)).alias("at_risk"), F.sum(1 - F.col("meta_is_deleted")).alias("still_open"))
            .withColumn("share_open", F.col("still_open") / F.col("at_risk")))


# Late arrivals in DuckDB SQL over the de-duplicated rows of loaded pulls (an independent test).
def _late_arrivals_sql() -> str:
    return f"""
SELECT job_id, publication_date, first_seen,
       date_diff('microsecond', publication_date, first_seen) / 3600000000.0 AS lag_hours
FROM (
  SELECT d.job_id, arg_min_null(d.publication_date, p.pulled_at) AS publication_date, min(p.pulled_at) AS first_seen
  FROM ({DEDUPED_POSTINGS_SQL}) d JOIN feed_pulls p ON d.pull_id = p.pull_id
  WHERE p.loaded GROUP BY d.job_id
) f
WHERE publication_date IS NOT NULL
  AND date_diff('microsecond', publication_date, first_seen) / 3600000000.0 > 48
"""


LATE_ARRIVALS_SQL = _late_arrivals_sql()

OPEN_POSTINGS_BY_PULL_SQL = """
WITH pulls AS (
  SELECT pull_id, row_number() OVER (ORDER BY pulled_at, pull_id) - 1 AS ord FROM feed_pulls
  WHERE loaded AND pull_id IN (SELECT pull_id FROM postings_landed)
), seen AS (
  SELECT DISTINCT l.id, p.ord FROM postings_landed l JOIN pulls p USING (pull_id) WHERE l.id IS NOT NULL
), marks AS (
  SELECT id, ord, lead(ord) OVER (PARTITION BY id ORDER BY ord) AS next_ord,
         min(ord) OVER (PARTITION BY id) AS first_ord FROM seen
)
SELECT p.pull_id,
  (SELECT count(*) FROM postings_landed l WHERE l.pull_id = p.pull_id) AS n_rows,
  (SELECT count(DISTINCT l.id) FROM postings_landed l WHERE l.pull_id = p.pull_id) AS n_ids,
  (SELECT count(*) FROM marks m WHERE m.ord = p.ord AND m.first_ord = p.ord) AS n_new,
  (SELECT count(*) FROM marks m WHERE m.ord = p.ord - 1 AND (m.next_ord IS NULL OR m.next_ord <> p.ord)) AS n_gone
FROM pulls p
"""
