"""Change detection and history: the append-only change log and its views.

A feed returns its complete current list on every pull and keeps no history.  Each pull
is compared with stored state; rows that are new or whose content digest changed become
versions, and postings that were active but are no longer listed become tombstones (a
copy of their last state with the deleted flag).  Both sides of the comparison only see
rows whose event time lies inside the lookback window, and the state is "newest row per
key inside the window, unless it is a tombstone" - filter first, rank second, drop
tombstones last; any other order changes the result.

Two implementations of the same rules:

* ``snapshot_delta`` applies one pull declaratively (two anti-joins and a union); this is
  the daily job.
* ``replay_delta`` applies any number of pulls in one pass: the per-key decisions need
  only digests and day numbers, so a narrow per-key fold (one shuffle on the key) decides
  which rows to append and which earlier row each tombstone copies; only those rows are then
  read in full.  It replaces a loop of one Spark job per pull, whose plans would
  otherwise grow with every pull.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger.functions.timeparse import day_number, midnight_minus_days, ts_lit, ts_lits
from feedledger.operators.late import likely
from feedledger.spec import POSTINGS, FeedSpec

# Open end of a version's validity in the type-2 view.
VALID_TO_OPEN = dt.datetime(2999, 12, 31, 23, 59, 59, 999000)

EPOCH = dt.date(1970, 1, 1)


def cutoff(run_ts: dt.datetime, spec: FeedSpec) -> dt.datetime | None:
    if spec.lookback_days is None or spec.event_time is None:
        return None
    return midnight_minus_days(run_ts, spec.lookback_days)


def in_window(df: DataFrame, run_ts: dt.datetime, spec: FeedSpec) -> DataFrame:
    """Rows whose event time is at or after the lookback cutoff (NULL drops out)."""
    c = cutoff(run_ts, spec)
    if c is None:
        return df
    return df.where(F.col(spec.event_time) >= ts_lit(c))


def latest_per_key(df: DataFrame, key: str, ts: str = "meta_insert_date") -> DataFrame:
    """Newest row per key, tombstones included (row_number over a descending window; Spark
    plans it with a per-partition group limit before the shuffle)."""
    w = Window.partitionBy(key).orderBy(F.col(ts).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def comparison_state(log: DataFrame, run_ts: dt.datetime, spec: FeedSpec = POSTINGS) -> DataFrame:
    """State a pull is compared against: lookback filter, then newest per key, then drop
    tombstones."""
    newest = latest_per_key(in_window(log, run_ts, spec), spec.key)
    return newest.where(F.col("meta_is_deleted") == 0)


def compacted(log: DataFrame, run_ts: dt.datetime, spec: FeedSpec = POSTINGS, changed: DataFrame | None = None) -> DataFrame:
    """The log rows that ``comparison_state`` can still return at ``run_ts`` or later.

    A row is never again the newest inside the window once it is older than the lookback or a
    newer row of its key has an event time at least as late; the cutoff only grows.  Mostly one row a key is
    left.  With ``changed`` keys given, ``log`` was compacted before rows of those were added,
    and only they are looked at again; all others stay in the task that reads them."""
    rows = in_window(log, run_ts, spec)
    again = rows if changed is None else likely(rows, changed, [spec.key])
    newer = Window.partitionBy(spec.key).orderBy(F.desc("meta_insert_date"))
    if cutoff(run_ts, spec) is None:
        kept = again.withColumn("_newer", F.row_number().over(newer)).where("_newer = 1")
    else:
        latest = F.max(spec.event_time).over(newer.rowsBetween(Window.unboundedPreceding, -1))
        kept = again.withColumn("_newer", latest).where(F.col("_newer").isNull() | (F.col("_newer") < F.col(spec.event_time)))
    kept = kept.drop("_newer")
    return kept if changed is None else kept.unionByName(likely(rows, changed, [spec.key], keep=False))


def delta_keys(snapshot: DataFrame, log: DataFrame, run_ts: dt.datetime, spec: FeedSpec = POSTINGS,
               listed_keys: DataFrame | None = None) -> DataFrame:
    """Which rows one pull appends: the key and, for tombstones (``gone`` = 1), the load time of
    the state row they copy.  Reads keys, digests and event times only."""
    key, loaded = spec.key, "meta_insert_date"
    narrow = [c for c in (key, spec.event_time, loaded, "meta_hash", "meta_is_deleted") if c]
    snap = in_window(snapshot, run_ts, spec)
    state = comparison_state(log.select(*narrow), run_ts, spec).select(key, loaded, "meta_hash")
    changed = snap.select(key, "meta_hash").join(state, [key, "meta_hash"], "left_anti")
    gone = state.join(snap.select(key), key, "left_anti")
    if listed_keys is not None:
        gone = gone.join(listed_keys.select(key), key, "left_anti")
    return (changed.select(key, ts_lit(run_ts).alias(loaded), F.lit(0).alias("gone"))
            .unionAll(gone.select(key, loaded, F.lit(1))))


def snapshot_delta(snapshot: DataFrame, log: DataFrame, run_ts: dt.datetime,
                   spec: FeedSpec = POSTINGS, listed_keys: DataFrame | None = None) -> DataFrame:
    """Rows one pull appends to the log.  Keys and digests decide which; only those rows are
    then read in full.

    snapshot: one row per key with the payload columns and digests.
    log: the change log before this pull (may be empty).
    listed_keys: keys the pull listed in rows that failed validation; they count as
        present, so a bad row alone does not tombstone a posting.
    """
    key, loaded, ts = spec.key, "meta_insert_date", ts_lit(run_ts)
    decided = delta_keys(snapshot, log, run_ts, spec, listed_keys).checkpoint()
    changed, gone = decided.where("gone = 0").select(key), decided.where("gone = 1").select(key, loaded)
    versions = (likely(snapshot, changed, [key]).join(changed, key, "left_semi")
                .withColumns({loaded: ts, "meta_is_deleted": F.lit(0)}))
    tombstones = (likely(log, gone, [key, loaded]).join(gone, [key, loaded], "left_semi")
                  .withColumns({loaded: ts, "meta_is_deleted": F.lit(1)}))
    # The log defines the output columns; a column the snapshot lacks reads NULL.
    def shaped(df: DataFrame) -> DataFrame:
        return df.select(*[
            F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in log.schema.fields
        ])

    return shaped(versions).unionByName(shaped(tombstones))


def current_state(log: DataFrame, spec: FeedSpec = POSTINGS) -> DataFrame:
    """Newest row per key unless it is a tombstone; no lookback applies."""
    return latest_per_key(log, spec.key).where(F.col("meta_is_deleted") == 0)


def scd2_versions(log: DataFrame, spec: FeedSpec = POSTINGS) -> DataFrame:
    """Every log row with validity, current flag and version number.

    One ascending window per key: ``lead`` gives the next load time, ``row_number`` the
    version.  meta_valid_to keeps the convention "next load time minus one day" (it can
    precede meta_valid_from when loads are under a day apart); meta_valid_until is the
    exact, exclusive end used for point-in-time queries.
    """
    w = Window.partitionBy(spec.key).orderBy("meta_insert_date")
    nxt = F.lead("meta_insert_date").over(w)
    return log.select(
        *log.columns,
        F.col("meta_insert_date").alias("meta_valid_from"),
        F.coalesce(nxt - F.expr("INTERVAL 1 DAY"), ts_lit(VALID_TO_OPEN)).alias("meta_valid_to"),
        nxt.alias("meta_valid_until"),
        nxt.isNull().cast("int").alias("meta_is_current"),
        F.row_number().over(w).alias("meta_version"),
    )


# ---------------------------------------------------------------------------
# Many pulls in one pass
# ---------------------------------------------------------------------------

_LOG_ROW = "struct<run:timestamp_ntz,pub:int,hash:string,del:int,src:timestamp_ntz>"
_OUT_ROW = "struct<run:timestamp_ntz,del:int,src:timestamp_ntz>"


def _fold(batch: list[tuple[dt.datetime, int | None]]) -> F.Column:
    """Per-key state machine over the batch runs, as one JVM-side ``aggregate``.

    Input columns of the per-key row: ``snaps`` map<run time, (pub day, digest)> of the
    key's in-batch snapshot rows; ``listed`` the runs in which it was listed only in
    rejected rows; ``prior`` its earlier log rows (load time, pub day, digest, deleted,
    load time of the source) in time order; ``start``, ``last_event`` and ``max_pub`` bound the runs
    worth visiting.  The accumulator holds the key's log so far and the rows appended.
    For each run: the state is the newest log row inside the window unless it is a
    tombstone; an in-window snapshot row with no state or another digest is a version; a
    live state with no snapshot row (and not listed in rejected rows) is a tombstone that
    copies the state row's values (its source).
    """
    runs = F.array(*[F.struct(ts_lit(r).alias("run"), F.lit(c).cast("int").alias("cut"))
                     for r, c in batch])
    # The lookback cutoff only grows, so once it passes the newest publication day of a
    # key with no further events, nothing can change for that key any more.
    visit = F.filter(runs, lambda b: (b.run >= F.col("start")) & (
        (b.run <= F.col("last_event")) | b.cut.isNull() | F.coalesce(b.cut <= F.col("max_pub"), F.lit(False))))
    init = F.struct(F.col("prior").alias("log"), F.array().cast(f"array<{_OUT_ROW}>").alias("out"))

    def decide(acc, b, state, snap):
        live = state.isNotNull() & (state["del"] == 0)
        snap_in = F.coalesce(snap.isNotNull() & (b.cut.isNull() | (snap.pub >= b.cut)), F.lit(False))
        version = snap_in & (~live | (state.hash != snap.hash))
        tomb = ~snap_in & live & ~F.array_contains(F.col("listed"), b.run)
        src = F.when(version, b.run).otherwise(state.src)
        row = F.struct(b.run.alias("run"), F.when(version, snap.pub).otherwise(state.pub).alias("pub"),
                       F.when(version, snap.hash).otherwise(state.hash).alias("hash"),
                       F.when(version, 0).otherwise(1).alias("del"), src.alias("src")).cast(_LOG_ROW)
        out = F.struct(b.run.alias("run"), F.when(version, 0).otherwise(1).alias("del"),
                       src.alias("src")).cast(_OUT_ROW)
        changed = version | tomb
        return F.struct(F.when(changed, F.array_append(acc.log, row)).otherwise(acc.log).alias("log"),
                        F.when(changed, F.array_append(acc.out, out)).otherwise(acc.out).alias("out"))

    def step(acc, b):
        # Bind the state row and the snapshot row once per run (a one-element transform is
        # a local variable for higher-order functions), then decide.
        state = F.try_element_at(F.filter(acc.log, lambda r: b.cut.isNull() | (r.pub >= b.cut)), F.lit(-1))
        snap = F.try_element_at(F.col("snaps"), b.run)
        bound = F.array(F.struct(state.alias("state"), snap.alias("snap")))
        return F.transform(bound, lambda v: decide(acc, b, v.state, v.snap))[0]

    return F.aggregate(visit, init, step).out


def decide(snapshots: DataFrame, runs: list[dt.datetime], prior: DataFrame | None = None,
           prior_runs: Iterable[dt.datetime] = (), spec: FeedSpec = POSTINGS,
           listed_keys: DataFrame | None = None) -> DataFrame:
    """Which rows the pulls ``runs``, applied in time order, append to the log: key,
    meta_insert_date, meta_is_deleted and ``source_date``, the load time of the snapshot or log
    row that each one copies.  Callers that use it more than once should store it first.

    snapshots: one row per (meta_insert_date, key), with meta_insert_date set to the pull's run
        time; of its other columns only event time and digest are read.
    prior: log rows of earlier completed runs (``prior_runs`` lists their run times); a run may
        have rows of many load times.
    listed_keys: (meta_insert_date, key) of keys listed only in rows that failed validation.
    """
    runs = sorted(runs)
    if runs[0] <= max(prior_runs, default=dt.datetime.min):
        raise ValueError("runs must come after every prior run")
    cuts = [cutoff(r, spec) for r in runs]
    batch = [(r, None if c is None else (c.date() - EPOCH).days) for r, c in zip(runs, cuts)]
    key = spec.key
    ev = spec.event_time
    pub_day = day_number(F.col(ev)) if ev else F.lit(None).cast("int")

    def narrow(df: DataFrame, kind: str, with_payload: bool) -> DataFrame:
        if kind != "L":
            df = df.where(F.col("meta_insert_date").isin(ts_lits(runs)))
        return df.select(
            F.col(key), F.lit(kind).alias("kind"), F.col("meta_insert_date").alias("run"),
            (pub_day if with_payload else F.lit(None).cast("int")).alias("pub_day"),
            (F.col("meta_hash") if with_payload else F.lit(None).cast("string")).alias("hash"),
            (F.col("meta_is_deleted") if kind == "L" else F.lit(0)).cast("int").alias("deleted"),
        )

    parts = [narrow(snapshots, "S", True)]
    if listed_keys is not None:
        parts.append(narrow(listed_keys, "R", False))
    if prior is not None:
        live = prior if cuts[0] is None or ev is None else prior.where(F.col(ev) >= ts_lit(cuts[0]))
        parts.append(narrow(live, "L", True))
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)

    is_s = F.col("kind") == "S"
    is_l = F.col("kind") == "L"
    per_key = events.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.when(is_s, F.struct("run", F.struct("pub_day", "hash")))))
        .cast("map<timestamp_ntz,struct<pub:int,hash:string>>").alias("snaps"),
        F.collect_set(F.when(F.col("kind") == "R", F.col("run"))).alias("listed"),
        F.array_sort(F.collect_list(F.when(is_l, F.struct(
            "run", "pub_day", "hash", "deleted", F.col("run").alias("src"))))).cast(f"array<{_LOG_ROW}>").alias("prior"),
        F.min(F.when(~is_l, F.col("run"))).alias("first_event"),
        F.max(F.when(~is_l, F.col("run"))).alias("last_event"),
        F.max(F.when(is_l | is_s, F.col("pub_day"))).alias("max_pub"),
    )
    start = F.when(F.size("prior") > 0, ts_lit(runs[0])).otherwise(F.col("first_event"))
    return (per_key.withColumn("start", start).select(key, F.explode(_fold(batch)).alias("d"))
            .select(key, F.col("d.run").alias("meta_insert_date"), F.col("d.del").alias("meta_is_deleted"),
                    F.col("d.src").alias("source_date")))


def with_payload(decided: DataFrame, rows: DataFrame, prior: DataFrame | None = None, spec: FeedSpec = POSTINGS) -> DataFrame:
    """The log rows for ``decided``: each copies the row with its key and source date, from the
    snapshot ``rows`` or, for tombstones of older versions, from the ``prior`` log.  Snapshot
    columns that the log does not have yet are kept; older rows read NULL there."""
    key = [spec.key, "source_date"]
    payload = list(spec.payload)
    extra = [c for c in rows.columns if c not in payload and c not in spec.meta and c != "source_date"]

    def renamed(df: DataFrame) -> DataFrame:
        return likely(df.withColumnRenamed("meta_insert_date", "source_date"), decided, key)

    sources = renamed(rows).select(*payload, *extra, "meta_hash", "meta_business_key_hash", "source_date")
    if prior is not None:
        old = renamed(prior.where(F.col("meta_is_deleted") == 0))
        sources = sources.unionByName(old.select(*[c for c in sources.columns if c in old.columns]), allowMissingColumns=True)
    return decided.join(sources, key).select(
        *payload, *extra, "meta_insert_date", "meta_hash", "meta_business_key_hash", "meta_is_deleted")


def replay_delta(snapshots: DataFrame, runs: list[dt.datetime], prior: DataFrame | None = None,
                 prior_runs: Iterable[dt.datetime] = (), spec: FeedSpec = POSTINGS,
                 listed_keys: DataFrame | None = None) -> DataFrame:
    """Log rows appended by applying the pulls ``runs`` in time order, equal to applying
    ``snapshot_delta`` pull by pull.  Arguments as for ``decide``; ``snapshots`` also has the
    payload columns."""
    decided = decide(snapshots, runs, prior, prior_runs, spec, listed_keys).checkpoint()
    return with_payload(decided, snapshots, prior, spec)
