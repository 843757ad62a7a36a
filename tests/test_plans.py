"""The physical plans keep to built-in operators and the intended shapes."""

import os

import pytest
from pyspark.sql import functions as F

from feedledger.plans import dashboards, history_jobs, ingest_jobs, marts_jobs, snapshot_jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "PythonUDF", "FlatMapCoGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [
    history_jobs.replay_history, history_jobs.snapshot_delta, marts_jobs.scd2_versions,
    marts_jobs.fact_lifecycle, dashboards.state_as_of, dashboards.tag_pairs,
    ingest_jobs.ingest_feed_files, snapshot_jobs.salary_estimates,
], ids=lambda f: f.__name__)
def test_no_python_in_plans(spark, folder, job):
    plan = plan_of(job(spark, folder))
    assert not [op for op in PYTHON_OPERATORS if op in plan]
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_delta_uses_anti_joins(spark, folder):
    from feedledger.operators import history
    from feedledger.plans.common import FeedTables
    t = FeedTables(spark, folder)
    rows = t.snapshots_of(t.loaded_pulls[-2:]).withColumn("meta_is_deleted", F.lit(0))
    last = F.col("pull_id") == t.loaded_pulls[-1].pull_id
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(history.delta_keys(rows.where(last), rows.where(~last), t.loaded_pulls[-1].pulled_at))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("LeftAnti") >= 2 and "description" not in plan


def test_versions_use_one_window(spark, folder):
    from feedledger.operators import history
    from feedledger.plans.common import LOG_SCHEMA
    log = spark.createDataFrame([], LOG_SCHEMA)
    plan = plan_of(history.scd2_versions(log))
    assert plan.count("Window [") == 1


def test_dedupe_limits_before_the_shuffle(spark, folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(ingest_jobs.dedupe_pull_ids(spark, folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("WindowGroupLimit" in line for line in lines[exchange + 1:])


def shuffles(node) -> list:
    """All shuffle exchanges of a physical plan."""
    below = [node.children().apply(i) for i in range(node.children().size())]
    own = [node] if node.nodeName() == "Exchange" else []
    return own + [found for child in below for found in shuffles(child)]


def test_texts_are_shuffled_only_for_rows_to_append(spark, folder):
    from feedledger.operators import history
    from feedledger.plans.common import FeedTables
    t = FeedTables(spark, folder)
    pulls = t.loaded_pulls
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        decided = history.decide(t.digests_of(pulls), [p.pulled_at for p in pulls], listed_keys=t.listed_of(pulls))
        deciding = shuffles(decided._jdf.queryExecution().executedPlan())
        delta = history.with_payload(t.store(decided, "decided"), t.rows_for(t.store(decided, "decided"), pulls))
        fetching = shuffles(delta._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert deciding and not [e for e in deciding if "description" in e.output().toString()]
    with_text = [e for e in fetching if "description" in e.output().toString()]
    assert with_text and all("LeftSemi, BuildRight" in e.toString() for e in with_text)


def test_likely_keeps_all_wanted_rows_and_few_others(spark):
    from feedledger.operators.late import likely
    rows = spark.range(50_000).selectExpr("id", "if(id % 7 = 0, NULL, id) AS other", "'x' AS text")
    wanted = rows.where("id % 100 = 3")
    found = {r.id for r in likely(rows, wanted, ["id", "other"]).collect()}
    assert {r.id for r in wanted.collect()} <= found and len(found) < 510
    assert likely(rows, wanted.limit(0), ["id"]).count() == 0
