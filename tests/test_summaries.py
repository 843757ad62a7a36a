"""Approximate summaries and key-conflict reports against brute-force Python."""

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from feedledger.functions.salary import salary_estimate
from feedledger.plans import approx_jobs, quality_jobs
from feedledger.plans.common import FeedTables
from feedledger.plans.marts_jobs import Warehouse


def test_top_tags_by_pull_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = FeedTables(spark, folder)
    exact = defaultdict(Counter)
    for r in t.landed.select("pull_id", "tags").collect():
        for tag in r.tags or []:
            if tag is not None:
                exact[r.pull_id][tag.lower()] += 1
    got = defaultdict(dict)
    for r in approx_jobs.approx_top_tags_by_pull(spark, folder).collect():
        got[r.pull_id][r.tag] = r.n
    for pull, counts in exact.items():
        total = sum(counts.values())
        tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
        assert len(got[pull]) <= 10
        for tag, n in got[pull].items():
            assert abs(n - counts[tag]) <= 0.01 * total
        for tag, n in counts.items():
            if n > tenth + 0.02 * total:
                assert tag in got[pull]


def test_salary_quartiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = FeedTables(spark, folder)
    values = defaultdict(list)
    for r in t.landed.select("category", salary_estimate(F.col("salary")).alias("e")).collect():
        if r.e is not None:
            values[r.category].append(r.e)
    for r in approx_jobs.approx_salary_quantiles_by_category(spark, folder).collect():
        vals = sorted(values[r.category])
        n = len(vals)
        assert r.n == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_company_key_conflicts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    dim = Warehouse(FeedTables(spark, folder)).dim_company.collect()
    rows = defaultdict(list)
    for r in dim:
        if r.company_name != "UNKNOWN" or r.company_logo != "UNKNOWN":
            rows[r.company_name].append(r.company_logo)
    want = {c: (len(v), sorted(x for x in v if x is not None)) for c, v in rows.items() if len(v) > 1}
    got = {r.company_name: (r.n_logos, list(r.logos))
           for r in quality_jobs.dim_company_key_conflicts(spark, folder).collect()}
    assert got == want
    unique = {(r.table_name, r.value): r.n for r in quality_jobs.check_unique_ids(spark, folder).collect()}
    assert all(name == "dim_company" for name, _ in unique)
