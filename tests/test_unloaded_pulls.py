"""Unloaded pulls that must not be applied are refused."""

import os

import pytest
from pyspark.sql import functions as F

from feedledger.plans.common import FeedTables
from feedledger.plans.daily_jobs import EmptySnapshotError, catch_up, unloaded_pulls
from feedledger.sources.log_store import StaleRunError


def test_stale_and_empty_pulls_are_refused(spark, data_root):
    t = FeedTables(spark, os.path.join(data_root, "sf0.001"))
    pulls = unloaded_pulls(t)
    assert pulls
    t.files = t.files.withColumn("body", F.lit(""))
    with pytest.raises(EmptySnapshotError):
        catch_up(t, None, pulls)
    t.pulls = t.pulls.withColumn("pulled_at", F.expr("IF(loaded, pulled_at, pulled_at - INTERVAL 90 DAYS)"))
    with pytest.raises(StaleRunError):
        unloaded_pulls(t)
