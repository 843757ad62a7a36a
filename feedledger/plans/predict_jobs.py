"""Which active postings are likely to close soon, learned from the versioned history.

Training examples are postings active at past pull times (the instant of each pull whose
horizon has fully passed); the label says whether the posting was tombstoned within the
horizon after that instant.  Features come from the posting's state at that instant.  A
logistic regression (distributed L-BFGS in Spark ML) is fitted on them and scores the
postings active now.  Only the model's coefficients reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedledger.functions.timeparse import ts_lit, ts_lits
from feedledger.plans.common import FeedTables
from feedledger.plans.marts_jobs import Warehouse

HORIZON_DAYS = 14
LOOKBACK_DAYS = 60
CATEGORICAL = ["category", "job_type", "age_week"]
NUMERIC = ["age_days", "seen_days", "version", "has_salary", "n_tags", "desc_len", "leaves_window"]


def _features(rows: DataFrame, at: F.Column, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Posting state at an instant.  Closure is not linear in age: a posting whose
    publication falls out of the change-detection window is never tombstoned, so the week
    of age is a category and the window's end is a feature of its own."""
    age = F.datediff(F.to_date(at), F.to_date("publication_date"))
    return rows.select(
        "*",
        F.datediff(F.to_date(at), F.to_date("publication_date")).cast("double").alias("age_days"),
        F.datediff(F.to_date(at), F.to_date("first_seen")).cast("double").alias("seen_days"),
        F.col("meta_version").cast("double").alias("version"),
        F.col("salary").isNotNull().cast("double").alias("has_salary"),
        F.coalesce(F.size("tags"), F.lit(0)).cast("double").alias("n_tags"),
        F.log1p(F.coalesce(F.length("description"), F.lit(0))).alias("desc_len"),
        F.coalesce(F.nullif(F.col("category"), F.lit("")), F.lit("(none)")).alias("category_v"),
        F.coalesce(F.nullif(F.col("job_type"), F.lit("")), F.lit("(none)")).alias("job_type_v"),
        F.least(F.floor(age / 7), F.lit(12)).cast("string").alias("age_week_v"),
        (age + horizon_days >= LOOKBACK_DAYS).cast("double").alias("leaves_window"),
    )


def closure_examples(versions: DataFrame, instants: list[dt.datetime], horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """(posting state at an instant, label closed within the horizon) for past instants.

    Each live version generates the instants inside its own validity (no join against a
    table of instants); the label is a semi-join to the posting's last tombstone.  One that a
    re-listing followed was no closure: a short pull had missed the posting."""
    first = F.min("meta_insert_date").over(Window.partitionBy("job_id"))
    v = versions.withColumn("first_seen", first)
    inst = F.array(*ts_lits(instants))
    live = v.where(F.col("meta_is_deleted") == 0).withColumn(
        "at", F.explode(F.filter(inst, lambda i: (F.col("meta_valid_from") <= i) & (
            F.col("meta_valid_until").isNull() | (i < F.col("meta_valid_until"))))))
    tomb = v.where((F.col("meta_is_deleted") == 1) & F.col("meta_valid_until").isNull()).select("job_id", F.col("meta_insert_date").alias("closed_at"))
    horizon = F.expr(f"INTERVAL {horizon_days} DAYS")
    closed = live.alias("l").join(
        tomb.alias("t"),
        (F.col("l.job_id") == F.col("t.job_id")) & (F.col("t.closed_at") > F.col("l.at"))
        & (F.col("t.closed_at") <= F.col("l.at") + horizon), "left_semi").select("job_id", "at")
    labelled = live.join(closed.withColumn("label", F.lit(1.0)), ["job_id", "at"], "left").fillna(0.0, ["label"])
    return _features(labelled, F.col("at"), horizon_days)


def closure_model(examples: DataFrame) -> Pipeline:
    stages = [StringIndexer(inputCol=f"{c}_v", outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_o" for c in CATEGORICAL],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=NUMERIC + [f"{c}_o" for c in CATEGORICAL], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01))
    return Pipeline(stages=stages)


def held_out_auc(examples: DataFrame, seed: int = 7) -> float:
    """Area under the ROC curve of the model on a held-out fifth of the postings."""
    bucket = F.pmod(F.xxhash64("job_id", F.lit(seed)), F.lit(5))
    train, test = examples.where(bucket != 0), examples.where(bucket == 0)
    model = closure_model(train).fit(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


def predict_posting_closure(spark: SparkSession, tables_dir: str, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Active postings with the probability that they close within the horizon."""
    t = FeedTables(spark, tables_dir)
    wh = Warehouse(t)
    run_ts = wh.run_ts
    instants = [p.pulled_at for p in t.loaded_pulls if p.pulled_at + dt.timedelta(days=horizon_days) <= run_ts]
    examples = t.materialize("closure_examples", closure_examples(wh.versions, instants, horizon_days))
    model = closure_model(examples).fit(examples)
    first = wh.versions.groupBy("job_id").agg(F.min("meta_insert_date").alias("first_seen"))
    now = wh.versions.where(F.col("meta_is_current") == 1).where(F.col("meta_is_deleted") == 0).join(first, "job_id")
    scored = model.transform(_features(now, ts_lit(run_ts), horizon_days))
    prob = F.get(vector_to_array("probability"), 1)
    return scored.select("job_id", "title", "category", prob.alias("closure_probability"),
                         (prob >= 0.5).alias("likely_to_close"))
