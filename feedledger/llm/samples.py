"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def per_class(rows: DataFrame, label: str, size: int) -> DataFrame:
    """Up to ``size`` rows of each class, chosen by a hash of the document id: the same rows
    every time.  ``rows`` should be narrow; all but ``size`` rows a class and task are dropped
    before they are shuffled."""
    by_hash = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return rows.withColumn("_rank", F.row_number().over(by_hash)).where(F.col("_rank") <= size).drop("_rank")
