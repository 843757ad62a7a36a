"""What each of five text filters removes in every order that they could run in.

``measure`` reads each text once and notes which filters it fails, as five bits.  Documents are
then only counted by part and bits.  In a given order a document leaves at the first filter that
it fails, and all orders that begin with the same filters are neighbours when the orders are
listed alphabetically.  So each set of bits adds its count at the first and takes it off after
the last order of every such stretch; running sums over the 120 orders give all totals.

Null texts count as empty, null parts as the empty string.  A null doc_id is larger than no other,
so such a document is never called a copy; rows that repeat both id and text are no copies of
each other.  A document without a label, or with an unknown one, is neither good nor toxic; of
several labels any that says so counts.  Very long texts are split into words a stretch at a
time.  Empty tables have no parts and give no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = list(permutations(range(5)))
#: Orders that begin with the same so many filters.
ALIKE = [120, 24, 6, 2, 1, 1]
SPACE = re.compile(rb"[\x20\x09-\x0D]")
SIGNS = re.compile(rb"[#$%&*|]")
NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
#: Bytes that go on with a character begun before them.
FURTHER = bytes(range(0x80, 0xC0))
#: Bytes of a text that are split into words at a time.
STRETCH = 4 << 20


def words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a stretch at a time; no word is cut."""
    start = 0
    while start < len(text):
        gap = SPACE.search(text, start + STRETCH)
        end = gap.start() if gap else len(text)
        yield text[start:end].split()
        start = end


def failures(text: bytes) -> int:
    """The filters A to D that a text fails, as bits: too few words, too few different ones,
    too many capitals, unwanted signs."""
    n, different = 0, set()
    for found in words(text):
        n += len(found)
        different.update(found)
    characters = len(text.translate(None, FURTHER))
    capitals = len(text.translate(None, NOT_CAPITALS))
    return (n < 200) | (100 * len(different) < 50 * n) << 1 | (100 * capitals > 2 * characters) << 2 | bool(SIGNS.search(text)) << 3


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, part, content, failed) of every document; content is a digest of the text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, bits = [], []
            for value in batch.column("text"):
                text = value.as_py() or b""
                digests.append(sha256(text).digest())
                bits.append(failures(text))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(digests, pa.binary()), pa.array(bits, pa.int32())],
                                             ["doc_id", "part", "content", "failed"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                         F.col("text").cast("binary").alias("text"))
    return narrow.mapInArrow(rows, "doc_id long, part string, content binary, failed int")


def failure_counts(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): documents by part and failed filters, E included."""
    first = measured.where("doc_id IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (measured.join(first, ["doc_id", "content"], "left").join(marks, "doc_id", "left")
            .groupBy("part", F.col("failed").bitwiseOR(F.when(copy, 16).otherwise(0)).alias("failed"))
            .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


@cache
def stretches(failed: int) -> list[tuple[int, int, int]]:
    """(step, first order, order after the last) of every stretch of orders in which a document
    that fails these filters is removed at that step, counted from 0."""
    found = []
    for step in range(5):
        size = ALIKE[step + 1]
        for start in range(0, 120, size):
            *before, here = ORDERS[start][:step + 1]
            if failed >> here & 1 and not any(failed >> f & 1 for f in before):
                found.append((step, start, start + size))
    return found


def totals(counts: pa.Table) -> pa.Table:
    """All orders and steps of one part, from its at most 32 rows of failure counts."""
    bits = counts.column("failed").to_numpy()
    weights = np.stack([counts.column(c).to_numpy() for c in ("n", "good", "toxic")], axis=1)
    change = np.zeros((121, 5, 3), np.int64)
    for failed, weight in zip(bits, weights):
        for step, start, end in stretches(int(failed)):
            change[start, step] += weight
            change[end, step] -= weight
    removed = change.cumsum(axis=0)[:120]
    order = np.array(ORDERS)
    failing = np.array([weights[bits >> f & 1 == 1, 0].sum() for f in range(5)])
    only = np.array([weights[bits == 1 << f, 0].sum() for f in range(5)])
    overall = np.array([removed[:, :, 0][order == f].sum() for f in range(5)])
    columns = {
        "part": pa.array([counts.column("part")[0].as_py()] * 600, pa.string()),
        "filter_order": pa.array(["".join(FILTERS[f] for f in o) for o in ORDERS for _ in o]),
        "step": pa.array(np.tile(np.arange(1, 6, dtype=np.int32), 120)),
        "kept": weights[:, 0].sum() - removed[:, :, 0].cumsum(axis=1),
        "removed": removed[:, :, 0],
        "redundant": failing[order] - removed[:, :, 0],
        "unique_fails": only[order],
        "good_lost": removed[:, :, 1],
        "toxic_lost": removed[:, :, 2],
        "shapley": overall[order],
    }
    return pa.table({k: v if isinstance(v, pa.Array) else pa.array(v.ravel()) for k, v in columns.items()})


def audit(docs: DataFrame, labels: DataFrame, work: str) -> DataFrame:
    """Per part, order of the filters and step: documents kept, removed, failing but removed
    before, failing this filter only, good and toxic ones lost, and the filter's removals over
    all orders.  What was measured is written below ``work``, so that texts are read once."""
    measure(docs).write.parquet(f"{work}/failures")
    measured = docs.sparkSession.read.parquet(f"{work}/failures")
    numbers = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return failure_counts(measured, labels).groupBy("part").applyInArrow(totals, f"part string, filter_order string, step int, {numbers}")
