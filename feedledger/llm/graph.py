"""Connected components of an undirected graph given as edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edges that a task joins into components at a time.
EDGES = 1 << 20
#: Edges written to a file, about.
FILE_EDGES = 1 << 16


def lowest_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the edges (a, b) that are not the smallest of their component, and that one."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    ends, low = ends.reshape(2, -1), np.arange(len(nodes))
    while True:
        known = low[ends]
        if (known[0] == known[1]).all():
            others = np.flatnonzero(low != np.arange(len(low)))
            return nodes[others], nodes[low[others]]
        np.minimum.at(low, known.max(axis=0), known.min(axis=0))
        while (low[low] != low).any():
            low = low[low]


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def joined() -> pa.RecordBatch:
        a, b = (np.concatenate([x.column(k).to_numpy() for x in held]) for k in "ab")
        return pa.RecordBatch.from_arrays(list(map(pa.array, lowest_ends(a, b))), ["a", "b"])

    held = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= EDGES:
            yield joined()
            held = []
    if held:
        yield joined()


def components(edges: DataFrame, work: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its
    smallest node.  The edges of each round are written below the new folder ``work``.

    In each round every task first links the nodes of its own edges to the smallest node that
    these lead to, which shortens long paths.  Then every node tells its neighbours the smallest
    node it knows, and they link to that one instead, until every edge leads to the smallest node
    of its component.  Edges stay spread over the tasks, also those of a node with very many."""
    spark, before, n = edges.sparkSession, None, 0
    while True:
        edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        # few files for few edges: they are written sooner, and the task that reads one can join more of them
        (edges.coalesce(1 + before[0] // FILE_EDGES) if before else edges).write.parquet(f"{work}/{n}")
        now = spark.read.schema("a long, b long").parquet(f"{work}/{n}")
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return now.selectExpr("inline(array(struct(a AS node, b AS component), struct(b AS node, b AS component)))").distinct()
        both = now.mapInArrow(_shortened, "a long, b long").selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.join(lowest, "a").selectExpr("inline(array(struct(b AS a, low AS b), struct(a, low AS b)))")
        before, n = state, n + 1
