"""Nearest vectors by inner product, searched in vantage-point trees.

A tree splits points by their distance from a vantage point, at the median.  By the triangle
inequality, a query that is at another distance from the vantage point has at least the difference
between it and all points of the other side.  A side is skipped if that bound, times a ``factor``,
exceeds the distance within which the query has already found enough points.  Factor 1 skips
nothing that could matter and makes the search exact; larger ones skip more.

An inner product becomes a distance with one more coordinate, which brings all points to the same
norm.  A first tree, fitted on a bounded sample, deals all vectors into cells; a query's best ones
in the sample bound its distances, so that it is sent only to the cells within reach.  Each cell
is searched in pieces of bounded size by blocks of queries, each piece with a tree of its own.

Equal vectors are searched as one: of the rows that share a vector only the smallest ids can be among the
nearest, one more than asked for, as a query never finds itself.  Ties go to the smaller id.  Rows
without an id, with a vector that is null, empty, zero or not finite, or of another length than
that of the smallest id, take no part.  A repeated row counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger.llm.vectors import comparable, matrix

#: Vectors that the first tree is fitted on, and the most cells that it makes.
SAMPLE, CELLS = 8192, 512
#: Components held by a piece of a cell or by a block of queries.
PIECE = 1 << 19
LEAF = 256
FOUND = "ask long, ids array<long>, score double"


class VantageTree:
    """``inside``, ``outside`` lead from a vantage point to the next, or to leaf i as -1 - i."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.vantage: list[int] = []
        self.radius: list[float] = []
        self.next: list[list[int]] = []
        self.paths: list[list[tuple[int, bool]]] = []
        self.leaves: list[np.ndarray] = []
        self._grow(points, np.arange(len(points)), leaf, [])
        self.points = points[self.vantage]

    def _grow(self, points: np.ndarray, rows: np.ndarray, leaf: int, path: list[tuple[int, bool]]) -> int:
        if len(rows) > leaf:
            # of some candidates, the one whose distances differ most
            some = rows[:: max(1, len(rows) // 8)]
            away = distances(points[some], points[rows])
            best = int(away.std(axis=1).argmax())
            radius = float(np.median(away[best]))
            within = away[best] <= radius
            if not within.all():
                node = len(self.vantage)
                self.vantage.append(int(some[best]))
                self.radius.append(radius)
                self.next.append([0, 0])
                for side, chosen in enumerate((within, ~within)):
                    self.next[node][side] = self._grow(points, rows[chosen], leaf, [*path, (node, side == 0)])
                return node
        self.leaves.append(rows)
        self.paths.append(path)
        return -len(self.leaves)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point belongs to."""
        at = np.full(len(points), 0 if self.vantage else -1)
        if self.vantage:
            outside = distances(points, self.points) > np.array(self.radius)
            after = np.array(self.next)
            while (going := np.flatnonzero(at >= 0)).size:
                at[going] = after[at[going], outside[going, at[going]].astype(int)]
        return -1 - at

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The least distance that each query can have from the points of each leaf."""
        out = np.zeros((len(queries), len(self.leaves)))
        if self.vantage:
            beyond = distances(queries, self.points) - np.array(self.radius)
            for leaf, path in enumerate(self.paths):
                for node, inside in path:
                    np.maximum(out[:, leaf], beyond[:, node] if inside else -beyond[:, node], out=out[:, leaf])
        return out


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


@dataclass(frozen=True)
class Space:
    """Vectors of norm ``norm`` at most, as points whose distance falls as the inner product rises."""

    norm: float

    def points(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.norm ** 2 - (vectors * vectors).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors * (self.norm / np.linalg.norm(vectors, axis=1))[:, None], np.zeros(len(vectors))])

    def distance(self, scores: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Distance of a query from a point with which it has the given inner product."""
        return np.sqrt(np.maximum(2 * self.norm ** 2 - 2 * scores * self.norm / np.linalg.norm(vectors, axis=1), 0))


class Search:
    """The ``k`` best rows of each query so far, as (query, score, row), and its k-th score."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int, at_least: np.ndarray):
        self.vectors, self.ids, self.queries, self.k = vectors, ids, queries, k
        self.least = at_least.copy()
        self.query, self.score, self.row = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def look(self, asking: np.ndarray, rows: np.ndarray) -> None:
        """Compares some queries with some rows."""
        scores = self.queries[asking] @ self.vectors[rows].T
        which, place = np.nonzero(scores >= self.least[asking][:, None])
        again = np.isin(self.query, asking)
        query = np.r_[self.query[again], asking[which]]
        score = np.r_[self.score[again], scores[which, place]]
        row = np.r_[self.row[again], rows[place]]
        order = np.lexsort((self.ids[row], -score, query))
        query, score, row = query[order], score[order], row[order]
        starts = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.zeros(0, np.int64)
        rank = np.arange(len(query)) - np.repeat(starts, np.diff(np.r_[starts, len(query)]))
        full = rank == self.k - 1
        self.least[query[full]] = np.maximum(self.least[query[full]], score[full])
        best = rank < self.k
        self.query = np.r_[self.query[~again], query[best]]
        self.score = np.r_[self.score[~again], score[best]]
        self.row = np.r_[self.row[~again], row[best]]


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int, at_least: np.ndarray, space: Space, factor: float) -> Search:
    """The best rows of each query with a score of ``at_least``: first in the leaf it is nearest
    to, then in all others within reach."""
    tree = VantageTree(space.points(vectors), LEAF)
    bounds = tree.bounds(space.queries(queries)) * factor
    first = bounds.argmin(axis=1)
    found = Search(vectors, ids, queries, k, at_least)
    for leaf, rows in enumerate(tree.leaves):
        if (asking := np.flatnonzero(first == leaf)).size:
            found.look(asking, rows)
    for leaf, rows in enumerate(tree.leaves):
        reach = space.distance(found.least, queries) + 1e-9 * space.norm
        if (asking := np.flatnonzero((first != leaf) & (bounds[:, leaf] <= reach))).size:
            found.look(asking, rows)
    return found


def _norm(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _smallest_ids(rows: DataFrame, k: int) -> DataFrame:
    """(embedding, ids): each different vector once, with the ``k`` smallest ids that have it."""
    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (rows.distinct().withColumn("_rank", rank).where(F.col("_rank") <= k)
            .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))


def nearest(vectors: DataFrame, is_query: Column, work: str, k: int = 20, factor: float = 1.0) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` (vec_id, embedding) that
    ``is_query`` holds for, the ``k`` others with the largest inner product."""
    spark = vectors.sparkSession
    rows = comparable(vectors.select("vec_id", "embedding")).where(_norm("embedding") > 0)
    _smallest_ids(rows, k + 1).withColumn("norm", _norm("embedding")).write.parquet(f"{work}/different")
    different = spark.read.parquet(f"{work}/different")
    n, norm, length = different.agg(F.count("*"), F.max("norm"), F.max(F.size("embedding"))).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    space, piece = Space(norm), max(PIECE // length, 2 * k)

    sample = different.select("embedding", "ids").orderBy(F.xxhash64("embedding"), "ids").limit(SAMPLE).toArrow()
    seen = matrix(sample.column("embedding"))
    cells = VantageTree(space.points(seen), -(-len(seen) // min(CELLS, -(-n // piece))))

    asked = rows.where(is_query).groupBy("embedding").agg(F.min("vec_id").alias("ask"))
    asked.select("ask", "embedding").write.parquet(f"{work}/asked")
    asked = spark.read.parquet(f"{work}/asked")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = cells.leaf_of(space.points(matrix(batch.column("embedding"))))
                yield pa.RecordBatch.from_arrays([pa.array(cell), *batch.columns], ["cell", "ids", "embedding"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                queries = matrix(part.column("embedding"))
                scores = queries @ seen.T
                # the query itself may be among them
                least = np.partition(scores, -k - 1, axis=1)[:, -k - 1] if scores.shape[1] > k else np.full(len(queries), -np.inf)
                least -= 1e-12 * norm * np.linalg.norm(queries, axis=1)
                reach = space.distance(least, queries) + 1e-9 * norm
                query, cell = np.nonzero(cells.bounds(space.queries(queries)) * factor <= reach[:, None])
                sent = part.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([pa.array(cell), *sent.columns, pa.array(least[query])], ["cell", "ask", "embedding", "least"])

    dealt = different.select("ids", "embedding").mapInArrow(deal, "cell long, ids array<long>, embedding array<float>")
    sent = asked.select("ask", "embedding").mapInArrow(send, "cell long, ask long, embedding array<float>, least double")
    dealt.write.parquet(f"{work}/dealt")
    sent.write.parquet(f"{work}/sent")
    dealt, sent = spark.read.parquet(f"{work}/dealt"), spark.read.parquet(f"{work}/sent")
    pieces = _parts(dealt, "piece", piece)  # one row a cell
    blocks = _parts(sent, "block", piece)

    def numbered(rows: DataFrame, of: DataFrame, name: str, key: str, others: DataFrame, other: str) -> DataFrame:
        """Rows with the number of their own part, once for each part of the other side."""
        own = F.pmod(F.xxhash64(key), F.col(f"{name}s")).alias(name)
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other)
        return rows.join(F.broadcast(of), "cell").join(F.broadcast(others), "cell").select(*rows.columns, own, every)

    def compare(some: pa.Table, queries: pa.Table) -> pa.Table:
        if not some.num_rows or not queries.num_rows:
            return pa.table({"ask": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
        ids = some.column("ids").combine_chunks()
        smallest = ids.values.to_numpy()[ids.offsets.to_numpy()[:-1]]
        found = search(matrix(some.column("embedding")), smallest, matrix(queries.column("embedding")), k + 1,
                       queries.column("least").to_numpy(), space, factor)
        return pa.table({"ask": queries.column("ask").take(pa.array(found.query)), "ids": ids.take(pa.array(found.row)), "score": pa.array(found.score)})

    here = ["cell", "piece", "block"]
    found = (numbered(dealt, pieces, "piece", "ids", blocks, "block").groupBy(here)
             .cogroup(numbered(sent, blocks, "block", "ask", pieces, "piece").groupBy(here)).applyInArrow(compare, FOUND))
    best = Window.partitionBy("ask").orderBy(F.desc("score"), "vec_id")
    answers = (found.select("ask", "score", F.explode("ids").alias("vec_id")).withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k + 1)
               .groupBy("ask").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))).alias("near")))
    queries = rows.where(is_query).distinct().join(asked, "embedding").select(F.col("vec_id").alias("query_id"), "ask")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (queries.join(answers, "ask").select("query_id", F.posexplode(others).alias("place", "x"))
            .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "x.vec_id", (-F.col("x.s")).alias("score")))


def _parts(rows: DataFrame, name: str, size: int) -> DataFrame:
    """(cell, <name>s): into how many parts of about ``size`` rows each cell is cut."""
    return rows.groupBy("cell").agg(F.ceil(F.count("*") / size).cast("long").alias(f"{name}s"))
