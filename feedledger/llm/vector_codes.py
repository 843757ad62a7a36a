"""Short codes for vectors: each of 16 parts of a vector is replaced by the number of the nearest
of 64 codebook entries, which Lloyd's rounds fit to all vectors.

Components are integers, floor(256 * x), so results do not depend on the order of sums.  In each
task the parts of a batch and the codebook entries are both laid out as trees of boxes.  The two
trees are descended together: an entry box that is surely farther from a box of parts than another
entry is dropped, and a box of parts with one entry left is assigned as a whole, by sums kept with
the box.  Only parts in the lowest boxes that still have several entries are compared with each.
Tasks return a sum per part and entry; the driver holds only the codebooks.

Rows whose vector is null, empty or holds null or non-finite components are left out, as are
vectors of another length than that of the smallest id.  Repeated rows count as often as they
occur.  Scaled components are held within 2**26 on either side.  If the length is no multiple of
16, parts differ by one component; a part without any gets entry 0.  With fewer than 64 vectors
the codebooks are that much smaller; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedledger.llm.vectors import comparable, matrix

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE, LIMIT = 256, 1 << 26
#: Points of the lowest boxes of a batch.
LEAF = 16

Codebooks = list[np.ndarray]


class Boxes:
    """A balanced tree over points.  Level by level, each box is halved at the median of its widest
    side; ``low``, ``high``, ``total`` and ``count`` hold the bounds, sums and numbers of points of
    all boxes of a level.  Box i of a level covers as many places of ``order`` as every other,
    from i times that number on; places filled up with a repeated last point have weight 0."""

    def __init__(self, points: np.ndarray, leaf: int):
        n = len(points)
        self.depth = max(0, int(np.ceil(np.log2(n / leaf))))
        boxes = 1 << self.depth
        self.leaf = -(-n // boxes)
        self.order = np.minimum(np.arange(boxes * self.leaf), n - 1)
        weight = (np.arange(boxes * self.leaf) < n).astype(np.int64)
        self.low, self.high, self.total, self.count = [], [], [], []
        for level in range(self.depth + 1):
            inside = points[self.order].reshape(1 << level, -1, points.shape[1])
            low, high = inside.min(axis=1), inside.max(axis=1)
            self.low.append(low)
            self.high.append(high)
            if level < self.depth:
                side = (high - low).argmax(axis=1)
                by = np.take_along_axis(inside, side[:, None, None], axis=2)[:, :, 0].argsort(axis=1, kind="stable")
                self.order = np.take_along_axis(self.order.reshape(by.shape), by, axis=1).ravel()
                weight = np.take_along_axis(weight.reshape(by.shape), by, axis=1).ravel()
        self.weight = weight
        for level in range(self.depth + 1):
            weights = weight.reshape(1 << level, -1)
            self.total.append((points[self.order].reshape(1 << level, -1, points.shape[1]) * weights[:, :, None]).sum(axis=1))
            self.count.append(weights.sum(axis=1))


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each point the first of its nearest entries; per entry the number and sum of its points."""
    chosen, count, total = np.zeros(len(points), np.int64), np.zeros(len(entries), np.int64), np.zeros_like(entries)
    if not points.size:
        count[0] = len(points)
        return chosen, count, total
    tree, codes = Boxes(points, LEAF), Boxes(entries, 1)
    box, code = np.zeros(1, np.int64), np.zeros(1, np.int64)  # pairs still possible, by box
    at = at_code = 0
    while True:
        low, high = tree.low[at][box], tree.high[at][box]
        code_low, code_high = codes.low[at_code][code], codes.high[at_code][code]
        least = np.maximum(np.maximum(low - code_high, code_low - high), 0)
        most = np.maximum(high - code_low, code_high - low)
        starts = np.flatnonzero(np.r_[True, box[1:] != box[:-1]])
        groups = np.diff(np.r_[starts, len(box)])
        reach = np.repeat(np.minimum.reduceat((most * most).sum(axis=1), starts), groups)
        near = (least * least).sum(axis=1) <= reach
        box, code = box[near], code[near]
        if at_code == codes.depth:
            entry = codes.order[code]
            first = np.r_[True, box[1:] != box[:-1]]
            alone = first & np.r_[first[1:], True]
            whole = box[alone]
            np.add.at(count, entry[alone], tree.count[at][whole])
            np.add.at(total, entry[alone], tree.total[at][whole])
            places = tree.order.reshape(1 << at, -1)[whole]
            chosen[places] = entry[alone][:, None]
            box, code = box[~alone], code[~alone]
            if at == tree.depth or not len(box):
                break
        if at < tree.depth:
            box = np.repeat(2 * box, 2) + np.tile([0, 1], len(box))
            code = np.repeat(code, 2)
            at += 1
        if at_code < codes.depth:
            box = np.repeat(box, 2)
            code = np.repeat(2 * code, 2) + np.tile([0, 1], len(code))
            at_code += 1
        by_box = np.argsort(box, kind="stable")
        box, code = box[by_box], code[by_box]
    if len(box):
        _one_by_one(points, entries, tree, box, codes.order[code], chosen, count, total)
    return chosen, count, total


def _one_by_one(points: np.ndarray, entries: np.ndarray, tree: Boxes, box: np.ndarray, entry: np.ndarray,
                chosen: np.ndarray, count: np.ndarray, total: np.ndarray) -> None:
    """Compares the points of the lowest boxes with each entry left for their box."""
    starts = np.flatnonzero(np.r_[True, box[1:] != box[:-1]])
    groups = np.diff(np.r_[starts, len(box)])
    places = tree.order.reshape(-1, tree.leaf)[box]
    away = points[places] - entries[entry][:, None, :]
    distance = (away * away).sum(axis=2)
    best = np.repeat(np.minimum.reduceat(distance, starts, axis=0), groups, axis=0)
    number = np.minimum.reduceat(np.where(distance == best, entry[:, None], len(entries)), starts, axis=0)
    places, weight = places[starts], tree.weight.reshape(-1, tree.leaf)[box[starts]]
    chosen[places] = number
    np.add.at(count, number, weight)
    np.add.at(total, number, points[places] * weight[:, :, None])


def scaled(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.clip(np.floor(SCALE * matrix(vectors)), -LIMIT, LIMIT).astype(np.int64)


def parts(numbers: np.ndarray) -> list[np.ndarray]:
    return np.array_split(numbers, PARTS, axis=1)


@dataclass(frozen=True)
class Codes:
    """Codebooks by part, and all their entries' components in one line of text."""

    books: Codebooks

    @property
    def text(self) -> str:
        return ",".join(str(x) for book in self.books for x in book.ravel())


def _round(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Entries moved to the floored mean of the parts nearest to them; unused ones stay."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((PARTS, len(books[0])), np.int64)
        total = [np.zeros_like(book) for book in books]
        for batch in batches:
            for p, points in enumerate(parts(scaled(batch.column(0))) if batch.num_rows else []):
                _, n, added = nearest(points, books[p])
                count[p] += n
                total[p] += added
        used = np.argwhere(count)
        yield pa.RecordBatch.from_arrays([pa.array(used[:, 0]), pa.array(used[:, 1]), pa.array(count[tuple(used.T)]),
                                          pa.array([total[p][e].tolist() for p, e in used], pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    places = max(book.shape[1] for book in books)
    each = [F.coalesce(F.sum(F.get("total", F.lit(i))), F.lit(0)) for i in range(places)]
    found = (rows.select("embedding").mapInArrow(sums, "part long, entry long, n long, total array<long>")
             .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*each).alias("total")).collect())  # one row an entry
    moved = [book.copy() for book in books]
    for part, entry, n, total in found:
        moved[part][entry] = [t // n for t in total[:moved[part].shape[1]]]
    return moved


def fit(rows: DataFrame) -> Codes | None:
    """Codebooks of comparable ``rows`` (vec_id, embedding), begun with those of the smallest ids;
    None without rows."""
    begin = rows.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(ENTRIES).toArrow()
    if not begin.num_rows:
        return None
    books = parts(scaled(begin.column("embedding")))
    for _ in range(ROUNDS):
        books = _round(rows, books)
    return Codes(books)


def encode(rows: DataFrame, codes: Codes) -> DataFrame:
    """``rows`` with ``code``, two hex digits a part, and the squared ``error`` instead of the vector."""
    names = [c for c in rows.columns if c != "embedding"]
    books = codes.books

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers, error = np.zeros((batch.num_rows, PARTS), np.uint8), np.zeros(batch.num_rows, np.int64)
            for p, points in enumerate(parts(scaled(batch.column("embedding")))):
                numbers[:, p] = chosen = nearest(points, books[p])[0]
                error += ((points - books[p][chosen]) ** 2).sum(axis=1)
            text = numbers.tobytes().hex()
            code = [text[i:i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(code, pa.string()), pa.array(error)], [*names, "code", "error"])

    return rows.mapInArrow(coded, T.StructType([*(rows.schema[c] for c in names), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` (label, error, ...) with the error of each row's label, null labels taken
    together.  At most a thousand labels have a thousandth of all rows or more; their sums go to
    every task, so that rows of a frequent label are not moved to one."""
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("_n")).withColumnRenamed("label", "_label")
    frequent = F.broadcast(sums.where(1000 * F.col("_n") >= coded.count()))
    same = F.col("label").eqNullSafe(F.col("_label"))
    others = coded.join(frequent, same, "left_anti").join(sums, same)
    return coded.join(frequent, same).unionByName(others).drop("_label", "_n")


def compress(vectors: DataFrame, work: str) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of every comparable vector."""
    rows = comparable(vectors.select("vec_id", "embedding", "label"))
    codes = fit(rows)
    if codes is None:
        codes = Codes([])
        coded = rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    else:
        encode(rows, codes).write.parquet(f"{work}/codes")
        coded = vectors.sparkSession.read.parquet(f"{work}/codes")
    return with_label_error(coded).select("vec_id", "code", "error", "label_error", F.lit(sha256(codes.text.encode()).hexdigest()).alias("codebooks_sha256"))
