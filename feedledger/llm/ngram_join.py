"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

A document is the set of its five-word shingles.  If two sets have a similarity of 0.8 or
more, then under any order of all shingles their prefixes (a fifth of each set, and one more)
have a shingle in common.  Several orders are used.

1. Sets are hashed; documents with equal sets form a class, of which one goes on.
2. The first order is by hash, so a prefix is a random sample of its set, and a linked class
   has most of it, too.  The shingles of each prefix are therefore put in a second order, from
   rare to frequent, and as many of the frequent ones left out as a linked class can do
   without (it would have none of the others with a chance below 1e-13).  What many documents
   quote thus makes no candidates.
3. Classes that still share a shingle are joined into families, by a link to the first class
   of each shingle, never by all pairs.
4. Inside a family, pairs must also share prefix shingles under other hash orders; the pairs
   that pass all filters are verified on their whole sets.  A large family is cut into blocks.
   One block is compared with all, which settles most classes: two that are linked through it
   need no comparison.  Those outside the largest group are then compared with the rest.

Texts without a word have an empty set and are linked with nothing; texts of fewer than five
words are one shingle.  Rows that share an id count as linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger.llm.batches import pieces, utf8
from feedledger.llm.graph import components

WIDTH = 5
#: Similarity in per cent from which two documents are linked.
SIMILAR = 80
#: Seeds of the shingle orders.
ORDERS = (1, 2, 3)
#: Shingles taken from each set under the first order, if it has so many.
LEAST_PREFIX = 250
#: Classes of a family compared in one go.
BLOCK = 600

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(log2: int) -> tuple[np.ndarray, np.ndarray]:
    def row(base: int) -> np.ndarray:
        steps = np.full(1 << log2, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return row(_BASE), row(_INVERSE)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles.  Words are hashed by
    differences of running polynomial sums."""
    raw, offsets = utf8(texts)
    n = len(raw)
    if n == 0:
        return [np.zeros(0, np.uint64)] * len(texts)
    power, inverse = _powers(max(21, n.bit_length()))
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    word = np.concatenate([[False], _WORD[raw], [False]])
    starts = np.flatnonzero(word[1:-1] & (first[:-1] | ~word[:-2]))
    ends = np.flatnonzero(word[1:-1] & (first[1:] | ~word[2:])) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((_LOWER[raw] + np.uint64(1)) * power[:n], dtype=np.uint64)])
    words = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    row = np.searchsorted(offsets, starts, side="right") - 1
    k = max(len(words) - width + 1, 0)
    shingles = words[:k]
    for j in range(1, width):
        shingles = _mixed(shingles * np.uint64(_BASE) + words[j:j + k])
    whole = row[:k] == row[width - 1:]
    bounds = np.searchsorted(row[:k][whole], np.arange(len(texts) + 1))
    shingles, counts = shingles[whole], np.bincount(row, minlength=len(texts))
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds, bounds[1:])]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        at = np.searchsorted(row, i)
        sets[i] = np.frombuffer(blake2b(words[at:at + counts[i]].tobytes(), digest_size=8).digest(), np.uint64)
    return sets


def may_miss(size: int) -> int:
    """How many of a set's shingles a linked set may lack, and one more."""
    return size - -(-SIMILAR * size // 100) + 1


def prefix(shingles: np.ndarray, seed: int, least: int = 0) -> np.ndarray:
    """The first shingles under the order of ``seed``: one more than may be missing from a
    linked document's set, and at least ``least``."""
    size = max(may_miss(len(shingles)), least)
    if size >= len(shingles):
        return shingles
    return shingles[np.argpartition(_mixed(shingles + np.uint64(seed)), size - 1)[:size]]


@lru_cache(maxsize=None)
def rare_ones(of: int, size: int) -> int:
    """How many of the ``size`` first shingles of a set of ``of``, the rarest first, include one
    of any linked class.  If even larger linked sets are taken whole, that is certain.  Else each
    is shared with a chance of 0.8 or more, so by Chernoff's bound fewer than a share ``a`` are
    with a chance below exp(-size * KL(a, 0.8))."""
    share = SIMILAR / 100
    if of <= LEAST_PREFIX * share:
        return may_miss(of)
    least = 1
    for shared in range(1, int(size * share)):
        a = shared / size
        if size * (a * log(a / share) + (1 - a) * log((1 - a) / (1 - share))) < 32:
            break
        least = shared
    return size - least + 1


def described(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, n_shingles): digest and size of each document's set."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                sets = shingle_sets(piece.column("text"))
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id"), pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array(list(map(len, sets)), pa.int64())], ["doc_id", "digest", "n_shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, digest binary, n_shingles long")


def node(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "big", signed=True)


def shared_prefixes(docs: DataFrame) -> DataFrame:
    """(a, b): classes that share one of their rare prefix shingles, as links to the first
    class of each shingle."""
    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                sets = {node(blake2b(s.tobytes(), digest_size=16).digest()): s for s in shingle_sets(piece.column("text")) if len(s)}
                if not sets:
                    continue
                chosen = [prefix(s, ORDERS[0], LEAST_PREFIX) for s in sets.values()]
                sizes = np.array(list(map(len, chosen)), np.int32)
                rare = np.array([rare_ones(len(s), len(c)) for s, c in zip(sets.values(), chosen)], np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(chosen).view(np.int64)), pa.array(np.repeat(np.array(list(sets), np.int64), sizes)),
                    pa.array(np.repeat(sizes, sizes)), pa.array(np.repeat(rare, sizes))],
                    ["shingle", "node", "size", "rare"])

    found = (docs.select("text").mapInArrow(postings, "shingle long, node long, size int, rare int")
             .withColumn("times", F.count("*").over(Window.partitionBy("shingle"))).where("times > 1"))
    of_node = Window.partitionBy("node")
    # shingles found once are the rarest of all and are counted without being there
    place = F.row_number().over(of_node.orderBy("times", "shingle")) + F.col("size") - F.count("*").over(of_node)
    rare = found.distinct().withColumn("place", place).where("place <= rare").select("shingle", "node").checkpoint()
    first = rare.groupBy("shingle").agg(F.min("node").alias("b"))
    return rare.join(first, "shingle").select(F.col("node").alias("a"), "b")


def common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    row = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    place = np.full(len(times), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(shared), 4096):
        here = (column >= start) & (column < start + 4096)
        x = np.zeros((len(sets), min(4096, len(shared) - start)), np.float32)
        x[row[here], column[here] - start] = 1
        out += x @ x.T
    return out


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs are similar enough; pairs that fail an order's filter are not verified."""
    candidates = np.ones((len(sets), len(sets)), bool)
    for seed in ORDERS[1:]:
        candidates &= common([prefix(s, seed) for s in sets]) > 0
    np.fill_diagonal(candidates, False)
    some = np.flatnonzero(candidates.any(axis=1))
    out = np.zeros_like(candidates)
    if len(some):
        sizes, both = np.array([len(sets[i]) for i in some]), common([sets[i] for i in some]).astype(np.int64)
        out[np.ix_(some, some)] = 100 * both >= SIMILAR * (sizes[:, None] + sizes - both)
    return out & candidates


def _lowest(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its component."""
    low = np.arange(len(links))
    while True:
        new = np.minimum(low, np.where(links, low, len(links)).min(axis=1))
        new = new[new]
        if (new == low).all():
            return low
        low = new


def grouped(rows: DataFrame, n_members: int) -> DataFrame:
    """``rows`` with the column bucket, by which they go to tasks.  Parts of a large family hold
    about two blocks and repeat its members many times, so each goes alone; small families share
    buckets of about a block."""
    together = F.pmod(F.xxhash64("part"), F.lit(1 + n_members // BLOCK))
    return rows.withColumn("bucket", F.when(F.col("n_blocks") > 1, F.col("part")).otherwise(together))


def verified(members: DataFrame, n_members: int) -> DataFrame:
    """(a, b): links between documents of the same ``part``; where a part has rows marked
    ``asks``, only pairs with such a row are compared."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("part", "ascending"), ("doc_id", "ascending")])
        part, ids, asks = (table.column(k).to_numpy() for k in ("part", "doc_id", "asks"))
        bounds = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)]
        found = [np.zeros((0, 2), np.int64)]
        for a, b in zip(bounds, bounds[1:]):
            if b - a < 2:
                continue
            texts = table.column("text").slice(a, b - a).combine_chunks()
            links = linked(shingle_sets(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts))
            links &= asks[a:b, None] | asks[a:b]
            low = _lowest(links)
            found.append(np.stack([ids[a:b], ids[a:b][low]], axis=1)[low != np.arange(b - a)])
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (grouped(members, n_members).select("doc_id", "text", "part", "asks", "bucket")
            .groupBy("bucket").applyInArrow(compare, "a long, b long"))


def _parts(rows: DataFrame, *others) -> DataFrame:
    return rows.withColumn("part", F.xxhash64("family", *others))


def near_duplicates(docs: DataFrame, work: str) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest id reachable by links, for each row."""
    spark = docs.sparkSession
    described(docs).write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")
    families = components(shared_prefixes(docs), f"{work}/families").withColumnRenamed("component", "family")
    first_bytes = F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("long")
    classes = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    chosen = classes.select("doc_id", first_bytes.alias("node")).join(families, "node").drop("node").checkpoint()
    sizes = chosen.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("n_blocks"))
    placed = chosen.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
    docs.select(F.col("doc_id").cast("long"), "text").join(placed, "doc_id").write.parquet(f"{work}/members")
    members = spark.read.parquet(f"{work}/members")
    n_members = members.count()

    # the first block of each family against every block
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("block")
    asking = members.where("block = 0").select("doc_id", "text", "family", "n_blocks", everywhere, F.lit(True).alias("asks"))
    others = members.where("block > 0").select("doc_id", "text", "family", "n_blocks", "block", F.lit(False).alias("asks"))
    found = components(verified(_parts(asking.unionAll(others), "block"), n_members), f"{work}/links")

    # what that leaves open in large families
    large = members.where("n_blocks > 1")
    if not large.isEmpty():
        known = large.select("doc_id", "family", "block").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
        main = (known.groupBy("family", "component").count().groupBy("family")
                .agg(F.max_by("component", F.struct("count", "component")).alias("main")))
        left = known.where("block > 0").join(main, "family").where("component <> main").select("doc_id", "family").checkpoint()
        askers = left.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("n_askers"))
        rest = large.where("block > 0").join(askers, "family")
        asked = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_askers") - 1)).alias("asker")
        asking = (rest.join(left.select("doc_id"), "doc_id", "left_semi").withColumn("asker", F.pmod(F.xxhash64(F.lit(1), "doc_id"), "n_askers"))
                  .select("doc_id", "text", "family", "n_blocks", "asker", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_blocks") - 1)).alias("block"), F.lit(True).alias("asks")))
        answering = rest.select("doc_id", "text", "family", "n_blocks", asked, "block", F.lit(False).alias("asks"))
        more = verified(_parts(asking.unionAll(answering), "asker", "block"), n_members)
        found = components(found.toDF("a", "b").unionAll(more), f"{work}/all-links")

    found = classes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component_id"))
    return sets.join(found, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
