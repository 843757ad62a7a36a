"""Removal of long passages that occur more than once in the corpus.

A byte is removed if a string of 400 bytes that covers it also starts anywhere else, in the
same text or another.  Comparing all suffixes of the corpus is not needed for that:

1. Each 400-byte window is assigned to an anchor, the 200-byte string in it with the lowest
   hash.  Equal windows have equal anchors in the same place.  Neighbouring windows of one
   anchor form a stretch; about one in a hundred positions is an anchor.
2. Stretches that occur twice as a whole are repeated.  An anchor found once has no repeats.
3. What is left, stretches that share an anchor but differ, goes through a suffix sort: tasks
   sort the suffixes at the same distance from equal anchors by merging sorted runs.  Two
   suffixes are compared in logarithmic time: a binary search over polynomial prefix hashes
   finds their common extension, and the byte after it decides.  Neighbours that agree in 400
   bytes are repeats once their bytes have been compared, too.

An anchor that very many different stretches share is sorted in slices, each with the longer
string that all its windows have in common as its key.  Where too many slices have one key even so,
Spark counts their windows instead.  Null texts are empty; long ones are cut into stretches as all
others are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger.llm.batches import pieces, utf8
from feedledger.llm.ngram_join import _mixed, _powers

LENGTH, ANCHOR = 400, 200
CHOICE = LENGTH - ANCHOR + 1
#: Stretches of one anchor from which on it is sorted in slices, and the distances in a slice.
MANY, SLICE = 2000, 25
#: Stretches sorted together.
TOGETHER = 3000
#: Keys, of eight bytes each, that are sent to all executors.
BROADCAST_KEYS = 500_000

_LOW = np.uint64(0xFFFFFFFF)


class PrefixHashes:
    """Hash of any part of some bytes, from running polynomial sums."""

    def __init__(self, raw: np.ndarray, salt: int = 1):
        self.power, self.inverse = _powers(max(21, (len(raw) + 1).bit_length()))
        values = _mixed(raw.astype(np.uint64) + np.uint64(salt << 8))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.power[:len(raw)], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


def lowest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(to_end[:n], from_start[width - 1:width - 1 + n])


def stretches(docs: DataFrame) -> DataFrame:
    """(ref, anchor, a, b, start, n, lead): ``n`` windows from ``start`` on with one anchor,
    ``lead`` bytes after the first of them starts; a and b are hashes of all their bytes."""
    names = ["ref", "anchor", "a", "b", "start", "n", "lead"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                raw, offsets = utf8(piece.column("text"))
                if len(raw) < LENGTH:
                    continue
                hashes, second = PrefixHashes(raw), PrefixHashes(raw, 2)
                at = np.arange(len(raw) - ANCHOR + 1)
                grams = _mixed(hashes.of(at, at + ANCHOR))
                lowest = (lowest_in_windows(grams & ~_LOW | at.astype(np.uint64), CHOICE) & _LOW).astype(np.int64)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                windows = np.flatnonzero(row[:len(lowest)] == row[LENGTH - 1:])
                if not len(windows):
                    continue
                new = np.flatnonzero(np.concatenate([[True], (np.diff(lowest[windows]) != 0) | (np.diff(row[windows]) != 0)]))
                n = np.diff(np.append(new, len(windows)))
                start = windows[new]
                anchor, doc, end = lowest[start], row[start], start + n + LENGTH - 1
                yield pa.RecordBatch.from_arrays([
                    piece.column("ref").take(pa.array(doc)), *(pa.array(x.view(np.int64)) for x in (grams[anchor], hashes.of(start, end), second.of(start, end))),
                    *(pa.array(x.astype(np.int32)) for x in (start - offsets[doc], n, anchor - start))], names)

    return docs.mapInArrow(rows, "ref long, anchor long, a long, b long, start int, n int, lead int")


def agreement(hashes: PrefixHashes, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """In how many bytes, up to ``LENGTH``, the suffixes at x and y agree."""
    low, high = np.zeros(len(x), np.int64), np.full(len(x), LENGTH)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(x, x + middle) == hashes.of(y, y + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sorted_suffixes(raw: np.ndarray, hashes: PrefixHashes, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """``suffixes``, which are in runs of equal ``group``, in order inside each run: a merge
    sort of all groups at once.  A suffix moves on by the number of smaller ones in the
    neighbouring run, which a binary search finds."""
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.append(first, len(group)))
    base, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
    place, width = np.arange(len(group)) - base, 1
    while width < sizes.max(initial=0):
        run = place // width
        other = (run ^ 1) * width
        moving = np.flatnonzero(other < size)
        low, high = other[moving].copy(), np.minimum(other[moving] + width, size[moving])
        begin, left = low.copy(), run[moving] % 2 == 0
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            x, y = suffixes[moving[open_]], suffixes[base[moving[open_]] + middle]
            same = agreement(hashes, x, y)
            last = np.minimum(same, LENGTH - 1)
            before = np.where(same == LENGTH, ~left[open_], raw[y + last] < raw[x + last])  # y goes before x
            low[open_], high[open_] = np.where(before, middle + 1, low[open_]), np.where(before, high[open_], middle)
        new = place.copy()
        new[moving] = run[moving] // 2 * 2 * width + place[moving] % width + low - begin
        suffixes, place = suffixes.copy(), np.arange(len(group)) - base
        suffixes[base + new] = suffixes[np.arange(len(group))].copy()
        width *= 2
    return suffixes


def repeats_in(table: pa.Table) -> pa.Table:
    """(ref, start, n): runs of windows in the ``open`` rows that occur in another row too."""
    table = table.combine_chunks()
    raw, offsets = utf8(table.column("bytes").chunk(0))
    n, lead, key = (table.column(k).to_numpy() for k in ("n", "lead", "key"))
    row = np.repeat(np.arange(len(n)), n)
    step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    suffixes, distance = offsets[row] + step, lead[row] - step
    order = np.lexsort((distance, key[row]))
    group = np.cumsum(np.concatenate([[True], (np.diff(key[row][order]) != 0) | (np.diff(distance[order]) != 0)]))
    hashes = PrefixHashes(raw)
    found = sorted_suffixes(raw, hashes, suffixes[order], group)
    pairs = np.flatnonzero((group[1:] == group[:-1]) & (hashes.of(found[1:], found[1:] + LENGTH) == hashes.of(found[:-1], found[:-1] + LENGTH)))
    windows, repeated = np.lib.stride_tricks.sliding_window_view(raw, LENGTH), np.zeros(len(raw), bool)
    for start in range(0, len(pairs), 20_000):
        x = pairs[start:start + 20_000]
        equal = x[(windows[found[x]] == windows[found[x + 1]]).all(axis=1)]
        repeated[found[equal]] = repeated[found[equal + 1]] = True
    hit = repeated[suffixes] & table.column("open").to_numpy()[row]
    begin = np.flatnonzero(hit & np.concatenate([[True], ~hit[:-1] | (step[1:] == 0)]))
    end = np.flatnonzero(hit & np.concatenate([~hit[1:] | (step[1:] == 0), [True]]))
    return pa.table({"ref": table.column("ref").take(pa.array(row[begin])),
                     "start": (table.column("start").to_numpy()[row[begin]] + step[begin]).astype(np.int32), "n": (end - begin + 1).astype(np.int32)})


def split_by_key(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``parts`` whose key at most ``MANY`` have, which a task can sort, and all others."""
    keys = parts.groupBy("key").count().where(F.col("count") > MANY).select("key").checkpoint()
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return parts.join(keys, "key", "left_anti"), parts.join(keys, "key", "left_semi")


def counted_repeats(parts: DataFrame) -> DataFrame:
    """As ``repeats_in``, for keys that any number of ``parts`` may have: a passage quoted in
    ever new surroundings.  Inside the passage the parts are equal and repeated as a whole.  At
    its edges they differ, and their single windows are counted, one part standing for all equal
    ones.  SHA-256 stands for the bytes, so tasks neither hold nor compare the parts of a key."""
    def digest(part: Column) -> Column:
        return F.unhex(F.sha2(part, 256)).alias("content")

    def repeated(rows: DataFrame) -> DataFrame:
        twice = rows.groupBy("content").count().where("count > 1").select("content").checkpoint()
        return rows.join(twice, "content", "left_semi").select("ref", "start", "n")

    parts = parts.select("ref", "start", "n", "bytes", digest(F.col("bytes")))
    windows = (parts.dropDuplicates(["content"]).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
               .select("ref", (F.col("start") + F.col("step")).alias("start"), F.lit(1).alias("n"),
                       digest(F.substring("bytes", F.col("step") + 1, F.lit(LENGTH)))).checkpoint())
    return repeated(parts.drop("bytes")).unionAll(repeated(windows))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(ref, start, n): runs of window starts of ``docs`` (ref, text) that are repeated."""
    of_anchor, of_stretch = Window.partitionBy("anchor"), Window.partitionBy("anchor", "a", "b")
    found = (stretches(docs).repartition("anchor").withColumn("all", F.count("*").over(of_anchor)).where("all > 1")
             .withColumn("same", F.count("*").over(of_stretch)).withColumn("first", F.row_number().over(of_stretch.orderBy("ref", "start")) == 1)
             .select("ref", "start", "n", "lead", "all", "same", "first").checkpoint())
    whole = found.where("same > 1").select("ref", "start", "n")
    asked = (found.where("all > same AND first").groupBy("ref")
             .agg(F.collect_list(F.struct("start", "n", "lead", "all", (F.col("same") == 1).alias("open"))).alias("asked")))
    width = F.when(F.col("x.all") > MANY, SLICE).otherwise(CHOICE)
    slices = F.sequence(F.floor((F.col("x.lead") - F.col("x.n") + 1) / width), F.floor(F.col("x.lead") / width))
    near, far = F.col("slice") * F.col("width"), F.col("slice") * F.col("width") + F.col("width") - 1
    skip = F.greatest(F.lit(0), F.col("x.lead") - far)
    parts = (docs.join(asked, "ref").select("ref", F.col("text").cast("binary").alias("text"), F.explode("asked").alias("x"))
             .withColumn("width", width).withColumn("slice", F.explode(slices)).withColumn("skip", skip.cast("int"))
             .select("ref", (F.col("x.start") + F.col("skip")).alias("start"), (F.col("x.lead") - F.col("skip")).alias("lead"), F.col("x.open").alias("open"),
                     (F.least(F.col("x.n") - 1, F.col("x.lead") - near) - F.col("skip") + 1).cast("int").alias("n"),
                     F.xxhash64("slice", F.substring("text", (F.col("x.start") + F.col("x.lead") - near + 1).cast("int"), (LENGTH + 1 - F.col("width")).cast("int"))).alias("key"), "text")
             .withColumn("bytes", F.substring("text", F.col("start") + 1, F.col("n") + LENGTH - 1)).drop("text").checkpoint())
    few, many = split_by_key(parts)
    bucket = F.pmod("key", F.lit(1 + parts.count() // TOGETHER))
    compared = few.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(repeats_in, "ref long, start int, n int")
    return whole.unionAll(compared).unionAll(counted_repeats(many))


def removal_digests(docs: DataFrame) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans (runs of removed bytes) and kept_sha256."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("ref", F.xxhash64("doc_id", "text"))
    runs = repeated_windows(docs.select("ref", "text")).groupBy("ref").agg(F.sort_array(F.collect_set(F.struct("start", "n"))).alias("runs"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text"), batch.column("runs")):
                raw = np.frombuffer(text.as_buffer(), np.uint8)
                change = np.zeros(len(raw) + 1, np.int32)
                if found.is_valid:
                    start, n = (found.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + n + LENGTH - 1, -1)
                removed = np.cumsum(change[:-1]) > 0
                out.append((len(raw), int(removed.sum()), int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum()), sha256(raw[~removed].tobytes()).hexdigest()))
            columns = zip(*out) if out else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string())))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(runs, "ref", "left").select("doc_id", "text", "runs").mapInArrow(
        rows, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
