"""Removal of lines that many documents share (menus, notices, licence lines).

Every line is reduced to a key (white space at both ends stripped, A-Z lower-cased) and
hashed to 128 bits.  The hashes are range-partitioned with a secondary sort by document and
position, so that one pass over each run sees where a document shows a key for the first
time; a key in very many documents is split over several runs by a salt and its counts are
added up afterwards.  The result per document is not text but a bitmap of its lines, 64 to a
word, of which only the words with a dropped line are stored.

A null or empty text is one empty line, and lines without a key are never dropped.  Rows
that repeat a document id with the same text count as one document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
#: Runs that a key's occurrences are split into.
SALTS = 32


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def occurrences(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """(doc_id, text_hash, position, key_a, key_b) of each line with a key of ``min_length``
    code points or more."""
    key = F.translate(F.btrim("line", F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
            .withColumn("key", key).where(F.length("key") >= max(min_length, 1))
            .select("doc_id", "text_hash", "position", F.xxhash64("key").alias("key_a"),
                    F.xxhash64(F.lit("b"), "key").alias("key_b")))


def dropped_lines(docs: DataFrame, min_docs: int = 10, min_length: int = 1, keep_first: bool = False) -> DataFrame:
    """(doc_id, text_hash, dropped): per document with lines to drop, its bitmap as an array
    of (word, bits); bit b of word w stands for line 64 * w + b.  With ``keep_first``, a shared
    line stays in the document with the smallest id that has it."""
    runs = ["key_a", "key_b", "salt"]
    hashed = occurrences(docs, min_length).checkpoint()  # read for the bounds of the ranges, too
    lines = hashed.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).repartitionByRange(*runs)
    in_order = Window.partitionBy(*runs).orderBy("doc_id", "position")
    first = ~F.lag("doc_id").over(in_order).eqNullSafe(F.col("doc_id")) | (F.row_number().over(in_order) == 1)
    home = [F.min("doc_id").alias("home")] if keep_first else []
    shared = (lines.withColumn("first", first).groupBy("key_a", "key_b").agg(F.count_if("first").alias("n_docs"), *home)
              .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position") % 64)
    found = hashed.join(shared, ["key_a", "key_b"])
    return ((found.where(~F.col("doc_id").eqNullSafe(F.col("home"))) if keep_first else found)
            .groupBy("doc_id", "text_hash", F.floor(F.col("position") / 64).cast("int").alias("word"))
            .agg(F.bit_or(bit).alias("bits"))
            .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("dropped")))


def _kept(lines: Column, dropped: Column) -> Column:
    """The lines whose bit is not set."""
    words = F.transform(F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / 64).cast("int")), lambda w: F.coalesce(
        F.get(F.filter(dropped, lambda d: d["word"] == w), 0)["bits"], F.lit(0).cast("long")))
    bound = F.transform(F.array(F.struct(lines.alias("lines"), words.alias("words"))), lambda x: F.filter(
        x["lines"], lambda _, i: F.getbit(F.get(x["words"], F.shiftright(i, 6)), i % 64) == 0))
    return F.get(bound, 0)


def drop_lines(docs: DataFrame, bitmaps: DataFrame, count: str | None = None) -> DataFrame:
    """``docs`` with the lines in ``bitmaps`` taken out of ``text``; other columns, and
    texts without such lines, stay as they are.  With ``count``, a column of that name tells
    how many lines were taken out."""
    found = bitmaps.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("dropped").alias("_dropped"))
    dropped = found["_dropped"]
    text = F.when(dropped.isNull(), docs["text"]).otherwise(F.array_join(_kept(_lines(docs["text"]), dropped), "\n"))
    n_dropped = F.aggregate(dropped, F.lit(0).cast("long"), lambda n, d: n + F.bit_count(d["bits"]))
    # columns are named by their table: ``docs`` may have some with the same names
    return (docs.join(found, docs["doc_id"].eqNullSafe(found["_doc"]) & (F.xxhash64(docs["text"]) == found["_hash"]), "left")
            .select(*(text.alias(c) if c == "text" else docs[f"`{c}`"] for c in docs.columns),
                    *([F.coalesce(n_dropped, F.lit(0).cast("long")).alias(count)] if count else [])))


def without_shared_lines(docs: DataFrame, min_docs: int = 10, min_length: int = 1, keep_first: bool = False) -> DataFrame:
    """``docs`` without the lines whose key stands in ``min_docs`` documents or more; with
    ``keep_first``, the first of these documents keeps them, so that no text is lost."""
    return drop_lines(docs, dropped_lines(docs, min_docs, min_length, keep_first))


def line_digests(docs: DataFrame, min_docs: int = 10, min_length: int = 1) -> DataFrame:
    """Per document: its number of lines, how many are dropped, SHA-256 of what stays."""
    docs = docs.select("doc_id", "text")
    lines = docs.withColumn("n_lines", F.size(_lines(F.col("text"))).cast("long"))
    return drop_lines(lines, dropped_lines(docs, min_docs, min_length), "n_dropped").select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
