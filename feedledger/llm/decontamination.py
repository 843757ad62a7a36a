"""Benchmark items in training text, also when their numbers, names or units were changed.

Texts and items are brought to templates: numbers, units after a number and capitalised names
inside a sentence become typed placeholders, the rest is lower-cased and loses its
punctuation.  Windows of template words are hashed and joined.  Where a document holds enough
of an item's windows, it repeats the item if enough of them also have the item's own words.
Else the words under the placeholders of these windows are compared: the document asks the item
with new values if each value of the item always became the same value.  Parts of an item that
the document leaves out or changes have no say, and words may be put in between.

The first word of a sentence may be a name or not.  Windows with such words are therefore hashed
twice, with the word and with a placeholder, and either may match.  Its value is compared if the
item has the same word as a name inside a sentence.

Null and empty texts hold nothing; an item shorter than a window is one window of its own
length, and an item without words is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
#: Share of an item's windows that a document has to hold.
MIN_SHARE = 0.5
#: Windows of items that are sent to all tasks at once (24 bytes each); more take more passes.
PER_PASS = 2_000_000

NUMBER, UNIT, NAME = "0", "0u", "0n"
#: Put before the first word of a sentence.
FIRST = "0s"
UNITS = "mm|cm|m|km|in|ft|yd|miles?|mg|g|kg|lbs?|oz|ml|l|litres?|liters?|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|percent|dollars?|euros?|cents?|mph|kmh"


def _words(text: Column) -> Column:
    """Words without punctuation, in lower case."""
    bare = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\s]+", "")
    return F.filter(F.split(bare, r"\s+"), lambda w: w != "")


def _template(text: Column) -> Column:
    """As ``_words``, with placeholders and marked first words: as many words, in the same places."""
    text = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N}][,;]? )\p{Lu}[\p{Ll}\p{Lu}]*+", NAME)
    text = F.regexp_replace(text, r"(^[^\p{L}\p{N}]{0,9}+|[.!?][^\p{L}\p{N}\s]{0,3}+\s{1,9}+[^\p{L}\p{N}\s]{0,3}+)(?=\p{L})", "$1" + FIRST)
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}])\p{N}[\p{N}.,:/]*+(?![\p{L}])", NUMBER)
    return _words(F.regexp_replace(text, rf"(?<=(?<![\p{{L}}\p{{N}}])0 )(?i:{UNITS})(?![\p{{L}}\p{{N}}])", UNIT))


def _let(value: Column, body) -> Column:
    return F.get(F.transform(F.array(value), body), 0)


def _windows(words: Column, length: int) -> Column:
    """For all runs of ``length`` template words, their hashes with and without first words."""
    def hashes(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (length - 1), F.lit(0)))

        def of(i: Column, name: str) -> Column:
            return F.xxhash64(F.lit(length), *(F.get(h, i + k)[name] for k in range(length)))
        return F.transform(starts, lambda _, i: F.array(of(i, "said"), of(i, "open")))
    return _let(F.transform(words, lambda w: F.struct(
        F.xxhash64(F.when(w.startswith(FIRST), F.substr(w, F.lit(len(FIRST) + 1))).otherwise(w)).alias("said"),
        F.xxhash64(F.when(w.startswith(FIRST), F.lit(FIRST)).otherwise(w)).alias("open"))), hashes)


def item_windows(items: DataFrame) -> DataFrame:
    """(item_id, n_windows, length, item_at, window) of each item with a word."""
    words = items.select("item_id", _template(F.coalesce("text", F.lit(""))).alias("words")).where(F.size("words") > 0)
    each = F.coalesce(*(F.when(F.size("words") == n, _windows(F.col("words"), n)) for n in range(1, WINDOW)),
                      _windows(F.col("words"), WINDOW))
    return (words.withColumn("each", each)
            .select("item_id", F.size("each").alias("n_windows"), F.least(F.size("words"), F.lit(WINDOW)).alias("length"),
                    F.posexplode("each").alias("item_at", "window"))
            .withColumn("window", F.explode(F.array_distinct("window"))))


def shared_templates(docs: DataFrame, items: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """(doc_id, item_id, n_windows, n_shared, runs) of documents that hold ``min_share`` of an
    item's windows.  Each of ``runs`` is (far, shift, places): the item's windows at ``places``
    are the document's windows at place + shift.  The shift of most windows comes first, then
    those near to it."""
    known = item_windows(items).checkpoint()
    lengths = [r.length for r in known.select("length").distinct().orderBy("length").collect()]
    passes = 1 + known.count() // PER_PASS
    words = docs.select("doc_id", _template(F.coalesce("text", F.lit(""))).alias("words"))
    hits = None
    for length in lengths:
        windows = words.select("doc_id", F.posexplode(_windows(F.col("words"), length)).alias("at", "window")).withColumn(
            "window", F.explode(F.array_distinct("window")))
        for k in range(passes):
            part = known.where((F.col("length") == length) & (F.pmod("window", F.lit(passes)) == k)).drop("length")
            found = windows.join(F.broadcast(part), "window")
            hits = found if hits is None else hits.unionAll(found)
    if hits is None:
        return docs.select("doc_id").limit(0).join(items.select("item_id").limit(0)).select(
            "doc_id", "item_id", F.lit(0).alias("n_windows"), F.lit(0).alias("n_shared"),
            F.array().cast("array<struct<far:int,shift:int,places:array<int>>>").alias("runs"))
    return (hits.groupBy("doc_id", "item_id", "n_windows", (F.col("at") - F.col("item_at")).alias("shift"))
            .agg(F.collect_set("item_at").alias("places"))
            .groupBy("doc_id", "item_id", "n_windows")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("n_shared"),
                 F.max_by("shift", F.struct(F.size("places"), -F.col("shift"))).alias("main"),
                 F.collect_list(F.struct("shift", "places")).alias("runs"))
            .where(F.col("n_shared") >= min_share * F.col("n_windows"))
            .select("doc_id", "item_id", "n_windows", "n_shared", F.array_sort(F.transform("runs", lambda r: F.struct(
                F.abs(r["shift"] - F.col("main")).alias("far"), r["shift"].alias("shift"), r["places"].alias("places")))).alias("runs")))


def contaminated(docs: DataFrame, items: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """(doc_id, item_id, n_windows, n_shared, n_slots, reworded) of every document and the
    items it repeats; ``reworded`` if a number, name or unit differs."""
    shared = shared_templates(docs, items, min_share).checkpoint()
    item = items.select("item_id", _template(F.coalesce("text", F.lit(""))).alias("template"),
                        _words(F.coalesce("text", F.lit(""))).alias("item_words"))
    text = docs.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", _words(F.coalesce("text", F.lit(""))).alias("doc_words"))
    length = F.least(F.size("template"), F.lit(WINDOW))

    def same_words(run: Column) -> Column:
        return F.filter(run["places"], lambda p: F.slice("item_words", p + 1, length) == F.slice("doc_words", p + run["shift"] + 1, length))

    def shift_at(i: Column) -> Column:
        return F.get(F.filter("runs", lambda r: F.exists(r["places"], lambda p: (p <= i) & (i < p + length))), 0)["shift"]

    names = F.filter("item_words", lambda _, i: F.get("template", i) == NAME)
    slots = F.filter(F.transform("template", lambda t, i: F.when(t.isin(NUMBER, UNIT, NAME) | t.startswith(FIRST), F.struct(
        F.get("item_words", i).alias("item"), F.get("doc_words", i + shift_at(i)).alias("doc"),
        (~t.startswith(FIRST) | F.array_contains("names", F.get("item_words", i))).alias("value")))),
        lambda s: s.isNotNull() & s["doc"].isNotNull())
    values = F.filter("slots", lambda s: s["value"])
    n_same = F.size(F.array_distinct(F.flatten(F.transform("runs", same_words))))
    consistent = F.size(F.array_distinct("values")) == F.size(F.array_distinct(F.transform("values", lambda s: s["item"])))
    return (shared.join(item.withColumn("names", names), "item_id").join(text, "doc_id").withColumn("slots", slots).withColumn("values", values)
            .where(consistent | (n_same >= min_share * F.col("n_windows")))
            .select("doc_id", "item_id", "n_windows", "n_shared", F.size("values").alias("n_slots"),
                    F.exists("slots", lambda s: s["item"] != s["doc"]).alias("reworded")))
