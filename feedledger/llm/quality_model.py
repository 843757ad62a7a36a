"""Quality by perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model of character trigrams.  Counts of the
whole trusted text are summed over the tasks, and the lower orders count distinct contexts.
To score, documents are dealt into blocks; each block asks for the trigrams it has, once each,
the questions meet the counts where those are kept, split by hash, and the answers return to
the block.  No task ever holds the whole model.

A document is rejected if its perplexity is above a high quantile of the trusted documents in
its language, with a margin.  For the quantile, each half of the trusted documents is scored
under a model of the other half, as text that the model has not seen.  Few documents show only
part of a language's range, so a low quantile is raised towards that of all languages, the less
the more documents there are.  Null and empty texts have no perplexity and are rejected; other
documents of a language without trusted text are kept.  Without any trusted text nothing is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedledger.llm.batches import pieces

#: Bits of a code point; three fit one 64-bit integer.
SYMBOL = 21
START = 2
BLOCK_BYTES = 8 << 20
#: Bytes of text that are taken at a time (a longer text is taken alone), and characters of them
#: whose trigrams are held at a time.
PIECE_BYTES, STRETCH = 1 << 20, 1 << 18
#: Most ids of trusted documents that are sent to every task, 8 bytes each.
IDS_SENT = 2_000_000
QUANTILE, MARGIN = 0.995, 1.5
#: Trusted documents with which a language's own quantile weighs as much as the common one.
EVEN = 50


def trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each character with the two before it as one number, and its text's number, ``STRETCH``
    characters at a time."""
    texts = [t or "" for t in texts.to_pylist()]
    pad = chr(START) * 2
    symbols = np.frombuffer((pad + pad.join(texts)).encode("utf-32-le", "surrogatepass"), np.uint32)
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.fromiter(map(len, texts), np.int64, len(texts)))
    for start in range(0, len(rows), STRETCH):
        row = rows[start:start + STRETCH]
        at = np.arange(start, start + len(row)) + 2 * row
        first, second, third = (symbols[at + i].astype(np.int64) for i in range(3))
        yield first << 2 * SYMBOL | second << SYMBOL | third, row


def count_trigrams(texts: DataFrame) -> DataFrame:
    """(gram, n_0, n_1) over all texts, by the half that a text belongs to."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                for grams, row in trigrams(piece.column("text")):
                    other = piece.column("half").to_numpy()[row] == 1
                    found, at = np.unique(grams, return_inverse=True)
                    n = [pa.array(np.bincount(at[chosen], minlength=len(found))) for chosen in (~other, other)]
                    yield pa.RecordBatch.from_arrays([pa.array(found), *n], ["gram", "n_0", "n_1"])
    return (texts.select("text", "half").mapInArrow(rows, "gram long, n_0 long, n_1 long")
            .groupBy("gram").agg(F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1")))


def _discounted(counts: DataFrame, context: Column, known: str) -> tuple[DataFrame, DataFrame]:
    """For ``counts`` (gram, n): by gram, its discounted share among the grams of its context;
    by context, the share left for the next lower order."""
    of = [F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]
    one, two, three, four = counts.agg(*of).first()
    y = one / max(one + 2 * two, 1)
    cut = [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) if a and b else 0.5 * k for k, a, b in ((1, one, two), (2, two, three), (3, three, four))]
    cut_of = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
    rows = counts.withColumn("context", context)
    contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum(cut_of).alias("saved")).select(
        "context", "total", (F.col("saved") / F.col("total")).alias(f"rest_{known}"))
    shares = rows.join(contexts.select("context", "total"), "context").select("gram", ((F.col("n") - cut_of) / F.col("total")).alias(f"own_{known}"))
    return shares, contexts.drop("total").withColumnRenamed("context", f"context_{known}")


def log_probabilities(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """(gram, log_p) for each ``asked`` gram, seen in training or not."""
    low = (1 << 2 * SYMBOL) - 1
    last = (1 << SYMBOL) - 1
    pairs = counts.groupBy(F.col("gram").bitwiseAND(F.lit(low)).alias("gram")).agg(F.count("*").alias("n")).checkpoint()
    singles = pairs.groupBy(F.col("gram").bitwiseAND(F.lit(last)).alias("single")).agg(F.count("*").alias("own_1"))
    total, kinds = singles.agg(F.sum("own_1"), F.count("*")).first()
    own3, rest3 = _discounted(counts, F.shiftright("gram", SYMBOL), "3")
    own2, rest2 = _discounted(pairs, F.shiftright("gram", SYMBOL), "2")
    none = F.lit(0.0)
    # every symbol gives up half a count to those never seen
    lowest = (F.coalesce(F.col("own_1") - 0.5, none) + 0.5 * kinds / (kinds + 1)) / F.lit(float(total or 1))
    middle = F.coalesce("own_2", none) + F.coalesce("rest_2", F.lit(1.0)) * lowest
    return (asked.withColumn("context_3", F.shiftright("gram", SYMBOL)).withColumn("pair", F.col("gram").bitwiseAND(F.lit(low)))
            .withColumn("context_2", F.shiftright("pair", SYMBOL)).withColumn("single", F.col("gram").bitwiseAND(F.lit(last)))
            .join(own3, "gram", "left").join(rest3, "context_3", "left")
            .join(own2.withColumnRenamed("gram", "pair"), "pair", "left").join(rest2, "context_2", "left").join(singles, "single", "left")
            .select("gram", F.log(F.coalesce("own_3", none) + F.coalesce("rest_3", F.lit(1.0)) * middle).alias("log_p")))


def perplexities(docs: DataFrame) -> DataFrame:
    """``docs`` with two columns instead of the text: the perplexity per character under a model
    of all trusted texts, and for trusted ones (their ``half`` is 0 or 1) the perplexity
    ``unseen`` under a model of the other half."""
    counts = count_trigrams(docs.where("half IS NOT NULL")).checkpoint()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    dealt = docs.withColumn("_block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n_blocks))).repartition("_block")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("_block").to_numpy()
            for block in np.unique(blocks):
                for piece in pieces(batch.filter(pa.array(blocks == block)), "text", PIECE_BYTES):
                    for grams, _ in trigrams(piece.column("text")):
                        grams = np.unique(grams)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), block)), pa.array(grams)], ["_block", "gram"])

    # all columns, though two would do: the texts are then shuffled once for questions and scores
    asked = dealt.mapInArrow(ask, "_block long, gram long").distinct()
    # counted rather than made distinct, which Spark would do by reading the texts again
    grams = asked.groupBy("gram").agg(F.count("*").alias("blocks")).where("blocks > 0").select("gram")
    known = grams
    for name, n in (("log_p", F.col("n_0") + F.col("n_1")), ("log_0", F.col("n_0")), ("log_1", F.col("n_1"))):
        model = counts.select("gram", n.alias("n")).where("n > 0")
        known = known.join(log_probabilities(model, grams).withColumnRenamed("log_p", name), "gram")
    answers = asked.join(known, "gram")
    names = [c for c in docs.columns if c not in ("text", "half")]

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        grams = known.column("gram").to_numpy()
        order = np.argsort(grams)
        grams = grams[order]
        by_all, by_0, by_1 = (known.column(c).to_numpy()[order] for c in ("log_p", "log_0", "log_1"))
        usual, unseen = [], []
        for batch in rows.select(["text", "half"]).combine_chunks().to_batches():
            for piece in pieces(batch, "text", PIECE_BYTES):
                half = piece.column("half").fill_null(-1).to_numpy()
                n, total, total_unseen = np.zeros((3, piece.num_rows))
                for asked_for, row in trigrams(piece.column("text")):
                    at = np.searchsorted(grams, asked_for)
                    n += np.bincount(row, minlength=piece.num_rows)
                    total += np.bincount(row, by_all[at], piece.num_rows)
                    if (half[row] >= 0).any():
                        total_unseen += np.bincount(row, np.where(half[row] == 0, by_1[at], by_0[at]), piece.num_rows)
                usual.append(pa.array(np.exp(-total / np.maximum(n, 1)), mask=n == 0))
                unseen.append(pa.array(np.exp(-total_unseen / np.maximum(n, 1)), mask=(n == 0) | (half < 0)))
        return (rows.select(names).append_column("perplexity", pa.chunked_array(usual, pa.float64()))
                .append_column("unseen", pa.chunked_array(unseen, pa.float64())))

    schema = T.StructType([*(docs.schema[c] for c in names), T.StructField("perplexity", T.DoubleType()), T.StructField("unseen", T.DoubleType())])
    return dealt.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(score, schema)


def in_halves(docs: DataFrame, trusted_ids: DataFrame, work: str) -> DataFrame:
    """``docs`` with ``half``, 0 or 1 for trusted documents and null for others.  Up to
    ``IDS_SENT`` ids go to every task; with more, the texts are joined with them once and kept."""
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")
    ids = trusted_ids.where("doc_id IS NOT NULL").select("doc_id").distinct().withColumn("half", half)
    if ids.count() <= IDS_SENT:
        return docs.join(F.broadcast(ids), "doc_id", "left")
    docs.join(ids, "doc_id", "left").write.parquet(f"{work}/halves")
    return docs.sparkSession.read.parquet(f"{work}/halves")


def judged(docs: DataFrame, trusted_ids: DataFrame, work: str) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, kept) of every document."""
    language = F.coalesce("lang", F.lit("und"))
    perplexities(in_halves(docs.select("doc_id", "lang", "text"), trusted_ids, work)).write.parquet(f"{work}/perplexities")
    scored = docs.sparkSession.read.parquet(f"{work}/perplexities").withColumn("_lang", language)
    known = scored.where("unseen IS NOT NULL")
    quantile = F.percentile_approx("unseen", QUANTILE, 10000) * MARGIN
    common = F.lit(known.agg(quantile).first()[0]).cast("double")
    raised = F.col("own") * F.pow(common / F.col("own"), EVEN / (F.col("n") + EVEN))
    by_language = known.groupBy("_lang").agg(quantile.alias("own"), F.count("*").alias("n")).select(
        "_lang", F.greatest("own", raised).alias("threshold"))
    usual = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return (scored.join(F.broadcast(by_language), "_lang", "left").withColumn("kept", usual | common.isNull())
            .select("doc_id", "lang", "perplexity", "threshold", "kept"))
