"""Corpus operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.llm import (
    byte_bpe, decontamination, filter_audit, language_id, line_dedup, neighbours, ngram_join, quality_model, quality_rules, repeated_text,
    toxicity, vector_codes,
)
from feedledger.llm.samples import fold
from feedledger.sources import fs
from feedledger.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, or else in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document."""
    return byte_bpe.token_digests(read_table(spark, folder, "documents"), rank_path())


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that stand in ten documents or more, and what stays."""
    return line_dedup.line_digests(read_table(spark, folder, "documents"))


def judge_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether learned quality rules keep it."""
    return quality_rules.apply_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                                     fs.fresh_folder(spark, "quality-rules"))


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, also with changed numbers, names or units."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit(docs.where(fold("doc_id", 3) != 1))
    found = language_id.predict(docs, model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores = toxicity.score(docs, toxicity.fit(docs, labels.where(fold("doc_id", 5) != 0)))
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"), fs.fresh_folder(spark, "ngram-join"))


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents labelled as good text."""
    return read_table(spark, folder, "labels").where("quality = 1").select("doc_id")


def judge_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document and whether it is usual for trusted text of its language."""
    return quality_model.judged(read_table(spark, folder, "documents"), trusted_documents(spark, folder),
                                fs.fresh_folder(spark, "quality-model"))


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 400-byte passages that occur elsewhere."""
    return repeated_text.removal_digests(read_table(spark, folder, "documents"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in every order, by source."""
    return filter_audit.audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), fs.fresh_folder(spark, "filter-audit"))


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, fs.fresh_folder(spark, "neighbours"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors, their errors and a digest of the codebooks."""
    return vector_codes.compress(read_table(spark, folder, "embeddings"), fs.fresh_folder(spark, "vector-codes"))
