"""From raw documents to token ids: drop what does not read like trusted text, keep lines that
many documents share in the first of them only, keep one of each group of near-duplicates, drop documents that
repeat benchmark items, and encode the rest.

Each stage takes the documents that the one before it kept.  All but the last return the
columns they were given; rows without an id pass the stages that compare documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.llm import byte_bpe, corpus_jobs, decontamination, line_dedup, ngram_join, quality_model
from feedledger.sources import fs
from feedledger.sources.tables import read_table


def keep_usual_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for trusted text of their language."""
    found = quality_model.judged(docs, corpus_jobs.trusted_documents(spark, sf_dir), fs.fresh_folder(spark, "keep-usual-text"))
    return docs.join(found.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; a line that stands in ten or more of them stays only in the first, so that
    a text with many copies is kept once."""
    kept = line_dedup.without_shared_lines(docs, keep_first=True)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = ngram_join.near_duplicates(docs, fs.fresh_folder(spark, "near-duplicates"))
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    found = decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, token_ids) of every document."""
    return byte_bpe.encode(docs.select("doc_id", "text"), corpus_jobs.rank_path()).drop("text")


STAGES = [
    ("quality model", keep_usual_text),
    ("shared lines", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("token ids", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; what each returns is written and read back."""
    docs, work = read_table(spark, sf_dir, "documents"), fs.fresh_folder(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{work}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
