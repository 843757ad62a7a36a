"""Every corpus operator and pipeline stage on empty tables, nulls, repeats and clashing columns."""

import os

import pytest

import corpus_pipeline
from feedledger.llm import corpus_jobs
from feedledger.sources.tables import read_table

JOBS = [corpus_jobs.judge_by_rules, corpus_jobs.remove_repeated_text, corpus_jobs.score_toxicity, corpus_jobs.judge_by_model,
        corpus_jobs.join_near_duplicates, corpus_jobs.find_benchmark_items, corpus_jobs.identify_languages, corpus_jobs.drop_shared_lines]
needs_ranks = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
# names that the operators use for columns of their own
CLASHING = ["line", "key", "position", "text_hash", "_doc", "_hash", "_dropped", "perplexity", "threshold", "_lang", "_block", "kept",
            "component_id", "family", "ref", "runs", "words", "template", "window", "token_ids", "decoded", "n_words", "score", "junk"]


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    """Made-up tables with null ids, null and repeated texts, repeated rows and clashing columns."""
    folder = str(tmp_path_factory.mktemp("odd"))
    prose = " ".join(f"plain{i % 37} word{i}" for i in range(60))
    question = "How many apples does Ann have after she buys 12 more apples from the old market?"
    rows = [(1, prose, "en", "web", 1), (1, prose, "en", "web", 1), (2, prose + " end", None, None, None), (None, prose, "en", "web", 1), (None, None, None, None, None),
            (3, None, "en", "web", 0), (4, "", "en", "web", 0), (5, "\n\n \t", "en", "web", 0), (6, "so " + question + " " + prose[::-1], "en", "web", 9),
            (7, "é北🎉 " * 30_000, "de", "web", 9), *((10 + i, f"menu\nown text {i} of page {i * i}", "en", "web", 9) for i in range(12))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.selectExpr("*", *(f"'x' AS `{c}`" for c in CLASHING)).write.parquet(f"{folder}/documents.parquet")
    labels = [(1, 1, 0), (1, 1, 0), (2, 1, 0), (3, 0, 1), (7, 0, 1), (10, 1, 0), (11, 1, None), (99, 1, 1), (None, 1, 1), (12, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question), (1, question), (2, None), (3, ""), (None, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_folder(spark, odd_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, odd_folder, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_odd_and_empty_tables(spark, odd_folder, empty_folder, job):
    rows = job(spark, odd_folder).collect()
    if job is corpus_jobs.find_benchmark_items:
        assert {r.doc_id for r in rows} == {6}
    else:
        assert len(rows) == read_table(spark, odd_folder, "documents").count()
    assert job(spark, empty_folder).collect() == []


@needs_ranks
def test_pipeline_on_odd_and_empty_tables(spark, odd_folder, empty_folder):
    docs = read_table(spark, odd_folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_folder)
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
        assert 0 < kept.count() <= docs.count()
    assert {r.doc_id for r in corpus_pipeline.run(spark, odd_folder).collect()} >= {1, 10, 21}
    assert corpus_pipeline.run(spark, empty_folder).collect() == []
