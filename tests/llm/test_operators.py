"""Corpus operators against brute force, on small made-up documents."""

import gc
import os
import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedledger.llm import (
    byte_bpe, decontamination, graph, language_id, line_dedup, ngram_join, preferences, quality_model, quality_rules,
    repeated_text, toxicity,
)
from feedledger.llm.corpus_jobs import rank_path


def texts(df):
    return {r.doc_id: r.text or "" for r in df.select("doc_id", "text").collect()}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(documents):
    tiktoken = pytest.importorskip("tiktoken")
    tokens = byte_bpe.vocabulary(byte_bpe.read_ranks(rank_path())).tokens
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(documents, rank_path()), rank_path()).collect()
    assert len(rows) == documents.count()
    for r in rows:
        assert r.token_ids == library.encode_ordinary(r.text or "") and bytes(r.decoded).decode() == (r.text or "")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_byte_bpe_keeps_no_pretokens_after_a_task():
    ranks = SimpleNamespace(value=byte_bpe.read_ranks(rank_path()))
    byte_bpe._ids_of(ranks)(pa.array(["the vocabulary is read once"]))
    tracemalloc.start()
    try:
        of_a_task = byte_bpe._ids_of(ranks)
        of_a_task(pa.array([" ".join(f"w{chr(97 + i % 26) * (1 + i // 26)}" for i in range(2000))]))
        held = tracemalloc.get_traced_memory()[0]
        del of_a_task
        gc.collect()
        assert tracemalloc.get_traced_memory()[0] < held / 10
    finally:
        tracemalloc.stop()


def test_shared_lines_are_dropped_everywhere(documents):
    original = texts(documents)
    keys = {i: [line.strip(" \t\n\x0b\f\r").lower() for line in t.split("\n")] for i, t in original.items()}
    in_docs = Counter(k for found in keys.values() for k in set(found) if k)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.line_digests(documents).collect()}
    for i, text in original.items():
        kept = [line for line, k in zip(text.split("\n"), keys[i]) if in_docs[k] < 10]
        assert got[i] == (len(keys[i]), len(keys[i]) - len(kept), sha256("\n".join(kept).encode()).hexdigest())
    assert line_dedup.line_digests(documents.limit(0)).count() == 0


def test_shared_lines_can_stay_in_the_first_document(documents):
    copies = documents.sparkSession.range(50, 65).selectExpr("id AS doc_id", "'First line.\\nSecond line.\\nFirst line.' AS text", "'en' AS lang")
    got = texts(line_dedup.without_shared_lines(documents.unionAll(copies), keep_first=True))
    assert got[50] == "First line.\nSecond line.\nFirst line." and got[51] == got[64] == ""
    assert got[9].endswith("menu") and got[20] == "text 0 of its own"


def test_statistics_of_texts(documents):
    for r in quality_rules.text_statistics(documents).join(documents, "doc_id").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))


def test_rules_find_the_junk_they_were_shown(spark):
    rows = [(i, 100, 500, 40 if i % 4 == 0 else 1, 0, 0, 10, 5, i % 4 == 0) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                           "n_repeat_words long, n_lines long, n_capitals long, junk boolean")
    rules = quality_rules.learn_rules(labelled)
    assert [c.feature for rule in rules for c in rule] == ["symbols_per_word"]
    marked = labelled.withColumn("rule", quality_rules.rule_number(rules))
    assert marked.where(F.col("junk") != F.col("rule").isNotNull()).count() == 0
    assert quality_rules.learn_rules(labelled.limit(0)) == []


def test_near_duplicates(documents, scratch):
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(documents, scratch).collect()}
    assert got[2] == got[3] == got[1] == 1
    assert all(got[i] == i for i in (4, 5, 6, 7, 8, 9, 20))


def test_parts_of_a_large_family_go_to_tasks_alone(spark, scratch, monkeypatch):
    # pages of one template, alike but not enough to be linked
    shared = " ".join(f"shared{i}" for i in range(100))
    pages = spark.createDataFrame([(i, shared + "".join(f" own{i}x{k}" for k in range(15))) for i in range(60)], "doc_id long, text string")
    largest, grouped = [], ngram_join.grouped

    def watched(rows, n_members):
        out = grouped(rows, n_members)
        largest.append(out.groupBy("bucket").count().agg(F.max("count")).first()[0])
        return out

    monkeypatch.setattr(ngram_join, "BLOCK", 10)
    monkeypatch.setattr(ngram_join, "grouped", watched)
    assert all(r.doc_id == r.component_id for r in ngram_join.near_duplicates(pages, scratch).collect())
    assert len(largest) == 2 and max(largest) <= 40


def test_long_paths_become_components_in_few_rounds(spark, scratch):
    # two paths over made-up nodes in random order
    paths = np.random.default_rng(3).permutation(4000).reshape(2, -1)
    edges = [(int(a), int(b)) for path in paths for a, b in zip(path, path[1:])]
    got = graph.components(spark.createDataFrame(edges, "a long, b long"), f"{scratch}/paths").collect()
    assert sorted(map(tuple, got)) == sorted((int(node), int(path.min())) for path in paths for node in path)
    assert len(os.listdir(f"{scratch}/paths")) <= 5


def test_edges_are_joined_some_at_a_time(monkeypatch):
    monkeypatch.setattr(graph, "EDGES", 3)
    batches = [pa.RecordBatch.from_pydict({"a": a, "b": b}) for a, b in (([5, 4], [4, 3]), ([9], [5]), ([], []), ([3], [1]))]
    batches = [x.cast(pa.schema([("a", pa.int64()), ("b", pa.int64())])) for x in batches]
    assert [x.to_pydict() for x in graph._shortened(iter(batches))] == [{"a": [4, 5, 9], "b": [3, 3, 3]}, {"a": [3], "b": [1]}]


def test_prefix_leaves_room_for_every_linked_set():
    assert ngram_join.rare_ones(100, 100) == ngram_join.may_miss(100) == 21
    assert ngram_join.may_miss(500) <= ngram_join.rare_ones(1000, 250) <= 200


def assert_repeats_are_removed(documents):
    original = {i: t.encode() for i, t in texts(documents).items()}
    windows = Counter(t[i:i + 400] for t in original.values() for i in range(len(t) - 399))
    for r in repeated_text.removal_digests(documents).collect():
        text = original[r.doc_id]
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if windows[text[i:i + 400]] > 1:
                removed[i:i + 400] = True
        assert (r.n_removed, r.kept_sha256) == (removed.sum(), sha256(bytes(b for b, x in zip(text, removed) if not x)).hexdigest())


def test_repeated_passages_are_removed(documents):
    assert_repeats_are_removed(documents)


def test_passage_quoted_everywhere_is_counted_outside_of_tasks(spark, monkeypatch):
    # made-up texts that quote one passage, each between words of its own; some twice
    rng = np.random.default_rng(5)
    passage, *own = ("".join(rng.choice(list("abcdefgh "), n)) for n in (900, *rng.integers(150, 500, 60)))
    quotes = [(i, own[i] + passage + own[i + 30] + passage[:500 + i] * (i % 7 == 0)) for i in range(30)]
    largest, split = [], repeated_text.split_by_key

    def watched(parts):
        few, many = split(parts)
        largest.append((few.groupBy("key").count().agg(F.max("count")).first()[0] or 0, many.count()))
        return few, many

    monkeypatch.setattr(repeated_text, "MANY", 6)
    monkeypatch.setattr(repeated_text, "split_by_key", watched)
    assert_repeats_are_removed(spark.createDataFrame(quotes, "doc_id long, text string"))
    assert largest[0][0] <= 6 < largest[0][1]


def test_reworded_questions_are_found_if_their_values_are_consistent(spark):
    # made-up questions
    question = "A train leaves {a} at {n} km per hour and meets another train near Salem. How far did it go at {m} km per hour?"
    items = spark.createDataFrame([(1, question.format(a="Boston", n=40, m=40)), (2, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "So. " + question.format(a="Denver", n=55, m=55)), (2, question.format(a="Denver", n=55, m=60)),
                                  (3, None)], "doc_id long, text string")
    assert [(r.doc_id, r.reworded) for r in decontamination.contaminated(docs, items).collect()] == [(1, True)]


def test_parts_of_items_and_items_with_added_words_are_found(spark):
    # a made-up question
    question = ("A train leaves Boston at 40 km per hour and meets another train near the old bridge while 12 people wait on the platform, "
                "and then it goes on to the coast at 40 km per hour until all 12 people from Boston are home again")
    words = question.split()
    partly = " ".join(words[:32]) + " and so on, which nobody in the whole town had ever seen or heard of before that day in May"
    added = " ".join([*words[:21], "quietly", *words[21:]])
    renewed = added.replace("40", "55").replace("Boston", "Denver")
    docs = spark.createDataFrame([(1, partly), (2, added), (3, renewed), (4, renewed.replace("55", "60", 1))], "doc_id long, text string")
    got = decontamination.contaminated(docs, spark.createDataFrame([(1, question)], "item_id long, text string")).collect()
    assert {r.doc_id: r.reworded for r in got} == {1: False, 2: False, 3: True}


def test_new_names_at_the_start_of_sentences(spark):
    # made-up questions
    question = "{a} has 12 red apples in a bag. {b} gives away 5 of them at school. {c} wants to know how many of the apples are left for {a} now."
    one, two = question.format(a="Ann", b="Tom", c="Eve"), question.format(a="Zoe", b="Max", c="Kim")
    docs = spark.createDataFrame([(1, two), (2, one.lower().replace(".", "")), (3, two.replace("Zoe", "Ida", 1))], "doc_id long, text string")
    got = decontamination.contaminated(docs, spark.createDataFrame([(1, one)], "item_id long, text string")).collect()
    assert {r.doc_id: r.reworded for r in got} == {1: True, 2: False}


def test_preference_pairs(spark):
    # made-up chat turns
    rows = [(1, s, t, r, x) for s, last in (("chosen", "Yes."), ("rejected", None)) for t, r, x in ((0, "user", "Hi"), (1, "assistant", last))]
    rows += [(2, "chosen", 0, "user", "Hi")]
    got = {r.pair_id: r for r in preferences.preference_pairs(
        spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()}
    span = got[1].chosen_spans[0]
    assert got[1].n_common == 1 and got[1].usable and got[1].chosen[span.start:span.end].startswith("Yes.")
    assert not got[2].usable and got[2].prompt == ""


def test_models_on_held_out_texts(spark, scratch):
    random = np.random.default_rng(0)
    words = {"en": "the and with from house river".split(), "de": "der und mit von haus fluss".split()}
    rows = []
    for i in range(240):
        lang, toxic = ("en", "de")[i % 2], int(i % 3 == 0)
        said = [*random.choice(words[lang], 30), *(["idiot", "idiots"][i % 2:][:1] * 2 if toxic else [])]  # made-up insults
        rows.append((i, " ".join(said), lang, toxic))
    rows += [(900, None, None, None), (901, "", "en", None), (902, "12 !", None, None), (903, "%%% ### " * 20, "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    seen = docs.where("doc_id < 160")
    found = {r.doc_id: r.lang_pred for r in language_id.predict(docs, language_id.fit(seen)).collect()}
    assert all(found[i] == lang for i, _, lang, _ in rows[160:240]) and found[900] == found[902] == "und"
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, seen.select("doc_id", "toxic"))).collect()}
    assert np.mean([(scores[i] >= 0.5) == toxic for i, _, _, toxic in rows[160:240]]) > 0.9 and 0 <= scores[900] <= 1
    kept = {r.doc_id: r.kept for r in quality_model.judged(docs, seen.select("doc_id"), scratch).collect()}
    assert not kept[903] and not kept[900] and sum(kept[i] for i in range(160, 240)) >= 78


def test_clean_text_of_a_rare_language_is_kept(spark, scratch):
    # made-up texts: many of few letters, a few of many characters, some of a language never trusted
    random = np.random.default_rng(1)
    words = "the and with from house river".split()
    rows = [(i, " ".join(random.choice(words, 40)), "en") for i in range(200)]
    rows += [(200 + i, "".join(map(chr, random.integers(0x4E00, 0x4E00 + 600, 300))), "zh") for i in range(24)]
    rows += [(300, "".join(map(chr, random.integers(0xAC00, 0xAC00 + 600, 300))), "ko"), (301, "", "ko"), (302, "%#& qxz " * 40, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 150 OR doc_id BETWEEN 200 AND 211").select("doc_id")
    kept = {r.doc_id: r.kept for r in quality_model.judged(docs, trusted, scratch).collect()}
    assert all(kept[i] for i in [*range(212, 224), 300]) and not kept[301] and not kept[302]
