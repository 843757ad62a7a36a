"""Filter audit, nearest vectors and vector codes against brute force, on small made-up rows."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest

from feedledger.llm import filter_audit, neighbours, vector_codes


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: clusters, copies, repeated rows and ones that cannot take part."""
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 32))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 6] + 0.2 * random.normal(size=32)], (i % 5) or None) for i in range(700)]
    rows += [(1000 + i, rows[0][1], 1) for i in range(60)] + [rows[20], rows[21]]
    odd = [None, [], [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0], [0.0] * 32]
    rows += [(2000 + 20 * i, v, 2) for i, v in enumerate(odd)] + [(None, rows[1][1], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "'x' AS cell", "'x' AS score", "'x' AS code")
    return df.repartition(5), rows


def test_nearest_vectors(vectors, scratch, monkeypatch):
    df, rows = vectors
    monkeypatch.setattr(neighbours, "PIECE", 32 * 60)  # several cells, pieces and blocks
    monkeypatch.setattr(neighbours, "LEAF", 16)
    usable = sorted({(i, tuple(v)) for i, v, _ in rows if i is not None and v and len(v) == 32 and None not in v and np.isfinite(v).all() and any(v)})
    ids, points = np.array([i for i, _ in usable]), np.array([v for _, v in usable])
    got = defaultdict(list)
    for r in neighbours.nearest(df, df.vec_id % 20 == 0, scratch).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    assert set(got) == {i for i in ids if i % 20 == 0}
    for i, v in usable:
        if i % 20 == 0:
            scores = {j: float(points[k] @ np.array(v)) for k, j in enumerate(ids) if j != i}
            want = sorted(scores, key=lambda j: (-round(scores[j], 9), j))[:20]
            assert [j for _, j, _ in got[i]] == want and [rank for rank, _, _ in got[i]] == list(range(1, 21))
            assert np.allclose([s for _, _, s in got[i]], [scores[j] for j in want], atol=1e-12)


def test_a_larger_factor_compares_less_and_finds_most():
    random = np.random.default_rng(5)
    points = (random.normal(size=(40, 24))[random.integers(0, 40, 4000)] + 0.3 * random.normal(size=(4000, 24)))
    space, asked = neighbours.Space(np.linalg.norm(points, axis=1).max()), points[::50]
    exact = np.argsort(-(asked @ points.T), axis=1)[:, :10]
    for factor, at_least in ((1.0, 1.0), (1.5, 0.9)):
        found = neighbours.search(points, np.arange(4000), asked, 10, np.full(len(asked), -np.inf), space, factor)
        right = sum(len(np.intersect1d(found.row[found.query == q], exact[q])) for q in range(len(asked)))
        assert right >= at_least * exact.size


def test_few_and_no_vectors(vectors, scratch, spark):
    df, _ = vectors
    few = df.where("vec_id IN (20, 40, 41) AND cell = 'x'").distinct()
    assert [(r.query_id, r.rank) for r in neighbours.nearest(few, few.vec_id % 20 == 0, scratch + "/a").orderBy("query_id", "rank").collect()] == [
        (20, 1), (20, 2), (40, 1), (40, 2)]
    assert neighbours.nearest(df.limit(0), df.vec_id % 20 == 0, scratch + "/b").collect() == []
    assert {r.error for r in vector_codes.compress(few, scratch + "/c").collect()} == {0}
    assert vector_codes.compress(df.limit(0), scratch + "/d").collect() == []


def lloyd(vectors):
    """Codes, errors and codebooks by comparing every part with every entry."""
    numbers = np.floor(256 * np.array([v for _, v, _ in vectors])).astype(np.int64)
    codes, errors, books = [], 0, []
    for points in np.split(numbers, 16, axis=1):
        book = points[:64].copy()
        for step in range(3):
            away = ((points[:, None] - book) ** 2).sum(axis=2)
            nearest = away.argmin(axis=1)
            for e in np.unique(nearest) if step < 2 else ():
                book[e] = points[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes.append(nearest)
        errors = errors + away.min(axis=1)
        books += [str(x) for x in book.ravel()]
    return np.array(codes).T, errors, sha256(",".join(books).encode()).hexdigest()


def test_vector_codes(vectors, scratch):
    df, rows = vectors
    usable = sorted((r for r in rows if r[0] is not None and r[1] and len(r[1]) == 32 and None not in r[1] and np.isfinite(r[1]).all()), key=lambda r: r[:2])
    codes, errors, digest = lloyd(usable)
    by_label = Counter()
    for (_, _, label), error in zip(usable, errors):
        by_label[label] += int(error)
    want = sorted((i, bytes(code.astype(np.uint8)).hex(), int(error), by_label[label], digest) for (i, _, label), code, error in zip(usable, codes, errors))
    assert sorted(map(tuple, vector_codes.compress(df, scratch).collect())) == want


def test_nearest_entries_on_ties_and_repeats():
    random = np.random.default_rng(7)
    for n, k, side, width in ((1, 1, 3, 2), (500, 64, 3, 2), (333, 7, 50, 4), (40, 64, 9, 3), (100, 5, 1, 1)):
        points, entries = random.integers(-side, side, (n, width)), random.integers(-side, side, (k, width))
        chosen, count, total = vector_codes.nearest(points, entries)
        want = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
        assert (chosen == want).all() and (count == np.bincount(want, minlength=k)).all()
        assert all((total[e] == points[want == e].sum(axis=0)).all() for e in range(k))


def test_filters_in_every_order(spark, scratch):
    long = " ".join(f"word{i}" for i in range(220))
    texts = [long, long, long + " #", "few words", "few words", None, "", "a " * 300, "A B C " * 90, long.upper(), "é " * 250 + "$", long + "\x1fé x"]
    rows = [(i, texts[i % len(texts)], ("web", "book", None, "")[i % 4]) for i in range(60)] + [(3, "few words", "web"), (None, long, "web")]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)] + [(0, None, None), (1, None, 1), (99, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' AS part", "'x' AS failed", "1 AS good")
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    smallest = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))

    def fails(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {f for f, failed in zip("ABCDE", (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                                                 re.search(r"[#$%&*|]", text), i is not None and i > smallest[text])) if failed}

    want, removals = {}, Counter()
    for part in ("web", "book", ""):
        failing = [(i, fails(i, text or "")) for i, text, source in rows if (source or "") == part]
        for order in permutations("ABCDE"):
            left = failing
            for step, f in enumerate(order, 1):
                gone = [i for i, failed in left if f in failed]
                left = [(i, failed) for i, failed in left if f not in failed]
                removals[part, f] += len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), sum(f in x for _, x in failing) - len(gone), sum(x == {f} for _, x in failing),
                                                    sum(i in good for i in gone), sum(i in toxic for i in gone)]
    got = filter_audit.audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), scratch).collect()
    assert len(got) == len(want) == 1800
    for r in got:
        assert list(r[3:]) == [*want[r.part, r.filter_order, r.step], removals[r.part, r.filter_order[r.step - 1]]]
    assert filter_audit.audit(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int"), scratch + "/none").collect() == []


def test_words_of_long_texts_are_not_cut(monkeypatch):
    monkeypatch.setattr(filter_audit, "STRETCH", 10)
    text = b"one\t two three-and-more \x0b four" * 5
    assert [w for found in filter_audit.words(text) for w in found] == text.split()
