"""Benchmark passages, ranked search and vector codes against plain versions on small odd tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from passerby.llm.decontamination import find_leaks
from passerby.llm.lexical_search import ImpactTree, search_documents
from passerby.llm.vector_codes import Bounds, assign, compress_vectors, restored_vectors, squared


def terms(text: str | None) -> list[str]:
    small = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)


@pytest.fixture(scope="module")
def items(spark, documents):
    """Invented items: passages of the documents, a common phrase, short ones, nulls and a repeated id."""
    texts = [r.text for r in documents.where("doc_id in (3, 7, 100, 300)").collect()]
    rows = [(i, " ".join(t.split()[2:30])) for i, t in enumerate(texts)]
    rows += [(20, "river"), (21, "One  TWO!"), (22, None), (23, "..."), (None, "river stone"), (24, "nowhere else"), (20, texts[0]),
             (25, " ".join(texts[0].split()[:9]))]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "item_id long, text string, n_words string").cache()


def leaks_by_hand(docs: list, items: list, longest: int) -> Counter:
    passages = defaultdict(set)
    for item in items:
        words = terms(item.text)
        n = min(longest, len(words))
        if n and item.item_id is not None:
            for i in range(len(words) - n + 1):
                passages[tuple(words[i:i + n])].add(item.item_id)
    out = Counter()
    for doc in docs:
        words, places, found = terms(doc.text), set(), set()
        for n in {len(p) for p in passages}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in passages:
                    places |= set(range(i, i + n))
                    found |= passages[tuple(words[i:i + n])]
        out[doc.doc_id, len(words), tuple(sorted(places)), tuple(sorted(found))] += 1
    return out


@pytest.mark.parametrize("longest", [10, 3])
def test_leaks_equal_a_search_for_every_passage(documents, items, longest):
    got = Counter((r.doc_id, r.n_words, tuple(r.leaked_words), tuple(r["items"]))
                  for r in find_leaks(documents.withColumn("hits", documents.lang), items, longest).collect())
    assert got == leaks_by_hand(documents.collect(), items.collect(), longest)
    assert sum(1 for r in got if r[2]) > 5


def test_leaks_of_empty_tables(documents, no_documents, items):
    assert find_leaks(no_documents, items).collect() == []
    assert all(r["items"] == [] for r in find_leaks(documents, items.limit(0)).collect())


def ranked_by_hand(docs: list, items: list, k: int) -> dict:
    counted = [(d.doc_id, Counter(terms(d.text))) for d in docs if d.doc_id is not None]
    n_docs = sum(1 for _, c in counted if c)
    n_words = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    asked, out = defaultdict(set), {}
    for item in items:
        if item.item_id is not None:
            asked[item.item_id] |= set(terms(item.text))
    for item, wanted in asked.items():
        scored = []
        for doc_id, c in counted:
            length = 50 + 50 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * length))
                        for t in wanted if t in c)
            if score > 0:
                scored.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1):
            out[item, rank] = (doc_id, -score)
    return out


@pytest.mark.parametrize("k,at_once", [(50, 5_000), (3, 2)])
def test_search_equals_scoring_every_document(documents, items, k, at_once):
    found = search_documents(documents.repartition(3), items.withColumnRenamed("item_id", "query_id"), k, at_once)
    assert {(r.query_id, r["rank"]): (r.doc_id, r.score) for r in found.collect()} == ranked_by_hand(documents.collect(), items.collect(), k)


def test_search_of_empty_tables(documents, no_documents, items):
    asked = items.withColumnRenamed("item_id", "query_id")
    assert search_documents(no_documents, asked).collect() == []
    assert search_documents(documents, asked.limit(0)).collect() == []


def test_impact_tree_finds_the_best_columns_with_ties():
    rng = np.random.default_rng(4)
    grid = rng.integers(0, 4, (30, 200)) * (rng.random((30, 200)) < 0.2)
    rows, columns = np.nonzero(grid)
    tree = ImpactTree.of(rows, columns, grid[rows, columns], 200)
    for _ in range(50):
        asked, k = rng.choice(30, 5, replace=False), int(rng.integers(1, 20))
        weights = rng.integers(1, 4, 5)
        sums = weights @ grid[asked]
        best = [c for c in np.lexsort((np.arange(200), -sums))[:k] if sums[c] > 0]
        got, scores = tree.best(asked, weights, k, 1)
        assert sorted(got) == sorted(best) and sorted(scores) == sorted(sums[best])


def plain_codes(x: np.ndarray, parts: int, size: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = x.reshape(len(x), parts, -1)
    entries = x[:size].copy()
    for step in range(rounds + 1):
        far = ((x[:, None] - entries[None]) ** 2).sum(-1)
        codes = far.argmin(1)
        for p in range(parts if step < rounds else 0):
            for e in np.unique(codes[:, p]):
                own = x[codes[:, p] == e, p]
                entries[e, p] = own.sum(0) // len(own)
    return codes, far.min(1).sum(1), entries.transpose(1, 0, 2)


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(9, 12))
    x = (centres[rng.integers(0, 9, 700)] + rng.normal(size=(700, 12)) * 0.2).astype("float32")
    x[40:60], x[100] = x[40], 0
    rows = [(i, v.tolist(), i % 5, "x") for i, v in enumerate(x)] + [(5, x[5].tolist(), 0, "x")]
    odd = [(-3, None, 1, "x"), (-2, [math.nan] * 12, 1, "x"), (-1, [None] + [1.0] * 11, 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, codes string").repartition(4)
    coded, codebooks = compress_vectors(table, parts=4, size=10, rounds=5)
    whole = np.floor(np.insert(x, 5, x[5], axis=0).astype(float) * 4096).astype(np.int64)
    codes, errors, entries = plain_codes(whole, 4, 10, 5)
    assert (codebooks == entries).all()
    ids = [*range(6), *range(5, 700)]
    got = coded.collect()
    assert Counter((r.vec_id, tuple(r["codes"]), r.error) for r in got) == Counter(zip(ids, map(tuple, codes.tolist()), errors.tolist()))
    for r in restored_vectors(coded.where("vec_id < 20"), codebooks).collect():
        assert np.abs(((np.array(r.embedding) - x[r.vec_id]) * 4096) ** 2).sum() == pytest.approx(r.error, rel=0.2, abs=1e4)


def test_codes_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    coded, codebooks = compress_vectors(spark.createDataFrame([], schema))
    assert coded.collect() == [] and codebooks.size == 0
    few = spark.createDataFrame([(2, [0.5] * 8), (1, [0.25] * 8), (None, [1.0] * 8)], schema)
    coded, codebooks = compress_vectors(few)
    assert {r.vec_id: (r["codes"], r.error) for r in coded.collect()} == {1: ([0] * 8, 0), 2: ([1] * 8, 0), None: ([2] * 8, 0)}


def test_bounds_never_hide_a_closer_entry():
    rng = random.Random(8)
    generator = np.random.default_rng(8)
    points = generator.integers(-60, 60, (500, 3))
    entries = generator.integers(-60, 60, (12, 3))
    known, keep = None, 5
    for _ in range(25):
        known, _ = assign(points, entries, known, keep)
        far = squared(points[:, None], entries)
        assert (known.near[:, 0] == far.argmin(1)).all()
        keep = max(1, keep - rng.randrange(2))
        moved = entries + generator.integers(-4, 5, entries.shape) * (generator.random((12, 1)) < 0.4)
        known = Bounds(known.near, known.far)
        known.moved(np.sqrt(squared(moved, entries).astype(float)))
        entries = moved
