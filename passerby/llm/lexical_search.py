"""Ranked lexical search: the documents that fit each of many word queries best.

The corpus is searched block by block where it lies.  A block becomes a grid
of terms and documents whose cells hold impacts, what an occurrence adds to a
score before its term's weight.  The grid is kept as a quadtree without its
empty parts, and every node knows the largest impact below it.  A query goes
down the rows of all its terms at once, always into the ranges of documents
that could score highest, and gives up ranges that can't reach its best
documents so far.  Only those leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from passerby.llm.ngram_join import text_slices
from passerby.llm.shingles import ALPHANUMERIC, word_hashes

BLOCK_DOCUMENTS = 1 << 14
CELLS_AT_ONCE = 1 << 16


def spread(x: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers moved apart, a zero before each."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << shift)) & mask
    return x


@dataclass
class ImpactTree:
    """A quadtree over a grid, without empty parts.  Node 0 stands for every empty part and node 1 is the root."""

    height: int
    highest: np.ndarray   # largest impact below each node
    children: np.ndarray  # four to a node: 2 * (lower half of its rows) + (right half of its columns)

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, size: int) -> ImpactTree:
        """The tree of a ``size`` by ``size`` grid with impacts at distinct places."""
        height = max(1, int(size - 1).bit_length())
        keys = spread(rows) << 1 | spread(columns)
        order = np.argsort(keys)
        keys, highest = keys[order], impacts[order]
        levels = []
        for _ in range(height + 1 if len(keys) else 0):
            new = np.concatenate([[True], keys[1:] >> 2 != keys[:-1] >> 2])
            levels.append((highest, keys & 3, np.cumsum(new) - 1))
            keys, highest = keys[new] >> 2, np.maximum.reduceat(highest, np.flatnonzero(new))
        levels.reverse()
        children = np.zeros(4 * (2 + sum(len(level[0]) for level in levels[:-1])), np.int32)
        above, start = 0, 1
        for highest, quarter, parent in levels:
            children[4 * (above + parent) + quarter] = np.arange(start, start + len(highest))
            above, start = start, start + len(highest)
        children[:4] = 0
        return cls(height, np.concatenate([[0], *[level[0] for level in levels]]), children)

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the ``k`` largest weighted sums over ``rows``, from ``least`` on, and those sums.

        Of columns with the same sum the first are taken; they come in no order.
        """
        nodes, depth, start = np.full((1, len(rows)), min(1, len(self.highest) - 1)), np.zeros(1, np.int64), np.zeros(1, np.int64)
        bound = self.highest[nodes] @ weights
        columns, sums = np.empty(0, np.int64), np.empty(0, np.int64)
        at_once, last = max(1, CELLS_AT_ONCE // max(1, len(rows))), 1 << 62
        while len(bound):
            take = np.zeros(len(bound), bool)
            take[np.argpartition(-bound, at_once)[:at_once] if len(bound) > at_once else slice(None)] = True
            rest = [x[~take] for x in (nodes, depth, start, bound)]
            nodes, depth, start = nodes[take], depth[take] + 1, start[take]
            level = self.height - depth
            left = 4 * nodes + (rows >> level[:, None] & 1) * 2
            nodes, depth = self.children[np.concatenate([left, left + 1])], np.concatenate([depth, depth])
            start = np.concatenate([start, start + (1 << level)])
            bound = self.highest[nodes] @ weights
            done = depth == self.height
            columns, sums = np.concatenate([columns, start[done]]), np.concatenate([sums, bound[done]])
            good = sums >= least
            columns, sums = columns[good], sums[good]
            if len(sums) >= k:
                top = np.lexsort((columns, -sums))[:k]
                columns, sums = columns[top], sums[top]
                least, last = sums[-1], columns[-1]
            nodes, depth, start, bound = (np.concatenate([old, new[~done]]) for old, new in zip(rest, (nodes, depth, start, bound)))
            open_ = (bound > least) | ((bound == least) & (start < last))
            nodes, depth, start, bound = nodes[open_], depth[open_], start[open_], bound[open_]
        return columns, sums


@dataclass
class Queries:
    """Some queries: their ids, the hashes of all their terms in order, and each query's places among these."""

    ids: list
    terms: np.ndarray
    rows: list[np.ndarray]

    @classmethod
    def of(cls, texts: dict[int, list[str]]) -> Queries:
        hashes = [np.unique(word_hashes(pa.array(t, pa.string()), ALPHANUMERIC)[0]) for t in texts.values()]
        terms = np.unique(np.concatenate(hashes)) if hashes else np.empty(0, np.uint64)
        return cls(list(texts), terms, [np.searchsorted(terms, h) for h in hashes])

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and number of occurrences for the terms that stand in each text; and how many terms each text has."""
        words, counts = word_hashes(texts, ALPHANUMERIC)
        if len(self.terms) == 0 or len(words) == 0:
            return *[np.empty(0, np.int64)] * 3, counts
        place = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[place] == words
        cells, times = np.unique(np.repeat(np.arange(len(counts)), counts)[known] * len(self.terms) + place[known], return_counts=True)
        return cells // len(self.terms), cells % len(self.terms), times, counts


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 50, queries_at_once: int = 5_000) -> DataFrame:
    """The ``k`` best documents for every query: ``query_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``query_id`` and
    ``text``; ids are whole numbers.  Terms are runs of letters and digits, with A to
    Z taken as a to z.  The score is BM25 in whole numbers: rare terms weigh
    more, repeats add less and less, and long documents need more of them.
    Equal scores are ordered by ``doc_id``, and only scores above 0 count.

    Rows without an id take no part.  Null and empty texts have no terms: such
    documents are never found and such queries find nothing.  Repeated
    documents are ranked one by one; the texts of queries with the same id are
    taken together.  Other columns are ignored.

    ``queries_at_once`` queries are sent to all tasks at a time; the corpus is
    read twice for each such part, to count and to search.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    queries = queries.where(F.col("query_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("query_id").cast("long").alias("query_id"), "text")
    parts = max(1, math.ceil(queries.count() / queries_at_once))
    schema = "query_id long, doc_id long, score long"
    found = spark.createDataFrame([], schema)
    for part in range(parts):
        texts: dict = {}
        for row in queries.where(F.pmod(F.xxhash64("query_id"), F.lit(parts)) == part).collect():
            texts.setdefault(row["query_id"], []).append(row["text"])
        found = found.unionAll(search_part(docs, Queries.of(texts), k, schema))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def search_part(docs: DataFrame, queries: Queries, k: int, schema: str) -> DataFrame:
    """The best documents of every task for queries that fit into its memory."""
    n_terms = len(queries.terms)
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms + 2, np.int64)  # documents with each term, documents with any term, terms of all documents
        for batch in text_slices(batches):
            _, terms, _, sizes = shared.value.occurrences(batch.column("text"))
            held += np.concatenate([np.bincount(terms, minlength=n_terms), [np.count_nonzero(sizes), sizes.sum()]])
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(held)), pa.array(held[held > 0])], ["place", "n"])

    held = np.zeros(n_terms + 2, np.int64)
    for place, n in docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        held[place] = n
    n_docs, n_words = int(held[-2]), max(1, int(held[-1]))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held[:-2] + 1))).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in asked.ids]
        for ids, places, terms, impacts in blocks_of(batches, asked, n_docs, n_words):
            tree = ImpactTree.of(terms, places, impacts, max(n_terms, len(ids)))
            for i, rows in enumerate(asked.rows):
                known, scores = best[i]
                columns, sums = tree.best(rows, weights[rows], k, scores.min() if len(scores) == k else 1)
                known, scores = np.concatenate([known, ids[columns]]), np.concatenate([scores, sums])
                top = np.lexsort((known, -scores))[:k]
                best[i] = known[top], scores[top]
        for query, (known, scores) in zip(asked.ids, best):
            if len(known):
                yield pa.RecordBatch.from_arrays([pa.array([query] * len(known)), pa.array(known), pa.array(scores)],
                                                 ["query_id", "doc_id", "score"])

    return docs.mapInArrow(search, schema)


def blocks_of(batches: Iterator[pa.RecordBatch], queries: Queries, n_docs: int, n_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of documents in the order of their ids, with place in the block, term and impact of every occurring term."""
    ids, parts, held = [], [], 0

    def block() -> tuple[np.ndarray, ...]:
        own, (places, terms, impacts) = np.concatenate(ids), (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(own, kind="stable")
        return own[order], np.argsort(order)[places], terms, impacts

    for batch in text_slices(batches):
        places, terms, times, sizes = queries.occurrences(batch.column("text"))
        length = 50 + 50 * sizes * n_docs // n_words
        ids.append(batch.column("doc_id").to_numpy())
        parts.append((places + held, terms, 1_000_000_000 * times // (1000 * times + 20 * length[places])))
        held += len(batch)
        if held >= BLOCK_DOCUMENTS:
            yield block()
            ids, parts, held = [], [], 0
    if held:
        yield block()
