"""Approximate nearest neighbours by inner product, with an adaptive scan of dimensions.

Vectors are dealt to lists around centres.  One more component first gives all
of them the length of the longest, and queries a zero there: this leaves inner
products as they are, and makes the largest one the nearest vector.  A query
looks through the lists whose centres are then nearest; how many it takes is
measured on a sample.  The sample also tells how near a vector of these lists
must be at least to count.  There, all vectors are turned by one random
rotation and compared a block of dimensions at a time: since rotated
dimensions are alike, the distance over the first few predicts the whole one,
and candidates are given up when a test finds them too far to matter.  The
survivors are scored exactly on the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.pandas.functions import pandas_udf

BLOCK = 16
# So many queries are compared at once, which bounds the memory for their distances.
AT_ONCE = 128


@dataclass
class ListIndex:
    """The centres of the lists, the rotation and the sample; its size is set by the parameters, not by the data."""

    centres: np.ndarray
    rotation: np.ndarray
    longest: float
    probes: int
    sample_ids: np.ndarray
    sample: np.ndarray

    def of_one_length(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest ** 2 - (vectors ** 2).sum(axis=1)))
        return np.column_stack([vectors, rest])

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """The lists of every point that has the further component, nearest first."""
        far = (self.centres ** 2).sum(axis=1) - 2 * points @ self.centres.T
        return np.argsort(far, axis=1, kind="stable").astype(np.int64)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        return self.nearest(self.of_one_length(vectors))[:, 0]

    def lists_to_search(self, queries: np.ndarray) -> np.ndarray:
        return self.nearest(np.column_stack([queries, np.zeros(len(queries))]))[:, :self.probes]

    def bars(self, query_ids: np.ndarray, queries: np.ndarray, lists: np.ndarray, k: int) -> np.ndarray:
        """An inner product that at least ``k`` vectors in the ``lists`` of each query reach; none if the sample has fewer."""
        found, homes = np.full(len(queries), -np.inf), self.home(self.sample)
        for start in range(0, len(queries) if len(self.sample) >= k else 0, AT_ONCE):
            part = slice(start, start + AT_ONCE)
            searched = np.zeros((len(queries[part]), len(self.centres)), dtype=bool)
            np.put_along_axis(searched, lists[part], True, axis=1)
            counts = searched[:, homes] & (self.sample_ids != query_ids[part, None])
            scores = np.where(counts, queries[part] @ self.sample.T, -np.inf)
            found[part] = np.partition(scores, len(self.sample) - k, axis=1)[:, len(self.sample) - k]
        return found


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_lists(vectors: DataFrame, k: int, lists: int | None = None, probes: int | None = None, reach: float = 0.95,
              list_rows: int = 1_000, sample: int = 20_000, rounds: int = 8, seed: int = 7) -> ListIndex:
    """Find list centres by k-means on about ``sample`` vectors, the only ones that reach the driver.

    By default there is a list for every ``list_rows`` vectors, though none for
    fewer than 20 of the sample, and as many are searched as hold the share
    ``reach`` of the ``k`` nearest in the sample.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    size = vectors.agg(F.count("*").alias("rows"), F.max(length).alias("longest")).first()
    share = min(1.0, sample / max(1, size["rows"]))
    rows = vectors.where(F.pmod(F.xxhash64(F.lit(seed), "vector"), F.lit(1 << 30)) < share * (1 << 30)).groupBy("vector").agg(
        F.min("vec_id").alias("vec_id")).collect()
    rng = np.random.default_rng(seed)
    rows = sorted((r["vector"], r["vec_id"]) for r in rows)
    x, ids = np.array([vector for vector, _ in rows], dtype=np.float64), np.array([i for _, i in rows], dtype=np.int64)
    if len(x) == 0:
        return ListIndex(np.zeros((1, 2)), np.eye(1), 0.0, 1, ids, np.zeros((0, 1)))
    lists = lists or max(1, min(size["rows"] // list_rows, sample // 20))
    index = ListIndex(np.zeros((1, 1)), np.linalg.qr(rng.normal(size=(x.shape[1],) * 2))[0], size["longest"], probes or 1, ids, x)
    points = index.of_one_length(x)
    index.centres = points[rng.choice(len(x), min(lists, len(x)), replace=False)]
    for _ in range(rounds):
        own = index.home(x)
        sums = np.zeros_like(index.centres)
        np.add.at(sums, own, points)
        n = np.bincount(own, minlength=len(index.centres))[:, None]
        index.centres = np.where(n > 0, sums / np.maximum(n, 1), index.centres)
    if probes is None and len(x) > 1:
        asking = rng.choice(len(x), min(len(x), 500), replace=False)
        scores = x[asking] @ x.T
        scores[np.arange(len(asking)), asking] = -np.inf
        near = np.argsort(-scores, axis=1, kind="stable")[:, :min(k, len(x) - 1)]
        turn = np.argsort(index.nearest(np.column_stack([x[asking], np.zeros(len(asking))])), axis=1)
        index.probes = int(np.quantile(np.take_along_axis(turn, index.home(x)[near], axis=1), reach, method="higher")) + 1
    return index


def scan_list(ids: np.ndarray, vectors: np.ndarray, rotated: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
              turned: np.ndarray, bars: np.ndarray, k: int, caution: float = 2.1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a list for each query, ties to the smaller id: query ids, vector ids and exact scores.

    A candidate is given up when its partial distance, scaled to all
    dimensions, is beyond what the query's bar allows, by a margin that shrinks
    as more dimensions are seen.  While many are left, they are compared all
    together, as this is faster than picking them out.
    """
    dims = rotated.shape[1]
    lengths = (queries ** 2).sum(axis=1)[:, None] + (vectors ** 2).sum(axis=1)
    allowed = np.maximum(0, lengths - 2 * bars[:, None]) + 1e-9 * lengths  # more than rounding can change
    partial, picked = np.zeros(allowed.shape), None
    for start in range(0, dims, BLOCK):
        seen = min(dims, start + BLOCK)
        x, q = rotated[:, start:seen], turned[:, start:seen]
        if picked is None:
            partial += (q ** 2).sum(axis=1)[:, None] + (x ** 2).sum(axis=1) - 2 * (q @ x.T)
        else:
            partial += ((x[picked[1]] - q[picked[0]]) ** 2).sum(axis=1)
        margin = (1 + caution / np.sqrt(seen)) ** 2 if seen < dims else 1
        stay = partial <= allowed * (margin * seen / dims)
        if picked is not None:
            picked, partial, allowed = (picked[0][stay], picked[1][stay]), partial[stay], allowed[stay]
        elif seen == dims or np.count_nonzero(stay) * 16 < stay.size:
            picked, partial, allowed = np.nonzero(stay), partial[stay], allowed[stay]
    asks, which = picked
    others = ids[which] != query_ids[asks]
    asks, which = asks[others], which[others]
    scores = np.zeros(len(which))
    for d in range(dims):  # one dimension after the other, so that equal vectors score exactly alike
        scores += vectors[which, d] * queries[asks, d]
    order = np.lexsort((ids[which], -scores, asks))
    asks, which, scores = asks[order], which[order], scores[order]
    best = np.arange(len(asks)) - np.searchsorted(asks, asks) < k
    return query_ids[asks[best]], ids[which[best]], scores[best]


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, lists: int | None = None,
                    probes: int | None = None, shard_rows: int = 4_000, seed: int = 7) -> DataFrame:
    """The ``k`` nearest found for every row of ``vectors`` where ``queries`` holds.

    ``vectors`` needs ``vec_id`` (whole numbers) and ``embedding`` (arrays of
    one length).  Vectors without a direction, and rows without an id, take no
    part.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    inner product.  Rows that repeat an id never answer a query of that id.
    An empty table has no answers.  ``fit_lists`` says how many ``lists`` there
    are and how many of them, ``probes``, are searched.
    Lists of any size are split into shards of about ``shard_rows`` rows, and
    so are their queries.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    index = vectors.sparkSession.sparkContext.broadcast(fit_lists(rows, k, lists, probes, seed=seed))

    @pandas_udf("bigint")
    def home_of(batch: pd.Series) -> pd.Series:
        return pd.Series(index.value.home(np.stack(batch))) if len(batch) else batch

    @pandas_udf("lists array<bigint>, bar double")
    def searched_by(query_ids: pd.Series, batch: pd.Series) -> pd.DataFrame:
        if not len(batch):
            return pd.DataFrame({"lists": [], "bar": []})
        queries = np.stack(batch)
        lists = index.value.lists_to_search(queries)
        return pd.DataFrame({"lists": list(lists), "bar": index.value.bars(query_ids.to_numpy(), queries, lists, k)})

    placed = rows.withColumn("home", home_of("vector"))
    asking_rows = rows.where("asks").withColumn("search", searched_by("vec_id", "vector")).select("vec_id", "vector", "search.*")
    stored_in, asked = F.col("home"), F.explode("lists")
    counted = placed.select(stored_in.alias("list"), F.lit(1).alias("held"), F.lit(0).alias("asked")).unionAll(
        asking_rows.select(asked.alias("list"), F.lit(0), F.lit(1)))
    sizes = F.broadcast(counted.groupBy("list").agg(  # one row for each list
        F.greatest(F.lit(1), F.ceil(F.sum("held") / shard_rows)).alias("shards"),
        F.greatest(F.lit(1), F.ceil(F.sum("asked") / shard_rows)).alias("turns")))
    salt = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(1 << 40))
    held = placed.select("vec_id", "vector", stored_in.alias("list")).join(sizes, "list").select(
        "vec_id", "vector", "list", F.pmod(salt, "shards").alias("shard"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)).alias("turn"))
    asking = asking_rows.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "bar",
                                asked.alias("list"), salt.alias("salt")).join(sizes, "list").select(
        "query_id", "query", "bar", "list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"), F.pmod("salt", "turns").alias("turn"))

    def search(candidates: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(candidates) and len(questions):
            ids, all_vectors = candidates["vec_id"].to_numpy(), np.stack(candidates["vector"])
            rotated = all_vectors @ index.value.rotation
            for start in range(0, len(questions), AT_ONCE):
                part = questions.iloc[start:start + AT_ONCE]
                queries = np.stack(part["query"])
                found.append(scan_list(ids, all_vectors, rotated, part["query_id"].to_numpy(), queries,
                                       queries @ index.value.rotation, part["bar"].to_numpy(), k))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    keys = ["list", "shard", "turn"]
    found = held.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
