"""Near-duplicate documents: a similarity join on sets of five-word shingles.

Two documents are linked when their sets have a Jaccard similarity of at least
``similarity``.  Such sets must share one of their first few shingles when all
are sorted alike, rarest first, so only those prefixes are joined.  Length and
position rule out most pairs, small sketches of the whole sets rule out nearly
all others that are not similar, and the rest is verified on the whole sets.

Documents with equal sets count as one.  Sets that share a shingle are first
compared with one of them; only those that this leaves unconnected are then
compared with each other, so that a large group of copies never meets in all
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.functions import pandas_udf

from passerby.llm.hash_filter import hash_filter, marked
from passerby.llm.linking import link_members
from passerby.llm.shingles import mixed, shingle_sets
from passerby.llm.stored import stored

# Shingles are counted in this many cells, which is enough to tell frequent ones.
CELLS = 1 << 18
CELL_BLOCKS = 16
# A set's sketch has a bit for every shingle or more, within these limits; both are powers of two.
SKETCH_BITS = (64, 1 << 13)
# Sets from this size on are compared by whole hashes.
LARGE_SET = 2_000
POSTING = np.dtype([("gram", "<i8"), ("set", "<i8"), ("size", "<i4"), ("place", "<i4"), ("met", "<f4")])
GROUP_BYTES = 32 << 20


def text_slices(batches: Iterator[pa.RecordBatch], text_bytes: int = 4 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few megabytes of text, which bounds the arrays made from them."""
    for batch in batches:
        ends = np.cumsum(np.array(pa.compute.binary_length(batch.column(column)).fill_null(0).cast(pa.int64())))
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + text_bytes)))
            yield batch.slice(start, stop - start)
            start = stop


def cell_of(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(46)).astype(np.int64)


def set_ids(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets; 0 for empty ones."""
    ids = np.zeros(len(sizes), np.uint64)
    if len(grams):
        ids[sizes > 0] = np.add.reduceat(mixed(grams), (np.cumsum(sizes) - sizes)[sizes > 0])
    return (mixed(ids + sizes.astype(np.uint64)) * (sizes > 0)).astype(np.int64)


def row_number_of() -> Column:
    """Tells rows apart by id and text; rows equal in both have the same number."""
    return F.xxhash64("doc_id", "text")


def measure_sets(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Each document's id, set size, number and sketch, and how often each cell's shingles occur."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int32)
        for batch in text_slices(batches):
            grams, sizes = shingle_sets(batch.column("text"))
            counts += np.bincount(cell_of(grams), minlength=CELLS).astype(np.int32)
            none = pa.nulls(len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(sizes, pa.int64()), pa.array(set_ids(grams, sizes)),
                 pa.array(sketches(grams, sizes), pa.binary()), none.cast(pa.int32()), none.cast(pa.binary())], columns)
        blocks = np.split(counts, CELL_BLOCKS)
        none = pa.nulls(CELL_BLOCKS, pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, none, pa.nulls(CELL_BLOCKS, pa.binary()), pa.array(range(CELL_BLOCKS), pa.int32()),
                                          pa.array([b.tobytes() for b in blocks], pa.binary())], columns)

    columns = ["doc_id", "row", "n_shingles", "set", "sketch", "block", "counts"]
    seen = stored(docs.select(F.col("doc_id").cast("long"), row_number_of().alias("row"), "text").mapInArrow(
        measured, "doc_id long, row long, n_shingles long, set long, sketch binary, block int, counts binary"), "shingles")

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64 if len(c) == 8 * CELLS // CELL_BLOCKS else np.int32).astype(np.int64)
                    for c in rows["counts"])
        return pd.DataFrame({"block": rows["block"].iloc[:1], "part": 0, "counts": [total.tobytes()]})

    # Summed in two steps, so that no group grows with the number of tasks.
    parts = seen.where("block is not null").select("block", (F.monotonically_increasing_id() % 997).alias("part"), "counts")
    for keys in (["block", "part"], ["block"]):
        parts = parts.groupBy(*keys).applyInPandas(summed, "block int, part long, counts binary")
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(parts.collect(), key=lambda r: r["block"])]
                            or [np.zeros(CELLS, np.int64)])
    return seen.where("block is null").select("doc_id", "row", "n_shingles", "set", "sketch"), counts


def shared_prefixes(docs: DataFrame, counts: np.ndarray, similarity: float) -> DataFrame:
    """Prefix shingles that at least two different sets may share: ``gram``, ``set``, ``size``, ``place``, ``met``.

    ``met`` says how often the shingles of the set's prefix occur on average.
    """
    spark = docs.sparkSession
    often = spark.sparkContext.broadcast(counts)
    expected = counts.mean()
    # Clearly more often than by chance: these are sure to be shared, and dealt out by set instead of meeting in one group.
    common = expected + max(1000, 10 * expected ** 0.5)
    groups = int(max(1, np.ceil(counts.sum() * (1 - similarity) * POSTING.itemsize / GROUP_BYTES)))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            grams, sizes = shingle_sets(batch.column("text"))
            if not len(grams):
                continue
            ids = set_ids(grams, sizes)
            _, once = np.unique(ids, return_index=True)
            once = once[sizes[once] > 0]
            text_of = np.repeat(np.arange(len(sizes)), sizes)
            ordered = grams[np.lexsort((grams, often.value[cell_of(grams)], text_of))]
            starts = np.cumsum(sizes) - sizes
            first = sizes - np.ceil(sizes * similarity - 1e-9).astype(np.int64) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[once]), pa.array(sizes[once].astype(np.int32)),
                 pa.array([ordered[starts[i]:starts[i] + first[i]].tobytes() for i in once], pa.binary())], ["set", "size", "grams"])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, column="grams"):
            packed = batch.column("grams").to_pylist()
            grams, lengths = np.frombuffer(b"".join(packed), np.uint64), np.array([len(p) // 8 for p in packed], np.int64)
            posts = np.zeros(len(grams), POSTING)
            posts["gram"], posts["place"] = grams.astype(np.int64), np.arange(len(grams)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            for name in ("set", "size"):
                posts[name] = np.repeat(np.array(batch.column(name)), lengths)
            occurring = often.value[cell_of(grams)]
            posts["met"] = np.repeat(np.add.reduceat(occurring, np.cumsum(lengths) - lengths) / lengths, lengths)
            frequent = occurring >= common
            key = np.where(frequent, mixed(posts["set"].astype(np.uint64)), mixed(grams))
            group = (key % np.uint64(groups)).astype(np.int64) * 2 + frequent
            by_group = np.argsort(group, kind="stable")
            named, starts = np.unique(group[by_group], return_index=True)
            parts = np.split(posts[by_group], starts[1:])
            yield pa.RecordBatch.from_arrays([pa.array(named), pa.array([p.tobytes() for p in parts], pa.binary())],
                                             ["group", "posts"])

    def met(table: pa.Table) -> pa.Table:
        frequent = table.column("group")[0].as_py() % 2
        posts = np.frombuffer(b"".join(table.column("posts").to_pylist()), POSTING)
        if not frequent:
            posts = posts[np.argsort(posts["gram"], kind="stable")]
            same = posts["gram"][1:] == posts["gram"][:-1]
            posts = posts[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        return pa.table({name: np.ascontiguousarray(posts[name]) for name in POSTING.names})

    # Equal sets have equal prefixes.  Each task keeps one of them before any are exchanged, so copies never pile up.
    sets = docs.select("text").mapInArrow(prefixes, "set long, size int, grams binary").dropDuplicates(["set"])
    packed = sets.mapInArrow(dealt, "group long, posts binary")
    return stored(packed.groupBy("group").applyInArrow(met, "gram long, set long, size int, place int, met float"), "prefixes")


def packed_set(grams: np.ndarray) -> bytes:
    """A set's hashes as bytes; half of each is enough where chance matches are all but impossible."""
    return (grams if len(grams) >= LARGE_SET else (grams >> np.uint64(32)).astype(np.uint32)).tobytes()


def shared_shingles(left: bytes, right: bytes) -> tuple[int, int, int]:
    """The sizes of two packed sets and how many shingles they share."""
    large = [len(x) >= 8 * LARGE_SET for x in (left, right)]
    a, b = (np.frombuffer(x, np.uint64 if wide else np.uint32) for x, wide in zip((left, right), large))
    if large[0] != large[1]:
        a, b = (x >> np.uint64(32) if wide else x for x, wide in zip((a, b), large))
    return len(a), len(b), len(np.intersect1d(a, b))


def whole_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the ``wanted`` sets, packed: ``set``, ``grams``."""
    marks = docs.sparkSession.sparkContext.broadcast(hash_filter(wanted.select(F.col("set").alias("hash"))))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            grams, sizes = shingle_sets(batch.column("text"))
            ids = set_ids(grams, sizes)
            _, once = np.unique(ids, return_index=True)
            once = once[(sizes[once] > 0) & marked(marks.value, ids[once].view(np.uint64))]
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[once]), pa.array([packed_set(grams[ends[i] - sizes[i]:ends[i]]) for i in once], pa.binary())], ["set", "grams"])

    # The filter lets a few others through, which the join drops.
    found = docs.select("text").mapInArrow(packed, "set long, grams binary").dropDuplicates(["set"])
    return stored(found.join(wanted, "set", "left_semi"), "sets")


def sketches(grams: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """For each set, a bit for every part of the hashes: whether an odd number of its shingles lies there.

    A shingle that only one of two sets has changes one bit, so two sketches
    never differ in more bits than their sets in shingles.
    """
    bits = np.clip(1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64), *SKETCH_BITS)
    ends = np.cumsum(bits)
    place = np.repeat(ends - bits, sizes) + (grams & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(place, minlength=bits.sum()) & 1).astype(np.uint8)).tobytes()
    return [packed[(end - n) // 8:end // 8] for end, n in zip(ends.tolist(), bits.tolist())]


def differing_bits(left: pd.Series, right: pd.Series) -> np.ndarray:
    """In how many bits two sketches differ, pair by pair; the longer one is folded to the other's length."""
    found = np.zeros(len(left), np.int64)
    lengths = pd.DataFrame({"x": left.map(len).to_numpy(), "y": right.map(len).to_numpy()})
    for (x_length, y_length), rows in lengths.groupby(["x", "y"]).indices.items():
        shared = min(x_length, y_length)
        x, y = (np.bitwise_xor.reduce(np.frombuffer(b"".join(s.iloc[rows]), np.uint64).reshape(len(rows), -1, shared // 8), axis=1)
                for s in (left, right))
        found[rows] = np.bitwise_count(x ^ y).sum(axis=1)
    return found


def link_sets(docs: DataFrame, documents: DataFrame, counts: np.ndarray, similarity: float) -> DataFrame:
    """The component of every set that is linked with another: ``node``, ``component``."""
    posts = shared_prefixes(docs, counts, similarity)
    measured = documents.where("set <> 0").select("set", F.struct("n_shingles", "sketch").alias("of")).dropDuplicates(["set"])
    measured = stored(measured.join(posts.select("set").distinct(), "set", "left_semi"), "sketches")

    def only_one_has(x: pd.Series, y: pd.Series) -> np.ndarray:
        """How many shingles at most only one of two similar sets of these sizes may have."""
        return (1 - similarity) / (1 + similarity) * (np.asarray(x, float) + np.asarray(y, float)) + 1e-6

    @pandas_udf("boolean")
    def sketched_alike(left: pd.DataFrame, right: pd.DataFrame) -> pd.Series:
        return pd.Series(differing_bits(left["sketch"], right["sketch"]) <= only_one_has(left["n_shingles"], right["n_shingles"]))

    @pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        compared = (shared_shingles(x, y) for x, y in zip(left, right))
        return pd.Series([bool(a + b - 2 * both <= only_one_has(a, b)) for a, b, both in compared], dtype=bool)

    def plausible(x: Column, y: Column) -> Column:
        """Length and positional filter for the first shingle that two sets share: all others come after it in both."""
        needed = F.ceil((x["size"] + y["size"]) * (similarity / (1 + similarity)) - 1e-6)
        return ((F.least(x["size"], y["size"]) >= F.greatest(x["size"], y["size"]) * similarity - 1e-6)
                & (F.least(x["size"] - x["place"], y["size"] - y["place"]) >= needed))

    def both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
        left, right = (sets.select(F.col("set").alias(x), F.col(column).alias(f"{x}_set")) for x in ("a", "b"))
        return pairs.join(right, "b").join(left, "a")

    def verified(pairs: DataFrame) -> DataFrame:
        """Whole sets are fetched only for pairs that the sketches leave."""
        near = stored(both(pairs, measured, "of").where(sketched_alike("a_set", "b_set")).select("a", "b"), "sketched-alike")
        sets = whole_sets(docs, near.select(F.explode(F.array("a", "b")).alias("set")).distinct())
        return stored(both(near, sets, "grams").where(similar("a_set", "b_set")).select("a", "b"), "similar")

    members = posts.select(F.col("gram").alias("key"), F.struct(F.col("set").alias("id"), "met", "size", "place").alias("item"))
    return link_members(members, plausible, verified)


def near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """One row per row of ``docs``, which needs ``doc_id`` and ``text``.

    It has ``doc_id``, ``n_shingles`` (the size of its set), ``component_id``
    (the smallest id that links lead to, its own included), ``component`` (a
    number for the group) and ``row`` (see ``row_number_of``).  Ids may be
    null or repeated; ``component_id`` is null only where a whole group has no
    id.  A text with fewer than five words is one shingle; null and blank
    texts have none, and are linked with nothing.
    """
    documents, counts = measure_sets(docs)
    joined = link_sets(docs, documents, counts, similarity)
    by_set = documents.where("set <> 0").groupBy("set").agg(F.min("doc_id").alias("least"))
    named = by_set.join(joined, F.col("set") == F.col("node"), "left").select(
        "set", "least", F.coalesce("component", "set").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = named.join(smallest, "component").select("set", "component_id", "component")
    columns = ["doc_id", "n_shingles", "component_id", "component", "row"]
    return documents.where("set <> 0").join(ids, "set").select(*columns).unionAll(
        documents.where("set = 0").withColumns({"component_id": F.col("doc_id"), "component": F.col("row")}).select(*columns))


def one_of_each_group(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """``docs`` with one document of every near-duplicate group: the one with the smallest id, null last.

    Rows equal in id and text count as one.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    stays = near_duplicates(docs, similarity).groupBy("component").agg(first.alias("first")).select(
        F.col("first.row").alias("stays"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row_number_of().alias("stays"))
    return rows.join(stays, "stays", "left_semi").dropDuplicates(["stays"]).select(
        *[F.col("doc")[c].alias(c) for c in docs.columns])
