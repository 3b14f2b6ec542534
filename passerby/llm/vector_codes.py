"""Compressing vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are found by k-means in whole numbers, so that every run and every
split of the data gives the same ones.  Between rounds entries move only a
little.  Each part therefore keeps its few closest entries with lower bounds
of their distances, and one bound for all others; while its own entry is
certainly closer than these, no distance is worked out.  Uncertain parts are
settled by exact whole distances.  How many entries are kept follows from how
many were needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from passerby.llm.stored import Rewritten

SAFETY = 1e-6        # bounds are widened by this share, more than rounding can change
LARGEST = 1 << 24    # whole components below this have exact squared distances in 64 bits
VALUES_AT_ONCE = 1 << 19


@dataclass
class Bounds:
    """What is known about the distances of points to entries.

    ``near`` holds each point's own entry and then others close to it.
    ``far`` has a column for each of these, an upper bound for the own entry
    and lower bounds for the others, and last a lower bound for all the rest.
    """

    near: np.ndarray
    far: np.ndarray

    @classmethod
    def exact(cls, distances: np.ndarray, keep: int) -> Bounds:
        """The ``keep`` closest entries by whole squared distances, ties to the lower index."""
        order = np.argsort(distances, axis=1, kind="stable")[:, :keep + 1]
        root = np.sqrt(np.take_along_axis(distances, order, axis=1).astype(np.float64)) * (1 - SAFETY)
        root[:, 0] *= (1 + SAFETY) / (1 - SAFETY)
        if order.shape[1] == keep:  # there are no other entries
            root = np.concatenate([root, np.full((len(root), 1), np.inf)], axis=1)
        return cls(order[:, :keep], root)

    def moved(self, drift: np.ndarray) -> None:
        """Widen the bounds by how far each entry has moved."""
        drift = drift * (1 + SAFETY)
        self.far[:, 0] += drift[self.near[:, 0]]
        self.far[:, 1:-1] -= drift[self.near[:, 1:]]
        self.far[:, -1] -= drift.max()

    def shortened(self, keep: int) -> Bounds:
        """Only the ``keep`` closest entries; the others join the rest."""
        rest = self.far[:, keep:].min(axis=1, keepdims=True)
        return Bounds(self.near[:, :keep], np.concatenate([self.far[:, :keep], rest], axis=1))

    def doubtful(self) -> np.ndarray:
        """How many of the next closest entries might be at least as close as the own one; all count if the rest might."""
        lower = np.minimum.accumulate(self.far[:, :0:-1], axis=1)
        return (lower <= self.far[:, :1]).sum(axis=1)


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of points to entries, for arrays that broadcast to (points, entries, components)."""
    return ((points - entries) ** 2).sum(axis=-1)


def assign(points: np.ndarray, entries: np.ndarray, known: Bounds | None, keep: int) -> tuple[Bounds, np.ndarray]:
    """Bounds with each point's nearest entry first, and how many entries beside the own one each point had to look at."""
    if known is None:
        return Bounds.exact(squared(points[:, None], entries), keep), np.full(len(points), keep)
    doubt = known.doubtful()
    open_ = np.flatnonzero(doubt)
    own = squared(points[open_], entries[known.near[open_, 0]])
    known.far[open_, 0] = np.sqrt(own.astype(np.float64)) * (1 + SAFETY)
    doubt = known.doubtful()
    held = known.near.shape[1]
    for n in range(1, held):  # the own entry or one of the next n
        some = np.flatnonzero(doubt == n)
        if len(some):
            entry = np.sort(known.near[some, :n + 1], axis=1)
            best = Bounds.exact(squared(points[some, None], entries[entry]), n + 1)
            known.near[some, :n + 1] = np.take_along_axis(entry, best.near, axis=1)
            known.far[some, :n + 1] = best.far[:, :-1]
    some = np.flatnonzero(doubt == held)
    if len(some):
        best = Bounds.exact(squared(points[some, None], entries), held)
        known.near[some], known.far[some] = best.near, best.far
    return known.shortened(keep) if keep < held else known, doubt


def packed(values: np.ndarray) -> pa.Array:
    """Each row of an array as bytes."""
    rows = np.ascontiguousarray(values).reshape(len(values), -1)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def unpacked(column: pa.Array, kind: type, shape: tuple[int, ...]) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape).copy()


@dataclass
class Step:
    """One pass over all vectors: codebooks, how far their entries have moved, entries held so far and to keep."""

    entries: np.ndarray  # part, entry, component
    drift: np.ndarray | None
    held: int
    keep: int

    def slices(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[Bounds], np.ndarray]]:
        """Some rows at a time, with their parts, bounds, and how far each part had to look."""
        parts, size, width = self.entries.shape
        for batch in batches:
            rows = max(1, VALUES_AT_ONCE // (size * width))
            for start in range(0, len(batch), rows):
                some = batch.slice(start, rows)
                whole = unpacked(some.column("whole"), np.int32, (parts, width)).astype(np.int64)
                bounds, looked = [], []
                if self.drift is not None:
                    near = unpacked(some.column("near"), np.int16, (parts, self.held))
                    far = unpacked(some.column("far"), np.float32, (parts, self.held + 1)).astype(np.float64)
                for p in range(parts):
                    known = None
                    if self.drift is not None:
                        known = Bounds(near[:, p].astype(np.int64), far[:, p])
                        known.moved(self.drift[p])
                    known, doubt = assign(whole[:, p], self.entries[p], known, self.keep)
                    bounds.append(known)
                    looked.append(doubt)
                yield some, whole, bounds, np.concatenate(looked)

    def update(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows with new bounds; the first of each slice also has its sums for the next codebooks."""
        parts, size, width = self.entries.shape
        for some, whole, bounds, looked in self.slices(batches):
            sums = np.zeros((parts, size, 1 + width), np.int64)
            for p in range(parts):
                np.add.at(sums[p], bounds[p].near[:, 0], np.concatenate([np.ones((len(some), 1), np.int64), whole[:, p]], axis=1))
            totals = np.concatenate([sums.reshape(-1), np.bincount(looked, minlength=size + 1)])
            far = np.stack([b.far for b in bounds], axis=1)
            far[:, :, 0] *= 1 + SAFETY  # room for the shorter numbers they are kept in
            far[:, :, 1:] -= np.abs(far[:, :, 1:]) * SAFETY
            near = np.stack([b.near for b in bounds], axis=1).astype(np.int16)
            yield pa.RecordBatch.from_arrays(
                [some.column("kept"), some.column("whole"), packed(near), packed(far.astype(np.float32)),
                 pa.array([totals] + [None] * (len(some) - 1), pa.list_(pa.int64()))], ["kept", "whole", "near", "far", "totals"])

    def finish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows with each part's entry and the whole vector's squared distance from its entries."""
        for some, whole, bounds, _ in self.slices(batches):
            codes = np.stack([b.near[:, 0] for b in bounds], axis=1)
            error = sum(squared(whole[:, p], self.entries[p][codes[:, p]]) for p in range(codes.shape[1]))
            yield pa.RecordBatch.from_arrays([some.column("kept"), pa.array(list(codes.astype(np.int32)), pa.list_(pa.int32())),
                                              pa.array(error)], ["kept", "codes", "error"])


def compress_vectors(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096,
                     keep: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """Vectors as codes, and the codebooks: an array of parts, entries and whole components.

    ``vectors`` has ``vec_id`` and ``embedding``, arrays of one length that
    ``parts`` divides.  Components become whole numbers, ``scale`` times as
    large and rounded down.  The first codebooks are the vectors with the
    ``size`` smallest ids; each of ``rounds`` rounds moves every entry to the
    rounded-down mean of its parts.  Fewer vectors than ``size`` give smaller
    codebooks.

    Returns the columns named in ``keep`` (all but the vector, if not given),
    ``codes`` with an index for each part, and ``error``, the squared distance
    between the whole components and those of the entries.  The new columns
    replace older ones of these names.

    Null vectors, and those with null or non-finite components, are left out.
    Repeated rows each count; rows without an id come last in the order of ids.
    Components from 4,096 on (at the usual scale) are too large and raise an
    error.  An empty table gives no rows and no codebooks.
    """
    spark = vectors.sparkSession
    keep = [c for c in keep or vectors.columns if c not in ("embedding", "codes", "error")]
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = vectors.where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False))).select(
        F.struct(*keep).alias("kept"), F.col("vec_id").alias("id"), whole.alias("whole"))
    kept_type = rows.schema["kept"].dataType.simpleString()
    seeds = rows.orderBy(F.col("id").asc_nulls_last(), "whole").limit(size).select("whole").collect()
    if not seeds:
        return spark.createDataFrame([], f"kept {kept_type}, codes array<int>, error long").select("kept.*", "codes", "error"), np.empty((0, 0, 0), np.int64)
    dims = len(seeds[0]["whole"])
    if dims % parts:
        raise ValueError(f"vectors of {dims} components can't be cut into {parts} equal parts")
    entries = np.array([r["whole"] for r in seeds], np.int64).reshape(-1, parts, dims // parts).transpose(1, 0, 2)

    def to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("whole").flatten().to_numpy()
            if len(values) != dims * len(batch) or np.abs(values).max(initial=0) >= LARGEST:
                raise ValueError(f"all vectors need {dims} components, none too large")
            yield pa.RecordBatch.from_arrays([batch.column("kept"), packed(values.astype(np.int32).reshape(-1, dims))], ["kept", "whole"])

    state = "kept " + kept_type + ", whole binary, near binary, far binary, totals array<bigint>"
    table = rows.select("kept", "whole").mapInArrow(to_bytes, f"kept {kept_type}, whole binary")
    size, held = entries.shape[1], max(1, entries.shape[1] // 4)
    step, current = Step(entries, None, held, held), None
    for _ in range(rounds):
        updated = (current.table if current else table).mapInArrow(step.update, state)
        if current:
            current.replace(updated)
        else:
            current = Rewritten(updated, "vector-codes")
        summed = current.table.where("totals is not null").select(F.posexplode("totals").alias("at", "n")).groupBy("at").agg(
            F.sum("n").alias("n")).orderBy("at").collect()  # as many as the codebooks have components
        totals = np.array([r["n"] for r in summed], np.int64)
        sums, looked = totals[:-size - 1].reshape(parts, size, -1), totals[-size - 1:]
        counts = sums[:, :, :1]
        new = np.where(counts > 0, sums[:, :, 1:] // np.maximum(counts, 1), step.entries)
        # Keep as many entries as settled nearly all doubtful parts.
        needed = 1 + int(np.searchsorted(np.cumsum(looked[1:]), 0.99 * looked[1:].sum())) + 1
        step = Step(new, np.sqrt(squared(new, step.entries)), step.keep, max(min(step.keep, size // 8 or 1), min(step.keep, needed)))
    done = (current.table if current else table).mapInArrow(step.finish, f"kept {kept_type}, codes array<int>, error long")
    return done.select("kept.*", "codes", "error"), step.entries


def restored_vectors(coded: DataFrame, codebooks: np.ndarray, scale: int = 4096) -> DataFrame:
    """``coded`` with ``embedding``, the vector that its codes stand for."""
    books = F.lit([[[(float(x) + 0.5) / scale for x in entry] for entry in book] for book in codebooks])
    return coded.withColumn("embedding", F.flatten(F.transform("codes", lambda code, part: F.get(F.get(books, part), code))))
