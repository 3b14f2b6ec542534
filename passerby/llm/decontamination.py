"""Finding benchmark texts in documents by winnowed fingerprints.

Every window of words is stood for by its fingerprint, the smallest hash among
the word runs in it.  Neighbouring windows mostly have the same one, and equal
windows always do, so no shared passage of a window's length is missed.  Only
where a fingerprint of the benchmark occurs are the windows around it looked
at in full, and these are joined with the benchmark's windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from passerby.llm.hash_filter import hash_filter, marked
from passerby.llm.ngram_join import text_slices
from passerby.llm.shingles import ALPHANUMERIC, mixed, word_hashes
from passerby.llm.stored import stored

RUN = 5
BROADCAST_WINDOWS = 1_000_000
WINDOW_FIELDS = ["start", "length", "fingerprint", "window"]
WINDOW_TYPE = "array<struct<start: int, length: int, fingerprint: long, window: long>>"


def runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` words."""
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled = mixed(rolled * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(rolled)] + np.uint64(1))
    return rolled


def windows(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and hash of every window of ``length`` words that lies within one text."""
    width = min(RUN, length)
    short, full = runs(words, width), runs(words, length)
    smallest = short[:len(full)].copy()
    for k in range(1, length - width + 1):
        np.minimum(smallest, short[k:k + len(full)], out=smallest)
    left = np.repeat(np.cumsum(counts), counts)[:len(full)] - np.arange(len(full))
    starts = np.flatnonzero(left >= length)
    return starts, smallest[starts], full[starts]


def rows_of(batch: pa.RecordBatch, carried: list[str], counts: np.ndarray, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """The batch's ``carried`` columns with each text's number of words and the windows found in it."""
    starts, lengths, prints, hashes = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*found) if found else [[]] * 4))
    first = np.cumsum(counts) - counts
    text_of = np.searchsorted(first + counts, starts, side="right")
    order = np.lexsort((starts, text_of))
    values = [(starts - first[text_of])[order].astype(np.int32), lengths[order].astype(np.int32), prints[order], hashes[order]]
    ends = np.concatenate([[0], np.cumsum(np.bincount(text_of, minlength=len(counts)))]).astype(np.int32)
    hits = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(v) for v in values], WINDOW_FIELDS))
    return pa.RecordBatch.from_arrays([*[batch.column(c) for c in carried], pa.array(counts), hits], [*carried, "n_words", "hits"])


def benchmark_windows(benchmark: DataFrame, longest: int) -> DataFrame:
    """Every window of every item, once: ``item_id``, ``length``, ``fingerprint``, ``window``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, counts = word_hashes(batch.column("text"), ALPHANUMERIC)
            found, first = [], np.cumsum(counts) - counts
            for length in np.unique(np.minimum(counts[counts > 0], longest)):
                starts, prints, hashes = windows(words, counts, int(length))
                size = counts[np.searchsorted(first + counts, starts, side="right")]
                mine = np.minimum(size, longest) == length
                found.append((starts[mine], np.full(mine.sum(), length), prints[mine].view(np.int64), hashes[mine].view(np.int64)))
            yield rows_of(batch, ["item_id"], counts, found)

    items = benchmark.where(F.col("item_id").isNotNull()).select("item_id", "text")
    cut_up = items.mapInArrow(cut, f"item_id {items.schema['item_id'].dataType.simpleString()}, n_words long, hits {WINDOW_TYPE}")
    return cut_up.select("item_id", F.explode("hits").alias("hit")).select(
        "item_id", "hit.length", "hit.fingerprint", "hit.window").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, longest: int = 10) -> DataFrame:
    """Every document's words that stand in a passage of the benchmark.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Words are runs of letters and digits, with A to Z taken as a to
    z.  A passage is ``longest`` consecutive words of an item, or all of a
    shorter item.  Returns a row for each document: ``doc_id``, ``n_words``,
    ``leaked_words`` (places of the words, from 0) and ``items`` (ids of the
    items with passages in it), both in order.

    Null and empty texts have no words and leak nothing, as do items without
    an id.  Repeated documents and ids get a row each.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    known = stored(benchmark_windows(benchmark, longest), "benchmark-windows")
    lengths = sorted(r["length"] for r in known.select("length").distinct().collect())
    bits = spark.sparkContext.broadcast(hash_filter(known.select(F.explode(F.array("fingerprint", "window")).alias("hash"))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, counts = word_hashes(batch.column("text"), ALPHANUMERIC)
            found = []
            for length in lengths:
                starts, prints, hashes = windows(words, counts, length)
                likely = np.flatnonzero(marked(bits.value, prints))
                likely = likely[marked(bits.value, hashes[likely])]
                found.append((starts[likely], np.full(len(likely), length), prints[likely].view(np.int64), hashes[likely].view(np.int64)))
            yield rows_of(batch, ["row", "doc_id"], counts, found)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    scanned = stored(rows.mapInArrow(scan, f"row long, doc_id {id_type}, n_words long, hits {WINDOW_TYPE}"), "scanned")
    if known.count() <= BROADCAST_WINDOWS:  # at most some 40 MB
        known = F.broadcast(known)
    hit = scanned.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    covered = F.flatten(F.transform(F.collect_set(F.struct("start", "length")), lambda w: F.sequence(w["start"], w["start"] + w["length"] - 1)))
    leaks = hit.join(known, ["length", "fingerprint", "window"]).groupBy("row").agg(
        F.array_sort(F.array_distinct(covered)).alias("leaked_words"), F.array_sort(F.collect_set("item_id")).alias("items"))
    return scanned.join(leaks, "row", "left").select(
        "doc_id", "n_words", F.coalesce("leaked_words", F.array().cast("array<int>")).alias("leaked_words"),
        F.coalesce("items", F.array().cast(leaks.schema["items"].dataType)).alias("items"))
