"""Bounded samples of labelled rows, the only data that models are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept for testing: one in four by CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, seed: int = 7) -> list[tuple[str, int]]:
    """Text and label (0 or 1) of about ``rows`` documents of each label, none of them held out.

    The sample is drawn from the labels, whose ids then pick the documents, so
    the corpus is read once and never shuffled.  At most ``2 * rows`` texts,
    and a tenth more by chance, come to the driver.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col("label") == value, F.lit(min(1.0, rows / n))).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64(F.lit(seed), "labelled_id"), F.lit(1 << 30)) < share * (1 << 30))
    found = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select(
        F.coalesce("text", F.lit("")).alias("text"), "label").distinct()
    return sorted((r["text"], r["label"]) for r in found.collect())
