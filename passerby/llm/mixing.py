"""Mixing document sources to target weights by highest-quotient apportionment.

The mix holds as many words as the corpus.  Each source's target is its share
by weight, but no source repeats more than ``max_passes`` times; what a capped
source cannot take goes to the others by weight.  The mix is dealt out in
equal blocks of words: the next block always goes to the source with the
highest quotient target / (2 * blocks + 1) (the Sainte-Lague method), and each
source deals its blocks to its shards the same way.  A shard is a shuffled
stream of documents, and it gives whole passes plus a run of blocks from a
seeded start, so that nearly all documents are taken whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from passerby.llm.stored import stored
from passerby.llm.words import word_count


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_passes: int = 3) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the ``weights`` in turn.
    """
    # Bounded by the number of sources, not of documents.
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1).cast("int"))
    # Sources reach their cap in the order of cap / weight; ``level`` is the words per unit of weight that the
    # sources from here on would get if all before were capped.
    capped_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = capped_first.rowsBetween(Window.unboundedPreceding, -1)
    after = capped_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after)
    rows = (sources.withColumns({"weight": weight, "cap": max_passes * F.col("source_size")})
            .withColumn("level", level)
            .withColumn("fits", F.col("level") * F.col("weight") < F.col("cap")))
    shared = F.min(F.when(F.col("fits"), F.struct(F.col("cap") / F.col("weight"), F.col("level").alias("level")))).over(everything)
    return (rows.withColumn("shared", shared["level"])
            .withColumn("target", F.when(F.col("fits"), F.col("shared") * F.col("weight")).otherwise(F.col("cap")).cast("double"))
            .select("source", "source_size", "target"))


def apportion(claims: DataFrame, claim: str, seats: Column, within: list[str]) -> DataFrame:
    """Adds ``blocks``: ``seats`` blocks dealt to the rows of each group by highest quotient of ``claim``.

    A row's blocks differ little from its exact share, so only quotients near
    that share are compared; those well below it are certain.
    """
    group = Window.partitionBy(*within)
    share = F.when(F.col("claimed") > 0, F.col(claim) * F.col("seats") / F.col("claimed")).otherwise(0.0)
    slack = F.col("rows") * F.col(claim) / F.greatest(F.col("claimed"), F.lit(1e-9)) + 1
    rows = (claims.withColumns({"claimed": F.sum(claim).over(group), "rows": F.count("*").over(group), "seats": seats})
            .withColumns({"sure": F.greatest(F.lit(0), F.floor(share - slack)).cast("long"),
                          "most": F.ceil(share + slack).cast("long")}))
    left = F.col("seats") - F.sum("sure").over(group)
    names = [F.col(c) for c in claims.columns]
    tried = rows.withColumn("left", left).select(*names, "sure", "left", F.explode(F.sequence("sure", "most")).alias("k"))
    by_quotient = group.orderBy((F.col(claim) / (2 * F.col("k") + 1)).desc(), *[F.col(c).asc_nulls_last() for c in claims.columns])
    won = (F.row_number().over(by_quotient) <= F.col("left")) & (F.col(claim) > 0)
    return (tried.withColumn("won", won.cast("long")).groupBy(*names)
            .agg((F.first("sure") + F.sum("won")).alias("blocks")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_passes: int = 3, block_words: int = 32,
                shard_words: int = 500_000, seed: int = 7, keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` (needs ``doc_id``, ``text``, ``source``) with a struct column ``mix``.

    ``keep`` names the columns to carry along (default all).  ``mix`` holds
    ``size`` (words), ``source_size``, ``target`` (words for its source) and
    ``taken``: the words the mix takes from this document, repeats counted,
    never more than ``max_passes`` times its size.  Null and empty texts have
    size 0 and are never taken; a null source is a source of its own.  The
    same rows and seed always give the same mix.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() != "mix"]
    # Equal rows are interchangeable, so the text and id settle the order of a stream.
    rows = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col("source").alias("source"),
                       word_count(F.col("text")).alias("size"),
                       F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("place")), "mix")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_passes)
    all_blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = apportion(targets, "target", all_blocks, []).withColumn(
        "shards", F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words))

    same_source = F.col("source").eqNullSafe(F.col("of"))
    placed = rows.join(sources.withColumnRenamed("source", "of"), same_source).withColumn(
        "shard", F.pmod("place", "shards"))
    shards = (placed.groupBy("of", "shard").agg(F.sum("size").cast("double").alias("shard_size"), F.first("blocks").alias("source_blocks")))
    quotas = apportion(shards, "shard_size", F.col("source_blocks"), ["of"]).select(
        F.col("of").alias("quota_of"), F.col("shard").alias("quota_shard"), F.col("shard_size").cast("long").alias("length"),
        F.col("blocks").alias("quota"))

    stream = Window.partitionBy("of", "shard").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("end", F.sum("size").over(stream)).join(
        quotas, F.col("of").eqNullSafe(F.col("quota_of")) & (F.col("shard") == F.col("quota_shard")))
    words = F.least(F.col("quota") * block_words, F.col("length") * max_passes)
    length = F.greatest(F.col("length"), F.lit(1))
    first = F.pmod(F.xxhash64(F.lit(seed), "of", "shard"), F.ceil(length / block_words)) * block_words
    placed = placed.withColumns({"passes": F.floor(words / length), "run": words % length, "first": first})

    def within(low: Column, high: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("end"), high) - F.greatest(F.col("end") - F.col("size"), low))

    # The run of blocks wraps around the end of the stream.
    last = F.col("first") + F.col("run")
    taken = F.col("passes") * F.col("size") + within(F.col("first"), last) + within(F.lit(0), last - length)
    return placed.select(*[F.col("doc")[c].alias(c) for c in keep], F.struct(
        "size", "source_size", "target", taken.cast("long").alias("taken")).alias("mix"))
