"""Linking similar items: candidate groups, verified links and their connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from passerby.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (whole numbers ``a`` and ``b``): ``node``, ``component``.

    In each pass a node joins the smallest of its neighbours, and that one's
    smallest, and links move up to what their ends joined; this at least
    halves the nodes that are left.  A component is named by one of its nodes.
    """
    spark = links.sparkSession
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
    label = spark.createDataFrame([], "node long, component long")
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("to"))
        further = joins.select(F.col("node").alias("via"), F.col("to").alias("next"))
        moved = stored(joins.join(further, F.col("to") == F.col("via")).select("node", F.col("next").alias("to")), "linked")
        if moved.isEmpty():
            return label
        known = label.join(moved.withColumnRenamed("node", "at"), F.col("component") == F.col("at"), "left").select(
            "node", F.coalesce("to", "component").alias("component"))
        new = moved.join(label.select("node"), "node", "left_anti").select("node", F.col("to").alias("component"))
        label = stored(known.unionAll(new), "labels")
        ends = [moved.select(F.col("node").alias(x), F.col("to").alias(f"{x}_to")) for x in ("a", "b")]
        links = stored(links.join(ends[0], "a").join(ends[1], "b").where("a_to <> b_to").select(
            F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "links")


def link_members(members: DataFrame, plausible: Callable[[Column, Column], Column],
                 verified: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of items that are similar and share a group: ``node``, ``component`` of all linked items.

    ``members`` has a row per group and item: ``key`` and a struct ``item``
    with a whole number ``id`` and ``met``, which is higher the larger the
    item's groups are.  ``plausible`` compares two such structs and
    ``verified`` keeps the similar ones of distinct pairs ``a``, ``b``.

    Every item is first compared with one of its group, so that a large group
    of copies never meets in all its pairs.  This is the one with the highest
    ``met``: a text that many others vary has the most in common with them.
    Only what is then still apart is compared with all others of the group,
    each pair once.
    """
    item, x = F.col("item"), F.col("x")
    first = members.groupBy("key").agg(F.max_by("item", F.struct(item["met"], item["id"])).alias("x"))
    links = verified(members.join(first, "key").where((item["id"] != x["id"]) & plausible(x, item)).select(
        F.least(x["id"], item["id"]).alias("a"), F.greatest(x["id"], item["id"]).alias("b")).distinct())
    joined = components(links)

    labelled = members.join(joined, item["id"] == F.col("node"), "left").select(
        "key", "item", F.coalesce(F.col("component"), item["id"]).alias("of"))
    largest = labelled.groupBy("key", "of").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.max(F.struct("n", "of")).alias("most"), F.count("*").alias("parts")).where("parts > 1")
    apart = stored(labelled.join(largest.select("key", F.col("most.of").alias("main")), "key"), "apart")
    outside = apart.where("of <> main").select("key", item.alias("x"), F.col("of").alias("x_of"))
    once = (F.col("of") == F.col("main")) | (F.col("of") < F.col("x_of"))
    rest = verified(apart.join(outside, "key").where((F.col("of") != F.col("x_of")) & once & plausible(x, item)).select(
        F.least(x["id"], item["id"]).alias("a"), F.greatest(x["id"], item["id"]).alias("b")).distinct())
    return joined if rest.isEmpty() else components(links.unionAll(rest))
