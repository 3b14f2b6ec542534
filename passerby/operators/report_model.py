"""The report model's small dimensions, and how the facts link to them.

Each fact is first counted per distinct key, so every check runs over a table
as small as the keys, whatever the size of the fact.  A fact is read once for
all its dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passerby.functions import columns as C
from passerby.operators.qa import METRICS

# Members of the report's filters with their order; movement groups have none.
DIMENSIONS: dict[str, list[tuple[str, int | None]]] = {
    "hour": [(f"{h:02d}:00", h) for h in range(24)],
    "movement_group": [("All", None), ("Pedestrians", None), ("Non_Pedestrians", None)],
    "visitation": [("All", 1), ("Residents", 2), ("Workers", 3), ("Transient", 4)],
    "metric": [(m.column, m.sort) for m in METRICS],
}
# The dimensions that link to each fact.
LINKS = {
    "footfall": ["site", "hour", "calendar", "movement_group", "visitation"],
    "demographics": ["site", "hour"],
    "age_long": ["site", "hour", "calendar"],
    "class_long": ["site", "hour", "calendar"],
    "affinity": ["site", "hour", "movement_group", "visitation"],
}


def link_key(fact: str, dimension: str) -> Column:
    """The text by which a fact's rows link to a dimension."""
    if dimension == "site":
        return F.col("code")
    if dimension == "hour":
        return F.col("hour").cast("string")
    if dimension == "calendar":
        return {"footfall": F.col("date").cast("string"), "class_long": F.col("year_month_key")}.get(fact, F.col("year_month"))
    if dimension == "visitation":
        return F.col("visitation_modality")
    return C.movement_group() if fact == "footfall" else F.col("movement_modality")


def filters_of(fact: str) -> list[str]:
    """The report's filters that reach a fact."""
    return [d for d in LINKS[fact] if d in DIMENSIONS]


def dimension_members(spark: SparkSession) -> DataFrame:
    """Every member of every dimension: ``dimension``, ``member``, ``sort``."""
    rows = [(name, member, sort) for name, members in DIMENSIONS.items() for member, sort in members]
    return spark.createDataFrame(rows, "dimension string, member string, sort int")


def member_counts(fact: DataFrame, feed: str) -> DataFrame:
    """Rows that each member selects, and per dimension those that none does (``member`` null)."""
    keys = []
    for name in filters_of(feed):
        key = F.lpad(F.col("hour").cast("string"), 2, "0") if name == "hour" else link_key(feed, name)
        key = F.concat(key, F.lit(":00")) if name == "hour" else key
        keys.append(F.struct(F.lit(name).alias("dimension"), F.when(key.isin(*[m for m, _ in DIMENSIONS[name]]), key).alias("member")))
    grouped = fact.groupBy(*[c for c in ("hour", "movement_modality", "visitation_modality") if c in fact.columns]).agg(F.count("*").alias("n"))
    return grouped.select(F.inline(F.array(*keys)), "n").groupBy("dimension", "member").agg(F.sum("n").alias(f"{feed}_rows"))


def report_dimensions(facts: dict[str, DataFrame]) -> DataFrame:
    """Members of all dimensions with the number of rows of each fact that they select.

    The dimensions that filter facts have one more row, without a member, for
    rows that no member selects.  A count is null where a dimension doesn't
    reach the fact.  Each fact's counts thus add up to its rows.
    """
    spark = next(iter(facts.values())).sparkSession
    rest = spark.createDataFrame([(name, None, None) for name in filters_of("footfall")], "dimension string, member string, sort int")
    out = dimension_members(spark).unionByName(rest)
    for feed, fact in facts.items():
        counts = member_counts(fact, feed).withColumnsRenamed({"dimension": "d", "member": "m"})
        reached = F.col("dimension").isin(*filters_of(feed))
        out = out.join(counts, (F.col("dimension") == F.col("d")) & F.col("member").eqNullSafe(F.col("m")), "left").drop("d", "m").withColumn(
            f"{feed}_rows", F.when(reached, F.coalesce(f"{feed}_rows", F.lit(0))))
    return out


def link_keys(sites: DataFrame, calendar: DataFrame) -> DataFrame:
    """The keys of every dimension as text: ``dimension`` and ``key``."""
    spark = sites.sparkSession
    fixed = [("hour", str(h)) for h in range(24)] + [(d, m) for d in ("movement_group", "visitation") for m, _ in DIMENSIONS[d]]
    dates = calendar.select(F.lit("calendar").alias("dimension"), F.explode(F.array(
        F.col("date").cast("string"), C.year_month_of_date("date"))).alias("key"))
    return spark.createDataFrame(fixed, "dimension string, key string").unionByName(
        sites.where("site_id is not null").select(F.lit("site").alias("dimension"), F.col("site_id").alias("key"))).unionByName(dates).distinct()


def fact_keys(facts: dict[str, DataFrame]) -> DataFrame:
    """Rows per fact, dimension and key."""
    out = None
    for fact, rows in facts.items():
        # Counting distinct key combinations first leaves far fewer rows to split by dimension.
        combined = rows.select(*[link_key(fact, d).alias(d) for d in LINKS[fact]]).groupBy(*LINKS[fact]).agg(F.count("*").alias("n"))
        keys = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("key")) for d in LINKS[fact]]
        counts = combined.select(F.inline(F.array(*keys)), "n").groupBy("dimension", "key").agg(F.sum("n").alias("n"))
        part = counts.select("dimension", F.lit(fact).alias("fact"), "key", "n")
        out = part if out is None else out.unionByName(part)
    return out


def orphan_keys(keys: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Keys of facts that their dimension doesn't have, with the number of rows."""
    return keys.where(F.col("key").isNotNull()).join(dimensions, ["dimension", "key"], "left_anti")


def link_checks(keys: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Per dimension and fact: rows that find a member, rows without a key, and orphans, also for empty facts."""
    spark = keys.sparkSession
    links = spark.createDataFrame([(d, fact) for fact, reached in LINKS.items() for d in reached], "dimension string, fact string")
    flagged = keys.join(dimensions.withColumn("known", F.lit(True)), ["dimension", "key"], "left")
    null, known = F.col("key").isNull(), F.col("known").isNotNull()
    counts = flagged.groupBy("dimension", "fact").agg(
        F.sum("n").alias("rows"), F.sum(F.when(known, F.col("n"))).alias("matched"), F.sum(F.when(null, F.col("n"))).alias("null_keys"),
        F.sum(F.when(~null & ~known, F.col("n"))).alias("orphan_rows"), F.count_if(~null & ~known).alias("orphan_keys"))
    names = ["rows", "matched", "null_keys", "orphan_rows", "orphan_keys"]
    return links.join(counts, ["dimension", "fact"], "left").select("dimension", "fact", *[F.coalesce(c, F.lit(0)).alias(c) for c in names])
