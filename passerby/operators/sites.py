"""The site dimension: two site lists, the screen inventory and campaign counts.

Site tables grow with the number of screens, not with footfall, so they are
small next to the facts.  Joins against them carry no hint: Spark broadcasts
them when its size estimate is under ``autoBroadcastJoinThreshold`` and falls
back to a sort-merge join beyond it, and adaptive execution re-checks the
size at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passerby import schemas as S
from passerby.functions import columns as C


def stack_site_lists(active: DataFrame, inactive: DataFrame) -> DataFrame:
    """Both lists stacked by column name, tagged ``is_active``, ids and flags normalised.

    Stray ``unnamed_*`` spreadsheet columns are dropped.
    """
    def prep(df: DataFrame, flag: int) -> DataFrame:
        keep = [c for c in df.columns if not c.startswith("unnamed")]
        return df.select(*keep).withColumn("is_active", F.lit(flag).cast("int"))

    stacked = prep(active, 1).unionByName(prep(inactive, 0), allowMissingColumns=True)
    return stacked.select(
        C.normalise_site_key("site_id").alias("site_id"),
        *[F.col(c).cast("string") for c in S.SITE_LIST_COLUMNS if c not in ("site_id", *S.SITE_FLAGS)],
        *[C.normalise_flag(c).alias(c) for c in S.SITE_FLAGS],
        "is_active",
        F.col("row_no").cast("bigint").alias("row_no"),
    )


def site_codes(active: DataFrame, inactive: DataFrame) -> DataFrame:
    """Non-null normalised site ids of either list, as column ``code`` (repeats kept)."""
    ids = (active.select(C.normalise_site_key("site_id").alias("code"))
           .unionByName(inactive.select(C.normalise_site_key("site_id").alias("code"))))
    return ids.filter(F.col("code").isNotNull())


def valid_site_codes(active: DataFrame, inactive: DataFrame) -> DataFrame:
    """Distinct non-null normalised site ids of either list, as column ``code``."""
    return site_codes(active, inactive).distinct()


def first_site_rows(stacked: DataFrame) -> DataFrame:
    """One row per site id (null ids count as one): active rows first, then the earliest sheet row."""
    fields = [c for c in stacked.columns if c != "site_id"]
    order = F.struct((-F.col("is_active")).alias("inactive_first_last"), F.col("row_no"))
    best = stacked.groupBy("site_id").agg(F.min_by(F.struct(*fields), order).alias("s"))
    return best.select("site_id", *[F.col(f"s.{c}").alias(c) for c in fields])


def inventory_by_id(inventory: DataFrame) -> DataFrame:
    """One inventory row per normalised ``custom_id``, its columns suffixed ``_vendor``.

    When an id repeats, the row with the smallest player id is taken.
    """
    cols = [F.col(c).cast(t).alias(f"{c}_vendor") for c, t in S.INVENTORY_CARRIED]
    inv = inventory.select(C.normalise_site_key("custom_id").alias("site_id"), *cols).filter(
        F.col("site_id").isNotNull())
    fields = [f"{c}_vendor" for c, _ in S.INVENTORY_CARRIED]
    order = F.struct(F.col("player_id_vendor").isNull(), F.col("player_id_vendor"))
    best = inv.groupBy("site_id").agg(F.min_by(F.struct(*fields), order).alias("v"))
    return best.select("site_id", *[F.col(f"v.{c}").alias(c) for c in fields])


def campaigns_by_id(campaigns: DataFrame) -> DataFrame:
    """Campaign count per normalised ``display_id``; repeated rows give one value."""
    return (campaigns.select(C.normalise_site_key("display_id").alias("site_id"),
                             F.col("sum_campaigns_2025").cast("bigint").alias("n"))
            .filter(F.col("site_id").isNotNull())
            .groupBy("site_id").agg(F.max("n").alias("sum_campaigns_2025_pbi")))


SITE_MASTER_COLUMNS = [
    *S.SITE_LIST_COLUMNS, "is_active", *[f"{c}_vendor" for c, _ in S.INVENTORY_CARRIED],
    "sum_campaigns_2025_pbi",
]


def build_site_master(active: DataFrame, inactive: DataFrame, inventory: DataFrame,
                      campaigns: DataFrame) -> DataFrame:
    """The site table: one row per normalised site id with vendor details and campaign count."""
    sites = first_site_rows(stack_site_lists(active, inactive))
    out = (sites.join(inventory_by_id(inventory), "site_id", "left")
           .join(campaigns_by_id(campaigns), "site_id", "left"))
    return out.select(*SITE_MASTER_COLUMNS)


def site_label_mismatches(active: DataFrame, inactive: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Site ids with no campaign row, and campaign ids with no site; null ids never match."""
    site_ids = valid_site_codes(active, inactive).withColumnRenamed("code", "id")
    label_ids = (campaigns.select(C.normalise_site_key("display_id").alias("id"))
                 .filter(F.col("id").isNotNull()).distinct())
    without_label = site_ids.join(label_ids, "id", "left_anti").select(
        F.lit("site_without_label").alias("kind"), "id")
    without_site = label_ids.join(site_ids, "id", "left_anti").select(
        F.lit("label_without_site").alias("kind"), "id")
    return without_label.unionByName(without_site)


def site_build_audit(active: DataFrame, inactive: DataFrame, inventory: DataFrame,
                     campaigns: DataFrame) -> DataFrame:
    """The checks of the site build as (check, value) rows."""
    stacked = stack_site_lists(active, inactive)
    sites = build_site_master(active, inactive, inventory, campaigns)
    inv_counts = (inventory.select(C.normalise_site_key("custom_id").alias("site_id"))
                  .filter(F.col("site_id").isNotNull()).groupBy("site_id").agg(F.count(F.lit(1)).alias("inv_rows")))
    camp_ids = (campaigns.select(C.normalise_site_key("display_id").alias("site_id"))
                .filter(F.col("site_id").isNotNull()).distinct().withColumn("has_label", F.lit(True)))
    dup = (stacked.filter(F.col("site_id").isNotNull()).groupBy("site_id").count()
           .agg(F.count_if(F.col("count") > 1).alias("duplicate_ids")))
    stack_stats = stacked.agg(
        F.count(F.lit(1)).alias("stacked_rows"),
        F.count_if(F.col("is_active") == 1).alias("active_rows"),
        F.count_if(F.col("is_active") == 0).alias("inactive_rows"),
        F.count_if(F.col("site_id").isNull()).alias("null_ids"),
    )
    matched = sites.join(inv_counts, "site_id", "left").join(camp_ids, "site_id", "left")
    flag_aggs = []
    for f in [*S.SITE_FLAGS, "is_active"]:
        flag_aggs += [F.count_if(F.col(f) == 1).alias(f"{f}_1"), F.count_if(F.col(f) == 0).alias(f"{f}_0"),
                      F.count_if(F.col(f).isNull()).alias(f"{f}_null")]
    site_stats = matched.agg(
        F.count(F.lit(1)).alias("sites"),
        F.count_if(F.col("inv_rows").isNotNull()).alias("vendor_matched"),
        F.coalesce(F.sum(F.col("inv_rows") - 1), F.lit(0)).alias("vendor_fanout"),
        F.count_if(F.col("has_label")).alias("label_matched"),
        *flag_aggs,
    )
    parts = [stack_stats, dup, site_stats]
    out = None
    for part in parts:
        entries = [F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("value")) for c in part.columns]
        rows = part.select(F.inline(F.array(*entries)))
        out = rows if out is None else out.unionByName(rows)
    return out
