"""Brand affinity queries.

Affinity is an index with a national baseline of 100: it is averaged, never
summed.  Placeholder rows (index 0, panel too small) are removed by the
cleaning; outliers are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passerby.functions import columns as C
from passerby.operators.footfall_measures import average_per_day
from passerby.plans.sql_parts import DAILY, title_sql, with_sites
from passerby.plans.tables import AudienceTables


def clean_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned affinity rows: hour from interval, title-cased modalities, placeholders removed."""
    return AudienceTables(spark, data_dir).affinity


def affinity_ranking(affinity: DataFrame) -> DataFrame:
    """Unweighted mean index per category over every modality, hour and month."""
    return affinity.groupBy("brand_affinity_category_name").agg(
        F.avg("brand_affinity_index").alias("avg_index"),
        F.sum("proportion_of_target_users").alias("target_share_sum"),
    ).withColumn("baseline", F.lit(100))


def affinity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand affinity ranking: mean index per category with summed target share and baseline 100."""
    return affinity_ranking(AudienceTables(spark, data_dir).affinity)


def affinity_default_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean index per month and category over the all-modality default segment only."""
    a = AudienceTables(spark, data_dir).affinity
    rows = a.filter((F.col("is_default") == 1) & F.col("year_month").isNotNull())
    # Reduce to one row per screen first; the screen count is then a plain count.
    key = ["year_month", "brand_affinity_category_name"]
    per_screen = rows.groupBy(*key, "code").agg(F.sum("brand_affinity_index").alias("s"),
                                                F.count("brand_affinity_index").alias("n"))
    out = per_screen.groupBy(*key).agg(
        F.sum("s").alias("s"), F.sum("n").alias("rows"),
        F.count_if((F.col("n") > 0) & F.col("code").isNotNull()).alias("screens"))
    return out.select(*key, F.when(F.col("rows") > 0, F.col("s") / F.col("rows")).alias("avg_index"),
                      F.col("rows").cast("bigint"), F.col("screens").cast("bigint"))


def screens_for_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand category, every listed site ranked by its audience's affinity, beside the people it brings per day."""
    t = AudienceTables(spark, data_dir)
    return site_ranking(t.affinity, t.site_rows, average_per_day(t.footfall_hours, t.listed_codes))


def site_ranking(affinity: DataFrame, sites: DataFrame, per_day: DataFrame) -> DataFrame:
    """Listed sites by mean index of their overall audience; equal sites share a rank.

    Ranking orders one row per site within each category.
    """
    index, category = F.col("brand_affinity_index"), "brand_affinity_category_name"
    rows = affinity.where((F.col("is_default") == 1) & F.col(category).isNotNull() & index.isNotNull())
    labels = sites.where("site_id is not null").select(F.col("site_id").alias("code"), C.site_label("site_id", "display_name").alias("site_label"))
    ranked = rows.groupBy(category, "code").agg(F.avg(index).alias("avg_index")).join(labels, "code").withColumn(
        "rank", F.rank().over(Window.partitionBy(category).orderBy(F.col("avg_index").desc())))
    people = per_day.select("code", F.col("avg_daily_total_population").alias("avg_daily_population"))
    return ranked.join(people, "code", "left").select(category, "code", "site_label", "avg_index", "rank", "avg_daily_population")


CLEAN_AFFINITY_BODY = f"""
SELECT CAST(code AS VARCHAR) AS code,
  CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN printf('%d-%02d', year, month) END AS year_month,
  CAST(time_interval - 1 AS INTEGER) AS hour, radius, mov AS movement_modality, vis AS visitation_modality,
  CASE WHEN mov = 'All' AND vis = 'All' THEN 1 ELSE 0 END AS is_default, brand_affinity_category_name,
  brand_affinity_index, brand_affinity_dwell_time, proportion_of_target_users, source_file, line_no
FROM (SELECT *, {title_sql('movement_modality')} AS mov, {title_sql('visitation_modality')} AS vis
      FROM affinity_raw WHERE brand_affinity_index IS NULL OR brand_affinity_index >= 0.001) r"""

CLEAN_AFFINITY_SQL = CLEAN_AFFINITY_BODY
AFFINITY_INDEX_SQL = f"""
SELECT brand_affinity_category_name, avg(brand_affinity_index) AS avg_index,
  sum(proportion_of_target_users) AS target_share_sum, 100 AS baseline
FROM ({CLEAN_AFFINITY_BODY}) a GROUP BY brand_affinity_category_name"""
AFFINITY_DEFAULT_BY_MONTH_SQL = f"""
SELECT year_month, brand_affinity_category_name, avg(brand_affinity_index) AS avg_index,
  count(brand_affinity_index) AS rows,
  count(DISTINCT CASE WHEN brand_affinity_index IS NOT NULL THEN code END) AS screens
FROM ({CLEAN_AFFINITY_BODY}) a WHERE is_default = 1 AND year_month IS NOT NULL
GROUP BY year_month, brand_affinity_category_name"""
SCREENS_FOR_BRAND_SQL = with_sites(f"""
SELECT brand_affinity_category_name, code, code || ' - ' || coalesce(display_name, '') AS site_label, avg_index,
  rank() OVER (PARTITION BY brand_affinity_category_name ORDER BY avg_index DESC) AS rank, avg_daily_population
FROM (SELECT brand_affinity_category_name, code, avg(brand_affinity_index) AS avg_index FROM ({CLEAN_AFFINITY_BODY}) a
      WHERE is_default = 1 AND brand_affinity_category_name IS NOT NULL AND brand_affinity_index IS NOT NULL GROUP BY ALL) i
JOIN site_master ON site_id = code
LEFT JOIN (SELECT code, avg(p) AS avg_daily_population FROM (
  SELECT code, date, sum(extrapolated_users_2) AS p FROM clean_footfall WHERE {DAILY} AND date IS NOT NULL GROUP BY ALL) d GROUP BY code) p
USING (code)""")
