"""Delivery queries: feed discovery, the file manifest and the de-duplicated footfall view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passerby.operators import deliveries as D
from passerby.plans.sql_parts import FOOTFALL_CTES
from passerby.plans.tables import AudienceTables


def _raw(t: AudienceTables) -> dict[str, DataFrame]:
    return {"footfall": t.footfall_raw, "demographics": t.demographics_raw, "affinity": t.affinity_raw}


def discover_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered ``.csv`` files that belong to each feed by its file-name rule."""
    return D.discover_deliveries(_raw(AudienceTables(spark, data_dir)))


def delivery_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: period from its own rows, canonical name and status."""
    return D.delivery_manifest(_raw(AudienceTables(spark, data_dir)))


def current_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned footfall of one delivered file per canonical period, so copies do not double audiences."""
    t = AudienceTables(spark, data_dir)
    manifest = D.delivery_manifest({"footfall": t.footfall_raw})
    return t.footfall.join(D.current_files(manifest), "source_file", "left_semi").select(*t.footfall.columns)


def current_footfall_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footfall files left out of the current view, with the reason."""
    t = AudienceTables(spark, data_dir)
    return D.excluded_files(D.delivery_manifest({"footfall": t.footfall_raw}))


DISCOVER_DELIVERIES_SQL = """
WITH files AS (
  SELECT source_file, sum(n) AS rows FROM (
    SELECT source_file, count(*) AS n FROM footfall_raw GROUP BY 1
    UNION ALL SELECT source_file, count(*) FROM demographics_raw GROUP BY 1
    UNION ALL SELECT source_file, count(*) FROM affinity_raw GROUP BY 1) u
  GROUP BY 1 HAVING lower(source_file) LIKE '%.csv')
SELECT source_file, 'footfall' AS feed, CAST(rows AS BIGINT) AS rows FROM files
WHERE contains(lower(source_file), 'footfall')
UNION ALL SELECT source_file, 'demographics', CAST(rows AS BIGINT) FROM files
WHERE contains(lower(source_file), 'demograph')
UNION ALL SELECT source_file, 'affinity', CAST(rows AS BIGINT) FROM files
WHERE contains(replace(replace(lower(source_file), '_', ''), ' ', ''), 'brandaffinity')"""



def _modal_sql(col: str, table: str) -> str:
    return f"""SELECT source_file, {col} FROM (
      SELECT source_file, {col}, row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, {col}) AS rn
      FROM {table} WHERE {col} IS NOT NULL GROUP BY source_file, {col}) m WHERE rn = 1"""


def _manifest_feed_sql(feed: str, table: str, word: str) -> str:
    return f"""SELECT '{feed}' AS feed, f.source_file, CAST(y.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month,
      f.rows, '{word}' AS word FROM (SELECT source_file, count(*) AS rows FROM {table} GROUP BY 1) f
      LEFT JOIN ({_modal_sql('year', table)}) y USING (source_file)
      LEFT JOIN ({_modal_sql('month', table)}) m USING (source_file)"""


_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"
MANIFEST_CTE = f"""files AS ({_manifest_feed_sql('footfall', 'footfall_raw', 'Footfall')}
  UNION ALL {_manifest_feed_sql('demographics', 'demographics_raw', 'Demographics')}
  UNION ALL {_manifest_feed_sql('affinity', 'affinity_raw', 'BrandAffinity')}),
networks AS (SELECT *, CASE WHEN regexp_matches(source_file, 'Vista[0-9]+') THEN regexp_extract(source_file, 'Vista[0-9]+')
    ELSE regexp_replace(source_file, '{D.NOT_NETWORK_PATTERN}', '', 'g') END AS network FROM files),
named AS (SELECT *, CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12
    THEN printf('%04d_%02d_%s_', year, month, {_MONTHS}[month]) || CASE WHEN network <> '' THEN network || '_' ELSE '' END
      || word || '.csv' END AS canonical_name,
  regexp_matches(source_file, '^[0-9]{{4}}_[0-9]{{2}}_[A-Za-z]{{3}}_') AS standard FROM networks),
flagged AS (SELECT n.*, EXISTS (SELECT 1 FROM files o WHERE o.feed = n.feed AND o.source_file = n.canonical_name)
              AS taken FROM named n),
manifest AS (SELECT feed, source_file, year, month, canonical_name,
  CASE WHEN standard THEN 'standard' WHEN canonical_name IS NULL THEN 'unreadable' WHEN taken THEN 'duplicate'
       WHEN row_number() OVER (PARTITION BY feed, canonical_name, (NOT standard AND canonical_name IS NOT NULL
            AND NOT taken) ORDER BY source_file) = 1 THEN 'planned' ELSE 'duplicate' END AS status,
  CAST(rows AS BIGINT) AS rows FROM flagged)"""

DELIVERY_MANIFEST_SQL = f"WITH {MANIFEST_CTE}\nSELECT * FROM manifest"

CURRENT_FOOTFALL_SQL = f"""WITH {FOOTFALL_CTES}, {MANIFEST_CTE},
chosen AS (SELECT source_file FROM (
  SELECT source_file, row_number() OVER (PARTITION BY canonical_name
    ORDER BY (source_file = canonical_name) DESC, rows DESC, source_file) AS pick
  FROM manifest WHERE feed = 'footfall' AND status <> 'unreadable') c WHERE pick = 1)
SELECT * FROM clean_footfall WHERE source_file IN (SELECT source_file FROM chosen)"""
