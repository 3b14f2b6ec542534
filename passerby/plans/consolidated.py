"""Queries over the consolidated footfall: current figures, their revisions, growth and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passerby import schemas as S
from passerby.functions import columns as C
from passerby.operators import consolidation as K
from passerby.plans.sql_parts import DAILY, with_footfall, with_sites
from passerby.plans.tables import AudienceTables


def consolidated_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per footfall cell, the newest report winning."""
    t = AudienceTables(spark, data_dir)
    return K.consolidated_footfall(t.footfall_hours, K.delivery_order(t.footfall_raw))


def delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How later deliveries added to or restated each month's whole-day population."""
    t = AudienceTables(spark, data_dir)
    return K.delivery_revisions(t.footfall_hours, K.delivery_order(t.footfall_raw))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of each network's daily audience over sites measured in both years."""
    t = AudienceTables(spark, data_dir)
    daily = K.consolidated_footfall(t.footfall_hours.where(C.is_daily()), K.delivery_order(t.footfall_raw))
    return K.like_for_like_growth(daily, t.site_rows)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of dates on which an active site delivered no whole-day figure."""
    t = AudienceTables(spark, data_dir)
    return K.reporting_gaps(t.footfall_hours, t.site_rows)


# ----------------------------------------------------------------------------- reference SQL

_METRICS = ", ".join(S.FOOTFALL_METRICS)
_PERIODS = """periods AS (
  SELECT source_file,
    (SELECT year FROM footfall_raw y WHERE y.source_file = r.source_file AND year IS NOT NULL GROUP BY year ORDER BY count(*) DESC, year LIMIT 1) AS period_year,
    (SELECT month FROM footfall_raw m WHERE m.source_file = r.source_file AND month IS NOT NULL GROUP BY month ORDER BY count(*) DESC, month LIMIT 1) AS period_month,
    coalesce(TRY_CAST(regexp_extract(source_file, ' \\((\\d+)\\)\\.csv$', 1) AS INTEGER), 0) AS copy_no
  FROM (SELECT DISTINCT source_file FROM footfall_raw) r),
reports AS (
  SELECT f.*, p.period_year, p.period_month, p.copy_no FROM clean_footfall f JOIN periods p USING (source_file)
  WHERE code IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL AND radius IS NOT NULL
    AND movement_modality IS NOT NULL AND visitation_modality IS NOT NULL)"""
_CELL = ", ".join(K.CELL)
_CONSOLIDATED = f"""{_PERIODS},
consolidated AS (
  SELECT * EXCLUDE (period_year, period_month, copy_no, place, variants), variants > 1 AS restated FROM (
    SELECT r.*, count(*) OVER (PARTITION BY {_CELL}) AS reports,
      row_number() OVER (PARTITION BY {_CELL} ORDER BY period_year DESC NULLS LAST, period_month DESC NULLS LAST,
        copy_no DESC, source_file DESC, line_no DESC) AS place, v.variants
    FROM reports r JOIN (SELECT {_CELL}, count(DISTINCT ({_METRICS})) AS variants FROM reports GROUP BY ALL) v USING ({_CELL})) x
  WHERE place = 1)"""

CONSOLIDATED_FOOTFALL_SQL = with_footfall(
    f"SELECT {_CELL}, is_grand_total, {_METRICS}, source_file, line_no, year_month, reports, restated FROM consolidated", _CONSOLIDATED)

LIKE_FOR_LIKE_GROWTH_SQL = with_sites(f"""
SELECT s.network, strftime(n.month, '%Y-%m') AS year_month, count(*) AS comparable_sites, sum(n.level) AS population,
  sum(a.level) AS population_year_ago, CASE WHEN sum(a.level) <> 0 THEN sum(n.level) / sum(a.level) END AS growth_ratio
FROM levels n JOIN levels a ON n.code = a.code AND n.month = a.month + INTERVAL 1 YEAR
JOIN site_master s ON s.site_id = n.code WHERE s.network IS NOT NULL GROUP BY s.network, n.month""", f"""{_CONSOLIDATED},
levels AS (
  SELECT code, date_trunc('month', date) AS month, avg(population) AS level FROM (
    SELECT code, date, sum(extrapolated_users_2) AS population FROM consolidated
    WHERE {DAILY} AND extrapolated_users_2 IS NOT NULL GROUP BY code, date) d GROUP BY ALL)""")

REPORTING_GAPS_SQL = with_sites(f"""
SELECT site_id, min(date) AS gap_start, max(date) AS gap_end, count(*) AS days, max(date) = (SELECT b FROM span) AS ongoing
FROM numbered GROUP BY site_id, run""", f"""active AS (SELECT site_id FROM site_master WHERE is_active = 1 AND site_id IS NOT NULL),
reported AS (SELECT DISTINCT code, date FROM clean_footfall WHERE {DAILY} AND extrapolated_users_2 IS NOT NULL
  AND date IS NOT NULL AND code IN (SELECT site_id FROM active)),
span AS (SELECT min(date) AS a, max(date) AS b FROM reported),
silent AS (
  SELECT site_id, CAST(d AS DATE) AS date FROM active, (SELECT unnest(generate_series(a, b, INTERVAL 1 DAY)) AS d FROM span) s
  WHERE (site_id, CAST(d AS DATE)) NOT IN (SELECT (code, date) FROM reported)),
numbered AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY site_id ORDER BY date) AS INTEGER) AS run FROM silent)""")

DELIVERY_REVISIONS_SQL = with_footfall(f"""
SELECT t.year_month, t.period_year AS delivery_year, t.period_month AS delivery_month, t.cells, t.population,
  (SELECT count(*) FROM states n WHERE n.year_month = t.year_month AND n.period = t.period AND NOT EXISTS (
    SELECT 1 FROM states o WHERE o.year_month = t.year_month AND o.period = t.before AND o.code = n.code AND o.date = n.date AND o.radius = n.radius)) AS added_cells,
  (SELECT count(*) FROM states n JOIN states o USING (year_month, code, date, radius) WHERE year_month = t.year_month
    AND n.period = t.period AND o.period = t.before AND n.population IS DISTINCT FROM o.population) AS restated_cells,
  (SELECT p.population FROM totals p WHERE p.year_month = t.year_month AND p.period = t.before) AS previous_population
FROM totals t""", f"""{_PERIODS},
daily AS (SELECT *, coalesce(period_year, 0) * 100 + coalesce(period_month, 0) AS period FROM reports WHERE {DAILY}),
steps AS (SELECT DISTINCT year_month, period, period_year, period_month FROM daily),
states AS (
  SELECT s.year_month, s.period, s.period_year, s.period_month, d.code, d.date, d.radius, d.extrapolated_users_2 AS population
  FROM steps s JOIN daily d ON d.year_month = s.year_month AND d.period <= s.period
  QUALIFY row_number() OVER (PARTITION BY s.year_month, s.period, d.code, d.date, d.radius
    ORDER BY d.period DESC, d.copy_no DESC, d.source_file DESC, d.line_no DESC) = 1),
totals AS (SELECT *, lag(period) OVER (PARTITION BY year_month ORDER BY period) AS before FROM (
  SELECT year_month, period, period_year, period_month, count(*) AS cells, sum(population) AS population FROM states GROUP BY ALL) s)""")
