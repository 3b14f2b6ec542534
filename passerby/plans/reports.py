"""Report queries: site, network and campaign views of the audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passerby import schemas as S
from passerby.operators import footfall_measures as M
from passerby.operators import reports as R
from passerby.operators import sites as site_ops
from passerby.operators import weighting as W
from passerby.operators.selection import Selection
from passerby.plans import affinity as affinity_plans
from passerby.plans.affinity import AFFINITY_INDEX_SQL, CLEAN_AFFINITY_BODY
from passerby.plans.demographics import CLASS_PROFILE_SQL
from passerby.plans.footfall import SEGMENT_AUDIENCE_SQL
from passerby.plans.sql_parts import DAILY, HOURLY, site_key_sql, with_sites
from passerby.plans.tables import AudienceTables


def build_site_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site dimension from both site lists, the screen inventory and campaign counts."""
    return AudienceTables(spark, data_dir).sites


def site_label_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites with no campaign row and campaign ids with no site."""
    t = AudienceTables(spark, data_dir)
    return site_ops.site_label_mismatches(*t.site_lists, t.campaigns)


def site_build_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of the site build: stacking, ids, matches, fan-out and flag counts."""
    t = AudienceTables(spark, data_dir)
    return site_ops.site_build_audit(*t.site_lists, t.inventory, t.campaigns)


def viewshed_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 64-segment circular viewshed ring per site with coordinates and viewing radius."""
    return R.viewshed_polygons(AudienceTables(spark, data_dir).sites)


def site_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly population per listed-site coordinate pair."""
    t = AudienceTables(spark, data_dir)
    return R.site_map_points(t.footfall_hours, t.listed_codes, t.sites)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values offered by the report slicers: sites, networks, months and hours."""
    t = AudienceTables(spark, data_dir)
    return R.filter_options(t.footfall_rows, t.site_rows)


def labelled_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement group, short travel mode and site label per footfall row."""
    t = AudienceTables(spark, data_dir)
    return R.labelled_footfall(t.footfall, t.site_rows)


# One network's sites, June to August 2025, the 7-9h daypart, pedestrians, all visitors.
SUMMER_MORNING_PEDESTRIANS = Selection(networks=("Vista Transit",), date_from="2025-06-01", date_to="2025-09-01",
                                       hours=(7, 8, 9), movement_groups=("Pedestrians",), visitations=("All",))


def selected_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footfall under one report selection: Vista Transit sites, summer 2025, 7-9h, pedestrians."""
    t = AudienceTables(spark, data_dir)
    return R.selected_footfall(t.footfall_between("2025-06-01", "2025-08-31"), t.site_rows, SUMMER_MORNING_PEDESTRIANS)


def labelled_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned affinity rows with short category labels for charts."""
    return R.labelled_affinity(AudienceTables(spark, data_dir).affinity)


def exposure_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend line of OTS against PaS through the exposure scatter points."""
    return R.exposure_trend_line(R.exposure_scatter(AudienceTables(spark, data_dir).footfall_hours))


def network_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly scorecard per network: whole-day KPIs, screens and exposure ratio."""
    t = AudienceTables(spark, data_dir)
    return R.network_monthly_report(t.footfall_hours, t.site_rows)


def selection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header per network: site count and the period of its valid footfall."""
    t = AudienceTables(spark, data_dir)
    return R.selection_summary(t.footfall_dates, t.listed_codes, t.site_rows)


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign overview cards per network: KPIs, average per day and header."""
    t = AudienceTables(spark, data_dir)
    return R.campaign_summary(t.footfall_hours, t.listed_codes, t.site_rows, t.footfall_dates)


def pre_post_campaign_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each network's daily audience before, during and after an Oct-Dec 2025 flight."""
    t = AudienceTables(spark, data_dir)
    return R.pre_post_campaign_comparison(t.footfall_between("2025-07-01", "2026-03-31"), t.listed_codes, t.site_rows)


def audience_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-day KPIs and hourly sums per date over listed sites."""
    t = AudienceTables(spark, data_dir)
    return R.audience_trend(t.footfall_hours, t.listed_codes)


def site_kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs per site label with a re-evaluated grand total row."""
    t = AudienceTables(spark, data_dir)
    return R.site_kpi_table(t.footfall_hours, t.listed_codes, t.site_rows)


def exposure_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed site: PaS, OTS, ratio and rank beside the network quartiles."""
    t = AudienceTables(spark, data_dir)
    ratios = M.exposure_ratio(t.footfall_hours, t.listed_codes)
    return R.exposure_by_site(ratios, M.exposure_quartiles(ratios))


def exposure_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """PaS against OTS per site and ratio band, for the exposure chart."""
    return R.exposure_scatter(AudienceTables(spark, data_dir).footfall_hours)


def calendar_dimension(spark: SparkSession, data_dir: str, first: str = "2025-01-01",
                       last: str = "2026-12-31") -> DataFrame:
    """Date dimension covering the reporting years and every footfall date."""
    return calendar_of(AudienceTables(spark, data_dir), first, last)


def calendar_of(t: AudienceTables, first: str = "2025-01-01", last: str = "2026-12-31") -> DataFrame:
    bounds = t.footfall_dates.agg(F.least(F.min("date"), F.lit(first).cast("date")).alias("lo"),
                                  F.greatest(F.max("date"), F.lit(last).cast("date")).alias("hi"))
    bounds = bounds.select(F.coalesce("lo", F.lit(first).cast("date")).alias("lo"),
                           F.coalesce("hi", F.lit(last).cast("date")).alias("hi"))
    dates = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return R.calendar_dimension(dates)


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitation mix, travel mix, social grade profile and affinity ranking in one table."""
    t = AudienceTables(spark, data_dir)
    seg = M.segment_audience(t.footfall_hours)
    mixes = seg.select(F.when(F.col("axis") == "visitation", F.lit("visitation_mix"))
                       .otherwise(F.lit("travel_mix")).alias("chart"),
                       F.col("segment").alias("member"), F.col("population").alias("value"), "share")
    cls = W.class_profile(W.weighted_class(t.class_profiles, t.footfall_hours, t.listed_codes))
    grade = cls.filter(F.col("breakdown") == "Social Grade").select(
        F.lit("social_grade").alias("chart"), F.col("source_column").alias("member"),
        F.col("audience").alias("value"), F.col("class_pct").alias("share"))
    aff = affinity_plans.affinity_ranking(t.affinity).select(
        F.lit("affinity").alias("chart"), F.col("brand_affinity_category_name").alias("member"),
        F.col("avg_index").alias("value"), F.lit(None).cast("double").alias("share"))
    return mixes.unionByName(grade).unionByName(aff)


# ----------------------------------------------------------------------------- reference SQL

BUILD_SITE_MASTER_SQL = with_sites("SELECT * FROM site_master")

SITE_LABEL_MISMATCHES_SQL = with_sites("""
SELECT 'site_without_label' AS kind, code AS id FROM valid_codes
WHERE code NOT IN (SELECT site_id FROM campaigns)
UNION ALL
SELECT 'label_without_site', site_id FROM campaigns WHERE site_id NOT IN (SELECT code FROM valid_codes)""")

NETWORK_MONTHLY_REPORT_SQL = with_sites(f"""
SELECT s.network, f.year_month, sum(extrapolated_users_2) AS total_population,
  sum(extrapolated_number_of_users) AS pas, sum(extrapolated_number_of_eye_contacts) AS ots,
  count(DISTINCT f.code) AS screens,
  CASE WHEN sum(extrapolated_number_of_users) <> 0
       THEN sum(extrapolated_number_of_eye_contacts) / sum(extrapolated_number_of_users) END AS exposure_ratio
FROM clean_footfall f JOIN site_master s ON f.code = s.site_id
WHERE {DAILY} AND f.year_month IS NOT NULL AND s.network IS NOT NULL
GROUP BY s.network, f.year_month""")

AUDIENCE_TREND_SQL = with_sites(f"""
SELECT date,
  sum(CASE WHEN {DAILY} THEN extrapolated_users_2 END) AS daily_total_population,
  sum(CASE WHEN {DAILY} THEN extrapolated_number_of_users END) AS daily_pas,
  sum(CASE WHEN {DAILY} THEN extrapolated_number_of_eye_contacts END) AS daily_ots,
  sum(CASE WHEN {HOURLY} THEN extrapolated_users_2 END) AS hourly_total_population,
  sum(CASE WHEN {HOURLY} THEN extrapolated_number_of_users END) AS hourly_pas,
  sum(CASE WHEN {HOURLY} THEN extrapolated_number_of_eye_contacts END) AS hourly_ots
FROM footfall_valid WHERE has_valid_site AND date IS NOT NULL AND (({DAILY}) OR ({HOURLY}))
GROUP BY date""")

SITE_KPI_TABLE_SQL = with_sites(f"""
, per_code AS (SELECT code, sum(extrapolated_users_2) AS total_population,
    sum(extrapolated_number_of_users) AS pas, sum(extrapolated_number_of_eye_contacts) AS ots
  FROM footfall_valid WHERE {DAILY} AND has_valid_site GROUP BY code)
SELECT code, site_label, total_population, pas, ots,
  CASE WHEN pas <> 0 THEN ots / pas END AS exposure_ratio
FROM (SELECT p.code, p.code || ' - ' || coalesce(s.display_name, '') AS site_label, total_population, pas, ots
      FROM per_code p LEFT JOIN site_master s ON p.code = s.site_id
      UNION ALL
      SELECT NULL, NULL, sum(total_population), sum(pas), sum(ots) FROM per_code) u""")

PRE_POST_CAMPAIGN_COMPARISON_SQL = with_sites(f"""
, rows AS (SELECT s.network, f.date, extrapolated_users_2, extrapolated_number_of_users,
    extrapolated_number_of_eye_contacts,
    CASE WHEN f.date BETWEEN DATE '2025-07-01' AND DATE '2025-09-30' THEN 'pre'
         WHEN f.date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' THEN 'during'
         WHEN f.date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' THEN 'post' END AS period
  FROM footfall_valid f JOIN site_master s ON f.code = s.site_id
  WHERE {DAILY} AND f.has_valid_site AND s.network IS NOT NULL)
SELECT network, period, sum(extrapolated_users_2) AS total_population, sum(extrapolated_number_of_users) AS pas,
  sum(extrapolated_number_of_eye_contacts) AS ots, count(DISTINCT date) AS days,
  sum(extrapolated_users_2) / count(DISTINCT date) AS avg_daily_population
FROM rows WHERE period IS NOT NULL GROUP BY network, period""")

EXPOSURE_SCATTER_SQL = with_sites(f"""
SELECT code, band, pas, ots FROM (
  SELECT code,
    CASE WHEN extrapolated_number_of_users IS NULL OR extrapolated_number_of_users = 0 THEN '0 - No data'
         WHEN extrapolated_number_of_eye_contacts IS NULL OR extrapolated_number_of_eye_contacts = 0
           THEN '5 - OTS=0 (anomaly)'
         WHEN extrapolated_number_of_eye_contacts / extrapolated_number_of_users < 0.23 THEN '4 - Bottom 25%'
         WHEN extrapolated_number_of_eye_contacts / extrapolated_number_of_users < 0.40 THEN '3 - Below median'
         WHEN extrapolated_number_of_eye_contacts / extrapolated_number_of_users < 0.56 THEN '2 - Above median'
         ELSE '1 - Top 25%' END AS band,
    sum(extrapolated_number_of_users) AS pas, sum(extrapolated_number_of_eye_contacts) AS ots
  FROM clean_footfall WHERE {DAILY} GROUP BY ALL) a
WHERE pas > 0 AND ots > 0""")

LABELLED_FOOTFALL_SQL = with_sites("""
SELECT f.source_file, f.line_no,
  CASE WHEN f.movement_modality IN ('All', 'Pedestrians') THEN f.movement_modality ELSE 'Non_Pedestrians' END
    AS movement_group,
  CASE f.movement_modality WHEN 'Car_City' THEN 'Car (city)' WHEN 'Car_Highway' THEN 'Car (highway)'
    ELSE f.movement_modality END AS travel_mode_short,
  CASE WHEN s.site_id IS NOT NULL THEN f.code || ' - ' || coalesce(s.display_name, '') END AS site_label
FROM clean_footfall f LEFT JOIN site_master s ON f.code = s.site_id""")

FILTER_OPTIONS_SQL = with_sites("""
SELECT DISTINCT * FROM (
  SELECT 'site' AS dimension, site_id AS value FROM site_master WHERE site_id IS NOT NULL
  UNION ALL SELECT 'network', network FROM site_master WHERE length(trim(network)) > 0
  UNION ALL SELECT 'month', year_month FROM clean_footfall WHERE year_month IS NOT NULL
  UNION ALL SELECT 'hour', printf('%02d:00', hour) FROM clean_footfall WHERE hour BETWEEN 0 AND 23) o""")

SITE_MAP_POINTS_SQL = with_sites(f"""
SELECT s.longitude_vendor AS longitude, s.latitude_vendor AS latitude,
  sum(CASE WHEN {HOURLY} THEN f.extrapolated_users_2 END) AS hourly_population, count(DISTINCT f.code) AS sites
FROM footfall_valid f JOIN site_master s ON f.code = s.site_id
WHERE f.has_valid_site AND s.latitude_vendor IS NOT NULL AND s.longitude_vendor IS NOT NULL
GROUP BY 1, 2""")

_SELECTIONS = """selections AS (
  SELECT network, site_id FROM site_master WHERE network IS NOT NULL
  UNION ALL SELECT NULL, site_id FROM site_master),
spans AS (SELECT code, min(date) AS first_date, max(date) AS last_date FROM footfall_valid
          WHERE has_valid_site AND date IS NOT NULL GROUP BY code),
headers AS (
  SELECT s.network, count(DISTINCT s.site_id) + max(CASE WHEN s.site_id IS NULL THEN 1 ELSE 0 END) AS sites,
    min(p.first_date) AS first_date, max(p.last_date) AS last_date
  FROM selections s LEFT JOIN spans p ON s.site_id = p.code GROUP BY s.network),
titled AS (
  SELECT network, CAST(sites AS BIGINT) AS sites, first_date, last_date,
    CAST(sites AS VARCHAR) || CASE WHEN sites = 1 THEN ' site' ELSE ' sites' END || ' · ' ||
    CASE WHEN first_date IS NULL THEN 'No period'
         WHEN first_date = last_date THEN strftime(first_date, '%-d %b %Y')
         WHEN year(first_date) = year(last_date)
           THEN strftime(first_date, '%-d %b') || ' – ' || strftime(last_date, '%-d %b %Y')
         ELSE strftime(first_date, '%-d %b %Y') || ' – ' || strftime(last_date, '%-d %b %Y') END AS header_title
  FROM headers)"""

SELECTION_SUMMARY_SQL = with_sites(f", {_SELECTIONS}\nSELECT * FROM titled")

CAMPAIGN_SUMMARY_SQL = with_sites(f""", {_SELECTIONS},
per_day AS (
  SELECT s.network, f.date, sum(extrapolated_users_2) AS tp, sum(extrapolated_number_of_users) AS p,
    sum(extrapolated_number_of_eye_contacts) AS o
  FROM footfall_valid f JOIN selections s ON f.code = s.site_id
  WHERE {DAILY} AND f.has_valid_site GROUP BY s.network, f.date),
totals AS (
  SELECT network, sum(tp) AS total_population, sum(p) AS pas, sum(o) AS ots,
    avg(CASE WHEN date IS NOT NULL THEN tp END) AS avg_daily_total_population,
    avg(CASE WHEN date IS NOT NULL THEN p END) AS avg_daily_pas,
    avg(CASE WHEN date IS NOT NULL THEN o END) AS avg_daily_ots
  FROM per_day GROUP BY network)
SELECT t.network, total_population, pas, ots, avg_daily_total_population, avg_daily_pas, avg_daily_ots,
  header_title
FROM titled t LEFT JOIN totals x ON t.network IS NOT DISTINCT FROM x.network""")

EXPOSURE_BY_SITE_SQL = with_sites(f"""
, e AS (SELECT code, sum(extrapolated_number_of_users) AS pas, sum(extrapolated_number_of_eye_contacts) AS ots
        FROM footfall_valid WHERE {DAILY} AND has_valid_site GROUP BY code),
r AS (SELECT *, CASE WHEN pas <> 0 THEN ots / pas END AS exposure_ratio FROM e),
q AS (SELECT quantile_cont(exposure_ratio, 0.25) AS p25, quantile_cont(exposure_ratio, 0.5) AS p50,
        quantile_cont(exposure_ratio, 0.75) AS p75 FROM r WHERE exposure_ratio IS NOT NULL)
SELECT code, pas, ots, exposure_ratio,
  CAST(CASE WHEN exposure_ratio IS NOT NULL
       THEN 1 + (SELECT count(*) FROM r r2 WHERE r2.exposure_ratio > r.exposure_ratio) END AS INTEGER) AS ratio_rank,
  q.p25 AS p25_exposure, q.p50 AS median_exposure, q.p75 AS p75_exposure
FROM r, q""")

SELECTED_FOOTFALL_SQL = with_sites("""
SELECT f.source_file, f.line_no, f.code, f.date, f.hour,
  CASE WHEN f.movement_modality IN ('All', 'Pedestrians') THEN f.movement_modality ELSE 'Non_Pedestrians' END
    AS movement_group, f.visitation_modality
FROM clean_footfall f
WHERE f.code IN (SELECT site_id FROM site_master WHERE network = 'Vista Transit')
  AND f.date >= DATE '2025-06-01' AND f.date < DATE '2025-09-01' AND f.hour IN (7, 8, 9)
  AND f.movement_modality = 'Pedestrians' AND f.visitation_modality = 'All'""")

CALENDAR_DIMENSION_SQL = with_sites("""
, bounds AS (SELECT least(coalesce(min(date), DATE '2025-01-01'), DATE '2025-01-01') AS lo,
                    greatest(coalesce(max(date), DATE '2026-12-31'), DATE '2026-12-31') AS hi FROM clean_footfall),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month_no,
  strftime(date, '%B') AS month_name, strftime(date, '%Y-%m') AS year_month, strftime(date, '%m - %Y') AS month_year,
  CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) AS INTEGER) AS weekday_no,
  strftime(date, '%A') AS weekday_name, CASE WHEN isodow(date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
  CAST(floor((dayofyear(date) - 1 + isodow(date_trunc('year', date)) - 1) / 7) + 1 AS INTEGER) AS week_of_year,
  CAST(date - (isodow(date) - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
  CAST(quarter(date) AS INTEGER) AS quarter_no, 'Qtr ' || quarter(date) AS quarter
FROM days""")

AUDIENCE_SEGMENTS_SQL = f"""
SELECT CASE WHEN axis = 'visitation' THEN 'visitation_mix' ELSE 'travel_mix' END AS chart, segment AS member,
  population AS value, share FROM ({SEGMENT_AUDIENCE_SQL}) s
UNION ALL
SELECT 'social_grade', source_column, audience, class_pct FROM ({CLASS_PROFILE_SQL}) c WHERE breakdown = 'Social Grade'
UNION ALL
SELECT 'affinity', brand_affinity_category_name, avg_index, CAST(NULL AS DOUBLE) FROM ({AFFINITY_INDEX_SQL}) a"""

_FLAG_CHECKS = ",\n  ".join(
    f"count(*) FILTER (WHERE {f} = {v}) AS {f}_{v}" if v != "null" else f"count(*) FILTER (WHERE {f} IS NULL) AS {f}_null"
    for f in ["prooh", "on_trade", "alcohol_app", "partner_approved", "is_active"] for v in ["1", "0", "null"])
SITE_BUILD_AUDIT_SQL = with_sites(f"""
, inv_counts AS (SELECT {site_key_sql("custom_id")} AS site_id, count(*) AS n FROM screen_inventory
                 WHERE {site_key_sql("custom_id")} IS NOT NULL GROUP BY 1),
stats AS (
  SELECT (SELECT count(*) FROM stacked) AS stacked_rows,
    (SELECT count(*) FROM stacked WHERE is_active = 1) AS active_rows,
    (SELECT count(*) FROM stacked WHERE is_active = 0) AS inactive_rows,
    (SELECT count(*) FROM stacked WHERE site_id IS NULL) AS null_ids,
    (SELECT count(*) FROM (SELECT site_id FROM stacked WHERE site_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d)
      AS duplicate_ids,
    count(*) AS sites, count(i.n) AS vendor_matched, coalesce(sum(i.n - 1), 0) AS vendor_fanout,
    count(*) FILTER (WHERE s.site_id IN (SELECT site_id FROM campaigns)) AS label_matched,
    {_FLAG_CHECKS}
  FROM site_master s LEFT JOIN inv_counts i ON s.site_id = i.site_id)
SELECT "check", CAST(value AS BIGINT) AS value FROM (UNPIVOT stats ON COLUMNS(*) INTO NAME "check" VALUE value) u""")


LABELLED_AFFINITY_SQL = f"""
SELECT *, trim(regexp_extract(brand_affinity_category_name, '^[^{S.BRAND_CATEGORY_BREAK}]*')) AS category_short FROM ({CLEAN_AFFINITY_BODY}) a"""

EXPOSURE_TREND_LINE_SQL = f"""
SELECT count(*) AS points, regr_slope(ots, pas) AS slope, regr_intercept(ots, pas) AS intercept,
  regr_r2(ots, pas) AS r2
FROM ({EXPOSURE_SCATTER_SQL}) p"""
