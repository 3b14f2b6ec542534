"""Footfall queries: headline KPIs, exposure, counts and methodology checks.

Each function takes a session and a folder of raw tables and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same result in DuckDB SQL over
the raw tables and serve as reference checks in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passerby.operators import footfall_measures as M
from passerby.plans.sql_parts import DAILY, HOURLY, with_footfall, with_sites
from passerby.plans.tables import AudienceTables


def clean_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered footfall row as the typed cube (empty rows dropped)."""
    return AudienceTables(spark, data_dir).footfall


CLEAN_FOOTFALL_SQL = with_footfall("SELECT * FROM clean_footfall")


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total population, PaS and OTS per listed site and month from whole-day totals."""
    t = AudienceTables(spark, data_dir)
    return M.daily_kpis(t.footfall_hours, t.listed_codes)


DAILY_KPIS_SQL = with_footfall(f"""
SELECT code, year_month, sum(extrapolated_users_2) AS total_population,
  sum(extrapolated_number_of_users) AS pas, sum(extrapolated_number_of_eye_contacts) AS ots
FROM footfall_valid WHERE {DAILY} AND has_valid_site AND year_month IS NOT NULL
GROUP BY code, year_month""")


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three KPIs summed over hourly grand-total rows: exposures, per site and month."""
    t = AudienceTables(spark, data_dir)
    return M.hourly_kpis(t.footfall_hours, t.listed_codes)


HOURLY_KPIS_SQL = with_footfall(f"""
SELECT code, year_month, sum(extrapolated_users_2) AS total_population,
  sum(extrapolated_number_of_users) AS pas, sum(extrapolated_number_of_eye_contacts) AS ots
FROM footfall_valid WHERE {HOURLY} AND has_valid_site AND year_month IS NOT NULL
GROUP BY code, year_month""")


def kpi_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed site, hourly sums over the whole-day figure for each KPI."""
    t = AudienceTables(spark, data_dir)
    return M.kpi_inflation(t.footfall_hours, t.listed_codes)


def _ratio_sql(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) <> 0 THEN ({num}) / ({den}) END)"


KPI_INFLATION_SQL = with_footfall(f"""
SELECT code,
  {_ratio_sql(f"sum(CASE WHEN {HOURLY} THEN extrapolated_users_2 END)", f"sum(CASE WHEN {DAILY} THEN extrapolated_users_2 END)")} AS total_population_inflation,
  {_ratio_sql(f"sum(CASE WHEN {HOURLY} THEN extrapolated_number_of_users END)", f"sum(CASE WHEN {DAILY} THEN extrapolated_number_of_users END)")} AS pas_inflation,
  {_ratio_sql(f"sum(CASE WHEN {HOURLY} THEN extrapolated_number_of_eye_contacts END)", f"sum(CASE WHEN {DAILY} THEN extrapolated_number_of_eye_contacts END)")} AS ots_inflation
FROM footfall_valid WHERE has_valid_site AND (({DAILY}) OR ({HOURLY}))
GROUP BY code""")


def kpis_by_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-day KPIs per travel mode and month (segments overlap, all codes)."""
    t = AudienceTables(spark, data_dir)
    return M.kpis_by_segment(t.footfall_hours, "movement_modality")


KPIS_BY_MOVEMENT_SQL = with_footfall("""
SELECT movement_modality, year_month, sum(extrapolated_users_2) AS total_population,
  sum(extrapolated_number_of_users) AS pas, sum(extrapolated_number_of_eye_contacts) AS ots
FROM clean_footfall WHERE hour = 25 AND visitation_modality = 'All' AND is_grand_total = 0
  AND year_month IS NOT NULL
GROUP BY movement_modality, year_month""")


def kpis_by_visitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-day KPIs per visitor type and month (segments overlap, all codes)."""
    t = AudienceTables(spark, data_dir)
    return M.kpis_by_segment(t.footfall_hours, "visitation_modality")


KPIS_BY_VISITATION_SQL = with_footfall("""
SELECT visitation_modality, year_month, sum(extrapolated_users_2) AS total_population,
  sum(extrapolated_number_of_users) AS pas, sum(extrapolated_number_of_eye_contacts) AS ots
FROM clean_footfall WHERE hour = 25 AND movement_modality = 'All' AND is_grand_total = 0
  AND year_month IS NOT NULL
GROUP BY visitation_modality, year_month""")


def average_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per date of whole-day KPIs and of hourly sums, per listed site."""
    t = AudienceTables(spark, data_dir)
    return M.average_per_day(t.footfall_hours, t.listed_codes)


AVERAGE_PER_DAY_SQL = with_footfall(f"""
SELECT code,
  avg(d_tp) AS avg_daily_total_population, avg(d_pas) AS avg_daily_pas, avg(d_ots) AS avg_daily_ots,
  avg(h_tp) AS avg_hourly_total_population, avg(h_pas) AS avg_hourly_pas, avg(h_ots) AS avg_hourly_ots
FROM (
  SELECT code, date,
    sum(CASE WHEN {DAILY} THEN extrapolated_users_2 END) AS d_tp,
    sum(CASE WHEN {DAILY} THEN extrapolated_number_of_users END) AS d_pas,
    sum(CASE WHEN {DAILY} THEN extrapolated_number_of_eye_contacts END) AS d_ots,
    sum(CASE WHEN {HOURLY} THEN extrapolated_users_2 END) AS h_tp,
    sum(CASE WHEN {HOURLY} THEN extrapolated_number_of_users END) AS h_pas,
    sum(CASE WHEN {HOURLY} THEN extrapolated_number_of_eye_contacts END) AS h_ots
  FROM footfall_valid WHERE has_valid_site AND date IS NOT NULL AND (({DAILY}) OR ({HOURLY}))
  GROUP BY code, date) d
GROUP BY code""")


def top_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the ten screens with the most OTS, with population and PaS."""
    return M.top_screens(AudienceTables(spark, data_dir).footfall_hours, 10)


TOP_SCREENS_SQL = with_footfall(f"""
SELECT year_month, CAST(rank AS INTEGER) AS rank, code, total_population, pas, ots,
  round({_ratio_sql('ots * 100.0', 'pas')}, 1) AS ots_pct_of_pas
FROM (
  SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY ots DESC NULLS LAST, code) AS rank
  FROM (SELECT year_month, code, sum(extrapolated_users_2) AS total_population,
          sum(extrapolated_number_of_users) AS pas, sum(extrapolated_number_of_eye_contacts) AS ots
        FROM clean_footfall WHERE {DAILY} AND year_month IS NOT NULL GROUP BY year_month, code) a
) r WHERE rank <= 10""")


def exposure_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed site: OTS per person at screen from whole-day figures."""
    t = AudienceTables(spark, data_dir)
    return M.exposure_ratio(t.footfall_hours, t.listed_codes)


_EXPOSURE_BODY = f"""SELECT code, pas, ots, {_ratio_sql('ots', 'pas')} AS exposure_ratio,
  round({_ratio_sql('ots', 'pas')} * 100.0, 1) AS ots_pct_of_pas
FROM (SELECT code, sum(extrapolated_number_of_users) AS pas, sum(extrapolated_number_of_eye_contacts) AS ots
      FROM footfall_valid WHERE {DAILY} AND has_valid_site GROUP BY code) a"""
EXPOSURE_RATIO_SQL = with_footfall(_EXPOSURE_BODY)


def exposure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 25th, 50th and 75th percentiles of the per-site exposure ratio."""
    return M.exposure_quartiles(exposure_ratio(spark, data_dir))


EXPOSURE_QUARTILES_SQL = with_footfall(f"""
SELECT quantile_cont(exposure_ratio, 0.25) AS p25_exposure, quantile_cont(exposure_ratio, 0.5) AS median_exposure,
  quantile_cont(exposure_ratio, 0.75) AS p75_exposure
FROM ({_EXPOSURE_BODY}) e WHERE exposure_ratio IS NOT NULL""")


def network_site_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per network, the exposure quartiles of its own sites beside those of all sites."""
    return M.network_site_quartiles(exposure_ratio(spark, data_dir), AudienceTables(spark, data_dir).site_rows)


NETWORK_SITE_QUARTILES_SQL = with_sites("""
SELECT network, count(exposure_ratio) AS sites, quantile_cont(exposure_ratio, 0.25) AS p25_exposure,
  quantile_cont(exposure_ratio, 0.5) AS median_exposure, quantile_cont(exposure_ratio, 0.75) AS p75_exposure,
  (SELECT quantile_cont(exposure_ratio, 0.25) FROM ratios) AS all_p25_exposure,
  (SELECT quantile_cont(exposure_ratio, 0.5) FROM ratios) AS all_median_exposure,
  (SELECT quantile_cont(exposure_ratio, 0.75) FROM ratios) AS all_p75_exposure
FROM site_master LEFT JOIN ratios ON site_id = code WHERE network IS NOT NULL GROUP BY network""", f"ratios AS ({_EXPOSURE_BODY})")


def approx_exposure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the per-site exposure ratio from a bounded-memory sketch."""
    return M.approx_exposure_quartiles(exposure_ratio(spark, data_dir))


def screen_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct screens per month (and overall): any row, and with a whole-day total."""
    return M.screen_counts(AudienceTables(spark, data_dir).footfall)


SCREEN_COUNTS_SQL = with_footfall(f"""
SELECT year_month, count(DISTINCT code) AS sites_selected,
  count(DISTINCT CASE WHEN {DAILY} THEN code END) AS total_screens
FROM clean_footfall WHERE year_month IS NOT NULL GROUP BY year_month
UNION ALL
SELECT NULL, count(DISTINCT code), count(DISTINCT CASE WHEN {DAILY} THEN code END) FROM clean_footfall""")


def approx_screen_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct screen counts per month from HyperLogLog++ sketches."""
    return M.approx_screen_counts(AudienceTables(spark, data_dir).footfall)


def site_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement radius of each listed site: the largest among its whole-day totals."""
    t = AudienceTables(spark, data_dir)
    return M.site_radius(t.footfall_hours, t.listed_codes)


SITE_RADIUS_SQL = with_footfall(f"""
SELECT code, CAST(max(radius) AS INTEGER) AS site_radius_m FROM footfall_valid
WHERE {DAILY} AND has_valid_site GROUP BY code""")


def footfall_ratio_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """OTS / PaS band of every cleaned footfall row."""
    return M.ratio_bands(AudienceTables(spark, data_dir).footfall)


FOOTFALL_RATIO_BANDS_SQL = with_footfall(f"""
SELECT source_file, line_no, code,
  CASE WHEN {DAILY} AND extrapolated_number_of_users <> 0 AND extrapolated_number_of_eye_contacts IS NOT NULL
    THEN extrapolated_number_of_eye_contacts / extrapolated_number_of_users END AS ratio,
  CASE WHEN NOT coalesce({DAILY}, false) OR extrapolated_number_of_users IS NULL OR extrapolated_number_of_users = 0
         THEN '0 - No data'
       WHEN extrapolated_number_of_eye_contacts IS NULL OR extrapolated_number_of_eye_contacts = 0
         THEN '5 - OTS=0 (anomaly)'
       WHEN extrapolated_number_of_eye_contacts / extrapolated_number_of_users < 0.23 THEN '4 - Bottom 25%'
       WHEN extrapolated_number_of_eye_contacts / extrapolated_number_of_users < 0.40 THEN '3 - Below median'
       WHEN extrapolated_number_of_eye_contacts / extrapolated_number_of_users < 0.56 THEN '2 - Above median'
       ELSE '1 - Top 25%' END AS band
FROM clean_footfall""")


def segment_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitation and travel mix: hourly population per segment and its share of the axis."""
    return M.segment_audience(AudienceTables(spark, data_dir).footfall_hours)


SEGMENT_AUDIENCE_SQL = with_footfall("""
SELECT axis, segment, population,
  CASE WHEN sum(population) OVER (PARTITION BY axis) <> 0
       THEN population / sum(population) OVER (PARTITION BY axis) END AS share
FROM (
  SELECT 'visitation' AS axis, visitation_modality AS segment, sum(extrapolated_users_2) AS population
  FROM clean_footfall WHERE hour <> 25 AND movement_modality = 'All' AND visitation_modality <> 'All'
  GROUP BY visitation_modality
  UNION ALL
  SELECT 'movement', movement_modality, sum(extrapolated_users_2)
  FROM clean_footfall WHERE hour <> 25 AND visitation_modality = 'All' AND movement_modality <> 'All'
  GROUP BY movement_modality) s""")


def hour_sum_vs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per screen-day: hourly population sum beside the stored whole-day figure."""
    return M.hour_sum_vs_daily(AudienceTables(spark, data_dir).footfall_modalities)


HOUR_SUM_VS_DAILY_SQL = with_footfall(f"""
SELECT code, date, hourly_population, daily_population,
  {_ratio_sql('hourly_population', 'daily_population')} AS inflation
FROM (SELECT code, date,
        sum(CASE WHEN hour BETWEEN 0 AND 23 THEN extrapolated_users_2 END) AS hourly_population,
        sum(CASE WHEN hour = 25 THEN extrapolated_users_2 END) AS daily_population
      FROM clean_footfall WHERE is_grand_total = 1 GROUP BY code, date) a""")


def movement_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly cell: the all-movement user count against the sum of travel-mode segments."""
    return M.modality_overlap(AudienceTables(spark, data_dir).footfall_hours, "movement_modality")


def visitation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly cell: the all-visitation user count against residents, workers and transient."""
    return M.modality_overlap(AudienceTables(spark, data_dir).footfall_hours, "visitation_modality")


def _overlap_sql(axis: str, other: str) -> str:
    return f"""SELECT code, date, radius, hour, CAST(all_users AS BIGINT) AS all_users,
  CAST(segment_users AS BIGINT) AS segment_users, segment_users > all_users AS overlap
FROM (SELECT code, date, radius, hour,
        max(CASE WHEN {axis} = 'All' THEN number_of_users END) AS all_users,
        sum(CASE WHEN {axis} <> 'All' THEN number_of_users END) AS segment_users
      FROM clean_footfall WHERE {other} = 'All' AND hour <> 25 GROUP BY code, date, radius, hour) c
WHERE all_users IS NOT NULL AND segment_users IS NOT NULL"""


MOVEMENT_OVERLAP_SQL = with_footfall(_overlap_sql("movement_modality", "visitation_modality"))
VISITATION_OVERLAP_SQL = with_footfall(_overlap_sql("visitation_modality", "movement_modality"))


def overlap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of hourly cells whose segments exceed the all-segment total, per axis."""
    return M.overlap_summary(AudienceTables(spark, data_dir).footfall_hours)


OVERLAP_SUMMARY_SQL = with_footfall(f"""
SELECT axis, count(*) AS cells, count(*) FILTER (WHERE overlap) AS cells_with_overlap,
  coalesce(round(CASE WHEN count(*) <> 0 THEN 100.0 * count(*) FILTER (WHERE overlap) / count(*) END, 1), 0.0)
    AS overlap_pct
FROM (SELECT 'movement' AS axis, overlap FROM ({_overlap_sql("movement_modality", "visitation_modality")}) m
      UNION ALL
      SELECT 'visitation', overlap FROM ({_overlap_sql("visitation_modality", "movement_modality")}) v) c
GROUP BY axis""")


def filter_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, population under four naive row filters against the correct daily figure."""
    return M.filter_scenarios(AudienceTables(spark, data_dir).footfall_dates)


FILTER_SCENARIOS_SQL = with_footfall(f"""
, s AS (
  SELECT year_month, sum(extrapolated_users_2) AS A,
    sum(CASE WHEN is_grand_total = 1 THEN extrapolated_users_2 END) AS B,
    sum(CASE WHEN {HOURLY} THEN extrapolated_users_2 END) AS C,
    sum(CASE WHEN {DAILY} THEN extrapolated_users_2 END) AS D
  FROM clean_footfall WHERE year_month IS NOT NULL GROUP BY year_month)
SELECT year_month, scenario, total_population, round({_ratio_sql('total_population', 'D')}, 2) AS factor_vs_d
FROM (SELECT year_month, 'A' AS scenario, A AS total_population, D FROM s
      UNION ALL SELECT year_month, 'B', B, D FROM s
      UNION ALL SELECT year_month, 'C', C, D FROM s
      UNION ALL SELECT year_month, 'D', D, D FROM s) u""")


def daypart_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning daypart exposures (hours 7 to 9) per month."""
    return M.daypart_exposures(AudienceTables(spark, data_dir).footfall_hours)


DAYPART_EXPOSURES_SQL = with_footfall("""
SELECT year_month, sum(extrapolated_users_2) AS exposures_total_population,
  sum(extrapolated_number_of_users) AS exposures_pas, sum(extrapolated_number_of_eye_contacts) AS exposures_ots
FROM clean_footfall WHERE is_grand_total = 1 AND hour IN (7, 8, 9) AND year_month IS NOT NULL
GROUP BY year_month""")


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footfall codes missing from both site lists, with the audience they carry."""
    t = AudienceTables(spark, data_dir)
    return M.orphan_codes(t.footfall, t.valid_codes)


ORPHAN_CODES_SQL = with_footfall("""
SELECT code, sum(CASE WHEN is_grand_total = 1 THEN extrapolated_users_2 END) AS population_all_hours,
  sum(CASE WHEN is_grand_total = 1 AND hour = 25 THEN extrapolated_users_2 END) AS population_daily
FROM footfall_valid WHERE NOT has_valid_site GROUP BY code ORDER BY code""")


def inflation_by_site_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population inflation from the quietest to the busiest quarter of listed sites."""
    t = AudienceTables(spark, data_dir)
    return M.inflation_by_site_quartile(t.footfall_hours, t.listed_codes)


INFLATION_BY_SITE_QUARTILE_SQL = with_footfall(f"""
SELECT CAST(quartile AS INTEGER) AS quartile, count(*) AS sites, sum(d) AS daily_population,
  sum(h) AS hourly_population, {_ratio_sql('sum(h)', 'sum(d)')} AS inflation
FROM (SELECT *, ntile(4) OVER (ORDER BY d, code) AS quartile FROM (
        SELECT code, sum(CASE WHEN {DAILY} THEN extrapolated_users_2 END) AS d,
          sum(CASE WHEN {HOURLY} THEN extrapolated_users_2 END) AS h
        FROM footfall_valid WHERE has_valid_site GROUP BY code) a WHERE d IS NOT NULL) q
GROUP BY quartile""")


def footfall_site_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned footfall row flagged by whether its code is a listed site."""
    t = AudienceTables(spark, data_dir)
    return t.footfall_valid.select("source_file", "line_no", "code", "has_valid_site")


FOOTFALL_SITE_VALIDITY_SQL = with_footfall(
    "SELECT source_file, line_no, code, has_valid_site FROM footfall_valid")

