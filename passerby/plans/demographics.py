"""Demographic queries: reshaped profiles and audiences weighted by footfall.

Profiles are percentages.  ``weighted_*`` queries multiply each all-movement
age or class row by the screen's grand-total footfall for the same month and
hour, summed over radii, days and files beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passerby import schemas as S
from passerby.operators import weighting as W
from passerby.plans.sql_parts import FOOTFALL_CTES, site_key_sql, title_sql
from passerby.plans.tables import AudienceTables


def clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per file, code, month, hour and movement (smallest radius kept)."""
    return AudienceTables(spark, data_dir).demographics


def demographics_age_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen age-bracket by gender rows per cleaned profile."""
    return AudienceTables(spark, data_dir).age_long


def demographics_class_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleaned profile and non-null social grade, occupation or industry cell."""
    return AudienceTables(spark, data_dir).class_long


def weighted_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each all-movement age row with its hourly population weight and the people it stands for."""
    t = AudienceTables(spark, data_dir)
    w = W.weighted_age(t.age_profiles, t.footfall_hours, None)
    return w.select("source_file", "code", "year_month", "hour", "age_bracket", "gender", "reach_pct",
                    "weight", "audience")


def age_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per age bracket and gender at listed sites."""
    t = AudienceTables(spark, data_dir)
    return W.audience_by_age_gender(W.weighted_age(t.age_profiles, t.footfall_hours, t.listed_codes))


def age_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions per age bracket and gender, weighted by weighted eye contacts, all sites."""
    t = AudienceTables(spark, data_dir)
    w = W.weighted_age(t.age_profiles, t.footfall_hours, None, "extrapolated_number_of_eye_contacts_weighted")
    return W.audience_by_age_gender(w, "impressions")


def age_gender_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed site: audience by gender and bracket, and gender shares of hourly population."""
    t = AudienceTables(spark, data_dir)
    return W.age_gender_matrix(W.weighted_age(t.age_profiles, t.footfall_hours, t.listed_codes), t.footfall_hours)


def hourly_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience by gender and bracket for each hour of the day, listed sites."""
    t = AudienceTables(spark, data_dir)
    w = W.weighted_age(t.age_profiles, t.footfall_hours, t.listed_codes)
    return W.hourly_age_gender(w, t.footfall_hours, t.listed_codes)


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per class segment at listed sites and each segment's share of its breakdown."""
    t = AudienceTables(spark, data_dir)
    return W.class_profile(W.weighted_class(t.class_profiles, t.footfall_hours, t.listed_codes))


def site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site card: name, hourly population, and gender and age shares of each listed site."""
    t = AudienceTables(spark, data_dir)
    matrix = W.age_gender_matrix(W.weighted_age(t.age_profiles, t.footfall_hours, t.listed_codes), t.footfall_hours)
    return W.site_profile(matrix, t.site_rows, t.footfall_hours)


def top_sites_for_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 20 listed sites for women aged 45 to 54 at 08:00, ties kept."""
    t = AudienceTables(spark, data_dir)
    return W.top_sites_for_audience(W.weighted_age(t.age_profiles, t.footfall_hours, t.listed_codes), t.site_rows)


def audience_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the weighted audience of each listed site, month and hour equals its population."""
    t = AudienceTables(spark, data_dir)
    return W.audience_reconciliation(t.age_profiles, t.footfall_hours, t.listed_codes)


# ----------------------------------------------------------------------------- reference SQL

_PCT = S.AGE_GENDER_COLUMNS + S.CLASS_COLUMNS
_MALE = " + ".join(f"coalesce({c}, 0)" for c in S.MALE_AGE_COLUMNS + ["t1_1agetm_reach"])

KEPT_DEMOGRAPHICS_SQL = f"""SELECT trim(substr(display_name, 1, 5)) AS code,
  CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN printf('%d-%02d', year, month) END AS year_month,
  hour, radius, {title_sql('movement_modality')} AS movement_modality, source_file, line_no
FROM demographics_raw WHERE {_MALE} >= 0.01"""

CLEAN_DEMOGRAPHICS_SQL_BODY = f"""
SELECT code, year_month, hour, radius, movement_modality, {", ".join(_PCT)}, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, code, year_month, hour, movement_modality
                               ORDER BY radius NULLS LAST, line_no) AS rn
  FROM (SELECT trim(substr(display_name, 1, 5)) AS code,
          CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN printf('%d-%02d', year, month) END AS year_month,
          hour, radius, {title_sql('movement_modality')} AS movement_modality, {", ".join(_PCT)}, source_file, line_no
        FROM demographics_raw WHERE {_MALE} >= 0.01) k) r
WHERE rn = 1"""


def _age_rows_sql() -> str:
    parts = []
    for sort, (bracket, bands) in enumerate(S.AGE_BRACKETS):
        for g in S.GENDERS:
            total = " + ".join(f"coalesce({S.age_column(b, g)}, 0)" for b in bands)
            parts.append(f"SELECT code, year_month, hour, radius, movement_modality, '{bracket}' AS age_bracket, "
                         f"{sort} AS age_sort, '{g}' AS gender, CAST({total} AS DOUBLE) AS reach_pct, source_file "
                         f"FROM clean_demographics WHERE code IS NOT NULL AND year_month IS NOT NULL "
                         f"AND hour IS NOT NULL AND radius IS NOT NULL AND movement_modality IS NOT NULL")
    return "\nUNION ALL ".join(parts)


def _class_rows_sql() -> str:
    parts = []
    for c in S.CLASS_COLUMNS:
        family = next(name for prefix, name in S.CLASS_FAMILIES if c.startswith(prefix))
        label = S.CLASS_SEGMENT_LABELS[c].replace("'", "''")
        parts.append(f"SELECT code, CAST(year_month || '-01' AS DATE) AS year_month, year_month AS year_month_key, "
                     f"hour, movement_modality, radius, '{family}' AS breakdown, '{c}' AS source_column, "
                     f"'{label}' AS segment, {c} AS reach_pct, source_file FROM clean_demographics "
                     f"WHERE {c} IS NOT NULL")
    return "\nUNION ALL ".join(parts)


DEMOGRAPHIC_CTES = f"""{FOOTFALL_CTES},
clean_demographics AS ({CLEAN_DEMOGRAPHICS_SQL_BODY}),
age_long AS ({_age_rows_sql()}),
class_long AS ({_class_rows_sql()}),
weights AS (SELECT code, year_month, hour, sum(extrapolated_users_2) AS weight,
                   sum(extrapolated_number_of_eye_contacts_weighted) AS weight_eye
            FROM clean_footfall WHERE is_grand_total = 1 GROUP BY code, year_month, hour),
weighted_age AS (SELECT a.*, w.weight, a.reach_pct / 100.0 * w.weight AS audience,
                        w.code IN (SELECT code FROM valid_codes) AS has_valid_site
                 FROM age_long a JOIN weights w USING (code, year_month, hour)
                 WHERE a.movement_modality = 'All' AND w.weight IS NOT NULL)"""


def with_demographics(body: str, *further: str) -> str:
    """A statement reading the cleaned profiles, weights and ``further`` named tables."""
    return "WITH " + ",\n".join([DEMOGRAPHIC_CTES, *further]) + f"\n{body}"


CLEAN_DEMOGRAPHICS_SQL = with_demographics("SELECT * FROM clean_demographics")
DEMOGRAPHICS_AGE_LONG_SQL = with_demographics("SELECT * FROM age_long")
DEMOGRAPHICS_CLASS_LONG_SQL = with_demographics("SELECT * FROM class_long")
WEIGHTED_PROFILES_SQL = with_demographics(
    "SELECT source_file, code, year_month, hour, age_bracket, gender, reach_pct, weight, audience FROM weighted_age")
AGE_AUDIENCE_SQL = with_demographics(
    "SELECT age_bracket, gender, sum(audience) AS audience FROM weighted_age WHERE has_valid_site "
    "GROUP BY age_bracket, gender")
AGE_IMPRESSIONS_SQL = with_demographics("""
SELECT age_bracket, gender, sum(a.reach_pct / 100.0 * w.weight_eye) AS impressions
FROM age_long a JOIN weights w USING (code, year_month, hour)
WHERE a.movement_modality = 'All' AND w.weight_eye IS NOT NULL GROUP BY age_bracket, gender""")

_BRACKET_SUMS = ",\n  ".join(
    f"sum(CASE WHEN age_bracket = '{b}' THEN audience END) AS {name}"
    for name, (b, _) in zip(W.BRACKET_COLUMNS, S.AGE_BRACKETS))

AGE_GENDER_MATRIX_SQL = with_demographics(f"""
SELECT m.*, CASE WHEN p.pop <> 0 THEN male / p.pop END AS male_pct,
  CASE WHEN p.pop <> 0 THEN female / p.pop END AS female_pct
FROM (SELECT code, sum(CASE WHEN gender = 'M' THEN audience END) AS male,
        sum(CASE WHEN gender = 'F' THEN audience END) AS female,
        {_BRACKET_SUMS}
      FROM weighted_age WHERE has_valid_site GROUP BY code) m
LEFT JOIN (SELECT code, sum(extrapolated_users_2) AS pop FROM clean_footfall
           WHERE is_grand_total = 1 AND hour BETWEEN 0 AND 23 GROUP BY code) p USING (code)""")

HOURLY_AGE_GENDER_SQL = with_demographics(f"""
SELECT CAST(m.hour AS INTEGER) AS hour, male, female, {", ".join(W.BRACKET_COLUMNS)},
  CASE WHEN p.pop <> 0 THEN male / p.pop END AS male_pct,
  CASE WHEN p.pop <> 0 THEN female / p.pop END AS female_pct
FROM (SELECT hour, sum(CASE WHEN gender = 'M' THEN audience END) AS male,
        sum(CASE WHEN gender = 'F' THEN audience END) AS female,
        {_BRACKET_SUMS}
      FROM weighted_age WHERE has_valid_site GROUP BY hour) m
LEFT JOIN (SELECT hour, sum(extrapolated_users_2) AS pop FROM footfall_valid
           WHERE is_grand_total = 1 AND has_valid_site GROUP BY hour) p USING (hour)
WHERE m.hour BETWEEN 0 AND 23""")

CLASS_PROFILE_SQL = with_demographics("""
SELECT breakdown, source_column, audience,
  CASE WHEN sum(audience) OVER (PARTITION BY breakdown) <> 0
       THEN audience / sum(audience) OVER (PARTITION BY breakdown) END AS class_pct
FROM (SELECT breakdown, source_column, sum(c.reach_pct / 100.0 * w.weight) AS audience
      FROM class_long c JOIN weights w ON c.code = w.code AND c.year_month_key = w.year_month AND c.hour = w.hour
      WHERE c.movement_modality = 'All' AND w.weight IS NOT NULL AND w.code IN (SELECT code FROM valid_codes)
      GROUP BY breakdown, source_column) a""")

TOP_SITES_FOR_AUDIENCE_SQL = with_demographics(f"""
SELECT code, code || ' - ' || coalesce(s.display_name, '') AS site_label, audience, CAST(rank AS INTEGER) AS rank
FROM (SELECT code, audience, rank() OVER (ORDER BY audience DESC NULLS LAST) AS rank
      FROM (SELECT code, sum(audience) AS audience FROM weighted_age
            WHERE has_valid_site AND gender = 'F' AND age_bracket = '45-54' AND hour = 8 GROUP BY code) a) r
LEFT JOIN (SELECT DISTINCT ON (code) code, display_name FROM (
             SELECT code, display_name, is_active, row_no FROM (
               SELECT site_id_norm AS code, display_name, 1 AS is_active, row_no FROM
                 (SELECT *, {site_key_sql("site_id")} AS site_id_norm FROM sites_active)
               UNION ALL SELECT site_id_norm, display_name, 0, row_no FROM
                 (SELECT *, {site_key_sql("site_id")} AS site_id_norm FROM sites_inactive)) u WHERE code IS NOT NULL)
           ORDER BY code, is_active DESC, row_no) s USING (code)
WHERE rank <= 20""")

_SHARES = ",\n  ".join(
    f"CASE WHEN brackets <> 0 THEN coalesce({b}, 0) / brackets END AS share_{b.replace('age_', '')}"
    for b in W.BRACKET_COLUMNS)
SITE_PROFILE_SQL = with_demographics(f"""
, m AS (SELECT code, sum(CASE WHEN gender = 'M' THEN audience END) AS male,
          sum(CASE WHEN gender = 'F' THEN audience END) AS female, {_BRACKET_SUMS}
        FROM weighted_age WHERE has_valid_site GROUP BY code),
names AS (SELECT DISTINCT ON (code) code, display_name FROM (
            SELECT {site_key_sql("site_id")} AS code, display_name, 1 AS a, row_no FROM sites_active
            UNION ALL SELECT {site_key_sql("site_id")}, display_name, 0, row_no FROM sites_inactive) u
          WHERE code IS NOT NULL ORDER BY code, a DESC, row_no),
pop AS (SELECT code, sum(extrapolated_users_2) AS hourly_population FROM clean_footfall
        WHERE is_grand_total = 1 AND hour BETWEEN 0 AND 23 GROUP BY code),
z AS (SELECT m.*, coalesce(male, 0) + coalesce(female, 0) AS genders,
        {" + ".join(f"coalesce({b}, 0)" for b in W.BRACKET_COLUMNS)} AS brackets FROM m)
SELECT z.code, names.display_name, pop.hourly_population,
  CASE WHEN genders <> 0 THEN coalesce(male, 0) / genders END AS male_share,
  CASE WHEN genders <> 0 THEN coalesce(female, 0) / genders END AS female_share,
  {_SHARES}
FROM z LEFT JOIN names USING (code) LEFT JOIN pop USING (code)""")

AUDIENCE_RECONCILIATION_SQL = with_demographics("""
SELECT *, abs(audience_ratio - 1) <= 0.01 AS reconciles FROM (
  SELECT code, year_month, hour, weight AS population, male, female, coalesce(profiles, 0) AS profiles,
    CASE WHEN weight <> 0 THEN (male + female) / weight END AS audience_ratio
  FROM weights LEFT JOIN (
    SELECT code, year_month, hour, sum(audience) FILTER (gender = 'M') AS male, sum(audience) FILTER (gender = 'F') AS female,
      count(DISTINCT source_file) AS profiles FROM weighted_age GROUP BY ALL) a USING (code, year_month, hour)
  WHERE code IN (SELECT code FROM valid_codes) AND year_month IS NOT NULL AND hour BETWEEN 0 AND 23 AND weight IS NOT NULL) r""")
