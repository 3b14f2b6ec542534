"""Reusable SQL fragments for the DuckDB reference queries.

Each query's reference SQL states what the query returns in plain SQL over
the raw tables (registered as views under their table names).  These parts
are the cleaning steps every such statement starts from.
"""

from __future__ import annotations


def title_sql(col: str) -> str:
    """Title case of each run of letters, as in the Spark cleaning."""
    return (f"array_to_string(list_transform(regexp_extract_all({col}, '(\\p{{L}}+|[^\\p{{L}}]+)'), "
            f"lambda x: upper(x[1]) || lower(x[2:])), '')")


def site_key_sql(col: str) -> str:
    """Normalised site id: trim spaces and tabs, integral numbers as digits, else NULL."""
    t = f"TRY_CAST(trim(CAST({col} AS VARCHAR), ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE)"
    return f"(CASE WHEN TRY_CAST({t} AS BIGINT) = {t} THEN CAST(TRY_CAST({t} AS BIGINT) AS VARCHAR) END)"


def real_date_sql(y: str, m: str, d: str) -> str:
    return (f"(CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31 "
            f"THEN TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) END)")


METRICS = """number_of_users, number_of_signals, dwell_time, reach, extrapolated_number_of_users,
  extrapolated_number_of_signals, extrapolated_users_2, extrapolated_signals_2, number_of_eye_contacts,
  number_of_eye_contacts_weighted, extrapolated_number_of_eye_contacts,
  extrapolated_number_of_eye_contacts_weighted, extrapolated_number_of_eye_contacts_weighted_2"""

_EMPTY = " AND ".join(f"{c} IS NULL" for c in [
    "radius", "hour", "day", "month", "year", "movement_modality", "visitation_modality",
    *[m.strip() for m in METRICS.replace("\n", " ").split(",")]])

CLEAN_FOOTFALL_SQL = f"""
SELECT code, dt AS date, hour, radius, mov AS movement_modality, vis AS visitation_modality,
  CASE WHEN mov = 'All' AND vis = 'All' THEN 1 ELSE 0 END AS is_grand_total,
  {METRICS}, source_file, line_no, strftime(dt, '%Y-%m') AS year_month
FROM (
  SELECT *, {real_date_sql('year', 'month', 'day')} AS dt,
    {title_sql('movement_modality')} AS mov, {title_sql('visitation_modality')} AS vis
  FROM footfall_raw WHERE NOT ({_EMPTY})
) r
"""

VALID_CODES_SQL = f"""
SELECT DISTINCT code FROM (
  SELECT {site_key_sql('site_id')} AS code FROM sites_active
  UNION ALL SELECT {site_key_sql('site_id')} AS code FROM sites_inactive
) s WHERE code IS NOT NULL
"""

# Cleaned footfall with its site validity flag.
FOOTFALL_VALID_SQL = f"""
SELECT f.*, (f.code IN (SELECT code FROM valid_codes)) AS has_valid_site FROM clean_footfall f
"""

FOOTFALL_CTES = f"""clean_footfall AS ({CLEAN_FOOTFALL_SQL}),
valid_codes AS ({VALID_CODES_SQL}),
footfall_valid AS ({FOOTFALL_VALID_SQL})"""

DAILY = "is_grand_total = 1 AND hour = 25"
HOURLY = "is_grand_total = 1 AND hour BETWEEN 0 AND 23"


def with_footfall(body: str, *further: str) -> str:
    """A statement whose body can read clean_footfall, valid_codes, footfall_valid and ``further`` named tables."""
    return "WITH " + ",\n".join([FOOTFALL_CTES, *further]) + f"\n{body}"


def flag_sql(col: str) -> str:
    v = f"lower(trim(CAST({col} AS VARCHAR), ' ' || chr(9) || chr(13) || chr(10)))"
    return (f"(CASE WHEN {v} IN ('true', '1', '1.0', 'yes', 'y', 'active') THEN 1 "
            f"WHEN {v} IN ('false', '0', '0.0', 'no', 'n', 'inactive') THEN 0 END)")


_LIST_COLS = "new_site_id, display_name, address, county, postcode, network, display_facing, restaurant"
_FLAGS = ", ".join(f"{flag_sql(f)} AS {f}" for f in ["prooh", "on_trade", "alcohol_app", "partner_approved"])
_VENDOR = [("player_id", "BIGINT"), ("city", "VARCHAR"), ("postal_code", "VARCHAR"), ("display_type", "VARCHAR"),
           ("orientation", "VARCHAR"), ("screen_size", "VARCHAR"), ("resolution", "VARCHAR"),
           ("asset_name", "VARCHAR"), ("asset_setting", "VARCHAR"), ("venue_name", "VARCHAR"), ("owner", "VARCHAR"),
           ("latitude", "DOUBLE"), ("longitude", "DOUBLE"), ("azimuth", "DOUBLE"), ("slot_w", "BIGINT"),
           ("slot_h", "BIGINT"), ("viewing_angle_from", "BIGINT"), ("viewing_angle_to", "BIGINT"),
           ("viewing_radius", "BIGINT")]
_VENDOR_SEL = ", ".join(f"CAST({c} AS {t}) AS {c}_vendor" for c, t in _VENDOR)
_VENDOR_OUT = ", ".join(f"i.{c}_vendor" for c, _ in _VENDOR)

# The site dimension in SQL: first row per normalised id, one inventory row per id, campaign count per id.
SITE_CTES = f"""stacked AS (
  SELECT {site_key_sql('site_id')} AS site_id, {_LIST_COLS}, {_FLAGS}, 1 AS is_active, row_no FROM sites_active
  UNION ALL
  SELECT {site_key_sql('site_id')} AS site_id, {_LIST_COLS}, {_FLAGS}, 0 AS is_active, row_no FROM sites_inactive),
first_sites AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY is_active DESC, row_no) AS rn FROM stacked) s
  WHERE rn = 1),
inventory AS (SELECT * EXCLUDE (rn) FROM (
  SELECT {site_key_sql('custom_id')} AS site_id, {_VENDOR_SEL},
    row_number() OVER (PARTITION BY {site_key_sql('custom_id')} ORDER BY player_id NULLS LAST) AS rn
  FROM screen_inventory WHERE {site_key_sql('custom_id')} IS NOT NULL) v WHERE rn = 1),
campaigns AS (SELECT {site_key_sql('display_id')} AS site_id, max(sum_campaigns_2025) AS sum_campaigns_2025_pbi
  FROM campaign_counts WHERE {site_key_sql('display_id')} IS NOT NULL GROUP BY 1),
site_master AS (
  SELECT f.site_id, f.new_site_id, f.display_name, f.address, f.county, f.postcode, f.network, f.display_facing,
    f.restaurant, CAST(f.prooh AS INTEGER) AS prooh, CAST(f.on_trade AS INTEGER) AS on_trade,
    CAST(f.alcohol_app AS INTEGER) AS alcohol_app, CAST(f.partner_approved AS INTEGER) AS partner_approved,
    CAST(f.is_active AS INTEGER) AS is_active, {_VENDOR_OUT}, c.sum_campaigns_2025_pbi
  FROM first_sites f LEFT JOIN inventory i ON f.site_id = i.site_id LEFT JOIN campaigns c ON f.site_id = c.site_id)"""


def with_sites(body: str, *further: str) -> str:
    """A statement reading footfall CTEs, the site dimension (site_master) and ``further`` named tables."""
    return with_footfall(body, SITE_CTES, *further)
