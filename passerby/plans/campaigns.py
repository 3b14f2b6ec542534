"""Campaign reports over the booked screens, dates and hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passerby import schemas as S
from passerby.operators.campaigns import campaign_report
from passerby.plans.affinity import CLEAN_AFFINITY_SQL
from passerby.plans.demographics import with_demographics
from passerby.plans.sql_parts import SITE_CTES
from passerby.plans.tables import AudienceTables


def pre_campaign_report(spark: SparkSession, data_dir: str, first: str = "2026-01-01", last: str = "2026-03-31",
                        hours: tuple[int, ...] = (7, 8, 9)) -> DataFrame:
    """What each network's screens offer in the chosen dates and hours."""
    t = AudienceTables(spark, data_dir)
    bookings = t.site_rows.where("site_id is not null and network is not null").select(
        F.col("network").alias("selection"), F.col("site_id").alias("code"),
        F.lit(first).cast("date").alias("first_date"), F.lit(last).cast("date").alias("last_date"))
    report = campaign_report(t.footfall_between(first, last), t.demographics, t.affinity, bookings, hours, hours)
    return report.withColumnRenamed("selection", "network")


def post_campaign_report(t: AudienceTables, bookings: DataFrame) -> DataFrame:
    """What each booked campaign delivered: whole-day KPIs, and everything else over the hours of the day."""
    return campaign_report(t.footfall_hours, t.demographics, t.affinity, bookings).withColumnRenamed("selection", "campaign")


# ----------------------------------------------------------------------------- reference SQL

def report_sql(bookings: str, selection: str, hours: str, kpi_hours: str) -> str:
    """The report in SQL; ``bookings`` selects selection, code, first_date and last_date."""
    kpis = "\nUNION ALL ".join(
        f"SELECT selection, 'kpi' AS section, '{name}' AS member, sum({column}) AS value FROM booked "
        f"WHERE is_grand_total = 1 AND hour IN ({kpi_hours}) GROUP BY selection HAVING count(*) > 0" for name, column in S.KPI_COLUMNS.items())
    return with_demographics(f"""
SELECT selection AS {selection}, section, member, value, CASE WHEN section NOT IN ('kpi', 'affinity')
  AND sum(value) OVER (PARTITION BY selection, section) <> 0 THEN value / sum(value) OVER (PARTITION BY selection, section) END AS share
FROM (
{kpis}
UNION ALL SELECT selection, 'visitation', visitation_modality, sum(extrapolated_users_2) FROM booked
  WHERE hour IN ({hours}) AND movement_modality = 'All' AND visitation_modality <> 'All' GROUP BY ALL
UNION ALL SELECT selection, 'movement', movement_modality, sum(extrapolated_users_2) FROM booked
  WHERE hour IN ({hours}) AND visitation_modality = 'All' AND movement_modality <> 'All' GROUP BY ALL
UNION ALL SELECT selection, 'gender', gender, sum(reach_pct / 100 * w) FROM age_long JOIN booked_weights USING (code, year_month, hour)
  WHERE movement_modality = 'All' GROUP BY ALL
UNION ALL SELECT selection, 'age', age_bracket, sum(reach_pct / 100 * w) FROM age_long JOIN booked_weights USING (code, year_month, hour)
  WHERE movement_modality = 'All' GROUP BY ALL
UNION ALL SELECT selection, breakdown, source_column, sum(reach_pct / 100 * w) FROM class_long c JOIN booked_weights b
  ON c.code = b.code AND c.year_month_key = b.year_month AND c.hour = b.hour WHERE movement_modality = 'All' GROUP BY ALL
UNION ALL SELECT selection, 'affinity', brand_affinity_category_name, avg(brand_affinity_index) FROM ({CLEAN_AFFINITY_SQL}) a
  JOIN (SELECT DISTINCT selection, code FROM bookings) b USING (code) WHERE hour IN ({hours}) GROUP BY ALL) sections""", SITE_CTES, f"""
bookings AS ({bookings}),
booked AS (SELECT selection, f.* FROM clean_footfall f JOIN bookings b ON f.code = b.code AND f.date BETWEEN first_date AND last_date),
booked_weights AS (SELECT selection, code, year_month, hour, sum(extrapolated_users_2) AS w FROM booked
  WHERE is_grand_total = 1 AND hour IN ({hours}) GROUP BY ALL HAVING w IS NOT NULL)""")


PRE_CAMPAIGN_REPORT_SQL = report_sql(
    "SELECT network AS selection, site_id AS code, DATE '2026-01-01' AS first_date, DATE '2026-03-31' AS last_date "
    "FROM site_master WHERE network IS NOT NULL AND site_id IS NOT NULL", "network", "7, 8, 9", "7, 8, 9")
