"""Data-quality queries over footfall: daily against hourly aggregates per metric."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passerby.operators import qa
from passerby.plans.sql_parts import DAILY, HOURLY, with_footfall, with_sites
from passerby.plans.tables import AudienceTables


def metric_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and hourly aggregate and their ratio for each of the 12 validation metrics."""
    t = AudienceTables(spark, data_dir)
    return qa.metric_validation(t.footfall_hours, t.valid_codes)


def qa_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 per-metric QA measures of nine footfall metrics in one wide row."""
    return qa.qa_measures(AudienceTables(spark, data_dir).footfall_hours)


def site_metric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code and metric: daily, hourly, inflation and an additivity band."""
    t = AudienceTables(spark, data_dir)
    return qa.site_metric_matrix(t.footfall, t.valid_codes)


def inflation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hourly-to-daily inflation per metric, signal metrics left out."""
    t = AudienceTables(spark, data_dir)
    return qa.inflation_trend(t.footfall_dates, t.valid_codes)


def inflation_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months where a metric's inflation strays over 10% from its own mean level."""
    t = AudienceTables(spark, data_dir)
    return qa.inflation_stability(t.footfall_dates, t.valid_codes)


def metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 metrics per site, network and overall, by month and in total, each worked out anew."""
    t = AudienceTables(spark, data_dir)
    return qa.metric_totals(t.footfall, t.site_rows)


def _metric_sql(m: qa.Metric, cond: str) -> str:
    valid = " AND has_valid_site" if m.valid_only else ""
    fn = "avg" if m.how == "avg" else "sum"
    return f"{fn}(CASE WHEN {cond}{valid} THEN CAST({m.column} AS DOUBLE) END)"


def _long_sql(by: list[str], metrics: list[qa.Metric], where: str = "TRUE") -> str:
    sel = ", ".join(by)
    parts = []
    for m in metrics:
        d, h = _metric_sql(m, DAILY), _metric_sql(m, HOURLY)
        prefix = f"{sel}, " if by else ""
        parts.append(
            f"SELECT {prefix}{m.sort} AS metric_sort, '{m.column}' AS metric, {d} AS qa_daily, {h} AS qa_hourly "
            f"FROM footfall_valid WHERE {where}" + (f" GROUP BY {sel}" if by else ""))
    body = "\nUNION ALL ".join(parts)
    return (f"SELECT *, CASE WHEN qa_daily <> 0 THEN qa_hourly / qa_daily END AS qa_inflation "
            f"FROM ({body}) u")


METRIC_VALIDATION_SQL = with_footfall(
    f"SELECT CAST(metric_sort AS INTEGER) AS metric_sort, metric, qa_daily, qa_hourly, qa_inflation "
    f"FROM ({_long_sql([], qa.METRICS)}) x")

SITE_METRIC_MATRIX_SQL = with_footfall(f"""
SELECT code, CAST(metric_sort AS INTEGER) AS metric_sort, qa_daily, qa_hourly, qa_inflation,
  CASE WHEN qa_inflation < 0.995 THEN 'below' WHEN qa_inflation < 1.005 THEN 'additive'
       WHEN qa_inflation >= 1.005 THEN 'above' END AS inflation_band
FROM ({_long_sql(['code'], qa.METRICS)}) x""")

INFLATION_TREND_SQL = with_footfall(f"""
SELECT year_month, CAST(metric_sort AS INTEGER) AS metric_sort, qa_inflation
FROM ({_long_sql(['year_month'], [m for m in qa.METRICS if m.sort in qa.TREND_METRICS],
                 'year_month IS NOT NULL')}) x""")

INFLATION_STABILITY_SQL = with_footfall(f"""
SELECT CAST(metric_sort AS INTEGER) AS metric_sort, year_month, inflation, mean_inflation,
  CASE WHEN mean_inflation <> 0 THEN inflation / mean_inflation - 1 END AS deviation,
  CASE WHEN mean_inflation <> 0 AND inflation IS NOT NULL THEN abs(inflation / mean_inflation - 1) > 0.10 END
    AS unstable
FROM (SELECT metric_sort, year_month, qa_inflation AS inflation,
        avg(qa_inflation) OVER (PARTITION BY metric_sort) AS mean_inflation
      FROM ({_long_sql(['year_month'], qa.METRICS, 'year_month IS NOT NULL')}) x) y""")

_QA_COLS = []
for _m in [m for m in qa.METRICS if not m.valid_only]:
    _fn = "avg" if _m.how == "avg" else "sum"
    _d = f"{_fn}(CASE WHEN {DAILY} THEN CAST({_m.column} AS DOUBLE) END)"
    _h = f"{_fn}(CASE WHEN {HOURLY} THEN CAST({_m.column} AS DOUBLE) END)"
    _QA_COLS += [f"{_d} AS {_m.column}_daily", f"{_h} AS {_m.column}_hourly",
                 f"CASE WHEN {_d} <> 0 THEN {_h} / {_d} END AS {_m.column}_ratio"]
QA_MEASURES_SQL = with_footfall("SELECT " + ",\n  ".join(_QA_COLS) + " FROM clean_footfall")


def _totals_sql(level: str, period: str) -> str:
    """One level and period of the totals; a column that doesn't group is null on every row."""
    keys = {c: c if c in qa.TOTAL_LEVELS[level] else "CAST(NULL AS VARCHAR)" for c in ("network", "code")}
    keys["year_month"] = "year_month" if period == "month" else "CAST(NULL AS VARCHAR)"
    given = ", ".join(f"{v} AS {k}" for k, v in keys.items())
    metrics = ", ".join(f"{_metric_sql(m, cond)} AS {p}{m.sort}" for m in qa.METRICS for p, cond in (("d", DAILY), ("h", HOURLY)))
    return (f"SELECT '{level}' AS level, '{period}' AS period, {given}, {metrics} FROM placed "
            f"WHERE {'year_month IS NOT NULL' if period == 'month' else 'TRUE'} GROUP BY ALL HAVING count(*) > 0")


_TOTALS = "\nUNION ALL ".join(_totals_sql(level, period) for level in qa.TOTAL_LEVELS for period in ("month", "total"))
METRIC_TOTALS_SQL = with_sites(f"""
SELECT *, CASE WHEN qa_daily <> 0 THEN qa_hourly / qa_daily END AS qa_inflation FROM (
""" + "\nUNION ALL ".join(
    f"SELECT level, period, network, code, year_month, {m.sort} AS metric_sort, '{m.column}' AS metric, d{m.sort} AS qa_daily, h{m.sort} AS qa_hourly "
    "FROM totals" for m in qa.METRICS) + ") m",
    "placed AS (SELECT f.*, s.network FROM footfall_valid f LEFT JOIN site_master s ON f.code = s.site_id)", f"totals AS ({_TOTALS})")
