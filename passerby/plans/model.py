"""The report model as a whole: its small dimensions and the links between facts and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passerby.operators import report_model as R
from passerby.plans.affinity import CLEAN_AFFINITY_SQL
from passerby.plans.demographics import with_demographics
from passerby.plans.jobs import run_report_model
from passerby.plans.reports import CALENDAR_DIMENSION_SQL
from passerby.plans.sql_parts import SITE_CTES
from passerby.plans.tables import AudienceTables
from passerby.session import scratch_path


def report_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the hour, movement, visitation and metric dimensions with the fact rows each selects."""
    t = AudienceTables(spark, data_dir)
    return R.report_dimensions({"footfall": t.footfall, "demographics": t.demographic_keys, "affinity": t.affinity})


def build_report_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write every table of the report model, and return how the facts link to the dimensions.

    Without ``out_dir`` the tables go to a new folder under ``spark.checkpoint.dir``.
    """
    return run_report_model(spark, data_dir, out_dir or scratch_path(spark, "report-model"))


# ----------------------------------------------------------------------------- reference SQL

_GROUP = "CASE WHEN movement_modality IN ('All', 'Pedestrians') THEN movement_modality ELSE 'Non_Pedestrians' END"
_HOUR = "CASE WHEN hour BETWEEN 0 AND 23 THEN printf('%02d:00', hour) END"
_FACTS = f"clean_affinity AS ({CLEAN_AFFINITY_SQL})"
_REACH = {
    "footfall": {"hour": _HOUR, "movement_group": _GROUP, "visitation": "visitation_modality"},
    "demographics": {"hour": _HOUR},
    "affinity": {"hour": _HOUR, "movement_group": "movement_modality", "visitation": "visitation_modality"},
}


def _value(x: object) -> str:
    return "NULL" if x is None else f"'{x}'" if isinstance(x, str) else str(x)


def _counted(dimension: str, member: str | None, feed: str) -> str:
    key = _REACH[feed].get(dimension)
    if key is None:
        return "CAST(NULL AS BIGINT)"
    members = ", ".join(_value(m) for m, _ in R.DIMENSIONS[dimension])
    selected = f"{key} = {_value(member)}" if member else f"({key} NOT IN ({members}) OR {key} IS NULL)"
    return f"(SELECT count(*) FROM clean_{feed} WHERE {selected})"


REPORT_DIMENSIONS_SQL = with_demographics("\nUNION ALL ".join(
    f"SELECT {_value(d)} AS dimension, {_value(m)} AS member, CAST({_value(s)} AS INTEGER) AS sort, "
    + ", ".join(f"{_counted(d, m, feed)} AS {feed}_rows" for feed in _REACH)
    for d, members in R.DIMENSIONS.items() for m, s in [*members, *([(None, None)] if d != "metric" else [])]), _FACTS)

_KEYS = {
    "site": "SELECT site_id FROM site_master WHERE site_id IS NOT NULL",
    "hour": "SELECT CAST(unnest(range(24)) AS VARCHAR)",
    "calendar": "SELECT CAST(date AS VARCHAR) FROM calendar UNION SELECT strftime(date, '%Y-%m') FROM calendar",
    "movement_group": "SELECT unnest(['All', 'Pedestrians', 'Non_Pedestrians'])",
    "visitation": "SELECT unnest(['All', 'Residents', 'Workers', 'Transient'])",
}
_LINKS = [
    *[("site", fact, "code") for fact in R.LINKS], *[("hour", fact, "CAST(hour AS VARCHAR)") for fact in R.LINKS],
    ("calendar", "footfall", "CAST(date AS VARCHAR)"), ("calendar", "age_long", "year_month"), ("calendar", "class_long", "year_month_key"),
    ("movement_group", "footfall", _GROUP), ("movement_group", "affinity", "movement_modality"),
    ("visitation", "footfall", "visitation_modality"), ("visitation", "affinity", "visitation_modality")]
BUILD_REPORT_MODEL_SQL = with_demographics("\nUNION ALL ".join(f"""
SELECT '{d}' AS dimension, '{fact}' AS fact, count(*) AS rows, count(*) FILTER (known) AS matched, count(*) FILTER (key IS NULL) AS null_keys,
  count(*) FILTER (key IS NOT NULL AND NOT known) AS orphan_rows, count(DISTINCT key) FILTER (NOT known) AS orphan_keys
FROM (SELECT {key} AS key, coalesce({key} IN ({_KEYS[d]}), false) AS known FROM {fact if 'long' in fact else f'clean_{fact}'}) k"""
    for d, fact, key in _LINKS), SITE_CTES, _FACTS, f"calendar AS ({CALENDAR_DIMENSION_SQL})")
