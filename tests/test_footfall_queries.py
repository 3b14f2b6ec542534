"""Footfall queries against their DuckDB reference statements."""

from __future__ import annotations

import pytest

from passerby.plans import footfall as Q
from tests.sql_check import compare

CASES = [
    ("clean_footfall", Q.clean_footfall, Q.CLEAN_FOOTFALL_SQL),
    ("daily_kpis", Q.daily_kpis, Q.DAILY_KPIS_SQL),
    ("hourly_kpis", Q.hourly_kpis, Q.HOURLY_KPIS_SQL),
    ("kpi_inflation", Q.kpi_inflation, Q.KPI_INFLATION_SQL),
    ("kpis_by_movement", Q.kpis_by_movement, Q.KPIS_BY_MOVEMENT_SQL),
    ("kpis_by_visitation", Q.kpis_by_visitation, Q.KPIS_BY_VISITATION_SQL),
    ("average_per_day", Q.average_per_day, Q.AVERAGE_PER_DAY_SQL),
    ("top_screens", Q.top_screens, Q.TOP_SCREENS_SQL),
    ("exposure_ratio", Q.exposure_ratio, Q.EXPOSURE_RATIO_SQL),
    ("exposure_quartiles", Q.exposure_quartiles, Q.EXPOSURE_QUARTILES_SQL),
    ("screen_counts", Q.screen_counts, Q.SCREEN_COUNTS_SQL),
    ("site_radius", Q.site_radius, Q.SITE_RADIUS_SQL),
    ("footfall_ratio_bands", Q.footfall_ratio_bands, Q.FOOTFALL_RATIO_BANDS_SQL),
    ("segment_audience", Q.segment_audience, Q.SEGMENT_AUDIENCE_SQL),
    ("hour_sum_vs_daily", Q.hour_sum_vs_daily, Q.HOUR_SUM_VS_DAILY_SQL),
    ("movement_overlap", Q.movement_overlap, Q.MOVEMENT_OVERLAP_SQL),
    ("visitation_overlap", Q.visitation_overlap, Q.VISITATION_OVERLAP_SQL),
    ("overlap_summary", Q.overlap_summary, Q.OVERLAP_SUMMARY_SQL),
    ("filter_scenarios", Q.filter_scenarios, Q.FILTER_SCENARIOS_SQL),
    ("daypart_exposures", Q.daypart_exposures, Q.DAYPART_EXPOSURES_SQL),
    ("orphan_codes", Q.orphan_codes, Q.ORPHAN_CODES_SQL),
    ("inflation_by_site_quartile", Q.inflation_by_site_quartile, Q.INFLATION_BY_SITE_QUARTILE_SQL),
    ("footfall_site_validity", Q.footfall_site_validity, Q.FOOTFALL_SITE_VALIDITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, fn, sql):
    data_dir = f"{data_root}/{folder}"
    compare(fn(spark, data_dir), sql, data_dir, ordered=(name == "orphan_codes"))


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partitioning(spark, sf001, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    base = sorted(tuple(r) for r in Q.daily_kpis(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        other = sorted(tuple(r) for r in Q.daily_kpis(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r[:2] for r in base] == [r[:2] for r in other]
    for a, b in zip(base, other):
        assert all(abs(x - y) <= 1e-6 * max(1.0, abs(x)) for x, y in zip(a[2:], b[2:]) if x is not None)
