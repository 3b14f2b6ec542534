"""Affinity and data-quality queries against their DuckDB reference statements."""

from __future__ import annotations

import pytest

from passerby.plans import affinity as A
from passerby.plans import qa as Q
from tests.sql_check import compare

CASES = [
    ("clean_affinity", A.clean_affinity, A.CLEAN_AFFINITY_SQL),
    ("affinity_index", A.affinity_index, A.AFFINITY_INDEX_SQL),
    ("affinity_default_by_month", A.affinity_default_by_month, A.AFFINITY_DEFAULT_BY_MONTH_SQL),
    ("metric_validation", Q.metric_validation, Q.METRIC_VALIDATION_SQL),
    ("qa_measures", Q.qa_measures, Q.QA_MEASURES_SQL),
    ("site_metric_matrix", Q.site_metric_matrix, Q.SITE_METRIC_MATRIX_SQL),
    ("inflation_trend", Q.inflation_trend, Q.INFLATION_TREND_SQL),
    ("inflation_stability", Q.inflation_stability, Q.INFLATION_STABILITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, fn, sql):
    data_dir = f"{data_root}/{folder}"
    compare(fn(spark, data_dir), sql, data_dir)


def test_signal_inflation_matches_between_qa_views(spark, sf001):
    wide = Q.qa_measures(spark, sf001).collect()[0]
    long = {r["metric"]: r for r in Q.metric_validation(spark, sf001).collect()}
    assert abs(wide["number_of_users_ratio"] - long["number_of_users"]["qa_inflation"]) < 1e-12
