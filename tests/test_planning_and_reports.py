"""Planning and report queries against brute-force versions on collected rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from passerby.plans import demographics, footfall, reports


def test_site_kpi_total_row_re_evaluates_the_ratio(spark, sf001):
    rows = reports.site_kpi_table(spark, sf001).collect()
    total = [r for r in rows if r["code"] is None][0]
    sites = [r for r in rows if r["code"] is not None]
    assert math.isclose(total["pas"], sum(r["pas"] for r in sites))
    assert math.isclose(total["exposure_ratio"], total["ots"] / total["pas"])


def test_approximate_counts_are_within_bounds(spark, sf001):
    exact = {r["year_month"]: r for r in footfall.screen_counts(spark, sf001).collect()}
    approx = {r["year_month"]: r for r in footfall.approx_screen_counts(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        for c in ("sites_selected", "total_screens"):
            assert approx[k][c] == e[c] if e[c] < 100 else abs(approx[k][c] - e[c]) <= 0.05 * e[c]


def test_approximate_quartiles_are_values_near_the_exact_rank(spark, sf001):
    ratios = sorted(r["exposure_ratio"] for r in footfall.exposure_ratio(spark, sf001).collect()
                    if r["exposure_ratio"] is not None)
    got = footfall.approx_exposure_quartiles(spark, sf001).collect()[0]
    n = len(ratios)
    for p, v in zip((0.25, 0.5, 0.75), got):
        assert v in ratios
        assert abs(ratios.index(v) - p * (n - 1)) <= max(0.01 * n, 1.0)
