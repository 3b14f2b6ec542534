"""Batch jobs round-trip through Parquet, and plans keep the shapes large data needs."""

from __future__ import annotations

import tempfile

from passerby.plans import affinity, demographics, footfall, jobs, qa, reports
from passerby.plans.tables import AudienceTables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, repr(x)) for x in r))


def test_footfall_job_writes_the_cleaned_cube_by_month(spark, sf0001):
    out = tempfile.mkdtemp(prefix="job-")
    paths = jobs.run_footfall_cleaning(spark, sf0001, out)
    clean = footfall.clean_footfall(spark, sf0001)
    back = spark.read.parquet(paths["table"]).select(*clean.columns)
    assert _rows(back) == _rows(clean)
    dropped = spark.read.parquet(paths["dropped"]).groupBy().sum("dropped_rows").collect()[0][0] or 0
    assert dropped == AudienceTables(spark, sf0001).footfall_raw.count() - clean.count()
    # A rerun replaces the same months: the table does not grow.
    jobs.run_footfall_cleaning(spark, sf0001, out)
    assert spark.read.parquet(paths["table"]).count() == clean.count()


def test_affinity_and_demographics_jobs_round_trip(spark, sf0001):
    out = tempfile.mkdtemp(prefix="job-")
    a = jobs.run_affinity_cleaning(spark, sf0001, out)
    clean = affinity.clean_affinity(spark, sf0001)
    assert _rows(spark.read.parquet(a["table"]).select(*clean.columns)) == _rows(clean)
    d = jobs.run_demographics_cleaning(spark, sf0001, out)
    age = demographics.demographics_age_long(spark, sf0001)
    assert _rows(spark.read.parquet(d["age_long"]).select(*age.columns)) == _rows(age)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_needs_no_shuffle(spark, sf001):
    for df in (footfall.clean_footfall(spark, sf001), affinity.clean_affinity(spark, sf001)):
        assert "Exchange" not in _plan(df)


def test_hour_predicates_reach_the_scan(spark, sf001):
    plan = _plan(footfall.daily_kpis(spark, sf001))
    assert "EqualTo(hour,25)" in plan


def test_queries_read_only_the_columns_they_use(spark, sf001):
    assert "SortAggregate" not in _plan(demographics.age_audience(spark, sf001))
    for fn in (demographics.age_audience, demographics.top_sites_for_audience):
        assert "t9_" not in _plan(fn(spark, sf001))
    for fn in (reports.selection_summary, reports.calendar_dimension, footfall.filter_scenarios, footfall.segment_audience):
        assert "dwell_time" not in _plan(fn(spark, sf001))


def test_no_python_in_query_plans(spark, sf001):
    for fn in (footfall.daily_kpis, demographics.age_audience, qa.metric_validation, reports.campaign_summary):
        plan = _plan(fn(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_aggregates_reduce_before_shuffling(spark, sf001):
    for fn in (footfall.daily_kpis, qa.metric_validation, reports.audience_trend):
        plan = _plan(fn(spark, sf001))
        assert "partial_sum" in plan
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_site_build_job_writes_table_lists_and_checks(spark, sf0001):
    out = tempfile.mkdtemp(prefix="job-")
    paths = jobs.run_site_build(spark, sf0001, out)
    sites = reports.build_site_master(spark, sf0001)
    assert _rows(spark.read.parquet(paths["table"]).select(*sites.columns)) == _rows(sites)
    kinds = {r[0] for r in spark.read.parquet(paths["mismatches"]).select("kind").distinct().collect()}
    assert kinds <= {"site_without_label", "label_without_site"}
    checks = {r["check"]: r["value"] for r in spark.read.parquet(paths["audit"]).collect()}
    assert checks["sites"] == sites.count()


def test_queries_over_cleaned_tables_match_and_prune_months(spark, sf0001):
    from pyspark.sql import functions as F

    from passerby.operators import footfall_measures as M
    out = tempfile.mkdtemp(prefix="cleaned-")
    jobs.run_footfall_cleaning(spark, sf0001, out)
    jobs.run_affinity_cleaning(spark, sf0001, out)
    jobs.run_demographics_cleaning(spark, sf0001, out)
    raw = AudienceTables(spark, sf0001)
    cleaned = AudienceTables(spark, sf0001, cleaned_dir=out)
    assert _rows(M.daily_kpis(cleaned.footfall_hours, cleaned.listed_codes)) == \
        _rows(M.daily_kpis(raw.footfall_hours, raw.listed_codes))
    assert _rows(cleaned.age_long) == _rows(raw.age_long)
    assert _rows(cleaned.affinity) == _rows(raw.affinity)
    march = cleaned.footfall.filter(F.col("year_month") == "2025-03")
    assert "PartitionFilters: [isnotnull(year_month" in _plan(march)


def test_sort_merge_fallback_gives_the_same_results(spark, sf001):
    """With broadcasting off (a site list too big to broadcast), joins fall back to sort-merge."""
    def run():
        return {
            "validity": _rows(footfall.footfall_site_validity(spark, sf001)),
            "kpis": _rows(footfall.daily_kpis(spark, sf001)),
            "labels": _rows(reports.labelled_footfall(spark, sf001)),
            "age": _rows(demographics.age_audience(spark, sf001)),
        }

    broadcast = run()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(footfall.footfall_site_validity(spark, sf001))
        merged = run()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    for k in broadcast:
        assert len(merged[k]) == len(broadcast[k])
        for a, b in zip(merged[k], broadcast[k]):
            assert all((x == y) or (isinstance(x, float) and abs(x - y) <= 1e-6 * max(1.0, abs(x)))
                       for x, y in zip(a, b))


def test_top_screens_limits_each_month_before_the_final_ranking(spark, sf001):
    # Partial and final per-month top-n limits: months are cut to ten screens early.
    assert _plan(footfall.top_screens(spark, sf001)).count("WindowGroupLimit") == 2
