"""Consolidated footfall: against reference SQL, and its rules on small made-up deliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from passerby import schemas as S
from passerby.operators import cleaning
from passerby.operators import consolidation as K
from passerby.plans import consolidated as Q
from passerby.plans import jobs
from tests.sql_check import compare

CASES = ["consolidated_footfall", "delivery_revisions", "like_for_like_growth", "reporting_gaps"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, folder, name):
    data = f"{data_root}/{folder}"
    compare(getattr(Q, name)(spark, data), getattr(Q, f"{name.upper()}_SQL"), data)


def delivered(spark, rows: list[tuple]):
    """Whole-day grand-total rows from (file, line, code, date, population); made up for the tests."""
    known = [(f, n, c, d.year, d.month, d.day, 25, 50, "ALL", "ALL", p) for f, n, c, d, p in rows]
    df = spark.createDataFrame(known, "source_file string, line_no long, code string, year int, month int, day int, hour int, "
                                      "radius int, movement_modality string, visitation_modality string, extrapolated_users_2 double")
    kinds = {m: "bigint" if m.startswith("number_of") else "double" for m in S.FOOTFALL_METRICS}
    return df.select("*", *[F.lit(None).cast(t).alias(m) for m, t in kinds.items() if m != "extrapolated_users_2"])


MARCH, APRIL = dt.date(2025, 3, 1), dt.date(2025, 4, 1)
ROWS = [("Mar Footfall.csv", 2, "1", MARCH, 10.0), ("Mar Footfall.csv", 3, "2", MARCH, 5.0), ("Mar Footfall.csv", 3, "2", MARCH, 5.0),
        ("Mar Footfall (1).csv", 2, "1", MARCH, 11.0), ("Apr Footfall.csv", 2, "1", APRIL, 7.0), ("Apr Footfall.csv", 3, "1", APRIL, 7.5),
        ("Apr Footfall.csv", 4, "3", MARCH, None), ("Apr Footfall.csv", 5, "2", MARCH, 5.0), ("Apr Footfall.csv", 6, "9", APRIL, 1.0)]


def test_newest_report_wins_in_any_order_of_arrival(spark):
    expected = {("1", MARCH): (11.0, "Mar Footfall (1).csv", 2, 2, True), ("2", MARCH): (5.0, "Apr Footfall.csv", 5, 3, False),
                ("1", APRIL): (7.5, "Apr Footfall.csv", 3, 2, True), ("3", MARCH): (None, "Apr Footfall.csv", 4, 1, False),
                ("9", APRIL): (1.0, "Apr Footfall.csv", 6, 1, False)}
    for rows in (ROWS, ROWS[::-1]):
        raw = delivered(spark, rows).repartition(3)
        got = K.consolidated_footfall(cleaning.clean_footfall(raw), K.delivery_order(raw)).collect()
        assert {(r.code, r.date): (r.extrapolated_users_2, r.source_file, r.line_no, r.reports, r.restated) for r in got} == expected


def test_revisions_tell_late_from_restated_figures(spark):
    raw = delivered(spark, ROWS)
    got = K.delivery_revisions(cleaning.clean_footfall(raw), K.delivery_order(raw)).orderBy("year_month", "delivery_month").collect()
    assert [tuple(r) for r in got] == [
        ("2025-03", 2025, 3, 2, 16.0, 2, 0, None), ("2025-03", 2025, 4, 3, 16.0, 1, 0, 16.0), ("2025-04", 2025, 4, 2, 8.5, 2, 0, None)]


def test_a_site_that_joined_late_does_not_change_growth(spark):
    year_ago = dt.date(2024, 3, 1)
    rows = [("a.csv", 2, "1", year_ago, 10.0), ("b.csv", 2, "1", MARCH, 12.0)]
    late = rows + [("b.csv", 3, "2", MARCH, 500.0)]
    sites = spark.createDataFrame([("1", "N"), ("2", "N"), (None, "N")], "site_id string, network string")
    for some in (rows, late):
        raw = delivered(spark, some)
        merged = K.consolidated_footfall(cleaning.clean_footfall(raw), K.delivery_order(raw))
        assert [tuple(r) for r in K.like_for_like_growth(merged, sites).collect()] == [("N", "2025-03", 1, 12.0, 10.0, 1.2)]


def test_gaps_and_reported_dates_fill_the_span(spark):
    days = [MARCH + dt.timedelta(days=i) for i in (0, 1, 4, 9)]
    raw = delivered(spark, [("a.csv", i, "1", d, 1.0) for i, d in enumerate(days)] + [("a.csv", 20, "2", days[1], 1.0), ("a.csv", 21, "2", days[1], 1.0)])
    sites = spark.createDataFrame([("1", 1), ("2", 1), ("3", 1), ("4", 0), (None, 1)], "site_id string, is_active int")
    got = K.reporting_gaps(cleaning.clean_footfall(raw), sites).collect()
    gaps = {(r.site_id, r.gap_start.day, r.gap_end.day): (r.days, r.ongoing) for r in got}
    assert gaps == {("1", 3, 4): (2, False), ("1", 6, 9): (4, False), ("2", 1, 1): (1, False), ("2", 3, 10): (8, True), ("3", 1, 10): (10, True)}


def test_consolidation_job_accounts_for_every_row(spark, data_root, tmp_path):
    data = f"{data_root}/odd"
    paths = jobs.run_footfall_consolidation(spark, data, str(tmp_path))
    merged, aside = spark.read.parquet(paths["table"]), spark.read.parquet(paths["quarantined"])
    clean = jobs.AudienceTables(spark, data).footfall.count()
    assert merged.agg(F.sum("reports")).first()[0] + aside.count() == clean and aside.where("size(missing) = 0").count() == 0
    assert spark.read.parquet(paths["restatements"]).agg(F.sum("cells")).first()[0] == merged.count()
