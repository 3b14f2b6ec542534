"""Campaign reports, the report model, totals and reconciliation: against reference SQL and by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from passerby import schemas as S
from passerby.operators import campaigns, cleaning, footfall_measures, qa, report_model, weighting
from passerby.operators.reports import labelled_affinity, selected_footfall, viewshed_geojson, viewshed_polygons
from passerby.operators.selection import Selection, select_footfall
from passerby.plans import affinity, demographics, footfall, jobs, model
from passerby.plans.tables import AudienceTables


CLEAN = ("code string, date date, year_month string, hour int, movement_modality string, visitation_modality string, is_grand_total int, "
         "extrapolated_users_2 double, extrapolated_number_of_users double, extrapolated_number_of_eye_contacts double, number_of_users long, radius int")


def clean_rows(spark, rows: list[tuple]):
    """Cleaned footfall from (code, date, hour, movement, visitation, people)."""
    return spark.createDataFrame([(c, d, f"{d:%Y-%m}", h, m, v, int(m == v == "All"), p, p / 2, p / 4, int(p), 50) for c, d, h, m, v, p in rows], CLEAN)


MAY, JUNE = dt.date(2025, 5, 31), dt.date(2025, 6, 1)


@pytest.fixture(scope="module")
def week(spark):
    return clean_rows(spark, [
        ("1", MAY, 8, "All", "All", 100.0), ("1", JUNE, 8, "All", "All", 200.0), ("1", JUNE, 25, "All", "All", 500.0),
        ("1", JUNE, 8, "Pedestrians", "All", 30.0), ("1", JUNE, 8, "Cyclists", "All", 10.0), ("1", JUNE, 8, "All", "Workers", 60.0),
        ("2", JUNE, 8, "All", "All", 1000.0), ("1", dt.date(2025, 6, 3), 8, "All", "All", 7000.0)])


@pytest.fixture(scope="module")
def profiles(spark):
    """One profile a month for screen 1: a quarter men of 25 to 29, three quarters women of 60 to 64 in June, all men in May."""
    men, women, grade = S.age_column("25_29", "M"), S.age_column("60_64", "F"), S.CLASS_COLUMNS[0]
    rows = [("1", "2025-06", 8, "All", 50, "j.csv", 25.0, 75.0, 40.0), ("1", "2025-05", 8, "All", 50, "m.csv", 100.0, 0.0, None)]
    return spark.createDataFrame(rows, "code string, year_month string, hour int, movement_modality string, radius int, source_file string, "
                                       f"{men} double, {women} double, {grade} double")


def test_campaigns_share_footfall_and_weigh_profiles_by_their_days(spark, week, profiles):
    bookings = spark.createDataFrame([("a", "1", MAY, JUNE), ("b", "1", JUNE, JUNE), ("b", "2", MAY, MAY)],
                                     "selection string, code string, first_date date, last_date date")
    index = spark.createDataFrame([("1", 8, "Cafes", 120.0), ("1", 9, "Cafes", 80.0), ("2", 8, "Cafes", 400.0), ("1", 30, "Cafes", 9.0)],
                                  "code string, hour int, brand_affinity_category_name string, brand_affinity_index double")
    got = {(r.selection, r.section, r.member): (r.value, r.share) for r in campaigns.campaign_report(week, profiles, index, bookings).collect()}
    assert got["a", "kpi", "total_population"] == got["b", "kpi", "total_population"] == (500.0, None)
    assert got["a", "movement", "Pedestrians"] == (30.0, 0.75) and got["a", "visitation", "Workers"] == (60.0, 1.0)
    assert got["a", "gender", "M"] == (150.0, 0.5) and got["b", "gender", "M"] == (50.0, 0.25)
    assert got["a", "age", "55-64"] == (150.0, 0.5) and got["b", "Social Grade", S.CLASS_COLUMNS[0]] == (80.0, 1.0)
    assert got["a", "affinity", "Cafes"] == (100.0, None) and got["b", "affinity", "Cafes"] == (200.0, None)


def test_a_profile_delivered_twice_fails_reconciliation(spark, week, profiles):
    listed = spark.createDataFrame([("1",), ("2",)], "code string")
    once = {(r.code, r.year_month): r for r in weighting.audience_reconciliation(profiles, week, listed).collect()}
    assert once["1", "2025-06"].reconciles and once["1", "2025-06"].male == 0.25 * 7200 and once["2", "2025-06"].reconciles is None
    again = profiles.unionByName(profiles.withColumn("source_file", F.lit("copy.csv")))
    twice = {(r.code, r.year_month): r for r in weighting.audience_reconciliation(again, week, listed).collect()}
    assert twice["1", "2025-06"].reconciles is False and twice["1", "2025-06"].profiles == 2 and twice["1", "2025-06"].audience_ratio == 2


def test_selection_filters_each_keep_and_drop_rows(spark, week):
    sites = spark.createDataFrame([("1", "A", "N"), ("2", "B", "M")], "site_id string, display_name string, network string")
    everything = week.withColumn("source_file", F.lit("f")).withColumn("line_no", F.lit(1))
    for sel, n in [(Selection(networks=("N",)), 7), (Selection(date_from="2025-06-01"), 7), (Selection(date_to="2025-06-01"), 1),
                   (Selection(hours=(8,)), 7), (Selection(movement_groups=("Pedestrians",)), 1), (Selection(movement_groups=("Non_Pedestrians",)), 1),
                   (Selection(visitations=("Workers",)), 1), (Selection(networks=("N",), date_from="2025-06-01", date_to="2025-06-02", hours=(8,)), 4)]:
        assert selected_footfall(everything, sites, sel).count() == n, sel


def test_a_months_report_reads_that_month_only(spark, sf0001, tmp_path):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # plans show all filters
    jobs.run_footfall_cleaning(spark, sf0001, str(tmp_path))
    t = AudienceTables(spark, sf0001, cleaned_dir=str(tmp_path))
    march = select_footfall(t.footfall, t.site_rows, Selection(date_from="2025-03-01", date_to="2025-04-01"))
    for df in (march, t.footfall_between("2025-03-01", "2025-03-31")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "(year_month" in plan.split("PartitionFilters: [")[1].split("]")[0] and "2025-03" in plan.split("PartitionFilters: [")[1].split("]")[0]
        assert df.select("year_month").distinct().collect() == [("2025-03",)]
    raw = AudienceTables(spark, sf0001).footfall_between("2025-03-01", "2025-03-31")
    pushed = raw._jdf.queryExecution().executedPlan().toString().split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(month,3)" in pushed and "LessThanOrEqual(year,2025)" in pushed
    assert raw.count() == t.footfall_between("2025-03-01", "2025-03-31").count()


def test_rows_without_an_hour_belong_to_no_hourly_cell(spark, week):
    hours = week.withColumn("hour", F.when(F.col("visitation_modality") != "Workers", F.col("hour")))
    assert {r.axis for r in footfall_measures.segment_audience(hours).collect()} == {"movement"}
    assert footfall_measures.modality_overlap(hours, "visitation_modality").count() == 0
    assert {r.axis: r.cells for r in footfall_measures.overlap_summary(week).collect()} == {"movement": 1, "visitation": 1}


def test_top_lists_cut_off_and_ties(spark):
    rows = [(str(i), JUNE, 25, "All", "All", float(max(i, 20))) for i in range(30)]
    top = footfall_measures.top_screens(clean_rows(spark, rows)).collect()
    assert [r.code for r in sorted(top, key=lambda r: r["rank"])] == [str(i) for i in range(29, 20, -1)] + ["0"]
    weighted = spark.createDataFrame([(str(i), "F", "45-54", 8, float(i // 2)) for i in range(41)],
                                     "code string, gender string, age_bracket string, hour int, audience double")
    names = spark.createDataFrame([("1", "A")], "site_id string, display_name string")
    found = weighting.top_sites_for_audience(weighted, names).collect()
    assert len(found) == 21 and min(int(r.code) for r in found) == 20 and max(r["rank"] for r in found) == 20


def test_totals_are_worked_out_anew_at_every_level(spark):
    metrics = {m.column for m in qa.METRICS}
    days = [("1", MAY, 25, "All", "All", 10.0), ("1", MAY, 8, "All", "All", 20.0), ("2", JUNE, 25, "All", "All", 30.0), ("2", JUNE, 25, "All", "All", 50.0)]
    ff = clean_rows(spark, days).withColumn("dwell_time", F.col("extrapolated_users_2"))
    ff = ff.select("*", *[F.lit(1).alias(c) for c in sorted(metrics - set(ff.columns))])
    sites = spark.createDataFrame([("1", "N"), ("2", "N")], "site_id string, network string")
    got = {(r.level, r.period, r.code, r.year_month): (r.qa_daily, r.qa_hourly) for r in qa.metric_totals(ff, sites).where("metric = 'dwell_time'").collect()}
    assert got["network", "total", None, None] == got["all", "total", None, None] == (30.0, 20.0)
    assert got["site", "month", "2", "2025-06"] == (40.0, None) and len(got) == 2 + 2 + 2 + 1 + 2 + 1


def test_counts_of_members_add_up_to_the_fact(spark, week):
    facts = {"footfall": week, "demographics": week.drop("movement_modality", "visitation_modality"), "affinity": week}
    got = report_model.report_dimensions(facts).groupBy("dimension").agg(*[F.sum(f"{f}_rows").alias(f) for f in facts]).collect()
    assert {r.dimension: tuple(r)[1:] for r in got} == {"hour": (8, 8, 8), "movement_group": (8, None, 8), "visitation": (8, None, 8), "metric": (None,) * 3}


def test_viewsheds_are_closed_rings_of_the_given_radius(spark, sf0001):
    sites = AudienceTables(spark, sf0001).sites
    for r in viewshed_polygons(sites).limit(5).collect():
        ring = [tuple(p) for p in next(v for v in r if isinstance(v, list))]
        assert ring[0] == ring[-1] and len(set(ring)) >= 60
        lon, lat = ring[0][0], (ring[0][1] + ring[32][1]) / 2
        north = (ring[0][1] - lat) * 111_320
        assert abs(north - sites.where(F.col("site_id") == r.site_id).first().viewing_radius_vendor) < 0.2
        assert all(abs(((x - lon) * math.cos(math.radians(lat)) * 111_320) ** 2 + ((y - lat) * 111_320) ** 2 - north ** 2) < north + 1 for x, y in ring)
    feature = json.loads(viewshed_geojson(viewshed_polygons(sites)).first().geojson)
    assert feature["type"] == "Feature" and feature["geometry"]["type"] == "Polygon" and len(feature["geometry"]["coordinates"][0]) == 65


def test_callers_can_name_categories_and_classes(spark, profiles):
    rows = spark.createDataFrame([("Radio, Television",), ("Cafes (all)",)], "brand_affinity_category_name string")
    assert [r.category_short for r in labelled_affinity(rows, {"Radio, Television": "Media"}).collect()] == ["Media", "Cafes"]
    assert cleaning.class_long(profiles, labels={S.CLASS_COLUMNS[0]: "Directors"}).first().segment == "Directors"
