"""Report selections reach each fact as the filter matrix says."""

from __future__ import annotations

from pyspark.sql import functions as F

from passerby.operators import selection as SEL
from passerby.plans import reports
from passerby.plans.tables import AudienceTables


def test_hours_blank_whole_day_rows_and_months_follow_dates(spark, sf001):
    t = AudienceTables(spark, sf001)
    sel = SEL.Selection(date_from="2025-03-15", date_to="2025-05-02", hours=(8,), genders=("F",))
    ff = SEL.select_footfall(t.footfall, t.sites, sel)
    assert ff.filter(F.col("hour") == 25).count() == 0
    dates = ff.agg(F.min("date"), F.max("date")).collect()[0]
    assert str(dates[0]) >= "2025-03-15" and str(dates[1]) < "2025-05-02"
    months = {r[0] for r in SEL.select_age_long(t.age_long, t.sites, sel).select("year_month").distinct().collect()}
    assert months <= {"2025-03", "2025-04", "2025-05"} and months
    # Gender reaches the age rows but not footfall or affinity.
    assert SEL.select_affinity(t.affinity, t.sites, sel).count() == \
        t.affinity.filter(F.col("hour") == 8).count()


def test_site_filters_reach_every_fact(spark, sf001):
    t = AudienceTables(spark, sf001)
    sel = SEL.Selection(site_ids=("10006",))
    for df in (SEL.select_footfall(t.footfall, t.sites, sel), SEL.select_affinity(t.affinity, t.sites, sel),
               SEL.select_demographics(t.demographics, t.sites, sel),
               SEL.select_class_long(t.class_long, t.sites, sel)):
        assert {r[0] for r in df.select("code").distinct().collect()} <= {"10006"}
    header = SEL.site_header(t.sites, sel).collect()[0][0]
    assert header == "Tallowmere Kiln Lane - site id 10006"
    assert SEL.site_header(t.sites, SEL.Selection()).collect()[0][0] == "Multiple sites"
    assert SEL.class_title(SEL.Selection(breakdowns=("Social Grade",))) == "Audience by social grade"
    assert SEL.class_title(SEL.Selection()) == "Audience by class"


def test_trend_line_fits_the_scatter(spark, sf001):
    pts = reports.exposure_scatter(spark, sf001).collect()
    line = reports.exposure_trend_line(spark, sf001).collect()[0]
    n = len(pts)
    mx = sum(p["pas"] for p in pts) / n
    my = sum(p["ots"] for p in pts) / n
    slope = sum((p["pas"] - mx) * (p["ots"] - my) for p in pts) / sum((p["pas"] - mx) ** 2 for p in pts)
    assert line["points"] == n and abs(line["slope"] - slope) < 1e-9 * max(1, abs(slope))
    assert abs(line["intercept"] - (my - slope * mx)) < 1e-6 * max(1, abs(my))
