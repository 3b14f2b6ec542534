"""Campaign reports: who passed the booked screens on the booked dates.

A booking names a selection (a campaign, a network, a plan under
discussion), a screen and its first and last date.  Any number of bookings are
answered in one pass over the footfall: rows are first added up per screen and
date, and only these few meet the bookings.  Selections may overlap; each
counts shared footfall in full.

Profiles are percentages per screen, month and hour.  They are weighted with
the footfall of the booked days alone, so a month counts by the days the
selection has in it.  Affinity is an average over all months, as dates don't
reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passerby import schemas as S
from passerby.functions import columns as C

ALL_HOURS = tuple(range(24))
PROFILE_PARTS = [("gender", g, [S.age_column(b, g) for b in S.AGE_BANDS]) for g in S.GENDERS] + [
    ("age", bracket, [S.age_column(b, g) for b in bands for g in S.GENDERS]) for bracket, bands in S.AGE_BRACKETS]
CLASS_SECTIONS = {c: next(name for prefix, name in S.CLASS_FAMILIES if c.startswith(prefix)) for c in S.CLASS_COLUMNS}


def profile_shares(profiles: DataFrame) -> DataFrame:
    """Per screen, month and hour, the summed percentages of each gender, age bracket and class; null where none is known."""
    whole = F.col("radius").isNotNull()
    known = profiles.where((F.col("movement_modality") == "All") & F.col("code").isNotNull() & F.col("year_month").isNotNull() & F.col("hour").isNotNull())
    ages = [F.sum(F.when(whole, sum((F.coalesce(c, F.lit(0.0)) for c in columns if c in profiles.columns), F.lit(0.0)))).alias(f"{section} {member}")
            for section, member, columns in PROFILE_PARTS]
    classes = [F.sum(c).alias(c) for c in S.CLASS_COLUMNS if c in profiles.columns]
    return known.groupBy("code", "year_month", "hour").agg(*ages, *classes)


def booked_footfall(ff: DataFrame, bookings: DataFrame, hours: tuple[int, ...], kpi_hours: tuple[int, ...]) -> DataFrame:
    """The three KPIs per selection, screen, month and segment; grand totals also per hour."""
    total = F.col("is_grand_total") == 1
    one_axis = (F.col("movement_modality") == "All") | (F.col("visitation_modality") == "All")
    counted = F.col("hour").isin(*hours) | (total & F.col("hour").isin(*kpi_hours))
    kpis = [F.sum(c).alias(c) for c in S.KPI_COLUMNS.values()]
    segment = ["movement_modality", "visitation_modality"]
    per_date = ff.where(counted & one_axis & F.col("date").isNotNull()).groupBy(
        "code", "date", *segment, F.when(total, F.col("hour")).alias("hour")).agg(*kpis)
    booked = per_date.join(bookings, "code").where(F.col("date").between(F.col("first_date"), F.col("last_date")))
    return booked.groupBy("selection", "code", C.year_month_of_date("date").alias("year_month"), *segment, "hour").agg(*kpis)


def campaign_report(ff: DataFrame, profiles: DataFrame, affinity: DataFrame, bookings: DataFrame,
                    hours: tuple[int, ...] = ALL_HOURS, kpi_hours: tuple[int, ...] = (S.HOUR_WHOLE_DAY,)) -> DataFrame:
    """One row per selection, section and member: ``value`` and its ``share`` of the section.

    ``bookings`` has ``selection``, ``code``, ``first_date`` and ``last_date``
    (inclusive); a selection's bookings of one screen must not overlap.
    ``kpi_hours`` are read for the section ``kpi``, ``hours`` for all others.
    Sections: ``kpi``, ``visitation``, ``movement``, ``gender``, ``age``, one
    for each class breakdown, and ``affinity``.  KPIs and affinity have no
    share, as their members don't add up.
    """
    facts = booked_footfall(ff, bookings, hours, kpi_hours).join(profile_shares(profiles), ["code", "year_month", "hour"], "left")
    people, hour = F.col(S.TOTAL_POPULATION), F.col("hour")
    movement, visitation = F.col("movement_modality"), F.col("visitation_modality")
    total = (movement == "All") & (visitation == "All")

    def entry(section: str, member: str | Column, value: Column, applies: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), (F.lit(member) if isinstance(member, str) else member).alias("member"),
                        value.alias("value"), applies.alias("applies"))

    entries = [entry("kpi", name, F.col(column), total & hour.isin(*kpi_hours)) for name, column in S.KPI_COLUMNS.items()]
    entries += [entry("visitation", visitation, people, (movement == "All") & (visitation != "All")),
                entry("movement", movement, people, (visitation == "All") & (movement != "All"))]
    parts = [(section, member, f"{section} {member}") for section, member, _ in PROFILE_PARTS]
    parts += [(CLASS_SECTIONS[c], c, c) for c in S.CLASS_COLUMNS if c in facts.columns]
    for section, member, column in parts:
        audience = F.col(column) / 100.0 * people
        entries.append(entry(section, member, audience, total & hour.isin(*hours) & audience.isNotNull()))
    sections = facts.select("selection", F.inline(F.array(*entries))).where("applies").groupBy("selection", "section", "member").agg(
        F.sum("value").alias("value"))
    within = Window.partitionBy("selection", "section")
    shared = sections.withColumn("share", F.when(F.col("section") != "kpi", C.ratio(F.col("value"), F.sum("value").over(within))))

    index, category = "brand_affinity_index", "brand_affinity_category_name"
    per_screen = affinity.where(F.col("hour").isin(*hours)).groupBy("code", category).agg(F.sum(index).alias("sum"), F.count(index).alias("n"))
    ranked = per_screen.join(bookings.select("selection", "code").distinct(), "code").groupBy("selection", category).agg(
        C.ratio(F.sum("sum"), F.sum("n")).alias("value"))
    return shared.unionByName(ranked.select("selection", F.lit("affinity").alias("section"), F.col(category).alias("member"),
                                            "value", F.lit(None).cast("double").alias("share")))
