"""Report tables: what each page of the audience report shows, as DataFrames.

Facts are aggregated to the screen (or screen and date) before they meet the
site table, so the join that attaches names and networks runs on small,
pre-reduced inputs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passerby import schemas as S
from passerby.functions import columns as C
from passerby.operators.footfall_measures import KPIS as KPI_NAMES
from passerby.operators.selection import Selection, select_footfall
from passerby.operators.footfall_measures import kpi_sums, only_valid


def site_names(sites: DataFrame) -> DataFrame:
    return sites.filter(F.col("site_id").isNotNull()).select(F.col("site_id").alias("code"), "display_name")


def site_networks(sites: DataFrame) -> DataFrame:
    return sites.filter(F.col("site_id").isNotNull() & F.col("network").isNotNull()) \
        .select(F.col("site_id").alias("code"), "network")


def labelled_footfall(ff: DataFrame, sites: DataFrame) -> DataFrame:
    """Movement group, short travel mode and site label for every footfall row."""
    names = site_names(sites).withColumn("has_site", F.lit(True))
    out = ff.join(names, "code", "left")
    return out.select(
        "source_file", "line_no",
        C.movement_group().alias("movement_group"),
        C.lookup_or_keep("movement_modality", S.TRAVEL_MODE_SHORT).alias("travel_mode_short"),
        F.when(F.col("has_site"), C.site_label("code", "display_name")).alias("site_label"),
    )


def selected_footfall(ff: DataFrame, sites: DataFrame, sel: Selection) -> DataFrame:
    """Footfall rows passing a report selection, with their movement group."""
    rows = select_footfall(ff, sites, sel)
    return rows.select("source_file", "line_no", "code", "date", "hour",
                       C.movement_group().alias("movement_group"), "visitation_modality")


def labelled_affinity(affinity: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Cleaned affinity rows with the short category label used on charts.

    ``names`` gives labels by category; others are cut at their first comma,
    bracket or slash.
    """
    category = F.col("brand_affinity_category_name")
    short = F.trim(F.regexp_extract(category, f"^[^{S.BRAND_CATEGORY_BREAK}]*", 0))
    for name, label in (names or {}).items():
        short = F.when(category == name, F.lit(label)).otherwise(short)
    return affinity.withColumn("category_short", short)


def exposure_trend_line(scatter: DataFrame) -> DataFrame:
    """Least-squares line of OTS on PaS through the scatter points (raw values), with its fit."""
    return scatter.agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("ots", "pas").alias("slope"),
        F.regr_intercept("ots", "pas").alias("intercept"),
        F.regr_r2("ots", "pas").alias("r2"),
    )


def network_monthly_report(ff: DataFrame, sites: DataFrame) -> DataFrame:
    """Per network and month: whole-day KPIs, reporting screens and exposure ratio."""
    per_code = ff.filter(C.is_daily() & F.col("year_month").isNotNull()) \
        .groupBy("code", "year_month").agg(*kpi_sums())
    joined = per_code.join(site_networks(sites), "code", "inner")
    agg = joined.groupBy("network", "year_month").agg(
        F.sum("total_population").alias("total_population"), F.sum("pas").alias("pas"),
        F.sum("ots").alias("ots"), F.count_distinct("code").alias("screens"))
    return agg.withColumn("exposure_ratio", C.ratio("ots", "pas"))


def _selections(sites: DataFrame) -> DataFrame:
    """Each network's site ids plus the whole site table (network null)."""
    by_network = sites.filter(F.col("network").isNotNull()).select("network", "site_id")
    everything = sites.select(F.lit(None).cast("string").alias("network"), "site_id")
    return by_network.unionByName(everything)


def selection_summary(ff: DataFrame, valid: DataFrame, sites: DataFrame) -> DataFrame:
    """Report header per network selection: site count and the period of its listed sites' footfall.

    Dates are reduced to a first and last date per code before the site list
    is joined.
    """
    sel = _selections(sites)
    counts = sel.groupBy("network").agg(
        (F.count_distinct("site_id") + F.max(F.col("site_id").isNull().cast("int"))).cast("bigint").alias("sites"))
    spans = only_valid(ff.filter(F.col("date").isNotNull()).groupBy("code").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")), valid)
    per_sel = sel.filter(F.col("site_id").isNotNull()).join(
        spans.withColumnRenamed("code", "site_id"), "site_id", "inner") \
        .groupBy("network").agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    out = counts.join(per_sel, counts["network"].eqNullSafe(per_sel["network"]), "left") \
        .select(counts["network"], "sites", "first_date", "last_date")
    word = F.when(F.col("sites") == 1, F.lit(" site")).otherwise(F.lit(" sites"))
    title = F.concat(F.col("sites").cast("string"), word, F.lit(" · "), C.period_title("first_date", "last_date"))
    return out.withColumn("header_title", title)


def campaign_summary(ff: DataFrame, valid: DataFrame, sites: DataFrame,
                     ff_header: DataFrame | None = None) -> DataFrame:
    """Headline daily KPIs, average per day and the header for each network selection.

    ``ff_header`` (default ``ff``) supplies the dates of the header period;
    the KPIs read only whole-day rows of ``ff``, reduced per code and date
    before the site list and selections are joined.
    """
    per_code_day = only_valid(ff.filter(C.is_daily()).groupBy("code", "date").agg(*kpi_sums()), valid)
    sel = _selections(sites).filter(F.col("site_id").isNotNull()).withColumnRenamed("site_id", "code")
    joined = per_code_day.join(sel, "code", "inner")
    per_day = joined.groupBy("network", "date").agg(
        F.sum("total_population").alias("tp"), F.sum("pas").alias("p"), F.sum("ots").alias("o"))
    totals = per_day.groupBy("network").agg(
        F.sum("tp").alias("total_population"), F.sum("p").alias("pas"), F.sum("o").alias("ots"),
        F.avg(F.when(F.col("date").isNotNull(), F.col("tp"))).alias("avg_daily_total_population"),
        F.avg(F.when(F.col("date").isNotNull(), F.col("p"))).alias("avg_daily_pas"),
        F.avg(F.when(F.col("date").isNotNull(), F.col("o"))).alias("avg_daily_ots"))
    header = selection_summary(ff if ff_header is None else ff_header, valid, sites).select(
        "network", "header_title")
    out = header.join(totals, header["network"].eqNullSafe(totals["network"]), "left").select(
        header["network"], "total_population", "pas", "ots", "avg_daily_total_population", "avg_daily_pas",
        "avg_daily_ots", "header_title")
    return out


CAMPAIGN_PERIODS = [("pre", "2025-07-01", "2025-09-30"), ("during", "2025-10-01", "2025-12-31"),
                    ("post", "2026-01-01", "2026-03-31")]


def pre_post_campaign_comparison(ff: DataFrame, valid: DataFrame, sites: DataFrame,
                                 periods: list[tuple[str, str, str]] = CAMPAIGN_PERIODS) -> DataFrame:
    """Each network's daily audience before, during and after a campaign flight."""
    period = F.lit(None).cast("string")
    for name, start, end in reversed(periods):
        period = F.when(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")),
                        F.lit(name)).otherwise(period)
    first, last = min(p[1] for p in periods), max(p[2] for p in periods)
    rows = ff.filter(C.is_daily() & F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    per_code = only_valid(rows.withColumn("period", period).filter(F.col("period").isNotNull())
                          .groupBy("code", "period", "date").agg(*kpi_sums()), valid)
    joined = per_code.join(site_networks(sites), "code", "inner")
    agg = joined.groupBy("network", "period").agg(
        F.sum("total_population").alias("total_population"), F.sum("pas").alias("pas"),
        F.sum("ots").alias("ots"), F.count_distinct("date").alias("days"))
    return agg.withColumn("avg_daily_population", C.ratio("total_population", "days"))


def audience_trend(ff: DataFrame, valid: DataFrame) -> DataFrame:
    """Whole-day and hourly KPI sums per date over listed sites, reduced per code and date first."""
    rows = ff.filter((C.is_daily() | C.is_hourly()) & F.col("date").isNotNull())
    per_code = only_valid(rows.groupBy("code", "date").agg(
        *kpi_sums(C.is_daily(), "daily_"), *kpi_sums(C.is_hourly(), "hourly_")), valid)
    names = [f"{p}{n}" for p in ("daily_", "hourly_") for n, _ in KPI_NAMES]
    return per_code.groupBy("date").agg(*[F.sum(c).alias(c) for c in names])


def site_kpi_table(ff: DataFrame, valid: DataFrame, sites: DataFrame) -> DataFrame:
    """KPIs per listed site with a total row that re-evaluates the ratio from the totals."""
    per_code = only_valid(ff.filter(C.is_daily()).groupBy("code").agg(*kpi_sums()), valid)
    labelled = per_code.join(site_names(sites), "code", "left").select(
        "code", C.site_label("code", "display_name").alias("site_label"), "total_population", "pas", "ots")
    total = per_code.agg(F.sum("total_population").alias("total_population"), F.sum("pas").alias("pas"),
                         F.sum("ots").alias("ots")).select(
        F.lit(None).cast("string").alias("code"), F.lit(None).cast("string").alias("site_label"),
        "total_population", "pas", "ots")
    both = labelled.unionByName(total)
    return both.withColumn("exposure_ratio", C.ratio("ots", "pas"))


def site_map_points(ff: DataFrame, valid: DataFrame, sites: DataFrame) -> DataFrame:
    """Hourly population per coordinate pair of the listed sites that appear in footfall."""
    per_code = only_valid(ff.groupBy("code").agg(
        C.sum_if(S.TOTAL_POPULATION, C.is_hourly()).alias("hourly_population")), valid)
    coords = sites.filter(F.col("site_id").isNotNull() & F.col("latitude_vendor").isNotNull()
                          & F.col("longitude_vendor").isNotNull()) \
        .select(F.col("site_id").alias("code"), F.col("longitude_vendor").alias("longitude"),
                F.col("latitude_vendor").alias("latitude"))
    codes = per_code.join(coords, "code", "inner")
    return codes.groupBy("longitude", "latitude").agg(
        F.sum("hourly_population").alias("hourly_population"), F.count_distinct("code").alias("sites"))


def filter_options(ff: DataFrame, sites: DataFrame) -> DataFrame:
    """Slicer values: sites and networks from the site table, months and hours from the footfall in one pass."""
    site = sites.filter(F.col("site_id").isNotNull()).select(F.lit("site").alias("dimension"),
                                                             F.col("site_id").alias("value"))
    network = sites.filter(F.length(F.trim(F.col("network"))) > 0).select(
        F.lit("network").alias("dimension"), F.col("network").alias("value"))
    hour = F.when(F.col("hour").between(0, 23), F.format_string("%02d:00", F.col("hour")))
    times = ff.select("year_month", "hour").distinct().select(F.inline(F.array(
        F.struct(F.lit("month").alias("dimension"), F.col("year_month").alias("value")),
        F.struct(F.lit("hour").alias("dimension"), hour.alias("value"))))).where("value is not null")
    return site.unionByName(network).unionByName(times).distinct()


def exposure_by_site(ratios: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Per-site exposure with its rank and the network quartiles on every row.

    The ranking window and the one-row quartiles both cover one row per listed
    site, bounded by the site dimension.
    """
    w = Window.orderBy(F.col("exposure_ratio").desc())
    ranked = ratios.withColumn("ratio_rank", F.when(F.col("exposure_ratio").isNotNull(),
                                                    F.rank().over(w)).cast("int"))
    # The quartiles are one row: attach them as one scalar subquery returning a
    # struct, evaluated once, with no join.
    q = quartiles.select(F.struct("p25_exposure", "median_exposure", "p75_exposure")).scalar()
    return ranked.select(
        "code", "pas", "ots", "exposure_ratio", "ratio_rank",
        q["p25_exposure"].alias("p25_exposure"), q["median_exposure"].alias("median_exposure"),
        q["p75_exposure"].alias("p75_exposure"),
    )


def exposure_scatter(ff: DataFrame) -> DataFrame:
    """PaS and OTS per site and ratio band of its whole-day rows, both above 0."""
    rows = ff.filter(C.is_daily()).withColumn("band", C.ratio_band(S.OTS, S.PAS, F.lit(True)))
    agg = rows.groupBy("code", "band").agg(F.sum(S.PAS).alias("pas"), F.sum(S.OTS).alias("ots"))
    return agg.filter((F.col("pas") > 0) & (F.col("ots") > 0))


def calendar_dimension(spark_range_df: DataFrame) -> DataFrame:
    """Attributes of each date in a frame with one ``date`` column."""
    d = F.col("date")
    return spark_range_df.select(
        d,
        F.year(d).alias("year"), F.month(d).alias("month_no"), F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"), F.date_format(d, "MM - yyyy").alias("month_year"),
        F.dayofmonth(d).alias("day"), C.weekday_no(d).alias("weekday_no"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        F.when(C.weekday_no(d) >= 6, F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("day_type"),
        C.week_of_year(d).alias("week_of_year"),
        F.date_sub(d, C.weekday_no(d) - 1).alias("week_start"),
        F.quarter(d).alias("quarter_no"), F.concat(F.lit("Qtr "), F.quarter(d)).alias("quarter"),
    )


def viewshed_polygons(sites: DataFrame, points: int = 64) -> DataFrame:
    """A closed ring of ``points + 1`` [lon, lat] pairs around each site, radius in metres."""
    rows = sites.filter(F.col("latitude_vendor").isNotNull() & F.col("longitude_vendor").isNotNull()
                        & F.col("viewing_radius_vendor").isNotNull())
    lat, lon, r = F.col("latitude_vendor"), F.col("longitude_vendor"), F.col("viewing_radius_vendor").cast("double")
    step = 2 * math.pi / points

    def point(i):
        a = i.cast("double") * F.lit(step)
        p_lat = lat + r / F.lit(111320.0) * F.cos(a)
        p_lon = lon + r / (F.lit(111320.0) * F.cos(F.radians(lat))) * F.sin(a)
        return F.array(F.bround(p_lon, 6), F.bround(p_lat, 6))

    ring = F.transform(F.sequence(F.lit(0), F.lit(points)), point)
    return rows.select("site_id", ring.alias("ring"))


def viewshed_geojson(polygons: DataFrame) -> DataFrame:
    """Each site's viewshed as the text of a GeoJSON feature, which map tools read."""
    geometry = F.struct(F.lit("Polygon").alias("type"), F.array("ring").alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), F.struct("site_id").alias("properties"), geometry.alias("geometry"))
    return polygons.select("site_id", F.to_json(feature).alias("geojson"))
