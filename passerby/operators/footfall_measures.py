"""Audience measures over the cleaned footfall cube.

The cube stores its own totals as rows: hour 25 is the deduplicated day and
``All`` the deduplicated total of a modality.  Headline KPIs therefore read
only whole-day grand-total rows; hourly sums count exposures, not people.

Every measure filters first (hour predicates reach the Parquet scan), then
aggregates with Spark's partial/final hash aggregation, and only then joins
the small site list.  A screen holding a large share of the rows is thus
reduced to one partial row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passerby import schemas as S
from passerby.functions import columns as C

KPIS = list(S.KPI_COLUMNS.items())


def kpi_sums(cond: Column | None = None, prefix: str = "") -> list[Column]:
    """total_population, pas and ots summed over rows meeting ``cond``."""
    out = []
    for name, metric in KPIS:
        value = F.col(metric) if cond is None else F.when(cond, F.col(metric))
        out.append(F.sum(value).alias(f"{prefix}{name}"))
    return out


def only_valid(df: DataFrame, valid: DataFrame, key: str = "code") -> DataFrame:
    """Rows whose code is a listed site (a semi-join: repeated ids on the right do no harm)."""
    return df.join(valid.select(F.col("code").alias(key)), key, "left_semi")


def with_validity(df: DataFrame, valid: DataFrame, name: str = "has_valid_site") -> DataFrame:
    flags = valid.select("code", F.lit(True).alias(name))
    return df.join(flags, "code", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


# --------------------------------------------------------------------------- KPIs

def daily_kpis(ff: DataFrame, valid: DataFrame) -> DataFrame:
    rows = ff.filter(C.is_daily() & F.col("year_month").isNotNull())
    agg = rows.groupBy("code", "year_month").agg(*kpi_sums())
    return only_valid(agg, valid).select("code", "year_month", "total_population", "pas", "ots")


def hourly_kpis(ff: DataFrame, valid: DataFrame) -> DataFrame:
    rows = ff.filter(C.is_hourly() & F.col("year_month").isNotNull())
    agg = rows.groupBy("code", "year_month").agg(*kpi_sums())
    return only_valid(agg, valid).select("code", "year_month", "total_population", "pas", "ots")


def kpi_inflation(ff: DataFrame, valid: DataFrame) -> DataFrame:
    rows = ff.filter(C.is_daily() | C.is_hourly())
    agg = rows.groupBy("code").agg(*kpi_sums(C.is_daily(), "d_"), *kpi_sums(C.is_hourly(), "h_"))
    agg = only_valid(agg, valid)
    return agg.select("code", *[C.ratio(f"h_{n}", f"d_{n}").alias(f"{n}_inflation") for n, _ in KPIS])


def kpis_by_segment(ff: DataFrame, axis: str) -> DataFrame:
    """Whole-day KPIs per segment of one modality axis, the other axis held at ``All``."""
    other = "visitation_modality" if axis == "movement_modality" else "movement_modality"
    rows = ff.filter((F.col("hour") == S.HOUR_WHOLE_DAY) & (F.col(other) == "All")
                     & (F.col("is_grand_total") == 0) & F.col("year_month").isNotNull())
    return rows.groupBy(axis, "year_month").agg(*kpi_sums())


def average_per_day(ff: DataFrame, valid: DataFrame) -> DataFrame:
    rows = ff.filter((C.is_daily() | C.is_hourly()) & F.col("date").isNotNull())
    per_day = rows.groupBy("code", "date").agg(*kpi_sums(C.is_daily(), "d_"), *kpi_sums(C.is_hourly(), "h_"))
    per_code = per_day.groupBy("code").agg(
        *[F.avg(f"d_{n}").alias(f"avg_daily_{n}") for n, _ in KPIS],
        *[F.avg(f"h_{n}").alias(f"avg_hourly_{n}") for n, _ in KPIS],
    )
    return only_valid(per_code, valid)


def top_screens(ff: DataFrame, n: int = 10) -> DataFrame:
    """Per month, the ``n`` screens with the most OTS (ties broken by code)."""
    rows = ff.filter(C.is_daily() & F.col("year_month").isNotNull())
    agg = rows.groupBy("code", "year_month").agg(*kpi_sums())
    w = Window.partitionBy("year_month").orderBy(F.col("ots").desc_nulls_last(), F.col("code").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(
        "year_month", F.col("rank").cast("int"), "code", "total_population", "pas", "ots",
        C.round_half_up(C.ratio(F.col("ots") * 100.0, "pas"), 1).alias("ots_pct_of_pas"),
    )


def exposure_ratio(ff: DataFrame, valid: DataFrame) -> DataFrame:
    rows = ff.filter(C.is_daily())
    agg = rows.groupBy("code").agg(F.sum(S.PAS).alias("pas"), F.sum(S.OTS).alias("ots"))
    agg = only_valid(agg, valid)
    r = C.ratio("ots", "pas")
    return agg.select("code", "pas", "ots", r.alias("exposure_ratio"),
                      C.round_half_up(r * 100.0, 1).alias("ots_pct_of_pas"))


def exposure_quartiles(ratios: DataFrame) -> DataFrame:
    """Exact inclusive, interpolated 25th, 50th and 75th percentiles of the per-site ratio.

    The input holds one value per listed site, so the single aggregate is
    bounded by the size of the site dimension, not by the footfall volume.
    """
    q = F.percentile(F.col("exposure_ratio"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = ratios.filter(F.col("exposure_ratio").isNotNull()).agg(q.alias("q"))
    return agg.select(F.col("q")[0].alias("p25_exposure"), F.col("q")[1].alias("median_exposure"),
                      F.col("q")[2].alias("p75_exposure"))


def network_site_quartiles(ratios: DataFrame, sites: DataFrame) -> DataFrame:
    """Exposure quartiles of each network's own sites beside those of all sites; networks without a value are listed too."""
    networks = sites.where("network is not null").select("network", F.col("site_id").alias("code"))
    known = ratios.where("exposure_ratio is not null").select("code", "exposure_ratio")
    q = F.percentile(F.col("exposure_ratio"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    own = networks.join(known, "code", "left").groupBy("network").agg(F.count("exposure_ratio").alias("sites"), q.alias("q"))
    names = [name for _, name in QUARTILE_NAMES]
    overall = exposure_quartiles(ratios)
    return own.select("network", "sites", *[F.get("q", F.lit(i)).alias(name) for i, name in enumerate(names)],
                      *[overall.select(name).scalar().alias(f"all_{name}") for name in names])


QUARTILE_NAMES = [(0.25, "p25_exposure"), (0.5, "median_exposure"), (0.75, "p75_exposure")]


def approx_exposure_quartiles(ratios: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of the per-site ratio from one bounded-memory quantile sketch.

    Each is the value at position p * (n - 1), rounded half up, in a grid of
    1,001 quantiles: the exact nearest rank for small tables, and within a
    thousandth of it for large ones.
    """
    grid = F.percentile_approx("exposure_ratio", [i / 1000 for i in range(1001)], accuracy)
    agg = ratios.agg(grid.alias("grid"), F.count("exposure_ratio").alias("n"))

    def quartile(p: float) -> F.Column:
        rank = F.floor(p * (F.col("n") - 1) + 0.5)
        return F.get("grid", F.round(1000 * (rank + 0.5) / F.col("n")).cast("int"))

    return agg.select(*[quartile(p).alias(name) for p, name in QUARTILE_NAMES])


def _counts_by_month(ff: DataFrame, distinct_fn) -> DataFrame:
    """Distinct screens per month and over all rows in one pass (a rollup)."""
    daily_code = F.when(C.is_daily(), F.col("code"))
    agg = ff.rollup("year_month").agg(
        distinct_fn(F.col("code")).alias("sites_selected"),
        distinct_fn(daily_code).alias("total_screens"),
        F.grouping_id().alias("g"),
    )
    detail_null = (F.col("g") == 0) & F.col("year_month").isNull()
    return agg.filter(~detail_null).select(
        "year_month", F.col("sites_selected").cast("bigint"), F.col("total_screens").cast("bigint"))


def screen_counts(ff: DataFrame) -> DataFrame:
    """Exact distinct screens per month and overall.

    Rows are first reduced to one per month and screen (with whether it has a
    whole-day total), so the distinct counts run over that small table rather
    than expanding every footfall row.
    """
    per_screen = ff.groupBy("year_month", "code").agg(F.max(C.is_daily().cast("int")).alias("has_daily"))
    agg = per_screen.rollup("year_month").agg(
        F.count_distinct("code").alias("sites_selected"),
        F.count_distinct(F.when(F.col("has_daily") == 1, F.col("code"))).alias("total_screens"),
        F.grouping_id().alias("g"),
    )
    detail_null = (F.col("g") == 0) & F.col("year_month").isNull()
    return agg.filter(~detail_null).select(
        "year_month", F.col("sites_selected").cast("bigint"), F.col("total_screens").cast("bigint"))


def approx_screen_counts(ff: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct screens per month from theta sketches of 2^log_entries entries.

    A sketch counts exactly until it is full and within about 1% beyond, so
    every month takes the same way.
    """
    return _counts_by_month(ff, lambda c: F.coalesce(
        F.theta_sketch_estimate(F.theta_sketch_agg(c, log_entries)), F.lit(0)))


def site_radius(ff: DataFrame, valid: DataFrame) -> DataFrame:
    agg = ff.filter(C.is_daily()).groupBy("code").agg(F.max("radius").cast("int").alias("site_radius_m"))
    return only_valid(agg, valid)


def ratio_bands(ff: DataFrame) -> DataFrame:
    daily = C.is_daily()
    pas, ots = F.col(S.PAS), F.col(S.OTS)
    r = F.when(daily & pas.isNotNull() & (pas != 0) & ots.isNotNull(), ots / pas)
    return ff.select("source_file", "line_no", "code", r.alias("ratio"),
                     C.ratio_band(ots, pas, daily).alias("band"))


def segment_audience(ff: DataFrame) -> DataFrame:
    """Hourly population per segment of each axis and its share of the axis's segments."""
    movement, visitation = F.col("movement_modality"), F.col("visitation_modality")
    segments = (F.when((movement == "All") & (visitation != "All"), F.struct(F.lit("visitation").alias("axis"), visitation.alias("segment")))
                .when((visitation == "All") & (movement != "All"), F.struct(F.lit("movement").alias("axis"), movement.alias("segment"))))
    sums = ff.filter((F.col("hour") != S.HOUR_WHOLE_DAY) & segments.isNotNull()).groupBy("movement_modality", "visitation_modality").agg(
        F.sum(S.TOTAL_POPULATION).alias("population"))
    return share_of_total(sums.select(segments.alias("s"), "population").select("s.*", "population"), "population", ["axis"]).select(
        "axis", "segment", "population", F.col("population_share").alias("share"))


def share_of_total(df: DataFrame, value: str, within: list[str]) -> DataFrame:
    """Each row's share of the sum of ``value`` over its group (run on aggregated rows)."""
    total = F.sum(value).over(Window.partitionBy(*within))
    return df.withColumn(f"{value}_share", C.ratio(F.col(value), total))


def hour_sum_vs_daily(ff: DataFrame) -> DataFrame:
    rows = ff.filter(F.col("is_grand_total") == 1)
    agg = rows.groupBy("code", "date").agg(
        C.sum_if(S.TOTAL_POPULATION, F.col("hour").between(0, 23)).alias("hourly_population"),
        C.sum_if(S.TOTAL_POPULATION, F.col("hour") == S.HOUR_WHOLE_DAY).alias("daily_population"),
    )
    return agg.withColumn("inflation", C.ratio("hourly_population", "daily_population"))


def modality_overlap(ff: DataFrame, axis: str) -> DataFrame:
    """Per hourly cell: the ``All`` user count against the sum of the axis's segments."""
    other = "visitation_modality" if axis == "movement_modality" else "movement_modality"
    rows = ff.filter((F.col(other) == "All") & (F.col("hour") != S.HOUR_WHOLE_DAY))
    a = F.col(axis)
    agg = rows.groupBy("code", "date", "radius", "hour").agg(
        F.max(F.when(a == "All", F.col("number_of_users"))).alias("all_users"),
        F.sum(F.when(a.isNotNull() & (a != "All"), F.col("number_of_users"))).alias("segment_users"),
    )
    agg = agg.filter(F.col("all_users").isNotNull() & F.col("segment_users").isNotNull())
    return agg.select("code", "date", "radius", "hour", F.col("all_users").cast("bigint"),
                      F.col("segment_users").cast("bigint"),
                      (F.col("segment_users") > F.col("all_users")).alias("overlap"))


def overlap_summary(ff: DataFrame) -> DataFrame:
    """Per axis, how many hourly cells there are and in how many the segments exceed the total; one grouping serves both axes."""
    movement, visitation, users = F.col("movement_modality"), F.col("visitation_modality"), F.col("number_of_users")
    cells = ff.filter((F.col("hour") != S.HOUR_WHOLE_DAY) & ((movement == "All") | (visitation == "All"))).groupBy("code", "date", "radius", "hour").agg(
        F.max(F.when((movement == "All") & (visitation == "All"), users)).alias("all"),
        F.sum(F.when((visitation == "All") & (movement != "All"), users)).alias("movement"),
        F.sum(F.when((movement == "All") & (visitation != "All"), users)).alias("visitation"))
    axes = [F.struct(F.lit(a).alias("axis"), F.col(a).alias("segments"), F.col("all").alias("total")) for a in ("movement", "visitation")]
    counts = cells.select(F.inline(F.array(*axes))).groupBy("axis").agg(
        F.count_if(F.col("segments").isNotNull() & F.col("total").isNotNull()).alias("cells"),
        F.count_if(F.col("segments") > F.col("total")).alias("cells_with_overlap"))
    pct = F.coalesce(C.round_half_up(C.ratio(F.col("cells_with_overlap") * 100.0, "cells"), 1), F.lit(0.0))
    return counts.select("axis", "cells", "cells_with_overlap", pct.alias("overlap_pct"))


def filter_scenarios(ff: DataFrame) -> DataFrame:
    """Population under four naive row filters per month, from one scan, against the daily figure."""
    gt = F.col("is_grand_total") == 1
    pop = S.TOTAL_POPULATION
    agg = ff.filter(F.col("year_month").isNotNull()).groupBy("year_month").agg(
        F.sum(pop).alias("A"),
        C.sum_if(pop, gt).alias("B"),
        C.sum_if(pop, C.is_hourly()).alias("C"),
        C.sum_if(pop, C.is_daily()).alias("D"),
    )
    long = agg.select("year_month", "D", F.inline(F.array(*[
        F.struct(F.lit(s).alias("scenario"), F.col(s).alias("total_population")) for s in "ABCD"])))
    return long.select("year_month", "scenario", "total_population",
                       C.round_half_up(C.ratio("total_population", "D"), 2).alias("factor_vs_d"))


def daypart_exposures(ff: DataFrame, hours: tuple[int, ...] = (7, 8, 9)) -> DataFrame:
    rows = ff.filter((F.col("is_grand_total") == 1) & F.col("hour").isin(*hours) & F.col("year_month").isNotNull())
    return rows.groupBy("year_month").agg(*kpi_sums(prefix="exposures_"))


def orphan_codes(ff: DataFrame, valid: DataFrame) -> DataFrame:
    total = F.col("is_grand_total") == 1
    per_code = ff.groupBy("code").agg(
        C.sum_if(S.TOTAL_POPULATION, total).alias("population_all_hours"),
        C.sum_if(S.TOTAL_POPULATION, total & (F.col("hour") == S.HOUR_WHOLE_DAY)).alias("population_daily"))
    return per_code.join(valid, "code", "left_anti").orderBy("code")


def inflation_by_site_quartile(ff: DataFrame, valid: DataFrame) -> DataFrame:
    """Population inflation per quarter of listed sites, quietest first.

    The ordering window runs over one row per listed site, so its single
    partition is bounded by the site dimension.
    """
    rows = ff.filter(C.is_daily() | C.is_hourly())
    per_code = only_valid(rows.groupBy("code").agg(
        C.sum_if(S.TOTAL_POPULATION, C.is_daily()).alias("daily_population"),
        C.sum_if(S.TOTAL_POPULATION, C.is_hourly()).alias("hourly_population"),
    ), valid).filter(F.col("daily_population").isNotNull())
    q = per_code.withColumn("quartile", F.ntile(4).over(Window.orderBy("daily_population", "code")))
    agg = q.groupBy("quartile").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("daily_population").alias("daily_population"),
        F.sum("hourly_population").alias("hourly_population"))
    return agg.select(F.col("quartile").cast("int"), F.col("sites").cast("bigint"), "daily_population",
                      "hourly_population", C.ratio("hourly_population", "daily_population").alias("inflation"))
