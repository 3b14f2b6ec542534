"""Data-quality measures: how far hourly sums of each metric stray from the whole day.

A registry lists the 12 footfall metrics; adding one is a new entry.  All
measures of a grouping come from one aggregate with two conditional columns
per metric, then ``inline`` turns them into one row per metric.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passerby.functions import columns as C


@dataclass(frozen=True)
class Metric:
    sort: int
    column: str
    how: str            # "avg" or "sum"
    valid_only: bool    # count listed sites only


# The 12 validation metrics in display order; the last three are the headline KPIs.
METRICS = [
    Metric(1, "dwell_time", "avg", False),
    Metric(2, "extrapolated_number_of_signals", "sum", False),
    Metric(3, "extrapolated_signals_2", "sum", False),
    Metric(4, "number_of_eye_contacts", "sum", False),
    Metric(5, "number_of_eye_contacts_weighted", "sum", False),
    Metric(6, "extrapolated_number_of_eye_contacts_weighted", "sum", False),
    Metric(7, "extrapolated_number_of_eye_contacts_weighted_2", "sum", False),
    Metric(8, "number_of_signals", "sum", False),
    Metric(9, "number_of_users", "sum", False),
    Metric(10, "extrapolated_number_of_users", "sum", True),
    Metric(11, "extrapolated_users_2", "sum", True),
    Metric(12, "extrapolated_number_of_eye_contacts", "sum", True),
]
# Metrics drawn on the stability chart: the three signal metrics are left out.
TREND_METRICS = [1, 4, 5, 6, 7, 9, 10, 11, 12]


def metric_aggregates(ff: DataFrame, by: list[str], metrics: list[Metric] = METRICS,
                      valid: DataFrame | None = None, all_groups: bool = False) -> DataFrame:
    """Daily and hourly values of every metric per ``by``, in two aggregation levels.

    Rows are first reduced per ``by`` and screen code (sums, plus counts for
    averaged metrics); only those small partial rows meet the site list, and
    a second aggregate combines them.  Metrics marked ``valid_only`` count
    listed codes only when ``valid`` (distinct codes) is given.  No fact row
    is ever joined.  ``all_groups`` also keeps groups without daily and hourly
    rows, with null values.
    """
    rows = ff if all_groups else ff.filter(C.is_daily() | C.is_hourly())
    keys = list(dict.fromkeys([*by, "code"]))
    parts = []
    for m in metrics:
        for p, cond in (("d", C.is_daily()), ("h", C.is_hourly())):
            v = F.when(cond, F.col(m.column).cast("double"))
            parts.append(F.sum(v).alias(f"s{p}{m.sort}"))
            if m.how == "avg":
                parts.append(F.count(v).alias(f"n{p}{m.sort}"))
    per_code = rows.groupBy(*keys).agg(*parts)
    checked = valid is not None and any(m.valid_only for m in metrics)
    if checked:
        per_code = per_code.join(valid.select("code", F.lit(True).alias("listed")), "code", "left")
    cols = []
    for m in metrics:
        ok = F.coalesce(F.col("listed"), F.lit(False)) if (m.valid_only and checked) else F.lit(True)
        for p in ("d", "h"):
            total = F.sum(F.when(ok, F.col(f"s{p}{m.sort}")))
            if m.how == "avg":
                n = F.sum(F.when(ok, F.col(f"n{p}{m.sort}")))
                total = F.when(n > 0, total / n)
            cols.append(total.alias(f"{p}{m.sort}"))
    return per_code.groupBy(*by).agg(*cols)


def metric_long(wide: DataFrame, by: list[str], metrics: list[Metric] = METRICS) -> DataFrame:
    """One row per group and metric with qa_daily, qa_hourly and qa_inflation."""
    entries = [F.struct(F.lit(m.sort).alias("metric_sort"), F.lit(m.column).alias("metric"),
                        F.col(f"d{m.sort}").alias("qa_daily"), F.col(f"h{m.sort}").alias("qa_hourly"))
               for m in metrics]
    long = wide.select(*by, F.inline(F.array(*entries)))
    return long.withColumn("qa_inflation", C.ratio("qa_hourly", "qa_daily")) \
        .withColumn("metric_sort", F.col("metric_sort").cast("int"))


def metric_validation(ff: DataFrame, valid: DataFrame) -> DataFrame:
    long = metric_long(metric_aggregates(ff, [], valid=valid), [])
    return long.select("metric_sort", "metric", "qa_daily", "qa_hourly", "qa_inflation")


def qa_measures(ff: DataFrame) -> DataFrame:
    """The 27 per-metric measures of the nine non-KPI metrics in one wide row, all codes."""
    metrics = [m for m in METRICS if not m.valid_only]
    wide = metric_aggregates(ff, [], metrics)
    cols = []
    for m in metrics:
        cols += [F.col(f"d{m.sort}").alias(f"{m.column}_daily"), F.col(f"h{m.sort}").alias(f"{m.column}_hourly"),
                 C.ratio(f"h{m.sort}", f"d{m.sort}").alias(f"{m.column}_ratio")]
    return wide.select(*cols)


def site_metric_matrix(ff: DataFrame, valid: DataFrame) -> DataFrame:
    """Per code and metric, with an additivity band per cell.

    Every code gets all 12 metrics, even when it has no whole-day or hourly rows.
    """
    long = metric_long(metric_aggregates(ff, ["code"], valid=valid, all_groups=True), ["code"])
    return long.select("code", "metric_sort", "qa_daily", "qa_hourly", "qa_inflation",
                       C.inflation_band("qa_inflation").alias("inflation_band"))


def inflation_trend(ff: DataFrame, valid: DataFrame) -> DataFrame:
    """Inflation of the charted metrics for every month that has footfall."""
    metrics = [m for m in METRICS if m.sort in TREND_METRICS]
    wide = metric_aggregates(ff.filter(F.col("year_month").isNotNull()), ["year_month"], metrics, valid, all_groups=True)
    return metric_long(wide, ["year_month"], metrics).select("year_month", "metric_sort", "qa_inflation")


def inflation_stability(ff: DataFrame, valid: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """Months where a metric's inflation strays from its own mean level by more than ``tolerance``."""
    wide = metric_aggregates(ff.filter(F.col("year_month").isNotNull()), ["year_month"], valid=valid, all_groups=True)
    long = metric_long(wide, ["year_month"]).select("metric_sort", "year_month",
                                                    F.col("qa_inflation").alias("inflation"))
    # One row per metric and month: the window holds at most 12 partitions of months.
    mean = F.avg("inflation").over(Window.partitionBy("metric_sort"))
    out = long.withColumn("mean_inflation", mean)
    dev = C.ratio("inflation", "mean_inflation") - 1
    out = out.withColumn("deviation", dev)
    return out.withColumn("unstable", F.when(F.col("deviation").isNotNull(), F.abs("deviation") > tolerance))


TOTAL_LEVELS = {"site": ["network", "code"], "network": ["network"], "all": []}


def metric_totals(ff: DataFrame, sites: DataFrame) -> DataFrame:
    """All metrics per site, network and the whole estate, by month and overall.

    Every figure is worked out from the rows of its own group: averages from
    sums and counts, ratios from the group's sums, never from figures of a
    lower level.  ``sites`` has ``site_id`` and ``network``; codes it doesn't
    list form a group of their own and don't count for the headline KPIs.
    """
    parts, combined = [], []
    for m in METRICS:
        for p, cond in (("d", C.is_daily()), ("h", C.is_hourly())):
            value, place = F.when(cond, F.col(m.column).cast("double")), f"{p}{m.sort}"
            parts += [F.sum(value).alias(f"s{place}"), F.count(value).alias(f"n{place}")]
            counted = F.col("listed").isNotNull() if m.valid_only else F.lit(True)
            total = F.sum(F.when(counted, F.col(f"s{place}")))
            combined.append((C.ratio(total, F.sum(f"n{place}")) if m.how == "avg" else total).alias(place))
    per_screen = ff.groupBy("code", "year_month").agg(*parts)
    listed = sites.where("site_id is not null").select(F.col("site_id").alias("code"), "network", F.lit(True).alias("listed"))
    rows = per_screen.join(listed, "code", "left")
    levels = [F.struct(F.lit(level).alias("level"), F.lit(period).alias("period"),
                       *[(F.col(c) if c in keys else F.lit(None).cast("string")).alias(c) for c in ("network", "code")],
                       (F.col("year_month") if period == "month" else F.lit(None).cast("string")).alias("year_month"))
              for level, keys in TOTAL_LEVELS.items() for period in ("month", "total")]
    group = ["level", "period", "network", "code", "year_month"]
    # The rows to repeat for each level are one per screen and month.
    values = [c for c in per_screen.columns if c not in group]
    wide = rows.select("listed", *values, F.inline(F.array(*levels))).where("period = 'total' or year_month is not null").groupBy(*group).agg(*combined)
    return metric_long(wide, group).select(*group, "metric_sort", "metric", "qa_daily", "qa_hourly", "qa_inflation")
