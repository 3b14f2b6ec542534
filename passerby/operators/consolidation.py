"""One current row per footfall cell out of overlapping deliveries.

The same cell is often reported again: a file arrives twice, late rows follow
in the next month's file, a later file corrects earlier figures.  Here the
newest report of a cell wins and is kept whole.  How new a report is follows
from its file and line alone, never from the order in which files arrived, so
loading the same files in any order gives the same table.

Files are numbered from oldest to newest.  This number and the line make one
whole number per row, and every figure is picked by the largest one: a plain
hash aggregation with a partial step in each task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passerby import schemas as S
from passerby.functions import columns as C

CELL = ["code", "date", "hour", "radius", "movement_modality", "visitation_modality"]
LINE_BITS = 32


def delivery_order(footfall_raw: DataFrame) -> DataFrame:
    """Delivered files from oldest to newest: ``source_file``, ``year``, ``month`` and ``file_no``.

    A file belongs to the year and month that most of its rows name; files of
    the same month are ordered by copy number and name.  The table has a row
    for each delivery, so one task can number them.
    """
    files = footfall_raw.groupBy("source_file").agg(
        F.mode("year", deterministic=True).cast("int").alias("year"), F.mode("month", deterministic=True).cast("int").alias("month"))
    copy = F.coalesce(F.regexp_extract("source_file", r" \((\d+)\)\.csv$", 1).try_cast("int"), F.lit(0))
    oldest_first = Window.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first(), copy, "source_file")
    return files.withColumn("file_no", F.row_number().over(oldest_first))


def in_order(ff: DataFrame, files: DataFrame) -> DataFrame:
    """Footfall rows with ``newest``, a number that is larger for newer reports."""
    # One row for each delivery is small at any volume of footfall.
    ranked = ff.join(F.broadcast(files.select("source_file", "file_no")), "source_file")
    return ranked.withColumn("newest", F.shiftleft(F.col("file_no").cast("bigint"), LINE_BITS) + F.col("line_no"))


def missing_parts() -> Column:
    """Names of the cell's parts that a row lacks."""
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in CELL]), lambda c: c.isNotNull())


def complete() -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in CELL])


def quarantined_footfall(ff: DataFrame) -> DataFrame:
    """Rows that belong to no cell, with the names of the parts they lack."""
    return ff.where(~complete()).withColumn("missing", missing_parts())


def consolidated_footfall(ff: DataFrame, files: DataFrame) -> DataFrame:
    """The newest row of every cell, with the number of ``reports`` and whether their figures differed (``restated``).

    Rows that lack a part of the cell are left to ``quarantined_footfall``.
    """
    figures = F.xxhash64(F.array(*[F.col(m).isNull() for m in S.FOOTFALL_METRICS]), *S.FOOTFALL_METRICS)
    merged = in_order(ff.where(complete()), files).withColumn("figures", figures).groupBy(*CELL).agg(
        *[F.max_by(m, "newest").alias(m) for m in S.FOOTFALL_METRICS], F.max("newest").alias("newest"),
        F.count("*").alias("reports"), (F.min("figures") != F.max("figures")).alias("restated"))
    named = merged.withColumn("file_no", F.shiftright("newest", LINE_BITS).cast("int")).join(
        F.broadcast(files.select("file_no", "source_file")), "file_no")
    grand_total = (F.col("movement_modality") == "All") & (F.col("visitation_modality") == "All")
    return named.select(
        *CELL, F.when(grand_total, 1).otherwise(0).alias("is_grand_total"), *S.FOOTFALL_METRICS, "source_file",
        F.col("newest").bitwiseAND((1 << LINE_BITS) - 1).alias("line_no"), C.year_month_of_date("date").alias("year_month"), "reports", "restated")


def restatements_by_file(consolidated: DataFrame) -> DataFrame:
    """Per file, how many current cells come from it and how many of these changed earlier figures."""
    return consolidated.groupBy("source_file").agg(
        F.count("*").alias("cells"), F.count_if("restated").alias("restated_cells"))


def delivery_revisions(ff: DataFrame, files: DataFrame) -> DataFrame:
    """How each month's whole-day population stood after every delivery period that touched it.

    A cell's figure after a period is that of its newest report so far.  Each
    change is worked out per cell and then added up over the periods, which
    are few for a month.
    """
    periods = files.select("file_no", F.col("year").alias("delivery_year"), F.col("month").alias("delivery_month"))
    period = ["delivery_year", "delivery_month"]
    cell = ["year_month", "code", "date", "radius"]
    daily = in_order(ff.where(C.is_daily() & complete()), files).join(F.broadcast(periods), "file_no")
    reported = daily.groupBy(*cell, *period).agg(F.max_by(S.TOTAL_POPULATION, "newest").alias("now"))
    oldest_first = [F.col(c).asc_nulls_first() for c in period]
    before = Window.partitionBy(*cell).orderBy(*oldest_first)
    changed = reported.withColumn("first", F.row_number().over(before) == 1).withColumn("was", F.lag("now").over(before))
    steps = changed.groupBy("year_month", *period).agg(
        F.count_if("first").alias("added_cells"),
        F.count_if(~F.col("first") & ~F.col("now").eqNullSafe(F.col("was"))).alias("restated_cells"),
        F.sum(F.coalesce("now", F.lit(0.0)) - F.coalesce("was", F.lit(0.0))).alias("more"),
        F.sum(F.col("now").isNotNull().cast("int") - F.col("was").isNotNull().cast("int")).alias("more_known"))
    so_far = Window.partitionBy("year_month").orderBy(*oldest_first)
    running = so_far.rowsBetween(Window.unboundedPreceding, 0)
    state = steps.withColumn("cells", F.sum("added_cells").over(running)).withColumn(
        "population", F.when(F.sum("more_known").over(running) > 0, F.sum("more").over(running)))
    return state.select("year_month", *period, "cells", "population", "added_cells", "restated_cells",
                        F.lag("population").over(so_far).alias("previous_population"))


def monthly_levels(daily: DataFrame) -> DataFrame:
    """Each screen's average daily population per month (``month`` counts months since year 0)."""
    known = daily.where(C.is_daily() & F.col(S.TOTAL_POPULATION).isNotNull())
    per_date = known.groupBy("code", "date").agg(F.sum(S.TOTAL_POPULATION).alias("population"))
    month = F.year("date") * 12 + F.month("date") - 1
    return per_date.groupBy("code", month.alias("month")).agg(F.avg("population").alias("level"))


def like_for_like_growth(consolidated: DataFrame, sites: DataFrame) -> DataFrame:
    """Each network's daily audience against the same month a year earlier, over screens measured in both.

    A screen that joined or left in between would look like growth or loss, so
    it doesn't count in that month.  Every level is entered for its own month
    and for the one a year later, which compares them in one grouping.
    """
    level = F.col("level")
    entries = monthly_levels(consolidated).select("code", F.inline(F.array(
        F.struct(F.col("month").alias("month"), level.alias("now"), F.lit(None).cast("double").alias("ago")),
        F.struct((F.col("month") + 12).alias("month"), F.lit(None).cast("double").alias("now"), level.alias("ago")))))
    comparable = entries.groupBy("code", "month").agg(F.max("now").alias("now"), F.max("ago").alias("ago")).where("now is not null and ago is not null")
    networks = sites.where("site_id is not null and network is not null").select(F.col("site_id").alias("code"), "network")
    out = comparable.join(networks, "code").groupBy("network", "month").agg(
        F.count("*").alias("comparable_sites"), F.sum("now").alias("population"), F.sum("ago").alias("population_year_ago"))
    year_month = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return out.select("network", year_month.alias("year_month"), "comparable_sites", "population", "population_year_ago",
                      C.ratio("population", "population_year_ago").alias("growth_ratio"))


def reporting_gaps(ff: DataFrame, sites: DataFrame) -> DataFrame:
    """Every unbroken run of dates on which an active site has no whole-day population.

    The span runs from the first to the last date that any active site
    reports.  A site without any report has one gap, the whole span.
    """
    active = sites.where("is_active = 1 and site_id is not null").select("site_id")
    reports = ff.where(C.is_daily() & F.col("date").isNotNull() & F.col(S.TOTAL_POPULATION).isNotNull()).select(
        F.col("code").alias("site_id"), "date").distinct().join(active, "site_id", "left_semi")
    span = reports.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    # The days before and after the span close the runs at its ends.
    edges = active.select("site_id", F.explode(F.array(F.date_sub(first, 1), F.date_add(last, 1))).alias("date"))
    by_date = Window.partitionBy("site_id").orderBy("date")
    runs = reports.unionByName(edges).withColumn("next", F.lead("date").over(by_date)).where(F.datediff("next", "date") > 1)
    gap_end = F.date_sub("next", 1)
    return runs.select("site_id", F.date_add("date", 1).alias("gap_start"), gap_end.alias("gap_end"),
                       (F.datediff("next", "date") - 1).cast("bigint").alias("days"), (gap_end == last).alias("ongoing"))
