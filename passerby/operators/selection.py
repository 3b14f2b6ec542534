"""Report selections: which filter reaches which fact.

A ``Selection`` holds what a report user picked.  Each fact takes only the
filters that reach it:

| Filter | Footfall | Demographics | Age long | Class long | Affinity |
|---|---|---|---|---|---|
| Site id, name, network | yes | yes | yes | yes | yes |
| Date range, months | by day | no | by month | by month | no |
| Hours | yes | yes | yes | yes | yes |
| Movement group, visitation | yes | no | no | no | yes |
| Gender, age bracket | no | no | yes | no | no |
| Class breakdown | no | no | no | yes | no |

Site attributes become a semi-join against the chosen site ids (a small,
distinct list); everything else is a plain filter that Catalyst pushes to the
scan.  Hour 25 never matches an hour selection, so whole-day figures are
blank under one, as in the report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passerby.functions import columns as C


@dataclass(frozen=True)
class Selection:
    site_ids: tuple[str, ...] | None = None
    site_names: tuple[str, ...] | None = None
    networks: tuple[str, ...] | None = None
    date_from: str | None = None      # inclusive, YYYY-MM-DD
    date_to: str | None = None        # exclusive, YYYY-MM-DD
    months: tuple[str, ...] | None = None
    hours: tuple[int, ...] | None = None
    movement_groups: tuple[str, ...] | None = None
    visitations: tuple[str, ...] | None = None
    genders: tuple[str, ...] | None = None
    age_brackets: tuple[str, ...] | None = None
    breakdowns: tuple[str, ...] | None = None

    @property
    def picks_sites(self) -> bool:
        return any(v is not None for v in (self.site_ids, self.site_names, self.networks))


def chosen_sites(sites: DataFrame, sel: Selection) -> DataFrame:
    """Distinct site ids matching the site filters of a selection, as column ``code``."""
    cond = F.col("site_id").isNotNull()
    if sel.site_ids is not None:
        cond = cond & F.col("site_id").isin(*sel.site_ids)
    if sel.site_names is not None:
        cond = cond & F.col("display_name").isin(*sel.site_names)
    if sel.networks is not None:
        cond = cond & F.col("network").isin(*sel.networks)
    return sites.filter(cond).select(F.col("site_id").alias("code")).distinct()


def _sites(df: DataFrame, sites: DataFrame, sel: Selection) -> DataFrame:
    return df.join(chosen_sites(sites, sel), "code", "left_semi") if sel.picks_sites else df


def _by_day(sel: Selection) -> Column:
    """Rows of the chosen dates.  Their months are asked for as well, which prunes tables written by month."""
    cond = _by_month(sel) if sel.date_from or sel.date_to else F.lit(True)
    if sel.date_from is not None:
        cond = cond & (F.col("date") >= F.lit(sel.date_from).cast("date"))
    if sel.date_to is not None:
        cond = cond & (F.col("date") < F.lit(sel.date_to).cast("date"))
    if sel.months is not None:
        cond = cond & F.col("year_month").isin(*sel.months)
    return cond


def _by_month(sel: Selection, month_col: str = "year_month") -> Column:
    """A month survives when any selected date falls in it."""
    m = F.col(month_col)
    cond = F.lit(True)
    if sel.date_from is not None:
        cond = cond & (m >= F.date_format(F.lit(sel.date_from).cast("date"), "yyyy-MM"))
    if sel.date_to is not None:
        cond = cond & (m <= F.date_format(F.date_sub(F.lit(sel.date_to).cast("date"), 1), "yyyy-MM"))
    if sel.months is not None:
        cond = cond & m.isin(*sel.months)
    return cond


def _hours(sel: Selection) -> Column:
    return F.col("hour").isin(*sel.hours) if sel.hours is not None else F.lit(True)


def _modalities(sel: Selection) -> Column:
    cond = F.lit(True)
    if sel.movement_groups is not None:
        cond = cond & C.movement_group().isin(*sel.movement_groups)
    if sel.visitations is not None:
        cond = cond & F.col("visitation_modality").isin(*sel.visitations)
    return cond


def select_footfall(ff: DataFrame, sites: DataFrame, sel: Selection) -> DataFrame:
    return _sites(ff.filter(_by_day(sel) & _hours(sel) & _modalities(sel)), sites, sel)


def select_affinity(affinity: DataFrame, sites: DataFrame, sel: Selection) -> DataFrame:
    return _sites(affinity.filter(_hours(sel) & _modalities(sel)), sites, sel)


def select_demographics(wide: DataFrame, sites: DataFrame, sel: Selection) -> DataFrame:
    return _sites(wide.filter(_hours(sel)), sites, sel)


def select_age_long(age_long: DataFrame, sites: DataFrame, sel: Selection) -> DataFrame:
    cond = _by_month(sel) & _hours(sel)
    if sel.genders is not None:
        cond = cond & F.col("gender").isin(*sel.genders)
    if sel.age_brackets is not None:
        cond = cond & F.col("age_bracket").isin(*sel.age_brackets)
    return _sites(age_long.filter(cond), sites, sel)


def select_class_long(class_long: DataFrame, sites: DataFrame, sel: Selection) -> DataFrame:
    cond = _by_month(sel, "year_month_key") & _hours(sel)
    if sel.breakdowns is not None:
        cond = cond & F.col("breakdown").isin(*sel.breakdowns)
    return _sites(class_long.filter(cond), sites, sel)


def site_header(sites: DataFrame, sel: Selection) -> DataFrame:
    """``<name> - site id <id>`` when the selection names one site, else ``Multiple sites``."""
    chosen = sites.join(chosen_sites(sites, sel).withColumnRenamed("code", "site_id"), "site_id", "left_semi") \
        if sel.picks_sites else sites
    agg = chosen.agg(F.count_distinct("site_id").alias("n_ids"), F.count_distinct("display_name").alias("n_names"),
                     F.max("site_id").alias("site_id"), F.max("display_name").alias("display_name"))
    one = (F.col("n_ids") == 1) & (F.col("n_names") == 1)
    return agg.select(F.when(one, F.concat(F.col("display_name"), F.lit(" - site id "), F.col("site_id")))
                      .otherwise(F.lit("Multiple sites")).alias("site_header"))


def class_title(sel: Selection) -> str:
    """``Audience by <breakdown>`` for a single chosen breakdown, else ``Audience by class``."""
    one = sel.breakdowns[0].lower() if sel.breakdowns is not None and len(set(sel.breakdowns)) == 1 else "class"
    return f"Audience by {one}"
