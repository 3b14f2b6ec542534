"""Turning demographic percentages into people.

A profile is a percentage split for one screen, month and hour.  It becomes
an audience only when weighted by that screen's footfall for the same month
and hour: grand-total rows summed over radii, days and files.  The footfall
side is aggregated to (code, year_month, hour) first, so the join matches at
most one weight per profile row and never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passerby import schemas as S
from passerby.functions import columns as C
from passerby.operators import cleaning
from passerby.operators.footfall_measures import only_valid, share_of_total

WEIGHT_KEY = ["code", "year_month", "hour"]


def hourly_weights(ff: DataFrame, metric: str = S.TOTAL_POPULATION) -> DataFrame:
    """W(code, year_month, hour): the metric summed over grand-total rows.

    Rows with a null key cannot match a profile and are left out before the shuffle.
    """
    rows = ff.filter((F.col("is_grand_total") == 1) & F.col("code").isNotNull()
                     & F.col("year_month").isNotNull() & F.col("hour").isNotNull())
    return rows.groupBy(*WEIGHT_KEY).agg(F.sum(metric).alias("weight")).filter(F.col("weight").isNotNull())


def weighted_wide(wide: DataFrame, ff: DataFrame, valid: DataFrame | None,
                  metric: str = S.TOTAL_POPULATION) -> DataFrame:
    """All-movement wide profiles joined to their hourly weight: one join row per profile.

    Joining before the unpivot moves one row per profile through the shuffle
    instead of 14 (age) or 29 (class) rows.
    """
    weights = hourly_weights(ff, metric)
    if valid is not None:
        weights = only_valid(weights, valid)
    rows = wide.filter(F.col("movement_modality") == "All")
    return rows.join(weights, WEIGHT_KEY, "inner")


def weighted_age(wide: DataFrame, ff: DataFrame, valid: DataFrame | None,
                 metric: str = S.TOTAL_POPULATION) -> DataFrame:
    """Age-bracket by gender rows of weighted profiles, with weight and audience."""
    long = cleaning.age_long(weighted_wide(wide, ff, valid, metric), carry=("weight",))
    return long.withColumn("audience", F.col("reach_pct") / 100.0 * F.col("weight"))


def weighted_class(wide: DataFrame, ff: DataFrame, valid: DataFrame | None,
                   metric: str = S.TOTAL_POPULATION) -> DataFrame:
    """Class segment rows of weighted profiles, with weight and audience."""
    long = cleaning.class_long(weighted_wide(wide, ff, valid, metric), carry=("weight",))
    return long.withColumn("audience", F.col("reach_pct") / 100.0 * F.col("weight"))


def audience_by_age_gender(weighted: DataFrame, name: str = "audience") -> DataFrame:
    return weighted.groupBy("age_bracket", "gender").agg(F.sum("audience").alias(name))


BRACKET_COLUMNS = ["under_18", "age_18_24", "age_25_34", "age_35_44", "age_45_54", "age_55_64", "age_65_plus"]


def age_gender_columns(weighted: DataFrame, by: list[str]) -> DataFrame:
    """Audience by gender and by bracket as columns, one row per ``by`` group."""
    cols = [
        C.sum_if("audience", F.col("gender") == "M").alias("male"),
        C.sum_if("audience", F.col("gender") == "F").alias("female"),
    ]
    for name, (bracket, _) in zip(BRACKET_COLUMNS, S.AGE_BRACKETS):
        cols.append(C.sum_if("audience", F.col("age_bracket") == bracket).alias(name))
    return weighted.groupBy(*by).agg(*cols)


def hourly_population(ff: DataFrame, by: list[str]) -> DataFrame:
    """Sum of total population over hourly grand-total rows, per ``by``."""
    return ff.filter(C.is_hourly()).groupBy(*by).agg(F.sum(S.TOTAL_POPULATION).alias("hourly_population"))


def age_gender_matrix(weighted: DataFrame, ff_valid: DataFrame) -> DataFrame:
    """Per site: audience by gender and bracket, gender shares of its hourly population."""
    m = age_gender_columns(weighted, ["code"])
    pop = hourly_population(ff_valid, ["code"])
    out = m.join(pop, "code", "left")
    return out.select("code", "male", "female", *BRACKET_COLUMNS,
                      C.ratio("male", "hourly_population").alias("male_pct"),
                      C.ratio("female", "hourly_population").alias("female_pct"))


def hourly_age_gender(weighted: DataFrame, ff: DataFrame, valid: DataFrame) -> DataFrame:
    """Audience by gender and bracket per hour, with gender shares of the hour's listed-site population."""
    m = age_gender_columns(weighted, ["hour"])
    per_code = only_valid(ff.filter(F.col("is_grand_total") == 1).groupBy("code", "hour").agg(
        F.sum(S.TOTAL_POPULATION).alias("p")), valid)
    pop = per_code.groupBy("hour").agg(F.sum("p").alias("hourly_population"))
    out = m.join(pop, "hour", "left").filter(F.col("hour").between(0, 23))
    return out.select(F.col("hour").cast("int"), "male", "female", *BRACKET_COLUMNS,
                      C.ratio("male", "hourly_population").alias("male_pct"),
                      C.ratio("female", "hourly_population").alias("female_pct"))


def class_profile(weighted_class: DataFrame) -> DataFrame:
    """Audience per class segment and its share within its breakdown."""
    agg = weighted_class.groupBy("breakdown", "source_column").agg(F.sum("audience").alias("audience"))
    return share_of_total(agg, "audience", ["breakdown"]).withColumnRenamed("audience_share", "class_pct")


def site_profile(matrix: DataFrame, sites: DataFrame, ff_valid: DataFrame) -> DataFrame:
    """Profile card per site: name, hourly population, gender and age shares."""
    pop = hourly_population(ff_valid, ["code"])
    names = sites.select(F.col("site_id").alias("code"), "display_name").filter(F.col("code").isNotNull())
    out = matrix.select("code", "male", "female", *BRACKET_COLUMNS).join(names, "code", "left") \
        .join(pop, "code", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ["male", "female", *BRACKET_COLUMNS]}
    genders = z["male"] + z["female"]
    brackets = z[BRACKET_COLUMNS[0]]
    for b in BRACKET_COLUMNS[1:]:
        brackets = brackets + z[b]
    shares = [C.ratio(z[b], brackets).alias("share_" + b.replace("age_", "")) for b in BRACKET_COLUMNS]
    return out.select("code", "display_name", "hourly_population",
                      C.ratio(z["male"], genders).alias("male_share"),
                      C.ratio(z["female"], genders).alias("female_share"), *shares)


def top_sites_for_audience(weighted: DataFrame, sites: DataFrame, gender: str = "F", bracket: str = "45-54",
                           hour: int = 8, n: int = 20) -> DataFrame:
    """Sites ranked by audience of one gender, bracket and hour; ties at the boundary kept.

    Spark keeps only the first ``n`` ranks of each task before it ranks all.
    """
    rows = weighted.filter((F.col("gender") == gender) & (F.col("age_bracket") == bracket) & (F.col("hour") == hour))
    per_code = rows.groupBy("code").agg(F.sum("audience").alias("audience")).filter(F.col("audience").isNotNull())
    ranked = per_code.withColumn("rank", F.rank().over(Window.orderBy(F.col("audience").desc()))).filter(F.col("rank") <= n)
    names = sites.select(F.col("site_id").alias("code"), "display_name").filter(F.col("code").isNotNull())
    return ranked.join(names, "code", "left").select(
        "code", C.site_label("code", "display_name").alias("site_label"), "audience", F.col("rank").cast("int"))


def audience_reconciliation(wide: DataFrame, ff: DataFrame, valid: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per listed site, month and hour: does the weighted male and female audience equal the population?

    A profile's percentages add up to 100, so the audience is right when one
    profile applies.  A profile delivered in two files doubles it and fails.
    The weight is the same for all profiles of a key, so their percentages are
    added up first and each key is weighted once.
    """
    population = only_valid(hourly_weights(ff), valid).where(F.col("hour").between(0, 23)).withColumnRenamed("weight", "population")
    applying = wide.where((F.col("movement_modality") == "All") & F.col("radius").isNotNull())
    by_gender = [F.sum(sum((F.coalesce(S.age_column(b, g), F.lit(0.0)) for b in S.AGE_BANDS if S.age_column(b, g) in wide.columns), F.lit(0.0)))
                 .alias(g) for g in S.GENDERS]
    shares = applying.groupBy(*WEIGHT_KEY).agg(*by_gender, F.size(F.collect_set("source_file")).cast("bigint").alias("profiles"))
    people = F.col("population") / 100.0
    out = population.join(shares, WEIGHT_KEY, "left").select(
        *WEIGHT_KEY, "population", (F.col("M") * people).alias("male"), (F.col("F") * people).alias("female"),
        F.coalesce("profiles", F.lit(0)).alias("profiles"))
    ratio = C.ratio(F.col("male") + F.col("female"), "population")
    return out.withColumn("audience_ratio", ratio).withColumn("reconciles", F.abs(F.col("audience_ratio") - 1) <= tolerance)
