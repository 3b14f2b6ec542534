"""Column expressions used across the jobs.

Everything here builds a ``Column`` from Spark's own functions, so it runs
inside whole-stage code generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from passerby import schemas as S


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    ``NON_PEDESTRIANS`` becomes ``Non_Pedestrians``; other characters are kept,
    null stays null and the result is idempotent.  ``initcap`` would give
    ``Non_pedestrians`` because it only splits on spaces.
    """
    runs = F.regexp_extract_all(col_of(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(
        F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))),
        "",
    )


def title_case_known(c: str | Column, known: list[str]) -> Column:
    """``title_case`` with a fast path for the expected spellings.

    Title case depends only on the lower-cased text, so a known value is
    matched on its lower case by a plain ``CASE`` chain; only other values
    take the general per-character path.
    """
    low = F.lower(col_of(c))
    spellings = {k.lower(): k for k in known}
    out = None
    for lower_value, title in spellings.items():
        out = (F.when(low == lower_value, F.lit(title)) if out is None
               else out.when(low == lower_value, F.lit(title)))
    return out.otherwise(title_case(c)) if out is not None else title_case(c)


def normalise_site_key(c: str | Column) -> Column:
    """Site id as digits: trim spaces and tabs, read as a number, keep integral values.

    ``' 50123.0\\t'`` becomes ``'50123'``; ``TBC``, blank and ``50123.5`` become null.
    """
    text = F.trim(col_of(c).cast("string"), F.lit(" \t\r\n"))
    # A cast alone would also read hexadecimal numbers and type suffixes such as 50123D.
    num = F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), text).try_cast("double")
    as_long = num.try_cast("bigint")
    return F.when(as_long.isNotNull() & (as_long.cast("double") == num), as_long.cast("string"))


def code_from_int(c: str | Column) -> Column:
    """An integer code as decimal text; null stays null."""
    return col_of(c).cast("bigint").cast("string")


def code_from_display_name(c: str | Column) -> Column:
    """The site code of a demographic row: the first five characters of its name, trimmed."""
    return F.trim(F.substring(col_of(c), 1, 5))


def normalise_flag(c: str | Column) -> Column:
    """Mixed-spelling yes/no flag as 1, 0 or null (after trim and lower case)."""
    v = F.lower(F.trim(col_of(c).cast("string"), F.lit(" \t\r\n")))
    return F.when(v.isin(*S.FLAG_TRUE), F.lit(1)).when(v.isin(*S.FLAG_FALSE), F.lit(0)).cast("int")


def real_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The calendar date of year, month and day; null when any is null or no such date exists.

    ``make_date`` raises on an impossible date under ANSI mode, so it is only
    reached once the day is known to fit in its month.
    """
    y, m, d = col_of(year), col_of(month), col_of(day)
    ok = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    fits = d <= F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(ok, F.when(fits, F.make_date(y, m, d)))


def year_month_of(year: str | Column, month: str | Column) -> Column:
    """``YYYY-MM`` from a year and month; null when either is null (no range check, as delivered)."""
    y, m = col_of(year), col_of(month)
    return F.when(y.isNotNull() & m.isNotNull(), F.format_string("%d-%02d", y, m))


def year_month_of_date(c: str | Column) -> Column:
    """``YYYY-MM`` of a date, built from its year and month numbers (no per-row formatter)."""
    d = col_of(c)
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0"))


def sum_if(value: str | Column, cond: Column) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; null when no non-null value qualifies."""
    return F.sum(F.when(cond, col_of(value)))


def avg_if(value: str | Column, cond: Column) -> Column:
    return F.avg(F.when(cond, col_of(value)))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, null when either is null or the divisor is 0."""
    n, d = col_of(num), col_of(den)
    return F.when(d != 0, n / d)


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half away from zero, as the audit reports print it."""
    return F.round(col_of(c), places)


def movement_group(c: str | Column = "movement_modality") -> Column:
    """All and Pedestrians stay; any other value, null included, is Non_Pedestrians."""
    m = col_of(c)
    return F.when(m.isin("All", "Pedestrians"), m).otherwise(F.lit("Non_Pedestrians"))


def lookup_or_keep(c: str | Column, mapping: dict[str, str]) -> Column:
    """Replace values found in ``mapping``; pass the rest, null included, through."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, col_of(c)), col_of(c))


def gender_label(c: str | Column = "gender") -> Column:
    """Female for F, Male for M; other values pass through."""
    return lookup_or_keep(c, {"F": "Female", "M": "Male"})


def site_label(code: str | Column, name: str | Column) -> Column:
    """``<code> - <name>`` with a null name as empty text."""
    return F.concat(col_of(code), F.lit(" - "), F.coalesce(col_of(name), F.lit("")))


def is_daily(hour: str | Column = "hour", gt: str | Column = "is_grand_total") -> Column:
    """Whole-day grand-total row: the deduplicated day of the footfall cube."""
    return (col_of(gt) == 1) & (col_of(hour) == S.HOUR_WHOLE_DAY)


def is_hourly(hour: str | Column = "hour", gt: str | Column = "is_grand_total") -> Column:
    """Grand-total row of one hour of the day (0 to 23)."""
    return (col_of(gt) == 1) & col_of(hour).between(0, 23)


def ratio_band(ots: str | Column, pas: str | Column, applies: Column,
               cuts: tuple[float, float, float] = S.RATIO_BAND_CUTS) -> Column:
    """Band of an OTS / PaS ratio, first match wins.

    Rows the band does not apply to, or with no PaS, are ``0 - No data``; OTS of
    0 is an anomaly; the rest fall into four classes split at ``cuts``.
    """
    o, p = col_of(ots), col_of(pas)
    r = o / p
    low, mid, high = cuts
    return (
        F.when(~F.coalesce(applies, F.lit(False)) | p.isNull() | (p == 0), F.lit("0 - No data"))
        .when(o.isNull() | (o == 0), F.lit("5 - OTS=0 (anomaly)"))
        .when(r < low, F.lit("4 - Bottom 25%"))
        .when(r < mid, F.lit("3 - Below median"))
        .when(r < high, F.lit("2 - Above median"))
        .otherwise(F.lit("1 - Top 25%"))
    )


def inflation_band(c: str | Column, band: tuple[float, float] = S.ADDITIVE_BAND) -> Column:
    """below, additive or above, for an hourly / daily ratio; null stays null."""
    v = col_of(c)
    lo, hi = band
    return F.when(v < lo, F.lit("below")).when(v < hi, F.lit("additive")).when(v >= hi, F.lit("above"))


def week_of_year(c: str | Column) -> Column:
    """Week number with weeks starting on Monday and week 1 holding 1 January.

    Unlike ISO weeks, 2025-12-29 is week 53 of 2025.
    """
    d = col_of(c)
    jan1 = F.trunc(d, "year")
    offset = (F.dayofweek(jan1) + 5) % 7  # Monday 0 .. Sunday 6
    return (F.floor((F.dayofyear(d) - 1 + offset) / 7) + 1).cast("int")


def weekday_no(c: str | Column) -> Column:
    """Monday 1 to Sunday 7."""
    return ((F.dayofweek(col_of(c)) + 5) % 7 + 1).cast("int")


def short_date(c: str | Column, with_year: bool) -> Column:
    """``1 Mar`` or ``1 Mar 2026``: day without a leading zero and English month abbreviation."""
    return F.date_format(col_of(c), "d MMM yyyy" if with_year else "d MMM")


def period_title(first: str | Column, last: str | Column) -> Column:
    """Period text of a report header: one day, a range within a year, or across years."""
    f, l_ = col_of(first), col_of(last)
    dash = F.lit(" – ")
    return (
        F.when(f.isNull() | l_.isNull(), F.lit("No period"))
        .when(f == l_, short_date(f, True))
        .when(F.year(f) == F.year(l_), F.concat(short_date(f, False), dash, short_date(l_, True)))
        .otherwise(F.concat(short_date(f, True), dash, short_date(l_, True)))
    )
