"""Cleaning the three monthly feeds into typed, analysis-ready tables.

Footfall and affinity cleaning are narrow projections and filters: no
shuffle, one pass over the scan.  Demographics needs one aggregation to
collapse the profile that is delivered once per radius.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passerby import schemas as S
from passerby.functions import columns as C


class MissingColumnsError(ValueError):
    """A delivery lacks columns the cleaning binds by name."""


def require_columns(df: DataFrame, needed: list[str], what: str) -> None:
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks columns {missing}")


# --------------------------------------------------------------------------- footfall

def footfall_empty_row() -> Column:
    """True for a footfall row holding nothing beyond its code and name."""
    return _all_null([c for c in S.FOOTFALL_NEEDED if c != "code"])


def _all_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def clean_footfall(raw: DataFrame, drop_empty: bool = True, flag_kept: bool = False) -> DataFrame:
    """The typed footfall cube.

    Drops rows whose every loaded field besides the code is null, builds a real
    date (null for impossible dates, row kept), title-cases both modalities and
    flags the grand total (both modalities ``All``, at any hour).  Hour 25,
    ``All`` rows, repeated lines and re-delivered files are all kept: they are
    what the measures choose from.

    ``drop_empty=False`` skips the empty-row test for callers that already
    require a non-null field (such as the hour): such rows are never empty,
    and the test would otherwise make every scan read all 21 columns.
    ``flag_kept=True`` keeps every row and adds a boolean ``kept`` instead,
    for audits that count raw and cleaned rows in one pass.
    """
    require_columns(raw, S.FOOTFALL_NEEDED + ["source_file", "line_no"], "footfall delivery")
    if flag_kept:
        kept = raw.withColumn("kept", ~footfall_empty_row())
    else:
        kept = raw.filter(~footfall_empty_row()) if drop_empty else raw
    date = C.real_date("year", "month", "day")
    mov = C.title_case_known("movement_modality", S.MOVEMENT_VALUES)
    vis = C.title_case_known("visitation_modality", S.VISITATION_VALUES)
    out = kept.select(
        F.col("code").cast("string").alias("code"),
        date.alias("date"),
        F.col("hour").cast("int").alias("hour"),
        F.col("radius").cast("int").alias("radius"),
        mov.alias("movement_modality"),
        vis.alias("visitation_modality"),
        F.when((mov == "All") & (vis == "All"), 1).otherwise(0).cast("int").alias("is_grand_total"),
        *[F.col(m) for m in S.FOOTFALL_METRICS],
        F.col("source_file"),
        F.col("line_no"),
        *([F.col("kept")] if flag_kept else []),
    )
    return out.withColumn("year_month", C.year_month_of_date("date"))


def footfall_dropped_rows(raw: DataFrame) -> DataFrame:
    """Rows the footfall cleaning drops as empty, counted per file and code."""
    return (raw.filter(footfall_empty_row()).groupBy("source_file", "code")
            .agg(F.count(F.lit(1)).alias("dropped_rows")))


# --------------------------------------------------------------------------- affinity

def affinity_placeholder(index: str = "brand_affinity_index") -> Column:
    """A zero placeholder row: non-null index under the threshold (null index stays)."""
    return F.col(index).isNotNull() & (F.col(index) < S.ZERO_AFFINITY_THRESHOLD)


def clean_affinity(raw: DataFrame, flag_kept: bool = False) -> DataFrame:
    """Brand affinity rows with hour from the interval and placeholders removed.

    Outliers are not capped; the index is an average-only measure downstream.
    ``flag_kept=True`` keeps every row and adds a boolean ``kept`` instead.
    """
    require_columns(raw, S.AFFINITY_DELIVERED + ["source_file", "line_no"], "affinity delivery")
    mov = C.title_case_known("movement_modality", S.MOVEMENT_VALUES)
    vis = C.title_case_known("visitation_modality", S.VISITATION_VALUES)
    rows = raw.withColumn("kept", ~affinity_placeholder()) if flag_kept else raw.filter(~affinity_placeholder())
    return rows.select(
        C.code_from_int("code").alias("code"),
        C.year_month_of("year", "month").alias("year_month"),
        (F.col("time_interval") - 1).cast("int").alias("hour"),
        F.col("radius").cast("int").alias("radius"),
        mov.alias("movement_modality"),
        vis.alias("visitation_modality"),
        F.when((mov == "All") & (vis == "All"), 1).otherwise(0).cast("int").alias("is_default"),
        F.col("brand_affinity_category_name"),
        F.col("brand_affinity_index").cast("double"),
        F.col("brand_affinity_dwell_time").cast("double"),
        F.col("proportion_of_target_users").cast("double"),
        F.col("source_file"),
        F.col("line_no"),
        *([F.col("kept")] if flag_kept else []),
    )


# --------------------------------------------------------------------------- demographics

PROFILE_KEY = ["code", "year_month", "hour", "movement_modality"]


def demographic_percentage_columns(df: DataFrame) -> list[str]:
    """Percentage columns kept by the cleaning, in delivered family order."""
    drop = set(S.AGE_TOTAL_COLUMNS)
    cols = [c for c in df.columns if c not in S.DEMOGRAPHICS_BASE and c not in ("source_file", "line_no")]
    kept = [c for c in cols if c not in drop and not c.startswith("unnamed")]
    ordered = []
    for prefix in ("t1_", "t9_", "t13_", "t14_"):
        ordered += [c for c in kept if c.startswith(prefix)]
    ordered += [c for c in kept if c not in ordered]
    return ordered


def check_age_bands(df: DataFrame) -> None:
    """Fail on an age column whose band is unknown, or on a delivery with no age columns."""
    known = set(S.AGE_GENDER_COLUMNS) | set(S.AGE_TOTAL_COLUMNS)
    age_cols = [c for c in df.columns if c.startswith("t1_1age")]
    unknown = [c for c in age_cols if c not in known]
    if unknown:
        raise ValueError(f"unknown age bands in columns {unknown}")
    if not any(c in df.columns for c in S.AGE_GENDER_COLUMNS):
        raise ValueError("demographics delivery has no age columns")


def male_reach_sum(df: DataFrame) -> Column:
    """Sum of the male age reach, nulls as 0.

    The placeholder test reads every column named ``t1_1age*m_reach``; that
    pattern also matches the male total, so the male share counts twice, and an
    all-female profile sums to 0 and is dropped.
    """
    males = [c for c in df.columns if c.startswith("t1_1age") and c.endswith("m_reach")]
    total = F.lit(0.0)
    for c in males:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return total


def demographics_kept(raw: DataFrame) -> DataFrame:
    """Demographic rows after the code, casing and placeholder steps, before the radius collapse."""
    require_columns(raw, S.DEMOGRAPHICS_BASE + ["source_file", "line_no"], "demographics delivery")
    check_age_bands(raw)
    pct = demographic_percentage_columns(raw)
    kept = raw.filter(male_reach_sum(raw) >= S.ZERO_PROFILE_THRESHOLD)
    return kept.select(
        C.code_from_display_name("display_name").alias("code"),
        C.year_month_of("year", "month").alias("year_month"),
        F.col("hour").cast("int").alias("hour"),
        F.col("radius").cast("int").alias("radius"),
        C.title_case_known("movement_modality", S.MOVEMENT_VALUES).alias("movement_modality"),
        *[F.col(c).cast("double").alias(c) for c in pct],
        F.col("source_file"),
        F.col("line_no"),
    )


def clean_demographics(raw: DataFrame, only: list[str] | None = None) -> DataFrame:
    """One profile per file, code, month, hour and movement.

    The vendor repeats a profile at each radius it measured; the copies carry
    no extra information and would double any weighted audience.  The smallest
    radius is kept (ties to the earliest line), which is an aggregation with a
    map-side partial step rather than a sort of whole groups.

    ``only`` names the percentage columns wanted.  Each is then picked by
    itself, which prunes the scan and lets Spark aggregate by hash.
    """
    kept = demographics_kept(raw)
    pct = [c for c in kept.columns if c not in PROFILE_KEY + ["radius", "source_file", "line_no"]]
    key = ["source_file", *PROFILE_KEY]
    if only is not None:
        pct = [c for c in pct if c in only]
        # Radius (null last), then line, in one number; files have fewer than 2^31 lines.
        place = F.shiftleft(F.coalesce(F.col("radius").cast("bigint"), F.lit(1 << 31)), 31) + F.col("line_no")
        best = kept.groupBy(*key).agg(*[F.min_by(c, place).alias(c) for c in ["radius", *pct]])
        return best.select("code", "year_month", "hour", "radius", "movement_modality", *pct, "source_file")
    order =F.struct(F.col("radius").isNull().alias("radius_missing"), F.col("radius"), F.col("line_no"))
    payload = F.struct("radius", *pct, "line_no")
    best = kept.groupBy(*key).agg(F.min_by(payload, order).alias("p"))
    return best.select(
        "code", "year_month", "hour", F.col("p.radius").alias("radius"), "movement_modality",
        *[F.col(f"p.{c}").alias(c) for c in pct], "source_file",
    )


def age_long(wide: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Fourteen rows per profile: seven age brackets by two genders.

    Each bracket is a row-wise sum of its band columns (nulls as 0), computed on
    the wide row before unpivoting, so no join or shuffle is needed.  Columns
    named in ``carry`` are copied onto every long row.
    """
    check_age_bands(wide)
    keys = ["code", "year_month", "hour", "radius", "movement_modality", "source_file", *carry]
    full = wide.filter(F.col("code").isNotNull() & F.col("year_month").isNotNull() & F.col("hour").isNotNull()
                       & F.col("radius").isNotNull() & F.col("movement_modality").isNotNull())
    entries = []
    for sort, (bracket, bands) in enumerate(S.AGE_BRACKETS):
        for g in S.GENDERS:
            total = F.lit(0.0)
            for b in bands:
                name = S.age_column(b, g)
                if name in wide.columns:
                    total = total + F.coalesce(F.col(name), F.lit(0.0))
            entries.append(F.struct(F.lit(bracket).alias("age_bracket"), F.lit(sort).alias("age_sort"),
                                    F.lit(g).alias("gender"), total.alias("reach_pct")))
    exploded = full.select(*keys, F.inline(F.array(*entries)))
    return exploded.select(
        "code", "year_month", "hour", "radius", "movement_modality", "age_bracket",
        F.col("age_sort").cast("int"), "gender", F.col("reach_pct").cast("double"), "source_file", *carry,
    )


def class_long(wide: DataFrame, carry: tuple[str, ...] = (), labels: dict[str, str] | None = None) -> DataFrame:
    """One row per profile and non-null social grade, occupation or industry cell.

    ``labels`` gives names to source columns in place of the usual ones.
    """
    class_cols = [c for c in wide.columns if any(c.startswith(p) for p, _ in S.CLASS_FAMILIES)]
    entries = [F.struct(F.lit(c).alias("source_column"), F.col(c).cast("double").alias("reach_pct"))
               for c in class_cols]
    cells = wide.select("code", "year_month", "hour", "movement_modality", "radius", "source_file", *carry,
                        F.inline(F.array(*entries))).filter(F.col("reach_pct").isNotNull())
    breakdown = F.lit(None).cast("string")
    for prefix, name in reversed(S.CLASS_FAMILIES):
        breakdown = F.when(F.col("source_column").startswith(prefix), F.lit(name)).otherwise(breakdown)
    return cells.select(
        "code",
        F.try_to_date(F.concat(F.col("year_month"), F.lit("-01")), "yyyy-MM-dd").alias("year_month"),
        F.col("year_month").alias("year_month_key"),
        "hour", "movement_modality", "radius",
        breakdown.alias("breakdown"),
        "source_column",
        C.lookup_or_keep("source_column", S.CLASS_SEGMENT_LABELS | (labels or {})).alias("segment"),
        "reach_pct", "source_file", *carry,
    )
