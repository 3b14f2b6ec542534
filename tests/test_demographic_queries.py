"""Demographic queries against their DuckDB reference statements, plus reshaping laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from passerby import schemas as S
from passerby.plans import demographics as Q
from tests.sql_check import compare

CASES = [
    ("clean_demographics", Q.clean_demographics, Q.CLEAN_DEMOGRAPHICS_SQL),
    ("demographics_age_long", Q.demographics_age_long, Q.DEMOGRAPHICS_AGE_LONG_SQL),
    ("demographics_class_long", Q.demographics_class_long, Q.DEMOGRAPHICS_CLASS_LONG_SQL),
    ("weighted_profiles", Q.weighted_profiles, Q.WEIGHTED_PROFILES_SQL),
    ("age_audience", Q.age_audience, Q.AGE_AUDIENCE_SQL),
    ("age_impressions", Q.age_impressions, Q.AGE_IMPRESSIONS_SQL),
    ("age_gender_matrix", Q.age_gender_matrix, Q.AGE_GENDER_MATRIX_SQL),
    ("hourly_age_gender", Q.hourly_age_gender, Q.HOURLY_AGE_GENDER_SQL),
    ("class_profile", Q.class_profile, Q.CLASS_PROFILE_SQL),
    ("top_sites_for_audience", Q.top_sites_for_audience, Q.TOP_SITES_FOR_AUDIENCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, fn, sql):
    data_dir = f"{data_root}/{folder}"
    compare(fn(spark, data_dir), sql, data_dir)


def test_age_long_sums_to_profile(spark, sf001):
    wide = Q.clean_demographics(spark, sf001)
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in S.AGE_GENDER_COLUMNS), F.lit(0.0))
    keys = ["source_file", "code", "year_month", "hour", "movement_modality"]
    expected = wide.dropna(subset=keys + ["radius"]).select(*keys, total.alias("t"))
    got = Q.demographics_age_long(spark, sf001).groupBy(*keys).agg(F.sum("reach_pct").alias("s"))
    bad = expected.join(got, keys).filter(F.abs(F.col("t") - F.col("s")) > 1e-6).count()
    assert bad == 0
    assert got.count() == expected.count()


def test_class_share_sums_to_one(spark, sf001):
    rows = Q.class_profile(spark, sf001).groupBy("breakdown").agg(F.sum("class_pct").alias("s")).collect()
    assert rows and all(abs(r["s"] - 1) < 1e-9 for r in rows)


def test_radius_collapse_keeps_one_profile_per_key(spark, sf001):
    wide = Q.clean_demographics(spark, sf001)
    keys = ["source_file", "code", "year_month", "hour", "movement_modality"]
    assert wide.groupBy(*keys).count().filter("count > 1").count() == 0
