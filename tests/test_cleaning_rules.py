"""Cleaning rules on small hand-built deliveries, odd rows included.

The profiles below are made up for the tests.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passerby import schemas as S
from passerby.functions import columns as C
from passerby.operators import cleaning


def demo_schema() -> T.StructType:
    fields = [T.StructField("display_name", T.StringType()), T.StructField("movement_modality", T.StringType()),
              T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
              T.StructField("radius", T.IntegerType()), T.StructField("month", T.IntegerType()),
              T.StructField("hour", T.IntegerType()), T.StructField("year", T.IntegerType())]
    fields += [T.StructField(c, T.DoubleType()) for c in S.AGE_GENDER_COLUMNS + S.AGE_TOTAL_COLUMNS + S.CLASS_COLUMNS]
    fields += [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    return T.StructType(fields)


def profile(name, movement, radius, line, male=50.0, female=50.0, grade=None):
    values = {c: 0.0 for c in S.AGE_GENDER_COLUMNS + S.AGE_TOTAL_COLUMNS + S.CLASS_COLUMNS}
    values[S.age_column("20_24", "M")] = male
    values[S.age_column("20_24", "F")] = female
    values["t1_1agetm_reach"] = male
    values["t9_2_pa_reach"] = grade
    row = [name, movement, 51.0, 0.1, radius, 5, 14, 2026]
    row += [values[c] for c in S.AGE_GENDER_COLUMNS + S.AGE_TOTAL_COLUMNS + S.CLASS_COLUMNS]
    return tuple(row + ["May26_Test_Demographics.csv", line])


def test_radius_collapse_keeps_smallest_radius_then_first_line(spark):
    rows = [profile("50033 - Test", "ALL", 183, 2, 49.48, 50.52), profile("50033 - Test", "ALL", 50, 3, 49.0, 51.0),
            profile("50033 - Test", "ALL", 50, 4, 10.0, 90.0), profile("50033 - Test", "PEDESTRIANS", 183, 5)]
    wide = cleaning.clean_demographics(spark.createDataFrame(rows, demo_schema()))
    got = {r["movement_modality"]: (r["radius"], r[S.age_column("20_24", "M")]) for r in wide.collect()}
    assert got == {"All": (50, 49.0), "Pedestrians": (183, 50.0)}
    long = cleaning.age_long(wide).filter(F.col("movement_modality") == "All")
    assert abs(long.agg(F.sum("reach_pct")).collect()[0][0] - 100.0) < 1e-9


def test_placeholder_and_all_female_profiles_are_dropped(spark):
    rows = [profile("50001 - A", "ALL", 50, 2, 0.0, 0.0), profile("50002 - B", "ALL", 50, 3, 0.0, 100.0),
            profile("50003 - C", "ALL", 50, 4, 0.004, 99.0), profile("50004 - D", "ALL", 50, 5, 40.0, 60.0)]
    wide = cleaning.clean_demographics(spark.createDataFrame(rows, demo_schema()))
    # 0.004 male counts twice (its band and the male total): 0.008 is still under the 0.01 threshold.
    assert sorted(r["code"] for r in wide.collect()) == ["50004"]


def test_class_long_drops_null_cells_and_labels_segments(spark):
    rows = [profile("50001 - A", "ALL", 50, 2, grade=None), profile("50002 - B", "ALL", 50, 3, grade=12.5)]
    long = cleaning.class_long(cleaning.clean_demographics(spark.createDataFrame(rows, demo_schema())))
    a = long.filter(F.col("source_column") == "t9_2_pa_reach").collect()
    assert [(r["code"], r["segment"], r["breakdown"]) for r in a] == [("50002", "Social Grade PA",
                                                                       "Social Grade")]
    assert long.filter(F.col("reach_pct").isNull()).count() == 0


def test_footfall_null_modality_is_never_a_grand_total(spark):
    cols = ", ".join(f"{c} {t}" for c, t in [
        ("code", "string"), ("radius", "int"), ("hour", "int"), ("day", "int"), ("month", "int"), ("year", "int"),
        ("movement_modality", "string"), ("visitation_modality", "string")])
    metrics = ", ".join(f"{m} double" for m in S.FOOTFALL_METRICS)
    schema = f"{cols}, {metrics}, source_file string, line_no long"
    base = [1.0] * len(S.FOOTFALL_METRICS)
    rows = [("50001", 50, 25, 1, 3, 2025, None, "ALL", *base, "f.csv", 2),
            ("50001", 50, 25, 1, 3, 2025, "all", "All", *base, "f.csv", 3),
            ("50001", 50, 25, 30, 2, 2025, "ALL", "ALL", *base, "f.csv", 4)]
    got = cleaning.clean_footfall(spark.createDataFrame(rows, schema)).orderBy("line_no").collect()
    assert [r["is_grand_total"] for r in got] == [0, 1, 1]
    assert got[0]["movement_modality"] is None
    assert got[2]["date"] is None and got[2]["year_month"] is None


words = st.text(alphabet="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ_ 0123-", min_size=0, max_size=20)


@settings(max_examples=60, deadline=None)
@given(st.lists(words, min_size=1, max_size=8))
def test_title_case_matches_python_title_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(C.title_case("v").alias("t"))
    twice = once.select(C.title_case("t").alias("t2"), "t")
    for r, v in zip(twice.collect(), values):
        assert r["t"] == v.title()
        assert r["t2"] == r["t"]
