"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from passerby import schemas as S
from passerby.functions import columns as C


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_title_case_runs_of_letters(spark):
    vals = ["NON_PEDESTRIANS", "Car_City", "car_highway", "ALL", None, "", "x1y", "résidents", "a  b"]
    got = [r[0] for r in one_col(spark, vals).select(C.title_case("v")).collect()]
    assert got == ["Non_Pedestrians", "Car_City", "Car_Highway", "All", None, "", "X1Y", "Résidents", "A  B"]


def test_known_spellings_agree_with_general_title_case(spark):
    vals = ["ALL", "all", "Pedestrians", "NON_PEDESTRIANS", "CAR_CITY", "WORKERS", "weird_Value", None]
    df = one_col(spark, vals).select(C.title_case("v").alias("a"),
                                     C.title_case_known("v", S.MOVEMENT_VALUES + S.VISITATION_VALUES).alias("b"))
    assert all(r["a"] == r["b"] for r in df.collect())


def test_site_key_normalisation(spark):
    vals = [" 50123.0\t", "50123", "TBC", "50123.5", None, "", "1e3", "  ", "-7"]
    got = [r[0] for r in one_col(spark, vals).select(C.normalise_site_key("v")).collect()]
    assert got == ["50123", "50123", None, None, None, None, "1000", None, "-7"]


def test_flags(spark):
    vals = ["TRUE", "Yes ", "y", "1.0", "active", "no", "0", "inactive", "junk", "", None, " false", "N"]
    got = [r[0] for r in one_col(spark, vals).select(C.normalise_flag("v")).collect()]
    assert got == [1, 1, 1, 1, 1, 0, 0, 0, None, None, None, 0, 0]


def test_real_date_rejects_impossible_dates(spark):
    rows = [(2025, 2, 30), (2025, 4, 31), (2024, 2, 29), (2025, 2, 29), (None, 1, 1), (2025, 13, 1), (2025, 12, 31)]
    df = spark.createDataFrame(rows, "y int, m int, d int")
    got = [r[0] for r in df.select(C.real_date("y", "m", "d")).collect()]
    assert got == [None, None, dt.date(2024, 2, 29), None, None, None, dt.date(2025, 12, 31)]


def test_week_of_year_counts_from_first_january(spark):
    df = spark.createDataFrame([(dt.date(2025, 12, 29),), (dt.date(2025, 1, 1),), (dt.date(2025, 1, 6),),
                                (dt.date(2026, 1, 4),)], "d date")
    got = [r[0] for r in df.select(C.week_of_year("d")).collect()]
    assert got == [53, 1, 2, 1]


def test_period_title_forms(spark):
    rows = [(dt.date(2026, 3, 1), dt.date(2026, 5, 31)), (dt.date(2026, 3, 1), dt.date(2026, 3, 1)),
            (dt.date(2025, 12, 30), dt.date(2026, 1, 2)), (None, None)]
    df = spark.createDataFrame(rows, "a date, b date")
    got = [r[0] for r in df.select(C.period_title("a", "b")).collect()]
    assert got == ["1 Mar – 31 May 2026", "1 Mar 2026", "30 Dec 2025 – 2 Jan 2026", "No period"]


def test_ratio_band_boundaries(spark):
    rows = [(23.0, 100.0), (40.0, 100.0), (56.0, 100.0), (22.99, 100.0), (0.0, 100.0), (5.0, 0.0),
            (5.0, None), (None, 100.0)]
    df = spark.createDataFrame(rows, "o double, p double")
    got = [r[0] for r in df.select(C.ratio_band("o", "p", F.lit(True))).collect()]
    assert got == ["3 - Below median", "2 - Above median", "1 - Top 25%", "4 - Bottom 25%",
                   "5 - OTS=0 (anomaly)", "0 - No data", "0 - No data", "5 - OTS=0 (anomaly)"]


def test_inflation_band(spark):
    df = one_col(spark, [0.994, 0.995, 1.0049, 1.005, None], "double")
    got = [r[0] for r in df.select(C.inflation_band("v")).collect()]
    assert got == ["below", "additive", "additive", "above", None]


def test_cluster_partition_sizing():
    from passerby.session import cluster_shuffle_partitions
    assert cluster_shuffle_partitions(0) == 200
    assert cluster_shuffle_partitions(100 * (1 << 30)) == 800
    assert cluster_shuffle_partitions(100 * (1 << 40)) == 8192


def test_site_keys_are_plain_numbers_only(spark):
    given = {"50123.0": "50123", " 50123\t": "50123", "50123D": None, "0x1p3": None, "NaN": None, "50123.5": None, "TBC": None, "": None}
    rows = spark.createDataFrame([(k,) for k in given], "k string").select("k", C.normalise_site_key("k").alias("v")).collect()
    assert {r["k"]: r["v"] for r in rows} == given
