"""Audits and the delivery manifest on small hand-built deliveries.

The file names and figures below are made up for the tests.
"""

from __future__ import annotations
from passerby.operators import deliveries as D

FOOTFALL_COLS = ("code string, radius int, hour int, day int, month int, year int, movement_modality string, "
                 "visitation_modality string, number_of_users long, number_of_signals long, dwell_time double, "
                 "reach double, extrapolated_number_of_users double, extrapolated_number_of_signals double, "
                 "extrapolated_users_2 double, extrapolated_signals_2 double, number_of_eye_contacts long, "
                 "number_of_eye_contacts_weighted long, extrapolated_number_of_eye_contacts double, "
                 "extrapolated_number_of_eye_contacts_weighted double, "
                 "extrapolated_number_of_eye_contacts_weighted_2 double, source_file string, line_no long")


def footfall_rows(spark, rows):
    full = []
    for r in rows:
        code, hour, day, month, year, f, line = r
        full.append((code, 50 if hour is not None else None, hour, day, month, year,
                     "ALL" if hour is not None else None, "ALL" if hour is not None else None,
                     *([1, 1, 1.0, 1.0, 1.0, 1.0, 10.0, 1.0, 1, 1, 1.0, 1.0, 1.0] if hour is not None else [None] * 13),
                     f, line))
    return spark.createDataFrame(full, FOOTFALL_COLS)


def test_manifest_statuses_and_modal_period(spark):
    rows = []
    # A re-delivered copy, a legacy name, a name already canonical and a file with no period.
    for name, ym, n in [("03_Mar25_Vista01_Footfall.csv", (2025, 3), 3), ("03_Mar25_Vista01_Footfall (1).csv", (2025, 3), 2),
                        ("2025_04_Apr_Vista01_Footfall.csv", (2025, 4), 2), ("04_Apr25_Vista01_Footfall.csv", (2025, 4), 2),
                        ("junk_Vista01_Footfall.csv", (None, None), 2)]:
        for i in range(n):
            rows.append((name, ym[0], ym[1]))
    rows.append(("03_Mar25_Vista01_Footfall.csv", 2025, 2))  # a stray late row of February
    rows += [("tie_Vista01_Footfall.csv", 2025, 5), ("tie_Vista01_Footfall.csv", 2025, 6)]
    raw = spark.createDataFrame(rows, "source_file string, year int, month int")
    got = {r["source_file"]: (r["year"], r["month"], r["canonical_name"], r["status"], r["rows"])
           for r in D.delivery_manifest({"footfall": raw}).collect()}
    assert got["03_Mar25_Vista01_Footfall (1).csv"] == (2025, 3, "2025_03_Mar_Vista01_Footfall.csv", "planned", 2)
    assert got["03_Mar25_Vista01_Footfall.csv"] == (2025, 3, "2025_03_Mar_Vista01_Footfall.csv", "duplicate", 4)
    assert got["2025_04_Apr_Vista01_Footfall.csv"][3] == "standard"
    assert got["04_Apr25_Vista01_Footfall.csv"][3] == "duplicate"
    assert got["junk_Vista01_Footfall.csv"] == (None, None, None, "unreadable", 2)
    assert got["tie_Vista01_Footfall.csv"][:2] == (2025, 5)


def test_files_of_any_network_stay_current(spark):
    """A made-up network whose files carry no vendor token: one file a month, two of them named by the standard."""
    names = [("2025_01_Jan_Harbour_Footfall.csv", 1), ("2025_02_Feb_Harbour_Footfall.csv", 2), ("Mar25_Harbour_Footfall.csv", 3)]
    raw = spark.createDataFrame([(n, 2025, m) for n, m in names], "source_file string, year int, month int")
    manifest = D.delivery_manifest({"footfall": raw})
    assert {r["source_file"] for r in D.current_files(manifest).collect()} == {n for n, _ in names}
    assert "2025_03_Mar_Harbour_Footfall.csv" in {r["canonical_name"] for r in manifest.collect()}


def test_current_files_prefers_canonical_then_most_rows(spark):
    manifest = spark.createDataFrame(
        [("footfall", "a (1).csv", "2025_03_Mar_Vista01_Footfall.csv", "planned", 5),
         ("footfall", "a.csv", "2025_03_Mar_Vista01_Footfall.csv", "duplicate", 9),
         ("footfall", "2025_04_Apr_Vista01_Footfall.csv", "2025_04_Apr_Vista01_Footfall.csv", "standard", 1),
         ("footfall", "b.csv", "2025_04_Apr_Vista01_Footfall.csv", "duplicate", 7),
         ("footfall", "c.csv", None, "unreadable", 3)],
        "feed string, source_file string, canonical_name string, status string, rows long")
    chosen = sorted(r[0] for r in D.current_files(manifest).collect())
    assert chosen == ["2025_04_Apr_Vista01_Footfall.csv", "a.csv"]
    reasons = {r[0]: r[1] for r in D.excluded_files(manifest).collect()}
    assert set(reasons) == {"a (1).csv", "b.csv", "c.csv"}


def test_discover_matches_feed_name_rules(spark):
    raw = spark.createDataFrame([("x_Footfall.CSV",), ("y Brand_Affinity.csv",), ("z_demographics.csv",),
                                 ("notes.txt",), ("other.csv",)], "source_file string")
    got = {(r[0], r[1]) for r in D.discover_deliveries({"footfall": raw}).collect()}
    assert got == {("x_Footfall.CSV", "footfall"), ("y Brand_Affinity.csv", "affinity"),
                   ("z_demographics.csv", "demographics")}
