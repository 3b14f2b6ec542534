"""Reading and writing delivered text files; all file contents are made up for the tests."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from passerby import schemas as S
from passerby.plans import jobs
from passerby.sources import delimited


def footfall_line(columns: list[str], **values: object) -> str:
    return ",".join(str(values.get(c, "")) for c in columns)


@pytest.fixture()
def deliveries(tmp_path):
    """Four footfall files: in delivered order, in another order, without a needed column, and with empty rows only."""
    folder = tmp_path / "footfall"
    folder.mkdir()
    rows = [dict(code="50123", hour=25, day=1, month=3, year=2025, radius="50.0", movement_modality="ALL",
                 visitation_modality="ALL", extrapolated_users_2=10.5),
            dict(code="50124", hour=8, day=31, month=4, year=2025, movement_modality="CAR_CITY", number_of_users=3),
            dict(code="50125")]
    needed = S.FOOTFALL_DELIVERED
    for name, columns, some in [("03_Mar25_A Footfall (1).csv", needed, rows), ("b+c%20.csv", needed[::-1], rows),
                                ("broken.csv", [c for c in needed if c != "hour"], rows), ("empty.csv", needed, rows[2:])]:
        (folder / name).write_text("\n".join([",".join(columns), *[footfall_line(columns, **r) for r in some]]) + "\n")
    return {"footfall": f"file://{folder}"}


def test_one_clean_file_for_each_delivery_and_a_bad_one_fails_alone(spark, deliveries, tmp_path):
    paths = jobs.run_csv_cleaning(spark, deliveries, f"file://{tmp_path}/out")
    assert sorted(p.name for p in (tmp_path / "out" / "footfall").iterdir() if not p.name.startswith(".")) == [
        "03_Mar25_A Footfall (1).csv", "b+c%20.csv", "empty.csv"]
    report = {r.source_file: r for r in spark.read.parquet(paths["footfall_files"]).collect()}
    assert not report["broken.csv"].loaded and report["broken.csv"].missing_columns == ["hour"] and "hour" in report["broken.csv"].problem
    assert report["b+c%20.csv"].loaded and report["b+c%20.csv"].missing_columns == []
    first, second = ((tmp_path / "out" / "footfall" / n).read_text().splitlines() for n in ("03_Mar25_A Footfall (1).csv", "b+c%20.csv"))
    assert first == second and len(first) == 3
    written = dict(zip(first[0].split(","), first[1].split(",")))
    assert (written["code"], written["radius"], written["date"], written["line_no"], written["is_grand_total"]) == ("50123", "50", "2025-03-01", "2", "1")


def test_headers_separators_and_quoted_text(spark, tmp_path):
    folder = tmp_path / "lists"
    folder.mkdir()
    (folder / "a.csv").write_bytes('\ufeff Site ID ;"Display; Name";;Network\r\n50123.0;" a; ""b""\n c ";x;\r\nTBC;"";;N\r\n'.encode())
    (folder / "b.txt").write_text("network\tsite_id\nN\t7\n", encoding="utf-8")
    rows, report = delimited.read_delivered_files(spark, str(folder), delimited.SITE_LIST_LAYOUT, str(tmp_path / "staged"))
    got = {(r.source_file, r.line_no): (r.site_id, r.network, r.display_name) for r in rows.collect()}
    assert got == {("a.csv", 2): ("50123.0", None, ' a; "b"\n c '), ("a.csv", 3): ("TBC", "N", None), ("b.txt", 2): ("7", "N", None)}
    assert "unnamed_3" in rows.columns and report.where("loaded").count() == 2


def test_rows_are_counted_file_by_file_across_batches():
    batches = [["a", "a"], ["a", "b", "b", "c"], [], ["c"], ["c", "d"], ["e"]]
    places = delimited.places_in_files(pa.array(b, pa.string()) for b in batches)
    assert [p.to_pylist() for p in places] == [[0, 1], [2, 0, 1, 0], [], [1], [2, 0], [0]]


def test_cleaning_keeps_rows_where_they_were_read_and_their_places(spark, tmp_path):
    (tmp_path / "in").mkdir()
    columns = S.FOOTFALL_DELIVERED
    for n in range(5):  # every other row is empty, and cleaning drops it
        full = dict(hour=8, day=1, month=3, year=2025, movement_modality="ALL", visitation_modality="ALL", number_of_users=3)
        lines = [footfall_line(columns, code=n, **(full if i % 2 else {})) for i in range(30)]
        (tmp_path / "in" / f"{n}.csv").write_text("\n".join([",".join(columns), *lines]) + "\n")
    rows, _ = delimited.read_delivered_files(spark, str(tmp_path / "in"), delimited.FEED_LAYOUTS["footfall"])
    clean = jobs.FEED_CLEANERS["footfall"][0](rows)
    assert "Exchange" not in clean._jdf.queryExecution().executedPlan().toString()
    assert delimited.write_delivered_files(clean, f"{tmp_path}/out", as_read=True) == [f"{n}.csv" for n in range(5)]
    written = delimited.read_written_files(spark, f"{tmp_path}/out", clean)
    assert sorted((r.source_file, r.line_no) for r in written.collect()) == [(f"{n}.csv", i) for n in range(5) for i in range(3, 32, 2)]


def test_values_that_cannot_be_read_are_null(spark):
    texts = spark.createDataFrame([("183.0",), ("7",), ("7.5",), ("x",), (" 9 ",), ("9007199254740993",)], "t string")
    assert [r[0] for r in texts.select(delimited.parsed(F.col("t"), "bigint")).collect()] == [183, 7, None, None, 9, 9007199254740993]


def test_written_files_read_back_whole(spark, tmp_path):
    odd = [(' a,"b"\n c ', 1.5, "x (1).csv"), ("back\\slash é", None, "x (1).csv"), (None, 2.0, "y.csv")]
    df = spark.createDataFrame(odd, "t string, n double, source_file string")
    assert delimited.write_delivered_files(df, f"{tmp_path}/out") == ["x (1).csv", "y.csv"]
    assert sorted(map(tuple, delimited.read_written_files(spark, f"{tmp_path}/out", df).collect()), key=str) == sorted(odd, key=str)
    with pytest.raises(FileExistsError):
        delimited.write_delivered_files(df, f"{tmp_path}/out")
