"""Refresh and streaming loads: once each, across reruns, stops and restarts.

Deliveries are taken from the sf0.001 footfall and affinity tables and
offered a few files at a time into fresh temporary folders.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from passerby.operators import cleaning
from passerby.operators.footfall_measures import daily_kpis
from passerby.operators.sites import valid_site_codes
from passerby.sources import refresh
from passerby.sources import tables as T
from passerby.streaming import deliveries as stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, repr(x)) for x in r))


def _files(raw):
    return sorted(r[0] for r in raw.select("source_file").distinct().collect())


@pytest.fixture(scope="module")
def footfall(spark, sf0001):
    return T.read_footfall(spark, sf0001)


def test_refresh_loads_each_file_once(spark, footfall):
    out = tempfile.mkdtemp(prefix="refresh-")
    files = _files(footfall)
    first, second = files[: len(files) // 2], files
    refresh.refresh_deliveries(spark, {"footfall": footfall.filter(F.col("source_file").isin(first))}, out)
    refresh.refresh_deliveries(spark, {"footfall": footfall.filter(F.col("source_file").isin(second))}, out)
    ledger_before = _rows(refresh.read_ledger(spark, out))
    clean = cleaning.clean_footfall(footfall)
    table = refresh.read_clean_table(spark, out, "footfall", clean.schema)
    assert _rows(table) == _rows(clean)
    # A rerun with nothing new changes neither the ledger nor the table.
    refresh.refresh_deliveries(spark, {"footfall": footfall}, out)
    assert _rows(refresh.read_ledger(spark, out)) == ledger_before
    assert _rows(refresh.read_clean_table(spark, out, "footfall", clean.schema)) == _rows(clean)
    ledger = refresh.read_ledger(spark, out).collect()
    assert len(ledger) == len(files) and {r["status"] for r in ledger} == {"loaded"}
    assert sum(r["clean_rows"] for r in ledger) == clean.count()


def test_refresh_recovers_from_a_stop_between_write_and_record(spark, footfall):
    out = tempfile.mkdtemp(prefix="refresh-stop-")
    files = _files(footfall)
    offered = footfall.filter(F.col("source_file").isin(files[:2]))
    new = refresh.new_files(spark, "footfall", offered, out)
    refresh.write_files("footfall", new, out)          # stopped before the ledger was written
    refresh.refresh_deliveries(spark, {"footfall": footfall}, out)
    clean = cleaning.clean_footfall(footfall)
    assert _rows(refresh.read_clean_table(spark, out, "footfall", clean.schema)) == _rows(clean)


def test_refresh_isolates_a_file_missing_a_column(spark, footfall):
    out = tempfile.mkdtemp(prefix="refresh-bad-")
    files = _files(footfall)
    # One delivery arrives without its radius column (null on every row).
    broken = footfall.withColumn("radius", F.when(F.col("source_file") == files[0], None).otherwise(F.col("radius")))
    ledger = {r["source_file"]: (r["status"], r["clean_rows"])
              for r in refresh.refresh_deliveries(spark, {"footfall": broken}, out).collect()}
    assert ledger[files[0]] == ("failed", 0)
    assert all(v[0] == "loaded" for k, v in ledger.items() if k != files[0])


def test_refresh_survives_an_absent_column_and_loads_repaired_files(spark, sf0001, footfall):
    out = tempfile.mkdtemp(prefix="refresh-absent-")
    affinity = T.read_affinity(spark, sf0001)
    first = refresh.refresh_deliveries(spark, {"footfall": footfall.drop("radius"), "affinity": affinity}, out)
    assert {(r["feed"], r["status"]) for r in first.collect()} == {("footfall", "failed"), ("affinity", "loaded")}
    # The repaired delivery has an empty metric, which is no reason to fail.
    repaired = footfall.withColumn("dwell_time", F.lit(None).cast(footfall.schema["dwell_time"].dataType))
    after = refresh.refresh_deliveries(spark, {"footfall": repaired}, out).collect()
    assert {r["status"] for r in after} == {"loaded"} and len(after) == len(_files(footfall)) + len(_files(affinity))
    clean = cleaning.clean_footfall(repaired)
    assert _rows(refresh.read_clean_table(spark, out, "footfall", clean.schema)) == _rows(clean)


def test_streams_clean_each_file_once_across_restarts(spark, sf0001):
    raw = T.read_affinity(spark, sf0001)
    base = tempfile.mkdtemp(prefix="stream-")
    landing, table, report, ckpt = f"{base}/landing", f"{base}/table", f"{base}/report", f"{base}/ckpt"
    files = _files(raw)
    for wave in (files[:3], files[3:]):
        raw.filter(F.col("source_file").isin(wave)).repartition(len(wave), "source_file") \
            .write.mode("append").parquet(landing)
        for q in stream.start_clean_stream(spark, "affinity", landing, raw.schema, table, report, ckpt):
            q.awaitTermination()
    # A restart with nothing new adds nothing.
    for q in stream.start_clean_stream(spark, "affinity", landing, raw.schema, table, report, ckpt):
        q.awaitTermination()
    clean = cleaning.clean_affinity(raw)
    assert _rows(stream.read_clean_stream_table(spark, table, clean.schema)) == _rows(clean)
    dropped = spark.read.parquet(report).groupBy().agg(F.sum("dropped_rows")).collect()[0][0]
    assert dropped == raw.count() - clean.count()


def test_running_kpis_match_the_batch_result(spark, sf0001, footfall):
    base = tempfile.mkdtemp(prefix="stream-kpi-")
    landing, totals, ckpt = f"{base}/landing", f"{base}/totals", f"{base}/ckpt"
    valid = valid_site_codes(*T.read_site_lists(spark, sf0001))
    files = _files(footfall)
    # Late files first: rows for earlier months must still update them.
    for wave in (files[len(files) // 2:], files[: len(files) // 2]):
        footfall.filter(F.col("source_file").isin(wave)).write.mode("append").parquet(landing)
        stream.start_daily_kpi_stream(spark, landing, footfall.schema, valid, totals, ckpt).awaitTermination()
    got = stream.read_daily_kpi_totals(spark, totals).select("code", "year_month", "total_population", "pas", "ots")
    want = daily_kpis(cleaning.clean_footfall(footfall), valid)
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a[:2] == b[:2] and all(abs((x or 0) - (y or 0)) < 1e-6 for x, y in zip(a[2:], b[2:]))
