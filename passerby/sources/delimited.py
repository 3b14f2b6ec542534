"""Delivered text files: read by each file's own header, and written one file per delivery.

Vendors and colleagues export the same table with columns in another order,
another separator, stray spaces or a byte-order mark.  Only the headers are
read up front.  Files with the same header are then scanned together, and a
file that lacks a needed column is left out and reported.

A file is read by one task, which counts its rows, so each knows its place in
its file.  Rows that stay where they were read are written back without a
shuffle.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passerby import schemas as S

SEPARATORS = ",;\t"
# Quotes are doubled inside quoted text, which may hold line breaks and outer spaces.
TEXT_FORMAT = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
REACH_PREFIXES = ("t1_", "t9_", "t13_", "t14_")


@dataclass(frozen=True)
class Layout:
    """What a feed's files should hold: columns with their types, and which of them a file can't do without."""

    types: dict[str, str]
    needed: tuple[str, ...]
    other: str = "string"                  # type of columns that aren't listed
    welcome: tuple[str, ...] = ()          # beginnings of unlisted column names that are no surprise
    check: Callable[[list[str]], str | None] = lambda columns: None


def _unknown_bands(columns: list[str]) -> str | None:
    known = {*S.AGE_GENDER_COLUMNS, *S.AGE_TOTAL_COLUMNS}
    unknown = [c for c in columns if c.startswith("t1_1age") and c not in known]
    if unknown:
        return f"unknown age bands: {', '.join(unknown)}"
    return None if any(c in known for c in columns) else "no age columns"


_WHOLE = {c: "int" for c in ("radius", "hour", "day", "month", "year", "time_interval")}
_COUNTS = {c: "bigint" for c in S.FOOTFALL_METRICS if c.startswith("number_of")}
FEED_LAYOUTS = {
    "footfall": Layout({c: (_WHOLE | _COUNTS).get(c, "double" if c in (*S.FOOTFALL_METRICS, "latitude", "longitude") else "string")
                        for c in S.FOOTFALL_DELIVERED}, tuple(S.FOOTFALL_NEEDED)),
    "demographics": Layout({c: _WHOLE.get(c, "double" if c in ("latitude", "longitude") else "string") for c in S.DEMOGRAPHICS_BASE},
                           tuple(c for c in S.DEMOGRAPHICS_BASE if c not in ("latitude", "longitude")), "double", REACH_PREFIXES, _unknown_bands),
    "affinity": Layout({c: (_WHOLE | {"code": "int"}).get(c, "double" if c in S.AFFINITY_DELIVERED[-3:] else "string")
                        for c in S.AFFINITY_DELIVERED}, tuple(S.AFFINITY_DELIVERED)),
}
SITE_LIST_LAYOUT = Layout({c: "string" for c in S.SITE_LIST_COLUMNS}, ("site_id",), welcome=("unnamed",))
INVENTORY_LAYOUT = Layout({"custom_id": "string"} | {c: "bigint" if t == "long" else t for c, t in S.INVENTORY_CARRIED}, ("custom_id",))
CAMPAIGNS_LAYOUT = Layout({"display_id": "string", "sum_campaigns_2025": "bigint"}, ("display_id", "sum_campaigns_2025"))

FILE_REPORT = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("loaded", T.BooleanType()),
    T.StructField("missing_columns", T.ArrayType(T.StringType())), T.StructField("unexpected_columns", T.ArrayType(T.StringType())),
    T.StructField("problem", T.StringType())])


def _files_in(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(path)
    return fs, sorted((f.getPath() for f in found if not f.getPath().getName().startswith(("_", "."))), key=lambda p: p.getName())


def _first_record(spark: SparkSession, fs, path) -> str:
    """The header of a file: its first line, and further ones while a quote is open."""
    java = spark.sparkContext._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(fs.open(path), "UTF-8"))
    try:
        record = reader.readLine() or ""
        while record.count('"') % 2 and (line := reader.readLine()) is not None:
            record += "\n" + line
        return record.removeprefix("\ufeff")
    finally:
        reader.close()


def column_names(header: str) -> tuple[str, list[str]]:
    """The separator of a header line, and its columns' names in lower snake case.

    The separator is the candidate that stands most often outside quotes.
    Nameless columns, and those that repeat a name, are called ``unnamed_<place>``.
    """
    bare = re.sub(r'"[^"]*"', "", header)
    separator = max(SEPARATORS, key=bare.count)
    names: list[str] = []
    for place, name in enumerate(next(csv.reader([header], delimiter=separator), []), 1):
        name = re.sub(r"\W+", "_", name.strip().lower()).strip("_")
        names.append(name if name and name not in names else f"unnamed_{place}")
    return separator, names


def parsed(text: Column, kind: str) -> Column:
    """Text as a value; what can't be read is null.  Whole numbers may carry a decimal point, as in ``183.0``."""
    if kind == "string":
        return text
    text = F.trim(text)
    if kind not in ("int", "bigint"):
        return text.try_cast(kind)
    number = text.try_cast("double")
    return F.coalesce(text.try_cast(kind), F.when(number == F.floor(number), number.try_cast(kind)))


def places_in_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The place of every row in its file, from 0, given the file names of all rows that a task reads."""
    current, seen = None, 0
    for names in batches:
        if len(names):
            codes = names.dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            places = np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
            if names[0].as_py() == current:
                places[:starts[1] if len(starts) > 1 else None] += seen
            current, seen = names[-1].as_py(), int(places[-1]) + 1
            yield pa.array(places, pa.int64())
        else:
            yield pa.array([], pa.int64())


def read_delivered_files(spark: SparkSession, folder: str, layout: Layout, staging: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows of all text files in ``folder``, and a report with a row for each file.

    The rows have every column of the layout, others that files hold, and
    ``source_file`` and ``line_no``: the file's name and the record's place in
    it, the header being 1.  Columns are bound by name.  Empty fields are null.
    ``staging`` is a new folder for the rows as text, which saves reading the
    files again when the rows are used more than once.

    The report tells which files were loaded, which columns they lack or have
    beyond the layout, and why a file was not loaded.  A file is read by one
    task, so it should be no larger than a few gigabytes.
    """
    fs, paths = _files_in(spark, folder)
    layouts, report = defaultdict(list), []
    for path in paths:
        separator, names = column_names(_first_record(spark, fs, path))
        lacking = [c for c in layout.needed if c not in names]
        problem = f"needed columns are missing: {', '.join(lacking)}" if lacking else layout.check(names)
        surprising = [c for c in names if c not in layout.types and not (layout.welcome and c.startswith(layout.welcome))]
        report.append((path.getName(), problem is None, sorted(c for c in layout.types if c not in names), sorted(surprising), problem))
        if problem is None:
            layouts[separator, tuple(names)].append(re.sub(r"([][{}*?\\])", r"\\\1", path.toString()))  # no patterns
    columns = dict(layout.types)
    text = spark.createDataFrame([], "source_file string, place bigint")
    # Not deterministic, as it depends on the rows before: no filter may be moved ahead of it.
    place = F.arrow_udf(places_in_files, "bigint").asNondeterministic()
    for (separator, names), same in sorted(layouts.items()):
        columns |= {c: layout.other for c in names if c not in columns}
        schema = T.StructType([T.StructField(c, T.StringType()) for c in names])
        rows = spark.read.options(**TEXT_FORMAT, sep=separator).schema(schema).csv(same)
        name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
        text = text.unionByName(rows.select("*", name.alias("source_file")).withColumn("place", place("source_file")), allowMissingColumns=True)
    if staging:
        text.write.parquet(staging)
        text = spark.read.schema(text.schema).parquet(staging)
    present = set(text.columns)
    rows = text.select(
        *[parsed(F.nullif(F.col(c), F.lit("")), t).alias(c) if c in present else F.lit(None).cast(t).alias(c) for c, t in columns.items()],
        "source_file", (F.col("place") + 2).alias("line_no"))
    return rows, spark.createDataFrame(report, FILE_REPORT)


def write_delivered_files(df: DataFrame, folder: str, columns: list[str] | None = None, as_read: bool = False) -> list[str]:
    """Write a CSV file for every ``source_file``, named like it, and return the names.

    A file holds ``columns`` (all but its name, if not given) in the order of
    ``line_no``, where there is one.  A file that exists already is never
    replaced but raises an error.  ``as_read`` tells that the rows are still in
    the tasks that read them from delivered files, each file in one, so they
    need no shuffle.
    """
    spark = df.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    parts = path(folder, "_parts")
    order = [c for c in ("source_file", "line_no") if c in df.columns]
    columns = columns or [c for c in df.columns if c != "source_file"]
    rows = (df if as_read else df.repartition("source_file")).sortWithinPartitions(*order).select("source_file", *columns)
    rows.write.options(**TEXT_FORMAT).partitionBy("source_file").csv(parts.toString())
    fs, groups = _files_in(spark, parts.toString())
    names = []
    for group in groups:
        name = unquote(group.getName().removeprefix("source_file="))
        written = [f.getPath() for f in fs.listStatus(group) if f.getPath().getName().startswith("part-")]
        if len(written) != 1 or fs.exists(path(folder, name)) or not fs.rename(written[0], path(folder, name)):
            raise FileExistsError(f"{folder}/{name} can't be written")
        names.append(name)
    fs.delete(parts, True)
    return names


def write_empty_files(spark: SparkSession, folder: str, names: list[str], columns: list[str]) -> None:
    """Files that hold nothing but a header, for deliveries of which no row was kept."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for name in names:
        stream = fs.create(path(folder, name), False)
        stream.write(bytearray((",".join(columns) + "\n").encode()))
        stream.close()


def read_written_files(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    """The rows of files that ``write_delivered_files`` wrote, with the columns of ``like``."""
    schema = T.StructType([f for f in like.schema if f.name != "source_file"])
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return spark.read.options(**TEXT_FORMAT).schema(schema).csv(folder).select("*", name.alias("source_file")).select(*like.columns)
