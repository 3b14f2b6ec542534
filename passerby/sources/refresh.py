"""Loading newly delivered files into the cleaned tables, once each.

Each cleaned table is written partitioned by ``year_month`` and then by
``source_file``, with dynamic partition overwrite.  Re-cleaning a file thus
replaces exactly that file's partitions, so a run stopped after writing data
but before recording it in the ledger is repaired by the next run, never
doubled.  The ledger (feed, source_file, status, clean_rows) is appended
only after a feed's data is committed.  Loaded files are never cleaned again;
failed ones are tried again at every run, so a repaired file loads.  A rerun
with no new file changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passerby import schemas as S
from passerby.operators import cleaning
from passerby.session import path_exists

FEED_CLEANERS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
    "footfall": (cleaning.clean_footfall, S.FOOTFALL_NEEDED),
    "demographics": (cleaning.clean_demographics, S.DEMOGRAPHICS_BASE),
    "affinity": (cleaning.clean_affinity, S.AFFINITY_DELIVERED),
}

# Columns that tell what a row is about: a file where one is empty on every row was delivered without it.
IDENTIFYING = {"code", "display_name", "radius", "hour", "time_interval", "day", "month", "year", "movement_modality",
               "visitation_modality", "brand_affinity_category_name"}

LEDGER_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("clean_rows", T.LongType()),
])


def ledger_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/_ledger"


def table_path(out_dir: str, feed: str) -> str:
    return f"{out_dir.rstrip('/')}/{feed}"


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per feed and file; a file that failed and later loaded counts as loaded."""
    path = ledger_path(out_dir)
    if path_exists(spark, path):
        # "loaded" sorts after "failed".
        return spark.read.schema(LEDGER_SCHEMA).parquet(path).groupBy("feed", "source_file").agg(
            F.max(F.struct("status", "clean_rows")).alias("last")).select("feed", "source_file", "last.*")
    return spark.createDataFrame([], LEDGER_SCHEMA)


def files_missing_columns(raw: DataFrame, needed: list[str]) -> DataFrame:
    """Files in which a needed column is absent, or an identifying one holds no value at all.

    Metrics may be empty throughout a file.
    """
    absent = [c for c in needed if c not in raw.columns]
    present = [c for c in needed if c in raw.columns and c in IDENTIFYING]
    if absent:
        return raw.select("source_file").distinct()
    counts = raw.groupBy("source_file").agg(*[F.count(c).alias(c) for c in present])
    empty = F.lit(False)
    for c in present:
        empty = empty | (F.col(c) == 0)
    return counts.filter(empty).select("source_file")


def read_clean_table(spark: SparkSession, out_dir: str, feed: str, schema: T.StructType) -> DataFrame:
    """The cleaned table of a feed with its columns in cleaned order."""
    return spark.read.schema(schema).parquet(table_path(out_dir, feed)).select(*schema.fieldNames())


def new_files(spark: SparkSession, feed: str, offered: DataFrame, out_dir: str) -> DataFrame:
    """Offered rows of files not loaded yet.

    The names are found first, one for each file, and then asked for by value:
    the scan skips the parts of a table that hold only files loaded before.
    """
    done = read_ledger(spark, out_dir).filter((F.col("feed") == feed) & (F.col("status") == "loaded")).select("source_file")
    names = [r["source_file"] for r in offered.select("source_file").distinct().join(done, "source_file", "left_anti").collect()]
    return offered.where(F.col("source_file").isin(names))


def write_files(feed: str, new: DataFrame, out_dir: str) -> tuple[DataFrame | None, DataFrame]:
    """Clean the new files that carry every needed column and replace their partitions.

    Returns the cleaned rows and the failed file names.  Where the feed itself
    lacks a needed column, every file failed and there are no cleaned rows.
    """
    clean_fn, needed = FEED_CLEANERS[feed]
    failed = files_missing_columns(new, needed)
    if any(c not in new.columns for c in needed):
        return None, failed
    clean = clean_fn(new.join(failed, "source_file", "left_anti"))
    (clean.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year_month", "source_file").parquet(table_path(out_dir, feed)))
    return clean, failed


def record_files(spark: SparkSession, feed: str, new: DataFrame, clean_schema: T.StructType | None, failed: DataFrame,
                 out_dir: str) -> DataFrame:
    """Append one ledger row per new file, counting its rows in the written table."""
    names = new.select("source_file").distinct()
    if clean_schema is None:
        loaded = spark.createDataFrame([], "source_file string, clean_rows bigint")
    else:
        loaded = read_clean_table(spark, out_dir, feed, clean_schema).join(names, "source_file", "left_semi") \
            .groupBy("source_file").agg(F.count(F.lit(1)).alias("clean_rows"))
    ledger = (names.join(failed.withColumn("failed", F.lit(True)), "source_file", "left")
              .join(loaded, "source_file", "left")
              .select(F.lit(feed).alias("feed"), "source_file",
                      F.when(F.col("failed"), F.lit("failed")).otherwise(F.lit("loaded")).alias("status"),
                      F.when(F.col("failed"), F.lit(0)).otherwise(F.coalesce(F.col("clean_rows"), F.lit(0)))
                      .cast("bigint").alias("clean_rows")))
    # One row per newly offered file: small metadata, taken to the driver so the
    # ledger append does not read the folder it writes to.
    rows = ledger.join(read_ledger(spark, out_dir), LEDGER_SCHEMA.names, "left_anti").select(*LEDGER_SCHEMA.names).collect()
    if rows:
        spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").parquet(ledger_path(out_dir))
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def refresh_feed(spark: SparkSession, feed: str, offered: DataFrame, out_dir: str) -> DataFrame:
    """Clean and load the offered files of one feed that the ledger does not list yet.

    Data is written first and recorded second; a stop in between leaves the
    files unrecorded, and the next run rewrites the same partitions.
    Returns the ledger rows written for this run.
    """
    new = new_files(spark, feed, offered, out_dir)
    clean, failed = write_files(feed, new, out_dir)
    return record_files(spark, feed, new, None if clean is None else clean.schema, failed, out_dir)


def refresh_deliveries(spark: SparkSession, offered: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """One refresh run over all feeds; returns the whole ledger afterwards."""
    for feed, raw in offered.items():
        refresh_feed(spark, feed, raw, out_dir)
    return read_ledger(spark, out_dir)
