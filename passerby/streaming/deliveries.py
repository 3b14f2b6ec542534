"""Structured Streaming over a landing folder where delivered files arrive.

Cleaning is a per-row map, so the cleaned rows go straight to the Parquet
file sink: its commit log makes each file's rows land exactly once across
stops and restarts, and readers of the table see only committed batches.
The per-file drop report is a second query whose ``foreachBatch`` overwrites
one folder per batch id, so a replayed batch rewrites rather than repeats.

Running KPI totals keep per (code, month) sums in the state store without a
watermark: a row for an earlier month arriving in a later file still updates
that month.  After each batch the complete current totals are written out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from passerby.functions import columns as C
from passerby.operators import cleaning
from passerby.operators.footfall_measures import kpi_sums

CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "footfall": cleaning.clean_footfall,
    "affinity": cleaning.clean_affinity,
}
DROPPED: dict[str, Callable[[], F.Column]] = {
    "footfall": cleaning.footfall_empty_row,
    "affinity": cleaning.affinity_placeholder,
}


def landing_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start_clean_stream(spark: SparkSession, feed: str, landing_dir: str, schema: T.StructType, table_dir: str,
                       report_dir: str, checkpoint_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the cleaning stream of one feed and its drop report; returns both queries."""
    src = landing_stream(spark, landing_dir, schema)
    clean = CLEANERS[feed](src)
    writer = (clean.writeStream.format("parquet").partitionBy("year_month")
              .option("checkpointLocation", f"{checkpoint_dir}/table").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    table_q = writer.start(table_dir)

    dropped = DROPPED[feed]()

    def report(batch: DataFrame, batch_id: int) -> None:
        per_file = batch.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("raw_rows"), F.count_if(dropped).alias("dropped_rows"))
        per_file.write.mode("overwrite").parquet(f"{report_dir}/batch_id={batch_id}")

    rwriter = src.writeStream.foreachBatch(report).option("checkpointLocation", f"{checkpoint_dir}/report")
    rwriter = rwriter.trigger(availableNow=True) if available_now else rwriter.trigger(processingTime="1 minute")
    return [table_q, rwriter.start()]


def read_clean_stream_table(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a streamed cleaned table, columns in cleaned order."""
    return spark.read.schema(schema).parquet(table_dir).select(*schema.fieldNames())


def start_daily_kpi_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, valid_codes: DataFrame,
                           totals_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running whole-day KPI totals per listed site and month, written anew after every batch.

    Each batch has a folder of its own, so readers never meet a half-written
    table; ``read_daily_kpi_totals`` reads the newest complete one.
    """
    clean = cleaning.clean_footfall(landing_stream(spark, landing_dir, schema))
    daily = clean.filter(C.is_daily() & F.col("year_month").isNotNull())
    daily = daily.join(valid_codes, "code", "left_semi")
    totals = daily.groupBy("code", "year_month").agg(*kpi_sums())

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{totals_dir}/batch_{batch_id:012d}")

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_kpi_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The totals as of the last complete batch."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{totals_dir}/batch_*/_SUCCESS")
    done = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder)
    return spark.read.parquet(max(f.getPath().getParent().toString() for f in done))
