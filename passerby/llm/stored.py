"""Writing intermediate tables to the shared folder, so that a lost executor never loses them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passerby.session import scratch_path


# Spark then deletes an action's shuffle files when it ends, instead of when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet and free the disk space that its shuffles took."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    This computes the rows once for all later uses and cuts their lineage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    write_once(df, path)
    return spark.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made by ``scratch_path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class Rewritten:
    """A table that is written anew again and again; each version goes once the next is complete."""

    def __init__(self, first: DataFrame, purpose: str):
        self.purpose, self.path = purpose, None
        self.replace(first)

    def replace(self, df: DataFrame) -> None:
        spark, old = df.sparkSession, self.path
        self.path = scratch_path(spark, self.purpose)
        write_once(df, self.path)
        self.table = spark.read.schema(df.schema).parquet(self.path)
        if old:
            remove_folder(spark, old)
