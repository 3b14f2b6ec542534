"""Reading the delivered feeds and site sources.

Each feed is a Parquet table whose rows keep the delivered file name
(``source_file``) and line (``line_no``).  Reads are lazy: Catalyst prunes
columns and pushes filters into the scan, so a job that needs five columns
reads five columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passerby import schemas as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One delivered table by name from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def read_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.FOOTFALL_RAW)


def read_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.DEMOGRAPHICS_RAW)


def read_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.AFFINITY_RAW)


def read_site_lists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The active and inactive site lists."""
    return read_table(spark, data_dir, S.SITES_ACTIVE), read_table(spark, data_dir, S.SITES_INACTIVE)


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.SCREEN_INVENTORY)


def read_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.CAMPAIGN_COUNTS)


FEED_TABLES = {"footfall": S.FOOTFALL_RAW, "demographics": S.DEMOGRAPHICS_RAW, "affinity": S.AFFINITY_RAW}


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Raw rows of one feed: ``footfall``, ``demographics`` or ``affinity``."""
    return read_table(spark, data_dir, FEED_TABLES[feed])
