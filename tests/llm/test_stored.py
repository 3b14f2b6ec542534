"""Intermediate tables leave no shuffle files behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from passerby.llm.stored import SHUFFLE_CLEANUP, stored


def test_a_stored_table_frees_the_space_of_its_shuffles(spark):
    def shuffle_files() -> set[str]:
        found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(found.size()) if (name := found.apply(i).getName()).startswith("shuffle_")}

    before, setting = shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP, "false")
    counts = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count(), "counts")
    for _ in range(50):
        if not (left := shuffle_files() - before):
            break
        time.sleep(0.1)
    assert not left and counts.count() == 7
    assert spark.conf.get(SHUFFLE_CLEANUP, "false") == setting
