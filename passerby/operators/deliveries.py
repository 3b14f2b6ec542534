"""Delivered files: which feed a file belongs to, its period and canonical name.

Files are identified by the ``source_file`` each raw row carries, so every
step is an aggregate keyed by file name; the per-file tables are as small as
the number of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passerby import schemas as S

# Feed name rules on the lower-cased file name, and the feed's word in canonical names.
FEED_RULES = {"footfall": "footfall", "demographics": "demograph", "affinity": "brandaffinity"}
FEED_WORDS = {"footfall": "Footfall", "demographics": "Demographics", "affinity": "BrandAffinity"}
MONTH_ABBREVIATIONS = [m[:3] for m in S.MONTH_NAMES]
CANONICAL_PATTERN = "^[0-9]{4}_[0-9]{2}_[A-Za-z]{3}_"
# The network's token in a file name; where there is none, what is left without period, feed word, copy number
# and extension names the network.
NETWORK_PATTERN = "(Vista[0-9]+)"
NOT_NETWORK_PATTERN = ("(?i)^[0-9]{4}_[0-9]{2}_[a-z]{3}_|^[0-9]{2}_[a-z]{3}[0-9]{2}_|^[a-z]{3}[0-9]{2}_"
                       "|[_ ]*(footfall|demographics?|brand[_ ]?affinity)|( *[(][0-9]+[)])?[.]csv$")


def feed_matches(name: F.Column) -> dict[str, F.Column]:
    low = F.lower(name)
    squashed = F.regexp_replace(low, "[_ ]", "")
    return {
        "footfall": low.contains(FEED_RULES["footfall"]),
        "demographics": low.contains(FEED_RULES["demographics"]),
        "affinity": squashed.contains(FEED_RULES["affinity"]),
    }


def discover_deliveries(raw_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Each delivered ``.csv`` file name with the feed(s) its name belongs to and its row count."""
    files = None
    for raw in raw_by_feed.values():
        per = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
        files = per if files is None else files.unionByName(per)
    files = files.groupBy("source_file").agg(F.sum("rows").cast("bigint").alias("rows")) \
        .filter(F.lower(F.col("source_file")).endswith(".csv"))
    rules = feed_matches(F.col("source_file"))
    tagged = files.select("source_file", "rows", F.array(*[
        F.when(cond, F.lit(feed)) for feed, cond in rules.items()]).alias("feeds"))
    return tagged.select("source_file", F.explode("feeds").alias("feed"), "rows") \
        .filter(F.col("feed").isNotNull()).select("source_file", "feed", "rows")


def delivery_manifest(raw_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Per feed and file: modal year and month, canonical name and renaming status."""
    parts = None
    for feed, raw in raw_by_feed.items():
        per = raw.groupBy("source_file").agg(
            F.mode("year", deterministic=True).cast("int").alias("year"),
            F.mode("month", deterministic=True).cast("int").alias("month"),
            F.count(F.lit(1)).alias("rows"),
        ).withColumn("feed", F.lit(feed))
        parts = per if parts is None else parts.unionByName(per)
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    token = F.regexp_extract("source_file", NETWORK_PATTERN, 1)
    network = F.when(token != "", token).otherwise(F.regexp_replace("source_file", NOT_NETWORK_PATTERN, ""))
    word = F.create_map(*[F.lit(x) for kv in FEED_WORDS.items() for x in kv])[F.col("feed")]
    readable = F.col("year").isNotNull() & F.col("month").between(1, 12)
    canonical = F.when(readable, F.concat(
        F.format_string("%04d_%02d_%s_", F.col("year"), F.col("month"), F.element_at(months, F.col("month"))),
        F.when(network != "", F.concat(network, F.lit("_"))).otherwise(""), word, F.lit(".csv")))
    m = parts.withColumn("canonical_name", canonical)
    standard = F.col("source_file").rlike(CANONICAL_PATTERN)
    names = m.select("feed", F.col("source_file").alias("canonical_name")).distinct() \
        .withColumn("taken", F.lit(True))
    m = m.join(names, ["feed", "canonical_name"], "left")
    candidate = ~standard & F.col("canonical_name").isNotNull() & F.col("taken").isNull()
    # One row per delivered file: the window is bounded by the number of deliveries.
    first = F.row_number().over(Window.partitionBy("feed", "canonical_name", candidate).orderBy("source_file"))
    status = (F.when(standard, F.lit("standard"))
              .when(F.col("canonical_name").isNull(), F.lit("unreadable"))
              .when(F.col("taken").isNotNull(), F.lit("duplicate"))
              .when(first == 1, F.lit("planned"))
              .otherwise(F.lit("duplicate")))
    return m.select("feed", "source_file", "year", "month", "canonical_name", status.alias("status"),
                    F.col("rows").cast("bigint"))


def chosen_deliveries(manifest: DataFrame, feed: str = "footfall") -> DataFrame:
    """One file per canonical name: the file already so named, else the one with most rows, then name order."""
    files = manifest.filter((F.col("feed") == feed) & (F.col("status") != "unreadable"))
    w = Window.partitionBy("canonical_name").orderBy(
        (F.col("source_file") == F.col("canonical_name")).desc(), F.col("rows").desc(), F.col("source_file"))
    return files.withColumn("pick", F.row_number().over(w))


def current_files(manifest: DataFrame, feed: str = "footfall") -> DataFrame:
    return chosen_deliveries(manifest, feed).filter(F.col("pick") == 1).select("source_file")


def excluded_files(manifest: DataFrame, feed: str = "footfall") -> DataFrame:
    """Files left out of the current view, and why."""
    files = manifest.filter(F.col("feed") == feed)
    unreadable = files.filter(F.col("status") == "unreadable").select(
        "source_file", F.lit("unreadable: no period found in its rows").alias("reason"))
    superseded = chosen_deliveries(manifest, feed).filter(F.col("pick") > 1).select(
        "source_file", F.concat(F.lit("superseded copy of "), F.col("canonical_name")).alias("reason"))
    return unreadable.unionByName(superseded)
