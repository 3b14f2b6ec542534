"""Batch cleaning jobs: write a feed's cleaned table by month, with its reports.

Each job writes Parquet partitioned by ``year_month`` under ``out_dir`` and
returns the paths it wrote.  Reports are small per-file tables written next
to the data.  Writes use dynamic partition overwrite, so rerunning a job
replaces the months it produced and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passerby import schemas as S
from passerby.operators import audits, cleaning, consolidation, report_model, sites
from passerby.plans.reports import calendar_of
from passerby.plans.tables import AudienceTables
from passerby.sources import delimited
from passerby.sources.refresh import FEED_CLEANERS


def _write(df: DataFrame, path: str, partition: str | None = "year_month", shuffled: bool = False) -> None:
    """Write a table.  After a shuffle every task holds all months, so rows are gathered by month in files of even size."""
    if partition and shuffled:
        df = df.hint("rebalance", partition)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    (w.partitionBy(partition) if partition else w).parquet(path)


def run_footfall_cleaning(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Clean all footfall deliveries; write the cube by month, and per file its dropped rows, null keys and missing columns."""
    t = AudienceTables(spark, data_dir)
    cleaning.require_columns(t.footfall_raw, S.FOOTFALL_NEEDED, "footfall deliveries")
    paths = {"table": f"{out_dir}/footfall", "dropped": f"{out_dir}/footfall_dropped_rows",
             "null_keys": f"{out_dir}/footfall_null_keys", "columns": f"{out_dir}/footfall_columns"}
    _write(t.footfall, paths["table"])
    _write(cleaning.footfall_dropped_rows(t.footfall_raw), paths["dropped"], None)
    _write(audits.null_key_audit({"footfall": t.footfall_raw}), paths["null_keys"], None)
    _write(audits.schema_drift(t.footfall_raw, "footfall", S.FOOTFALL_NEEDED), paths["columns"], None)
    return paths


def run_footfall_consolidation(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Merge all footfall deliveries into one row per cell; write it by month, the rows without a cell, and restatements per file."""
    t = AudienceTables(spark, data_dir)
    paths = {"table": f"{out_dir}/consolidated_footfall", "quarantined": f"{out_dir}/quarantined_footfall",
             "restatements": f"{out_dir}/footfall_restatements"}
    merged = consolidation.consolidated_footfall(t.footfall, consolidation.delivery_order(t.footfall_raw))
    _write(merged, paths["table"], shuffled=True)
    _write(consolidation.quarantined_footfall(t.footfall), paths["quarantined"], None)
    _write(consolidation.restatements_by_file(spark.read.schema(merged.schema).parquet(paths["table"])), paths["restatements"], None)
    return paths


def run_affinity_cleaning(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Clean all affinity deliveries; write them by month with invalid codes, metric agreement, lost screens and missing columns."""
    t = AudienceTables(spark, data_dir)
    paths = {"table": f"{out_dir}/affinity", "invalid_codes": f"{out_dir}/affinity_invalid_codes",
             "zero_metrics": f"{out_dir}/affinity_zero_metrics", "lost_screens": f"{out_dir}/affinity_lost_screens",
             "columns": f"{out_dir}/affinity_columns"}
    _write(t.affinity, paths["table"])
    _write(audits.invalid_affinity_codes(t.affinity_raw), paths["invalid_codes"], None)
    _write(audits.zero_metric_agreement(t.affinity_raw), paths["zero_metrics"], None)
    _write(audits.lost_affinity_screens(t.affinity_raw), paths["lost_screens"], None)
    _write(audits.schema_drift(t.affinity_raw, "affinity", S.AFFINITY_DELIVERED), paths["columns"], None)
    return paths


def run_demographics_cleaning(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Clean all demographic deliveries; write the wide profiles and both long tables by month, with each file's losses and columns."""
    t = AudienceTables(spark, data_dir)
    paths = {"table": f"{out_dir}/demographics", "age_long": f"{out_dir}/demographics_age_long",
             "class_long": f"{out_dir}/demographics_class_long", "refresh": f"{out_dir}/demographics_refresh_report",
             "columns": f"{out_dir}/demographics_columns"}
    _write(t.demographics, paths["table"], shuffled=True)
    written = AudienceTables(spark, data_dir, cleaned_dir=out_dir)  # the feed is cleaned once
    _write(written.age_long, paths["age_long"])
    _write(written.class_long, paths["class_long"], "year_month_key")
    _write(audits.demographics_refresh_report(t.demographics_raw), paths["refresh"], None)
    _write(audits.schema_drift(t.demographics_raw, "demographics", S.DEMOGRAPHICS_BASE), paths["columns"], None)
    return paths


def _write_site_build(active: DataFrame, inactive: DataFrame, inventory: DataFrame, campaigns: DataFrame, out_dir: str) -> dict[str, str]:
    paths = {"table": f"{out_dir}/sites", "mismatches": f"{out_dir}/site_label_mismatches",
             "audit": f"{out_dir}/site_build_audit"}
    _write(sites.build_site_master(active, inactive, inventory, campaigns), paths["table"], None)
    _write(sites.site_label_mismatches(active, inactive, campaigns), paths["mismatches"], "kind")
    _write(sites.site_build_audit(active, inactive, inventory, campaigns), paths["audit"], None)
    return paths


def run_site_build(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Build the site table; write it with its two mismatch lists and the build checks."""
    t = AudienceTables(spark, data_dir)
    return _write_site_build(*t.site_lists, t.inventory, t.campaigns, out_dir)


def run_report_model(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build and write the whole report model, then check how its facts link to its dimensions.

    Writes the five fact tables by month with their reports on each delivered
    file, the site table with its mismatch lists, the calendar, the small
    dimensions, and the keys of each fact that no dimension has.  All later
    steps read what was written.  A file that lacks columns shows in the
    reports and doesn't stop the others.
    """
    for run in (run_footfall_cleaning, run_demographics_cleaning, run_affinity_cleaning, run_site_build):
        run(spark, data_dir, out_dir)
    t = AudienceTables(spark, data_dir, cleaned_dir=out_dir)
    _write(calendar_of(t), f"{out_dir}/calendar", None)
    members = report_model.dimension_members(spark)
    for name in report_model.DIMENSIONS:
        _write(members.where(F.col("dimension") == name).drop("dimension"), f"{out_dir}/{name}_dimension", None)
    long = {name: spark.read.parquet(f"{out_dir}/demographics_{name}") for name in ("age_long", "class_long")}
    facts = {"footfall": t.footfall, "demographics": t.demographics, **long, "affinity": t.affinity}
    _write(report_model.fact_keys(facts), f"{out_dir}/fact_keys", None)
    keys = spark.read.parquet(f"{out_dir}/fact_keys")
    dimensions = report_model.link_keys(spark.read.parquet(f"{out_dir}/sites"), spark.read.parquet(f"{out_dir}/calendar"))
    _write(report_model.orphan_keys(keys, dimensions), f"{out_dir}/orphan_keys", "dimension")
    return report_model.link_checks(keys, dimensions)


def run_site_build_from_files(spark: SparkSession, folders: dict[str, str], out_dir: str) -> dict[str, str]:
    """Build the site table from exported text files, whatever their separator and column order.

    ``folders`` names the folders of ``sites_active``, ``sites_inactive``,
    ``screen_inventory`` and ``campaign_counts``.  A record's place in its file
    decides which of several rows of a site comes first.  Also writes which
    columns each file lacked or had in addition.
    """
    layouts = {S.SITES_ACTIVE: delimited.SITE_LIST_LAYOUT, S.SITES_INACTIVE: delimited.SITE_LIST_LAYOUT,
               S.SCREEN_INVENTORY: delimited.INVENTORY_LAYOUT, S.CAMPAIGN_COUNTS: delimited.CAMPAIGNS_LAYOUT}
    tables, paths = [], {}
    for name, layout in layouts.items():
        rows, report = delimited.read_delivered_files(spark, folders[name], layout, f"{out_dir}/staged/{name}")
        paths[f"{name}_files"] = f"{out_dir}/{name}_files"
        _write(report, paths[f"{name}_files"], None)
        tables.append(rows.withColumnRenamed("line_no", "row_no"))
    return paths | _write_site_build(*tables, out_dir)


def run_csv_cleaning(spark: SparkSession, folders: dict[str, str], out_dir: str) -> dict[str, str]:
    """Clean folders of delivered CSV files, by feed; write a clean CSV file for each, of the same name.

    A file that lacks a needed column is left out; the others are cleaned.
    ``out_dir`` must be new.  ``<feed>_files`` under it tells for every file
    whether it was loaded and which columns it lacked or had in addition.
    """
    paths = {}
    for feed, folder in folders.items():
        rows, report = delimited.read_delivered_files(spark, folder, delimited.FEED_LAYOUTS[feed])
        paths |= {feed: f"{out_dir}/{feed}", f"{feed}_files": f"{out_dir}/{feed}_files"}
        _write(report, paths[f"{feed}_files"], None)
        clean = FEED_CLEANERS[feed][0](rows)
        written = delimited.write_delivered_files(clean, paths[feed], as_read=feed != "demographics")  # profiles are grouped
        loaded = [r["source_file"] for r in report.where("loaded").collect()]  # one row for each file
        delimited.write_empty_files(spark, paths[feed], sorted({*loaded} - {*written}), [c for c in clean.columns if c != "source_file"])
    return paths


CONTROL_COLUMNS = {"footfall": [S.TOTAL_POPULATION], "demographics": S.AGE_GENDER_COLUMNS, "affinity": ["brand_affinity_index"]}


def control_totals(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Rows, screens and one summed figure per feed, file and month, to compare what was written with what was meant."""
    out = None
    for feed, rows in cleaned.items():
        given = [c for c in CONTROL_COLUMNS[feed] if c in rows.columns]
        total = F.when(F.coalesce(*given).isNotNull(), sum((F.coalesce(c, F.lit(0.0)) for c in given), F.lit(0.0)))
        part = rows.groupBy(F.lit(feed).alias("feed"), "source_file", "year_month").agg(
            F.count("*").alias("clean_rows"), F.count_distinct("code").alias("screens"), F.sum(total).alias("control_total"))
        out = part if out is None else out.unionByName(part)
    return out
