"""The cleaned tables a query starts from, built lazily from a folder of raw tables.

Nothing here runs a Spark job: each property returns a lazy DataFrame, and
Catalyst fuses the cleaning into whichever query reads it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passerby import schemas as S
from passerby.operators import cleaning, sites
from passerby.operators.footfall_measures import with_validity
from passerby.sources import tables as T


class AudienceTables:
    """Raw and cleaned feeds plus the site dimension for one data folder.

    By default the cleaned feeds are derived from the raw tables on the fly.
    Given ``cleaned_dir`` (the output folder of the cleaning jobs, partitioned
    by ``year_month``), they are read from there instead: cleaning runs once,
    and a month filter prunes whole partitions at the scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str, cleaned_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.cleaned_dir = cleaned_dir.rstrip("/") if cleaned_dir else None

    def _cleaned(self, name: str, like: DataFrame) -> DataFrame:
        """A cleaned table written by the jobs, read with the schema and column order of ``like``."""
        return self.spark.read.schema(like.schema).parquet(f"{self.cleaned_dir}/{name}").select(*like.columns)

    def raw(self, name: str) -> DataFrame:
        return T.read_table(self.spark, self.data_dir, name)

    @cached_property
    def footfall_raw(self) -> DataFrame:
        return T.read_footfall(self.spark, self.data_dir)

    @cached_property
    def demographics_raw(self) -> DataFrame:
        return T.read_demographics(self.spark, self.data_dir)

    @cached_property
    def affinity_raw(self) -> DataFrame:
        return T.read_affinity(self.spark, self.data_dir)

    @cached_property
    def footfall(self) -> DataFrame:
        derived = cleaning.clean_footfall(self.footfall_raw)
        return self._cleaned("footfall", derived) if self.cleaned_dir else derived

    @cached_property
    def footfall_hours(self) -> DataFrame:
        """Cleaned footfall rows that have an hour.

        Identical to ``footfall`` for every query that filters on an hour
        (whole-day, hourly or a daypart), but the hour predicate reaches the
        scan and only the columns a query uses are read.
        """
        if self.cleaned_dir:
            return self.footfall.filter(F.col("hour").isNotNull())
        return cleaning.clean_footfall(self.footfall_raw.filter(F.col("hour").isNotNull()), drop_empty=False)

    @cached_property
    def footfall_rows(self) -> DataFrame:
        """Cleaned footfall, empty rows included, read without the columns a query doesn't use."""
        return self.footfall if self.cleaned_dir else cleaning.clean_footfall(self.footfall_raw, drop_empty=False)

    @cached_property
    def footfall_dates(self) -> DataFrame:
        """Cleaned footfall rows that have a date, read without the columns a query doesn't use."""
        if self.cleaned_dir:
            return self.footfall.filter(F.col("date").isNotNull())
        dated = self.footfall_raw.filter(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())
        return cleaning.clean_footfall(dated, drop_empty=False).filter(F.col("date").isNotNull())

    def footfall_between(self, first: str, last: str) -> DataFrame:
        """Cleaned footfall of the dates ``first`` to ``last`` (``YYYY-MM-DD``, inclusive); other years or months aren't read."""
        dates = F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
        if self.cleaned_dir:
            return self.footfall.filter(dates & F.col("year_month").between(first[:7], last[:7]))
        near = F.col("year").between(int(first[:4]), int(last[:4])) & F.col("day").isNotNull()
        if first[:4] == last[:4]:
            near = near & F.col("month").between(int(first[5:7]), int(last[5:7]))
        return cleaning.clean_footfall(self.footfall_raw.filter(near), drop_empty=False).filter(dates)

    @cached_property
    def footfall_modalities(self) -> DataFrame:
        """Cleaned footfall rows that have both modalities, read without the columns a query doesn't use."""
        both = F.col("movement_modality").isNotNull() & F.col("visitation_modality").isNotNull()
        if self.cleaned_dir:
            return self.footfall.filter(both)
        return cleaning.clean_footfall(self.footfall_raw.filter(both), drop_empty=False)

    @cached_property
    def listed_codes(self) -> DataFrame:
        """Normalised site ids with repeats, for semi-joins (no distinct step needed)."""
        return sites.site_codes(*self.site_lists)

    @cached_property
    def affinity(self) -> DataFrame:
        derived = cleaning.clean_affinity(self.affinity_raw)
        return self._cleaned("affinity", derived) if self.cleaned_dir else derived

    @cached_property
    def demographics(self) -> DataFrame:
        derived = cleaning.clean_demographics(self.demographics_raw)
        return self._cleaned("demographics", derived) if self.cleaned_dir else derived

    def _profiles(self, columns: list[str]) -> DataFrame:
        return self.demographics if self.cleaned_dir else cleaning.clean_demographics(self.demographics_raw, columns)

    @cached_property
    def age_profiles(self) -> DataFrame:
        """Cleaned profiles with their age columns only."""
        return self._profiles(S.AGE_GENDER_COLUMNS)

    @cached_property
    def demographic_keys(self) -> DataFrame:
        """Cleaned profiles without any percentages, for counting."""
        return self._profiles([])

    @cached_property
    def class_profiles(self) -> DataFrame:
        """Cleaned profiles with their class columns only."""
        return self._profiles(S.CLASS_COLUMNS)

    @cached_property
    def age_long(self) -> DataFrame:
        return cleaning.age_long(self.age_profiles)

    @cached_property
    def class_long(self) -> DataFrame:
        return cleaning.class_long(self.class_profiles)

    @cached_property
    def site_lists(self) -> tuple[DataFrame, DataFrame]:
        return T.read_site_lists(self.spark, self.data_dir)

    @cached_property
    def inventory(self) -> DataFrame:
        return T.read_inventory(self.spark, self.data_dir)

    @cached_property
    def campaigns(self) -> DataFrame:
        return T.read_campaigns(self.spark, self.data_dir)

    @cached_property
    def valid_codes(self) -> DataFrame:
        """Distinct normalised site ids of either list."""
        return sites.valid_site_codes(*self.site_lists)

    @cached_property
    def site_rows(self) -> DataFrame:
        """The site table's own columns (id, name, network, flags), without inventory or campaign joins.

        Queries that only label or group by site read this, so they skip the
        inventory and campaign aggregates.
        """
        return sites.first_site_rows(sites.stack_site_lists(*self.site_lists))

    @cached_property
    def sites(self) -> DataFrame:
        return sites.build_site_master(*self.site_lists, self.inventory, self.campaigns)

    @cached_property
    def footfall_valid(self) -> DataFrame:
        """Cleaned footfall with ``has_valid_site``, computed from the current lists."""
        return with_validity(self.footfall, self.valid_codes)
