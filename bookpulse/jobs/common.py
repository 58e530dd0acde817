"""Shared context of one job run: sources, the lake and the built zones."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bookpulse.operators.products import clean_products, enrich_with_products
from bookpulse.operators.sampling import purposeful_sample
from bookpulse.plans.curated import CuratedTables, build_curated
from bookpulse.plans.lake import Lake, new_lake
from bookpulse.plans.silver import SilverFrames, build_silver, silver_frames
from bookpulse.sources.readers import read_source

# Instant for the future-timestamp rule. Pinned so that results do
# not depend on the day a job runs.
AS_OF = datetime(2023, 10, 1, tzinfo=timezone.utc)


class Run:
    """One job run over a folder of source tables.

    Sources are read lazily; zones are built (written and read back) on
    first use and reused by later steps of the same run.
    """

    def __init__(self, spark: SparkSession, source_dir: str, name: str, as_of: datetime = AS_OF):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.source_dir = source_dir
        self.name = name
        self.as_of = as_of

    def source(self, table: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, table)

    @cached_property
    def lake(self) -> Lake:
        return new_lake(self.spark, self.name)

    @cached_property
    def silver_frames(self) -> SilverFrames:
        """Silver computed lazily, without writing."""
        return silver_frames(self.source("reviews_raw"), self.as_of)

    @cached_property
    def stored_silver(self) -> SilverFrames:
        """Silver and quarantine written to the lake and read back."""
        return build_silver(self.spark, self.source("reviews_raw"), self.lake, self.as_of)

    @cached_property
    def stored_silver_table(self) -> DataFrame:
        """Silver written and registered (without the quarantine), read back."""
        if "stored_silver" in self.__dict__:
            return self.stored_silver.silver
        return build_silver(self.spark, self.source("reviews_raw"), self.lake, self.as_of,
                            with_quarantine=False, publish_views=False).silver

    @property
    def silver_source(self) -> DataFrame:
        """Silver for building the base: the stored table when this run wrote
        it, else computed from raw in the same lineage as the base write."""
        if "stored_silver" in self.__dict__:
            return self.stored_silver.silver
        if "stored_silver_table" in self.__dict__:
            return self.stored_silver_table
        return self.silver_frames.silver

    def publish_silver(self) -> SilverFrames:
        """Write silver and the quarantine and publish the dimension views."""
        return self.stored_silver

    @cached_property
    def curated(self) -> CuratedTables:
        return build_curated(self.spark, self.silver_source, self.source("products_raw"), self.lake)

    @cached_property
    def base_only(self) -> CuratedTables:
        return build_curated(self.spark, self.silver_source, self.source("products_raw"), self.lake,
                             summaries=False)

    @cached_property
    def products(self) -> DataFrame:
        """Clean products computed lazily, without writing."""
        return clean_products(self.source("products_raw"))

    @cached_property
    def lazy_base(self) -> DataFrame:
        """The curated base computed lazily from lazy silver, without writing."""
        return enrich_with_products(self.silver_frames.silver, self.products)

    @cached_property
    def sample(self) -> DataFrame:
        """The rule-based enrichment sample over the lazily computed base."""
        return purposeful_sample(self.lazy_base)

    @cached_property
    def stored_base(self) -> DataFrame:
        """The base as stored by this run's curated build (built without the
        summaries when none has run yet)."""
        if "curated" in self.__dict__:
            return self.curated.base
        return self.base_only.base

    @cached_property
    def stored_sample(self) -> DataFrame:
        """The enrichment sample drawn from the stored base."""
        return purposeful_sample(self.stored_base)
