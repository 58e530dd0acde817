"""Layout of the lake: zone folders, table paths and catalog names.

A lake lives under one root on shared storage. Jobs that need a fresh root
take it from the session's checkpoint folder (``spark.checkpoint.dir``), which
a cluster points at shared storage.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from bookpulse.sources.catalog import ensure_database


@dataclass(frozen=True)
class Lake:
    """Zone folders and catalog databases of one lake."""

    root: str
    processed_db: str = "processed"
    curated_db: str = "curated"

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    # Raw zone: landed text and the lines that could not be read.
    @property
    def raw_reviews(self) -> str:
        return self.path("raw", "reviews")

    @property
    def raw_products(self) -> str:
        return self.path("raw", "products")

    @property
    def bad_review_lines(self) -> str:
        return self.path("raw", "quarantine", "reviews")

    @property
    def bad_product_lines(self) -> str:
        return self.path("raw", "quarantine", "products")

    # Processed zone.
    @property
    def silver(self) -> str:
        return self.path("processed", "reviews")

    @property
    def quarantine(self) -> str:
        return self.path("processed", "reviews_quarantine")

    @property
    def products(self) -> str:
        return self.path("processed", "products")

    # Curated zone.
    def curated(self, table: str) -> str:
        return self.path("curated", table)

    # Scratch space for staged rewrites and streaming checkpoints.
    def staging(self, name: str) -> str:
        return self.path("_staging", f"{name}-{uuid.uuid4().hex[:12]}")

    def table(self, zone_db: str, name: str) -> str:
        return f"{zone_db}.{name}"

    def ensure_databases(self, spark: SparkSession) -> None:
        ensure_database(spark, self.processed_db, self.path("processed"))
        ensure_database(spark, self.curated_db, self.path("curated"))


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When the session has none (a local run such as a test) a temporary folder
    is created and set; on a cluster the setting must name shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bookpulse-checkpoints-"))
    return sc.getCheckpointDir()


def new_lake(spark: SparkSession, name: str) -> Lake:
    """A fresh, empty lake for one run, under the checkpoint folder.

    Its databases are its own too, so that it never re-points the tables of
    another lake in the same catalog.
    """
    run = uuid.uuid4().hex[:12]
    lake = Lake(f"{checkpoint_root(spark).rstrip('/')}/bookpulse/{name}-{run}", f"processed_{run}", f"curated_{run}")
    lake.ensure_databases(spark)
    return lake
