"""Catalog registration: zone databases, external tables and views.

Tables are declared over files that were written first, so the catalog holds
only metadata. The DDL is generated from the stored schema, which keeps the
declared columns equal to the files' columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the zone database if needed, placed at ``location`` when given."""
    ddl = f"CREATE DATABASE IF NOT EXISTS {_quote(database)}"
    if location:
        ddl += f" LOCATION {_literal(location)}"
    spark.sql(ddl)


def _object_kind(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    return spark.catalog.getTable(name).tableType


def drop_object(spark: SparkSession, name: str) -> None:
    """Drop a table or view of that name, whichever it is."""
    kind = _object_kind(spark, name)
    if kind is None:
        return
    if kind == "VIEW":
        spark.sql(f"DROP VIEW IF EXISTS {_quote(name)}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def _ddl_columns(schema: T.StructType, exclude: Sequence[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in exclude)


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   by: Sequence[str] = ()) -> None:
    """Declare ``name`` as an external Parquet table over ``path``.

    Any old table or view of that name is dropped first. Partition columns
    are declared last, in ``by`` order, as Spark stores them.
    """
    database = name.rpartition(".")[0]
    if database:
        ensure_database(spark, database)
    drop_object(spark, name)
    fields = {f.name: f for f in schema.fields}
    columns = _ddl_columns(schema, by)
    partition_cols = ", ".join(f"`{c}` {fields[c].dataType.simpleString()}" for c in by)
    ddl = f"CREATE TABLE {_quote(name)} ({columns}"
    if by:
        ddl += f", {partition_cols}) USING parquet PARTITIONED BY ({', '.join(f'`{c}`' for c in by)})"
    else:
        ddl += ") USING parquet"
    ddl += f" LOCATION {_literal(path)}"
    spark.sql(ddl)
    if by:
        recover_partitions(spark, name)


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Add the partitions found on disk to the catalog and forget its old list of files."""
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Replace a persistent view (a table of the same name is dropped first)."""
    database = name.rpartition(".")[0]
    if database:
        ensure_database(spark, database)
    if _object_kind(spark, name) not in (None, "VIEW"):
        drop_object(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table or view by ``db.table``."""
    return spark.table(name)
