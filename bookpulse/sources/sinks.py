"""Parquet sinks: full replacement, partition replacement and snapshots.

Partitioned writes first rebalance rows on the partition columns so each
output partition is written by a few tasks with large files instead of every
task writing a small file into every partition. Columns given as ``derived``
are worked out again behind that shuffle instead of being moved.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


def _rebalanced(df: DataFrame, by: Sequence[str], derived: Mapping[str, Column] | None = None) -> DataFrame:
    if not by:
        return df
    if derived:
        return df.drop(*derived).hint("rebalance", *by).withColumns(dict(derived)).select(*df.columns)
    return df.hint("rebalance", *by)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], derived: Mapping[str, Column] | None = None) -> None:
    """Replace the whole partitioned dataset at ``path``."""
    (
        _rebalanced(df, by, derived).write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .parquet(path)
    )


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str], derived: Mapping[str, Column] | None = None) -> None:
    """Replace only the partitions present in ``df``; the others stay as they are.

    ``df`` may read the very partitions it replaces: they are exchanged only
    after all new files are written.
    """
    (
        _rebalanced(df, by, derived).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def append_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Add rows to a partitioned dataset."""
    _rebalanced(df, by).write.mode("append").partitionBy(*by).parquet(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Snappy Parquet dataset."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def stored_schema(df: DataFrame, by: Sequence[str]) -> T.StructType:
    """The schema a partitioned write of ``df`` stores: data columns, then the
    partition columns in ``by`` order. Reading back with it works even when
    the write held no rows, and keeps partition column types."""
    fields = [f for f in df.schema.fields if f.name not in by] + [df.schema[c] for c in by]
    return T.StructType(fields)


def delete_scratch(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder that the caller created in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
