"""Export of curated tables to a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Helper column of the variant summary that a row store does not need.
PARTITION_HELPER_COLUMNS = ("first_letter_parent_asin",)


def prepare_export(df: DataFrame, drop: Sequence[str] = PARTITION_HELPER_COLUMNS,
                   arrays_as_json: bool = False) -> DataFrame:
    """Shape a table for a row store.

    Map columns become JSON text (keys in ascending order, for example
    ``{"1.0":2,"2.0":0}``) and partition helper columns are dropped. Arrays
    are kept unless ``arrays_as_json`` is set, for databases without arrays.
    """
    out = df.drop(*[c for c in drop if c in df.columns])
    for field in out.schema.fields:
        if isinstance(field.dataType, T.MapType):
            out = out.withColumn(field.name, F.to_json(F.map_from_entries(F.array_sort(F.map_entries(field.name)))))
        elif arrays_as_json and isinstance(field.dataType, T.ArrayType):
            out = out.withColumn(field.name, F.to_json(field.name))
    return out


@dataclass
class ExportOutcome:
    source_table: str
    target_table: str
    row_count: int | None
    status: str


def export_jdbc(spark: SparkSession, table: str, target: str, url: str,
                properties: Mapping[str, str], mode: str = "overwrite",
                arrays_as_json: bool = False) -> int:
    """Read a catalog table, count it, shape it and write it over JDBC.

    Returns the number of rows read. Options such as ``truncate`` pass
    through ``properties``.
    """
    source = spark.table(table)
    rows = source.count()
    props = {"stringtype": "unspecified", **properties}
    prepare_export(source, arrays_as_json=arrays_as_json).write.jdbc(url, target, mode=mode, properties=props)
    return rows


def export_tables(spark: SparkSession, mapping: Mapping[str, tuple[str, str]], url: str,
                  properties: Mapping[str, str], mode: str = "overwrite",
                  arrays_as_json: bool = False, verify: bool = True) -> DataFrame:
    """Export each source in turn and report ``(source_table, target_table,
    row_count, status)``.

    ``mapping`` takes a source label to ``(catalog table, target table)``. A
    failure is reported in that table's status and does not stop the others.
    With ``verify`` the target is read back and its row count compared.
    """
    outcomes: list[ExportOutcome] = []
    for label, (table, target) in mapping.items():
        rows: int | None = None
        try:
            rows = export_jdbc(spark, table, target, url, properties, mode, arrays_as_json)
            status = "ok"
            if verify:
                written = spark.read.jdbc(url, target, properties=dict(properties)).count()
                if written != rows:
                    status = f"row count mismatch: {rows} read, {written} written"
        except Exception as exc:  # reported per table, the others still run
            status = f"{type(exc).__name__}: {exc}"
        outcomes.append(ExportOutcome(label, target, rows, status))
    schema = "source_table string, target_table string, row_count bigint, status string"
    return spark.createDataFrame([(o.source_table, o.target_table, o.row_count, o.status) for o in outcomes],
                                 schema)
