"""Readers for the raw feeds, landed JSON Lines and stored Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookpulse.functions.strings import is_spaces_only
from bookpulse.sources.landing import LINE_SEPARATOR, land_lines
from bookpulse.sources.schemas import PRODUCT_SCHEMA, REVIEW_SCHEMA


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A source table stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A partitioned Parquet dataset with its partition columns recovered.

    Passing the schema keeps partition column types stable (an all-digit
    prefix would otherwise come back as a number).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# Name under which a line's kept columns travel inside its JSON object, and its text at the line's start.
POSITION = "_position"
POSITION_TEXT = r'^\{"_position":(\{(?:[^"}]|"(?:[^"\\]|\\.)*")*\})'


def parse_json_lines(lines: DataFrame, schema: T.StructType, landing: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse one JSON object per line with a fixed schema.

    The lines are written as text to the new folder ``landing`` and read by
    Spark's JSON reader: it keeps an object or array given where a string is
    declared exactly as written, which parsing a column doesn't.

    A line that is empty or only spaces gives no row. Any other line gives one
    row: a line that is not a JSON object gives all-NULL fields, and a value
    that does not fit its field's type is NULL while the other fields parse.
    Columns named in ``keep`` (for example the file name and line number) are
    carried along.
    """
    position = T.StructType([lines.schema[c] for c in keep])
    head = F.concat(F.lit(f'"{POSITION}":'), F.to_json(F.struct(*keep))) if keep else F.lit("")
    comma = F.lit("," if keep else "")
    rest = F.regexp_replace("line", r"^[ \t\r]*\{", "")
    text = F.when(F.col("line").rlike(r"^[ \t\r]*\{"), F.concat(F.lit("{"), head, comma, rest))
    land_lines(lines.filter(~is_spaces_only("line")).select(
        F.coalesce(text, F.concat(F.lit("{"), head, F.lit("}"))).alias("line")), landing)
    reader = lines.sparkSession.read.options(mode="PERMISSIVE", lineSep=LINE_SEPARATOR, allowSingleQuotes=False)
    if not keep:
        return reader.schema(schema).json(landing)
    fields = T.StructType([T.StructField(POSITION, position), *schema.fields, T.StructField("_broken", T.StringType())])
    parsed = reader.schema(fields).option("columnNameOfCorruptRecord", "_broken").json(landing)
    # A line that breaks off loses its parsed position too; its text still has it.
    found = F.coalesce(POSITION, F.from_json(F.regexp_extract("_broken", POSITION_TEXT, 1), position))
    return parsed.withColumn(POSITION, found).select(f"{POSITION}.*", *schema.names)


def parse_review_lines(lines: DataFrame, landing: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Review lines parsed with the ten-field review schema."""
    return parse_json_lines(lines, REVIEW_SCHEMA, landing, keep)


def parse_product_lines(lines: DataFrame, landing: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Catalogue lines parsed with the fourteen-field product schema."""
    return parse_json_lines(lines, PRODUCT_SCHEMA, landing, keep)


def all_fields_null(schema: T.StructType):
    """True when every field of ``schema`` is NULL in the row."""
    cond = None
    for f in schema.fields:
        c = F.col(f.name).isNull()
        cond = c if cond is None else cond & c
    return cond


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all text files at any depth below a folder."""
    reader = spark.read.option("lineSep", LINE_SEPARATOR).option("recursiveFileLookup", "true")
    return reader.text(folder).withColumnRenamed("value", "line")


def read_reviews_jsonl(spark: SparkSession, folder: str, landing: str) -> DataFrame:
    """JSON Lines reviews from a folder of text files, landed in ``landing`` on the way; unreadable lines become NULLs."""
    return parse_review_lines(read_line_files(spark, folder), landing)


def read_products_jsonl(spark: SparkSession, folder: str, landing: str) -> DataFrame:
    """JSON Lines listings from a folder of text files, likewise."""
    return parse_product_lines(read_line_files(spark, folder), landing)
