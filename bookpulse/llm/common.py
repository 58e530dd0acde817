"""What the text operators share: reading documents, staging tables, cutting Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.plans.lake import checkpoint_root

# ASCII white space, the only separator between words.
SPACE = r"[\x20\x09-\x0D]"
# Removes a query's shuffle files when it ends; nothing reads them after a table was written.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The folders that staged() has written in this process, by the frame that reads them.
WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


# What the last operator left in this Python worker for its next tasks.
HELD: dict[str, Any] = {}


def held(name: str, create: Callable[[], Any], suits: Callable[[Any], bool] = lambda _: True) -> Any:
    """A value kept between the tasks of a Python worker, made anew if it doesn't suit.

    Workers serve one operator after another. Only the value asked for last is
    kept, so that their memory doesn't grow with the number of operators.
    """
    if name not in HELD or not suits(HELD[name]):
        HELD.clear()
        HELD[name] = create()
    return HELD[name]


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the session's checkpoint folder, which all executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex[:12]}"


def staged(frame: DataFrame, name: str) -> DataFrame:
    """The frame written as Parquet and read back, which cuts its lineage and frees its shuffle files.

    The files stay below the checkpoint folder, because later reads and
    restarted tasks need them; they expire with that folder.
    """
    spark, path = frame.sparkSession, new_folder(frame.sparkSession, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(frame.schema).parquet(path)
    WRITTEN[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files behind a frame that ``staged`` returned, once nothing reads it any more."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(WRITTEN.pop(table))
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty string."""
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def held_out(column: str, parts: int, part: int = 2) -> Column:
    """Whether a row belongs to the held-out part, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == part, F.lit(False))


def lower_ascii(column: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    plain = F.length(column) == F.octet_length(column)
    return F.when(plain, F.lower(column)).otherwise(F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of about ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
