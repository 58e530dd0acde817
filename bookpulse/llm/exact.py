"""Exact deduplication with a stream that remembers every text it has seen.

Documents enter the stream as digests. Its state, kept on disk by RocksDB and
never expired, holds for each digest the document to keep: its id and the
place of its content (file and row). Only where a digest is met again are the
texts themselves fetched from those places and compared in full.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.llm.common import new_folder, staged, whole_text

SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Else every partition's store reserves 4 MB of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
PLACE = ["file", "row"]


def without_space(text: Column) -> Column:
    """The text without ASCII white space."""
    for character in " \t\n\x0b\f\r":
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def located(docs: DataFrame) -> DataFrame:
    """The documents with the place of each row: its file and its number in there."""
    return docs.withColumns({"file": F.col("_metadata.file_path"), "row": F.col("_metadata.row_index")})


def preference() -> Column:
    """Orders equal texts: most characters first, then the smallest id (null last), then the place."""
    return F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", *PLACE)


def remember(spark: SparkSession, feed: str, state: str) -> DataFrame:
    """Run the stream over what is new in ``feed``; returns per digest the document to keep and how many there are.

    ``state`` holds the stream's memory and its output. Calling this again
    after more digests were added to the feed continues from there.
    """
    session = spark.newSession()  # the settings of the state store stay out of the caller's session
    for name, value in SETTINGS.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    groups = f"{state}/groups"

    def store(batch: DataFrame, number: int) -> None:
        # A batch that is repeated after a failure replaces its own folder.
        batch.write.mode("overwrite").parquet(f"{groups}/batch={number}")

    schema = spark.read.parquet(feed).schema
    stream = (session.readStream.schema(schema).parquet(feed).groupBy("digest")
              .agg(F.count("*").alias("seen"), F.min(preference()).alias("first")))
    (stream.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{state}/stream")
     .trigger(availableNow=True).start().awaitTermination())
    found = spark.read.option("basePath", groups).parquet(f"{groups}/batch=*")
    return found.groupBy("digest").agg(F.max_by(F.struct("seen", "first"), "batch").alias("last")).select("digest", "last.*")


def exact_duplicates(docs: DataFrame, state: str | None = None, digest_bits: int = 256) -> DataFrame:
    """Per row ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and its place (``file``, ``row``).

    Texts are equal if they are after all ASCII white space is deleted; a null
    text counts as empty. Of equal texts the one with most characters stays,
    then the smallest id. Rows are told apart by their place, so null and
    repeated ids are allowed; the documents must be read from Parquet files.
    ``digest_bits`` shortens the digest under which texts are remembered.

    With the ``state`` of earlier calls, groups include the documents of those
    calls, whose files must still exist; only the new ones are returned.
    """
    spark, reused, call = docs.sparkSession, state is not None, uuid.uuid4().hex
    state = state or new_folder(spark, "exact")
    texts = located(docs.select("doc_id", whole_text())).withColumn("normal", without_space(F.col("text")))
    prints = texts.select("doc_id", *PLACE, F.length("text").alias("n_chars"), F.sha2("normal", 256).alias("text_sha256"))
    prints = prints.withColumn("digest", F.unhex(F.substring("text_sha256", 1, digest_bits // 4)))
    feed = f"{state}/feed"
    prints.withColumn("call", F.lit(call)).write.mode("append").parquet(feed)
    prints = spark.read.parquet(feed)
    groups = remember(spark, feed, state)
    known = prints.join(groups, "digest")
    new = F.col("call") == call

    # Texts whose digest occurs again are compared with the text the state points to.
    again = known.where("seen > 1")
    if reused:
        again = staged(again.join(again.where(new).select("digest").distinct(), "digest", "left_semi"), "again")
        files = [unquote(row["file"]) for row in again.select("file").distinct().collect()]
        if files:
            texts = located(spark.read.parquet(*files).select(whole_text())).withColumn("normal", without_space(F.col("text")))
    members = staged(texts.select(*PLACE, "normal").join(again, PLACE), "members")
    firsts = members.where(F.col("first.file").eqNullSafe(F.col("file")) & (F.col("first.row") == F.col("row")))
    firsts = firsts.select(F.col("file").alias("first_file"), F.col("row").alias("first_row"), F.col("normal").alias("first_text"))
    compared = members.join(firsts, (F.col("first.file") == F.col("first_file")) & (F.col("first.row") == F.col("first_row")))
    # Other texts with the same digest form groups of their own.
    compared = compared.withColumn("other", F.when(F.col("normal") != F.col("first_text"), F.col("normal")))
    compared = staged(compared.select("doc_id", *PLACE, "n_chars", "text_sha256", "digest", "call", "other"), "compared")
    equal = compared.groupBy("digest", "other").agg(F.count("*").alias("seen"), F.min(preference()).alias("first"))
    confirmed = compared.where(new).alias("a").join(equal.alias("b"), (F.col("a.digest") == F.col("b.digest")) & F.col("a.other").eqNullSafe(F.col("b.other")))
    columns = ["doc_id", *PLACE, "text_sha256", "seen", "first"]
    return known.where(new & (F.col("seen") == 1)).select(columns).unionByName(confirmed.select("a.doc_id", *(f"a.{c}" for c in PLACE), "a.text_sha256", "b.seen", "b.first")).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("seen").alias("group_size"),
        ((F.col("first.file") == F.col("file")) & (F.col("first.row") == F.col("row"))).alias("kept"), "text_sha256", *PLACE)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those that repeat another's text; all columns stay."""
    dropped = exact_duplicates(docs).where("NOT kept").select(*(F.col(c).alias(f"_{c}") for c in PLACE))
    place = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    name = max(docs.columns, key=len) + "_place"  # longer than any column's name
    named = docs.withColumn(name, place)
    return named.join(dropped.select(F.struct("_file", "_row").alias(name)), name, "left_anti").select(docs.columns)
