"""The producer: one message per extracted page record.

Pages pass the producer's lenient screen (any answered status but 404, a body
with text and at least one table), are extracted like the collector's pages,
and every record becomes a UTF-8 JSON object of strings. The message ID is the
(page, table index) pair, so a rerun of the same pages publishes the same IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import local_date
from ..operators import pages as P
from ..session import prepare, run_dir
from ..sinks.messages import read_messages, write_messages
from ..sinks.storage import path_exists
from ..sources.tables import pages as read_pages
from ..streaming import loader as SL

# Room for table indexes inside a delivery number: page number * SEQ_SPAN + table index.
SEQ_SPAN = 1 << 20
MAX_PAGE_ID = (1 << 63) // SEQ_SPAN - 1


def encode_records(records: DataFrame) -> DataFrame:
    """Add ``value``: the record's fields as one UTF-8 JSON object of strings."""
    return records.withColumn("value", F.to_json("fields").cast("binary"))


def _page_numbers(pages: DataFrame, first: int) -> DataFrame:
    """``page_id`` with its place in the order of page IDs, from ``first``."""
    ordered = pages.select("page_id").where(F.col("page_id").isNotNull()).distinct().sort("page_id")
    numbered = ordered.rdd.zipWithIndex().map(lambda found: (found[0][0], first + found[1]))
    return pages.sparkSession.createDataFrame(numbered, "page_id long, page_number long")


def outbox(pages: DataFrame, message_path: str) -> DataFrame:
    """Messages for every record of pages passing the lenient screen.

    Delivery numbers follow the order of page IDs and table indexes. If page IDs leave no
    room for a table index in 64 bits, the pages are numbered, after those in the message folder.
    """
    records = P.page_records(P.lenient_pages(pages), screened=True)
    known = [page_id for page_id in pages.agg(F.min("page_id"), F.max("page_id")).first() if page_id is not None]
    if any(abs(page_id) >= MAX_PAGE_ID for page_id in known):
        spark = pages.sparkSession
        last = read_messages(spark, message_path).agg(F.max("delivery_id")).first()[0] if path_exists(spark, message_path) else None
        records = records.join(_page_numbers(pages, 0 if last is None else last // SEQ_SPAN + 1), "page_id", "left")
    else:
        records = records.withColumn("page_number", F.col("page_id"))
    encoded = encode_records(records)
    return encoded.select(
        (F.col("page_number") * F.lit(SEQ_SPAN) + F.col("seq")).alias("delivery_id"),
        F.format_string("%d-%d", F.col("page_id"), F.col("seq")).alias("message_id"),
        F.col("vehicle_id").alias("key"),
        "value",
        F.col("requested_at").alias("published_at"),
        F.col("requested_at").alias("received_at"),
        "page_id",
        F.col("seq").cast("int").alias("seq"),
    )


def publish(pages: DataFrame, message_path: str, report_path: str | None = None) -> None:
    """Write every message; optionally report messages per vehicle (and in total)."""
    write_messages(outbox(pages, message_path), message_path)
    if report_path:
        sent, count = read_messages(pages.sparkSession, message_path), F.count(F.lit(1)).alias("messages")
        sent.groupBy("key").agg(count).write.mode("overwrite").parquet(f"{report_path}/messages_per_vehicle")
        sent.agg(count).write.mode("overwrite").parquet(f"{report_path}/messages_total")


def publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish messages for the stored pages; ``page_id, seq, value`` of every message."""
    prepare(spark)
    out = run_dir(spark, "publish_job")
    publish(read_pages(spark, tables_dir), f"{out}/messages", f"{out}/reports")
    return read_messages(spark, f"{out}/messages").select("page_id", "seq", "value")


def publish_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service date and vehicle: how its page requests ended and the messages published, with a total row per date.

    A page's outcome is the first that holds. Vehicle rows and totals come from one
    pass over the pages, so the totals are the sums of their rows.
    """
    prepare(spark)
    pages = P.with_irregular(read_pages(spark, tables_dir))
    answered = F.col("status").isNotNull() & (F.col("status") != 404) & F.col("body").rlike(r"(?U)\S")
    screen = (
        F.when(F.col("status").isNull(), "no_response").when(~F.coalesce(answered, F.lit(False)), "refused").when(~P.has_table(F.col("body"), F.col("irregular")), "no_table")
    )
    screened = pages.withColumn("screen", screen).withColumn("body", F.when(F.col("screen").isNull(), F.col("body")))
    outcome = F.coalesce(
        "screen", F.when(F.col("error_reason").isNotNull(), "page_error").when(F.coalesce(F.size("records"), F.lit(0)) == 0, "no_records").otherwise("published")
    )
    ended = P.extract_pages(screened).select(
        local_date(F.col("requested_at")).alias("service_date"),
        "vehicle_id",
        outcome.alias("outcome"),
        F.when(outcome == "published", F.size("records")).otherwise(0).alias("n_messages"),
    )
    outcomes = ("no_response", "refused", "no_table", "page_error", "no_records", "published")
    keys = [F.col("service_date"), F.col("vehicle_id")]
    return ended.groupingSets([keys, keys[:1]], *keys).agg(
        F.count(F.lit(1)).alias("pages"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in outcomes],
        F.sum("n_messages").cast("bigint").alias("messages"),
    )


def message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payload of every record extracted from status-200 pages."""
    prepare(spark)
    records = P.page_records(read_pages(spark, tables_dir))
    return encode_records(records).select("page_id", F.col("seq").cast("int"), "value")


def message_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages written to the message folder and read back through the stream source."""
    prepare(spark)
    out = run_dir(spark, "message_sink")
    write_messages(outbox(read_pages(spark, tables_dir), f"{out}/messages"), f"{out}/messages")
    stream = read_messages(spark, f"{out}/messages", stream=True)
    query = (
        stream.select("page_id", "seq", "value")
        .writeStream.format("parquet")
        .option("path", f"{out}/received")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("page_id BIGINT, seq INT, value BINARY").parquet(f"{out}/received")


def publish_and_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish page records as messages, then load them with the stream loader.

    A message is received when its page was fetched, so the loader cuts the
    published records into the 20-second windows of the fetch times.
    """
    prepare(spark)
    out = run_dir(spark, "publish_and_stream_load")
    write_messages(outbox(read_pages(spark, tables_dir), f"{out}/messages"), f"{out}/messages")
    paths = SL.LoaderPaths(f"{out}/loader")
    deliveries = read_messages(spark, f"{out}/messages", stream=True).drop("page_id", "seq")
    SL.start_loader(deliveries, paths, drain=True).awaitTermination()
    return SL.read_trips(spark, paths)
