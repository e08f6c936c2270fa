"""Streaming monitor of the message feed: deliveries, distinct messages and bytes per minute.

Each micro-batch stores, under its epoch, how often every message arrived in each
minute (by ``received_at``, so a late publication counts in the minute it
arrives). Reading sums them up. The query keeps no state and drops nothing,
whatever order files come in; a replayed epoch rewrites its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sinks.storage import path_exists

COUNT_SCHEMA = "minute_start TIMESTAMP, message_id STRING, deliveries BIGINT, payload_bytes BIGINT, epoch BIGINT"


def message_counts(deliveries: DataFrame) -> DataFrame:
    """Deliveries and payload bytes per received minute and message."""
    return deliveries.groupBy(F.date_trunc("minute", "received_at").alias("minute_start"), "message_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum(F.octet_length("value")).cast("bigint").alias("payload_bytes")
    )


def start_rate_monitor(deliveries: DataFrame, root: str, drain: bool = False) -> StreamingQuery:
    def store(batch: DataFrame, epoch_id: int) -> None:
        (
            message_counts(batch)
            .withColumn("epoch", F.lit(epoch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(f"{root}/counts")
        )

    writer = deliveries.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(store)
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_rates(spark: SparkSession, root: str) -> DataFrame:
    """Totals per minute."""
    path = f"{root}/counts"
    stored = spark.read.schema(COUNT_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], COUNT_SCHEMA)
    # One row per message first: then no task gathers the messages of a busy minute.
    messages = stored.groupBy("minute_start", "message_id").agg(F.sum("deliveries").alias("n"), F.sum("payload_bytes").alias("bytes"))
    return messages.groupBy("minute_start").agg(
        F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("distinct_messages"), F.sum("bytes").alias("payload_bytes")
    )
