"""Queries over message deliveries (``stop_messages``).

Batch queries read the table directly; the stream-loader queries run the
loader over the table read as a stream (``availableNow``) and return what it
wrote. Every function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import MICRO_BATCH_SECONDS
from ..functions.text import ustrip
from ..functions.time import local_date, seconds_between, window_start
from ..operators import batches as B
from ..session import prepare, run_dir
from ..sources import landing as L
from ..sources.messages import decode_messages, message_records
from ..sources.tables import landing_files, messages, read_table_stream
from ..streaming import loader as SL
from ..streaming.monitor import read_rates, start_rate_monitor

# Relative standard deviation of the approximate distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of the approximate percentiles (rank error is 1 / accuracy).
PERCENTILE_ACCURACY = 10_000


# DuckDB SQL for the delivery-level reports.
HOT_VEHICLE_SHARE_SQL = """
SELECT key, count(*) AS deliveries, count(*) / (SELECT count(*) FROM stop_messages) AS share
FROM stop_messages GROUP BY key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM stop_messages)
"""

REDELIVERED_MESSAGES_SQL = """
SELECT message_id, count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT epoch_us(received_at) // 20000000) AS batches
FROM stop_messages GROUP BY message_id HAVING count(*) >= 2
"""

LATE_MESSAGES_SQL = """
SELECT delivery_id, message_id,
       CAST(timezone('America/Los_Angeles', published_at) AS DATE) AS published_date,
       CAST(timezone('America/Los_Angeles', received_at) AS DATE) AS received_date,
       (epoch_us(received_at) - epoch_us(published_at)) / 1e6 AS delay_seconds
FROM stop_messages
WHERE CAST(timezone('America/Los_Angeles', received_at) AS DATE)
    > CAST(timezone('America/Los_Angeles', published_at) AS DATE)
"""

MESSAGE_RATE_PER_MINUTE_SQL = """
SELECT make_timestamp((epoch_us(received_at) // 60000000) * 60000000) AS minute_start,
       count(*) AS deliveries, count(DISTINCT message_id) AS distinct_messages,
       sum(octet_length(value)) AS payload_bytes
FROM stop_messages GROUP BY 1
"""


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return messages(spark, tables_dir)


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_messages(_messages(spark, tables_dir)).select("delivery_id", "ok", "fields")


def trips_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per (service date of publication, message key) batch: deduped, validated, typed.

    Null keys form one batch per date. Redeliveries repeat their payload, so
    the raw trip dedup counts them once.
    """
    decoded = decode_messages(_messages(spark, tables_dir)).select(
        "*", local_date(F.col("published_at")).alias("service_date"), F.col("key").alias("batch_key")
    )
    records = message_records(decoded, "service_date", "batch_key")
    return B.trip_rows(B.judge_batches(records, ("service_date", "batch_key")))


def message_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = _messages(spark, tables_dir)
    delay = seconds_between(F.col("received_at"), F.col("published_at"))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    out = msgs.groupBy(local_date(F.col("published_at")).alias("published_date")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return out.select("published_date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def distinct_trips_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = decode_messages(_messages(spark, tables_dir)).where("ok")
    trip = ustrip(F.try_element_at("fields", F.lit("trip_id")))
    return (
        decoded.select(local_date(F.col("published_at")).alias("published_date"), trip.alias("trip"))
        .where(F.col("trip").isNotNull())
        .groupBy("published_date")
        .agg(F.approx_count_distinct("trip", DISTINCT_RSD).cast("double").alias("approx_trips"))
    )


def active_vehicles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = _messages(spark, tables_dir).where(F.col("key").isNotNull())
    return msgs.groupBy(local_date(F.col("published_at")).alias("published_date")).agg(
        F.approx_count_distinct("key", DISTINCT_RSD).cast("double").alias("approx_vehicles")
    )


def hot_vehicle_share(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """Keys carrying at least ``threshold`` of all deliveries (null keys are one group).

    The per-key counts combine map-side, so the skewed key itself costs one row
    per task; the share is then taken over the small per-key table.
    """
    per_key = _messages(spark, tables_dir).groupBy("key").agg(F.count(F.lit(1)).alias("deliveries"))
    total = F.sum("deliveries").over(Window.partitionBy())
    shared = per_key.select("key", "deliveries", (F.col("deliveries") / total).alias("share"))
    return shared.where(F.col("share") >= threshold)


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = _messages(spark, tables_dir)
    out = msgs.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.countDistinct(window_start(F.col("received_at"), MICRO_BATCH_SECONDS)).alias("batches"),
    )
    return out.where(F.col("deliveries") >= 2)


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = _messages(spark, tables_dir).select(
        "delivery_id",
        "message_id",
        local_date(F.col("published_at")).alias("published_date"),
        local_date(F.col("received_at")).alias("received_date"),
        seconds_between(F.col("received_at"), F.col("published_at")).alias("delay_seconds"),
    )
    return msgs.where(F.col("received_date") > F.col("published_date"))


def collector_publisher_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (service date, vehicle): distinct trips in landing files, in messages, and in both.

    Both sides are reduced to distinct (date, vehicle, trip) keys, joined
    full-outer on that key (one shuffle, co-partitioned with the distincts),
    then counted per (date, vehicle).
    """
    prepare(spark)
    recs = L.scan_landing(landing_files(spark, tables_dir))
    landing = (
        recs.select(
            L.path_service_date(F.col("path")).alias("service_date"),
            L.path_vehicle(F.col("path")).alias("vehicle_id"),
            ustrip(F.col("trip_id")).alias("trip"),
        )
        .where(F.col("service_date").isNotNull() & F.col("trip").isNotNull())
        .distinct()
        .withColumn("in_landing", F.lit(True))
    )
    decoded = decode_messages(messages(spark, tables_dir)).where(F.col("ok") & F.col("key").isNotNull())
    published = (
        decoded.select(
            local_date(F.col("published_at")).alias("service_date"),
            F.col("key").alias("vehicle_id"),
            ustrip(F.try_element_at("fields", F.lit("trip_id"))).alias("trip"),
        )
        .where(F.col("trip").isNotNull())
        .distinct()
        .withColumn("in_messages", F.lit(True))
    )
    both = landing.join(published, ["service_date", "vehicle_id", "trip"], "full_outer")
    return both.groupBy("service_date", "vehicle_id").agg(
        F.count_if(F.col("in_landing").isNotNull()).alias("landing_trips"),
        F.count_if(F.col("in_messages").isNotNull()).alias("message_trips"),
        F.count_if(F.col("in_landing").isNotNull() & F.col("in_messages").isNotNull()).alias("common_trips"),
    )


# ---------------------------------------------------------------- stream loader


def run_stream_loader(spark: SparkSession, tables_dir: str) -> SL.LoaderPaths:
    """Load every delivery received so far with the stream loader and stop."""
    prepare(spark)
    paths = SL.LoaderPaths(run_dir(spark, "stream_loader"))
    source = read_table_stream(spark, tables_dir, "stop_messages")
    SL.start_loader(source, paths, drain=True).awaitTermination()
    return paths


def stream_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SL.read_trips(spark, run_stream_loader(spark, tables_dir))


def stream_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SL.read_dead_letters(spark, run_stream_loader(spark, tables_dir))


def stream_micro_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SL.read_assignments(spark, run_stream_loader(spark, tables_dir))


def stream_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SL.read_reports(spark, run_stream_loader(spark, tables_dir))


def daily_archive_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SL.read_archive(spark, run_stream_loader(spark, tables_dir))


def message_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per received minute: deliveries, distinct message IDs and payload bytes (streaming)."""
    prepare(spark)
    root = run_dir(spark, "message_rate")
    source = read_table_stream(spark, tables_dir, "stop_messages")
    start_rate_monitor(source, root, drain=True).awaitTermination()
    return read_rates(spark, root)
