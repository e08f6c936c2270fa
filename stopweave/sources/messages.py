"""Message deliveries: strict decoding and the envelope the loaders use.

A delivery decodes when its value is valid UTF-8 holding exactly one strict JSON
value that is an object. Members become string fields: strings as they are
(escapes decoded, nothing stripped), JSON null as null, numbers and booleans as
text; a repeated member keeps its last value. Anything else is a dead letter:
``not_utf8``, ``not_json`` (empty bytes included) or ``not_object``.

Decoding is a per-row projection inside the JVM; it never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.frames import keep_rows
from ..functions.json import json_shape


def decode_messages(deliveries: DataFrame) -> DataFrame:
    """Add ``ok``, ``reason`` (null when ok) and ``fields`` (null unless ok)."""
    text = F.try_validate_utf8(F.col("value").cast("string"))
    staged = deliveries.withColumn("__text_ok", text.isNotNull()).withColumn("__shape", json_shape(text))
    reason = (
        F.when(~F.col("__text_ok"), F.lit("not_utf8"))
        .when(~F.col("__shape.valid"), F.lit("not_json"))
        .when(F.col("__shape.kind") != "object", F.lit("not_object"))
    )
    return staged.select(
        *deliveries.columns,
        reason.isNull().alias("ok"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("__shape.object")).alias("fields"),
    )


def message_records(decoded: DataFrame, *keep: str) -> DataFrame:
    """Decoded deliveries as loader records: ``seq`` is the delivery ID."""
    return keep_rows(decoded, F.col("ok")).select(
        *keep,
        F.col("delivery_id").alias("seq"),
        F.try_element_at("fields", F.lit("trip_id")).alias("trip_id"),
        "fields",
    )


# Bits reserved for the offset when a Kafka (partition, offset) pair becomes one delivery ID.
OFFSET_BITS = 40


def deliveries_from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka records (``key, value, topic, partition, offset, timestamp``) to the delivery envelope.

    ``delivery_id`` orders deliveries within a partition (partition in the high
    bits, offset in the low ones); ``message_id`` is ``topic/partition/offset``,
    so a redelivery after a consumer restart keeps its ID. The broker's
    timestamp serves as both publish and receive time. Reading needs the
    Kafka connector on the classpath: ``spark.readStream.format("kafka")``.
    """
    return records.select(
        (F.col("partition").cast("bigint") * F.lit(1 << OFFSET_BITS) + F.col("offset")).alias("delivery_id"),
        F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")).alias(
            "message_id"
        ),
        F.col("key").cast("string").alias("key"),
        F.col("value"),
        F.col("timestamp").alias("published_at"),
        F.col("timestamp").alias("received_at"),
    )
