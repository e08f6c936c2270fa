"""The message sink: published records where the stream loader's source reads them.

Messages are written as parquet files carrying the delivery envelope the
loader expects (``delivery_id, message_id, key, value, published_at,
received_at``) plus the producer's ``page_id`` and ``seq``. A write is one
Spark job: if any task fails the job fails, and nothing is committed, so a
failed publish is never silently logged and skipped. Each publish run adds files
with its new messages, which a streaming reader of the folder picks up; publishing
the same records again adds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .storage import path_exists

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), False),
        T.StructField("message_id", T.StringType(), False),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.BinaryType(), False),
        T.StructField("published_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("page_id", T.LongType(), False),
        T.StructField("seq", T.IntegerType(), False),
    ]
)


def write_messages(messages: DataFrame, path: str) -> None:
    """Append messages (columns of :data:`OUTBOX_SCHEMA`) that the message folder doesn't hold yet, by ``message_id``."""
    if path_exists(messages.sparkSession, path):
        sent = read_messages(messages.sparkSession, path).select("message_id")
        messages = messages.join(sent, "message_id", "left_anti")
    messages.select(*[f.name for f in OUTBOX_SCHEMA.fields]).write.mode("append").parquet(path)


def read_messages(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read the message folder, as a table or as a stream of new files."""
    reader = spark.readStream if stream else spark.read
    return reader.schema(OUTBOX_SCHEMA).parquet(path)
