"""A second try for messages that the stream loader refused.

A publisher that writes Python literals instead of JSON, or cuts a character in
two, sends messages that no strict reader accepts. They wait in the dead-letter
table. The retry reads them more forgivingly, loads those that can now be read, and
keeps the others for the next retry.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import batches as B
from ..session import prepare
from ..sinks.trip_table import TripTable
from ..sources.messages import decode_messages, message_records
from ..streaming import loader as SL
from .messages import run_stream_loader


def mended_json(value: Column) -> Column:
    """Message bytes without those that belong to no UTF-8 character, and with single-quoted names and strings in double quotes."""

    @F.arrow_udf("binary")
    def mend(values: pa.Array) -> pa.Array:
        # Strings of either kind; what stands between them stays as it is.
        quoted = re.compile(r""""(?:[^"\\]|\\.)*"|'((?:[^'\\]|\\.)*)'""", re.DOTALL)

        def double(match: re.Match) -> str:
            own = match.group(1)
            if own is None:
                return match.group()
            return '"' + re.sub(r"""\\'|"|\\.""", lambda m: {"\\'": "'", '"': '\\"'}.get(m.group(), m.group()), own, flags=re.DOTALL) + '"'

        return pa.array([None if v is None else quoted.sub(double, v.decode("utf-8", "ignore")).encode() for v in values.to_pylist()], pa.binary())

    return mend(value)


def retry_dead_letters(spark: SparkSession, paths: SL.LoaderPaths) -> DataFrame:
    """Retry every refused message that no other delivery brought, and append those that load to the trip table.

    Deliveries with one ``message_id`` are one message, read from the first of them. A message is a batch
    of its own, judged by all rules. The trip table's ledger knows it by its ID, so another retry loads it no
    second time. Refused and rejected messages stay in the dead-letter table. Returns a row per message.
    """
    letters = SL.read_dead_letters(spark, paths)
    waiting = letters.groupBy("message_id").agg(F.count(F.lit(1)).alias("deliveries"), F.min_by("value", "delivery_id").alias("value"), F.min("delivery_id").alias("delivery_id"))
    waiting = waiting.join(SL.read_log(spark, paths).where("ok").select("message_id"), "message_id", "left_anti")
    read = decode_messages(waiting.withColumn("value", mended_json(F.col("value")))).persist()
    try:
        judged = B.judge_batches(message_records(read, "message_id"), ("message_id",))
        rows = B.trip_rows(judged).withColumns({"batch_start": F.lit(None).cast("timestamp"), "batch": F.concat(F.lit("retry/"), F.col("message_id"))})
        TripTable(spark, paths.trips, SL.STREAM_TRIP_SCHEMA).append_new_batches(rows, "batch")
        result = (
            read.select("message_id", (F.col("deliveries") + 1).alias("attempts"), "ok")
            .join(judged.verdicts.select("message_id", "accepted", "first_rule"), "message_id", "left")
            .join(rows.drop("batch", "batch_start"), "message_id", "left")
        )
        outcome = F.when(~F.col("ok"), "refused").when(F.col("accepted"), "loaded").otherwise("rejected")
        return result.select(
            "message_id", "attempts", outcome.alias("outcome"), "first_rule", "trip_id", "route_id", "vehicle_id", "service_key", "direction"
        )
    finally:
        read.unpersist()


def dead_letter_retry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream loader, then retry what it refused."""
    prepare(spark)
    return retry_dead_letters(spark, run_stream_loader(spark, tables_dir))
