"""Jobs that follow trips across the batch and the stream side of the project."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.frames import keep_rows
from ..operators import batches as B
from ..operators.rules import typed_value
from ..sinks.trip_table import TripTable
from ..sources import landing as L
from ..sources.tables import landing_files
from ..sources.tables import pages as read_pages
from ..streaming import loader as SL
from . import landing, messages, pages


def trip_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each trip was seen, from page to trip table, and whether it was loaded, rejected or never delivered.

    Trips are numbers here: '7', '007' and '7.0' are one. Records without a
    valid trip ID belong to none.
    """
    trip = typed_value(F.col("fields"), "trip_id").cast("bigint").alias("trip_id")
    places = {
        "collected": pages.collected_records(read_pages(spark, tables_dir)).select(trip),
        "landed": landing.landing_scan(spark, tables_dir).select(trip),
        "published": messages.message_decode(spark, tables_dir).select(trip),
        "backfilled": B.trip_rows(landing.judged(spark, tables_dir)).select("trip_id"),
        "streamed": messages.stream_load_job(spark, tables_dir).select("trip_id"),
    }
    seen = reduce(DataFrame.union, [rows.select("trip_id", F.lit(place).alias("place")) for place, rows in places.items()])
    flags = (
        keep_rows(seen, F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(*[F.bool_or(F.col("place") == place).alias(place) for place in places])
    )
    outcome = (
        F.when(F.col("backfilled") | F.col("streamed"), "loaded")
        .when(F.col("landed") | F.col("published"), "rejected")
        .otherwise("not_delivered")
    )
    return flags.withColumn("outcome", outcome)


def load_remaining_trips(files: DataFrame, table: TripTable) -> None:
    """Append to the stream loader's trip table the landing files' trips that it doesn't hold.

    Files are judged whole before loaded trips are left out. Of a trip in several
    files, the row of the file modified last is taken (then the greatest path).
    Appended rows carry their file's path as batch and no receive window. A file that
    grew since an earlier run gives its new trips.
    """
    batch = ("path", "modified_at")
    rows = B.trip_rows(B.judge_batches(L.scan_landing(files, ("modified_at",)), batch))
    latest = rows.groupBy("trip_id").agg(
        F.max_by(F.struct("path", "route_id", "vehicle_id", "service_key", "direction"), F.struct("modified_at", "path")).alias("row")
    )
    remaining = latest.join(table.read().select("trip_id").distinct(), "trip_id", "left_anti")
    table.append(remaining.select("trip_id", "row.*", F.lit(None).cast("timestamp").alias("batch_start")), "path")


def remaining_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream loader, then load what only the landing files have; the rows that this appended."""
    table = TripTable(spark, messages.run_stream_loader(spark, tables_dir).trips, SL.STREAM_TRIP_SCHEMA)
    load_remaining_trips(landing_files(spark, tables_dir), table)
    appended = table.read_batches().where(F.col("batch_start").isNull())
    return appended.select(F.col("batch_id").alias("path"), "trip_id", "route_id", "vehicle_id", "service_key", "direction")
