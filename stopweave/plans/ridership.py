"""Reports from every stop of the collected pages: ridership, passenger load and headways.

The other jobs keep a trip's first stop only. These read all rows of the same
tables: of each vehicle and service date, those of the page that the collector takes.
Pages are parsed where they lie; what is shuffled is a trip's few fields per stop, never a page.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.frames import keep_rows
from ..functions.numbers import key_value, number_value
from ..functions.text import ustrip
from ..functions.time import local_date
from ..operators import pages as P
from ..operators.rules import direction_label
from ..session import prepare, run_dir
from ..sources.tables import pages as read_pages

#: What a place or a rider count is read from.
STOP_FIELDS = ("route_number", "location_id", "ons", "offs")


def collected_stops(pages: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """A row per collected trip table: ``service_date, vehicle_id, seq, trip_id`` and its ``stops``, with the fields ``names``."""
    extracted = P.extract_stops(P.ok_pages(pages).where(F.col("body").isNotNull()), names)
    tables = keep_rows(extracted, F.size("records") > 0).select(
        local_date(F.col("requested_at")).alias("service_date"), "vehicle_id", "records", F.struct("requested_at", "page_id").alias("order")
    )
    latest = tables.groupBy("service_date", "vehicle_id").agg(F.max_by("records", "order").alias("records"))
    return latest.select("service_date", "vehicle_id", F.inline("records"))


def _each_stop(tables: DataFrame) -> DataFrame:
    exploded = tables.select("service_date", "vehicle_id", "seq", "trip_id", F.posexplode("stops").alias("stop", "s"))
    return exploded.select("service_date", "vehicle_id", "seq", "trip_id", "stop", "s.*")


def _location(raw: Column) -> Column:
    return F.nullif(ustrip(raw), F.lit(""))


def split_stops(pages: DataFrame, counted_path: str, quarantine_path: str) -> None:
    """Write every collected stop to one of two tables: those that can be counted, and the others as they were published."""
    stops = _each_stop(collected_stops(pages, STOP_FIELDS)).withColumn(
        "counted",
        F.struct(
            key_value(F.col("route_number")).alias("route_id"),
            _location(F.col("location_id")).alias("location"),
            number_value(F.col("ons")).alias("n_ons"),
            number_value(F.col("offs")).alias("n_offs"),
        ),
    ).persist()
    good = F.col("counted.route_id").isNotNull() & F.col("counted.location").isNotNull() & F.col("counted.n_ons").isNotNull() & F.col("counted.n_offs").isNotNull()
    try:
        keep_rows(stops, good).select("service_date", "trip_id", "counted.*").write.parquet(counted_path)
        keep_rows(stops, ~good).drop("counted").write.parquet(quarantine_path)
    finally:
        stops.unpersist()


def stop_ridership_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boardings and alightings per route and stop location; stops that can't be counted are kept in a quarantine table."""
    prepare(spark)
    out = run_dir(spark, "stop_ridership_job")
    split_stops(read_pages(spark, tables_dir), f"{out}/stops", f"{out}/quarantine")
    return (
        spark.read.parquet(f"{out}/stops")
        .groupBy("route_id", F.col("location").alias("location_id"))
        .agg(
            F.countDistinct("service_date").alias("days"),
            F.count(F.lit(1)).alias("stops"),
            F.countDistinct("trip_id").alias("trips"),
            F.sum("n_ons").alias("ons"),
            F.sum("n_offs").alias("offs"),
        )
    )


def _ride(stops: Column) -> Column:
    """Follow the passengers through a trip's stops, leaving out stops whose counts are no numbers."""
    start = F.struct(
        F.lit(0.0).alias("ons"),
        F.lit(0.0).alias("offs"),
        F.lit(0).alias("stops"),
        F.lit(0).alias("bad"),
        F.lit(None).cast("double").alias("peak_load"),
        F.lit(None).cast("int").alias("peak_stop"),
        F.lit(None).cast("string").alias("peak_location"),
    )

    def board(seen: Column, stop: Column) -> Column:
        good = stop["ons"].isNotNull() & stop["offs"].isNotNull()
        ons, offs = seen["ons"] + F.when(good, stop["ons"]).otherwise(0.0), seen["offs"] + F.when(good, stop["offs"]).otherwise(0.0)
        higher = good & (seen["peak_load"].isNull() | (ons - offs > seen["peak_load"]))
        return F.struct(
            ons.alias("ons"),
            offs.alias("offs"),
            (seen["stops"] + 1).alias("stops"),
            (seen["bad"] + F.when(good, 0).otherwise(1)).alias("bad"),
            F.when(higher, ons - offs).otherwise(seen["peak_load"]).alias("peak_load"),
            F.when(higher, seen["stops"]).otherwise(seen["peak_stop"]).alias("peak_stop"),
            F.when(higher, stop["location"]).otherwise(seen["peak_location"]).alias("peak_location"),
        )

    return F.aggregate(stops, start, board)


def passenger_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full every collected trip gets, where, and how many passengers its counts leave on board at the end."""
    prepare(spark)
    tables = collected_stops(read_pages(spark, tables_dir), ("location_id", "ons", "offs"))
    typed = F.transform(
        "stops",
        lambda s: F.struct(number_value(s["ons"]).alias("ons"), number_value(s["offs"]).alias("offs"), ustrip(s["location_id"]).alias("location")),
    )
    ridden = tables.withColumn("typed", typed).withColumn("ride", _ride(F.col("typed")))
    return ridden.select(
        "service_date",
        "vehicle_id",
        "seq",
        "trip_id",
        F.col("ride.stops").cast("bigint").alias("stops"),
        F.col("ride.bad").cast("bigint").alias("bad_stops"),
        "ride.peak_load",
        "ride.peak_stop",
        "ride.peak_location",
        F.when(F.col("ride.peak_stop").isNotNull(), F.col("ride.ons") - F.col("ride.offs")).alias("last_load"),
    )


def headway_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between consecutive trips at the same stop location, and the mean wait of riders who come at random."""
    prepare(spark)
    stops = _each_stop(collected_stops(read_pages(spark, tables_dir), ("route_number", "direction", "location_id", "arrive_time")))
    place = ("service_date", "route_id", "direction", "location_id")
    typed = stops.select(
        "service_date",
        "trip_id",
        key_value(F.col("route_number")).alias("route_id"),
        direction_label(F.col("direction")).alias("direction"),
        _location(F.col("location_id")).alias("location_id"),
        number_value(F.col("arrive_time")).alias("time"),
    )
    valid = reduce(and_, [F.col(name).isNotNull() for name in (*place, "time")])
    visits = keep_rows(typed, valid).groupBy(*place, "trip_id").agg(F.min("time").alias("time"))
    headway = F.col("time") - F.lag("time").over(Window.partitionBy(*place).orderBy("time"))
    gaps = visits.select(*place, headway.alias("headway")).where(F.col("headway").isNotNull())
    total = F.sum("headway")
    return gaps.groupBy("service_date", "route_id", "direction").agg(
        F.count(F.lit(1)).alias("headways"),
        F.avg("headway").alias("mean_headway"),
        F.max("headway").alias("max_headway"),
        F.when(total > 0, F.sum(F.col("headway") * F.col("headway")) / (2 * total)).alias("mean_wait"),
    )
