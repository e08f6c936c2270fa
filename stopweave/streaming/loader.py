"""The stream loader: message deliveries to the trip table, one micro-batch at a time.

Deliveries are cut into receive windows of ``slot_seconds`` (20 s), aligned to
the Unix epoch on ``received_at``. Each window is one batch: deduplicated,
validated all-or-nothing and typed exactly like a landing file.

Micro-batches can end anywhere. A window is complete once a delivery arrived
after its end; until then its deliveries are held, and judged together. So any cut of the
stream into micro-batches gives the same outputs. Two cases judge a window
again, and what the newer judgement says replaces the older one's outputs:

* a draining run can't wait, so it also judges the last windows as they are;
* deliveries that come after their window was judged are put together with its earlier ones,
  from the log of deliveries.

Per micro-batch (``foreachBatch``), in this order:

1. an empty micro-batch writes nothing;
2. new deliveries go to the log, and undecodable ones to the dead-letter table, with their reason;
3. the windows about to be judged go to the journal of runs;
4. accepted windows append their trip rows to the trip table;
5. only then, the validated records of those windows are archived by day;
6. a report row per window is written, and the deliveries of open windows are put aside.

Every write but the journal's replaces the micro-batch's own partition (keyed by the epoch), so
when Spark replays an epoch after a failure - including a failure between the
table write and the archive write - the rerun rewrites the same rows and
nothing is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..config import MICRO_BATCH_SECONDS
from ..functions.time import local_date, window_start
from ..operators import batches as B
from ..sinks.compaction import EPOCH_DIGITS, StreamFolder
from ..sinks.storage import names_in, path_exists
from ..sinks.trip_table import TripTable
from ..sources.messages import decode_messages, message_records

STREAM_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("service_key", T.StringType()),
        T.StructField("direction", T.StringType()),
    ]
)


#: Folders that take turns in keeping held deliveries.
HELD_EPOCHS = 4


@dataclass(frozen=True)
class LoaderPaths:
    """Folders of one stream loader deployment."""

    root: str

    @property
    def trips(self) -> str:
        return f"{self.root}/trip"

    @property
    def dead_letters(self) -> str:
        return f"{self.root}/dead_letters"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def reports(self) -> str:
        return f"{self.root}/batch_report"

    @property
    def assignments(self) -> str:
        return f"{self.root}/micro_batches"

    @property
    def journal(self) -> str:
        return f"{self.root}/runs"

    def held(self, epoch_id: int) -> str:
        """Where an epoch leaves the deliveries of open windows; an epoch only needs those of the one before."""
        return f"{self.root}/held/{epoch_id % HELD_EPOCHS}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _replace_partition(df: DataFrame, path: str, *partition_cols: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _one_file_per_window(rows: DataFrame) -> DataFrame:
    """Give each receive window a partition of its own, and so a file, as when windows are loaded one by one."""
    numbers = rows.select("batch_start").distinct().select("batch_start", (F.row_number().over(Window.orderBy("batch_start")) - 1).alias("number"))
    return rows.join(numbers, "batch_start").repartitionById(max(1, numbers.count()), "number").select(rows.columns)


def _window_id(window: Column) -> Column:
    """The trip table's name for a receive window; the same in every session time zone."""
    return F.unix_micros(window).cast("string")


def _held_deliveries(spark: SparkSession, paths: LoaderPaths, epoch_id: int) -> DataFrame:
    """Deliveries of the windows that were open after the epoch before this one, with the first of those (``open_from``)."""
    return _read(spark, paths.held(epoch_id - 1), HELD_SCHEMA).where(F.col("epoch") == epoch_id - 1).drop("epoch")


def load_micro_batch(
    batch: DataFrame,
    epoch_id: int,
    paths: LoaderPaths,
    slot_seconds: int = MICRO_BATCH_SECONDS,
    after_table_write: Callable[[int], None] | None = None,
    drain: bool = False,
    file_per_window: bool = False,
) -> None:
    """Load one micro-batch of deliveries (the ``foreachBatch`` body); with ``drain``, open windows too."""
    spark = batch.sparkSession
    laid_out = _one_file_per_window if file_per_window else lambda rows: rows
    epoch = F.lit(f"{epoch_id:012d}")
    new = decode_messages(batch.select(*ENVELOPE, window_start(F.col("received_at"), slot_seconds).alias("batch_start"))).persist()
    held = _held_deliveries(spark, paths, epoch_id).persist()
    try:
        first, last = new.agg(F.min("batch_start"), F.max("batch_start")).first()
        open_before = held.agg(F.max("open_from")).first()[0]
        if first is None:
            if open_before is not None:
                held.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").parquet(paths.held(epoch_id))
            return
        open_from = last if open_before is None else max(last, open_before)
        refused = new.where(~F.col("ok")).select("delivery_id", "message_id", "reason", "value", "received_at", "batch_start", epoch.alias("epoch"))
        _replace_partition(laid_out(refused), paths.dead_letters, "epoch")
        _replace_partition(new.select(*ENVELOPE, "batch_start", "ok", epoch.alias("epoch")), paths.assignments, "epoch")

        waiting = held.select(*ENVELOPE, "batch_start")
        if open_before is not None and first < open_before:
            late = new.where(F.col("batch_start") < open_before).select("batch_start").distinct()
            log = _read(spark, paths.assignments, ASSIGNMENT_SCHEMA).where((F.col("epoch") < epoch) & (F.col("batch_start") >= first))
            waiting = waiting.unionByName(log.join(late, "batch_start", "left_semi").select(*ENVELOPE, "batch_start"))
        decoded = new.unionByName(decode_messages(waiting))
        decoded.where(F.col("batch_start") >= open_from).select(
            *ENVELOPE, "batch_start", F.lit(open_from).alias("open_from"), F.lit(epoch_id).alias("epoch")
        ).write.mode("overwrite").parquet(paths.held(epoch_id))
        _judge_windows(decoded if drain else decoded.where(F.col("batch_start") < open_from), epoch_id, paths, after_table_write, laid_out)
    finally:
        held.unpersist()
        new.unpersist()


def _judge_windows(
    decoded: DataFrame,
    epoch_id: int,
    paths: LoaderPaths,
    after_table_write: Callable[[int], None] | None,
    laid_out: Callable[[DataFrame], DataFrame],
) -> None:
    """Judge whole windows and write their trips, archive and reports."""
    spark = decoded.sparkSession
    epoch = F.lit(f"{epoch_id:012d}")
    counts = (
        decoded.groupBy("batch_start")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(~F.col("ok")).alias("dead_letters"),
            F.count_if("ok").alias("records"),
        )
        .persist()
    )
    judged = B.judge_batches(message_records(decoded, "batch_start"), ("batch_start",), cache=True)
    try:
        if counts.isEmpty():
            return
        counts.select("batch_start", F.current_timestamp().alias("started_at"), epoch.alias("epoch")).write.mode("append").parquet(paths.journal)
        windows = counts.select(_window_id(F.col("batch_start")).alias("batch_id"))
        rows = B.trip_rows(judged).withColumn("window", _window_id(F.col("batch_start")))
        TripTable(spark, paths.trips, STREAM_TRIP_SCHEMA).write_load(laid_out(rows), "window", f"{epoch_id:012d}", windows)
        if after_table_write is not None:
            after_table_write(epoch_id)

        archive = B.archived_records(judged).select(
            "batch_start",
            F.col("seq").alias("delivery_id"),
            local_date(F.col("batch_start")).alias("archive_date"),
            "trip_id",
            "route_number",
            "vehicle_number",
            "trip_number",
            "direction",
            "service_key",
            "ons",
            "offs",
            "train",
            "maximum_speed",
            "extras",
            epoch.alias("epoch"),
        )
        _replace_partition(laid_out(archive), paths.archive, "archive_date", "epoch")

        kept = judged.records.where("raw_kept").groupBy("batch_start").agg(ids_checksum(F.col("seq")).alias("kept_ids"))
        verdicts = judged.verdicts.select("batch_start", "kept", "accepted", "stored", "first_rule").join(kept, "batch_start")
        report = counts.join(verdicts, "batch_start", "left").select(
            "batch_start",
            "deliveries",
            "dead_letters",
            "records",
            F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
            "accepted",
            F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
            "first_rule",
            "kept_ids",
            epoch.alias("epoch"),
        )
        _replace_partition(report, paths.reports, "epoch")
    finally:
        judged.release()
        counts.unpersist()


def ids_checksum(ids: Column) -> Column:
    """Aggregate: a sum over delivery IDs that changes when one is lost, doubled or exchanged."""
    return F.sum(F.xxhash64(ids).cast("decimal(38,0)"))


def start_loader(
    deliveries: DataFrame,
    paths: LoaderPaths,
    drain: bool = False,
    slot_seconds: int = MICRO_BATCH_SECONDS,
    after_table_write: Callable[[int], None] | None = None,
    file_per_window: bool = False,
) -> StreamingQuery:
    """Start the loader over a streaming DataFrame of deliveries.

    ``drain=False`` runs until stopped, triggering every ``slot_seconds``;
    ``drain=True`` loads everything received so far and stops. Both resume from
    the same checkpoint. A source may limit its micro-batches, so that a backlog
    is loaded in parts. With ``file_per_window``, a backlog leaves the same small files
    as windows that are loaded as they arrive.
    """
    writer = (
        deliveries.writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(lambda df, eid: load_micro_batch(df, eid, paths, slot_seconds, after_table_write, drain, file_per_window))
    )
    if drain:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{slot_seconds} seconds")
    return writer.start()


DEAD_LETTER_SCHEMA = (
    "delivery_id BIGINT, message_id STRING, reason STRING, value BINARY, received_at TIMESTAMP, batch_start TIMESTAMP, epoch STRING"
)
ENVELOPE = ("delivery_id", "message_id", "key", "value", "published_at", "received_at")
_DELIVERY = "delivery_id BIGINT, message_id STRING, key STRING, value BINARY, published_at TIMESTAMP, received_at TIMESTAMP, batch_start TIMESTAMP"
ASSIGNMENT_SCHEMA = f"{_DELIVERY}, ok BOOLEAN, epoch STRING"
HELD_SCHEMA = f"{_DELIVERY}, open_from TIMESTAMP, epoch INT"
JOURNAL_SCHEMA = "batch_start TIMESTAMP, started_at TIMESTAMP, epoch STRING"
REPORT_SCHEMA = (
    "batch_start TIMESTAMP, deliveries BIGINT, dead_letters BIGINT, records BIGINT, kept BIGINT, "
    "accepted BOOLEAN, stored BIGINT, first_rule STRING, kept_ids DECIMAL(38,0), epoch STRING"
)
ARCHIVE_SCHEMA = (
    "batch_start TIMESTAMP, delivery_id BIGINT, trip_id BIGINT, route_number BIGINT, vehicle_number BIGINT, "
    "trip_number DOUBLE, direction STRING, service_key STRING, ons DOUBLE, offs DOUBLE, train DOUBLE, "
    "maximum_speed DOUBLE, extras MAP<STRING,STRING>, archive_date DATE, epoch STRING"
)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_trips(spark: SparkSession, paths: LoaderPaths) -> DataFrame:
    """The trip table: one row per (window, numeric trip ID) of every accepted window."""
    return TripTable(spark, paths.trips, STREAM_TRIP_SCHEMA).read()


def _dead_letters(spark: SparkSession, paths: LoaderPaths) -> StreamFolder:
    return StreamFolder(spark, paths.dead_letters, DEAD_LETTER_SCHEMA, "epoch")


def _archive(spark: SparkSession, paths: LoaderPaths) -> StreamFolder:
    return StreamFolder(spark, paths.archive, ARCHIVE_SCHEMA, "epoch")


def read_dead_letters(spark: SparkSession, paths: LoaderPaths) -> DataFrame:
    return _dead_letters(spark, paths).read().select("delivery_id", "message_id", "reason", "value")


def read_log(spark: SparkSession, paths: LoaderPaths) -> DataFrame:
    """Every delivery that the loader received, with its receive window and whether it could be decoded (``ok``)."""
    return _read(spark, paths.assignments, ASSIGNMENT_SCHEMA).drop("epoch")


def read_assignments(spark: SparkSession, paths: LoaderPaths) -> DataFrame:
    """Every decodable delivery with its receive window."""
    return read_log(spark, paths).where("ok").select("delivery_id", "batch_start")


def _current(df: DataFrame, paths: LoaderPaths) -> DataFrame:
    """Of an output with ``batch_start`` and ``epoch``, the rows of each window's newest judgement."""
    newest = TripTable(df.sparkSession, paths.trips, STREAM_TRIP_SCHEMA).current()
    same = (_window_id(F.col("batch_start")) == newest["batch_id"]) & (F.col("epoch") == newest["load_id"])
    return df.join(newest, same, "left_semi")


def _reports(spark: SparkSession, paths: LoaderPaths) -> DataFrame:
    return _current(_read(spark, paths.reports, REPORT_SCHEMA), paths).drop("epoch")


def read_reports(spark: SparkSession, paths: LoaderPaths) -> DataFrame:
    return _reports(spark, paths).drop("kept_ids")


def read_archive(spark: SparkSession, paths: LoaderPaths) -> DataFrame:
    cols = [
        "batch_start", "delivery_id", "archive_date", "trip_id", "route_number", "vehicle_number",
        "trip_number", "direction", "service_key", "ons", "offs", "train", "maximum_speed", "extras",
    ]
    return _current(_archive(spark, paths).read(), paths).select(*cols)


def audit_loads(spark: SparkSession, paths: LoaderPaths) -> DataFrame:
    """Per receive window: how often it was judged, its rows in the trip table and in the archive, and whether those are right.

    Rows are counted in the written tables. ``archived`` is true if the archive
    holds each validated record of the window exactly once, going by the number and a
    checksum of their delivery IDs in the window's report, and null for windows that load nothing.
    """
    runs = _read(spark, paths.journal, JOURNAL_SCHEMA).groupBy("batch_start").agg(F.count(F.lit(1)).alias("runs"))
    table = read_trips(spark, paths).groupBy("batch_start").agg(F.count(F.lit(1)).alias("table_rows"))
    archive = read_archive(spark, paths).groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("archive_rows"), ids_checksum(F.col("delivery_id")).alias("archived_ids")
    )
    joined = runs.join(table, "batch_start", "left").join(archive, "batch_start", "left").join(_reports(spark, paths), "batch_start", "left")
    rows = {name: F.coalesce(name, F.lit(0)).cast("bigint") for name in ("table_rows", "archive_rows")}
    right = (rows["archive_rows"] == F.col("kept")) & F.coalesce(F.col("archived_ids") == F.col("kept_ids"), F.lit(False))
    return joined.select(
        "batch_start",
        "runs",
        *[column.alias(name) for name, column in rows.items()],
        F.when(F.col("accepted") | F.col("accepted").isNull() & (F.col("table_rows") > 0), F.coalesce(right, F.lit(False))).alias("archived"),
    )


def _outputs(spark: SparkSession, paths: LoaderPaths) -> dict[str, tuple[StreamFolder, str, str, Callable[[DataFrame], DataFrame]]]:
    """Per output that compaction rewrites: its folder, the time that gives a row's day, its ID, and the rows that readers see."""
    trips = TripTable(spark, paths.trips, STREAM_TRIP_SCHEMA)
    return {
        "trips": (trips.stored_rows(), "batch_start", "trip_id", trips.seen),
        "archive": (_archive(spark, paths), "batch_start", "delivery_id", lambda rows: _current(rows, paths)),
        "dead_letters": (_dead_letters(spark, paths), "received_at", "delivery_id", lambda rows: rows),
    }


def compact_outputs(spark: SparkSession, paths: LoaderPaths, before_commit: Callable[[str], None] = lambda output: None) -> None:
    """Rewrite the small files of trips, archive and dead letters into few per day, while the loader and readers go on.

    Takes the micro-batches that the stream's checkpoint has as ended, since those are never replayed. One
    compaction may run at a time. If it stops half-way, the next one does what is left.
    """
    ended = [int(name) for name in names_in(spark, f"{paths.checkpoint}/commits") if name.isdigit()]
    if not ended:
        return
    for output, (folder, received, row_id, seen) in _outputs(spark, paths).items():
        folder.compact(f"{max(ended):0{EPOCH_DIGITS}d}", received, row_id, seen, lambda: before_commit(output))


def compaction_report(spark: SparkSession, paths: LoaderPaths) -> DataFrame:
    """Per output and day: rows that readers see, the files that the last compaction found, and the files there are now."""
    reports = []
    for output, (folder, received, _, seen) in _outputs(spark, paths).items():
        rows = seen(folder.read()).groupBy(local_date(F.col(received)).alias("load_date")).agg(F.count(F.lit(1)).alias("rows"))
        files = folder.files(received).groupBy("load_date").agg(F.count("file").alias("files_after"))
        before = F.coalesce("files_before", "files_after").alias("files_before")
        joined = rows.join(files, "load_date").join(folder.commits().select("load_date", "files_before"), "load_date", "left")
        reports.append(joined.select(F.lit(output).alias("output"), "load_date", "rows", before, "files_after"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def replaced_files(spark: SparkSession, paths: LoaderPaths) -> DataFrame:
    """Small files that compaction replaced. Once readers that began before it have ended, they can be removed."""
    outputs = _outputs(spark, paths).items()
    found = [folder.replaced_files().select(F.lit(output).alias("output"), "file") for output, (folder, *_) in outputs]
    return found[0].unionByName(found[1]).unionByName(found[2])
