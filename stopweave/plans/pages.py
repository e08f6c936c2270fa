"""Queries and jobs over stored page responses (``stop_pages``).

Extraction itself lives in :mod:`stopweave.operators.pages`; this module adds
the screens, the service date, the collector and producer jobs and the
collection reports. Every function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.frames import keep_rows
from ..functions.time import local_date
from ..operators import batches as B
from ..operators import pages as P
from ..session import prepare, run_dir
from ..sinks.landing_area import read_landing, write_landing
from ..sinks.storage import path_exists
from ..sinks.trip_table import TripTable
from ..sources.landing import scan_landing
from ..sources.tables import landing_files
from ..sources.tables import pages as read_pages
from ..sources.tables import roster as read_roster
from ..sources.tables import saved_pages as read_saved_pages
from ..sources.roster import scan_roster


# DuckDB SQL for the screens, the service date and the request outcomes.
RESPONSE_FILTER_STRICT_SQL = """
SELECT page_id, vehicle_id FROM stop_pages WHERE status = 200
"""

RESPONSE_FILTER_LENIENT_SQL = r"""
SELECT page_id, vehicle_id, status FROM stop_pages
WHERE status IS NOT NULL AND status <> 404 AND body IS NOT NULL
  AND regexp_matches(body, '[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
  AND regexp_matches(body, '(?i)<table[\s>/]')
"""

SERVICE_DATE_SQL = """
SELECT page_id, CAST(timezone('America/Los_Angeles', requested_at) AS DATE) AS service_date FROM stop_pages
"""

FETCH_STATUS_DAILY_SQL = r"""
SELECT CAST(timezone('America/Los_Angeles', requested_at) AS DATE) AS service_date,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status = 404 THEN 'not_found'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error'
            WHEN status <> 200 THEN 'other_status'
            WHEN body IS NULL OR NOT regexp_matches(body, '[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') THEN 'empty'
            WHEN NOT regexp_matches(body, '(?i)<table[\s>/]') THEN 'no_table'
            ELSE 'tables' END AS outcome,
       count(*) AS pages
FROM stop_pages GROUP BY ALL
"""


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_pages(spark, tables_dir)


# ---------------------------------------------------------------- screens and extraction views


def response_filter_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.ok_pages(_pages(spark, tables_dir)).select("page_id", "vehicle_id")


def response_filter_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.lenient_pages(_pages(spark, tables_dir)).select("page_id", "vehicle_id", "status")


def html_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.html_tables(_pages(spark, tables_dir))


def heading_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.heading_trip_ids(_pages(spark, tables_dir))


def table_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.table_headers(_pages(spark, tables_dir))


def first_data_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.first_data_row(_pages(spark, tables_dir))


def zip_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.zip_record(_pages(spark, tables_dir))


def pair_headings_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.pair_headings_tables(_pages(spark, tables_dir))


def positive_trip_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.positive_trip_filter(_pages(spark, tables_dir))


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.page_records(_pages(spark, tables_dir)).select("page_id", "seq", "trip_id", "fields")


def page_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.page_errors(_pages(spark, tables_dir))


def header_layout_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.header_layout_inventory(_pages(spark, tables_dir))


def service_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pages(spark, tables_dir).select("page_id", local_date(F.col("requested_at")).alias("service_date"))


# ---------------------------------------------------------------- collector


def collected_records(pages: DataFrame, extracted: bool = False) -> DataFrame:
    """Landing records per (service_date, vehicle_id): those of the latest page with records.

    Pages are extracted narrowly; only each page's small record array (never
    its body) is shuffled, through a ``max_by`` aggregate that combines
    map-side, so a vehicle requested many times a day costs one row per task.
    ``extracted`` says ``pages`` is already the output of ``extract_pages``.
    """
    if not extracted:
        pages = P.extract_pages(P.ok_pages(pages).where(F.col("body").isNotNull()))
    return _latest_records(pages, local_date(F.col("requested_at")), "requested_at", "page_id")


def _latest_records(extracted: DataFrame, service_date: Column, *order: str) -> DataFrame:
    """Records of the page that is last in ``order`` among those with records, per service date and vehicle."""
    with_records = keep_rows(extracted, F.size("records") > 0).select(
        service_date.alias("service_date"), "vehicle_id", "records", F.struct(*order).alias("order")
    )
    latest = with_records.groupBy("service_date", "vehicle_id").agg(F.max_by("records", "order").alias("records"))
    return latest.select("service_date", "vehicle_id", F.inline("records")).select(
        "service_date", "vehicle_id", F.col("seq").cast("int").alias("seq"), "trip_id", "fields"
    )


def collect(pages: DataFrame, landing_path: str, report_path: str | None = None) -> None:
    """The daily collector: extract status-200 pages and write the landing area.

    With ``report_path``, also writes ``page_errors`` (one row per lost page)
    and ``vehicle_records`` (records written per service date and vehicle).
    """
    extracted = P.extract_pages(P.ok_pages(pages).where(F.col("body").isNotNull())).persist()
    records = collected_records(extracted, extracted=True).persist()
    try:
        write_landing(records, landing_path)
        if report_path:
            keep_rows(extracted, F.col("error_reason").isNotNull()).select(
                "page_id", "vehicle_id", F.col("error_table").alias("table_index"), F.col("error_reason").alias("reason")
            ).write.mode("overwrite").parquet(f"{report_path}/page_errors")
            (
                records.groupBy("service_date", "vehicle_id")
                .agg(F.count(F.lit(1)).alias("records"))
                .write.mode("overwrite")
                .parquet(f"{report_path}/vehicle_records")
            )
    finally:
        records.unpersist()
        extracted.unpersist()


def collect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collector over all stored pages; return the landing area read back."""
    pages = _pages(spark, tables_dir)
    out = run_dir(spark, "collect_job")
    collect(pages, f"{out}/landing", f"{out}/reports")
    return read_landing(spark, f"{out}/landing")


def recover_missing_days(copies: DataFrame, landed: DataFrame, landing_path: str, report_path: str) -> None:
    """Write landing records for vehicle-days that have none, from saved copies of their pages.

    ``copies``: ``save_id, vehicle_id, service_date, saved_at, html``; ``landed``:
    the records in the landing area, with their file's ``path``. The last copy
    that yields records gives them; a null, empty or faulty copy affects no other.
    ``report_path`` gets a row per copy with a page error.
    """
    file = F.format_string("bus_data/%s/%s.json", F.col("service_date").cast("string"), F.col("vehicle_id"))
    missing = copies.join(landed.select(F.col("path").alias("landed")).distinct(), file == F.col("landed"), "left_anti")
    extracted = P.extract_pages(missing.where(F.col("html").isNotNull()).withColumnRenamed("html", "body")).persist()
    try:
        write_landing(_latest_records(extracted, F.col("service_date"), "saved_at", "save_id"), landing_path)
        keep_rows(extracted, F.col("error_reason").isNotNull()).select(
            "save_id", "vehicle_id", "service_date", F.col("error_table").alias("table_index"), F.col("error_reason").alias("reason")
        ).write.mode("overwrite").parquet(report_path)
    finally:
        extracted.unpersist()


def page_recovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover the vehicle-days that the collector missed; the recovered records read back."""
    prepare(spark)
    out = run_dir(spark, "page_recovery_job")
    landed = scan_landing(landing_files(spark, tables_dir))
    recover_missing_days(read_saved_pages(spark, tables_dir), landed, f"{out}/landing", f"{out}/page_errors")
    return read_landing(spark, f"{out}/landing")


def replay_collector_runs(pages: DataFrame, landing_path: str, extracted: bool = False) -> None:
    """Rebuild a landing area by applying collector runs in request order.

    Run ``k`` writes, for every (service_date, vehicle_id), the records of its
    k-th page with records, so later pages replace earlier ones and a page without
    records never erases data. All runs are one distributed write, however often a vehicle was requested.
    ``extracted`` says ``pages`` is already the output of ``extract_pages``.
    """
    if not extracted:
        pages = P.extract_pages(P.ok_pages(pages).where(F.col("body").isNotNull()))
    with_records = keep_rows(pages, F.size("records") > 0).select(
        local_date(F.col("requested_at")).alias("service_date"),
        "vehicle_id",
        "requested_at",
        "page_id",
        "records",
    )
    order = Window.partitionBy("service_date", "vehicle_id").orderBy("requested_at", "page_id")
    runs = with_records.withColumn("run", F.row_number().over(order)).select("run", "service_date", "vehicle_id", F.inline("records"))
    write_landing(runs.withColumn("seq", F.col("seq").cast("int")), landing_path)


def landing_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every collector run in request order, twice, and read the landing area back."""
    pages = P.extract_pages(P.ok_pages(_pages(spark, tables_dir)).where(F.col("body").isNotNull())).persist()
    out = run_dir(spark, "landing_sink")
    try:
        replay_collector_runs(pages, f"{out}/landing", extracted=True)
        replay_collector_runs(pages, f"{out}/landing", extracted=True)
    finally:
        pages.unpersist()
    return read_landing(spark, f"{out}/landing")


def collection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service date and requested vehicle: requests, 200s, records and lost pages."""
    pages = _pages(spark, tables_dir)
    ok = F.col("status") == 200
    screened = pages.withColumn("body", F.when(ok, F.col("body")))
    extracted = P.extract_pages(screened)
    return extracted.groupBy(local_date(F.col("requested_at")).alias("service_date"), "vehicle_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(ok).alias("ok_pages"),
        F.coalesce(F.sum(F.when(ok, F.size("records"))), F.lit(0)).cast("bigint").alias("records"),
        F.count_if(ok & F.col("error_reason").isNotNull()).alias("page_errors"),
    )


def fetch_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = _pages(spark, tables_dir)
    return pages.groupBy(
        local_date(F.col("requested_at")).alias("service_date"),
        P.fetch_outcome(F.col("status"), F.col("body")).alias("outcome"),
    ).agg(F.count(F.lit(1)).alias("pages"))


def roster_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster vehicle: roster lines, requests, 200s and days with records.

    Pages are aggregated per vehicle first (partial aggregation), so the join
    with the roster sees one row per requested vehicle.
    """
    prepare(spark)
    roster = scan_roster(read_roster(spark, tables_dir)).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("roster_lines")
    )
    pages = _pages(spark, tables_dir)
    ok = F.col("status") == 200
    extracted = P.extract_pages(pages.withColumn("body", F.when(ok, F.col("body"))))
    day_with_records = F.when(ok & (F.size("records") > 0), local_date(F.col("requested_at")))
    per_vehicle = extracted.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(ok).alias("ok_requests"),
        F.countDistinct(day_with_records).alias("record_days"),
    )
    joined = roster.join(per_vehicle, "vehicle_id", "left")
    return joined.select(
        "vehicle_id",
        F.col("roster_lines").cast("bigint"),
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("ok_requests", F.lit(0)).cast("bigint").alias("ok_requests"),
        F.coalesce("record_days", F.lit(0)).cast("bigint").alias("record_days"),
    )


COLLECTED_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("service_date", T.DateType()),
        T.StructField("batch_vehicle", T.StringType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("service_key", T.StringType()),
        T.StructField("direction", T.StringType()),
    ]
)


def collect_and_load(pages: DataFrame, root: str) -> DataFrame:
    """Collect pages into the landing area, then load each (service_date, vehicle) set as a batch.

    Writes ``landing`` (partitioned records), ``trip`` (accepted batches, atomic
    and replay-safe) and, after the table write, ``archive`` (the loaded
    batches' raw records); returns the trip table.
    """
    spark = pages.sparkSession
    write_landing(collected_records(pages), f"{root}/landing")
    landed = read_landing(spark, f"{root}/landing").withColumnRenamed("vehicle_id", "batch_vehicle")
    judged = B.judge_batches(landed, ("service_date", "batch_vehicle"), cache=True)
    try:
        batch_id = F.concat_ws("/", F.col("service_date").cast("string"), F.col("batch_vehicle"))
        rows = B.trip_rows(judged).withColumn("batch", batch_id)
        table = TripTable(spark, f"{root}/trip", COLLECTED_TRIP_SCHEMA)
        load_id = table.append_new_batches(rows, "batch")
        # Every committed batch without a copy: also those of a run that stopped between the two writes.
        waiting = table.committed_batches()
        if path_exists(spark, f"{root}/archive"):
            archived = spark.read.schema("service_date DATE, batch_vehicle STRING").json(f"{root}/archive")
            waiting = waiting.join(archived.select(batch_id.alias("batch_id")), "batch_id", "left_anti")
        archive = landed.withColumn("batch", batch_id).join(waiting, F.col("batch") == F.col("batch_id"), "left_semi")
        archive.drop("batch").withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy(
            "load_id"
        ).json(f"{root}/archive")
    finally:
        judged.release()
    return table.read()


def collect_and_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end batch flow from stored pages to trip rows, one batch per date and vehicle."""
    return collect_and_load(_pages(spark, tables_dir), run_dir(spark, "collect_and_backfill"))
