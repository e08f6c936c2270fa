"""Declared schemas of the raw inputs and readers for them.

Every input is read with its schema declared, never inferred, so a vehicle ID
such as ``0176`` stays a string and a missing file fails fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("vehicle_id", T.StringType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

LANDING_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("content", T.StringType(), False),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), False),
        T.StructField("message_id", T.StringType(), False),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.BinaryType(), False),
        T.StructField("published_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

SAVED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("save_id", T.LongType(), False),
        T.StructField("vehicle_id", T.StringType(), False),
        T.StructField("service_date", T.DateType(), False),
        T.StructField("saved_at", T.TimestampType(), False),
        T.StructField("html", T.StringType(), True),
    ]
)

SCHEMAS = {
    "vehicle_roster": ROSTER_SCHEMA,
    "stop_pages": PAGE_SCHEMA,
    "landing_files": LANDING_FILE_SCHEMA,
    "stop_messages": MESSAGE_SCHEMA,
    "saved_pages": SAVED_PAGE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work (HTML and JSON parsing) every core.

    A small input can arrive as a single file split and so as one task. When
    the scan has fewer partitions than the session's default parallelism, rows
    are dealt round-robin over that many partitions; on a cluster reading many
    splits this is a no-op and nothing is shuffled.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``."""
    return spread(spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name)))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a stream: new parquet files for it are picked up as they land.

    The table may be one file or a folder of part files. A stream can't start at a
    plain file path, so the path is a pattern that only this table matches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(tables_dir, name).removesuffix("t") + "[t]")


def roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vehicle_roster")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_pages")


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_messages")


def saved_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_pages")
