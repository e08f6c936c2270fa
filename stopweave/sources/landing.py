"""The landing area: one JSON array of records per vehicle and service day.

A file is a batch. It is readable when its whole text is exactly one strict JSON
array whose elements are all objects; anything else is skipped whole and
reported. Records keep their position in the file as ``seq``, which defines
"first" for deduplication.

Each file is a single row here (path, content), so decoding a file is a narrow,
per-row step: no shuffle, and a file is never split across tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.frames import explode_kept, keep_rows
from ..functions.json import json_shape

# Landing paths look like bus_data/<YYYY-MM-DD>/<vehicle>.json.
DATED_PATH_RE = r"^(?:.*/)?bus_data/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)\.json$"
FOLDER_PATH_RE = r"^(?:.*/)?bus_data/([^/]+)/([^/]+)$"


def is_json_name(path: Column) -> Column:
    return path.endswith(".json")


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``shape`` (parsed JSON) and ``reason`` (why a file is unreadable, else null).

    Reasons, first match wins: ``not_json_name``, ``empty_file``, ``not_json``
    (not exactly one strict JSON value), ``not_array``, ``bad_element`` (an
    element that is not an object).
    """
    json_name = is_json_name(F.col("path"))
    shaped = files.withColumn("shape", F.when(json_name, json_shape(F.col("content"))))
    shape = F.col("shape")
    reason = (
        F.when(~json_name, F.lit("not_json_name"))
        .when(F.col("size_bytes") == 0, F.lit("empty_file"))
        .when(~shape["valid"], F.lit("not_json"))
        .when(shape["kind"] != "array", F.lit("not_array"))
        .when(F.exists(shape["array"], lambda e: e.isNull()), F.lit("bad_element"))
    )
    return shaped.withColumn("reason", reason)


def readable_files(files: DataFrame) -> DataFrame:
    """Readable '.json' files with their decoded ``records`` array (may be empty)."""
    keep = [c for c in files.columns if c != "content"]
    classified = classify_files(files)
    return keep_rows(classified, F.col("reason").isNull()).select(*keep, F.col("shape.array").alias("records"))


def scan_landing(files: DataFrame, keep_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of every readable file: ``path, seq, trip_id, fields``."""
    readable = readable_files(files)
    exploded = explode_kept(readable, "records", "fields", "path", *keep_columns, position="seq")
    return exploded.select(
        "path",
        *keep_columns,
        F.col("seq").cast("int").alias("seq"),
        F.try_element_at("fields", F.lit("trip_id")).alias("trip_id"),
        "fields",
    )


def bad_files(files: DataFrame) -> DataFrame:
    """Every landing row that is not a readable '.json' file, with the reason."""
    return keep_rows(classify_files(files), F.col("reason").isNotNull()).select("path", "size_bytes", "reason")


def empty_batches(files: DataFrame) -> DataFrame:
    """Readable '.json' files holding an empty array: batches that must write nothing."""
    return keep_rows(readable_files(files), F.size("records") == 0).select("path")


def path_service_date(path: Column) -> Column:
    """Service date named by the date folder of a landing path, else null."""
    return F.try_to_date(F.nullif(F.regexp_extract(path, DATED_PATH_RE, 1), F.lit("")), "yyyy-MM-dd")


def path_vehicle(path: Column) -> Column:
    """Vehicle ID named by a landing file, as written (leading zeros kept)."""
    return F.nullif(F.regexp_extract(path, DATED_PATH_RE, 2), F.lit(""))


def landing_audit(files: DataFrame) -> DataFrame:
    """Per landing folder: '.json' files, records in readable arrays, and unreadable files.

    A file counts towards ``records`` when its text is one JSON array, whatever
    its elements are; zero-byte, invalid and non-array files are bad.
    """
    folder = F.regexp_extract("path", FOLDER_PATH_RE, 1)
    name = F.regexp_extract("path", FOLDER_PATH_RE, 2)
    considered = files.where(F.col("path").rlike(FOLDER_PATH_RE) & name.endswith(".json"))
    shaped = considered.select(
        folder.alias("folder"),
        "size_bytes",
        json_shape(F.col("content")).alias("shape"),
    )
    is_array = (F.col("size_bytes") > 0) & F.col("shape.valid") & (F.col("shape.kind") == "array")
    return shaped.groupBy("folder").agg(
        F.count(F.lit(1)).alias("json_files"),
        F.coalesce(F.sum(F.when(is_array, F.col("shape.length"))), F.lit(0)).cast("bigint").alias("records"),
        F.count_if(~is_array).alias("bad_files"),
    )


def audit_bad_file_names(files: DataFrame) -> DataFrame:
    """The files ``landing_audit`` counts as bad, named one per row."""
    folder = F.regexp_extract("path", FOLDER_PATH_RE, 1)
    name = F.regexp_extract("path", FOLDER_PATH_RE, 2)
    considered = files.where(F.col("path").rlike(FOLDER_PATH_RE) & name.endswith(".json"))
    shape = json_shape(F.col("content"))
    is_array = (F.col("size_bytes") > 0) & shape["valid"] & (shape["kind"] == "array")
    return considered.where(~is_array).select(folder.alias("folder"), "path")


def read_landing_folder(spark, folder: str) -> DataFrame:
    """Read a landing folder of files into ``path, modified_at, size_bytes, content``.

    Every file under ``folder`` (recursively) becomes one row with its whole
    text, so each file stays one batch; ``path`` is relative to ``folder``.
    Hadoop's listing hides names that start with ``_`` or ``.``, so such files
    are not seen here. Content that is not valid UTF-8 becomes a single
    replacement character, which fails JSON decoding as a bad file.
    """
    root = folder.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    relative = F.regexp_replace(F.col("path"), r"^.*?" + _quote_regex(root.split(":", 1)[-1].lstrip("/")) + "/", "")
    return files.select(
        relative.alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.coalesce(F.try_validate_utf8(F.col("content").cast("string")), F.lit("\ufffd")).alias("content"),
    )


def _quote_regex(text: str) -> str:
    return re.escape(text)
