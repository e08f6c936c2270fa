"""One odd value must not stop a job or lose a row. All pages, files and messages here are made up for the test."""

import datetime as dt
import html

from pyspark.sql import functions as F

from stopweave.functions.numbers import key_value
from stopweave.functions.text import decode_entities
from stopweave.operators.pages import _zip_fields
from stopweave.plans.messages import message_rate_per_minute
from stopweave.sources.landing import read_landing_folder
from stopweave.sources.tables import MESSAGE_SCHEMA, read_table_stream

REFERENCES = [
    "a &#9999999; b", "&#0;", "&#xD800;", "&#99999999999999999999999;", "&#xFFFFFFFFFFFFFFFFFFFF;", "&#128;", "&#x41", "&#65;&#x1;",
    "&comma;", "&amp", "&amp;lt;", "&copy2", "&unknown; & x", "&notit;", "&#;", "&#x;", "&#000065;", "no reference",
]


def test_references_decode_as_in_the_standard_library(spark):
    rows = spark.createDataFrame([(r,) for r in REFERENCES], "r string").select("r", decode_entities(F.col("r")).alias("d")).collect()
    assert {r["r"]: r["d"] for r in rows} == {r: html.unescape(r) for r in REFERENCES}


def test_short_row_keeps_the_last_of_repeated_headers_that_has_a_cell(spark):
    df = spark.createDataFrame([(["a", "a", "b", "b"], ["1", "2", "3"], "9")], "h array<string>, c array<string>, t string")
    assert df.select(_zip_fields(F.col("h"), F.col("c"), F.col("t")).alias("m")).first()["m"] == {"a": "2", "b": "3", "trip_id": "9"}


def test_tiny_fraction_is_no_whole_number(spark):
    df = spark.createDataFrame([("7.0000000000000000001",), ("7.000",), ("7",), ("1e1",)], "s string")
    assert [r[0] for r in df.select(key_value(F.col("s"))).collect()] == [None, 7, 7, 10]


def test_file_that_is_not_utf8_leaves_the_others(spark, tmp_path):
    (tmp_path / "a.json").write_bytes(b"[\xff\xfe]")
    (tmp_path / "b.json").write_text('[{"trip_id": "1"}]')
    found = {r["path"]: r["content"] for r in read_landing_folder(spark, str(tmp_path)).collect()}
    assert found == {"a.json": "\ufffd", "b.json": '[{"trip_id": "1"}]'}


def test_stream_reads_every_part_file_in_any_order(spark, tmp_path):
    at = dt.datetime(2026, 10, 5, 12, 0, 5)
    for minutes in (9, 0, 4):  # later files hold earlier deliveries
        when = at + dt.timedelta(minutes=minutes)
        rows = [(minutes * 10 + i, f"m{minutes}", "1", bytearray(b"{}"), when, when) for i in range(2)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/stop_messages.parquet")
    assert read_table_stream(spark, str(tmp_path), "stop_messages").isStreaming
    rates = message_rate_per_minute(spark, str(tmp_path)).collect()
    assert sorted((r["minute_start"].minute, r["deliveries"], r["distinct_messages"], r["payload_bytes"]) for r in rates) == [
        (0, 2, 1, 4), (4, 2, 1, 4), (9, 2, 1, 4)
    ]
