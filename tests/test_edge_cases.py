"""Hand-built edge cases for pages, batches, landing files and messages.

All page bodies, records and payloads below are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stopweave.operators import batches as B
from stopweave.operators import pages as P
from stopweave.session import prepare
from stopweave.sources import landing as L
from stopweave.sources.messages import decode_messages
from stopweave.sources.tables import LANDING_FILE_SCHEMA, MESSAGE_SCHEMA, PAGE_SCHEMA

HEADERS = ["vehicle_number", "route_number", "trip_number", "direction", "service_key", "ons", "offs", "train", "maximum_speed"]
ROW = ["7001", "14", "1050", "0", "S", "3", "0", "140", "31"]
T0 = dt.datetime(2026, 10, 6, 3, 0, tzinfo=dt.timezone.utc)


def table(rows, headers=HEADERS):
    head = "<tr>" + "".join(f"<th>{h}</th>" for h in headers) + "</tr>"
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"<table border='1'>{head}{body}</table>"


def page(*parts):
    return "<html><body><h1>Stop events</h1>" + "".join(parts) + "</body></html>"


def pages_df(spark, bodies, status=200):
    rows = [(i, "7001", T0, status, b, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def records_of(spark, body):
    out = P.page_records(pages_df(spark, [body])).orderBy("seq").collect()
    return [(r.seq, r.trip_id, dict(r.fields)) for r in out]


def errors_of(spark, body):
    return [(r.table_index, r.reason) for r in P.page_errors(pages_df(spark, [body])).collect()]


def test_first_data_row_per_trip(spark):
    body = page("<h2>Trip 1001</h2>", table([ROW, ["x"] * 9, ["y"] * 9]), "<h2>Trip 1003</h2>", table([ROW, ROW]))
    recs = records_of(spark, body)
    assert [(s, t) for s, t, _ in recs] == [(0, "1001"), (1, "1003")]
    assert recs[0][2] == {**dict(zip(HEADERS, ROW)), "trip_id": "1001"}


def test_non_positive_trips_are_skipped_unread(spark):
    body = page("<h2>Trip 0</h2>", table([]), "<h2>Trip -1</h2>", table([]), "<h2>Trip 1003</h2>", table([ROW]))
    assert [(s, t) for s, t, _ in records_of(spark, body)] == [(2, "1003")]


def test_trailing_twos_and_inner_markup_keep_the_id(spark):
    body = page("<h2>Trip 1002</h2>", table([ROW]), "<h2 class='trip'>Trip <b>222</b></h2>", table([ROW]))
    assert [t for _, t, _ in records_of(spark, body)] == ["1002", "222"]


@pytest.mark.parametrize(
    "body,error",
    [
        (page("<h2>Trip 1001</h2>", table([ROW]), table([ROW])), (1, "no_heading")),
        (page("<h2>Trip 1001</h2>", table([])), (0, "no_data_row")),
        (page("<h2>Trip 1001 cancelled</h2>", table([ROW])), (0, "bad_trip_id")),
        (page("<h2>Trip 7.0</h2>", table([ROW])), (0, "bad_trip_id")),
    ],
)
def test_page_errors_lose_the_whole_page(spark, body, error):
    assert records_of(spark, body) == []
    assert errors_of(spark, body) == [error]


def test_spare_headings_and_empty_second_row(spark):
    body = page("<h2>Trip 5</h2>", "<table><tr><th>a</th></tr><tr></tr></table>", "<h2>Trip 6</h2>", table([ROW]), "<h2>Trip 9</h2>")
    assert [(s, t) for s, t, _ in records_of(spark, body)] == [(1, "6")]
    assert errors_of(spark, body) == []


def test_zip_cuts_to_shorter_list_and_last_header_wins(spark):
    short = page("<h2>Trip 11</h2>", table([["1", "2"]]))
    assert records_of(spark, short)[0][2] == {"vehicle_number": "1", "route_number": "2", "trip_id": "11"}
    long = page("<h2>Trip 12</h2>", table([ROW + ["extra", "more"]]))
    assert records_of(spark, long)[0][2] == {**dict(zip(HEADERS, ROW)), "trip_id": "12"}
    repeated = page("<h2>Trip 13</h2>", table([["a", "b", "c"]], headers=["ons", "trip_id", "ons"]))
    assert records_of(spark, repeated)[0][2] == {"ons": "c", "trip_id": "13"}


def test_cell_text_is_decoded_and_stripped(spark):
    cells = ["  7001 ", "<span>14</span>", "A &amp; B", "", " S ", "1", "2", "3", "4"]
    recs = records_of(spark, page("<h2>  Trip\t21 </h2>", table([cells])))
    assert recs[0][1] == "21"
    f = recs[0][2]
    assert (f["vehicle_number"], f["route_number"], f["trip_number"], f["direction"], f["service_key"]) == ("7001", "14", "A & B", "", "S")


def test_response_screens(spark):
    with_table = page("<h2>Trip 1</h2>", table([ROW]))
    rows = [
        (1, "a", T0, 200, "", None),
        (2, "a", T0, 500, with_table, None),
        (3, "a", T0, 404, with_table, None),
        (4, "a", T0, 503, "   ", None),
        (5, "a", T0, None, None, "reset"),
        (6, "a", T0, 200, "<p>no data</p>", None),
        (7, "a", T0, 200, "<TABLEX></TABLEX>", None),
    ]
    df = spark.createDataFrame(rows, PAGE_SCHEMA)
    assert sorted(r.page_id for r in P.lenient_pages(df).collect()) == [2]
    assert sorted(r.page_id for r in P.ok_pages(df).collect()) == [1, 6, 7]


# ---------------------------------------------------------------- batches


def files_df(spark, files):
    rows = [(p, T0, len(c.encode()), c) for p, c in files]
    return spark.createDataFrame(rows, LANDING_FILE_SCHEMA)


def rec(**over):
    base = dict(zip(HEADERS, ROW))
    base["trip_id"] = "1001"
    base.update(over)
    return {k: v for k, v in base.items() if v is not ...}


def judge(spark, *records):
    prepare(spark)
    files = files_df(spark, [("bus_data/2026-10-05/7001.json", json.dumps(list(records)))])
    j = B.judge_batches(L.scan_landing(files), ("path",))
    verdict = j.verdicts.first()
    rows = [tuple(r)[1:] for r in B.trip_rows(j).orderBy("trip_id").collect()]
    return verdict.accepted, verdict.first_rule, rows


@pytest.mark.parametrize("bad", ["", "abc", None, "n/a", "0x1F", "1d", "NaN", "inf", "1e999"])
def test_numeric_fields_reject_the_batch(spark, bad):
    accepted, rule, rows = judge(spark, rec(ons=bad))
    assert (accepted, rule, rows) == (False, "ons", [])


def test_negative_and_fractional_measures_pass(spark):
    accepted, _, rows = judge(spark, rec(ons="-3", maximum_speed="999.5"))
    assert accepted and rows == [(1001, 14, 7001, "Saturday", "Out")]


@pytest.mark.parametrize("code,label", [("0", "Out"), ("1", "Back"), ("1.0", "Back"), (" 1", "Back"), ("+0", "Out")])
def test_direction_codes(spark, code, label):
    assert judge(spark, rec(direction=code))[2][0][4] == label


@pytest.mark.parametrize("code", ["2", "Out", None, "", "-1"])
def test_bad_direction_rejects(spark, code):
    assert judge(spark, rec(direction=code))[:2] == (False, "direction")


@pytest.mark.parametrize(
    "code,label",
    [("w", "Weekday"), (" s ", "Saturday"), ("U", "Sunday"), ("M", "Weekday"), ("", "Weekday"), (None, "Weekday"), ("Saturday", "Weekday"), ("\ufeffS", "Weekday"), (" u", "Sunday")],
)
def test_service_keys_default_to_weekday(spark, code, label):
    assert judge(spark, rec(service_key=code))[2][0][3] == label


def test_service_key_absent_from_some_or_all_records(spark):
    assert judge(spark, rec(service_key=...), rec(trip_id="1002"))[2][0][3] == "Weekday"
    assert judge(spark, rec(service_key=...), rec(trip_id="1002", service_key=...))[:2] == (False, "service_key")


def test_duplicate_order_decides(spark):
    assert judge(spark, rec(), rec(ons="bad"))[0] is True
    assert judge(spark, rec(ons="bad"), rec())[:2] == (False, "ons")


def test_numeric_dedup_merges_padded_ids(spark):
    accepted, _, rows = judge(spark, rec(trip_id="7"), rec(trip_id="007", route_number="99"))
    assert accepted and rows == [(7, 14, 7001, "Saturday", "Out")]


@pytest.mark.parametrize("tid", ["7.5", "1e30", "abc"])
def test_non_whole_trip_ids_reject(spark, tid):
    assert judge(spark, rec(trip_id=tid))[:2] == (False, "trip_id")


def test_whole_number_spellings_of_ids_load(spark):
    rows = judge(spark, rec(trip_id="7.0"), rec(trip_id="1e1"), rec(trip_id=" 12"), rec(trip_id="-1"))[2]
    assert [r[0] for r in rows] == [-1, 7, 10, 12]


def test_extra_fields_are_not_loaded(spark):
    assert judge(spark, rec(dwell="30"))[2] == [(1001, 14, 7001, "Saturday", "Out")]


# ---------------------------------------------------------------- landing files and messages


def test_landing_audit_counts_and_bad_files(spark):
    prepare(spark)
    one = json.dumps([rec(), rec(trip_id="2")])
    files = files_df(
        spark,
        [
            ("bus_data/d1/a.json", one),
            ("bus_data/d1/b.json", json.dumps([rec(), rec(), rec()])),
            ("bus_data/d1/c.json", "[]"),
            ("bus_data/d1/notes.txt", "not json"),
            ("bus_data/d1/d.json", one[:-5]),
            ("bus_data/d1/e.json", ""),
            ("bus_data/d1/f.json", json.dumps(rec())),
            ("bus_data/d1/_g.json", "5"),
            ("bus_data/d1/h.json.tmp", one),
        ],
    )
    audit = L.landing_audit(files).first()
    assert (audit.folder, audit.json_files, audit.records, audit.bad_files) == ("d1", 7, 5, 4)
    reasons = {r.path.split("/")[-1]: r.reason for r in L.bad_files(files).collect()}
    assert reasons == {
        "notes.txt": "not_json_name",
        "d.json": "not_json",
        "e.json": "empty_file",
        "f.json": "not_array",
        "_g.json": "not_array",
        "h.json.tmp": "not_json_name",
    }
    assert [r.path for r in L.empty_batches(files).collect()] == ["bus_data/d1/c.json"]


@pytest.mark.parametrize(
    "payload,reason",
    [
        (b'{"trip_id": "1", "a": null}', None),
        (b' {"a":"1","a":"2"} ', None),
        (b"\xff\xfe{}", "not_utf8"),
        (b'{"a": "1"', "not_json"),
        (b"{'a': '1'}", "not_json"),
        (b'{"a":"1"} tail', "not_json"),
        (b"", "not_json"),
        (b"5", "not_object"),
        (b"null", "not_object"),
        (b"[]", "not_object"),
        (b'"text"', "not_object"),
    ],
)
def test_message_decode_cases(spark, payload, reason):
    prepare(spark)
    df = spark.createDataFrame([(1, "m", None, payload, T0, T0)], MESSAGE_SCHEMA)
    row = decode_messages(df).first()
    assert row.reason == reason
    assert row.ok == (reason is None)


def test_decoded_fields_keep_nulls_and_last_duplicate(spark):
    prepare(spark)
    df = spark.createDataFrame(
        [(1, "m", None, b'{"a":"1","a":"2","b":null,"c":"\\u00a0x"}', T0, T0)], MESSAGE_SCHEMA
    )
    assert dict(decode_messages(df).first().fields) == {"a": "2", "b": None, "c": "\u00a0x"}


def test_partitioning_does_not_change_results(spark):
    prepare(spark)
    content = json.dumps([rec(trip_id=str(i % 7), ons=str(i)) for i in range(40)])
    files = files_df(spark, [(f"bus_data/2026-10-05/{v}.json", content) for v in range(12)])
    base = sorted(tuple(r) for r in B.trip_rows(B.judge_batches(L.scan_landing(files), ("path",))).collect())
    spread = sorted(
        tuple(r) for r in B.trip_rows(B.judge_batches(L.scan_landing(files.repartition(5)), ("path",))).collect()
    )
    assert base == spread and len(base) == 12 * 7


@pytest.mark.parametrize(
    "raw,text",
    [
        ("A &amp; B", "A & B"),
        ("&amp;lt;b&amp;gt;", "&lt;b&gt;"),
        ("&#65;&#x42;&#X43;", "ABC"),
        ("&#233;t&eacute;", "été"),
        ("x &unknown; y", "x &unknown; y"),
        ("a&b", "a&b"),
        ("&nbsp;7&nbsp;", "7"),
        ("<b>14</b> <i>x</i>", "14 x"),
    ],
)
def test_cell_text_matches_standard_unescape(spark, raw, text):
    import html

    from stopweave.functions.text import html_text

    got = spark.createDataFrame([(raw,)], "s string").select(html_text(F.col("s"))).first()[0]
    assert got == text == html.unescape(__import__("re").sub("<[^>]*>", "", raw)).strip()


def test_irregular_markup(spark):
    # Irregular page made up for the test: a comment, a script holding a table tag,
    # a nested table and character references.
    body = (
        "<html><body><!-- <h2>Trip 999</h2> --><h2>Trip 5</h2>"
        "<table><tr><th>ons</th><th>offs</th></tr><tr><td>1 &eacute;</td><td><table><tr><td>9</td></tr></table></td></tr></table>"
        "<script>var t = '<table><tr><td>x</td></tr></table>';</script>"
        "<h2>Trip 6</h2><table><tr><th>ons</th></tr><tr><td>2</td></tr></table></body></html>"
    )
    df = pages_df(spark, [body])
    # Three tables (the nested one counts): the nested table takes "Trip 6" and has one row.
    assert P.page_records(df).count() == 0
    out = P.extract_pages(df).first()
    assert (out.error_table, out.error_reason) == (1, "no_data_row")
    from stopweave.operators.html_fallback import parse_document

    doc = parse_document(body)
    assert [t["n_rows"] for t in doc["tables"]] == [3, 1, 2]
    assert doc["tables"][0]["cells"] == ["1 é", "9"]
    assert [h["token"] for h in doc["headings"]] == ["5", "6"]


def test_backfill_reads_a_landing_folder(spark, tmp_path):
    # Landing files made up for the test.
    day = tmp_path / "bus_data" / "2026-10-05"
    day.mkdir(parents=True)
    (day / "7001.json").write_text(json.dumps([rec(), rec(trip_id="1002"), rec()], indent=2))
    (day / "7002.json").write_text(json.dumps([rec(ons="bad")]))
    (day / "7003.json").write_text("[]")
    (day / "7004.json").write_text('[{"trip_id": "1"')
    (day / "notes.txt").write_text("collector notes")
    prepare(spark)
    files = L.read_landing_folder(spark, str(tmp_path))
    assert sorted(r.path for r in files.collect()) == [
        "bus_data/2026-10-05/7001.json",
        "bus_data/2026-10-05/7002.json",
        "bus_data/2026-10-05/7003.json",
        "bus_data/2026-10-05/7004.json",
        "bus_data/2026-10-05/notes.txt",
    ]
    j = B.judge_batches(L.scan_landing(files), ("path",))
    rows = sorted((r.path.split("/")[-1], r.trip_id) for r in B.trip_rows(j).collect())
    assert rows == [("7001.json", 1001), ("7001.json", 1002)]
    reasons = {r.path.split("/")[-1]: r.reason for r in L.bad_files(files).collect()}
    assert reasons == {"7004.json": "not_json", "notes.txt": "not_json_name"}


def test_kafka_records_map_to_deliveries(spark):
    # Broker records made up for the test, in the Kafka source's schema.
    rows = [(b"7001", payload_bytes, "stops", 3, 17, T0) for payload_bytes in [b'{"trip_id": "1"}']]
    kafka = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    from stopweave.sources.messages import deliveries_from_kafka

    d = deliveries_from_kafka(kafka).first()
    assert (d.delivery_id, d.message_id, d.key) == (3 * (1 << 40) + 17, "stops/3/17", "7001")
    assert [f.name for f in deliveries_from_kafka(kafka).schema.fields] == [f.name for f in MESSAGE_SCHEMA.fields]
    assert decode_messages(deliveries_from_kafka(kafka)).first().ok
