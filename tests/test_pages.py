"""Page extraction against an html.parser model, over every page of the test tables."""

import model
from table_reader import read_pandas

from stopweave.plans import pages


def _ok_pages(tables_dir):
    df = read_pandas(tables_dir, "stop_pages")
    return df[(df["status"] == 200) & df["body"].notna()]


def test_tables_headers_and_first_rows(spark, tables_dir):
    want_tables, want_headers, want_cells = {}, {}, {}
    for pid, body in zip(*(_ok_pages(tables_dir)[c] for c in ("page_id", "body"))):
        tables, _, _ = model.parse_page(body)
        for i, t in enumerate(tables):
            want_tables[(pid, i)] = (len(t["rows"]), len(t["headers"]))
            want_headers[(pid, i)] = t["headers"]
            want_cells[(pid, i)] = t["rows"][1] if len(t["rows"]) >= 2 else None
    got = {(r.page_id, r.table_index): (r.n_rows, r.n_headers) for r in pages.html_tables(spark, tables_dir).collect()}
    assert got == want_tables
    got = {(r.page_id, r.table_index): list(r.headers) for r in pages.table_headers(spark, tables_dir).collect()}
    assert got == want_headers
    got = {
        (r.page_id, r.table_index): (list(r.cells) if r.cells is not None else None)
        for r in pages.first_data_row(spark, tables_dir).collect()
    }
    assert got == want_cells


def test_headings(spark, tables_dir):
    want = {}
    for pid, body in zip(*(_ok_pages(tables_dir)[c] for c in ("page_id", "body"))):
        _, texts, tokens = model.parse_page(body)
        for i, (text, token) in enumerate(zip(texts, tokens)):
            want[(pid, i)] = (text, token)
    got = {(r.page_id, r.heading_index): (r.text, r.trip_token) for r in pages.heading_trip_ids(spark, tables_dir).collect()}
    assert got == want


def test_page_records_and_errors(spark, tables_dir):
    want_records, want_errors = {}, {}
    df = _ok_pages(tables_dir)
    for pid, vid, body in zip(df["page_id"], df["vehicle_id"], df["body"]):
        error, records = model.extract_page(body)
        if error:
            want_errors[pid] = (vid, *error)
        for seq, token, fields in records:
            want_records[(pid, seq)] = (token, fields)
    got = {(r.page_id, r.seq): (r.trip_id, dict(r.fields)) for r in pages.page_records(spark, tables_dir).collect()}
    assert got == want_records
    got = {r.page_id: (r.vehicle_id, r.table_index, r.reason) for r in pages.page_errors(spark, tables_dir).collect()}
    assert got == want_errors


def test_collect_job_keeps_latest_page_with_records(spark, tables_dir):
    df = _ok_pages(tables_dir).sort_values(["requested_at", "page_id"])
    latest = {}
    for pid, vid, ts, body in zip(df["page_id"], df["vehicle_id"], df["requested_at"], df["body"]):
        error, records = model.extract_page(body)
        if records and not error:
            latest[(model.la_date(ts.to_pydatetime()), vid)] = records
    want = {(d, v, seq): (token, fields) for (d, v), recs in latest.items() for seq, token, fields in recs}
    got = {
        (r.service_date, r.vehicle_id, r.seq): (r.trip_id, dict(r.fields))
        for r in pages.collect_job(spark, tables_dir).collect()
    }
    assert got == want


def test_service_date_is_los_angeles_date(spark, tables_dir):
    df = read_pandas(tables_dir, "stop_pages")
    want = {pid: model.la_date(ts.to_pydatetime()) for pid, ts in zip(df["page_id"], df["requested_at"])}
    got = {r.page_id: r.service_date for r in pages.service_date(spark, tables_dir).collect()}
    assert got == want
