"""End-to-end jobs against the plain-Python model."""

import collections
import datetime as dt

import model
from table_reader import read_pandas
from test_messages import _decode

from stopweave.plans import landing, messages, pages

UTC = dt.timezone.utc


def _windows(tables_dir):
    df = read_pandas(tables_dir, "stop_messages").sort_values("delivery_id")
    windows = collections.defaultdict(lambda: {"deliveries": 0, "dead": 0, "records": []})
    for did, value, rec in zip(df["delivery_id"], df["value"], df["received_at"]):
        w = windows[int(rec.timestamp()) // 20 * 20]
        w["deliveries"] += 1
        reason, fields = _decode(value)
        if reason is None:
            w["records"].append((did, fields))
        else:
            w["dead"] += 1
    return windows


def _epoch(ts):
    return int(ts.replace(tzinfo=UTC).timestamp())


def test_stream_batch_report(spark, tables_dir):
    want = {}
    for start, w in _windows(tables_dir).items():
        if w["records"]:
            j = model.judge(w["records"])
            want[start] = (w["deliveries"], w["dead"], len(w["records"]), len(j["kept"]), j["accepted"], len(j["rows"]), j["first_rule"])
        else:
            want[start] = (w["deliveries"], w["dead"], 0, 0, None, 0, None)
    got = {
        _epoch(r.batch_start): (r.deliveries, r.dead_letters, r.records, r.kept, r.accepted, r.stored, r.first_rule)
        for r in messages.stream_batch_report(spark, tables_dir).collect()
    }
    assert got == want


def test_daily_archive_keeps_both_raw_ids(spark, tables_dir):
    want = {}
    for start, w in _windows(tables_dir).items():
        j = model.judge(w["records"]) if w["records"] else None
        if j and j["accepted"]:
            day = model.la_date(dt.datetime.fromtimestamp(start, UTC))
            for did, fields in j["kept"]:
                want[(start, did)] = (day, model.number(fields.get("trip_id"), True), model.direction(fields.get("direction")))
    got = {
        (_epoch(r.batch_start), r.delivery_id): (r.archive_date, r.trip_id, r.direction)
        for r in messages.daily_archive_sink(spark, tables_dir).collect()
    }
    assert got == want


def test_collect_and_backfill(spark, tables_dir):
    df = read_pandas(tables_dir, "stop_pages")
    df = df[(df["status"] == 200) & df["body"].notna()].sort_values(["requested_at", "page_id"])
    latest = {}
    for vid, ts, body in zip(df["vehicle_id"], df["requested_at"], df["body"]):
        error, records = model.extract_page(body)
        if records and not error:
            latest[(model.la_date(ts.to_pydatetime()), vid)] = records
    want = set()
    for (day, vid), recs in latest.items():
        for row in model.judge([(seq, fields) for seq, _, fields in recs])["rows"]:
            want.add((day, vid, *row[1:]))
    got = {tuple(r) for r in pages.collect_and_backfill(spark, tables_dir).collect()}
    assert got == want


def test_roster_coverage(spark, tables_dir):
    roster = read_pandas(tables_dir, "vehicle_roster")
    lines = collections.Counter(model.strip(x) for x in roster["line"] if model.strip(x))
    df = read_pandas(tables_dir, "stop_pages")
    stats = collections.defaultdict(lambda: [0, 0, set()])
    for vid, ts, status, body in zip(df["vehicle_id"], df["requested_at"], df["status"], df["body"]):
        s = stats[vid]
        s[0] += 1
        if status == 200:
            s[1] += 1
            if body is not None:
                error, records = model.extract_page(body)
                if records and not error:
                    s[2].add(model.la_date(ts.to_pydatetime()))
    want = {v: (n, stats[v][0], stats[v][1], len(stats[v][2])) for v, n in lines.items()}
    got = {r.vehicle_id: (r.roster_lines, r.requests, r.ok_requests, r.record_days) for r in pages.roster_coverage(spark, tables_dir).collect()}
    assert got == want


def _files(tables_dir):
    df = read_pandas(tables_dir, "landing_files")
    return model.landing(zip(df["path"], df["size_bytes"], df["content"]))


def test_row_level_load_and_quarantine(spark, tables_dir):
    want_rows, want_quarantine = set(), {}
    for path, (reason, records) in _files(tables_dir).items():
        if reason or not records:
            continue
        j = model.judge(list(enumerate(records)))
        kept = dict(j["kept"])
        seen = set()
        for seq, fields in j["kept"]:
            if model.violations(fields):
                continue
            tid = model.number(fields["trip_id"], True)
            if tid in seen:
                continue
            seen.add(tid)
            want_rows.add(
                (path, tid, model.number(fields["route_number"], True), model.number(fields["vehicle_number"], True),
                 model.service_key(fields.get("service_key")), model.direction(fields["direction"]))
            )
        if not j["accepted"]:
            for seq, fields in enumerate(records):
                want_quarantine[(path, seq)] = (seq in kept, model.violations(fields) if seq in kept else None, j["first_rule"])
    got = {tuple(r) for r in landing.row_level_trip_load(spark, tables_dir).collect()}
    assert got == want_rows
    got = {
        (r.path, r.seq): (r.kept, list(r.violations) if r.violations is not None else None, r.first_rule)
        for r in landing.rejected_batch_quarantine(spark, tables_dir).collect()
    }
    assert got == want_quarantine


def test_typed_id_collisions(spark, tables_dir):
    want = {}
    for path, (reason, records) in _files(tables_dir).items():
        if reason or not records:
            continue
        raw = collections.defaultdict(set)
        for _, fields in model.judge(list(enumerate(records)))["kept"]:
            tid = model.number(fields.get("trip_id"), True)
            if tid is not None:
                raw[tid].add(fields["trip_id"])
        for tid, ids in raw.items():
            if len(ids) >= 2:
                want[(path, tid)] = sorted(ids)
    got = {(r.path, r.trip_id): list(r.raw_ids) for r in landing.typed_id_collisions(spark, tables_dir).collect()}
    assert got == want


def test_vehicle_number_mismatch(spark, tables_dir):
    import re

    want = set()
    for path, (reason, records) in _files(tables_dir).items():
        if reason or not records:
            continue
        m = re.search(r"bus_data/\d{4}-\d{2}-\d{2}/([^/]+)\.json$", path)
        if not m or not re.fullmatch(r"[+-]?\d+", m.group(1)):
            continue
        for seq, fields in model.judge(list(enumerate(records)))["kept"]:
            number = model.number(fields.get("vehicle_number"), True)
            if number is not None and number != int(m.group(1)):
                want.add((path, seq, number))
    got = {(r.path, r.seq, r.vehicle_number) for r in landing.vehicle_number_mismatch(spark, tables_dir).collect()}
    assert got == want
