"""Aggregate reports against exact answers computed with pandas and the plain-Python model."""

import collections
import math

import model
from table_reader import read_pandas

from stopweave.plans import landing, messages, pages


def _exact_quantile(values, q):
    ordered = sorted(values)
    rank = max(1, math.ceil(q * len(ordered)))
    return ordered[rank - 1]


def _close(a, b, rel=0.05):
    return abs(a - b) <= rel * abs(b) + 1e-9


def test_delay_quantiles_within_tolerance(spark, tables_dir):
    df = read_pandas(tables_dir, "stop_messages")
    groups = collections.defaultdict(list)
    for pub, rec in zip(df["published_at"], df["received_at"]):
        groups[model.la_date(pub.to_pydatetime())].append((rec - pub).total_seconds())
    rows = {r.published_date: r for r in messages.message_delay_quantiles(spark, tables_dir).collect()}
    assert set(rows) == set(groups)
    for day, delays in groups.items():
        r = rows[day]
        assert r.n == len(delays)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _close(got, _exact_quantile(delays, q)), (day, q)


def test_distinct_counts_within_tolerance(spark, tables_dir):
    df = read_pandas(tables_dir, "stop_messages")
    trips, keys = collections.defaultdict(set), collections.defaultdict(set)
    for key, value, pub in zip(df["key"], df["value"], df["published_at"]):
        day = model.la_date(pub.to_pydatetime())
        if key is not None:
            keys[day].add(key)
        try:
            obj = model.strict_json(bytes(value).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if isinstance(obj, dict) and isinstance(obj.get("trip_id"), str):
            trips[day].add(model.strip(obj["trip_id"]))
    for r in messages.distinct_trips_approx(spark, tables_dir).collect():
        assert _close(r.approx_trips, len(trips[r.published_date]))
    for r in messages.active_vehicles_approx(spark, tables_dir).collect():
        assert _close(r.approx_vehicles, len(keys[r.published_date]))


def _loaded(tables_dir):
    df = read_pandas(tables_dir, "landing_files")
    out = []
    for path, (reason, records) in model.landing(zip(df["path"], df["size_bytes"], df["content"])).items():
        if reason is None and records:
            j = model.judge(list(enumerate(records)))
            for seq, tid, route, vehicle, key, direction in j["rows"]:
                out.append((path, seq, tid, route, vehicle, key, direction, records[seq]))
    return out


def test_field_inventories(spark, tables_dir):
    df = read_pandas(tables_dir, "landing_files")
    files = model.landing(zip(df["path"], df["size_bytes"], df["content"]))
    extra_files, extra_records = collections.defaultdict(set), collections.Counter()
    profile = {n: collections.Counter() for n in model.RULES}
    for path, (reason, records) in files.items():
        for fields in records or []:
            for k in fields:
                if k not in model.RULES:
                    extra_files[k].add(path)
                    extra_records[k] += 1
            for n in model.RULES:
                c = profile[n]
                if n not in fields:
                    c["absent"] += 1
                elif fields[n] is None:
                    c["nulls"] += 1
                else:
                    raw = fields[n]
                    if n == "service_key":
                        bad = False
                        c["defaulted"] += (model.strip(raw) or "").upper() not in ("W", "S", "U")
                    elif n == "direction":
                        bad = model.direction(raw) is None
                    else:
                        bad = model.number(raw, n in model.KEYS) is None
                    c["invalid" if bad else "valid"] += 1
    got = {r.field: (r.files, r.records) for r in landing.extra_field_inventory(spark, tables_dir).collect()}
    assert got == {k: (len(v), extra_records[k]) for k, v in extra_files.items()}
    for r in landing.field_quality_profile(spark, tables_dir).collect():
        c = profile[r.field]
        assert (r.absent, r.nulls, r.invalid, r.valid, r.defaulted) == tuple(
            c[k] for k in ("absent", "nulls", "invalid", "valid", "defaulted")
        )


def test_collection_report(spark, tables_dir):
    df = read_pandas(tables_dir, "stop_pages")
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for vid, ts, status, body in zip(df["vehicle_id"], df["requested_at"], df["status"], df["body"]):
        row = want[(model.la_date(ts.to_pydatetime()), vid)]
        row[0] += 1
        if status == 200:
            row[1] += 1
            if body is not None:
                error, records = model.extract_page(body)
                row[2] += len(records)
                row[3] += error is not None
    got = {
        (r.service_date, r.vehicle_id): [r.requests, r.ok_pages, r.records, r.page_errors]
        for r in pages.collection_report(spark, tables_dir).collect()
    }
    assert got == dict(want)
