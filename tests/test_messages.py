"""Message decoding and message-side jobs against the plain-Python model."""

import collections

import model
from table_reader import read_pandas

from stopweave.plans import messages


def _decode(value):
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = model.strict_json(text)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    return None, model.as_fields(obj)


def test_message_decode_is_strict(spark, tables_dir):
    df = read_pandas(tables_dir, "stop_messages")
    want = {}
    for did, value in zip(df["delivery_id"], df["value"]):
        reason, fields = _decode(value)
        want[did] = (reason is None, fields)
    got = {r.delivery_id: (r.ok, dict(r.fields) if r.fields is not None else None) for r in messages.message_decode(spark, tables_dir).collect()}
    assert got == want


def test_trips_run_batches_by_date_and_key(spark, tables_dir):
    df = read_pandas(tables_dir, "stop_messages").sort_values("delivery_id")
    batches = collections.defaultdict(list)
    for did, key, value, pub in zip(df["delivery_id"], df["key"], df["value"], df["published_at"]):
        reason, fields = _decode(value)
        if reason is None:
            batches[(model.la_date(pub.to_pydatetime()), key)].append((did, fields))
    want = set()
    for (day, key), recs in batches.items():
        for row in model.judge(recs)["rows"]:
            want.add((day, key, *row[1:]))
    got = {tuple(r) for r in messages.trips_run(spark, tables_dir).collect()}
    assert got == want


def test_stream_loader_windows_and_dead_letters(spark, tables_dir):
    df = read_pandas(tables_dir, "stop_messages").sort_values("delivery_id")
    windows = collections.defaultdict(list)
    dead = {}
    for did, mid, value, rec in zip(df["delivery_id"], df["message_id"], df["value"], df["received_at"]):
        reason, fields = _decode(value)
        start = int(rec.timestamp()) // 20 * 20
        if reason is None:
            windows[start].append((did, fields))
        else:
            dead[did] = reason
    want = set()
    for start, recs in windows.items():
        for row in model.judge(recs)["rows"]:
            want.add((start, *row[1:]))
    got = {(int(r.batch_start.replace(tzinfo=__import__("datetime").timezone.utc).timestamp()), *tuple(r)[1:]) for r in messages.stream_load_job(spark, tables_dir).collect()}
    assert got == want
    got_dead = {r.delivery_id: r.reason for r in messages.stream_dead_letters(spark, tables_dir).collect()}
    assert got_dead == dead


def test_hot_vehicle_share_threshold(spark, tables_dir):
    df = read_pandas(tables_dir, "stop_messages")
    counts = df["key"].value_counts(dropna=False)
    total = len(df)
    want = {(None if k != k or k is None else k): n for k, n in counts.items() if n >= 0.01 * total}
    got = {r.key: r.deliveries for r in messages.hot_vehicle_share(spark, tables_dir).collect()}
    assert got == want
