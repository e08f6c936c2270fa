"""Receive windows across micro-batches, the audit of loads, the retry of refused messages and the ledger. Payloads are made up."""

import datetime as dt
import json
import shutil
from pathlib import Path

from stopweave.plans import retries
from stopweave.session import prepare
from stopweave.sources.tables import MESSAGE_SCHEMA
from stopweave.streaming import loader as SL
from test_streaming import deliveries, payload

ARRIVALS = [
    *deliveries(1, 0, [payload(1), payload(2), payload(1, direction="0"), b"{bad"]),
    *deliveries(10, 1, [payload(3), payload(4), payload(5, ons="n/a")]),
    *deliveries(20, 2, [payload(6), payload("006"), payload(7)]),
    *deliveries(30, 4, [str(json.loads(payload(8, note="driver's \"seat\""))).encode() + b"\xff", b"[oops", payload(9)]),
]


def outputs(spark, paths):
    read = (SL.read_trips, SL.read_reports, SL.read_archive, SL.read_dead_letters, SL.read_assignments)
    return [sorted(map(str, f(spark, paths).collect())) for f in read]


def load(spark, root, *parts):
    """Load parts one after the other; only the last one is drained."""
    prepare(spark)
    paths = SL.LoaderPaths(str(root))
    for epoch, part in enumerate(parts):
        SL.load_micro_batch(spark.createDataFrame(part, MESSAGE_SCHEMA), epoch, paths, drain=part is parts[-1])
    return paths


def test_outputs_do_not_depend_on_micro_batches(spark, tmp_path):
    want = outputs(spark, load(spark, tmp_path / "one", ARRIVALS))
    assert outputs(spark, load(spark, tmp_path / "cut", ARRIVALS[:2], [], ARRIVALS[2:6], ARRIVALS[6:])) == want
    # The middle comes last, long after its windows were judged.
    assert outputs(spark, load(spark, tmp_path / "late", ARRIVALS[:2] + ARRIVALS[8:], ARRIVALS[2:8])) == want


def test_audit_sees_lost_and_doubled_rows_and_refused_messages_load_once(spark, tmp_path):
    paths = load(spark, tmp_path / "loader", ARRIVALS)
    audit = lambda: {r["batch_start"]: tuple(r)[1:] for r in SL.audit_loads(spark, paths).collect()}
    before = audit()
    assert sorted(before.values(), key=str) == sorted([(1, 2, 2, True), (1, 0, 0, None), (1, 2, 3, True), (1, 1, 1, True)], key=str)
    archived = [f for f in Path(paths.archive).rglob("*.parquet")]
    shutil.copy(archived[0], archived[0].with_name("copy-" + archived[0].name))
    assert False in [row[3] for row in audit().values()]
    Path(archived[0].with_name("copy-" + archived[0].name)).unlink()
    for file in archived:
        file.rename(file.with_name("_" + file.name))
    assert [row[2:] for row in audit().values() if row[1]] == [(0, False)] * 3

    first, second = ({r["message_id"]: (r["outcome"], r["attempts"], r["trip_id"]) for r in retries.retry_dead_letters(spark, paths).collect()} for _ in "12")
    assert first == second == {"m4": ("refused", 2, None), "m30": ("loaded", 2, 8), "m31": ("refused", 2, None)}
    assert [r["trip_id"] for r in SL.read_trips(spark, paths).where("batch_start is null").collect()] == [8]
