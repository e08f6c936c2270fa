"""The stream loader on hand-built deliveries: stop on request, crash between writes, drain.

The payloads below are made up for the test.
"""

import datetime as dt
import json
import tempfile

from pyspark.sql.utils import StreamingQueryException

from stopweave.session import prepare
from stopweave.sources.tables import MESSAGE_SCHEMA
from stopweave.streaming import loader as SL

T0 = dt.datetime(2026, 10, 6, 17, 0, 0, tzinfo=dt.timezone.utc)


def payload(trip, **over):
    rec = {
        "vehicle_number": "7001", "route_number": "14", "trip_number": "1050", "direction": "1",
        "service_key": "W", "ons": "1", "offs": "0", "train": "140", "maximum_speed": "30", "trip_id": str(trip),
    }
    rec.update(over)
    return json.dumps(rec).encode()


def deliveries(start_id, window, items):
    """Rows received inside the 20-second window ``window`` after T0."""
    out = []
    for i, value in enumerate(items):
        at = T0 + dt.timedelta(seconds=20 * window + i)
        out.append((start_id + i, f"m{start_id + i}", "7001", value, at - dt.timedelta(seconds=5), at))
    return out


def rows(spark, paths):
    return sorted((r.batch_start, r.trip_id, r.direction) for r in SL.read_trips(spark, paths).collect())


def test_long_running_loader_then_drain(spark):
    prepare(spark)
    root = tempfile.mkdtemp(prefix="loader-test-")
    source, paths = f"{root}/inbox", SL.LoaderPaths(f"{root}/loader")
    first = deliveries(1, 0, [payload(1), payload(1, direction="0"), payload(2), b"{bad json"])
    second = deliveries(10, 3, [payload(3, ons="n/a"), payload(4)])
    third = deliveries(20, 5, [payload(5), payload("005")])
    spark.createDataFrame(first, MESSAGE_SCHEMA).write.mode("append").parquet(source)

    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(source)
    query = SL.start_loader(stream, paths)
    query.processAllAvailable()
    spark.createDataFrame(second, MESSAGE_SCHEMA).write.mode("append").parquet(source)
    query.processAllAvailable()
    query.stop()

    w = [T0.replace(tzinfo=None) + dt.timedelta(seconds=20 * k) for k in range(6)]
    assert rows(spark, paths) == [(w[0], 1, "Back"), (w[0], 2, "Back")]
    assert {r.delivery_id: r.reason for r in SL.read_dead_letters(spark, paths).collect()} == {4: "not_json"}

    spark.createDataFrame(third, MESSAGE_SCHEMA).write.mode("append").parquet(source)
    SL.start_loader(spark.readStream.schema(MESSAGE_SCHEMA).parquet(source), paths, drain=True).awaitTermination()
    assert rows(spark, paths) == [(w[0], 1, "Back"), (w[0], 2, "Back"), (w[5], 5, "Back")]
    reports = {r.batch_start: (r.accepted, r.first_rule) for r in SL.read_reports(spark, paths).collect()}
    assert reports == {w[0]: (True, None), w[3]: (False, "ons"), w[5]: (True, None)}
    archived = sorted(r.delivery_id for r in SL.read_archive(spark, paths).collect())
    assert archived == [1, 3, 20, 21]


def test_crash_between_table_and_archive_is_replayed_once(spark):
    prepare(spark)
    root = tempfile.mkdtemp(prefix="loader-crash-")
    source, paths = f"{root}/inbox", SL.LoaderPaths(f"{root}/loader")
    spark.createDataFrame(deliveries(1, 0, [payload(1), payload(2)]), MESSAGE_SCHEMA).write.mode("append").parquet(source)
    calls = []

    def crash(epoch):
        calls.append(epoch)
        raise RuntimeError("stopped after the table write")

    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(source)
    try:
        SL.start_loader(stream, paths, drain=True, after_table_write=crash).awaitTermination()
    except StreamingQueryException:
        pass
    assert calls == [0]
    assert SL.read_archive(spark, paths).count() == 0

    SL.start_loader(spark.readStream.schema(MESSAGE_SCHEMA).parquet(source), paths, drain=True).awaitTermination()
    assert [t for _, t, _ in rows(spark, paths)] == [1, 2]
    assert sorted(r.delivery_id for r in SL.read_archive(spark, paths).collect()) == [1, 2]
