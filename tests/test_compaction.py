"""Compaction of the stream loader's outputs. Payloads are made up."""

import pytest

from stopweave.session import prepare
from stopweave.sources.tables import MESSAGE_SCHEMA
from stopweave.streaming import loader as SL
from test_streaming import deliveries, payload
from test_windows import ARRIVALS

SLOTS_PER_DAY = 24 * 180


def outputs(spark, paths):
    return [sorted(map(str, read(spark, paths).collect())) for read in (SL.read_trips, SL.read_archive, SL.read_dead_letters)]


def report(spark, paths):
    return {(r["output"], r["load_date"]): tuple(r)[2:] for r in SL.compaction_report(spark, paths).collect()}


def test_compaction_keeps_every_row_also_when_stopped_and_beside_a_running_loader(spark, tmp_path):
    prepare(spark)
    paths = SL.LoaderPaths(str(tmp_path / "loader"))
    source = str(tmp_path / "source")

    def load(rows):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(source)
        SL.start_loader(stream, paths, drain=True, file_per_window=True).awaitTermination()

    SL.compact_outputs(spark, paths)  # nothing loaded yet
    load(ARRIVALS)
    load(deliveries(40, SLOTS_PER_DAY, [payload(1), b"{bad"]))
    # The first day's last window is judged twice: as it was when the first run drained, and complete.
    before, small = outputs(spark, paths), report(spark, paths)
    assert sorted(row[1:] for (output, _), row in small.items() if output == "trips") == [(1, 1), (4, 4)]

    def stop(output):
        if output == "archive":
            assert outputs(spark, paths) == before
            raise InterruptedError

    with pytest.raises(InterruptedError):
        SL.compact_outputs(spark, paths, before_commit=stop)
    SL.compact_outputs(spark, paths)
    assert outputs(spark, paths) == before
    assert report(spark, paths) == {day: (rows, files, 1) for day, (rows, files, _) in small.items()}

    # Replaced files are no longer read, and a second compaction finds nothing to do.
    replaced = {r["file"] for r in SL.replaced_files(spark, paths).collect()}
    assert len(replaced) == sum(files for _, files, _ in small.values())
    written = sorted((tmp_path / "loader").rglob("*.parquet"))
    SL.compact_outputs(spark, paths)
    assert sorted((tmp_path / "loader").rglob("*.parquet")) == written

    # A late delivery has a compacted window judged again, which now fails: its trips go, and no other.
    load(deliveries(60, 0, [payload(77, ons="n/a")]))
    trips = {r["trip_id"] for r in SL.read_trips(spark, paths).collect()}
    late = outputs(spark, paths)
    assert trips and late != before
    SL.compact_outputs(spark, paths)
    assert outputs(spark, paths) == late
    assert {row[2] for row in report(spark, paths).values()} <= {1, 2}
