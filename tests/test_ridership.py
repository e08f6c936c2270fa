"""Reports over all stops of a page, on made-up pages with repeated requests, bad counts and repeated headers."""

import datetime as dt

from stopweave.plans import publish, ridership
from stopweave.session import run_dir

DAY = dt.datetime(2026, 10, 6, 18, tzinfo=dt.timezone.utc)
HEAD = ("route_number", "direction", "location_id", "arrive_time", "ons", "offs")


def table(trip, *rows, head=HEAD):
    cells = lambda tag, values: "".join(f"<{tag}>{v}</{tag}>" for v in values)
    return f"<h2>Trip {trip}</h2><table><tr>{cells('th', head)}</tr>{''.join(f'<tr>{cells("td", r)}</tr>' for r in rows)}</table>"


PAGES = [
    ("a", 0, 200, table(1, (7, 0, "12", 100, 3, 0), (7, 0, "012", 200, "n/a", 1), (7, 0, " ", 300, 1, 1), ("7.0", 0, "12 ", 400, 1, 2))),
    ("a", -60, 200, table(1, (7, 0, "12", 100, 99, 99))),  # requested earlier, so replaced
    ("a", 60, 200, "<html></html>"),
    ("b", 0, 200, table(2, (7, 0, "12", 150, 1, 1), (7, 0, "12", 120, 0, 0)) + table(0, (7, 0, "12", 1, 5, 5)) + table(3, (7, 0, "12", 500, -2, 0.5))),
    ("c", 0, 500, table(4, (7, 0, "12", 1, 5, 5))),
    ("d", 0, 200, table(5, (1, 9, 0), head=("ons", "ons", "offs"))),
    ("e", 0, 404, "gone"),
    ("e", 1, None, None),
    ("e", 2, 200, " \n"),
    ("e", 3, 200, table("x", (1,))),
]


def write_pages(spark, folder):
    rows = [(i, v, DAY + dt.timedelta(seconds=s), status, body, None) for i, (v, s, status, body) in enumerate(PAGES)]
    spark.createDataFrame(rows, "page_id long, vehicle_id string, requested_at timestamp, status int, body string, error string").write.parquet(f"{folder}/stop_pages.parquet")
    return str(folder)


def test_reports_over_all_stops(spark, tmp_path):
    folder = write_pages(spark, tmp_path)
    ridership_rows = [tuple(r) for r in ridership.stop_ridership_job(spark, folder).collect()]
    assert ridership_rows == [(7, "12", 1, 5, 3, 3.0, 3.5)]

    out = run_dir(spark, "ridership-test")
    ridership.split_stops(spark.read.parquet(f"{folder}/stop_pages.parquet"), f"{out}/counted", f"{out}/rest")
    rest = sorted((r["trip_id"], r["stop"], r["location_id"]) for r in spark.read.parquet(f"{out}/rest").collect())
    assert spark.read.parquet(f"{out}/counted").count() == 5 and rest == [("1", 1, "012"), ("1", 2, ""), ("5", 0, None)]

    loads = {r["trip_id"]: tuple(r)[4:] for r in ridership.passenger_load_job(spark, folder).collect()}
    assert loads == {
        "1": (4, 1, 3.0, 0, "12", 2.0),
        "2": (2, 0, 0.0, 0, "12", 0.0),
        "3": (1, 0, -2.5, 0, "12", -2.5),
        "5": (1, 0, 9.0, 0, None, 9.0),
    }
    # Trips 1, 2 and 3 come to place 12 at 100, 120 and 500.
    (headways,) = ridership.headway_job(spark, folder).collect()
    assert tuple(headways) == (dt.date(2026, 10, 6), 7, "Out", 2, 200.0, 380.0, (20**2 + 380**2) / 800)


def test_publishing_report_adds_up(spark, tmp_path):
    folder = write_pages(spark, tmp_path)
    rows = publish.publish_report(spark, folder).collect()
    found = {r["vehicle_id"]: tuple(r)[2:] for r in rows}
    assert found["e"] == (4, 1, 2, 0, 1, 0, 0, 0) and found["c"] == (1, 0, 0, 0, 0, 0, 1, 1) and found["a"] == (3, 0, 0, 1, 0, 0, 2, 2)
    assert all(sum(own[1:7]) == own[0] for own in found.values())
    total = found.pop(None)
    assert total == tuple(map(sum, zip(*found.values()))) and total[-1] == publish.publish_job(spark, folder).count()
