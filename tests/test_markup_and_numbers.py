"""Irregular markup and JSON numbers keep their meaning. Pages and payloads are made up for the test."""

from pyspark.sql import functions as F

from stopweave.functions.json import json_shape
from stopweave.operators import pages as P


def page(cells, extra=""):
    return f"<html>{extra}<h2>Trip 5</h2><table><tr><th>ons</th><th>offs</th></tr><tr>{cells}</tr><tr><td>3<td>4</table></html>"


PAGES = [
    (page('<td title="x > y">5</td><td>6</td>'), ["5", "6"]),
    (page('<td title="<td>">5</td><td>6'), ["5", "6"]),
    (page("<td a='it\"s'>5</td><td b=\"it's\">6</td>"), ["5", "6"]),
    (page("<td>5<td>6"), ["5", "6"]),
    (page("<td>5<td>6", "<!-- <table><tr><td>7 -->"), ["5", "6"]),
    (page("<td>1 < 2 > 0</td>"), ["1 < 2 > 0"]),
    (page("<td>5</td><td>6</td>", "<![foo[x]]>"), ["5", "6"]),
    (page("<td>5</td><td>6</td>", "<![ ]>"), ["5", "6"]),
    (page("<td>5</td><td>6</td>", "<![CDATA[ <b> ]]>"), ["5", "6"]),
    ("<!-- <table></table> --> no table here", None),
    ("<![", None),
]


def test_no_markup_changes_cells_or_stops_a_job(spark):
    df = spark.createDataFrame([(i, "v", 200, body) for i, (body, _) in enumerate(PAGES)], "page_id long, vehicle_id string, status int, body string")
    found = {r["page_id"]: r["cells"] for r in P.first_data_row(df).collect()}
    assert found == {i: cells for i, (_, cells) in enumerate(PAGES) if cells}
    assert {r["page_id"] for r in P.lenient_pages(df).collect()} == set(found)
    stops = {r["page_id"]: [tuple(s) for s in r["records"][0]["stops"]] for r in P.extract_stops(df, ("offs", "none", "ons")).collect() if r["records"]}
    assert stops == {i: [(cells[1] if len(cells) > 1 else None, None, cells[0]), ("4", None, "3")] for i, cells in found.items()}


def test_numbers_come_back_as_written(spark):
    texts = {
        '{"a": 7.0, "b":1e5,"c" : -0.0,"d":1.50,"e":"x, 5 \\" 6.0","g":null,"h":true, "i, 7":8.0}': {
            "a": "7.0", "b": "1e5", "c": "-0.0", "d": "1.50", "e": 'x, 5 " 6.0', "g": None, "h": "true", "i, 7": "8.0"
        },
        '[{"a":7.0},{"a":"7.0"},{"a":7}]': [{"a": "7.0"}, {"a": "7.0"}, {"a": "7"}],
        '{"a":01}': None,
        '{"a":1.}': None,
        '{"a":-}': None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_shape(F.col("t")).alias("j")).collect()
    assert {r["t"]: r["j"]["object"] or r["j"]["array"] for r in rows} == texts
