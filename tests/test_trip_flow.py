"""Page recovery, remaining trips and trip tracing; reruns of loads that stopped half-way."""

import collections

from table_reader import read_pandas

from stopweave.operators.html_fallback import parse_document
from stopweave.plans import messages, pages, publish
from stopweave.sinks.messages import read_messages
from stopweave.sources import tables


def test_recovered_days_are_those_without_landing_records(spark, tables_dir):
    landed = {r.path for r in pages.scan_landing(tables.landing_files(spark, tables_dir)).select("path").distinct().collect()}
    got = collections.defaultdict(list)
    for r in pages.page_recovery_job(spark, tables_dir).collect():
        got[r.service_date, r.vehicle_id].append((r.seq, r.trip_id))
    saved = read_pandas(tables_dir, "saved_pages")
    want = {}
    for _, c in saved.sort_values(["saved_at", "save_id"]).iterrows():
        day = c["service_date"]
        if isinstance(c["html"], str) and f"bus_data/{day}/{c['vehicle_id']}.json" not in landed:
            found = _records(c["html"])
            if found:
                want[day, c["vehicle_id"]] = found
    assert want and {k: sorted(v) for k, v in got.items()} == want


def _records(html):
    doc, out = parse_document(html), []
    for table in doc["tables"]:
        heads = doc["headings"][table["table_index"] :]
        token = heads[0]["token"] if heads else None
        if token is None or not token.lstrip("+-").isdigit() or int(token) > 0 and table["n_rows"] < 2:
            return []
        if int(token) > 0 and table["cells"]:
            out.append((table["table_index"], token))
    return out


def test_publishing_again_adds_no_messages(spark, tables_dir, tmp_path):
    source, out = tables.pages(spark, tables_dir), str(tmp_path / "messages")
    publish.publish(source, out, str(tmp_path / "reports"))
    sent = read_messages(spark, out).count()
    publish.publish(source, out, str(tmp_path / "reports"))
    total = spark.read.parquet(str(tmp_path / "reports" / "messages_total")).first()[0]
    assert 0 < sent == read_messages(spark, out).count() == total
