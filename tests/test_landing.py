"""Landing-file jobs against the plain-Python model, over every file of the test tables."""

import model
from table_reader import read_pandas

from stopweave.plans import landing


def _files(tables_dir):
    df = read_pandas(tables_dir, "landing_files")
    return list(zip(df["path"], df["size_bytes"], df["content"]))


def _expected(tables_dir):
    out = {}
    for path, (reason, records) in model.landing(_files(tables_dir)).items():
        if reason is None:
            out[path] = model.judge(list(enumerate(records))), records
    return out


def test_bad_files_and_reasons(spark, tables_dir):
    want = {}
    for path, size, content in _files(tables_dir):
        if not path.endswith(".json"):
            want[path] = "not_json_name"
        else:
            reason, _ = model.read_file(content, size)
            if reason:
                want[path] = reason
    got = {r.path: r.reason for r in landing.landing_bad_files(spark, tables_dir).collect()}
    assert got == want


def test_landing_scan_matches_strict_json(spark, tables_dir):
    want = {}
    for path, (reason, records) in model.landing(_files(tables_dir)).items():
        if reason is None:
            for seq, fields in enumerate(records):
                want[(path, seq)] = (fields.get("trip_id"), fields)
    got = {(r.path, r.seq): (r.trip_id, dict(r.fields)) for r in landing.landing_scan(spark, tables_dir).collect()}
    assert got == want


def test_batch_gate_and_required_columns(spark, tables_dir):
    exp = _expected(tables_dir)
    want = {p: (j["records"], len(j["kept"]), j["accepted"], j["first_rule"]) for p, (j, recs) in exp.items() if recs}
    got = {
        r.path: (r.records, r.kept, r.accepted, r.first_rule)
        for r in landing.batch_gate(spark, tables_dir).collect()
    }
    assert got == want
    missing = {r.path: list(r.missing) for r in landing.required_columns(spark, tables_dir).collect()}
    assert missing == {p: j["missing"] for p, (j, recs) in exp.items() if recs}


def test_record_violations_on_kept_records(spark, tables_dir):
    want = {}
    for p, (j, _) in _expected(tables_dir).items():
        for seq, fields in j["kept"]:
            want[(p, seq)] = model.violations(fields)
    got = {(r.path, r.seq): list(r.violations) for r in landing.record_violations(spark, tables_dir).collect()}
    assert got == want


def test_load_report_counts_every_json_file(spark, tables_dir):
    report = {r.path: r for r in landing.load_report(spark, tables_dir).collect()}
    files = model.landing(_files(tables_dir))
    assert set(report) == set(files)
    exp = _expected(tables_dir)
    for path, (reason, records) in files.items():
        row = report[path]
        if reason:
            assert (row.status, row.records, row.kept, row.stored) == ("bad_file", None, None, 0)
        elif not records:
            assert (row.status, row.records, row.stored) == ("empty", 0, 0)
        else:
            j = exp[path][0]
            assert row.status == ("loaded" if j["accepted"] else "rejected")
            assert (row.records, row.kept, row.stored) == (j["records"], len(j["kept"]), len(j["rows"]))


def test_numeric_field_check_values(spark, tables_dir):
    rows = landing.numeric_field_check(spark, tables_dir).collect()
    for r in rows:
        v = model.number(r.raw, r.field in model.KEYS)
        assert r.valid == (v is not None), r
        if v is not None:
            assert abs(r.value - float(v)) <= 1e-9 * max(1.0, abs(float(v)))


def test_decoders(spark, tables_dir):
    for r in landing.decode_direction(spark, tables_dir).collect():
        assert r.direction == model.direction(r.raw)
    for r in landing.decode_service_key(spark, tables_dir).collect():
        assert r.service_key == model.service_key(r.raw)


def test_audit_names_every_bad_file(spark, tables_dir):
    import re

    want = set()
    for path, size, content in _files(tables_dir):
        m = re.fullmatch(r"(?:.*/)?bus_data/([^/]+)/([^/]+)", path)
        if not m or not m.group(2).endswith(".json"):
            continue
        try:
            ok = size > 0 and isinstance(model.strict_json(content), list)
        except ValueError:
            ok = False
        if not ok:
            want.add((m.group(1), path))
    got = {(r.folder, r.path) for r in landing.landing_audit_bad_files(spark, tables_dir).collect()}
    assert got == want
