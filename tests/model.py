"""A plain-Python model of the pipeline semantics, used as a brute-force oracle.

It shares no code with the library: JSON goes through the standard ``json``
module, HTML through ``html.parser``, and batches are plain loops. It is only
meant for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal, InvalidOperation
from html.parser import HTMLParser
from zoneinfo import ZoneInfo

RULES = [
    "vehicle_number", "route_number", "trip_number", "direction", "service_key",
    "trip_id", "ons", "offs", "train", "maximum_speed",
]
NUMERIC = ["vehicle_number", "route_number", "trip_number", "trip_id", "ons", "offs", "train", "maximum_speed"]
KEYS = {"trip_id", "route_number", "vehicle_number"}
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
LITERAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
LA = ZoneInfo("America/Los_Angeles")


def strip(s):
    return None if s is None else s.strip(WHITE)


def number(s, key=False):
    if s is None:
        return None
    t = strip(s)
    if not LITERAL.fullmatch(t):
        return None
    v = float(t)
    if not math.isfinite(v):
        return None
    if key:
        try:
            d = Decimal(t)
        except InvalidOperation:
            return None
        if d != d.to_integral_value() or not (-(2**63) <= d <= 2**63 - 1):
            return None
        return int(d)
    return v


def direction(s):
    v = number(s)
    return {0: "Out", 1: "Back"}.get(v) if v is not None else None


def service_key(s):
    code = (strip(s) or "").upper() if s is not None else ""
    return {"S": "Saturday", "U": "Sunday"}.get(code, "Weekday")


def _reject_constant(name):
    raise ValueError(name)


def strict_json(text):
    """Parsed value, or raise ValueError. Numbers stay as their text; repeated names keep the last."""
    return json.loads(
        text,
        parse_int=str,
        parse_float=str,
        parse_constant=_reject_constant,
        object_pairs_hook=lambda pairs: dict(pairs),
    )


def as_fields(obj):
    out = {}
    for k, v in obj.items():
        if v is None or isinstance(v, str):
            out[k] = v
        elif isinstance(v, bool):
            out[k] = "true" if v else "false"
        else:
            out[k] = v if isinstance(v, str) else json.dumps(v)
    return out


# ---------------------------------------------------------------- landing files


def read_file(content, size):
    """(reason, records) for one '.json' landing file."""
    if size == 0:
        return "empty_file", None
    try:
        value = strict_json(content)
    except ValueError:
        return "not_json", None
    if not isinstance(value, list):
        return "not_array", None
    if any(not isinstance(e, dict) for e in value):
        return "bad_element", None
    return None, [as_fields(e) for e in value]


def violations(fields):
    out = []
    for name in RULES:
        raw = fields.get(name)
        if name == "service_key":
            continue
        if name == "direction":
            bad = direction(raw) is None
        else:
            bad = number(raw, name in KEYS) is None
        if bad:
            out.append(name)
    return out


def judge(records):
    """records: list of (seq, fields) in seq order. Returns a verdict dict."""
    present = set()
    for _, f in records:
        present |= set(f)
    kept, seen = [], set()
    for seq, f in records:
        key = f.get("trip_id")
        if key in seen:
            continue
        seen.add(key)
        kept.append((seq, f))
    failing = []
    for name in RULES:
        if name not in present:
            failing.append(name)
        elif name != "service_key" and any(name in violations(f) for _, f in kept):
            failing.append(name)
    rows, typed_seen = [], set()
    if not failing:
        for seq, f in kept:
            tid = number(f.get("trip_id"), True)
            if tid in typed_seen:
                continue
            typed_seen.add(tid)
            rows.append(
                (
                    seq,
                    tid,
                    number(f.get("route_number"), True),
                    number(f.get("vehicle_number"), True),
                    service_key(f.get("service_key")),
                    direction(f.get("direction")),
                )
            )
    return {
        "records": len(records),
        "kept": kept,
        "accepted": not failing,
        "first_rule": failing[0] if failing else None,
        "missing": [n for n in RULES if n not in present],
        "rows": rows,
    }


def landing(files):
    """files: iterable of (path, size_bytes, content) -> {path: (reason, records)} for '.json' names."""
    return {p: read_file(c, s) for p, s, c in files if p.endswith(".json")}


# ---------------------------------------------------------------- pages


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self.headings = [], []
        self._table = None
        self._cell = None
        self._h2 = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._table = {"rows": [], "headers": []}
            self.tables.append(self._table)
        elif tag == "tr" and self._table is not None:
            self._table["rows"].append([])
        elif tag in ("td", "th") and self._table is not None:
            self._cell = (tag, [])
        elif tag == "h2":
            self._h2 = []

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self._cell is not None and self._table is not None:
            kind, parts = self._cell
            text = strip("".join(parts))
            if kind == "th":
                self._table["headers"].append(text)
            elif self._table["rows"]:
                self._table["rows"][-1].append(text)
            self._cell = None
        elif tag == "table":
            self._table = None
        elif tag == "h2" and self._h2 is not None:
            self.headings.append(strip("".join(self._h2)))
            self._h2 = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell[1].append(data)
        if self._h2 is not None:
            self._h2.append(data)


def parse_page(body):
    p = _Page()
    p.feed(body)
    p.close()
    tokens = [(re.split("[" + re.escape(WHITE) + "]+", h)[-1] if h else None) for h in p.headings]
    return p.tables, p.headings, tokens


def extract_page(body):
    """(error, records): error is (table_index, reason) or None; records are (seq, token, fields)."""
    tables, _, tokens = parse_page(body)
    records = []
    for i, t in enumerate(tables):
        token = tokens[i] if i < len(tokens) else None
        if token is None:
            return (i, "no_heading"), []
        if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", token):
            return (i, "bad_trip_id"), []
        if int(token) <= 0:
            continue
        if len(t["rows"]) < 2:
            return (i, "no_data_row"), []
        cells = t["rows"][1]
        if not cells:
            continue
        n = min(len(t["headers"]), len(cells))
        fields = {}
        for h, c in zip(t["headers"][:n], cells[:n]):
            fields[h] = c
        fields["trip_id"] = token
        records.append((i, token, fields))
    return None, records


def la_date(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(LA).date()
