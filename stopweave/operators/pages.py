"""Extraction of stop-event records from HTML pages.

A data page carries, per trip, an ``<h2>`` heading whose last token is the trip
ID and a ``<table>`` whose first row holds ``<th>`` names and whose second row
is the first stop of the trip. The i-th table belongs to the i-th heading.

Each page is parsed once, inside the JVM, into a ``doc`` struct holding its
tables and heading tokens; every query below is a projection or an explode of
that struct. No step shuffles: pages are independent, so extraction is a
narrow, per-partition operation whatever the page count.

Per table the verdict is:

* ``error`` - no heading at its position, or a token that is not an integer
  literal: the whole page is lost (a page error);
* ``skip`` - a token whose value is zero or negative: the table is not read;
* ``keep`` - a positive trip ID. A kept table with fewer than two rows is a page
  error; one whose second row has no ``<td>`` gives no record; otherwise its
  first data row becomes one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import EXPECTED_HEADERS
from ..functions.frames import keep_rows
from .html_fallback import is_irregular, parse_html_fallback
from ..functions.text import html_text, last_token

# Element patterns. Tag names are matched in any case, with or without
# attributes; "<tablex>" or "<thead>" do not count as "<table>" or "<th>".
# A cell runs to its closing tag or, when that is omitted, to the next cell,
# row or the end of the table.
def _up_to(*ends: str) -> str:
    """Everything before the next ``<`` that begins one of ``ends``, or before the end; passes over other text without a look at each character."""
    return rf"[^<]*+(?:<(?!{'|'.join(ends)})[^<]*+)*+"


_ROW = r"tr[\s>/]"
_CELL_ENDS = (r"t[hdr][\s>/]", r"/tr\s*>")
TABLE_RE = rf"(?i)<table(?=[\s>/])[^>]*>({_up_to(r'/table\s*>')})"
HEADING_RE = rf"(?i)<h2(?=[\s>/])[^>]*>({_up_to(r'/h2\s*>')})</h2\s*>"
ROW_OPEN_RE = r"(?i)<tr(?=[\s>/])"
ROW_RE = rf"(?i)<tr(?=[\s>/])[^>]*>({_up_to(_ROW)})"
SECOND_ROW_RE = rf"(?i)<tr(?=[\s>/])[^>]*>{_up_to(_ROW)}<tr[^>]*>({_up_to(_ROW)})"
HEADER_CELL_RE = rf"(?i)<th(?=[\s>/])[^>]*>({_up_to(r'/th\s*>', *_CELL_ENDS)})"
DATA_CELL_RE = rf"(?i)<td(?=[\s>/])[^>]*>({_up_to(r'/td\s*>', *_CELL_ENDS)})"
TABLE_TAG_RE = r"(?i)<table(?=[\s>/])"

INTEGER_TOKEN_RE = r"^\s*[+-]?[0-9]+\s*$"
NON_POSITIVE_TOKEN_RE = r"^\s*(-[0-9]+|[+-]?0+)\s*$"


def _zip_fields(headers: Column, cells: Column, token: Column) -> Column:
    """Header-to-cell map cut to the shorter list; later repeats win; ``trip_id`` is the token.

    Headers are almost always distinct, and then the map is built natively from
    the two arrays. Only a table with a repeated header takes the slower path
    that drops every position whose name appears again later.
    """
    n = F.least(F.size(headers), F.size(cells))
    names = F.slice(headers, 1, n)
    values = F.slice(cells, 1, n)
    distinct = F.map_from_arrays(names, values)
    last_wins = F.map_from_entries(
        F.filter(
            F.arrays_zip(names.alias("key"), values.alias("value")),
            lambda e, j: F.array_position(F.slice(names, j + 2, n), e["key"]) == 0,
        )
    )
    zipped = F.when(F.size(F.array_distinct(names)) == n, distinct).otherwise(last_wins)
    return F.map_concat(
        F.map_filter(zipped, lambda k, v: k != F.lit("trip_id")), F.create_map(F.lit("trip_id"), token)
    )


def parse_html(body: Column, all_rows: bool = False) -> Column:
    """Parse a page body into ``struct(tables, headings)`` in document order.

    ``tables``: ``table_index``, ``n_rows``, ``headers`` (text of every ``th``),
    ``cells`` (text of the second row's ``td`` cells; null under two rows).
    With ``all_rows``, ``rows`` has the ``td`` texts of every row after the first.
    ``headings``: ``text`` and ``token`` of every ``h2``.
    """

    def cells(row: Column) -> Column:
        return F.transform(F.regexp_extract_all(row, F.lit(DATA_CELL_RE), 1), html_text)

    def rows(table: Column) -> Column:
        return F.transform(F.slice(F.regexp_extract_all(table, F.lit(ROW_RE), 1), 2, 1 << 30), cells)

    raw_tables = F.regexp_extract_all(body, F.lit(TABLE_RE), 1)
    tables = F.transform(
        raw_tables,
        lambda t, i: F.struct(
            i.alias("table_index"),
            F.regexp_count(t, F.lit(ROW_OPEN_RE)).alias("n_rows"),
            F.transform(F.regexp_extract_all(t, F.lit(HEADER_CELL_RE), 1), html_text).alias("headers"),
            cells(F.regexp_extract(t, SECOND_ROW_RE, 1)).alias("cells"),
            (rows(t) if all_rows else F.lit(None).cast("array<array<string>>")).alias("rows"),
        ),
    )
    headings = F.transform(
        F.regexp_extract_all(body, F.lit(HEADING_RE), 1),
        lambda h: F.struct(html_text(h).alias("text"), last_token(html_text(h)).alias("token")),
    )
    return F.struct(tables.alias("tables"), headings.alias("headings"))


def judge_tables(tables: Column, tokens: Column) -> Column:
    """Per table: pairing, verdict, page-error reason and the extracted record.

    Tables are zipped with the heading tokens by position before the per-table
    lambda, so the token array is evaluated once per page whatever shape the
    optimizer gives the plan; spare headings fall away with the zip.
    """
    zipped = F.arrays_zip(tables.alias("t"), tokens.alias("token"))
    paired = F.transform(
        F.filter(zipped, lambda z: z["t"].isNotNull()),
        lambda z: F.struct(
            z["t"]["table_index"].alias("table_index"),
            z["t"]["n_rows"].alias("n_rows"),
            z["t"]["headers"].alias("headers"),
            F.when(z["t"]["n_rows"] >= 2, z["t"]["cells"]).alias("cells"),
            z["token"].alias("trip_token"),
        ),
    )

    def one(t: Column) -> Column:
        token = t["trip_token"]
        cells = t["cells"]
        has_cells = F.coalesce(F.size(cells) > 0, F.lit(False))
        verdict = (
            F.when(token.isNull() | ~token.rlike(INTEGER_TOKEN_RE), F.lit("error"))
            .when(token.rlike(NON_POSITIVE_TOKEN_RE), F.lit("skip"))
            .otherwise(F.lit("keep"))
        )
        reason = (
            F.when(token.isNull(), F.lit("no_heading"))
            .when(~token.rlike(INTEGER_TOKEN_RE), F.lit("bad_trip_id"))
            .when(~token.rlike(NON_POSITIVE_TOKEN_RE) & (t["n_rows"] < 2), F.lit("no_data_row"))
        )
        zipped = F.when(token.isNotNull() & has_cells, _zip_fields(t["headers"], cells, token))
        return F.struct(
            t["table_index"].alias("table_index"),
            t["n_rows"].alias("n_rows"),
            t["headers"].alias("headers"),
            cells.alias("cells"),
            token.alias("trip_token"),
            verdict.alias("verdict"),
            reason.alias("reason"),
            zipped.alias("zipped"),
        )

    return F.transform(paired, one)


def _judged(parsed: DataFrame) -> DataFrame:
    parsed = parsed.withColumn("tokens", F.transform(F.col("doc.headings"), lambda h: h["token"]))
    return parsed.withColumn("tables", judge_tables(F.col("doc.tables"), F.col("tokens")))


def _parse_irregular(body: Column) -> Column:
    return parse_html_fallback(F.when(is_irregular(body), body))


def with_irregular(pages: DataFrame) -> DataFrame:
    """Add ``irregular``, the parse of irregular pages, unless a screen has added it before."""
    return pages if "irregular" in pages.columns else pages.withColumn("irregular", _parse_irregular(F.col("body")))


def _parsed(pages: DataFrame, all_rows: bool = False) -> DataFrame:
    """Add the parsed ``doc`` of every page.

    Pages with comments, scripts, styles, marked sections, angle brackets in
    attributes, or nested or unbalanced tables are parsed by the standard library's HTML parser (:mod:`.html_fallback`).
    All others reach Python as a null, and are parsed here.
    """
    body = F.col("body")
    staged = with_irregular(pages)
    irregular, regular = F.col("irregular"), parse_html(body, all_rows)
    parts = [
        F.when(irregular["tables"].isNotNull(), irregular[part]).otherwise(regular[part]).alias(part)
        for part in ("tables", "headings")
    ]
    return staged.withColumn("doc", F.struct(*parts)).drop("irregular")


def with_doc(pages: DataFrame, all_rows: bool = False) -> DataFrame:
    """Add the parsed ``doc``, heading ``tokens`` and judged ``tables`` columns.

    Each step is its own projection over a materialised column, so the page is
    parsed once and the per-table work is linear in the number of tables.
    """
    return _judged(_parsed(pages, all_rows))


def _with_outcome(parsed: DataFrame) -> DataFrame:
    """Add ``error_table``, ``error_reason`` and ``records`` from judged tables."""
    tables = F.col("tables")
    staged = parsed.withColumn("errors", F.filter(tables, lambda t: t["reason"].isNotNull())).withColumn(
        "kept",
        F.transform(
            F.filter(tables, lambda t: (t["verdict"] == "keep") & t["zipped"].isNotNull()),
            lambda t: F.struct(
                t["table_index"].alias("seq"), t["trip_token"].alias("trip_id"), t["zipped"].alias("fields")
            ),
        ),
    )
    no_error = F.size("errors") == 0
    return staged.select(
        "*",
        F.get(F.col("errors"), 0)["table_index"].alias("error_table"),
        F.get(F.col("errors"), 0)["reason"].alias("error_reason"),
        F.slice("kept", 1, F.when(no_error, F.size("kept")).otherwise(F.lit(0))).alias("records"),
    )


# ---------------------------------------------------------------- screens


def ok_pages(pages: DataFrame) -> DataFrame:
    """The collector's screen: status 200 only."""
    return pages.where(F.col("status") == 200)


def has_table(body: Column, irregular: Column | None = None) -> Column:
    """True for a body with a table element; those in comments, scripts and attributes are none.

    ``irregular`` is the column of :func:`with_irregular`, if the pages have it.
    """
    tables = (_parse_irregular(body) if irregular is None else irregular)["tables"]
    return F.coalesce(F.array_size(tables) > 0, body.rlike(TABLE_TAG_RE))


def lenient_pages(pages: DataFrame) -> DataFrame:
    """The producer's screen: a response other than 404 whose body has text and a table.

    The pages keep ``irregular``, so that their extraction doesn't look for irregular markup again.
    """
    body = F.col("body")
    answered = pages.where(F.col("status").isNotNull() & (F.col("status") != 404) & body.isNotNull() & body.rlike(r"(?U)\S"))
    return keep_rows(with_irregular(answered), has_table(body, F.col("irregular")))


def fetch_outcome(status: Column, body: Column) -> Column:
    """How a request ended, first match wins."""
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status == 404, F.lit("not_found"))
        .when(status.between(500, 599), F.lit("server_error"))
        .when(status != 200, F.lit("other_status"))
        .when(body.isNull() | ~body.rlike(r"(?U)\S"), F.lit("empty"))
        .when(~has_table(body), F.lit("no_table"))
        .otherwise(F.lit("tables"))
    )


# ---------------------------------------------------------------- per-table views


def _explode_tables(parsed: DataFrame, *keep: str) -> DataFrame:
    exploded = parsed.select(*keep, F.explode_outer("tables").alias("t"))
    return exploded.where(F.col("t").isNotNull()).select(*keep, "t.*")


def _tables(pages: DataFrame) -> DataFrame:
    parsed = with_doc(ok_pages(pages).where(F.col("body").isNotNull()))
    return _explode_tables(parsed, "page_id", "vehicle_id")


def html_tables(pages: DataFrame) -> DataFrame:
    docs = _parsed(ok_pages(pages).where(F.col("body").isNotNull())).select("page_id", F.col("doc.tables").alias("tables"))
    return _explode_tables(docs, "page_id").select(
        "page_id", F.col("table_index").cast("int"), F.col("n_rows").cast("int"), F.size("headers").cast("int").alias("n_headers")
    )


def table_headers(pages: DataFrame) -> DataFrame:
    return _tables(pages).select("page_id", F.col("table_index").cast("int"), "headers")


def first_data_row(pages: DataFrame) -> DataFrame:
    return _tables(pages).select("page_id", F.col("table_index").cast("int"), "cells")


def pair_headings_tables(pages: DataFrame) -> DataFrame:
    return _tables(pages).select("page_id", F.col("table_index").cast("int"), "trip_token")


def positive_trip_filter(pages: DataFrame) -> DataFrame:
    return _tables(pages).select("page_id", F.col("table_index").cast("int"), "trip_token", "verdict")


def zip_record(pages: DataFrame) -> DataFrame:
    return (
        _tables(pages)
        .where(F.col("zipped").isNotNull())
        .select("page_id", F.col("table_index").cast("int"), F.col("zipped").alias("fields"))
    )


def heading_trip_ids(pages: DataFrame) -> DataFrame:
    docs = _parsed(ok_pages(pages).where(F.col("body").isNotNull())).select("page_id", F.col("doc.headings").alias("h"))
    exploded = docs.select("page_id", F.posexplode_outer("h").alias("heading_index", "x"))
    return exploded.where(F.col("x").isNotNull()).select(
        "page_id", F.col("heading_index").cast("int"), F.col("x.text").alias("text"), F.col("x.token").alias("trip_token")
    )


def header_layout_inventory(pages: DataFrame) -> DataFrame:
    """Distinct header layouts with the expected names each one lacks."""
    expected = F.array(*[F.lit(h) for h in EXPECTED_HEADERS])
    per_layout = table_headers(pages).groupBy("headers").agg(
        F.count(F.lit(1)).alias("tables"), F.countDistinct("page_id").alias("pages")
    )
    return per_layout.select(
        "headers",
        "tables",
        "pages",
        F.filter(expected, lambda name: ~F.array_contains(F.col("headers"), name)).alias("missing"),
    )


# ---------------------------------------------------------------- per-page views


def extract_pages(pages: DataFrame) -> DataFrame:
    """Page-level extraction result; the body is dropped once parsed.

    Columns: every input column but ``body``, plus ``error_table``,
    ``error_reason`` and ``records`` (``seq``, ``trip_id``, ``fields``).
    """
    keep = [c for c in pages.columns if c not in ("body", "irregular")]
    out = _with_outcome(with_doc(pages))
    return out.select(*keep, "error_table", "error_reason", "records")


def page_records(pages: DataFrame, screened: bool = False) -> DataFrame:
    """One row per extracted record of each status-200 page without page errors."""
    src = pages if screened else ok_pages(pages)
    out = extract_pages(src.where(F.col("body").isNotNull()))
    keep = [c for c in out.columns if c not in ("error_table", "error_reason", "records")]
    exploded = out.select(*keep, F.explode_outer("records").alias("r"))
    return exploded.where(F.col("r").isNotNull()).select(*keep, "r.*")


def extract_stops(pages: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Page-level extraction with every stop of a record's table instead of its first.

    Like :func:`extract_pages`, but ``records`` holds ``seq``, ``trip_id`` and
    ``stops``: per row with cells, after the table's first, the texts of the fields ``names``.
    """
    keep = [c for c in pages.columns if c not in ("body", "irregular")]

    def value(table: Column, cells: Column, name: str) -> Column:
        # Usually a name stands in one column. Of several, the last that the row has a cell for counts.
        named = F.slice(table["headers"], 1, F.size(cells))
        last = F.array_position(F.reverse(named), F.lit(name))
        repeated = F.when(last > 0, F.get(cells, (F.size(named) - last).cast("int")))
        return F.when(table["once"], F.get(cells, table[name])).otherwise(repeated).alias(name)

    def stops(record: Column) -> Column:
        table = F.get(F.col("doc.tables"), record["seq"].cast("int"))
        headers = table["headers"]
        # Where the names stand is looked up once for all rows of a table.
        places = [(F.array_position(headers, F.lit(n)) - 1).cast("int").alias(n) for n in names]
        once = F.size(F.array_distinct(headers)) == F.size(headers)
        rows = F.filter(table["rows"], lambda cells: F.size(cells) > 0)
        found = F.transform(
            F.array(F.struct(headers.alias("headers"), once.alias("once"), rows.alias("rows"), *places)),
            lambda t: F.transform(t["rows"], lambda cells: F.struct(*[value(t, cells, n) for n in names])),
        )
        return F.struct(record["seq"].cast("int").alias("seq"), record["trip_id"].alias("trip_id"), F.get(found, F.lit(0)).alias("stops"))

    return _with_outcome(with_doc(pages, all_rows=True)).select(*keep, F.transform("records", stops).alias("records"))


def page_errors(pages: DataFrame) -> DataFrame:
    out = extract_pages(ok_pages(pages).where(F.col("body").isNotNull()))
    return keep_rows(out, F.col("error_reason").isNotNull()).select(
        "page_id", "vehicle_id", F.col("error_table").cast("int").alias("table_index"), F.col("error_reason").alias("reason")
    )

