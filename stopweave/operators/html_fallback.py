"""Parsing of irregular pages with the standard library's HTML parser.

The JVM regex parser in :mod:`stopweave.operators.pages` handles regular pages.
Pages with comments, scripts or styles, marked sections, angle brackets inside
attributes, or nested or unbalanced tables are sent here instead; regular pages enter Python as nulls. The helper
returns the same ``doc`` struct as the regex parser, and the same per-table
judgement follows.

A table's rows and header cells include those of tables nested inside it; a
data cell belongs to the latest row of each table it is inside; a cell's text
includes the text of everything inside it, and ends at the next cell or row when
its end tag is missing. Comments, marked sections, scripts and styles carry no text.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode White_Space characters, stripped around cell and heading text.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

DOC_TYPE = T.StructType(
    [
        T.StructField(
            "tables",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("table_index", T.IntegerType()),
                        T.StructField("n_rows", T.IntegerType()),
                        T.StructField("headers", T.ArrayType(T.StringType())),
                        T.StructField("cells", T.ArrayType(T.StringType())),
                        T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
                    ]
                )
            ),
        ),
        T.StructField(
            "headings",
            T.ArrayType(T.StructType([T.StructField("text", T.StringType()), T.StructField("token", T.StringType())])),
        ),
    ]
)

# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Markup the regex parser does not model: comments, scripts, styles, marked sections, and angle brackets in attributes.
_UNMODELLED = r"""!--|script[\s>]|style[\s>]|!\[|[a-z][^<>"']*+(?:"[^"<>]*+"[^<>"']*+|'[^'<>]*+'[^<>"']*+)*+(?:"[^"<>]*+[<>]|'[^'<>]*+[<>])"""
_TABLE = r"table[\s>/]"
# Runs of tags other than a table's. Plain row and cell tags are most of a page, so they are passed without a look at the other rules.
_OTHER_TAGS = rf"(?:(?:</?+[Tt][DdRrHh]>[^<]*)++|<(?!/?{_TABLE}|{_UNMODELLED})[^<]*)*+"
# A regular page alternates open and close tags of tables, and has none of that markup.
REGULAR_RE = rf"(?i)\A[^<]*+{_OTHER_TAGS}(?:<(?={_TABLE})(?!{_UNMODELLED})[^<]*{_OTHER_TAGS}</{_TABLE}[^<]*{_OTHER_TAGS})*+\z"


def is_irregular(body: Column) -> Column:
    """True for pages the regex parser should not take (markers, nested or unbalanced tables)."""
    return body.isNotNull() & ~body.rlike(REGULAR_RE)


def _strip(text: str) -> str:
    return text.strip(WHITE_SPACE)


def _token(text: str) -> str | None:
    parts = [p for p in "".join(" " if c in WHITE_SPACE else c for c in text).split(" ") if p]
    return parts[-1] if parts else None


class _Doc(HTMLParser):
    """Collects tables, their rows, header and data cells, and second-level headings.

    A cell reserves its slot in every open table when it opens (document order
    by start tag) and fills in its text when it closes.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[dict] = []
        self.headings: list[str] = []
        self._open_tables: list[dict] = []
        self._open_cells: list[tuple[list[str], list[tuple[list, int]], dict | None]] = []
        self._heading: list[str] | None = None
        self._skip = 0

    def parse_marked_section(self, i, report=1):
        """A marked section is a comment that ends at the next ``>``, whatever it says."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def _end_cells(self):
        """Close the cells that are still open in the innermost table."""
        while self._open_cells and self._open_cells[-1][2] is (self._open_tables[-1] if self._open_tables else None):
            self._close_cell()

    def handle_starttag(self, tag, attrs):
        if tag in ("tr", "th", "td"):
            self._end_cells()
        if tag in ("script", "style"):
            self._skip += 1
        elif tag == "table":
            t = {"rows": [], "headers": []}
            self.tables.append(t)
            self._open_tables.append(t)
        elif tag == "tr":
            for t in self._open_tables:
                t["rows"].append([])
        elif tag in ("th", "td"):
            slots = []
            for t in self._open_tables:
                target = t["headers"] if tag == "th" else (t["rows"][-1] if t["rows"] else None)
                if target is not None:
                    target.append("")
                    slots.append((target, len(target) - 1))
            inner = self._open_tables[-1] if self._open_tables else None
            self._open_cells.append(([], slots, inner))
        elif tag == "h2":
            self._heading = []

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self._skip = max(0, self._skip - 1)
        elif tag == "table":
            closing = self._open_tables[-1] if self._open_tables else None
            while self._open_cells and self._open_cells[-1][2] is closing and closing is not None:
                self._close_cell()
            if self._open_tables:
                self._open_tables.pop()
        elif tag in ("th", "td") and self._open_cells:
            self._close_cell()
        elif tag == "h2" and self._heading is not None:
            self.headings.append(_strip("".join(self._heading)))
            self._heading = None

    def _close_cell(self):
        parts, slots, _ = self._open_cells.pop()
        text = _strip("".join(parts))
        for target, i in slots:
            target[i] = text

    def handle_data(self, data):
        if self._skip:
            return
        for parts, _, _ in self._open_cells:
            parts.append(data)
        if self._heading is not None:
            self._heading.append(data)

    def doc(self) -> dict:
        while self._open_cells:
            self._close_cell()
        tables = [
            {
                "table_index": i,
                "n_rows": len(t["rows"]),
                "headers": t["headers"],
                "cells": t["rows"][1] if len(t["rows"]) >= 2 else [],
                "rows": t["rows"][1:],
            }
            for i, t in enumerate(self.tables)
        ]
        headings = [{"text": h, "token": _token(h)} for h in self.headings]
        return {"tables": tables, "headings": headings}


def parse_document(body: str | None) -> dict | None:
    """The ``doc`` struct of one page body, as plain Python values."""
    if body is None:
        return None
    parser = _Doc()
    parser.feed(body)
    parser.close()
    return parser.doc()


@F.pandas_udf(DOC_TYPE)
def parse_html_fallback(bodies: pd.Series) -> pd.DataFrame:
    """Arrow-batched parse of irregular pages into the ``doc`` struct."""
    docs = [parse_document(b) for b in bodies]
    return pd.DataFrame(
        {
            "tables": [d["tables"] if d else None for d in docs],
            "headings": [d["headings"] if d else None for d in docs],
        }
    )
