"""String helpers that stay inside the JVM (no Python UDFs)."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (no-break and em spaces count; a
# byte-order mark does not, since it is not a White_Space character).
EDGE_SPACE = r"(?U)^\s+|\s+$"

# Named character references that end with a semicolon, and the older names that may lack it.
_NAMES = json.dumps({name[:-1]: text for name, text in html5.items() if name.endswith(";")})
_BARE_NAMES = "|".join(sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True))

# Code points 128 to 159 mean Windows-1252 characters; five of them have none and stay.
_WINDOWS = [bytes([b]).decode("cp1252", "ignore") or chr(b) for b in range(128, 160)]


def _visible_edges(col: Column) -> Column:
    """True for a text that begins and ends with a visible ASCII character, as most do; such a text has nothing to strip."""
    last = F.substring(col, -1, 1)
    return (col >= "!") & (col < "\x7f") & (last >= "!") & (last < "\x7f")


def ustrip(col: Column) -> Column:
    """Strip leading and trailing Unicode white space; null stays null."""
    return F.when(_visible_edges(col), col).otherwise(F.regexp_replace(col, EDGE_SPACE, ""))


def strip_tags(col: Column) -> Column:
    """Remove markup tags, keeping the text between them; ``<`` before anything but a name, ``/``, ``!`` or ``?`` is text."""
    return F.regexp_replace(col, r"<[a-zA-Z/!?][^>]*>", "")


def _character(code: Column) -> Column:
    """The character of a numeric reference; null, zero, surrogate and too large codes give U+FFFD, controls nothing."""
    known = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    control = code.between(1, 8) | (code == 11) | code.between(14, 31) | (code == 127)
    unassigned = code.between(0xFDD0, 0xFDEF) | (F.pmod(code, F.lit(0x10000)) >= 0xFFFE)
    safe = F.when(known, code).otherwise(0xFFFD)
    return (
        F.when(known & (control | unassigned), "")
        .when(code.between(128, 159), F.get(F.array(*map(F.lit, _WINDOWS)), (code - 128).cast("int")))
        .otherwise(F.decode(F.unhex(F.lpad(F.hex(safe), 8, "0")), "UTF-32"))
    )


def decode_entities(col: Column) -> Column:
    """Decode named and numeric character references by the rules of HTML 5.

    The text is split at every ``&`` and each piece decoded once, left to
    right, so ``&amp;lt;`` becomes ``&lt;`` and not ``<``. Unknown names stay
    as written. No reference can stop a job: impossible ones give U+FFFD.
    """
    names = F.from_json(F.lit(_NAMES), "map<string,string>")
    bare = F.from_json(F.lit(json.dumps({n: html5[n] for n in _BARE_NAMES.split("|")})), "map<string,string>")

    def piece(p: Column, i: Column) -> Column:
        number = F.regexp_extract(p, r"^#(?:[xX][0-9a-fA-F]+|[0-9]+);?", 0)
        hexadecimal = F.regexp_extract(p, r"^#[xX]0*([0-9a-fA-F]+)", 1)
        decimal = F.regexp_extract(p, r"^#0*([0-9]+)", 1)
        code = F.when(
            hexadecimal != "", F.when(F.length(hexadecimal) <= 8, F.conv(hexadecimal, 16, 10).try_cast("bigint"))
        ).otherwise(decimal.try_cast("bigint"))
        name = F.regexp_extract(p, r"^([A-Za-z][A-Za-z0-9]*);", 1)
        short = F.regexp_extract(p, f"^({_BARE_NAMES})", 1)
        rest = lambda n: F.substring(p, n + 1, F.lit(1 << 30))
        decoded = (
            F.when(number != "", F.concat(_character(code), rest(F.length(number))))
            .when((name != "") & F.try_element_at(names, name).isNotNull(), F.concat(F.try_element_at(names, name), rest(F.length(name) + 1)))
            .when(short != "", F.concat(F.try_element_at(bare, short), rest(F.length(short))))
            .otherwise(F.concat(F.lit("&"), p))
        )
        return F.when(i == 0, p).otherwise(decoded)

    return F.array_join(F.transform(F.split(col, "&"), piece), "")


def html_text(col: Column) -> Column:
    """Text content of an HTML fragment: tags removed, references decoded, stripped.

    Most cells hold neither markup nor references, so each step runs only when
    its marker character is present, and a text without any of them is taken as it is.
    """
    plain = _visible_edges(col) & (F.instr(col, "<") == 0) & (F.instr(col, "&") == 0)
    tagless = F.when(F.instr(col, "<") > 0, strip_tags(col)).otherwise(col)
    decoded = F.when(F.instr(col, "&") > 0, decode_entities(tagless)).otherwise(tagless)
    return F.when(plain, col).otherwise(F.regexp_replace(decoded, EDGE_SPACE, ""))


def last_token(col: Column) -> Column:
    """Last white-space-separated token of a string, or null when it has none."""
    return F.nullif(F.regexp_extract(col, r"(?U)(\S+)\s*$", 1), F.lit(""))
