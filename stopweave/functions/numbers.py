"""The lenient number rule used by validation.

A field value is a number when, after stripping Unicode white space, it is a
plain decimal literal: an optional sign, digits with an optional point and
fraction (or a point and digits), and an optional exponent. Hex, ``NaN``,
``inf``, type suffixes such as ``1d`` and values that overflow to infinity are
not numbers. Identifier fields must also be whole and fit in a BIGINT.

Spark's own casts are more permissive (``'1d'`` casts to 1.0 and ``'NaN'`` to
NaN), so the literal is checked with a regular expression before casting. Most values are
a few digits and nothing else; these are cast without the other checks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import EDGE_SPACE

DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Whole numbers that both DOUBLE and BIGINT hold exactly.
_FEW_DIGITS = r"^[0-9]{1,15}\z"

_BIGINT_MIN = -(2**63)
_BIGINT_MAX = 2**63 - 1


def _literal(col: Column) -> Column:
    s = F.regexp_replace(col, EDGE_SPACE, "")
    return F.when(s.rlike(DECIMAL_LITERAL), s)


def number_value(col: Column) -> Column:
    """DOUBLE value of a string under the number rule, or null when it is invalid."""
    d = _literal(col).try_cast("double")
    return F.when(col.rlike(_FEW_DIGITS), col.try_cast("double")).when(F.abs(d) < F.lit(float("inf")), d)


def key_value(col: Column) -> Column:
    """BIGINT value of an identifier string, or null unless it is a whole number in range.

    Parsing goes through DECIMAL(38,18), which is exact for every BIGINT (DOUBLE
    is not above 2**53), and the DOUBLE check rejects tiny fractions that the
    decimal scale would round away. Fractions too small for either are seen in the text.
    """
    lit = _literal(col)
    dec = lit.try_cast("decimal(38,18)")
    dbl = lit.try_cast("double")
    whole = (
        dec.isNotNull()
        & (dec == F.floor(dec))
        & (dbl == F.floor(dbl))
        & ~lit.rlike(r"^[^.eE]*\.[0-9]*[1-9][0-9]*$")
        & (dec >= F.lit(_BIGINT_MIN))
        & (dec <= F.lit(_BIGINT_MAX))
    )
    return F.when(col.rlike(_FEW_DIGITS), col.try_cast("bigint")).when(whole, dec.cast("bigint"))


def number_is_valid(col: Column, key: bool = False) -> Column:
    """True when the string passes the number rule (the key rule when ``key``); never null."""
    value = key_value(col) if key else number_value(col)
    return value.isNotNull()
