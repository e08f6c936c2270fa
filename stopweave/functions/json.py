"""Strict JSON decoding inside the JVM.

Payloads and landing files must hold exactly one JSON value: double quotes
only, white space around it allowed, nothing after it. Spark's parsers stop at
the end of the first value and ignore what follows, so the text is parsed
inside a two-element array whose second element is a sentinel string: the
array only parses with the sentinel in place when the payload is exactly one
value.

Repeated member names keep the last value; that needs
``spark.sql.variant.allowDuplicateKeys``, which :func:`stopweave.session.prepare`
turns on.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTINEL = "\u0000end-of-value"
_SENTINEL_JSON = '"\\u0000end-of-value"'


def _wrapped(text: Column) -> Column:
    """Variant of ``[text, sentinel]``, or null when that is not valid JSON."""
    doc = F.concat(F.lit("["), text, F.lit("\n," + _SENTINEL_JSON + "]"))
    return F.try_parse_json(doc)


def _single_value(wrapped: Column) -> Column:
    """True when the wrapped document shows exactly one value before the sentinel."""
    return (
        wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(SENTINEL))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )


# A number that follows a name or stands in an array, if it isn't part of a string.
_BARE_NUMBER = r"[:,\[]\s*-?[0-9]"
# Everything up to the next number outside strings, and that number. Each match begins where the last one ended.
_NEXT_NUMBER = r"""(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)"""


def _as_written(values: Column, quoted: Column) -> Column:
    """Members as strings, with numbers from a copy of the text in which they stand in quotes."""
    nested = lambda v: F.substring(v, 1, 1).isin("[", "{")
    return F.transform_values(values, lambda k, v: F.when(v.isNull() | nested(v), v).otherwise(F.try_element_at(quoted, k)))


def json_shape(text: Column) -> Column:
    """Struct describing strict JSON text.

    ``valid``: exactly one JSON value; ``kind``: 'object', 'array' or 'other'
    when valid; ``object``: members as strings when an object;
    ``array``: elements as objects when an array (an element that is not an
    object becomes null); ``length``: element count when an array. Numbers keep
    the text that they were written with (``7.0``, ``1e5``), which a parser would change.
    """
    w = _wrapped(text)
    valid = F.coalesce(_single_value(w), F.lit(False))
    obj = F.try_variant_get(w, "$[0]", "map<string,string>")
    arr = F.try_variant_get(w, "$[0]", "array<map<string,string>>")
    numbers = text.rlike(_BARE_NUMBER)
    quoted = _wrapped(F.when(numbers, F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')))
    obj = F.when(numbers, _as_written(obj, F.try_variant_get(quoted, "$[0]", "map<string,string>"))).otherwise(obj)
    quoted_arr = F.try_variant_get(quoted, "$[0]", "array<map<string,string>>")
    arr = F.when(numbers, F.zip_with(arr, quoted_arr, _as_written)).otherwise(arr)
    any_arr = F.try_variant_get(w, "$[0]", "array<variant>")
    kind = (
        F.when(~valid, F.lit(None))
        .when(obj.isNotNull(), F.lit("object"))
        .when(any_arr.isNotNull(), F.lit("array"))
        .otherwise(F.lit("other"))
    )
    return F.struct(
        valid.alias("valid"),
        kind.alias("kind"),
        F.when(valid, obj).alias("object"),
        F.when(valid, arr).alias("array"),
        F.when(valid, F.size(any_arr)).alias("length"),
    )
