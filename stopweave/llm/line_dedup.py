"""Removal of lines that many documents repeat, as keep bitmaps instead of rewritten text.

Line hashes are range-partitioned and sorted by document and position within
each hash. A window streams over that order and marks the first occurrence of a
line in each document, which gives the number of documents per line. The result
is one bit per line and document; texts move only when the bitmaps are applied.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Space, tab, newline, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: A line that a large part of all documents holds is split over so many ranges.
SALTS = 256
_DOCUMENT = ("__id", "__text")


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines the same: white space at both ends and the case of A-Z don't count."""
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    lowered = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(trimmed) == F.char_length(trimmed), F.lower(trimmed)).otherwise(lowered)


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows with the same id and text are one document; so are their bitmaps."""
    return docs.withColumns({"__id": F.xxhash64(F.lit("id"), id_col), "__text": F.xxhash64(F.lit("text"), text_col)})


def keep_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: ``__id``, ``__text``, ``n_dropped``, ``keep``.

    A line goes, in every document, when ``min_docs`` documents or more hold it
    and its key has at least ``min_chars`` characters. Bit ``i % 64`` of
    ``keep[i / 64]`` is 0 if line ``i`` goes. Words after the last dropped line,
    and documents that keep every line, are left out: all their bits would be 1.

    With ``keep_first``, the document with the smallest id keeps the line. So of
    copies of one text, the same one keeps all lines that no earlier document has.

    An empty table gives no rows. A line that a document repeats counts once.
    Line hashes have 96 bits, so different lines don't meet in practice.
    """
    own = ["own"] if keep_first else []
    lines = (
        _identified(docs, id_col, text_col)
        .select(*_DOCUMENT, *(F.col(id_col).alias(c) for c in own), F.posexplode(lines_of(F.col(text_col))).alias("pos", "line"))
        .select(*_DOCUMENT, *own, "pos", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(
            *_DOCUMENT, *own, "pos", F.xxhash64("key").alias("h"), F.hash("key").alias("h2"), F.pmod("__id", F.lit(SALTS)).cast("int").alias("salt")
        )
    )
    part = ("h", "h2", "salt")
    ordered = (
        lines.repartitionByRange(*part).sortWithinPartitions(*part, *_DOCUMENT, "pos")
    )
    document = F.struct(*_DOCUMENT)
    stream = Window.partitionBy(*part).orderBy(*_DOCUMENT, "pos")
    first = F.coalesce(F.lag(document).over(stream) != document, F.lit(True))
    # A line has one row per range here, so counting and joining spread it as well.
    line = Window.partitionBy("h", "h2")
    holder = F.struct(*own, *_DOCUMENT)
    repeated = (
        ordered.select(*part, first.cast("long").alias("first"), *([holder.alias("holder")] if keep_first else []))
        .groupBy(*part)
        .agg(F.sum("first").alias("first"), *([F.min("holder").alias("holder")] if keep_first else []))
        .select(*part, F.sum("first").over(line).alias("n_docs"), *([F.min("holder").over(line).alias("holder")] if keep_first else []))
        .where(F.col("n_docs") >= min_docs)
    )
    if keep_first:
        dropped = lines.join(repeated, list(part)).where(holder != F.col("holder"))
    else:
        dropped = lines.join(repeated, list(part), "left_semi")
    bit = F.expr("shiftleft(1L, pos % 64)")
    return (
        dropped.groupBy(*_DOCUMENT, F.expr("pos div 64").cast("int").alias("word"))
        .agg(F.bit_or(bit).alias("dropped"))
        .groupBy(*_DOCUMENT)
        .agg(F.sum(F.bit_count("dropped")).alias("n_dropped"), F.sort_array(F.collect_list(F.struct("word", "dropped"))).alias("words"))
        .select(*_DOCUMENT, "n_dropped", _dense(F.col("words")).alias("keep"))
    )


def _dense(words: Column) -> Column:
    """All words up to the last one: those between have every bit set."""

    def filled(word: Column, i: Column) -> Column:
        before = F.coalesce(F.get(words, i - 1)["word"], F.lit(-1))
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), word["word"] - before - 1), F.array(F.bitwise_not(word["dropped"])))

    return F.flatten(F.transform(words, filled))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with ``kept_text`` (its remaining lines), ``n_lines`` (before) and ``n_dropped``.

    A document that loses all its lines keeps an empty text; null texts count as empty.
    Input columns with these three names are replaced, and all others stay.
    """
    kept = F.filter(
        lines_of(F.col(text_col)),
        lambda _, i: F.coalesce(F.getbit(F.get("__keep", F.floor(i / 64).cast("int")), i % 64), F.lit(1)) == 1,
    )
    return (
        _identified(docs, id_col, text_col)
        .join(bitmaps.select(*_DOCUMENT, F.col("keep").alias("__keep"), F.col("n_dropped").alias("__n_dropped")), list(_DOCUMENT), "left")
        .withColumns(
            {
                "kept_text": F.when(F.col("__keep").isNull(), F.coalesce(text_col, F.lit(""))).otherwise(F.array_join(kept, "\n")),
                "n_lines": F.size(lines_of(F.col(text_col))).cast("long"),
                "n_dropped": F.coalesce("__n_dropped", F.lit(0)).cast("long"),
            }
        )
        .drop(*_DOCUMENT, "__keep", "__n_dropped")
    )
