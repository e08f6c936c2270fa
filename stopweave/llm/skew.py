"""Joins in which a few keys hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is busy if it has more than one in so many of the rows. There can't be more busy keys than this.
BUSY = 1000


def join_busy(rows: DataFrame, table: DataFrame, key: str, n_rows: Column) -> DataFrame:
    """Left join of ``rows`` with a table that has each key once, and where ``n_rows`` tells how many rows have it.

    Busy keys are so few that their part of the table is broadcast, so their rows stay
    where they are. The others are shuffled, and none of them can fill a task. Rows
    with a null key match nothing and aren't shuffled either. ``n_rows`` must come from ``table``'s columns.
    """
    busy = F.coalesce(n_rows * BUSY > rows.count(), F.lit(False))
    few, many = F.broadcast(table.where(busy)), table.where(~busy)
    rest = rows.where(F.col(key).isNotNull()).join(few.select(key), key, "left_anti").join(many, key, "left")
    unmatched = rows.where(F.col(key).isNull()).join(F.broadcast(table.where(F.lit(False))), key, "left")
    return rows.join(few, key).unionByName(rest).unionByName(unmatched)
