"""Batch semantics of the loaders: dedup, all-or-nothing validation, typing.

A batch is any set of records sharing the batch columns: a landing file, one
(service date, vehicle) set, or one 20-second receive window. Within a batch:

1. the first record (lowest ``seq``) per raw ``trip_id`` string is kept; a
   null ``trip_id`` is one key;
2. a rule fails for the batch when its field is absent from every record of the
   batch (counted before dedup), or, except for ``service_key``, when a kept
   record breaks it; the batch is accepted when no rule fails;
3. an accepted batch loads the first kept record per numeric ``trip_id``, so
   ``7`` and ``007`` merge into one trip row.

Plan shape. Both dedups run over one hash partitioning: records are clustered
by (batch, trip group), where the trip group is the numeric trip ID when it
parses and the raw string otherwise. Every raw string belongs to exactly one
group, so the raw dedup window (batch, group, trip_id) reuses the same
partitioning and the whole step costs one shuffle, spread over trips rather
than batches - a hot batch (one vehicle holding a large share of the feed) is
not pulled into a single task. The verdict is a ``groupBy(batch)`` with a
map-side partial ``bit_or``, so only one small row per batch and task crosses
the network. It is joined back on the batch key; adaptive execution broadcasts
the verdicts when their measured size is small and otherwise falls back to a
sort-merge join with skew splitting.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import RULE_ORDER
from .rules import ALL_RULES_MASK, first_rule, presence_mask, rule_names, typed_columns, violation_mask


@dataclass
class Judgement:
    """Per-record and per-batch results of :func:`judge_batches`.

    ``records``: batch columns, ``seq``, ``trip_id``, ``fields``, ``typed``
    (struct of typed fields), ``violated`` (rule mask), ``raw_kept``,
    ``typed_first`` and the batch's ``accepted`` and ``first_rule``.
    ``verdicts``: batch columns, ``records``, ``kept``, ``accepted``, ``stored``
    (trip rows that the batch loads), ``first_rule``, ``missing`` (known fields
    absent from the whole batch).
    """

    records: DataFrame
    verdicts: DataFrame
    batch_cols: tuple[str, ...]
    cached: DataFrame | None = None

    def release(self) -> None:
        """Drop the cached typed records, if :func:`judge_batches` was asked to cache them."""
        if self.cached is not None:
            self.cached.unpersist()


def _null_safe_join(left: DataFrame, right: DataFrame, cols: tuple[str, ...], how: str = "inner") -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in cols])
    return left.join(renamed, cond, how).drop(*[f"__r_{c}" for c in cols])


def type_records(records: DataFrame, batch_cols: tuple[str, ...], extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Add typed values, rule masks and both dedup flags to raw records."""
    typed = typed_columns(F.col("fields"))
    base = records.select(
        *batch_cols,
        *extra_cols,
        "seq",
        "trip_id",
        "fields",
        F.struct(*[typed[n].alias(n) for n in RULE_ORDER]).alias("typed"),
    )
    base = base.select(
        "*",
        violation_mask({n: F.col(f"typed.{n}") for n in RULE_ORDER}).alias("violated"),
        presence_mask(F.col("fields")).alias("present"),
        F.coalesce(
            F.col("typed.trip_id").cast("string"), F.concat(F.lit("\u0001"), F.col("trip_id"))
        ).alias("trip_group"),
    )
    by_group = Window.partitionBy(*batch_cols, "trip_group").orderBy("seq")
    by_raw = Window.partitionBy(*batch_cols, "trip_group", "trip_id").orderBy("seq")
    ranked = base.withColumn("group_rank", F.row_number().over(by_group)).withColumn(
        "raw_rank", F.row_number().over(by_raw)
    )
    return ranked.select(
        *[c for c in ranked.columns if c not in ("group_rank", "raw_rank", "trip_group")],
        (F.col("raw_rank") == 1).alias("raw_kept"),
        ((F.col("group_rank") == 1) & F.col("typed.trip_id").isNotNull()).alias("typed_first"),
    )


def verdicts_of(typed: DataFrame, batch_cols: tuple[str, ...]) -> DataFrame:
    """One verdict row per batch from typed records."""
    agg = typed.groupBy(*batch_cols).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("raw_kept").alias("kept"),
        F.count_if("typed_first").alias("trips"),
        F.bit_or("present").alias("present"),
        F.bit_or(F.when(F.col("raw_kept"), F.col("violated")).otherwise(F.lit(0))).alias("violated_any"),
    )
    absent = F.lit(ALL_RULES_MASK).bitwiseAND(F.bitwise_not(F.col("present")))
    failed = absent.bitwiseOR(F.col("violated_any"))
    return agg.select(
        *batch_cols,
        "records",
        "kept",
        (failed == 0).alias("accepted"),
        F.when(failed == 0, F.col("trips")).otherwise(F.lit(0)).cast("bigint").alias("stored"),
        first_rule(failed).alias("first_rule"),
        rule_names(absent).alias("missing"),
    )


def judge_batches(
    records: DataFrame, batch_cols: tuple[str, ...], extra_cols: tuple[str, ...] = (), cache: bool = False
) -> Judgement:
    """Judge every batch of ``records`` (batch columns, ``seq``, ``trip_id``, ``fields``).

    With ``cache``, the typed records are persisted so that several outputs of
    one judgement (table rows, archive, report) share a single computation;
    call :meth:`Judgement.release` afterwards.
    """
    batch_cols = tuple(batch_cols)
    typed = type_records(records, batch_cols, extra_cols)
    if cache:
        typed = typed.persist()
    verdicts = verdicts_of(typed, batch_cols)
    joined = _null_safe_join(typed, verdicts.select(*batch_cols, "accepted", "first_rule"), batch_cols)
    return Judgement(records=joined, verdicts=verdicts, batch_cols=batch_cols, cached=typed if cache else None)


def kept_records(typed: DataFrame) -> DataFrame:
    """Of typed records, those that survive the raw ``trip_id`` dedup, with their violations in rule order."""
    return typed.where("raw_kept").withColumn("violations", rule_names(F.col("violated")))


def projected(j: Judgement) -> DataFrame:
    """Kept records of accepted batches typed into trip columns (before the numeric dedup)."""
    return j.records.where(F.col("accepted") & F.col("raw_kept")).select(
        *j.batch_cols, "seq", *_trip_columns(), "typed_first"
    )


def _trip_columns() -> list[Column]:
    return [
        F.col("typed.trip_id").alias("trip_id"),
        F.col("typed.route_number").alias("route_id"),
        F.col("typed.vehicle_number").alias("vehicle_id"),
        F.col("typed.service_key").alias("service_key"),
        F.col("typed.direction").alias("direction"),
    ]


def trip_rows(j: Judgement, with_seq: bool = False) -> DataFrame:
    """Loaded trip rows: one per (batch, numeric trip_id) of each accepted batch."""
    cols = [*j.batch_cols, *(["seq"] if with_seq else []), *_trip_columns()]
    return j.records.where(F.col("accepted") & F.col("typed_first")).select(*cols)


def loaded_records(j: Judgement) -> DataFrame:
    """The records behind :func:`trip_rows`, with every typed field and the raw fields."""
    return j.records.where(F.col("accepted") & F.col("typed_first"))


def archived_records(j: Judgement) -> DataFrame:
    """Validated records of accepted batches before the numeric dedup, fully typed.

    Extras are every member other than the ten known fields.
    """
    known = F.array(*[F.lit(n) for n in RULE_ORDER])
    return j.records.where(F.col("accepted") & F.col("raw_kept")).select(
        *j.batch_cols,
        "seq",
        *[F.col(f"typed.{n}").alias(n) for n in RULE_ORDER],
        F.map_filter("fields", lambda k, v: ~F.array_contains(known, k)).alias("extras"),
    )


def row_level_trip_rows(records: DataFrame, batch_cols: tuple[str, ...]) -> DataFrame:
    """Row-level policy: drop only bad records instead of whole batches.

    Kept records with no violation load; the first such record per numeric
    ``trip_id`` and batch wins.
    """
    typed = type_records(records, tuple(batch_cols))
    good = typed.where(F.col("raw_kept") & (F.col("violated") == 0))
    first = Window.partitionBy(*batch_cols, F.col("typed.trip_id")).orderBy("seq")
    return (
        good.withColumn("rank", F.row_number().over(first))
        .where(F.col("rank") == 1)
        .select(*batch_cols, *_trip_columns())
    )
