"""Queries over the landing area: decoding, field checks, dedup and the batch gate.

Every function takes ``(spark, tables_dir)``, reads ``landing_files`` from that
folder and returns a DataFrame. A landing file is one batch, keyed by ``path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import NUMERIC_FIELDS, RULE_ORDER
from ..functions.text import ustrip
from ..operators import batches as B
from ..operators.rules import direction_label, field, service_key_label, typed_value
from ..session import prepare
from ..sources import landing as L
from ..sources.tables import landing_files

BATCH = ("path",)


def _records(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    prepare(spark)
    return L.scan_landing(landing_files(spark, tables_dir), keep)


def judged(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> B.Judgement:
    """Judge every readable landing file as one batch."""
    return B.judge_batches(_records(spark, tables_dir, keep), BATCH, keep)


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that survive the raw dedup. They need no verdict, so files are parsed once."""
    return B.kept_records(B.type_records(_records(spark, tables_dir), BATCH))


# ---------------------------------------------------------------- decoding


def landing_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records of every readable '.json' file, in element order."""
    return _records(spark, tables_dir)


def records_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten known fields as raw string columns, other members in ``extras``."""
    known = F.array(*[F.lit(n) for n in RULE_ORDER])
    recs = _records(spark, tables_dir)
    return recs.select(
        "path",
        "seq",
        *[field(F.col("fields"), n).alias(n) for n in RULE_ORDER],
        F.map_filter("fields", lambda k, v: ~F.array_contains(known, k)).alias("extras"),
    )


def numeric_field_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed value and validity of the eight numeric fields of every record."""
    recs = _records(spark, tables_dir)
    checks = F.array(
        *[
            F.struct(
                F.lit(n).alias("field"),
                field(F.col("fields"), n).alias("raw"),
                typed_value(F.col("fields"), n).cast("double").alias("value"),
            )
            for n in NUMERIC_FIELDS
        ]
    )
    return recs.select("path", "seq", F.explode(checks).alias("c")).select(
        "path", "seq", "c.field", "c.raw", "c.value", F.col("c.value").isNotNull().alias("valid")
    )


def decode_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _records(spark, tables_dir)
    raw = field(F.col("fields"), "direction")
    return recs.select("path", "seq", raw.alias("raw"), direction_label(raw).alias("direction"))


def decode_service_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _records(spark, tables_dir)
    raw = field(F.col("fields"), "service_key")
    return recs.select("path", "seq", raw.alias("raw"), service_key_label(raw).alias("service_key"))


# ---------------------------------------------------------------- dedup and gate


def dedup_raw_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept(spark, tables_dir).select("path", "seq", "trip_id")


def record_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept(spark, tables_dir).select("path", "seq", "violations")


def required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judged(spark, tables_dir).verdicts.select("path", "missing")


def batch_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judged(spark, tables_dir).verdicts.select("path", "records", "kept", "accepted", "first_rule")


def trip_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.projected(judged(spark, tables_dir)).drop("typed_first")


def dedup_typed_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.trip_rows(judged(spark, tables_dir), with_seq=True).select("path", "trip_id", "seq")


def rule_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: files it rejects first, and kept records that break it (ten rows)."""
    j = judged(spark, tables_dir)
    rules = spark.createDataFrame([(i, n) for i, n in enumerate(RULE_ORDER)], "ord int, rule string")
    rejected = j.verdicts.where(F.col("first_rule").isNotNull()).groupBy(F.col("first_rule").alias("rule")).agg(
        F.count(F.lit(1)).alias("rejected_files")
    )
    violating = (
        _kept(spark, tables_dir)
        .select(F.explode("violations").alias("rule"))
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("violating_records"))
    )
    return (
        rules.join(rejected, "rule", "left")
        .join(violating, "rule", "left")
        .select(
            "rule",
            F.coalesce("rejected_files", F.lit(0)).cast("bigint").alias("rejected_files"),
            F.coalesce("violating_records", F.lit(0)).cast("bigint").alias("violating_records"),
            "ord",
        )
        .orderBy("ord")
        .drop("ord")
    )


def rejected_batch_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record of each rejected file, with its violations when kept."""
    j = judged(spark, tables_dir)
    recs = j.records.where(~F.col("accepted"))
    return recs.select(
        "path",
        "seq",
        "trip_id",
        "fields",
        F.col("raw_kept").alias("kept"),
        F.when(F.col("raw_kept"), B.rule_names(F.col("violated"))).alias("violations"),
        "first_rule",
    )


def row_level_trip_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.row_level_trip_rows(_records(spark, tables_dir), BATCH)


# ---------------------------------------------------------------- inventories


def typed_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw trip ID strings of one file that type to the same number."""
    kept = _kept(spark, tables_dir).where(F.col("typed.trip_id").isNotNull())
    return (
        kept.groupBy("path", F.col("typed.trip_id").alias("trip_id"))
        .agg(F.array_sort(F.collect_set("trip_id")).alias("raw_ids"))
        .where(F.size("raw_ids") >= 2)
    )


def extra_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    known = F.array(*[F.lit(n) for n in RULE_ORDER])
    recs = _records(spark, tables_dir)
    names = recs.select("path", F.explode(F.map_keys("fields")).alias("field")).where(
        ~F.array_contains(known, F.col("field"))
    )
    per_file = names.groupBy("field", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("field").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").cast("bigint").alias("records")
    )


def field_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known field: records lacking it, carrying null, an invalid or a valid value.

    One global aggregate (partial per task, so nothing but counters crosses the
    network), then an unpivot into ten rows.
    """
    recs = _records(spark, tables_dir)
    fields = F.col("fields")
    aggs = []
    for n in RULE_ORDER:
        present = F.map_contains_key(fields, F.lit(n))
        raw = field(fields, n)
        if n == "service_key":
            bad = F.lit(False)
            code = F.upper(ustrip(raw))
            defaulted = raw.isNotNull() & ~code.isin("W", "S", "U")
        else:
            value = direction_label(raw) if n == "direction" else typed_value(fields, n)
            bad = raw.isNotNull() & value.isNull()
            defaulted = F.lit(False)
        aggs += [
            F.count_if(~present).alias(f"{n}__absent"),
            F.count_if(present & raw.isNull()).alias(f"{n}__nulls"),
            F.count_if(bad).alias(f"{n}__invalid"),
            F.count_if(raw.isNotNull() & ~bad).alias(f"{n}__valid"),
            F.count_if(defaulted).alias(f"{n}__defaulted"),
        ]
    totals = recs.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("ord"),
                F.lit(n).alias("field"),
                *[F.col(f"{n}__{m}").alias(m) for m in ("absent", "nulls", "invalid", "valid", "defaulted")],
            )
            for i, n in enumerate(RULE_ORDER)
        ]
    )
    return totals.select(F.inline(rows)).orderBy("ord").drop("ord")


def landing_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return L.bad_files(landing_files(spark, tables_dir))


def empty_batch_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return L.empty_batches(landing_files(spark, tables_dir))


def landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return L.landing_audit(landing_files(spark, tables_dir))


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per '.json' file: bad, empty, rejected or loaded, with record counts and the first failing rule."""
    prepare(spark)
    files = landing_files(spark, tables_dir)
    return build_load_report(files, B.judge_batches(L.scan_landing(files), BATCH))


def build_load_report(files: DataFrame, j: B.Judgement) -> DataFrame:
    classified = L.classify_files(files.where(L.is_json_name(F.col("path")))).select(
        "path", "reason", F.col("shape.length").alias("length")
    )
    verdicts = j.verdicts.select("path", "kept", "accepted", "stored", "first_rule")
    joined = classified.join(verdicts, "path", "left")
    status = (
        F.when(F.col("reason").isNotNull(), F.lit("bad_file"))
        .when(F.col("length") == 0, F.lit("empty"))
        .when(F.col("accepted"), F.lit("loaded"))
        .otherwise(F.lit("rejected"))
    )
    bad = F.col("reason").isNotNull()
    return joined.select(
        "path",
        status.alias("status"),
        F.when(~bad, F.col("length")).cast("bigint").alias("records"),
        F.when(~bad, F.coalesce("kept", F.lit(0))).cast("bigint").alias("kept"),
        F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
        F.when(~bad & (F.col("length") > 0) & ~F.col("accepted"), F.col("first_rule")).alias("first_rule"),
    )


def landing_to_ndjson_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of dated landing files keyed by (service_date, vehicle_id, seq)."""
    recs = _records(spark, tables_dir)
    return recs.select(
        L.path_service_date(F.col("path")).alias("service_date"),
        L.path_vehicle(F.col("path")).alias("vehicle_id"),
        "seq",
        "fields",
    ).where(F.col("service_date").isNotNull() & F.col("vehicle_id").isNotNull())



def vehicle_number_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept landing records whose vehicle_number is not the vehicle their file is named for.

    Names and numbers compare as numbers ('0176' matches '176'); records whose
    vehicle_number does not parse are left to the validation rules. A mismatch
    points at a vehicle swap or a page filed under the wrong vehicle, which the
    loader would load under the record's number.
    """
    kept = B.kept_records(judged(spark, tables_dir).records)
    file_vehicle = L.path_vehicle(F.col("path"))
    named = kept.select(
        "path",
        "seq",
        "trip_id",
        file_vehicle.alias("file_vehicle"),
        F.col("typed.vehicle_number").alias("vehicle_number"),
        "accepted",
    )
    file_number = F.col("file_vehicle").try_cast("bigint")
    return named.where(
        file_number.isNotNull() & F.col("vehicle_number").isNotNull() & (file_number != F.col("vehicle_number"))
    )


def landing_audit_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files the landing audit counts as bad, named one per row with their folder."""
    prepare(spark)
    return L.audit_bad_file_names(landing_files(spark, tables_dir))
