"""Compaction of a folder that a stream fills with small files.

The folder is partitioned by load: one load per micro-batch, named by its epoch
in 12 digits. A compaction rewrites the rows of all loads up to an epoch into a few files per day:

* ``<folder>_compacted/rows/version=<id>/load_date=<day>/`` - the rewritten rows;
* ``<folder>_compacted/commits/`` - a row per rewritten day: which version holds it, and up to which epoch.

A compaction's commit rows are appended as one file, and that is its commit point.
Before it, readers see the small files only; after it, the new files and the loads of later
epochs. So they see each row once at any moment, and a compaction that stops half-way changes nothing.
Only days that got rows since the last compaction are written again. Small files stay in place, for readers
that began earlier: :func:`replaced_files` lists what can be removed once those have ended.

Loads under other names (a retry, a daily backfill) are few and stay as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import local_date
from .storage import path_exists

EPOCH_DIGITS = 12
#: Bytes of a day's old files for each new one. The new files are smaller, as they repeat fewer footers.
BYTES_PER_FILE = 256 * 1024 * 1024
COMMIT_SCHEMA = "load_date DATE, version STRING, epoch STRING, files_before BIGINT, committed_at TIMESTAMP"


def _files(rows: DataFrame, day: Column | str) -> DataFrame:
    return rows.select(day, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))


class StreamFolder:
    """Rows of a folder partitioned by the column ``load``, read from compacted files where there are any."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, load: str):
        self.spark = spark
        self.path = path
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.load = load
        self.rows_path = f"{path}_compacted/rows"
        self.commits_path = f"{path}_compacted/commits"

    def commits(self) -> DataFrame:
        """The newest compaction of each day."""
        if not path_exists(self.spark, self.commits_path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        found = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        return found.groupBy("load_date").agg(F.max_by(F.struct("version", "epoch", "files_before"), "epoch").alias("last")).select("load_date", "last.*")

    def _upto(self, epoch: str) -> Column:
        return (F.length(self.load) == EPOCH_DIGITS) & (F.col(self.load) <= epoch)

    def _parts(self) -> tuple[DataFrame, DataFrame | None, str]:
        """Rows in small files that aren't compacted, compacted rows, and the last compacted epoch ('' if none)."""
        small = self.spark.createDataFrame([], self.schema)
        if path_exists(self.spark, self.path):
            small = self.spark.read.schema(self.schema).parquet(self.path)
        days = self.commits().collect() if path_exists(self.spark, self.commits_path) else []
        if not days:
            return small, None, ""
        epoch = max(day["epoch"] for day in days)
        places = T.StructType([*self.schema.fields, T.StructField("version", T.StringType()), T.StructField("load_date", T.DateType())])
        large = self.spark.read.schema(places).parquet(self.rows_path)
        # Both columns are folder names, so files of other versions aren't opened.
        newest = F.concat_ws("/", "version", F.col("load_date").cast("string")).isin([f"{day['version']}/{day['load_date']}" for day in days])
        return small.where(~self._upto(epoch)), large.where(newest), epoch

    def read(self) -> DataFrame:
        small, large, _ = self._parts()
        return small if large is None else small.unionByName(large.drop("version", "load_date"))

    def files(self, received: str) -> DataFrame:
        """The data files that readers open, per day of the time column ``received``."""
        small, large, _ = self._parts()
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], "load_date DATE, file STRING, bytes BIGINT")
        day = local_date(F.col(received)).alias("load_date")
        found = _files(small, day)
        if large is not None:
            found = found.unionByName(_files(large, "load_date"))
        return found.where("load_date IS NOT NULL").distinct()

    def replaced_files(self) -> DataFrame:
        """Small files whose rows are compacted, so that new readers don't open them."""
        _, large, epoch = self._parts()
        if large is None:
            return self.spark.createDataFrame([], "file STRING")
        return self.spark.read.schema(self.schema).parquet(self.path).where(self._upto(epoch)).select(F.col("_metadata.file_path").alias("file")).distinct()

    def compact(
        self,
        epoch: str,
        received: str,
        row_id: str,
        live: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        before_commit: Callable[[], None] = lambda: None,
    ) -> None:
        """Rewrite the days that got rows since the last compaction, up to ``epoch``, which must have ended.

        ``received`` gives a row's day; ``row_id`` spreads a large day over its files; ``live`` drops rows that
        no reader needs any more.
        """
        small, _, _ = self._parts()
        day = local_date(F.col(received)).alias("load_date")
        changed = small.where(self._upto(epoch)).select(day).distinct()
        sizes = self.files(received).groupBy("load_date").agg(F.count("file").alias("files_before"), F.sum("bytes").alias("bytes"))
        # A row per day, which also makes sure that the commit describes the files read here and not later ones.
        days = sizes.join(changed, "load_date", "left_semi").collect()
        if not days:
            return
        version = uuid.uuid4().hex
        plan = self.spark.createDataFrame(
            [(d["load_date"], d["files_before"], max(1, d["bytes"] // BYTES_PER_FILE)) for d in days], "load_date DATE, files_before BIGINT, parts BIGINT"
        )
        rows = live(self.read().where(self._upto(epoch))).withColumn("load_date", local_date(F.col(received)))
        rows = rows.join(plan.select("load_date", "parts"), "load_date").withColumn("part", F.pmod(F.xxhash64(received, row_id), "parts"))
        placed = rows.repartition("load_date", "part").select(*self.schema.names, F.lit(version).alias("version"), "load_date")
        placed.write.mode("append").partitionBy("version", "load_date").parquet(self.rows_path)
        before_commit()
        commit = plan.select("load_date", F.lit(version).alias("version"), F.lit(epoch).alias("epoch"), "files_before", F.current_timestamp().alias("committed_at"))
        commit.coalesce(1).write.mode("append").parquet(self.commits_path)
