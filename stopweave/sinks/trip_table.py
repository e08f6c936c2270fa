"""The ``trip`` table: append-only, atomic per load, safe to replay.

Layout under the table folder:

* ``rows/load_id=<id>/`` - parquet rows of one load (one backfill run or one
  stream micro-batch), each row tagged with its ``batch_id``;
* ``ledger/`` - one row per committed (batch_id, load_id), with the time of the commit;
* ``rows_compacted/`` - the rows of many micro-batches in few files, once compacted.

A load writes its rows first and then appends its ledger rows; the ledger
append is the commit point. Readers only see loads that appear in the ledger,
so a load that dies half-way is invisible, and a batch already in the ledger is
never loaded again. Stream micro-batches use their epoch as a deterministic
load ID and overwrite their own partition, so Spark's replay of an epoch after
a failure rewrites the same rows instead of adding copies. A load can also
replace what earlier loads wrote for its batches: readers then see only the
batch's newest rows, or none if the newer judgement rejected it.

The ledger holds one short row per batch; joins against it are planned by
adaptive execution (broadcast while it is small, sort-merge beyond).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .compaction import StreamFolder
from .storage import path_exists

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType(), False),
        T.StructField("load_id", T.StringType(), False),
        T.StructField("replaces", T.BooleanType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class TripTable:
    """Folder-backed trip table with a commit ledger."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.rows_path = f"{self.root}/rows"
        self.ledger_path = f"{self.root}/ledger"

    def ledger(self) -> DataFrame:
        if not path_exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def committed_batches(self) -> DataFrame:
        return self.ledger().select("batch_id").distinct()

    def current(self) -> DataFrame:
        """The loads (``batch_id, load_id``) that readers see: all of a batch, or those since it was last replaced."""
        since = F.max(F.when(F.col("replaces"), F.col("load_id"))).over(Window.partitionBy("batch_id"))
        loads = self.ledger().select("batch_id", "load_id", since.alias("since"))
        return loads.where(F.col("since").isNull() | (F.col("load_id") >= F.col("since"))).select("batch_id", "load_id").distinct()

    def stored_rows(self) -> StreamFolder:
        """Every row written, committed or not, with its ``batch_id`` and ``load_id``."""
        full = T.StructType([*self.schema.fields, T.StructField("batch_id", T.StringType()), T.StructField("load_id", T.StringType())])
        return StreamFolder(self.spark, self.rows_path, full, "load_id")

    def seen(self, rows: DataFrame) -> DataFrame:
        """Of stored rows, those that readers see."""
        return rows.join(self.current(), ["batch_id", "load_id"], "left_semi")

    def _committed_rows(self) -> DataFrame:
        return self.seen(self.stored_rows().read())

    def read(self) -> DataFrame:
        """Committed rows (without the bookkeeping columns)."""
        return self._committed_rows().select(*[f.name for f in self.schema.fields])

    def _write(self, rows: DataFrame, batch_id: Column, load_id: str, as_of: dt.date | None = None, replaced: DataFrame | None = None) -> None:
        cols = [f.name for f in self.schema.fields]
        staged = rows.select(*cols, batch_id.cast("string").alias("batch_id"), F.lit(load_id).alias("load_id"))
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_id")
            .parquet(self.rows_path)
        )
        part = f"{self.rows_path}/load_id={load_id}"
        if replaced is None and not path_exists(self.spark, part):
            return
        committed = self.spark.read.parquet(part) if replaced is None else replaced
        entries = committed.select(F.col("batch_id").cast("string")).distinct().select(
            "batch_id",
            F.lit(load_id).alias("load_id"),
            F.lit(replaced is not None).alias("replaces"),
            F.lit(as_of).cast("date").alias("as_of"),
            F.current_timestamp().alias("committed_at"),
        )
        entries.write.mode("append").parquet(self.ledger_path)

    def append_new_batches(self, rows: DataFrame, batch_col: str, as_of: dt.date | None = None) -> str:
        """Append rows of batches not yet committed, as one new load; returns its ID.

        ``as_of`` is kept in the ledger: the date up to which the load was given batches.
        """
        fresh = rows.join(self.committed_batches(), F.col(batch_col).cast("string") == F.col("batch_id"), "left_anti")
        return self.append(fresh, batch_col, as_of)

    def append(self, rows: DataFrame, batch_col: str, as_of: dt.date | None = None) -> str:
        """Append rows as one new load, also those of batches that have loads already; returns its ID."""
        load_id = uuid.uuid4().hex
        self._write(rows, F.col(batch_col), load_id, as_of)
        return load_id

    def write_load(self, rows: DataFrame, batch_col: str, load_id: str, batches: DataFrame) -> None:
        """Write one load under a caller-chosen ID, replacing an earlier attempt of it.

        The load decides for all ``batches`` (``batch_id``), also those without rows,
        and replaces what loads with smaller IDs wrote for them.
        """
        self._write(rows, F.col(batch_col), load_id, replaced=batches)

    def read_batches(self) -> DataFrame:
        """Committed rows with the ``batch_id`` and ``load_id`` that they came with."""
        return self._committed_rows()
