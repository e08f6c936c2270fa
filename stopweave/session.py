"""Session settings the jobs rely on, and where jobs keep their durable output.

Jobs write their tables, archives, ledgers and streaming checkpoints under the
shared folder named by ``spark.checkpoint.dir``. On a cluster that setting must
point at storage every executor can reach; a machine-local temporary folder is
only used for local sessions that leave it unset (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_ROOTS: dict[int, str] = {}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the transforms depend on.

    * JSON objects with a repeated member keep the last value.
    * Adaptive execution re-plans joins and shuffles from runtime sizes: a small
      side is broadcast only once its measured size is under the threshold, and
      skewed shuffle partitions are split.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def build_session(app_name: str = "stopweave", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return prepare(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable job output.

    Read from ``spark.checkpoint.dir`` (or the folder given to
    ``setCheckpointDir``). When neither is set and the session is local, a
    fresh temporary folder becomes the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.conf.get(_CHECKPOINT_KEY, None)
        except Exception:
            root = None
    if not root:
        root = _LOCAL_ROOTS.get(id(sc)) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{_CHECKPOINT_KEY} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="stopweave-")
    sc.setCheckpointDir(root)
    _LOCAL_ROOTS[id(sc)] = root
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"
