"""Session settings and the shared working folder.

Jobs that write intermediate or published tables put them under the
folder the cluster names in ``spark.checkpoint.dir``, which must be a
shared file system (HDFS, S3, ...) so lost executors can be replaced
without losing data.  The setting is read from the session, never
invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SCAN_CONF = "spark.sql.files.maxPartitionBytes"
#: Most bytes of files that one scan task takes.  Deduplication sorts a task's rows before
#: they are shuffled, and in memory they take over ten times as much as in their files.
SCAN_BYTES = 32 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on.

    Trip times are zone-less and message times are UTC instants, so the
    session time zone must be UTC for epoch conversions and hour windows
    to mean the same everywhere.  Adaptive execution re-plans joins and
    shuffles from runtime statistics and splits skewed partitions (one
    pickup zone holds about a tenth of all trips).  Scan tasks stay small
    enough to sort their rows in memory; a smaller setting is kept.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    to_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if to_bytes(spark.conf.get(SCAN_CONF)) > SCAN_BYTES:
        spark.conf.set(SCAN_CONF, str(SCAN_BYTES))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the directory set with ``SparkContext.setCheckpointDir``.
    Raises when neither is set: a job must not guess a machine-local path.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_CONF, None)
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root.

    Each call returns a new path, so concurrent or repeated runs never
    overwrite each other's files.
    """
    return f"{checkpoint_root(spark)}/ridelake/{job}/{uuid.uuid4().hex}"
