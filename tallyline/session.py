"""Session helpers: building a session, checkpoint folders and scratch folders.

Jobs are handed a session by their caller, so nothing here assumes our own
defaults are in force. Settings that change results (the session time zone)
are pinned by the job itself; storage locations come from the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session properties this library reads.
SCRATCH_DIR_KEY = "spark.tallyline.scratch.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "tallyline", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: every date part in this library is a UTC date part."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster must name one; only a local session without the setting gets a
    fresh private folder, as in tests.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tallyline-ckpt-")
        spark.conf.set(CHECKPOINT_DIR_KEY, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for one job's written files (created by the writer).

    Taken under ``spark.tallyline.scratch.dir`` when set, else beside the
    checkpoint folder, so that on a cluster it lies in shared storage.
    """
    root = spark.conf.get(SCRATCH_DIR_KEY, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/tallyline-scratch"
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


class Stages:
    """Written intermediate tables of one job, in the session's shared folder.

    A written table cuts the plan's lineage, survives the loss of any executor
    and is read again without recomputing what made it. ``drop`` removes only
    tables that this object wrote.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_dir(spark, purpose)
        self._paths: dict[int, str] = {}
        self._count = 0

    def write(self, df: DataFrame) -> DataFrame:
        """Write a table once and return it as read back."""
        self._count += 1
        path = f"{self.root}/{self._count:04d}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = path
        table._stage_owner = self  # keeps id(table) valid while the table is in use
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove written tables that nothing will read any more."""
        jvm = self.spark._jvm
        for table in tables:
            path = self._paths.pop(id(table), None)
            if path:
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
