"""Running Structured Streaming jobs to completion over the files available now.

Sinks are idempotent: each micro-batch is written under its own batch folder
with overwrite, so a batch replayed after a restart replaces its earlier
attempt instead of adding to it. Keyed results written in update mode are
read back as the latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def has_batches(spark: SparkSession, out_path: str) -> bool:
    """Whether any batch has been written; a storage fault is raised, not taken for an empty folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(out_path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of a folder with a declared schema, oldest first.

    A micro-batch takes all files that have arrived, or at most as many as
    ``files_per_batch`` or the session's spark.tallyline.stream.files.per.batch say.
    """
    files_per_batch = files_per_batch or spark.conf.get("spark.tallyline.stream.files.per.batch", None)
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def batch_writer(out_path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A foreachBatch function writing each batch (optionally transformed) to ``out_path/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch, batch_id) if transform else batch
        rows.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
    return write


def run_available(stream: DataFrame, checkpoint: str, out_path: str, mode: str = "update",
                  transform: Callable[[DataFrame, int], DataFrame] | None = None, name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop; resumable from ``checkpoint``."""
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(out_path, transform)).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name or ''} failed: {query.exception()}")


def read_batches(spark: SparkSession, out_path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every written batch, with its batch id."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())]))
    return reader.parquet(out_path)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row from the latest batch for each key (the final state of an update-mode result)."""
    values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
