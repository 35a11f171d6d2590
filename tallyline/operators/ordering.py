"""Sorting, consecutive row numbers and pairing rows with their predecessor.

Consecutive numbering over a whole table follows the classic index-by-offset
method: sort once with range partitioning, cut the lineage with a checkpoint
(so every later pass sees the same partitions in the same order), count each
partition, and add each partition's offset to the row's position inside it.
The driver only sees one small row per partition, and everything stays in the
JVM; no step gathers the table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.session import checkpoint_dir

_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_rows(df: DataFrame, order_cols, name: str = "row_no", start: int = 1,
                previous_of: str | None = None, previous_name: str | None = None) -> DataFrame:
    """Add consecutive numbers in the given order; optionally the previous row's value of a column.

    The order must be total (ties only between identical rows) for the
    numbering to be reproducible.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    with_id = df.orderBy(*order_cols).checkpoint(eager=True).withColumn("_mid", F.monotonically_increasing_id()) \
        .withColumn("_part", F.shiftright("_mid", _SHIFT))
    last = F.max_by(previous_of, "_mid") if previous_of else F.lit(None).cast("string")
    parts = with_id.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), last.alias("last")).collect()
    offsets, running, carried = [], start, None
    for r in sorted(parts, key=lambda r: r["_part"]):
        offsets.append((r["_part"], running, carried))
        running, carried = running + r["n"], r["last"]
    kind = df.schema[previous_of].dataType if previous_of else T.StringType()
    table = spark.createDataFrame(offsets, T.StructType([
        T.StructField("_part", T.LongType()), T.StructField("_offset", T.LongType()), T.StructField("_carried", kind)]))
    position = F.col("_mid") - F.shiftleft("_part", _SHIFT)
    out = with_id.join(F.broadcast(table), "_part").withColumn(name, (F.col("_offset") + position).cast("bigint"))
    if previous_of:
        lag = F.lag(previous_of).over(Window.partitionBy("_part").orderBy("_mid"))
        out = out.withColumn(previous_name or f"prev_{previous_of}", F.when(position == 0, F.col("_carried")).otherwise(lag))
    return out.drop("_mid", "_part", "_offset", "_carried")


def running_totals(df: DataFrame, order_cols, value: str, before: str = "before", name: str = "position") -> DataFrame:
    """Number rows from 1 in the given total order, and add the sum of ``value`` over all rows before each."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    rows = df.orderBy(*order_cols).checkpoint(eager=True).withColumn("_mid", F.monotonically_increasing_id()) \
        .withColumn("_part", F.shiftright("_mid", _SHIFT))
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = parts.select("_part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_n", "_sum")))
    within = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(F.broadcast(offsets), "_part") \
        .withColumn(before, F.col("_sum_before") + F.coalesce(F.sum(value).over(within), F.lit(0))) \
        .withColumn(name, F.col("_n_before") + F.col("_mid") - F.shiftleft("_part", _SHIFT) + 1) \
        .drop("_mid", "_part", "_n_before", "_sum_before")
