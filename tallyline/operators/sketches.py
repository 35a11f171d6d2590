"""Distinct counts over any range of days from one small stored sketch per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.files import write_partitioned

PRECISION = 13  # 2^13 registers: a standard error of about 1.2% in some 7 KB a day


def store_daily_users(events: DataFrame, path: str, precision: int = PRECISION) -> None:
    """Write each day's users (of ``ts`` and ``user_id``) as a sketch under ``path``, replacing only the days in ``events``.

    Events without a time or a user are left out. All of a day's events must be given together.
    """
    daily = events.where("ts is not null and user_id is not null").groupBy(F.to_date("ts").alias("day")).agg(
        F.hll_sketch_agg("user_id", F.lit(precision)).alias("users"))
    write_partitioned(daily, path, ["day"], mode="overwrite", replace_touched_only=True)


def rolling_users(spark: SparkSession, path: str, spans: dict[str, int]) -> DataFrame:
    """For each stored day the estimated users of the spans that end with it: day, then one column per span of days.

    Reads the sketches only. Days without a sketch add nothing to a span.
    """
    stored = spark.read.schema("users binary, day date").parquet(path).select("day", "users")
    # each day's sketch goes to the days whose spans hold it: a fixed number of small rows per day
    reach = F.sequence(F.lit(0), F.lit(max(spans.values()) - 1))
    served = stored.select("users", F.explode(reach).alias("ago"), "day").withColumn("day", F.date_add("day", F.col("ago")))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < days, F.col("users")))).alias(name) for name, days in spans.items()]
    return served.join(stored.select("day"), "day", "left_semi").groupBy("day").agg(*counts)
