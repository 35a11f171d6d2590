"""Exact order statistics per group without gathering a group's values in one place.

Values are first counted per (group, value), which combines repeats map-side;
a running count over the sorted distinct values then locates the wanted rank.
Only distinct values travel, and the window streams over them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Distinct values per group with their running count and the group's size; both windows share
    one partitioning, so the counts are shuffled once. Whole-table ranks use exact_rank_value."""
    if not groups:
        raise ValueError("use exact_rank_value for a whole-table order statistic")
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(Window.partitionBy(*groups)))


def lower_median(df: DataFrame, groups: list[str], value: str, name: str = "median") -> DataFrame:
    """The value at 1-based rank ceil(n / 2) of each group's non-null values (the lower middle)."""
    r = _ranked(df, groups, value)
    k = F.floor((F.col("_n") + 1) / 2)
    return r.where(F.col("_cum") >= k).groupBy(*groups).agg(F.min(value).alias(name))


def median(df: DataFrame, groups: list[str], value: str, name: str = "median", count_name: str | None = None) -> DataFrame:
    """The middle value, or the mean of the two middle values for an even count."""
    r = _ranked(df, groups, value)
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    out = r.groupBy(*groups).agg(
        F.min(F.when(F.col("_cum") >= k1, F.col(value))).alias("_v1"),
        F.min(F.when(F.col("_cum") >= k2, F.col(value))).alias("_v2"),
        F.first("_n").alias("_n"))
    cols = [*groups]
    if count_name:
        cols.append(F.col("_n").cast("bigint").alias(count_name))
    return out.select(*cols, ((F.col("_v1") + F.col("_v2")) / 2).alias(name))


def exact_rank_value(df: DataFrame, value: str, k: int, buckets: int = 4096, gather_limit: int = 200_000):
    """The k-th smallest non-null value (1-based) of a whole table, exactly, without a global sort.

    Each pass counts the remaining candidates in equal-width buckets (one small
    aggregation), keeps only the bucket holding rank k, and stops once the
    candidates' distinct values, with their counts, are few enough to read.
    """
    rows = df.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    below = 0
    for _ in range(64):
        stats = rows.agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"),
                         F.count_distinct("_v").alias("d")).first()
        if stats["n"] == 0 or k - below > stats["n"]:
            return None
        if stats["d"] <= gather_limit or stats["lo"] == stats["hi"]:
            counts = rows.groupBy("_v").agg(F.count(F.lit(1)).alias("c")).orderBy("_v").collect()
            seen = below
            for r in counts:
                seen += r["c"]
                if seen >= k:
                    return r["_v"]
            return None
        lo, hi = stats["lo"], stats["hi"]
        b = F.least(F.floor((F.col("_v") - F.lit(lo)) / F.lit(hi - lo) * buckets), F.lit(buckets - 1)).cast("int")
        counts = sorted((r["b"], r["c"]) for r in rows.groupBy(b.alias("b")).agg(F.count(F.lit(1)).alias("c")).collect())
        seen = below
        for idx, c in counts:
            if seen + c >= k:
                rows = rows.where(b == idx)
                below = seen
                break
            seen += c
    raise RuntimeError("exact rank selection did not narrow down")


def global_lower_median(df: DataFrame, value: str):
    """The lower median (rank ceil(n / 2)) of a column over the whole table."""
    n = df.where(F.col(value).isNotNull()).count()
    return exact_rank_value(df, value, (n + 1) // 2) if n else None
