"""Join helpers: as-of matching and key-wise co-grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def asof_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                right_id: str, bucket: str = "hour") -> DataFrame:
    """For each left row, the right row of the same key with the greatest time at or before the left
    time (ties to the larger id); both null when there is none.

    Work is split by (key, time bucket) so a busy key spreads over many
    tasks: matches inside the bucket come from a running ``last`` over the
    merged rows, and matches from earlier buckets from a per-key scan over
    one summary row per bucket. Identical left rows are matched once and
    re-expanded.
    """
    lcols = left.columns
    l = (left.groupBy(*lcols).agg(F.count(F.lit(1)).alias("_copies"))
         .withColumn("_b", F.date_trunc(bucket, F.col(left_time))))
    r = right.select(F.col(key), F.struct(F.col(right_time).alias("t"), F.col(right_id).alias("id")).alias("_m"),
                     F.date_trunc(bucket, F.col(right_time)).alias("_b"))
    rcols = [F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols if c != key]
    events = (
        l.select(key, "_b", F.col(left_time).alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_rid"),
                 F.lit(None).cast(r.schema["_m"].dataType).alias("_m"),
                 *[c for c in lcols if c != key], "_copies")
        .unionByName(
            r.select(key, "_b", F.col("_m.t").alias("_t"), F.lit(0).alias("_kind"), F.col("_m.id").cast("bigint").alias("_rid"),
                     "_m", *rcols, F.lit(None).cast("bigint").alias("_copies"))))
    w = (Window.partitionBy(key, "_b").orderBy("_t", "_kind", "_rid")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = events.withColumn("_in", F.last("_m", ignorenulls=True).over(w)).where(F.col("_kind") == 1)

    best = r.groupBy(key, "_b").agg(F.max("_m").alias("_best"))
    buckets = l.select(key, "_b").distinct().unionByName(best.select(key, "_b")).distinct()
    wk = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = (buckets.join(best, [key, "_b"], "left")
             .select(key, "_b", F.max("_best").over(wk).alias("_prior")))
    matched = inside.join(prior, [key, "_b"], "left").withColumn("_match", F.coalesce("_in", "_prior"))
    return (matched.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))))
            .select(*lcols, F.col("_match.id").alias(right_id), F.col("_match.t").alias(right_time)))


# Each user's sorted distinct urls and rated movies side by side, with row counts.
ACTIVITY_COGROUP_SQL = """
WITH v AS (SELECT user_id, list_sort(list_distinct(list(url))) AS urls, count(*) AS views
           FROM page_views WHERE user_id IS NOT NULL GROUP BY user_id),
     r AS (SELECT user_id, list_sort(list_distinct(list(movie_id))) AS movies, count(*) AS ratings
           FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(v.user_id, r.user_id) AS user_id, coalesce(v.urls, []) AS urls, coalesce(r.movies, []) AS movies,
       coalesce(v.views, 0) AS views, coalesce(r.ratings, 0) AS ratings
FROM v FULL OUTER JOIN r ON v.user_id = r.user_id
"""


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
                  left_list: str, right_list: str, left_count: str, right_count: str) -> DataFrame:
    """Per key: each side's sorted distinct values and row count, side by side; empty lists for a
    missing side. Each side is reduced to one row per key before the full outer join."""
    def side(df, value, lst, cnt):
        return (df.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.sort_array(F.collect_set(value)).alias(lst), F.count(F.lit(1)).alias(cnt)))

    a = side(left, left_value, left_list, left_count)
    b = side(right, right_value, right_list, right_count)
    j = a.join(b, key, "full")
    empty_a = F.array().cast(a.schema[left_list].dataType)
    empty_b = F.array().cast(b.schema[right_list].dataType)
    return j.select(key, F.coalesce(left_list, empty_a).alias(left_list), F.coalesce(right_list, empty_b).alias(right_list),
                    F.coalesce(left_count, F.lit(0).cast("bigint")).alias(left_count),
                    F.coalesce(right_count, F.lit(0).cast("bigint")).alias(right_count))
