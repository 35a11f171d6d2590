"""Brands bought by each market segment, from order tables that are stored alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.sources.files import save_bucketed

BRAND_SALES_SQL = """
WITH t AS (
  SELECT c_mktsegment AS segment, p_brand AS brand, l_orderkey, o_custkey, CAST(l_quantity AS DOUBLE) AS quantity,
         CAST(l_extendedprice AS DOUBLE) * (1 - CAST(l_discount AS DOUBLE)) AS revenue
  FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
  LEFT JOIN part ON l_partkey = p_partkey)
SELECT segment, brand, count(*) AS lines, count(DISTINCT l_orderkey) AS orders, count(DISTINCT o_custkey) AS customers,
       sum(quantity) AS quantity, round(sum(revenue), 6) AS revenue,
       sum(revenue) / sum(sum(revenue)) OVER (PARTITION BY segment) AS revenue_share
FROM t GROUP BY segment, brand
"""


def store_by_order(lines: DataFrame, orders: DataFrame, prefix: str, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Save lines and orders as tables bucketed and sorted alike by order key, one file a bucket; returns both read back."""
    lines = lines.select("l_orderkey", "l_partkey", *(F.col(c).cast("double").alias(c) for c in ("l_quantity", "l_extendedprice", "l_discount")))
    return (save_bucketed(lines.repartition(buckets, "l_orderkey"), f"{prefix}_lines", buckets, ["l_orderkey"], ["l_orderkey"]),
            save_bucketed(orders.select("o_orderkey", "o_custkey").repartition(buckets, "o_orderkey"), f"{prefix}_orders", buckets, ["o_orderkey"], ["o_orderkey"]))


def lines_with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line with its order's customer. Tables stored alike meet bucket by bucket: no row is moved."""
    return lines.join(orders.hint("merge"), lines["l_orderkey"] == orders["o_orderkey"], "left")


def segment_brand_sales(lines: DataFrame, orders: DataFrame, customers: DataFrame, parts: DataFrame) -> DataFrame:
    """Lines, orders, customers, quantity, revenue and share of revenue per market segment and brand.

    Revenue is rounded to millionths, so that it does not depend on the order in which lines are added.
    Every line counts; segment or brand is null where a row on the way is missing. Orders, customers and
    parts must have unique keys.
    """
    rows = lines_with_orders(lines, orders) \
        .join(customers.select(F.col("c_custkey").alias("o_custkey"), F.col("c_mktsegment").alias("segment")), "o_custkey", "left") \
        .join(parts.select(F.col("p_partkey").alias("l_partkey"), F.col("p_brand").alias("brand")), "l_partkey", "left")
    sales = rows.groupBy("segment", "brand").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("l_orderkey").alias("orders"), F.countDistinct("o_custkey").alias("customers"),
        F.sum("l_quantity").alias("quantity"), F.round(F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))), 6).alias("revenue"))
    return sales.withColumn("revenue_share", F.col("revenue") / F.sum("revenue").over(Window.partitionBy("segment")))
