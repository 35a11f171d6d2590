"""Further sales jobs: activity bit masks, row fingerprints and change detection, an SQL report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators.ordering import running_totals
from tallyline.tables import MONTH_COLUMNS

SALES_COLUMNS = ["product_id", "product_group_id", "year"] + MONTH_COLUMNS


def activity_mask(df: DataFrame, threshold: int = 50_000) -> DataFrame:
    """Bit m-1 set when month m is above the threshold; compare with the product's previous year.

    The previous year's mask is taken from a per-(product, year) reduction, so
    the window runs over at most one row per calendar year of a product and
    the rows are joined back instead of being windowed themselves.
    """
    bits = [F.when(F.col(c) > threshold, F.shiftleft(F.lit(1), m - 1)).otherwise(0)
            for m, c in enumerate(MONTH_COLUMNS, 1)]
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits).cast("int")
    rows = df.select("product_id", "year", mask.alias("mask"))
    per_year = rows.groupBy("product_id", "year").agg(F.count(F.lit(1)).alias("_n"), F.first("mask").alias("_m"))
    w = Window.partitionBy("product_id").orderBy("year")
    prev = per_year.select("product_id", "year",
                           F.lag(F.when(F.col("_n") == 1, F.col("_m"))).over(w).alias("prev_mask"))
    joined = rows.join(prev, ["product_id", "year"], "left")
    return joined.select(
        "product_id", "year", "mask", F.bit_count("mask").cast("int").alias("active_months"),
        F.col("prev_mask").cast("int").alias("prev_mask"),
        F.bit_count(F.col("mask").bitwiseAND(F.col("prev_mask"))).cast("int").alias("common_months"),
        F.bit_count(F.col("mask").bitwiseXOR(F.col("prev_mask"))).cast("int").alias("changed_months"))


def row_fingerprint(columns: list[str]) -> F.Column:
    """SHA-256 hex of the values joined by '|', null written as '\\N'."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in columns]
    return F.sha2(F.concat_ws("|", *parts), 256)


def unique_key_rows(df: DataFrame, keys=("product_id", "year")) -> DataFrame:
    """Distinct rows whose key occurs in exactly one distinct row (a clean snapshot)."""
    distinct = df.distinct()
    single = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).drop("_n")
    return distinct.join(single, list(keys), "left_semi")


def change_detect(old: DataFrame, new: DataFrame, keys=("product_id", "year"),
                  columns: list[str] = SALES_COLUMNS) -> DataFrame:
    """Inserted, deleted and updated keys between two snapshots, compared by fingerprint.

    Each side is reduced to (key, fingerprint) before one full outer join on
    the key, so only fingerprints travel through the shuffle.
    """
    o = old.select(*keys, row_fingerprint(columns).alias("old_fp"))
    n = new.select(*keys, row_fingerprint(columns).alias("new_fp"))
    j = o.join(n, list(keys), "full")
    change = (F.when(F.col("old_fp").isNull(), "insert").when(F.col("new_fp").isNull(), "delete")
              .when(F.col("old_fp") != F.col("new_fp"), "update"))
    return j.select(*keys, change.alias("change"), "old_fp", "new_fp").where(F.col("change").isNotNull())


GROUP_NAMES = [(g, f"G{g}") for g in range(1, 10)]

# Report per group name: products and BIGINT month total since 2000, against the group's target.
SQL_REPORT = """
WITH names AS (
  SELECT * FROM VALUES {names} AS names(product_group_id, group_name)
)
SELECT n.group_name,
       count(DISTINCT s.product_id) AS products,
       CAST(sum({lenient}) AS BIGINT) AS total,
       CAST(sum({lenient}) AS BIGINT) >= max(t.target) AS met
FROM {sales} s
JOIN names n ON s.product_group_id = n.product_group_id
JOIN {targets} t ON t.group_name = n.group_name
WHERE s.year >= {since}
GROUP BY n.group_name
"""


def sql_report(spark: SparkSession, sales_view: str, targets_view: str, since: int = 2000) -> DataFrame:
    """Run the group report in SQL over named views; group names are inline rows."""
    names = ", ".join(f"({g}, '{name}')" for g, name in GROUP_NAMES)
    lenient = ("CASE WHEN " + " OR ".join(f"s.{c} IS NOT NULL" for c in MONTH_COLUMNS) + " THEN "
               + " + ".join(f"COALESCE(CAST(s.{c} AS BIGINT), 0)" for c in MONTH_COLUMNS) + " END")
    return spark.sql(SQL_REPORT.format(names=names, lenient=lenient, sales=sales_view,
                                       targets=targets_view, since=int(since)))


def abc_classes(sales: DataFrame, a: int = 80, b: int = 95) -> DataFrame:
    """Products by falling total with their class: A up to ``a`` percent of all purchases, B up to ``b``, then C.

    A product's class follows from the share of the products before it, compared in whole numbers.
    Exact copies of a row count once; amounts outside 1..100000 are skipped.
    """
    usable = [F.when(F.col(c).between(1, 100_000), F.col(c).cast("bigint")) for c in MONTH_COLUMNS]
    row_total = sum((F.coalesce(c, F.lit(0)) for c in usable), F.lit(0).cast("bigint"))
    totals = sales.distinct().groupBy("product_id").agg(F.sum(row_total).alias("total")).where("product_id is not null and total > 0")
    ranked = running_totals(totals, [F.desc("total"), "product_id"], "total")
    everything = ranked.agg(F.sum("total").alias("everything"))  # one row
    before, whole = F.col("before") * 100, F.col("everything")
    return ranked.crossJoin(F.broadcast(everything)).select(
        "product_id", "position", "total", ((F.col("before") + F.col("total")) / whole).alias("cumulative_share"),
        F.when(before < whole * a, "A").when(before < whole * b, "B").otherwise("C").alias("class"))
