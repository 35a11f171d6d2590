"""Generating yearly sales rows for loads and capacity tests.

Row i is mapped to a distinct (product, year) key by a keyed Feistel permutation
of the key grid: i is split into (i mod P, i div P) and the halves are mixed by
alternating modular additions of a hash of the other half. Every round can be
undone, so distinct rows get distinct keys with no shared state and no shuffle
(Black and Rogaway, "Ciphers with Arbitrary Finite Domains", CT-RSA 2002).
Each product's group is a hash of the product, so a product keeps one group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.tables import MONTH_COLUMNS


@dataclass(frozen=True)
class SalesRanges:
    """Value ranges of generated rows (inclusive)."""
    products: tuple[int, int] = (1, 100_000)
    groups: tuple[int, int] = (1, 9)
    years: tuple[int, int] = (1900, 2021)
    amounts: tuple[int, int] = (1, 100_000)


# The ranges stated in the application's description rather than its code.
DOCUMENTED_RANGES = SalesRanges(groups=(0, 9), years=(2015, 2018), amounts=(0, 100_000))


def _hash(seed: int, tag: str, value: Column) -> Column:
    """A reproducible 32-bit hash: the first eight hex digits of MD5 of 'seed:tag:value'."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), value.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def generate_sales(spark: SparkSession, rows: int, seed: int = 0, ranges: SalesRanges = SalesRanges(),
                   partitions: int | None = None) -> DataFrame:
    """Exactly ``rows`` sales rows with distinct (product_id, year) keys and uniform month amounts."""
    p_lo, p_hi = ranges.products
    y_lo, y_hi = ranges.years
    n_p, n_y = p_hi - p_lo + 1, y_hi - y_lo + 1
    if rows > n_p * n_y:
        raise ValueError(f"{rows} rows exceed the {n_p * n_y} distinct (product, year) keys of the ranges")
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(0, rows)
    p = F.pmod(F.col("id"), F.lit(n_p))
    y = F.floor(F.col("id") / n_p)
    for r in range(2):
        y = F.pmod(y + _hash(seed, f"y{r}", p), F.lit(n_y))
        p = F.pmod(p + _hash(seed, f"p{r}", y), F.lit(n_p))
    keyed = ids.select("id", (p + p_lo).cast("bigint").alias("product_id"), (y + y_lo).cast("int").alias("year"))
    g_lo, g_hi = ranges.groups
    a_lo, a_hi = ranges.amounts
    group = (F.pmod(_hash(seed, "group", F.col("product_id")), F.lit(g_hi - g_lo + 1)) + g_lo).cast("int")
    months = [(F.pmod(_hash(seed, f"m{m}", F.col("id")), F.lit(a_hi - a_lo + 1)) + a_lo).cast("int").alias(c)
              for m, c in enumerate(MONTH_COLUMNS, 1)]
    return keyed.select("product_id", group.alias("product_group_id"), "year", *months)
