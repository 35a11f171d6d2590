"""Jobs over the wide yearly sales table (one row per product and year, twelve month cells).

Every function takes and returns DataFrames. Grouped results are built with
hash aggregation (partial then final), so a product that holds a large share
of the rows is combined map-side before it is shuffled; windows are only used
over per-product year lists, whose length is bounded by the calendar.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.sales import (
    any_null,
    cells_total_agg,
    lenient_total,
    null_cell_count,
    strict_total,
    zero_filled_total,
)
from tallyline.tables import MONTH_COLUMNS

_MONTHS_SUM_SQL = " + ".join(f"CAST({c} AS BIGINT)" for c in MONTH_COLUMNS)
_MONTHS_LENIENT_SQL = (
    "CASE WHEN " + " OR ".join(f"{c} IS NOT NULL" for c in MONTH_COLUMNS) + " THEN "
    + " + ".join(f"COALESCE(CAST({c} AS BIGINT), 0)" for c in MONTH_COLUMNS) + " END"
)


class SchemaMismatchError(ValueError):
    """Two tables that should be compared row by row do not share a schema."""


# --------------------------------------------------------------------------- yearly total

# Row-wise yearly total of the sales table: the three identifiers plus the BIGINT month sum.
YEAR_TOTALS_SQL = (
    "SELECT product_id, product_group_id, year, " + _MONTHS_SUM_SQL + " AS year_purchases FROM year_sales"
)


def year_totals(df: DataFrame, measures: list[str] | None = None, name: str = "year_purchases",
                null_as_zero: bool = False) -> DataFrame:
    """Add every measure of a row into one BIGINT column and drop the measures.

    By default the first three columns are identifiers and every later column
    is a measure, so the job works for any width and is idempotent on its own
    output. One null measure makes the total null unless ``null_as_zero``.
    """
    columns = df.columns
    if measures is None:
        if len(columns) <= 3:
            raise ValueError("a sales table needs three identifier columns and at least one measure")
        keys, measures = columns[:3], columns[3:]
    else:
        if not measures:
            raise ValueError("at least one measure column is required")
        keys = [c for c in columns if c not in set(measures)]
    total = zero_filled_total(measures) if null_as_zero else strict_total(measures)
    return df.select(*keys, total.alias(name))


# --------------------------------------------------------------------------- keys and groups

def dedup_keys(df: DataFrame, keys=("product_id", "year"), order_by: str | None = None) -> DataFrame:
    """Keep one whole row per key.

    With ``order_by`` the row with the smallest value of that column (the one
    that arrived first) survives; without it any row of the key survives. The
    row travels as one struct so its cells are never mixed between copies.
    """
    record = F.struct(*[F.col(c) for c in df.columns])
    pick = F.min_by(record, F.col(order_by)) if order_by else F.first(record)
    return df.groupBy(*keys).agg(pick.alias("_row")).select("_row.*")


def assign_group(df: DataFrame, product: str = "product_id", group: str = "product_group_id") -> DataFrame:
    """Give every row of a product the group most of its rows carry (ties to the smallest id)."""
    votes = df.where(F.col(group).isNotNull()).groupBy(product, group).agg(F.count(F.lit(1)).alias("_n"))
    chosen = (
        votes.groupBy(product)
        .agg(F.max(F.struct(F.col("_n"), (-F.col(group).cast("bigint")).alias("_neg"))).alias("_best"))
        .select(F.col(product).alias("_p"), (-F.col("_best._neg")).cast(df.schema[group].dataType).alias("_g"))
    )
    joined = df.join(chosen, df[product].eqNullSafe(chosen["_p"]), "left")
    return joined.select(*[
        F.coalesce(F.col("_g"), F.col(group)).alias(group) if c == group else F.col(c) for c in df.columns
    ])


# Rows per rule of the source schema that the sales table breaks (default ranges).
VALIDATE_SQL = f"""
WITH f AS (
  SELECT *,
    ({' OR '.join(f'{c} IS NULL' for c in ['product_id', 'product_group_id', 'year'] + MONTH_COLUMNS)}) AS has_null,
    ((product_group_id IS NOT NULL AND (product_group_id < 1 OR product_group_id > 9))
      OR (year IS NOT NULL AND (year < 1900 OR year > 2021))
      OR {' OR '.join(f'({c} IS NOT NULL AND ({c} < 1 OR {c} > 100000))' for c in MONTH_COLUMNS)}) AS oor
  FROM year_sales)
SELECT 'row_count' AS rule, CAST(count(*) AS BIGINT) AS violations FROM f
UNION ALL SELECT 'duplicate_key', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id, year FROM f)) AS BIGINT) FROM f
UNION ALL SELECT 'null_value', CAST(count(*) FILTER (WHERE has_null) AS BIGINT) FROM f
UNION ALL SELECT 'mixed_group', CAST(count(*) AS BIGINT) FROM (
  SELECT product_id FROM f GROUP BY product_id HAVING count(DISTINCT product_group_id) > 1)
UNION ALL SELECT 'out_of_range', CAST(count(*) FILTER (WHERE oor) AS BIGINT) FROM f
"""


def _out_of_range(group_range, year_range, month_range, group="product_group_id", year="year", months=MONTH_COLUMNS):
    def outside(c, bounds):
        lo, hi = bounds
        return F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))

    tests = [outside(group, group_range), outside(year, year_range)] + [outside(m, month_range) for m in months]
    return reduce(lambda a, b: a | b, tests)


def validate(df: DataFrame, group_range=(1, 9), year_range=(1900, 2021), month_range=(1, 100000)) -> DataFrame:
    """Count violations per rule; five rows always, the input is not changed.

    One scan and one aggregation per product give every rule: its rows,
    distinct years (repeated keys are the difference), distinct groups, and
    the rows with nulls or out-of-range values. The distinct counts are
    pre-aggregated on (product, year) and (product, group) before the
    shuffle, so a product with many rows is combined map-side.
    """
    all_cols = ["product_id", "product_group_id", "year"] + MONTH_COLUMNS
    per_product = df.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.struct("year")).alias("_keys"),
        F.count_distinct("product_group_id").alias("_groups"),
        F.count_if(any_null(all_cols)).alias("_nulls"),
        F.count_if(_out_of_range(group_range, year_range, month_range)).alias("_oor"))
    totals = per_product.agg(
        F.sum("_rows").alias("row_count"), F.sum(F.col("_rows") - F.col("_keys")).alias("duplicate_key"),
        F.sum("_nulls").alias("null_value"), F.count_if(F.col("_groups") > 1).alias("mixed_group"),
        F.sum("_oor").alias("out_of_range"))
    rules = ["row_count", "duplicate_key", "null_value", "mixed_group", "out_of_range"]
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r).cast("bigint"), F.lit(0).cast("bigint")).alias("violations"))
        for r in rules])))


def clean_load_reasons(df: DataFrame, group_range=(1, 9), year_range=(1900, 2021),
                       month_range=(1, 100000)) -> DataFrame:
    """Collapse exact repeats, then give each row the first rule it breaks (null when clean).

    Key and product checks are aggregates joined back, not windows, so a hot
    key or product is combined before the shuffle.
    """
    all_cols = ["product_id", "product_group_id", "year"] + MONTH_COLUMNS
    rows = df.select(*all_cols).distinct()
    key_counts = rows.groupBy("product_id", "year").agg(F.count(F.lit(1)).alias("_key_rows"))
    groups = (rows.where(F.col("product_group_id").isNotNull()).groupBy("product_id")
              .agg(F.count_distinct("product_group_id").alias("_groups")))
    joined = (rows.join(key_counts, ["product_id", "year"], "left").join(groups, ["product_id"], "left"))
    reason = (
        F.when(any_null(all_cols), "null_value")
        .when(_out_of_range(group_range, year_range, month_range), "out_of_range")
        .when(F.col("_key_rows") > 1, "duplicate_key")
        .when(F.coalesce(F.col("_groups"), F.lit(0)) > 1, "mixed_group")
    )
    return joined.select(*all_cols, reason.alias("reason"))


def table_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between two tables of the same schema.

    Both sides are tagged +1 / -1 and summed per distinct row in one
    aggregation; nulls group with nulls.
    """
    lt = [(f.name, f.dataType.simpleString()) for f in left.schema.fields]
    rt = [(f.name, f.dataType.simpleString()) for f in right.schema.fields]
    if lt != rt:
        raise SchemaMismatchError(f"schemas differ: {lt} vs {rt}")
    cols = left.columns
    tagged = left.withColumn("_d", F.lit(1)).unionByName(right.withColumn("_d", F.lit(-1)))
    diff = tagged.groupBy(*cols).agg(F.sum("_d").alias("_diff")).where(F.col("_diff") != 0)
    return diff.select(
        F.when(F.col("_diff") > 0, "left_only").otherwise("right_only").alias("side"),
        F.abs(F.col("_diff")).cast("bigint").alias("copies"), *cols)


# --------------------------------------------------------------------------- grouped totals

# Total purchases, products, rows and null cells per product group and year.
GROUP_YEAR_TOTALS_SQL = f"""
SELECT product_group_id, year, CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(sum({_MONTHS_LENIENT_SQL}) AS BIGINT) AS total_purchases,
       CAST(sum({' + '.join(f'CAST({c} IS NULL AS INT)' for c in MONTH_COLUMNS)}) AS BIGINT) AS null_cells
FROM year_sales GROUP BY product_group_id, year
"""


def group_year_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("product_group_id", "year").agg(
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("row_count"),
        cells_total_agg().alias("total_purchases"),
        F.sum(null_cell_count()).cast("bigint").alias("null_cells"),
    )


# Rollup of month cells by group and year, with group subtotals and a grand total.
SUBTOTALS_SQL = f"""
SELECT product_group_id, year,
       CAST(CASE GROUPING(product_group_id, year) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INT) AS level,
       CAST(sum({_MONTHS_LENIENT_SQL}) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS row_count
FROM year_sales GROUP BY ROLLUP (product_group_id, year)
"""


def subtotals(df: DataFrame) -> DataFrame:
    rolled = df.rollup("product_group_id", "year").agg(
        F.grouping_id().alias("_gid"), cells_total_agg().alias("total"), F.count(F.lit(1)).alias("row_count"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return rolled.select("product_group_id", "year", level.alias("level"), "total", "row_count")


# Full grid of groups by years with totals, zero where a group has no rows that year.
GROUP_YEAR_GRID_SQL = f"""
WITH t AS (SELECT product_group_id, year, sum({_MONTHS_LENIENT_SQL}) AS total, count(*) AS n
           FROM year_sales GROUP BY ALL),
     g AS (SELECT DISTINCT product_group_id FROM year_sales),
     y AS (SELECT DISTINCT year FROM year_sales)
SELECT g.product_group_id, y.year, CAST(coalesce(t.total, 0) AS BIGINT) AS total,
       CAST(coalesce(t.n, 0) AS BIGINT) AS row_count
FROM g CROSS JOIN y LEFT JOIN t ON t.product_group_id IS NOT DISTINCT FROM g.product_group_id
                               AND t.year IS NOT DISTINCT FROM y.year
"""


def group_year_grid(df: DataFrame) -> DataFrame:
    """Every (group, year) pair of the groups and years present, totals zero-filled.

    The output is the full product of the two key domains by definition. The
    totals are pre-aggregated so the raw table is never joined.
    """
    totals = df.groupBy("product_group_id", "year").agg(
        cells_total_agg().alias("total"), F.count(F.lit(1)).alias("row_count"))
    groups = totals.select(F.col("product_group_id").alias("_g")).distinct()
    years = totals.select(F.col("year").alias("_y")).distinct()
    grid = groups.crossJoin(years)
    cond = [F.col("_g").eqNullSafe(F.col("product_group_id")), F.col("_y").eqNullSafe(F.col("year"))]
    return grid.join(totals, cond, "left").select(
        F.col("_g").alias("product_group_id"), F.col("_y").alias("year"),
        F.coalesce(F.col("total"), F.lit(0).cast("bigint")).alias("total"),
        F.coalesce(F.col("row_count"), F.lit(0).cast("bigint")).alias("row_count"))


# --------------------------------------------------------------------------- per-row derived columns

BANDS = [("tiny", 0, 200000), ("small", 200000, 500000), ("medium", 500000, 800000), ("large", 800000, 1200001)]


# Each row's strict total placed in the band whose [low, high) holds it.
TOTAL_BANDS_SQL = f"""
WITH r AS (SELECT product_id, year, {_MONTHS_SUM_SQL} AS total FROM year_sales),
     b AS (SELECT * FROM (VALUES {", ".join(f"('{n}', {lo}, {hi})" for n, lo, hi in BANDS)}) AS b(band, low, high))
SELECT r.product_id, r.year, r.total, b.band FROM r LEFT JOIN b ON r.total >= b.low AND r.total < b.high
"""


def total_bands(df: DataFrame, bands: DataFrame) -> DataFrame:
    """Band each row's strict total by ``low <= total < high`` against a small band table.

    The band table is a fixed handful of rows, so it is broadcast and the
    range condition is evaluated beside the scan without a shuffle.
    """
    rows = df.select("product_id", "year", strict_total().alias("total"))
    b = F.broadcast(bands.select(F.col("band"), F.col("low").cast("bigint").alias("_lo"),
                                 F.col("high").cast("bigint").alias("_hi")))
    cond = (rows["total"] >= b["_lo"]) & (rows["total"] < b["_hi"])
    return rows.join(b, cond, "left").select("product_id", "year", "total", "band")


def best_worst_month(df: DataFrame, high: int = 900_000, mid: int = 300_000) -> DataFrame:
    total = strict_total()
    band = F.when(total.isNull(), None).when(total >= high, "high").when(total >= mid, "mid").otherwise("low")
    cells = F.filter(
        F.array(*[F.struct(F.col(c).alias("a"), F.lit(m).alias("m")) for m, c in enumerate(MONTH_COLUMNS, 1)]),
        lambda s: s["a"].isNotNull())
    best = F.array_max(F.transform(cells, lambda s: F.struct(s["a"].alias("a"), (-s["m"]).alias("nm"))))
    worst = F.array_min(cells)
    return df.select("product_id", "year", total.alias("total"), band.alias("band"),
                     (-best["nm"]).cast("int").alias("best_month"), worst["m"].cast("int").alias("worst_month"))


def month_arrays(df: DataFrame) -> DataFrame:
    months = F.array(*[F.col(c) for c in MONTH_COLUMNS])
    present = F.filter(months, lambda x: x.isNotNull())
    return df.select(
        "product_id", "year", months.alias("months"),
        F.slice(months, 10, 3).alias("q4"),
        F.sort_array(present, asc=False).alias("sorted_desc"),
        F.when(F.array_max(present).isNotNull(),
               F.array_position(months, F.array_max(present))).cast("int").alias("max_position"),
        F.exists(present, lambda x: x == 0).alias("has_zero"),
        F.size(F.array_distinct(present)).cast("int").alias("distinct_count"),
    )


def month_changes(df: DataFrame, above: int = 90_000) -> DataFrame:
    months = F.array(*[F.col(c) for c in MONTH_COLUMNS])
    changes = F.transform(F.slice(months, 2, 11),
                          lambda x, i: x.cast("bigint") - F.element_at(months, i + 1).cast("bigint"))
    weighted = reduce(lambda a, b: a + b, [F.col(c).cast("bigint") * m for m, c in enumerate(MONTH_COLUMNS, 1)])
    return df.select(
        "product_id", "year", changes.alias("changes"),
        F.exists(months, lambda x: x > above).alias("any_above"),
        F.forall(months, lambda x: x > 0).alias("all_positive"),
        weighted.alias("weighted"),
    )


def month_rows(df: DataFrame) -> DataFrame:
    """Twelve rows per input row, one per month; null cells are kept."""
    cells = F.array(*[F.struct(F.lit(m).alias("month"), F.col(c).alias("amount"))
                      for m, c in enumerate(MONTH_COLUMNS, 1)])
    return df.select("product_id", "product_group_id", "year", F.inline(cells))


def numeric_features(df: DataFrame) -> DataFrame:
    row_total = zero_filled_total()
    rows = df.select("product_id", "year", row_total.alias("_total"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("month"), F.col(c).alias("amount")) for m, c in enumerate(MONTH_COLUMNS, 1)])))
    angle = F.lit(2 * 3.141592653589793 / 12) * F.col("month")
    amount = F.col("amount")
    return rows.select(
        "product_id", "year", F.col("month").cast("int").alias("month"), amount.alias("amount"),
        F.when(amount >= 0, F.log1p(amount.cast("double"))).alias("log_amount"),
        F.round(amount.cast("bigint"), -3).cast("bigint").alias("rounded"),
        F.sin(angle).alias("month_sin"), F.cos(angle).alias("month_cos"),
        F.when(F.col("_total") != 0, amount.cast("double") / F.col("_total").cast("double")).alias("share"),
    )


def quarter_columns(df: DataFrame) -> DataFrame:
    q = [strict_total(MONTH_COLUMNS[i:i + 3]) for i in (0, 3, 6, 9)]
    return df.select(
        F.col("product_id").cast("bigint").alias("product"),
        F.col("product_group_id").cast("int").alias("grp"),
        F.col("year").cast("int").alias("year"),
        q[0].alias("q1"), q[1].alias("q2"), q[2].alias("q3"), q[3].alias("q4"),
        (q[0] + q[1]).alias("half1"), (q[2] + q[3]).alias("half2"),
    )


def feature_vectors(df: DataFrame, groups: int = 9, first_year: int = 1900, last_year: int = 2021,
                    month_scale: float = 100000.0) -> DataFrame:
    keep = (~any_null(MONTH_COLUMNS)) & F.col("product_group_id").between(1, groups) \
        & F.col("year").between(first_year, last_year)
    months = [F.col(c).cast("double") / month_scale for c in MONTH_COLUMNS]
    onehot = [F.when(F.col("product_group_id") == g, 1.0).otherwise(0.0) for g in range(1, groups + 1)]
    year = (F.col("year") - first_year).cast("double") / float(last_year - first_year)
    return df.where(keep).select("product_id", "year", F.array(*months, *onehot, year).alias("features"))


# --------------------------------------------------------------------------- product-year reductions

def product_year_totals(df: DataFrame) -> DataFrame:
    """One row per (product, year): the BIGINT sum of every month cell, nulls skipped."""
    return df.groupBy("product_id", "year").agg(cells_total_agg().alias("total"))


_PRODUCT_YEAR_TOTALS_SQL = f"SELECT product_id, year, CAST(sum({_MONTHS_LENIENT_SQL}) AS BIGINT) AS total FROM year_sales GROUP BY ALL"

# Rank, dense rank and row number of each product's yearly total within the year.
RANK_IN_YEAR_SQL = f"""
WITH t AS ({_PRODUCT_YEAR_TOTALS_SQL})
SELECT product_id, year, total,
  CAST(rank() OVER (PARTITION BY year ORDER BY total DESC NULLS LAST) AS INT) AS rank,
  CAST(dense_rank() OVER (PARTITION BY year ORDER BY total DESC NULLS LAST) AS INT) AS dense_rank,
  CAST(row_number() OVER (PARTITION BY year ORDER BY total DESC NULLS LAST, product_id) AS INT) AS row_number
FROM t
"""

# Previous and next recorded year of each product with their totals.
YEAR_NEIGHBOURS_SQL = f"""
WITH t AS ({_PRODUCT_YEAR_TOTALS_SQL})
SELECT product_id, year, total,
  lag(year) OVER w AS prev_year, lag(total) OVER w AS prev_total,
  lead(year) OVER w AS next_year, lead(total) OVER w AS next_total,
  total - lag(total) OVER w AS change
FROM t WINDOW w AS (PARTITION BY product_id ORDER BY year)
"""

# Running totals and three-row and three-year moving totals per product.
RUNNING_TOTALS_SQL = f"""
WITH t AS ({_PRODUCT_YEAR_TOTALS_SQL})
SELECT product_id, year, total,
  CAST(sum(total) OVER (PARTITION BY product_id ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total,
  CAST(sum(total) OVER (PARTITION BY product_id ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS last3_rows,
  CAST(sum(total) OVER (PARTITION BY product_id ORDER BY year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS last3_years
FROM t
"""

# Quarterly and half-year totals with renamed identifiers.
QUARTER_COLUMNS_SQL = (
    "SELECT product_id AS product, product_group_id AS grp, year, "
    + ", ".join(f"{' + '.join(f'CAST({c} AS BIGINT)' for c in MONTH_COLUMNS[i:i + 3])} AS q{i // 3 + 1}" for i in (0, 3, 6, 9))
    + ", " + " + ".join(f"CAST({c} AS BIGINT)" for c in MONTH_COLUMNS[0:6]) + " AS half1, "
    + " + ".join(f"CAST({c} AS BIGINT)" for c in MONTH_COLUMNS[6:12]) + " AS half2 FROM year_sales"
)

# Whether each product has any row in 2000..2009.
SOLD_IN_PERIOD_SQL = "SELECT product_id, bool_or(year BETWEEN 2000 AND 2009) AS sold_in_period FROM year_sales GROUP BY product_id"

# Each product's totals in 2000 and 2001, kept when present in either year.
YEAR_OVER_YEAR_SQL = f"""
WITH a AS (SELECT product_id, sum({_MONTHS_LENIENT_SQL}) AS t FROM year_sales WHERE year = 2000 GROUP BY product_id),
     b AS (SELECT product_id, sum({_MONTHS_LENIENT_SQL}) AS t FROM year_sales WHERE year = 2001 GROUP BY product_id)
SELECT coalesce(a.product_id, b.product_id) AS product_id, CAST(a.t AS BIGINT) AS total_y,
       CAST(b.t AS BIGINT) AS total_next, CAST(b.t - a.t AS BIGINT) AS change
FROM a FULL OUTER JOIN b ON a.product_id = b.product_id
"""


def rank_in_year(df: DataFrame) -> DataFrame:
    """Competition rank, dense rank and row number of each product's total within its year.

    Ranks are computed over the year's distinct totals, whose number is bounded
    by the range of possible totals rather than by the number of products; each
    product then takes the rank of its total, and ties are numbered by product
    id within their (year, total) group.
    """
    totals = product_year_totals(df)
    distinct = totals.groupBy("year", "total").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("year").orderBy(F.col("total").desc_nulls_last())
    ranked = distinct.select(
        F.col("year").alias("_y"), F.col("total").alias("_t"),
        (F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1).alias("_rank"),
        F.row_number().over(w).alias("_dense"))
    j = totals.join(ranked, (totals["year"] == ranked["_y"]) & totals["total"].eqNullSafe(ranked["_t"]))
    tie = F.row_number().over(Window.partitionBy("year", "total").orderBy("product_id"))
    return j.select("product_id", "year", "total", F.col("_rank").cast("int").alias("rank"),
                    F.col("_dense").cast("int").alias("dense_rank"),
                    (F.col("_rank") + tie - 1).cast("int").alias("row_number"))


def year_neighbours(df: DataFrame) -> DataFrame:
    totals = product_year_totals(df)
    w = Window.partitionBy("product_id").orderBy("year")
    return totals.select(
        "product_id", "year", "total",
        F.lag("year").over(w).alias("prev_year"), F.lag("total").over(w).alias("prev_total"),
        F.lead("year").over(w).alias("next_year"), F.lead("total").over(w).alias("next_total"),
    ).withColumn("change", F.col("total") - F.col("prev_total"))


def running_totals(df: DataFrame) -> DataFrame:
    totals = product_year_totals(df)
    w = Window.partitionBy("product_id").orderBy("year")
    return totals.select(
        "product_id", "year", "total",
        F.sum("total").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_total"),
        F.sum("total").over(w.rowsBetween(-2, Window.currentRow)).alias("last3_rows"),
        F.sum("total").over(w.rangeBetween(-2, Window.currentRow)).alias("last3_years"),
    )


def year_lists(df: DataFrame) -> DataFrame:
    """Each product's sorted years and the totals of its first and last year.

    Rows are first reduced to one per (product, year), so the per-product
    lists are bounded by the number of calendar years.
    """
    totals = product_year_totals(df)
    return totals.groupBy("product_id").agg(
        F.sort_array(F.collect_list("year")).alias("years"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("total", "year").alias("first_total"), F.max_by("total", "year").alias("last_total"))


def year_over_year(df: DataFrame, year: int = 2000) -> DataFrame:
    """Full outer match of each product's totals in ``year`` and ``year + 1``.

    Both sides are reduced to one row per product before the join, and both
    come out of their aggregation hash-partitioned on product_id, so the join
    adds no further shuffle of the table.
    """
    def side(y, name):
        return (df.where(F.col("year") == y).groupBy("product_id")
                .agg(cells_total_agg().alias(name)))

    a, b = side(year, "total_y"), side(year + 1, "total_next")
    return a.join(b, "product_id", "full").select(
        "product_id", "total_y", "total_next", (F.col("total_next") - F.col("total_y")).alias("change"))


def sold_in_period(df: DataFrame, first: int = 2000, last: int = 2009) -> DataFrame:
    return df.groupBy("product_id").agg(F.bool_or(F.col("year").between(first, last)).alias("sold_in_period"))


def period_sets(df: DataFrame, first=(1990, 1999), second=(2000, 2009)) -> DataFrame:
    """Set and multiset comparison of (product, group) pairs between two periods in one aggregation."""
    y = F.col("year")
    tagged = df.where(y.between(*first) | y.between(*second)).select(
        "product_id", "product_group_id",
        y.between(*first).cast("int").alias("_a"), y.between(*second).cast("int").alias("_b"))
    counts = tagged.groupBy("product_id", "product_group_id").agg(
        F.sum("_a").alias("a"), F.sum("_b").alias("b"))
    kinds = F.array(
        F.when((F.col("a") > 0) & (F.col("b") > 0), F.struct(F.lit("both").alias("kind"), F.lit(1).cast("bigint").alias("copies"))),
        F.when((F.col("a") > 0) & (F.col("b") == 0), F.struct(F.lit("first_only").alias("kind"), F.lit(1).cast("bigint").alias("copies"))),
        F.when(F.col("a") > F.col("b"), F.struct(F.lit("more_in_first").alias("kind"), (F.col("a") - F.col("b")).cast("bigint").alias("copies"))),
    )
    return (counts.select("product_id", "product_group_id", F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("k"))
            .select("k.kind", "product_id", "product_group_id", "k.copies"))


def stack_periods(first: DataFrame, second: DataFrame, columns: list[str]) -> DataFrame:
    """Union two tables by column name, keeping duplicates, in the given column order."""
    return first.unionByName(second).select(*columns)
