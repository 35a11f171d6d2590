"""Yearly sales jobs on small hand-built tables (with nulls, repeats and out-of-range values),
and against their reference SQL on the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from row_tools import rows_of
from tallyline import tables
from tallyline.operators import sales as ops
from tallyline.operators import sales_extra
from tallyline.tables import MONTH_COLUMNS

SCHEMA = tables.YEAR_SALES


def row(pid, grp, year, *months):
    months = list(months) + [1] * (12 - len(months))
    return (pid, grp, year, *months)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [
        row(1, 4, 2019, 5, 6, 1),
        row(1, 4, 2019, 5, 6, 1),                 # exact repeat
        row(1, 3, 2020, 7, 7, 7),                 # same product, other group
        row(2, 9, 1993, None, 6, 1),              # null month
        row(3, 1, 2021, 2147483647, 1),           # INT maximum
        row(3, 1, 2022, 0, -5, 1),                # year and months out of range
        row(4, 0, 1900, 100000, 100000, 100000),  # group out of range
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_golden_case(spark):
    df = spark.createDataFrame([(1, 4, 2019, 5, 6, 1), (6, 9, 1993, 7, 6, 1), (5, 9, 2014, 6, 6, 1),
                                (1, 3, 1978, 58, 6, 1)], ["id", "pr_id", "year", "ms_1", "ms_2", "ms_3"])
    out = ops.year_totals(df)
    assert out.columns == ["id", "pr_id", "year", "year_purchases"]
    assert sorted(map(tuple, out.collect())) == sorted([(1, 4, 2019, 12), (6, 9, 1993, 14), (5, 9, 2014, 13),
                                                        (1, 3, 1978, 65)])


def test_year_totals_nulls_overflow_and_idempotence(odd):
    out = {(r.product_id, r.year): r.year_purchases for r in ops.year_totals(odd).collect()}
    assert out[(2, 1993)] is None
    assert out[(3, 2021)] == 2147483647 + 11
    assert ops.year_totals(odd).count() == odd.count()
    once = ops.year_totals(odd)
    assert rows_of(ops.year_totals(once).collect()) == rows_of(once.collect())
    lenient = {(r.product_id, r.year): r.year_purchases for r in ops.year_totals(odd, null_as_zero=True).collect()}
    assert lenient[(2, 1993)] == 6 + 1 + 9


def test_year_totals_rejects_narrow_tables(spark):
    with pytest.raises(ValueError):
        ops.year_totals(spark.createDataFrame([(1, 2, 3)], "a int, b int, c int"))


def test_year_totals_empty_keeps_schema(spark):
    out = ops.year_totals(spark.createDataFrame([], SCHEMA))
    assert out.count() == 0 and out.schema["year_purchases"].dataType.simpleString() == "bigint"


def test_year_totals_plan_has_no_shuffle_or_python(odd):
    plan = odd._jdf.queryExecution().executedPlan().toString()
    out_plan = ops.year_totals(odd)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in out_plan and "Python" not in out_plan and plan


def test_dedup_keys(odd):
    out = ops.dedup_keys(odd)
    assert out.count() == odd.select("product_id", "year").distinct().count()
    assert out.exceptAll(odd).count() == 0


def test_assign_group_majority_and_ties(spark):
    rows = [row(1, 2, 2000), row(1, 2, 2001), row(1, 5, 2002), row(2, 7, 2000), row(2, 3, 2001)]
    out = ops.assign_group(spark.createDataFrame(rows, SCHEMA))
    got = {(r.product_id, r.year): r.product_group_id for r in out.collect()}
    assert got == {(1, 2000): 2, (1, 2001): 2, (1, 2002): 2, (2, 2000): 3, (2, 2001): 3}


def test_validate_counts(odd):
    got = {r.rule: r.violations for r in ops.validate(odd).collect()}
    assert got == {"row_count": 7, "duplicate_key": 1, "null_value": 1, "mixed_group": 1, "out_of_range": 3}


def test_validate_empty_gives_five_zero_rows(spark):
    got = {r.rule: r.violations for r in ops.validate(spark.createDataFrame([], SCHEMA)).collect()}
    assert len(got) == 5 and set(got.values()) == {0}


def test_clean_load_reasons(odd):
    got = {(r.product_id, r.year): r.reason for r in ops.clean_load_reasons(odd).collect()}
    assert got[(2, 1993)] == "null_value"
    assert got[(3, 2022)] == "out_of_range" and got[(4, 1900)] == "out_of_range"
    assert got[(1, 2019)] == "mixed_group" and got[(3, 2021)] == "out_of_range"


def test_table_diff(spark, odd):
    assert ops.table_diff(odd, odd).count() == 0
    diff = ops.table_diff(odd, odd.limit(0)).collect()
    assert sum(r.copies for r in diff) == odd.count()
    with pytest.raises(ops.SchemaMismatchError):
        ops.table_diff(odd, odd.drop("year"))


def test_subtotals_levels(odd):
    out = ops.subtotals(odd).collect()
    grand = [r for r in out if r.level == 0]
    assert len(grand) == 1 and grand[0].row_count == 7


def test_grid_zero_fill(odd):
    out = ops.group_year_grid(odd)
    groups = odd.select("product_group_id").distinct().count()
    years = odd.select("year").distinct().count()
    assert out.count() == groups * years
    assert out.where(F.col("row_count") == 0).where(F.col("total") != 0).count() == 0


def test_total_bands(spark, odd):
    bands = spark.createDataFrame(ops.BANDS, "band string, low bigint, high bigint")
    got = {(r.product_id, r.year): r.band for r in ops.total_bands(odd, bands).collect()}
    assert got[(1, 2019)] == "tiny" and got[(2, 1993)] is None and got[(3, 2021)] is None


def test_best_worst_ties_to_earlier_month(spark):
    df = spark.createDataFrame([row(1, 1, 2000, 5, 9, 9, 1, 1)], SCHEMA)
    r = ops.best_worst_month(df).first()
    assert r.best_month == 2 and r.worst_month == 4


def test_month_arrays_and_changes(odd):
    r = ops.month_arrays(odd).where("product_id = 3 AND year = 2022").first()
    assert r.has_zero is True and r.max_position == 3 and r.q4 == [1, 1, 1]
    c = ops.month_changes(odd).where("product_id = 2").first()
    assert c.changes[0] is None and c.weighted is None and c.all_positive is None


def test_month_rows_keep_nulls(odd):
    out = ops.month_rows(odd)
    assert out.count() == 12 * odd.count()
    assert out.where(F.col("amount").isNull()).count() == 1


def test_period_sets(spark):
    rows = [row(1, 1, 1995), row(1, 1, 1996), row(1, 1, 2005), row(2, 2, 1991)]
    got = {(r.kind, r.product_id): r.copies for r in ops.period_sets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("both", 1): 1, ("more_in_first", 1): 1, ("first_only", 2): 1, ("more_in_first", 2): 1}


def test_rank_and_windows(spark):
    rows = [row(1, 1, 2000, 10), row(2, 1, 2000, 10), row(3, 1, 2000, 5), row(1, 1, 2002, 1), row(1, 1, 2003, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    ranks = {r.product_id: (r.rank, r.dense_rank, r.row_number) for r in ops.rank_in_year(df).where("year = 2000").collect()}
    assert ranks == {1: (1, 1, 1), 2: (1, 1, 2), 3: (3, 2, 3)}
    run = {r.year: (r.running_total, r.last3_rows, r.last3_years) for r in ops.running_totals(df).where("product_id = 1").collect()}
    assert run[2003] == (21 + 12 + 12, 21 + 12 + 12, 12 + 12)


def test_activity_mask(spark):
    df = spark.createDataFrame([row(1, 1, 2000, 60000, 1, 60000), row(1, 1, 2001, 60000, 60000)], SCHEMA)
    got = {r.year: r for r in sales_extra.activity_mask(df).collect()}
    assert got[2000].mask == 5 and got[2000].prev_mask is None
    assert got[2001].mask == 3 and got[2001].common_months == 1 and got[2001].changed_months == 2


def test_change_detect(spark, odd):
    old = sales_extra.unique_key_rows(odd)
    new = old.where("year != 2019").unionByName(old.where("year = 2020").withColumn("year", F.lit(2030)))
    got = {(r.product_id, r.year): r.change for r in sales_extra.change_detect(old, new).collect()}
    assert got == {(1, 2019): "delete", (1, 2030): "insert"}


@pytest.mark.parametrize("name, fn", [
    ("YEAR_TOTALS_SQL", ops.year_totals), ("VALIDATE_SQL", ops.validate),
    ("GROUP_YEAR_TOTALS_SQL", ops.group_year_totals), ("SUBTOTALS_SQL", ops.subtotals),
    ("GROUP_YEAR_GRID_SQL", ops.group_year_grid),
])
def test_against_reference_sql(spark, duck, data_dir, name, fn):
    df = tables.load(spark, os.path.join(data_dir, "sf0.01"), "year_sales")
    assert rows_of(fn(df).collect()) == rows_of(duck.execute(getattr(ops, name)).fetchall())


def test_month_columns_constant():
    assert MONTH_COLUMNS[0] == "amount_month_1" and len(MONTH_COLUMNS) == 12


def test_rank_in_year_equals_plain_window(spark, data_dir):
    from pyspark.sql import Window
    df = tables.load(spark, os.path.join(data_dir, "sf0.01"), "year_sales")
    t = ops.product_year_totals(df)
    w = Window.partitionBy("year").orderBy(F.col("total").desc_nulls_last())
    w2 = Window.partitionBy("year").orderBy(F.col("total").desc_nulls_last(), "product_id")
    plain = t.select("product_id", "year", "total", F.rank().over(w).cast("int").alias("rank"),
                     F.dense_rank().over(w).cast("int").alias("dense_rank"),
                     F.row_number().over(w2).cast("int").alias("row_number"))
    got = ops.rank_in_year(df)
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0


def test_total_bands_against_reference_sql(spark, duck, data_dir):
    df = tables.load(spark, os.path.join(data_dir, "sf0.01"), "year_sales")
    bands = spark.createDataFrame(ops.BANDS, "band string, low bigint, high bigint")
    assert rows_of(ops.total_bands(df, bands).collect()) == rows_of(duck.execute(ops.TOTAL_BANDS_SQL).fetchall())
