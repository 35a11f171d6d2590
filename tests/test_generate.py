"""Generated sales rows: exact count, distinct keys, one group per product, ranges, determinism."""

import pytest
from pyspark.sql import functions as F

from tallyline.operators.generate import DOCUMENTED_RANGES, SalesRanges, generate_sales
from tallyline.tables import MONTH_COLUMNS


def test_generated_rows_hold_the_invariants(spark):
    df = generate_sales(spark, 20_000, seed=7)
    assert df.count() == 20_000
    assert df.select("product_id", "year").distinct().count() == 20_000
    assert df.groupBy("product_id").agg(F.count_distinct("product_group_id").alias("g")).where("g > 1").count() == 0
    r = df.agg(F.min("product_id"), F.max("product_id"), F.min("year"), F.max("year"),
               F.min("product_group_id"), F.max("product_group_id"),
               F.min(F.least(*MONTH_COLUMNS)), F.max(F.greatest(*MONTH_COLUMNS))).first()
    assert r[0] >= 1 and r[1] <= 100_000 and r[2] >= 1900 and r[3] <= 2021
    assert 1 <= r[4] and r[5] <= 9 and r[6] >= 1 and r[7] <= 100_000


def test_full_key_space_and_overflow(spark):
    small = SalesRanges(products=(1, 50), years=(2000, 2003))
    df = generate_sales(spark, 200, ranges=small)
    assert df.select("product_id", "year").distinct().count() == 200
    with pytest.raises(ValueError):
        generate_sales(spark, 201, ranges=small)


def test_same_rows_at_any_partition_count(spark):
    a = generate_sales(spark, 5_000, seed=3, ranges=DOCUMENTED_RANGES, partitions=1)
    b = generate_sales(spark, 5_000, seed=3, ranges=DOCUMENTED_RANGES, partitions=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_generation_has_no_shuffle(spark):
    plan = generate_sales(spark, 1000)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
