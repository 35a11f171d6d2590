"""Neighbours, sketches, purchase rates, product classes, suggestions and stored tables against plain versions."""

import datetime as dt
import os
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from row_tools import rows_of

from tallyline import tables
from tallyline.operators import brands, purchases, sales_extra, sketches
from tallyline.operators.neighbours import nearest_neighbours


def test_neighbours_against_all_distances(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 1500)] + 0.3 * rng.normal(size=(1500, 16))
    x[:200] = x[0]  # a large group of equal vectors
    x[200:204] = x[200]
    rows = [(i * 3, v.tolist()) for i, v in enumerate(x)] + [(9999, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, k=10, trees=6, part_size=300).collect():
        found.setdefault(r.vec_id, {})[r.position] = (r.neighbour_id, r.distance)
    assert set(found) == {i for i, v in rows if v is not None}
    near = []
    for i, v in enumerate(x):
        true = np.sort(np.delete(np.sqrt(((x - v) ** 2).sum(axis=1)), i))[:10]
        mine = [found[i * 3][p + 1] for p in range(10)]
        assert len({n for n, _ in mine}) == 10 and i * 3 not in {n for n, _ in mine}
        assert all(abs(d - np.sqrt(((x[n // 3] - v) ** 2).sum())) < 1e-9 for n, d in mine)
        assert [d for _, d in mine] == sorted(d for _, d in mine)
        equal = int((true == 0).sum())
        assert all(d == 0 for _, d in mine[:equal])
        near += [d <= 1.05 * t for (_, d), t in zip(mine, true)]
    assert np.mean(near) >= 0.9


def test_neighbours_of_few_or_unusable_vectors(spark):
    one = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<double>")
    assert nearest_neighbours(one).count() == 0 and nearest_neighbours(one.limit(0)).count() == 0
    two = one.union(spark.createDataFrame([(2, [3.0])], one.schema))
    assert rows_of(nearest_neighbours(two).collect()) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]
    for bad in ([1.0, 2.0], [None], [float("nan")]):
        with pytest.raises(ValueError):
            nearest_neighbours(one.union(spark.createDataFrame([(2, bad)], one.schema)))


def test_users_of_any_span_from_daily_sketches(spark, tmp_path):
    rng, start = random.Random(6), dt.datetime(2026, 1, 1)
    events = [(start + dt.timedelta(days=d, hours=rng.randrange(24)), rng.randrange(3000)) for d in (*range(40), 60) for _ in range(400)]
    events += events[:500] + [(None, 1), (start, None)]
    frame = spark.createDataFrame(events, "ts timestamp, user_id long")
    early = F.col("ts") < F.lit("2026-01-20").cast("timestamp")
    path = str(tmp_path / "users")
    sketches.store_daily_users(frame.where(early), path)
    files = {f for f in os.listdir(path) if f.startswith("day=")}
    stamps = {f: os.stat(os.path.join(path, f)).st_mtime_ns for f in files}
    sketches.store_daily_users(frame.where(~early), path)  # later days leave the stored ones alone
    assert stamps == {f: os.stat(os.path.join(path, f)).st_mtime_ns for f in files}
    got = {r.day: (r.daily, r.weekly) for r in sketches.rolling_users(spark, path, {"daily": 1, "weekly": 7}).collect()}
    seen = {}
    for ts, user in events:
        if ts and user is not None:
            seen.setdefault(ts.date(), set()).add(user)
    assert set(got) == set(seen)
    for day, counts in got.items():
        for n, span in zip(counts, (1, 7)):
            true = len(set().union(*(seen.get(day - dt.timedelta(days=k), set()) for k in range(span))))
            assert abs(n - true) <= 0.05 * true


def test_purchase_rates_match_newton_steps(spark):
    """Made-up members; the plain fit takes Newton steps on the same likelihood."""
    rng, end = np.random.default_rng(2), dt.datetime(2026, 1, 1)
    people, bought, follows, x, y, years = [], [], [(1, 1, 1.0, end)], [], [], []
    for m in range(1, 301):
        age, letter, fans = int(rng.integers(13, 90)), bool(rng.integers(2)), int(rng.integers(0, 6))
        joined = end - dt.timedelta(days=int(rng.integers(30, 1500)))
        span = (end - joined) / dt.timedelta(days=365.25)
        n = int(rng.poisson(span * np.exp(0.2 + 0.01 * age + 0.3 * letter)))
        people.append((m, "h", "n", age, joined, '{"newsletter": %s}' % str(letter).lower()))
        bought += [(len(bought) + k, m, joined + (end - joined) * (k + 1) / (n + 2), ["a"]) for k in range(n)]
        follows += [(1000 + f, m, 1.0, end) for f in range(fans)] * 2
        x.append([1, age, letter, np.log1p(fans)]), y.append(n), years.append(span)
    bought += [(-1, None, end, ["a"]), (-2, 1, end - dt.timedelta(days=9000), ["a"])]
    people += [(901, "h", "n", 30, end, '{"newsletter": true}'), (902, "h", "n", 200, people[0][4], '{"newsletter": true}'),
               (903, "h", "n", 30, people[0][4], '{"newsletter": tr'), (904, "h", "n", 30, people[0][4], '{"newsletter": "true"}')]
    x, y, years, b = np.array(x, float), np.array(y), np.array(years), np.zeros(4)
    for _ in range(50):
        mean = years * np.exp(x @ b)
        b += np.linalg.solve(x.T @ (x * mean[:, None]), x.T @ (y - mean))
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * (years * np.exp(x @ b))[:, None]))))
    got = purchases.frequency_drivers(spark.createDataFrame(people, tables.MEMBERS), spark.createDataFrame(bought, tables.BASKETS),
                                      spark.createDataFrame(follows, tables.FOLLOWS)).collect()
    assert [r.term for r in got] == ["intercept", "age", "newsletter", "followers"]
    assert np.allclose([r.coefficient for r in got], b, atol=1e-6) and np.allclose([r.std_error for r in got], errors, rtol=1e-4)


def test_abc_classes_at_exact_limits(spark):
    """Shares of exactly 80 and 95 percent, ties, copies and unusable amounts."""
    totals = {1: 50, 2: 30, 3: 10, 4: 5, 5: 3, 6: 1, 7: 1}
    rows = [(p, 1, 2000, n, *[None] * 10, 0) for p, n in totals.items()] + [(8, 1, 2000, *[None] * 12), (9, 1, 2000, 100_001, *[-1] * 11)]
    got = sales_extra.abc_classes(spark.createDataFrame(rows + rows[:2], tables.YEAR_SALES)).orderBy("position").collect()
    assert [(r["product_id"], r["position"], r["total"], r["class"]) for r in got] == \
        [(p, k + 1, n, c) for k, ((p, n), c) in enumerate(zip(totals.items(), "AABBCCC"))]
    before = 0
    for r in got:
        before += r["total"]
        assert r["cumulative_share"] == float(Fraction(before, 100))


def test_brand_sales_from_tables_stored_alike(spark, data_dir, duck):
    folder = os.path.join(data_dir, "sf0.01")
    lines, orders, customers, parts = (tables.load(spark, folder, t) for t in ("lineitem", "orders", "customer", "part"))
    stored = brands.store_by_order(lines, orders.where("o_orderkey % 7 != 0"), "test_brand_sales", buckets=4)
    plan = brands.lines_with_orders(*stored)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    got = brands.segment_brand_sales(*stored, customers, parts)
    want = duck.execute(brands.BRAND_SALES_SQL.replace("JOIN orders", "JOIN (FROM orders WHERE o_orderkey % 7 != 0)")).fetchall()
    digits = lambda rows: sorted((tuple(f"{v:.9e}" if isinstance(v, float) else v for v in r) for r in rows), key=repr)
    assert digits(got.collect()) == digits(want)


def test_each_bucket_of_stored_lines_is_one_file(spark):
    lines = spark.range(0, 400, numPartitions=8).selectExpr(
        "id div 2 as l_orderkey", "id as l_partkey", "1.0 as l_quantity", "2.0 as l_extendedprice", "0.0 as l_discount")
    orders = spark.range(0, 200, numPartitions=8).selectExpr("id as o_orderkey", "id as o_custkey")
    stored = brands.store_by_order(lines, orders, "test_bucket_files", buckets=4)
    assert [len(t.inputFiles()) for t in stored] == [4, 4]
