"""Jobs on buyers, visits and vectors against SQL, plain Python versions and the laws they keep. All small rows are made up."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from row_tools import rows_of
from tallyline import tables
from tallyline.operators import purchases, vectors

START = datetime(2026, 3, 2)


def views_of(spark, rows):
    """Views from (view_id, user_id, seconds, url, referrer, latency, seconds until received)."""
    return spark.createDataFrame(
        [(i, START + timedelta(seconds=t), START + timedelta(seconds=t + late), user, url, 200, None, None, latency, referrer, "agent")
         for i, user, t, url, referrer, latency, late in rows], tables.PAGE_VIEWS)


def random_views(n=400):
    rng = random.Random(4)
    return [(i, rng.choice([1, 1, 1, 2, 3]), rng.randrange(0, 200_000, 100), rng.choice(["/home", "/Product/7?x=/y", "/cart/", "//odd"]), None,
             float(rng.randrange(30)), 0) for i in range(n)]


@pytest.mark.parametrize("job, sources, sql", [
    (purchases.retention_cohorts, ["baskets"], purchases.RETENTION_SQL),
    (purchases.value_segments, ["baskets"], purchases.VALUE_SEGMENTS_SQL),
    (purchases.revenue_cube, ["orders", "customer", "nation", "region"], purchases.REVENUE_CUBE_SQL)])
def test_same_as_sql(spark, data_dir, duck, job, sources, sql):
    out = job(*[tables.load(spark, f"{data_dir}/sf0.01", t) for t in sources])
    found, expected = rows_of(out.collect()), rows_of(duck.execute(sql).fetchall())
    same = lambda x, y: math.isclose(x, y, rel_tol=1e-12, abs_tol=2e-6) if isinstance(x, float) and isinstance(y, float) else x == y
    assert len(found) == len(expected) and all(same(x, y) for a, b in zip(found, expected) for x, y in zip(a, b, strict=True))


def test_revisions_and_feed(spark):
    def row(i, amount, origin, group=1, year=2000):
        return (i, START + timedelta(seconds=i), 5, group, year, amount, *[1] * 11, origin)
    columns = ["arrival_id long", "loaded_at timestamp", "product_id long", "product_group_id int", "year int",
               *[f"{c} int" for c in tables.MONTH_COLUMNS], "origin string"]
    rows = [row(1, 7, ' Web,"A ""B"", C",9'), row(2, 7, "web"), row(3, None, "web,,4,more"), row(4, None, ""), row(5, 7, None), row(6, 7, "WEB", year=2001)]
    arrivals = spark.createDataFrame(rows, ", ".join(columns))
    history = purchases.revision_history(arrivals).orderBy("year", "version").collect()
    assert [(r.year, r.version, r.amount_month_1, r.is_current) for r in history] == [
        (2000, 1, 7, False), (2000, 2, None, False), (2000, 3, 7, True), (2001, 1, 7, True)]
    assert history[0].valid_to == history[1].valid_from and history[2].valid_to is None
    assert rows_of(purchases.feed_report(arrivals).collect()) == rows_of(
        [("web", 'A "B", C', 1, 1, 0, 1), ("web", None, 3, 1, 2, 1), (None, None, 2, 0, 2, 0)])


def test_popularity_ranking(spark):
    rng = random.Random(2)
    rated = {(u, m): (rng.choice([2.0, 4.0, 5.0]), rng.random() < 0.6) for u in range(12) for m in range(30) if rng.random() < 0.5}
    ratings = spark.createDataFrame([(u, m, r, datetime(2024 if old else 2025, 2, 1)) for (u, m), (r, old) in rated.items()], tables.RATINGS)
    count = {m: sum(old for (_, x), (_, old) in rated.items() if x == m) for m in range(30)}
    found = {r.user_id: r for r in purchases.popularity_ranking_score(ratings).collect()}
    for user in range(12):
        liked = {m for (u, m), (r, old) in rated.items() if u == user and not old and r >= 4}
        assert (user in found) == bool(liked)
        if liked:
            fresh = [m for m in sorted(count, key=lambda m: (-count[m], m)) if count[m] and not rated.get((user, m), (0, False))[1]][:10]
            places = [p for p, m in enumerate(fresh, 1) if m in liked]
            most = min(10, len(liked))
            assert found[user].hits == len(places) and found[user].relevant == len(liked)
            assert found[user].average_precision == pytest.approx(sum(i / p for i, p in enumerate(places, 1)) / most)
            assert found[user].ndcg_at_10 == pytest.approx(sum(1 / math.log2(p + 1) for p in places) / sum(1 / math.log2(p + 1) for p in range(1, most + 1)))


def test_silhouette(spark):
    rng = np.random.default_rng(1)
    x, label = np.round(rng.normal(size=(60, 4)), 2).astype("float32").astype(float), [*rng.integers(0, 3, 59).tolist(), 9]
    table = spark.createDataFrame([(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, label))] + [(99, None, 1), (98, [0.0] * 4, None)], tables.EMBEDDINGS)
    far = ((x[:, None] - x) ** 2).sum(2)
    same = np.array(label)[:, None] == np.array(label)
    values = []
    for i, k in enumerate(label):
        a = far[i][same[i]].sum() / max(1, same[i].sum() - 1)
        b = min(far[i][np.array(label) == other].mean() for other in set(label) - {k})
        values.append((b - a) / max(a, b) if same[i].sum() > 1 else 0.0)
    found = {r.label: r.silhouette for r in vectors.label_silhouette(table).collect()}
    assert found[None] == pytest.approx(np.mean(values))
    assert all(found[k] == pytest.approx(np.mean([v for v, l in zip(values, label) if l == k])) for k in set(label))
    with pytest.raises(ValueError):
        vectors.label_silhouette(spark.createDataFrame([(1, [1.0], 1), (2, [1.0, 2.0], 1)], tables.EMBEDDINGS))


def sales_of(spark, months):
    return spark.createDataFrame([(i // 2, 1, 2000 + i % 2, *m) for i, m in enumerate(months)], tables.YEAR_SALES)


def test_orthogonal_months(spark):
    rng = random.Random(3)
    months = [[rng.randrange(1, 100_000) for _ in range(12)] for _ in range(60)] + [[2**31 - 1] + [5] * 11, [None] + [1] * 11]
    rows, factor = vectors.orthogonal_months(sales_of(spark, months))
    q = np.array([r.q for r in rows.collect()])
    r = np.zeros((12, 12))
    for c in factor.collect():
        r[c.i - 1, c.j - 1] = c.value
    assert q.shape == (61, 12) and (np.diag(r) > 0).all() and np.abs(q.T @ q - np.eye(12)).max() < 1e-8
    assert sorted(np.rint(q @ r).astype(int).tolist()) == sorted(months[:-1])
    with pytest.raises(ValueError):
        vectors.orthogonal_months(sales_of(spark, [[m[0], 2 * m[0], *m[2:]] for m in months[:40]]))


def test_season_tree(spark):
    rng = random.Random(5)
    months = [[rng.randrange(1, 1000) for _ in range(12)] for _ in range(80)] + [[3] * 12, [3] * 12, [9] * 12, [9] * 12, [0] * 12]
    rows = vectors.season_tree(sales_of(spark, months)).collect()
    paths = {r.path for r in rows}
    assert len(rows) == 42 and len(paths) == 8 and not any(a != b and b.startswith(a) for a in paths for b in paths)
    assert len({r.path for r in rows if r.product_id in (40, 41)}) == 1
    assert all(sum(r.profile) == pytest.approx(1) for r in rows)


def test_first_purchase_survival(spark):
    rng = np.random.default_rng(8)
    end = datetime(2026, 1, 1)
    people, bought = [], [(0, 0, end, [])]
    for i in range(1, 3001):
        age, wait = int(rng.integers(20, 70)), int(rng.integers(1, 800))
        joined = end - timedelta(days=wait)
        people.append((i, "h", None, age, joined, None))
        first = math.exp(5 + 0.02 * age + 0.7 * math.log(rng.exponential()))
        bought += [(i, i, joined - timedelta(days=3), [])] + ([(i, i, joined + timedelta(days=first), [])] if first < wait else [])
    out = purchases.first_purchase_survival(spark.createDataFrame(people, tables.MEMBERS), spark.createDataFrame(bought, tables.BASKETS)).collect()
    assert sum(r.members for r in out) == 3000 and 0 < sum(r.buyers for r in out) < 3000
    assert all(r.median_days == pytest.approx(math.exp(5 + 0.02 * r.age) * math.log(2) ** 0.7, rel=0.15) for r in out)


def test_soft_segments(spark, data_dir):
    rows = purchases.soft_segments(tables.load(spark, f"{data_dir}/sf0.01", "orders")).toPandas()
    x, given = rows[["recency_days", "log_spend"]].to_numpy(), np.array(rows.membership.tolist())
    weight = given.mean(0)

    def density(share):
        mean = (share[:, None] * x).sum(0) / share.sum()
        c = (share[:, None, None] * ((x - mean)[:, :, None] * (x - mean)[:, None])).sum(0) / share.sum()
        return np.exp(-0.5 * np.einsum("ni,ij,nj->n", x - mean, np.linalg.inv(c), x - mean)) / (2 * np.pi * np.linalg.det(c) ** 0.5)

    mixed = np.array([w * density(given[:, k]) for k, w in enumerate(weight)]).T
    assert np.log(mixed.sum(1)).mean() > np.log(density(np.ones(len(x)))).mean()
    assert np.abs(mixed / mixed.sum(1, keepdims=True) - given).mean() <= 0.05
    assert (rows.segment == given.argmax(1)).all()
