"""Group forecasts, basket completion, theme axes and visit outcomes against plain versions."""

import datetime as dt
import math
import os
import random
from collections import Counter

import numpy as np

from tallyline import tables
from tallyline.operators import completion, forecasts, themes
from tallyline.operators.themes import theme_axes

START = dt.datetime(2026, 3, 2)


def test_group_forecast_beats_last_year_and_ignores_the_year_forecast(spark, data_dir, duck):
    sales = tables.load(spark, os.path.join(data_dir, "sf0.01"), "year_sales")
    found = {(r.product_group_id, r.month): r for r in forecasts.group_forecast(sales).collect()}
    months = " UNION ALL ".join(f"SELECT product_group_id AS g, year, {m} AS month, amount_month_{m} AS amount FROM (SELECT DISTINCT * FROM year_sales)"
                                for m in range(1, 13))
    true = {(g, y, m): int(a) for g, y, m, a in duck.execute(
        f"SELECT g, year, month, sum(amount) FROM ({months}) WHERE amount BETWEEN 1 AND 100000 GROUP BY ALL").fetchall()}
    assert sorted(found) == [(g, m) for g in range(1, 10) for m in range(1, 13)]
    assert all(r.actual == true.get((g, 2021, m), 0) for (g, m), r in found.items())
    missed = sum(abs(r.forecast - r.actual) for r in found.values())
    assert missed < sum(abs(true.get((g, 2020, m), 0) - r.actual) for (g, m), r in found.items())
    without = forecasts.group_forecast(sales.where("year < 2021")).collect()
    assert all(r.actual == 0 and math.isclose(r.forecast, found[r.product_group_id, r.month].forecast) for r in without)


def test_group_forecast_without_history(spark):
    rows = forecasts.group_forecast(spark.createDataFrame([], tables.YEAR_SALES)).collect()
    assert len(rows) == 108 and all((r.actual, r.forecast) == (0, 0.0) for r in rows)


def plain_suggestions(rest, learned, k=3, prior=100.0):
    n = Counter(i for s in learned for i in s)
    gain = lambda c: sum(math.log1p(sum(r in s and c in s for s in learned) * len(learned) / (prior * n[c])) for r in rest)
    return sorted((c for c in n if c not in rest), key=lambda c: (-round(gain(c) + math.log(n[c]), 9), c))[:k]


def test_basket_completion_equals_plain_version(spark):
    rng = random.Random(5)
    names = [f"item {i}" for i in range(25)]
    baskets = [(i, None, START, [rng.choice(names[:1 + rng.randrange(25)]) for _ in range(rng.randrange(7))]) for i in range(200)]
    baskets += [(200, None, START, None), (205, None, START, ["\t ITEM 1 ", "item 1", None, "never sold before"]), (210, None, START, ["item 2", "item 2"])]
    clean = {b: sorted({i.strip().lower() for i in items if i is not None}) for b, _, _, items in baskets if items is not None}
    learned = [s for b, s in clean.items() if b % 5]
    got = {(r.basket_id, r.item): (r.suggestions, r.hit) for r in completion.completion_test(spark.createDataFrame(baskets, tables.BASKETS)).collect()}
    assert set(got) == {(b, i) for b, s in clean.items() if b % 5 == 0 and len(s) >= 2 for i in s}
    for (b, item), (suggestions, hit) in got.items():
        assert suggestions == plain_suggestions([i for i in clean[b] if i != item], learned)
        assert hit == (item in suggestions)


def test_suggestions_do_not_depend_on_how_the_catalogue_is_divided(spark):
    rng = random.Random(6)
    learned = [sorted({f"item {int(rng.random() ** 2 * 15)}" for _ in range(4)}) for _ in range(60)]
    asked = [[f"item {i}", f"item {j}"] for i in range(6) for j in range(i + 1, 16)]
    frame = lambda rows, name: spark.createDataFrame([(r,) for r in rows], f"{name} array<string>")
    found = completion.suggest_items(frame(asked, "rest"), frame(learned, "items"), block=30, part=40).collect()
    assert len(found) == len(asked)
    assert all(r.suggestions == plain_suggestions(r.rest, learned) for r in found)


def test_basket_completion_without_past_baskets(spark):
    only = spark.createDataFrame([(5, None, START, ["a", "b"])], tables.BASKETS)
    assert [(r.suggestions, r.hit) for r in completion.completion_test(only).collect()] == [([], False)] * 2
    assert completion.completion_test(only.limit(0)).count() == 0


def made_up_posts(spark, texts):
    return spark.createDataFrame([(i, START, 1, t) for i, t in enumerate(texts)], tables.POSTS)


def test_theme_axes_equal_a_dense_decomposition(spark):
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(90)]
    texts = [" ".join(rng.choice(words[18 * (i % 5):18 * (i % 5) + 30 - 2 * (i % 5)], rng.integers(1, 12))) for i in range(150)]
    texts += [texts[0]] * 4 + ["", None, " W1\tw1 ", "all"]
    rows = [Counter(t.lower().split()) for t in texts if t is not None]
    ids = [i for i, t in enumerate(texts) if t is not None]
    vocabulary = sorted(set().union(*rows))
    spread = Counter(w for r in rows for w in r)
    x = np.array([[r[w] * math.log((len(rows) + 1) / (spread[w] + 1)) for w in vocabulary] for r in rows])
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    _, sizes, axes = np.linalg.svd(x, full_matrices=False)
    got = theme_axes(made_up_posts(spark, texts)).collect()
    assert len(got) == 5 * len(ids)
    for axis in range(1, 6):
        mine = {r.post_id: r.coordinate for r in got if r.axis == axis}
        at = np.array([mine[i] for i in ids])
        true = x @ axes[axis - 1]
        assert min(abs(at - true).max(), abs(at + true).max()) < 1e-5
        assert all(math.isclose(r.singular_value, sizes[axis - 1], rel_tol=1e-8) for r in got if r.axis == axis)
        assert len({mine[i] for i in (0, 150, 151, 152, 153)}) == 1


def test_theme_axes_in_many_parts(spark, monkeypatch):
    rng = np.random.default_rng(3)
    posts = made_up_posts(spark, [" ".join(f"w{w}" for w in rng.zipf(1.5, 12) % 60) for _ in range(120)])
    whole = {(r.post_id, r.axis): r for r in theme_axes(posts).collect()}
    monkeypatch.setattr(themes, "PART", 100)
    parted = theme_axes(posts).collect()
    assert len(parted) == len(whole) == 600
    for r in parted:
        assert math.isclose(r.singular_value, whole[r.post_id, r.axis].singular_value, rel_tol=1e-9)
        assert abs(abs(r.coordinate) - abs(whole[r.post_id, r.axis].coordinate)) < 1e-5


def test_theme_axes_of_few_words(spark):
    assert theme_axes(made_up_posts(spark, [None, "", "  "])).count() == 0
    assert theme_axes(made_up_posts(spark, ["same", "same"])).count() == 0  # a word in every post tells nothing
    two = theme_axes(made_up_posts(spark, ["a", "b b", "b", ""])).collect()
    assert sorted((r.post_id, r.axis, round(abs(r.coordinate), 9), round(r.singular_value, 9)) for r in two) == [
        (0, 1, 0.0, round(2 ** 0.5, 9)), (0, 2, 1.0, 1.0), (1, 1, 1.0, round(2 ** 0.5, 9)), (1, 2, 0.0, 1.0),
        (2, 1, 1.0, round(2 ** 0.5, 9)), (2, 2, 0.0, 1.0), (3, 1, 0.0, round(2 ** 0.5, 9)), (3, 2, 0.0, 1.0)]


def plain_visits(views):
    """(ids of the first three views, outcome) of each visit of three views or more."""
    first = {}
    for v in views:
        if v.view_id not in first or v.received_at < first[v.view_id].received_at:
            first[v.view_id] = v
    found, last = [], None
    for v in sorted((v for v in first.values() if v.user_id is not None), key=lambda v: (v.user_id, v.ts, v.view_id)):
        if last is None or last.user_id != v.user_id or v.ts - last.ts > dt.timedelta(minutes=30):
            found.append([])
        page = v.url.lower().split("?")[0].split("#")[0].rstrip("/")
        found[-1].append((v.view_id, {"/cart": 1, "/checkout": 2, "/checkout/done": 3}.get(page, 0)))
        last = v
    return {tuple(i for i, _ in visit[:3]): max(s for _, s in visit) for visit in found if len(visit) >= 3}
