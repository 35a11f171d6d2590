"""Clickstream jobs checked against brute-force pandas versions on the sf0.01 tables, small
hand-built rows, and their reference SQL."""

import math
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from row_tools import rows_of
from tallyline import tables
from tallyline.operators import joins, ordering
from tallyline.operators import views as ops


@pytest.fixture(scope="module")
def views(spark, data_dir):
    return tables.load(spark, os.path.join(data_dir, "sf0.01"), "page_views")


@pytest.fixture(scope="module")
def views_pd(data_dir):
    df = pd.read_parquet(os.path.join(data_dir, "sf0.01", "page_views.parquet"))
    for c in ("ts", "received_at"):
        df[c] = pd.to_datetime(df[c], utc=True).dt.tz_localize(None)
    return df


@pytest.mark.parametrize("name, fn", [
    ("TRAFFIC_STATS_SQL", ops.traffic_stats), ("ZIP_DISTINCT_SQL", ops.zip_distinct),
    ("STATUS_PIVOT_SQL", ops.status_pivot), ("CALENDAR_PARTS_SQL", ops.calendar_parts),
    ("MEDIAN_LATENCY_SQL", ops.median_latency), ("DAILY_REPORT_SQL", ops.daily_report),
])
def test_against_reference_sql(duck, views, name, fn):
    assert rows_of(fn(views).collect()) == rows_of(duck.execute(getattr(ops, name)).fetchall())


def test_index_encoding_is_sparse(spark):
    urls = spark.createDataFrame([("b",), ("a",), ("b",), ("c",)], "url string")
    assert [tuple(r) for r in ops.index_encoding(urls).orderBy("index").collect()] == [
        ("b", 2, 0, (2, [0], [1.0])), ("a", 1, 1, (2, [1], [1.0])), ("c", 1, 2, (2, [], []))]


def test_query_params(spark):
    # made-up urls covering empty pieces, missing '=' and repeated names
    df = spark.createDataFrame([(1, "/a?x=1&&y&x=2=3"), (2, "/b"), (3, "/c?")], "view_id long, url string")
    got = [(r.view_id, r.position, r.name, r.value) for r in ops.query_params(df).orderBy("view_id", "position").collect()]
    assert got == [(1, 1, "x", "1"), (1, 3, "y", None), (1, 4, "x", "2=3")]


def test_first_copy_per_view(views, views_pd):
    out = ops.first_copy_per_view(views)
    assert out.count() == views_pd.view_id.nunique()
    firsts = views_pd.groupby("view_id").received_at.min()
    got = out.select("view_id", "received_at").toPandas().set_index("view_id").received_at
    assert (got.sort_index() == firsts.sort_index()).all()


def test_number_rows_consecutive(spark, views):
    rows = views.select("view_id", "received_at", "ts")
    out = ordering.number_rows(rows, ["received_at", "view_id", "ts"], previous_of="view_id",
                               previous_name="prev").toPandas().sort_values("row_no")
    assert list(out.row_no) == list(range(1, len(out) + 1))
    ordered = out.sort_values(["received_at", "view_id", "ts"], kind="stable")
    assert list(ordered.view_id) == list(out.view_id)
    assert pd.isna(out.prev.iloc[0]) and list(out.prev.iloc[1:].astype("int64")) == list(out.view_id.iloc[:-1])


def test_asof_against_brute_force(spark, data_dir, views, views_pd):
    posts_pd = pd.read_parquet(os.path.join(data_dir, "sf0.01", "posts.parquet"))
    posts_pd["posted_at"] = pd.to_datetime(posts_pd.posted_at, utc=True).dt.tz_localize(None)
    posts = tables.load(spark, os.path.join(data_dir, "sf0.01"), "posts").where(F.col("author_id").isNotNull()) \
        .select(F.col("author_id").alias("user_id"), "post_id", "posted_at")
    v = views.where(F.col("user_id").isNotNull()).select("view_id", "user_id", "ts")
    got = joins.asof_latest(v, posts, "user_id", "ts", "posted_at", "post_id").toPandas()
    by_user = defaultdict(list)
    for p in posts_pd.dropna(subset=["author_id"]).itertuples():
        by_user[int(p.author_id)].append((p.posted_at, p.post_id))
    expect = []
    for r in views_pd.dropna(subset=["user_id"]).itertuples():
        cands = [c for c in by_user.get(int(r.user_id), []) if c[0] <= r.ts]
        best = max(cands) if cands else (None, None)
        expect.append((r.view_id, best[1]))
    got_pairs = sorted((int(a), None if pd.isna(b) else int(b)) for a, b in zip(got.view_id, got.post_id))
    assert got_pairs == sorted((int(a), None if b is None else int(b)) for a, b in expect)


def _page(url):
    p = url.lower().split("?", 1)[0]
    return p[:-1] if p.endswith("/") else p


def test_funnel_against_brute_force(views, views_pd):
    got = {r.step: r.users for r in ops.checkout_funnel(views).collect()}
    steps = [lambda p: p == "/home", lambda p: p.startswith("/product/"), lambda p: p == "/cart",
             lambda p: p == "/checkout", lambda p: p == "/checkout/done"]
    reached = defaultdict(int)
    v = views_pd.dropna(subset=["user_id"]).copy()
    v["day"] = v.ts.dt.date
    for _, g in v.groupby(["user_id", "day"]):
        level, last = 0, None
        for r in g.sort_values("ts").itertuples():
            p = _page(r.url)
            if level < 5 and steps[level](p) and (last is None or r.ts > last):
                level, last = level + 1, r.ts
        for k in range(1, level + 1):
            reached[k] += 1
    assert got == {k: reached[k] for k in range(1, 6)}


def test_sessions_against_brute_force(views, views_pd):
    got = ops.sessions_summary(views).toPandas()
    v = views_pd.sort_values("received_at").drop_duplicates("view_id").dropna(subset=["user_id"])
    expect = []
    for uid, g in v.groupby("user_id"):
        ts = sorted(g.ts)
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > 10:
                expect.append((int(uid), start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        expect.append((int(uid), start, prev, n))
    got_set = sorted((int(r.user_id), r.session_start, r.session_end, int(r.events)) for r in got.itertuples())
    assert got_set == sorted(expect)


def test_histogram_against_numpy(views, views_pd):
    lat = views_pd.latency_ms.dropna()
    lat = lat[lat >= 0].to_numpy()
    counts, _ = np.histogram(lat, bins=20, range=(lat.min(), lat.max()))
    got = [r["count"] for r in ops.histogram(views).orderBy("bucket").collect()]
    assert got == list(counts)


def test_kernel_density_against_numpy(views, views_pd):
    lat = views_pd.latency_ms.dropna()
    lat = lat[lat >= 0].to_numpy()
    got = {r.x: r.density for r in ops.kernel_density(views).collect()}
    for x in (0.0, 100.0, 500.0):
        want = np.exp(-0.5 * ((x - lat) / 10.0) ** 2).sum() / (len(lat) * 10.0 * math.sqrt(2 * math.pi))
        assert abs(got[x] - want) < 1e-12 + 1e-9 * want


def test_quantile_bins_laws(views):
    out = ops.quantile_bins(views).toPandas()
    grouped = out.groupby("latency_ms").quantile_bin.nunique()
    assert (grouped == 1).all()
    ordered = out.sort_values("latency_ms")
    assert ordered.quantile_bin.is_monotonic_increasing
    assert ((out.latency_ms > 100).astype(int) == out.fixed_bin).all()


def test_scale_impute(views, views_pd):
    out = ops.scale_impute(views).toPandas()
    valid = views_pd.latency_ms[views_pd.latency_ms >= 0].sort_values().to_numpy()
    lower_median = valid[(len(valid) - 1) // 2]
    assert (out[out.was_missing].filled == lower_median).all()
    assert abs(out.standard.mean()) < 1e-9 and out.minmax.between(0, 1).all()


def test_zscore_matches_pandas(views, views_pd):
    got = ops.zscore(views).toPandas()
    v = views_pd[views_pd.latency_ms >= 0]
    stats = v.groupby("url").latency_ms.agg(["mean", "std", "count"])
    j = got.join(stats, on="url")
    want = (j.latency_ms - j["mean"]) / j["std"]
    want[(j["count"] < 2) | (j["std"] == 0)] = np.nan
    assert np.allclose(j.z.fillna(-999), want.fillna(-999))


def test_top_urls_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",)], "url string")
    got = [(r["rank"], r.url, r.views) for r in ops.top_urls(df, 2).collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


def test_table_profile(views, views_pd):
    got = {r.column_name: r for r in ops.table_profile(views).collect()}
    assert got["user_id"].nulls == views_pd.user_id.isna().sum()
    assert got["url"].distinct_values == views_pd.url.nunique()
    assert got["ts"].data_type == "timestamp" and len(got["ts"].min_value) == 26


def test_exact_rank_selection_with_refinement(spark):
    from tallyline.functions.quantiles import exact_rank_value
    import random
    rng = random.Random(5)
    vals = [rng.random() * 1000 for _ in range(3000)] + [5.0] * 500
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    ordered = sorted(vals)
    for k in (1, 1234, 1750, 3500):
        assert exact_rank_value(df, "x", k, buckets=16, gather_limit=50) == ordered[k - 1]


def test_enrich_and_cogroup_against_reference_sql(spark, duck, data_dir, views):
    folder = os.path.join(data_dir, "sf0.01")
    enriched = ops.member_enrich(views, tables.load(spark, folder, "members"))
    assert rows_of(enriched.collect()) == rows_of(duck.execute(ops.MEMBER_ENRICH_SQL).fetchall())
    co = joins.cogroup_lists(views, tables.load(spark, folder, "ratings"), "user_id", "url", "movie_id",
                             "urls", "movies", "views", "ratings")
    assert rows_of(co.collect()) == rows_of(duck.execute(joins.ACTIVITY_COGROUP_SQL).fetchall())
