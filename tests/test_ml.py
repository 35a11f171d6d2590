"""Statistics and ML jobs against numpy/pandas references, stated laws and held-out quality."""

import itertools
import math
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tallyline import tables
from tallyline.operators import ml, stats
from tallyline.streaming.jobs import _t_two_sided_p
from tallyline.tables import MONTH_COLUMNS


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def load_pd(sf, name):
    return pd.read_parquet(os.path.join(sf, f"{name}.parquet"))


def test_student_t_p_values():
    assert abs(_t_two_sided_p(2.228138851986274, 10) - 0.05) < 1e-6
    assert abs(_t_two_sided_p(0.0, 5) - 1.0) < 1e-12
    assert abs(_t_two_sided_p(1.959963984540054, 1e7) - 0.05) < 1e-5


def test_kolmogorov_tail():
    assert abs(stats.kolmogorov_sf(1.3580986) - 0.05) < 1e-6
    assert abs(stats.kolmogorov_sf(1.6276236) - 0.01) < 1e-6


def test_month_statistics_against_pandas(spark, sf):
    df = tables.load(spark, sf, "year_sales")
    m = load_pd(sf, "year_sales")[MONTH_COLUMNS].dropna().astype(float)
    sim = {(r.month_i, r.month_j): r for r in stats.column_similarity(df).collect()}
    assert len(sim) == 78
    assert math.isclose(sim[(1, 2)].covariance, m.iloc[:, 0].cov(m.iloc[:, 1]), rel_tol=1e-9)
    assert math.isclose(sim[(3, 3)].gram, float((m.iloc[:, 2] ** 2).sum()), rel_tol=1e-12)
    summ = {(r.month_i, r.month_j): r for r in stats.vector_summary(spark, df).collect()}
    assert math.isclose(summ[(1, 5)].pearson, m.iloc[:, 0].corr(m.iloc[:, 4]), rel_tol=1e-9)
    assert math.isclose(summ[(1, 5)].spearman, m.iloc[:, 0].rank().corr(m.iloc[:, 4].rank()), rel_tol=1e-9)
    assert math.isclose(summ[(2, 2)].variance_i, m.iloc[:, 1].var(), rel_tol=1e-9)


def test_chi_square_against_manual(spark, sf):
    df = tables.load(spark, sf, "year_sales")
    got = {r.month: r for r in stats.month_chi_square(spark, df).collect()}
    m = load_pd(sf, "year_sales")
    m = m.dropna(subset=MONTH_COLUMNS)
    m = m[m.product_group_id.between(1, 9)]
    table = pd.crosstab(m.product_group_id, m.amount_month_1 > 50000).to_numpy().astype(float)
    expect = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    chi = ((table - expect) ** 2 / expect).sum()
    assert math.isclose(got[1].statistic, chi, rel_tol=1e-9) and got[1].df == (table.shape[0] - 1) * (table.shape[1] - 1)
    assert sum(r.selected for r in got.values()) == 3


def test_kmeans_laws(spark, sf):
    out = ml.cluster_embeddings(tables.load(spark, sf, "embeddings")).toPandas()
    emb = load_pd(sf, "embeddings").set_index("vec_id")
    centres = {int(c): np.array(v) for c, v in out.groupby("cluster").centre.first().items()}
    assert len(centres) == load_pd(sf, "embeddings").label.nunique()
    for r in out.itertuples():
        x = np.array(emb.loc[r.vec_id].embedding, dtype=float)
        d = {c: np.sum((x - v) ** 2) for c, v in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9
    for c, g in out.groupby("cluster"):
        mean = np.mean([np.array(emb.loc[v].embedding, dtype=float) for v in g.vec_id], axis=0)
        assert np.allclose(mean, centres[c], atol=1e-4)


def test_pca_against_svd(spark, sf):
    got = sorted(ml.principal_components(spark, tables.load(spark, sf, "embeddings")).collect())
    x = np.array([np.array(e, dtype=float) for e in load_pd(sf, "embeddings").embedding])
    xc = x - x.mean(0)
    u, s, vt = np.linalg.svd(xc, full_matrices=False)
    total = (s ** 2).sum()
    for c in range(3):
        assert math.isclose(got[c].singular, s[c], rel_tol=1e-6)
        assert math.isclose(got[c].explained, s[c] ** 2 / total, rel_tol=1e-6)
        assert abs(abs(np.dot(got[c].loadings, vt[c])) - 1) < 1e-6


def test_basket_pairs_recall(spark, sf):
    got = {(r.basket_a, r.basket_b) for r in ml.similar_baskets(tables.load(spark, sf, "baskets")).collect()}
    b = load_pd(sf, "baskets").dropna(subset=["items"])
    sets = {r.basket_id: {s.strip().lower() for s in r.items} for r in b.itertuples()}
    sets = {k: v for k, v in sets.items() if len(v) >= 5}
    want = set()
    for (a, sa), (c, sc) in itertools.combinations(sorted(sets.items()), 2):
        if 1 - len(sa & sc) / len(sa | sc) <= 0.2:
            want.add((a, c))
    assert got <= want and len(got) >= 0.9 * len(want)


def test_only_similar_item_sets_meet():
    rng = random.Random(3)
    sets = [sorted(rng.sample(range(14), rng.randrange(5, 13))) for _ in range(300)]
    keys = [{(n, m, tuple(c)) for n, m, c in ml._signatures(s, 0.8)} for s in sets]
    for (a, ka), (b, kb) in itertools.combinations(zip(sets, keys), 2):
        similar = 10 * len({*a} & {*b}) >= 8 * len({*a} | {*b})
        n, m = sorted((len(a), len(b)))
        met = any(k[:2] == (n, m) for k in ka & kb)
        assert met or a == b or not similar
        if m < 10:  # short sets never meet in vain
            assert similar or not met


def test_equal_baskets_are_all_paired(spark):
    rows = [(i, None, None, ["a", "b", "c", "d", "e"] + ["f"] * (i % 2)) for i in range(1, 7)]
    got = {(r.basket_a, r.basket_b): r.distance for r in ml.similar_baskets(spark.createDataFrame(rows, tables.BASKETS)).collect()}
    assert got == {(a, b): 0.0 if (b - a) % 2 == 0 else 1 - 5 / 6 for a, b in itertools.combinations(range(1, 7), 2)}


def test_itemsets_against_brute_force(spark, sf):
    out = ml.itemsets_and_rules(tables.load(spark, sf, "baskets"))
    sets = {tuple(r.items): r.freq for r in out.where("kind = 'itemset'").collect()}
    b = load_pd(sf, "baskets").dropna(subset=["items"])
    tx = [{s.strip().lower() for s in items} for items in b["items"]]
    for items, freq in list(sets.items())[:20]:
        assert freq == sum(1 for t in tx if set(items) <= t)
    assert all(f >= 0.02 * len(tx) for f in sets.values())


def test_mean_centering_against_pandas(spark, sf):
    got = ml.mean_centering(tables.load(spark, sf, "ratings")).toPandas()
    r = load_pd(sf, "ratings")
    r = r[r.rating.between(0.5, 5.0)].sort_values(["rated_at", "rating"]).groupby(["user_id", "movie_id"]).tail(1)
    assert len(got) == len(r)
    j = got.merge(r, on=["user_id", "movie_id"], suffixes=("", "_r"))
    assert (j.rating == j.rating_r).all()
    assert np.allclose(j.groupby("user_id").centered.sum(), 0)
    frames = ml.mean_centering_frames(tables.load(spark, sf, "ratings")).toPandas()
    both = got.merge(frames, on=["user_id", "movie_id"])
    assert len(both) == len(got) and (both.user_rank_x == both.user_rank_y).all()
    assert np.allclose(both.centered_x, both.centered_y)


def test_co_rating_product_against_pandas(spark, sf):
    got = ml.co_rating_product(tables.load(spark, sf, "ratings")).toPandas().set_index(["movie_i", "movie_j"])
    r = load_pd(sf, "ratings")
    r = r[r.rating.between(0.5, 5.0)].sort_values(["rated_at", "rating"]).groupby(["user_id", "movie_id"]).tail(1)
    m = r.pivot_table(index="user_id", columns="movie_id", values="rating", fill_value=0.0)
    prod = m.T.to_numpy() @ m.to_numpy()
    ids = list(m.columns)
    nz = {(ids[i], ids[j]): prod[i, j] for i, j in zip(*np.nonzero(prod))}
    assert len(nz) == len(got)
    for k in list(nz)[:200]:
        assert math.isclose(got.loc[k].value, nz[k], rel_tol=1e-9)


def test_quality_classifier_auc(spark, sf):
    out = ml.quality_classifier(tables.load(spark, sf, "documents"), tables.load(spark, sf, "labels"))
    scored = out.join(tables.load(spark, sf, "labels"), "doc_id").select(
        F.col("quality").cast("double").alias("label"), F.col("probability").alias("rawPrediction"))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    assert auc >= 0.6


def test_rating_regression_beats_mean(spark, sf):
    ratings = tables.load(spark, sf, "ratings")
    out = ml.rating_regression(ratings).toPandas()
    train, _ = ml.split_by_time(ratings)
    mu = train.agg(F.avg("rating")).first()[0]
    rmse = np.sqrt(((out.prediction - out.rating) ** 2).mean())
    base = np.sqrt(((mu - out.rating) ** 2).mean())
    assert rmse < base and out.prediction.between(0.5, 5.0).all()


def test_recommendations_exclude_rated(spark, sf):
    ratings = tables.load(spark, sf, "ratings")
    out = ml.recommend(ratings).toPandas()
    assert out.groupby("user_id").position.apply(lambda p: sorted(p) == list(range(1, 11))).all()
    seen = set(zip(*[ml.valid_ratings(ratings).toPandas()[c] for c in ("user_id", "movie_id")]))
    overlap = sum((u, m) in seen for u, m in zip(out.user_id, out.movie_id))
    assert overlap <= out.user_id.nunique()


def test_co_ratings_are_summed_in_one_order_and_returned_in_both(spark):
    import datetime as dt

    from tallyline.operators import ml

    at = dt.datetime(2026, 3, 2)
    ratings = spark.createDataFrame([(1, 10, 2.0, at), (1, 20, 3.0, at), (2, 20, 1.0, at)], "user_id long, movie_id long, rating double, rated_at timestamp")
    found = ml.co_rating_product(ratings)
    assert sorted(map(tuple, found.collect())) == [(10, 10, 4.0, 1), (10, 20, 6.0, 1), (20, 10, 6.0, 1), (20, 20, 10.0, 2)]
    assert "<= movie_" in found._jdf.queryExecution().optimizedPlan().toString()


def test_clusters_that_need_many_rounds_are_trained_once(spark, monkeypatch):
    rounds = []

    class Watched(ml.KMeans):
        def fit(self, *args):
            model = super().fit(*args)
            rounds.append(model.summary.numIter)
            return model

    monkeypatch.setattr(ml, "KMeans", Watched)
    line = spark.range(20_000).selectExpr("id AS vec_id", "id % 20 AS label", "array(id / 20000D) AS embedding")
    got = ml.cluster_embeddings(line).selectExpr("vec_id / 20000D AS x", "cluster", "centre[0] AS c").toPandas()
    assert len(rounds) == 1 and rounds[0] > 200
    assert (got.groupby("cluster").x.mean() - got.groupby("cluster").c.first()).abs().max() < 1e-9
    centres = got.groupby("cluster").c.first().to_numpy()
    assert (abs(got.x.to_numpy()[:, None] - centres).min(axis=1) >= abs(got.x - got.c) - 1e-9).all()
