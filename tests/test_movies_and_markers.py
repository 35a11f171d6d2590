"""Similar movies, audience groups, recommendations for wide ids and texts that look like a null marker."""

import datetime as dt
import os

import numpy as np
from row_tools import rows_of

from tallyline import tables
from tallyline.operators import ml
from tallyline.sources import files

DAY = dt.datetime(2024, 1, 1)


def test_similar_movies_are_exact_without_a_threshold(spark, data_dir, duck):
    ratings = tables.load(spark, os.path.join(data_dir, "sf0.01"), "ratings")
    got = ml.similar_movies(ratings, threshold=0)
    assert rows_of(got.collect()) == rows_of(duck.execute(ml.SIMILAR_MOVIES_SQL).fetchall())


def made_up_ratings(spark, users, wide=0):
    """Two audiences that rate their own thirty movies, and a few of the others'."""
    rng, rows = np.random.default_rng(4), []
    for user in range(users):
        home = user % 2 * 30
        seen = {*(home + rng.choice(30, 12, replace=False)), *((30 - home) + rng.choice(30, 1))}
        rows += [(wide + user, wide + int(m), float(rng.integers(1, 11)) / 2, DAY + dt.timedelta(hours=int(m))) for m in seen]
    return spark.createDataFrame(rows, tables.RATINGS)


def test_sampled_similarities_are_close(spark):
    """Columns of 1,600 raters are thinned out to about a third each."""
    ratings = made_up_ratings(spark, 8000)
    true = {r[:2]: r[2] for r in map(tuple, ml.similar_movies(ratings, threshold=0).collect())}
    got = {r[:2]: r[2] for r in map(tuple, ml.similar_movies(ratings, threshold=0.1, quality=60).collect())}
    assert got != {p: s for p, s in true.items() if s >= 0.1}
    assert np.mean([p in got for p, s in true.items() if s >= 0.125]) >= 0.95
    assert np.mean([abs(s - true[p]) <= 0.2 * true[p] for p, s in got.items()]) >= 0.95


def test_audience_groups_find_planted_audiences(spark):
    groups = {r.movie_id: r.audience_group for r in ml.audience_groups(ml.similar_movies(made_up_ratings(spark, 600), threshold=0), k=2).collect()}
    first, second = ({groups[m] for m in range(start, start + 30)} for start in (0, 30))
    assert len(first) == len(second) == 1 and first != second


def test_recommendations_and_predictions_for_ids_above_32_bits(spark):
    wide = 1 << 40
    ratings = made_up_ratings(spark, 60, wide)
    seen = {(r.user_id, r.movie_id) for r in ratings.collect()}
    found = {}
    for r in ml.recommend(ratings, k=5).collect():
        found.setdefault(r.user_id, []).append(r.movie_id)
    assert len(found) == 60 and all(len(set(m)) == 5 for m in found.values())
    held_out = sum((u, m) in seen for u, movies in found.items() for m in movies)
    assert held_out <= 60  # only a user's latest rating may come back
    predicted = ml.rating_regression(ratings, cutoff="2024-01-02").collect()
    assert predicted and all(r.user_id >= wide and 0.5 <= r.prediction <= 5 for r in predicted)


def test_texts_that_look_like_the_null_marker_survive(spark, tmp_path):
    texts = [None, "", "\\N", "\\\\N", "\\\\\\N", "a\\N", "\\", "N", "say \"\\N\""]  # made up for the test
    posts = spark.createDataFrame([(i, DAY, 1, t) for i, t in enumerate(texts)], tables.POSTS)
    path = str(tmp_path / "posts")
    files.write_csv(posts, path, header=True, quote_all=True, null_value="\\N")
    good, bad = files.read_csv(spark, path, tables.POSTS, header=True, multi_line=True, null_value="\\N")
    assert bad.count() == 0 and [r.text for r in good.orderBy("post_id").collect()] == texts
