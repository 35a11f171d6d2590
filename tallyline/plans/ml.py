"""Statistics and machine-learning queries bound to a folder of tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyline import session as S
from tallyline import tables
from tallyline.functions.urls import page_of
from tallyline.operators import completion, ml, purchases, stats, themes, vectors
from tallyline.operators.neighbours import nearest_neighbours
from tallyline.operators import views as view_ops


def _load(spark, folder, name):
    S.use_utc(spark)
    return tables.load(spark, folder, name)


def month_column_similarity(spark, folder):
    return stats.column_similarity(_load(spark, folder, "year_sales"))


def month_vector_summary(spark, folder):
    return stats.vector_summary(spark, _load(spark, folder, "year_sales"))


def month_feature_selection(spark, folder):
    return stats.month_chi_square(spark, _load(spark, folder, "year_sales"))


def view_hypothesis_tests(spark, folder):
    return stats.hypothesis_tests(spark, _load(spark, folder, "page_views"))


def embedding_clusters(spark, folder):
    return ml.cluster_embeddings(_load(spark, folder, "embeddings"))


def embedding_pca(spark, folder):
    return ml.principal_components(spark, _load(spark, folder, "embeddings"))


def post_topics(spark, folder):
    return ml.topics(_load(spark, folder, "posts"))


def post_word_vectors(spark, folder):
    return ml.word_vectors(_load(spark, folder, "posts"))


def basket_similarity_pairs(spark, folder):
    return ml.similar_baskets(_load(spark, folder, "baskets"))


def basket_itemsets_rules(spark, folder):
    return ml.itemsets_and_rules(_load(spark, folder, "baskets"))


def basket_completion(spark, folder):
    return completion.completion_test(_load(spark, folder, "baskets"))


def post_theme_axes(spark, folder):
    return themes.theme_axes(_load(spark, folder, "posts"))


def session_page_sequences(spark, folder):
    """Sessions as in the session query (first-received copies, 10 s gap), pages in time order."""
    s = view_ops.sessionize(_load(spark, folder, "page_views"))
    seqs = s.groupBy("user_id", "session_start").agg(
        F.sort_array(F.collect_list(F.struct("ts", "view_id", page_of("url").alias("page")))).alias("_v"))
    return ml.frequent_sequences(seqs.select(F.col("_v.page").alias("pages")))


def document_quality_classifier(spark, folder):
    return ml.quality_classifier(_load(spark, folder, "documents"), _load(spark, folder, "labels"))


def model_tuning(spark, folder):
    path = S.scratch_dir(spark, "quality-model")
    return ml.tuned_quality_model(_load(spark, folder, "documents"), _load(spark, folder, "labels"), path)


def rating_mean_centering(spark, folder):
    return ml.mean_centering(_load(spark, folder, "ratings"))


def rating_baseline_metrics(spark, folder):
    return ml.baseline_metrics(_load(spark, folder, "ratings"))


def rating_regression(spark, folder):
    return ml.rating_regression(_load(spark, folder, "ratings"))


def movie_recommendations(spark, folder):
    return ml.recommend(_load(spark, folder, "ratings"))


def rating_matrix_product(spark, folder):
    return ml.co_rating_product(_load(spark, folder, "ratings"))


def popular_movie_ranking_score(spark, folder):
    return purchases.popularity_ranking_score(_load(spark, folder, "ratings"))


def embedding_label_silhouette(spark, folder):
    return vectors.label_silhouette(_load(spark, folder, "embeddings"))


def customer_soft_segments(spark, folder):
    return purchases.soft_segments(_load(spark, folder, "orders"))


def member_retention_cohorts(spark, folder):
    return purchases.retention_cohorts(_load(spark, folder, "baskets"))


def member_value_segments(spark, folder):
    return purchases.value_segments(_load(spark, folder, "baskets"))


def first_purchase_survival(spark, folder):
    return purchases.first_purchase_survival(_load(spark, folder, "members"), _load(spark, folder, "baskets"))


def embedding_neighbours(spark, folder):
    return nearest_neighbours(_load(spark, folder, "embeddings"), k=10)


def purchase_frequency_drivers(spark, folder):
    return purchases.frequency_drivers(*(_load(spark, folder, t) for t in ("members", "baskets", "follows")))


def similar_movies(spark, folder):
    return ml.similar_movies(_load(spark, folder, "ratings"))


def movie_audience_groups(spark, folder):
    """Movies with their group, from the graph of movies that the same members rate."""
    return ml.audience_groups(ml.similar_movies(_load(spark, folder, "ratings")))
