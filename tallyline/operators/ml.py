"""Machine-learning jobs on ``pyspark.ml``: clustering, components, topics, word vectors,
similarity joins, frequent patterns, classifiers, regressors, recommenders and tuning.

Training and scoring run on Spark; only model parameters and small summaries
(centres, loadings, coefficients) are held on the driver.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, LDA, PowerIterationClustering
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (CountVectorizer, HashingTF, MinHashLSH, PCA, SQLTransformer, StandardScaler,
                                VectorAssembler, Word2Vec)
from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.operators.ordering import number_rows
from tallyline.operators.text import lower_tokens
from tallyline.session import Stages, checkpoint_dir

SEED = 42
ROUNDING = 1e-9  # a centre that moves less has kept its vectors


# --------------------------------------------------------------------------- vectors

def embedding_vectors(df: DataFrame) -> DataFrame:
    """Embeddings as double vectors; rows whose embedding is missing or has a missing element, or whose
    length differs from the table's usual length, are left out."""
    usable = df.where(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull()))
    dims = usable.groupBy(F.size("embedding").alias("d")).count().orderBy(F.col("count").desc(), "d").first()
    if dims is not None:
        usable = usable.where(F.size("embedding") == dims["d"])
    return usable.select("vec_id", "label", array_to_vector(F.transform("embedding", lambda x: x.cast("double")))
                         .alias("features"))


def cluster_embeddings(df: DataFrame, k: int | None = None) -> DataFrame:
    """k-means to a fixed point; each vector's cluster and its centre as the exact mean of the cluster.

    There are as many clusters as labels. Vectors without a usable embedding get
    no cluster. Training stops only when no vector changes its cluster, so the final assignment
    is the nearest-centre assignment of centres that are its own means.
    """
    vecs = embedding_vectors(df).cache()
    if k is None:
        k = df.agg(F.count_distinct("label")).first()[0]
    model = KMeans(k=k, seed=SEED, maxIter=2**31 - 1, tol=ROUNDING, featuresCol="features", predictionCol="cluster").fit(vecs)
    assigned = model.transform(vecs).select("vec_id", "cluster", vector_to_array("features").alias("_x"))
    dims = len(model.clusterCenters()[0])
    centres = assigned.groupBy("cluster").agg(
        F.array(*[F.avg(F.col("_x")[d]) for d in range(dims)]).alias("centre"))
    placed = assigned.join(F.broadcast(centres), "cluster").select("vec_id", F.col("cluster").cast("int"), "centre")
    return df.select("vec_id").join(placed, "vec_id", "left")


def principal_components(spark: SparkSession, df: DataFrame, k: int = 3) -> DataFrame:
    """Top-k components of the centred embeddings: share of variance, singular value, unit loadings
    signed so the largest-magnitude entry is positive."""
    vecs = embedding_vectors(df)
    n = vecs.count()
    total_var = float(sum(vecs.select(Summarizer.variance(F.col("features")).alias("v")).first()["v"]))
    model = PCA(k=k, inputCol="features", outputCol="pc").fit(vecs)
    pcs = model.pc.toArray()
    rows = []
    for c in range(k):
        load = [float(x) for x in pcs[:, c]]
        big = max(range(len(load)), key=lambda i: abs(load[i]))
        if load[big] < 0:
            load = [-x for x in load]
        share = float(model.explainedVariance[c])
        singular = (share * total_var * (n - 1)) ** 0.5
        rows.append((c + 1, share, singular, load))
    return spark.createDataFrame(rows, "component int, explained double, singular double, loadings array<double>")


# --------------------------------------------------------------------------- text models

def _tokens(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return df.where(F.col(text_col).isNotNull()).select(id_col, lower_tokens(text_col).alias("tokens"))


def topics(df: DataFrame, k: int = 5, max_iter: int = 20, id_col: str = "post_id",
           text_col: str = "text") -> DataFrame:
    """LDA topics of the texts; each document's topic mixture and its main topic."""
    docs = _tokens(df, id_col, text_col)
    words = docs.select(F.explode("tokens").alias("w")).agg(F.count_distinct("w")).first()[0]
    cv = CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=max(1, words), minDF=1).fit(docs)
    counted = cv.transform(docs)
    lda = LDA(k=k, maxIter=max_iter, seed=SEED, featuresCol="tf", optimizer="online").fit(counted)
    mix = lda.transform(counted).select(id_col, vector_to_array("topicDistribution").alias("mixture"))
    top = F.array_position(F.col("mixture"), F.array_max("mixture")) - 1
    return mix.select(id_col, top.cast("int").alias("topic"), "mixture")


def word_vectors(df: DataFrame, size: int = 32, min_count: int = 1, id_col: str = "post_id",
                 text_col: str = "text") -> DataFrame:
    """Word2Vec embeddings learned from all words of the texts, in parallel; each document as the mean of its word vectors."""
    docs = _tokens(df, id_col, text_col)
    model = Word2Vec(vectorSize=size, minCount=min_count, seed=SEED, inputCol="tokens", outputCol="vec",
                     maxIter=2, numPartitions=df.sparkSession.sparkContext.defaultParallelism).fit(docs)
    return model.transform(docs).select(id_col, vector_to_array("vec").alias("vector"))


# --------------------------------------------------------------------------- baskets and sequences

def clean_item_sets(baskets: DataFrame) -> DataFrame:
    items = F.array_distinct(F.filter(F.transform("items", lambda s: F.lower(F.trim(s))), lambda s: s.isNotNull()))
    return baskets.where(F.col("items").isNotNull()).select("basket_id", F.coalesce(items, F.array().cast("array<string>"))
                                                            .alias("items"))


def _shared_needed(n: int, m: int, similarity: float) -> int:
    """How many items sets of ``n`` and ``m`` items share at least if their Jaccard similarity is high enough."""
    return math.ceil(similarity * (n + m) / (1 + similarity) - 1e-9)


def _signatures(items: list[int], similarity: float, most: int = 64) -> list[tuple]:
    """Combinations of a set's rarest items, of which every similar set has one too: (smaller size, larger size, combination).

    Sets of n and m items that share ``need`` of them have their first k shared
    items among their first n - need + k and m - need + k ones, for any k. The
    longer the combinations, the fewer sets meet in vain; k is as large as
    ``most`` combinations of the larger set allow.
    """
    n, found = len(items), []
    for other in range(math.ceil(n * similarity - 1e-9), math.floor(n / similarity + 1e-9) + 1):
        small, large = min(n, other), max(n, other)
        need = _shared_needed(small, large, similarity)
        if small == large == need:
            continue  # only equal sets, which are one here
        k = 1
        while k < need and math.comb(large - need + k + 1, k + 1) <= most:
            k += 1
        found += [(small, large, list(c)) for c in combinations(items[:n - need + k], k)]
    return found


def similar_baskets(baskets: DataFrame, max_distance: float = 0.2, min_items: int = 5) -> DataFrame:
    """All basket pairs within a Jaccard distance, exactly.

    Equal item sets are compared once. Two different sets meet where they have
    a combination of rare items in common that all similar sets of their sizes
    share (prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006; Wang, Li
    and Feng, SIGMOD 2012), and every such pair is verified on the whole sets.
    """
    sim = 1.0 - max_distance
    stages = Stages(baskets.sparkSession, "similar-baskets")
    items = clean_item_sets(baskets).where(F.size("items") >= min_items).select("basket_id", F.explode("items").alias("item"))
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    ranks = number_rows(counts, ["n", "item"], "place").select("item", F.col("place").cast("int").alias("place"))
    ranked = stages.write(items.join(ranks, "item").groupBy("basket_id").agg(F.sort_array(F.collect_list("place")).alias("items")))
    sets = stages.write(ranked.groupBy("items").agg(F.min("basket_id").alias("set_id"), F.count(F.lit(1)).alias("n")))
    members = stages.write(ranked.join(sets, "items").select("set_id", "basket_id"))

    signatures = F.udf(lambda s: _signatures(s, sim), "array<struct<small: int, large: int, shared: array<int>>>", useArrow=True)
    keyed = sets.select("set_id", "items", F.explode(signatures("items")).alias("k")).select("set_id", "items", "k.*")
    a = keyed.where(F.size("items") == F.col("small")).withColumnsRenamed({"set_id": "set_a", "items": "_ia"})
    b = keyed.where(F.size("items") == F.col("large")).withColumnsRenamed({"set_id": "set_b", "items": "_ib"})
    both = F.array_intersect("_ia", "_ib")
    # these rows compress so well that their size in a shuffle tells little about the memory they take
    where = (1 + sets.count() // 20_000, "small", "large", "shared")
    # a pair may meet at several combinations; the one of its first shared items counts
    met = a.repartition(*where).join(b.repartition(*where), ["small", "large", "shared"]).where((F.col("small") < F.col("large")) | (F.col("set_a") < F.col("set_b"))) \
        .where(F.slice(both, 1, F.size("shared")) == F.col("shared"))
    distance = 1 - F.size(both) / (F.col("small") + F.col("large") - F.size(both))
    links = met.select("set_a", "set_b", distance.alias("distance")).where(F.col("distance") <= max_distance + 1e-12) \
        .unionByName(sets.where("n > 1").select(F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"), F.lit(0.0).alias("distance")))
    pairs = links.join(members.select(F.col("set_id").alias("set_a"), F.col("basket_id").alias("_a")), "set_a") \
        .join(members.select(F.col("set_id").alias("set_b"), F.col("basket_id").alias("_b")), "set_b") \
        .where((F.col("set_a") != F.col("set_b")) | (F.col("_a") < F.col("_b")))
    return pairs.select(F.least("_a", "_b").alias("basket_a"), F.greatest("_a", "_b").alias("basket_b"), "distance")


def similar_baskets_lsh(baskets: DataFrame, max_distance: float = 0.2, min_items: int = 5, tables: int = 12) -> DataFrame:
    """Approximate variant with MinHash LSH, verified exactly on the sets; its candidate buckets grow
    quadratically when the same bundles recur, which the prefix-filtered join avoids.

    The filtered sets are checkpointed first so that the hashing never sees a
    basket the size filter removed.
    """
    checkpoint_dir(baskets.sparkSession)
    sets = clean_item_sets(baskets).where(F.size("items") >= min_items).checkpoint(eager=True)
    tf = HashingTF(inputCol="items", outputCol="features", numFeatures=1 << 20, binary=True).transform(sets)
    model = MinHashLSH(inputCol="features", outputCol="hashes", numHashTables=tables, seed=SEED).fit(tf)
    pairs = model.approxSimilarityJoin(tf, tf, max_distance, distCol="_d").select(
        F.col("datasetA.basket_id").alias("basket_a"), F.col("datasetB.basket_id").alias("basket_b"),
        F.col("datasetA.items").alias("_ia"), F.col("datasetB.items").alias("_ib"))
    pairs = pairs.where(F.col("basket_a") < F.col("basket_b"))
    inter = F.size(F.array_intersect("_ia", "_ib"))
    union = F.size(F.array_union("_ia", "_ib"))
    exact = pairs.select("basket_a", "basket_b", (1 - inter / union).alias("distance"))
    return exact.where(F.col("distance") <= max_distance).dropDuplicates(["basket_a", "basket_b"])


def itemsets_and_rules(baskets: DataFrame, min_support: float = 0.02, min_confidence: float = 0.6) -> DataFrame:
    tx = clean_item_sets(baskets)
    n = tx.count()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(tx)
    sets = model.freqItemsets.select(
        F.lit("itemset").alias("kind"), F.sort_array("items").alias("items"), F.lit(None).cast("string").alias("consequent"),
        F.col("freq").cast("bigint").alias("freq"), F.lit(None).cast("double").alias("confidence"),
        F.lit(None).cast("double").alias("lift"))
    rules = model.associationRules.select(
        F.lit("rule").alias("kind"), F.sort_array("antecedent").alias("items"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * n).cast("bigint").alias("freq"), "confidence", "lift")
    return sets.unionByName(rules)


def frequent_sequences(sequences: DataFrame, min_support: float = 0.02, max_length: int = 5) -> DataFrame:
    """Frequent ordered page patterns (gaps allowed) over one-page-per-step sequences."""
    seqs = sequences.select(F.transform("pages", lambda p: F.array(p)).alias("sequence"))
    found = PrefixSpan(minSupport=min_support, maxPatternLength=max_length,
                       sequenceCol="sequence").findFrequentSequentialPatterns(seqs)
    pattern = F.flatten("sequence")
    return found.select(pattern.alias("pattern"), F.size(pattern).cast("int").alias("length"),
                        F.col("freq").cast("bigint").alias("freq"))


# --------------------------------------------------------------------------- documents

def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("label"))
    return documents.join(known, "doc_id")


# Text statistics of a document, all built-in expressions: share of letters, upper-case letters,
# punctuation and digits, distinct-word and distinct-line shares, mean word length and log length.
TEXT_STATS_SQL = r"""
SELECT *,
  length(regexp_replace(text, '[^\\p{L}]', '')) / greatest(length(text), 1) AS f_alpha,
  length(regexp_replace(text, '[^\\p{Lu}]', '')) / greatest(length(text), 1) AS f_upper,
  length(regexp_replace(text, '[^.,;:!?]', '')) / greatest(length(text), 1) AS f_punct,
  length(regexp_replace(text, '[^0-9]', '')) / greatest(length(text), 1) AS f_digit,
  size(array_distinct(split(text, '\\s+'))) / greatest(size(split(text, '\\s+')), 1) AS f_words,
  size(array_distinct(split(text, '\\n'))) / greatest(size(split(text, '\\n')), 1) AS f_lines,
  length(regexp_replace(text, '\\s', '')) / greatest(size(split(trim(text), '\\s+')), 1) AS f_wordlen,
  ln(1 + length(text)) AS f_len
FROM __THIS__
"""
TEXT_STATS = ["f_alpha", "f_upper", "f_punct", "f_digit", "f_words", "f_lines", "f_wordlen", "f_len"]


def quality_pipeline(reg: float = 0.01, elastic: float = 0.0) -> Pipeline:
    """Text statistics, standardised, into a logistic regression."""
    return Pipeline(stages=[
        SQLTransformer(statement=TEXT_STATS_SQL),
        VectorAssembler(inputCols=TEXT_STATS, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=elastic,
                           maxIter=100),
    ])


def score_quality(model: PipelineModel, docs: DataFrame) -> DataFrame:
    scored = model.transform(docs)
    return scored.select("doc_id", F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability")[1].alias("probability"))


def quality_classifier(documents: DataFrame, labels: DataFrame, holdout_mod: int = 5) -> DataFrame:
    docs = labelled_documents(documents, labels).fillna("", ["text"])
    held = F.pmod(F.col("doc_id"), F.lit(holdout_mod)) == 0
    model = quality_pipeline().fit(docs.where(~held))
    return score_quality(model, docs.where(held))


def tuned_quality_model(documents: DataFrame, labels: DataFrame, model_path: str, folds: int = 3,
                        holdout_mod: int = 5) -> DataFrame:
    """Cross-validated search over regularisation; the best model is saved, reloaded and used to
    score the held-out documents.

    The text statistics are computed once and checkpointed, so the folds and
    grid points only refit the small scaler and regression; the saved model
    still starts from raw text.
    """
    docs = labelled_documents(documents, labels).fillna("", ["text"])
    held = F.pmod(F.col("doc_id"), F.lit(holdout_mod)) == 0
    full = quality_pipeline()
    stats_stage, rest = full.getStages()[0], full.getStages()[1:]
    checkpoint_dir(docs.sparkSession)
    train = stats_stage.transform(docs.where(~held)).drop("text").checkpoint(eager=True)
    logistic = rest[-1]
    grid = (ParamGridBuilder().addGrid(logistic.regParam, [0.001, 0.01, 0.1])
            .addGrid(logistic.elasticNetParam, [0.0, 0.5]).build())
    cv = CrossValidator(estimator=Pipeline(stages=rest), estimatorParamMaps=grid,
                        evaluator=BinaryClassificationEvaluator(), numFolds=folds, seed=SEED, parallelism=4)
    best = cv.fit(train).bestModel
    PipelineModel(stages=[stats_stage] + best.stages).write().overwrite().save(model_path)
    reloaded = PipelineModel.load(model_path)
    final = reloaded.stages[-1]
    return score_quality(reloaded, docs.where(held)).select(
        "*", F.lit(final.getRegParam()).alias("reg_param"), F.lit(final.getElasticNetParam()).alias("elastic_net"))


# --------------------------------------------------------------------------- ratings

_VALID_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE rating BETWEEN 0.5 AND 5.0
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
"""

# Mean-centred ratings and the dense rank of each rating within its user.
MEAN_CENTERING_SQL = f"""
WITH v AS ({_VALID_RATINGS_SQL})
SELECT user_id, movie_id, rating, rating - avg(rating) OVER (PARTITION BY user_id) AS centered,
       CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY rating DESC) AS INT) AS user_rank
FROM v
"""

# Entries of R^T R for the user-by-movie rating matrix, with the users behind each entry.
CO_RATING_SQL = f"""
WITH v AS ({_VALID_RATINGS_SQL})
SELECT a.movie_id AS movie_i, b.movie_id AS movie_j, sum(a.rating * b.rating) AS value, count(*) AS users
FROM v a JOIN v b ON a.user_id = b.user_id GROUP BY ALL
"""


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Non-null ratings within 0.5..5.0, the latest per (user, movie), ties to the larger rating."""
    r = ratings.where(F.col("rating").between(0.5, 5.0))
    latest = r.groupBy("user_id", "movie_id").agg(
        F.max_by(F.struct("rated_at", "rating"), F.struct("rated_at", "rating")).alias("_r"))
    return latest.select("user_id", "movie_id", F.col("_r.rating").alias("rating"), F.col("_r.rated_at").alias("rated_at"))


def _center_user(pdf: pd.DataFrame) -> pd.DataFrame:
    mean = pdf["rating"].mean()
    out = pdf[["user_id", "movie_id", "rating"]].copy()
    out["centered"] = pdf["rating"] - mean
    out["user_rank"] = pdf["rating"].rank(method="dense", ascending=False).astype("int32")
    return out


def mean_centering(ratings: DataFrame) -> DataFrame:
    """Subtract each user's mean rating and dense-rank the user's movies by rating.

    The mean comes from a per-user aggregate joined back; the dense rank counts
    the user's distinct rating values above each rating, and a user has at most
    ten distinct values on the half-step scale, so no user's rows are gathered
    in one place.
    """
    v = valid_ratings(ratings)
    per_user = v.groupBy("user_id").agg(F.avg("rating").alias("_mean"),
                                         F.collect_set("rating").alias("_values"))
    j = v.join(per_user, "user_id")
    rank = F.size(F.filter("_values", lambda x: x > F.col("rating"))) + 1
    return j.select("user_id", "movie_id", "rating", (F.col("rating") - F.col("_mean")).alias("centered"),
                    rank.cast("int").alias("user_rank"))


def mean_centering_frames(ratings: DataFrame) -> DataFrame:
    """The same transformation written as a per-user pandas function (grouped map).

    A user's group holds at most one row per movie of the catalogue, so every
    group is bounded however many raw ratings the user made.
    """
    return valid_ratings(ratings).groupBy("user_id").applyInPandas(
        _center_user, "user_id long, movie_id long, rating double, centered double, user_rank int")


def split_by_time(ratings: DataFrame, cutoff: str = "2025-01-01") -> tuple[DataFrame, DataFrame]:
    v = valid_ratings(ratings)
    before = F.col("rated_at") < F.lit(cutoff).cast("timestamp")
    return v.where(before), v.where(~before)


def baseline_metrics(ratings: DataFrame, cutoff: str = "2025-01-01") -> DataFrame:
    """Movie-mean predictor (global mean for unseen movies) scored on later ratings."""
    train, test = split_by_time(ratings, cutoff)
    glob = train.agg(F.avg("rating")).first()[0]
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("_m"))
    pred = test.join(means, "movie_id", "left").select("rating", F.coalesce("_m", F.lit(glob)).alias("p"))
    err = F.col("p") - F.col("rating")
    s = pred.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                 F.sum(err * err).alias("sse"), F.var_pop("rating").alias("vp"),
                 F.count_if(F.col("rating") >= 4.0).alias("pos"),
                 F.count_if((F.col("rating") >= 4.0) & (F.col("p") >= 4.0)).alias("hit"))
    return s.select("n", F.sqrt("mse").alias("rmse"), "mae",
                    (1 - F.col("sse") / (F.col("vp") * F.col("n"))).alias("r2"),
                    F.try_divide("hit", "pos").alias("hit_rate"))


def _bias_features(train: DataFrame, rows: DataFrame, damping: float = 20.0, leave_one_out: bool = False) -> DataFrame:
    """Damped movie mean and user offset learned from ``train``; with ``leave_one_out`` a training
    row's own rating is taken out of its features, so the model cannot learn from its own label."""
    mu = train.agg(F.avg("rating")).first()[0]
    m = train.groupBy("movie_id").agg(F.sum("rating").alias("_ms"), F.count(F.lit(1)).alias("_mn"))
    u = (train.join(m, "movie_id")
         .withColumn("_res", F.col("rating") - (F.col("_ms") + damping * mu) / (F.col("_mn") + damping))
         .groupBy("user_id").agg(F.sum("_res").alias("_us"), F.count(F.lit(1)).alias("_un")))
    out = rows.join(m, "movie_id", "left").join(u, "user_id", "left")
    own = F.col("rating") if leave_one_out else F.lit(0.0)
    drop = F.lit(1) if leave_one_out else F.lit(0)
    ms = F.coalesce(F.col("_ms"), F.lit(0.0)) - own
    mn = F.coalesce(F.col("_mn"), F.lit(0)) - drop
    movie_mean = (ms + damping * mu) / (mn + damping)
    us = F.coalesce(F.col("_us"), F.lit(0.0)) - (own - movie_mean if leave_one_out else F.lit(0.0))
    un = F.coalesce(F.col("_un"), F.lit(0)) - drop
    return out.select(*rows.columns, movie_mean.alias("f_movie"), (us / (un + damping)).alias("f_user"))


def rating_regression(ratings: DataFrame, cutoff: str = "2025-01-01", rank: int = 8, reg: float = 0.1) -> DataFrame:
    """Predict later ratings with matrix factorisation (ALS) learned from the earlier ones.

    Ratings are modelled as the training mean plus a low-rank user-movie term;
    users or movies unseen in training get the mean. Predictions are clipped
    to the rating scale. (User and movie biases alone carry no signal in the
    shop's ratings; the interaction term does.)
    """
    train, test = split_by_time(ratings, cutoff)
    mu = train.agg(F.avg("rating")).first()[0]
    users, movies = _numbered(train, "user_id"), _numbered(train, "movie_id")
    model = ALS(userCol="user_no", itemCol="movie_no", ratingCol="_resid", rank=rank, regParam=reg, maxIter=10, seed=SEED,
                coldStartStrategy="nan").fit(train.withColumn("_resid", F.col("rating") - F.lit(mu)).join(users, "user_id").join(movies, "movie_id"))
    known = test.join(users, "user_id", "left").join(movies, "movie_id", "left").fillna(-1, ["user_no", "movie_no"])
    term = F.when(~F.isnan("prediction"), F.col("prediction")).otherwise(F.lit(0.0))
    pred = F.least(F.greatest(F.lit(mu) + term, F.lit(0.5)), F.lit(5.0))
    return model.transform(known).select(F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint"), "rating",
                                         pred.alias("prediction"))


def _numbered(rows: DataFrame, column: str) -> DataFrame:
    """The distinct ids of a column with consecutive numbers: factor models take no ids above 32 bits."""
    name = column.replace("_id", "_no")
    return number_rows(rows.select(column).distinct(), [column], name, start=0).withColumn(name, F.col(name).cast("int"))


def bias_regression(ratings: DataFrame, cutoff: str = "2025-01-01") -> DataFrame:
    """Ridge regression on damped movie means and user offsets, with leave-one-out training features."""
    train, test = split_by_time(ratings, cutoff)
    assemble = VectorAssembler(inputCols=["f_movie", "f_user"], outputCol="features")
    tr = assemble.transform(_bias_features(train, train, leave_one_out=True))
    model = LinearRegression(featuresCol="features", labelCol="rating", regParam=0.1).fit(tr)
    scored = model.transform(assemble.transform(_bias_features(train, test)))
    return scored.select("user_id", "movie_id", "rating",
                         F.least(F.greatest("prediction", F.lit(0.5)), F.lit(5.0)).alias("prediction"))


def recommend(ratings: DataFrame, k: int = 10) -> DataFrame:
    """ALS on explicit ratings (each user's latest rating held out when they have three or more);
    the k best movies each user has not rated in training.

    The factors model the deviation from the training mean, so strong
    regularisation pulls scores toward the mean rather than toward zero.

    Users are banded by the number of their ratings, to the next power of two.
    A band's candidate lists are long enough to survive removing everything its
    users rated, so no user is short of k movies and no list is much longer
    than its user's history.
    """
    v = valid_ratings(ratings)
    per_user = v.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.max_by("movie_id", F.struct("rated_at", "movie_id")).alias("_last"))
    train = v.join(per_user, "user_id").where((F.col("_n") < 3) | (F.col("movie_id") != F.col("_last"))).select("user_id", "movie_id", "rating")
    mu = train.agg(F.avg("rating")).first()[0]
    users, movies = _numbered(train, "user_id"), _numbered(train, "movie_id")
    als = ALS(userCol="user_no", itemCol="movie_no", ratingCol="_resid", rank=8, regParam=0.5, maxIter=10,
              seed=SEED, coldStartStrategy="drop")
    model = als.fit(train.withColumn("_resid", F.col("rating") - F.lit(mu)).join(users, "user_id").join(movies, "movie_id"))
    band = F.ceil(F.log2(F.count(F.lit(1)))).cast("int")
    banded = train.groupBy("user_id").agg(band.alias("band")).join(users, "user_id")
    bands = [r["band"] for r in banded.select("band").distinct().orderBy("band").collect()]
    lists = [model.recommendForUserSubset(banded.where(F.col("band") == b), k + 2 ** b) for b in bands]
    if not lists:
        return ratings.sparkSession.createDataFrame([], "user_id long, position int, movie_id long, score double")
    flat = reduce(DataFrame.unionByName, lists).select("user_no", F.explode("recommendations").alias("_r")).select(
        "user_no", F.col("_r.movie_no").alias("movie_no"), (F.lit(mu) + F.col("_r.rating")).cast("double").alias("score"))
    named = flat.join(users, "user_no").join(movies, "movie_no")
    unrated = named.join(train.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    pos = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("movie_id")))
    return unrated.withColumn("position", pos.cast("int")).where(F.col("position") <= k).select(
        F.col("user_id").cast("bigint"), "position", F.col("movie_id").cast("bigint"), "score")


SIMILAR_MOVIES_SQL = """
WITH r AS (
  SELECT user_id, movie_id, max_by(rating, (rated_at, rating)) AS rating FROM ratings
  WHERE rating BETWEEN 0.5 AND 5.0 GROUP BY user_id, movie_id),
m AS (SELECT movie_id, sqrt(sum(rating * rating)) AS size FROM r GROUP BY movie_id HAVING count(*) >= 5)
SELECT a.movie_id AS movie_i, b.movie_id AS movie_j, sum(a.rating * b.rating) / max(x.size * y.size) AS similarity
FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
JOIN m x ON x.movie_id = a.movie_id JOIN m y ON y.movie_id = b.movie_id
GROUP BY a.movie_id, b.movie_id
"""


def similar_movies(ratings: DataFrame, threshold: float = 0.1, least_raters: int = 5, quality: float = 150.0) -> DataFrame:
    """Pairs of movies with a cosine of their ratings of about ``threshold`` or more: movie_i, movie_j, similarity.

    A rating takes part with a chance that falls with the size of its movie's column, and counts for more
    in return. So popular movies, which make most of a heavy rater's pairs, are thinned out, while the
    estimate stays right on average; its relative error at the threshold is about 1 / sqrt(quality). A
    threshold of 0 uses every rating and is exact.
    """
    latest = valid_ratings(ratings)
    sizes = latest.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("size"), F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= least_raters).drop("n")
    enough = math.sqrt(quality / threshold) * 5 if threshold else math.inf  # 5: the largest rating
    chance = F.least(F.lit(1.0), F.lit(enough) / F.col("size"))
    draw = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(1 << 30)) / float(1 << 30)
    kept = latest.join(sizes, "movie_id").where(draw < chance).select(
        "user_id", "movie_id", (F.col("rating") / F.col("size") / chance).alias("share"))
    one, other = (kept.select("user_id", F.col("movie_id").alias(f"movie_{c}"), F.col("share").alias(f"share_{c}")) for c in "ij")
    return one.join(other, "user_id").where("movie_i < movie_j").groupBy("movie_i", "movie_j").agg(
        F.sum(F.col("share_i") * F.col("share_j")).alias("similarity")).where(F.col("similarity") >= threshold)


def audience_groups(pairs: DataFrame, k: int = 8, rounds: int = 20) -> DataFrame:
    """Movies grouped by power iteration over the graph of similar pairs: movie_id, audience_group.

    Movies without a similar one are in no group.
    """
    edges = pairs.select(F.col("movie_i").alias("src"), F.col("movie_j").alias("dst"), F.col("similarity").alias("weight"))
    clusters = PowerIterationClustering(k=k, maxIter=rounds, initMode="degree", weightCol="weight").assignClusters(edges)
    return clusters.select(F.col("id").alias("movie_id"), F.col("cluster").alias("audience_group"))


def co_rating_product(ratings: DataFrame) -> DataFrame:
    """Entries of R^T R for the user-by-movie rating matrix (both orders and the diagonal), with the
    number of users behind each entry; a join on the user index and a sum.

    The product is symmetric: each pair of movies is summed in one order and then turned round.
    """
    r = valid_ratings(ratings).select("user_id", "movie_id", "rating")
    a = r.select("user_id", F.col("movie_id").alias("movie_i"), F.col("rating").alias("_ri"))
    b = r.select("user_id", F.col("movie_id").alias("movie_j"), F.col("rating").alias("_rj"))
    half = a.join(b, "user_id").where("movie_i IS NULL OR movie_i <= movie_j").groupBy("movie_i", "movie_j").agg(
        F.sum(F.col("_ri") * F.col("_rj")).alias("value"), F.count(F.lit(1)).alias("users"))
    entry = F.struct("movie_i", "movie_j")
    turned = F.struct(F.col("movie_j").alias("movie_i"), F.col("movie_i").alias("movie_j"))
    orders = F.when(F.col("movie_i").eqNullSafe(F.col("movie_j")), F.array(entry)).otherwise(F.array(entry, turned))
    return half.select(F.explode(orders).alias("_e"), "value", "users").select("_e.*", "value", "users")


def transpose(entries: DataFrame, i: str = "i", j: str = "j") -> DataFrame:
    return entries.select(F.col(j).alias(i), F.col(i).alias(j), *[c for c in entries.columns if c not in (i, j)])


def add_matrices(a: DataFrame, b: DataFrame, i: str = "i", j: str = "j", value: str = "value",
                 sign: float = 1.0) -> DataFrame:
    """Entry-wise a + sign * b over (i, j, value) tables; entries that cancel are dropped."""
    both = a.select(i, j, F.col(value)).unionByName(b.select(i, j, (F.lit(sign) * F.col(value)).alias(value)))
    return both.groupBy(i, j).agg(F.sum(value).alias(value)).where(F.col(value) != 0)


def row_sums(entries: DataFrame, i: str = "i", value: str = "value") -> DataFrame:
    return entries.groupBy(i).agg(F.sum(value).alias("sum"))
