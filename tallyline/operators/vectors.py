"""Jobs on numeric vectors: how well labels separate them, orthogonal columns, and a tree of similar profiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.sales import any_null
from tallyline.session import Stages
from tallyline.tables import MONTH_COLUMNS


def label_silhouette(vectors: DataFrame) -> DataFrame:
    """Mean silhouette per label and overall (null label), by squared Euclidean distance.

    The mean distance from a vector to a label's vectors is its distance to
    their mean plus their variance, so one row per label is all that is compared.
    """
    rows = vectors.where("embedding is not null and label is not null").select("label", F.col("embedding").cast("array<double>").alias("x"))
    broken = F.exists("x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    low, high, bad = rows.agg(F.min(F.size("x")), F.max(F.size("x")), F.max(broken)).first()
    if bad or low != high:
        raise ValueError("vectors must have one length and finite numbers")
    vector = array_to_vector("x")
    found = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"), Summarizer.mean(vector).alias("mean"),
                                      Summarizer.variance(vector).alias("variance")).orderBy("label").collect()
    labels, n = [r.label for r in found], np.array([r.n for r in found], float)
    means = np.array([r["mean"].toArray() for r in found])
    spread = np.array([r.variance.toArray().sum() for r in found]) * (n - 1) / np.maximum(n, 1)

    def run(batches):
        for b in batches:
            out = []
            for label, x in zip(b.column(0).to_pylist(), b.column(1)):
                own = labels.index(label)
                away = ((means - np.array(x.as_py())) ** 2).sum(axis=1) + spread
                a = away[own] * n[own] / max(n[own] - 1, 1)
                away[own] = np.inf
                other = away.min()
                out.append(0.0 if n[own] < 2 or max(a, other) == 0 else 1.0 if np.isinf(other) else (other - a) / max(a, other))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(out, pa.float64())], ["label", "silhouette"])

    return rows.mapInArrow(run, "label int, silhouette double").rollup("label").agg(
        F.count(F.lit(1)).alias("vectors"), F.avg("silhouette").alias("silhouette"))


def orthogonal_months(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, factor): each complete row's line of Q, and R as (i, j, value), where months = Q R and R's diagonal is positive."""
    rows = sales.where(~any_null(MONTH_COLUMNS)).select("product_id", "year", F.array(*[F.col(c).cast("double") for c in MONTH_COLUMNS]).alias("months"))
    old_vectors = MLUtils.convertVectorColumnsFromML(rows.select(array_to_vector("months").alias("months")), "months")
    width = len(MONTH_COLUMNS)
    if len(rows.take(width)) < width:
        raise ValueError(f"at least {width} complete rows are needed")
    r = RowMatrix(old_vectors).tallSkinnyQR(computeQ=False).R.toArray()
    if r.shape != (width, width) or (np.abs(np.diag(r)) <= 1e-12 * np.linalg.norm(r, axis=0)).any():
        raise ValueError("the months are linearly dependent")
    r = r * np.sign(np.diag(r))[:, None]
    inverse = np.linalg.inv(r)
    line = [sum((F.col("months")[i] * float(inverse[i, j]) for i in range(1, j + 1)), F.col("months")[0] * float(inverse[0, j])) for j in range(width)]
    factor = sales.sparkSession.createDataFrame(
        [(i + 1, j + 1, float(r[i, j])) for i in range(width) for j in range(i, width)], "i int, j int, value double")
    return rows.select("product_id", "year", F.array(*line).alias("q")), factor


def season_tree(sales: DataFrame, groups: int = 8, seed: int = 42) -> DataFrame:
    """Products by the share of each month in their sales, split in two again and again; ``path`` has one digit per split."""
    stages = Stages(sales.sparkSession, "seasons")
    usable = sales.where(F.forall(F.array(*MONTH_COLUMNS), lambda v: F.coalesce(v.between(1, 100_000), F.lit(False))))
    sums = usable.groupBy("product_id").agg(*[F.sum(c).alias(c) for c in MONTH_COLUMNS])
    whole = sum((F.col(c) for c in MONTH_COLUMNS[1:]), F.col(MONTH_COLUMNS[0]))
    tree = stages.write(sums.select("product_id", F.array(*[F.col(c) / whole for c in MONTH_COLUMNS]).alias("profile"), F.lit("").alias("path")))
    settled: set[str] = set()
    while True:
        leaves = tree.groupBy("path").agg(F.count(F.lit(1)).alias("n"), (F.min("profile") < F.max("profile")).alias("mixed")).collect()
        level = min((len(r.path) for r in leaves if r.mixed and r.path not in settled), default=None)
        due = sorted((r for r in leaves if r.mixed and r.path not in settled and len(r.path) == level), key=lambda r: (-r.n, r.path))
        due = due[:groups - len(leaves)]
        if not due:
            return tree.select("product_id", "profile", "path")
        parts = tree.where(~F.col("path").isin([r.path for r in due]))
        for r in due:
            group = tree.where(F.col("path") == r.path).withColumn("features", array_to_vector("profile"))
            halves = KMeans(k=2, seed=seed, maxIter=500, tol=0.0, predictionCol="half").fit(group)
            if min(halves.summary.clusterSizes) == 0:
                settled.add(r.path)
                parts = parts.unionByName(group.drop("features"))
                continue
            parts = parts.unionByName(halves.transform(group).select("product_id", "profile", F.concat("path", F.col("half").cast("string")).alias("path")))
        tree = stages.write(parts)
