"""Statistics over the monthly sales columns and the clickstream: similarity, correlation,
independence and goodness-of-fit tests.

Everything row-sized runs as Spark aggregations or MLlib's distributed
statistics; only the small result matrices (12 x 12) come to the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest, Correlation, KolmogorovSmirnovTest, Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.sales import any_null
from tallyline.tables import MONTH_COLUMNS


def complete_months(df: DataFrame) -> DataFrame:
    return df.where(~any_null(MONTH_COLUMNS)).select(*[F.col(c).cast("double").alias(c) for c in MONTH_COLUMNS])


def column_similarity(df: DataFrame) -> DataFrame:
    """Gramian, sample covariance and cosine similarity of every month pair i <= j, in one aggregation."""
    rows = complete_months(df)
    idx = range(len(MONTH_COLUMNS))
    aggs = []
    for i in idx:
        aggs.append(F.sum(F.col(MONTH_COLUMNS[i]) * F.col(MONTH_COLUMNS[i])).alias(f"ss{i}"))
        for j in idx:
            if j >= i:
                a, b = MONTH_COLUMNS[i], MONTH_COLUMNS[j]
                aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"g{i}_{j}"))
                aggs.append(F.covar_samp(a, b).alias(f"c{i}_{j}"))
    one = rows.agg(*aggs)
    entries = [F.struct(F.lit(i + 1).alias("month_i"), F.lit(j + 1).alias("month_j"),
                        F.col(f"g{i}_{j}").alias("gram"), F.col(f"c{i}_{j}").alias("covariance"),
                        (F.col(f"g{i}_{j}") / F.sqrt(F.col(f"ss{i}") * F.col(f"ss{j}"))).alias("cosine"))
               for i in idx for j in idx if j >= i]
    return one.select(F.inline(F.array(*entries)))


def vector_summary(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Per-month mean and sample variance with Pearson and Spearman (average-rank) correlation matrices."""
    rows = complete_months(df).select(array_to_vector(F.array(*MONTH_COLUMNS)).alias("v"))
    summary = rows.select(Summarizer.metrics("mean", "variance").summary(F.col("v")).alias("s")).first()["s"]
    pearson = Correlation.corr(rows, "v", "pearson").first()[0].toArray()
    spearman = Correlation.corr(rows, "v", "spearman").first()[0].toArray()
    n = len(MONTH_COLUMNS)
    out = [(i + 1, j + 1, float(summary["mean"][i]), float(summary["variance"][i]),
            float(pearson[i][j]), float(spearman[i][j])) for i in range(n) for j in range(n)]
    return spark.createDataFrame(out, "month_i int, month_j int, mean_i double, variance_i double, "
                                      "pearson double, spearman double")


def month_chi_square(spark: SparkSession, df: DataFrame, threshold: int = 50_000, groups: int = 9,
                     keep: int = 3) -> DataFrame:
    """Chi-square independence of each 'month above threshold' indicator and the product group;
    the ``keep`` months with the smallest p-values (ties to the earlier month) are selected."""
    rows = df.where(~any_null(MONTH_COLUMNS) & F.col("product_group_id").between(1, groups))
    data = rows.select(F.col("product_group_id").cast("double").alias("label"),
                       array_to_vector(F.array(*[(F.col(c) > threshold).cast("double") for c in MONTH_COLUMNS]))
                       .alias("features"))
    res = ChiSquareTest.test(data, "features", "label").first()
    stats = [(m + 1, float(res.statistics[m]), int(res.degreesOfFreedom[m]), float(res.pValues[m]))
             for m in range(len(MONTH_COLUMNS))]
    chosen = {m for m, *_ in sorted(stats, key=lambda t: (t[3], t[0]))[:keep]}
    return spark.createDataFrame([(m, s, d, p, m in chosen) for m, s, d, p in stats],
                                 "month int, statistic double, df int, p_value double, selected boolean")


def hypothesis_tests(spark: SparkSession, views: DataFrame) -> DataFrame:
    """Chi-square independence of test arm and status class; KS fit of log latency to a normal law."""
    arms = views.where(F.col("variant").isNotNull()).select(
        F.when(F.col("variant") == "A", 0.0).when(F.col("variant") == "B", 1.0)
        .otherwise(F.xxhash64("variant").cast("double")).alias("label"),
        array_to_vector(F.array(F.floor(F.col("status") / 100).cast("double"))).alias("features"))
    chi = ChiSquareTest.test(arms, "features", "label").first()
    logs = views.where(F.col("latency_ms") > 0).select(F.log("latency_ms").alias("x"))
    m = logs.agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd")).first()
    ks = KolmogorovSmirnovTest.test(logs, "x", "norm", float(m["mean"]), float(m["sd"])).first()
    n = logs.count()
    rows = [("chi_square", float(chi.statistics[0]), int(chi.degreesOfFreedom[0]), float(chi.pValues[0])),
            ("ks_normal", float(ks.statistic), None, kolmogorov_sf(math.sqrt(n) * float(ks.statistic)))]
    return spark.createDataFrame(rows, "test string, statistic double, df int, p_value double")


def kolmogorov_sf(x: float, terms: int = 100) -> float:
    """P(K > x) for the asymptotic Kolmogorov distribution: 2 * sum (-1)^(k-1) exp(-2 k^2 x^2)."""
    if x <= 0:
        return 1.0
    total = sum((-1) ** (k - 1) * math.exp(-2.0 * k * k * x * x) for k in range(1, terms + 1))
    return min(1.0, max(0.0, 2.0 * total))
