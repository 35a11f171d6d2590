"""Models updated on every micro-batch of the page-view stream: k-means on log latency, a least-squares
line of log latency over hour of day, and a logistic model of server errors on log latency.

Each batch is first scored with the models as they stand (so the scores are
honest forecasts), then the models are updated from aggregates of the batch
computed by Spark. Only the handful of model numbers live on the driver; they
are written with each batch's scores, so a restarted stream picks up the
model of the last completed batch.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import tables
from tallyline.streaming.runner import has_batches, BATCH_COLUMN, file_stream, read_batches, run_available

INITIAL_CENTRES = [3.0, 4.5, 6.0]


def _features(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("latency_ms") >= 0).select(
        F.log1p("latency_ms").alias("x"), (F.hour("ts") / 24.0).alias("h"),
        (F.col("status") >= 500).cast("double").alias("err"))


def _initial_state() -> dict:
    return {"centres": list(INITIAL_CENTRES), "weights": [0.0] * len(INITIAL_CENTRES),
            "xtx": [0.0, 0.0, 0.0], "xty": [0.0, 0.0], "line": [0.0, 0.0], "logit": [-3.0, 0.0]}


def _previous_state(spark: SparkSession, out: str, batch_id: int) -> dict:
    if not has_batches(spark, out):
        return _initial_state()
    rows = spark.read.parquet(out).where(F.col(BATCH_COLUMN) < batch_id)
    last = rows.orderBy(F.col(BATCH_COLUMN).desc()).limit(1).collect()
    if not last:
        return _initial_state()
    r = last[0]
    return {"centres": list(r["centres"]), "weights": list(r["weights"]), "xtx": list(r["xtx"]),
            "xty": list(r["xty"]), "line": list(r["line_coef"]), "logit": list(r["logit_coef"])}


def _nearest(centres):
    expr = None
    best = None
    for i, c in enumerate(centres):
        d = (F.col("x") - F.lit(c)) ** 2
        if expr is None:
            expr, best = F.lit(i), d
        else:
            expr = F.when(d < best, F.lit(i)).otherwise(expr)
            best = F.least(best, d)
    return expr, best


def update_models(batch: DataFrame, state: dict) -> tuple[dict, dict]:
    """Score the batch with ``state``, then return (scores, updated state)."""
    rows = _features(batch)
    cluster, dist = _nearest(state["centres"])
    a0, a1 = state["line"]
    b0, b1 = state["logit"]
    p = 1 / (1 + F.exp(-(F.lit(b0) + F.lit(b1) * F.col("x"))))
    s = rows.agg(
        F.count(F.lit(1)).alias("n"), F.sum(dist).alias("cost"),
        F.avg((F.col("x") - (F.lit(a0) + F.lit(a1) * F.col("h"))) ** 2).alias("mse"),
        F.avg(((p > 0.5).cast("double") == F.col("err")).cast("double")).alias("acc"),
        F.sum("h").alias("sh"), F.sum(F.col("h") * F.col("h")).alias("shh"),
        F.sum("x").alias("sx"), F.sum(F.col("h") * F.col("x")).alias("shx"),
        F.sum(F.col("err") - p).alias("g0"), F.sum((F.col("err") - p) * F.col("x")).alias("g1"),
        F.sum(p * (1 - p)).alias("w00"), F.sum(p * (1 - p) * F.col("x")).alias("w01"),
        F.sum(p * (1 - p) * F.col("x") * F.col("x")).alias("w11")).first()
    per_cluster = {r["c"]: r for r in rows.groupBy(cluster.alias("c")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx")).collect()}
    new = {k: list(v) for k, v in state.items()}
    for i in range(len(new["centres"])):
        if i in per_cluster:
            n_old, n_b = new["weights"][i], per_cluster[i]["n"]
            new["centres"][i] = (new["centres"][i] * n_old + per_cluster[i]["sx"]) / (n_old + n_b)
            new["weights"][i] = n_old + n_b
    if s["n"]:
        xtx = [new["xtx"][0] + s["n"], new["xtx"][1] + s["sh"], new["xtx"][2] + s["shh"]]
        xty = [new["xty"][0] + s["sx"], new["xty"][1] + s["shx"]]
        det = xtx[0] * xtx[2] - xtx[1] * xtx[1]
        if abs(det) > 1e-12:
            new["line"] = [(xtx[2] * xty[0] - xtx[1] * xty[1]) / det, (xtx[0] * xty[1] - xtx[1] * xty[0]) / det]
        new["xtx"], new["xty"] = xtx, xty
        ridge = 1e-6
        h00, h01, h11 = s["w00"] + ridge, s["w01"], s["w11"] + ridge
        hdet = h00 * h11 - h01 * h01
        if abs(hdet) > 1e-12:
            new["logit"] = [b0 + (h11 * s["g0"] - h01 * s["g1"]) / hdet, b1 + (h00 * s["g1"] - h01 * s["g0"]) / hdet]
    scores = {"rows": int(s["n"]), "kmeans_cost": s["cost"], "linear_mse": s["mse"], "logistic_accuracy": s["acc"]}
    return scores, new


def online_models(spark: SparkSession, source: str, work: str) -> DataFrame:
    out = f"{work.rstrip('/')}/online-models/out"
    ckpt = f"{work.rstrip('/')}/online-models/checkpoint"

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        sp = batch.sparkSession
        scores, new = update_models(batch, _previous_state(sp, out, batch_id))
        row = (scores["rows"], _num(scores["kmeans_cost"]), _num(scores["linear_mse"]), _num(scores["logistic_accuracy"]),
               new["centres"], new["weights"], new["xtx"], new["xty"], new["line"], new["logit"])
        return sp.createDataFrame([row], "rows bigint, kmeans_cost double, linear_mse double, logistic_accuracy double, "
                                         "centres array<double>, weights array<double>, xtx array<double>, "
                                         "xty array<double>, line_coef array<double>, logit_coef array<double>")

    run_available(file_stream(spark, source, tables.PAGE_VIEWS), ckpt, out, mode="append", transform=per_batch)
    return read_batches(spark, out).select(BATCH_COLUMN, "rows", "kmeans_cost", "linear_mse", "logistic_accuracy",
                                           "centres", "line_coef", "logit_coef")


def _num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
