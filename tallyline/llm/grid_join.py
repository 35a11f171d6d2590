"""Near-duplicate embeddings by an epsilon grid order join.

Vectors of length one with a cosine of at least c lie within a distance of
epsilon = sqrt(2 - 2c), and so do their projections. Vectors are laid on a grid
of cells that wide on their leading principal dimensions and sorted by label and
cell. The sorted sequence is cut into blocks. Two blocks are joined only if their
cells touch in every dimension; a join halves both sequences again and again and
skips the halves that are provably apart, down to small pieces that are compared
in double precision.

Equal vectors are one vector with a weight. A join of two blocks returns one row
per vector, never pairs: its number of links, and the smallest vector that it is
connected to there.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.graph import linked_components
from tallyline.session import Stages

BLOCK = 2048   # vectors in a block
PIECE = 256    # vectors in the smallest pieces that are compared whole
_BLOCK_SCHEMA = ("block string, label string, length int, low array<int>, high array<int>, "
                 "ids array<long>, weights array<long>, cells binary, data binary")


def _unit(data: np.ndarray) -> np.ndarray:
    data = data / np.abs(data).max(axis=1, keepdims=True)  # squares can't overflow or vanish
    return data / np.linalg.norm(data, axis=1, keepdims=True)


def _cells(axes: np.ndarray, epsilon: float, columns: list[str]):
    """Adds each vector's grid cells."""
    def run(batches):
        for b in batches:
            lists = b.column(2)
            rows = [np.array(v.as_py(), float) for v in lists]
            out = np.zeros((len(rows), axes.shape[1]), np.int32)
            for i, v in enumerate(rows):
                out[i] = np.floor(_unit(v[None])[0] @ axes[:len(v)] / epsilon)
            yield pa.RecordBatch.from_arrays([*b.columns, *(pa.array(c) for c in out.T)], [*b.schema.names, *columns])
    return run


def _blocks(batches):
    """Packs each run of vectors with one label and length, in sorted order, into blocks."""
    task, made = TaskContext.get().partitionId(), 0
    waiting: list[tuple] = []  # (label, length, id, weight, vector, cells...)

    def packed():
        nonlocal made
        made += 1
        cells, data = np.array([r[5:] for r in waiting], np.int32), np.array([r[4] for r in waiting], float)
        short = data.astype(np.float32)
        data = short if (short == data).all() else data  # single precision where nothing is lost
        values = [f"{task:08d}-{made:08d}", waiting[0][0], waiting[0][1], cells.min(0), cells.max(0),
                  [r[2] for r in waiting], [r[3] for r in waiting], cells.tobytes(), data.tobytes()]
        kinds = [pa.string(), pa.string(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()),
                 pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                          ["block", "label", "length", "low", "high", "ids", "weights", "cells", "data"])

    for b in batches:
        for row in zip(*(c.to_pylist() for c in b.columns)):
            if waiting and (row[:2] != waiting[0][:2] or len(waiting) == BLOCK):
                yield packed()
                waiting = []
            waiting.append(row)
    if waiting:
        yield packed()


def _join(a, b, same: bool, cosine: float, found: list) -> None:
    """Collect positions of linked vectors of two sequences of (first position, cells, data)."""
    (i, ca, xa), (j, cb, xb) = a, b
    if (ca.min(0) > cb.max(0) + 1).any() or (cb.min(0) > ca.max(0) + 1).any():
        return
    if len(xa) <= PIECE and len(xb) <= PIECE:
        left, right = np.nonzero(np.triu(xa @ xa.T >= cosine, 1) if same else xa @ xb.T >= cosine)
        found.append((left + i, right + j))
        return
    halves = lambda s: [s] if len(s[2]) <= PIECE else [
        (s[0], s[1][:len(s[2]) // 2], s[2][:len(s[2]) // 2]), (s[0] + len(s[2]) // 2, s[1][len(s[2]) // 2:], s[2][len(s[2]) // 2:])]
    for x, p in enumerate(halves(a)):
        for y, q in enumerate(halves(b)):
            if not same or x <= y:
                _join(p, q, same and x == y, cosine, found)


def _smallest_connected(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For positions 0..n-1, the smallest position reachable over the links."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[left], low[right])
        new = low.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        np.minimum.at(new, low, new)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _join_blocks(dims: int, cosine: float):
    """One row per linked vector of a pair of blocks: its links there, and the smallest vector connected to it."""
    def run(batches):
        for b in batches:
            out = ([], [], [])
            cols = {name: b.column(k) for k, name in enumerate(b.schema.names)}
            for k in range(len(b)):
                same = cols["a_block"][k].as_py() == cols["b_block"][k].as_py()
                sides = []
                for s in ("a", "b"):
                    ids, raw = np.array(cols[f"{s}_ids"][k].as_py()), cols[f"{s}_data"][k].as_py()
                    kind = np.float32 if len(raw) == 4 * len(ids) * cols["length"][k].as_py() else np.float64
                    sides.append((ids, np.array(cols[f"{s}_weights"][k].as_py()),
                                  np.frombuffer(cols[f"{s}_cells"][k].as_py(), np.int32).reshape(len(ids), dims),
                                  _unit(np.frombuffer(raw, kind).reshape(len(ids), -1).astype(float))))
                (ia, wa, ca, xa), (ib, wb, cb, xb) = sides
                shift = 0 if same else len(ia)
                found: list = []
                _join((0, ca, xa), (shift, cb, xb), same, cosine, found)
                if not found:
                    continue
                left, right = (np.concatenate([f[s] for f in found]) for s in (0, 1))
                ids, weights = (ia, wa) if same else (np.concatenate([ia, ib]), np.concatenate([wa, wb]))
                order = np.argsort(ids, kind="stable")
                rank = np.empty_like(order)
                rank[order] = np.arange(len(order))
                links = np.bincount(left, weights[right], len(ids)) + np.bincount(right, weights[left], len(ids))
                low = ids[order][_smallest_connected(len(ids), rank[left], rank[right])][rank]
                some = links > 0
                for col, v in zip(out, (ids[some], links[some].astype(np.int64), low[some])):
                    col.append(v)
            flat = [np.concatenate(c) if c else np.empty(0, np.int64) for c in out]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in flat], ["id", "links", "low"])
    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, dims: int = 6, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per input row.

    Two vectors are linked when their labels are equal and their cosine is at
    least ``cosine``. component_id is the smallest id reachable over links,
    itself included. Vectors without a label, missing or zero vectors, vectors
    with a missing or non-finite component, vectors of different lengths and
    rows without an id link with nothing. Rows that repeat an id and a vector
    count as vectors of their own. An empty table gives an empty result.
    """
    stages = Stages(vectors.sparkSession, "grid-join")
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = stages.write(rows.where("usable").groupBy("label", "v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"))
                            .select("label", "id", "v", "weight"))
    length = distinct.agg(F.max(F.size("v"))).first()[0]
    alone = rows.where("not usable").select(F.col("id").alias("vec_id"), F.lit(0).cast("bigint").alias("n_links"),
                                            F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if length is None:
        return alone

    scale = F.array_max(F.transform("v", F.abs))
    padded = F.concat(F.transform("v", lambda x: x / scale), F.array_repeat(F.lit(0.0), F.lit(length) - F.size("v")))
    dims = min(dims, length)
    axes = PCA(k=dims, inputCol="x", outputCol="y").fit(distinct.select(array_to_vector(padded).alias("x"))).pc.toArray()
    epsilon = math.sqrt(max(0.0, 2 - 2 * cosine)) * (1 + 1e-9) + 1e-9
    columns = [f"c{i}" for i in range(dims)]
    celled = distinct.mapInArrow(_cells(axes, epsilon, columns), "label string, id long, v array<double>, weight long, "
                                 + ", ".join(f"{c} int" for c in columns))
    sequence = ["label", "length", *columns, "id"]
    blocks = stages.write(celled.withColumn("length", F.size("v")).repartitionByRange(*sequence).sortWithinPartitions(*sequence)
                          .select("label", "length", "id", "weight", "v", *columns).mapInArrow(_blocks, _BLOCK_SCHEMA))

    # blocks whose cells touch in every dimension; the first dimension's cells are the join key
    outline = blocks.select("block", "label", "length", "low", "high")
    slots = lambda side, margin: outline.select(
        "label", "length", *[F.col(c).alias(f"{side}_{c}") for c in ("block", "low", "high")],
        F.explode(F.sequence(F.col("low")[0] - margin, F.col("high")[0] + margin)).alias("slot"))
    touch = F.lit(True)
    for i in range(dims):
        touch &= (F.col("a_low")[i] <= F.col("b_high")[i] + 1) & (F.col("b_low")[i] <= F.col("a_high")[i] + 1)
    once = F.col("slot") == F.greatest(F.col("a_low")[0], F.col("b_low")[0] - 1)
    pairs = slots("a", 0).join(slots("b", 1), ["label", "length", "slot"]).where((F.col("a_block") <= F.col("b_block")) & touch & once)
    side = lambda s: blocks.select(F.col("block").alias(f"{s}_block"), *[F.col(c).alias(f"{s}_{c}") for c in ("ids", "weights", "cells", "data")])
    joined = pairs.select("a_block", "b_block", "length").join(side("a"), "a_block").join(side("b"), "b_block")
    found = stages.write(joined.mapInArrow(_join_blocks(dims, cosine), "id long, links long, low long"))

    groups = linked_components(found.select(F.col("id").alias("src"), F.col("low").alias("dst")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_vector = distinct.join(links, "id", "left").join(groups.withColumnRenamed("label", "component"), "id", "left").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = rows.where("usable").join(of_vector, ["label", "v"]).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    return linked.unionByName(alone)
