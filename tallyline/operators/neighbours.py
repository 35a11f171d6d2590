"""Approximate nearest neighbours of vectors by a forest of random partition trees.

Each tree cuts the space by hyperplanes between random pairs of vectors, at the
median, until a part holds few vectors. Close vectors mostly fall into the same
part of at least one tree, so only vectors that share a part are compared. The
hyperplanes are fitted on a bounded sample; every vector is indexed.

Equal vectors are one vector with a list of its smallest ids, so they are always
found and a large group of them costs no more than one vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import Stages

SAMPLE = 50_000  # vectors that the hyperplanes are fitted on, at most
_NEAR = "row long, other long, distance double, ids array<long>"


class PartitionTree:
    """Hyperplanes of one tree: at node i, vectors beyond ``cuts[i]`` along ``normals[i]`` go right."""

    def __init__(self, sample: np.ndarray, least: int, rng: np.random.Generator):
        self.normals, self.cuts, self.left, self.right = [], [], [], []
        waiting = [(np.arange(len(sample)), None, None)]
        for rows, links, holder in waiting:
            node = len(self.cuts)
            if links is not None:
                links[holder] = node
            a, b = sample[rng.choice(rows, 2)] if len(rows) else np.zeros((2, sample.shape[1]))
            along = sample[rows] @ (a - b)
            cut = np.median(along) if len(rows) else 0.0
            self.normals.append(a - b)
            self.cuts.append(cut)
            self.left.append(-1)
            self.right.append(-1)
            beyond = along > cut
            if len(rows) > least and 0 < beyond.sum() < len(rows):
                waiting += [(rows[~beyond], self.left, node), (rows[beyond], self.right, node)]
        self.normals, self.cuts, self.left, self.right = map(np.array, (self.normals, self.cuts, self.left, self.right))

    def part(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        node = np.zeros(len(vectors), int)
        while True:
            inner = np.flatnonzero(self.left[node] >= 0)
            if not len(inner):
                return node
            at = node[inner]
            beyond = np.einsum("ij,ij->i", vectors[inner], self.normals[at]) > self.cuts[at]
            node[inner] = np.where(beyond, self.right[at], self.left[at])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(float)


def _parts(trees: list[PartitionTree]):
    def run(batches):
        for b in batches:
            vectors = _matrix(b.column(2))
            parts = np.stack([t.part(vectors) for t in trees], axis=1) if len(b) else np.empty((0, len(trees)), int)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(parts.tolist(), pa.list_(pa.int64()))], [*b.schema.names, "parts"])
    return run


def _closest(k: int):
    """The k closest other vectors within a part."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        rows, ids = table.column("row").to_numpy(), table.column("ids").to_pylist()
        vectors = _matrix(table.column("vector").combine_chunks())
        squares = (vectors ** 2).sum(axis=1)
        found = []
        for at in range(0, len(rows), 512):
            block = vectors[at:at + 512]
            apart = squares - 2 * block @ vectors.T  # and the row's own square, which is the same for all
            apart[np.arange(len(block)), np.arange(len(block)) + at] = np.inf
            width = min(k, len(rows) - 1)
            near = np.argpartition(apart, max(width - 1, 0), axis=1)[:, :width]
            i, j = np.repeat(np.arange(len(block)), width) + at, near.ravel()
            found.append(np.stack([i, j]))
        i, j = np.concatenate(found, axis=1)
        distance = np.sqrt(((vectors[i] - vectors[j]) ** 2).sum(axis=1))
        return pa.table({"row": rows[i], "other": rows[j], "distance": distance, "ids": pa.array([ids[x] for x in j], pa.list_(pa.int64()))})
    return run


def _check(vectors: DataFrame, vector: Column) -> None:
    """Vectors must be of one length and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    shortest, longest, usable = vectors.agg(F.min(F.size(vector)), F.max(F.size(vector)), F.min(finite)).first()
    if shortest != longest or usable is False:
        raise ValueError("vectors differ in length or hold numbers that are missing or not finite")


def nearest_neighbours(vectors: DataFrame, k: int = 10, trees: int = 12, part_size: int = 1500, id_col: str = "vec_id",
                       vector_col: str = "embedding", seed: int = 11) -> DataFrame:
    """The k nearest other vectors of each: vec_id, position, neighbour_id, distance (exact, Euclidean).

    More ``trees`` and larger parts find more of the true neighbours and cost in
    proportion. Rows without a vector are left out; ids must be unique whole
    numbers. Vectors of different lengths, or with missing or infinite numbers,
    are an error.
    """
    stages = Stages(vectors.sparkSession, "neighbours")
    given = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).where("vector is not null")
    _check(given, F.col("vector"))
    # the k + 1 smallest ids of equal vectors are all that any neighbour list can need
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = stages.write(given.withColumn("rank", rank).where(F.col("rank") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids")).select(F.col("ids")[0].alias("row"), "ids", "vector"))
    n = distinct.count()
    rng = np.random.default_rng(seed)
    sample = [r.vector for r in distinct.orderBy(F.xxhash64("row", F.lit(seed))).limit(SAMPLE).select("vector").collect()]
    sample = np.array(sample or np.zeros((0, 1)), float)
    least = max(8, part_size * len(sample) // max(n, 1))
    forest = [PartitionTree(sample, least, rng) for _ in range(trees)]

    placed = distinct.mapInArrow(_parts(forest), f"row long, ids array<long>, vector {given.schema['vector'].dataType.simpleString()}, parts array<long>")
    near = placed.select("row", "ids", "vector", F.posexplode("parts").alias("tree", "part")) \
        .groupBy("tree", "part").applyInArrow(_closest(k), _NEAR)
    best = near.groupBy("row", "other").agg(F.first("distance").alias("distance"), F.first("ids").alias("ids")) \
        .groupBy("row").agg(F.slice(F.sort_array(F.collect_list(F.struct("distance", "other", "ids"))), 1, k).alias("near"))
    others = F.flatten(F.transform("near", lambda o: F.transform(o["ids"], lambda i: F.struct(o["distance"].alias("distance"), i.alias("id")))))
    equal = F.transform("ids", lambda i: F.struct(F.lit(0.0).alias("distance"), i.alias("id")))
    lists = distinct.join(best, "row", "left").select(
        "vector", F.concat(equal, F.coalesce(others, F.array().cast("array<struct<distance:double,id:bigint>>"))).alias("near"))
    own = F.slice(F.filter("near", lambda o: o["id"] != F.col("id")), 1, k)
    return given.join(lists, "vector").select("id", F.posexplode(own).alias("at", "o")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("position"), F.col("o.id").alias("neighbour_id"), F.col("o.distance").alias("distance"))
