"""Exact search of the highest inner products by segment statistics.

Vectors are whole numbers, floor(scale * x) for every component x. For the inner
product q.x = (|q|^2 + |x|^2 - d^2) / 2, a lower bound of the distance d gives an
upper bound of the score. Cut into segments, two vectors are at least as far apart
as the means and the standard deviations of their segments say:

    d^2 >= sum over segments of length * ((mean difference)^2 + (deviation difference)^2)

The bounds get tighter with shorter segments. Pairs are tested from long to short
segments against the query's k-th best score so far; only survivors get an exact
score.

Queries and candidates are dealt out over a grid of tasks: each group of queries
meets each group of candidates in one cell. A task holds the queries of one cell
and streams the candidates past them, so its memory doesn't grow with the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import Stages

QUERY_GROUP = 8192     # queries in a cell, about
SEGMENTS = (16, 4, 2)  # lengths, from coarse to fine
_ROWS, _COLUMNS = 1024, 4096  # pairs that are bounded at once
_EXACT = 2.0 ** 53     # doubles hold whole numbers up to here
_ROUNDING = 1e-12      # of a bound, as a share of the product of norms
_FOUND = "query_row long, query_id long, vec_id long, score long"


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null for vectors with null or non-finite components."""
    values = vector.cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * scale)))


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of each row's segments, weighted so that their inner product bounds that of the rows."""
    segments = -(-vectors.shape[1] // length)
    spare = segments * length - vectors.shape[1]
    parts = np.pad(vectors, ((0, 0), (0, spare))).reshape(len(vectors), segments, length)
    return np.concatenate([parts.mean(axis=2), parts.std(axis=2)], axis=1) * np.sqrt(length)


class _Search:
    """The k best candidates so far of each query of one cell."""

    def __init__(self, rows, ids, vectors, k: int):
        self.rows, self.ids, self.vectors, self.k = rows, ids, vectors, k
        self.levels = [segment_statistics(vectors, n) for n in SEGMENTS]
        self.norms = np.linalg.norm(vectors, axis=1)
        self.floor = np.full(len(rows), -np.inf)  # the k-th best score
        self.best = np.zeros((3, 0), np.int64)    # query position, score, candidate id

    def _add(self, rows, ids, vectors, norms, i, j, scores) -> None:
        """Keep each query's k best, with the pairs (i, j) of queries and candidates and their scores."""
        other = self.rows[i] != rows[j]
        i, j, scores = i[other], j[other], scores[other]
        large = self.norms[i] * norms[j] >= _EXACT
        exact = np.where(large, 0, scores).astype(np.int64)
        for at in np.flatnonzero(large):
            exact[at] = sum(int(x) * int(y) for x, y in zip(self.vectors[i[at]], vectors[j[at]]))
        found = np.concatenate([self.best, np.stack([i, exact, ids[j]])], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        starts = np.searchsorted(found[0], np.arange(len(self.rows)))
        place = np.arange(found.shape[1]) - starts[found[0]]
        self.best = found[:, place < self.k]
        last = found[:, place == self.k - 1]
        self.floor[last[0]] = last[1]

    def compare(self, rows, ids, vectors) -> None:
        """Test candidates against all queries."""
        norms = np.linalg.norm(vectors, axis=1)
        levels = [segment_statistics(vectors, n) for n in SEGMENTS]
        for at in range(0, len(self.rows), _ROWS):
            part = slice(at, at + _ROWS)
            slack = _ROUNDING * np.outer(self.norms[part], norms)
            bound = self.levels[0][part] @ levels[0].T + slack
            if np.isneginf(self.floor[part]).any():  # promising candidates first: they set the bar
                width = min(4 * self.k + 1, bound.shape[1])
                j = np.argpartition(-(self.levels[-1][part] @ levels[-1].T), width - 1, axis=1)[:, :width].ravel()
                i = np.repeat(np.arange(len(bound)), width)
                bound[i, j] = -np.inf
                self._add(rows, ids, vectors, norms, i + at, j, np.einsum("ij,ij->i", self.vectors[i + at], vectors[j]))
            alive = (bound >= self.floor[part, None]) & (bound > -np.inf)
            for mine, theirs in zip(self.levels[1:], levels[1:]):
                alive &= mine[part] @ theirs.T + slack >= self.floor[part, None]
            across, down = np.flatnonzero(alive.any(axis=0)), np.flatnonzero(alive.any(axis=1))
            scores = self.vectors[part][down] @ vectors[across].T
            good = alive[np.ix_(down, across)] & (scores + slack[np.ix_(down, across)] >= self.floor[part][down, None])
            i, j = np.nonzero(good)
            self._add(rows, ids, vectors, norms, down[i] + at, across[j], scores[i, j])

    def found(self) -> pa.RecordBatch:
        at, score, candidate = self.best
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (self.rows[at], self.ids[at], candidate, score)],
                                          ["query_row", "query_id", "vec_id", "score"])


def _search_cells(k: int):
    """Runs through sorted cells: the queries of each come before its candidates."""
    def run(batches):
        cell, search, queries = None, None, []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(keys)]):
                size, key, candidate = (int(x) for x in keys[start])
                if (size, key) != cell:
                    if search:
                        yield search.found()
                    cell, search, queries = (size, key), None, []
                rows, ids = (batch.column(i).slice(start, stop - start).to_numpy() for i in (3, 4))
                data = batch.column(5).slice(start, stop - start).flatten().to_numpy().reshape(stop - start, size).astype(float)
                if not candidate:
                    queries.append((rows, ids, data))
                    continue
                if queries and not search:
                    search = _Search(*(np.concatenate(part) for part in zip(*queries)), k)
                if search:
                    for at in range(0, len(rows), _COLUMNS):
                        search.compare(*(x[at:at + _COLUMNS] for x in (rows, ids, data)))
        if search:
            yield search.found()
    return run


def highest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's k highest inner products with all other rows: query_id, rank, vec_id, score.

    ``is_query`` marks the rows to search for. Ties go to the smaller id; a query
    with fewer than k partners gets all of them. Rows take no part if their id or
    vector is null or a component is null, NaN or infinite. Only vectors of equal
    length are compared. A row is never its own partner, but an equal row is one;
    a query that occurs twice is answered twice. Ids must be whole numbers. A
    score that 64 bits can't hold is an error. An empty table, or one without
    queries, gives an empty result.
    """
    spark = vectors.sparkSession
    stages = Stages(spark, "vector-search")
    rows = stages.write(vectors.select(
        F.monotonically_increasing_id().alias("row"), vectors[id_col].cast("bigint").alias("id"),
        whole_numbers(vectors[vector_col], scale).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"),
    ).where("id is not null and vector is not null"))
    groups = max(1, -(-rows.where("query").count() // QUERY_GROUP))
    strips = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def dealt(side: DataFrame, own: int, others: int, candidate: int) -> DataFrame:
        """Each row in all cells of its group's row or column of the grid."""
        mine = F.pmod(F.xxhash64("row"), F.lit(own))
        cells = F.transform(F.sequence(F.lit(0), F.lit(others - 1)),
                            lambda other: mine * strips + other if not candidate else other.cast("bigint") * strips + mine)
        return side.select(F.size("vector").cast("bigint").alias("size"), F.explode(cells).alias("cell"),
                           F.lit(candidate).cast("bigint").alias("candidate"), "row", "id", "vector")

    grid = dealt(rows.where("query"), groups, strips, 0).unionByName(dealt(rows, strips, groups, 1))
    found = grid.repartition("size", "cell").sortWithinPartitions("size", "cell", "candidate").mapInArrow(_search_cells(k), _FOUND)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
