"""Document quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse index vector; a word's vector is the sum of its
neighbours' index vectors over the whole corpus, plus its own. Words share a
fixed number of hash buckets, so the vector table has the same size for any
corpus and can travel with the tasks. A document is the mean and the spread of
its words' vectors. A two-layer network turns that into a probability, which a
temperature fitted on rows kept from training calibrates.

Word vectors cover all documents. The network is fitted on a bounded, seeded
sample of labelled rows (``sample``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.near_duplicates import word_hasher
from tallyline.session import Stages

BUCKETS = 4096
WIDTH = 32          # dimensions of a word vector
NONZERO = 4         # entries of an index vector that are 1 or -1
REACH = 2           # neighbours on either side
_DIMS = [f"v{i}" for i in range(WIDTH)]


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the nonzero entries, by bucket."""
    rng = np.random.default_rng(11)
    places = np.argsort(rng.random((BUCKETS, WIDTH)), axis=1)[:, :NONZERO]
    return places, rng.choice(np.array([-1.0, 1.0]), (BUCKETS, NONZERO))


def _buckets():
    hashes = word_hasher(fold=False, marks_apart=True)
    return lambda text: (hashes(text) % np.uint64(BUCKETS)).astype(np.int64)


def _neighbour_sums(batches):
    """One row per bucket and task: the sum of the neighbours' index vectors."""
    buckets, (places, signs) = _buckets(), _index_vectors()
    total = np.zeros(BUCKETS * WIDTH)
    for b in batches:
        for text in b.column(0):
            words = buckets(text.as_py())
            for at in range(0, len(words), 1_000_000):
                part = words[at:at + 1_000_000 + REACH]
                for step in range(1, REACH + 1):
                    for word, other in ((part[:-step], part[step:]), (part[step:], part[:-step])):
                        cells = (word[:, None] * WIDTH + places[other]).ravel()
                        if len(cells) * 4 < len(total):
                            np.add.at(total, cells, signs[other].ravel())
                        else:
                            total += np.bincount(cells, signs[other].ravel(), minlength=len(total))
    table = total.reshape(BUCKETS, WIDTH).astype(np.int64)
    seen = np.flatnonzero(table.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), *(pa.array(c) for c in table[seen].T)], ["bucket", *_DIMS])


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The vector of every bucket, from all documents."""
    sums = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(
        _neighbour_sums, "bucket long, " + ", ".join(f"{d} long" for d in _DIMS)) \
        .groupBy("bucket").agg(*[F.sum(d).alias(d) for d in _DIMS])
    table = np.zeros((BUCKETS, WIDTH))
    for r in sums.collect():  # one row per bucket at most
        table[r[0]] = r[1:]
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    places, signs = _index_vectors()
    np.put_along_axis(table, places, np.take_along_axis(table, places, 1) + signs / NONZERO**0.5, 1)
    return table


def _pool(table: np.ndarray):
    both, buckets = np.hstack([table, table**2]), _buckets()

    def features(text: str | None) -> np.ndarray:
        words = buckets(text)
        n = max(1, len(words))
        sums = np.bincount(words, minlength=BUCKETS) @ both / n
        mean, square = sums[:WIDTH], sums[WIDTH:]
        return np.concatenate([mean, np.sqrt(np.maximum(square - mean**2, 0)), [np.log1p(len(words)) / 10]])

    return features


class Network:
    """Two dense layers with a temperature on the output.

    The temperature comes from ``folds`` networks that each score the rows they
    didn't learn from.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 3, folds: int = 4):
        rng = np.random.default_rng(seed)
        self.mean, self.scale, self.temperature = x.mean(0), x.std(0) + 1e-6, 1.0
        z = (x - self.mean) / self.scale
        self.params = [rng.normal(0, x.shape[1]**-0.5, (x.shape[1], hidden)), np.zeros(hidden),
                       rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        first, second = ([np.zeros_like(p) for p in self.params] for _ in range(2))
        t = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
                t += 1
                h = np.maximum(z[rows] @ self.params[0] + self.params[1], 0)
                miss = (_sigmoid(h @ self.params[2] + self.params[3]) - y[rows]) / len(rows)
                back = np.outer(miss, self.params[2]) * (h > 0)
                for i, g in enumerate((z[rows].T @ back, back.sum(0), h.T @ miss, miss.sum(keepdims=True))):
                    g = g + 1e-4 * self.params[i]
                    first[i] = 0.9 * first[i] + 0.1 * g
                    second[i] = 0.999 * second[i] + 0.001 * g * g
                    self.params[i] -= 0.003 * (first[i] / (1 - 0.9**t)) / (np.sqrt(second[i] / (1 - 0.999**t)) + 1e-8)
        if folds:
            fold = np.empty(len(x), int)
            fold[np.lexsort((rng.random(len(x)), y))] = np.arange(len(x)) % folds  # each class spread evenly
            raw = np.zeros(len(x))
            for k in np.unique(fold):
                raw[fold == k] = Network(x[fold != k], y[fold != k], hidden, epochs, seed, folds=0).raw(x[fold == k])
            right = np.where(y == 1, raw, -raw)
            self.temperature = min(np.geomspace(0.25, 8, 60), key=lambda c: np.logaddexp(0, -right / c).mean())

    def raw(self, x: np.ndarray) -> np.ndarray:
        h = np.maximum((x - self.mean) / self.scale @ self.params[0] + self.params[1], 0)
        return h @ self.params[2] + self.params[3]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.raw(x) / self.temperature)


def _sigmoid(v: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(v, -40, 40)))


def _scores(table: np.ndarray, network: Network):
    def run(batches):
        features = _pool(table)
        for b in batches:
            x = np.array([features(t.as_py()) for t in b.column(1)]).reshape(len(b), -1)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(network.predict(x) if len(x) else [], pa.float64())],
                                             ["doc_id", "score"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = 12_000,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", seed: int = 7) -> DataFrame:
    """(doc_id, score): the calibrated chance that a document is good, for every row of ``docs``.

    ``labels`` holds ids with 1 for good and 0 for bad; rows with a missing id
    or label and rows outside the condition ``usable`` are never learned from.
    Missing and empty texts are scored as texts without words. Repeated rows
    get equal scores. When the labels don't show both classes, every score is
    the share of good rows among them, 0 without any.
    """
    stages = Stages(docs.sparkSession, "quality")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    chosen = labels.where(usable & F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)) \
        .groupBy(F.col(id_col).alias("doc_id")).agg(F.max(label_col).cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(sample)
    learned = stages.write(texts.join(F.broadcast(stages.write(chosen)), "doc_id"))
    good, n = learned.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    if not 0 < good < n:
        return texts.select("doc_id", F.lit(good / max(1, n)).alias("score"))
    table = word_vectors(texts)

    def pooled(batches):
        features = _pool(table)
        for b in batches:
            x = [features(t.as_py()).tolist() for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(x, pa.list_(pa.float64()))], ["label", "x"])

    rows = sorted(learned.select("label", "text").mapInArrow(pooled, "label int, x array<double>").collect())
    network = Network(np.array([r.x for r in rows]), np.array([r.label for r in rows], float))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_scores(table, network), f"doc_id {kind}, score double")
