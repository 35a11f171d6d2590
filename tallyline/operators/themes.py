"""Axes of wording: the strongest singular vectors of a large sparse post-word matrix.

Neither the words nor the posts are ever gathered in one place. A block of
trial axes is a table with one row per word. Each step multiplies the newest
axes by the matrix and its transpose and adds what is new to the space searched
so far (block Lanczos). The posts are divided into parts for that: a part gets
the axes of its own words and returns one sum per word, so that nothing is sent
for each word of each post but its weight.
The driver only holds the small products between axes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.text import lower_tokens
from tallyline.session import Stages

BLOCK = 16  # axes added to the searched space per step
PART = 500_000  # words of posts that are multiplied together, about


def _matrix(column) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(flat) else np.zeros((len(column), 0))


def _rows(x: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))


def _products(batches):
    """Sums over all words of products between the known and new axes and the new ones."""
    total = None
    for b in batches:
        known, new = _matrix(b.column(0)), _matrix(b.column(1))
        part = np.hstack([known, new]).T @ new
        total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "value"])


def _mapper(weights: np.ndarray, keep: bool):
    """Replace (word, known, new) by the combination of axes that ``weights`` names, beside the known ones with ``keep``."""
    def run(batches):
        for b in batches:
            known, new = _matrix(b.column(1)), _matrix(b.column(2))
            out = np.hstack([known, new]) @ weights
            columns = [b.column(0)] + [_rows(x) for x in ([known, out] if keep else [out])]
            yield pa.RecordBatch.from_arrays(columns, ["word", "known", "axes"] if keep else ["word", "axes"])
    return run


def _through_texts(entries: pa.Table, axes: pa.Table) -> pa.Table:
    """A part's share of the axes multiplied by the matrix and its transpose, by word."""
    at = _matrix(axes["axes"].combine_chunks())
    word = pc.index_in(entries["word"], value_set=axes["word"].combine_chunks()).to_numpy()
    text = np.unique(entries["text_id"].to_numpy(), return_inverse=True)[1]
    weight, copies = entries["weight"].to_numpy(), entries["copies"].to_numpy()
    new = np.empty(at.shape)
    for i in range(at.shape[1]):
        on_texts = np.bincount(text, weight * at[word, i])
        new[:, i] = np.bincount(word, weight * copies * on_texts[text], minlength=len(at))
    return pa.table({"word": axes["word"], "new": _rows(new)})


def weighted_words(texts: DataFrame) -> DataFrame:
    """(text_id, word, weight, copies): words of (text_id, text, copies), weighted by rarity, each text of length 1."""
    total = texts.agg(F.sum("copies")).first()[0] or 0
    counts = texts.select("text_id", "copies", F.explode(lower_tokens()).alias("word")).groupBy("text_id", "copies", "word").agg(F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.sum("copies").alias("posts"))
    raw = counts.join(spread, "word").withColumn("weight", F.col("n") * F.log((F.lit(total) + 1) / (F.col("posts") + 1))).where("weight > 0")
    lengths = raw.groupBy("text_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return raw.join(lengths, "text_id").select("text_id", "word", (F.col("weight") / F.col("length")).alias("weight"), "copies")


def theme_axes(posts: DataFrame, k: int = 5, tolerance: float = 1e-7) -> DataFrame:
    """Coordinates of each post on the ``k`` strongest axes, with the axes' singular values.

    Returns (post_id, axis, coordinate, singular_value). Posts without text are
    left out; a post without telling words is at 0 on every axis. The search ends
    when no axis errs by more than ``tolerance`` of the largest squared singular value.
    """
    stages = Stages(posts.sparkSession, "theme-axes")
    keyed = posts.where(F.col("text").isNotNull()).select("post_id", "text", F.sha2("text", 256).alias("digest"))
    texts = stages.write(keyed.groupBy("digest").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
                         .withColumn("text_id", F.monotonically_increasing_id()))
    entries = stages.write(weighted_words(texts))
    parted = entries.withColumn("part", F.pmod(F.xxhash64("text_id"), F.lit(1 + entries.count() // PART)))
    used = stages.write(parted.select("part", "word").distinct())

    def squared(axes: DataFrame) -> DataFrame:
        shares = parted.groupBy("part").cogroup(used.join(axes, "word").groupBy("part")).applyInArrow(_through_texts, "word string, new array<double>")
        return shares.groupBy("word").agg(F.array(*[F.sum(F.col("new")[i]) for i in range(BLOCK)]).alias("new"))

    start = F.array(*[F.xxhash64("word", F.lit(i)) / float(2**63) for i in range(BLOCK)])
    words = stages.write(entries.select("word").distinct().select("word", F.array().cast("array<double>").alias("known"), start.alias("new")))
    inner, width = np.zeros((0, 0)), 0  # products of the matrix's square with the known axes
    while True:
        cells = words.select("known", "new").mapInArrow(_products, "cell int, value double").groupBy("cell").agg(F.sum("value")).collect()
        if not cells:
            return keyed.where(F.lit(False)).select("post_id", *(F.lit(0).cast(t).alias(c) for c, t in (
                ("axis", "int"), ("coordinate", "double"), ("singular_value", "double"))))
        products = np.zeros((width + BLOCK) * BLOCK)
        for cell, value in cells:
            products[cell] = value
        products = products.reshape(-1, BLOCK)
        shared, own = products[:width], products[width:]
        left = own - shared.T @ shared
        sizes, turns = np.linalg.eigh((left + left.T) / 2)
        fresh = sizes > 1e-11 * max(np.trace(own), 1e-300)
        if width:
            grid = np.zeros((width, width))
            grid[:-BLOCK, :-BLOCK], grid[:, -BLOCK:], grid[-BLOCK:] = inner, shared, shared.T
            inner = (grid + grid.T) / 2
            values, vectors = np.linalg.eigh(inner)
            best = np.argsort(-values)[:k]
            values, vectors = values[best], vectors[:, best]
            rest = np.sqrt(np.maximum(sizes, 0))[:, None] * (turns.T @ vectors[-BLOCK:])
            if not fresh.any() or (np.linalg.norm(rest, axis=0) <= tolerance * values.max()).all():
                break
        # new axes of length 1, at right angles to the known ones; those that bring nothing new become 0
        scale = turns * np.where(fresh, 1 / np.sqrt(np.where(fresh, sizes, 1)), 0)
        grown = stages.write(words.mapInArrow(_mapper(np.vstack([-shared @ scale, scale]), True), "word string, known array<double>, axes array<double>"))
        further = stages.write(grown.join(squared(grown.select("word", "axes")), "word").select("word", F.concat("known", "axes").alias("known"), "new"))
        stages.drop(words, grown)
        words, width = further, width + BLOCK

    real = values > 1e-12 * max(values.max(), 1e-300)
    count = int(real.sum())
    weights = np.vstack([vectors[:, real], np.zeros((BLOCK, count))])
    axes = stages.write(words.mapInArrow(_mapper(weights, False), "word string, axes array<double>"))
    sums = [F.sum(F.col("weight") * F.col("axes")[i]) for i in range(count)]
    placed = stages.write(texts.join(entries.join(axes, "word").groupBy("text_id").agg(F.array(*sums).alias("at")), "text_id", "left")
                          .select("digest", "copies", F.coalesce("at", F.array(*[F.lit(0.0)] * count)).alias("at")))
    lengths = placed.agg(*[F.sqrt(F.sum(F.col("copies") * F.col("at")[i] * F.col("at")[i])) for i in range(count)]).first()
    each = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("axis"), F.col("at")[i].alias("coordinate"), F.lit(lengths[i]).alias("singular_value"))
                               for i in range(count)])).alias("on")
    return keyed.select("post_id", "digest").join(placed, "digest").select("post_id", each).select("post_id", "on.*")
