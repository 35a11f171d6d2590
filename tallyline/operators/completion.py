"""Suggest what is missing from a basket, learned from what is bought together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import Stages


def item_sets(baskets: DataFrame) -> DataFrame:
    """Each basket's distinct items in order, in lower case and without surrounding white space."""
    name = lambda s: F.regexp_replace(F.lower(s), r"(?U)\A\s+|\s+\z", "")
    items = F.array_sort(F.array_distinct(F.transform(F.filter("items", lambda s: s.isNotNull()), name)))
    return baskets.where(F.col("items").isNotNull()).select("basket_id", items.alias("items"))


def _best_items(sets: pd.DataFrame, gains: pd.DataFrame, counts: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best items of one part of the catalogue for each set of a block, with their scores."""
    names = counts["item"].to_numpy()
    order = np.argsort(names)
    names, popularity = names[order], np.log(counts["n"].to_numpy()[order])
    place = {item: i for i, item in enumerate(names)}
    gains = gains.sort_values("given", kind="stable")
    given, first = np.unique(gains["given"].to_numpy(), return_index=True)
    ends = [*first[1:], len(gains)]
    items, gain = gains["item"].map(place).to_numpy(), gains["gain"].to_numpy()
    bought_with = {g: (items[i:j], gain[i:j]) for g, i, j in zip(given, first, ends)}
    popular = np.lexsort((np.arange(len(names)), -popularity))
    total, found = np.zeros(len(names)), []
    for set_id, rest in zip(sets["set_id"], sets["rest"]):
        # an item never bought together with the set can only be suggested for its popularity,
        # so no more of them are needed than the set's own items could hide
        touched = [popular[:len(rest) + k]]
        for g in rest:
            if g in bought_with:
                at, more = bought_with[g]
                total[at] += more
                touched.append(at)
        own = [place[g] for g in rest if g in place]
        total[own] = -np.inf
        seen = np.unique(np.concatenate(touched))
        score = np.round(total[seen] + popularity[seen], 9)
        for i in np.lexsort((seen, -score))[:k]:
            if score[i] > -np.inf:
                found.append((set_id, names[seen[i]], score[i]))
        total[seen] = 0.0
        total[own] = 0.0
    return pd.DataFrame(found, columns=["set_id", "item", "score"])


def suggest_items(asked: DataFrame, learned: DataFrame, k: int = 3, prior: float = 100.0,
                  block: int = 20_000, part: int = 500_000) -> DataFrame:
    """Add ``suggestions``: the ``k`` likeliest items to go with the set in column ``rest``, likeliest first.

    ``learned`` has past baskets in column ``items``. An item's score is the
    logarithm of its popularity, plus for each item of ``rest`` how much more
    often than expected the two are bought together. ``prior`` baskets of average
    content are added to each item's own, so that rare items don't mislead.

    Blocks of about ``block`` sets meet parts of the catalogue with about ``part``
    pairs of items, and only the best items of each meeting are kept.
    """
    stages = Stages(asked.sparkSession, "basket-completion")
    learned = stages.write(learned.select("items"))
    counts = stages.write(learned.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n")))
    total = max(1, learned.count())
    pairs = learned.select(F.explode("items").alias("given"), "items").select("given", F.explode("items").alias("item")) \
        .where("given != item").groupBy("given", "item").agg(F.count(F.lit(1)).alias("both"))
    gains = stages.write(pairs.join(counts, "item").select("given", "item", F.log1p(F.col("both") * total / (prior * F.col("n"))).alias("gain")))

    sets = stages.write(asked.select("rest").distinct().withColumn("set_id", F.monotonically_increasing_id()))
    blocks, parts = 1 + sets.count() // block, 1 + gains.count() // part
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    of_item = F.pmod(F.xxhash64("item"), F.lit(parts)).cast("int")
    # the catalogue goes to every block of sets: pairs of items, and each item's count as a row without ``given``
    catalogue = gains.select("given", "item", "gain", F.lit(None).cast("long").alias("n")) \
        .unionByName(counts.select(F.lit(None).cast("string").alias("given"), "item", F.lit(0.0).alias("gain"), "n")) \
        .select(every(blocks).alias("block"), of_item.alias("part"), "given", "item", "gain", "n")
    asking = sets.select(F.pmod(F.xxhash64("set_id"), F.lit(blocks)).cast("int").alias("block"), every(parts).alias("part"), "set_id", "rest")

    def meet(some: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        alone = known["given"].isna()
        return _best_items(some, known[~alone], known[alone], k)

    tasks = blocks * parts
    scores = asking.repartition(tasks, "block", "part").groupBy("block", "part") \
        .cogroup(catalogue.repartition(tasks, "block", "part").groupBy("block", "part")) \
        .applyInPandas(meet, "set_id long, item string, score double")
    place = F.row_number().over(Window.partitionBy("set_id").orderBy(F.desc("score"), "item"))
    best = scores.withColumn("place", place).where(F.col("place") <= k).groupBy("set_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "item")))["item"].alias("suggestions"))
    found = sets.join(best, "set_id", "left").select("rest", F.coalesce("suggestions", F.array().cast("array<string>")).alias("suggestions"))
    return asked.join(found, "rest")


def completion_test(baskets: DataFrame, every: int = 5, k: int = 3) -> DataFrame:
    """Hide each item of every fifth basket in turn, and suggest ``k`` items for what remains.

    The suggestions are learned from the other baskets. ``hit`` tells whether
    the hidden item is among them. Baskets of fewer than two items are left out.
    """
    sets = item_sets(baskets)
    scored = F.col("basket_id") % every == 0
    asked = sets.where(scored & (F.size("items") >= 2)).select("basket_id", "items", F.explode("items").alias("item")) \
        .select("basket_id", "item", F.array_remove("items", F.col("item")).alias("rest"))
    return suggest_items(asked, sets.where(~scored), k).select(
        "basket_id", "item", "suggestions", F.array_contains("suggestions", F.col("item")).alias("hit"))
