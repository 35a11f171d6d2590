"""Toxicity scores: gradient-boosted trees over dense features, with isotonic calibration.

Features of a document are rates, so its length doesn't matter: words of a
general insult list and of a lexicon learned from labelled rows, insults near a
second-person word, capitals, punctuation, and words that hide letters behind
digits or symbols. The learned lexicon holds words and word beginnings that are
far more common in toxic documents.

Labelled rows are dealt into folds. A labelled row's features come from a lexicon
of the other folds, and the calibration learns from scores of trees that never saw
the row, so both look as they do for new documents, however few labels there are.

The lexicon and the model are fitted on a bounded, seeded sample of labelled
rows (``sample``); every document is scored over its whole text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import Stages

#: Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
    arrogant ass asshole bastard bitch clown coward creep crap cretin damn degenerate dirtbag disgusting dumb dumbass
    filth fool fraud freak fuck fucking garbage hate hateful hypocrite idiot idiotic ignorant imbecile jerk kill liar
    loser lunatic moron moronic nasty parasite pathetic pig rat repulsive retard scum scumbag shit shut sick sleazy
    slut stupid sucker trash troll ugly useless vermin vile weirdo whore worthless
    abschaum arschloch blöd dreck dumm dummkopf hässlich idioten miststück schwein trottel verlierer wertlos
    abruti bête bâtard con connard crétin dégoûtant imbécile merde minable nul ordure pathétique raclure salaud stupide
    asco basura cabrón cerdo escoria estúpida estúpido idiota imbécil inútil mierda patético perdedor pendejo tonto
""".split())
#: Words that address the reader.
SECOND_PERSON = frozenset("""
    you your yours yourself youre u ur du dich dir dein deine euch ihr tu te toi ton ta tes vous votre vos tú ti tus usted ustedes
""".split())
#: Digits and symbols that stand for letters.
LOOKALIKES = str.maketrans("0134578@$!", "oleastbasi")
FEATURES = ["insults", "insult_kinds", "near_you", "learned", "learned_kinds", "strongest", "capitals", "shouting", "marks", "disguised",
            "disguised_insults"]
#: Words in a smaller share of the toxic documents say too little to be in the lexicon.
RARE = 0.015
FOLDS = 4
STEMS = range(3, 8)  # lengths of word beginnings in the learned lexicon
_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_]+[0-9@$!*]+[^\W\d_]+")


def _units(word: str):
    yield word + "."
    for n in STEMS:
        if len(word) > n:
            yield word[:n]


_CELLS = [(label, fold) for label in (0, 1) for fold in range(FOLDS)]
_COUNTS = [f"n_{label}_{fold}" for label, fold in _CELLS]


def _unit_counts(batches):
    """Labelled documents per unit, for each class and fold."""
    counts: dict[str, list[int]] = {}

    def flush():
        columns = list(zip(*counts.values())) or [()] * len(_CELLS)
        out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), *(pa.array(c, pa.int64()) for c in columns)], ["unit", *_COUNTS])
        counts.clear()
        return out

    for b in batches:
        for text, label, fold in zip(b.column(0), b.column(1).to_pylist(), b.column(2).to_pylist()):
            cell = label * FOLDS + fold
            for unit in {u for w in set(_WORD.findall((text.as_py() or "").lower())) for u in _units(w)}:
                counts.setdefault(unit, [0] * len(_CELLS))[cell] += 1
            if len(counts) > 200_000:  # bounded memory; the counts are added up later
                yield flush()
    yield flush()


def _featurizer(lexicon: dict[str, float]):
    """A function from a text to its features; the lexicon holds each unit's log odds."""
    class Weights(dict):
        def __missing__(self, word: str) -> float:
            if len(self) > 100_000:
                self.clear()
            self[word] = value = max((lexicon[u] for u in _units(word) if u in lexicon), default=0.0)
            return value

    weights = Weights()

    def features(text: str | None) -> list[float]:
        text = text or ""
        lower = text.lower()
        words = _WORD.findall(lower)
        n = max(1, len(words))
        counts = Counter(words)
        insults = {w: k for w, k in counts.items() if w in INSULTS}
        near = 0
        if insults:
            you = [i for i, w in enumerate(words) if w in SECOND_PERSON]
            at = np.array([i for i, w in enumerate(words) if w in insults])
            if you:
                near = int((np.abs(at - np.array(you)[np.clip(np.searchsorted(you, at), 0, len(you) - 1)]) <= 4).sum())
        learned = {w: s for w in counts if (s := weights[w]) > 1.5}
        codes = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
        disguised = _DISGUISED.findall(lower)
        chars = max(1, len(text))
        return [1000 * sum(insults.values()) / n, float(len(insults)), 1000 * near / n,
                1000 * sum(counts[w] for w in learned) / n, float(len(learned)),
                max(learned.values(), default=0.0), codes[65:91].sum() / chars, codes[33] / chars,
                (codes[34:48].sum() + codes[63]) / chars, 1000 * len(disguised) / n,
                float(sum(w.translate(LOOKALIKES).replace("*", "") in INSULTS for w in disguised))]

    return features


def _dense(rows: DataFrame, lexicons: list[dict]) -> DataFrame:
    """The rows with ``features`` of their text; ``fold`` says which lexicon."""
    at = {c: rows.columns.index(c) for c in ("text", "fold")}

    def run(batches):
        featurizers = [_featurizer(lexicon) for lexicon in lexicons]
        for b in batches:
            values = [featurizers[fold](text.as_py()) for fold, text in zip(b.column(at["fold"]).to_pylist(), b.column(at["text"]))]
            columns = np.array(values, float).reshape(-1, len(FEATURES)).T
            yield pa.RecordBatch.from_arrays([*b.columns, *map(pa.array, columns)], [*b.schema.names, *FEATURES])

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema), *(f"{f} double" for f in FEATURES)])
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.mapInArrow(run, schema)).drop(*FEATURES)


def _lexicons(learned: DataFrame, sizes: dict) -> list[dict[str, float]]:
    """Log odds of units that are common and far more frequent in toxic rows: without each fold, then of all rows."""
    totals = learned.select("text", "label", "fold").mapInArrow(_unit_counts, ", ".join(["unit string", *(f"{c} long" for c in _COUNTS)])) \
        .groupBy("unit").agg(*(F.sum(c).alias(c) for c in _COUNTS))
    chosen = [[[c for c in _CELLS if c[0] == y and c[1] != left_out] for y in (0, 1)] for left_out in range(FOLDS + 1)]
    n = [[sum(sizes.get(c, 0) for c in cells) for cells in classes] for classes in chosen]
    least = max(2, RARE * min(toxic for _, toxic in n))  # no lexicon has rarer units, so few rows reach the driver
    found: list[dict[str, float]] = [{} for _ in chosen]
    for unit, *counts in totals.where(sum(F.col(c) for c in _COUNTS[FOLDS:]) >= least).collect():
        counts = dict(zip(_CELLS, counts))
        for lexicon, classes, (n_clean, n_toxic) in zip(found, chosen, n):
            clean, toxic = (sum(counts[c] for c in cells) for cells in classes)
            odds = (toxic + 0.5) / (n_toxic + 1) / ((clean + 0.5) / (n_clean + 1))
            if toxic >= max(2, RARE * n_toxic) and odds > 4:
                lexicon[unit] = math.log(odds)
    return found


def _chances(rows: DataFrame, texts: DataFrame, labels: DataFrame, usable: Column, sample: int, id_col: str, label_col: str,
             seed: int) -> DataFrame:
    """(key, text, score) of the (key, text) ``rows``. Learns from ``texts`` (doc_id, text) with labels."""
    stages = Stages(rows.sparkSession, "toxicity")
    by_class = Window.partitionBy("label").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
    chosen = labels.where(usable & F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)) \
        .groupBy(F.col(id_col).alias("doc_id")).agg(F.max(label_col).cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(sample) \
        .withColumn("fold", (F.row_number().over(by_class) % FOLDS).cast("int"))  # each class spread evenly
    learned = stages.write(texts.join(F.broadcast(stages.write(chosen)), "doc_id"))
    sizes = {(r.label, r.fold): r["count"] for r in learned.groupBy("label", "fold").count().collect()}
    n_toxic, n = sum(k for (label, _), k in sizes.items() if label), sum(sizes.values())
    if not 0 < n_toxic < n:
        return rows.withColumn("score", F.lit(n_toxic / max(1, n)))

    lexicons = _lexicons(learned, sizes)
    examples = stages.write(_dense(learned.select("text", "label", "fold"), lexicons).select("features", F.col("label").cast("double"), "fold"))
    trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=4, stepSize=0.2, subsamplingRate=0.8, minInstancesPerNode=2, seed=seed)
    chance = vector_to_array("probability")[1].alias("chance")

    def fit(left_out: int):
        return trees.fit(examples.where(F.col("fold") != left_out))

    with ThreadPool(2) as pool:  # many short jobs each, so two run side by side
        models = pool.map(inheritable_thread_target(rows.sparkSession)(fit), range(FOLDS + 1))
    unseen = [models[fold].transform(examples.where(F.col("fold") == fold)).select(chance, "label") for fold in range(FOLDS)]
    calibration = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="score").fit(reduce(DataFrame.unionAll, unseen))
    scored = models[-1].transform(_dense(rows.withColumn("fold", F.lit(0)), lexicons[-1:]))
    return calibration.transform(scored.select("key", "text", chance)) \
        .select("key", "text", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = 12_000,
                   id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", seed: int = 7) -> DataFrame:
    """(doc_id, score): the calibrated chance that a document is toxic, for every row of ``docs``.

    ``labels`` holds ids with 1 for toxic and 0 for clean; rows with a missing
    id or label and rows outside the condition ``usable`` are never learned
    from. At most ``sample`` labelled rows are, chosen by a hash of their id.
    Missing and empty texts are scored like any text without words. Repeated
    rows get equal scores. When the labels don't show both classes, every score
    is the share of toxic rows among them, 0 without any.
    """
    stages = Stages(docs.sparkSession, "toxicity")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.select(F.col("doc_id").alias("key"), "text")
    return _chances(rows, texts, labels, usable, sample, id_col, label_col, seed).select(F.col("key").alias("doc_id"), "score")


def drop_toxic(docs: DataFrame, labels: DataFrame, usable: Column, limit: float = 0.7, sample: int = 12_000,
               id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", seed: int = 7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``; see ``score_toxicity``.

    Each row goes or stays by its own text, also where rows share an id or have none.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col), F.lit(0).alias("__filled"))
    rows = docs.select(others.alias("key"), F.col(text_col).cast("string").alias("text"))
    clean = _chances(rows, texts, labels, usable, sample, id_col, label_col, seed).where(F.col("score") < limit)
    return clean.select(*(F.col("text").alias(c) if c == text_col else F.col(f"key.`{c}`") for c in docs.columns))
