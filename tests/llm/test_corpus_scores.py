"""Quality and toxicity scores on small made-up corpora."""

import random

import pytest
from pyspark.sql import functions as F

from tallyline.llm.quality import score_quality
from tallyline.llm.toxicity import score_toxicity

WORDS = [a + b for a in "ba ce di fo gu ha ki lo mu ne".split() for b in "ran tel pis mon dur".split()]


def corpus(bad, n=600):
    """Made-up prose; every fourth text goes through ``bad``. Returns (id, text, label of the bad ones)."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randrange(20, 60))
        rows.append((i, " ".join(bad(words, rng) if i % 4 == 0 else words), int(i % 4 == 0)))
    return rows


def shout(words, rng):
    return [w.upper() + "!!" for w in words]


def insult(words, rng):
    # made-up insults: one from the general list, one that only labels can teach
    for w in ("idiot", "zorkelmuff", "zorkelbek"):
        words[rng.randrange(len(words))] = w
    return words


def scores(spark, fn, rows, flip):
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9001, None), (9002, ""), (None, "a b")], "doc_id long, text string") \
        .withColumn("score", F.lit("clashing name")).withColumn("label", F.lit(0))
    labels = spark.createDataFrame([(i, 1 - y if flip else y) for i, _, y in rows] + [(None, 1), (9001, None)], "doc_id long, y int")
    held = F.col("doc_id") % 3 == 1
    found = {r.doc_id: r.score for r in fn(docs, labels, ~held, label_col="y").collect()}
    assert len(found) == len(rows) + 3 and all(0 <= s <= 1 for s in found.values())
    truth = {i: 1 - y if flip else y for i, _, y in rows if i % 3 == 1}
    return sum((found[i] >= 0.5) == bool(y) for i, y in truth.items()) / len(truth)


def test_quality_on_held_out_rows(spark):
    assert scores(spark, score_quality, corpus(shout), flip=True) > 0.95


def test_toxicity_on_held_out_rows(spark):
    assert scores(spark, score_toxicity, corpus(insult), flip=False) > 0.95


@pytest.mark.parametrize("fn", [score_quality, score_toxicity])
def test_labels_of_one_class_and_empty_tables(spark, fn):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int").withColumn("toxic", F.col("quality"))
    assert [r.score for r in fn(docs, labels, F.lit(True)).collect()] == [1.0, 1.0]
    assert [r.score for r in fn(docs, labels.limit(0), F.lit(True)).collect()] == [0.0, 0.0]
    assert fn(docs.limit(0), labels, F.lit(True)).count() == 0
