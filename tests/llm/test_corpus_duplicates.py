"""Near-duplicate documents and vectors against comparisons of all pairs."""

import random

import numpy as np
import pytest

from tallyline.llm import near_duplicates as nd
from tallyline.llm.grid_join import near_duplicate_vectors


def components(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def shingles(text, width):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").split(" ") if w]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def made_up_copies():
    """Texts with groups of near copies around the threshold, exact copies, and odd rows."""
    rng = random.Random(3)
    rows, vocabulary = [], [f"w{i}" for i in range(400)]
    for group in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 30, 80]))
        for _ in range(rng.choice([1, 2, 8, 20])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    passage = " ".join(rng.choices(vocabulary, k=60))
    for i in range(0, 80, 2):  # a passage that unlike texts share, every one with a near copy of its own
        own = rng.choices(vocabulary, k=20)
        rows += [(3000 + i, " ".join([passage, *own])), (3001 + i, " ".join([passage, *own[:-1], "end"]))]
    return rows + [(2000, None), (2001, ""), (2002, " \t "), (2003, None), (2004, "É a"), (2005, "é a"), (2006, "B\ta"), (2007, "b a")]


@pytest.mark.parametrize("leaf", [256, 4])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(nd, "LEAF", leaf)  # small leaves: the path of large groups
    monkeypatch.setattr(nd, "GUESTS", leaf)
    rows = made_up_copies()
    sets = {i: shingles(t, 4) for i, t in rows}
    ids = sorted(sets)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:]
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components(ids, links)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as id", "1 as label", "'y' as digest")
    got = {r.doc_id: r for r in nd.near_duplicates(docs, width=4).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (want[i] == i) for i, r in got.items())


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e")], "doc_id long, text string")
    got = sorted(map(tuple, nd.near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept").collect()), key=repr)
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 1, None, True)]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    x = centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 8)) * rng.choice([0.0, 0.1, 0.3], (900, 1))
    labels = rng.integers(0, 3, 900).tolist()
    rows = [(i * 5 % 4507, v.astype("float32").tolist(), y) for i, (v, y) in enumerate(zip(x, labels))]
    odd = [(5000, None, 1), (5001, [0.0] * 8, 1), (5002, rows[0][1], None), (5003, [float("nan")] + [1.0] * 7, 1),
           (5004, [None] + [1.0] * 7, 1), (5005, rows[0][1][:5], rows[0][2]), (5006, [1e30] * 8, 0), (5007, [1e-30] * 8, 0)]
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, _ in rows + odd[-2:]}
    label = {i: y for i, _, y in rows + odd[-2:]}
    ids = sorted(unit)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:] if label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    want = components(ids + [i for i, *_ in odd[:-2]], links)
    n = dict.fromkeys(want, 0)
    for pair in links:
        for i in pair:
            n[i] += 1
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(df).collect()}
    assert got == {i: (n[i], c, c == i) for i, c in want.items()}
    assert near_duplicate_vectors(df.limit(0)).count() == 0
