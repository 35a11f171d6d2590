"""Vector search, conversation tries and resampling against plain Python versions."""

import hashlib
import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm import vector_search
from tallyline.llm.conversation_trie import branch_conversations, prefix_trie
from tallyline.llm.importance_resampling import resample
from tallyline.llm.vector_search import highest_products

TURNS = "conv_id long, turn long, role string, text string, digest string"


def best_products(rows, k, scale):
    found = []
    usable = [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in usable]
    for a, (query, v) in enumerate(whole):
        if query % 5 == 0:
            others = [(-sum(x * y for x, y in zip(v, w)), i) for b, (i, w) in enumerate(whole) if b != a and len(w) == len(v)]
            found += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(others)[:k])]
    return sorted(found)


@pytest.mark.parametrize("width", [3, 64])
def test_search_equals_all_products(spark, monkeypatch, width):
    """Near copies, equal vectors, ties and unusable vectors, over several query groups."""
    monkeypatch.setattr(vector_search, "QUERY_GROUP", 10)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(20, width))
    rows = [(i, [float(x) for x in base[i % 20] + rng.normal(size=width) * (0.0 if i % 3 else 0.05)]) for i in range(300)]
    rows += [(300, None), (305, [float("nan")] * width), (310, [None] * width), (315, [1.0, 2.0]), (320, [1.5, -1.0]), (325, []),
             (None, [1.0] * width), (330, [0.0] * width), (335, [float("inf")] * width), (340, [1e7] * width), (5, rows[5][1])]
    docs = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    got = highest_products(docs, F.col("vec_id") % 5 == 0, k=4, scale=256)
    assert sorted(map(tuple, got.collect())) == best_products(rows, 4, 256)


def test_search_without_rows_or_queries(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert highest_products(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert highest_products(one, F.lit(False)).count() == 0
    assert highest_products(one, F.lit(True)).count() == 0


def plain_trie(rows, family=20, most=4):
    conversations = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(turns)] for c, turns in conversations.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(said):
        kept = zlib.crc32(str(c).encode()) % most
        turns = tuple(said.get(c - c % family, [])[:kept] + said[c][kept:])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) if children[node] else 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    return sorted(((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
                    hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items()), key=repr)


def made_up_turns():
    """Chat turns made up for the test: shared openings, one very common conversation, and odd rows."""
    rng = random.Random(8)
    rows = []
    for conv in range(400):
        if conv % 3 == 0:
            turns = [("system", "be brief"), ("user", "hello there"), ("assistant", "hi"), ("user", "what is a trie")]
        else:
            turns = [("system", rng.choice(["be brief", "be kind"]))] * rng.choice([0, 1, 1])
            turns += [(rng.choice(["user", "assistant"]), rng.choice(["hello there", "hi", "", None, "a b  c"])) for _ in range(rng.randrange(7))]
        rows += [(conv, i, role, text, "x") for i, (role, text) in enumerate(turns)]
    rows += [(1000, i, "user", f"turn {i % 7}", "x") for i in range(300)] + [(1001, i, "user", f"turn {i % 7}", "x") for i in range(299)]
    rows += [(2000, None, None, None, None), (2000, None, "user", "b", None), (2000, 1, "user", "a", "x"), (2000, 1, "user", "a", "x"),
             (None, 1, "user", "lost", "x")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("shards", [1, 7, 60])
def test_trie_equals_plain_version(spark, shards):
    rows = made_up_turns()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        got = prefix_trie(branch_conversations(spark.createDataFrame(rows, TURNS)))
        assert sorted(map(tuple, got.collect()), key=repr) == plain_trie(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_trie_of_nothing(spark):
    assert prefix_trie(branch_conversations(spark.createDataFrame([], TURNS))).count() == 0


def plain_features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def plain_draw(docs, target, percent):
    corpus, wanted = np.zeros(10_000), np.zeros(10_000)
    for texts, counts in ((docs, corpus), (target, wanted)):
        for _, text in texts:
            np.add.at(counts, np.array(plain_features(text)[0], int), 1)
    gains = [math.floor(1000 * math.log((t + 1) * (corpus.sum() + 10_000) / ((s + 1) * (wanted.sum() + 10_000)))) for s, t in zip(corpus, wanted)]
    rows = []
    for doc, text in docs:
        features, words = plain_features(text)
        noise = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in features)
        rows.append((doc, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2 ** 32))), words))
    drawn = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = defaultdict(list)
    for place, r in enumerate(drawn[:len(drawn) * percent // 100]):
        ranks[r].append(place + 1)
    return sorted((r[:4] + (ranks[r].pop(0) if ranks[r] else None,) for r in rows), key=repr)


def test_resampling_equals_plain_version(spark):
    """Repeated lines and documents, short lines that phrases run across, odd characters and missing values."""
    rng = random.Random(4)
    words = ["Alpha", "beta", "gamma2", "É", "don't", "x_y", "ß", "7"]
    lines = [" ".join(rng.choices(words, k=rng.choice([0, 1, 1, 2, 3, 9]))) for _ in range(40)]
    docs = [(i, rng.choice(["\n", "\n\n", "\n \n"]).join(rng.choices(lines, k=rng.randrange(12)))) for i in range(200)]
    docs += [(500, None), (501, ""), (502, "\n\n"), (None, "alpha beta\r\nalpha " * 9), (7, docs[7][1]), (503, "long " * 50_000),
             (504, "one\ntwo\nthree\nfour"), (505, "\x00a\x7fb\x1cc d")]
    target = [(0, "Alpha beta\nalpha beta gamma2"), (1, None), (2, "É é ß")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, row long")
    got = resample(table, spark.createDataFrame(target, "item_id long, text string"), percent=30)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_draw(docs, target, 30)


def test_resampling_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    texts = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resample(docs, texts).count() == 0
    assert [r["n_features"] for r in resample(texts, docs).collect()] == [3]
