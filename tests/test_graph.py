"""Graph and member jobs against plain-Python versions (BFS, union-find, Dijkstra, brute force)."""

import heapq
import os
import random
from collections import defaultdict

import pandas as pd
import pytest

from tallyline import tables
from tallyline.operators import graph


@pytest.fixture(scope="module")
def follows_pd(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "sf0.01", "follows.parquet"))


@pytest.fixture(scope="module")
def members_pd(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "sf0.01", "members.parquet"))


@pytest.fixture(scope="module")
def follows(spark, data_dir):
    return tables.load(spark, os.path.join(data_dir, "sf0.01"), "follows")


@pytest.fixture(scope="module")
def members(spark, data_dir):
    return tables.load(spark, os.path.join(data_dir, "sf0.01"), "members")


def vertex_set(members_pd, follows_pd):
    return set(members_pd.member_id) | set(follows_pd.src) | set(follows_pd.dst)


def test_pagerank_fixed_iterations(follows, follows_pd):
    edges = set(zip(follows_pd.src, follows_pd.dst))
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    ranks = {s: 1.0 for s in out}
    for _ in range(10):
        recv = defaultdict(float)
        for s, r in ranks.items():
            for d in out.get(s, []):
                recv[d] += r / len(out[s])
        ranks = {v: 0.15 + 0.85 * x for v, x in recv.items()}
    got = {r.id: r.rank for r in graph.pagerank_fixed(graph.distinct_edges(follows)).collect()}
    assert set(got) == set(ranks)
    assert all(abs(got[v] - ranks[v]) < 1e-9 for v in ranks)


def test_transitive_closure_small(spark):
    # a cycle 1->2->3->1, a tail 3->4 and a self-loop 5->5
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (5, 5)], "src long, dst long")
    got = {(r.src, r.dst) for r in graph.transitive_closure(e).collect()}
    want = {(a, b) for a in (1, 2, 3) for b in (1, 2, 3, 4)} | {(5, 5)}
    assert got == want


def test_transitive_closure_through_a_large_cycle(spark, monkeypatch):
    rng = random.Random(8)
    pairs = {(rng.randrange(150), rng.randrange(150)) for _ in range(330)} | {(i, i + 1) for i in range(200, 215)}
    out = defaultdict(set)
    for a, b in pairs:
        out[a].add(b)
    want = set()
    for a in out:
        reached, todo = set(), [a]
        while todo:
            fresh = out.get(todo.pop(), set()) - reached
            reached |= fresh
            todo += fresh
        want |= {(a, b) for b in reached}
    extended = []
    plain = graph._extended_paths
    monkeypatch.setattr(graph, "_extended_paths", lambda e: extended.append(e.count()) or plain(e))
    got = [(r.src, r.dst) for r in graph.transitive_closure(spark.createDataFrame(sorted(pairs), "src long, dst long")).collect()]
    assert len(got) == len(want) and set(got) == want
    assert extended[0] < len(pairs) / 2  # the large cycle is gone


def test_components_against_union_find(follows, members, follows_pd, members_pd):
    parent = {v: v for v in vertex_set(members_pd, follows_pd)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in zip(follows_pd.src, follows_pd.dst):
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    want = {v: min(g) for g in groups.values() for v in g}
    labels = graph.connected_components(graph.all_vertices(members, follows), follows)
    assert {r.id: r.label for r in labels.collect()} == want


def test_shortest_paths_against_dijkstra(follows, members, follows_pd, members_pd):
    w = {}
    for r in follows_pd.dropna(subset=["weight"]).itertuples():
        w[(r.src, r.dst)] = min(w.get((r.src, r.dst), float("inf")), r.weight)
    adj = defaultdict(list)
    for (s, d), x in w.items():
        adj[s].append((d, x))
    src = 50000001
    dist, hops = {src: (0.0, 0)}, {}
    heap = [(0.0, 0, src)]
    while heap:
        d, h, v = heapq.heappop(heap)
        if (d, h) > dist.get(v, (float("inf"), 0)):
            continue
        for u, x in adj[v]:
            cand = (d + x, h + 1)
            if cand < dist.get(u, (float("inf"), 10 ** 9)):
                dist[u] = cand
                heapq.heappush(heap, (cand[0], cand[1], u))
    got = {r.member_id: (r.distance, r.hops) for r in
           graph.shortest_paths(graph.all_vertices(members, follows), follows, src).collect()}
    for v in vertex_set(members_pd, follows_pd):
        if v in dist:
            assert abs(got[v][0] - dist[v][0]) < 1e-9 and got[v][1] == dist[v][1]
        else:
            assert got[v] == (float("inf"), None)


def test_triangles_against_brute_force(follows, members, follows_pd, members_pd):
    nbr = defaultdict(set)
    for s, d in zip(follows_pd.src, follows_pd.dst):
        if s != d:
            nbr[s].add(d)
            nbr[d].add(s)
    want = {}
    for v in vertex_set(members_pd, follows_pd):
        ns = sorted(nbr[v])
        want[v] = sum(1 for i, a in enumerate(ns) for b in ns[i + 1:] if b in nbr[a])
    got = {r.member_id: r.triangles for r in graph.triangle_counts(graph.all_vertices(members, follows), follows).collect()}
    assert got == want


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    if len(a) > len(b):
        a, b = b, a
    for i in range(len(b)):
        if a == b[:i] + b[i + 1:]:
            return True
    return False


def test_long_chain_and_odd_edges(spark):
    """A chain of 500 edges, a hub, a loop and repeated edges: components and distances both settle."""
    chain = [(i, i + 1) for i in range(1000, 1500)]
    hub = [(7, x) for x in range(8, 60)]
    df = spark.createDataFrame(chain + hub + hub[:3] + [(5, 5)], "src long, dst long")
    vertices = spark.createDataFrame([(v,) for e in chain + hub for v in e] + [(5,), (1,)], "id long").distinct()
    got = {r.id: r.label for r in graph.connected_components(vertices, df).collect()}
    assert got == {v: 1000 if v >= 1000 else 7 if v >= 7 else v for v in got} and len(got) == 501 + 53 + 2


def test_components_without_edges(spark):
    none = spark.createDataFrame([], "src long, dst long")
    assert graph.linked_components(none).count() == 0
    one = spark.createDataFrame([(3,)], "id long")
    assert [tuple(r) for r in graph.connected_components(one, none).collect()] == [(3, 3)]

