"""Graph jobs on the follower graph, expressed as iterated joins and aggregations.

Vertices and edges are DataFrames (``id`` / ``src, dst[, weight]``). Each
iteration ends in a reliable checkpoint under the session's checkpoint folder,
so the plan stays short and a lost executor only costs the current round.
Loops run until nothing changes any more; none has a round limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import Stages, checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def distinct_edges(follows: DataFrame) -> DataFrame:
    return follows.select("src", "dst").distinct()


def undirected_edges(follows: DataFrame, drop_loops: bool = True) -> DataFrame:
    """Each unordered pair once as (src < dst)."""
    e = follows.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    if drop_loops:
        e = e.where(F.col("src") != F.col("dst"))
    return e.distinct()


def all_vertices(members: DataFrame, follows: DataFrame) -> DataFrame:
    return (members.select(F.col("member_id").alias("id"))
            .unionByName(follows.select(F.col("src").alias("id")))
            .unionByName(follows.select(F.col("dst").alias("id"))).distinct())


def pagerank_fixed(edges: DataFrame, iterations: int = 10, reset: float = 0.15) -> DataFrame:
    """Classic iteration on distinct edges: vertices with out-edges start at 1.0; each round a vertex's
    rank becomes reset + (1 - reset) * received; vertices that receive nothing drop out."""
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    links = _cut(edges.join(out_deg, "src"))
    ranks = _cut(out_deg.select(F.col("src").alias("id"), F.lit(1.0).alias("rank")))
    for _ in range(iterations):
        contrib = links.join(ranks.withColumnRenamed("id", "src"), "src") \
            .select(F.col("dst").alias("id"), (F.col("rank") / F.col("_deg")).alias("_c"))
        ranks = _cut(contrib.groupBy("id").agg((F.lit(reset) + (1 - reset) * F.sum("_c")).alias("rank")))
    return ranks


def pagerank_converged(vertices: DataFrame, edges: DataFrame, tol: float = 1e-4, reset: float = 0.15) -> DataFrame:
    """Every vertex starts at 1.0 and is updated from its in-neighbours until no rank moves more than tol.

    Each round shrinks the largest move by the factor 1 - reset, so the loop ends for any tol above zero.
    """
    if not (tol > 0 and 0 < reset < 1):
        raise ValueError("tol must be above 0 and reset between 0 and 1")
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    links = _cut(edges.join(out_deg, "src"))
    ranks = _cut(vertices.select("id", F.lit(1.0).alias("rank")))
    while True:
        contrib = links.join(ranks.withColumnRenamed("id", "src"), "src") \
            .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") / F.col("_deg")).alias("_in"))
        new = _cut(ranks.join(contrib, "id", "left").select(
            "id", (F.lit(reset) + (1 - reset) * F.coalesce("_in", F.lit(0.0))).alias("rank"),
            F.abs(F.col("rank") - (F.lit(reset) + (1 - reset) * F.coalesce("_in", F.lit(0.0)))).alias("_delta")))
        moved = new.agg(F.max("_delta")).first()[0]
        ranks = new.drop("_delta")
        if moved is None or moved <= tol:
            return ranks


def _reached(stages: Stages, edges: DataFrame, hub: int, start: str = "src", end: str = "dst") -> DataFrame:
    """Vertices that a path of one or more edges leads to from ``hub``; with the columns swapped, those that reach it."""
    found = fresh = stages.write(edges.where(F.col(start) == hub).select(F.col(end).alias("id")).distinct())
    while not fresh.isEmpty():
        step = edges.join(fresh.withColumnRenamed("id", start), start, "left_semi").select(F.col(end).alias("id")).distinct()
        fresh = stages.write(step.join(found, "id", "left_anti"))
        found = found.unionByName(fresh)
    return stages.write(found)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All (src, dst) with a directed path of one or more edges.

    Most pairs of a well-connected graph are linked through one large cycle of
    vertices: whatever reaches it also reaches all that it leads to. These pairs
    are a plain product of two sets. Paths are extended step by step only on
    what is left of the graph without that cycle.
    """
    stages = Stages(edges.sparkSession, "closure")
    left = stages.write(edges.select("src", "dst").distinct())
    hubs = []
    while True:
        ends = left.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n")) \
            .join(left.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("m")), "id")
        hub = ends.orderBy(F.desc(F.col("n") * F.col("m")), "id").first()
        if hub is None:
            break
        up, down = _reached(stages, left, hub["id"], "dst", "src"), _reached(stages, left, hub["id"])
        pairs = up.count() * down.count()
        core = up.join(down, "id", "left_semi")
        if pairs < 10 * left.count() or core.isEmpty():  # extending paths is as quick
            break
        hubs.append((up, down, pairs))
        for end in ("src", "dst"):
            left = left.join(core.withColumnRenamed("id", end), end, "left_anti")
        left = stages.write(left.select("src", "dst"))
    closure = _extended_paths(left)
    for up, down, pairs in reversed(hubs):
        others = closure.join(up.select(F.col("id").alias("src"), F.lit(True).alias("_up")), "src", "left") \
            .join(down.select(F.col("id").alias("dst"), F.lit(True).alias("_down")), "dst", "left") \
            .where("_up is null or _down is null").select("src", "dst")
        product = up.select(F.col("id").alias("src")).repartition(1 + pairs // 20_000_000, "src") \
            .crossJoin(down.select(F.col("id").alias("dst")))
        closure = product.unionByName(others)
    return closure


def _extended_paths(edges: DataFrame) -> DataFrame:
    """The closure by semi-naive path extension: only pairs found in the last round are extended,
    and the loop ends when none are new."""
    known = _cut(edges.select("src", "dst").distinct())
    delta = known
    while True:
        step = delta.alias("p").join(edges.alias("e"), F.col("p.dst") == F.col("e.src")) \
            .select(F.col("p.src").alias("src"), F.col("e.dst").alias("dst")).distinct()
        fresh = _cut(step.join(known, ["src", "dst"], "left_anti"))
        if fresh.isEmpty():
            return known
        known = _cut(known.unionByName(fresh))
        delta = fresh


def linked_components(edges: DataFrame) -> DataFrame:
    """(id, label) of every vertex with an edge to another; label is its component's smallest vertex.

    Alternating star contraction: every vertex's larger neighbours are linked
    to its smallest neighbour, then its smaller ones are. Each pass shortens
    paths by more than half, so long chains take a logarithmic number of
    passes, and only a minimum per vertex is ever aggregated, so a hub with
    any number of edges is no burden on one task.
    """
    stages = Stages(edges.sparkSession, "components")
    e = stages.write(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("big"), F.least("src", "dst").alias("small")).distinct())
    while True:
        both = e.select(F.col("big").alias("v"), F.col("small").alias("w")).unionByName(
            e.select(F.col("small").alias("v"), F.col("big").alias("w")))
        lowest = both.groupBy("v").agg(F.min("w").alias("low")).select("v", F.least("v", "low").alias("low"))
        up = stages.write(both.where(F.col("w") > F.col("v")).join(lowest, "v")
                          .select(F.col("w").alias("big"), F.col("low").alias("small")).distinct())
        lowest = up.groupBy("big").agg(F.min("small").alias("low"))
        links = up.join(lowest, "big").select(F.explode(F.array(
            F.struct("big", F.col("low").alias("small")),
            F.struct(F.col("small").alias("big"), F.col("low").alias("small")))).alias("l")).select("l.*")
        done = stages.write(links.where(F.col("big") != F.col("small")).distinct())
        stages.drop(e, up)
        e = done
        ends = e.select(F.col("big").alias("v"), F.lit(1).alias("ups"), F.lit(0).alias("downs")).unionByName(
            e.select(F.col("small").alias("v"), F.lit(0).alias("ups"), F.lit(1).alias("downs")))
        unsettled = ends.groupBy("v").agg(F.sum("ups").alias("ups"), F.max("downs").alias("downs")) \
            .where((F.col("ups") > 1) | ((F.col("ups") == 1) & (F.col("downs") == 1)))
        if unsettled.isEmpty():
            break
    return e.select(F.col("big").alias("id"), F.col("small").alias("label")).unionByName(
        e.select(F.col("small").alias("id"), F.col("small").alias("label")).distinct())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label) of every vertex; label is the smallest vertex it is connected to, itself included."""
    linked = linked_components(edges).withColumnRenamed("label", "_l")
    return vertices.select("id").join(linked, "id", "left").select("id", F.coalesce("_l", "id").alias("label"))


def shortest_paths(vertices: DataFrame, edges: DataFrame, source: int) -> DataFrame:
    """Single-source weighted distances (Bellman-Ford rounds from the changed frontier only), with the
    fewest hops among shortest paths; unreachable vertices get +inf and null hops."""
    w = edges.where(F.col("weight").isNotNull()).groupBy("src", "dst").agg(F.min("weight").alias("w"))
    w = _cut(w)
    best = _cut(vertices.where(F.col("id") == source).select("id", F.lit(0.0).alias("d"), F.lit(0).alias("h")))
    frontier = best
    while True:
        cand = frontier.withColumnRenamed("id", "src").join(w, "src").select(
            F.col("dst").alias("id"), (F.col("d") + F.col("w")).alias("d"), (F.col("h") + 1).alias("h"))
        cand = cand.groupBy("id").agg(F.min(F.struct("d", "h")).alias("_c")).select("id", "_c.d", "_c.h")
        joined = cand.alias("c").join(best.alias("b"), "id", "left")
        better = (F.col("b.d").isNull() | (F.col("c.d") < F.col("b.d"))
                  | ((F.col("c.d") == F.col("b.d")) & (F.col("c.h") < F.col("b.h"))))
        improved = _cut(joined.where(better).select("id", F.col("c.d").alias("d"), F.col("c.h").alias("h")))
        if improved.isEmpty():
            break
        best = _cut(best.join(improved.select("id"), "id", "left_anti").unionByName(improved))
        frontier = improved
    out = vertices.select("id").join(best, "id", "left")
    return out.select(F.col("id").alias("member_id"),
                      F.coalesce("d", F.lit(float("inf"))).alias("distance"), F.col("h").cast("int").alias("hops"))


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph.

    Edges are oriented from the lower-degree end to the higher (ties by id),
    which bounds every vertex's out-list by the square root of the edge count;
    each triangle is found once as u->v, v->w closed by u->w, and credited to
    its three corners.
    """
    und = undirected_edges(edges)
    deg = und.select(F.col("src").alias("id")).unionByName(und.select(F.col("dst").alias("id"))) \
        .groupBy("id").agg(F.count(F.lit(1)).alias("deg"))
    ds = deg.select(F.col("id").alias("src"), F.col("deg").alias("_ds"))
    dd = deg.select(F.col("id").alias("dst"), F.col("deg").alias("_dd"))
    j = und.join(ds, "src").join(dd, "dst")
    forward = (F.col("_ds") < F.col("_dd")) | ((F.col("_ds") == F.col("_dd")) & (F.col("src") < F.col("dst")))
    oriented = _cut(j.select(F.when(forward, F.col("src")).otherwise(F.col("dst")).alias("u"),
                             F.when(forward, F.col("dst")).otherwise(F.col("src")).alias("v")))
    wedges = oriented.alias("a").join(oriented.alias("b"), F.col("a.v") == F.col("b.u")) \
        .select(F.col("a.u").alias("u"), F.col("a.v").alias("v"), F.col("b.v").alias("w"))
    closing = oriented.select(F.col("u"), F.col("v").alias("w"))
    tri = wedges.join(closing, ["u", "w"], "left_semi")
    corners = tri.select(F.explode(F.array("u", "v", "w")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles"))
    return vertices.select("id").join(corners, "id", "left").select(
        F.col("id").alias("member_id"), F.coalesce("triangles", F.lit(0).cast("bigint")).alias("triangles"))
