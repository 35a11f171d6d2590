"""Mix document sources to target weights with a min-cost flow.

A document may belong to several sources. Documents are aggregated by their
membership pattern; each pattern offers its tokens once at no cost and every
repetition at a rising cost. A min-cost flow routes that capacity to the
sources' quotas, which says how often each pattern is taken. Documents are then
chosen by a seeded hash until their pattern's share is met, so reruns agree.

Only totals reach the driver: one row per pattern and source. Sizes within a
pattern are summed in hash bins, so no task sorts a whole source.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import Stages

BINS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _rank(name: str | None):
    """Sort key: code-point order, null last."""
    return (name is None, name or "")


def share_out(sizes: list[float], weights: list[float], total: float, limit: float) -> list[float]:
    """Split ``total`` by weight, no share above ``limit`` times its size; the excess goes to the others by weight."""
    targets, open_ = [0.0] * len(sizes), [i for i in range(len(sizes)) if weights[i] > 0]
    left = float(total)
    while open_:
        each = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * each > limit * sizes[i]]
        for i in full or open_:
            targets[i] = float(limit * sizes[i] if full else weights[i] * each)
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def route(patterns: list[tuple[tuple[int, ...], int]], quotas: list[int], copies: int) -> list[int]:
    """Tokens that each pattern supplies, by successive cheapest paths.

    ``patterns`` holds (sources, size) pairs. The first copy of a pattern's
    tokens costs 0 and copy k costs k - 1, so nothing is repeated while a
    source's quota can be met with fresh documents, rerouting others if needed.
    """
    n = len(patterns)
    flow = [dict.fromkeys(sources, 0) for sources, _ in patterns]
    used, got = [0] * n, [0] * len(quotas)
    members: list[list[int]] = [[] for _ in quotas]
    for p, (sources, _) in enumerate(patterns):
        for s in sources:
            members[s].append(p)
    for copy in range(copies):
        for start in range(n):
            room = patterns[start][1] * (copy + 1) - used[start]
            while room > 0:
                # nearest source with an open quota; a full source can pass tokens of another pattern on
                back, queue, end = {}, [(0, start)], None
                seen = {start}
                while queue and end is None:
                    steps, p = heapq.heappop(queue)
                    for s in flow[p]:
                        if s in back:
                            continue
                        back[s] = p
                        if got[s] < quotas[s]:
                            end = s
                            break
                        for q in members[s]:
                            if q not in seen and flow[q][s] > 0:
                                seen.add(q)
                                back[("p", q)] = s
                                heapq.heappush(queue, (steps + 1, q))
                if end is None:
                    break
                path, s = [], end
                while True:
                    p = back[s]
                    path.append((p, s, 1))
                    if p == start:
                        break
                    s = back[("p", p)]
                    path.append((p, s, -1))
                move = min([room, quotas[end] - got[end]] + [flow[p][s] for p, s, sign in path if sign < 0])
                for p, s, sign in path:
                    flow[p][s] += sign * move
                got[end] += move
                used[start] += move
                room -= move
    return used


def mix_sources(docs: DataFrame, sources: Column, weights=(3, 1, 2), share: float = 1.5, copies: int = 2,
                id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, copies, taken.

    ``sources`` is an array column with the names of a document's sources; a
    null name is a source of its own. In code-point order, null last, sources
    weigh ``weights``, repeating, and share ``share`` times all words. No target
    exceeds ``copies`` times its source's size. ``source_size`` and ``target``
    are those of the document's first source in that order.

    A missing text has size 0 and is taken as often as its pattern's whole
    copies say. Rows that repeat an id are chosen alike. An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "mix")
    pattern = F.to_json(F.sort_array(F.array_distinct(sources)))
    sized = stages.write(docs.select(
        F.col(id_col).alias("doc_id"), pattern.alias("pattern"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(id_col), F.lit(seed)).alias("draw")).withColumn("bin", F.pmod("draw", F.lit(BINS))))
    bins = stages.write(sized.groupBy("pattern", "bin").agg(F.sum("size").alias("size")))
    patterns = [(r.pattern, sorted(json.loads(r.pattern), key=_rank), r.size)
                for r in bins.groupBy("pattern").agg(F.sum("size").alias("size")).orderBy("pattern").collect()]

    names = sorted({s for _, members, _ in patterns for s in members}, key=_rank)
    index = {s: i for i, s in enumerate(names)}
    sizes = [0] * len(names)
    for _, members, size in patterns:
        for s in members:
            sizes[index[s]] += size
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(names))],
                        share * sum(size for *_, size in patterns), copies)
    supplied = route([(tuple(index[s] for s in members), size) for _, members, size in patterns],
                     [round(t) for t in targets], copies)

    # whole copies of a pattern, then a share of one more: bins in order up to one edge bin
    plan = spark.createDataFrame(
        [(key, taken // size if size else 0, taken % size if size else 0, sizes[index[members[0]]], targets[index[members[0]]])
         for (key, members, size), taken in zip(patterns, supplied) if members],
        "pattern string, whole long, rest long, source_size long, target double")
    upto = F.sum("size").over(Window.partitionBy("pattern").orderBy("bin"))
    edges = bins.withColumn("upto", upto).join(plan, "pattern") \
        .where((F.col("rest") > 0) & (F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("size") <= F.col("rest"))) \
        .select("pattern", F.col("bin").alias("edge"), (F.col("rest") - F.col("upto") + F.col("size")).alias("need"))
    edges = spark.createDataFrame(edges.collect(), "pattern string, edge long, need long")
    # in the edge bin documents are taken in hash order while they fit; the one that closes the gap best comes last
    in_bin = F.sum("size").over(Window.partitionBy("pattern", "bin").orderBy("draw", "doc_id")
                                .rowsBetween(Window.unboundedPreceding, 0))
    one_more = (F.col("bin") < F.col("edge")) | ((F.col("bin") == F.col("edge")) & (F.col("in_bin") <= F.col("need")))
    drawn = stages.write(sized.withColumn("in_bin", in_bin).join(edges, "pattern", "left")
                         .withColumn("more", F.coalesce(one_more, F.lit(False)))
                         .drop("bin", "in_bin", "edge", "need"))
    gaps = drawn.groupBy("pattern").agg(F.sum(F.when(F.col("more"), F.col("size")).otherwise(0)).alias("got")) \
        .join(plan, "pattern").select("pattern", (F.col("rest") - F.col("got")).alias("gap"))
    gaps = spark.createDataFrame(gaps.collect(), "pattern string, gap long")
    off = F.abs(F.col("size") - F.col("gap"))
    last = drawn.where(~F.col("more")).join(gaps, "pattern").where(off < F.col("gap")) \
        .groupBy("pattern").agg(F.min(F.struct(off.alias("off"), "draw")).alias("l")).select("pattern", F.col("l.draw").alias("last"))
    last = spark.createDataFrame(last.collect(), "pattern string, last long")
    more = F.col("more") | F.coalesce(F.col("draw") == F.col("last"), F.lit(False))
    return drawn.join(plan, "pattern", "left").join(last, "pattern", "left") \
        .withColumn("copies", F.coalesce("whole", F.lit(0)) + more.cast("int")) \
        .select("doc_id", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
                F.coalesce("target", F.lit(0.0)).alias("target"), "copies", (F.col("copies") * F.col("size")).alias("taken"))
