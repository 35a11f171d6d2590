"""What conversations share with each other from their start: a prefix trie with statistics.

A node stands for a distinct sequence of first turns; its members are the
conversations that start with it. Turns are encoded as whole numbers by a
dictionary of distinct turns, so no text is compared or shuffled after that.

Conversations are sorted by their sequences of turn ids and cut into range
shards. Each shard becomes a trie whose children hang in ternary search trees,
balanced as sequences go in median first. One pass from the last node to the
first sums up members, leaves and savings without recursion.

Neighbouring shards share the nodes above their cut. How deep each cut shares is
known beforehand, so every shard counts a shared node only once, where it starts
or ends; adding up the shards' rows then gives the whole node.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.source_mix import word_count
from tallyline.session import Stages

SHARD_TURNS = 200_000  # turns in a range shard, about
_NODE = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends string, shard long, start long, parent_conv_id long, parent_start long")
_MERGED = "start long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"


def encode_turns(turns: DataFrame, stages: Stages) -> DataFrame:
    """Each conversation's turns in order: conv_id, ids, words. Ids rise with role and text."""
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("digest")
    dictionary = stages.write(said.select("role", "text").distinct().orderBy("role", "text").select(
        digest, F.monotonically_increasing_id().alias("id"), word_count(F.col("text")).alias("words")))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "id", "words")))  # a missing turn number comes first
    return said.select("conv_id", "turn", digest).join(dictionary, "digest").groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.col("turns.id").alias("ids"), F.col("turns.words").alias("words"))


class _Trie:
    """Children of a node form a binary search tree by turn id, whose root is the node's ``first`` link."""

    def __init__(self):
        self.turn, self.low, self.high, self.first = [-1], [0], [0], [0]
        self.parent, self.depth, self.words = [-1], [0], [0]
        self.ends: dict[int, list[int]] = {}

    def insert(self, ids, words, members) -> None:
        turn, low, high, first = self.turn, self.low, self.high, self.first
        node = 0
        for at, t in enumerate(ids):
            links, holder, child = first, node, first[node]
            while child and turn[child] != t:
                links, holder = (low if t < turn[child] else high), child
                child = links[child]
            if not child:
                child = links[holder] = len(turn)
                turn.append(t)
                for new in (low, high, first):
                    new.append(0)
                self.parent.append(node)
                self.depth.append(at + 1)
                self.words.append(words[at])
            node = child
        self.ends[node] = members

    def path(self, ids) -> list[int]:
        """The nodes from the root along a sequence."""
        nodes = [0]
        for t in ids:
            child = self.first[nodes[-1]]
            while self.turn[child] != t:
                child = (self.low if t < self.turn[child] else self.high)[child]
            nodes.append(child)
        return nodes


def median_first(n: int):
    """The positions of a sorted list, the middle of each range before its halves."""
    ranges = [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _shard_nodes(cuts: dict[int, tuple[int, int]]):
    """Nodes of one shard.

    ``cuts`` holds per shard how many turns its first sequence shares with the last one of the
    shard before (-1: there is none), and how many with its own last one.
    """
    order = sorted(cuts)

    def first_shard(at: int, depth: int) -> int:
        """The position of the shard where the node at this depth above a shard's start begins."""
        while cuts[order[at]][0] >= depth:
            at -= 1
            if cuts[order[at]][1] < depth:
                break
        return at

    def run(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table.column(c).to_pylist() for c in ("ids", "conv_id", "words"))))
        shard = table.column("shard")[0].as_py()
        sequences: list[tuple] = []
        for ids, conv, words in rows:
            if not sequences or sequences[-1][0] != ids:
                sequences.append((ids, words, []))
            sequences[-1][2].append(conv)
        trie = _Trie()
        for at in median_first(len(sequences)):
            trie.insert(*sequences[at])

        at = order.index(shard)
        begun = {node: order[first_shard(at, d)] for d, node in enumerate(trie.path(sequences[0][0])) if d <= cuts[shard][0]}
        after = cuts[order[at + 1]][0] if at + 1 < len(order) else -1
        going_on = {node for d, node in enumerate(trie.path(sequences[-1][0])) if d <= after}
        cut = {node: begun.get(node, shard) for node in begun.keys() | going_on}

        size = len(trie.turn)
        members, children, leaves, saved = ([0] * size for _ in range(4))
        least = [None] * size
        for node in range(size - 1, -1, -1):  # every node comes after its parent
            own = trie.ends.get(node)
            if own:
                members[node] += len(own)
                least[node] = own[0] if least[node] is None else min(own[0], least[node])
            if not trie.first[node] and node not in going_on:
                leaves[node] = 1
            saved[node] += (members[node] - (node not in begun)) * trie.words[node]
            up = trie.parent[node]
            if up >= 0:
                members[up] += members[node]
                leaves[up] += leaves[node]
                saved[up] += saved[node]
                children[up] += node not in begun
                least[up] = least[node] if least[up] is None else min(least[node], least[up])

        joined = [",".join(map(str, trie.ends.get(node, ()))) for node in range(size)]
        ends = [text if node in cut else hashlib.sha256(text.encode()).hexdigest() for node, text in enumerate(joined)]
        up = trie.parent
        columns = [least, trie.depth, members, children, leaves, saved, ends, [shard] * size,
                   [cut.get(node) for node in range(size)],
                   [None if up[node] < 0 or up[node] in cut else least[up[node]] for node in range(size)],
                   [cut.get(up[node]) for node in range(size)]]
        names = [field.split()[0] for field in _NODE.split(", ")]
        return pa.table({name: pa.array(c, pa.string() if name == "ends" else pa.int64()) for name, c in zip(names, columns)})
    return run


def _merge_cut_nodes(batches):
    """Adds up the rows of each node that shards share. They come sorted by node and shard."""
    names = [field.split()[0] for field in _MERGED.split(", ")]

    def row(key, least, sums, digest):
        values = [*key, least, *sums, digest.hexdigest()]
        return pa.RecordBatch.from_pylist([dict(zip(names, values))])

    key, least, sums, digest, empty = None, None, None, None, True
    for batch in batches:
        for r in batch.to_pylist():
            if (r["start"], r["depth"]) != key:
                if key:
                    yield row(key, least, sums, digest)
                key, least, sums, digest, empty = (r["start"], r["depth"]), r["conv_id"], [0] * 4, hashlib.sha256(), True
            least = min(least, r["conv_id"])
            sums = [a + r[c] for a, c in zip(sums, names[3:7])]
            if r["ends"]:
                digest.update(("" if empty else ",").encode() + r["ends"].encode())
                empty = False
    if key:
        yield row(key, least, sums, digest)


def shared_depth(a: Column, b: Column) -> Column:
    """How many elements two arrays share from their start."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    first_other = F.array_position(same, False)
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(a)).cast("bigint")


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """Statistics of every distinct start of the sequences (conv_id, ids, words); conv_id must be unique.

    Per node: conv_id, the smallest member; depth; parent_conv_id, the parent's
    smallest member; n_convs; n_children; n_leaves, childless nodes at or below it;
    saved_tokens, the words that sharing saves at or below it; ends_sha256, the
    digest of the comma-joined ids of members that end there, in ascending order.
    A sequence must fit in memory as numbers. No sequences give no nodes.
    """
    spark = sequences.sparkSession
    stages = Stages(spark, "conversation-trie")
    sequences = stages.write(sequences)
    turns = sequences.agg(F.sum(F.size("ids"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns // SHARD_TURNS))
    # equal sequences may lie in several shards, with rising ids
    ranged = stages.write(sequences.repartitionByRange(shards, "ids", "conv_id").withColumn("shard", F.spark_partition_id().cast("bigint")))

    edges = ranged.groupBy("shard").agg(F.min("ids").alias("low"), F.max("ids").alias("high"))
    before = F.lag("high").over(Window.orderBy("shard"))  # one row per shard
    cuts = {r["shard"]: (r["shared"], r["span"]) for r in edges.select(
        "shard", F.coalesce(shared_depth(before, F.col("low")), F.lit(-1)).alias("shared"),
        shared_depth(F.col("low"), F.col("high")).alias("span")).collect()}

    nodes = stages.write(ranged.groupBy("shard").applyInArrow(_shard_nodes(cuts), _NODE))
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = stages.write(nodes.where("start is not null").select("start", "depth", "shard", "conv_id", *counts, "ends")
                          .repartition("start", "depth").sortWithinPartitions("start", "depth", "shard")
                          .mapInArrow(_merge_cut_nodes, _MERGED))
    parents = nodes.where("start = shard").select("start", "depth", "parent_conv_id", "parent_start")
    whole = merged.join(parents, ["start", "depth"])
    columns = ["conv_id", "depth", "parent_conv_id", "parent_start", *counts, F.col("ends").alias("ends_sha256")]
    found = nodes.where("start is null").select(columns).unionByName(whole.select(columns))
    above = merged.select(F.col("start").alias("parent_start"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    below_cuts = found.where("parent_start is not null").join(above, ["parent_start", "depth"]).withColumn("parent_conv_id", F.col("above"))
    result = ["conv_id", "depth", "parent_conv_id", *counts, "ends_sha256"]
    return found.where("parent_start is null").select(result).unionByName(below_cuts.select(result))


def branch_conversations(turns: DataFrame, family: int = 20, most: int = 4) -> DataFrame:
    """Every conversation as a branch of its family's first one: conv_id, ids, words.

    Conversation c starts with the first h turns of conversation c - c % family and
    goes on with its own turns after its first h; h is a checksum of c, below ``most``.
    """
    own = Stages(turns.sparkSession, "encoded-turns")
    encoded = own.write(encode_turns(turns, own))
    first = encoded.where(F.col("conv_id") % family == 0).select(
        F.col("conv_id").alias("base"), *(F.slice(c, 1, most - 1).alias(f"base_{c}") for c in ("ids", "words")))
    kept = (F.crc32(F.col("conv_id").cast("string")) % most).cast("int")
    branch = encoded.withColumn("base", F.col("conv_id") - F.col("conv_id") % family).join(first, "base", "left")

    def rebuilt(c: str) -> Column:
        start = F.coalesce(F.slice(f"base_{c}", F.lit(1), kept), F.array().cast("array<bigint>"))
        return F.concat(start, F.slice(c, kept + 1, F.size(c))).alias(c)

    return branch.select("conv_id", rebuilt("ids"), rebuilt("words"))
