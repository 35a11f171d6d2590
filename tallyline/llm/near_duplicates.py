"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of distinct word shingles. Two documents are linked when
their sets have a Jaccard similarity of at least the threshold; groups are the
connected components of those links.

1. Each document gets its set's size, a digest and a sketch of minwise tokens.
   Documents with equal sets are one set from here on.
2. Independent trees branch the sets: a set goes to the child of a node that
   its minwise token at the node's chosen position names. Nodes of few sets are
   leaves. A larger node branches again, unless it kept most of its parent's
   sets, which are then near copies of each other: it becomes a leaf that is
   dealt out in blocks, each with the node's smallest set as a common pivot.
3. Leaves compare sketches exhaustively and name the strongest candidate links
   that hold their sets together. Those are confirmed on the full shingle sets.
4. Where a candidate failed, or blocks of one node stayed apart, the remaining
   candidates across groups are compared on full sets too, until none can join
   two groups any more.

The number of trees follows from the chance of missing a link that the caller
accepts. No task ever holds a whole large group, and pairs inside a group that
is already held together are never emitted.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.graph import linked_components
from tallyline.session import Stages

SKETCH = 64        # minwise tokens per sketch
LEAF = 256         # sets that one comparison task takes
GUESTS = 1024      # sets from other blocks that one comparison task takes
BRANCHES = 2       # children that a set goes to where a large node branches
#: Sketch agreement below the threshold by this many standard deviations still makes a candidate.
SLACK = 5.5
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def word_hasher(fold: bool = True, marks_apart: bool = False):
    """A function from a text to the 64-bit hashes of its words, in order.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case with ``fold``. With ``marks_apart`` a run of ASCII punctuation is a
    word of its own. A word's hash is its polynomial in an odd base, read off running sums
    over the bytes, so that no word becomes a Python object.
    """
    blanks = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
    inverse = np.uint64(pow(int(_ODD), -1, 2**64))
    powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
    kind = np.ones(256, np.int8)  # 0: blank, 1: word, 2: punctuation
    kind[32] = 0
    if marks_apart:
        kind[[c for c in range(33, 127) if not chr(c).isalnum()]] = 2

    def hashes(text: str | None) -> np.ndarray:
        data = (text or "").encode("utf-8", "surrogatepass").translate(blanks)
        data = data.lower() if fold else data
        parts, at = [], 0
        while at < len(data):  # in pieces that end between words
            end = data.find(b" ", at + 500_000)
            end = len(data) if end < 0 else end
            raw = np.frombuffer(data, np.uint8, end - at, at)
            if len(powers[0]) <= len(raw):
                for k, base in enumerate((_ODD, inverse)):
                    steps = np.full(len(raw) + 1, base, np.uint64)
                    steps[0] = 1
                    powers[k] = np.multiply.accumulate(steps)
            kinds = np.zeros(len(raw) + 2, np.int8)
            kinds[1:-1] = kind[raw]
            turns = np.flatnonzero(kinds[1:] != kinds[:-1])
            sums = np.zeros(len(raw) + 1, np.uint64)
            np.cumsum((raw + np.uint64(1)) * powers[0][:len(raw)], out=sums[1:])
            starts = np.flatnonzero(kinds[turns + 1])  # a run lasts until the next turn
            first, last = turns[starts], turns[starts + 1]
            parts.append(_mix((sums[last] - sums[first]) * powers[1][first]))
            at = end
        return np.concatenate(parts) if parts else np.empty(0, np.uint64)

    return hashes


def shingle_hasher(width: int):
    """A function from a text to the sorted distinct 64-bit hashes of its word shingles.

    A text of fewer words than the width is one shingle, a text without words none.
    """
    word_hashes = word_hasher()

    def hashes(text: str | None) -> np.ndarray:
        h = word_hashes(text)
        if not len(h):
            return h
        span = min(width, len(h))
        mixed = h[:len(h) - span + 1].copy()
        for i in range(1, span):
            mixed = mixed * _ODD + h[i:len(h) - span + 1 + i]
        mixed = _mix(mixed)
        mixed.sort()
        fresh = np.ones(len(mixed), bool)
        fresh[1:] = mixed[1:] != mixed[:-1]
        return mixed[fresh]

    return hashes


def sketcher(size: int = SKETCH):
    """A function from shingle hashes to ``size`` minwise tokens (32-bit)."""
    rng = np.random.default_rng(20)
    odd = rng.integers(0, 2**31, (size, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    flip = rng.integers(0, 2**32, (size, 1), dtype=np.uint32)

    def sketch(hashes: np.ndarray) -> np.ndarray:
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        low = np.full(size, np.iinfo(np.uint32).max, np.uint32)
        for at in range(0, len(short), 4096):
            part = short[None, at:at + 4096] ^ flip
            part *= odd
            np.minimum(low, part.min(axis=1), out=low)
        return low.view(np.int32)

    return sketch


def _sketch_batches(width: int):
    def run(batches):
        hashes, sketch = shingle_hasher(width), sketcher()
        for b in batches:
            sizes, digests, sketches = [], [], []
            for text in b.column(2):
                h = hashes(text.as_py())
                sizes.append(len(h))
                digests.append(xxhash.xxh3_128_digest(h.tobytes()))
                sketches.append(sketch(h) if len(h) else None)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(sketches, pa.list_(pa.int32()))], ["doc", "text_key", "n_shingles", "digest", "sketch"])
    return run


def _groups(batch, column: str):
    """For each row of a list-of-structs column: ids, sketches as a matrix, and the batch row."""
    lists = batch.column(batch.schema.get_field_index(column))
    ends, rows = lists.offsets.to_numpy(), lists.values
    ids = rows.field("id").to_numpy(zero_copy_only=False)
    sketches = rows.field("sketch").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    for k in range(len(lists)):
        yield k, slice(ends[k], ends[k + 1]), ids, sketches


def _strongest_links(cut: int):
    """Per leaf, a maximum spanning forest over the pairs whose sketches agree in ``cut`` places or more."""
    def run(batches):
        for b in batches:
            nodes = b.column(0).to_numpy(zero_copy_only=False)
            out = ([], [], [])
            for k, at, all_ids, all_sketches in _groups(b, "sets"):
                ids, sk = all_ids[at], all_sketches[at]
                best, link = np.full(len(ids), -1), np.zeros(len(ids), int)
                left = np.ones(len(ids), bool)
                for _ in range(len(ids)):
                    i = int(np.argmax(np.where(left, best, -2)))
                    left[i] = False
                    if best[i] >= cut and ids[i] != ids[link[i]]:
                        a, c = sorted((int(ids[i]), int(ids[link[i]])))
                        for col, v in zip(out, (int(nodes[k]), a, c)):
                            col.append(v)
                    agree = (sk == sk[i]).sum(axis=1)
                    closer = left & (agree > best)
                    best[closer], link[closer] = agree[closer], i
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], ["node", "a", "b"])
    return run


def _similar(x: np.ndarray, y: np.ndarray, threshold: int) -> bool:
    """Whether 100 * |intersection| >= threshold * |union| for two sorted sets."""
    if 100 * min(len(x), len(y)) < threshold * max(len(x), len(y)):
        return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= threshold * (len(x) + len(y) - both)


def _counter_of_shared(sets: list[np.ndarray]):
    """A function that counts, for each of ``sets`` (none empty), the members it shares with a given set."""
    members, code = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum([0, *map(len, sets)])[:-1]

    def shared(other: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(members, other), len(members) - 1)
        hit = np.zeros(len(members), np.int64)
        hit[at[members[at] == other]] = 1
        return np.add.reduceat(hit[code], starts)

    return shared


def _links_across(cut: int, width: int, threshold: int):
    """Per block, confirmed links that join different groups, at least one end being outside the node's main group.

    A block has residents and guests. Every set outside the main group is a
    guest once in each block of its node, and looks for links among the
    residents there, so each pair of a node meets once. Every candidate pair
    whose ends are still in different groups is compared on full shingle sets;
    a link makes its groups one.
    """
    def run(batches):
        hashes = shingle_hasher(width)
        for b in batches:
            rows, links = b.column(0).values, []
            label, minor, resident, guest = (rows.field(f).to_numpy(zero_copy_only=False) for f in ("label", "minor", "resident", "guest"))
            for _, at, all_ids, all_sketches in _groups(b, "sets"):
                full = lambda i: hashes(rows.field("text")[at.start + int(i)].as_py())
                ids, sk, group = all_ids[at], all_sketches[at], label[at].copy()
                home, guests = np.flatnonzero(resident[at]), np.flatnonzero(guest[at])
                home_sk, home_minor = sk[home], minor[at][home]
                near = np.zeros((len(guests), len(home)), bool)
                for g, i in enumerate(guests):
                    once = ~home_minor | (ids[home] < ids[i])  # of two guests, the larger id looks for the smaller
                    near[g] = ((home_sk == sk[i]).sum(axis=1) >= cut) & once & (group[home] != group[i])
                home, near = home[near.any(axis=0)], near[:, near.any(axis=0)]
                if not len(home):
                    continue
                sets = [full(j) for j in home]
                sizes, shared = np.array([len(x) for x in sets]), _counter_of_shared(sets)
                for g, i in enumerate(guests):
                    if not (near[g] & (group[home] != group[i])).any():
                        continue
                    own = full(i)
                    both = shared(own)
                    for j in home[near[g] & (100 * both >= threshold * (sizes + len(own) - both))]:
                        if group[j] != group[i]:
                            links.append((int(ids[i]), int(ids[j])))
                            group[group == group[j]] = group[i]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["src", "dst"])
    return run


def _confirm(width: int, threshold: int):
    """Tells which pairs are similar on their full shingle sets."""
    def run(batches):
        hashes, seen = shingle_hasher(width), (None, None)
        for b in batches:
            keep = []
            for a, ta, tb in zip(b.column(0).to_pylist(), b.column(2), b.column(3)):
                if seen[0] != a:
                    seen = (a, hashes(ta.as_py()))
                keep.append(_similar(seen[1], hashes(tb.as_py()), threshold))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(keep, pa.bool_())], ["a", "b", "linked"])
    return run


class _Leaves:
    """The leaves of all trees as (node, blocks, pivot, id) rows."""

    def __init__(self, stages: Stages, sets: DataFrame, total: int, trees: int):
        self.stages, self.sets = stages, sets
        tokens = F.array(*[F.struct(F.xxhash64(F.lit(t), F.col("sketch")[t]).alias("node")) for t in range(trees)])
        members = sets.select("id", F.explode(tokens).alias("t")).select("id", "t.node", F.lit(total).alias("parent"))
        found = []
        while True:
            sizes = stages.write(members.groupBy("node").agg(
                F.count(F.lit(1)).alias("n"), F.max("parent").alias("parent"), F.min("id").alias("pivot"),
                F.bit_xor(F.xxhash64("id")).alias("same")).where("n > 1"))
            leaf = (F.col("n") <= LEAF) | (F.col("n") * 2 > F.col("parent"))
            # nodes of different trees that hold the same sets are compared once
            leaves = sizes.where(leaf).groupBy("n", "same").agg(F.min("node").alias("node"), F.min("pivot").alias("pivot"))
            found.append(members.join(leaves, "node").select(
                "node", F.ceil(F.col("n") / LEAF).cast("int").alias("blocks"), "pivot", "id"))
            wide = sizes.where(~leaf).select("node", "n")
            if wide.isEmpty():
                break
            position = lambda j: F.pmod(F.xxhash64("node", F.lit(j)), F.lit(SKETCH)).cast("int")
            children = F.array(*[F.struct(F.xxhash64("node", F.lit(j), F.get("sketch", position(j))).alias("child"))
                                 for j in range(BRANCHES)])
            members = stages.write(members.drop("parent").join(wide, "node").join(sets, "id").select(
                "id", F.explode(children).alias("t"), F.col("n").alias("parent"))
                .select("id", F.col("t.child").alias("node"), "parent"))
        rows = found[0]
        for more in found[1:]:
            rows = rows.unionByName(more)
        self.rows = stages.write(rows)

    def block(self):
        return F.pmod(F.xxhash64("id", "node"), F.col("blocks")).cast("int")


def text_key(text):
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64(text)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    threshold: int = 80, missed: float = 1e-6) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``threshold`` percent or more.

    Returns (doc_id, n_shingles, component_id, kept, text_key, group_id), one row
    per input row: component_id is the smallest id reachable over links, itself
    included, and kept marks the document that has it. ``missed`` is the accepted
    chance of not seeing a link right at the threshold. Ids must be whole numbers.

    Missing and blank texts have no shingles and link with nothing. Rows that
    repeat an id are documents of their own: ``text_key``, a hash of the text,
    tells them apart, and ``group_id`` differs between groups even where their
    smallest ids are equal. A row without an id, or without shingles, has no
    group_id; without an id it links with nothing, has no component and is kept.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    sketched = stages.write(texts.mapInArrow(
        _sketch_batches(width), "doc long, text_key long, n_shingles long, digest binary, sketch array<int>"))
    usable = sketched.where("doc is not null and n_shingles > 0")
    sets = stages.write(usable.groupBy("digest").agg(F.min(F.struct("doc", "text_key", "sketch")).alias("s"))
                        .select("digest", "s.*", F.monotonically_increasing_id().alias("id")))
    share = threshold / 100
    trees = max(1, min(SKETCH, math.ceil(math.log(missed) / math.log(1 - share)))) if share < 1 else 1
    cut = max(1, math.floor(SKETCH * share - SLACK * math.sqrt(SKETCH * share * (1 - share))))
    single = sets.select("id", "sketch")
    leaves = _Leaves(stages, single, single.count(), trees)

    def texts_of(ids: DataFrame) -> DataFrame:
        """A text of each of these sets: how many there are grows with the input, so they are never broadcast."""
        wanted = ids.select("id").distinct().join(sets.select("id", "doc", "text_key"), "id")
        return texts.join(wanted.hint("shuffle_hash"), ["doc", "text_key"]).dropDuplicates(["doc", "text_key"]).select("id", "text")

    in_block = F.when((F.col("id") == F.col("pivot")) & (F.col("blocks") > 1), F.sequence(F.lit(0), F.col("blocks") - 1)) \
        .otherwise(F.array(leaves.block()))
    strongest = stages.write(
        leaves.rows.withColumn("block", F.explode(in_block)).join(single, "id")
        .groupBy("node", "block").agg(F.collect_list(F.struct("id", "sketch")).alias("sets"))
        .select("node", "sets").mapInArrow(_strongest_links(cut), "node long, a long, b long"))
    pairs = strongest.select("a", "b").distinct()
    named = stages.write(texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id"))))
    tested = stages.write(
        pairs.join(named.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(named.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b").mapInArrow(_confirm(width, threshold), "a long, b long, linked boolean"))
    stages.drop(named)
    links = tested.where("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    labels = stages.write(linked_components(links))

    # nodes whose sets may still have unseen links between groups: a candidate failed, or blocks stayed apart
    open_nodes = strongest.join(tested.where("not linked"), ["a", "b"]).select("node").unionByName(
        leaves.rows.where("blocks > 1").select("node")).distinct()
    members = stages.write(leaves.rows.join(open_nodes, "node").join(labels, "id", "left")
                           .withColumn("label", F.coalesce("label", "id")))
    main = members.groupBy("node", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("node").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.count(F.lit(1)).alias("groups"),
        F.ceil((F.sum("n") - F.max("n")) / GUESTS).cast("int").alias("parties")).where("groups > 1")
    members = stages.write(members.join(main, "node").withColumn("minor", F.col("label") != F.col("main")))
    # residents meet every party of guests in their own block, guests visit the other blocks with their party
    home, party = leaves.block(), F.pmod(F.xxhash64("node", "id"), F.col("parties")).cast("int")
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    cells = F.concat(
        F.transform(upto("parties"), lambda p: F.struct(home.alias("block"), p.alias("party"))),
        F.transform(F.filter(upto("blocks"), lambda k: F.col("minor") & (k != home)), lambda k: F.struct(k.alias("block"), party.alias("party"))))
    across = stages.write(
        members.join(single, "id").join(texts_of(members), "id").withColumn("cell", F.explode(cells))
        .withColumn("resident", F.col("cell.block") == home).withColumn("guest", F.col("minor") & (F.col("cell.party") == party))
        .groupBy("node", "cell").agg(F.collect_list(F.struct("id", "sketch", "label", "minor", "resident", "guest", "text")).alias("sets"))
        .select("sets").mapInArrow(_links_across(cut, width, threshold), "src long, dst long"))
    if not across.isEmpty():
        labels = stages.write(linked_components(links.unionByName(across)))

    linked = stages.write(sets.select("digest", "doc", "id").join(labels, "id"))
    least = linked.groupBy("label").agg(F.min("doc").alias("least"))
    in_group = linked.join(least, "label").select("digest", "label", "least")
    of_set = sets.select("digest", "doc", "id").join(in_group, "digest", "left").select(
        "digest", F.coalesce("label", "id").alias("group_id"), F.coalesce("least", "doc").alias("component_id"))
    known = F.col("doc").isNotNull() & (F.col("n_shingles") > 0)
    component = F.coalesce("component_id", "doc")
    return sketched.select("doc", "text_key", "n_shingles", F.when(known, F.col("digest")).alias("digest")) \
        .join(of_set, "digest", "left") \
        .select(F.col("doc").alias("doc_id"), "n_shingles", component.alias("component_id"),
                F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept"), "text_key", "group_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest id.

    Unlike texts all stay, also where they share an id. Rows without an id or
    without words stay. ``options`` are those of ``near_duplicates``.
    """
    stages = Stages(docs.sparkSession, "near-duplicate-rows")
    rows = stages.write(near_duplicates(docs, id_col, text_col, **options).where("group_id is not null")
                        .groupBy("group_id", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("rows")))
    first = rows.groupBy("group_id").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    marked = stages.write(rows.join(first, "group_id").withColumn("stays", F.col("first") == F.struct("doc_id", "text_key")))
    document = [F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")]
    repeated = stages.write(marked.where("stays and rows > 1").select(document))
    gone = stages.write(marked.where("not stays").select(document))
    keyed = docs.withColumns({"__id": F.col(id_col).cast("bigint"), "__key": text_key(F.col(text_col))})
    # how many rows go grows with the documents, so they are never broadcast
    left = keyed.join(gone.unionAll(repeated).hint("shuffle_hash"), ["__id", "__key"], "left_anti")
    once = keyed.join(repeated, ["__id", "__key"], "left_semi").dropDuplicates(["__id", "__key"])
    return left.unionByName(once).select(docs.columns)
