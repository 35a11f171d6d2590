"""Choose documents whose words and short phrases are distributed like a target's.

Features are runs of one to three words, hashed to buckets. A bucket that is more
frequent in the target than in the corpus gains weight. Documents are drawn with
a probability that grows with the weight of their features: seeded Gumbel noise is
added and the highest scores are taken, so reruns agree.

A new line separates words, so texts are cut into lines. Features within a line are
computed once for each distinct line of the whole corpus, however often it occurs;
a document adds only the few phrases that run across its line ends.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.ordering import number_rows
from tallyline.session import Stages

_SEPARATORS = [b for b in range(128) if not chr(b).isalnum()]
#: Byte table: A-Z to lower case, ASCII characters other than letters and digits to spaces. New lines stay.
_WORDS = bytes(10 if b == 10 else 32 if b in _SEPARATORS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_LINE = "digest binary, times long, features binary"
_DOCUMENT = "row long, doc_id {}, n_words long, lines array<binary>, times array<long>, crossing binary"


def _checksums(words: list[bytes]) -> list[int]:
    """Checksums of all runs of one to three words, joined by a space; a longer run's continues a shorter one's."""
    ones = list(map(crc32, words))
    spaced = [b" " + w for w in words]
    twos = list(map(crc32, spaced[1:], ones))
    return ones + twos + list(map(crc32, spaced[2:], twos))


def pack_buckets(checksums: list[int], buckets: int) -> bytes:
    """Sorted bucket numbers as steps, low bytes before high bytes: the latter are nearly all zero and compress away."""
    steps = np.sort(np.array(checksums, np.int64) % buckets).astype("<u4")
    steps[1:] -= steps[:-1].copy()
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_buckets(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4")
    return np.cumsum(steps, dtype=np.int64)


def _line_features(buckets: int):
    def run(batches):
        for b in batches:
            rows = []
            for line, times in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                line = line.encode()
                words = line.translate(_WORDS).split()
                if words:
                    rows.append((hashlib.md5(line).digest(), times, pack_buckets(_checksums(words), buckets)))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.int64(), pa.binary()))],
                                             ["digest", "times", "features"])
    return run


def crossing_checksums(lines: list[bytes]) -> list[int]:
    """Checksums of the runs of two and three words that cross a line end."""
    found, before = [], []
    for line in lines:
        words = line.split(None, 2)[:2]
        if words:
            for i in range(1, len(before) + 1):
                for j in range(1, min(len(words), 3 - i) + 1):
                    found.append(crc32(b" ".join(before[-i:] + words[:j])))
            before = (before + line.rsplit(None, 2)[-2:])[-2:]
    return found


def _documents(buckets: int):
    """Cuts documents into lines, known by their digests, and the features across line ends."""
    def run(batches):
        for b in batches:
            out: list[list] = [[], [], [], []]
            for text in b.column(2):
                text = (text.as_py() or "").encode()
                plain = text.translate(_WORDS)
                lines = plain.split(b"\n")
                counts = Counter(raw for raw, words in zip(text.split(b"\n"), lines) if words and not words.isspace())
                values = (len(plain.split()), [hashlib.md5(raw).digest() for raw in counts], list(counts.values()),
                          pack_buckets(crossing_checksums(lines), buckets))
                for column, value in zip(out, values):
                    column.append(value)
            kinds = (pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), *(pa.array(c, k) for c, k in zip(out, kinds))],
                                             ["row", "doc_id", "n_words", "lines", "times", "crossing"])
    return run


def _bucket_totals(buckets: int):
    """Occurrences per bucket in a task's rows of (times, packed buckets)."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for b in batches:
            features = [unpack_buckets(packed.as_py()) for packed in b.column(1)]
            if features:
                times = np.repeat(b.column(0).to_numpy(), [len(f) for f in features])
                total += np.bincount(np.concatenate(features), times, buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])
    return run


def _weights(gains: np.ndarray):
    """Adds the sum of gains over each row's packed buckets in place of them."""
    def run(batches):
        for b in batches:
            sums = [int(gains[unpack_buckets(packed.as_py())].sum()) for packed in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sums, pa.int64())], [b.schema.names[0], "weight"])
    return run


class Corpus:
    """Features of a table of texts, computed once: its distinct lines and its documents."""

    def __init__(self, texts: DataFrame, stages: Stages, buckets: int, id_col: str, text_col: str):
        self.buckets = buckets
        rows = texts.select(texts[id_col].alias("doc_id"), texts[text_col].alias("text"))
        lines = rows.select(F.explode(F.split("text", "\n")).alias("line")).where("line != ''").groupBy("line").agg(
            F.count(F.lit(1)).alias("times"))
        self.lines = stages.write(lines.mapInArrow(_line_features(buckets), _LINE))
        self.documents = stages.write(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
            _documents(buckets), _DOCUMENT.format(rows.schema["doc_id"].dataType.simpleString())))

    def bucket_counts(self) -> np.ndarray:
        """How often each bucket occurs in all texts."""
        rows = self.lines.select("times", "features").unionAll(
            self.documents.where(F.octet_length("crossing") > 0).select(F.lit(1).cast("bigint"), "crossing"))
        counts = np.zeros(self.buckets, np.int64)
        for r in rows.mapInArrow(_bucket_totals(self.buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
            counts[r["bucket"]] = r["n"]
        return counts

    def weights(self, gains: np.ndarray) -> DataFrame:
        """The sum of gains over each document's features: row, weight."""
        lines = self.lines.select("digest", "features").mapInArrow(_weights(gains), "digest binary, weight long")
        held = self.documents.select("row", F.explode(F.arrays_zip("lines", "times")).alias("l")).select(
            "row", F.col("l.lines").alias("digest"), F.col("l.times").alias("times"))
        crossing = self.documents.select("row", "crossing").mapInArrow(_weights(gains), "row long, weight long")
        return held.join(lines, "digest").select("row", (F.col("times") * F.col("weight")).alias("weight")).unionByName(
            crossing).groupBy("row").agg(F.sum("weight").alias("weight"))


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier the target makes each bucket, rounded down."""
    buckets = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + buckets) / ((corpus + 1.0) * (target.sum() + buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Every document with its draw: doc_id, n_features, weight, score, rank.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case. Of the documents with at least ``min_words`` words, ``percent`` percent
    (rounded down) with the highest scores are drawn and ranked from 1, ties by
    smaller id; ``rank`` is null for all others. A missing or empty text has no
    features and a weight of 0. Repeated rows are drawn one by one, with equal
    scores; rows without an id share the noise of an empty id and come last in
    ties. An empty target gives weights by rarity alone; an empty table gives an
    empty result. A line must fit in memory.
    """
    stages = Stages(docs.sparkSession, "resampling")
    corpus = Corpus(docs, stages, buckets, id_col, text_col)
    wanted = Corpus(target.withColumn("__id", F.lit(0)), stages, buckets, "__id", target_col)
    weights = corpus.weights(bucket_gains(corpus.bucket_counts(), wanted.bucket_counts()))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296.0
    n = F.col("n_words")
    scored = stages.write(corpus.documents.select("row", "doc_id", "n_words").join(weights, "row").select(
        "row", "doc_id", F.greatest(F.lit(0), 3 * n - 3, F.when(n == 1, 1)).cast("bigint").alias("n_features"), "weight",
        (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).cast("bigint").alias("score"), (n >= min_words).alias("long")))
    drawn = scored.where("long").count() * percent // 100
    ranked = number_rows(scored, [F.desc("long"), F.desc("score"), F.asc_nulls_last("doc_id"), "row"], "place")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("long") & (F.col("place") <= drawn), F.col("place")).alias("rank"))
