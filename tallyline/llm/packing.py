"""Pack tokenised documents into fixed-length training sequences, as few as possible.

Every task packs the documents of its own partition while it tokenises them. It
holds a bounded buffer of pieces; each time the buffer is full, sequences that are
nearly full leave it and the pieces of the others wait for better company. What
still waits at the end of a task is handed on: these few pieces of all tasks are
dealt out again, to far fewer tasks, and packed together. So the number of
sequences hardly depends on how the documents are partitioned.

A sequence is filled greedily with the longest piece that still fits. When none
fits any more, its smallest piece is replaced by the two waiting pieces that
fill the widened gap more tightly, if there are such two.
"""

from __future__ import annotations

import json
import re
import struct
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import Stages

#: Pieces that wait in a task at most: with sequences of 4096 tokens about 64 MB of ids.
BUFFER = 4096
#: A sequence that misses no more than this share of its length leaves the buffer early.
LOOSE = 0.002
#: Pieces that a task packs of those that others handed on, about.
HANDED_ON = 16384
#: Bytes of texts that are encoded together, about; a longer text is encoded alone.
TOGETHER = 16 << 20
_SCHEMA = "piece int, start long, length long, ids binary, sequence_id long, offset long"


def word_encoder(tokenizer_file: str):
    """A function from an Arrow array of texts to their token ids, each as little-endian unsigned 32-bit bytes.

    For byte-level BPE files that lower-case, drop white space and merge within
    words only: each distinct word of an array is merged once, unless the array
    before had it too. Words with unusual characters or special tokens take the
    tokenizer's whole path. The ids equal those of encoding the whole text
    without added special tokens.
    """
    import unicodedata

    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    steps = spec["pre_tokenizer"].get("pretokenizers", [])
    if [s["type"] for s in steps] != ["Split", "ByteLevel"] or not steps[0]["invert"] or \
            [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])] != ["NFC", "Replace", "Lowercase"]:
        raise ValueError(f"{tokenizer_file} doesn't split into words the way this encoder needs")
    split = regex.compile(steps[0]["pattern"]["Regex"])
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    unusual = re.compile("|".join(map(re.escape, ["Σ", "İ", *special]))).search
    # byte-level BPE writes each byte as a printable character: itself, or the next free one from 256
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    as_char = {b: 256 + i for i, b in enumerate(others)}
    merge = tokenizer.model.tokenize
    words: dict[str, bytes] = {}
    chunks: dict[str, bytes] = {}

    def packed(ids) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def of_word(word: str) -> bytes:
        return packed([t.id for t in merge(word if word.isascii() else word.encode().decode("latin-1").translate(as_char))])

    def parts_of(chunk: str) -> list[str] | None:
        """The words in a run of characters between ASCII white space; None if it needs the whole path."""
        if not chunk.isprintable() or not unicodedata.is_normalized("NFC", chunk) or unusual(chunk):
            return None
        chunk = chunk.lower()
        return [chunk] if chunk.isalpha() else split.findall(chunk)

    def encode(texts: pa.Array) -> list[bytes]:
        nonlocal words, chunks
        runs = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = runs.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        # step by step for all new ones: much faster than one after the other
        known = [chunks.get(c) for c in distinct]
        fresh = [c for c, ids in zip(distinct, known) if ids is None]
        parts = [parts_of(c) for c in fresh]
        needed = {w for p in parts if p for w in p}
        words = {w: words[w] if w in words else of_word(w) for w in needed}
        made = iter([packed(tokenizer.encode(c, add_special_tokens=False).ids) if p is None else
                     words[p[0]] if len(p) == 1 else b"".join([words[w] for w in p]) for c, p in zip(fresh, parts)])
        known = [next(made) if ids is None else ids for ids in known]
        chunks = dict(zip(distinct, known))
        ids = pa.array(known, pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(pc.list_value_length(runs))])]
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    return encode


def fill_sequences(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-two-fit: positions of ``lengths`` by sequence, in order of filling."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, np.int64)
    for i, n in enumerate(lengths):
        waiting[n].append(i)
        counts[n] += 1

    def take(n: int) -> int:
        counts[n] -= 1
        return waiting[n].pop()

    sequences, left = [], len(lengths)
    while left:
        sequence, gap = [], capacity
        while True:
            fits = np.flatnonzero(counts[:gap + 1])
            if not len(fits):
                break
            n = int(fits[-1])
            sequence.append((n, take(n)))
            gap -= n
        smallest = min(sequence)
        wide = gap + smallest[0]
        fits = np.flatnonzero(counts[:wide]) if gap else ()
        if len(fits):
            partner = np.searchsorted(fits, wide - fits, side="right") - 1
            other = np.where(partner >= 0, fits[partner], 0)
            alone = (other == fits) & (counts[fits] < 2)  # one piece can't be taken twice
            other = np.where(alone, np.where(partner > 0, fits[np.maximum(partner - 1, 0)], 0), other)
            total = np.where(other > 0, fits + other, 0)
            best = int(np.argmax(total))
            if total[best] > smallest[0]:
                sequence.remove(smallest)
                waiting[smallest[0]].append(smallest[1])
                counts[smallest[0]] += 1
                sequence += [(int(n), take(int(n))) for n in (fits[best], other[best])]
        sequences.append([i for _, i in sequence])
        left -= len(sequence)
    return sequences


_NAMES = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]


def _portions(batch: pa.RecordBatch):
    """Cuts a (doc_id, text) batch wherever its texts pass a multiple of ``TOGETHER`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    cuts = (np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TOGETHER)) + 1).tolist()
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(start, end - start)


def _pieces(tokenizer_file: str, capacity: int, end_id: int, batches):
    """Tokenises (doc_id, text) batches into (doc_id, piece, start, ids)."""
    encode = word_encoder(tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()
    for b in (p for b in batches for p in _portions(b)):
        for doc, ids in zip(b.column(0).to_pylist(), encode(b.column(1))):
            ids += end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                yield doc, piece, at // 4, ids[at:at + 4 * capacity]


def _pack(pieces_of, capacity: int, id_type: pa.DataType, hand_on: bool):
    """Packs the pieces of a partition. With ``hand_on`` the last loose ones come out without a sequence."""
    def run(batches):
        made = (TaskContext.get().partitionId() << 33) + (0 if hand_on else 1 << 62)
        kinds = [id_type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]

        def settle(buffer, last):
            nonlocal made
            rows, kept = [], []
            for sequence in fill_sequences([len(p[3]) // 4 for p in buffer], capacity):
                pieces = [buffer[i] for i in sequence]
                used = sum(len(p[3]) // 4 for p in pieces)
                if not last and used < capacity * (1 - LOOSE):
                    kept += pieces
                    continue
                at = 0
                for doc, piece, start, ids in pieces:
                    rows.append((doc, piece, start, len(ids) // 4, ids, made, at))
                    at += len(ids) // 4
                made += 1
            return rows, kept

        def loose(pieces):
            return [(doc, piece, start, len(ids) // 4, ids, None, None) for doc, piece, start, ids in pieces]

        def out(rows):
            for at in range(0, len(rows), 500):
                cols = zip(*rows[at:at + 500])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds)], _NAMES)

        buffer = []
        for piece in pieces_of(batches):
            buffer.append(piece)
            if len(buffer) >= BUFFER:
                rows, buffer = settle(buffer, False)
                yield from out(rows)
                if len(buffer) > BUFFER // 2:  # nothing better will come of them soon
                    yield from out(loose(buffer) if hand_on else settle(buffer, True)[0])
                    buffer = []
        rows, buffer = settle(buffer, not hand_on)
        yield from out(rows + loose(buffer))
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id, offset.

    A document is its token ids followed by ``end_id``; a missing or blank text
    is that one id. Only documents longer than ``capacity`` are cut, into pieces
    of that length with a shorter last one. ``ids`` holds a piece's ids as
    little-endian unsigned 32-bit integers. Pieces of one sequence lie gapless
    from offset 0. Repeated rows and rows without an id are packed like any
    others; an empty table gives an empty result. The tokenizer file must lie
    at the same path on every executor.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    spark = docs.sparkSession
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    kind = rows.schema["doc_id"].dataType
    schema, arrow = f"doc_id {kind.simpleString()}, {_SCHEMA}", to_arrow_type(kind)
    tokenised = partial(_pieces, tokenizer_file, capacity, end_id)
    packed = Stages(spark, "packing").write(rows.mapInArrow(_pack(tokenised, capacity, arrow, True), schema))
    waiting = packed.where("sequence_id is null").select("doc_id", "piece", "start", "ids")
    tasks = -(-waiting.count() // HANDED_ON) or 1
    spread = F.xxhash64("piece", "start", "ids")  # the same pieces in every run, whatever the partitions
    again = waiting.repartition(tasks, spread).mapInArrow(
        _pack(lambda batches: (tuple(v.as_py() for v in row) for b in batches for row in zip(*b.columns)), capacity, arrow, False), schema)
    return packed.where("sequence_id is not null").unionByName(again)
