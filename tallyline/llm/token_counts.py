"""Token counts that follow edits without encoding a document again.

A tokenizer's split pattern cuts a text into pre-tokens, which are encoded one by
one, so a document's count is the sum over its pre-tokens. They are gathered in
segments, and a binary tree over the segments holds subtree sums. An edit cuts
only the touched segments anew. The cut starts before the white space and the
possible contraction (such as 're) that lead up to the edit, since these may be
split otherwise now. The new cut goes on until it meets an old
segment's start: from there on the text, and so the count, is as before. Then the
sums above the changed segments are updated.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the byte-level rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SEGMENT = 64   # pre-tokens in a segment
CONTRACTION = 3  # characters in the longest contraction of the pattern
TREE = "struct<spans: array<int>, sums: array<long>>"
_TREE_ARROW = pa.struct([("spans", pa.list_(pa.int32())), ("sums", pa.list_(pa.int64()))])


def piece_counter(ranks_file: str):
    """(split, count): the pre-token pattern, and a function from a pre-token to its number of tokens."""
    import regex
    import tiktoken

    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    class Counts(dict):
        def __missing__(self, piece: str) -> int:
            if len(self) > 500_000:
                self.clear()
            self[piece] = n = len(encode(piece))
            return n

    return regex.compile(PATTERN), Counts().__getitem__


def _tree(leaves: list[int]) -> list[int]:
    """Subtree sums: node k has children 2k and 2k+1, leaves come last, node 1 is the root."""
    sums = [0] * len(leaves) + leaves
    for k in range(len(leaves) - 1, 0, -1):
        sums[k] = sums[2 * k] + sums[2 * k + 1]
    return sums


class Counted:
    """A text's segments: lengths in characters (``spans``) and token counts in a tree of sums."""

    def __init__(self, text: str, split, count, spans=None, sums=None):
        self.text, self.split, self.count, self.encoded = text, split, count, 0
        if spans is None:
            segments, _ = self._cut(0, set())
            spans, sums = [s for s, _ in segments], _tree([n for _, n in segments])
        self.spans, self.sums = spans, sums

    @property
    def tokens(self) -> int:
        return self.sums[1] if len(self.sums) > 1 else 0

    def _cut(self, start: int, old_starts: set[int]):
        """Segments from ``start`` up to the first old segment start that is a pre-token's start again, and that place."""
        segments, at, tokens, pieces = [], start, 0, 0
        for m in self.split.finditer(self.text, start):
            if m.start() in old_starts:
                break
            if pieces == SEGMENT:
                segments.append((m.start() - at, tokens))
                at, tokens, pieces = m.start(), 0, 0
            tokens += self.count(m.group())
            pieces += 1
            self.encoded += m.end() - m.start()
            end = m.end()
        if pieces:
            segments.append((end - at, tokens))
            at = end
        return segments, at

    def edit(self, at: int, remove: int, insert: str) -> None:
        """Replace ``remove`` characters from position ``at`` with ``insert``."""
        at = min(max(at, 0), len(self.text))
        remove = min(max(remove, 0), len(self.text) - at)
        starts = [0, *accumulate(self.spans)]
        steady = at
        while steady and self.text[steady - 1].isspace():
            steady -= 1
        first = max(0, bisect_right(starts, max(0, steady - CONTRACTION)) - 1)
        first = min(first, len(self.spans))
        self.text = self.text[:at] + insert + self.text[at + remove:]
        shift = len(insert) - remove
        later = {s + shift: i for i, s in enumerate(starts) if s >= at + remove and i > first}
        segments, end = self._cut(starts[first], set(later))
        last = later.get(end, len(self.spans))
        leaves = self.sums[len(self.spans):]
        self.spans[first:last] = [s for s, _ in segments]
        if len(segments) == last - first:  # same shape: only the sums on the way to the root change
            width = len(leaves)
            for i, (_, n) in enumerate(segments):
                k = width + first + i
                change = n - self.sums[k]
                while k and change:
                    self.sums[k] += change
                    k //= 2
        else:
            self.sums = _tree(leaves[:first] + [n for _, n in segments] + leaves[last:])


def count_tokens(docs: DataFrame, ranks_file: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``token_tree`` to every row; existing columns of these names are replaced.

    A missing text has no tokens. The ranks file must lie at the same path on
    every executor.
    """
    def run(batches):
        split, count = piece_counter(ranks_file)
        for b in batches:
            made = [Counted(t.as_py() or "", split, count) for t in b.column(b.schema.get_field_index(text_col))]
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array([c.tokens for c in made], pa.int64()),
                 pa.array([{"spans": c.spans, "sums": c.sums} for c in made], _TREE_ARROW)],
                [*b.schema.names, "n_tokens", "token_tree"])

    rows = docs.drop("n_tokens", "token_tree")
    return rows.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + f", n_tokens long, token_tree {TREE}")


def recount_after_edits(counted: DataFrame, ranks_file: str, edits_col: str = "edits", text_col: str = "text") -> DataFrame:
    """Apply each row's edits and bring its text, ``n_tokens`` and ``token_tree`` up to date.

    ``edits_col`` holds an array of (at, remove, insert): a position in
    characters, how many to remove there and what to insert, in the order in
    which they were made; null for none. Positions beyond the text mean its end.
    ``encoded_chars`` says how many characters were encoded again.
    """
    def run(batches):
        split, count = piece_counter(ranks_file)
        for b in batches:
            column = lambda name: b.column(b.schema.get_field_index(name))
            rows = []
            for text, tree, edits in zip(column(text_col), column("token_tree").to_pylist(), column(edits_col).to_pylist()):
                c = Counted(text.as_py() or "", split, count, tree["spans"], tree["sums"])
                for e in edits or ():
                    c.edit(e["at"] or 0, e["remove"] or 0, e["insert"] or "")
                rows.append((text.as_py() if not edits else c.text, c.tokens, {"spans": c.spans, "sums": c.sums}, c.encoded))
            new = dict(zip((text_col, "n_tokens", "token_tree", "encoded_chars"), zip(*rows))) if rows else {}
            kinds = {text_col: pa.string(), "n_tokens": pa.int64(), "token_tree": _TREE_ARROW, "encoded_chars": pa.int64()}
            names = [n for n in b.schema.names if n != "encoded_chars"] + ["encoded_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(new.get(n, ()), kinds[n]) if n in kinds else column(n) for n in names], names)

    rows = counted.drop("encoded_chars")
    return rows.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", encoded_chars long")
