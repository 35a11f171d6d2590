"""Packing, mixing, boilerplate, licences, fingerprints and token counts on small made-up texts."""

import hashlib
import os
import pathlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyline.llm import license_scan, packing
from tallyline.llm.boilerplate_lines import drop_boilerplate_lines
from tallyline.llm.fingerprints import fingerprint_documents, similar_fingerprints
from tallyline.llm.packing import fill_sequences, pack_documents
from tallyline.llm.source_mix import mix_sources, route, share_out
from tallyline.llm.token_counts import Counted, count_tokens, piece_counter, recount_after_edits

ODD = ["", None, "Hello, World's 'tis 12½² Å İstanbul ΣΑΣ. don't <|endoftext|>x 한글", "a b\x1cc\x85d x　y 'S —... !!?*** ñ٣ Ⅷ", "word " * 9000]


@pytest.fixture(scope="module")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.environ["TOKENIZER_DIR"]


def test_sequences_are_full_and_complete():
    rng = random.Random(1)
    lengths = [rng.randrange(1, 101) for _ in range(2000)]
    sequences = fill_sequences(lengths, 100)
    assert sorted(i for s in sequences for i in s) == list(range(2000))
    used = [sum(lengths[i] for i in s) for s in sequences]
    assert max(used) <= 100 and len(sequences) <= -(-sum(lengths) // 100) * 1.03
    assert fill_sequences([60, 30, 45, 55], 100) == [[0, 1], [3, 2]]
    # the single 30 gives way to the two pieces of 20 that close the gap
    assert sorted(map(sorted, fill_sequences([60, 30, 20, 20], 100))) == [[0, 2, 3], [1]]


def test_packed_ids_are_the_tokenizers(spark, tokenizer_dir):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(ODD)) + [(None, "x")], "doc_id long, text string").withColumn("ids", F.lit(1))
    rows = pack_documents(docs, path).collect()
    got = {}
    for r in sorted((r for r in rows if r.doc_id is not None), key=lambda r: r.piece):
        assert r.length <= 4096 and r.start == len(got.get(r.doc_id, ()))
        got[r.doc_id] = got.get(r.doc_id, []) + np.frombuffer(r.ids, "<u4").tolist()
    assert got == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(ODD)}
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip([(None, 0, 0)] + places, places))
    assert pack_documents(docs.limit(0), path).count() == 0


def test_texts_are_encoded_together(tokenizer_dir, monkeypatch):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    encode, tokenizer = packing.word_encoder(path), Tokenizer.from_file(path)
    for texts in (ODD, ODD[::-1][2:], [], [None]):  # words known from the array before, new ones, none
        got = encode(pa.array([None, *texts], pa.string())[1:])
        assert [np.frombuffer(x, "<u4").tolist() for x in got] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    monkeypatch.setattr(packing, "TOGETHER", 10)
    rows = pa.RecordBatch.from_pydict({"doc_id": range(6), "text": pa.array(["abcd", None, "efgh", "x" * 35, "", "ijk"])})
    assert [p.column(0).to_pylist() for p in packing._portions(rows)] == [[0, 1, 2], [3, 4, 5]]
    assert [p.num_rows for p in packing._portions(rows[:0])] == [0]


def test_shares_and_routes():
    assert share_out([10, 100, 1000], [3, 1, 2], 600, 2) == pytest.approx([20, 580 / 3, 1160 / 3])
    # the pattern in both sources gives way where the other source has nothing else
    assert route([((0, 1), 10), ((0,), 10)], [10, 10], 1) == [10, 10]
    assert sum(route([((0,), 10), ((1,), 5)], [20, 8], 2)) == 28


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randrange(1, 60)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    got = mix_sources(docs, F.array("source")).collect()
    again = mix_sources(docs.repartition(5), F.array("source")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    source = {i: s for i, _, s in rows}
    for name in ("a", "b", "c", None):
        own = [r for r in got if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 and max(r.copies for r in own) <= 2
    assert mix_sources(docs.limit(0), F.array("source")).count() == 0


def test_boilerplate_of_a_site(spark):
    rows = [(i, "a.example" if i % 2 else None, f"text {i}\nmenu\n\nmenu" if i % 4 else f"text {i}") for i in range(40)] + [(99, "a.example", None)]
    pages = spark.createDataFrame(rows, "id long, host string, text string").withColumn("drop", F.lit(1)).withColumn("lines", F.lit(2))
    got = {r.id: (r.text, r.dropped_lines) for r in drop_boilerplate_lines(pages, F.col("host"), ratio=0.5, min_pages=5).collect()}
    assert got[1] == ("text 1\n", 2) and got[2] == ("text 2\nmenu\n\nmenu", 0) and got[99] == (None, 0) and len(got) == 41
    assert drop_boilerplate_lines(pages.limit(0), F.col("host")).count() == 0


def test_copies_keep_their_text(spark):
    body = [f"line {i} of the story" for i in range(20)]
    near = lambda i: "\n".join(["site menu"] + body[:i % 20] + [f"edit {i}"] + body[i % 20 + 1:])
    own = [f"text {i} about something else\nsite menu" for i in range(80)]
    for copies in (["\n".join(body)] * 40, [near(i) for i in range(40)]):
        quote = f"{body[3]}\n" + "its own words about the story " * 3
        pages = spark.createDataFrame(list(enumerate(copies + own + [quote])), "id long, text string")
        got = {r.id: r.text for r in drop_boilerplate_lines(pages, F.lit("a.example")).collect()}
        assert [got[i] for i in range(40)] == [c.replace("site menu\n", "") for c in copies]
        assert got[41] == "text 1 about something else" and got[120] == quote


def test_repeated_lines_on_hosts_of_every_size(spark):
    rows, want = [], {}
    passage = "share this page\nwith all your friends\n"
    for host, pages, planted in (("small", 10, 3), ("medium", 200, 4), ("hot", 3000, 40)):
        for i in range(pages):
            own = f"{host} page {i} has words of its own\nand {i} more of them after that"
            text = ("menu of the site\n" if i < planted else "") + (passage if planted <= i < 2 * planted else "") + own
            rows.append((f"{host}{i}", host, text + ("\nby chance" if i >= pages - 2 else "")))
            want[f"{host}{i}"] = own + ("\nby chance" if i >= pages - 2 else "")
    df = spark.createDataFrame(rows, "id string, host string, text string")
    assert {r.id: r.text for r in drop_boilerplate_lines(df, F.col("host")).collect()} == want


def test_license_texts(spark):
    mit = license_scan.MIT
    docs = [(1, "MIT License\n\nCopyright (c) 2020 A. Nobody\n\n" + mit.upper().replace("SUBLICENSE", "SUBLICENCE").replace(",", " ,")),
            (2, mit + " And more."), (3, None), (4, "..."), (5, license_scan.ZLIB.replace("\n", "  ")), (5, license_scan.ZLIB)]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("license", F.lit("clash"))
    got = license_scan.scan_licenses(df, license_scan.known_licenses(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(1, "MIT"), (2, None), (3, None), (4, None), (5, "Zlib"), (5, "Zlib")]
    assert {r.doc_id: r.digest for r in got}[3] is None


def test_long_license_texts(spark):
    files = {f.stem: f.read_text() for f in (pathlib.Path(license_scan.__file__).parent / "licenses").glob("*.txt")}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(files)
    apache, bsd = files["Apache-2.0"], files["BSD-3-Clause"]
    docs = [(name, name, text) for name, text in files.items()] + [  # the holders are made up
        ("other lines", "Apache-2.0", "\n\n".join(" ".join(part.split()) for part in apache.split("\n\n"))),
        ("no appendix", "Apache-2.0", apache[:apache.index("APPENDIX")]),
        ("named", "BSD-3-Clause", 'BSD 3-Clause "New" License\n\n' + bsd.replace("the University", "Nobody, Inc.").replace("THE REGENTS", "NOBODY, INC.").replace("3. ", "")
         .replace("1. ", "* ").replace("2. ", "* ")),
        ("old address", "GPL-2.0", files["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
        ("quoted", None, "Read this first.\n" + apache)]
    df = spark.createDataFrame([(i, text) for i, _, text in docs], "doc_id string, text string")
    got = {r.doc_id: r.license for r in license_scan.scan_licenses(df, license_scan.known_licenses(spark)).collect()}
    assert got == {i: name for i, name, _ in docs}


def test_license_headings(spark):
    mit, isc = license_scan.MIT, license_scan.KNOWN["ISC"]
    docs = [  # the holders are made up
        ("bracket", "MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 A. Nobody\n\n" + mit),
        ("isc bracket", "ISC", "ISC License (ISC)\nCopyright 2020 A. Nobody\n\n" + isc.replace("THE AUTHOR", "THE COPYRIGHT HOLDER")),
        ("no year", "MIT", "Copyright Nobody, Inc. and other Example contributors.\n" + mit),
        ("title, no year", "MIT", "MIT License\n\nCopyright Nobody, Inc.\nCopyright Example contributors\nAll rights reserved.\n\n" + mit)]
    df = spark.createDataFrame([(i, text) for i, _, text in docs], "doc_id string, text string")
    got = {r.doc_id: r.license for r in license_scan.scan_licenses(df, license_scan.known_licenses(spark)).collect()}
    assert got == {i: name for i, name, _ in docs}


def test_fingerprints_and_edited_copies(spark):
    rng = random.Random(6)
    words = "the of and".split() + [f"word{i}" for i in range(80)]
    texts = {i * 3: " ".join(rng.choices(words, k=rng.randrange(1, 300))) for i in range(60)} | {500: None, 501: "", 502: "the " * 30000, 503: "😀 the é x y"}
    texts[900] = texts[0]
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("next", F.lit(0))
    got = {r.doc_id: r for r in fingerprint_documents(df).collect()}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[after] or ""
        third = len(text) // 3
        assert got[i].edited == text[:len(text) - third] + other[:third]
        assert 0 <= got[i].near_edited <= 1 and (got[i].near_next == 1) == (got[i].signatures == got[after].signatures)
    assert got[900].signatures == got[0].signatures
    sets = {i: set(r.signatures) for i, r in got.items() if i != 900}
    like = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    prints = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id long, signatures array<int>")
    want = {frozenset((a, b)) for a in sets for b in sets if a < b and like(a, b) >= 0.05 and sets[a] != sets[b]}
    assert {frozenset((r.a, r.b)) for r in similar_fingerprints(prints, 0.05).collect()} == want and want
    assert fingerprint_documents(df.limit(0)).count() == 0


def test_counts_follow_edits(spark, tokenizer_dir):
    ranks = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    split, count = piece_counter(ranks)
    rng = random.Random(2)
    for _ in range(150):  # made-up texts of pieces that merge with their neighbours
        c = Counted("".join(rng.choices(["ab", " c", "  ", "\n", "12", "!", "é", "'s", "x "], k=rng.choice([0, 3, 3000]))), split, count)
        for _ in range(4):
            c.edit(rng.randrange(len(c.text) + 2), rng.choice([0, 1, 5, 3000]), rng.choice(["", " ", "zz", "\n\n", " q" * 700]))
            assert c.tokens == Counted(c.text, split, count).tokens and sum(c.spans) == len(c.text)
    long = "some words here " * 5000
    docs = spark.createDataFrame([(1, long, [(40000, 3, "new")]), (2, None, None), (3, "ab", [(99, 1, None), (None, None, "c")])],
                                 "id long, text string, edits array<struct<at:int,remove:int,insert:string>>")
    got = {r.id: r for r in recount_after_edits(count_tokens(docs, ranks), ranks).collect()}
    assert got[1].n_tokens == Counted(long[:40000] + "new" + long[40003:], split, count).tokens and got[1].encoded_chars < 2000
    assert got[2].text is None and got[2].n_tokens == 0 and got[3].text == "cab"


def test_edited_digest_of_an_only_document(spark):
    got = fingerprint_documents(spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")) \
        .select(F.sha2("edited", 256).alias("s")).first().s
    assert got == hashlib.sha256(b"abcdab").hexdigest()
