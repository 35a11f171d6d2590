"""The stages of the corpus pipeline on small made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyline.llm.boilerplate_lines import drop_boilerplate_lines
from tallyline.llm.packing import pack_documents
from tallyline.llm.source_mix import mix_sources
from tallyline.llm.token_counts import Counted, piece_counter

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ce di fo gu ha ki lo mu ne".split()


def prose(rng, n):
    return " ".join(rng.choice(SYLLABLES) + rng.choice(SYLLABLES) + rng.choice("nrst") for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], DOCUMENTS)


def test_unlike_texts_that_share_an_id_both_stay(spark):
    rng = random.Random(1)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a, "x"), (1, b, "x"), (2, c, "x"), (3, b + " end", "x"), (1, a, "x"), (4, None, "x"), (5, "", "x"), (None, a, "x")]
    left = corpus_pipeline.remove_near_duplicates(spark, table(spark, rows), "")
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=repr) == \
        sorted([(1, a), (1, b), (2, c), (4, None), (5, ""), (None, a)], key=repr)


@pytest.fixture(scope="module")
def labelled_folder(spark, tmp_path_factory):
    """Made-up documents and labels; every fourth text carries made-up insults."""
    rng, folder = random.Random(2), str(tmp_path_factory.mktemp("corpus"))
    bad = lambda i, t: f"you idiot {t} you zorkelmuff" if i % 4 == 0 else t
    rows = [(i, bad(i, prose(rng, 40)), "ab"[i % 2]) for i in range(240)]
    rows += [(1, "you idiot " + prose(rng, 40) + " you zorkelmuff", "a"), (900, None, None), (901, "", "a"), (902, prose(rng, 30_000), "b")]
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(240)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    return folder


def test_only_the_toxic_text_of_an_id_goes(spark, labelled_folder):
    docs = spark.read.parquet(f"{labelled_folder}/documents.parquet")
    left = corpus_pipeline.remove_toxic(spark, docs, labelled_folder).collect()
    assert len(left) == 180 + 3 and not any("idiot" in (r.text or "") for r in left)
    assert sum(r.doc_id == 1 for r in left) == 1


def test_pipeline_packs_every_kept_document(spark, labelled_folder, monkeypatch):
    packed = corpus_pipeline.run(spark, labelled_folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert {i for i in range(240) if i % 4} <= ids | {900, 901} and not any(i % 4 == 0 and i < 240 for i in ids)
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.n == r.end <= 4096 for r in full)


def test_pipeline_of_an_empty_table(spark, labelled_folder, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{labelled_folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_partitions_hardly_change_the_number_of_sequences(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, prose(rng, rng.choice([700, 700, 60, 10]))) for i in range(400)], "doc_id long, text string")
    counts = [pack_documents(docs.repartition(n), corpus_pipeline.queries.packing_tokenizer(), capacity=2048)
              .select("sequence_id").distinct().count() for n in (1, 25)]
    assert abs(counts[0] - counts[1]) <= 1


def test_empty_documents_are_taken_twice_at_most(spark):
    rng = random.Random(4)
    rows = [(i, "" if i % 3 else prose(rng, 20), "abc"[i % 7 % 3]) for i in range(600)]
    mixed = mix_sources(table(spark, rows), F.array("source"))
    assert mixed.agg(F.max("copies")).first()[0] <= 2


def test_counts_after_edits_in_white_space_and_contractions():
    """Random edits at segment borders, where pre-tokens may be split otherwise afterwards."""
    import os

    split, count = piece_counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rng = random.Random(5)
    parts = ["\n", "\n\n", " ", "  ", "a", "we", "'", "'r", "e", "s", "7", "!", "\t"]
    for _ in range(400):
        text = "".join(rng.choices(parts, k=rng.randrange(60, 200)))
        counted = Counted(text, split, count)
        for _ in range(4):
            at, remove, insert = rng.randrange(len(counted.text) + 1), rng.choice([0, 0, 1, 3]), "".join(rng.choices(parts, k=rng.randrange(3)))
            counted.edit(at, remove, insert)
            assert counted.tokens == sum(count(m.group()) for m in split.finditer(counted.text)), (counted.text, at)


def test_menu_pages_keep_their_lines_only_by_choice(spark):
    """A site of pages that are mostly one menu: kept whole by default, cleaned with most=1."""
    menu = [f"menu entry {k}" for k in range(10)]
    rows = [(i, "\n".join([*menu, f"own line {i} of this page"]), "site") for i in range(100)]
    rows += [(1000 + i, f"plain text number {i}", "site") for i in range(50)]
    docs = table(spark, rows)
    kept = drop_boilerplate_lines(docs, F.col("source"))
    assert kept.where("kept_whole").count() == 100 and kept.agg(F.sum("dropped_lines")).first()[0] == 0
    cleaned = drop_boilerplate_lines(docs, F.col("source"), most=1.0)
    assert cleaned.where("kept_whole").count() == 0
    assert {r.text for r in cleaned.where("doc_id < 1000").collect()} == {f"own line {i} of this page" for i in range(100)}
