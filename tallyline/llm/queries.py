"""Corpus jobs bound to a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.boilerplate_lines import drop_boilerplate_lines
from tallyline.llm.conversation_trie import branch_conversations, prefix_trie
from tallyline.llm.fingerprints import as_text, fingerprint_documents
from tallyline.llm.grid_join import near_duplicate_vectors
from tallyline.llm.importance_resampling import resample
from tallyline.llm.license_scan import known_licenses, scan_licenses
from tallyline.llm.near_duplicates import near_duplicates
from tallyline.llm.packing import pack_documents
from tallyline.llm.quality import score_quality
from tallyline.llm.source_mix import mix_sources
from tallyline.llm.toxicity import score_toxicity
from tallyline.llm.vector_search import highest_products


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out():
    """A third of all documents, by a checksum of the id: labels of these are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def packing_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score; 1 is predicted from a score of 0.5."""
    scores = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of links and its group: equal labels and a cosine of 0.98 or more."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, beside that of a copy whose last third was replaced."""
    found = fingerprint_documents(table(spark, folder, "documents"))
    return found.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("signatures")).alias("fingerprint"), as_text(F.col("edited_signatures")).alias("edited_fingerprint"),
        "near_edited", "near_next")


def license_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the digest of its canonical text and the licence that it is, if any."""
    return scan_licenses(table(spark, folder, "documents"), known_licenses(spark))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score; 1 is predicted from a score of 0.7."""
    scores = score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, by sets of four words that agree to 80 percent."""
    return near_duplicates(table(spark, folder, "documents"), width=4, threshold=80)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that over a hundredth of its source's documents share."""
    return drop_boilerplate_lines(table(spark, folder, "documents"), F.col("source"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    mixed = mix_sources(table(spark, folder, "documents"), F.array("source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 4096 tokens."""
    packed = pack_documents(table(spark, folder, "documents"), packing_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def closest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest scores of every fiftieth vector, against all other vectors."""
    return highest_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct start of the conversations, branched within families of twenty, with what sharing it saves."""
    return prefix_trie(branch_conversations(table(spark, folder, "conversations")))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its weight towards the benchmark's wording; five percent are drawn."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
