"""Prepare a document table for language-model training, stage by stage.

Every stage takes (spark, docs, folder), works on all documents that the stage
before it kept, and returns a DataFrame. ``run`` writes each stage's documents
as Parquet and reads them back as the input of the next. The folder holds the
``labels`` table that the toxicity model learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import queries
from tallyline.llm.boilerplate_lines import drop_boilerplate_lines
from tallyline.llm.near_duplicates import drop_near_duplicates
from tallyline.llm.packing import pack_documents
from tallyline.llm.source_mix import mix_sources
from tallyline.llm.toxicity import drop_toxic
from tallyline.session import Stages


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below 0.7. Of rows that share an id, only those with a toxic text go."""
    return drop_toxic(docs, queries.table(spark, folder, "labels"), ~queries.held_out(), limit=0.7)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that over a hundredth of their source's documents share."""
    clean = drop_boilerplate_lines(docs, F.col("source"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies. Unlike texts stay, also where they share an id."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it. Rows without an id stay once."""
    copies = Stages(spark, "mix-copies").write(
        mix_sources(docs, F.array("source")).groupBy("doc_id").agg(F.max("copies").cast("int").alias("__copies")))
    taken = docs.join(copies, "doc_id", "left").withColumn("__copies", F.coalesce("__copies", F.lit(1)))
    return taken.where("__copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 4096."""
    return pack_documents(docs, queries.packing_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_boilerplate),
    ("near-duplicates", remove_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    stages = Stages(spark, "corpus")
    docs = queries.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stages.write(stage(spark, docs, folder))
    return docs
