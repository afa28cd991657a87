"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. ``run`` writes every stage's result to the shared
checkpoint folder and reads it back, so a failed stage never repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm import mixing, packing, passages, simhash, storage, toxicity

PASSAGE = passages.Match(51, words=True)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    return toxicity.clean_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group with close fingerprints."""
    return simhash.one_per_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur more than once; a document keeps the rest of its text."""
    return passages.deduplicated_documents(docs, PASSAGE).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents to its target weight."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = storage.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = storage.written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
