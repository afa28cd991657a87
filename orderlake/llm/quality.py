"""Quality selection by importance resampling.

Two bag-of-n-grams models with hashed words and word pairs describe the target text (documents
labelled as good) and the raw text (all documents). A document's importance weight is how much
likelier it is under the target model. Adding Gumbel noise to the log weights and keeping the
largest sums draws documents without replacement in proportion to their weights, so what is kept is
distributed like the target. Every document is counted, weighed and takes part in the draw.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderlake.llm import storage
from orderlake.llm.toxicity import held_out

BUCKETS = 10_000
SMOOTHING = 1.0
# Labelled good documents that the target model is fitted on, at most.
TARGET_DOCUMENTS = 12_000
RANGES = 1024
_TOKEN = re.compile(r"\w+|[^\w\s]+")


def buckets(text: str | None) -> np.ndarray:
    """Bucket of every word, run of signs and pair of neighbours in a text, in lower case."""
    tokens = "\n".join(_TOKEN.findall((text or "").lower())).encode().split()
    codes = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]
    pairs ^= pairs >> np.uint64(32)
    return (np.r_[codes, pairs * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(16)] % np.uint64(BUCKETS)).astype(np.int64)


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts += np.bincount(buckets(text), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    total = np.zeros(BUCKETS)
    for row in docs.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of each bucket's share of the target text over its share of the raw text.

    The target model is smoothed towards the raw one, so a bucket that neither shows says nothing.
    """
    raw = (raw + SMOOTHING) / (raw + SMOOTHING).sum()
    target = target + SMOOTHING * BUCKETS * raw
    return np.log(target / target.sum() / raw)


def weighed(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Append ``log_weight`` to the rows of ``docs``; a text without words weighs as much in both models."""
    weight = F.pandas_udf(lambda texts: texts.map(lambda t: float(ratios[buckets(t)].sum())).astype("float64"), "double")
    return docs.withColumn("log_weight", weight(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def gumbel(*columns: str) -> Column:
    """Gumbel noise that is the same in every run for equal values."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*columns), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The value that exactly or, with ties, at least ``k`` rows reach; counts per range narrow it down."""
    if k <= 0:
        return float("inf")
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low is not None and low < high:
        place = F.floor((F.col(column) - low) / (high - low) * RANGES).alias("place")
        found = rows.where(F.col(column).between(low, high)).groupBy(place).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for part in sorted(found, key=lambda r: -r["place"]):
            if k <= part["n"]:
                break
            k -= part["n"]
        low, high = part["low"], part["high"]
    return float("-inf") if low is None else low


def selected(docs: DataFrame, labels: DataFrame, target_documents: int = TARGET_DOCUMENTS) -> DataFrame:
    """``doc_id, log_weight, kept`` for every row of ``docs`` (``doc_id, text``).

    ``labels`` holds ``doc_id`` and ``quality`` (1 is good); the held-out quarter is never learned
    from. The model of good text is fitted on ``target_documents`` good documents at most, chosen by a hash
    of their id. The share of good labels sets how many documents are kept; without labels all are. Rows
    equal in doc_id and text are drawn together. Whole texts are weighed, and an empty table stays empty.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    good = F.broadcast(known.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_documents))
    share = known.agg(F.avg("quality")).first()[0]
    ratios = log_ratios(gram_counts(docs.join(good, "doc_id", "left_semi")), gram_counts(docs)) if share else np.zeros(BUCKETS)
    rows = weighed(docs.select("doc_id", "text"), ratios).withColumn("drawn", F.col("log_weight") + gumbel("doc_id", "text"))
    rows = storage.written(rows.select("doc_id", "log_weight", "drawn"), "weights")
    least = kth_largest(rows, "drawn", round(rows.count() * (1.0 if share is None else share)))
    return rows.select("doc_id", "log_weight", (F.col("drawn") >= least).alias("kept"))


def run_quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document and whether it is kept."""
    docs = storage.documents(spark, tables_dir)
    return selected(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "log_weight", "kept")
