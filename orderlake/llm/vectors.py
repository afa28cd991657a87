"""Embedding tables: which vectors take part, equal vectors once, and pivots to partition them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from orderlake.llm import storage

MAX_PIVOTS = 1024


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id, label, vector, key`` of the rows that can be compared.

    Vectors that are null, zero or hold null or non-finite components take no part. Only
    vectors of equal length can be compared with each other. ``key`` is equal for equal vectors.
    """
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    return rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists("vector", lambda x: x != 0)).withColumn("key", F.xxhash64("vector"))


def pivots(distinct: DataFrame, rows_per_pivot: int, most: int = MAX_PIVOTS) -> list:
    """At most ``most`` rows of ``distinct``, one for every ``rows_per_pivot``, in hash order."""
    wanted = min(most, -(-distinct.count() // rows_per_pivot))
    return distinct.orderBy(F.xxhash64("key"), "key").limit(max(wanted, 1)).collect()


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix with unit rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of extreme components finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def distinct_vectors(rows: DataFrame, by: list[str], ids: int) -> DataFrame:
    """One row per different vector with its number of copies and its ``ids`` smallest vec_ids."""
    # Ranked before they are collected, so that a list never holds more than ``ids`` entries.
    rank = F.row_number().over(Window.partitionBy(*by, "key").orderBy("vec_id"))
    smallest = F.sort_array(F.collect_list(F.when(F.col("rank") <= ids, F.col("vec_id"))))
    return storage.written(rows.withColumn("rank", rank).groupBy(*by, "key").agg(
        F.count("*").alias("copies"), smallest.alias("ids"), F.first("vector").alias("vector")), "distinct-vectors")
