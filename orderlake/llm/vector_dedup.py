"""Embedding near-duplicates by an exact metric range join.

Pivots split the vectors of a label into cells; each vector lives in the cell of its nearest pivot.
Unit vectors with cosine ``c`` lie ``sqrt(2 - 2c)`` apart. By the triangle inequality, a vector can
only have a neighbour in another cell if that cell's pivot is at most twice this distance further
away than its own, so it visits exactly those cells. Every cell then finds the links of its own
vectors without looking elsewhere. Where vectors lie too far apart for pivots to tell cells from each
other, a label gets fewer cells, so that a vector is copied to a few cells only.

A large cell is compared in blocks of bounded size, and the links of a vector are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm import storage, vectors
from orderlake.llm.components import components
from orderlake.llm.groups import map_groups

MIN_COSINE = 0.93
CELL_VECTORS = 1024
BLOCK = 256
CELL_BLOCK = 8192
MOST_VISITS = 8


def _centres(sample: np.ndarray, reach: float) -> np.ndarray:
    """As many of the sampled vectors as the others visit only a few of."""
    count = len(sample) // 2
    while count > 1:
        distance = np.sqrt((2 - 2 * sample[count:] @ sample[:count].T).clip(0))
        visits = (distance <= distance.min(axis=1, keepdims=True) + reach).sum(axis=1).mean()
        if visits <= min(MOST_VISITS, count / 2):
            break
        count //= 2
    return sample[:max(count, 1)]


def _cells(distinct: DataFrame, min_cosine: float, cell_vectors: int) -> DataFrame:
    """Each vector in its own cell, and a copy in every cell it has to visit."""
    chosen = vectors.pivots(distinct, cell_vectors)
    by_label: dict[int, list] = {}
    for row in chosen:
        by_label.setdefault(row["label"], []).append(row["vector"])
    reach = 2 * np.sqrt(2 - 2 * min_cosine) + 1e-9
    centres = {label: _centres(vectors.matrix(pa.array(rows)), reach) for label, rows in by_label.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for label in np.unique(labels):
                rows = np.flatnonzero(labels == label)
                if label in centres:
                    units = vectors.matrix(batch.column("vector").take(pa.array(rows)))
                    distance = np.sqrt((2 - 2 * units @ centres[label].T).clip(0))
                    home = distance.argmin(axis=1)
                    row, cell = np.nonzero(distance <= distance[np.arange(len(rows)), home][:, None] + reach)
                    at_home = cell == home[row]
                else:  # a label too small to have drawn a pivot is one cell
                    row, at_home, cell = np.arange(len(rows)), np.ones(len(rows), bool), np.zeros(len(rows), np.int64)
                found = batch.take(pa.array(rows[row]))
                yield pa.RecordBatch.from_arrays([*(found.column(c) for c in ("label", "id", "copies", "vector")), pa.array(cell), pa.array(at_home)],
                                                 ["label", "id", "copies", "vector", "cell", "home"])

    return distinct.select("label", F.col("ids")[0].alias("id"), "copies", "vector").mapInArrow(
        run, "label long, id long, copies long, vector array<double>, cell long, home boolean")


def _blocks(cells: DataFrame, block_vectors: int) -> DataFrame:
    """Every block of a cell's own vectors beside every block of all that are in the cell."""
    parts = lambda n: F.ceil(n / block_vectors)
    # Only cells of more than one block are listed, so the list is short.
    large = (cells.groupBy("label", "cell").agg(parts(F.count_if("home")).alias("owns"), parts(F.count("*")).alias("alls"))
             .where("alls > 1"))
    cells = (cells.join(F.broadcast(large), ["label", "cell"], "left")
             .withColumn("owns", F.greatest(F.coalesce("owns", F.lit(1)), F.lit(1))).withColumn("alls", F.coalesce("alls", F.lit(1))))
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = cells.where("home").withColumn("i", block("owns")).withColumn("j", every("alls")).withColumn("own", F.lit(True))
    others = cells.withColumn("i", every("owns")).withColumn("j", block("alls")).withColumn("own", F.lit(False))
    return own.unionByName(others).select(F.xxhash64("label", "cell", "i", "j").alias("block"), "own", "id", "copies", "vector")


def _links(min_cosine: float):
    """Per pair of blocks: how many vectors each own one is close to, itself included, and links that connect them."""
    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        blocks = table.column("block").to_numpy()
        for block in np.unique(blocks):
            part = table.slice(int(np.searchsorted(blocks, block)), int((blocks == block).sum()))
            units, ids, copies = vectors.matrix(part.column("vector")), part.column("id").to_numpy(), part.column("copies").to_numpy()
            is_own = part.column("own").to_numpy()
            own, others = np.flatnonzero(is_own), np.flatnonzero(~is_own)
            if not len(own) or not len(others):
                continue
            others = others[np.argsort(ids[others])]
            itself = np.searchsorted(ids[others], ids[own]).clip(max=len(others) - 1)
            found_itself = ids[others[itself]] == ids[own]
            other_units, other_copies = units[others], copies[others]
            root, counts = np.arange(len(ids)), np.zeros(len(own), np.int64)
            for at in range(0, len(own), BLOCK):
                near = units[own[at:at + BLOCK]] @ other_units.T >= min_cosine
                same = np.flatnonzero(found_itself[at:at + BLOCK])
                near[same, itself[at:at + BLOCK][same]] = True
                counts[at:at + BLOCK] = near @ other_copies
                for k in np.flatnonzero(near.any(axis=1)):
                    groups = np.unique(root[np.r_[own[at + k], others[near[k]]]])
                    if len(groups) > 1:
                        root[np.isin(root, groups)] = groups[0]
            linked = np.flatnonzero(ids[root] != ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[ids[own], ids[linked]]), pa.array(np.r_[counts, np.full(len(linked), -1)]),
                 pa.array(np.r_[ids[own], ids[root[linked]]])], ["id", "n_links", "other"])

    return run


def near_duplicates(embeddings: DataFrame, min_cosine: float = MIN_COSINE, cell_vectors: int = CELL_VECTORS,
                    block_vectors: int = CELL_BLOCK) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings`` (``vec_id, embedding, label``).

    Only vectors of equal length with equal, non-null labels link. Rows that ``vectors.usable`` leaves out, and those
    without a label, link with nothing and are kept. An empty table gives no rows.
    """
    rows = storage.written(vectors.usable(embeddings.where("label IS NOT NULL AND vec_id IS NOT NULL")
                                          .withColumn("label", F.xxhash64(F.col("label").cast("long"), F.size("embedding")))), "vectors")
    distinct = vectors.distinct_vectors(rows, ["label"], 1)
    cells = storage.written(_cells(distinct, min_cosine, cell_vectors), "cells")
    found = storage.written(map_groups(_blocks(cells, block_vectors), "block", _links(min_cosine),
                                       "id long, n_links long, other long"), "cell-links")
    groups = components(found.where("n_links < 0").select(F.col("id").alias("a"), F.col("other").alias("b")))
    named = distinct.select("label", "key", F.col("ids")[0].alias("id")).join(
        found.where("n_links >= 0").groupBy("id").agg((F.sum("n_links") - 1).alias("n_links")), "id")
    named = named.join(groups, "id", "left").select("label", "key", "n_links", F.coalesce("component_id", "id").alias("component_id"))
    linked = rows.select("vec_id", "label", "key").join(named, ["label", "key"]).select("vec_id", "n_links", "component_id").distinct()
    return (embeddings.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and duplicate class of every embedding."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
