"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots, nearest first. Each
vector is posted in the inverted files of its nearest file pivots, and a query reads the files of
its own. Within a file, candidates are ranked by the footrule distance between the two orders, and
the best are compared by their true cosine. Pivots are a bounded sample; every vector is indexed.
Vectors of each length have pivots and files of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orderlake.llm import storage, vectors
from orderlake.llm.groups import map_groups

NEIGHBOURS = 5
PIVOTS = 255  # The footrule distance of two orders is at most half the square of this, which fits 16 bits.
ROWS_PER_FILE = 256
PART_ROWS = 8192
QUERY_ROWS = 2048


@dataclass(frozen=True)
class Effort:
    """How much of the table a query looks at.

    There are at most ``files`` inverted files. A vector is posted in those of its ``posted`` nearest pivots and a
    query reads as many. Of a file's candidates the ``rerank_share`` nearest by footrule, at least ``rerank_least``,
    are compared by cosine. Fewer files posted cost less and find less.
    """
    files: int = 64
    posted: int = 8
    rerank_share: float = 0.04
    rerank_least: int = 1000


# One file that is compared as a whole: the exact answer, at the cost of every pair of query and vector.
EXACT = Effort(files=1, posted=1, rerank_share=1.0)


def _places(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of every pivot in each vector's order, nearest first."""
    order = np.argsort(-(units @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, np.int16)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int16)[None, :], axis=1)
    return places


def _footrules(orders: np.ndarray, asked: np.ndarray) -> Iterator[np.ndarray]:
    """For each row of ``asked`` its footrule distance to all rows of ``orders``. Rows hold the places of the pivots."""
    by_pivot = np.ascontiguousarray(orders.T)  # so that sums add up whole rows
    gaps = np.empty_like(by_pivot)  # shared by all, as a new matrix for each takes longer than its sum
    for places in asked:
        np.abs(np.subtract(by_pivot, places[:, None], out=gaps), out=gaps)
        yield gaps.sum(axis=0, dtype=np.int16).astype(np.int32)


def _posted(rows: DataFrame, pivots: dict[int, np.ndarray], files: dict[int, int], effort: Effort) -> DataFrame:
    """``rows`` with the ``files`` that each vector belongs to; vectors of a length without pivots drop out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                if length in pivots:
                    own = batch.take(pa.array(np.flatnonzero(lengths == length)))
                    row, file = np.nonzero(_places(vectors.matrix(own.column("vector")), pivots[length][:files[length]]) < effort.posted)
                    starts = np.searchsorted(row, np.arange(len(own) + 1)).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(starts), pa.array(int(length) * effort.files + file))
                    yield pa.RecordBatch.from_arrays([lists, *own.columns], ["files", *own.schema.names])

    return rows.mapInArrow(run, rows.select(F.array(F.lit(0).cast("long")).alias("files"), "*").schema)


def _nearest(pivots: dict[int, np.ndarray], neighbours: int, effort: Effort):
    """Per part of a file and block of queries: the best candidates of each query."""
    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        parts = table.column("part").to_numpy()
        for part in np.unique(parts):
            rows = table.slice(int(np.searchsorted(parts, part)), int((parts == part).sum()))
            asks = rows.column("asks").to_numpy()
            units = vectors.matrix(rows.column("vector"))
            queries, posts = np.flatnonzero(asks), np.flatnonzero(~asks)
            if not len(queries) or not len(posts):
                continue
            keys, places = rows.column("key").to_numpy(), _places(units, pivots[units.shape[1]])
            keep = min(len(posts), max(effort.rerank_least, int(len(posts) * effort.rerank_share)))
            found = []
            for q, footrule in zip(queries, _footrules(places[posts], places[queries])):
                best = posts[np.argpartition(footrule, keep - 1)[:keep]]
                cosine = units[best] @ units[q]
                # The query's own vector may take one of the places, and equal scores go on by id later.
                enough = min(neighbours + 1, keep)
                least = np.partition(cosine, keep - enough)[keep - enough]
                near = cosine >= least
                found.append((np.full(near.sum(), keys[q]), keys[best[near]], cosine[near]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query", "key", "score"])

    return run


def search(embeddings: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, query_rows: int = QUERY_ROWS,
           effort: Effort = Effort()) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest rows of ``embeddings`` for each of ``queries``.

    Both hold ``vec_id`` and ``embedding``; a query never finds its own vec_id. Rows that
    ``vectors.usable`` leaves out take no part, and a query finds vectors of its own length. Equal scores are ordered by vec_id. Up to
    ``ROWS_PER_FILE`` different vectors of a length are searched whole, and with ``EXACT`` effort any number.
    Repeated rows count as one vector under each of their ids, and an empty table gives no rows.
    """
    spark = embeddings.sparkSession
    empty = F.lit(None).cast("long").alias("label")
    rows = storage.written(vectors.usable(embeddings.where("vec_id IS NOT NULL").select("vec_id", "embedding", empty)), "vectors")
    asked = storage.written(vectors.usable(queries.where("vec_id IS NOT NULL").select("vec_id", "embedding", empty))
                            .select(F.col("vec_id").alias("query_id"), "key", "vector"), "queries")
    distinct = vectors.distinct_vectors(rows, [], neighbours + 1)
    lengths = distinct.withColumn("length", F.size("vector"))
    counts = {r["length"]: r["count"] for r in lengths.groupBy("length").count().collect()}
    if not counts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("length").orderBy(F.xxhash64("key"), "key"))
    chosen: dict[int, list] = {}
    for row in lengths.withColumn("place", place).where(F.col("place") <= PIVOTS).orderBy("length", "place").select("length", "vector").collect():
        chosen.setdefault(row["length"], []).append(row["vector"])
    pivots = {length: vectors.matrix(pa.array(rows)) for length, rows in chosen.items()}
    files = {length: min(effort.files, max(1, counts[length] // ROWS_PER_FILE), len(rows)) for length, rows in pivots.items()}
    # A vector is stored once, and copied to its files where they are read.
    by_file = [F.explode("files").alias("file"), "key", "vector"]
    posts = storage.written(_posted(distinct.select("key", "vector"), pivots, files, effort), "postings").select(by_file)
    probes = storage.written(_posted(asked.select("key", "vector").dropDuplicates(["key"]), pivots, files, effort), "probes").select(by_file)
    # A file's postings are split into parts and its queries into blocks; every block reads every part.
    sizes = F.broadcast(posts.groupBy("file").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
                        .join(probes.groupBy("file").agg(F.ceil(F.count("*") / query_rows).alias("blocks")), "file"))
    own = lambda n: F.pmod(F.xxhash64("key", "file"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    number = F.xxhash64("file", "i", "j").alias("part")
    parts = (posts.join(sizes, "file").withColumn("i", own("parts")).withColumn("j", every("blocks"))
             .select(number, F.lit(False).alias("asks"), "key", "vector"))
    reads = (probes.join(sizes, "file").withColumn("i", every("parts")).withColumn("j", own("blocks"))
             .select(number, F.lit(True).alias("asks"), "key", "vector"))
    near = map_groups(parts.unionByName(reads), "part", _nearest(pivots, neighbours, effort), "query long, key long, score double")
    near = near.groupBy("query", "key").agg(F.max("score").alias("score"))
    ids = distinct.select("key", F.explode("ids").alias("vec_id"))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    # One place more than asked for, as queries with the same vector each leave out themselves.
    best = near.join(ids, "key").withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= neighbours + 1)
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select("query_id", F.col("key").alias("query")).join(best, "query").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return search(embeddings, embeddings.where("vec_id % 50 = 0"))
