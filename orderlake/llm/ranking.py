"""Rank a whole corpus for many queries at once by a whole-number BM25 score.

Queries share terms. Sets of terms that several queries hold are mined as pairs, of terms or of earlier
pairs, and become nodes of a graph. For a group of documents the scores of the terms are written down
once, each node is the sum of its two parts, and a query adds up the few nodes that are left of it, so
nothing shared is added twice. Every task keeps the best documents of each query, and only those are
shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderlake.llm import items, storage

BEST = 50
# Terms of the items that are scored together, and sums held at a time.
GROUP_TERMS = 50_000
CELLS = 2_000_000
MERGE_PARTS = 64


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, size, terms, counts``: number of words, and how often each vocabulary word occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                words = items.words(text.as_py())
                found = [(vocabulary[w], n) for w, n in Counter(words).items() if w in vocabulary]
                sizes.append(len(words))
                terms.append([t for t, _ in found])
                counts.append([n for _, n in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "size", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, size long, terms array<int>, counts array<int>")


class SharedSums:
    """How to add up many sets of the terms 0, 1, ... so that what they share is added once.

    ``levels`` holds the two parts of every new node, numbered on from the terms; a level builds on
    earlier ones only. ``rest`` names the nodes that are left to add for each set. No set is empty.
    """

    def __init__(self, sets: list[set[int]], terms: int):
        holders = Counter(t for own in sets for t in own)
        # Frequent terms come first, so that sets that share them hold them side by side.
        self.rest = [sorted(own, key=lambda t: (-holders[t], t)) for own in sets]
        self.levels, self.size = [], terms
        while True:
            together = Counter(pair for own in self.rest for pair in zip(own, own[1:]))
            nodes: dict[tuple[int, int], int] = {}
            for number, own in enumerate(self.rest):
                left, at = [], 0
                while at < len(own):
                    pair = tuple(own[at:at + 2])
                    # A pair gives way to a more frequent one that begins with its second part.
                    if together[pair] > 1 and together[pair] >= together[tuple(own[at + 1:at + 3])]:
                        left.append(nodes.setdefault(pair, self.size + len(nodes)))
                        at += 2
                    else:
                        left.append(own[at])
                        at += 1
                self.rest[number] = left
            if not nodes:
                break
            self.levels.append(np.array(list(nodes)).T)
            self.size += len(nodes)
        self._flat = np.concatenate([np.array(own, np.int64) for own in self.rest])
        self._starts = np.cumsum([0, *(len(own) for own in self.rest[:-1])])

    def sums(self, scores: np.ndarray) -> np.ndarray:
        """A row per set from ``scores``, which has a row per term and a column per document."""
        nodes, at = np.empty((self.size, scores.shape[1]), scores.dtype), len(scores)
        nodes[:at] = scores
        for left, right in self.levels:
            nodes[at:at + len(left)] = nodes[left] + nodes[right]
            at += len(left)
        return np.add.reduceat(nodes[self._flat], self._starts, axis=0)


class _Best:
    """The best documents of each item so far, a bounded number of them."""

    def __init__(self, count: int, keep: int):
        self.keep, self.least = keep, np.zeros(count, np.int64)
        self.found: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        item, column = np.nonzero((scores > 0) & (scores >= self.least[:, None]))
        self.found.append((item, docs[column], scores[item, column]))
        self.size += len(item)
        if self.size > 4 * self.keep * len(self.least):
            self.cut()

    def cut(self) -> tuple[np.ndarray, ...]:
        item, doc, score = (np.concatenate(c) for c in zip(*self.found))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = rank == self.keep - 1
        self.least[item[last]] = score[last]
        kept = rank < self.keep
        self.found, self.size = [(item[kept], doc[kept], score[kept])], int(kept.sum())
        return self.found[0]


class _Group:
    """Items that are scored together: where they begin, their terms and their shared sums."""

    def __init__(self, first: int, sets: list[set[int]], vocabulary: int):
        terms = sorted(set().union(*sets))
        self.first, self.terms = first, len(terms)
        self.places = np.full(vocabulary, -1, np.int64)
        self.places[terms] = np.arange(len(terms))
        self.plan = SharedSums([{int(self.places[t]) for t in own} for own in sets], len(terms))
        self.columns = max(1, CELLS // self.plan.size)


def _groups(sets: list[set[int]], vocabulary: int) -> list[_Group]:
    found, start, held = [], 0, 0
    for at, own in enumerate(sets):
        if at > start and held + len(own) > GROUP_TERMS:
            found.append(_Group(start, sets[start:at], vocabulary))
            start, held = at, 0
        held += len(own)
    return [*found, _Group(start, sets[start:], vocabulary)]


def _best_of_tasks(docs: DataFrame, words_of: dict, keep: int) -> DataFrame:
    """``place, doc_id, score``: the best documents of every task for the items of one block, numbered in order."""
    vocabulary = {word: n for n, word in enumerate(sorted(set().union(*words_of.values())))}
    groups = _groups([{vocabulary[w] for w in own} for own in words_of.values()], len(vocabulary))
    counted = storage.written(term_counts(docs, vocabulary), "term-counts")
    total = counted.where("size > 0").agg(F.count("*").alias("documents"), F.sum("size").alias("words")).first()
    documents, words = total["documents"], total["words"] or 1
    weights = np.zeros(len(vocabulary), np.int64)
    # At most one row per word of the items.
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["count"] + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(len(g.plan.rest), keep) for g in groups]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, sizes = batch.column("doc_id").to_numpy(), batch.column("size").to_numpy()
            ends = np.concatenate([[0], np.cumsum(batch.column("terms").value_lengths().to_numpy())])
            term, count = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            row = np.repeat(np.arange(len(ids)), np.diff(ends))
            spread = 50 + 50 * sizes * documents // words
            score = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * spread[row]))
            for group, own in zip(groups, best):
                place = group.places[term]
                for at in range(0, len(ids), group.columns):
                    stop = min(at + group.columns, len(ids))
                    part = slice(ends[at], ends[stop])
                    held = place[part] >= 0
                    scores = np.zeros((group.terms, stop - at), np.int64)
                    scores[place[part][held], row[part][held] - at] = score[part][held]
                    own.add(ids[at:stop], group.plan.sums(scores))
        for group, own in zip(groups, best):
            if own.found:
                item, doc, value = own.cut()
                yield pa.RecordBatch.from_arrays([pa.array(item + group.first), pa.array(doc), pa.array(value)], ["place", "doc_id", "score"])

    return counted.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(run, "place long, doc_id long, score long")


def ranked(docs: DataFrame, queries: DataFrame, best: int = BEST, block_bytes: int = items.BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` rows of ``docs`` (``doc_id, text``) for each item of ``queries``
    (``item_id, text``), highest score first and equal scores by doc_id.

    Whole texts are scored. Rows with the same item_id, null included, are one item with the words of
    all. An item without words, or none of whose words occurs, has no rows. Repeated documents are
    listed once each; a document without an id or words is not listed, and one without an id still
    counts in the statistics. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], StructType([queries.schema["item_id"], StructField("doc_id", LongType()), StructField("score", LongType())]))
    for rows in items.blocks(queries, block_bytes):
        words_of: dict = {}
        for row in rows:
            words_of.setdefault(row["item_id"], set()).update(items.words(row["text"]))
        words_of = {item: own for item, own in words_of.items() if own}
        if words_of:
            names = spark.createDataFrame(list(enumerate(words_of)), StructType([StructField("place", LongType()), queries.schema["item_id"]]))
            # One row per item of the block.
            found = found.unionByName(_best_of_tasks(docs, words_of, best).join(F.broadcast(names), "place").drop("place"))
    order = (F.desc("score"), "doc_id")
    # In two steps, as there can be very many tasks.
    part = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= best)
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def run_ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return ranked(storage.documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
