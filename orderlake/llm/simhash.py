"""SimHash near-duplicates: documents whose fingerprints differ in at most a few bits.

The 64 bits are split into blocks. Two fingerprints that differ in at most ``max_bits`` bits agree
on at least ``BLOCKS - max_bits`` whole blocks, so every close pair meets under one of the block
combinations; only those candidates are compared bit by bit. Equal fingerprints are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm import storage
from orderlake.llm.components import components
from orderlake.llm.groups import map_groups

BLOCKS = 6
HASH_SEED = 42


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Majority bits of the hashes of all word shingles of a UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    counts, total = np.zeros(64, np.int64), len(words) - shingle_words + 1
    for start in range(0, total, 65_536):
        part = words[start:start + 65_536 + shingle_words - 1]
        hashes = np.array([digest(join(s), HASH_SEED)
                           for s in zip(*(part[i:] for i in range(shingle_words)))], np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fp)`` per row of ``docs``; null texts count as empty. ``fp`` is a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([text_fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, fp long")


def block_masks(max_bits: int) -> list[int]:
    """Bit masks of every choice of ``BLOCKS - max_bits`` blocks, as signed longs."""
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be below {BLOCKS}")
    cuts = [round(i * 64 / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = [((1 << cuts[i + 1]) - 1) ^ ((1 << cuts[i]) - 1) for i in range(BLOCKS)]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _bucket_links(fps: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join every pair of close fingerprints of one bucket, without listing all pairs.

    A breadth-first walk takes each fingerprint out once it is reached, so a dense cluster is done
    after a few steps.
    """
    links, queue = [], []
    while len(fps):
        if queue:
            fp, doc = queue.pop()
        else:
            (fp, doc), fps, ids = (fps[0], ids[0]), fps[1:], ids[1:]
        near = np.bitwise_count(fps ^ fp) <= max_bits
        if near.any():
            links += [(doc, other) for other in ids[near]]
            queue += zip(fps[near], ids[near])
            fps, ids = fps[~near], ids[~near]
    return links


def close_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between ids of distinct fingerprints that reach every close pair.

    ``distinct`` holds ``id`` and ``fp``, each fingerprint once.
    """
    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, fps, ids = (table.column(c).to_numpy() for c in ("key", "fp", "id"))
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.r_[starts[1:], len(keys)]
        pairs = starts[ends - starts == 2]
        pairs = pairs[np.bitwise_count(fps[pairs] ^ fps[pairs + 1]) <= max_bits]
        links = [np.c_[ids[pairs], ids[pairs + 1]]]
        for start, end in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
            if found := _bucket_links(fps[start:end], ids[start:end], max_bits):
                links.append(np.array(found, np.int64))
        found = np.concatenate(links)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(block_masks(max_bits))])
    return map_groups(distinct.select(F.explode(keys).alias("key"), "fp", "id"), "key", run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and duplicate class of every row of ``docs``.

    Returns ``doc_id, fp, component_id``; the class is named by its smallest doc_id. Texts without
    words all have fingerprint zero. A repeated doc_id gives one row per input row. A null doc_id
    takes the class of its fingerprint, null if no other row has one. An empty table gives no rows.
    """
    fps = storage.written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = storage.written(fps.groupBy("fp").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = components(close_links(distinct.where("id is not null"), max_bits))
    named = distinct.join(groups, "id", "left").select(
        "fp", F.coalesce("component_id", "id").alias("component_id"))
    return fps.join(named, "fp").select("doc_id", "fp", "component_id")


def one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document that names each near-duplicate class.

    Rows equal in doc_id and text are one document. Rows without a doc_id cannot name a class and
    are kept as they are.
    """
    named = near_duplicates(docs).where("doc_id = component_id").select(F.col("doc_id").alias("_named")).distinct()
    kept = docs.join(named, F.col("doc_id") == F.col("_named"), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id IS NULL"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate class of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(storage.documents(spark, tables_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
