"""Find passages of benchmark items in documents with a Wu-Manber search over words.

A pattern is a window of consecutive words of an item. The search looks at the last words of a window's
length of text, a block: a shift table says how many words can be skipped because no pattern has that
block nearer to its end. Where the shift is zero, the block's hash selects a bucket of patterns that
end with it, and a direct comparison of the whole window confirms an occurrence. Many places of a text
are searched in step, as numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from orderlake.llm import items, storage

WINDOW_WORDS = 10
BLOCK_WORDS = 3
SLICE_BYTES = 4 << 20
LANE_WORDS = 256

_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Words of one or more texts, each followed by one space, and where each begins."""

    def __init__(self, texts: bytes):
        spaced = np.frombuffer(texts.translate(items.WORD_BYTES) + b" ", np.uint8)
        inside = spaced != 32
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        self.text = spaced[kept].tobytes()
        self.places = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))  # in the given texts
        self.count = len(self.places)
        self.starts = np.concatenate([[0], np.flatnonzero(np.frombuffer(self.text, np.uint8) == 32) + 1])
        # Eight bytes from every place on, for hashing.
        self._eights = np.lib.stride_tricks.sliding_window_view(np.frombuffer(self.text + bytes(8), np.uint8), 8)

    def hashes(self, last: np.ndarray, count: int) -> np.ndarray:
        """Hashes of the ``count`` words that end with each word of ``last``."""
        found = np.zeros(len(last), np.uint64)
        for back in range(count - 1, -1, -1):
            start = self.starts[last - back]
            length = self.starts[last - back + 1] - 1 - start
            word = self._eights[start].view(np.uint64).ravel() & _FIRST_BYTES[np.minimum(length, 8)]
            found = (found ^ word ^ length.astype(np.uint64)) * _FACTOR
            found ^= found >> np.uint64(29)
        return found

    def window(self, first: int, count: int) -> bytes:
        return self.text[self.starts[first]:self.starts[first + count] - 1]


class Patterns:
    """Shift table and buckets for patterns of equally many words; ``windows`` maps each to its items."""

    def __init__(self, windows: dict[bytes, set[str]], length: int):
        self.length, self.block = length, min(length, BLOCK_WORDS)
        self.bits = max(16, (16 * len(windows)).bit_length())
        words = Words(b" ".join(windows))
        ends = np.arange(length - 1, words.count, length)
        self.shifts = np.full(1 << self.bits, length - self.block + 1, np.uint8)
        for back in range(length - self.block, -1, -1):
            self.shifts[self._slots(words.hashes(ends - back, self.block))] = back
        self.buckets: dict[int, dict[bytes, set[str]]] = {}
        for suffix, (window, owners) in zip(words.hashes(ends, self.block).tolist(), windows.items()):
            self.buckets.setdefault(suffix, {})[window] = owners

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def occurrences(self, words: Words) -> Iterator[tuple[int, set[str]]]:
        """First word of every occurrence, and the items that hold the pattern."""
        at = np.arange(self.length - 1, words.count, LANE_WORDS)
        stop = np.minimum(at + LANE_WORDS, words.count)
        while len(at):
            hashes = words.hashes(at, self.block)
            shift = self.shifts[self._slots(hashes)]
            ended = shift == 0
            for last, suffix in zip(at[ended].tolist(), hashes[ended].tolist()):
                bucket = self.buckets.get(suffix)
                owners = bucket and bucket.get(words.window(last - self.length + 1, self.length))
                if owners is not None:
                    yield last - self.length + 1, owners
            at = at + np.maximum(shift, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]


class Search:
    """All windows of a block of items."""

    def __init__(self, rows: list[Row], window: int):
        found: dict[int, dict[bytes, set[str]]] = {}
        for row in rows:
            words = items.words(row["text"])
            length = min(window, len(words))
            for first in range(len(words) - length + 1 if words else 0):
                owners = found.setdefault(length, {}).setdefault(b" ".join(words[first:first + length]), set())
                if row["item_id"] is not None:
                    owners.add(str(row["item_id"]))
        self.patterns = [Patterns(windows, length) for length, windows in sorted(found.items())]

    def marked(self, texts: list[bytes], before: list[dict | None]) -> Iterator[dict]:
        """Per text: its number of words, the runs of its words that stand in items, and those items.

        ``before`` holds what earlier blocks of items found.
        """
        words = Words(b"\n".join(texts))
        # The word with which each text begins.
        first = np.searchsorted(words.places, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        steps = np.zeros(words.count + 1, np.int64)
        owners: list[set[str]] = [set(b["items"]) if b else set() for b in before]
        for text, found in enumerate(before):
            for run in found["runs"] if found else ():
                steps[first[text] + run["start"]] += 1
                steps[first[text] + run["start"] + run["length"]] -= 1
        for patterns in self.patterns:
            for start, found in patterns.occurrences(words):
                text = int(np.searchsorted(first, start, side="right")) - 1
                if start + patterns.length <= first[text + 1]:
                    steps[start] += 1
                    steps[start + patterns.length] -= 1
                    owners[text].update(found)
        hit = np.concatenate([[0], np.cumsum(steps[:-1]) > 0, [0]]).astype("i1")
        for text, found in enumerate(owners):
            own = hit[first[text]:first[text + 1] + 2].copy()
            own[0] = own[-1] = 0
            edges = np.flatnonzero(np.diff(own))
            yield {"n_words": int(first[text + 1] - first[text]), "items": sorted(found),
                   "runs": [{"start": int(a), "length": int(b - a)} for a, b in zip(edges[::2], edges[1::2])]}


FOUND = "struct<n_words: long, runs: array<struct<start: long, length: long>>, items: array<string>>"
_FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                         ("items", pa.list_(pa.string()))])


def _searcher(search: Search):
    """A column function of a text and of what was found in it before."""
    def run(texts: pa.Array, before: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        found, at = [], 0
        while at < len(texts):
            # A long text is a slice of its own.
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES, side="right")))
            part = [t or b"" for t in texts.slice(at, stop - at).to_pylist()]
            found.append(pa.array(search.marked(part, before.slice(at, stop - at).to_pylist()), _FOUND_TYPE))
            at = stop
        return pa.concat_arrays(found) if found else pa.array([], _FOUND_TYPE)

    return F.arrow_udf(run, FOUND)


def leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = items.BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_words, runs, items`` for every row of ``docs`` (``doc_id, text``).

    ``runs`` are the stretches of words, counted from 0, that stand in an item of ``benchmark``
    (``item_id, text``) as part of ``window`` consecutive words or of the whole of a shorter item.
    ``items`` names those items as sorted text. Null and empty texts have no words, repeated rows are
    judged alike, and items without words are never found. An item without an id marks words but is not named.
    """
    found = docs.select("doc_id", F.col("text").cast("string"), F.lit(None).cast(FOUND).alias("found"))
    for number, rows in enumerate(items.blocks(benchmark, block_bytes)):
        if number:
            # One block of items at a time in the memory of a task.
            found = storage.written(found, "leaks")
        found = found.withColumn("found", _searcher(Search(rows, window))("text", "found"))
    return found.select("doc_id", "found.*")


def run_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents by the benchmark items they hold, with counts and a digest of the items."""
    found = leaks(storage.documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run["length"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("runs") > 0).alias("contaminated"), "runs")
