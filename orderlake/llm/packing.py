"""Pack tokenised documents into fixed-length sequences by solving a cutting-stock problem.

A document longer than a sequence is cut into full sequences and one remainder. Remainders are
counted in length classes, short ones of equal length as bundles; a linear program over packing patterns is solved by column generation,
where knapsack dynamic programming finds the pattern worth most at the current prices. The
rounded patterns say how many sequences hold which classes, and documents take their places by
their rank within their class. Only the histogram of lengths, which has at most ``capacity``
rows, and the patterns pass through the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orderlake.llm import storage

CAPACITY = 4096
GRAIN = 16
BUNDLE = 1024
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "word_bpe_49k.json"
CACHE_WORDS = 600_000
# Classes are ranked in this many parts each, so that a hot length is spread over many tasks.
RANK_PARTS = 64

# Marks that may stand around a word; an apostrophe may belong to it.
MARKS = ".,!?;:|()-"


class WordTokenizer:
    """Token ids of whole texts, remembering the ids of words already seen.

    The tokenizer splits at white space and between letters and punctuation and never merges across,
    so the ids of a text are those of its space-separated words in order.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Encode letter-only words many at a time and cut the ids where words end."""
        words = list(words)
        blocks = [words[i:i + 500] for i in range(0, len(words), 500)]
        for block, ids in zip(blocks, self._encode([" ".join(b) for b in blocks])):
            cuts = [0, *((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()]
            data = ids.tobytes()
            if len(cuts) == len(block) + 1:
                self.known.update(zip(block, [data[a:b] for a, b in pairwise(cuts)]))
            else:
                self.known.update(zip(block, [i.tobytes() for i in self._encode(block)]))

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        if len(self.known) > CACHE_WORDS:
            self.known = {}
        known = self.known
        split = [t.replace("\n", " ").split(" ") for t in texts]
        learn, cased, marked, whole = set(), [], [], []
        for chunk in set().union(*split).difference(known):
            core = chunk if chunk.isalpha() else chunk.strip(MARKS)
            lower = core.lower()
            if not lower.isalpha() or len(lower) != len(core) or "Σ" in core:
                whole.append(chunk)
                continue
            if lower not in known:
                learn.add(lower)
            if core is not chunk:
                at = chunk.index(core)
                marked.append((chunk, chunk[:at], lower, chunk[at + len(core):]))
            elif lower != chunk:
                cased.append((chunk, lower))
        whole += {m for _, head, _, tail in marked for m in (head, tail)}.difference(known)
        self._learn(learn)
        known.update(zip(whole, [i.tobytes() for i in self._encode(whole)]))
        known.update([(chunk, known[lower]) for chunk, lower in cased])
        known.update([(chunk, known[head] + known[lower] + known[tail]) for chunk, head, lower, tail in marked])
        for chunks in split:
            yield b"".join([known[c] for c in chunks])


_tokenizers: dict[str, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut every document's ids into pieces of at most ``capacity``.

    Returns ``doc_id, start, length, doc_tokens, ids``; ``ids`` holds little-endian unsigned 32-bit
    numbers. Each document ends with ``END_OF_DOCUMENT``, so a null or empty text is one piece of
    one id.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _tokenizers:
            _tokenizers[tokenizer_path] = WordTokenizer(tokenizer_path)
        tokenizer = _tokenizers[tokenizer_path]
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(at, 1000), []
                texts = ["" if t is None else t for t in part.column(1).to_pylist()]
                for doc, ids in zip(part.column(0).to_pylist(), tokenizer.ids(texts)):
                    ids += end
                    n = len(ids) // 4
                    rows += [(doc, s, min(capacity, n - s), n, ids[4 * s:4 * (s + capacity)]) for s in range(0, n, capacity)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, ids binary")


def _best_pattern(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the most valuable mix of widths 1..len(prices) within ``room``."""
    value, last = np.zeros(room + 1), np.zeros(room + 1, int)
    for c in range(1, room + 1):
        widths = min(c, len(prices))
        options = value[c - widths:c][::-1] + prices[:widths]
        best = int(options.argmax())
        value[c], last[c] = (options[best], best + 1) if options[best] > value[c - 1] else (value[c - 1], 0)
    pattern, c = np.zeros(len(prices), int), room
    while c:
        if last[c]:
            pattern[last[c] - 1] += 1
        c -= max(last[c], 1)
    return value[room], pattern


def cutting_patterns(demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every piece of ``demand`` has a place.

    ``demand[w - 1]`` counts pieces of width ``w``; ``room`` is the width of a sequence.
    """
    wanted = np.flatnonzero(demand)
    if not len(wanted):
        return []
    widths, need = wanted + 1, demand[wanted].astype(float)
    basis = np.diag(room // widths).astype(float)
    for _ in range(20 * len(widths)):
        prices = np.zeros(len(demand))
        prices[wanted] = np.linalg.solve(basis.T, np.ones(len(widths)))
        value, pattern = _best_pattern(prices.clip(0), room)
        if value <= 1 + 1e-7:
            break
        column = np.linalg.solve(basis, pattern[wanted].astype(float))
        uses = np.linalg.solve(basis, need).clip(0)
        ratio = np.where(column > 1e-9, uses / np.where(column > 1e-9, column, 1), np.inf)
        basis[:, int(ratio.argmin())] = pattern[wanted]
    left = demand.astype(np.int64).copy()
    found = []
    for column, uses in zip(basis.T.round().astype(np.int64), np.linalg.solve(basis, need)):
        pattern = np.zeros(len(demand), np.int64)
        pattern[wanted] = column
        # A pattern may hold more of a width than is wanted; only whole, fully used ones are taken here.
        times = min([int(max(uses, 0) + 1e-6), *(left[pattern > 0] // pattern[pattern > 0])])
        if times > 0:
            found.append((pattern, times))
            left -= pattern * times
    while left.any():
        found.append((pattern := _fullest(left, room), 1))
        left -= pattern
    return found


def _fullest(left: np.ndarray, room: int) -> np.ndarray:
    """One sequence from what rounding left over: the widest piece, then as full as can be."""
    pattern = np.zeros(len(left), np.int64)
    widest = int(np.flatnonzero(left)[-1])
    pattern[widest] = 1
    rest, room = left - pattern, room - widest - 1
    # used[c]: how many pieces of the current width the sum c needs; steps: the choice at each width.
    reached, steps = np.zeros(room + 1, bool), []
    reached[0] = True
    for w in np.flatnonzero(rest[:room])[::-1] + 1 if room else []:
        used = np.where(reached, 0, np.iinfo(np.int64).max // 2)
        for c in range(w, room + 1):
            if not reached[c] and used[c - w] < rest[w - 1]:
                used[c] = used[c - w] + 1
        reached = used <= rest[w - 1]
        steps.append((w, used))
        if reached[room]:
            break
    c = int(np.flatnonzero(reached)[-1])
    for w, used in reversed(steps):
        pattern[w - 1] += used[c]
        c -= w * used[c]
    return pattern


def bundle_size(length: int, room: int) -> int:
    """How many pieces of a length to pack as one, so that they alone fill most of a sequence ``room`` grains wide."""
    return max(range(1, max(1, BUNDLE // length) + 1), key=lambda n: (room // -(-n * length // GRAIN) * n, -n))


def _bundles(counts: dict[int, int], classes: int) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """Bundles per width, and for every length its bundle size, and the widths and first ranks of its bundles.

    What is left of a length after its full bundles is one smaller bundle.
    """
    demand, rows = np.zeros(classes, np.int64), []
    for length, n in sorted(counts.items()):
        size = bundle_size(length, classes)
        full, rest = divmod(n, size)
        width, small = -(-size * length // GRAIN), max(1, -(-rest * length // GRAIN))
        first = int(demand[width - 1])
        demand[width - 1] += full
        last = int(demand[small - 1])
        demand[small - 1] += rest > 0
        rows.append((length, size, full, width, first, small, last))
    return demand, rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces`` (``doc_id, start, length`` and more).

    Sequences hold at most ``capacity`` tokens; offsets run from 0 without gaps. Short pieces of equal
    length are packed in bundles, so that they fill a sequence too. Repeated rows are separate pieces,
    a null doc_id is an id like any other, and an empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_PARTS)).cast("int"))
    counts = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    # At most one row per length up to the capacity.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    demand, bundles = _bundles(histogram, -(-capacity // GRAIN))
    places, filled, sequences = [], np.zeros(len(demand), np.int64), 0
    for pattern, times in cutting_patterns(demand, len(demand)):
        for w in np.flatnonzero(pattern):
            ends = filled[w] + pattern[w] * times
            places.append((int(w) + 1, int(filled[w]), int(ends), sequences, times))
            filled[w] = ends
        sequences += times
    places = spark.createDataFrame(places, "_width int, _from long, _to long, _first long, _times long")
    bundles = spark.createDataFrame(bundles, "length long, _size long, _full long, _wide int, _wide_first long, _small int, _small_first long")
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_part").orderBy("doc_id", "start")
    number = F.floor(F.col("_rank") / F.col("_size"))
    whole = number < F.col("_full")
    ranked = (pieces.withColumn("_rank", F.row_number().over(inside) - 1)
              .join(F.broadcast(counts), ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
              .join(F.broadcast(bundles), "length")
              .withColumn("_width", F.when(whole, F.col("_wide")).otherwise(F.col("_small")))
              .withColumn("_bundle", F.when(whole, F.col("_wide_first") + number).otherwise(F.col("_small_first"))))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("_width"), "_bundle", "_rank").rowsBetween(Window.unboundedPreceding, 0)
    return (ranked.join(F.broadcast(places), "_width").where("_bundle >= _from AND _bundle < _to")
            .withColumn("sequence_id", F.col("_first") + (F.col("_bundle") - F.col("_from")) % F.col("_times"))
            .withColumn("offset", F.sum("length").over(order) - F.col("length"))
            .select(*[c for c in pieces.columns if c != "_part"], "sequence_id", "offset"))


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Place and digest of every piece of ``docs`` in its training sequence."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(docs, path).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(storage.written(pieces, "token-pieces"))


def run_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return packed_documents(storage.documents(spark, tables_dir))
