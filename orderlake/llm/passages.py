"""Remove long passages that occur more than once, with a growing family of suffix arrays.

A passage is long from a number of bytes or of words on (``Match``). Words are matched as codes of
equal width, so both kinds are stretches of a fixed number of bytes.

Only some suffixes are indexed: in every such stretch the position whose next
``LEAD_BYTES`` bytes hash lowest. The choice depends on the bytes alone, so two equal stretches
pick the same position in both places. A batch's suffix array lists its chosen suffixes in the
order of that hash. A new batch is merge-scanned against the arrays that exist, which finds every
lead the two share, and then becomes a level; two levels of equal size merge into the next one.

Suffixes with a shared lead are then matched in full. All stretches that choose one suffix form a
run; if the text of a whole run occurs again, all of it is repeated. The other runs, which hold an
edge of a passage, are settled by cells of stretches and then, where the edge lies, one by one.
Texts meet through hashes that are counted with partial aggregation, so a passage shared by a third
of all documents is never gathered in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest

from orderlake.llm import storage

MATCH_BYTES = 400
LEAD_BYTES = 64  # a power of two
WORD_BYTES = 6
CELL = 24
BATCHES = 2
CHUNK_BYTES = 1 << 23
_SUFFIX = "head long, run long, text_id long, start long, n int, lead int"


# A word, or a single character of a script that is written without spaces.
_WORD = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
                   r"|[^\s\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")


@dataclass(frozen=True)
class Match:
    """The least length of a repeated passage, in bytes or, with ``words``, in words.

    Words are equal if their characters are; the white space between them does not matter.
    """
    least: int = MATCH_BYTES
    words: bool = False

    @property
    def length(self) -> int:
        """Bytes of coded text in a stretch."""
        return self.least * WORD_BYTES if self.words else self.least

    def coded(self, text: bytes) -> bytes:
        if not self.words:
            return text
        found = "\n".join(_WORD.findall(text.decode("utf-8", "replace"))).encode().split(b"\n") if text else []
        codes = np.fromiter(map(xxh3_64_intdigest, found), "<u8", len(found))
        return codes.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].tobytes()

    def in_text(self, text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Spans of coded text as byte spans of ``text``; a word goes with the white space after it."""
        if not self.words or not spans:
            return spans
        # Joined before they are cut to whole words, as a stretch may begin or end within a code.
        joined: list[list[int]] = []
        for start, stop in sorted(spans):
            if joined and start <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], stop)
            else:
                joined.append([start, stop])
        characters = text.decode("utf-8", "replace")
        starts = [m.start() for m in _WORD.finditer(characters)] + [len(characters)]
        places, at, before = [], 0, 0
        for start, stop in joined:
            for word in (-(-start // WORD_BYTES), stop // WORD_BYTES):
                at, before = at + len(characters[before:starts[word]].encode()), starts[word]
                places.append(at)
        return list(zip(places[::2], places[1::2]))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, as their texts and runs become Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def chosen_suffixes(text: bytes, length: int = MATCH_BYTES) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of stretches by the suffix they choose: first start, number of starts, suffix position, hash."""
    window = length - LEAD_BYTES + 1
    for at in range(0, max(len(text) - length + 1, 0), CHUNK_BYTES):
        h = np.frombuffer(text, np.uint8, min(CHUNK_BYTES + length - 1, len(text) - at), at).astype(np.uint64) + np.uint64(1)
        width, factor = 1, 0x9E3779B97F4A7C15
        while width < LEAD_BYTES:
            h = h[:-width] * np.uint64(factor) + h[width:]
            width, factor = width * 2, factor * factor % (1 << 64)
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
        # The position breaks ties between equal hashes: the first one wins, wherever the text stands.
        lowest = (h & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(h), dtype=np.uint64)
        width = 1
        while width * 2 <= window:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        if window > width:
            lowest = np.minimum(lowest[:width - window], lowest[window - width:])
        first = np.r_[0, np.flatnonzero(lowest[1:] != lowest[:-1]) + 1]
        count = np.diff(np.r_[first, len(lowest)])
        position = (lowest[first] & np.uint64(0xFFFFFF)).astype(np.int64)
        yield first + at, count, position + at, h[position].view(np.int64)


def _sorted(suffixes: DataFrame) -> DataFrame:
    """Sorted sub-arrays. Equal leads of different texts are spread, as one lead may have most of the rows."""
    return suffixes.repartition("head", "text_id").sortWithinPartitions("head", "run")


def suffix_array(texts: DataFrame, match: Match = Match()) -> DataFrame:
    """The chosen suffixes of ``(text_id, text)`` rows, in order of their leading bytes' hash.

    ``run`` is the hash of all bytes that the suffix's run of stretches covers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            columns = [[np.zeros(0, np.int64)] for _ in range(6)]
            for text_id, text in zip(batch.column(0).to_pylist(), map(match.coded, batch.column(1).to_pylist())):
                for first, count, position, head in chosen_suffixes(text, match.length):
                    ends = first + count + (match.length - 1)
                    runs = np.array([xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), ends.tolist())], np.uint64)
                    for column, values in zip(columns, (head, runs.view(np.int64), np.full(len(first), text_id), first, count, position - first)):
                        column.append(values)
            arrays = [np.concatenate(c) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(a.astype(t)) for a, t in zip(arrays, (*["i8"] * 4, "i4", "i4"))],
                                             ["head", "run", "text_id", "start", "n", "lead"])

    return _sorted(texts.mapInArrow(run, _SUFFIX))


class SuffixIndex:
    """Levels of suffix arrays: level ``i`` holds about ``2 ** i`` batches."""

    def __init__(self, match: Match = Match()) -> None:
        self.match = match
        self.levels: dict[int, DataFrame] = {}
        self.shared: list[DataFrame] = []

    def add(self, texts: DataFrame) -> None:
        """Index a batch, note the leads it repeats or shares with earlier ones, and merge levels."""
        array = storage.written(suffix_array(texts, self.match), "suffixes")
        # Sorted lists meet in one pass: a lead is shared if it comes again, in the batch or in a level.
        counts = array.groupBy("head").agg(F.count("*").alias("n"))
        for level in self.levels.values():
            known = level.groupBy("head").agg(F.count("*").alias("known"))
            counts = counts.join(known, "head", "left").select("head", (F.col("n") + F.coalesce("known", F.lit(0))).alias("n"))
        self.shared.append(storage.written(counts.where("n > 1").select("head"), "shared-leads"))
        size = 0
        while size in self.levels:
            merged = _sorted(array.unionByName(self.levels.pop(size)))
            array, size = storage.written(merged, "suffixes"), size + 1
        self.levels[size] = array

    def candidates(self) -> DataFrame:
        """Suffixes of all levels whose lead occurs more than once."""
        leads = self.shared[0]
        for more in self.shared[1:]:
            leads = leads.union(more)
        arrays = list(self.levels.values())
        every = arrays[0]
        for array in arrays[1:]:
            every = every.unionByName(array)
        # Written first: with a plain shuffle on either side, a hot lead can be split.
        return every.join(storage.written(leads.distinct(), "shared-leads"), "head", "left_semi")


def _settle(found: DataFrame, key: str, whole: str, place: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows that may match into those repeated as a whole and those to look at more closely.

    Only rows with equal ``key`` can share a stretch. Rows equal in ``whole`` too are repeated. The
    second result has the ``place`` of one row per different ``whole``, for keys where some row
    stands alone beside others; a repeated row stays in it once, as it may match the others in part.
    """
    kinds = storage.written(found.groupBy(key, whole).agg(F.count("*").alias("times"), F.min(F.struct(*place)).alias("one")), "kinds")
    repeated = found.join(kinds.where("times > 1").select(key, whole), [key, whole], "left_semi")
    mixed = kinds.groupBy(key).agg(F.count("*").alias("kinds"), F.min("times").alias("least")).where("kinds > 1 AND least = 1")
    return repeated.select(place), kinds.join(mixed.select(key), key, "left_semi").select("one.*")


def _run_texts(texts: DataFrame, runs: DataFrame, match: Match) -> DataFrame:
    """``runs`` with the bytes of coded text they cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in _slices(batches):
            for text_id, packed, found in zip(*(c.to_pylist() for c in batch.columns)):
                text = match.coded(unpack.decompress(packed))
                yield pa.RecordBatch.from_pylist([
                    {"text_id": text_id, "start": r["start"], "n": r["n"], "lead": r["lead"],
                     "bytes": text[r["start"]:r["start"] + r["n"] + match.length - 1]} for r in found], schema)

    schema = pa.schema([("text_id", pa.int64()), ("start", pa.int64()), ("n", pa.int32()), ("lead", pa.int32()), ("bytes", pa.binary())])
    per_text = runs.groupBy("text_id").agg(F.collect_list(F.struct("start", "n", "lead")).alias("runs"))
    packed = _packed(texts).dropDuplicates(["text_id"])
    return packed.join(per_text, "text_id").select("text_id", "text", "runs").mapInArrow(
        run, "text_id long, start long, n int, lead int, bytes binary")


def _packed(texts: DataFrame) -> DataFrame:
    """``(text_id, text)`` with the text compressed, for the way through a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in _slices(batches):
            yield batch.set_column(1, "text", pa.array([pack.compress(t) for t in batch.column(1).to_pylist()], pa.binary()))

    return texts.mapInArrow(run, texts.schema)


def _cell_hashes(runs: DataFrame, length: int) -> DataFrame:
    """Two hashes per cell of up to ``CELL`` neighbouring stretches of a run.

    Cells are laid out from the chosen suffix, so equal stretches lie in equal cells. The core is
    what all stretches of the cell have in common: if it is unique, so are they. The hull is all
    they cover: if it is repeated, so are they. A cell that reaches beyond its run has a hull of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = []
            for text_id, start, n, lead, data in zip(*(c.to_pylist() for c in batch.columns)):
                for cell in range((lead - n + 1) // CELL, lead // CELL + 1):
                    low, high = lead - cell * CELL - CELL + 1, lead - cell * CELL
                    hull = data[low:high + length] if low >= 0 and high < n else b"%d %d" % (text_id, start)
                    rows.append((_signed(xxh3_64_intdigest(data[high:low + length], cell)), _signed(xxh3_64_intdigest(hull, cell)),
                                 text_id, start, start + low, cell))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["core", "hull", "text_id", "start", "from", "cell"])

    return runs.mapInArrow(run, "core long, hull long, text_id long, start long, from long, cell long")


def _stretch_hashes(runs: DataFrame, length: int) -> DataFrame:
    """A hash for every stretch in the listed ``cells`` of a run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = []
            for text_id, start, n, lead, data, cells in zip(*(c.to_pylist() for c in batch.columns)):
                for cell in cells:
                    for at in range(max(lead - cell * CELL - CELL + 1, 0), min(lead - cell * CELL, n - 1) + 1):
                        rows.append((_signed(xxh3_64_intdigest(data[at:at + length])), text_id, start + at))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["h", "text_id", "from"])

    return runs.select("text_id", "start", "n", "lead", "bytes", "cells").mapInArrow(run, "h long, text_id long, from long")


def repeated_spans(texts: DataFrame, batches: int = BATCHES, match: Match = Match()) -> DataFrame:
    """``(text_id, from, to)``: byte spans that cover every repeated stretch of ``(text_id, text)`` rows.

    Spans of a text may overlap. They count bytes of coded text.
    """
    length = match.length
    index = SuffixIndex(match)
    for batch in range(batches):
        index.add(texts.where(F.pmod("text_id", F.lit(batches)) == batch))
    found = storage.written(index.candidates(), "shared-suffixes")
    repeated, edges = _settle(found, "head", "run", ["text_id", "start", "n", "lead"])
    spans = repeated.select("text_id", F.col("start").alias("from"), (F.col("start") + F.col("n") + length - 1).alias("to"))
    runs = storage.written(_run_texts(texts, edges, match), "run-texts")
    repeated, edges = _settle(storage.written(_cell_hashes(runs, length), "cells"), "core", "hull", ["text_id", "start", "from", "cell"])
    spans = spans.unionByName(repeated.select("text_id", "from", (F.col("from") + CELL + length - 1).alias("to")))
    cells = edges.groupBy("text_id", "start").agg(F.collect_list("cell").alias("cells"))
    stretches = storage.written(_stretch_hashes(runs.join(cells, ["text_id", "start"]), length), "stretches")
    twice = stretches.groupBy("h").agg(F.count("*").alias("times")).where("times > 1")
    single = stretches.join(twice, "h", "left_semi")
    return spans.unionByName(single.select("text_id", "from", (F.col("from") + length).alias("to")))


def kept_bytes(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the union of ``spans``, and the number of maximal spans removed."""
    kept, end, removed = [], 0, 0
    for start, stop in sorted(spans):
        if start > end or not removed:
            kept.append(text[end:start])
            removed += 1
        end = max(end, stop)
    return b"".join([*kept, text[end:]]), removed


def without_repeats(docs: DataFrame, batches: int = BATCHES, match: Match = Match()) -> DataFrame:
    """Append ``kept`` (binary), ``kept_text``, ``n_bytes``, ``n_removed`` and ``n_spans`` to the rows of ``docs``.

    Texts are UTF-8 bytes and a null text is empty. ``kept_text`` is ``kept`` as a string, without
    characters that were cut in two. Every copy of a repeated passage goes, also both copies within
    one text. Rows that are equal in doc_id and text count as two documents, and a null doc_id is an
    id like any other. Texts of any length are treated whole, and an empty table stays empty. Columns
    of ``docs`` that are named like the new ones are replaced.
    """
    new = ["kept", "kept_text", "n_bytes", "n_removed", "n_spans"]
    rest = [c for c in docs.columns if c not in ("text", *new)]
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    keyed = docs.select(F.struct(*rest).alias("_row"), text.alias("_text"), F.xxhash64("doc_id", text).alias("_id"))
    texts = keyed.select(F.col("_id").alias("text_id"), F.col("_text").alias("text"))
    spans = storage.written(repeated_spans(texts, batches, match).groupBy("text_id").agg(F.collect_list(F.struct("from", "to")).alias("_spans")), "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts, found = batch.column("_text").to_pylist(), batch.column("_spans").to_pylist()
            kept, counts = zip(*(kept_bytes(t, match.in_text(t, [(s["from"], s["to"]) for s in spans or ()])) for t, spans in zip(texts, found))) if texts else ((), ())
            added = [pa.array(kept, pa.binary()), pa.array((k.decode("utf-8", "ignore") for k in kept), pa.string()), pa.array(map(len, texts), pa.int64()),
                     pa.array((len(t) - len(k) for t, k in zip(texts, kept)), pa.int64()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("_row"), *added], ["_row", *new])

    schema = keyed.select("_row").schema.add("kept", "binary").add("kept_text", "string").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    found = keyed.join(spans, F.col("_id") == F.col("text_id"), "left").select("_row", "_text", "_spans").mapInArrow(run, schema)
    return found.select(*[F.col("_row")[c].alias(c) for c in rest], *new)


def deduplicated_documents(docs: DataFrame, match: Match = Match()) -> DataFrame:
    """``docs`` with every repeated passage cut out of its text; a character cut in two goes as well."""
    # All columns travel in one, whatever their names.
    found = without_repeats(docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_row")), match=match)
    return found.select(*[F.col("kept_text").alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from every document, with what is kept as a digest of its bytes and as text.

    ``n_bytes`` is the size of the whole document, before anything is removed.
    """
    docs = storage.documents(spark, tables_dir).select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                                        F.col("kept_text").alias("text"))
