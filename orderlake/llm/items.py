"""Evaluation items held against a corpus: their words, and the items in blocks that fit one task."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, functions as F

BLOCK_BYTES = 4 << 20

# Digits, letters and all bytes of non-ASCII characters belong to words; A-Z become a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Words of a text in order; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def blocks(items: DataFrame, most_bytes: int = BLOCK_BYTES) -> Iterator[list[Row]]:
    """The rows of ``items`` (``item_id, text``) in blocks of about ``most_bytes`` of text.

    Rows with the same item_id are in the same block. Every block is searched for in all documents,
    so a set of items of any size can be used, one bounded part at a time. There is always one block at least.
    """
    items = items.select("item_id", F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // most_bytes))
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
