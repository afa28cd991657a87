"""Small document tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, fp long, key string"


@pytest.fixture
def documents(spark):
    """Build a documents table with extra columns whose names operators use themselves."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", s, len(t or ""), 7, "extra") for i, t, s in rows], DOCUMENTS)
    return build


@pytest.fixture
def words():
    """Texts of invented words, the same in every run."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(900)]
    return lambda n, seed: " ".join(random.Random(seed).choices(vocabulary, k=n))
