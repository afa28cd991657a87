"""Toxicity scores by weak supervision.

Many weak voters look for one word or one word stem each and call a document toxic when they find
it. A generative label model estimates how often each voter fires on toxic and on clean text and how
strongly voters fire together, and turns the votes into posterior labels. A linear classifier over
word stems is trained on those posteriors and scores every whole text, also where no voter fires.

Voters are mined and the models fitted on a bounded sample of labelled documents
(``SAMPLE_DOCUMENTS``); scoring covers every document. Only the text is ever an input of a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderlake.llm import storage

SAMPLE_DOCUMENTS = 12_000
STEM_LENGTHS = (4, 5, 6, 7)
MOST_WORDS = 3
MAX_VOTERS = 512
MAX_SIGNS = 4096
LEAST_DOCUMENTS = 2
LEAST_LIFT = float(np.log(2))
THRESHOLD = 0.3
LABEL_ODDS = float(np.log(0.97 / 0.03))
_WORD = re.compile(r"\w+")


def signs(text: str | None) -> list[int]:
    """Codes of the signs a voter can look for: a word stem that begins at least 1, 2 or 3 different words.

    Words are lower-cased; a word shorter than a stem counts whole.
    """
    words = set(_WORD.findall((text or "").lower()))
    begins = Counter(chain.from_iterable({w[:n] for n in STEM_LENGTHS} for w in words))
    return [crc32(f"{stem} {times}".encode()) for stem, n in begins.items() for times in range(1, min(n, MOST_WORDS) + 1)]


@dataclass(frozen=True)
class StemModel:
    """Weights by stem code, and the log-odds of a text without any of the stems."""
    weights: dict[int, float]
    bias: float

    def score(self, text: str | None) -> float:
        known = self.weights.get
        logit = self.bias + sum(known(s, 0.0) for s in signs(text))
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a quarter, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _vote_posteriors(votes: np.ndarray, toxic: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Posterior probability of each document being toxic, given its label and which voters fired.

    A voter that finds nothing abstains. Voters that fire together within a class carry the same
    evidence; each one's log-odds are divided by the sum of its correlations, so a group of copies
    counts about once. The document's own label is one more voter, of a fixed accuracy, which ties the
    estimate to the labels.
    """
    posterior = toxic.astype(float)
    for _ in range(rounds):
        total = posterior.sum()
        fires = (posterior @ votes + 0.5) / (total + 1), ((1 - posterior) @ votes + 0.5) / (len(votes) - total + 1)
        centred = votes - np.stack([posterior, 1 - posterior], axis=1).astype(np.float32) @ np.stack(fires).astype(np.float32)
        spread = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
        shared = np.abs((centred.T @ centred) / np.outer(spread, spread))
        share = 1 / np.where(shared > 0.3, shared, 0).sum(axis=1).clip(1)
        prior = np.log((total + 1) / (len(votes) - total + 1))
        logit = prior + (2 * toxic - 1) * LABEL_ODDS + votes @ (np.log(fires[0] / fires[1]) * share)
        posterior = 1 / (1 + np.exp(-logit.clip(-30, 30)))
    return posterior


def _sure_lift(hits: np.ndarray, misses: np.ndarray, toxic: float, clean: float) -> np.ndarray:
    """How much commoner a sign is in toxic text, as a log ratio less 1.6 standard errors."""
    ratio = np.log((hits + 0.5) / (toxic + 1)) - np.log((misses + 0.5) / (clean + 1))
    return ratio - 1.6 * np.sqrt(1 / (hits + 0.5) + 1 / (misses + 0.5))


def fit(features: list[np.ndarray], toxic: np.ndarray) -> StemModel:
    """Train on the distinct stem codes and labels of the sampled documents.

    Without a document of each class nothing can be learned; every score is then the share of toxic
    labels, 0 if there are no labels at all.
    """
    n, positives = len(toxic), int(toxic.sum())
    if not 0 < positives < n:
        return StemModel({}, 30.0 if positives else -30.0)
    codes, seen = np.unique(np.concatenate(features), return_counts=True)
    codes = codes[seen >= LEAST_DOCUMENTS]  # most signs are met once or twice and say nothing
    if not len(codes):
        return StemModel({}, float(np.log(positives / (n - positives))))
    places = [np.searchsorted(codes, f).clip(max=len(codes) - 1).astype(np.int32) for f in features]
    places = [p[codes[p] == f] for p, f in zip(places, features)]
    column = np.concatenate(places)
    row = np.repeat(np.arange(n, dtype=np.int32), [len(p) for p in places])
    hits = np.bincount(column, toxic[row], len(codes))
    misses = np.bincount(column, minlength=len(codes)) - hits
    strength = _sure_lift(hits, misses, positives, n - positives)
    voters = np.argsort(-strength, kind="stable")[:min(MAX_VOTERS, int((strength > LEAST_LIFT).sum()))]
    place = np.full(len(codes), -1, np.int32)
    place[voters] = np.arange(len(voters))
    votes = np.zeros((n, len(voters)), np.float32)
    fired = place[column] >= 0
    votes[row[fired], place[column[fired]]] = 1
    labels = _vote_posteriors(votes, toxic)

    # The classifier sees every sign that is surely commoner in the posterior toxic class.
    hits = np.bincount(column, labels[row], len(codes))
    strength = _sure_lift(hits, np.bincount(column, minlength=len(codes)) - hits, labels.sum(), n - labels.sum())
    keep = np.argsort(-strength, kind="stable")[:min(MAX_SIGNS, int((strength > LEAST_LIFT).sum()))]
    place[:] = -1
    place[keep] = np.arange(len(keep))
    used = place[column] >= 0
    row, column = row[used], place[column[used]]
    weights, bias, speed, bias_speed = np.zeros(len(keep)), np.log(labels.mean() / (1 - labels.mean())), 0.0, 0.0
    curvature = np.bincount(column, minlength=len(keep)) ** 0.5
    for _ in range(300):
        logit = bias + np.bincount(row, weights[column], n)
        error = 1 / (1 + np.exp(-logit.clip(-30, 30))) - labels
        gradient = np.bincount(column, error[row], len(keep)) + 0.05 * weights
        speed = 0.9 * speed - 0.02 * gradient / curvature
        bias_speed = 0.9 * bias_speed - 0.1 * error.mean()
        weights, bias = weights + speed, bias + bias_speed
    return StemModel(dict(zip(codes[keep].tolist(), weights.tolist())), float(bias))


def train(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> StemModel:
    """Fit on at most ``sample_documents`` labelled rows of ``docs`` outside the held-out quarter."""
    chosen = (labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
              .where(F.col("toxic").isin(0, 1) & F.col("_id").isNotNull() & ~held_out(F.col("_id")))
              .orderBy(F.xxhash64("_id"), "_id", "toxic").limit(sample_documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array(signs(t), "<u4").tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["stems", "toxic"])

    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
            .select("text", "toxic").mapInArrow(run, "stems binary, toxic int").collect())
    rows.sort(key=lambda r: (bytes(r["stems"][:64]), len(r["stems"]), r["toxic"]))  # any fixed order
    return fit([np.frombuffer(r["stems"], "<u4") for r in rows], np.array([r["toxic"] for r in rows], float))


def scored(docs: DataFrame, model: StemModel, column: str = "toxicity") -> DataFrame:
    """Append each row's score from 0 to 1; null and empty texts get that of a text without stems."""
    score = F.pandas_udf(lambda texts: texts.map(model.score).astype("float64"), "double")
    return docs.withColumn(column, score(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below ``THRESHOLD``, with their own columns."""
    return scored(docs, train(docs, labels), "_toxicity").where(F.col("_toxicity") < THRESHOLD).select(docs.columns)


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = storage.documents(spark, tables_dir)
    model = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return scored(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
