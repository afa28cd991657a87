"""Benchmark passages, ranked search and clustering against plain definitions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from orderlake.llm import clustering, decontamination, ranking

ITEMS = "item_id long, text string, runs int, place int, score int"


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.fixture
def corpus(documents, words):
    """Made-up documents and items that share passages, with odd rows in both."""
    passage = words(25, 1)
    loud = passage.upper().replace(" ", ", (")
    rows = [(1, None, "a"), (2, "", "a"), (3, f"{words(40, 2)} {passage}\n{words(30, 3)}", "a"), (4, loud, "b"), (4, loud, "b"),
            (5, " ".join(passage.split()[:9]), "b"), (6, " ".join(passage.split()[:9]), "b"), (7, " ".join(passage.split()[9:]), "b"),
            (8, "Short näme é1", "c"), (9, words(9000, 4) + " näme É1 näme é1 " + " ".join(passage.split()[3:14]), "c"), (10, "..., !!", "c"),
            (None, passage, "c")] + [(20 + i, words(5 + 7 * i, i), "d") for i in range(60)]
    items = [(1, passage), (2, passage), (2, words(12, 2)), (3, "näme, é1"), (4, None), (5, "?!"), (6, words(40, 33)), (None, words(11, 3)), (70, "the"),
             (8, words(9, 4))] + [(100 + i, words(30, 200 + i)) for i in range(12)]
    return rows, items, documents(rows)


@pytest.fixture
def item_table(spark):
    return lambda items: spark.createDataFrame([(i, t, 1, 2, 3) for i, t in items], ITEMS)


def leaked(text, items):
    own, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        pattern = words_of(item_text)
        length = min(10, len(pattern))
        windows = {tuple(pattern[i:i + length]) for i in range(len(pattern) - length + 1)} if pattern else set()
        for i in range(len(own) - length + 1 if windows else 0):
            if tuple(own[i:i + length]) in windows:
                hit.update(range(i, i + length))
                found.add(item)
    return len(own), sorted(hit), sorted(str(i) for i in found - {None})


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_benchmark_passages_equal_brute_force(corpus, item_table, block_bytes):
    rows, items, docs = corpus
    found = decontamination.leaks(docs, item_table(items), block_bytes=block_bytes).collect()
    got = Counter((r["doc_id"], r["n_words"], tuple(w for run in r["runs"] for w in range(run["start"], run["start"] + run["length"])), tuple(r["items"])) for r in found)
    want = Counter((doc, n, tuple(hit), tuple(held)) for doc, text, _ in rows for n, hit, held in [leaked(text, items)])
    assert got == want
    assert any(i == 9 and held == ("1", "2", "3", "8") for i, _, _, held in got)
    for r in found:
        assert all(a["start"] + a["length"] < b["start"] for a, b in zip(r["runs"], r["runs"][1:]))


def test_benchmark_passages_of_empty_tables(corpus, item_table):
    rows, items, docs = corpus
    assert decontamination.leaks(docs.limit(0), item_table(items)).count() == 0
    found = decontamination.leaks(docs, item_table(items).limit(0)).collect()
    assert len(found) == len(rows) and not any(r["runs"] or r["items"] for r in found)
    assert {r["doc_id"]: r["n_words"] for r in found}[8] == 3


def best_documents(rows, items, keep):
    texts = [(doc, Counter(words_of(text))) for doc, text, _ in rows]
    sizes = [sum(c.values()) for _, c in texts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(t for _, c in texts for t in c)
    terms = {}
    for item, text in items:
        terms.setdefault(item, set()).update(words_of(text))
    found = []
    for item, own in terms.items():
        scored = []
        for (doc, counts), size in zip(texts, sizes):
            m = 100 - 50 + 50 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in own if counts[t])
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:keep], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("keep, block_bytes", [(7, 1 << 20), (50, 900)])
def test_ranked_documents_equal_brute_force(corpus, item_table, monkeypatch, keep, block_bytes):
    rows, items, docs = corpus
    monkeypatch.setattr(ranking, "GROUP_TERMS", 80)
    found = sorted((tuple(r) for r in ranking.ranked(docs, item_table(items), keep, block_bytes).collect()), key=str)
    assert found == best_documents(rows, items, keep)


def test_ranked_documents_of_empty_tables(corpus, item_table):
    _, items, docs = corpus
    assert ranking.ranked(docs.limit(0), item_table(items)).count() == 0
    assert ranking.ranked(docs, item_table(items).limit(0)).count() == 0


def test_shared_terms_are_added_once():
    rng = np.random.default_rng(1)
    common = set(range(12))
    sets = [common | set(rng.integers(12, 400, 10).tolist()) for _ in range(80)] + [{5}, {7, 399}]
    plan = ranking.SharedSums(sets, 400)
    scores = rng.integers(0, 1 << 40, (400, 9))
    assert (plan.sums(scores) == np.stack([scores[sorted(s)].sum(axis=0) for s in sets])).all()
    additions = sum(len(left) for left, _ in plan.levels) + sum(len(r) - 1 for r in plan.rest)
    assert additions < 0.6 * sum(len(s) - 1 for s in sets)


def clusters(rows, count, rounds):
    """Plain definition in Python's whole numbers."""
    points = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows
              if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((p for p in points if p[0] is not None), key=lambda p: (hashlib.sha256(f"2:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p for _, p in order[:count]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p: min(range(len(centroids)), key=lambda c: (square(p, centroids[c]), c))
    for _ in range(rounds):
        held = [nearest(p) for _, p in points]
        for c in range(len(centroids)):
            own = [p for (_, p), n in zip(points, held) if n == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, nearest(p), square(p, centroids[nearest(p)])) for i, p in points]
    inertia = Counter()
    for _, c, d in found:
        inertia[c] += d
    return Counter((i, c, d, inertia[c], sum(inertia.values()), tuple(centroids[c])) for i, c, d in found)


def test_clusters_equal_plain_definition(spark):
    rng = np.random.default_rng(2)
    # Few different values, so that many vectors lie between two centroids.
    rows = [(i, (rng.integers(-3, 4, 4) / 64).tolist()) for i in range(400)] + [(900 + i, rng.normal(size=4).tolist()) for i in range(100)]
    rows += [(1000, None), (1001, [1.0]), (1002, [None, 1.0, 1.0, 1.0]), (1003, [float("nan")] * 4), (1004, [float("-inf")] * 4), (1005, [0.0] * 4),
             (0, rows[0][1]), (0, [0.5] * 4), (None, [0.1] * 4), (1006, [3e5, -3e5, 0.0, 1.0])]
    table = spark.createDataFrame([(i, v, "x", 9) for i, v in rows], "vec_id long, embedding array<float>, cluster string, distance int").repartition(5)
    for count, rounds in ((12, 3), (1, 1), (600, 2)):
        found = clustering.clustered(table, count, rounds, components=4).collect()
        assert Counter((*r[:5], tuple(r["centroid"])) for r in found) == clusters(rows, count, rounds)
    assert clustering.clustered(table.limit(0)).count() == 0


def test_components_beyond_the_largest_count_as_that(spark):
    table = spark.createDataFrame([(1, [3e38, 0.0]), (2, [2.0 ** 19, 0.0]), (3, [-3e38, 0.0])], "vec_id long, embedding array<float>")
    found = {r["vec_id"]: r["distance"] for r in clustering.clustered(table, 2, 1, components=2).collect()}
    assert found[1] == found[2]
