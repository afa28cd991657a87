"""Embedding and page operators against plain definitions on small made-up rows."""

from __future__ import annotations

import random
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from orderlake.llm import components, extraction, url_rules, vector_dedup, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, id string, copies int"


def made_up(count: int, seed: int = 1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, count)] + rng.normal(size=(count, 16)) * 0.25).astype("f4")
    rows = [(i, v.tolist(), int(i % 3), "x", 1) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0]]
    return rows + [(5000 + i, v, 1, "x", 1) for i, v in enumerate(odd)] + [(6000, rows[0][1], 0, "x", 1), (6001, rows[0][1], None, "x", 1)]


def test_near_duplicate_vectors_equal_brute_force(spark):
    rows = made_up(700)
    found = {r["vec_id"]: r for r in vector_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), cell_vectors=40).collect()}
    assert len(found) == len(rows)
    good = [r for r in rows if r[0] < 5000 or r[0] == 6000]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, labels = np.array([r[0] for r in good]), np.array([r[2] for r in good])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    smallest = ids.copy()
    while (new := np.where(near, smallest, 1 << 60).min(axis=1)).tolist() != smallest.tolist():
        smallest = new
    for i, links, least in zip(ids, near.sum(axis=1) - 1, smallest):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (links, least, i == least)
    for i in (*range(5000, 5006), 6001):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)


def test_large_cells_are_compared_in_blocks(spark):
    table = spark.createDataFrame(made_up(700), SCHEMA)
    plain = {tuple(r) for r in vector_dedup.near_duplicates(table).collect()}
    assert {tuple(r) for r in vector_dedup.near_duplicates(table, cell_vectors=60, block_vectors=50).collect()} == plain
    cells = spark.createDataFrame([(1, i, 1, [1.0], 0, i % 4 > 0) for i in range(3000)], "label long, id long, copies long, vector array<double>, cell long, home boolean")
    sizes = [r["count"] for r in vector_dedup._blocks(cells, 100).groupBy("block").count().collect()]
    assert max(sizes) < 400 and sum(sizes) <= 3000 * 60


def test_unrelated_vectors_are_copied_to_few_cells(spark):
    # In 64 dimensions random vectors are about equally far from every pivot.
    rows = [(i, v.tolist(), [i], 1, 1, i) for i, v in enumerate(np.random.default_rng(4).normal(size=(2000, 64)))]
    distinct = spark.createDataFrame(rows, "id long, vector array<double>, ids array<long>, copies long, label long, key long")
    assert vector_dedup._cells(distinct, 0.93, 20).count() <= vector_dedup.MOST_VISITS * len(rows)


def test_vectors_of_every_length_take_part(spark):
    rows = made_up(600)[:600]
    short = [(10_000 + i, v[:12], label, "x", 1) for i, v, label, _, _ in rows[:300]]
    both, alone = spark.createDataFrame(rows + short, SCHEMA), spark.createDataFrame(short, SCHEMA)
    of_short = lambda found, name: sorted(tuple(r) for r in found.where(f"{name} >= 10000").collect())
    links = of_short(vector_dedup.near_duplicates(both), "vec_id")
    assert links == of_short(vector_dedup.near_duplicates(alone), "vec_id") and any(r[1] for r in links)
    near = of_short(vector_search.search(both, both.where("vec_id % 50 = 0")), "query_id")
    assert near == of_short(vector_search.search(alone, alone.where("vec_id % 50 = 0")), "query_id") and len(near) == 30


def test_search_in_query_blocks_finds_the_same(spark):
    table = spark.createDataFrame(made_up(900, 3), SCHEMA)
    found = [{tuple(r) for r in vector_search.search(table, table, query_rows=n).collect()} for n in (100, 100_000)]
    assert found[0] == found[1]


def test_search_recall_and_ties(spark):
    rows = made_up(3000, 2)
    table = spark.createDataFrame(rows, SCHEMA)
    found = vector_search.search(table, table.where("vec_id % 50 = 0")).collect()
    good = [r for r in rows if r[0] < 5000 or r[0] >= 6000]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, hits = np.array([r[0] for r in good]), 0
    queries = [k for k, i in enumerate(ids) if i % 50 == 0]
    for k in queries:
        score = unit @ unit[k]
        best = [j for j in np.lexsort((ids, -score.round(12))) if j != k][:5]
        own = sorted((r for r in found if r["query_id"] == ids[k]), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        hits += len({r["vec_id"] for r in own} & set(ids[best]))
    assert hits >= 0.9 * 5 * len(queries)
    twins = [r["vec_id"] for r in found if r["query_id"] == 0 and r["rank"] <= 2]
    assert twins == [6000, 6001] or set(twins) == {6000, 6001}


def test_exact_search_equals_brute_force(spark):
    # Made-up vectors without any groups, where the nearest one is hardly nearer than the others.
    unit = np.random.default_rng(5).normal(size=(6000, 24)).astype("f4").astype(float)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<double>")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = {(r["query_id"], r["rank"]): r["vec_id"] for r in vector_search.search(table, table.where("vec_id % 50 = 0"), effort=vector_search.EXACT).collect()}
    for k in range(0, 6000, 50):
        score = unit @ unit[k]
        score[k] = -2
        assert [found[k, rank] for rank in range(1, 6)] == np.argsort(-score)[:5].tolist()


def test_footrule_distances_of_the_farthest_orders():
    rng, first = np.random.default_rng(6), np.arange(vector_search.PIVOTS, dtype=np.int16)
    orders = np.stack([first, first[::-1], *(rng.permutation(first) for _ in range(50))])
    found = np.stack([*vector_search._footrules(orders, orders[:5])])
    plain = np.abs(orders[:5, None].astype(int) - orders[None]).sum(axis=2)
    assert found.dtype == np.int32 and (found == plain).all() and found.max() == vector_search.PIVOTS**2 // 2


def test_a_vector_is_stored_once_for_all_its_files(spark):
    rng = np.random.default_rng(7)
    pivots, rows = rng.normal(size=(20, 8)), rng.normal(size=(100, 8))
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(rows)), (100, [1.0])], "key long, vector array<double>")
    found = vector_search._posted(table, {8: pivots}, {8: 16}, vector_search.Effort(files=32, posted=3)).collect()
    nearest = np.argsort(-(rows @ pivots[:16].T), axis=1)[:, :3]
    assert sorted((r["key"], sorted(r["files"])) for r in found) == [(i, sorted((8 * 32 + n).tolist())) for i, n in enumerate(nearest)]


def test_search_with_few_or_no_vectors(spark):
    few = spark.createDataFrame(made_up(3)[:3], SCHEMA)
    assert vector_search.search(few, few.where("vec_id = 0")).count() == 2
    assert vector_search.search(few.limit(0), few.limit(0)).count() == 0
    assert vector_dedup.near_duplicates(few.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r["id"]: r["component_id"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_main_text_of_a_page_unlike_the_labelled_ones(spark):
    page = """<!doctype html><title>T</title><script>var a = "<p>no</p>";</script><div class="top-menu"><a href=/>Home</a> and more</div>
    <article><h1>A&nbsp;title &amp; more</h1><p>First <b>line</b>\n of   text<p>Second.<div class="ad-box">Buy this thing now</div>
    <blockquote>Quoted words stay here</blockquote><div id="comments"><p>I liked reading all of this very much indeed</p></div></article>
    <aside>Other things that one might want to read</aside><footer>&copy; someone</footer>"""
    table = spark.createDataFrame([(1, "u", page, 0), (2, None, None, 0), (3, "u", "", 0), (4, "u", "<p <<< &#x;", 0)], "page_id long, url string, html string, text_blocks int")
    found = {r["page_id"]: r for r in extraction.extracted(table).collect()}
    assert found[1]["text"] == "A title & more\nFirst line of text\nSecond.\nQuoted words stay here"
    assert found[1]["n_chars"] == len(found[1]["text"]) and (found[2]["text"], found[3]["n_chars"]) == ("", 0)


def test_a_wrapper_named_after_its_sidebar_keeps_the_article():
    tree = extraction.trained_tree()
    text = "<p>The mill has turned since early spring and grinds for the whole valley.</p><p>It rests on Sundays.</p>"
    want = "The mill has turned since early spring and grinds for the whole valley.\nIt rests on Sundays."
    side = '<div class="sidebar"><p>Other tales that people of the valley like to tell.</p></div>'
    for page in (f'<div class="content-sidebar-wrap"><article>{text}</article>{side}</div>', f'<div class="has-sidebar"><main>{text}</main></div>{side}',
                 f'<article class="social header">{text}<div class="comments"><article><p>I have seen it turn with my own eyes.</p></article></div></article>'):
        assert extraction.main_text(f"<body>{page}</body>", tree) == want
    texts, features = extraction.text_blocks(f'<body><div class="has-sidebar"><div>{text}</div>{side}</div></body>')
    assert features[:, 4 + 2].tolist() == [0, 0, 1]


LONG = "The old mill has turned since early spring and grinds for the whole valley."
ALSO = "It rests on Sundays when the people of the valley come together to sing."


@pytest.mark.parametrize("page, want", [
    # A link that is never closed.
    ("<article><p><a href=/x>The text of this link goes on</p><p>Second one.</p><p>Third</p></article>", ["The text of this link goes on", "Second one.", "Third"]),
    (f"<p><a href=/x>Start<p>{LONG}<p>Short one.<p>{ALSO}", [LONG, "Short one.", ALSO]),
    # Paragraphs that are one link, inside an article.
    ("<article><p>One two three.</p><p><a href=/>All one link</a></p><p>Four.</p></article>", ["One two three.", "All one link", "Four."]),
    # Short blocks between long ones, without an article element.
    (f"<div><h1>Title here</h1><p>{LONG}</p><p>Yes.</p><p>{ALSO}</p></div>", ["Title here", LONG, "Yes.", ALSO]),
    # Text that stands outside the article of its page.
    (f"<p>{ALSO}</p><article><p>{LONG}</p></article><p>More</p>", [LONG]),
    ("<article><p>" + "word " * 200_000 + "</p></article>", [("word " * 200_000).strip()]),
])
def test_no_text_of_an_article_is_lost(page, want):
    assert extraction.main_text(page, extraction.trained_tree()).split("\n") == want


def test_the_tree_looks_at_neighbours():
    def asked(tree):
        return {tree[0]} | asked(tree[2]) | asked(tree[3]) if isinstance(tree, tuple) else set()
    assert asked(extraction.trained_tree()) & {2, 3, 4, 5}


def test_rules_are_mined_on_deep_path_parts(spark):
    listed = [(i, f"http://bad.example.com/en/{i}/x/ads/{i}") for i in range(40)] + [(i, f"http://fine.org/de/{i}/x/news") for i in range(50, 90)]
    rows = [*listed, (99, "http://other.org/a/b/ads/7"), (98, "http://other.org/a/b/news/7")]
    verdicts = {r["page_id"]: r["verdict"] for r in url_rules.judged(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert (verdicts[99], verdicts[98]) == ("block", "allow")


def test_url_rules_longest_wins_and_mined_rules_extend_the_list(spark):
    urls = ["http://www.Example.com/en/1", "https://a.example.com/en/x?q=1", "http://notexample.com/en/", "http://x.net/fr/2#a", "ftp://b.org", "no scheme",
            None, "http://example.com", "http://q.com?x://y/en/"]
    rows = [(i, u) for i, u in enumerate(urls)]
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judged(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert found == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 1: ("a.example.com", "/en/x", "example.com/en/", "block"),
        2: ("notexample.com", "/en/", "com/", "allow"), 3: ("x.net", "/fr/2", "net/fr/", "block"), 4: ("b.org", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("example.com", "", None, "allow"), 8: ("q.com", "", None, "allow")}
    # Pages under "win" are blocked by the list on one host and turn up, rarely, on another.
    listed = [(i, f"http://bad.example.com/en/win/{i}") for i in range(40)] + [(i, f"http://fine.org/de/{i}") for i in range(50, 90)]
    verdicts = {r["page_id"]: r["verdict"] for r in url_rules.judged(
        spark.createDataFrame([*listed, (99, "http://other.org/en/win/7")], "page_id long, url string")).collect()}
    assert verdicts[99] == "block" and verdicts[55] == "allow"


def verdicts_by_counting(rows, min_support=url_rules.MIN_SUPPORT, min_confidence=url_rules.MIN_CONFIDENCE):
    """Tries every combination of tokens; ``rows`` has the tokens and the listed verdict of each URL."""
    total, held = Counter(), Counter()
    for tokens, verdict in rows:
        for n in range(1, len(tokens) + 1):
            for part in combinations(sorted(tokens), n):
                total[part] += 1
                held[part] += verdict == "block"
    rules = [set(p) for p, n in held.items() if n and n >= min_support * len(rows) and n / total[p] >= min_confidence]
    return [verdict or ("block" if any(r <= set(tokens) for r in rules) else "allow") for tokens, verdict in rows]


def test_mined_verdicts_equal_a_count_of_all_combinations(spark):
    rng = random.Random(8)
    rows = []
    for i in range(300):
        tokens = {t for t in "abcdef" if rng.random() < 0.4} | ({"x", "y", "z"} if i % 3 else set())
        verdict = rng.choice(["block"] * 12 + ["allow"]) if {"a", "b"} <= tokens and rng.random() < 0.9 else rng.choice(["allow", "allow", None])
        rows.append((i, sorted(tokens), verdict))
    table = spark.createDataFrame(rows, "id int, tokens array<string>, verdict string")
    for support, confidence in ((0.01, 0.7), (0.05, 0.5)):
        mined = [set(r[0]) for r in url_rules.mined_rules(table, support, confidence).collect()]
        found = [v or ("block" if any(r <= set(t) for r in mined) else "allow") for _, t, v in rows]
        assert found == verdicts_by_counting([r[1:] for r in rows], support, confidence) and mined


def test_a_combination_counts_however_many_tokens_its_urls_have(spark):
    # "a" and "b" mean a block only together, and ten other tokens come with a block more often than either.
    others = [f"often{i}" for i in range(10)]
    rows = [(["a", "b", *others[:i % 10], *others[i % 10 + 1:]], "block") for i in range(40)]
    rows += [([t], "allow") for t in ("a", "b") for _ in range(60)] + [([t], "allow") for t in others for _ in range(20)]
    rows += [(["a", "b", "new"], None), (["a", *others[:1]], None)]
    table = spark.createDataFrame(rows, "tokens array<string>, verdict string")
    mined = [set(r[0]) for r in url_rules.mined_rules(table).collect()]
    assert any(r <= {"a", "b", "new"} for r in mined) and not any(r <= {"a", "often0"} for r in mined if r != {"a", "often0"})


def test_urls_with_many_shared_query_keys_end(spark):
    same = "&".join(f"k{i}={i}" for i in range(20))
    rng = random.Random(2)
    some = lambda: "&".join(f"m{i}=1" for i in range(24) if rng.random() < 0.7)
    rows = [(i, f"http://bad.example.com/en/{i}?{same}&{some()}" if i % 2 else f"http://fine.org/de/{i}?{some()}") for i in range(100)]
    start = time.monotonic()
    found = {r["page_id"]: r["verdict"] for r in url_rules.judged(spark.createDataFrame([*rows, (999, f"http://other.org/x?{same}")], "page_id long, url string")).collect()}
    assert time.monotonic() - start < 60
    assert found[999] == "block" and found[1] == "block" and found[2] == "allow"
