"""Document operators against plain definitions on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from orderlake.llm import mixing, packing, passages, quality, simhash, toxicity


def odd_rows(words):
    """Nulls, empty and repeated texts, a repeated row, a long text and a null source."""
    base = words(60, 1)
    return [(1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, "One", "b"), (5, base, "b"), (6, base, "b"), (6, base, "b"),
            (7, base + " changed", None), (8, words(9000, 2), "b"), (9, "né è ü " * 90, "c"), (None, "no id", "c")]


def test_simhash_classes_equal_brute_force(documents, words):
    rows = odd_rows(words) + [(100 + i, words(80, 3) + f" {words(1, i)}", "d") for i in range(40)]
    found = simhash.near_duplicates(documents(rows)).collect()
    assert len(found) == len(rows)
    prints = {}
    for i, text, _ in rows:
        w = (text or "").encode().lower().split()
        shingles = [b" ".join(w[k:k + 3]) for k in range(max(len(w) - 2, 1))] if w else []
        h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)) if h else 0
    assert all(r["fp"] % (1 << 64) == prints[r["doc_id"]] for r in found)
    for row in found:
        reached, queue = {row["doc_id"]}, [row["doc_id"]]
        while queue:
            at = queue.pop()
            new = {o for o, p in prints.items() if (p ^ prints[at]).bit_count() <= 3} - reached
            reached |= new
            queue += new
        assert row["component_id"] == min((r for r in reached if r is not None), default=None)


def test_one_document_per_class_keeps_columns(documents, words):
    docs = documents(odd_rows(words))
    kept = simhash.one_per_class(docs)
    assert kept.columns == docs.columns
    named = {r["doc_id"] for r in simhash.near_duplicates(docs).collect() if r["doc_id"] and r["doc_id"] == r["component_id"]}
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i) == sorted(named) and ids.count(None) == 1
    assert {1, 4, 5, 8, 9} <= named and not named & {2, 3, 6}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_equal_brute_force(documents, words):
    passage = words(120, 50)
    rows = odd_rows(words) + [(20 + i, words(50 + i, i) + passage + words(70, 40 + i), "x") for i in range(5)]
    rows += [(30, passage[:399], "x"), (31, "ab" * 400, "x"), (32, words(30, 9) + passage[5:405] + "é", "x")]
    found = passages.without_repeats(documents(rows)).collect()
    texts = [(t or "").encode() for _, t, _ in rows]
    count = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    expected = Counter()
    for (doc, _, _), text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if count[text[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected[doc, kept, len(text), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())] += 1
    assert Counter((r["doc_id"], bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found) == expected


def test_repeated_passages_come_with_the_text_that_is_left(spark, documents, words, tmp_path):
    passage = words(90, 1)
    # The last bytes of these two letters are equal, so the passage begins within them.
    rows = [(1, f"one é{passage}", "x"), (2, f"two ĩ{passage}", "x"), (3, "whole é", "x"), (4, None, "x")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in passages.run_repeated_passages(spark, str(tmp_path)).collect()}
    assert {i: r["text"] for i, r in found.items()} == {1: "one ", 2: "two ", 3: "whole é", 4: ""}
    assert [found[i]["kept_sha256"] for i in (1, 3)] == [hashlib.sha256(k).hexdigest() for k in (b"one \xc3", "whole é".encode())]
    assert [(found[i]["n_bytes"], found[i]["n_removed"]) for i in (1, 3)] == [(len(rows[0][1].encode()), len(passage) + 1), (8, 0)]


def test_pipeline_cuts_passages_of_over_fifty_words(spark, documents, words):
    # Made-up short words: 51 of them stay far below 400 bytes. The last pair has no spaces.
    short = lambda n, seed: " ".join(w[:4] for w in words(n, seed).split())
    long, brief, signs = short(51, 70), short(50, 71), "".join(chr(0x4e00 + 37 * i % 5000) for i in range(60))
    rows = [(1, f"{words(70, 1)} é {long} {words(30, 2)}", "x"), (2, f"{words(9, 3)} {long.replace(' ', chr(10))}", "x"),
            (3, f"{words(70, 4)} {brief} {words(30, 5)}", "x"), (4, f"{words(9, 6)} {brief} end", "x"),
            (5, f"前{signs}後", "x"), (6, f"右{signs}左", "x"), (7, None, "x")]
    assert len(long) < 400
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, documents(rows), "").collect()}
    assert found == {1: f"{words(70, 1)} é {words(30, 2)}", 2: words(9, 3) + " ", 3: rows[2][1], 4: rows[3][1], 5: "前後", 6: "右左", 7: ""}


def test_passages_leave_columns_of_any_name_alone(spark, words):
    passage = words(90, 1)
    rows = [(1, f"{passage} one", 5, "k", 7, 8), (2, f"two {passage}", 6, "k", 7, 8), (3, None, 6, None, None, 8), (3, None, 6, None, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int, n_bytes string, n_spans int, _text int")
    found = passages.deduplicated_documents(docs)
    assert found.columns == docs.columns
    assert sorted((r["doc_id"], r["text"].strip(), *r[2:]) for r in found.collect() if r["doc_id"] < 3) == [(1, "one", *rows[0][2:]), (2, "two", *rows[1][2:])]
    assert passages.without_repeats(docs).where("doc_id < 3").agg({"n_removed": "min"}).first()[0] >= 400
    assert passages.deduplicated_documents(docs.limit(0)).count() == 0


def test_mix_takes_each_target(documents, words):
    rows = odd_rows(words) + [(50 + i, words(200, i), "abc"[i % 3]) for i in range(30)]
    found = [r.asDict() for r in mixing.taken_words(mixing.mix(documents(rows), block_words=16)).collect()]
    assert len(found) == len(rows)
    assert all(r["taken"] <= 2 * r["size"] for r in found)
    by_source = {r["source"]: r for r in found}
    total = sum(r["size"] for r in found)
    assert sum(r["target"] for r in by_source.values()) == pytest.approx(1.5 * total)
    for source, row in by_source.items():
        own = [r for r in found if r["source"] == source]
        assert row["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - row["target"]) <= 1
    again = mixing.taken_words(mixing.mix(documents(rows), block_words=16)).collect()
    assert sorted(map(str, again)) == sorted(str(r) for r in mixing.taken_words(mixing.mix(documents(rows), block_words=16)).collect())


def test_targets_share_what_a_full_source_leaves(spark):
    sizes = {"a": 10, "b": 100, "c": 1000, None: 50}
    found = {r["source"]: r["target"] for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    # Weights 3, 1, 2, 3 of 1740 words: a, the null source and then c and b fill or share the rest.
    assert found["a"] == 20 and found[None] == 100
    assert found["b"] == 200 and found["c"] == pytest.approx(1740 - 320)


def test_schedule_stays_close_to_the_weights(documents, words):
    rows = [(i, words(400, i), "abc"[i % 3]) for i in range(60)]
    slots = mixing.mix(documents(rows), block_words=32).schedule.orderBy("position").collect()
    share = Counter(r["source_no"] for r in slots)
    for cut in (50, 200, 500):
        part = Counter(r["source_no"] for r in slots[:cut])
        assert all(abs(part[s] - cut * n / len(slots)) <= 5 for s, n in share.items())


def test_packed_tokens_make_the_whole_round_trip(documents, words):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = [r for r in odd_rows(words) if r[0] is not None and r[0] != 6]
    texts += [(70, "It's O'Brien's 3.5% (ΣΑΣ) İstanbul e\u0301te\u0301 a\u00a0b a\x1cb ﬁ ½ !!?", "x"), (71, "word, " * 3000, "x")]
    pieces = packing.token_pieces(documents(texts), path).collect()
    plain = Tokenizer.from_file(path)
    for doc, text, _ in texts:
        own = sorted((r for r in pieces if r["doc_id"] == doc), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in own), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
    placed = packing.packed_documents(documents(texts)).collect()
    assert len(placed) == len(pieces)
    for sequence in {r["sequence_id"] for r in placed}:
        own = sorted((r["offset"], r["length"]) for r in placed if r["sequence_id"] == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 4096
    digests = {(r["doc_id"], r["start"]): zlib.crc32(bytes(r["ids"])) for r in pieces}
    assert all(digests[r["doc_id"], r["start"]] == r["ids_crc32"] for r in placed)
    assert packing.packed_documents(documents(texts).limit(0)).count() == 0


def test_cutting_patterns_place_every_piece_with_little_waste():
    # Short pieces are commoner, so no lower bound but the total length keeps sequences from being full.
    demand = np.random.default_rng(3).integers(0, 40_000 // np.arange(1, 257))
    patterns = packing.cutting_patterns(demand, 256)
    assert (sum(p * n for p, n in patterns) == demand).all()
    widths = np.arange(1, 257)
    assert all(p @ widths <= 256 for p, _ in patterns)
    assert sum(n for _, n in patterns) <= 1.01 * (demand @ widths) / 256 + 2


@pytest.mark.parametrize("lengths", [[17], [33], [100], [257], [17, 33, 100], [2900, 1090, 17, 90]])
def test_short_documents_fill_their_sequences(spark, lengths):
    rows = [(i, 0, lengths[i % len(lengths)], i) for i in range(len(lengths) * 40 * 4096 // sum(lengths))]
    placed = packing.pack(spark.createDataFrame(rows, "doc_id long, start long, length long, offset_before long")).collect()
    assert sorted((r["doc_id"], r["length"]) for r in placed) == sorted((i, n) for i, _, n, _ in rows)
    filled = Counter()
    for r in placed:
        filled[r["sequence_id"]] += r["length"]
    # As full as whole documents allow; the last sequences hold what is left.
    best = 4096 // lengths[0] * lengths[0] if len(lengths) == 1 else 0.98 * 4096
    assert max(filled.values()) <= 4096 and sum(filled.values()) >= 0.999 * best * (len(filled) - 2)


def test_toxicity_learns_words_and_stems_it_was_shown(documents, spark, words):
    # Made-up insults and a made-up word stem mark the toxic rows.
    marks = ["gnarfel", "blorx", "quimzen quimzat quimzor"]
    rows = [(i, words(80, i) + (" " + marks[i % 3] if i % 4 == 0 else ""), "s") for i in range(600)] + [(900, None, None), (901, "", "s")]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(600)] + [(900, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    docs = documents(rows)
    held = {r[0] for r in docs.where(toxicity.held_out(docs.doc_id)).select("doc_id").collect()}
    assert held == {i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 4 == 2}
    score = {r["doc_id"]: r["toxicity"] for r in toxicity.scored(docs, toxicity.train(docs, labels)).collect()}
    right = sum((score[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in held if i < 600)
    assert right >= 0.97 * len([i for i in held if i < 600])
    assert 0 <= score[900] == score[901] < toxicity.THRESHOLD
    unlabelled = toxicity.train(docs, labels.limit(0))
    assert toxicity.scored(docs, unlabelled).where("toxicity > 0.01").count() == 0


def test_quality_draw_keeps_text_like_the_target(documents, spark, words):
    # Made-up junk: every fourth text has signs between its words.
    rows = [(i, words(80, i).replace(" ", " %%% " if i % 4 == 0 else " "), "s") for i in range(600)] + [(900, None, None), (901, "", "s"), (None, "no id", "s")]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 600, 3)] + [(900, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = quality.selected(documents(rows), labels).collect()
    assert len(found) == len(rows)
    known = [i for i in range(0, 600, 3) if zlib.crc32(str(i).encode()) % 4 != 2]
    assert sum(r["kept"] for r in found) == round(len(rows) * np.mean([i % 4 > 0 for i in known]))
    right = sum(r["kept"] == (r["doc_id"] % 4 > 0) for r in found if r["doc_id"] is not None and r["doc_id"] < 600)
    assert right >= 0.95 * 600
    assert all(r["log_weight"] == 0 for r in found if r["doc_id"] in (900, 901))
    assert all(r["kept"] for r in quality.selected(documents(rows), labels.limit(0)).collect())


def test_texts_are_weighed_whole(documents, spark, words):
    # A very long made-up text whose only signs stand at its end, and empty tables.
    rows = [(i, words(80, i).replace(" ", " %%% " if i % 4 == 0 else " "), "s") for i in range(200)]
    rows += [(500, words(60_000, 1), "s"), (501, words(60_000, 1) + " %%%" * 3000, "s")]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int")
    weight = {r["doc_id"]: r["log_weight"] for r in quality.selected(documents(rows), labels).collect()}
    assert weight[501] < weight[500] - 1000
    assert quality.selected(documents(rows).limit(0), labels).count() == 0
    model = toxicity.train(documents(rows), labels)
    assert toxicity.scored(documents(rows).limit(0), model).count() == 0
    assert all(0 <= r["toxicity"] <= 1 for r in toxicity.scored(documents(rows[-2:]), model).collect())


def test_kth_largest_counts_ties(spark):
    values = [float(v) for v in [*range(3000), *[7.5] * 40, -1e6, 1e9]]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 1500, 3000, 3020, len(values)):
        assert quality.kth_largest(rows, "v", k) == sorted(values, reverse=True)[k - 1]
