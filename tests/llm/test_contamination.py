"""Benchmark hits against a comparison of every window."""

from __future__ import annotations

import random
import re

import pytest

from loglens.llm.contamination import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        w = words(other)
        n = min(10, len(w))
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [4_000_000, 200])
def test_hits_equal_brute_force(spark, block_chars):
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choice(["the", "Of", "a", "été", "x1", "日本", "zu"]) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, prose(rng.randint(1, 40))) for i in range(25)] + [(30, None), (31, ""), (32, "?!"), (3, "again the of a"), (None, "the")]
    long_items = [t for _, t in items[:25] if len(words(t)) > 12]
    docs = [(i, prose(rng.randint(0, 60)) + (rng.choice(long_items)[3:].upper() if i % 3 else "") + prose(20)) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "the"), (103, "İ K ß")]
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, item_ids int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    out = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in benchmark_hits(frame, bench, block_chars=block_chars).collect()}
    known = [(i, t) for i, t in items if i is not None]
    assert out == {d: brute_force(t, known) for d, t in docs}


def test_a_large_benchmark_meets_very_long_and_empty_texts(spark):
    rng = random.Random(5)
    item = " ".join(f"q{rng.randrange(900)}" for _ in range(25_000))
    docs = [(1, item), (2, "a b " + item[50_000:50_300]), (3, ""), (4, None), (5, "x " * 15), (6, "Yes")]
    items = [(7, item), (8, item[:90]), (9, "yes"), (10, "x " * 11)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in benchmark_hits(frame, bench, block_chars=100).collect()}
    assert found == {d: brute_force(t, items) for d, t in docs}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b c")], "doc_id long, item_id long, text string")
    assert benchmark_hits(none, some).count() == 0
    assert [tuple(r) for r in benchmark_hits(some, none).collect()] == [(1, 3, 0, [])]


def test_documents_without_their_own_id_stay_apart_in_every_block_size(spark):
    items = [(i, " ".join(f"w{i}x{j}" for j in range(12))) for i in range(3)]
    docs = spark.createDataFrame([(1, items[0][1]), (1, items[1][1] + " more"), (None, "none"), (None, items[2][1])], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = [sorted(map(str, benchmark_hits(docs, benchmark, block_chars=n).collect())) for n in (4_000_000, 1)]
    assert len(found[0]) == 4 and found[0] == found[1]
