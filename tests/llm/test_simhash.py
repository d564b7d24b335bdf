"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

import pytest
import xxhash

from loglens.llm import simhash
from loglens.llm.components import components


def plain_fingerprint(text: str | None, k: int) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(nodes: dict[int, int], linked) -> dict[int, int]:
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in itertools.combinations(nodes, 2):
        if linked(nodes[a], nodes[b]):
            x, y = top(a), top(b)
            root[max(x, y)] = min(x, y)
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_masks_cover_every_close_pair(distance):
    tables = [m % (1 << 64) for m in simhash.masks(distance)]
    for bits in itertools.combinations(range(64), distance):
        difference = sum(1 << b for b in bits)
        assert any(not m & difference for m in tables)


@pytest.mark.parametrize("limit", [simhash.BUCKET_LIMIT, 1])
def test_groups_equal_all_pairs(spark, limit, monkeypatch):
    monkeypatch.setattr(simhash.close_links, "__defaults__", (limit,))
    rng = random.Random(5)
    base = [rng.choices("alpha beta gamma delta eps zeta".split(), k=60) for _ in range(6)]
    rows = [(900 - i, " ".join(rng.choice(base)[: rng.randint(40, 60)])) for i in range(80)]
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, "one two"), (7, "É two three four")]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, fingerprint string")
    out = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {d: plain_fingerprint(t, 3) for d, t in rows}
    assert {d: r.fingerprint for d, r in out.items()} == {d: f"{p:016x}" for d, p in prints.items()}
    expected = reachable(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert {d: r.component_id for d, r in out.items()} == expected
    assert out[3].component_id == 1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (300, 200), (200, 250)]
    random.Random(1).shuffle(links)
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 30)}, 300: 200, 250: 200}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
