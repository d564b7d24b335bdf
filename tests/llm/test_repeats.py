"""Repeated passages against a brute-force search over every window."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from loglens.llm import repeats


def brute_force(rows: list[tuple[int, str | None]], size: int) -> dict[int, bytes]:
    seen, kept = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        body = (text or "").encode()
        gone = set()
        for i in range(len(body) - size + 1):
            if body[i : i + size] in seen:
                gone.update(range(i, i + size))
            seen.add(body[i : i + size])
        kept[doc] = bytes(b for i, b in enumerate(body) if i not in gone)
    return kept


def corpus(seed: int) -> list[tuple[int, str | None]]:
    """Made-up texts with shared passages, copies, near copies and odd rows."""
    rng = random.Random(seed)
    words = ["ab", "é", "cde", "the", "of", "zz", "日本", "x"]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = [prose(60), prose(45), "a" * 260]
    rows = [(i * 3, prose(rng.randint(5, 90)) + rng.choice(shared) + prose(rng.randint(0, 70))) for i in range(40)]
    near = prose(150)
    rows += [(200 + i, near[: 20 * i] + "!" + near[20 * i :]) for i in range(12)]
    rows += [(300 + i, near) for i in range(5)] + [(400, None), (401, ""), (402, "a"), (403, "a" * 1000)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("per_anchor,block", [(20_000, 1 << 20), (3, 2_000)])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, per_anchor, block):
    monkeypatch.setattr(repeats, "EDGES_PER_ANCHOR", per_anchor)
    monkeypatch.setattr(repeats, "_EDGE_BLOCK_BYTES", block)
    rows = corpus(per_anchor)
    docs = spark.createDataFrame([(d, t, "x", 7) for d, t in rows], "doc_id long, text string, start string, anchor int")
    out = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    expected = brute_force(rows, 100)
    assert {d: bytes(r.kept) for d, r in out.items()} == expected
    assert all(len((r.text or "").encode()) == len(r.kept) + r.n_removed for r in out.values())
    assert out[403].n_spans == 1


def test_maximal_repeats_list_all_occurrences():
    texts = [b"xxhello worldyy", b"1hello world2", b"hello wor", b"zhello world2"]
    found = {(n, tuple(p)) for n, p in repeats.maximal_repeats(texts, 6)}
    assert found == {
        (9, ((0, 2), (1, 1), (2, 0), (3, 1))),
        (11, ((0, 2), (1, 1), (3, 1))),
        (12, ((1, 1), (3, 1))),
    }


def test_rows_with_one_id_do_not_remove_each_other(spark):
    docs = spark.createDataFrame([(1, "b" * 50 + "c" * 80)] * 2 + [(None, "d" * 200)], "doc_id long, text string")
    assert [r.n_removed for r in repeats.without_repeats(docs).where("doc_id = 1").collect()] == [0, 0]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.without_repeats(docs).count() == 0


def test_one_passage_in_many_surroundings_is_scanned_a_few_times_only(monkeypatch):
    rng, scanned, real = random.Random(1), [], repeats.maximal_repeats
    monkeypatch.setattr(repeats, "_EDGE_BLOCK_BYTES", 2_000)
    monkeypatch.setattr(repeats, "maximal_repeats", lambda texts, n: scanned.extend(map(len, texts)) or real(texts, n))
    text = lambda n: bytes(rng.choices(range(97, 123), k=n))
    passage = text(90)
    bodies = [text(15) + passage + text(15) for _ in range(400)]
    bodies[399] = bodies[0]
    columns = [pa.array(c) for c in ([7] * 400, list(range(400)), [0] * 400, bodies)]
    edges = pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "start", "body"])
    found = [row for out in repeats._scan_edges(100)(iter([edges])) for row in out.to_pylist()]
    assert found == [{"doc_id": 399, "start": 0, "n_bytes": 120, "first_doc_id": 0, "first_start": 0}]
    assert sum(scanned) < 4 * 400 * 120


def test_a_passage_in_very_many_surroundings_leaves_a_task_once():
    rng = random.Random(2)
    text = lambda n: bytes(rng.choices(range(97, 123), k=n))  # made-up letters
    passage = text(120)
    bodies = [text(20) + passage + text(20) for _ in range(400)]
    columns = [pa.array(c) for c in ([7] * 400, list(range(400)), [5] * 400, bodies)]
    edges = pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "start", "body"])
    rows = [row for out in repeats._windows_of_edges(100)(iter([edges])) for row in out.to_pylist()]
    shared = [r for r in rows if r["windows"] > 0 and 25 <= r["start"] <= 45]
    assert [(r["doc_id"], r["start"]) for r in shared] == [(0, s) for s in range(25, 46)]
    copies = [(r["doc_id"], r["start"], -r["windows"] & 0xFFFFF) for r in rows if r["windows"] < 0]
    covered = {(doc, s) for doc, start, n in copies for s in range(start, start + n)}
    assert covered >= {(doc, s) for doc in range(1, 400) for s in range(25, 46)}
    assert len(copies) < 4 * 400
