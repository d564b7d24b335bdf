"""Ranking helpers against a brute-force ranking, on skewed rows built here."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from loglens.operators.ranking import row_number, top_k


def _rows(n: int = 3000, seed: int = 7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c", None])
        rows.append((group, i, rng.randint(0, 20)))
    return rows


def _expected(rows, k=None):
    by_group = defaultdict(list)
    for g, i, score in rows:
        by_group[g].append((-score, i))
    out = {}
    for g, items in by_group.items():
        for rank, (_, i) in enumerate(sorted(items), start=1):
            if k is None or rank <= k:
                out[i] = (g, rank)
    return out


def test_top_k_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g STRING, id BIGINT, score INT")
    got = {r.id: (r.g, r.rank) for r in top_k(df, ["g"], [F.desc("score"), F.asc("id")], 10, tie_break=["id"]).collect()}
    assert got == _expected(rows, 10)


def test_row_number_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g STRING, id BIGINT, score INT")
    got = {r.id: (r.g, r.rank) for r in row_number(df, [F.desc("score"), F.asc("id")], ["g"]).collect()}
    assert got == _expected(rows)


def test_global_row_number_spreads_over_partitions(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g STRING, id BIGINT, score INT")
    ranked = row_number(df, [F.desc("score"), F.asc("id")], num_partitions=7)
    expected = {i: r for r, (_, i) in enumerate(sorted((-s, i) for _, i, s in rows), start=1)}
    assert {r.id: r.rank for r in ranked.collect()} == expected


def test_window_counts_match_brute_force(spark):
    import datetime as dt

    from loglens.operators.words import window_counts

    rng = random.Random(11)
    base = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
    rows = [(rng.choice("xyz"), base + dt.timedelta(microseconds=rng.randint(0, 600_000_000))) for _ in range(500)]
    words = spark.createDataFrame(rows, "word STRING, arrival_ts TIMESTAMP")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    for length, slide in [(15, 10), (20, 30), (10, 10), (60, 7)]:
        expected = defaultdict(int)
        for word, t in rows:
            micros = (t - epoch) // dt.timedelta(microseconds=1)
            end = micros - micros % (slide * 10**6) + slide * 10**6
            while end - length * 10**6 <= micros:
                expected[(end, word)] += 1
                end += slide * 10**6
        got = {
            ((r.window_end.replace(tzinfo=dt.timezone.utc) - epoch) // dt.timedelta(microseconds=1), r.word): r.total
            for r in window_counts(words, "arrival_ts", length, slide).collect()
        }
        assert got == dict(expected), (length, slide)
