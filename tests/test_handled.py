"""Handled offset ranges, capped intake, daily outputs and names that are empty."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pytest
from loglens.operators import words as wd
from loglens.sources.messages import stream_slices, write_offset_slices
from loglens.streaming import handled, jobs
from loglens.streaming.handled import HandledOffsets, joined_ranges, offset_ranges, outside_ranges, shared_ranges
from loglens.streaming.runner import DailyOutputs


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="handled-")


def log(spark, rows):
    return spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT")


def ranges(df):
    return sorted(map(tuple, df.collect()))


def by_hand(keys):
    """Unbroken ranges of a set of ``(topic, partition, offset)``."""
    out = []
    for topic, partition, offset in sorted(keys):
        if out and out[-1][:2] == [topic, partition] and out[-1][3] == offset - 1:
            out[-1][3] = offset
        else:
            out.append([topic, partition, offset, offset])
    return [tuple(r) for r in out]


def test_ranges_of_random_offsets(spark):
    rng = random.Random(6)
    draw = lambda: {(t, p, 65_536 * 3 + rng.randint(-60, 60)) for t in "ab" for p in range(3) for _ in range(rng.randint(0, 90))}
    one, two = draw(), draw()
    some, others = offset_ranges(log(spark, [*one, *one])), offset_ranges(log(spark, list(two)))
    assert ranges(some) == by_hand(one)
    assert ranges(joined_ranges(some.union(others))) == by_hand(one | two)
    again = shared_ranges(some, others)
    assert {(t, p, o) for t, p, a, b in ranges(again) for o in range(a, b + 1)} == one & two
    assert {tuple(r) for r in outside_ranges(log(spark, list(one)), again).collect()} == one - two


def test_a_thousand_adjoining_batches_are_one_range(spark):
    batches = [("t", p, 10 * i, 10 * i + 9) for i in range(1000) for p in (0, 1)]
    random.Random(1).shuffle(batches)
    assert ranges(joined_ranges(spark.createDataFrame(batches, handled.RANGES))) == [("t", 0, 0, 9999), ("t", 1, 0, 9999)]


@pytest.mark.parametrize("few", [handled.FEW_RANGES, 1, 0])
def test_few_and_many_ranges_are_compared_alike(spark, work, monkeypatch, few):
    monkeypatch.setattr(handled, "FEW_RANGES", few)
    record = HandledOffsets(spark, os.path.join(work, "ck"))
    batches = [[("a", 0, 1), ("a", 0, 2), ("b", 0, 2)], [("a", 0, 2), ("a", 1, 2), ("a", 0, 3)], [("b", 0, 2), ("b", 0, 9), ("a", 0, 1)]]
    new = [sorted((r.topic, r.partition, r.offset) for r in record.new_only(log(spark, rows), n).collect()) for n, rows in enumerate(batches)]
    assert new == [batches[0], [("a", 0, 3), ("a", 1, 2)], [("b", 0, 9)]]
    assert ranges(record.ranges()) == [("a", 0, 1, 3), ("a", 1, 2, 2), ("b", 0, 2, 2), ("b", 0, 9, 9)]


def test_late_copies_replays_and_restarts(spark, work, monkeypatch):
    monkeypatch.setattr(handled, "KEPT_BATCHES", 2)
    batches = [range(0, 10), range(10, 20), [3, 20, 21], range(22, 30), [5, 29, 40]]
    fresh = []
    for n, offsets in enumerate(batches):
        record = HandledOffsets(spark, os.path.join(work, "ck")) if n == 3 else (record if n else HandledOffsets(spark, os.path.join(work, "ck")))
        for _ in range(2 if n == 2 else 1):  # the third batch is run twice
            new = sorted(r.offset for r in record.new_only(log(spark, [("t", 0, o) for o in offsets]), n).collect())
        fresh += new
    assert fresh == [*range(30), 40]
    assert ranges(record.ranges()) == [("t", 0, 0, 29), ("t", 0, 40, 40)]


def test_no_batch_takes_more_than_its_slice(spark, odd, work):
    messages = spark.read.parquet(os.path.join(odd, "access_log.parquet"))
    write_offset_slices(messages, os.path.join(work, "slices"), per_partition=100)
    out = jobs.intake_job(spark, os.path.join(work, "slices"), os.path.join(work, "out"), os.path.join(work, "ck"))
    rows = out.read().collect()
    assert max(r.messages for r in rows) <= 100 < max(r.last_offset for r in rows)
    assert len({(r.partition, r.batch_id) for r in rows}) == len(rows)
    assert all(r.batch_id == r.batch_index for r in rows)  # the slices come in order
    assert sum(r.messages for r in rows) == messages.select("topic", "partition", "offset").distinct().count()
    assert stream_slices(spark, os.path.join(work, "slices")).isStreaming


def test_a_batch_reads_only_its_own_days(spark, work):
    table = DailyOutputs(spark, os.path.join(work, "days"), "n INT")
    rows = lambda n, *days: spark.createDataFrame([(n, d) for d in days], "n INT, day STRING")
    table.write(rows(1, "2026-03-01", "2026-03-02"), 0)
    table.write(rows(9, "2026-03-02"), 1)
    table.write(rows(2, "2026-03-02", "2026-03-03"), 1)  # the batch is run again
    some = table.read(["2026-03-02"])
    assert all("day=2026-03-02" in f for f in some.inputFiles())
    assert sorted(r.n for r in some.collect()) == [1, 2]
    assert table.read().count() == 4


@pytest.mark.parametrize("length,slide", [(3600, 60), (15, 10), (20, 30), (7, 7), (10, 4)])
def test_overlapping_windows(spark, length, slide):
    rng = random.Random(length)
    rows = [(rng.randint(0, 8_000_000) / 1000, rng.choice("ab")) for _ in range(300)]
    words = spark.createDataFrame(rows, "s DOUBLE, word STRING").selectExpr("timestamp_micros(CAST(round(s * 1e6) AS BIGINT)) AS t", "word")
    want = Counter()
    for s, word in rows:
        end = int(s // slide + 1) * slide
        while end - length <= s:
            want[end, word] += 1
            end += slide
    out = wd.window_counts(words, "t", length, slide).selectExpr("unix_seconds(window_end)", "word", "total", "unix_seconds(window_end) - unix_seconds(window_start)").collect()
    assert {(r[0], r[1]): r[2] for r in out} == want
    assert {r[3] for r in out} == {length}
