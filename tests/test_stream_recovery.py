"""Streaming jobs across several files, restarts and a replayed batch.

Inputs are slices of the odd test tables written here as separate Parquet
files, each with a later modification time, so a file stream reads them as
separate micro-batches.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loglens.operators import clicks as clk
from loglens.operators import words as wd
from loglens.plans import streams
from loglens.plans import text as text_q
from loglens.sources.ledger import LEDGER_SCHEMA, LedgerStore
from loglens.sources.messages import read_messages
from loglens.streaming import jobs
from tests.compare import assert_same


def _slice_files(src: str, folder: str, key: str, parts: int, start_mtime: int = 1_700_000_000) -> list[str]:
    """Write ``src`` as ``parts`` files split by ``key % parts``, oldest first."""
    table = pq.read_table(src)
    residues = table[key].to_numpy() % parts
    paths = []
    for k in range(parts):
        mask = pa.array(residues == k)
        path = os.path.join(folder, f"slice-{k}.parquet")
        pq.write_table(table.filter(mask), path)
        os.utime(path, (start_mtime + k * 10, start_mtime + k * 10))
        paths.append(path)
    return paths


def _totals(df):
    return {(r.counter, r.row_key): r.click_count for r in df.collect()}


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-test-")


def _bounded_counters(spark, path):
    msgs = read_messages(spark, path)
    expected = {("course", r.day_course): r.click_count for r in clk.daily_course_counts(msgs).collect()}
    expected.update({("search", r.day_search_course): r.click_count for r in clk.daily_search_counts(msgs).collect()})
    return expected


def test_running_totals_and_keyed_state_survive_a_restart(spark, odd, work):
    src = os.path.join(work, "lines")
    staging = os.path.join(work, "staging")
    os.makedirs(src)
    os.makedirs(staging)
    # Lines of one interval lie in different files, so every file changes earlier intervals.
    files = _slice_files(os.path.join(odd, "word_lines.parquet"), staging, "line_id", 3)
    running = (os.path.join(work, "running"), os.path.join(work, "running-ck"))
    keyed = (os.path.join(work, "keyed"), os.path.join(work, "keyed-ck"))

    def run():
        lines = jobs.stream_table(spark, src, jobs.WORD_LINE_SCHEMA, max_files_per_trigger=1)
        r = jobs.running_word_count_job(spark, lines, *running)
        lines = jobs.stream_table(spark, src, jobs.WORD_LINE_SCHEMA, max_files_per_trigger=1)
        k = jobs.keyed_state_update_job(spark, lines, *keyed)
        return r, k

    os.link(files[0], os.path.join(src, "slice-0.parquet"))
    run()
    for f in files[1:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    r, k = run()
    expected = {row.word: row.total for row in text_q.word_count(spark, odd).collect()}
    assert {row.word: row.total for row in r.read_latest().collect()} == expected
    assert len(r.batch_ids()) == 3
    assert_same(jobs.latest_states(k), streams.KEYED_STATE_UPDATE_SQL, odd)


def test_per_batch_and_running_counts_of_two_batches(spark, work):
    src = os.path.join(work, "lines")
    os.makedirs(src)
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
    batches = [["a a b"], ["b c"]]
    for i, values in enumerate(batches):
        table = pa.table(
            {
                "line_id": pa.array([i], pa.int64()),
                "source": ["spool/x.txt"],
                "arrival_ts": pa.array([t0 + dt.timedelta(seconds=10 * i)], pa.timestamp("us", tz="UTC")),
                "value": values,
            }
        )
        path = os.path.join(src, f"b{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    lines = jobs.stream_table(spark, src, jobs.WORD_LINE_SCHEMA, max_files_per_trigger=1)
    per_batch = jobs.line_word_count_job(spark, lines, os.path.join(work, "pb"), os.path.join(work, "pb-ck"))
    got = {(r.batch_start.second, r.word): r.total for r in jobs.merged_batch_words(per_batch).collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (10, "b"): 1, (10, "c"): 1}
    lines = jobs.stream_table(spark, src, jobs.WORD_LINE_SCHEMA, max_files_per_trigger=1)
    running = jobs.running_word_count_job(spark, lines, os.path.join(work, "rc"), os.path.join(work, "rc-ck"))
    snapshots = [{r.word: r.total for r in running.read_batch(b).collect()} for b in running.batch_ids()]
    assert snapshots == [{"a": 2, "b": 1}, {"a": 2, "b": 2, "c": 1}]


def test_second_resumable_run_reads_only_new_offsets(spark, odd, work):
    ledger = LedgerStore(spark, os.path.join(work, "ledger"))
    known = spark.read.schema(LEDGER_SCHEMA).parquet(os.path.join(odd, "offset_ledger.parquet")).persist()
    groups = [tuple(r) for r in known.select("groupid", "topic").dropna().distinct().collect()]
    for group, topic in groups:
        ledger.commit(known.where((known.groupid == group) & (known.topic == topic)), group, topic)
    source = os.path.join(odd, "service_log.parquet")

    def run(name):
        out = jobs.resumable_count_job(
            spark, source, ledger, "message-count", "service-logs", os.path.join(work, name), os.path.join(work, name + "-ck")
        )
        return {r.partition: (r.consumed, r.committed_offset) for r in jobs.consumption_report(
            spark, source, ledger, "message-count", "service-logs", out).collect()}

    first = run("first")
    assert sum(c for c, _ in first.values()) > 0
    second = run("second")
    assert all(c == 0 for c, _ in second.values())
    assert {p: o for p, (_, o) in second.items()} == {p: o for p, (_, o) in first.items()}
    assert len(groups) > 1
    for group, topic in groups:
        if (group, topic) != ("message-count", "service-logs"):
            original = known.where((known.groupid == group) & (known.topic == topic))
            assert sorted(map(str, ledger.read(group, topic).collect())) == sorted(map(str, original.collect()))


def test_window_counts_of_stream_equal_bounded(spark, odd, work):
    lines = jobs.stream_table(spark, os.path.join(odd, "word_lines.parquet"), jobs.WORD_LINE_SCHEMA)
    out = jobs.window_word_count_job(
        spark, lines, os.path.join(work, "w"), os.path.join(work, "w-ck"), length_seconds=15, slide_seconds=10
    )
    streamed = {(r.window_start, r.word): r.total for r in jobs.merged_window_words(out).collect()}
    bounded = {(r.window_start, r.word): r.total for r in text_q.sliding_window_count(spark, odd).collect()}
    assert streamed == bounded
    total_words = wd.words_only(spark.read.parquet(os.path.join(odd, "word_lines.parquet"))).count()
    assert total_words <= sum(streamed.values()) <= 2 * total_words
