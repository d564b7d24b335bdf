"""No message is lost or counted twice: folder tables, old files, split minutes, rejects, start positions."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglens.operators import offsets as off
from loglens.operators.clicks import parsed_messages
from loglens.plans import clicks, logs, streams, tables
from loglens.sources import messages
from loglens.streaming import jobs
from tests.compare import assert_same

UTC = dt.timezone.utc


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="delivery-")


def write_logs(path, rows, age=0):
    """Made-up service-log messages as ``(offset, minute, level)``."""
    values = [f"h1\tsvc\t2026-03-01 00:0{m}:00,000\t{level}\tmessage".encode() for _, m, level in rows]
    pq.write_table(
        pa.table(
            {
                "topic": ["service-logs"] * len(rows),
                "partition": pa.array([0] * len(rows), pa.int32()),
                "offset": pa.array([r[0] for r in rows], pa.int64()),
                "timestamp": pa.array([dt.datetime(2026, 3, 1, 0, r[1], tzinfo=UTC) for r in rows], pa.timestamp("us", tz="UTC")),
                "key": pa.array([None] * len(rows), pa.binary()),
                "value": pa.array(values, pa.binary()),
            }
        ),
        path,
    )
    os.utime(path, (1_760_000_000 - age, 1_760_000_000 - age))


def test_topic_stream_reads_tables_that_are_folders(spark, sf0001, work):
    for name in ("access_log", "access_log_b", "service_log"):
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        os.makedirs(os.path.join(work, f"{name}.parquet"))
        for i in range(2):
            half = table.slice(i * (table.num_rows // 2), table.num_rows // 2 + i)
            pq.write_table(half, os.path.join(work, f"{name}.parquet", f"part-{i}.parquet"))
    rows = lambda folder: sorted(tuple(r)[:3] for r in streams.topic_stream(spark, folder).collect())
    assert rows(work) == rows(sf0001) != []


def test_a_minute_in_two_files_one_of_them_old_gives_one_line(spark, work):
    src, out, checkpoint = (os.path.join(work, n) for n in ("src", "out", "ck"))
    os.makedirs(src)
    run = lambda: jobs.service_log_metrics_job(spark, jobs.stream_messages(spark, src), out, checkpoint)
    write_logs(os.path.join(src, "a.parquet"), [(1, 0, "ERROR"), (2, 0, "ERROR"), (3, 1, "WARN")])
    run()
    write_logs(os.path.join(src, "b.parquet"), [(2, 0, "ERROR"), (4, 0, "ERROR")], age=40 * 86_400)
    counts = run()
    expected = [("ERROR", 3), ("WARN", 1)]
    assert sorted((r.log_type, r.num) for r in jobs.merged_level_counts(counts).collect()) == expected
    lines = sorted(r.value for r in spark.read.text(os.path.join(out, "lines")).select("value").collect())
    assert lines == [f"logtype_count,host_service_logtype=h1_svc_{level} count={n}" for level, n in expected]


def test_a_backlog_writes_its_lines_once_also_after_a_stop(spark, work, monkeypatch):
    src, out, checkpoint = (os.path.join(work, n) for n in ("src", "out", "ck"))
    os.makedirs(src)
    for i in range(3):
        write_logs(os.path.join(src, f"{i}.parquet"), [(i, 0, "ERROR")], age=10 - i)
    run = lambda: jobs.service_log_metrics_job(spark, jobs.stream_messages(spark, src, max_files_per_trigger=1), out, checkpoint)
    calls, write = [], jobs.write_metric_lines

    def stopped(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "write_metric_lines", stopped)
    with pytest.raises(RuntimeError):
        run()
    monkeypatch.setattr(jobs, "write_metric_lines", lambda *args: (calls.append(args[1]), write(*args)))
    for _ in range(2):
        run()
    assert calls == [["2026-03-01"]]
    lines = [r.value for r in spark.read.text(os.path.join(out, "lines")).select("value").collect()]
    assert lines == ["logtype_count,host_service_logtype=h1_svc_ERROR count=3"]


@pytest.mark.parametrize("query,table", [(clicks.click_parse, "access_log"), (clicks.click_parse_alt, "access_log_b"), (logs.log_parse, "service_log")])
def test_accepted_and_rejected_messages_are_all_messages(spark, odd, work, query, table):
    path = os.path.join(work, "parsed")
    accepted = query(spark, odd, path).count()
    rejects = spark.read.parquet(os.path.join(path, "outcome=rejected"))
    keys = ["topic", "partition", "offset"]
    assert rejects.where("reject_reason IS NULL").count() == 0 < rejects.count() == rejects.select(keys).distinct().count()
    total = spark.read.parquet(os.path.join(odd, f"{table}.parquet")).select(keys).distinct().count()
    assert accepted + rejects.count() == total


@pytest.mark.parametrize("query", [tables.delimited_scan, tables.delimited_scan_typed])
def test_accepted_and_rejected_lines_are_all_lines(spark, odd, work, query):
    path = os.path.join(work, "parsed")
    accepted = query(spark, odd, path).count()
    assert accepted + spark.read.parquet(os.path.join(path, "outcome=rejected")).count() == spark.read.parquet(os.path.join(odd, "employee_file.parquet")).count()


def test_start_positions_list_every_partition(spark):
    messages = spark.createDataFrame([("t", 2), ("t", 10), ("t", 10), ('q"', 0)], "topic STRING, partition INT")
    ledger = spark.createDataFrame(
        [("t", "g", 2, 7), ("t", "g", 2, 9), ("t", "g", 3, 1), ('q"', "h", 5, 4), ("gone", "g", 0, 1)],
        "topic STRING, groupid STRING, partition INT, offset BIGINT",
    )
    found = {(r.groupid, r.topic): r.starting_offsets for r in off.start_positions(messages, ledger).collect()}
    assert found == {("g", "t"): '{"t":{"2":9,"10":-2}}', ("h", 'q"'): '{"q\\"":{"0":-2}}'}
    positions = off.group_positions(ledger, "g", "t")
    assert json.loads(jobs.starting_offsets_json(positions, "t", range(4))) == {"t": {"0": -2, "1": -2, "2": 9, "3": 1}}


def test_keyed_state_keeps_intervals_apart_when_clocks_go_back(spark, work):
    times = [dt.datetime(2026, 11, 1, h, 30, tzinfo=UTC) for h in (5, 6)]  # both are 1:30 in New York
    pq.write_table(
        pa.table({"line_id": [1, 2], "source": ["s", "s"], "arrival_ts": pa.array(times, pa.timestamp("us", tz="UTC")), "value": ["a", "a a"]}),
        os.path.join(work, "lines.parquet"),
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lines = jobs.stream_table(spark, os.path.join(work, "lines.parquet"), jobs.WORD_LINE_SCHEMA)
        out = jobs.keyed_state_update_job(spark, lines, os.path.join(work, "out"), os.path.join(work, "ck"))
        rows = jobs.latest_states(out).selectExpr("unix_seconds(batch_start) AS at", "total").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, rows)) == [(int(times[0].timestamp()), 1), (int(times[1].timestamp()), 3)]


def write_lines(path, rows, age=0):
    """Text lines as ``(second, value)``."""
    times = [dt.datetime(2026, 3, 2, 8, 0, second, tzinfo=UTC) for second, _ in rows]
    columns = {"line_id": range(len(rows)), "source": ["s"] * len(rows), "arrival_ts": pa.array(times, pa.timestamp("us", tz="UTC"))}
    pq.write_table(pa.table(columns | {"value": [value for _, value in rows]}), path)
    os.utime(path, (1_760_000_000 - age, 1_760_000_000 - age))


def test_keyed_state_passes_over_lines_without_words(spark, work):
    write_lines(os.path.join(work, "a.parquet"), [(0, " "), (5, "  ")], age=1)
    write_lines(os.path.join(work, "b.parquet"), [(10, "a a")])
    lines = jobs.stream_table(spark, work, jobs.WORD_LINE_SCHEMA, max_files_per_trigger=1)
    out = jobs.keyed_state_update_job(spark, lines, os.path.join(work, "_out"), os.path.join(work, "_ck"))
    assert [(r.batch_start.second, r.word, r.total) for r in jobs.latest_states(out).collect()] == [(10, "a", 2)]


def test_keyed_state_stores_many_intervals_at_a_time_and_folds_late_ones_in(spark, work):
    backlog = [(second, "a") for second in range(0, 50, 5)]
    files = [backlog, [(45, "a"), (50, "a")], [(20, "a a"), (55, "a")], [(0, "a")], [(3, "b")], [(1, "b")], [(9, "b"), (2, "b")]]
    for i, rows in enumerate(files):
        write_lines(os.path.join(work, f"{i}.parquet"), rows, age=len(files) - i)
    lines = jobs.stream_table(spark, work, jobs.WORD_LINE_SCHEMA, max_files_per_trigger=1)
    checkpoint = os.path.join(work, "_ck")
    out = jobs.keyed_state_update_job(spark, lines, os.path.join(work, "_out"), checkpoint)
    emitted = lambda batch: sorted((r.word, r.batch_start.second, r.total) for r in out.read_batch(batch).collect())
    assert emitted(0) == [("a", s, s // 5 + 1) for s, _ in backlog]
    assert emitted(1) == [("a", 45, 11), ("a", 50, 12)]
    assert emitted(2) == [("a", s, s // 5 + 3) for s in range(20, 45, 5)] + [("a", 45, 13), ("a", 50, 14), ("a", 55, 15)]
    assert emitted(3)[0] == ("a", 0, 2) and emitted(3)[-1] == ("a", 55, 16) and len(emitted(3)) == 12
    assert [emitted(b) for b in (4, 5, 6)] == [[("b", 0, 1)], [("b", 0, 2)], [("b", 0, 3), ("b", 5, 4)]]
    runs = spark.read.format("statestore").option("stateVarName", "runs").load(checkpoint)
    assert runs.where("key.word = 'a'").count() == 4


def test_keyed_state_counts_are_whole_when_tasks_pass_on_parts(spark, sf0001, work, monkeypatch):
    monkeypatch.setattr(jobs, "WORDS_HELD", 40)
    monkeypatch.setattr(jobs, "INTERVALS_PER_RUN", 3)
    rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    try:
        assert_same(streams.keyed_state_update(spark, sf0001), streams.KEYED_STATE_UPDATE_SQL, sf0001)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def test_a_longer_log_is_compared_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(messages, "ROWS_PER_TASK", 50)
    line = b"10.0.0.1\t2024-01-01 00:00:00\tGET /class/7.html HTTP/1.1\t200\t-"  # made up for this test
    for n in (100, 1000):
        log = spark.range(n).selectExpr("'access' topic", "0 partition", "id div 2 offset").withColumn("value", F.lit(line))
        rows = parsed_messages(log)
        assert rows.count() == n // 2
        assert rows.rdd.getNumPartitions() == 1 + n // 50
