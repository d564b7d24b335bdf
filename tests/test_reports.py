"""Search terms, visits, error patterns, counter repair and daily point summaries, worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from loglens.operators import clicks, logs

UTC = dt.timezone.utc
MESSAGES = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"


def _messages(spark, lines):
    """Made-up log lines as messages, the first of them delivered twice."""
    at = lambda i: dt.datetime(2026, 3, 1, 0, 0, i, tzinfo=UTC)
    rows = [("t", 0, i, at(i), None, bytearray(line.encode())) for i, line in enumerate(lines)]
    return spark.createDataFrame([rows[0], *rows], MESSAGES)


def _click(ip, time, course, referer):
    return f'{ip}\t2026-03-01 {time}\t"GET /class/{course}.html HTTP/1.1"\t200\t{referer}'


def test_search_terms_are_decoded_and_ranked(spark):
    found = "http://find.example/s?"
    lines = [_click("a", "00:00:00", course, found + query) for course, query in [
        (7, "x=1&wd=big+data"), (7, "wd=%62ig%20data#q=no"), (5, "q=+big data+"), (5, "q=100%&wd=never"),
        (5, "q=%E4%BD%A0%FF"), (5, "q"), (5, "query="), (5, "Q=case"), (9, "q=a=b?c"),
    ]] + [_click("a", "00:00:00", 5, "http://find.example/s")]
    assert {tuple(r) for r in clicks.search_keywords(_messages(spark, lines)).collect()} == {
        ("big data", 7, 2, 1), ("big data", 5, 1, 2), ("100%", 5, 1, 1), ("你�", 5, 1, 1), ("a=b?c", 9, 1, 1)
    }


def test_visits_end_after_thirty_quiet_minutes(spark):
    lines = [
        _click("a", "10:50:00", 3, "http://one.example/x"), _click("a", "11:20:00", 4, "-"), _click("a", "11:20:00", 3, "-"),
        _click("a", "11:50:01", 0, "-"), _click("a", "11:50:01", 3, "http://two.example/x"),
        _click("b", "23:59:59", 0, "http://one.example/x"), _click("a", "12:10:00", 8, "-"), _click("a", "10:45:00", 3, "-"),
    ]
    at = lambda text: dt.datetime.fromisoformat(f"2026-03-01 {text}")
    assert {tuple(r) for r in clicks.visits(_messages(spark, lines)).collect()} == {
        ("a", at("10:45:00"), at("11:20:00"), 4, 2, None),
        ("a", at("11:50:01"), at("12:10:00"), 3, 2, None),
        ("b", at("23:59:59"), at("23:59:59"), 1, 0, "one.example"),
    }


def test_errors_that_differ_in_numbers_are_one_pattern(spark):
    lines = [f"{host}\tweb\tnow\t{level}\t{text}" for host, level, text in [
        ("h1", "ERROR", "took 12 ms\n at line 3"), ("h2", "ERROR", "took 7 ms\r\n"), ("h2", "ERROR", "took 007 ms"),
        ("h1", "WARN", "took 1 ms"), ("h1", "INFO", "took 1 ms"), ("h1", "ERROR", "\nat 5"),
    ]]
    found = logs.error_patterns(_messages(spark, lines)).select("service_name", "log_type", "pattern", "messages", "hosts")
    assert {tuple(r) for r in found.collect()} == {
        ("web", "ERROR", "took # ms", 3, 2), ("web", "WARN", "took # ms", 1, 1), ("web", "ERROR", "", 1, 1)
    }
