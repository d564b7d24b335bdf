"""Related courses and the impact of service errors, worked out by hand or plainly counted."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from loglens.operators.impact import error_impact
from loglens.operators.related import related_courses, shared_viewers


@pytest.mark.parametrize("wide", [2, 5, 100])
def test_shared_viewers_are_counted_alike_however_clients_are_packed(spark, wide):
    rng = random.Random(4)
    views = {(f"c{i}", course) for i in range(150) for course in rng.sample(range(1, 12), rng.choice([1, 2, 3, 11]))}
    expected = {}
    for a, b in combinations(range(1, 12), 2):
        viewers = [{ip for ip, course in views if course == c} for c in (a, b)]
        expected[a, b] = len(viewers[0] & viewers[1])
    found = shared_viewers(spark.createDataFrame(list(views), "ip STRING, course_id INT"), wide)
    assert {(r.a, r.b): r.shared for r in found.collect()} == expected


def test_related_courses_are_ranked_by_similarity_then_id(spark):
    views = [("a", 1), ("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2), ("c", 2), ("d", 9)]
    found = related_courses(spark.createDataFrame(views, "ip STRING, course_id INT"), k=1)
    assert {tuple(r) for r in found.collect()} == {(1, 2, 1, 2, 2 / 3), (2, 1, 1, 2, 2 / 3), (3, 1, 1, 1, 1 / 2)}
    assert related_courses(spark.createDataFrame([], "ip STRING, course_id INT")).count() == 0


def test_requests_follow_an_error_for_sixty_seconds(spark):
    logs = [
        ("web", "2026-03-01 09:59:30,999", "ERROR"), ("web", "2026-03-01 09:59:40,000", "ERROR"), ("web", "2026-03-01 10:00:10,000", "ERROR"),
        ("web", "2026-03-01 12:00:00", "ERROR"), ("web", "2026-03-01 12:00:00,000", "WARN"), ("db", "2026-03-01 23:59:59,000", "ERROR"),
        ("quiet", "2026-02-30 10:00:00,000", "ERROR"),
    ]
    at = lambda text: dt.datetime.fromisoformat(f"2026-03-01 {text}").strftime("%Y%m%d%H%M%S")
    clicks = [(at(t), status) for t, status in [
        ("09:59:29", 500), ("09:59:30", 500), ("10:00:10", 599), ("10:00:39", 200), ("10:01:10", 503), ("10:01:11", 503), ("12:00:01", 600),
    ]] + [("20260302000059", 404), ("20260302000100", 500)]
    frames = [spark.createDataFrame(clicks, "time STRING, status_code INT"), spark.createDataFrame(logs, "service_name STRING, line_timestamp STRING, log_type STRING")]
    assert {tuple(r) for r in error_impact(*frames).collect()} == {("web", 3, 1, 3, 2), ("db", 0, 1, 6, 2)}
    assert {tuple(r) for r in error_impact(frames[0].limit(0), frames[1]).collect()} == {("web", 0, 0, 0, 0), ("db", 0, 0, 0, 0)}
