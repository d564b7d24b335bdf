"""Click-log queries against DuckDB statements of the same results, on clean and odd data."""

from __future__ import annotations

import pytest

from loglens.plans import clicks as q
from tests.compare import assert_same

CASES = [
    (q.click_parse, q.CLICK_PARSE_SQL),
    (q.click_parse_alt, q.CLICK_PARSE_ALT_SQL),
    (q.referer_host, q.REFERER_HOST_SQL),
    (q.course_clicks_daily, q.COURSE_CLICKS_DAILY_SQL),
    (q.course_search_clicks_daily, q.COURSE_SEARCH_CLICKS_DAILY_SQL),
    (q.daily_top_courses, q.DAILY_TOP_COURSES_SQL),
    (q.search_host_ranking, q.SEARCH_HOST_RANKING_SQL),
    (q.click_reject_report, q.CLICK_REJECT_REPORT_SQL),
    (q.late_click_counts, q.LATE_CLICK_COUNTS_SQL),
    (q.time_normalize, q.TIME_NORMALIZE_SQL),
    (q.click_quarantine, q.CLICK_QUARANTINE_SQL),
    (q.client_click_ranking, q.CLIENT_CLICK_RANKING_SQL),
    (q.search_keyword_job, q.SEARCH_KEYWORD_JOB_SQL),
    (q.visit_sessions_job, q.VISIT_SESSIONS_JOB_SQL),
    (q.course_visitors_job, q.COURSE_VISITORS_JOB_SQL),
    (q.related_courses_job, q.RELATED_COURSES_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_duckdb_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(query(spark, data_dir), sql, data_dir) > 0
