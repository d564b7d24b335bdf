"""Streaming jobs, run over the tables until all input is processed, against DuckDB SQL."""

from __future__ import annotations

import pytest

from loglens.plans import streams as sq
from tests.compare import assert_same

CASES = [
    (sq.course_click_counter_job, sq.COURSE_CLICK_COUNTER_JOB_SQL),
    (sq.course_click_counter_b_job, sq.COURSE_CLICK_COUNTER_B_JOB_SQL),
    (sq.handled_offset_ranges, sq.HANDLED_OFFSET_RANGES_SQL),
    (sq.click_recovery_job, sq.CLICK_RECOVERY_JOB_SQL),
    (sq.capped_stream, sq.CAPPED_STREAM_SQL),
    (sq.service_log_metrics_job, sq.SERVICE_LOG_METRICS_JOB_SQL),
    (sq.metric_line_export, sq.METRIC_LINE_EXPORT_SQL),
    (sq.topic_stream, sq.TOPIC_STREAM_SQL),
    (sq.topic_word_count_job, sq.TOPIC_WORD_COUNT_JOB_SQL),
    (sq.event_body_word_count_job, sq.EVENT_BODY_WORD_COUNT_JOB_SQL),
    (sq.batch_word_count, sq.BATCH_WORD_COUNT_SQL),
    (sq.batch_sql_word_count, sq.BATCH_SQL_WORD_COUNT_SQL),
    (sq.running_word_count, sq.RUNNING_WORD_COUNT_SQL),
    (sq.keyed_state_update, sq.KEYED_STATE_UPDATE_SQL),
    (sq.gapped_window_count, sq.GAPPED_WINDOW_COUNT_SQL),
    (sq.blocklist_filter, sq.BLOCKLIST_FILTER_SQL),
    (sq.resumable_message_count_job, sq.RESUMABLE_MESSAGE_COUNT_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_duckdb_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), sql, data_dir)
