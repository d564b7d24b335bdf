"""Service-log, message-log and offset queries against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from loglens.plans import logs as lq
from loglens.plans import offsets as oq
from tests.compare import assert_same

CASES = [
    (lq.log_parse, lq.LOG_PARSE_SQL),
    (lq.log_level_counts, lq.LOG_LEVEL_COUNTS_SQL),
    (lq.batch_preview, lq.BATCH_PREVIEW_SQL),
    (lq.error_pattern_job, lq.ERROR_PATTERN_JOB_SQL),
    (lq.service_silence_job, lq.SERVICE_SILENCE_JOB_SQL),
    (lq.error_impact_job, lq.ERROR_IMPACT_JOB_SQL),
    (lq.event_body_decode, lq.EVENT_BODY_DECODE_SQL),
    (lq.redelivery_counts, lq.REDELIVERY_COUNTS_SQL),
    (lq.batch_record_count, lq.BATCH_RECORD_COUNT_SQL),
    (oq.offset_ledger_scan, oq.OFFSET_LEDGER_SCAN_SQL),
    (oq.resume_from_offsets, oq.RESUME_FROM_OFFSETS_SQL),
    (oq.offset_commit, oq.OFFSET_COMMIT_SQL),
    (oq.consumer_lag, oq.CONSUMER_LAG_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_duckdb_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(query(spark, data_dir), sql, data_dir) > 0
