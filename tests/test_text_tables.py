"""Text, delimited, counter, cell and point queries against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from loglens.plans import tables as tq
from loglens.plans import text as xq
from tests.compare import assert_same

CASES = [
    (xq.tokenize, xq.TOKENIZE_SQL),
    (xq.word_count, xq.WORD_COUNT_SQL),
    (xq.word_count_grouped, xq.WORD_COUNT_GROUPED_SQL),
    (xq.word_count_sorted, xq.WORD_COUNT_SORTED_SQL),
    (xq.text_scan, xq.TEXT_SCAN_SQL),
    (xq.string_concat_agg, xq.STRING_CONCAT_AGG_SQL),
    (xq.sliding_window_count, xq.SLIDING_WINDOW_COUNT_SQL),
    (xq.blocked_visit_counts, xq.BLOCKED_VISIT_COUNTS_SQL),
    (tq.delimited_scan, tq.DELIMITED_SCAN_SQL),
    (tq.delimited_scan_typed, tq.DELIMITED_SCAN_TYPED_SQL),
    (tq.delimited_scan_pruned, tq.DELIMITED_SCAN_PRUNED_SQL),
    (tq.delimited_scan_filtered, tq.DELIMITED_SCAN_FILTERED_SQL),
    (tq.employee_sql_job, tq.EMPLOYEE_SQL_JOB_SQL),
    (tq.pipe_text_write, tq.PIPE_TEXT_WRITE_SQL),
    (tq.counter_increment, tq.COUNTER_INCREMENT_SQL),
    (tq.counter_rollup, tq.COUNTER_ROLLUP_SQL),
    (tq.counter_lookup, tq.COUNTER_LOOKUP_SQL),
    (tq.cell_upsert, tq.CELL_UPSERT_SQL),
    (tq.observed_sum, tq.OBSERVED_SUM_SQL),
    (tq.points_write, tq.POINTS_WRITE_SQL),
    (tq.points_retention, tq.POINTS_RETENTION_SQL),
    (tq.points_delete, tq.POINTS_DELETE_SQL),
    (tq.points_query, tq.POINTS_QUERY_SQL),
    (tq.points_downsample_job, tq.POINTS_DOWNSAMPLE_JOB_SQL),
    (tq.counter_compaction_roundtrip, tq.COUNTER_COMPACTION_ROUNDTRIP_SQL),
    (tq.counter_repair_job, tq.COUNTER_REPAIR_JOB_SQL),
    (tq.counter_migration_job, tq.COUNTER_MIGRATION_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_duckdb_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), sql, data_dir)
