"""Physical plans: pruned scans, pushed filters, broadcast joins, no Python in the hot path."""

from __future__ import annotations

import re

import pytest

from loglens.plans import clicks, logs, offsets, tables, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_click_counts_read_only_the_message_columns_they_use(spark, sf0001):
    plan = _plan(clicks.course_clicks_daily(spark, sf0001))
    schemas = _read_schemas(plan)
    assert schemas and all("key" not in s and "timestamp" not in s for s in schemas), schemas
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_pruned_employee_scan_reads_only_the_line_text(spark, sf0001):
    plan = _plan(tables.delimited_scan_pruned(spark, sf0001))
    assert _read_schemas(plan) == ["struct<value:string>"]


def test_points_query_prunes_partitions(spark, sf0001):
    plan = _plan(tables.points_query(spark, sf0001))
    assert re.search(r"PartitionFilters: \[[^\]]*measurement", plan)
    assert re.search(r"PartitionFilters: \[[^\]]*day", plan)


def test_ledger_scan_pushes_its_filters(spark, sf0001):
    plan = _plan(offsets.offset_ledger_scan(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(groupid,click-counter\)", plan)


def test_resuming_skips_offsets_before_the_lowest_position(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        plan = _plan(offsets.resume_from_offsets(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert re.search(r"PushedFilters: \[[^\n]*GreaterThanOrEqual\(offset,", plan)


def test_numbering_lines_moves_their_text_once(spark, sf0001):
    plan = text.text_scan(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Scan ExistingRDD" not in plan and "LogicalRDD" not in plan
    physical = _plan(text.text_scan(spark, sf0001))
    assert physical.count("hashpartitioning(_span") == 2  # one for the lines, one for the counts


@pytest.mark.parametrize(
    "query",
    [text.blocked_visit_counts, offsets.resume_from_offsets],
    ids=["blocklist", "resume"],
)
def test_small_sides_are_broadcast(spark, sf0001, query):
    assert "BroadcastHashJoin" in _plan(query(spark, sf0001)) or "BroadcastExchange" in _plan(query(spark, sf0001))


@pytest.mark.parametrize(
    "query",
    [clicks.click_parse, clicks.search_host_ranking, logs.log_level_counts, text.word_count, tables.cell_upsert],
)
def test_no_python_evaluation(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "InPandas" not in plan
