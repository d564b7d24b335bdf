"""Results worked out by hand for cells, offsets, points and joined ids."""

from __future__ import annotations

import datetime as dt

from loglens.operators import cells, offsets, words


def _rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_the_last_write_of_a_cell_wins(spark):
    puts = spark.createDataFrame(
        [(1, "t", "r", "f", "q", "old", 5), (2, "t", "r", "f", "q", "tie", 9), (3, "t", "r", "f", "q", None, 9),
         (4, "t", "r", "f", "q", "late but older", 8), (5, "t", "r", "f", "p", "other", 1)],
        "put_id BIGINT, table_name STRING, rowkey STRING, cf STRING, qualifier STRING, value STRING, version BIGINT",
    )
    assert _rows(cells.latest_cells(puts)) == {("t", "r", "f", "q", None, 9), ("t", "r", "f", "p", "other", 1)}


def _log(spark):
    rows = [("t", 0, 10), ("t", 0, 11), ("t", 0, 11), ("t", 0, 14), ("t", 1, 3)]
    return spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT")


def test_lag_counts_from_the_position_or_the_earliest_message(spark):
    ledger = spark.createDataFrame(
        [("t", "g", 0, 11), ("t", "g", 0, 12), ("elsewhere", "h", 0, 1)], "topic STRING, groupid STRING, partition INT, offset BIGINT"
    )
    assert _rows(offsets.consumer_lag(_log(spark), ledger)) == {("g", "t", 0, 12, 15, 3), ("g", "t", 1, None, 4, 1)}


def test_redelivered_copies(spark):
    assert _rows(offsets.redelivery_counts(_log(spark))) == {("t", 0, 4, 3, 1), ("t", 1, 1, 1, 0)}


def test_a_commit_never_moves_a_position_back(spark):
    stored = spark.createDataFrame([("t", 0, 99), ("t", 2, 7)], "topic STRING, partition INT, offset BIGINT")
    found = offsets.committed_positions(stored, _log(spark), "g")
    assert _rows(found) == {("t", "g", 0, 99), ("t", "g", 1, 4), ("t", "g", 2, 7)}


def test_ids_are_joined_in_order_across_ranges(spark):
    lines = spark.createDataFrame([("s", 70_000), ("s", 9), ("s", 10), ("u", 1)], "source STRING, line_id BIGINT")
    assert _rows(words.joined_ids(lines)) == {("s", "9-10-70000-", 3), ("u", "1-", 1)}
