"""Consumer-position jobs: ledger scan, resume, commit and lag.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the
``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import utf8_text
from loglens.operators import offsets as off
from loglens.plans import duck
from loglens.plans.logs import MESSAGE_TABLES
from loglens.session import fresh_dir, table_path
from loglens.sources.ledger import LEDGER_SCHEMA, LedgerStore
from loglens.sources.messages import distinct_messages, read_messages

CLICK_GROUP = "click-counter"
ACCESS_TOPIC = "web-access"


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(table_path(data_dir, "offset_ledger"))


def offset_ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click-counter group's stored position per partition of the web-access topic."""
    return off.group_positions(_ledger(spark, data_dir), CLICK_GROUP, ACCESS_TOPIC).select(
        "topic", "partition", "offset"
    )


def group_start_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The start positions with which each consumer group subscribes to its topics again."""
    messages = read_messages(spark, *[table_path(data_dir, name) for name in MESSAGE_TABLES])
    return off.start_positions(messages, _ledger(spark, data_dir))


def _unread(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = read_messages(spark, table_path(data_dir, "access_log")).where(
        F.col("topic") == ACCESS_TOPIC
    )
    positions = off.group_positions(_ledger(spark, data_dir), CLICK_GROUP, ACCESS_TOPIC)
    return off.unread_messages(msgs, positions)


def resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access messages the click-counter group has not yet processed."""
    unread = _unread(spark, data_dir)
    return distinct_messages(
        unread.select("topic", "partition", "offset", utf8_text(F.col("value")).alias("value"))
    ).select("partition", "offset", "value")


def offset_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the click-counter group's positions after consuming every unread message.

    The group's rows are copied into a versioned store, replaced there in one
    commit, and read back.
    """
    store = LedgerStore(spark, posixpath.join(fresh_dir(spark, "offset-commit"), "ledger"))
    store.commit(offset_ledger_scan(spark, data_dir), CLICK_GROUP, ACCESS_TOPIC)
    positions = store.read(CLICK_GROUP, ACCESS_TOPIC)
    consumed = _unread(spark, data_dir).select("topic", "partition", "offset")
    store.commit(off.committed_positions(positions, consumed, CLICK_GROUP), CLICK_GROUP, ACCESS_TOPIC)
    return store.read(CLICK_GROUP, ACCESS_TOPIC)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each ledger group lags behind the end of each topic partition."""
    msgs = read_messages(spark, *[table_path(data_dir, t) for t in MESSAGE_TABLES])
    return off.consumer_lag(msgs, _ledger(spark, data_dir))


# --- The same results in DuckDB SQL -------------------------------------------------

OFFSET_LEDGER_SCAN_SQL = f"""SELECT topic, partition, max("offset") AS "offset" FROM offset_ledger
WHERE groupid = '{CLICK_GROUP}' AND topic = '{ACCESS_TOPIC}' GROUP BY topic, partition"""

_UNREAD = f"""SELECT DISTINCT m.topic, m.partition, m."offset", m.value FROM access_log m
LEFT JOIN ({OFFSET_LEDGER_SCAN_SQL}) l ON m.topic = l.topic AND m.partition = l.partition
WHERE m.topic = '{ACCESS_TOPIC}' AND (l."offset" IS NULL OR m."offset" >= l."offset")"""

RESUME_FROM_OFFSETS_SQL = f"""SELECT partition, "offset", {duck.utf8('value')} AS value FROM ({_UNREAD})"""

OFFSET_COMMIT_SQL = f"""SELECT '{ACCESS_TOPIC}' AS topic, '{CLICK_GROUP}' AS groupid, partition,
       greatest(stored, consumed_end) AS "offset"
FROM (SELECT partition, max("offset") AS stored FROM offset_ledger
      WHERE groupid = '{CLICK_GROUP}' AND topic = '{ACCESS_TOPIC}' GROUP BY partition) s
FULL OUTER JOIN (SELECT partition, max("offset") + 1 AS consumed_end FROM ({_UNREAD}) GROUP BY partition) c
USING (partition)"""

CONSUMER_LAG_SQL = """WITH log AS (
  SELECT topic, partition, min("offset") AS first_offset, max("offset") + 1 AS end_offset
  FROM (SELECT topic, partition, "offset" FROM access_log
        UNION ALL SELECT topic, partition, "offset" FROM access_log_b
        UNION ALL SELECT topic, partition, "offset" FROM service_log)
  GROUP BY topic, partition),
pos AS (SELECT groupid, topic, partition, max("offset") AS committed FROM offset_ledger GROUP BY ALL)
SELECT g.groupid, log.topic, log.partition, pos.committed, log.end_offset,
       CASE WHEN pos.committed IS NULL THEN log.end_offset - log.first_offset
            ELSE log.end_offset - pos.committed END AS lag
FROM (SELECT DISTINCT groupid, topic FROM offset_ledger) g
JOIN log ON g.topic = log.topic
LEFT JOIN pos ON pos.groupid = g.groupid AND pos.topic = log.topic AND pos.partition = log.partition"""
