"""Streaming jobs run over the tables in a data folder.

Each function takes ``(spark, data_dir)``, streams the tables it needs from
``data_dir`` until everything available is processed, and returns what the
job stored, read back. Checkpoints and outputs go to a fresh folder under the
shared checkpoint folder. The ``*_SQL`` constants state the results in
DuckDB SQL where they can be stated.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.counters import CounterStore
from loglens.operators.offsets import group_positions, intake_cap
from loglens.plans import clicks as click_sql
from loglens.plans import duck
from loglens.plans import logs as log_sql
from loglens.plans import text as text_sql
from loglens.session import fresh_dir, path_exists, table_path
from loglens.sources.ledger import LEDGER_SCHEMA, LedgerStore
from loglens.sources.messages import read_messages, stream_messages, stream_slices, write_offset_slices
from loglens.streaming import jobs
from loglens.streaming.handled import HandledOffsets
from loglens.streaming.recovery import ClickRecovery
from loglens.streaming.runner import BatchOutputs

MESSAGE_TOPICS = "web-access,service-logs"
SERVICE_TOPIC = "service-logs"
COUNT_GROUP = "message-count"
FILES_PER_BATCH = 1000  # a first run takes its backlog in batches of at most so many files


def _work(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_dir(spark, name)
    return posixpath.join(root, "out"), posixpath.join(root, "checkpoint")


def _counted_clicks(spark: SparkSession, data_dir: str) -> tuple[CounterStore, HandledOffsets, str]:
    out, checkpoint = _work(spark, "click-counters")
    store = CounterStore(spark, posixpath.join(out, "counters"))
    jobs.click_counter_job(
        spark,
        stream_messages(spark, table_path(data_dir, "access_log"), max_files_per_trigger=FILES_PER_BATCH),
        store,
        checkpoint,
        posixpath.join(out, "quarantine"),
        layout="A",
        run_id="access-log",
    )
    return store, HandledOffsets(spark, checkpoint), out


def course_click_counter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the layout-A access log into course and search counters; read the totals."""
    return _counted_clicks(spark, data_dir)[0].totals()


def handled_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unbroken offset ranges that the click job has handled; gaps between them are lost messages."""
    messages = (F.col("last_offset") - F.col("first_offset") + 1).alias("messages")
    return _counted_clicks(spark, data_dir)[1].ranges().select("*", messages)


def click_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter totals that grow once clicks with an unusual way of writing the time are counted, too."""
    store, _, out = _counted_clicks(spark, data_dir)
    rejects = BatchOutputs(spark, posixpath.join(out, "quarantine"), jobs.REJECT_SCHEMA)
    recovery = ClickRecovery(store, rejects, posixpath.join(out, "recovered"))
    return recovery.run(read_messages(spark, table_path(data_dir, "access_log")))


def course_click_counter_b_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the layout-B access log into course counters; read the totals."""
    out, checkpoint = _work(spark, "click-counters-b")
    store = CounterStore(spark, posixpath.join(out, "counters"))
    jobs.click_counter_job(
        spark,
        stream_messages(spark, table_path(data_dir, "access_log_b"), max_files_per_trigger=FILES_PER_BATCH),
        store,
        checkpoint,
        posixpath.join(out, "quarantine"),
        layout="B",
        run_id="access-log-b",
        with_search=False,
    )
    return store.totals().where(F.col("counter") == "course").select(
        F.col("row_key").alias("day_course"), "click_count"
    )


def _service_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_messages(spark, table_path(data_dir, "service_log"), max_files_per_trigger=FILES_PER_BATCH)


def _slices(spark: SparkSession, data_dir: str, table: str) -> str:
    """The log ``table``, stored so that a stream takes a minute's worth of each partition at a time."""
    path = fresh_dir(spark, f"{table}-slices")
    write_offset_slices(read_messages(spark, table_path(data_dir, table)), path, intake_cap())
    return path


def capped_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each micro-batch takes from every partition of the access log: at most 7,200 offsets."""
    out, checkpoint = _work(spark, "capped-stream")
    return jobs.intake_job(spark, _slices(spark, data_dir, "access_log"), out, checkpoint).read().drop("batch_id")


def service_log_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream service logs into per-minute ERROR and WARN metric lines."""
    out, checkpoint = _work(spark, "service-metrics")
    counts = jobs.service_log_metrics_job(spark, stream_slices(spark, _slices(spark, data_dir, "service_log")), out, checkpoint)
    return jobs.merged_level_counts(counts)


def metric_line_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric lines that a run over the service log exported, read back as text."""
    out, checkpoint = _work(spark, "metric-export")
    jobs.service_log_metrics_job(spark, stream_slices(spark, _slices(spark, data_dir, "service_log")), out, checkpoint)
    lines = posixpath.join(out, "lines")
    if not path_exists(spark, lines):
        return spark.createDataFrame([], "line STRING")
    return spark.read.text(lines).select(F.col("value").alias("line"))


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    streams = [stream_messages(spark, table_path(data_dir, name)) for name in log_sql.MESSAGE_TABLES]
    return reduce(DataFrame.unionByName, streams)


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the web-access and service-logs topics, delivered once each."""
    out, checkpoint = _work(spark, "topic-stream")
    stored = jobs.topic_delivery_job(spark, _message_stream(spark, data_dir), MESSAGE_TOPICS, out, checkpoint)
    return stored.read().drop("batch_id")


def topic_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of service-logs message values per five-second arrival interval."""
    out, checkpoint = _work(spark, "topic-words")
    source = stream_messages(spark, table_path(data_dir, "service_log"))
    stored = jobs.message_word_count_job(spark, source, SERVICE_TOPIC, out, checkpoint)
    return jobs.merged_batch_words(stored)


def event_body_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of trimmed event bodies per five-second arrival interval."""
    out, checkpoint = _work(spark, "body-words")
    source = stream_messages(spark, table_path(data_dir, "service_log"))
    stored = jobs.message_word_count_job(spark, source, SERVICE_TOPIC, out, checkpoint, trim_bodies=True)
    return jobs.merged_batch_words(stored)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.stream_table(spark, table_path(data_dir, "word_lines"), jobs.WORD_LINE_SCHEMA)


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per five-second arrival interval, with no carry-over."""
    out, checkpoint = _work(spark, "batch-words")
    return jobs.merged_batch_words(jobs.line_word_count_job(spark, _lines(spark, data_dir), out, checkpoint))


def batch_sql_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per five-second interval, each micro-batch counted with SQL over a view."""
    out, checkpoint = _work(spark, "batch-sql-words")
    stored = jobs.line_word_count_job(spark, _lines(spark, data_dir), out, checkpoint, use_sql=True)
    return jobs.merged_batch_words(stored)


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last full snapshot of running word totals."""
    out, checkpoint = _work(spark, "running-words")
    return jobs.running_word_count_job(spark, _lines(spark, data_dir), out, checkpoint).read_latest()


def keyed_state_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per five-second interval, the running total of every word occurring in it."""
    out, checkpoint = _work(spark, "keyed-state")
    return jobs.latest_states(jobs.keyed_state_update_job(spark, _lines(spark, data_dir), out, checkpoint))


def gapped_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the last 20 seconds, every 30 seconds."""
    out, checkpoint = _work(spark, "gapped-windows")
    stored = jobs.window_word_count_job(
        spark, _lines(spark, data_dir), out, checkpoint, length_seconds=20, slide_seconds=30
    )
    return jobs.merged_window_words(stored)


def blocklist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit lines kept after dropping blocklisted names, from a visit stream."""
    out, checkpoint = _work(spark, "blocklist")
    visits = jobs.stream_table(spark, table_path(data_dir, "visit_log"), jobs.VISIT_SCHEMA)
    blocklist = spark.read.parquet(table_path(data_dir, "blocklist"))
    return jobs.blocklist_filter_job(spark, visits, blocklist, out, checkpoint).read().drop("batch_id")


def resumable_message_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count service-log messages for the message-count group, resuming from and committing to the ledger."""
    out, checkpoint = _work(spark, "resumable-count")
    ledger = LedgerStore(spark, posixpath.join(out, "ledger"))
    known = spark.read.schema(LEDGER_SCHEMA).parquet(table_path(data_dir, "offset_ledger"))
    ledger.commit(group_positions(known, COUNT_GROUP, SERVICE_TOPIC), COUNT_GROUP, SERVICE_TOPIC)
    source = table_path(data_dir, "service_log")
    stored = jobs.resumable_count_job(
        spark, _service_stream(spark, data_dir), ledger, COUNT_GROUP, SERVICE_TOPIC, posixpath.join(out, "counts"), checkpoint
    )
    return jobs.consumption_report(spark, source, ledger, COUNT_GROUP, SERVICE_TOPIC, stored)


# --- The same results in DuckDB SQL -------------------------------------------------

COURSE_CLICK_COUNTER_JOB_SQL = f"""SELECT 'course' AS counter, day_course AS row_key, click_count
FROM ({click_sql.COURSE_CLICKS_DAILY_SQL})
UNION ALL
SELECT 'search' AS counter, day_search_course AS row_key, click_count
FROM ({click_sql.COURSE_SEARCH_CLICKS_DAILY_SQL})"""

_REPAIRED_CLICKS = f"""SELECT time[:8] AS day, CAST(course_id AS VARCHAR) AS course, {click_sql.referer_host_sql()} AS host
FROM ({click_sql.flagged_sql('access_log', 'A', duck.repaired_time)}) ANTI JOIN ({click_sql.CLICK_PARSE_SQL}) USING (topic, partition, "offset")
WHERE ok AND course_id <> 0"""

CLICK_RECOVERY_JOB_SQL = f"""SELECT counter, row_key, CAST(coalesce(c.click_count, 0) AS BIGINT) AS counted, recovered,
       CAST(coalesce(c.click_count, 0) + recovered AS BIGINT) AS click_count
FROM (SELECT counter, row_key, CAST(count(*) AS BIGINT) AS recovered
      FROM (SELECT 'course' AS counter, day || '_' || course AS row_key FROM ({_REPAIRED_CLICKS})
            UNION ALL SELECT 'search', day || '_' || host || '_' || course FROM ({_REPAIRED_CLICKS}) WHERE host <> '')
      GROUP BY 1, 2)
LEFT JOIN ({COURSE_CLICK_COUNTER_JOB_SQL}) c USING (counter, row_key)"""

HANDLED_OFFSET_RANGES_SQL = """SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(count(*) AS BIGINT) AS messages
FROM (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") AS run
      FROM (SELECT DISTINCT topic, partition, "offset" FROM access_log))
GROUP BY topic, partition, run"""

CAPPED_STREAM_SQL = """SELECT partition, batch_index, CAST(count(*) AS BIGINT) AS messages,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM (SELECT partition, "offset",
             CAST(floor(("offset" - min("offset") OVER (PARTITION BY partition)) / 7200) AS BIGINT) AS batch_index
      FROM (SELECT DISTINCT partition, "offset" FROM access_log))
GROUP BY partition, batch_index"""

COURSE_CLICK_COUNTER_B_JOB_SQL = f"""SELECT substr(time, 1, 8) || '_' || CAST(course_id AS VARCHAR) AS day_course,
       CAST(count(*) AS BIGINT) AS click_count
FROM ({click_sql.CLICK_PARSE_ALT_SQL}) WHERE course_id <> 0 GROUP BY 1"""

SERVICE_LOG_METRICS_JOB_SQL = f"""SELECT *, 'logtype_count,host_service_logtype='
       || regexp_replace(host_name || '_' || service_name || '_' || log_type, '([, =])', '\\\\\\1', 'g')
       || ' count=' || CAST(num AS VARCHAR) AS line
FROM ({log_sql.LOG_LEVEL_COUNTS_SQL})"""

METRIC_LINE_EXPORT_SQL = f"""SELECT replace(replace(line, chr(10), '\\n'), chr(13), '\\r') AS line
FROM ({SERVICE_LOG_METRICS_JOB_SQL})"""

TOPIC_STREAM_SQL = f"""SELECT DISTINCT topic, partition, "offset", timestamp, {duck.utf8('value')} AS value
FROM (SELECT * FROM access_log UNION ALL SELECT * FROM access_log_b UNION ALL SELECT * FROM service_log)
WHERE topic IN ('web-access', 'service-logs')"""

_SERVICE_WORDS = """SELECT time_bucket(INTERVAL 5 SECOND, timezone('UTC', timestamp)) AS batch_start,
       unnest({split}) AS word
FROM (SELECT DISTINCT topic, partition, "offset", timestamp, {text} AS line
      FROM service_log WHERE topic = 'service-logs') WHERE line IS NOT NULL"""

TOPIC_WORD_COUNT_JOB_SQL = f"""SELECT batch_start, word, CAST(count(*) AS BIGINT) AS total
FROM ({_SERVICE_WORDS.format(split=duck.split('line', ' '), text=duck.utf8('value'))}) GROUP BY 1, 2"""

EVENT_BODY_WORD_COUNT_JOB_SQL = f"""SELECT batch_start, word, CAST(count(*) AS BIGINT) AS total
FROM ({_SERVICE_WORDS.format(split=duck.split('line', ' '), text=duck.trim_controls(duck.utf8('value')))}) GROUP BY 1, 2"""

BATCH_WORD_COUNT_SQL = f"""SELECT time_bucket(INTERVAL 5 SECOND, timezone('UTC', arrival_ts)) AS batch_start, word,
       CAST(count(*) AS BIGINT) AS total
FROM ({text_sql._WORDS}) GROUP BY 1, 2"""

BATCH_SQL_WORD_COUNT_SQL = BATCH_WORD_COUNT_SQL

RUNNING_WORD_COUNT_SQL = text_sql.WORD_COUNT_SQL

KEYED_STATE_UPDATE_SQL = f"""SELECT batch_start, word,
       CAST(sum(n) OVER (PARTITION BY word ORDER BY batch_start) AS BIGINT) AS total
FROM (SELECT time_bucket(INTERVAL 5 SECOND, timezone('UTC', arrival_ts)) AS batch_start, word, count(*) AS n
      FROM ({text_sql._WORDS}) GROUP BY 1, 2)"""

GAPPED_WINDOW_COUNT_SQL = f"""SELECT make_timestamp(e - 20000000) AS window_start, make_timestamp(e) AS window_end,
       word, CAST(count(*) AS BIGINT) AS total
FROM (SELECT word, t, t - t % 30000000 + 30000000 AS e
      FROM (SELECT word, epoch_us(arrival_ts) AS t FROM ({text_sql._WORDS})))
WHERE t % 30000000 >= 10000000
GROUP BY 1, 2, 3"""

BLOCKLIST_FILTER_SQL = text_sql.BLOCKLIST_FILTER_SQL

RESUMABLE_MESSAGE_COUNT_JOB_SQL = f"""WITH pos AS (
  SELECT partition, max("offset") AS stored FROM offset_ledger
  WHERE groupid = '{COUNT_GROUP}' AND topic = '{SERVICE_TOPIC}' GROUP BY partition),
msgs AS (SELECT DISTINCT partition, "offset" FROM service_log WHERE topic = '{SERVICE_TOPIC}'),
consumed AS (
  SELECT m.partition, count(*) AS consumed, max(m."offset") + 1 AS end_offset
  FROM msgs m LEFT JOIN pos p USING (partition)
  WHERE p.stored IS NULL OR m."offset" >= p.stored GROUP BY m.partition),
parts AS (SELECT partition FROM msgs UNION SELECT partition FROM pos)
SELECT '{SERVICE_TOPIC}' AS topic, parts.partition, CAST(coalesce(c.consumed, 0) AS BIGINT) AS consumed,
       CASE WHEN p.stored IS NULL THEN c.end_offset ELSE greatest(p.stored, coalesce(c.end_offset, p.stored)) END
         AS committed_offset
FROM parts LEFT JOIN consumed c USING (partition) LEFT JOIN pos p USING (partition)"""
