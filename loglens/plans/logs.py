"""Service-log and message-log jobs over the tables in a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the
``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.time import bucket_start
from loglens.operators import clicks
from loglens.operators import logs as ops
from loglens.operators import offsets as off
from loglens.operators.impact import error_impact
from loglens.plans import duck
from loglens.plans.clicks import CLICK_PARSE_SQL
from loglens.session import accepted_rows, table_path
from loglens.sources.messages import MESSAGE_KEY, distinct_messages, read_messages

MESSAGE_TABLES = ("access_log", "access_log_b", "service_log")


def _service(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "service_log"))


def _all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, *[table_path(data_dir, t) for t in MESSAGE_TABLES])


def log_parse(spark: SparkSession, data_dir: str, parsed: str | None = None) -> DataFrame:
    """Service-log messages split into host, service, timestamp, level and message.

    All messages are split and stored once, in the folder ``parsed`` if one is given;
    its part ``outcome=rejected`` holds those with fewer fields and the reason.
    """
    messages = _service(spark, data_dir)
    return accepted_rows(distinct_messages(ops.parse_service_logs(messages, MESSAGE_KEY), messages.count()), parsed)


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERROR and WARN lines per one-minute arrival batch, host, service and level."""
    return ops.level_counts(ops.alert_rows(ops.log_rows(_service(spark, data_dir), columns=ops.COUNTED_COLUMNS)), 60)


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten level-count rows of each one-minute batch, in a fixed order."""
    return ops.batch_preview(log_level_counts(spark, data_dir), 10)


def error_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors and warnings that differ only in their numbers, with how many hosts report them and since when."""
    return ops.error_patterns(_service(spark, data_dir))


def service_silence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of more than an hour in which a service on a host logged nothing."""
    return ops.silences(_service(spark, data_dir))


def error_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often page requests fail within a minute of each service's errors, and how often otherwise."""
    requests = clicks.click_rows(read_messages(spark, table_path(data_dir, "access_log")))
    errors = ops.parse_service_logs(_service(spark, data_dir), MESSAGE_KEY).where("reject_reason IS NULL")
    return error_impact(requests, errors)


def event_body_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary message bodies as clean text lines."""
    return ops.decoded_bodies(_service(spark, data_dir))


def redelivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered copies per topic partition over all message tables."""
    return off.redelivery_counts(_all_messages(spark, data_dir))


def batch_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct access messages per five-second arrival batch."""
    msgs = read_messages(spark, table_path(data_dir, "access_log"))
    return off.record_counts(msgs, bucket_start(F.col("timestamp"), 5))


# --- The same results in DuckDB SQL -------------------------------------------------

_LOG_PARSED = f"""SELECT topic, partition, "offset", timestamp, pc[1] AS host_name, pc[2] AS service_name,
       pc[3] AS line_timestamp, pc[4] AS log_type, pc[5] AS log_info
FROM (SELECT topic, partition, "offset", timestamp, {duck.split('text', chr(9))} AS pc
      FROM (SELECT DISTINCT topic, partition, "offset", timestamp, {duck.utf8('value')} AS text
            FROM service_log))
WHERE len(pc) >= 5"""

LOG_PARSE_SQL = f"""SELECT topic, partition, "offset", host_name, service_name, line_timestamp, log_type, log_info
FROM ({_LOG_PARSED})"""

LOG_LEVEL_COUNTS_SQL = f"""SELECT time_bucket(INTERVAL 60 SECOND, timezone('UTC', timestamp)) AS batch_start,
       host_name, service_name, log_type, CAST(count(*) AS BIGINT) AS num
FROM ({_LOG_PARSED}) WHERE log_type IN ('ERROR', 'WARN')
GROUP BY 1, 2, 3, 4"""

BATCH_PREVIEW_SQL = f"""SELECT batch_start, CAST(position AS INTEGER) AS position, host_name, service_name, log_type, num
FROM (SELECT *, row_number() OVER (PARTITION BY batch_start
                                   ORDER BY num DESC, host_name, service_name, log_type) AS position
      FROM ({LOG_LEVEL_COUNTS_SQL}))
WHERE position <= 10"""

ERROR_PATTERN_JOB_SQL = f"""SELECT service_name, log_type,
       regexp_replace(regexp_extract(log_info, '^[^\\n\\r]*'), '[0-9]+', '#', 'g') AS pattern,
       CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT host_name) AS BIGINT) AS hosts,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM ({_LOG_PARSED}) WHERE log_type IN ('ERROR', 'WARN')
GROUP BY 1, 2, 3"""

EVENT_BODY_DECODE_SQL = f"""SELECT DISTINCT topic, partition, "offset", {duck.trim_controls(duck.utf8('value'))} AS line
FROM service_log"""

REDELIVERY_COUNTS_SQL = """SELECT topic, partition, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT "offset") AS BIGINT) AS messages,
       CAST(count(*) - count(DISTINCT "offset") AS BIGINT) AS redelivered
FROM (SELECT topic, partition, "offset" FROM access_log
      UNION ALL SELECT topic, partition, "offset" FROM access_log_b
      UNION ALL SELECT topic, partition, "offset" FROM service_log)
GROUP BY topic, partition"""

BATCH_RECORD_COUNT_SQL = """SELECT time_bucket(INTERVAL 5 SECOND, timezone('UTC', timestamp)) AS batch_start,
       CAST(count(*) AS BIGINT) AS records
FROM (SELECT DISTINCT topic, partition, "offset", timestamp FROM access_log)
GROUP BY 1"""

SERVICE_SILENCE_JOB_SQL = f"""WITH timed AS (
  SELECT host_name, service_name,
         epoch_ms(try_strptime(line_timestamp[:19], '%Y-%m-%d %H:%M:%S')) + TRY_CAST(line_timestamp[21:] AS BIGINT) AS ms
  FROM ({LOG_PARSE_SQL})
  WHERE regexp_full_match(line_timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}},[0-9]{{3}}')),
following AS (
  SELECT *, lead(ms) OVER (PARTITION BY host_name, service_name ORDER BY ms) AS next, max(ms) OVER () AS latest
  FROM timed WHERE ms IS NOT NULL)
SELECT host_name, service_name, timezone('UTC', make_timestamp(ms * 1000)) AS silent_from,
       timezone('UTC', make_timestamp(next * 1000)) AS silent_until, coalesce(next, latest) - ms AS silent_ms
FROM following WHERE coalesce(next, latest) - ms > 3600000"""

ERROR_IMPACT_JOB_SQL = f"""WITH errors AS (
  SELECT DISTINCT service_name, try_strptime(line_timestamp[:19], '%Y-%m-%d %H:%M:%S') AS failed_at
  FROM ({LOG_PARSE_SQL})
  WHERE log_type = 'ERROR'
    AND regexp_full_match(line_timestamp, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}},[0-9]{{3}}')),
requests AS (SELECT strptime(time, '%Y%m%d%H%M%S') AS t, status_code BETWEEN 500 AND 599 AS failed FROM ({CLICK_PARSE_SQL})),
asked AS (SELECT * FROM (SELECT DISTINCT service_name FROM errors WHERE failed_at IS NOT NULL), requests),
met AS (SELECT a.service_name, failed, coalesce(t - failed_at <= INTERVAL 60 SECOND, false) AS after
        FROM asked a ASOF LEFT JOIN (SELECT * FROM errors WHERE failed_at IS NOT NULL) e ON a.service_name = e.service_name AND a.t >= e.failed_at)
SELECT service_name, CAST(count(*) FILTER (WHERE failed AND after) AS BIGINT) AS failed_after,
       CAST(count(*) FILTER (WHERE NOT failed AND after) AS BIGINT) AS ok_after,
       CAST(count(*) FILTER (WHERE failed AND NOT after) AS BIGINT) AS failed_else,
       CAST(count(*) FILTER (WHERE NOT failed AND NOT after) AS BIGINT) AS ok_else
FROM met GROUP BY service_name"""
