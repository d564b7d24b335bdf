"""Click-log jobs over the message tables in a data folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns the result as a DataFrame. The ``*_SQL`` constants
state the same results in DuckDB SQL over views named like the tables; the
tests compare the two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import clicks as ops
from loglens.operators import related
from loglens.plans import duck
from loglens.session import accepted_rows, table_path
from loglens.sources.messages import distinct_messages, read_messages


def _access(spark: SparkSession, data_dir: str, name: str = "access_log") -> DataFrame:
    return read_messages(spark, table_path(data_dir, name))


def click_parse(spark: SparkSession, data_dir: str, parsed: str | None = None) -> DataFrame:
    """Typed click rows of the layout-A access log, one per accepted message.

    All messages are parsed and stored once, in the folder ``parsed`` if one is given;
    its part ``outcome=rejected`` holds the rejected ones with their reason.
    """
    return accepted_rows(ops.parsed_messages(_access(spark, data_dir), "A"), parsed)


def click_parse_alt(spark: SparkSession, data_dir: str, parsed: str | None = None) -> DataFrame:
    """Typed click rows of the layout-B access log, stored as in :func:`click_parse`."""
    return accepted_rows(ops.parsed_messages(_access(spark, data_dir, "access_log_b"), "B"), parsed)


def click_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected layout-A access messages, one row each, with the reason it was rejected."""
    parsed = ops.parse_clicks(_access(spark, data_dir), "A")
    return distinct_messages(ops.rejected_clicks(parsed))


def referer_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referring host of each course click of the layout-A access log."""
    hosts = ops.referer_hosts(ops.accepted_course_clicks(_access(spark, data_dir), "A"))
    return distinct_messages(hosts.select("topic", "partition", "offset", "host", "course_id", "time"))


def course_clicks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per day and course over the layout-A access log."""
    return ops.daily_course_counts(_access(spark, data_dir), "A")


def course_search_clicks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referred course clicks per day, referring host and course."""
    return ops.daily_search_counts(_access(spark, data_dir))


def daily_top_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most clicked courses of each day."""
    return ops.daily_top_courses(_access(spark, data_dir), 10)


def search_host_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referring hosts ranked by the course clicks they send."""
    return ops.search_host_ranking(_access(spark, data_dir))


def client_click_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client IPs ranked by the course clicks they send (crawler spotting)."""
    return ops.client_ranking(_access(spark, data_dir))


def search_keyword_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which search terms bring learners to which courses."""
    return ops.search_keywords(_access(spark, data_dir))


def visit_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's page requests as visits, which end after 30 quiet minutes."""
    return ops.visits(_access(spark, data_dir))


def course_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different visitors of each course per day and over the last seven days."""
    return ops.course_visitors(_access(spark, data_dir))


def related_courses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten courses whose viewers overlap most with each course's, to suggest on its page."""
    return related.related_courses(ops.accepted_course_clicks(_access(spark, data_dir)))


def click_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, rejected and course-click messages per topic partition, both layouts."""
    a = ops.parse_clicks(_access(spark, data_dir), "A")
    b = ops.parse_clicks(_access(spark, data_dir, "access_log_b"), "B")
    return ops.reject_report(a.unionByName(b))


def late_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course clicks per click day and arrival day."""
    return ops.late_click_counts(_access(spark, data_dir))


def time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log time text as epoch milliseconds and compact form."""
    return ops.normalized_times(_access(spark, data_dir))


# --- The same results in DuckDB SQL -------------------------------------------------


def _parsed_sql(table: str, layout: str, read_time: Callable[[str], str]) -> str:
    """Every distinct message of ``table`` with its click fields and an ``ok`` flag."""
    prefix, seg, ref, status = ("/class", 3, 5, 4) if layout == "A" else ("class/", 2, 4, 5)
    url_seg = f"{duck.split('url', '/')}[{seg}]"
    course = duck.int_text(f"regexp_extract({url_seg}, '^([+-]?[0-9]+)\\.[^.]*$', 1)", padded=False)
    return f"""
    SELECT topic, partition, "offset", pc[1] AS ip,
           strftime({read_time('pc[2]')}, '%Y%m%d%H%M%S') AS time,
           CASE WHEN starts_with(url, '{prefix}') THEN {course} ELSE 0 END AS course_id,
           {duck.int_text(f'pc[{status}]')} AS status_code,
           pc[{ref}] AS referer, url, coalesce(len(pc), 0) AS n_pieces, pc IS NULL AS null_value
    FROM (
      SELECT *, {duck.split('pc[3]', ' ')}[2] AS url
      FROM (SELECT topic, partition, "offset", {duck.split('text', chr(9))} AS pc
            FROM (SELECT DISTINCT topic, partition, "offset", {duck.utf8('value')} AS text FROM {table}))
    )"""


def flagged_sql(table: str, layout: str, read_time: Callable[[str], str] = duck.strict_time) -> str:
    """Every distinct message with its click fields, and whether it is accepted."""
    return f"""
    SELECT *, (n_pieces >= 5 AND time IS NOT NULL AND url IS NOT NULL
               AND course_id IS NOT NULL AND status_code IS NOT NULL) AS ok
    FROM ({_parsed_sql(table, layout, read_time)})"""


def _clicks_sql(table: str = "access_log", layout: str = "A") -> str:
    return f"""SELECT topic, partition, "offset", ip, time, course_id, status_code, referer
    FROM ({flagged_sql(table, layout)}) WHERE ok"""


def referer_host_sql() -> str:
    """The referring host in ``referer``; NULL or empty if there is none."""
    parts = duck.split("replace(referer, '//', '/')", "/")
    return f"CASE WHEN len({parts}) > 2 THEN {parts}[2] END"


def _hosts_sql() -> str:
    return f"""SELECT topic, partition, "offset", course_id, time,
           {referer_host_sql()} AS host
    FROM ({_clicks_sql()}) WHERE course_id <> 0"""


CLICK_PARSE_SQL = _clicks_sql("access_log", "A")
CLICK_PARSE_ALT_SQL = _clicks_sql("access_log_b", "B")

REFERER_HOST_SQL = f"""SELECT topic, partition, "offset", host, course_id, time
FROM ({_hosts_sql()}) WHERE host IS NOT NULL AND host <> ''"""

COURSE_CLICKS_DAILY_SQL = f"""SELECT substr(time, 1, 8) || '_' || CAST(course_id AS VARCHAR) AS day_course,
       CAST(count(*) AS BIGINT) AS click_count
FROM ({CLICK_PARSE_SQL}) WHERE course_id <> 0 GROUP BY 1"""

COURSE_SEARCH_CLICKS_DAILY_SQL = f"""SELECT substr(time, 1, 8) || '_' || host || '_' || CAST(course_id AS VARCHAR)
         AS day_search_course,
       CAST(count(*) AS BIGINT) AS click_count
FROM ({REFERER_HOST_SQL}) GROUP BY 1"""

DAILY_TOP_COURSES_SQL = f"""SELECT day, CAST(rank AS INTEGER) AS rank, course_id, click_count FROM (
  SELECT day, course_id, click_count,
         row_number() OVER (PARTITION BY day ORDER BY click_count DESC, course_id) AS rank
  FROM (SELECT substr(time, 1, 8) AS day, course_id, CAST(count(*) AS BIGINT) AS click_count
        FROM ({CLICK_PARSE_SQL}) WHERE course_id <> 0 GROUP BY 1, 2))
WHERE rank <= 10"""

SEARCH_HOST_RANKING_SQL = f"""SELECT host, click_count, course_count,
       CAST(row_number() OVER (ORDER BY click_count DESC, host) AS INTEGER) AS rank
FROM (SELECT host, CAST(count(*) AS BIGINT) AS click_count,
             CAST(count(DISTINCT course_id) AS BIGINT) AS course_count
      FROM ({REFERER_HOST_SQL}) GROUP BY host)"""

CLICK_REJECT_REPORT_SQL = f"""SELECT topic, partition, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE ok AND course_id <> 0) AS BIGINT) AS course_clicks
FROM (SELECT * FROM ({flagged_sql('access_log', 'A')})
      UNION ALL SELECT * FROM ({flagged_sql('access_log_b', 'B')}))
GROUP BY topic, partition"""

LATE_CLICK_COUNTS_SQL = f"""SELECT click_day, arrival_day,
       CAST(date_diff('day', strptime(click_day, '%Y%m%d')::DATE, strptime(arrival_day, '%Y%m%d')::DATE) AS INTEGER)
         AS days_late,
       CAST(count(*) AS BIGINT) AS clicks
FROM (SELECT c.time, substr(c.time, 1, 8) AS click_day,
             strftime(timezone('UTC', m.timestamp), '%Y%m%d') AS arrival_day
      FROM ({CLICK_PARSE_SQL}) c
      JOIN (SELECT DISTINCT topic, partition, "offset", timestamp FROM access_log) m
        USING (topic, partition, "offset")
      WHERE c.course_id <> 0)
GROUP BY click_day, arrival_day"""

TIME_NORMALIZE_SQL = f"""SELECT topic, partition, "offset", pc[2] AS raw,
       epoch_ms({duck.strict_time('pc[2]')}) AS epoch_ms,
       strftime({duck.strict_time('pc[2]')}, '%Y%m%d%H%M%S') AS compact
FROM (SELECT topic, partition, "offset", {duck.split('text', chr(9))} AS pc
      FROM (SELECT DISTINCT topic, partition, "offset", {duck.utf8('value')} AS text FROM access_log))
WHERE len(pc) >= 2"""

CLICK_QUARANTINE_SQL = f"""SELECT topic, partition, "offset",
       CASE WHEN null_value THEN 'null value'
            WHEN n_pieces < 5 THEN 'fewer than five fields'
            WHEN time IS NULL THEN 'invalid time'
            WHEN url IS NULL THEN 'missing url'
            WHEN course_id IS NULL THEN 'invalid course id'
            ELSE 'invalid status' END AS reject_reason
FROM ({flagged_sql('access_log', 'A')}) WHERE NOT ok"""

CLIENT_CLICK_RANKING_SQL = f"""SELECT ip, click_count, course_count, day_count,
       CAST(row_number() OVER (ORDER BY click_count DESC, ip) AS INTEGER) AS rank
FROM (SELECT ip, CAST(count(*) AS BIGINT) AS click_count,
             CAST(count(DISTINCT course_id) AS BIGINT) AS course_count,
             CAST(count(DISTINCT substr(time, 1, 8)) AS BIGINT) AS day_count
      FROM ({CLICK_PARSE_SQL}) WHERE course_id <> 0 GROUP BY ip)"""

_PIECES = "regexp_extract_all(replace(keyword_text, '+', ' '), '%[0-9A-Fa-f]{2}|[^%]+|%')"
_BYTES = f"unhex(array_to_string([CASE WHEN p LIKE '\\%__' ESCAPE '\\' THEN substr(p, 2) ELSE hex(p) END FOR p IN {_PIECES}], ''))"

SEARCH_KEYWORD_JOB_SQL = f"""SELECT keyword, course_id, click_count,
       CAST(row_number() OVER (PARTITION BY keyword ORDER BY click_count DESC, course_id) AS INTEGER) AS rank
FROM (SELECT trim(bytes_text, ' ') AS keyword, course_id, CAST(count(*) AS BIGINT) AS click_count
      FROM (SELECT course_id, {duck.utf8('bytes')} AS bytes_text
            FROM (SELECT course_id, {_BYTES} AS bytes
                  FROM (SELECT course_id, substr(piece, instr(piece, '=') + 1) AS keyword_text
                        FROM (SELECT course_id, [p FOR p IN string_split(split_part(substr(referer, instr(referer, '?') + 1), '#', 1), '&')
                                                 IF contains(p, '=') AND split_part(p, '=', 1) IN ('query', 'wd', 'q')][1] AS piece
                              FROM ({CLICK_PARSE_SQL}) JOIN ({REFERER_HOST_SQL}) USING (topic, partition, "offset", course_id)
                              WHERE contains(referer, '?'))
                        WHERE piece IS NOT NULL)))
      GROUP BY 1, 2)
WHERE keyword <> ''"""

_HOST_PARTS = duck.split("replace(referer, '//', '/')", "/")

VISIT_SESSIONS_JOB_SQL = f"""SELECT ip, min(t) AT TIME ZONE 'UTC' AS visit_start, max(t) AT TIME ZONE 'UTC' AS visit_end,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT course_id) FILTER (WHERE course_id <> 0) AS BIGINT) AS courses,
       first(host ORDER BY place) AS entry_host
FROM (SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY place) AS visit
      FROM (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY ip ORDER BY place) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
            FROM (SELECT ip, course_id, strptime(time, '%Y%m%d%H%M%S') AS t, row(time, topic, partition, "offset") AS place,
                         CASE WHEN len({_HOST_PARTS}) > 2 THEN nullif({_HOST_PARTS}[2], '') END AS host
                  FROM ({CLICK_PARSE_SQL}))))
GROUP BY ip, visit"""

COURSE_VISITORS_JOB_SQL = f"""WITH clicks AS (
  SELECT course_id, ip, CAST(strptime(substr(time, 1, 8), '%Y%m%d') AS DATE) AS day FROM ({CLICK_PARSE_SQL}) WHERE course_id <> 0),
days AS (
  SELECT DISTINCT course_id, day + later AS day
  FROM (SELECT course_id, day, CAST(unnest(range(7)) AS INTEGER) AS later FROM clicks)
  WHERE day + later <= (SELECT max(day) FROM clicks))
SELECT d.course_id, d.day, CAST(count(*) FILTER (WHERE c.day = d.day) AS BIGINT) AS clicks,
       CAST(count(DISTINCT c.ip) FILTER (WHERE c.day = d.day) AS BIGINT) AS visitors, CAST(count(DISTINCT c.ip) AS BIGINT) AS visitors_7d
FROM days d JOIN clicks c ON c.course_id = d.course_id AND c.day BETWEEN d.day - 6 AND d.day
GROUP BY 1, 2"""

RELATED_COURSES_JOB_SQL = f"""WITH views AS (SELECT DISTINCT ip, course_id FROM ({CLICK_PARSE_SQL}) WHERE course_id <> 0),
sizes AS (SELECT course_id, count(*) AS n FROM views GROUP BY 1),
pairs AS (SELECT a.course_id, b.course_id AS related_course_id, CAST(count(*) AS BIGINT) AS shared_viewers
          FROM views a JOIN views b ON a.ip = b.ip AND a.course_id <> b.course_id GROUP BY 1, 2),
scored AS (SELECT p.*, shared_viewers / (s.n + r.n - shared_viewers) AS similarity
           FROM pairs p JOIN sizes s USING (course_id) JOIN sizes r ON r.course_id = related_course_id)
SELECT course_id, related_course_id,
       CAST(row_number() OVER (PARTITION BY course_id ORDER BY similarity DESC, related_course_id) AS INTEGER) AS rank,
       shared_viewers, similarity
FROM scored QUALIFY rank <= 10"""
