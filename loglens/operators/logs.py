"""Service-log monitoring: parse lines, count ERROR and WARN, export metric lines.

A service-log line is ``host, service, timestamp, level, message`` separated by
tabs. Fields are taken exactly as written: levels are matched case-sensitively
without trimming, and only the search for silent services reads the line's own time. Batches are
intervals of the message's arrival time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.rows import parsed_once
from loglens.functions.text import piece, split_dropping_trailing, trim_controls, utf8_text
from loglens.functions.time import bucket_start, epoch_millis
from loglens.operators.ranking import top_k
from loglens.sources.messages import MESSAGE_KEY, distinct_messages

LOG_COLUMNS = ["host_name", "service_name", "line_timestamp", "log_type", "log_info"]
ALERT_LEVELS = ("ERROR", "WARN")
METRIC_NAME = "logtype_count"
METRIC_TAG = "host_service_logtype"


def parse_service_logs(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Split service-log messages into the five log fields plus ``reject_reason``.

    Pieces after the fifth are ignored, so a stack trace keeps only the text
    before its first tab. A null value or fewer than five pieces is rejected.
    ``keep`` names the message columns carried along (key and arrival
    ``timestamp`` by default); only they and ``value`` are read.
    """
    keep = list(keep or [*MESSAGE_KEY, "timestamp"])
    pieces = split_dropping_trailing(utf8_text(F.col("value")), "\t")
    staged = messages.select(*keep, pieces.alias("_p"))
    reason = F.when(F.col("_p").isNull(), F.lit("null value")).when(
        F.size("_p") < 5, F.lit("fewer than five fields")
    )
    return parsed_once(
        staged.select(
            *keep,
            *[piece(F.col("_p"), i).alias(name) for i, name in enumerate(LOG_COLUMNS)],
            reason.alias("reject_reason"),
        )
    )


# What level counts need; the message text with its stack traces stays out of their shuffle.
COUNTED_COLUMNS = ["host_name", "service_name", "log_type"]


def log_rows(messages: DataFrame, with_timestamp: bool = True, columns: list[str] | None = None) -> DataFrame:
    """One parsed row per distinct accepted service-log message, with ``columns`` or all."""
    keep = [*MESSAGE_KEY, "timestamp"] if with_timestamp else list(MESSAGE_KEY)
    parsed = parse_service_logs(messages, keep).where(F.col("reject_reason").isNull())
    return distinct_messages(parsed.select(*keep, *(columns or LOG_COLUMNS)))


def alert_rows(logs: DataFrame, levels: tuple[str, ...] = ALERT_LEVELS) -> DataFrame:
    """Lines whose level is exactly one of ``levels``.

    One ``isin`` scan replaces a union of one filter per level.
    """
    return logs.where(F.col("log_type").isin(list(levels)))


def level_counts(logs: DataFrame, batch_seconds: int = 60) -> DataFrame:
    """Messages per arrival batch, host, service and level: ``batch_start, ..., num``."""
    return logs.groupBy(
        bucket_start(F.col("timestamp"), batch_seconds).alias("batch_start"),
        "host_name",
        "service_name",
        "log_type",
    ).agg(F.count(F.lit(1)).alias("num"))


def error_patterns(messages: DataFrame) -> DataFrame:
    """ERROR and WARN messages grouped by their first line with every number as ``#``.

    Returns ``service_name, log_type, pattern`` with the number of messages and of
    hosts and the first and last arrival. Hosts are counted after one row per host
    is left, so a pattern seen everywhere reaches no task with all its messages.
    """
    alerts = alert_rows(parse_service_logs(messages).where(F.col("reject_reason").isNull()))
    first_line = F.regexp_extract("log_info", r"\A([^\n\r]*)", 1)
    pattern = F.regexp_replace(first_line, "[0-9]+", "#").alias("pattern")
    group = ["service_name", "log_type", "pattern"]
    rows = distinct_messages(alerts.select(*MESSAGE_KEY, "timestamp", "host_name", "service_name", "log_type", pattern))
    per_host = rows.groupBy(*group, "host_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    return per_host.groupBy(*group).agg(
        F.sum("n").alias("messages"),
        F.count(F.lit(1)).alias("hosts"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def escape_tag(value: Column) -> Column:
    """Escape commas, spaces and ``=`` in a metric tag value with a backslash."""
    return F.regexp_replace(value, r"([, =])", r"\\$1")


def metric_line(counts: DataFrame) -> Column:
    """``logtype_count,host_service_logtype=<host>_<service>_<level> count=<num>``."""
    tag = F.concat_ws("_", "host_name", "service_name", "log_type")
    return F.concat(
        F.lit(f"{METRIC_NAME},{METRIC_TAG}="),
        escape_tag(tag),
        F.lit(" count="),
        F.col("num").cast("string"),
    )


def with_metric_lines(counts: DataFrame) -> DataFrame:
    """Add the exported metric ``line`` to level counts."""
    return counts.withColumn("line", metric_line(counts))


def batch_preview(counts: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` level-count rows of each batch by ``num`` desc, then names ascending."""
    ranked = top_k(
        counts,
        ["batch_start"],
        [F.desc("num"), F.asc("host_name"), F.asc("service_name"), F.asc("log_type")],
        n,
        name="position",
        tie_break=["host_name", "service_name", "log_type"],
    )
    return ranked.select(
        "batch_start",
        F.col("position").cast("int").alias("position"),
        "host_name",
        "service_name",
        "log_type",
        "num",
    )


def decoded_bodies(messages: DataFrame) -> DataFrame:
    """Message bodies as clean text lines: UTF-8, ends trimmed of controls."""
    return distinct_messages(
        messages.select(*MESSAGE_KEY, trim_controls(utf8_text(F.col("value"))).alias("line"))
    )


def log_millis(text: Column) -> Column:
    """Milliseconds since the epoch of a log time ``yyyy-MM-dd HH:mm:ss,SSS`` in UTC; NULL if it is written otherwise."""
    whole = text.rlike(r"^.{19},[0-9]{3}\z")
    return F.when(whole, epoch_millis(F.substring(text, 1, 19)) + F.substring(text, 21, 3).try_cast("int"))


def silences(messages: DataFrame, longer_than_ms: int = 3_600_000) -> DataFrame:
    """Stretches of more than ``longer_than_ms`` in which a service on a host logged nothing.

    Lines count at their own time, whenever they arrive. The last stretch is open: it has no
    ``silent_until`` and is measured up to the latest line of all. No silence fits into a
    period as long as the limit, so each service's lines shrink to the first and last of
    every period before they are put in order.
    """
    lines = parse_service_logs(messages, MESSAGE_KEY).where("reject_reason IS NULL")
    timed = lines.select("host_name", "service_name", log_millis(F.col("line_timestamp")).alias("ms")).where("ms IS NOT NULL")
    period = F.floor(F.col("ms") / longer_than_ms).alias("period")
    periods = timed.groupBy("host_name", "service_name", period).agg(F.min("ms").alias("first"), F.max("ms").alias("last"))
    following = F.lead("first").over(Window.partitionBy("host_name", "service_name").orderBy("period"))
    quiet = periods.select("host_name", "service_name", "last", following.alias("next"), periods.agg(F.max("last")).scalar().alias("end"))
    length = F.coalesce("next", "end") - F.col("last")
    return quiet.where(length > longer_than_ms).select(
        "host_name",
        "service_name",
        F.timestamp_millis("last").alias("silent_from"),
        F.timestamp_millis("next").alias("silent_until"),
        length.alias("silent_ms"),
    )
