"""Clickstream cleaning and counters over access-log messages.

Two access-log layouts exist, both tab-separated:

* layout A: ``ip, time, "METHOD url PROTOCOL", status, referer``; course pages
  are ``/class/<id>.html`` and the id is slash-piece 2 of the url;
* layout B: ``ip, time, "METHOD url PROTOCOL", referer, status``; course pages
  are ``class/<id>.html`` and the id is slash-piece 1.

The course id is the text of that piece up to its last dot, read as a 32-bit
integer; urls that do not start with the course prefix give course 0. A line
whose parts are missing or invalid is not fatal: it is kept apart with a
reason (see :func:`rejected_clicks`) and counts nowhere.

Counters count messages, so redelivered copies of one message count once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.rows import parsed_once
from loglens.functions.text import parse_int, piece, split_dropping_trailing, utf8_text
from loglens.functions.time import compact_datetime, compact_seconds, strict_utc_timestamp, utc_day_text
from loglens.operators.ranking import row_number, top_k
from loglens.sources.messages import MESSAGE_KEY, distinct_messages

CLICK_COLUMNS = ["ip", "time", "course_id", "status_code", "referer"]

# Per layout: url prefix of a course page, slash-piece holding the id, and
# the tab-piece positions of the referer and the status.
LAYOUTS = {
    "A": {"prefix": "/class", "id_piece": 2, "referer": 4, "status": 3},
    "B": {"prefix": "class/", "id_piece": 1, "referer": 3, "status": 4},
}


INVALID_TIME = "invalid time"


def _course_id(url, layout: dict):
    segment = piece(split_dropping_trailing(url, "/"), layout["id_piece"])
    before_last_dot = F.regexp_extract(segment, r"^([+-]?[0-9]+)\.[^.]*\z", 1)
    parsed = parse_int(before_last_dot, "int", allow_padding=False)
    return F.when(url.startswith(layout["prefix"]), parsed).otherwise(F.lit(0))


def parse_clicks(
    messages: DataFrame, layout: str = "A", keep: list[str] | None = None, read_time: Callable[[Column], Column] = compact_datetime
) -> DataFrame:
    """Parse access-log messages into click fields plus a ``reject_reason``.

    Keeps the ``keep`` columns (the message key by default; add
    ``timestamp`` when arrival time is needed) and adds ``ip, time,
    course_id, status_code, referer, reject_reason``; ``reject_reason`` is
    NULL for an accepted line. Only the kept columns and ``value`` are read.
    ``read_time`` turns the text of a time into ``yyyyMMddHHmmss`` or NULL.
    Works on bounded and streaming frames.
    """
    spec = LAYOUTS[layout]
    text = utf8_text(F.col("value"))
    staged = messages.select(
        *(keep or MESSAGE_KEY),
        split_dropping_trailing(text, "\t").alias("_pieces"),
    )
    pieces = F.col("_pieces")
    raw_time = piece(pieces, 1)
    url = piece(split_dropping_trailing(piece(pieces, 2), " "), 1)
    parsed = staged.select(
        *[c for c in staged.columns if c != "_pieces"],
        pieces,
        piece(pieces, 0).alias("ip"),
        read_time(raw_time).alias("time"),
        url.alias("_url"),
        parse_int(piece(pieces, spec["status"]), "int").alias("status_code"),
        piece(pieces, spec["referer"]).alias("referer"),
    )
    course = _course_id(F.col("_url"), spec)
    parsed = parsed.withColumn("course_id", course)
    reason = (
        F.when(F.col("_pieces").isNull(), F.lit("null value"))
        .when(F.size("_pieces") < 5, F.lit("fewer than five fields"))
        .when(F.col("time").isNull(), F.lit(INVALID_TIME))
        .when(F.col("_url").isNull(), F.lit("missing url"))
        .when(F.col("course_id").isNull(), F.lit("invalid course id"))
        .when(F.col("status_code").isNull(), F.lit("invalid status"))
    )
    return parsed_once(parsed.withColumn("reject_reason", reason).drop("_pieces", "_url"))


def accepted_clicks(parsed: DataFrame) -> DataFrame:
    """Accepted lines of :func:`parse_clicks` with the click columns."""
    keep = [c for c in ("topic", "partition", "offset", "timestamp") if c in parsed.columns]
    return parsed.where(F.col("reject_reason").isNull()).select(*keep, *CLICK_COLUMNS)


def rejected_clicks(parsed: DataFrame) -> DataFrame:
    """Quarantined lines of :func:`parse_clicks`: message key and reason."""
    keep = [c for c in ("topic", "partition", "offset", "timestamp") if c in parsed.columns]
    return parsed.where(F.col("reject_reason").isNotNull()).select(*keep, "reject_reason")


def parsed_messages(messages: DataFrame, layout: str = "A") -> DataFrame:
    """One row per distinct message: its key, the click columns and ``reject_reason``."""
    rows = parse_clicks(messages, layout).select(*MESSAGE_KEY, *CLICK_COLUMNS, "reject_reason")
    return distinct_messages(rows, messages.count())


def click_rows(messages: DataFrame, layout: str = "A") -> DataFrame:
    """One typed click row per distinct accepted message."""
    clicks = accepted_clicks(parse_clicks(messages, layout))
    return distinct_messages(clicks.select(*MESSAGE_KEY, *CLICK_COLUMNS))


def accepted_course_clicks(messages: DataFrame, layout: str = "A") -> DataFrame:
    """Accepted course-page clicks, copies not yet removed.

    Counters project these to the message key and their own output columns
    and only then remove copies, so the de-duplicating shuffle carries a few
    narrow columns instead of whole click rows.
    """
    return course_clicks(accepted_clicks(parse_clicks(messages, layout)))


def course_clicks(clicks: DataFrame) -> DataFrame:
    """Course-page clicks only (course 0 is not a course); status is ignored."""
    return clicks.where(F.col("course_id") != 0)


def referer_host(referer: Column) -> Column:
    """The referring host of a referer, NULL when there is none.

    ``//`` becomes ``/`` (left to right, without overlap), the result is split
    on ``/`` and piece 1 is the host when there are more than two pieces; an
    empty piece is no host. Case, ports and any other text are kept.
    """
    parts = split_dropping_trailing(F.replace(referer, F.lit("//"), F.lit("/")), "/")
    host = F.when(F.size(parts) > 2, piece(parts, 1))
    return F.when(host != "", host)


def referer_hosts(clicks: DataFrame) -> DataFrame:
    """Clicks with their referring ``host``; clicks without a host give no row."""
    keep = [c for c in clicks.columns if c not in ("ip", "status_code", "referer")]
    return clicks.select(*keep, referer_host(F.col("referer")).alias("host")).where(F.col("host").isNotNull())


def day_course_key(time_col: str = "time", course_col: str = "course_id"):
    """``yyyyMMdd_<course>``: the click's own day and the course in decimal."""
    return F.concat_ws("_", F.substring(F.col(time_col), 1, 8), F.col(course_col).cast("string"))


def day_host_course_key(time_col: str = "time", host: Column | None = None):
    """``yyyyMMdd_<host>_<course>`` for referred clicks."""
    return F.concat_ws(
        "_",
        F.substring(F.col(time_col), 1, 8),
        F.col("host") if host is None else host,
        F.col("course_id").cast("string"),
    )


def counter_keys(parsed: DataFrame, with_search: bool = True) -> DataFrame:
    """Per parsed message: key, ``reject_reason`` and the counter keys it adds to.

    ``course_key`` is set for accepted course clicks and ``search_key`` for
    those that also have a referring host. The result is narrow enough to
    keep in memory while one micro-batch feeds several outputs.
    """
    counted = F.col("reject_reason").isNull() & (F.col("course_id") != 0)
    cols = [*MESSAGE_KEY, "reject_reason", F.when(counted, day_course_key()).alias("course_key")]
    if with_search:
        host = referer_host(F.col("referer"))
        cols.append(F.when(counted & host.isNotNull(), day_host_course_key(host=host)).alias("search_key"))
    return parsed.select(*cols)


def daily_course_counts(messages: DataFrame, layout: str = "A") -> DataFrame:
    """Clicks per day and course: ``day_course, click_count``.

    The day is the click's own day, however late the message arrived.
    """
    keyed = distinct_messages(
        accepted_course_clicks(messages, layout).select(*MESSAGE_KEY, day_course_key().alias("day_course"))
    )
    return keyed.groupBy("day_course").agg(F.count(F.lit(1)).alias("click_count"))


def daily_search_counts(messages: DataFrame) -> DataFrame:
    """Referred course clicks per day, host and course: ``day_search_course, click_count``."""
    hosts = referer_hosts(accepted_course_clicks(messages, "A"))
    keyed = distinct_messages(hosts.select(*MESSAGE_KEY, day_host_course_key().alias("day_search_course")))
    return keyed.groupBy("day_search_course").agg(F.count(F.lit(1)).alias("click_count"))


def daily_top_courses(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked courses of each day; ties go to the smaller course id."""
    keyed = distinct_messages(
        accepted_course_clicks(messages, "A").select(
            *MESSAGE_KEY, F.substring("time", 1, 8).alias("day"), "course_id"
        )
    )
    per_day = keyed.groupBy("day", "course_id").agg(F.count(F.lit(1)).alias("click_count"))
    ranked = top_k(
        per_day,
        ["day"],
        [F.desc("click_count"), F.asc("course_id")],
        k,
        tie_break=["course_id"],
    )
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "course_id", "click_count")


def search_host_ranking(messages: DataFrame) -> DataFrame:
    """Referring hosts by the course clicks they send, with distinct courses and rank."""
    hosts = distinct_messages(
        referer_hosts(accepted_course_clicks(messages, "A")).select(*MESSAGE_KEY, "host", "course_id")
    )
    per_host_course = hosts.groupBy("host", "course_id").agg(F.count(F.lit(1)).alias("n"))
    per_host = per_host_course.groupBy("host").agg(
        F.sum("n").cast("bigint").alias("click_count"),
        F.count(F.lit(1)).cast("bigint").alias("course_count"),
    )
    ranked = row_number(per_host, [F.desc("click_count"), F.asc("host")])
    return ranked.select("host", "click_count", "course_count", F.col("rank").cast("int").alias("rank"))


def reject_report(parsed: DataFrame) -> DataFrame:
    """Per topic and partition: messages, accepted, rejected and course clicks.

    Takes :func:`parse_clicks` output (of one or more layouts). Copies count
    once.
    """
    per_message = distinct_messages(
        parsed.select(
            *MESSAGE_KEY,
            F.col("reject_reason").isNull().alias("_ok"),
            (F.col("reject_reason").isNull() & (F.col("course_id") != 0)).alias("_course"),
        )
    )
    return per_message.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_ok")).alias("accepted"),
        F.count_if(~F.col("_ok")).alias("rejected"),
        F.count_if(F.coalesce(F.col("_course"), F.lit(False))).alias("course_clicks"),
    )


def late_click_counts(messages: DataFrame) -> DataFrame:
    """Course clicks per click day and arrival day, with how many days late."""
    clicks = accepted_clicks(parse_clicks(messages, "A", keep=[*MESSAGE_KEY, "timestamp"]))
    rows = distinct_messages(
        course_clicks(clicks).select(
            *MESSAGE_KEY,
            F.substring("time", 1, 8).alias("click_day"),
            utc_day_text(F.col("timestamp")).alias("arrival_day"),
        )
    )
    counts = rows.groupBy("click_day", "arrival_day").agg(F.count(F.lit(1)).alias("clicks"))
    days_late = F.date_diff(
        F.to_date("arrival_day", "yyyyMMdd"), F.to_date("click_day", "yyyyMMdd")
    ).cast("int")
    return counts.select("click_day", "arrival_day", days_late.alias("days_late"), "clicks")


def normalized_times(messages: DataFrame) -> DataFrame:
    """Click-log time text as epoch milliseconds and ``yyyyMMddHHmmss``.

    One row per distinct message whose line has at least two tab pieces;
    invalid times give NULLs.
    """
    pieces = split_dropping_trailing(utf8_text(F.col("value")), "\t")
    raw = messages.select(*MESSAGE_KEY, pieces.alias("_p")).where(F.size("_p") >= 2)
    raw = distinct_messages(raw.select(*MESSAGE_KEY, piece(F.col("_p"), 1).alias("raw")))
    return raw.select(
        *MESSAGE_KEY,
        "raw",
        F.unix_millis(strict_utc_timestamp(F.col("raw"))).alias("epoch_ms"),
        compact_datetime(F.col("raw")).alias("compact"),
    )


def client_ranking(messages: DataFrame) -> DataFrame:
    """Client IPs by the course clicks they send, with distinct courses, days and rank.

    A crawler shows up as one address with a large share of clicks spread
    over many courses. Ranked by clicks descending, then ip by code point.
    """
    keyed = distinct_messages(
        accepted_course_clicks(messages, "A").select(
            *MESSAGE_KEY, "ip", "course_id", F.substring("time", 1, 8).alias("day")
        )
    )
    per_day = keyed.groupBy("ip", "course_id", "day").agg(F.count(F.lit(1)).alias("n"))
    per_ip = per_day.groupBy("ip").agg(
        F.sum("n").alias("click_count"),
        F.count_distinct("course_id").alias("course_count"),
        F.count_distinct("day").alias("day_count"),
    )
    ranked = row_number(per_ip, [F.desc("click_count"), F.asc("ip")])
    return ranked.select(
        "ip", "click_count", "course_count", "day_count", F.col("rank").cast("int").alias("rank")
    )


KEYWORD_NAMES = ("query", "wd", "q")  # parameters in which search pages carry the searched text


def percent_decoded(text: Column) -> Column:
    """Form-encoded text: ``+`` is a space, ``%`` and two hex digits a UTF-8 byte; all else stays."""
    parts = F.regexp_extract_all(F.replace(text, F.lit("+"), F.lit(" ")), F.lit("%[0-9A-Fa-f]{2}|[^%]+|%"), F.lit(0))
    encoded = lambda p: p.startswith("%") & (F.length(p) == 3)
    digits = F.transform(parts, lambda p: F.when(encoded(p), F.substring(p, 2, 2)).otherwise(F.hex(p)))
    return utf8_text(F.unhex(F.array_join(digits, "")))


def search_keyword(referer: Column) -> Column:
    """What was searched for on the referring page; NULL or empty if nothing."""
    query = F.regexp_extract(referer, r"\A[^?]*\?([^#]*)", 1)
    name = lambda p: F.substring_index(p, "=", 1)
    named = F.filter(F.split(query, "&"), lambda p: p.contains("=") & name(p).isin(*KEYWORD_NAMES))
    value = F.regexp_extract(F.get(named, F.lit(0)), r"\A[^=]*=([\s\S]*)", 1)
    return F.trim(percent_decoded(value))


def search_keywords(messages: DataFrame) -> DataFrame:
    """Clicks per searched keyword and course, with the course's rank for the keyword."""
    clicks = accepted_course_clicks(messages, "A").where(referer_host(F.col("referer")).isNotNull())
    keyed = clicks.select(*MESSAGE_KEY, search_keyword(F.col("referer")).alias("keyword"), "course_id")
    counts = distinct_messages(keyed.where(F.col("keyword") != "")).groupBy("keyword", "course_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )
    ranked = row_number(counts, [F.desc("click_count"), F.asc("course_id")], ["keyword"])
    return ranked.select("keyword", "course_id", "click_count", F.col("rank").cast("int").alias("rank"))


def visits(messages: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each client's requests as visits, parted where more than ``gap_seconds`` pass without one.

    Requests are first counted per second and course, then joined to parts of
    visits within an hour, and only those parts are put in order per client. A
    client that sends a large share of all requests so leaves few rows to sort.
    """
    parsed = accepted_clicks(parse_clicks(messages, "A"))
    second = compact_seconds(F.col("time"))
    requests = distinct_messages(
        parsed.select(*MESSAGE_KEY, "ip", "course_id", second.alias("second"), referer_host(F.col("referer")).alias("host"))
    )
    first = F.min(F.struct("second", *MESSAGE_KEY, "host")).alias("entry")
    seconds = requests.groupBy("ip", "second", "course_id").agg(F.count(F.lit(1)).alias("n"), first)

    def started(rows: DataFrame, within: list, begin: str, end: str) -> DataFrame:
        order = Window.partitionBy(*within).orderBy(begin)
        before = F.max(end).over(order.rangeBetween(Window.unboundedPreceding, -1))
        opens = before.isNull() | (F.col(begin) - before > gap_seconds)
        upto = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.withColumn("opens", F.when(opens, F.col(begin))).withColumn("start", F.max("opens").over(upto))

    totals = [F.sum("n").alias("n"), F.min("entry").alias("entry")]
    parts = started(seconds.withColumn("hour", F.floor(F.col("second") / 3600)), ["ip", "hour"], "second", "second")
    parts = parts.groupBy("ip", F.col("start").alias("part"), "course_id").agg(F.max("second").alias("end"), *totals)
    per_course = started(parts, ["ip"], "part", "end").groupBy("ip", "start", "course_id").agg(F.max("end").alias("end"), *totals)
    return per_course.groupBy("ip", "start").agg(
        F.max("end").alias("end"),
        F.sum("n").alias("requests"),
        F.count_if(F.col("course_id") != 0).alias("courses"),
        F.min("entry")["host"].alias("entry_host"),
    ).select(
        "ip",
        F.timestamp_seconds("start").alias("visit_start"),
        F.timestamp_seconds("end").alias("visit_end"),
        "requests",
        "courses",
        "entry_host",
    )


def key_counts(messages: DataFrame) -> DataFrame:
    """``counter, row_key, click_count`` from distinct messages with their ``course_key`` and ``search_key``."""
    pairs = [
        F.struct(F.lit(name).alias("counter"), F.col(key).alias("row_key"))
        for name, key in (("course", "course_key"), ("search", "search_key"))
    ]
    rows = messages.select(F.inline(F.array(*pairs))).where(F.col("row_key").isNotNull())
    return rows.groupBy("counter", "row_key").agg(F.count(F.lit(1)).alias("click_count"))


def recounted(messages: DataFrame) -> DataFrame:
    """The ``course`` and ``search`` counters as the log has them: ``counter, row_key, click_count``."""
    keys = counter_keys(parse_clicks(messages, "A")).where(F.col("course_key").isNotNull())
    return key_counts(distinct_messages(keys.drop("reject_reason")))


def course_visitors(messages: DataFrame, days: int = 7) -> DataFrame:
    """Clicks and different clients per course and day, and clients over the last ``days`` days.

    A client that came on several days is listed once for each day that its visits reach
    into, so exact counts need no list of clients in one place. Days without clicks have a row as long
    as an earlier click reaches into them, up to the last day of the log.
    """
    day = F.to_date(F.substring("time", 1, 8), "yyyyMMdd").alias("day")
    clicks = distinct_messages(accepted_course_clicks(messages).select(*MESSAGE_KEY, "course_id", "ip", day))
    visits = clicks.groupBy("course_id", "ip", "day").agg(F.count(F.lit(1)).alias("n"))
    reached = visits.select("course_id", "ip", "n", "day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later"))
    on_day = F.when(F.col("later") == 0, F.col("n"))
    clients = reached.groupBy("course_id", F.date_add("day", F.col("later")).alias("day"), "ip").agg(F.sum(on_day).alias("n"))
    counted = clients.groupBy("course_id", "day").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("clicks"), F.count("n").alias("visitors"), F.count(F.lit(1)).alias(f"visitors_{days}d")
    )
    return counted.where(F.col("day") <= visits.agg(F.max("day")).scalar())
