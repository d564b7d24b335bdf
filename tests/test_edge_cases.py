"""Hand-written edge cases for the parsers and operators, on rows built here.

The log lines, names and employees below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loglens.functions.text import split_dropping_trailing, trim_controls, utf8_text
from loglens.functions.time import compact_datetime, epoch_millis
from loglens.operators import blocklist as bl
from loglens.operators import clicks as clk
from loglens.operators import logs as lg
from loglens.operators import words as wd
from loglens.sources import delimited

TAB = "\t"


def _messages(spark, lines):
    rows = [
        ("t", 0, i, dt.datetime(2026, 3, 1, 0, 0, i), None, None if v is None else v.encode("utf-8"))
        for i, v in enumerate(lines)
    ]
    return spark.createDataFrame(
        rows, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"
    )


def test_split_keeps_leading_and_inner_empty_pieces(spark):
    cases = ["a  a ", " a", "", " ", "a", "   b", None]
    df = spark.createDataFrame([(c,) for c in cases], "s STRING")
    got = [r.p for r in df.select(split_dropping_trailing(F.col("s"), " ").alias("p")).collect()]
    assert got == [["a", "", "a"], ["", "a"], [""], [], ["a"], ["", "", "", "b"], None]


def test_trim_controls_and_utf8(spark):
    df = spark.createDataFrame([(b"\t x y\r\n",), (b"ab\xffcd",), (b"",), (None,)], "b BINARY")
    got = [r.s for r in df.select(trim_controls(utf8_text(F.col("b"))).alias("s")).collect()]
    assert got == ["x y", "ab�cd", "", None]


def test_strict_time(spark):
    cases = ["2026-03-05 09:17:42", "2026-02-30 10:00:00", "2026-3-1 1:2:3", "2026-03-01T10:00:00",
             "2026-03-01 10:00:00.123", "", "2026/03/01 10:00:00", " 2026-03-01 10:00:0"]
    df = spark.createDataFrame([(c,) for c in cases], "s STRING")
    rows = df.select(compact_datetime(F.col("s")).alias("c"), epoch_millis(F.col("s")).alias("ms")).collect()
    assert rows[0].c == "20260305091742" and rows[0].ms == 1772702262000
    assert all(r.c is None and r.ms is None for r in rows[1:])


def test_time_is_read_as_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-08 02:30:00",)], "s STRING")
        assert df.select(epoch_millis(F.col("s"))).first()[0] == 1772937000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_course_ids_of_layout_a(spark):
    urls = {
        "/learn/821": 0,
        "/class/0.html": 0,
        "/class/007.html": 7,
        "/class/-3.html": -3,
        "/classic/5.html": 5,
        "/class/212.html?x=1": 212,
        "/class/212": None,
        "/class/x.html": None,
        "/class/": None,
        "/class/212.html?v=1.2": None,
    }
    lines = [f'10.0.0.1{TAB}2026-03-05 09:17:42{TAB}"GET {u} HTTP/1.1"{TAB}200{TAB}-' for u in urls]
    parsed = {r.offset: r for r in clk.parse_clicks(_messages(spark, lines), "A").collect()}
    for i, expected in enumerate(urls.values()):
        row = parsed[i]
        if expected is None:
            assert row.reject_reason == "invalid course id", (i, row)
        else:
            assert row.reject_reason is None and row.course_id == expected, (i, row)


def test_layout_b_line_and_rejects(spark):
    lines = [
        f'10.0.0.1{TAB}2026-03-05 09:17:42{TAB}"GET class/212.html HTTP/1.1"{TAB}-{TAB}404',
        f'10.0.0.1{TAB}2026-03-05 09:17:42{TAB}"GET class/212.html HTTP/1.1"{TAB}-',
        None,
        f'10.0.0.1{TAB}2026-03-05 09:17:42{TAB}-{TAB}-{TAB}200',
        f'10.0.0.1{TAB}2026-03-05 09:17:42{TAB}"GET class/1.html HTTP/1.1"{TAB}-{TAB}2OO',
    ]
    rows = {r.offset: r for r in clk.parse_clicks(_messages(spark, lines), "B").collect()}
    assert (rows[0].time, rows[0].course_id, rows[0].status_code, rows[0].referer) == ("20260305091742", 212, 404, "-")
    assert rows[1].reject_reason == "fewer than five fields"
    assert rows[2].reject_reason == "null value"
    assert rows[3].reject_reason == "missing url"
    assert rows[4].reject_reason == "invalid status"


def test_referer_hosts(spark):
    referers = {
        "-": None,
        "https://find.example": None,
        "https://find.example/": None,
        "http:///h/x": None,
        "http://H.com:8080/x": "H.com:8080",
        "a/b/c": "b",
        "https://find.example/q?words=window 函数": "find.example",
    }
    rows = [("t", 0, i, "10.0.0.1", "20260305091742", 212, 200, r) for i, r in enumerate(referers)]
    clicks = spark.createDataFrame(
        rows, "topic STRING, partition INT, offset BIGINT, ip STRING, time STRING, course_id INT, status_code INT, referer STRING"
    )
    got = {r.offset: r.host for r in clk.referer_hosts(clicks).collect()}
    for i, expected in enumerate(referers.values()):
        assert got.get(i) == expected, (i, got.get(i))


def test_repeated_message_counts_once(spark):
    line = f'10.0.0.1{TAB}2026-03-05 09:17:42{TAB}"GET /class/212.html HTTP/1.1"{TAB}200{TAB}http://x.org/s'
    msgs = _messages(spark, [line])
    doubled = msgs.unionByName(msgs)
    counts = {r.day_course: r.click_count for r in clk.daily_course_counts(doubled).collect()}
    assert counts == {"20260305_212": 1}


def test_service_log_levels_and_metric_lines(spark):
    lines = [
        f"192.168.6.15{TAB}mysql{TAB}2019-01-01 00:00:01{TAB}ERROR{TAB}disk full",
        f"192.168.6.15{TAB}mysql{TAB}2019-01-01 00:00:01{TAB}ERROR{TAB}disk full",
        f"192.168.6.14{TAB}hive{TAB}2019-01-01 00:00:02{TAB}WARN{TAB}slow{TAB}extra field is ignored",
        f"192.168.6.14{TAB}hive{TAB}2019-01-01 00:00:03{TAB}INFO{TAB}started",
        f"192.168.6.14{TAB}hive{TAB}2019-01-01 00:00:04{TAB}error{TAB}lower case does not match",
        f"my host{TAB}a=b,c{TAB}x{TAB}WARN{TAB}needs escaping",
        f"short{TAB}line",
    ]
    logs = lg.log_rows(_messages(spark, lines))
    counts = lg.with_metric_lines(lg.level_counts(lg.alert_rows(logs), 3600))
    got = sorted(r.line for r in counts.collect())
    assert got == [
        "logtype_count,host_service_logtype=192.168.6.14_hive_WARN count=1",
        "logtype_count,host_service_logtype=192.168.6.15_mysql_ERROR count=2",
        "logtype_count,host_service_logtype=my\\ host_a\\=b\\,c_WARN count=1",
    ]


def test_word_tokens_and_counts(spark):
    lines = spark.createDataFrame(
        [(1, "red kite"), (2, "red fox"), (3, "a  a "), (4, " a"), (5, ""), (6, " ")], "line_id BIGINT, value STRING"
    )
    tokens = {(r.line_id, r.pos): r.word for r in wd.tokenize(lines).collect()}
    assert tokens[(3, 0)] == "a" and tokens[(3, 1)] == "" and tokens[(3, 2)] == "a" and (3, 3) not in tokens
    assert tokens[(4, 0)] == "" and tokens[(5, 0)] == "" and not any(k[0] == 6 for k in tokens)
    counts = {r.word: r.total for r in wd.word_counts(wd.words_only(lines)).collect()}
    assert counts == {"red": 2, "kite": 1, "fox": 1, "a": 3, "": 3}
    gathered = {r.word: r.total for r in wd.word_counts_gathered(wd.words_only(lines)).collect()}
    assert gathered == counts


def test_gapped_windows_one_word_per_second(spark):
    start = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
    rows = [("a", start + dt.timedelta(seconds=s)) for s in range(60)]
    words = spark.createDataFrame(rows, "word STRING, arrival_ts TIMESTAMP")
    got = sorted((r.window_start.second, r.window_end.second, r.total) for r in wd.window_counts(words, "arrival_ts", 20, 30).collect())
    assert got == [(10, 30, 20), (40, 0, 20)]
    sliding = wd.window_counts(words, "arrival_ts", 15, 10).agg(F.sum("total")).first()[0]
    assert 60 <= sliding <= 120


def test_blocklist_exact_match(spark):
    visits = spark.createDataFrame(
        [(1, "20260304,mia"), (2, "20260304,tom"), (3, "20260304,eva"), (4, "20260304, mia"), (5, "20260304,MIA"),
         (6, "20260304"), (7, "20260304,"), (8, "")],
        "line_id BIGINT, value STRING",
    )
    blocklist = spark.createDataFrame([("mia",), ("tom",), ("mia",)], "name STRING")
    kept = sorted(r.line_id for r in bl.drop_blocked(visits, blocklist).collect())
    assert kept == [3, 4, 5]
    counts = {r.name: r.blocked_lines for r in bl.blocked_counts(visits, blocklist).collect()}
    assert counts == {"mia": 1, "tom": 1}


def test_employee_lines(spark):
    lines = spark.createDataFrame(
        [("1, Ann, 0, 50000, 1200",), ("2, Bo, 1, 60000, 900",), ('3, "Cy, 2, 050000, 0',),
         ('4, "Di, Jr, 1, 50000, 5',), ("5, Ed, M, n/a, 7",), (", Fay, 1, 1, 1",), ("",), ("6,Gus, 1 ,\t50000,7",)],
        "value STRING",
    )
    rows = {r.id: r for r in delimited.employee_rows(lines).collect()}
    assert rows["1"].gender == "Female" and rows["2"].gender == "Male" and rows["3"].name == '"Cy'
    assert rows["5"].gender is None and "4" not in rows and len(rows) == 5
    assert rows["6"].gender == "Male" and rows["6"].salary == "50000"
    typed = {r.id: r for r in delimited.typed_rows(delimited.employee_rows(lines)).collect()}
    assert typed[3].salary == 50000 and typed[5].salary is None
    rejects = sorted(r.reject_reason for r in delimited.parse_employee_lines(lines).where("reject_reason IS NOT NULL").collect())
    assert rejects == ["missing id", "not five fields", "not five fields"]
