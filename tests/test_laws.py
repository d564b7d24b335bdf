"""Laws that relate the jobs to each other, checked on the sf0.01 tables."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from loglens.plans import clicks, logs, streams, text


def test_reject_report_accounts_for_every_message(spark, sf001):
    for r in clicks.click_reject_report(spark, sf001).collect():
        assert r.accepted + r.rejected == r.messages
        assert r.course_clicks <= r.accepted


def test_search_counts_never_exceed_course_counts(spark, sf001):
    course = {r.day_course: r.click_count for r in clicks.course_clicks_daily(spark, sf001).collect()}
    referred = defaultdict(int)
    for r in clicks.course_search_clicks_daily(spark, sf001).collect():
        day, rest = r.day_search_course.split("_", 1)
        course_id = rest.rsplit("_", 1)[1]
        referred[f"{day}_{course_id}"] += r.click_count
    assert referred and all(n <= course[k] for k, n in referred.items())


def test_course_counts_add_up_to_accepted_course_messages(spark, sf001):
    total = clicks.course_clicks_daily(spark, sf001).agg(F.sum("click_count")).first()[0]
    report = clicks.click_reject_report(spark, sf001).where(F.col("topic") == "web-access")
    assert total == report.agg(F.sum("course_clicks")).first()[0]


def test_late_clicks_add_up_per_click_day(spark, sf001):
    per_day = defaultdict(int)
    for r in clicks.course_clicks_daily(spark, sf001).collect():
        per_day[r.day_course[:8]] += r.click_count
    late = defaultdict(int)
    for r in clicks.late_click_counts(spark, sf001).collect():
        late[r.click_day] += r.clicks
    assert late == per_day


def test_top_courses_are_ordered(spark, sf001):
    by_day = defaultdict(list)
    for r in clicks.daily_top_courses(spark, sf001).collect():
        by_day[r.day].append((r.rank, r.click_count))
    for ranks in by_day.values():
        ranks.sort()
        assert [r for r, _ in ranks] == list(range(1, len(ranks) + 1)) and len(ranks) <= 10
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))


def test_host_ranking_adds_up_to_referred_clicks(spark, sf001):
    ranking = clicks.search_host_ranking(spark, sf001)
    assert ranking.agg(F.sum("click_count")).first()[0] == clicks.referer_host(spark, sf001).count()


def test_word_totals_equal_tokens(spark, sf001):
    total = text.word_count(spark, sf001).agg(F.sum("total")).first()[0]
    assert total == text.tokenize(spark, sf001).count()
    per_batch = streams.batch_word_count(spark, sf001).agg(F.sum("total")).first()[0]
    assert per_batch == total


def test_blocked_counts_add_up_to_dropped_lines(spark, sf001):
    blocked = text.blocked_visit_counts(spark, sf001).agg(F.sum("blocked_lines")).first()[0]
    kept = streams.blocklist_filter(spark, sf001).count()
    visits = spark.read.parquet(f"{sf001}/visit_log.parquet")
    well_formed = visits.where(F.size(F.split(F.rtrim(F.col("value"), F.lit(",")), ",")) >= 2).where(
        F.col("value") != ""
    )
    assert kept + blocked == well_formed.count()


def test_level_counts_add_up(spark, sf001):
    total = logs.log_level_counts(spark, sf001).agg(F.sum("num")).first()[0]
    parsed = logs.log_parse(spark, sf001).where(F.col("log_type").isin("ERROR", "WARN")).count()
    assert total == parsed
