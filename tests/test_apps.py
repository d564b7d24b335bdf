"""The command-line apps run the streaming pipelines end to end."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from loglens import apps
from loglens.plans import text


def test_service_metrics_app_writes_lines(spark, odd):
    work = tempfile.mkdtemp(prefix="app-")
    apps.main(
        [
            "service-metrics",
            "--table", os.path.join(odd, "service_log.parquet"),
            "--checkpoint", os.path.join(work, "ck"),
            "--out", os.path.join(work, "out"),
        ]
    )
    lines = spark.read.text(os.path.join(work, "out", "lines")).collect()
    assert lines and all(r.value.startswith("logtype_count,host_service_logtype=") for r in lines)


def test_word_count_app_counts_all_words_each_way(spark, odd):
    work = tempfile.mkdtemp(prefix="app-")
    expected = {r.word: r.total for r in text.word_count(spark, odd).collect()}
    for per in ("interval", "start", "window"):
        out = os.path.join(work, per)
        table = os.path.join(odd, "word_lines.parquet")
        apps.main(["word-counts", "--table", table, "--per", per, "--out", out, "--checkpoint", f"{out}-ck"])
        assert {r.word: r.n for r in spark.read.parquet(out).groupBy("word").agg(F.sum("total").alias("n")).collect()} == expected
