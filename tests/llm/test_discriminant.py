"""Text statistics and the quadratic discriminant: against plain formulas, and on held-out labels."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import discriminant, jobs
from loglens.llm.discriminant import STATISTICS, classified, fit, scored, statistics


def test_statistics_of_long_and_empty_texts():
    assert np.array_equal(statistics(None), statistics(""))
    short = "Some words, 12 of them! "
    many = statistics(short * 100_000)  # longer than one cut of the text
    letters = len(short) * 100_000 + discriminant.USUAL_BYTES
    assert many[1] == pytest.approx(math.log((100_000 + 0.03 * discriminant.USUAL_BYTES) / letters))
    assert many[4] == pytest.approx(math.log((5 + 10) / (500_000 + 10)))
    assert np.isfinite(statistics("x" * 3_000_000)).all()


def test_scores_are_those_of_two_normal_distributions(spark):
    rng = np.random.default_rng(4)
    x = np.vstack([rng.normal(0, 1, (300, STATISTICS)) @ rng.normal(0, 1, (STATISTICS, STATISTICS)), rng.normal(1, 0.3, (500, STATISTICS))])
    y = np.repeat([0, 1], [300, 500])
    rows = spark.createDataFrame([(i, [float(v) for v in x[i]], int(y[i])) for i in range(800)], "doc_id long, stats array<double>, label int")
    out = {r.doc_id: r.score for r in scored(rows, fit(rows, 0.2)).collect()}
    target = np.diag(x.var(axis=0))
    density = []
    for k in (0, 1):
        own = x[y == k]
        covariance = 0.8 * np.cov(own.T, bias=True) + 0.2 * target
        away = x - own.mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away)
        density.append(math.log((len(own) + 1) / 802) - distance / 2 - np.linalg.slogdet(covariance)[1] / 2)
    want = 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))
    assert np.allclose([out[i] for i in range(800)], want)


def test_odd_rows_and_missing_labels(spark):
    rng = random.Random(1)
    prose = lambda: " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9))) for _ in range(90)) + "."
    rows = [(i, prose(), "x") for i in range(40)] + [(100 + i, prose().replace(" ", "## "), "x") for i in range(10)]
    rows += [(1, None, None), (200, "", "x"), (None, prose(), "x"), (201, prose() * 2000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(100 + i, 0) for i in range(5)] + [(900, 1), (5, None)], "doc_id long, label int")
    out = [(r.doc_id, r.score) for r in classified(docs, labels).collect()]
    assert len(out) == len(rows)
    assert all(0 <= s <= 1 for _, s in out)
    assert all((s > 0.5) == (d is None or not 100 <= d < 200) for d, s in out)
    assert {r.score for r in classified(docs, labels.where("false")).collect()} == {0.5}
    assert all(r.score > 0.5 for r in classified(docs.where("doc_id < 100"), labels.where("label = 1")).collect())
    assert classified(docs.where("false"), labels).count() == 0


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    out = jobs.quality_scores(spark, sf001).where("held_out").join(labels, "doc_id")
    right = {r.quality: r.share for r in out.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share")).collect()}
    assert right[1] >= 0.98 and right[0] >= 0.85
