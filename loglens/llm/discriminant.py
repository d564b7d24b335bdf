"""Document quality from a quadratic discriminant over text statistics.

Every text is summed up by a few log-scaled statistics: how much of it is symbols,
capitals, digits and punctuation, how long its words are and how often they return.
Each class is a normal distribution of these statistics. Its covariance is shrunk
towards that of all labelled texts without their correlations, so that a class with
few or very similar texts keeps some width. A text's score compares its
log-density in the two classes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import written

SHRINKAGE = 0.1
# Text that every document is taken to start with, in bytes and words, so that a few
# unusual characters decide little about a short text.
USUAL_BYTES, USUAL_WORDS = 60, 10
# Characters counted together, and their usual share of prose.
GROUPS = (
    ("#*$%&|<>!@^_~=+\\/{}[]`", 0.004),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.03),
    ("0123456789", 0.01),
    (".,;:?'\"()-", 0.025),
)
STATISTICS = len(GROUPS) + 2
_CUT = 1 << 20
_IN_GROUP = np.array([[chr(b) in group for group, _ in GROUPS] for b in range(256)], np.int64)
_USUAL = np.array([share * USUAL_BYTES for _, share in GROUPS])


def _words(text: str) -> Iterator[list[str]]:
    """The text's words, those of about a megabyte at a time."""
    start = 0
    while start < len(text):
        space = re.compile(r"\s").search(text, min(start + _CUT, len(text)))
        end = space.start() + 1 if space else len(text)
        yield text[start:end].split()
        start = end


def statistics(text: str | None) -> np.ndarray:
    """The statistics of one text; those of usual prose for a null or empty one."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    counts = np.bincount(data, minlength=256) @ _IN_GROUP
    n_words, different = 0, set()
    for words in _words(text or ""):
        n_words += len(words)
        different.update(words)
    size = len(data) + USUAL_BYTES
    return np.log([*(counts + _USUAL) / size, (len(different) + USUAL_WORDS) / (n_words + USUAL_WORDS), size / (n_words + USUAL_WORDS)])


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``stats`` for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, stats array<double>")


@dataclass
class Discriminant:
    """For each class its log-share, its mean and the inverse of its Cholesky factor."""

    log_shares: np.ndarray
    means: np.ndarray
    inverses: np.ndarray

    def scores(self, stats: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row of ``stats``."""
        density = []
        for share, mean, inverse in zip(self.log_shares, self.means, self.inverses):
            distance = (((stats - mean) @ inverse.T) ** 2).sum(axis=1)
            density.append(share - distance / 2 + np.log(np.diag(inverse)).sum())
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Learn from every row of ``labelled``: an array ``stats`` and a ``label`` of 0 or 1.

    A class without rows takes the mean and covariance of the other; without any
    rows both classes are alike, and every score is one half.
    """
    x = [F.col("stats")[i] for i in range(STATISTICS)]
    pairs = [(i, j) for i in range(STATISTICS) for j in range(i + 1)]
    sums = [F.count("*"), *[F.sum(v) for v in x], *[F.sum(x[i] * x[j]) for i, j in pairs]]
    n, total, squares = np.zeros(2), np.zeros((2, STATISTICS)), np.zeros((2, STATISTICS, STATISTICS))
    for row in labelled.where("label IN (0, 1)").groupBy("label").agg(*sums).collect():
        k = int(row[0])
        n[k], total[k] = row[1], row[2 : 2 + STATISTICS]
        for (i, j), value in zip(pairs, row[2 + STATISTICS :]):
            squares[k, i, j] = squares[k, j, i] = value
    if not n.any():
        return Discriminant(np.zeros(2), np.zeros((2, STATISTICS)), np.stack([np.eye(STATISTICS)] * 2))
    centre = total.sum(axis=0) / n.sum()
    spread = np.diag(squares.sum(axis=0)) / n.sum() - centre**2
    target = np.diag(np.maximum(spread, 1e-4))
    means, inverses = [], []
    for k in (0, 1):
        own = k if n[k] else 1 - k
        mean = total[own] / n[own]
        covariance = squares[own] / n[own] - np.outer(mean, mean)
        means.append(mean)
        inverses.append(np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * target)))
    return Discriminant(np.log((n + 1) / (n.sum() + 2)), np.array(means), np.array(inverses))


def scored(stats: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id`` and ``score`` for every row that :func:`measured` gave."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(rows))], ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(run, "doc_id long, score double")


def classified(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: how likely label 1 is, from 0 to 1.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label`` for the
    documents to learn from. Other columns are ignored, as are labels that are
    neither 0 nor 1 or name no document. Texts are read once; rows that repeat are
    learned from and scored as often as they occur.
    """
    stats = written(measured(docs), "text-statistics")
    known = labels.select(F.col("doc_id").cast("long").alias("_id"), "label")
    return scored(stats, fit(stats.join(known, F.col("doc_id") == F.col("_id")).select("stats", "label"), shrinkage))
