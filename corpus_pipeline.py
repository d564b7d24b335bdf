"""Turns raw documents into tokens for training, one stored stage after the other.

Every stage takes the documents that the one before kept. All but the last return
the columns of ``documents``. Null and empty texts fail the quality rules; a stage that
gets them all the same treats them as texts without words.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import contamination, pieces, quality, repeats, simhash
from loglens.llm.tables import written
from loglens.session import table_path


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    gone = ids.select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = spark.read.parquet(table_path(sf_dir, "labels")).where("quality = 1 AND toxic = 0")
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    return quality.judged(rows, trusted, carry=("row",)).where("kept").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, the document with the smallest id."""
    groups = simhash.near_duplicates(docs, shingle_words=3, distance=2)
    return _without(docs, groups.where("doc_id <> component_id"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes that occurred before, if any text is left.

    Where a cut went through a character, its remains go, too.
    """
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    cut = repeats.without_repeats(rows, min_bytes=100, carry=("row",), whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    changed = cut.where((F.col("n_removed") == 0) | (F.btrim("kept", F.lit(" \t\r\n")) != "")).select("row", text.alias("_text"))
    values = {"text": F.col("_text"), "n_chars": F.length("_text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return changed.select(*[values.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no window of ten words with a benchmark item.

    Shorter items are left aside: an answer such as "Yes" stands in many documents.
    """
    items = contamination.long_items(spark.read.parquet(table_path(sf_dir, "benchmark")), window_words=10)
    hits = contamination.benchmark_hits(docs, items)
    return _without(docs, hits.where("n_hit > 0"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", good_text),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
