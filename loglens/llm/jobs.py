"""Corpus jobs over a data folder; each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import archive, contamination, discriminant, divergence, language, licenses, pieces, quality, repeats, simhash, urls
from loglens.session import fresh_dir, table_path

URL_RULES = [
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, distance=2)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once repeated passages of 100 bytes are removed."""
    kept = repeats.without_repeats(_table(spark, data_dir, "documents"), min_bytes=100)
    return kept.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, with documents labelled good as trusted text."""
    labels = _table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0")
    return quality.judged(_table(spark, data_dir, "documents"), labels)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document contains, by windows of ten words."""
    found = contamination.benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and the text that they decode to."""
    encoded = pieces.encode(_table(spark, data_dir, "documents"), _piece_model())
    return pieces.decode(encoded, _piece_model()).withColumn("n_pieces", F.size("piece_ids").cast("long"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them by id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, data_dir, "documents")
    found = language.identified(docs, _piece_model(), held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl may use each page, by host and path rules."""
    return urls.judged(_table(spark, data_dir, "pages"), URL_RULES)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return licenses.license_notices(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to an archive, as its records describe them when read again."""
    path = fresh_dir(spark, "archive")
    archive.write_archive(_table(spark, data_dir, "pages"), path)
    return archive.read_headers(spark, path)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from the labels of four fifths by id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    found = discriminant.classified(_table(spark, data_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the vocabulary of each source differs from the others of its language."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))
