"""Text-line jobs: tokens, word counts, line numbering, blocklists.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the
``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import blocklist as bl
from loglens.operators import words as ops
from loglens.plans import duck
from loglens.session import table_path


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "word_lines"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of every line with its position."""
    return ops.tokenize(_lines(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return ops.word_counts(ops.words_only(_lines(spark, data_dir)))


def word_count_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts by summing each word's gathered contributions."""
    return ops.word_counts_gathered(ops.words_only(_lines(spark, data_dir)))


def word_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts ranked from most to least frequent, ties by word."""
    return ops.ranked_word_counts(word_count(spark, data_dir))


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines numbered within their source file."""
    return ops.numbered_lines(_lines(spark, data_dir))


def string_concat_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, its line ids in order, each followed by '-'."""
    return ops.joined_ids(_lines(spark, data_dir))


def sliding_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over 15-second windows every 10 seconds of arrival time."""
    words = ops.words_only(_lines(spark, data_dir), keep=["arrival_ts"])
    return ops.window_counts(words, "arrival_ts", 15, 10)


def _visits(spark: SparkSession, data_dir: str):
    return (
        spark.read.parquet(table_path(data_dir, "visit_log")),
        spark.read.parquet(table_path(data_dir, "blocklist")),
    )


def blocked_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visit lines each blocklisted name had removed."""
    visits, blocklist = _visits(spark, data_dir)
    return bl.blocked_counts(visits.select("line_id", "value"), blocklist)


# --- The same results in DuckDB SQL -------------------------------------------------

_WORDS = f"""SELECT line_id, arrival_ts, source, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT line_id, arrival_ts, source, {duck.split('value', ' ')} AS w FROM word_lines)"""

TOKENIZE_SQL = f"SELECT line_id, pos, word FROM ({_WORDS})"

WORD_COUNT_SQL = f"SELECT word, CAST(count(*) AS BIGINT) AS total FROM ({_WORDS}) GROUP BY word"

WORD_COUNT_GROUPED_SQL = WORD_COUNT_SQL

WORD_COUNT_SORTED_SQL = f"""SELECT word, total, row_number() OVER (ORDER BY total DESC, word) AS rank
FROM ({WORD_COUNT_SQL})"""

TEXT_SCAN_SQL = """SELECT source, row_number() OVER (PARTITION BY source ORDER BY line_id) AS line_no, value
FROM word_lines"""

STRING_CONCAT_AGG_SQL = """SELECT source, string_agg(CAST(line_id AS VARCHAR) || '-', '' ORDER BY line_id) AS ids,
       CAST(count(*) AS BIGINT) AS lines
FROM word_lines GROUP BY source"""

SLIDING_WINDOW_COUNT_SQL = f"""SELECT make_timestamp(e - 15000000) AS window_start, make_timestamp(e) AS window_end,
       word, CAST(count(*) AS BIGINT) AS total
FROM (SELECT word, t, unnest([t - t % 10000000 + 10000000, t - t % 10000000 + 20000000]) AS e
      FROM (SELECT word, epoch_us(arrival_ts) AS t FROM ({_WORDS})))
WHERE e - 15000000 <= t
GROUP BY 1, 2, 3"""

_VISITS = f"""SELECT line_id, value, {duck.split('value', ',')} AS p FROM visit_log"""

BLOCKED_VISIT_COUNTS_SQL = f"""SELECT b.name, CAST(count(v.line_id) AS BIGINT) AS blocked_lines
FROM (SELECT DISTINCT name FROM blocklist WHERE name IS NOT NULL) b
LEFT JOIN (SELECT line_id, p[2] AS name FROM ({_VISITS}) WHERE len(p) >= 2) v ON v.name = b.name
GROUP BY b.name"""

BLOCKLIST_FILTER_SQL = f"""SELECT line_id, value FROM ({_VISITS}) v
WHERE len(p) >= 2 AND NOT EXISTS (SELECT 1 FROM blocklist b WHERE b.name = v.p[2])"""
