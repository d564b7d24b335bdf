"""Dropping visit lines whose name is on a blocklist.

A visit line is ``date,name``. The name is the second comma piece (trailing
empty pieces dropped), compared exactly: no trimming, case-sensitive. Lines
with fewer than two pieces are malformed and kept apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import piece, split_dropping_trailing


def parse_visits(lines: DataFrame) -> DataFrame:
    """Add ``name`` and ``reject_reason`` (NULL for a well-formed line)."""
    parts = split_dropping_trailing(F.col("value"), ",")
    staged = lines.withColumn("_parts", parts)
    return staged.select(
        *lines.columns,
        piece(F.col("_parts"), 1).alias("name"),
        F.when(F.col("_parts").isNull() | (F.size("_parts") < 2), F.lit("fewer than two fields")).alias(
            "reject_reason"
        ),
    )


def blocked_names(blocklist: DataFrame) -> DataFrame:
    """Distinct blocklist names; repeated entries change nothing."""
    return blocklist.select("name").where(F.col("name").isNotNull()).distinct()


def drop_blocked(visits: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Well-formed visit lines whose name is not on the blocklist.

    Spark plans the join by the list's size. The anti join also works on a streaming ``visits`` frame.
    """
    names = blocked_names(blocklist)
    parsed = parse_visits(visits).where(F.col("reject_reason").isNull())
    return parsed.join(names, "name", "left_anti").drop("name", "reject_reason")


def blocked_counts(visits: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Per blocklist name, how many well-formed visit lines it removed (0 if none)."""
    names = blocked_names(blocklist)
    parsed = parse_visits(visits).where(F.col("reject_reason").isNull())
    hits = parsed.join(names, "name", "left_semi")
    counts = hits.groupBy("name").agg(F.count(F.lit(1)).alias("blocked_lines"))
    return names.join(counts, "name", "left").select(
        "name", F.coalesce(F.col("blocked_lines"), F.lit(0)).cast("bigint").alias("blocked_lines")
    )
