"""Word counting over text lines: tokens, totals, rankings, windows.

Words are pieces of a line split on the single space U+0020 with trailing
empty pieces dropped. Leading and doubled spaces give empty words, which
count like any other; tabs, punctuation, case and Unicode forms belong to
the word as written.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.text import split_dropping_trailing
from loglens.operators.ranking import row_number

# Lines are first numbered or joined in ranges of 65,536 ids.
_ID_BITS = 16


def tokens(line: Column) -> Column:
    """The words of a line as an array."""
    return split_dropping_trailing(line, " ")


def tokenize(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per word: the ``keep`` columns, ``pos`` (0-based) and ``word``."""
    cols = list(keep) if keep is not None else ["line_id"]
    exploded = lines.select(*cols, F.posexplode(tokens(F.col(value))).alias("pos", "word"))
    return exploded.withColumn("pos", F.col("pos").cast("int"))


def words_only(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per word with the ``keep`` columns, without positions."""
    return lines.select(*(keep or []), F.explode(tokens(F.col(value))).alias("word"))


def word_counts(words: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences per word (and ``by`` columns): ``word, total``.

    A hash aggregate with a map-side partial count, so a frequent word is
    reduced in every task before the shuffle.
    """
    return words.groupBy(*(by or []), "word").agg(F.count(F.lit(1)).alias("total"))


def word_counts_gathered(words: DataFrame) -> DataFrame:
    """Each occurrence contributes 1; the contributions of a word are summed."""
    return (
        words.select("word", F.lit(1).cast("bigint").alias("_one"))
        .groupBy("word")
        .agg(F.sum("_one").alias("total"))
    )


def ranked_word_counts(counts: DataFrame) -> DataFrame:
    """Counts with ``rank`` by total descending, then word by code point."""
    return row_number(counts, [F.desc("total"), F.asc("word")]).select("word", "total", "rank")


def window_counts(
    words: DataFrame, time_col: str, length_seconds: int, slide_seconds: int
) -> DataFrame:
    """Word counts per event-time window ``[end - length, end)``.

    Window ends are epoch multiples of the slide. With a slide longer than the
    length, part of each period falls in no window; with a shorter slide a
    word counts in every window that covers it. No zero rows.

    Words are counted once per pane, the longest stretch of time that no window's
    end cuts. Windows then add up the panes, however many windows overlap.
    """
    length, slide, pane = (n * 1_000_000 for n in (length_seconds, slide_seconds, gcd(length_seconds, slide_seconds)))
    t = F.unix_micros(F.col(time_col))
    panes = words.select("word", (t - F.pmod(t, F.lit(pane))).alias("_t")).groupBy("word", "_t").agg(F.count(F.lit(1)).alias("_n"))
    first_end = F.col("_t") - F.pmod("_t", F.lit(slide)) + F.lit(slide)
    ends = panes.select("word", "_t", "_n", F.explode(F.sequence(first_end, first_end + ((length - 1) // slide) * slide, F.lit(slide))).alias("_end"))
    counted = ends.where(F.col("_end") - F.lit(length) <= F.col("_t")).groupBy("_end", "word").agg(F.sum("_n").alias("total"))
    return counted.select(
        F.timestamp_micros(F.col("_end") - F.lit(length)).alias("window_start"),
        F.timestamp_micros(F.col("_end")).alias("window_end"),
        "word",
        "total",
    )


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``source, line_no, value``: 1-based line number within each source by ``line_id``.

    Lines are numbered within ranges of ``line_id``, so a large source is spread over
    many tasks. Each range starts after the lines that the earlier ranges hold.
    """
    span = F.struct("source", F.shiftright("line_id", _ID_BITS).alias("range")).alias("_span")
    counts = lines.select(span).groupBy("_span").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_span.source").orderBy("_span.range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_span", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_span").orderBy("line_id"))
    numbered = lines.select("line_id", "value", span).withColumn("_place", place).join(starts, "_span")
    return numbered.select("_span.source", (F.col("_before") + F.col("_place")).alias("line_no"), "value")


def joined_ids(lines: DataFrame) -> DataFrame:
    """Per source: every ``line_id`` in ascending order, each followed by ``-``; and the line count.

    Ids are first joined within ranges of ``line_id`` in parallel, then the
    ranges are joined in order, so no task sorts a whole source.
    """
    chunk = F.shiftright("line_id", _ID_BITS)
    parts = (
        lines.select("source", "line_id", chunk.alias("_chunk"))
        .groupBy("source", "_chunk")
        .agg(
            F.expr("listagg(concat(CAST(line_id AS STRING), '-'), '') WITHIN GROUP (ORDER BY line_id)").alias("_part"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    return parts.groupBy("source").agg(
        F.coalesce(F.expr("listagg(_part, '') WITHIN GROUP (ORDER BY _chunk)"), F.lit("")).alias("ids"),
        F.sum("_n").cast("bigint").alias("lines"),
    )
