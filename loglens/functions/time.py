"""Time expressions: strict parsing of log times and epoch-aligned buckets.

All results are independent of the session time zone: log times are read as
UTC, and buckets are computed on epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATETIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def strict_utc_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` exactly, as a UTC instant.

    Returns NULL for impossible dates (February 30, hour 24), unpadded
    fields, a ``T`` separator, fractional seconds, trailing text or empty
    input.
    """
    return F.when(
        F.length(text) == _DATETIME_LENGTH,
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def compact_datetime(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as ``yyyyMMddHHmmss``, NULL when invalid."""
    return F.when(strict_utc_timestamp(text).isNotNull(), F.translate(text, "- :", ""))


def repaired_datetime(text: Column) -> Column:
    """As :func:`compact_datetime`, but also for dates with slashes, ``T``, single digits or fractions of a second."""
    known = text.rlike(r"\A[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?\z")
    numbers = F.slice(F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0)), 1, 6)
    digits = F.array_join(F.transform(numbers, lambda n: F.when(F.length(n) == 1, F.concat(F.lit("0"), n)).otherwise(n)), "")
    return F.when(known, compact_datetime(F.regexp_replace(digits, "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3 $4:$5:$6")))


def compact_seconds(time: Column) -> Column:
    """Seconds since the epoch of a ``yyyyMMddHHmmss`` text in UTC."""
    return F.unix_seconds(F.to_timestamp(F.concat(time, F.lit("Z")), "yyyyMMddHHmmssX"))


def epoch_millis(text: Column) -> Column:
    """Milliseconds since the epoch of a strict UTC date-time text."""
    return F.unix_millis(strict_utc_timestamp(text))


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    width = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_day_text(ts: Column) -> Column:
    """UTC calendar day of a timestamp as ``yyyyMMdd``."""
    return F.date_format(utc_date(ts), "yyyyMMdd")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
