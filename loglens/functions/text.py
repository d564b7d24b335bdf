"""Column expressions for raw log text.

Every helper returns a Spark ``Column`` built from built-in functions, so the
parsing stays inside whole-stage code generation and works the same on bounded
and streaming frames.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020: what a JVM ``String.trim`` removes.
_CONTROL_CHARS = "".join(chr(c) for c in range(0x21))


def utf8_text(col: Column) -> Column:
    """Decode binary (or string) bytes as UTF-8.

    Each maximal invalid byte sequence becomes U+FFFD, as Unicode recommends.
    NULL stays NULL.
    """
    return F.make_valid_utf8(col.cast("string"))


def trim_controls(col: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020.

    Spark's ``trim`` strips only spaces; log lines also carry tabs, carriage
    returns and other controls at their ends.
    """
    return F.btrim(col, F.lit(_CONTROL_CHARS))


def split_dropping_trailing(col: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, dropping trailing empty pieces.

    Leading and interior empty pieces are kept. An empty input gives ``[""]``
    and an input made only of delimiters gives ``[]``. NULL stays NULL.
    """
    quoted = re.escape(delimiter)
    if len(delimiter) == 1:
        stripped = F.rtrim(col, F.lit(delimiter))
    else:
        stripped = F.regexp_replace(col, f"(?:{quoted})+\\z", "")
    only_delimiters = (stripped == "") & (col != "")
    return F.when(only_delimiters, F.array().cast("array<string>")).otherwise(F.split(stripped, quoted, -1))


def piece(arr: Column, index: int) -> Column:
    """Element ``index`` (0-based) of an array, NULL when out of range."""
    return F.get(arr, index)


def parse_int(col: Column, type_name: str = "int", *, allow_padding: bool = True) -> Column:
    """Read decimal integer text: optional sign, leading zeros allowed.

    Anything else, including out-of-range values, gives NULL. With
    ``allow_padding`` surrounding spaces and controls are accepted.
    """
    if allow_padding:
        col = trim_controls(col)
    return F.when(col.rlike(r"^[+-]?[0-9]+$"), col.try_cast(type_name))


def empty_as_null(col: Column) -> Column:
    """Turn an empty string into NULL."""
    return F.when(col != "", col)
