"""SQL fragments for DuckDB statements of the same results over the same Parquet tables.

DuckDB's ``decode`` fails on invalid UTF-8, so :func:`utf8` decodes through
the hex form of the bytes: a byte-aligned scan keeps well-formed UTF-8
sequences and turns each maximal invalid subpart into U+FFFD (EF BF BD).
"""

from __future__ import annotations

_C = "[89AB][0-9A-F]"  # a continuation byte, as hex
_VALID = "|".join(
    [
        "[0-7][0-9A-F]",
        f"C[2-9A-F]{_C}",
        f"D[0-9A-F]{_C}",
        f"E0[AB][0-9A-F]{_C}",
        f"E[1-9ABCEF]{_C}{_C}",
        f"ED[89][0-9A-F]{_C}",
        f"F0(?:9[0-9A-F]|[AB][0-9A-F]){_C}{_C}",
        f"F[123]{_C}{_C}{_C}",
        f"F48[0-9A-F]{_C}{_C}",
    ]
)
_INVALID = "|".join(
    [
        f"F0(?:9[0-9A-F]|[AB][0-9A-F]){_C}",
        f"F[123]{_C}{_C}",
        f"F48[0-9A-F]{_C}",
        "E0[AB][0-9A-F]",
        f"E[1-9ABCEF]{_C}",
        "ED[89][0-9A-F]",
        "F0(?:9[0-9A-F]|[AB][0-9A-F])",
        f"F[123]{_C}",
        "F48[0-9A-F]",
        "[0-9A-F]{2}",
    ]
)


def utf8(blob: str) -> str:
    """DuckDB expression: BLOB ``blob`` decoded as UTF-8, invalid subparts as U+FFFD."""
    marked = f"regexp_replace(hex({blob}), '({_VALID})|({_INVALID})', '\\1X\\2Y', 'g')"
    repaired = f"replace(regexp_replace({marked}, 'X[0-9A-F]+Y', 'EFBFBD', 'g'), 'XY', '')"
    return f"coalesce(try(decode({blob})), decode(unhex({repaired})))"


def split(text: str, delimiter: str) -> str:
    """DuckDB expression: split on a one-character delimiter, dropping trailing empty pieces."""
    d = "chr(9)" if delimiter == "\t" else f"'{delimiter}'"
    stripped = f"rtrim({text}, {d})"
    return (
        f"(CASE WHEN {text} IS NULL THEN NULL WHEN {text} = '' THEN [''] "
        f"WHEN {stripped} = '' THEN []::VARCHAR[] ELSE string_split({stripped}, {d}) END)"
    )


def strict_time(text: str) -> str:
    """DuckDB expression: ``yyyy-MM-dd HH:mm:ss`` text as a timestamp, NULL unless exact and real."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END)"
    )


def repaired_time(text: str) -> str:
    """DuckDB expression: as :func:`strict_time`, but also with slashes, ``T``, single digits or a fraction."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}(-[0-9]{{1,2}}-|/[0-9]{{1,2}}/)[0-9]{{1,2}}[ T][0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}([.][0-9]+)?') "
        f"THEN try_strptime(translate(split_part({text}, '.', 1), '/T', '- '), '%Y-%m-%d %H:%M:%S') END)"
    )


def int_text(text: str, padded: bool = True, kind: str = "INTEGER") -> str:
    """DuckDB expression: decimal integer text (sign, leading zeros) or NULL."""
    if padded:
        return (
            f"(CASE WHEN regexp_full_match({text}, '[\\x00-\\x20]*[+-]?[0-9]+[\\x00-\\x20]*') "
            f"THEN TRY_CAST(regexp_replace({text}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS {kind}) END)"
        )
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {kind}) END)"


def trim_controls(text: str) -> str:
    """DuckDB expression: strip leading and trailing characters at or below U+0020."""
    return f"regexp_replace({text}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
