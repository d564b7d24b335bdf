"""Headerless comma-separated employee exports: ``id, name, gender, salary, expenses``.

Lines are split on ``,`` with trailing empty pieces dropped; quotes are plain
data, so a comma inside quotes still splits. A line gives a row only with
exactly five pieces. Each piece loses leading and trailing characters at or
below U+0020, and an empty result is NULL. A line without an id is
malformed. ``gender`` is decoded: integer 1 is ``Male``, any other integer
``Female``, anything else NULL.

The scan works on any frame of lines (:func:`parse_employee_lines`) or reads
text files itself (:func:`read_employee_files`). Requested columns and
equality filters are applied right after the split, in the same stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.rows import parsed_once
from loglens.functions.text import empty_as_null, parse_int, piece, split_dropping_trailing, trim_controls

EMPLOYEE_COLUMNS = ["id", "name", "gender", "salary", "expenses"]
# The typed variant: integers where the export holds numbers.
TYPED_SCHEMA = {"id": "bigint", "name": "string", "gender": "string", "salary": "bigint", "expenses": "bigint"}


def decode_gender(code: Column) -> Column:
    """Integer code 1 is ``Male``, any other integer ``Female``, anything else NULL."""
    is_int = code.rlike(r"^[+-]?[0-9]+$")
    return F.when(is_int & (code.try_cast("decimal(38,0)") == 1), F.lit("Male")).when(
        is_int, F.lit("Female")
    )


def parse_employee_lines(lines: DataFrame, value: str = "value", sep: str = ",") -> DataFrame:
    """Employee fields as trimmed strings plus ``reject_reason`` (NULL when accepted).

    ``sep`` is the field separator: ``,`` for exports, ``|`` to read back the
    pipe format.
    """
    parts = split_dropping_trailing(F.col(value), sep)
    staged = lines.select("*", parts.alias("_parts"))
    fields = [empty_as_null(trim_controls(piece(F.col("_parts"), i))).alias(c) for i, c in enumerate(EMPLOYEE_COLUMNS)]
    parsed = staged.select("*", *fields)
    reason = (
        F.when(F.col("_parts").isNull(), F.lit("null line"))
        .when(F.size("_parts") != 5, F.lit("not five fields"))
        .when(F.col("id").isNull(), F.lit("missing id"))
    )
    return parsed_once(
        parsed.withColumn("gender", decode_gender(F.col("gender"))).withColumn("reject_reason", reason).drop("_parts")
    )


def employee_rows(lines: DataFrame, value: str = "value") -> DataFrame:
    """Accepted employee rows with the five string columns."""
    parsed = parse_employee_lines(lines, value)
    return parsed.where(F.col("reject_reason").isNull()).select(*EMPLOYEE_COLUMNS)


def with_integer_ids(parsed: DataFrame) -> DataFrame:
    """Parsed lines, where one whose id is not an integer is rejected, too: it has no typed row."""
    whole = parse_int(F.col("id"), "BIGINT", allow_padding=False).isNotNull()
    return parsed.withColumn("reject_reason", F.coalesce("reject_reason", F.when(~whole, F.lit("id is not an integer"))))


def typed_rows(rows: DataFrame, schema: Mapping[str, str] = TYPED_SCHEMA) -> DataFrame:
    """Cast string rows by position to a schema of integers and strings.

    Integer text (sign, leading zeros) becomes the integer; other text and
    out-of-range numbers become NULL. Rows whose first column is not an
    integer are dropped as malformed.
    """
    cols = []
    for (name, kind), source in zip(schema.items(), rows.columns):
        c = F.col(source)
        cols.append((c if kind == "string" else parse_int(c, kind, allow_padding=False)).alias(name))
    first = next(iter(schema))
    return rows.select(*cols).where(F.col(first).isNotNull())


def scan(
    lines: DataFrame,
    columns: Sequence[str] | None = None,
    equals: Mapping[str, str] | None = None,
    value: str = "value",
) -> DataFrame:
    """Scan employee lines with requested columns and ANDed equality filters.

    Filters compare the decoded, trimmed strings; NULL never matches.
    """
    rows = employee_rows(lines, value)
    for name, wanted in (equals or {}).items():
        rows = rows.where(F.col(name) == F.lit(wanted))
    return rows.select(*(columns or EMPLOYEE_COLUMNS))


def read_employee_files(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read delimited text files as lines and parse them, rejects included."""
    if not path:
        raise ValueError("a path is required")
    return parse_employee_lines(spark.read.text(path), "value", sep)
