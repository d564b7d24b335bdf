"""Row-level helpers for parsed frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parsed_once(df: DataFrame) -> DataFrame:
    """Pass every row through a one-element generator.

    A filter on parsed fields is normally moved below the projection that
    computes them, with the parse expressions copied into the filter, and a
    filter does not share common subexpressions, so each line would be split
    and decoded several times over. Filters cannot move below a generator,
    so after this step each line is parsed exactly once and later filters
    read the parsed columns.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
