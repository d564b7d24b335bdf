"""Writing tables as pipe-joined text or JSON lines, with standard save modes.

The pipe format writes each row as its values joined by ``|``, NULL as an
empty field, with no header, quoting or escaping. JSON lines leave NULL
values out. :func:`save` checks the path, mode and format before anything
is written or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

FORMATS = ("pipe", "json")
MODES = ("error", "errorifexists", "ignore", "append", "overwrite")


def pipe_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row: values as text joined by ``|``, NULL as empty.

    ``concat_ws`` skips NULLs, so each value is coalesced to ``''`` first to
    keep the field positions.
    """
    values = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws("|", *values).alias("line"))


def save(df: DataFrame, path: str, mode: str = "error", fmt: str = "pipe") -> None:
    """Write ``df`` to the folder ``path`` in ``fmt`` (``pipe`` or ``json``) with a save mode.

    ``error`` fails if the folder exists, ``ignore`` then writes nothing,
    ``append`` adds files and ``overwrite`` replaces the folder.
    """
    if not path:
        raise ValueError("a path is required")
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    if mode not in MODES:
        raise ValueError(f"unsupported save mode {mode!r}; use one of {MODES}")
    if fmt == "pipe":
        pipe_lines(df).write.mode(mode).text(path)
    else:
        df.write.mode(mode).json(path)


def write_observed(df: DataFrame, path: str, sum_column: str) -> dict:
    """Write ``df`` as Parquet and report its row count and a column's sum from the same pass."""
    seen = Observation("written")
    observed = df.observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(sum_column)).cast("bigint").alias("total"),
    )
    observed.write.mode("error").parquet(path)
    return seen.get
