"""Tables that a job writes for itself between two of its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loglens.session import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored once in the cluster's shared folder and read back.

    The rows are then neither computed twice nor lost with an executor.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
