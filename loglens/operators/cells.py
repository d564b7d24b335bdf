"""A wide-column cell store where the last write of each cell wins.

A cell is ``(table_name, rowkey, cf, qualifier)``, none of them NULL. Of its
writes, the one with the highest version wins, and among equal versions the
later arrival (larger ``put_id``). A NULL value is a value and can win.

:class:`CellStore` keeps the winning writes in buckets by cell, into which later
writes are merged.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import latest_version, list_children

CELL_KEY = ["table_name", "rowkey", "cf", "qualifier"]
_STORED = "table_name STRING, rowkey STRING, cf STRING, qualifier STRING, put STRUCT<version: BIGINT, put_id: BIGINT, value: STRING>"


def _winning_puts(puts: DataFrame) -> DataFrame:
    return puts.groupBy(*CELL_KEY).agg(F.max(F.struct("version", "put_id", "value")).alias("put"))


def _cells(winners: DataFrame) -> DataFrame:
    return winners.select(*CELL_KEY, F.col("put.value").alias("value"), F.col("put.version").alias("version"))


def latest_cells(puts: DataFrame) -> DataFrame:
    """One row per cell with the value and version of its winning write.

    ``max`` over a ``(version, put_id, value)`` struct is a mergeable
    aggregate: each task keeps one candidate per cell before the shuffle, so
    a cell written very often costs no more than any other.
    """
    return _cells(_winning_puts(puts))


def old_counts(puts: DataFrame, before_ms: int) -> DataFrame:
    """Click counts that the cell store held before a time: ``counter, row_key, click_count, reject_reason``.

    A cell whose last value isn't a count in plain digits is rejected; an earlier write doesn't replace it.
    """
    counter = F.when(F.col("table_name") == "course_clickcount", "course").when(F.col("table_name") == "course_search_clickcount", "search")
    held = puts.where((F.col("version") < before_ms) & (F.col("cf") == "info") & (F.col("qualifier") == "click_count") & counter.isNotNull())
    count = F.when(F.col("value").rlike(r"\A[0-9]+\z"), F.col("value").try_cast("bigint"))
    return latest_cells(held).select(
        counter.alias("counter"), F.col("rowkey").alias("row_key"), count.alias("click_count"),
        F.when(count.isNull(), F.lit("not a count")).alias("reject_reason"),
    )


class CellStore:
    """The winning write of every cell, stored in buckets by cell.

    A merge shuffles only the new writes. Every task then joins one bucket of them with
    the same bucket of stored cells, and writes that bucket of the next version, which
    readers see once it is complete. One merge may run at a time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        """Open the store in ``path``; ``buckets`` counts only for a new one.

        Choose it so that a bucket of the full store fits a task, about 1 GB each.
        """
        self.spark = spark
        made = [int(name[8:]) for name in list_children(spark, path) if name.startswith("buckets=")]
        self.buckets = made[0] if made else buckets
        self.path = posixpath.join(path, f"buckets={self.buckets}")

    def _stored(self) -> DataFrame | None:
        version = latest_version(self.spark, self.path)
        if version is None:
            return None
        # Only tables of the catalog have buckets. The entry is needed until the table is resolved.
        name, keys = f"cells_{uuid.uuid4().hex}", ", ".join(CELL_KEY)
        location = posixpath.join(self.path, f"v={version}").replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} ({_STORED}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        stored = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return stored

    def merged(self, puts: DataFrame) -> DataFrame:
        """The winning write of every cell among the stored ones and ``puts``."""
        new, stored = _winning_puts(puts).repartition(self.buckets, *CELL_KEY), self._stored()
        if stored is None:
            return new
        both = stored.join(new.withColumnRenamed("put", "new_put"), CELL_KEY, "full")
        return both.select(*CELL_KEY, F.greatest("put", "new_put").alias("put"))

    def merge(self, puts: DataFrame) -> None:
        """Apply writes (``put_id``, the cell's key, ``value``, ``version``); applying them again changes nothing."""
        version = latest_version(self.spark, self.path)
        target = posixpath.join(self.path, f"v={0 if version is None else version + 1}")
        name = f"cells_{uuid.uuid4().hex}"
        rows = self.merged(puts).write.format("parquet").mode("overwrite")
        rows.bucketBy(self.buckets, *CELL_KEY).sortBy(*CELL_KEY).saveAsTable(name, path=target)
        self.spark.sql(f"DROP TABLE {name}")

    def read(self) -> DataFrame:
        """One row per cell with the value and version of its winning write."""
        stored = self._stored()
        return _cells(self.spark.createDataFrame([], _STORED) if stored is None else stored)
