"""Offset-ledger storage: versioned Parquet folders or a JDBC table.

:class:`LedgerStore` keeps the positions of each consumer group and topic in a
folder of their own, so groups that commit together don't touch each other's.
A commit writes the next version ``v=<n>`` in full. It is visible only once
Spark's job commit has written its ``_SUCCESS`` marker, so readers see either
the old positions or the new ones, never a mix.
"""

from __future__ import annotations

import posixpath
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import _hadoop_path, latest_version

LEDGER_SCHEMA = "topic STRING, groupid STRING, partition INT, offset BIGINT"
KEPT_VERSIONS = 10


class LedgerStore:
    """Stored positions per consumer group and topic, with atomic commits.

    A group's positions on a topic have one writer at a time, as a Kafka consumer
    group has one owner for each partition.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._own: dict[str, list[str]] = {}

    def _folder(self, groupid: str, topic: str) -> str:
        return posixpath.join(self.path, f"group-{quote(groupid, safe='')}", f"topic-{quote(topic, safe='')}")

    def read(self, groupid: str, topic: str) -> DataFrame:
        """The group's latest committed rows for ``topic`` (empty if none were committed)."""
        folder = self._folder(groupid, topic)
        version = latest_version(self.spark, folder)
        if version is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(posixpath.join(folder, f"v={version}"))

    def commit(self, positions: DataFrame, groupid: str, topic: str) -> int:
        """Replace the group's rows for ``topic`` by ``positions`` (``partition, offset``).

        Returns the new version's number. Of the versions that this object wrote,
        the last ``KEPT_VERSIONS`` stay for readers; older ones are removed.
        """
        folder = self._folder(groupid, topic)
        version = latest_version(self.spark, folder)
        version = 0 if version is None else version + 1
        target = posixpath.join(folder, f"v={version}")
        rows = positions.select(F.lit(topic).alias("topic"), F.lit(groupid).alias("groupid"), "partition", "offset")
        rows.coalesce(1).write.mode("overwrite").parquet(target)
        own = self._own.setdefault(folder, [])
        own.append(target)
        while len(own) > KEPT_VERSIONS:
            fs, old = _hadoop_path(self.spark, own.pop(0))
            fs.delete(old, True)
        return version


def read_jdbc_ledger(
    spark: SparkSession, url: str, table: str, groupid: str, properties: dict | None = None
) -> DataFrame:
    """A group's ledger rows from a SQL table; the group filter runs in the database."""
    return spark.read.jdbc(url, table, properties=properties or {}).where(F.col("groupid") == groupid)
