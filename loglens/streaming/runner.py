"""Running micro-batch jobs with replay-safe, per-batch outputs.

Every job is a Structured Streaming query with a checkpoint. Its
``foreachBatch`` function writes the batch's results under the batch id,
replacing an earlier write of the same batch, so a batch that is retried
after a failure or replayed after a restart leaves the outputs unchanged.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.session import list_children, path_exists


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    processing_time: str | None = None,
    output_mode: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``process_batch`` as its batch function.

    Without ``processing_time`` the query reads everything available and
    stops (``availableNow``), and this call waits for it. With a
    ``processing_time`` such as ``"60 seconds"`` it runs until stopped and
    the running query is returned.
    """
    writer = stream.writeStream.foreachBatch(process_batch).option("checkpointLocation", checkpoint)
    if output_mode:
        writer = writer.outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))
    return query


@contextmanager
def state_in_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; the session's own setting returns after."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


class BatchOutputs:
    """A table of per-batch outputs stored as ``<path>/batch_id=<n>``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store (or replace) batch ``batch_id``'s rows."""
        df.write.mode("overwrite").parquet(posixpath.join(self.path, f"batch_id={batch_id}"))

    def batch_ids(self) -> list[int]:
        """Ids of the stored batches, ascending."""
        ids = []
        for name in list_children(self.spark, self.path):
            if name.startswith("batch_id=") and name[9:].isdigit():
                ids.append(int(name[9:]))
        return sorted(ids)

    def read(self) -> DataFrame:
        """Rows of all stored batches, with their ``batch_id``."""
        if not path_exists(self.spark, self.path) or not self.batch_ids():
            return self.spark.createDataFrame([], f"{self.schema}, batch_id BIGINT")
        return (
            self.spark.read.schema(f"{self.schema}, batch_id BIGINT")
            .option("basePath", self.path)
            .parquet(self.path)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Rows of one stored batch."""
        return self.spark.read.schema(self.schema).parquet(posixpath.join(self.path, f"batch_id={batch_id}"))

    def read_latest(self) -> DataFrame:
        """Rows of the last stored batch (empty if none)."""
        ids = self.batch_ids()
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        return self.read_batch(ids[-1])


class DailyOutputs:
    """Per-batch outputs stored by day as ``<path>/day=<yyyy-MM-dd>/batch_id=<n>``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = f"{schema}, day STRING, batch_id BIGINT"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store (or replace) batch ``batch_id``'s rows, each under its ``day``."""
        rows = df.withColumn("batch_id", F.lit(batch_id)).repartition("day")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(self.path)

    def days_since(self, batch_id: int) -> tuple[list[str], int]:
        """Days with rows of batch ``batch_id`` or later ones, and the last batch that has any (-1 if none has)."""
        days, last = [], -1
        for name in list_children(self.spark, self.path):
            if name.startswith("day="):
                batches = [int(n[9:]) for n in list_children(self.spark, posixpath.join(self.path, name)) if n.startswith("batch_id=")]
                last = max(last, *batches, -1)
                if max(batches, default=-1) >= batch_id:
                    days.append(name[4:])
        return sorted(days), last

    def read(self, days: list[str] | None = None) -> DataFrame:
        """The rows of all batches, or only those of some days, whose folders alone are listed."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        folders = [self.path] if days is None else [posixpath.join(self.path, f"day={d}") for d in days]
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
