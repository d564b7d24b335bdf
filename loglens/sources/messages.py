"""Message-log tables and streams with a broker's fixed schema.

A message log is a table of ``topic, partition, offset, timestamp, key,
value`` rows, the columns a Kafka source delivers. The same readers serve a
bounded table, a file stream of such tables, and (on a cluster with the Kafka
package) a live topic subscription.

At-least-once delivery means a message may appear more than once; copies
share ``(topic, partition, offset)``. :func:`distinct_messages` removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import ANY_AGE, _hadoop_path, stream_source_path

BROKER_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"
)
BROKER_SCHEMA_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]
MESSAGE_KEY = ["topic", "partition", "offset"]
# Wide rows that one task compares at a time. Parsed clicks take about 430 MB then.
ROWS_PER_TASK = 500_000


def read_messages(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more message-log tables (Parquet) as a bounded frame."""
    return spark.read.schema(BROKER_SCHEMA).parquet(*paths)


def stream_messages(
    spark: SparkSession,
    path: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a message-log table as its files appear, with the broker schema.

    ``path`` is a folder of Parquet files or a single Parquet file; for a
    single file its folder is watched with a file-name filter.
    """
    folder, glob = stream_source_path(spark, path)
    reader = spark.readStream.schema(BROKER_SCHEMA).format("parquet").option("maxFileAge", ANY_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def write_offset_slices(messages: DataFrame, path: str, per_partition: int) -> None:
    """Store a log in files that each hold the next ``per_partition`` offsets of every partition.

    A stream that takes one such file at a time never takes more than that from a
    partition, which file streams have no setting for. Each file's time is a second later
    than that of the slice before, so the slices are read in order.
    """
    spark = messages.sparkSession
    first = messages.groupBy(F.col("topic").alias("_topic"), F.col("partition").alias("_partition")).agg(F.min("offset").alias("_first"))
    placed = messages.join(first, (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition")))
    number = F.floor((F.col("offset") - F.col("_first")) / per_partition).cast("int")
    placed.select(*BROKER_SCHEMA_COLUMNS, number.alias("slice")).repartition("slice").write.partitionBy("slice").parquet(path)
    fs, folder = _hadoop_path(spark, path)
    files = fs.listFiles(folder, True)
    while files.hasNext():
        file = files.next().getPath()
        slice_name = file.getParent().getName()
        if slice_name.startswith("slice="):
            fs.setTimes(file, 1_000_000_000_000 + 1000 * int(slice_name[6:]), -1)


def stream_slices(spark: SparkSession, path: str) -> DataFrame:
    """Stream a log stored by :func:`write_offset_slices`, one slice per micro-batch.

    The column ``slice`` holds the slice's number.
    """
    reader = spark.readStream.schema(f"{BROKER_SCHEMA}, slice INT").format("parquet")
    return reader.option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", "1").load(path)


def subscribe_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    *,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to comma-separated Kafka topics (needs the Kafka package).

    ``max_offsets_per_trigger`` caps the total offsets each micro-batch reads;
    see :func:`loglens.operators.offsets.intake_cap`.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*BROKER_SCHEMA_COLUMNS)


def distinct_messages(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """One row per message: drop redelivered copies of ``(topic, partition, offset)``.

    Copies of a message are identical rows, so every column derived from the
    message alone is equal across copies and a plain row ``distinct`` keeps
    one copy. That is a hash aggregate with a map-side partial step (taking
    ``first`` of each column instead would force a sort aggregate). Project
    to the columns you need first, so the shuffle carries only them.

    Rows that stay wide fill a task's memory in both steps. Given their number
    ``n_rows``, copies are brought together first, in parts of ``ROWS_PER_TASK``
    rows: a longer log then makes more parts, not larger ones.
    """
    missing = [c for c in MESSAGE_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"message key columns missing: {missing}")
    if n_rows is not None:
        df = df.repartition(1 + n_rows // ROWS_PER_TASK, *MESSAGE_KEY)
    return df.distinct()


def filter_topics(df: DataFrame, topics: str) -> DataFrame:
    """Keep messages of the comma-separated ``topics`` list."""
    wanted = [t for t in (s.strip() for s in topics.split(",")) if t]
    return df.where(F.col("topic").isin(wanted))
