"""Consumer positions: the offset ledger, resuming, committing and lag.

The ledger holds ``topic, groupid, partition, offset`` rows: the next offset
a consumer group will read. No key is enforced, so a partition may have
several rows; its position is the largest. Committing after a batch stores
the exclusive end offset (last consumed + 1), merged by maximum, which is
at-least-once: output first, then commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.sources.messages import MESSAGE_KEY, distinct_messages

# One 60-second batch at 120 records per second per partition.
RECORDS_PER_SECOND = 120
BATCH_SECONDS = 60


def intake_cap(records_per_second: int = RECORDS_PER_SECOND, batch_seconds: int = BATCH_SECONDS) -> int:
    """Offsets one partition may contribute to one batch (120 x 60 = 7,200)."""
    return records_per_second * batch_seconds


def group_positions(ledger: DataFrame, groupid: str, topic: str) -> DataFrame:
    """A group's stored position per partition of one topic: ``topic, partition, offset``."""
    return (
        ledger.where((F.col("groupid") == groupid) & (F.col("topic") == topic))
        .groupBy("topic", "partition")
        .agg(F.max("offset").alias("offset"))
    )


def unread_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after each partition's stored position.

    A partition without a stored position starts at its earliest message; a
    position past the end yields nothing. ``positions`` has one row per topic
    partition. These few rows are read first: the scan can then skip what lies
    before a topic's lowest position, and the join is a broadcast.
    """
    stored = positions.where("topic IS NOT NULL AND partition IS NOT NULL AND offset IS NOT NULL")
    rows = stored.select("topic", "partition", "offset").collect()
    topic, partition = F.col("topic"), F.col("partition")
    for name in {r["topic"] for r in rows}:
        own = {r["partition"]: r["offset"] for r in rows if r["topic"] == name}
        elsewhere = topic.isNull() | (topic != name) | partition.isNull() | ~partition.isin(list(own))
        messages = messages.where(elsewhere | (F.col("offset") >= min(own.values())))
    starts = F.broadcast(messages.sparkSession.createDataFrame(rows, "_t STRING, _p INT, _start BIGINT"))
    joined = messages.join(starts, (topic == F.col("_t")) & (partition == F.col("_p")), "left")
    return joined.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).drop(
        "_t", "_p", "_start"
    )


def committed_positions(positions: DataFrame, consumed: DataFrame, groupid: str) -> DataFrame:
    """New positions after a batch: max(stored, last consumed + 1) per partition.

    One row per partition that has a stored position or consumed messages.
    Committing the same batch twice gives the same positions.
    """
    ends = consumed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_end"))
    merged = positions.join(ends, ["topic", "partition"], "full")
    return merged.select(
        "topic",
        F.lit(groupid).alias("groupid"),
        "partition",
        F.greatest(F.col("offset"), F.col("_end")).alias("offset"),
    )


def partition_extent(messages: DataFrame) -> DataFrame:
    """Earliest and latest offset per topic partition."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def consumer_lag(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Lag of every ledger group on every partition of the topics it follows.

    ``committed`` is the largest stored offset (NULL without a row);
    ``end_offset`` is the last offset + 1; ``lag`` is end minus committed, or
    end minus the earliest offset when nothing is committed.
    """
    extent = partition_extent(messages.select("topic", "partition", "offset"))
    positions = ledger.groupBy("groupid", "topic", "partition").agg(F.max("offset").alias("committed"))
    followed = ledger.select("groupid", "topic").distinct()
    grid = followed.join(extent, "topic", "inner")
    with_pos = grid.join(positions, ["groupid", "topic", "partition"], "left")
    end = F.col("last_offset") + 1
    return with_pos.select(
        "groupid",
        "topic",
        "partition",
        "committed",
        end.alias("end_offset"),
        F.when(F.col("committed").isNull(), end - F.col("first_offset"))
        .otherwise(end - F.col("committed"))
        .alias("lag"),
    )


def redelivery_counts(messages: DataFrame) -> DataFrame:
    """Rows, distinct messages and redelivered copies per topic partition.

    Copies are first collapsed per message (a partial aggregate), then
    counted per partition, so no partition's offsets meet in one task.
    """
    per_message = messages.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    return per_message.groupBy("topic", "partition").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
    )


def record_counts(messages: DataFrame, batch_start_col) -> DataFrame:
    """Distinct messages per batch: ``batch_start, records``."""
    keyed = distinct_messages(messages.select(*MESSAGE_KEY, batch_start_col.alias("batch_start")))
    return keyed.groupBy("batch_start").agg(F.count(F.lit(1)).alias("records"))


def start_positions(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Where each consumer group resumes its topics: ``groupid, topic, starting_offsets``.

    ``starting_offsets`` is the JSON object a new subscription takes. It lists every
    partition of the topic in the log, in ascending order, with the largest stored
    offset, or -2 (the earliest message) if the group stored none. Groups whose topic
    is not in the log have no row.
    """
    groups = ledger.select("groupid", "topic").distinct()
    stored = ledger.groupBy("groupid", "topic", "partition").agg(F.max("offset").alias("offset"))
    listed = groups.join(messages.select("topic", "partition").distinct(), "topic")
    each = listed.join(stored, ["groupid", "topic", "partition"], "left")
    place = F.struct("partition", F.coalesce("offset", F.lit(-2)).alias("offset"))
    entry = F.transform("places", lambda p: F.format_string('"%d":%d', p.partition, p.offset))
    name = F.regexp_extract(F.to_json(F.struct(F.col("topic").alias("t"))), r"(?s)^\{\"t\":(.*)\}$", 1)
    return each.groupBy("groupid", "topic").agg(F.sort_array(F.collect_list(place)).alias("places")).select(
        "groupid", "topic", F.concat(F.lit("{"), name, F.lit(":{"), F.array_join(entry, ","), F.lit("}}")).alias("starting_offsets")
    )
