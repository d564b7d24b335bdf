"""Which messages a stream has handled, as unbroken ranges of offsets.

A broker numbers the messages of a partition, so what a stream has handled is nearly
always one range for each partition. Such a record stays small however long the stream
runs, tells copies that come later from new messages, and shows lost messages as gaps.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import _hadoop_path, list_children
from loglens.sources.messages import MESSAGE_KEY

RANGES = "topic STRING, partition INT, first_offset BIGINT, last_offset BIGINT"
KEPT_BATCHES = 100  # Spark itself can go back as many batches by default
_BLOCK_BITS, _PIECE_BITS = 16, 12
_LOG = ["topic", "partition"]
FEW_RANGES = 10_000  # so many are compared on the driver, more of them by Spark jobs

Range = tuple[str, int, int, int]


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible: none overlaps or adjoins another."""
    order = Window.partitionBy(*_LOG).orderBy("first_offset", "last_offset")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("first_offset") > F.max("last_offset").over(before) + 1, F.lit(True)).cast("int")
    numbered = ranges.withColumn("_starts", starts).withColumn("_range", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*_LOG, "_range").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("_range")


def joined_few(ranges: list[Range]) -> list[Range]:
    """:func:`joined_ranges` of a few ranges, in order."""
    out: list[Range] = []
    for topic, partition, first, last in sorted(ranges):
        if out and out[-1][:2] == (topic, partition) and first <= out[-1][3] + 1:
            out[-1] = (*out[-1][:3], max(last, out[-1][3]))
        else:
            out.append((topic, partition, first, last))
    return out


def shared_few(some: list[Range], others: list[Range]) -> list[Range]:
    """:func:`shared_ranges` of two results of :func:`joined_few`."""
    out, i, j = [], 0, 0
    while i < len(some) and j < len(others):
        a, b = some[i], others[j]
        first, last = max(a[2], b[2]), min(a[3], b[3])
        if a[:2] == b[:2] and first <= last:
            out.append((*a[:2], first, last))
        if (*a[:2], a[3]) < (*b[:2], b[3]):
            i += 1
        else:
            j += 1
    return out


def _few(ranges: DataFrame) -> list[Range] | None:
    """The ranges, unless they are many or lack a part of their key."""
    rows = [tuple(r) for r in ranges.select(*_LOG, "first_offset", "last_offset").take(FEW_RANGES + 1)]
    return None if len(rows) > FEW_RANGES or any(None in r for r in rows) else rows


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The unbroken ranges of offsets that ``messages`` hold, copies or not."""
    return joined_ranges(block_ranges(messages))


def block_ranges(messages: DataFrame) -> DataFrame:
    """The unbroken ranges within blocks of 65,536 offsets, so that a large partition is spread over many tasks."""
    block = F.shiftright("offset", _BLOCK_BITS).alias("_block")
    blocks = messages.select(*MESSAGE_KEY, block)
    place = F.dense_rank().over(Window.partitionBy(*_LOG, "_block").orderBy("offset"))
    parts = blocks.withColumn("_run", F.col("offset") - place).groupBy(*_LOG, "_block", "_run")
    return parts.agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")).drop("_block", "_run")


def shared_ranges(some: DataFrame, others: DataFrame) -> DataFrame:
    """The ranges of offsets that lie in both inputs, in one pass over their ends."""
    ends = []
    for ranges, a, b in ((some, 1, 0), (others, 0, 1)):
        ends.append(ranges.select(*_LOG, F.col("first_offset").alias("at"), F.lit(a).alias("a"), F.lit(b).alias("b")))
        ends.append(ranges.select(*_LOG, (F.col("last_offset") + 1).alias("at"), F.lit(-a).alias("a"), F.lit(-b).alias("b")))
    changes = ends[0].union(ends[1]).union(ends[2]).union(ends[3]).groupBy(*_LOG, "at").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    order = Window.partitionBy(*_LOG).orderBy("at")
    until = order.rowsBetween(Window.unboundedPreceding, 0)
    open_now = changes.select(*_LOG, "at", F.sum("a").over(until).alias("a"), F.sum("b").over(until).alias("b"), F.lead("at").over(order).alias("next"))
    return open_now.where("a > 0 AND b > 0").select(*_LOG, F.col("at").alias("first_offset"), (F.col("next") - 1).alias("last_offset"))


def outside_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """``messages`` whose offset lies in none of ``ranges``."""
    pieces = F.sequence(F.shiftright("first_offset", _PIECE_BITS), F.shiftright("last_offset", _PIECE_BITS))
    taken = ranges.select(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), F.explode(pieces).alias("_piece"), "first_offset", "last_offset")
    inside = (
        (F.col("topic") == F.col("_topic"))
        & (F.col("partition") == F.col("_partition"))
        & (F.shiftright("offset", _PIECE_BITS) == F.col("_piece"))
        & F.col("offset").between(F.col("first_offset"), F.col("last_offset"))
    )
    return messages.join(taken, inside, "left_anti")


class HandledOffsets:
    """A stream's handled offsets, stored after every micro-batch beside its checkpoint.

    A batch is compared with what the batches before it handled, so a replayed batch
    keeps its own messages. No time window is involved: a partition that lags behind
    loses nothing. Of the states that this object stored, older ones are removed.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = spark
        self.path = f"{checkpoint.rstrip('/')}-handled"
        self._own: list[str] = []
        self._latest: tuple[int, list[Range]] | None = None  # the last batch stored here and all offsets handled by then

    def _folder(self, batch_id: int, name: str) -> str:
        return posixpath.join(self.path, f"batch_id={batch_id}", name)

    def ranges(self, before: int | None = None) -> DataFrame:
        """All handled offsets, or those handled before a batch."""
        ids = [int(n[9:]) for n in list_children(self.spark, self.path) if n.startswith("batch_id=") and n[9:].isdigit()]
        earlier = [n for n in ids if before is None or n < before]
        if not earlier:
            return self.spark.createDataFrame([], RANGES)
        return self.spark.read.schema(RANGES).parquet(self._folder(max(earlier), "handled"))

    def new_only(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """``rows`` (with the message key) without messages of earlier batches.

        Records the batch's messages as handled. ``rows`` is read twice and should be kept
        in memory by the caller.
        """
        latest, self._latest = self._latest, None
        before = latest[1] if latest and latest[0] == batch_id - 1 else _few(self.ranges(batch_id))
        own = None if before is None else _few(block_ranges(rows))
        if own is None:
            repeated = self._record_many(rows, batch_id)
        else:
            own = joined_few(own)
            known = joined_few(own + before)
            self.spark.createDataFrame(known, RANGES).coalesce(1).write.mode("overwrite").parquet(self._folder(batch_id, "handled"))
            if len(known) <= FEW_RANGES:
                self._latest = (batch_id, known)
            shared = shared_few(own, joined_few(before))
            repeated = self.spark.createDataFrame(shared, RANGES) if shared else None
        self._own.append(posixpath.join(self.path, f"batch_id={batch_id}"))
        while len(self._own) > KEPT_BATCHES:
            fs, old = _hadoop_path(self.spark, self._own.pop(0))
            fs.delete(old, True)
        return rows if repeated is None else outside_ranges(rows, repeated)

    def _record_many(self, rows: DataFrame, batch_id: int) -> DataFrame | None:
        """Record the batch's offsets and return those that earlier batches had, if any."""
        before = self.ranges(batch_id)
        own = offset_ranges(rows).persist()
        try:
            joined_ranges(own.union(before)).write.mode("overwrite").parquet(self._folder(batch_id, "handled"))
            shared_ranges(own, before).write.mode("overwrite").parquet(self._folder(batch_id, "repeated"))
        finally:
            own.unpersist()
        repeated = self.spark.read.schema(RANGES).parquet(self._folder(batch_id, "repeated"))
        return None if repeated.isEmpty() else repeated
