"""Streaming jobs: click counters, service-log metrics, word counts, state and resumption.

Each job reads a stream, processes every micro-batch as an ordinary
DataFrame inside ``foreachBatch`` and stores its results per batch (see
:mod:`loglens.streaming.runner`). Redelivered copies of a message are
removed, also across batches (:mod:`loglens.streaming.handled`); a replayed batch
overwrites its own earlier output; the checkpoint carries the stream's position (and any
Spark state) across restarts.

Counts that are per batch interval (5-second word counts, one-minute level
counts) are keyed by the interval of the message's own timestamp, not by the
micro-batch that happened to read it; readers add up the stored partial
counts of an interval, so the totals do not depend on how the stream was cut
into micro-batches.
"""

from __future__ import annotations

import json
import operator
import posixpath
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from loglens.functions.text import trim_controls, utf8_text
from loglens.functions.time import bucket_start
from loglens.operators import blocklist as bl
from loglens.operators import clicks as clk
from loglens.operators import logs as lg
from loglens.operators import offsets as off
from loglens.operators import words as wd
from loglens.operators.counters import CounterStore
from loglens.session import ANY_AGE, list_children, make_folder, stream_source_path
from loglens.sources.ledger import LedgerStore
from loglens.sources.messages import (
    MESSAGE_KEY,
    distinct_messages,
    filter_topics,
    read_messages,
    stream_messages,
    stream_slices,
)
from loglens.streaming.handled import HandledOffsets
from loglens.streaming.runner import BatchOutputs, DailyOutputs, run_stream, state_in_rocksdb

# Words and intervals that one task counts before it passes them on.
WORDS_HELD = 500_000
# Intervals of a word that are stored as one value of its keyed state.
INTERVALS_PER_RUN = 1000
REJECT_SCHEMA = "topic STRING, partition INT, offset BIGINT, reject_reason STRING"
WORD_LINE_SCHEMA = "line_id BIGINT, source STRING, arrival_ts TIMESTAMP, value STRING"
VISIT_SCHEMA = "line_id BIGINT, arrival_ts TIMESTAMP, value STRING"
BATCH_WORDS_SCHEMA = "batch_start TIMESTAMP, word STRING, total BIGINT"
WINDOW_WORDS_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, total BIGINT"


def stream_table(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table (folder or single file) with a fixed schema."""
    folder, glob = stream_source_path(spark, path)
    reader = spark.readStream.schema(schema).format("parquet").option("maxFileAge", ANY_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


# --- click counters ---------------------------------------------------------


def click_counter_job(
    spark: SparkSession,
    source: str | DataFrame,
    store: CounterStore,
    checkpoint: str,
    quarantine: str,
    *,
    layout: str = "A",
    run_id: str = "clicks",
    with_search: bool = True,
    processing_time: str | None = None,
) -> None:
    """Maintain daily course (and referring-host) click counters from an access-log stream.

    Copies of a message count once, in whichever micro-batches they arrive.

    Each micro-batch is parsed once into narrow rows (message key, reject
    reason, counter keys) that stay in memory for its outputs: rejected
    lines go to ``quarantine`` with their reason, course clicks are counted
    per ``yyyyMMdd_course`` (counter ``course``) and, for layout A, per
    ``yyyyMMdd_host_course`` (counter ``search``), and both sets of
    increments are stored in one write under ``(run_id, batch_id)``. Late
    clicks count for their own day: there is no watermark.
    """
    stream = stream_messages(spark, source) if isinstance(source, str) else source
    rejects = BatchOutputs(spark, quarantine, REJECT_SCHEMA)

    handled = HandledOffsets(spark, checkpoint)
    counters = {"course": "course_key"} | ({"search": "search_key"} if with_search else {})

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = clk.parse_clicks(batch, layout)
        keyed = clk.counter_keys(parsed, with_search).persist()
        try:
            rows = distinct_messages(handled.new_only(keyed, batch_id)).persist()
            try:
                rejects.write(rows.where(F.col("reject_reason").isNotNull()).select(*MESSAGE_KEY, "reject_reason"), batch_id)
                keys = F.array(*[F.struct(F.lit(c).alias("counter"), F.col(k).alias("row_key")) for c, k in counters.items()])
                added = rows.where(F.col("course_key").isNotNull()).select(F.inline(keys)).where(F.col("row_key").isNotNull())
                store.write_batch(added.groupBy("counter", "row_key").agg(F.count(F.lit(1)).alias("delta")), run_id, batch_id)
            finally:
                rows.unpersist()
        finally:
            keyed.unpersist()

    run_stream(stream, process, checkpoint, processing_time=processing_time, name=None)


# --- service-log metrics -----------------------------------------------------

LEVEL_COUNT_SCHEMA = "batch_start TIMESTAMP, host_name STRING, service_name STRING, log_type STRING, num BIGINT"


def _count_day() -> Column:
    return F.date_format("batch_start", "yyyy-MM-dd").alias("day")


def service_log_metrics_job(
    spark: SparkSession,
    source: str | DataFrame,
    out_path: str,
    checkpoint: str,
    *,
    batch_seconds: int = 60,
    processing_time: str | None = None,
) -> DailyOutputs:
    """Export ERROR and WARN counts per minute, host, service and level as metric lines.

    For each micro-batch: parse (lines with fewer than five fields go to
    ``<out>/quarantine``), keep levels exactly ``ERROR`` or ``WARN``, count
    per one-minute interval of arrival, then store the counts by UTC day under
    ``<out>/counts``. The line-protocol text lies under ``<out>/lines``, by UTC
    day, too: new counts replace their day's lines, so a minute read in several
    batches has one line with its full count. Other days are not read. A job that
    runs on does so after every micro-batch. One that reads what is available does
    so once at its end, also for batches of a run that was stopped before.
    """
    stream = stream_messages(spark, source) if isinstance(source, str) else source
    handled = HandledOffsets(spark, checkpoint)
    counts_out = DailyOutputs(spark, posixpath.join(out_path, "counts"), LEVEL_COUNT_SCHEMA)
    rejects = BatchOutputs(
        spark, posixpath.join(out_path, "quarantine"), REJECT_SCHEMA
    )
    lines_path, exported_path = posixpath.join(out_path, "lines"), posixpath.join(out_path, "exported")
    done = [int(n[9:]) for n in list_children(spark, exported_path) if n.startswith("batch_id=")]
    pending = max(done, default=-1) + 1  # the first batch whose counts the lines may lack

    def process(batch: DataFrame, batch_id: int) -> None:
        nonlocal pending
        pending = min(pending, batch_id)  # a batch may be run again
        parsed = lg.parse_service_logs(batch).select(*MESSAGE_KEY, "timestamp", *lg.COUNTED_COLUMNS, "reject_reason").persist()
        try:
            rows = handled.new_only(parsed, batch_id)
            bad = rows.where(F.col("reject_reason").isNotNull()).select(*MESSAGE_KEY, "reject_reason")
            rejects.write(distinct_messages(bad), batch_id)
            good = distinct_messages(rows.where(F.col("reject_reason").isNull()).drop("reject_reason"))
            counts_out.write(lg.level_counts(lg.alert_rows(good), batch_seconds).select("*", _count_day()), batch_id)
        finally:
            parsed.unpersist()
        if processing_time:
            export()
            pending = batch_id + 1

    def export() -> int:
        days, last = counts_out.days_since(pending)
        if days:
            write_metric_lines(counts_out, days, lines_path)
        return last

    run_stream(stream, process, checkpoint, processing_time=processing_time)
    if not processing_time:
        last = export()
        if last >= pending:
            make_folder(spark, posixpath.join(exported_path, f"batch_id={last}"))
    return counts_out


def write_metric_lines(counts_out: DailyOutputs, days: list[str], path: str) -> None:
    """Replace the metric lines of ``days`` by those of all counts stored for them.

    A line end inside a name is written as a backslash and a letter.
    """
    text = F.replace(F.replace("line", F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    lines = merged_level_counts(counts_out, days).select(text.alias("value"), _count_day()).repartition("day")
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").text(path)


def merged_level_counts(counts_out: DailyOutputs, days: list[str] | None = None) -> DataFrame:
    """Level counts per interval with metric lines, adding partial counts of an interval."""
    merged = counts_out.read(days).groupBy("batch_start", "host_name", "service_name", "log_type").agg(
        F.sum("num").cast("bigint").alias("num")
    )
    return lg.with_metric_lines(merged)


# --- topic delivery and word counts -----------------------------------------


def topic_delivery_job(
    spark: SparkSession,
    source: DataFrame,
    topics: str,
    out_path: str,
    checkpoint: str,
    processing_time: str | None = None,
) -> BatchOutputs:
    """Deliver each message of the listed topics once, with its text value."""
    handled = HandledOffsets(spark, checkpoint)
    out = BatchOutputs(
        spark, out_path, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value STRING"
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        taken = batch.select(*MESSAGE_KEY, "timestamp", "value").persist()
        try:
            msgs = handled.new_only(taken, batch_id).withColumn("value", utf8_text(F.col("value")))
            out.write(distinct_messages(msgs), batch_id)
        finally:
            taken.unpersist()

    run_stream(filter_topics(source, topics), process, checkpoint, processing_time=processing_time)
    return out


def message_word_count_job(
    spark: SparkSession,
    source: DataFrame,
    topic: str,
    out_path: str,
    checkpoint: str,
    *,
    trim_bodies: bool = False,
    batch_seconds: int = 5,
    processing_time: str | None = None,
) -> BatchOutputs:
    """Count the words of a topic's message values per interval of arrival.

    With ``trim_bodies`` each value is first trimmed of leading and trailing
    characters at or below U+0020, as for pushed event bodies.
    """
    out = BatchOutputs(spark, out_path, BATCH_WORDS_SCHEMA)
    handled = HandledOffsets(spark, checkpoint)

    def process(batch: DataFrame, batch_id: int) -> None:
        taken = batch.select(*MESSAGE_KEY, "timestamp", "value").persist()
        try:
            msgs = distinct_messages(handled.new_only(taken, batch_id))
            text = utf8_text(F.col("value"))
            if trim_bodies:
                text = trim_controls(text)
            lines = msgs.select(bucket_start(F.col("timestamp"), batch_seconds).alias("batch_start"), text.alias("line"))
            words = wd.words_only(lines.where(F.col("line").isNotNull()), "line", ["batch_start"])
            out.write(wd.word_counts(words, ["batch_start"]), batch_id)
        finally:
            taken.unpersist()

    run_stream(source.where(F.col("topic") == topic), process, checkpoint, processing_time=processing_time)
    return out


def merged_batch_words(out: BatchOutputs) -> DataFrame:
    """Per interval and word, the sum of the stored partial counts."""
    return out.read().groupBy("batch_start", "word").agg(F.sum("total").cast("bigint").alias("total"))


def line_word_count_job(
    spark: SparkSession,
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    *,
    batch_seconds: int = 5,
    use_sql: bool = False,
    processing_time: str | None = None,
) -> BatchOutputs:
    """Count words of a text-line stream per interval of ``arrival_ts``; no carry-over.

    With ``use_sql`` each micro-batch's words are registered as a temporary
    view and counted with a SQL statement.
    """
    out = BatchOutputs(spark, out_path, BATCH_WORDS_SCHEMA)
    view = f"batch_words_{abs(hash(out_path)) % 10**9}"

    def process(batch: DataFrame, batch_id: int) -> None:
        staged = batch.select(bucket_start(F.col("arrival_ts"), batch_seconds).alias("batch_start"), "value")
        words = wd.words_only(staged, "value", ["batch_start"])
        if use_sql:
            words.createOrReplaceTempView(view)
            counts = words.sparkSession.sql(
                f"SELECT batch_start, word, count(*) AS total FROM {view} GROUP BY batch_start, word"
            )
        else:
            counts = wd.word_counts(words, ["batch_start"])
        out.write(counts, batch_id)

    run_stream(lines, process, checkpoint, processing_time=processing_time)
    return out


def jdbc_word_count_job(
    spark: SparkSession,
    lines: DataFrame,
    url: str,
    table: str,
    checkpoint: str,
    *,
    properties: dict | None = None,
    batch_seconds: int = 5,
    processing_time: str | None = None,
) -> None:
    """Append each batch's ``(word, wordcount)`` rows to a SQL table over JDBC.

    Rows are inserted through the JDBC writer, which binds values as
    parameters. Nothing is merged: a word gets one row per interval it
    occurs in, and a retried batch may insert its rows again.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        staged = batch.select(bucket_start(F.col("arrival_ts"), batch_seconds).alias("batch_start"), "value")
        counts = wd.word_counts(wd.words_only(staged, "value", ["batch_start"]), ["batch_start"])
        rows = counts.select("word", F.col("total").alias("wordcount"))
        rows.write.mode("append").jdbc(url, table, properties=properties or {})

    run_stream(lines, process, checkpoint, processing_time=processing_time)


# --- running totals, keyed state and windows -----------------------------------


def running_word_count_job(
    spark: SparkSession,
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    processing_time: str | None = None,
) -> BatchOutputs:
    """Keep a total per word since the stream started; store a full snapshot every batch.

    The totals are Spark streaming state in ``complete`` output mode: they
    live in the checkpoint and are restored on restart, and words never
    expire.
    """
    out = BatchOutputs(spark, out_path, "word STRING, total BIGINT")
    totals = wd.words_only(lines, "value").groupBy("word").agg(F.count(F.lit(1)).alias("total"))

    def process(batch: DataFrame, batch_id: int) -> None:
        out.write(batch.select("word", "total"), batch_id)

    run_stream(totals, process, checkpoint, processing_time=processing_time, output_mode="complete")
    return out


class _IntervalFold(StatefulProcessor):
    """A word's count in every interval, and its state after each, folded in time order.

    The last interval is stored by itself: counts for it or for later ones need nothing else.
    Earlier intervals are stored in runs of many, since each call to the state store costs far
    more than an interval's count. Counts for an earlier interval add a run of their own and
    change all states from there on, which are folded anew from all runs.
    """

    def __init__(self, fold: Callable[[int, int], int] | None):
        self.fold = fold or operator.add

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.runs = handle.getMapState("runs", "number BIGINT", "starts ARRAY<BIGINT>, counts ARRAY<BIGINT>")
        self.last = handle.getValueState("last", "batch_start BIGINT, before BIGINT, n BIGINT, runs BIGINT")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        new: Counter[int] = Counter()
        for row in rows:
            new[row.batch_start] += row.n
        changed, total, runs = min(new), 0, 0
        counts = new
        if stored := self.last.get():
            last, before, n, runs = stored
            new[last] += n
            if changed < last:
                counts = new.copy()
                for starts, numbers in self.runs.values():
                    counts.update(dict(zip(starts, numbers, strict=True)))
            else:
                total = before
        out = []
        for start in sorted(counts):
            before, total = total, int(self.fold(total, counts[start]))
            if start >= changed:
                out.append(Row(batch_start=start, word=key[0], total=total))
        *earlier, last = sorted(new)
        for i in range(0, len(earlier), INTERVALS_PER_RUN):
            run = earlier[i : i + INTERVALS_PER_RUN]
            self.runs.updateValue((runs,), (run, [new[start] for start in run]))
            runs += 1
        self.last.update((last, before, new[last], runs))
        yield from out

    def close(self) -> None:
        pass


def keyed_state_update_job(
    spark: SparkSession,
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    *,
    fold: Callable[[int, int], int] | None = None,
    batch_seconds: int = 5,
    processing_time: str | None = None,
) -> BatchOutputs:
    """Fold each interval's word counts into per-word state with ``fold``; emit changed words.

    ``fold(state, count)`` returns the new state; without one, counts are
    added. A caller's fold must be importable on the executors.

    Words are first counted per interval inside every task (``mapInArrow``,
    no shuffle), so a very frequent word reaches the stateful step as a few
    partial counts rather than all its occurrences. Intervals pass through
    Python as microseconds since 1970, which no session time zone changes.
    The stateful step keeps a word's count in every interval, folds them in time
    order, and emits ``(batch_start, word, total)`` with the state after each
    interval that changed. An interval that is continued in a later micro-batch, or
    comes late, gives new rows for itself and what follows; :func:`latest_states`
    reads the last of each. Words absent from a micro-batch are not visited. The
    state is kept in RocksDB, which this kind of state needs.
    """
    out = BatchOutputs(spark, out_path, BATCH_WORDS_SCHEMA)
    words = wd.words_only(
        lines.where(F.col("arrival_ts").isNotNull()).select(
            F.unix_micros(bucket_start(F.col("arrival_ts"), batch_seconds)).alias("batch_start"), "value"
        ),
        "value",
        ["batch_start"],
    )

    def added(counts: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(counts).group_by(["word", "batch_start"], use_threads=False).aggregate([("n", "sum")])
        return sums.rename_columns(["word", "batch_start", "n"])

    def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            own = pa.Table.from_batches([batch]).group_by(["word", "batch_start"], use_threads=False).aggregate([([], "count_all")])
            held.append(own.rename_columns(["word", "batch_start", "n"]))
            rows += own.num_rows
            if rows > WORDS_HELD:
                held = [added(held)]
                rows = held[0].num_rows
                if rows > WORDS_HELD // 2:
                    yield from held[0].to_batches()
                    held, rows = [], 0
        if held:
            yield from added(held).to_batches()

    counted = words.mapInArrow(partial_counts, "word STRING, batch_start BIGINT, n BIGINT")

    folded = counted.groupBy("word").transformWithState(
        _IntervalFold(fold), "batch_start BIGINT, word STRING, total BIGINT", "Update", "None"
    ).withColumn("batch_start", F.timestamp_micros("batch_start"))

    def process(batch: DataFrame, batch_id: int) -> None:
        out.write(batch, batch_id)

    with state_in_rocksdb(spark):
        run_stream(folded, process, checkpoint, processing_time=processing_time, output_mode="update")
    return out


def latest_states(out: BatchOutputs) -> DataFrame:
    """``batch_start, word, total`` as the last micro-batch with that interval and word left it."""
    last = F.max_by("total", "batch_id").alias("total")
    return out.read().groupBy("batch_start", "word").agg(last)


def window_word_count_job(
    spark: SparkSession,
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    *,
    length_seconds: int,
    slide_seconds: int,
    processing_time: str | None = None,
) -> BatchOutputs:
    """Word counts per event-time window of ``arrival_ts``, kept across restarts.

    Each micro-batch stores its partial count per window and word; the stored
    partials are the job's state, so a restart continues from them and a
    late line adds to its own window without any watermark.
    """
    out = BatchOutputs(spark, out_path, WINDOW_WORDS_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        words = wd.words_only(batch, "value", ["arrival_ts"])
        out.write(wd.window_counts(words, "arrival_ts", length_seconds, slide_seconds), batch_id)

    run_stream(lines, process, checkpoint, processing_time=processing_time)
    return out


def merged_window_words(out: BatchOutputs) -> DataFrame:
    """Per window and word, the sum of the stored partial counts."""
    return out.read().groupBy("window_start", "window_end", "word").agg(
        F.sum("total").cast("bigint").alias("total")
    )


# --- blocklist ---------------------------------------------------------------


def blocklist_filter_job(
    spark: SparkSession,
    visits: DataFrame,
    blocklist: DataFrame,
    out_path: str,
    checkpoint: str,
    processing_time: str | None = None,
) -> BatchOutputs:
    """Drop visit lines whose name is blocklisted: a stream joined to a small static table.

    The stream is joined once to the broadcast list of distinct names; each
    micro-batch then stores kept lines under ``<out>/kept`` and malformed
    lines, with their reason, under ``<out>/quarantine``.
    """
    kept = BatchOutputs(spark, posixpath.join(out_path, "kept"), "line_id BIGINT, value STRING")
    rejects = BatchOutputs(
        spark, posixpath.join(out_path, "quarantine"), "line_id BIGINT, value STRING, reject_reason STRING"
    )
    names = bl.blocked_names(blocklist).select("name", F.lit(True).alias("_blocked"))
    marked = bl.parse_visits(visits.select("line_id", "value")).join(
        names, "name", "left"
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        staged = batch.persist()
        try:
            ok = staged.where(F.col("reject_reason").isNull())
            kept.write(ok.where(F.col("_blocked").isNull()).select("line_id", "value"), batch_id)
            bad = staged.where(F.col("reject_reason").isNotNull())
            rejects.write(bad.select("line_id", "value", "reject_reason"), batch_id)
        finally:
            staged.unpersist()

    run_stream(marked, process, checkpoint, processing_time=processing_time)
    return kept


# --- resumable consumption ---------------------------------------------------


def starting_offsets_json(positions: DataFrame, topic: str, partitions: Iterable[int]) -> str:
    """Kafka ``startingOffsets`` for one topic with every partition listed.

    A partition without a stored position starts at its earliest message (-2).
    """
    stored = {row["partition"]: int(row["offset"]) for row in positions.where(F.col("topic") == topic).collect()}
    return json.dumps({topic: {str(p): stored.get(p, -2) for p in sorted(partitions)}}, separators=(",", ":"))


def resumable_count_job(
    spark: SparkSession,
    source: str | DataFrame,
    ledger: LedgerStore,
    groupid: str,
    topic: str,
    out_path: str,
    checkpoint: str,
    *,
    batch_seconds: int = 10,
    processing_time: str | None = None,
) -> BatchOutputs:
    """Count a group's unread messages per interval and commit positions after each batch.

    Positions come from the group's ledger rows for ``topic``; partitions
    without a row start at their earliest message. ``source`` is a
    message-log table path or a message stream (for Kafka, start it at
    :func:`starting_offsets_json` of the positions, or at the earliest
    offsets; messages before a stored position are skipped either way). Every non-empty batch
    first stores its counts (per interval and partition), then commits the
    exclusive end offsets, merged by maximum, as a new ledger version.
    """
    out = BatchOutputs(
        spark, out_path, "batch_start TIMESTAMP, partition INT, messages BIGINT, last_offset BIGINT"
    )
    handled = HandledOffsets(spark, checkpoint)
    positions = off.group_positions(ledger.read(groupid, topic), groupid, topic)
    messages = stream_messages(spark, source) if isinstance(source, str) else source
    stream = off.unread_messages(messages.where(F.col("topic") == topic), positions)

    def process(batch: DataFrame, batch_id: int) -> None:
        taken = batch.select(*MESSAGE_KEY, "timestamp").persist()
        msgs = distinct_messages(handled.new_only(taken, batch_id)).persist()
        try:
            counts = msgs.groupBy(
                bucket_start(F.col("timestamp"), batch_seconds).alias("batch_start"), "partition"
            ).agg(F.count(F.lit(1)).alias("messages"), F.max("offset").alias("last_offset"))
            if counts.isEmpty():
                return
            out.write(counts, batch_id)
            current = off.group_positions(ledger.read(groupid, topic), groupid, topic)
            ledger.commit(off.committed_positions(current, msgs.select(*MESSAGE_KEY), groupid), groupid, topic)
        finally:
            msgs.unpersist()
            taken.unpersist()

    run_stream(stream, process, checkpoint, processing_time=processing_time)
    return out


def consumption_report(
    spark: SparkSession, source: str, ledger: LedgerStore, groupid: str, topic: str, out: BatchOutputs
) -> DataFrame:
    """Per partition of ``topic`` (in the log or the ledger): offsets consumed and the committed offset."""
    log_partitions = read_messages(spark, source).where(F.col("topic") == topic).select("partition").distinct()
    positions = off.group_positions(ledger.read(groupid, topic), groupid, topic).select("partition", F.col("offset").alias("committed_offset"))
    consumed = out.read().groupBy("partition").agg(F.sum("messages").cast("bigint").alias("consumed"))
    parts = log_partitions.unionByName(positions.select("partition")).distinct()
    return (
        parts.join(consumed, "partition", "left")
        .join(positions, "partition", "left")
        .select(
            F.lit(topic).alias("topic"),
            "partition",
            F.coalesce(F.col("consumed"), F.lit(0)).cast("bigint").alias("consumed"),
            "committed_offset",
        )
    )


def intake_job(spark: SparkSession, slices: str, out_path: str, checkpoint: str) -> BatchOutputs:
    """Record what each micro-batch takes from every partition of a log stored in slices.

    ``slices`` is a folder that :func:`loglens.sources.messages.write_offset_slices` wrote.
    """
    out = BatchOutputs(spark, out_path, "partition INT, batch_index BIGINT, messages BIGINT, first_offset BIGINT, last_offset BIGINT")

    def process(batch: DataFrame, batch_id: int) -> None:
        distinct = batch.select("partition", F.col("slice").cast("bigint").alias("batch_index"), "offset").distinct()
        taken = distinct.groupBy("partition", "batch_index").agg(
            F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
        )
        out.write(taken, batch_id)

    run_stream(stream_slices(spark, slices), process, checkpoint)
    return out


# --- file arrival -------------------------------------------------------------


def file_batches_job(
    spark: SparkSession,
    folder: str,
    out_path: str,
    checkpoint: str,
    processing_time: str | None = None,
) -> BatchOutputs:
    """Stream text files from ``folder`` one file per trigger; record each file's batch and line count.

    Files already present when the stream starts are read too, oldest first.
    """
    out = BatchOutputs(spark, out_path, "file STRING, lines BIGINT")
    stream = (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", "1")
        .option("maxFileAge", ANY_AGE)
        .load(folder)
        .select(F.col("_metadata.file_path").alias("file"))
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        out.write(batch.groupBy("file").agg(F.count(F.lit(1)).alias("lines")), batch_id)

    run_stream(stream, process, checkpoint, processing_time=processing_time)
    return out
