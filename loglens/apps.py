"""Command-line apps for the long-running pipelines (``python -m loglens <app> ...``).

* ``click-counters``: access log -> replay-safe daily course (and search) counters;
* ``service-metrics``: service log -> per-minute ERROR/WARN metric lines;
* ``resumable-count``: a consumer group's message counts, resuming from and
  committing to an offset ledger;
* ``word-counts``: words of arriving text lines, per interval, since the start,
  or per window;
* ``compact-counters``: fold a counter store's stored batches into one row
  per key (run it periodically: every batch adds a folder).

Input is a message-log table (``--table``, streamed as its files appear) or
a Kafka subscription (``--kafka`` and ``--topics``; needs the Kafka package).
``word-counts`` takes a table of text lines with their time of arrival.
Without ``--trigger`` an app processes what is available and stops; with
``--trigger "60 seconds"`` it runs until stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from loglens.operators.counters import CounterStore
from loglens.operators.offsets import group_positions, intake_cap
from loglens.sources.ledger import LedgerStore
from loglens.sources.messages import stream_messages, subscribe_topics
from loglens.streaming import jobs


def _source(spark: SparkSession, args: argparse.Namespace, start: str = "earliest") -> DataFrame:
    if args.kafka:
        cap = intake_cap() * args.partitions if args.partitions else None
        return subscribe_topics(spark, args.kafka, args.topics, starting_offsets=start, max_offsets_per_trigger=cap)
    return stream_messages(spark, args.table, max_files_per_trigger=args.max_files)


def _file_stream(parser: argparse.ArgumentParser, table: str) -> None:
    parser.add_argument("--table", help=table)
    parser.add_argument("--max-files", type=int, help="files per trigger for a table source")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of this query")
    parser.add_argument("--trigger", help='processing-time trigger such as "60 seconds"')


def _count_words(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = jobs.stream_table(spark, args.table, jobs.WORD_LINE_SCHEMA, args.max_files)
    if args.per == "interval":
        jobs.line_word_count_job(
            spark, lines, args.out, args.checkpoint, batch_seconds=args.length, processing_time=args.trigger
        )
    elif args.per == "window":
        jobs.window_word_count_job(
            spark, lines, args.out, args.checkpoint,
            length_seconds=args.length, slide_seconds=args.slide or args.length, processing_time=args.trigger,
        )
    else:
        jobs.running_word_count_job(spark, lines, args.out, args.checkpoint, args.trigger)


def _common(parser: argparse.ArgumentParser) -> None:
    _file_stream(parser, "message-log table (Parquet folder or file) to stream")
    parser.add_argument("--kafka", help="Kafka bootstrap servers")
    parser.add_argument("--topics", help="comma-separated Kafka topics")
    parser.add_argument("--partitions", type=int, help="topic partitions, to cap intake per batch and to resume at stored offsets")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loglens")
    apps = parser.add_subparsers(dest="app", required=True)

    clicks = apps.add_parser("click-counters", help="daily course and search click counters")
    _common(clicks)
    clicks.add_argument("--store", required=True, help="counter store folder")
    clicks.add_argument("--quarantine", required=True, help="folder for rejected lines")
    clicks.add_argument("--layout", choices=["A", "B"], default="A")
    clicks.add_argument("--run-id", required=True, help="name tied to this checkpoint")

    metrics = apps.add_parser("service-metrics", help="ERROR and WARN metric lines per minute")
    _common(metrics)
    metrics.add_argument("--out", required=True, help="output folder (counts, lines, quarantine)")

    resume = apps.add_parser("resumable-count", help="message counts resuming from an offset ledger")
    _common(resume)
    resume.add_argument("--ledger", required=True, help="versioned ledger folder")
    resume.add_argument("--group", required=True)
    resume.add_argument("--topic", required=True)
    resume.add_argument("--out", required=True, help="folder for per-batch counts")

    words = apps.add_parser("word-counts", help="words of arriving text lines")
    _file_stream(words, "table of text lines (line_id, source, arrival_ts, value) to stream")
    words.set_defaults(kafka=None)
    words.add_argument("--out", required=True, help="folder for per-batch counts")
    words.add_argument("--per", choices=["interval", "start", "window"], default="interval")
    words.add_argument("--length", type=int, default=5, help="seconds of an interval or window")
    words.add_argument("--slide", type=int, help="seconds between window ends (default: the length)")

    compact = apps.add_parser("compact-counters", help="fold stored counter batches into one row per key")
    compact.add_argument("--store", required=True, help="counter store folder")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"loglens-{args.app}").getOrCreate()
    if args.app == "compact-counters":
        CounterStore(spark, args.store).compact()
        return
    if not args.table and not args.kafka:
        raise SystemExit("give --table or --kafka")
    if args.app == "click-counters":
        jobs.click_counter_job(
            spark,
            _source(spark, args),
            CounterStore(spark, args.store),
            args.checkpoint,
            args.quarantine,
            layout=args.layout,
            run_id=args.run_id,
            with_search=args.layout == "A",
            processing_time=args.trigger,
        )
    elif args.app == "word-counts":
        _count_words(spark, args)
    elif args.app == "service-metrics":
        jobs.service_log_metrics_job(
            spark,
            _source(spark, args),
            args.out,
            args.checkpoint,
            processing_time=args.trigger,
        )
    else:
        ledger, start = LedgerStore(spark, args.ledger), "earliest"
        if args.kafka and args.partitions:
            positions = group_positions(ledger.read(args.group, args.topic), args.group, args.topic)
            start = jobs.starting_offsets_json(positions, args.topic, range(args.partitions))
        jobs.resumable_count_job(
            spark,
            _source(spark, args, start),
            ledger,
            args.group,
            args.topic,
            args.out,
            args.checkpoint,
            processing_time=args.trigger,
        )
    if args.trigger:
        spark.streams.awaitAnyTermination()
