"""Command-line runner.

Batch jobs are named ``<module>.<function>`` from :mod:`cellar.plans`, e.g.::

    python -m cellar batch camera_reports.camera_day_counts --tables /data/tables --out /data/out/day_counts

Streams run until stopped (or, with ``--once``, until the input available now
is processed)::

    python -m cellar ingest --kafka broker:9092 --topics camera-events --store /shared/store --checkpoint /shared/ck/ingest
    python -m cellar key-counts --kafka broker:9092 --topics camera-events --out /shared/counts --checkpoint /shared/ck/counts
    python -m cellar traffic --kafka broker:9092 --topics camera-events --out /shared/traffic --checkpoint /shared/ck/traffic
    python -m cellar archive --kafka broker:9092 --topics camera-events --out /shared/archive --checkpoint /shared/ck/archive
    python -m cellar echo --host 0.0.0.0 --port 9999 --out /shared/lines --checkpoint /shared/ck/echo

``--kafka-option name=value`` (any number of times) passes a consumer setting
on as it is, such as ``kafka.security.protocol=SASL_SSL`` for a secured cluster.
``--replay <folder>`` (with ``--replay-glob`` to pick files) reads Parquet
files with the record schema instead of Kafka.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from cellar.sources import store
from cellar.sources.streams import kafka_records, replay_files
from cellar.streaming import archive, counts, echo, ingest


def _batch(spark: SparkSession, args: argparse.Namespace) -> None:
    module_name, _, func_name = args.job.rpartition(".")
    module = importlib.import_module(f"cellar.plans.{module_name}")
    job = getattr(module, func_name)
    result = job(spark, args.tables)
    result.write.mode("errorifexists").format(args.format).save(args.out)


def _records(spark: SparkSession, args: argparse.Namespace, starting: str):
    if args.replay:
        return replay_files(spark, args.replay, file_glob=args.replay_glob, max_files_per_trigger=args.max_files_per_trigger)
    return kafka_records(
        spark,
        args.kafka,
        args.topics,
        starting_offsets=starting,
        min_partitions=args.min_partitions,
        max_offsets_per_trigger=args.max_offsets_per_trigger,
        options=dict(args.kafka_option),
    )


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not (name and equals):
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    return name, value


def _interval(args: argparse.Namespace, default: str) -> str | None:
    return None if args.once else (args.interval or default)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cellar")
    sub = parser.add_subparsers(dest="command", required=True)

    b = sub.add_parser("batch", help="run one batch job and write its result")
    b.add_argument("job")
    b.add_argument("--tables", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--format", default="parquet")

    for name in ("ingest", "key-counts", "traffic", "archive"):
        s = sub.add_parser(name)
        s.add_argument("--kafka")
        s.add_argument("--topics")
        s.add_argument("--kafka-option", type=_setting, action="append", default=[], metavar="NAME=VALUE")
        s.add_argument("--replay")
        s.add_argument("--replay-glob")
        s.add_argument("--max-files-per-trigger", type=int)
        s.add_argument("--min-partitions", type=int)
        s.add_argument("--max-offsets-per-trigger", type=int)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--interval")
        s.add_argument("--once", action="store_true")
        if name == "ingest":
            s.add_argument("--store", required=True)
        else:
            s.add_argument("--out", required=True)

    e = sub.add_parser("echo")
    e.add_argument("--host", required=True)
    e.add_argument("--port", type=int, required=True)
    e.add_argument("--out", required=True)
    e.add_argument("--checkpoint", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cellar-{args.command}").getOrCreate()
    if args.command == "batch":
        _batch(spark, args)
    elif args.command == "ingest":
        store.ensure_catalog(spark, ingest.camera_table_definition(spark), args.store)
        query = ingest.start_camera_ingest(
            _records(spark, args, "latest"), args.store, args.checkpoint, _interval(args, ingest.BATCH_INTERVAL)
        )
        query.awaitTermination()
    elif args.command == "key-counts":
        query = counts.start_key_counts(
            _records(spark, args, "earliest"), args.out, args.checkpoint, _interval(args, counts.BATCH_INTERVAL)
        )
        query.awaitTermination()
    elif args.command == "traffic":
        query = counts.start_hourly_traffic(
            _records(spark, args, "earliest"),
            args.out,
            args.checkpoint,
            _interval(args, counts.BATCH_INTERVAL),
            dedupe_positions=bool(args.replay),
        )
        query.awaitTermination()
    elif args.command == "archive":
        query = archive.start_topic_archive(
            _records(spark, args, "earliest"), args.out, args.checkpoint, _interval(args, archive.BATCH_INTERVAL)
        )
        query.awaitTermination()
    elif args.command == "echo":
        echo.start_socket_echo(spark, args.host, args.port, args.out, args.checkpoint).awaitTermination()


if __name__ == "__main__":
    main()
