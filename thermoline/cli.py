"""Command-line entry points for the jobs that take input and output locations.

    python -m thermoline.cli file-word-count INPUT OUTPUT
    python -m thermoline.cli line-stream-word-count SOURCE CHECKPOINT OUTPUT [--text]
    python -m thermoline.cli sensor-status-split SOURCE CHECKPOINT OUTPUT [--text]
    python -m thermoline.cli sensor-field-flatmap SOURCE CHECKPOINT OUTPUT [--text]
    python -m thermoline.cli sensor-folder-load SOURCE CHECKPOINT OUTPUT
    python -m thermoline.cli sensor-sql-upsert SOURCE CHECKPOINT OUTPUT --jdbc-url URL [--text]
    python -m thermoline.cli sensor-hash-upsert SOURCE CHECKPOINT OUTPUT --client MODULE:FUNCTION [--text]
    python -m thermoline.cli publish-readings SOURCE CHECKPOINT OUTPUT --brokers BROKERS [--to-topic TOPIC] [--text]
    python -m thermoline.cli topic-print BROKERS CHECKPOINT OUTPUT
    python -m thermoline.cli topic-forward BROKERS CHECKPOINT OUTPUT [--to-topic TOPIC]
    python -m thermoline.cli topic-hourly-temperatures BROKERS CHECKPOINT OUTPUT
    python -m thermoline.cli topic-sql-upsert BROKERS CHECKPOINT OUTPUT --jdbc-url URL
    python -m thermoline.cli topic-hash-upsert BROKERS CHECKPOINT OUTPUT --client MODULE:FUNCTION

Stream sources are folders of landed Parquet line files with ``line_id`` and
``value`` columns, or, with ``--text``, folders of text files read in landing
order. Everything present is processed and the job stops; running again with
the same checkpoint processes only what arrived since.

The SQL user and password are read from the environment variables ``JDBC_USER`` and
``JDBC_PASSWORD``. ``--client`` names a function that connects to the key-value store.
"""

from __future__ import annotations

import argparse
import importlib
import os
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from thermoline.plans import stream_jobs, text_jobs
from thermoline.session import build_session
from thermoline.sinks.outputs import TopicPublisher
from thermoline.sinks.upsert import HashUpsert, JdbcUpsert
from thermoline.sources import kafka
from thermoline.sources.tables import READING_LINES_SCHEMA
from thermoline.streaming.runner import stream_partitions

LINE_JOBS = {
    "line-stream-word-count": stream_jobs.running_word_count_job,
    "sensor-status-split": stream_jobs.sensor_status_split,
    "sensor-field-flatmap": stream_jobs.sensor_field_flatmap,
}
TOPIC_JOBS = {"topic-print": stream_jobs.kafka_print_job, "topic-hourly-temperatures": stream_jobs.topic_hourly_job}
UPSERTS = ("sensor-sql-upsert", "sensor-hash-upsert", "topic-sql-upsert", "topic-hash-upsert")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="thermoline")
    sub = parser.add_subparsers(dest="job", required=True)
    count = sub.add_parser("file-word-count")
    count.add_argument("source")
    count.add_argument("output")
    for name in (*LINE_JOBS, "sensor-folder-load", "publish-readings", *TOPIC_JOBS, "topic-forward", *UPSERTS):
        job = sub.add_parser(name)
        topic = name.startswith("topic-")
        job.add_argument("source", metavar="BROKERS" if topic else "SOURCE")
        job.add_argument("checkpoint")
        job.add_argument("output")
        if topic:
            job.add_argument("--topic", default=kafka.SENSOR_TOPIC)
            job.add_argument("--starting-offsets", default="latest", help="where the first start reads from")
        else:
            job.add_argument("--max-files-per-trigger", type=int, default=None)
            job.add_argument("--text", action="store_true", help="the source is a folder of text files")
        if name == "publish-readings":
            job.add_argument("--brokers", required=True)
        if name in ("topic-forward", "publish-readings"):
            job.add_argument("--to-topic", default=kafka.OUTPUT_TOPIC)
        if name.endswith("sql-upsert"):
            job.add_argument("--jdbc-url", required=True)
            job.add_argument("--table", default="temp")
            job.add_argument("--dialect", default="mysql", choices=["mysql", "postgresql", "ansi"])
        if name.endswith("hash-upsert"):
            job.add_argument("--client", required=True, metavar="MODULE:FUNCTION")
            job.add_argument("--hash", default="sensor")
    return parser


def _lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.text:
        landing = os.path.join(args.checkpoint, "landing")
        return stream_jobs.land_text_folder(spark, args.source, os.path.join(args.output, "landed"), landing, args.max_files_per_trigger)
    reader = spark.readStream.schema(READING_LINES_SCHEMA)
    if args.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(args.max_files_per_trigger))
    return reader.parquet(args.source)


def _store(args: argparse.Namespace) -> tuple[Any, Any]:
    """The store that an upsert job writes, and how its rows are made."""
    if args.job.endswith("sql-upsert"):
        user, password = os.environ.get("JDBC_USER"), os.environ.get("JDBC_PASSWORD")
        return JdbcUpsert(args.jdbc_url, args.table, user=user, password=password, dialect=args.dialect), stream_jobs.sql_rows
    module, _, function = args.client.partition(":")
    return HashUpsert(getattr(importlib.import_module(module), function)), stream_jobs.hash_rows(args.hash)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job == "file-word-count":
        text_jobs.file_word_count(spark, args.source, args.output)
    elif args.job == "sensor-folder-load":
        stream_jobs.sensor_folder_load_job(spark, args.source, args.output, args.checkpoint, args.max_files_per_trigger)
    elif args.job == "line-stream-word-count" and args.text:
        stream_jobs.text_folder_word_count_job(spark, args.source, args.output, args.checkpoint, args.max_files_per_trigger)
    elif args.job in LINE_JOBS:
        LINE_JOBS[args.job](_lines(spark, args), args.output, os.path.join(args.checkpoint, "job"))
    elif args.job == "publish-readings":
        publish = TopicPublisher(args.brokers)
        stream_jobs.reading_publish_job(_lines(spark, args), publish, args.output, os.path.join(args.checkpoint, "job"), args.to_topic)
    elif args.job.startswith("sensor-"):
        store, rows = _store(args)
        stream_jobs.sensor_upsert_job(_lines(spark, args), store, rows, os.path.join(args.checkpoint, "job"), args.output)
    else:
        records = kafka.subscribe(spark, args.source, args.topic, args.starting_offsets)
        if args.job in TOPIC_JOBS:
            TOPIC_JOBS[args.job](records, args.output, args.checkpoint)
        elif args.job == "topic-forward":
            stream_jobs.kafka_forward_job(records, args.output, args.checkpoint, TopicPublisher(args.source), args.to_topic)
        else:
            store, rows = _store(args)
            candidates = stream_jobs.topic_candidates(spark, os.path.join(args.checkpoint, "candidates"))
            stream_jobs.topic_upsert_job(records, candidates, store, rows, os.path.join(args.checkpoint, "job"), args.output)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(f"thermoline-{args.job}")
    with stream_partitions(spark):
        run(spark, args)


if __name__ == "__main__":
    main()
