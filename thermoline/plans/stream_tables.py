"""The streaming jobs run over stored tables read as streams.

Each function streams a stored table (every file present, then stop), runs the
job into fresh folders below the session's work folder, and returns the job's
main output read back as a table. Line order is the table's ``line_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from thermoline.operators import history, last_value
from thermoline.plans import stream_jobs
from thermoline.session import fresh_folder
from thermoline.sinks.outputs import FolderPublisher
from thermoline.sinks.snapshots import SnapshotTable
from thermoline.sources import tables
from thermoline.streaming.runner import stream_partitions


def _sized(job):
    """Run ``job`` with state partitions sized to the cluster's parallelism."""

    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        with stream_partitions(spark):
            return job(spark, data_dir)

    run.__name__ = job.__name__
    run.__doc__ = job.__doc__
    return run


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_folder(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def _drop_batch(df: DataFrame) -> DataFrame:
    return df.drop("batch")


@_sized
def status_split_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status records from the sensor routing job over the sensor lines stream."""
    out, ck = _folders(spark, "sensor_status_split")
    outputs = stream_jobs.sensor_status_split(tables.stream_table(spark, data_dir, "reading_lines"), out, ck)
    return _drop_batch(outputs.read(spark, "status"))


@_sized
def field_flatmap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fields from the field splitting job over the sensor lines stream."""
    out, ck = _folders(spark, "sensor_field_flatmap")
    outputs = stream_jobs.sensor_field_flatmap(tables.stream_table(spark, data_dir, "reading_lines"), out, ck)
    return _drop_batch(outputs.read(spark, "fields"))


@_sized
def running_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running temperature sums from the stream job."""
    out, ck = _folders(spark, "running_sum_stream")
    outputs = stream_jobs.running_sum_job(tables.stream_table(spark, data_dir, "reading_lines"), out, ck)
    return _drop_batch(outputs.read(spark, "running"))


@_sized
def running_reduce_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running folds from the stream job."""
    out, ck = _folders(spark, "running_reduce_stream")
    outputs = stream_jobs.running_reduce_job(tables.stream_table(spark, data_dir, "reading_lines"), out, ck)
    return _drop_batch(outputs.read(spark, "running"))


@_sized
def running_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word totals at every occurrence from the stream job over text lines."""
    out, ck = _folders(spark, "running_word_count_stream")
    outputs = stream_jobs.running_word_count_job(tables.stream_table(spark, data_dir, "text_lines"), out, ck)
    return _drop_batch(outputs.read(spark, "counts"))


@_sized
def word_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest word totals from the update-mode stream job over text lines."""
    out, ck = _folders(spark, "word_count_stream_totals")
    outputs = stream_jobs.word_totals_job(tables.stream_table(spark, data_dir, "text_lines"), out, ck)
    return stream_jobs.latest_word_totals(outputs, spark)


@_sized
def event_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with event time and a one-second watermark from the stream job."""
    out, ck = _folders(spark, "event_time_watermark_stream")
    outputs = stream_jobs.event_time_job(tables.stream_table(spark, data_dir, "reading_lines"), out, ck)
    return _drop_batch(outputs.read(spark, "readings"))


@_sized
def topic_print_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled messages from the topic echo job over the topic archive stream."""
    out, ck = _folders(spark, "kafka_sensor_print")
    outputs = stream_jobs.kafka_print_job(tables.stream_table(spark, data_dir, "sensor_messages"), out, ck)
    return _drop_batch(outputs.read(spark, "messages"))


@_sized
def topic_forward_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forwarded ``Sensor(...)`` records from the topic to topic job."""
    out, ck = _folders(spark, "kafka_sensor_forward")
    outputs = stream_jobs.kafka_forward_job(tables.stream_table(spark, data_dir, "sensor_messages"), out, ck)
    return _drop_batch(outputs.read(spark, "forward"))


@_sized
def reading_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that the publishing job sends for the sensor lines stream, kept in a folder instead of a topic."""
    out, ck = _folders(spark, "kafka_sink")
    published = os.path.join(out, "published")
    stream_jobs.reading_publish_job(tables.stream_table(spark, data_dir, "reading_lines"), FolderPublisher(published), out, ck)
    return spark.read.schema("line_id BIGINT, topic STRING, key BINARY, value BINARY").parquet(os.path.join(published, "batch=*"))


@_sized
def topic_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperatures per sensor from the topic archive stream."""
    out, ck = _folders(spark, "topic_hourly_temperatures")
    totals = stream_jobs.topic_hourly_job(tables.stream_table(spark, data_dir, "sensor_messages"), out, ck)
    return history.hourly_temperatures(totals.latest())


@_sized
def sql_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``temp`` after the sensor lines stream is upserted into it."""
    root = fresh_folder(spark, "sensor_sql_upsert")
    store = SnapshotTable(spark, os.path.join(root, "temp"), ["sensor"], tables.sensor_temps(spark, data_dir))
    stream_jobs.sensor_upsert_job(
        tables.stream_table(spark, data_dir, "reading_lines"), store, stream_jobs.sql_rows,
        os.path.join(root, "checkpoint"), os.path.join(root, "out"),
    )
    return store.latest()


@_sized
def hash_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash entries after the sensor lines stream is set into hash ``sensor``."""
    root = fresh_folder(spark, "sensor_hash_upsert")
    initial = tables.sensor_hash(spark, data_dir).dropDuplicates(["key", "field"])
    store = SnapshotTable(spark, os.path.join(root, "hash"), ["key", "field"], initial)
    stream_jobs.sensor_upsert_job(
        tables.stream_table(spark, data_dir, "reading_lines"), store, stream_jobs.hash_rows("sensor"),
        os.path.join(root, "checkpoint"), os.path.join(root, "out"),
    )
    return store.latest()


def _topic_upsert(spark: SparkSession, data_dir: str, name: str, store_of, entries) -> DataFrame:
    root = fresh_folder(spark, name)
    candidates = stream_jobs.topic_candidates(spark, os.path.join(root, "candidates"))
    store = store_of(root)
    stream_jobs.topic_upsert_job(
        tables.stream_table(spark, data_dir, "sensor_messages"), candidates, store, entries,
        os.path.join(root, "checkpoint"), os.path.join(root, "out"),
    )
    return store.latest()


@_sized
def topic_sql_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``temp`` after the topic stream is upserted into it."""
    return _topic_upsert(
        spark, data_dir, "kafka_sql_upsert",
        lambda root: SnapshotTable(spark, os.path.join(root, "temp"), ["sensor"], tables.sensor_temps(spark, data_dir)),
        last_value.sql_table_rows,
    )


@_sized
def topic_hash_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash entries after the topic stream is set into hash ``sensor``."""
    initial = tables.sensor_hash(spark, data_dir).dropDuplicates(["key", "field"])
    return _topic_upsert(
        spark, data_dir, "kafka_hash_upsert",
        lambda root: SnapshotTable(spark, os.path.join(root, "hash"), ["key", "field"], initial),
        stream_jobs.hash_rows("sensor"),
    )
