"""Batch jobs over the archive of the sensor topic.

The archive has the Kafka source row schema, so the same operators serve a live
subscription; these jobs read the archive as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.operators import labelled, last_value, readings
from thermoline.sources import kafka, tables


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return kafka.messages(tables.sensor_messages(spark, data_dir))


def _last_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's last reading. Repeated messages need not be taken out: the greatest offset ignores them."""
    archive = kafka.messages(tables.sensor_messages(spark, data_dir), dedupe=False)
    return last_value.last_value_per_key_partitioned(kafka.parse_messages(archive))


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message of the topic once, value decoded as text."""
    return _decoded(spark, data_dir).select("partition", "offset", "timestamp", "value")


def topic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the valid messages, by partition and offset."""
    return kafka.parse_messages(_decoded(spark, data_dir)).select(
        "partition", "offset", "id", "temperature", "ts_ms"
    )


def topic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot become readings, with the reason."""
    return kafka.bad_messages(_decoded(spark, data_dir))


def topic_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows per outcome: repeats, tombstones, rejections and valid messages."""
    return kafka.message_quality_report(tables.sensor_messages(spark, data_dir))


def topic_last_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's last reading from the topic."""
    return _last_readings(spark, data_dir).select(
        "id", "partition", "offset", "temperature", "ts_ms"
    )


def topic_sql_table_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``temp`` after merging each sensor's last topic reading."""
    last = _last_readings(spark, data_dir)
    return last_value.merge_into_table(
        tables.sensor_temps(spark, data_dir), last_value.sql_table_rows(last), "sensor"
    )


def topic_hash_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash entries after setting each sensor's last topic temperature."""
    last = _last_readings(spark, data_dir)
    current = tables.sensor_hash(spark, data_dir).dropDuplicates(["key", "field"])
    return last_value.merge_into_table(current, last_value.hash_entries(last, "sensor"), "key", "field")


def topic_print_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-tombstone messages behind the ``kafka -> `` label."""
    decoded = _decoded(spark, data_dir).filter(F.col("value").isNotNull())
    return decoded.select(
        "partition", "offset", "value", labelled.labelled(F.col("value"), "kafka -> ").alias("line")
    )


def topic_forward_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Sensor(...)`` text of each valid message, for the output topic."""
    parsed = kafka.parse_messages(_decoded(spark, data_dir))
    return parsed.select(
        "partition", "offset",
        readings.sensor_text(F.col("id"), F.col("temperature"), F.col("ts_ms")).alias("value"),
    )


def output_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records for topic ``sensor-test`` from the landed sensor lines."""
    lines = tables.reading_lines(spark, data_dir).select("line_id", "value")
    rendered = readings.render_readings(readings.parse_readings(lines))
    return kafka.outgoing_records(rendered).select("line_id", "topic", "key", "value")


def topic_partition_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose readings appear in more than one topic partition, per partition."""
    parsed = kafka.parse_messages(_decoded(spark, data_dir))
    return last_value.partition_moves(parsed).select(
        "id", "partition", "first_offset", "last_offset", "first_timestamp", "readings"
    )
