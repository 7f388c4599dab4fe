"""The sensor message topic: subscription options, decoding and de-duplication.

Frames here have the Kafka source row schema (``key, value, topic, partition,
offset, timestamp, timestampType``), whether they come from a live
subscription or from an archive of the topic. An archive written at least once
repeats some records exactly; a message is identified by
``(topic, partition, offset)`` and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.operators.readings import classify_lines, parse_lines

SENSOR_TOPIC = "sensor"
OUTPUT_TOPIC = "sensor-test"
CONSUMER_GROUP_PREFIX = "consumer-test"
MESSAGE_KEY = ["topic", "partition", "offset"]
NULL_VALUE = "null_value"


def subscribe(
    spark: SparkSession,
    brokers: str,
    topic: str = SENSOR_TOPIC,
    starting_offsets: str = "latest",
    group_id_prefix: str = CONSUMER_GROUP_PREFIX,
    **options: str,
) -> DataFrame:
    """A stream of the topic's records.

    The first start reads from ``starting_offsets``; later starts resume from
    the query's checkpoint, which is where Spark keeps consumed offsets.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("groupIdPrefix", group_id_prefix)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def distinct_messages(records: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)`` of a table; archive repeats are exact copies.

    The key is near unique, so the shuffle is even. Jobs on streams take repeats out
    batch by batch instead, since this would keep state for every message ever seen.
    """
    return records.dropDuplicates(MESSAGE_KEY)


def decode_messages(records: DataFrame) -> DataFrame:
    """Message value as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    return records.withColumn("value", F.make_valid_utf8(F.col("value").cast("string")))


def messages(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """``(topic, partition, offset, timestamp, value)`` with the value decoded."""
    cols = records.select("topic", "partition", "offset", "timestamp", "value")
    if dedupe:
        cols = distinct_messages(cols)
    return decode_messages(cols)


def classify_messages(decoded: DataFrame) -> DataFrame:
    """Parse decoded messages as sensor lines; ``reason`` is ``null_value`` for tombstones."""
    classified = classify_lines(decoded)
    return classified.withColumn(
        "reason", F.when(F.col("value").isNull(), F.lit(NULL_VALUE)).otherwise(F.col("reason"))
    )


def parse_messages(decoded: DataFrame) -> DataFrame:
    """Typed readings ``(partition, offset, timestamp, id, temperature, ts_ms)``."""
    return parse_lines(decoded, keep=["partition", "offset", "timestamp"]).readings


def bad_messages(decoded: DataFrame) -> DataFrame:
    """Messages that cannot become readings, with the reason."""
    reason = F.when(F.col("value").isNull(), F.lit(NULL_VALUE)).otherwise(F.col("reason"))
    return parse_lines(decoded, keep=[]).rejected.select("partition", "offset", "value", reason.alias("reason"))


def message_quality_report(records: DataFrame) -> DataFrame:
    """Rows of an archive per outcome: ``repeat``, ``valid`` or a rejection reason.

    Repeats are counted without ordering the archive: all copies of a message
    are equal, so a message seen n times contributes one outcome and n - 1
    repeats. One grouped aggregate per message, then one per outcome, whose few rows
    are split into first copies and repeats.
    """
    per_message = (
        records.groupBy(*MESSAGE_KEY)
        .agg(F.count(F.lit(1)).alias("_copies"), F.first("value").alias("value"))
    )
    outcome = F.coalesce(F.col("reason"), F.lit("valid"))
    classified = classify_messages(decode_messages(per_message)).select(outcome.alias("outcome"), "_copies")
    per_outcome = classified.groupBy("outcome").agg(F.count("*").alias("_firsts"), F.sum(F.col("_copies") - 1).alias("_repeats"))
    firsts = F.struct("outcome", F.col("_firsts").alias("rows"))
    repeats = F.struct(F.lit("repeat").alias("outcome"), F.col("_repeats").alias("rows"))
    return (
        per_outcome.select(F.inline(F.array(firsts, repeats)))
        .groupBy("outcome")
        .agg(F.sum("rows").alias("rows"))
        .filter(F.col("rows") > 0)
    )


def outgoing_records(rendered: DataFrame, topic: str = OUTPUT_TOPIC) -> DataFrame:
    """Records for the output topic: no key, the text as UTF-8 bytes."""
    return rendered.select(
        *[c for c in rendered.columns if c != "value"],
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
    )
