"""Readers for the stored tables, with declared schemas (never inferred).

Jobs select only the columns they use, so Parquet scans read just those
columns; filters on stored columns (a line_id range, a topic partition) are
pushed into the scan by Catalyst. A table is a Parquet file or folder named
``<name>.parquet`` under a data folder.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrame, SparkSession

READING_LINES_SCHEMA = "line_id BIGINT, file STRING, line_no INT, value STRING"
TEXT_LINES_SCHEMA = "line_id BIGINT, file STRING, line_no INT, value STRING"
SENSOR_MESSAGES_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
SENSOR_TEMPS_SCHEMA = "sensor STRING, temp DOUBLE"
SENSOR_HASH_SCHEMA = "key STRING, field STRING, value STRING"

SCHEMAS = {
    "reading_lines": READING_LINES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "sensor_messages": SENSOR_MESSAGES_SCHEMA,
    "sensor_temps": SENSOR_TEMPS_SCHEMA,
    "sensor_hash": SENSOR_HASH_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table as a batch DataFrame with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream: every file present now, then new ones.

    File stream sources list folders or glob patterns; a table kept as a single
    file is given as a glob that matches exactly that file.
    """
    path = table_path(data_dir, name)
    if os.path.isfile(path):
        path = glob.escape(path[:-1]) + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages")


def sensor_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_temps")


def sensor_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_hash")
