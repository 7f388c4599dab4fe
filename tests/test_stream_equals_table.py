"""Stream jobs give the same final rows as the table jobs of the same meaning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_bag, data_dir, spark_rows
from thermoline.plans import kafka_jobs, sensor_jobs, stream_tables, word_jobs

PAIRS = {
    "status_split": (stream_tables.status_split_stream, sensor_jobs.status_records),
    "field_flatmap": (stream_tables.field_flatmap_stream, word_jobs.sensor_line_fields),
    "running_sum": (stream_tables.running_sum_stream, sensor_jobs.temperature_running_sum),
    "running_reduce": (stream_tables.running_reduce_stream, sensor_jobs.temperature_running_fold),
    "running_word_count": (stream_tables.running_word_count_stream, word_jobs.text_running_word_counts),
    "word_totals": (stream_tables.word_totals_stream, word_jobs.text_word_counts),
    "event_time": (stream_tables.event_time_stream, sensor_jobs.readings_with_event_time),
    "topic_print": (stream_tables.topic_print_stream, kafka_jobs.topic_print_lines),
    "topic_forward": (stream_tables.topic_forward_stream, kafka_jobs.topic_forward_records),
    "sql_upsert": (stream_tables.sql_upsert_stream, sensor_jobs.sql_table_after_upsert),
    "hash_upsert": (stream_tables.hash_upsert_stream, sensor_jobs.hash_after_upsert),
    "topic_sql_upsert": (stream_tables.topic_sql_upsert_stream, kafka_jobs.topic_sql_table_after_upsert),
    "topic_hash_upsert": (stream_tables.topic_hash_upsert_stream, kafka_jobs.topic_hash_after_upsert),
}


def _epoch(df):
    if "event_time" in df.columns:
        return df.withColumn("event_time", F.unix_micros("event_time"))
    return df


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_stream_equals_table(spark, name, scale):
    stream_job, table_job = PAIRS[name]
    folder = data_dir(scale)
    streamed = _epoch(stream_job(spark, folder))
    table = _epoch(table_job(spark, folder)).select(*streamed.columns)
    assert_same_bag(spark_rows(streamed), spark_rows(table), f"{name} at {scale}")
