"""Each batch job against a DuckDB statement of its expected result.

Runs on the regular tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_bag, data_dir, duckdb_rows, spark_rows
from thermoline.plans import sensor_jobs, sensor_sql, word_jobs, word_sql

CASES = {
    "parsed_readings": (sensor_jobs.parsed_readings, sensor_sql.PARSED_READINGS),
    "quarantined_lines": (sensor_jobs.quarantined_lines, sensor_sql.QUARANTINED_LINES),
    "line_quality": (sensor_jobs.line_quality, sensor_sql.LINE_QUALITY),
    "high_with_constant": (sensor_jobs.high_with_constant, sensor_sql.HIGH_WITH_CONSTANT),
    "tagged_readings": (sensor_jobs.tagged_readings, sensor_sql.TAGGED_READINGS),
    "high_readings": (sensor_jobs.high_readings, sensor_sql.HIGH_READINGS),
    "low_readings": (sensor_jobs.low_readings, sensor_sql.LOW_READINGS),
    "readings_on_any_route": (sensor_jobs.readings_on_any_route, sensor_sql.READINGS_ON_ANY_ROUTE),
    "routes_union": (sensor_jobs.routes_union, sensor_sql.ROUTES_UNION),
    "status_records": (sensor_jobs.status_records, sensor_sql.STATUS_RECORDS),
    "mixed_records": (sensor_jobs.mixed_records, sensor_sql.MIXED_RECORDS),
    "readings_per_route": (sensor_jobs.readings_per_route, sensor_sql.READINGS_PER_ROUTE),
    "temperature_totals": (sensor_jobs.temperature_totals, sensor_sql.TEMPERATURE_TOTALS),
    "last_readings": (sensor_jobs.last_readings, sensor_sql.LAST_READINGS),
    "sql_table_after_upsert": (sensor_jobs.sql_table_after_upsert, sensor_sql.SQL_TABLE_AFTER_UPSERT),
    "temperature_running_sum": (sensor_jobs.temperature_running_sum, sensor_sql.TEMPERATURE_RUNNING_SUM),
    "temperature_running_fold": (sensor_jobs.temperature_running_fold, sensor_sql.TEMPERATURE_RUNNING_FOLD),
    "warmest_so_far": (sensor_jobs.warmest_so_far, sensor_sql.WARMEST_SO_FAR),
    "readings_with_event_time": (sensor_jobs.readings_with_event_time, sensor_sql.READINGS_WITH_EVENT_TIME),
    "readings_with_event_time_seconds": (
        sensor_jobs.readings_with_event_time_seconds, sensor_sql.READINGS_WITH_EVENT_TIME_SECONDS,
    ),
    "readings_with_watermark": (sensor_jobs.readings_with_watermark, sensor_sql.READINGS_WITH_EVENT_TIME),
    "sensor_line_fields": (word_jobs.sensor_line_fields, sensor_sql.SENSOR_LINE_FIELDS),
    "late_readings": (sensor_jobs.late_readings, sensor_sql.LATE_READINGS),
    "late_reading_report": (sensor_jobs.late_reading_report, sensor_sql.LATE_READING_REPORT),
    "resent_sensor_lines": (sensor_jobs.resent_sensor_lines, sensor_sql.RESENT_LINES),
    "route_changes": (sensor_jobs.route_changes, sensor_sql.ROUTE_CHANGES),
    "seconds_timestamp_sensors": (sensor_jobs.seconds_timestamp_sensors, sensor_sql.SECONDS_TIMESTAMP_SENSORS),
    "sensor_reading_share": (sensor_jobs.sensor_reading_share, sensor_sql.SENSOR_READING_SHARE),
    "readings_by_map_function": (sensor_jobs.readings_by_map_function, sensor_sql.PARSED_READINGS),
    "fields_by_flat_map_function": (sensor_jobs.fields_by_flat_map_function, sensor_sql.SENSOR_LINE_FIELDS),
    "text_words": (word_jobs.text_words, word_sql.TEXT_WORDS),
    "text_words_nonempty": (word_jobs.text_words_nonempty, word_sql.TEXT_WORDS_NONEMPTY),
    "text_word_counts": (word_jobs.text_word_counts, word_sql.TEXT_WORD_COUNTS),
    "text_word_counts_nonempty": (word_jobs.text_word_counts_nonempty, word_sql.TEXT_WORD_COUNTS_NONEMPTY),
    "text_running_word_counts": (word_jobs.text_running_word_counts, word_sql.TEXT_RUNNING_WORD_COUNTS),
    "word_count_text": (word_jobs.word_count_text, word_sql.WORD_COUNT_TEXT),
    "silent_sensors": (sensor_jobs.silent_sensors, sensor_sql.SILENT_SENSORS),
    "warming_episodes": (sensor_jobs.warming_episodes, sensor_sql.WARMING_EPISODES),
    "file_keywords": (word_jobs.file_keywords, word_sql.FILE_KEYWORDS),
    "text_lines_labelled": (word_jobs.text_lines_labelled, word_sql.TEXT_LINES_LABELLED),
}


def _comparable(df, sql):
    """Event times as epoch microseconds: instants far from today do not fit Python datetimes."""
    if "event_time" not in df.columns:
        return df, sql
    others = [c for c in df.columns if c != "event_time"]
    df = df.select(*others, F.unix_micros("event_time").alias("event_time"))
    sql = f"SELECT {', '.join(others)}, epoch_us(event_time) AS event_time FROM ({sql})"
    return df, sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    df, sql = _comparable(job(spark, folder), sql)
    assert_same_bag(spark_rows(df), duckdb_rows(folder, sql), f"{name} at {scale}")
