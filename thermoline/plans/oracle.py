"""Expected-result statements by query name, for checking the jobs with DuckDB."""

from __future__ import annotations

from thermoline.plans import sensor_sql, word_sql


def statements() -> dict[str, str]:
    return {
        "parse_readings": sensor_sql.PARSED_READINGS,
        "quarantine_reading_lines": sensor_sql.QUARANTINED_LINES,
        "reading_line_quality_report": sensor_sql.LINE_QUALITY,
        "project_constant": sensor_sql.HIGH_WITH_CONSTANT,
        "route_tags": sensor_sql.TAGGED_READINGS,
        "select_route": sensor_sql.HIGH_READINGS,
        "select_route_low": sensor_sql.LOW_READINGS,
        "select_routes": sensor_sql.READINGS_ON_ANY_ROUTE,
        "union_all": sensor_sql.ROUTES_UNION,
        "comap_status": sensor_sql.STATUS_RECORDS,
        "comap_mixed": sensor_sql.MIXED_RECORDS,
        "route_counts": sensor_sql.READINGS_PER_ROUTE,
        "sensor_temperature_totals": sensor_sql.TEMPERATURE_TOTALS,
        "last_value_per_sensor": sensor_sql.LAST_READINGS,
        "jdbc_upsert": sensor_sql.SQL_TABLE_AFTER_UPSERT,
        "running_sum": sensor_sql.TEMPERATURE_RUNNING_SUM,
        "running_reduce": sensor_sql.TEMPERATURE_RUNNING_FOLD,
        "reduce_function": sensor_sql.WARMEST_SO_FAR,
        "event_time": sensor_sql.READINGS_WITH_EVENT_TIME,
        "event_time_seconds": sensor_sql.READINGS_WITH_EVENT_TIME_SECONDS,
        "watermark": sensor_sql.READINGS_WITH_EVENT_TIME,
        "explode_fields": sensor_sql.SENSOR_LINE_FIELDS,
        "map_function": sensor_sql.PARSED_READINGS,
        "flat_map_function": sensor_sql.SENSOR_LINE_FIELDS,
        "late_readings": sensor_sql.LATE_READINGS,
        "late_reading_report": sensor_sql.LATE_READING_REPORT,
        "resent_lines": sensor_sql.RESENT_LINES,
        "route_transitions": sensor_sql.ROUTE_CHANGES,
        "seconds_timestamp_sensors": sensor_sql.SECONDS_TIMESTAMP_SENSORS,
        "hot_sensor_share": sensor_sql.SENSOR_READING_SHARE,
        "silent_sensors": sensor_sql.SILENT_SENSORS,
        "warming_episodes": sensor_sql.WARMING_EPISODES,
        "file_keywords": word_sql.FILE_KEYWORDS,
        "explode_words": word_sql.TEXT_WORDS,
        "explode_words_drop_empty": word_sql.TEXT_WORDS_NONEMPTY,
        "word_count": word_sql.TEXT_WORD_COUNTS,
        "word_count_drop_empty": word_sql.TEXT_WORD_COUNTS_NONEMPTY,
        "running_word_count": word_sql.TEXT_RUNNING_WORD_COUNTS,
        "word_count_labelled_output": word_sql.WORD_COUNT_TEXT,
        "labelled_text_sink": word_sql.TEXT_LINES_LABELLED,
    }
