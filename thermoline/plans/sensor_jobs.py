"""Batch jobs over the landed sensor lines, the SQL table and the key-value hash.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected. The sensor lines are read once per job with
only the columns the job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from thermoline.functions.line_rules import parse_sensor_line
from thermoline.operators import event_time as et
from thermoline.operators import fold, history, labelled, last_value, lateness, readings, routing, running, udf
from thermoline.session import fresh_folder
from thermoline.sinks.outputs import written_lines
from thermoline.sources import tables


#: The week that the reports over event time cover: from the first day up to, not including, the second.
PERIOD = ("2026-03-02", "2026-03-09")


def _lines(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    lines = tables.reading_lines(spark, data_dir)
    return lines.select(*cols) if cols else lines


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.parse_readings(_lines(spark, data_dir, "line_id", "value"))


def parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every valid sensor line, keyed by line_id."""
    return _readings(spark, data_dir)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected sensor line with the first failing check."""
    return readings.quarantine_lines(_lines(spark, data_dir))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sensor lines per parse outcome."""
    return readings.line_quality_report(_lines(spark, data_dir, "value"))


def rendered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Sensor(id,T,ts)`` message text of every valid reading."""
    return readings.render_readings(_readings(spark, data_dir))


def high_with_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """High readings as ``(id, temperature, 'warming')``."""
    return routing.project_constant(_readings(spark, data_dir))


def tagged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with their one-element route tag list."""
    return routing.route_tags(_readings(spark, data_dir))


def high_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings on the high route."""
    return routing.select_route(_readings(spark, data_dir), routing.HIGH)


def low_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings on the low route."""
    return routing.select_route(_readings(spark, data_dir), routing.LOW)


def readings_on_any_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings tagged with any of high and low, each once."""
    tagged = routing.route_tags(_readings(spark, data_dir))
    return routing.select_tagged(tagged, [routing.HIGH, routing.LOW])


def routes_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of the high, low and high-or-low routes."""
    return routing.union_of_routes(_readings(spark, data_dir))


def status_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status record per reading: warming when high, healthy when low."""
    return routing.comap_status(_readings(spark, data_dir))


def mixed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for high readings and whole readings for low ones, in one frame."""
    return routing.comap_mixed(_readings(spark, data_dir))


def readings_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of readings per route."""
    return routing.route_counts(_readings(spark, data_dir))


def status_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status records as ``stream->> (id,T,status)`` lines, written as text to ``out_dir``."""
    return written_lines(labelled.status_lines(routing.comap_status(_readings(spark, data_dir))), "status-text", out_dir)


def mixed_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alert and reading records as ``stream2->> ...`` lines, written as text to ``out_dir``."""
    return written_lines(labelled.mixed_lines(routing.comap_mixed(_readings(spark, data_dir))), "mixed-text", out_dir)


def readings_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings as ``print->> Sensor(...)`` lines, written as text to ``out_dir``."""
    lines = labelled.labelled_lines(readings.render_readings(_readings(spark, data_dir)), "print->")
    return written_lines(lines, "readings-text", out_dir)


def temperature_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running temperature sum per sensor in arrival order."""
    return running.running_sum(_readings(spark, data_dir))


def temperature_running_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running fold per sensor: first reading, then previous + 10 with the new timestamp."""
    return running.running_reduce(_readings(spark, data_dir))


def warmest_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """At each reading, its sensor's highest temperature so far and when that was first reached."""
    return fold.reduce_readings(_readings(spark, data_dir), fold.WARMEST)


def readings_with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with event time from ts_ms in milliseconds."""
    return et.with_event_time(_readings(spark, data_dir), unit="ms")


def readings_with_event_time_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with event time from ts_ms read as seconds."""
    return et.with_event_time(_readings(spark, data_dir), unit="s")


def readings_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with event time and a one-second watermark declared on it."""
    return et.with_watermark(et.with_event_time(_readings(spark, data_dir)))


def temperature_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and temperature sum per sensor id."""
    return readings.sensor_totals(_readings(spark, data_dir))


def last_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's last reading by arrival order."""
    last = last_value.last_value_per_key(_readings(spark, data_dir))
    return last.select("id", "line_id", "temperature", "ts_ms")


def sql_table_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``temp`` after merging every sensor's last reading into it."""
    last = last_value.last_value_per_key(_readings(spark, data_dir))
    return last_value.merge_into_table(
        tables.sensor_temps(spark, data_dir), last_value.sql_table_rows(last), "sensor"
    )


def hash_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-value hash entries after setting every sensor's last temperature."""
    last = last_value.last_value_per_key(_readings(spark, data_dir))
    current = tables.sensor_hash(spark, data_dir).dropDuplicates(["key", "field"])
    return last_value.merge_into_table(current, last_value.hash_entries(last, "sensor"), "key", "field")


def _with_quarantine(mapped: udf.MappedLines, out_dir: str) -> DataFrame:
    mapped.rejected.write.parquet(os.path.join(out_dir, "quarantine"))
    return mapped.records


def readings_by_map_function(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings from applying the parse rule as a caller's plain map function.

    Rejected lines go to ``quarantine`` below ``out_dir``, a new folder.
    """
    out_dir = out_dir or fresh_folder(spark, "map-function")
    results = os.path.join(out_dir, "results")
    mapped = udf.map_records(_lines(spark, data_dir), parse_sensor_line, udf.READING_SCHEMA, results=results)
    return _with_quarantine(mapped, out_dir)


def readings_by_map_with_setup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings from a map function object with per-task setup and teardown; rejected lines as above."""
    out_dir = out_dir or fresh_folder(spark, "map-with-setup")
    results = os.path.join(out_dir, "results")
    mapped = udf.map_records_with_setup(_lines(spark, data_dir), udf.SensorLineParser, udf.READING_SCHEMA, results=results)
    return _with_quarantine(mapped, out_dir)


def fields_by_flat_map_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fields of every sensor line from a flat-map function with hooks."""
    lines = _lines(spark, data_dir, "line_id", "value")
    return udf.flat_map_records(lines, udf.FieldSplitter, udf.FIELD_SCHEMA).records


def _lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir, "line_id", "file", "value")
    return lateness.with_lateness(readings.parse_lines(lines, keep=["line_id", "file"]).readings)


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the greatest event time before it and how far it lies behind."""
    return _lateness(spark, data_dir).drop("temperature")


def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings, readings behind a one-second watermark, greatest lateness."""
    return lateness.lateness_report(_lateness(spark, data_dir))


def resent_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor lines that repeat an earlier line exactly."""
    return lateness.resent_lines(_lines(spark, data_dir))


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings where a sensor's route changes from its previous reading."""
    return routing.route_transitions(_readings(spark, data_dir))


def seconds_timestamp_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, readings whose timestamp is in epoch seconds rather than milliseconds."""
    return et.seconds_timestamp_report(_readings(spark, data_dir))


def sensor_reading_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's share of all valid readings, with its rank by readings."""
    return readings.sensor_share(_readings(spark, data_dir))


def silent_sensors(spark: SparkSession, data_dir: str, period: tuple[str, str] = PERIOD) -> DataFrame:
    """How long each sensor has been silent, and whether that is longer than any pause before."""
    return history.silent_sensors(history.in_period(_readings(spark, data_dir), *period), period[1])


def warming_episodes(spark: SparkSession, data_dir: str, period: tuple[str, str] = PERIOD) -> DataFrame:
    """Stretches of time in which a sensor stayed above 60 degrees, with length and peak."""
    return history.warming_episodes(history.in_period(_readings(spark, data_dir), *period))


def unusual_readings(
    spark: SparkSession, data_dir: str, period: tuple[str, str] = PERIOD, out_dir: str | None = None
) -> DataFrame:
    """Readings that break their sensor's usual daily curve; the curves are written to ``curves`` below ``out_dir``."""
    timed = history.in_period(_readings(spark, data_dir), *period)
    curves = os.path.join(out_dir or fresh_folder(spark, "unusual-readings"), "curves")
    history.daily_curves(timed).write.parquet(curves)
    return history.unusual_readings(timed, spark.read.parquet(curves))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, stale, retired and current sensors of the SQL table and the key-value hash."""
    entries = tables.sensor_hash(spark, data_dir).filter("key = 'sensor'").dropDuplicates(["field"])
    return last_value.reconcile_stores(last_readings(spark, data_dir), tables.sensor_temps(spark, data_dir), entries)
