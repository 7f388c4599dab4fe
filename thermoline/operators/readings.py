"""Sensor lines to typed readings, quarantine of bad lines, and message text.

A line is ``id,temperature,timestamp``. It is split at every comma with trailing
empty fields dropped; fewer than three fields is invalid and fields after the
third are ignored. The first three fields are stripped of JVM white space; the
temperature must be a JVM double literal and the timestamp a JVM long literal.
Every rule is a built-in column expression, so parsing runs in generated code
on the executors and never leaves the JVM.

``classify_lines`` computes the reading and the rejection reason in one
projection; the valid rows and the quarantine are generated from it, and the
report is an aggregate over it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoline.functions.jvm_text import jvm_double_text
from thermoline.functions.text_rules import jvm_double, jvm_long, jvm_strip

READING_COLUMNS = ["id", "temperature", "ts_ms"]

# Rejection reasons, in the order the checks run.
TOO_FEW_FIELDS = "too_few_fields"
BAD_TEMPERATURE = "bad_temperature"
BAD_TIMESTAMP = "bad_timestamp"
VALID = "valid"

_READING_ARRAY = "array<struct<id:string,temperature:double,ts_ms:bigint>>"
_REASON_ARRAY = "array<struct<reason:string>>"


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``id``, ``temperature``, ``ts_ms`` and ``reason`` to a frame of lines.

    ``reason`` is NULL for a valid line, else the first failing check:
    ``too_few_fields``, ``bad_temperature``, ``bad_timestamp``. The reading
    columns are NULL for invalid lines.
    """
    v = F.col(value)
    # Limit 4 keeps the first three fields apart and leaves any long tail whole.
    fields = F.split(F.rtrim(v, F.lit(",")), ",", 4)
    staged = lines.withColumn("_fields", fields)
    staged = staged.withColumns(
        {
            "_id": jvm_strip(F.get(F.col("_fields"), 0)),
            "_temp_text": jvm_strip(F.get(F.col("_fields"), 1)),
            "_ts_text": jvm_strip(F.get(F.col("_fields"), 2)),
        }
    )
    staged = staged.withColumns(
        {
            "_temp": jvm_double(F.col("_temp_text")),
            "_ts": jvm_long(F.col("_ts_text")),
        }
    )
    reason = (
        F.when(F.size("_fields") < 3, F.lit(TOO_FEW_FIELDS))
        .when(F.col("_temp").isNull(), F.lit(BAD_TEMPERATURE))
        .when(F.col("_ts").isNull(), F.lit(BAD_TIMESTAMP))
    )
    valid = reason.isNull()
    return staged.select(
        *[c for c in lines.columns if c not in ("id", "temperature", "ts_ms", "reason")],
        F.when(valid, F.col("_id")).alias("id"),
        F.when(valid, F.col("_temp")).alias("temperature"),
        F.when(valid, F.col("_ts")).alias("ts_ms"),
        reason.alias("reason"),
    )


class ParsedLines(NamedTuple):
    """The two outputs of parsing: typed readings and rejected lines."""

    readings: DataFrame
    rejected: DataFrame


def parse_lines(lines: DataFrame, keep: list[str] | None = None, strict: bool = False) -> ParsedLines:
    """Split lines into typed readings and a quarantine of rejected lines.

    ``keep`` lists the input columns carried onto the readings (default
    ``line_id``). With ``strict`` the readings fail the job on the first invalid
    line instead of leaving it to the quarantine.

    Both outputs emit their rows through a generator over a zero- or
    one-element array rather than a filter on the parse result: a filter would
    be pushed below the parse by the optimizer and parse every line twice.
    """
    keep = ["line_id"] if keep is None else keep
    classified = classify_lines(lines)
    invalid = F.col("reason").isNotNull()
    emit_reading = ~invalid
    if strict:
        emit_reading = F.when(
            invalid, F.raise_error(F.concat(F.lit("invalid sensor line: "), F.col("reason")))
        ).otherwise(F.lit(True))
    reading = F.array(F.struct(*[F.col(c) for c in READING_COLUMNS]))
    readings = classified.select(
        *keep, F.inline(F.when(emit_reading, reading).otherwise(F.array().cast(_READING_ARRAY)))
    )
    others = [c for c in classified.columns if c not in (*READING_COLUMNS, "reason")]
    rejected = classified.select(
        *others,
        F.inline(
            F.when(invalid, F.array(F.struct(F.col("reason").alias("reason"))))
            .otherwise(F.array().cast(_REASON_ARRAY))
        ),
    )
    return ParsedLines(readings, rejected)


def parse_readings(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed readings ``(line_id, id, temperature, ts_ms)`` of the valid lines."""
    return parse_lines(lines, strict=strict).readings


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines ``(line_id, file, line_no, value, reason)``."""
    return parse_lines(lines).rejected.select("line_id", "file", "line_no", "value", "reason")


def line_quality_report(lines: DataFrame) -> DataFrame:
    """Number of lines per parse outcome: ``valid`` or the rejection reason."""
    outcome = F.coalesce(F.col("reason"), F.lit(VALID)).alias("outcome")
    return (
        classify_lines(lines.select("value"))
        .groupBy(outcome)
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def sensor_text(id_col: Column, temperature: Column, ts_ms: Column) -> Column:
    """``Sensor(id,temperature,timestamp)`` with the JVM text of the double."""
    return F.concat(
        F.lit("Sensor("), id_col, F.lit(","), jvm_double_text(temperature), F.lit(","),
        ts_ms.cast("string"), F.lit(")"),
    )


def render_readings(readings: DataFrame) -> DataFrame:
    """Message text ``Sensor(...)`` for each reading, keyed by ``line_id``."""
    return readings.select(
        "line_id", sensor_text(F.col("id"), F.col("temperature"), F.col("ts_ms")).alias("value")
    )


def sensor_totals(readings: DataFrame) -> DataFrame:
    """Per sensor id: number of readings and the sum of their temperatures.

    A hash aggregate with map-side partial sums, so a sensor that sends a large
    share of all lines is pre-aggregated in every task before the shuffle.
    """
    return readings.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temperature_sum")
    )


def sensor_share(readings: DataFrame) -> DataFrame:
    """Per sensor id: readings, share of all readings, and rank by readings.

    ``rank`` is the competition rank (1 + the number of sensors with more
    readings). A window over all sensors would run in one task; instead the
    rank comes from the distinct reading counts. Counts that sum to N readings
    take at most sqrt(2N) distinct values, so that table is small by
    construction and is broadcast.
    """
    per_sensor = readings.groupBy("id").agg(F.count(F.lit(1)).alias("readings"))
    per_count = per_sensor.groupBy("readings").agg(F.count(F.lit(1)).alias("_sensors"))
    higher = Window.orderBy(F.col("readings").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranks = per_count.select(
        "readings",
        (F.coalesce(F.sum("_sensors").over(higher), F.lit(0)) + F.lit(1)).cast("bigint").alias("rank"),
        F.sum(F.col("readings") * F.col("_sensors")).over(everything).alias("_total"),
    )
    return per_sensor.join(F.broadcast(ranks), "readings").select(
        "id", "readings", (F.col("readings") / F.col("_total")).alias("share"), "rank"
    )
