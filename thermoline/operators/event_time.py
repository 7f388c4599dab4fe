"""Event time from the reading's timestamp field, and the watermark on it.

``event_time`` is the instant ``ts_ms`` after the epoch, in milliseconds by
default; ``unit="s"`` multiplies by 1000 first, which is how a seconds-based
extractor reads the field. Instants that do not fit a microsecond TIMESTAMP are
NULL rather than errors, and no row is dropped or reordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest magnitude of epoch microseconds a TIMESTAMP holds (signed 64 bits).
_MAX_MICROS = (1 << 63) - 1
_MICROS_PER_UNIT = {"ms": 1000, "s": 1000 * 1000}

DEFAULT_WATERMARK_DELAY = "1 second"


def event_time_column(ts: Column, unit: str = "ms") -> Column:
    """TIMESTAMP of ``ts`` counted in ``unit`` after the epoch; NULL when out of range."""
    per = _MICROS_PER_UNIT[unit]
    bound = _MAX_MICROS // per
    return F.when(ts.between(-bound, bound), F.timestamp_micros(ts * F.lit(per)))


def with_event_time(readings: DataFrame, unit: str = "ms", ts: str = "ts_ms", name: str = "event_time") -> DataFrame:
    """Add the event-time column derived from ``ts``."""
    return readings.withColumn(name, event_time_column(F.col(ts), unit))


def with_watermark(df: DataFrame, delay: str = DEFAULT_WATERMARK_DELAY, column: str = "event_time") -> DataFrame:
    """Declare a watermark trailing the greatest event time by ``delay``.

    A watermark only bounds state of stateful operators after it; with none
    following, late rows pass through, which is what the store upserts need.
    """
    return df.withWatermark(column, delay)


# Timestamps below this magnitude read as epoch seconds: as milliseconds they
# fall before 1973-03-03, as seconds they reach past the year 5000.
SECONDS_BELOW = 100_000_000_000


def seconds_timestamp_report(readings: DataFrame, ts: str = "ts_ms") -> DataFrame:
    """Per sensor id: readings, and readings whose timestamp reads as epoch seconds."""
    in_seconds = (F.abs(F.col(ts)) < F.lit(SECONDS_BELOW)).cast("bigint")
    return readings.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(in_seconds).alias("seconds_readings")
    )
