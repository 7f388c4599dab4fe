"""What a sensor's readings say about it over time: pauses, warm spells, daily curves.

Event times are read in milliseconds, or in seconds where they are too small for
milliseconds, and readings timed outside the period that a report covers are left out.

A sensor can send a large share of all readings. Where readings have to be put in order of
event time, each sensor is therefore cut into short spans; one row per sensor and span
carries what the next span needs to know, so no task holds more than one span of a sensor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoline.operators.event_time import SECONDS_BELOW
from thermoline.operators.routing import is_high

HOUR_MS, MINUTE_MS, DAY_MS = 3_600_000, 60_000, 86_400_000
#: Hours of the day that a sensor must have readings in before it gets a daily curve.
CURVE_HOURS = 12


def event_ms(ts: str = "ts_ms") -> Column:
    """Event time in epoch milliseconds of a timestamp in milliseconds or seconds."""
    in_seconds = F.col(ts).between(1 - SECONDS_BELOW, SECONDS_BELOW - 1)
    return F.when(in_seconds, F.col(ts) * 1000).otherwise(F.col(ts))


def _epoch_ms(day: str) -> Column:
    return F.unix_millis(F.lit(day).cast("timestamp"))


def in_period(readings: DataFrame, start: str, end: str) -> DataFrame:
    """Readings from ``start`` up to, not including, ``end``, with their ``event_ms``."""
    timed = readings.withColumn("event_ms", event_ms())
    return timed.filter((F.col("event_ms") >= _epoch_ms(start)) & (F.col("event_ms") < _epoch_ms(end)))


def _span(width_ms: int) -> Column:
    return (F.col("event_ms") - F.pmod("event_ms", F.lit(width_ms))).alias("_span")


def silent_sensors(timed: DataFrame, end: str) -> DataFrame:
    """Per sensor: when it was last seen, how long before ``end``, and its longest pause before that.

    Pauses lie between neighbouring distinct event times. ``silent`` marks sensors whose
    silence is longer than any pause; with a single event time there is none to compare with.
    An hour has at most 3.6 million distinct times, which bounds a span.
    """
    times = timed.select("id", "event_ms", _span(HOUR_MS)).distinct()
    before = F.lag("event_ms").over(Window.partitionBy("id", "_span").orderBy("event_ms"))
    spans = times.withColumn("_pause", F.col("event_ms") - before).groupBy("id", "_span").agg(
        F.min("event_ms").alias("_first"), F.max("event_ms").alias("_last"), F.max("_pause").alias("_pause")
    )
    between = F.col("_first") - F.lag("_last").over(Window.partitionBy("id").orderBy("_span"))
    per_sensor = spans.withColumn("_pause", F.greatest("_pause", between)).groupBy("id").agg(
        F.max("_last").alias("_last"), F.max("_pause").alias("longest_pause_ms")
    )
    silent_ms = _epoch_ms(end) - F.col("_last")
    return per_sensor.select(
        "id", F.timestamp_millis("_last").alias("last_seen"), silent_ms.alias("silent_ms"), "longest_pause_ms",
        F.coalesce(silent_ms > F.col("longest_pause_ms"), F.lit(False)).alias("silent"),
    )


def warming_episodes(timed: DataFrame) -> DataFrame:
    """Unbroken runs of high readings per sensor, in order of event time and then ``line_id``.

    Every run is named by its first reading. A reading belongs to the last run that began
    at or before it; the first low reading after a run still does, and ends it.
    """
    high = is_high(F.col("temperature"))
    rows = timed.select("id", "temperature", high.alias("high"), F.struct("event_ms", "line_id").alias("at"), _span(MINUTE_MS))
    inside = Window.partitionBy("id", "_span").orderBy("at")
    rows = rows.withColumn("_was_high", F.lag("high").over(inside))
    rows = rows.withColumn("_began", F.when(F.col("high") & ~F.col("_was_high"), F.col("at")))

    by_span = Window.partitionBy("id").orderBy("_span")
    spans = rows.groupBy("id", "_span").agg(
        F.min("at").alias("_first"), F.min_by("high", "at").alias("_opens_high"),
        F.max_by("high", "at").alias("_ends_high"), F.max("_began").alias("_last_began"),
    )
    spans = spans.withColumn("_came_high", F.coalesce(F.lag("_ends_high").over(by_span), F.lit(False)))
    spans = spans.withColumn("_opened", F.when(F.col("_opens_high") & ~F.col("_came_high"), F.col("_first")))
    earlier = F.max(F.greatest("_last_began", "_opened")).over(by_span.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select("id", "_span", "_came_high", F.greatest(earlier, "_opened").alias("_known"))

    so_far = F.max("_began").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = rows.withColumn("_so_far", so_far).join(spans, ["id", "_span"])
    in_run = joined.filter(F.col("high") | F.coalesce("_was_high", "_came_high"))
    return in_run.groupBy("id", F.greatest("_so_far", "_known").alias("run")).agg(
        F.min(F.when(~F.col("high"), F.col("at.event_ms"))).alias("ended"),
        F.count_if("high").alias("readings"),
        F.max(F.when(F.col("high"), F.col("temperature"))).alias("peak"),
    ).select(
        "run.line_id", "id", F.timestamp_millis("run.event_ms").alias("started"),
        F.timestamp_millis("ended").alias("ended"), "readings", "peak",
    )


def _day_angle() -> Column:
    return F.pmod("event_ms", F.lit(DAY_MS)) * (2 * F.pi() / DAY_MS)


def _finite() -> Column:
    return F.abs("temperature") < float("inf")  # NaN is greater than every number


def daily_curves(timed: DataFrame) -> DataFrame:
    """Each sensor's daily curve ``a + b cos(t) + c sin(t)`` by least squares, t being the time of day.

    ``spread`` is the root of the mean squared difference. Variances and covariances are
    all that the fit needs, so one grouped aggregate does. Sensors with readings in fewer than
    CURVE_HOURS hours of the day have no curve.
    """
    hour = F.floor(F.pmod("event_ms", F.lit(DAY_MS)) / HOUR_MS).cast("int")
    rows = timed.filter(_finite()).select(
        "id", F.col("temperature").alias("y"), F.cos(_day_angle()).alias("u"), F.sin(_day_angle()).alias("v"),
        F.call_function("shiftleft", F.lit(1), hour).alias("hour"),
    )
    pairs = [a + b for a, b in ("uu", "uv", "vv", "uy", "vy", "yy")]
    sums = rows.groupBy("id").agg(
        *[F.avg(c).alias(c) for c in "yuv"], *[F.covar_pop(p[0], p[1]).alias(p) for p in pairs],
        F.bit_count(F.bit_or("hour")).alias("hours"),
    ).filter(F.col("hours") >= CURVE_HOURS)
    uu, uv, vv, uy, vy, yy = (F.col(p) for p in pairs)
    scale = uu * vv - uv * uv
    fitted = sums.withColumns({"b": (uy * vv - vy * uv) / scale, "c": (vy * uu - uy * uv) / scale})
    left = yy - F.col("b") * uy - F.col("c") * vy
    return fitted.select(
        "id", (F.col("y") - F.col("b") * F.col("u") - F.col("c") * F.col("v")).alias("a"), "b", "c",
        F.sqrt(F.greatest(left, F.lit(0.0))).alias("spread"),
    )


def unusual_readings(timed: DataFrame, curves: DataFrame, spreads: float = 3.0, degrees: float = 1.0) -> DataFrame:
    """Readings further from their sensor's curve than ``spreads`` spreads and than ``degrees``."""
    expected = F.col("a") + F.col("b") * F.cos(_day_angle()) + F.col("c") * F.sin(_day_angle())
    judged = timed.filter(_finite()).join(curves, "id").withColumn("expected", expected)
    off = F.abs(F.col("temperature") - F.col("expected"))
    return judged.filter((off > spreads * F.col("spread")) & (off > degrees)).select(
        "line_id", "id", "temperature", "expected", "spread"
    )


def with_plausible_times(classified: DataFrame, days: int = 7) -> DataFrame:
    """Classified messages with ``event_ms``; readings timed more than ``days`` from their message are ``faulty_time``."""
    sent = F.unix_millis("timestamp")
    timed = classified.withColumn("event_ms", event_ms())
    faulty = F.col("reason").isNull() & ~F.col("event_ms").between(sent - days * DAY_MS, sent + days * DAY_MS)
    return timed.withColumn("reason", F.when(faulty, "faulty_time").otherwise(F.col("reason")))


HOURLY_SCHEMA = "id STRING, hour TIMESTAMP, readings BIGINT, finite BIGINT, minimum DOUBLE, maximum DOUBLE, total DOUBLE"


def reading_hour() -> Column:
    """Start of the hour that a reading with a plausible time falls into."""
    return F.timestamp_millis(_span(HOUR_MS))


def hourly_totals(timed: DataFrame, carried: DataFrame) -> DataFrame:
    """Totals (HOURLY_SCHEMA) of the sensors and hours that occur, with those ``carried`` from before."""
    degrees = F.when(_finite(), F.col("temperature"))
    now = timed.groupBy("id", reading_hour().alias("hour")).agg(
        F.count("*").alias("readings"), F.count(degrees).alias("finite"), F.min(degrees).alias("minimum"),
        F.max(degrees).alias("maximum"), F.sum(degrees).alias("total"),
    )
    both = now.withColumn("_now", F.lit(True)).unionByName(carried.withColumn("_now", F.lit(False)))
    return both.groupBy("id", "hour").agg(
        F.sum("readings").alias("readings"), F.sum("finite").alias("finite"), F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"), F.sum("total").alias("total"), F.max("_now").alias("_now"),
    ).filter("_now").drop("_now")


def hourly_temperatures(totals: DataFrame) -> DataFrame:
    """The hourly history of ``totals``: readings, and lowest, highest and mean finite temperature."""
    mean = F.when(F.col("finite") > 0, F.col("total") / F.col("finite"))
    return totals.select("id", "hour", "readings", "minimum", "maximum", mean.alias("mean"))
