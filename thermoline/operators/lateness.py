"""Lateness of readings against a watermark that trails the greatest event time.

A reading is late when its event time lies more than ``delay_ms`` behind the
greatest event time of all readings that arrived before it. This is the test a
one-second watermark applies, taken per reading rather than per micro-batch,
so the result does not depend on batch boundaries.

Some sensors report seconds, and a damaged line can put an event thousands of years
ahead, after which every reading would seem late. Timestamps too small for
milliseconds are therefore read as seconds, and event times more than a day after the
end of the day on which the file landed are implausible: such readings are
marked and do not raise the greatest event time.

The greatest earlier event time is a running maximum over all readings in
arrival order. Arrival order is global, not per key, so it is computed by
ranges of the sequence column: a maximum per range, a running maximum over the
ranges (one row per range), and a running maximum within each range. No task
holds more than one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoline.operators.running import DEFAULT_BUCKET_WIDTH

#: Timestamps below this are seconds: as milliseconds they would lie before March 1973.
SECONDS_BELOW = 100_000_000_000
DAY_MS = 86_400_000


def with_lateness(
    readings: DataFrame,
    delay_ms: int = 1000,
    seq: str = "line_id",
    ts: str = "ts_ms",
    file: str = "file",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Replace ``file`` by ``event_ms`` (event time in milliseconds), ``plausible``,
    ``max_before_ms`` (greatest earlier plausible event time, NULL if there is none),
    ``lateness_ms`` (how far behind it the reading is, 0 if not) and ``late`` (lateness
    above ``delay_ms``).

    The landing date is the ``dt=`` folder of the file; without one, every time is plausible.
    """
    event = F.when(F.col(ts).between(-SECONDS_BELOW + 1, SECONDS_BELOW - 1), F.col(ts) * 1000).otherwise(F.col(ts))
    landed = F.unix_millis(F.try_to_timestamp(F.regexp_extract(file, r"dt=(\d{4}-\d{2}-\d{2})", 1), F.lit("yyyy-MM-dd")))
    b = readings.withColumns({"event_ms": event, "_bucket": F.floor(F.col(seq) / F.lit(bucket_width)).cast("bigint")})
    b = b.withColumn("plausible", F.coalesce(F.col("event_ms") < landed + 2 * DAY_MS, F.lit(True)))
    b = b.withColumn("_seen", F.when(F.col("plausible"), F.col("event_ms")))
    per_bucket = b.groupBy("_bucket").agg(F.max("_seen").alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select("_bucket", F.max("_bmax").over(earlier).alias("_prior"))
    within = Window.partitionBy("_bucket").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    joined = b.withColumn("_within", F.max("_seen").over(within)).join(prior, "_bucket")
    before = F.greatest(F.col("_prior"), F.col("_within"))
    # A difference beyond the long range saturates instead of failing the job.
    diff = F.try_subtract(before, F.col("event_ms"))
    lateness = (
        F.when(before.isNull(), F.lit(0))
        .when(diff.isNull(), F.lit((1 << 63) - 1))
        .otherwise(F.greatest(diff, F.lit(0)))
        .cast("bigint")
    )
    return joined.select(
        *[c for c in readings.columns if c != file],
        "event_ms",
        "plausible",
        before.alias("max_before_ms"),
        lateness.alias("lateness_ms"),
        (lateness > F.lit(delay_ms)).alias("late"),
    )


def lateness_report(late: DataFrame) -> DataFrame:
    """Per sensor id: readings, late readings and the greatest lateness in ms."""
    return late.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("late").cast("bigint")).alias("late_readings"),
        F.max("lateness_ms").alias("max_lateness_ms"),
    )


def resent_lines(lines: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Lines repeating the exact value of an earlier line, with that first line's id.

    The first line and the copies of each value are found per range of ``line_id`` and then
    over a value's ranges, and joined back per value and range. A value sent very often,
    such as an empty or a header line, is never whole in one task.
    """
    b = lines.select("line_id", "file", "line_no", "value").withColumn(
        "_bucket", F.floor(F.col("line_id") / F.lit(bucket_width)).cast("bigint")
    )
    per_bucket = b.groupBy("value", "_bucket").agg(F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("value")
    repeated = per_bucket.select(
        "value", "_bucket", F.min("_first").over(whole).alias("first_line_id"), F.sum("_n").over(whole).alias("_copies")
    ).filter("_copies > 1")
    return b.join(repeated, ["value", "_bucket"]).filter("line_id <> first_line_id").select(
        "line_id", "file", "line_no", "value", "first_line_id"
    )
