"""Per-key running aggregates over tables, in arrival order, one output per row.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one
task, and a single sensor or word can make up a large share of all rows. These
operators split each key into buckets of the ordering column instead:

1. ``bucket = floor(seq / bucket_width)``.
2. A grouped aggregate per ``(key, bucket)`` (count, sum, first values) gives a
   small summary table. Its map-side partial aggregation means only one row per
   (key, bucket, task) crosses the network.
3. A window over the summary per key, ordered by bucket, gives the totals of all
   earlier buckets. A key has one summary row per bucket, so this window is small.
4. A window per ``(key, bucket)`` gives the running value within the bucket;
   its shuffle is the only one that moves every row. The windowed rows, already
   partitioned by ``(key, bucket)``, are joined with the summary on those keys,
   so only the summary moves again (or is broadcast by AQE once its measured
   size is small).

The input is read twice, once for the summary and once for the rows; that costs
a scan, where sharing one shuffle of all rows between both would cost a second
full shuffle, since the two uses need different columns.

No task ever holds more than one bucket of one key. Sums add the earlier
buckets' total to the running sum within the bucket.

A stream runs the same operators on each micro-batch. ``carried`` then holds one row
per key with the totals of earlier micro-batches; it is joined to the summary, never to
the rows. ``count_totals``, ``sum_totals`` and ``reduce_totals`` give the next totals of
the keys that a micro-batch touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def _bucketed(df: DataFrame, seq: str, bucket_width: int) -> DataFrame:
    return df.withColumn("_bucket", F.floor(F.col(seq) / F.lit(bucket_width)).cast("bigint"))


def _prior_buckets(summary: DataFrame, keys: Sequence[str], sums: Sequence[str], firsts: Sequence[str]) -> DataFrame:
    """Per (key, bucket): totals of the key's earlier buckets and the key's first values."""
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    cols = [*keys, "_bucket"]
    cols += [F.sum(c).over(before).alias(f"_prior{c}") for c in sums]
    cols += [F.first(c).over(by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(f"_key{c}") for c in firsts]
    return summary.select(*cols)


def _plus(a: str, b: str) -> F.Column:
    """Sum of two columns in which a missing one counts as nothing."""
    return F.coalesce(F.col(a) + F.col(b), F.col(a), F.col(b))


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str = "count",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``: the number of rows of the same key at or before this row.

    Rows are ordered by ``order``; its first column is the bucketing sequence
    (for example ``line_id``), and together the columns are unique.
    """
    keys, order = list(keys), list(order)
    b = _bucketed(df, order[0], bucket_width)
    summary = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    prior = _prior_buckets(summary, keys, ["_n"], [])
    if carried is not None:
        earlier = carried.select(*keys, F.col("count").alias("_carried"))
        prior = prior.join(earlier, keys, "left").withColumn("_prior_n", _plus("_prior_n", "_carried")).drop("_carried")
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    ranked = b.withColumn("_rank", F.row_number().over(in_bucket))
    return (
        ranked.join(prior, [*keys, "_bucket"])
        .withColumn(name, (F.coalesce(F.col("_prior_n"), F.lit(0)) + F.col("_rank")).cast("bigint"))
        .drop("_bucket", "_rank", "_prior_n")
    )


def running_sum(
    readings: DataFrame,
    key: str = "id",
    seq: str = "line_id",
    value: str = "temperature",
    carry: Sequence[str] = ("ts_ms",),
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Running sum of ``value`` per key in ``seq`` order; ``carry`` columns keep
    the key's first values. NaN propagates to every later sum of the key.
    """
    carry = list(carry)
    b = _bucketed(readings, seq, bucket_width)
    summary = b.groupBy(key, "_bucket").agg(
        F.sum(value).alias("_s"), *[F.min_by(c, seq).alias(f"_f{c}") for c in carry]
    )
    prior = _prior_buckets(summary, [key], ["_s"], [f"_f{c}" for c in carry])
    if carried is not None:
        earlier = carried.select(key, F.col("total").alias("_total"), *[F.col(c).alias(f"_c{c}") for c in carry])
        prior = prior.join(earlier, key, "left").select(
            key, "_bucket", _plus("_total", "_prior_s").alias("_prior_s"),
            *[F.coalesce(f"_c{c}", f"_key_f{c}").alias(f"_key_f{c}") for c in carry],
        )
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    windowed = b.withColumn("_run", F.sum(value).over(in_bucket))
    joined = windowed.join(prior, [key, "_bucket"])
    prior_sum = F.col("_prior_s")
    out = joined.withColumn(value, F.when(prior_sum.isNull(), F.col("_run")).otherwise(prior_sum + F.col("_run")))
    for c in carry:
        out = out.withColumn(c, F.col(f"_key_f{c}"))
    return out.select(*readings.columns)


def running_reduce(
    readings: DataFrame,
    key: str = "id",
    seq: str = "line_id",
    value: str = "temperature",
    step: float = 10.0,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Left fold per key emitting each step: the first row passes unchanged and
    each later row gives the previous output's ``value`` plus ``step``, keeping
    its own other fields. In closed form the k-th row of a key (k from 1) has
    ``first + step * (k - 1)``, so only the key's first value matters.
    """
    b = _bucketed(readings, seq, bucket_width)
    summary = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.min_by(value, seq).alias("_fv"))
    prior = _prior_buckets(summary, [key], ["_n"], ["_fv"])
    if carried is not None:
        earlier = carried.select(key, F.col("rows").alias("_rows"), F.col("first").alias("_first"))
        prior = prior.join(earlier, key, "left").select(
            key, "_bucket", _plus("_rows", "_prior_n").alias("_prior_n"), F.coalesce("_first", "_key_fv").alias("_key_fv")
        )
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(seq)
    ranked = b.withColumn("_rank", F.row_number().over(in_bucket))
    joined = ranked.join(prior, [key, "_bucket"])
    k = F.coalesce(F.col("_prior_n"), F.lit(0)) + F.col("_rank")
    folded = F.col("_key_fv") + F.lit(step) * (k - F.lit(1)).cast("double")
    out = joined.withColumn(value, F.when(k == F.lit(1), F.col(value)).otherwise(folded))
    return out.select(*readings.columns)


def running_word_count(
    words: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH, carried: DataFrame | None = None
) -> DataFrame:
    """``(line_id, pos, word, count)``: each word's running total in (line_id, pos) order."""
    return running_count(words, ["word"], ["line_id", "pos"], "count", bucket_width, carried).select(
        "line_id", "pos", "word", "count"
    )


def count_totals(words: DataFrame, carried: DataFrame) -> DataFrame:
    """``(word, count)`` of the words that occur, earlier occurrences included."""
    now = words.groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
    return now.join(carried, "word", "left").select("word", _plus("count", "_n").alias("count"))


def sum_totals(readings: DataFrame, carried: DataFrame) -> DataFrame:
    """``(id, total, ts_ms)``: temperature total and first timestamp of the sensors that occur."""
    now = readings.groupBy("id").agg(F.sum("temperature").alias("_s"), F.min_by("ts_ms", "line_id").alias("_ts"))
    return now.join(carried, "id", "left").select(
        "id", _plus("total", "_s").alias("total"), F.coalesce("ts_ms", "_ts").alias("ts_ms")
    )


def reduce_totals(readings: DataFrame, carried: DataFrame) -> DataFrame:
    """``(id, rows, first)``: number of readings and first temperature of the sensors that occur."""
    now = readings.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.min_by("temperature", "line_id").alias("_t"))
    return now.join(carried, "id", "left").select(
        "id", _plus("rows", "_n").alias("rows"), F.coalesce("first", "_t").alias("first")
    )


def previous_value(
    df: DataFrame,
    key: str,
    seq: str,
    value: str,
    name: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``name``: ``value`` of the key's previous row in ``seq`` order (NULL for the first).

    Within a bucket this is a ``lag``; the first row of a bucket takes the last
    value of the key's nearest earlier bucket that has rows, from the per-bucket
    summary. As with the running aggregates, no task holds more than one bucket
    of one key.
    """
    b = _bucketed(df, seq, bucket_width)
    summary = b.groupBy(key, "_bucket").agg(F.max_by(value, seq).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_bucket")
    prior = summary.select(key, "_bucket", F.lag("_last").over(earlier).alias("_prior_last"))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(seq)
    ranked = b.withColumns({"_lag": F.lag(value).over(in_bucket), "_rank": F.row_number().over(in_bucket)})
    joined = ranked.join(prior, [key, "_bucket"])
    previous = F.when(F.col("_rank") == F.lit(1), F.col("_prior_last")).otherwise(F.col("_lag"))
    return joined.withColumn(name, previous).select(*df.columns, name)
