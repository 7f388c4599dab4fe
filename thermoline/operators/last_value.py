"""Last value per key, and merging last values into a keyed table.

"Last" is the latest to arrive (greatest sequence number), not the greatest
event time. The reduction is a grouped aggregate of ``max_by`` over fixed-width
columns, which Spark runs as a hash aggregate with map-side partial results, so
a hot key is reduced in every task before the shuffle.

For a message topic, order is only defined within a partition: the per
(key, partition) candidate is the greatest offset, and across partitions the
candidate with the latest message timestamp wins, ties going to the greater
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoline.functions.jvm_text import jvm_double_text


def last_value_per_key(
    readings: DataFrame, key: str = "id", seq: str = "line_id", values: tuple[str, ...] = ("temperature", "ts_ms")
) -> DataFrame:
    """One row per key: the sequence number and values of its last row."""
    return readings.groupBy(key).agg(
        F.max(seq).alias(seq), *[F.max_by(v, seq).alias(v) for v in values]
    )


def last_value_per_key_partitioned(
    readings: DataFrame,
    key: str = "id",
    values: tuple[str, ...] = ("temperature", "ts_ms"),
) -> DataFrame:
    """Last reading per key from a partitioned log of ``(partition, offset, timestamp)``.

    Two grouped aggregates: greatest offset per (key, partition), then the
    latest timestamp, ties to the greater partition, per key.
    """
    per_partition = readings.groupBy(key, "partition").agg(
        F.max("offset").alias("offset"),
        F.max_by("timestamp", "offset").alias("timestamp"),
        *[F.max_by(v, "offset").alias(v) for v in values],
    )
    rank = F.struct(F.col("timestamp"), F.col("partition"))
    return per_partition.groupBy(key).agg(
        F.max_by("partition", rank).alias("partition"),
        F.max_by("offset", rank).alias("offset"),
        *[F.max_by(v, rank).alias(v) for v in values],
    )


def merge_into_table(current: DataFrame, updates: DataFrame, *key: str) -> DataFrame:
    """The table after upserting ``updates`` into ``current`` by ``key``.

    Rows of ``updates`` replace or add rows; other rows of ``current`` stay. Each side
    holds a key once, so one full outer join gives the merged table without skew, and the
    updates, which may come from a long computation, are computed once.
    """
    others = [c for c in current.columns if c not in key]
    changed = updates.select(*key, F.struct(*others).alias("_new"))
    merged = {c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in others}
    return current.join(changed, list(key), "full").withColumns(merged).select(*current.columns)


def sql_table_rows(last: DataFrame) -> DataFrame:
    """Rows of the SQL table ``temp(sensor, temp)``; NaN is stored as NULL."""
    return last.select(
        F.col("id").alias("sensor"),
        F.when(~F.isnan("temperature"), F.col("temperature")).alias("temp"),
    )


def hash_entries(last: DataFrame, hash_name: str = "sensor") -> DataFrame:
    """Key-value hash entries ``(key, field, value)``: field = id, value = JVM text."""
    return last.select(
        F.lit(hash_name).alias("key"),
        F.col("id").alias("field"),
        jvm_double_text(F.col("temperature")).alias("value"),
    )


def partition_moves(readings: DataFrame, key: str = "id") -> DataFrame:
    """Keys whose readings appear in more than one partition of a log.

    One row per (key, partition) of such keys: first and last offset, first
    message timestamp and number of readings. Order across partitions rests on
    message timestamps, so these are the keys whose last value depends on them.
    """
    per_partition = readings.groupBy(key, "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min_by("timestamp", "offset").alias("first_timestamp"),
        F.count(F.lit(1)).alias("readings"),
    )
    partitions = F.count(F.lit(1)).over(Window.partitionBy(key))
    return per_partition.withColumn("_partitions", partitions).filter("_partitions > 1").drop("_partitions")


def _store_state(held: str, entry: Column, expected: Column) -> Column:
    return (
        F.when(F.col(held).isNull(), "missing").when(F.col("line_id").isNull(), "retired")
        .when(entry.eqNullSafe(expected), "current").otherwise("stale")
    )


def reconcile_stores(last: DataFrame, table: DataFrame, entries: DataFrame) -> DataFrame:
    """Each sensor's last reading beside what the SQL table and the key-value hash hold for it.

    A store's state is ``missing`` without an entry, ``retired`` if the sensor has no
    reading, ``current`` if the entry is what an upsert of the last reading writes, else ``stale``.
    ``entries`` are those of one hash, with ``field`` and ``value``.
    """
    in_table = table.select(F.col("sensor").alias("id"), F.col("temp").alias("sql_temp"), F.lit(True).alias("_in_table"))
    in_hash = entries.select(F.col("field").alias("id"), F.col("value").alias("hash_value"), F.lit(True).alias("_in_hash"))
    both = last.select("id", "line_id", "temperature").join(in_table, "id", "full").join(in_hash, "id", "full")
    stored = F.when(~F.isnan("temperature"), F.col("temperature"))
    return both.select(
        F.col("id").alias("sensor"), F.col("temperature").alias("last_temperature"), "sql_temp", "hash_value",
        _store_state("_in_table", F.col("sql_temp"), stored).alias("sql_state"),
        _store_state("_in_hash", F.col("hash_value"), jvm_double_text(F.col("temperature"))).alias("hash_state"),
    )
