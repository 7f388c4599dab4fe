"""Which messages of a topic were read, kept as ranges of offsets.

A topic's archive repeats messages, also long after their first copy. Remembering every offset
would store a row for each message; offsets without gaps make one range, whatever their number.

Messages meet the ranges in blocks of offsets, so that a busy topic partition is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES_SCHEMA = "topic STRING, partition INT, first BIGINT, last BIGINT"
LOG = ["topic", "partition"]
#: Offsets of one block: few enough for every task to get several blocks, so that tasks end at about the same time.
BLOCK = 1 << 16


def unread(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row for each of ``messages`` whose offset lies in none of ``ranges``; copies are equal, and one of them stays."""
    block = F.floor(F.col("offset") / BLOCK)
    ends = messages.groupBy(*LOG).agg(F.min(block).alias("_low"), F.max(block).alias("_high"))  # one row for each topic partition
    within = ranges.join(ends, LOG).select(
        *LOG, "first", "last", F.greatest(F.floor(F.col("first") / BLOCK), "_low").alias("_from"), F.least(F.floor(F.col("last") / BLOCK), "_high").alias("_to"),
    ).filter("_from <= _to")
    cut = within.select(*LOG, "first", "last", F.explode(F.sequence("_from", "_to")).alias("_block"))
    starts = cut.select(*LOG, "_block", F.greatest("first", F.col("_block") * BLOCK).alias("offset"), F.col("last").alias("_read_to"))
    both = messages.withColumn("_block", block).unionByName(starts, allowMissingColumns=True)
    upto = Window.partitionBy(*LOG, "_block").orderBy("offset", F.col("_read_to").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = Window.partitionBy(*LOG, "_block").orderBy("offset", F.col("_read_to").desc_nulls_last())
    marked = both.withColumns({"_covered": F.max("_read_to").over(upto), "_previous": F.lag("offset").over(previous)})
    fresh = F.col("_read_to").isNull() & (F.col("_covered").isNull() | (F.col("_covered") < F.col("offset")))
    return marked.filter(fresh & ~F.col("_previous").eqNullSafe(F.col("offset"))).select(*messages.columns)


def with_read(ranges: DataFrame, fresh: DataFrame) -> DataFrame:
    """``ranges`` with the offsets of ``fresh`` messages, which hold each offset once; neighbouring ranges become one."""
    block = F.floor(F.col("offset") / BLOCK)
    place = F.row_number().over(Window.partitionBy(*LOG, block).orderBy("offset"))
    runs = fresh.select(*LOG, "offset", block.alias("_block"), (F.col("offset") - place).alias("_run"))
    new = runs.groupBy(*LOG, "_block", "_run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("_block", "_run")
    ordered = Window.partitionBy(*LOG).orderBy("first")
    before = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.unionByName(new).withColumn("_gap", (before.isNull() | (F.col("first") > before + 1)).cast("int"))
    grouped = marked.withColumn("_range", F.sum("_gap").over(ordered))
    return grouped.groupBy(*LOG, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")
