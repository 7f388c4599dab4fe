"""Running totals on streams that Spark's own streaming aggregation keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_totals_stream(words: DataFrame) -> DataFrame:
    """Current total per word; in update mode a word is emitted once per batch it occurs in.

    A JVM-only streaming aggregate with partial aggregation before the shuffle.
    """
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
