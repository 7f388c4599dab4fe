"""Labelled text lines: the console-style ``label> record`` rendering.

The text sink writes one line per record: the label, then the marker ``"> "``,
then the record's text; without a label the record's text alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.functions.jvm_text import jvm_double_text

MARKER = "> "


def labelled(text: Column, label: str | None) -> Column:
    if label is None:
        return text
    return F.concat(F.lit(label + MARKER), text)


def labelled_lines(df: DataFrame, label: str | None, text: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``(*keep, line)`` with ``line`` = label, marker and the text column."""
    return df.select(*keep, labelled(F.col(text), label).alias("line"))


def status_tuple_text(df: DataFrame) -> Column:
    """``(id,temperature,status)`` as a tuple prints."""
    return F.concat(F.lit("("), F.col("id"), F.lit(","), jvm_double_text(F.col("temperature")), F.lit(","), F.col("status"), F.lit(")"))


def status_lines(status: DataFrame, label: str = "stream->") -> DataFrame:
    """Status records as labelled lines ``stream->> (id,T,status)``."""
    return status.select("line_id", labelled(status_tuple_text(status), label).alias("line"))


def mixed_lines(mixed: DataFrame, label: str = "stream2->") -> DataFrame:
    """Merged alert/reading records as labelled lines.

    Alerts print as status tuples and readings as ``Sensor(...)`` records.
    """
    t = jvm_double_text(F.col("temperature"))
    alert = F.concat(F.lit("("), F.col("id"), F.lit(","), t, F.lit(","), F.col("status"), F.lit(")"))
    reading = F.concat(F.lit("Sensor("), F.col("id"), F.lit(","), t, F.lit(","), F.col("ts_ms").cast("string"), F.lit(")"))
    text = F.when(F.col("kind") == F.lit("alert"), alert).otherwise(reading)
    return mixed.select("line_id", labelled(text, label).alias("line"))
