"""Text and message-topic outputs.

Text outputs write one line per record, optionally behind a label; the topic
output publishes records without a key. The topic writer needs the Spark Kafka
connector on the classpath; its delivery is at least once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from thermoline.operators.labelled import labelled
from thermoline.session import fresh_folder


def text_lines(df: DataFrame, text: str = "line", label: str | None = None) -> DataFrame:
    """A single ``value`` column of text, as the text writer needs."""
    return df.select(labelled(F.col(text), label).alias("value"))


def write_text(df: DataFrame, path: str, text: str = "line", label: str | None = None, mode: str = "overwrite") -> None:
    """Write one text line per record to the folder ``path``."""
    text_lines(df, text, label).write.mode(mode).text(path)


def written_lines(lines: DataFrame, name: str, out_dir: str | None = None, text: str = "line") -> DataFrame:
    """Write the lines of a job to ``out_dir`` as text files and return its rows.

    The rows are stored once, below the shared work folder, and both the text and the
    returned frame read them. Without ``out_dir`` the text lies beside them.
    """
    folder = fresh_folder(lines.sparkSession, name)
    lines.write.parquet(os.path.join(folder, "rows"))
    rows = lines.sparkSession.read.schema(lines.schema).parquet(os.path.join(folder, "rows"))
    write_text(rows, out_dir or os.path.join(folder, "text"), text)
    return rows


def text_stream_writer(df: DataFrame, path: str, text: str = "line", label: str | None = None) -> DataStreamWriter:
    """A stream writer appending one text line per record to ``path``."""
    return text_lines(df, text, label).writeStream.format("text").option("path", path)


#: Sends the records (topic, key, value) of a numbered micro-batch; returns once all of them are sent.
Publisher = Callable[[DataFrame, int], None]


class TopicPublisher:
    """Publishes records to the topic that each of them names. Delivery is at least once."""

    def __init__(self, brokers: str):
        self.brokers = brokers

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        records.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", self.brokers).save()


class FolderPublisher:
    """Keeps records in a folder, for a later load into a topic or to see what would be published."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        records.write.mode("overwrite").parquet(os.path.join(self.folder, f"batch={batch_id}"))
