"""Jobs over folders of text files: scan, stream and the batch word count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoline.operators import words
from thermoline.sinks.outputs import write_text
from thermoline.sources.text import read_text_folder, stream_text_folder
from thermoline.streaming.runner import BatchOutputs
from thermoline.plans import stream_jobs


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the files below ``folder`` as ``(file, line_no, value)``."""
    return read_text_folder(spark, folder)


def file_word_count(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Word counts over every line of the files below ``input_dir``.

    With ``output_dir`` the counts are also written there as text lines
    ``WordWithCount(word,count)``. Lines are those of ``text_scan``, so a byte-order mark is part
    of its file's first word.
    """
    counts = words.word_count_lines(read_text_folder(spark, input_dir))
    if output_dir:
        write_text(words.word_with_count_text(counts), output_dir)
    return counts


def text_stream(
    spark: SparkSession, folder: str, output_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the files present in ``folder`` as a stream, once each, with positions.

    A later call with the same checkpoint reads only files that arrived since.
    Returns all lines written so far.
    """
    stream = stream_text_folder(spark, folder, max_files_per_trigger)
    outputs: BatchOutputs = stream_jobs.text_stream_job(spark, stream, folder, output_dir, checkpoint)
    return outputs.read(spark, "lines").drop("batch")
