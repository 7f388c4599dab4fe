"""Batch jobs over lines of text: tokens, fields, counts and running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoline.operators import labelled, running, words
from thermoline.sinks.outputs import written_lines
from thermoline.sources import tables


def _text(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.text_lines(spark, data_dir).select("line_id", "value")


def text_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every text line, empty tokens included."""
    return words.explode_words(_text(spark, data_dir))


def text_words_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty token of every text line, positions unchanged."""
    return words.explode_words(_text(spark, data_dir), drop_empty=True)


def text_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word, the empty word included."""
    return words.word_count_lines(_text(spark, data_dir))


def text_word_counts_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each non-empty word."""
    return words.word_count_lines(_text(spark, data_dir), drop_empty=True)


def text_running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's running total at every occurrence, in line order."""
    return running.running_word_count(words.explode_words(_text(spark, data_dir)))


def word_count_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts as ``WordWithCount(word,count)`` lines, written as text to ``out_dir``."""
    return written_lines(words.word_with_count_text(words.word_count_lines(_text(spark, data_dir))), "word-counts", out_dir)


def text_lines_labelled(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Text lines behind the ``print->`` label, written as text to ``out_dir``."""
    return written_lines(labelled.labelled_lines(_text(spark, data_dir), "print->"), "labelled-text", out_dir)


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each text file apart from the others."""
    return words.file_keywords(tables.text_lines(spark, data_dir).select("file", "value"))


def sensor_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw comma-separated field of every sensor line."""
    return words.explode_fields(tables.reading_lines(spark, data_dir).select("line_id", "value"))
