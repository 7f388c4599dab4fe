"""Words and fields of lines, and word counts.

Tokens follow the JVM ``split("\\s")`` rule: every single white-space character
is a delimiter, so runs of white space give empty words, and trailing
delimiters give none. Counting is a hash aggregate with map-side partial
counts, so a word that makes up a large share of the text is pre-aggregated in
every task before the shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoline.functions.text_rules import split_fields, split_words


def explode_words(lines: DataFrame, drop_empty: bool = False, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row ``(*keep, pos, word)`` per token of each line; ``pos`` is 0-based."""
    words = lines.select(*keep, F.posexplode(split_words(F.col("value"))).alias("pos", "word"))
    if drop_empty:
        words = words.filter(F.col("word") != F.lit(""))
    return words


def explode_fields(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row ``(*keep, pos, field)`` per raw comma-separated field of each line."""
    return lines.select(*keep, F.posexplode(split_fields(F.col("value"))).alias("pos", "field"))


def word_count(words: DataFrame) -> DataFrame:
    """``(word, count)`` over a frame of words."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_lines(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Word counts straight from lines, without carrying line ids."""
    return word_count(explode_words(lines.select("value"), drop_empty=drop_empty, keep=()))


def word_with_count_text(words: DataFrame) -> DataFrame:
    """``(word, line)`` with line ``WordWithCount(word,count)``, word unescaped."""
    return words.select(
        "word",
        F.concat(F.lit("WordWithCount("), F.col("word"), F.lit(","), F.col("count").cast("string"), F.lit(")")).alias("line"),
    )


def _composed(text):
    """Text in composed Unicode form (NFC), which Spark has no function for."""

    @F.pandas_udf("string")
    def compose(values: pd.Series) -> pd.Series:
        return values.map(lambda v: unicodedata.normalize("NFC", v), na_action="ignore")

    return compose(text)


def file_keywords(lines: DataFrame, top: int = 10) -> DataFrame:
    """``(file, rank, word, score)``: the words that set each file apart from the others.

    Words are runs of letters, marks and digits in composed lower case. A word scores its
    occurrences in the file times the log of (files / files holding it), rounded to six
    decimals; words of every file are left out, and ties go by word.
    """
    text = F.lower(_composed("value"))
    found = lines.select("file", F.explode(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))).alias("word"))
    in_file = found.groupBy("file", "word").agg(F.count("*").alias("n"))
    spread = in_file.groupBy("word").agg(F.count("*").alias("files"))
    everywhere = lines.select("file").distinct().agg(F.count("*").alias("all_files")).scalar()
    rare = spread.withColumn("all_files", everywhere).filter("files < all_files")
    scored = in_file.join(rare, "word").select(
        "file", "word", F.round(F.col("n") * F.ln(F.col("all_files") / F.col("files")), 6).alias("score")
    )
    rank = F.row_number().over(Window.partitionBy("file").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= top).select("file", "rank", "word", "score")
