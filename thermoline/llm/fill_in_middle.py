"""Texts cut in three at line ends and put in another order, so that a model learns to fill in the middle.

The ends of a text's lines are kept as a ``BoundarySet``, which gives the offsets of both cuts.
Only these offsets come back from Python; texts are cut and joined by column expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.llm.boundary_set import BoundarySet
from thermoline.llm.setup import prepare

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def line_ends(text: str) -> np.ndarray:
    """Offsets in characters after each line feed, and at the end of a text that ends without one."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    feeds = np.flatnonzero(raw == 10)
    continued = np.flatnonzero(raw & 0xC0 == 0x80)  # bytes that begin no character
    ends = feeds + 1 - np.searchsorted(continued, feeds)
    size = len(raw) - len(continued)
    return ends if not size or len(ends) and ends[-1] == size else np.append(ends, size)


def cuts(text: str | None, first: int, second: int) -> tuple[int, int, int]:
    """Number of lines, and the offsets of two cuts.

    Each cut lies after ``first`` or ``second`` modulo (lines + 1) lines, the smaller one first.
    """
    if not text:
        return 0, 0, 0
    ends = BoundarySet(line_ends(text))
    counts = sorted(n % (len(ends) + 1) for n in (first, second))
    return len(ends), *(ends.select(n - 1) if n else 0 for n in counts)


def cut_column(text: Column, first: Column, second: Column) -> Column:
    """``cuts`` of each row, as a struct of ``lines``, ``first`` and ``second``."""

    @F.pandas_udf("lines long, first long, second long")
    def cut(texts: pd.Series, firsts: pd.Series, seconds: pd.Series) -> pd.DataFrame:
        rows = [cuts(*row) for row in zip(texts, firsts, seconds, strict=True)]
        return pd.DataFrame(rows, columns=["lines", "first", "second"])

    return cut(text, first, second)


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on a key and a seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("long") for n in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 7, cut_percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Rearranges every text of ``docs`` (doc_id, text).

    Of texts, ``cut_percent`` in a hundred are cut; of those, ``suffix_first_percent`` in a
    hundred have the suffix before the prefix. Returns one row for each row: ``doc_id``, ``lines``,
    ``form``, ``prefix_chars`` and ``middle_chars`` (null for texts that stay plain) and ``output``. Null
    texts count as empty; empty texts and those that hold a marker stay plain. A null id is
    drawn for like an empty one. Other columns are ignored. No rows give no rows.
    """
    prepare(docs.sparkSession)
    first, second, kept, order = draws(F.col("doc_id"), seed)
    text = F.coalesce("text", F.lit(""))
    marked = F.greatest(*[F.contains(text, F.lit(marker)) for marker in (PREFIX, SUFFIX, MIDDLE)])
    form = (
        F.when((text == "") | marked | (kept % 100 >= cut_percent), PLAIN)
        .when(order % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    )
    cut = docs.select("doc_id", text.alias("text"), form.alias("form"), cut_column(text, first, second).alias("cut"))
    at, then = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle = F.left("text", at), F.substr("text", at + 1, then - at)
    suffix = F.substr("text", then + 1)
    output = (
        F.when(F.col("form") == PREFIX_FIRST, F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == SUFFIX_FIRST, F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
    )
    was_cut = F.col("form") != PLAIN
    return cut.select(
        "doc_id", F.col("cut.lines").alias("lines"), "form", F.when(was_cut, F.col("cut.first")).alias("prefix_chars"),
        F.when(was_cut, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), output.alias("output"),
    )


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` made an output from. Cut texts hold no markers, so the markers in an output are its own."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "<[PSM]>", -1)  # empty, then the pieces in the order of the form
    first, second, middle = (F.get(parts, F.lit(n)) for n in (1, 2, 3))
    return (
        F.when(form == PREFIX_FIRST, F.concat(first, middle, second))
        .when(form == SUFFIX_FIRST, F.concat(second, middle, first)).otherwise(output)
    )
