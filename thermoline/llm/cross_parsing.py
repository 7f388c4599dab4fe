"""Language identification by cross-parsing with suffix automata.

A suffix automaton of labelled text per language accepts every substring of that text.
A new text is cut into phrases, each the longest match from where the last one ended; the
language whose automaton needs the fewest phrases per letter wins. Texts are read as
lower-case UTF-8 bytes; runs of anything but letters count as one separator, so digits
and punctuation decide nothing, and any script works.

The automata are small tables of next states. Texts are cut into rows of ``ROW`` bytes
and all rows of a batch advance together, one table lookup per byte, so a very long text
costs no more per byte than a short one and every byte counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoline.llm.bpe import slices
from thermoline.llm.setup import prepare

ROW = 256
#: Labelled text per language that the automata are built from: so many documents, a window of so many characters each.
SAMPLE_DOCS, SAMPLE_CHARS = 64, 512
#: Set in a table entry when the symbol does not continue the phrase: a new one begins.
NEW_PHRASE = 1 << 30
UNDETERMINED = "und"


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts the substrings of a text; state 0 is the start."""
    edges: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in text:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = edges[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and edges[at].get(symbol) == target:
                    edges[at][symbol] = copy
                    at = link[at]
        last = new
    return edges


@dataclass
class LanguageModel:
    """Names of the languages, the symbol of each byte, and per language its table of next states."""

    languages: list[str]
    symbol_of: np.ndarray
    tables: list[np.ndarray]


def letter_bytes(text: str) -> np.ndarray:
    """Lower-case UTF-8 with each run of other ASCII characters than letters as one 0."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    kept = np.where((raw >= 128) | ((raw >= ord("a")) & (raw <= ord("z"))), raw, 0)
    return kept[(kept != 0) | (np.concatenate([[1], kept[:-1]]) != 0)] if len(kept) else kept


def build_model(samples: dict[str, list[str]]) -> LanguageModel:
    """Automata of the labelled samples. Symbol 0 fills rows up, 1 is the separator, 2 any byte no sample has."""
    texts = {k: np.concatenate([letter_bytes(" " + t) for t in v] or [np.zeros(1, np.uint8)]) for k, v in sorted(samples.items())}
    seen = sorted({*np.unique(np.concatenate([*texts.values(), np.zeros(1, np.uint8)])).tolist()} - {0})
    symbol_of = np.full(256, 2, np.int32)
    symbol_of[0] = 1
    symbol_of[seen] = np.arange(3, 3 + len(seen))
    width = 3 + len(seen)
    tables = []
    for text in texts.values():
        edges = suffix_automaton(symbol_of[text].astype(np.uint8).tobytes())
        start = np.zeros(width, np.int64)
        for symbol, state in edges[0].items():
            start[symbol] = state * width
        table = np.tile(start + NEW_PHRASE, (len(edges), 1))
        table[0, list(edges[0])] = start[list(edges[0])]
        for state, out in enumerate(edges):
            table[state, list(out)] = np.fromiter(out.values(), np.int64, len(out)) * width
        table[:, 0] = 0
        tables.append(table.astype(np.int32).ravel())
    return LanguageModel(list(texts), symbol_of, tables)


def phrase_counts(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Phrases that each language (column) needs for each text (row)."""
    symbols = [model.symbol_of[letter_bytes(t)] for t in texts]
    rows_of = np.array([-(-len(s) // ROW) for s in symbols], np.int64)
    if not rows_of.sum():
        return np.zeros((len(texts), len(model.languages)))
    flat = np.zeros(int(rows_of.sum()) * ROW, np.int32)
    begins = (np.cumsum(rows_of) - rows_of) * ROW
    for begin, s in zip(begins.tolist(), symbols, strict=True):
        flat[begin : begin + len(s)] = s
    steps = np.ascontiguousarray(flat.reshape(-1, ROW).T)
    owner = np.repeat(np.arange(len(texts)), rows_of)
    counts = np.zeros((len(texts), len(model.languages)))
    for column, table in enumerate(model.tables):
        state = np.zeros(steps.shape[1], np.int32)
        phrases = np.ones(steps.shape[1], np.int32)
        for step in steps:
            state = table.take(state + step)
            phrases += state >> 30
            state &= NEW_PHRASE - 1
        counts[:, column] = np.bincount(owner, phrases, len(texts))
    return counts


def learn_languages(
    labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS
) -> LanguageModel:
    """Automata from labelled rows (text, lang); rows without a text or a label teach nothing.

    The model is fitted on a bounded sample: per language the ``sample_docs`` different
    pieces of text with the smallest hashes, each a window of ``sample_chars`` characters
    from anywhere in its document. No more than that reaches the driver, whatever the
    size of the input.
    """
    labelled = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    rows = labelled.filter("lang IS NOT NULL AND length(text) > 0")
    hashed = F.xxhash64("text")
    begin = F.pmod(hashed, F.greatest(F.length("text") - sample_chars, F.lit(1))) + 1
    windows = rows.select("lang", F.substring("text", begin.cast("int"), F.lit(sample_chars)).alias("piece"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("piece"), "piece")
    ranked = windows.withColumn("nth", F.dense_rank().over(order)).filter(F.col("nth") <= sample_docs)
    samples: dict[str, list[str]] = defaultdict(list)
    for row in ranked.select("lang", "piece").distinct().orderBy("lang", "piece").collect():
        samples[row["lang"]].append(row["piece"])
    return build_model(samples)


def identify(model: LanguageModel, text: Column | str, docs: DataFrame, with_second: bool = False) -> Column:
    """Struct (lang_pred, score) of a text column; ``with_second`` adds the second best language as ``second``.

    ``score`` is the share of phrases that the best language saves against the second
    best: 0 for a tie, near 1 when only one language fits; with a single language it is
    the share of letters that begin no phrase. Ties go to the first name. Texts that are
    null or hold no letter, and all texts when no language was learned, are ``und`` with
    score 0. ``second`` is null for them, and with a single language.
    """
    spark = docs.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)  # bounded by the sample size per language

    columns = ["lang_pred", "score", "second"][: 3 if with_second else 2]

    @F.pandas_udf("lang_pred string, score double" + ", second string" * with_second)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for values in batches:
            found: list[tuple[str, float, str | None]] = []
            for part in slices(values.tolist()):
                texts = [t or "" for t in part]
                for text, phrases in zip(texts, phrase_counts(own, texts), strict=True):
                    if not own.languages or not any(map(str.isalpha, text)):
                        found.append((UNDETERMINED, 0.0, None))
                        continue
                    best = int(np.argmin(phrases))
                    others = np.delete(phrases, best)
                    second = others.min() if len(others) else max(len(letter_bytes(text)), phrases[best])
                    names = own.languages[:best] + own.languages[best + 1 :]
                    found.append((own.languages[best], float(1 - phrases[best] / second), names[int(np.argmin(others))] if names else None))
            yield pd.DataFrame(found, columns=["lang_pred", "score", "second"])[columns]

    return predict(text)
