"""Byte-pair encoding and decoding of whole texts, in batched numpy merge rounds.

The vocabulary comes from a ``tokenizers`` JSON file of the word-end kind: text is
brought to NFC and lower case, split at white space and then by the file's own
pattern, and every piece's last symbol carries the word-end mark. A worker keeps the
ids of the white-space-separated words it has met, so each different word is encoded
once. New words are encoded together: the symbols of all of them lie in one flat
array, every round looks up the changed neighbour pairs by binary search over the
sorted pair keys, and merges each word's lowest-ranked pair wherever it occurs.

Ids are kept as one binary value per text, unsigned 32-bit little-endian, which is what
token files hold and what Spark can measure and hash without Python.

Null and empty texts have no ids, and no ids decode to the empty text. Texts of any
length are encoded whole.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from thermoline.llm.setup import prepare

NO_RANK = np.iinfo(np.int32).max
WORD_END = "</w>"
#: Different words whose ids a worker remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 250_000
#: Characters encoded at a time, which bounds the arrays of one step.
SLICE_CHARS = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code points
    from 256 on, in byte order.
    """
    own = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


def _lower(text: str) -> str:
    """Lower case character by character, so that a final sigma has no form of its own."""
    return text.lower() if "Σ" not in text else "".join(c.lower() for c in text)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the runs [start, start + length), one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class Encoder:
    """Encodes and decodes texts with one vocabulary file's content."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab: dict[str, int] = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | special).items()}
        self.special = special
        self.find_special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.find_pieces = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + WORD_END] for s in symbols], np.int64)
        self.size = max(vocab.values()) + 1
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.ranks = order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.store = np.zeros(0, np.uint32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def merge_words(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty UTF-8 pieces, flat, and the number of ids of each piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        last = np.zeros(len(raw), bool)
        last[np.cumsum(lengths) - 1] = True
        symbol = np.where(last, self.final[raw], self.inner[raw])
        word = np.arange(len(pieces))
        rank = np.full(len(raw), NO_RANK, np.int32)
        rank[:-1] = np.where(last[:-1], NO_RANK, self._rank(symbol[:-1], symbol[1:]))
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(word):
            ends = np.flatnonzero(last)
            starts = np.concatenate([[0], ends[:-1] + 1])
            size = ends - starts + 1
            lowest = np.minimum.reduceat(rank, starts)
            ready = lowest == NO_RANK
            if ready.any():
                out = np.repeat(ready, size)
                done.append((word[ready], size[ready], symbol[out]))
                symbol, rank, last = symbol[~out], rank[~out], last[~out]
                word, size, lowest = word[~ready], size[~ready], lowest[~ready]
                if not len(word):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, size))
            # Hits on neighbouring positions are a run of one symbol: take every other one.
            nth = np.arange(len(hit))
            first = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) == 1, 0, nth))
            hit = hit[(nth - first) % 2 == 0]
            symbol[hit] = self.merged[rank[hit]]
            last[hit] = last[hit + 1]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            at = hit - np.arange(len(hit))
            symbol, rank, last = symbol[keep], rank[keep], last[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            open_pair = changed[~last[changed]]
            rank[changed] = NO_RANK
            rank[open_pair] = self._rank(symbol[open_pair], symbol[open_pair + 1])
        words, sizes, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(words, kind="stable")
        begins = np.cumsum(sizes) - sizes
        return ids[ragged(begins[order], sizes[order])].astype(np.uint32), sizes[order]

    def _pieces(self, word: str) -> list[str]:
        if word.isalpha() and word.isascii():
            return [word.lower()]
        return self.find_pieces.findall(_lower(unicodedata.normalize("NFC", word)))

    def _learn(self, words: list[str]) -> None:
        """Adds the ids of new words to what is remembered."""
        place: dict[str, int] = {}
        parts: list[int] = []
        counts = np.zeros(len(words), np.int64)
        for n, word in enumerate(words):
            if "<" in word and self.find_special.search(word):
                for text, mark in self._around_special(word):
                    found = [mark] if mark else self._pieces(text)
                    parts += [place.setdefault(p, len(place)) for p in found]
                    counts[n] += len(found)
                continue
            found = self._pieces(word)
            parts += [place.setdefault(p, len(place)) for p in found]
            counts[n] = len(found)
        plain = [p.encode() for p in place if p not in self.special]
        ids, sizes = self.merge_words(plain) if plain else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        if len(plain) < len(place):  # special tokens have one id each, in their place among the pieces
            is_special = np.fromiter((p in self.special for p in place), bool, len(place))
            all_sizes = np.ones(len(place), np.int64)
            all_sizes[~is_special] = sizes
            all_ids = np.zeros(int(all_sizes.sum()), np.uint32)
            marks = np.repeat(is_special, all_sizes)
            all_ids[~marks] = ids
            all_ids[marks] = [self.special[p] for p in place if p in self.special]
            ids, sizes = all_ids, all_sizes
        begins = np.cumsum(sizes) - sizes
        part = np.array(parts, np.int64)
        of_word = np.repeat(np.arange(len(words)), counts)
        lengths = np.bincount(of_word, sizes[part], len(words)).astype(np.int64)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.store) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.store = np.concatenate([self.store, ids[ragged(begins[part], sizes[part])]])

    def _around_special(self, word: str) -> Iterator[tuple[str, str]]:
        at = 0
        for m in self.find_special.finditer(word):
            yield word[at : m.start()], ""
            yield "", m[0]
            at = m.end()
        yield word[at:], ""

    def _split(self, text: str) -> list[str]:
        # str.split() also splits at the four separators U+001C to U+001F, which are no white space here.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return [w for w in regex.split(r"[^\S\x1c-\x1f]+", text) if w]
        return text.split()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        split = [self._split(t) if t else [] for t in texts]
        fresh = set(chain.from_iterable(split)).difference(self.known)
        if fresh:
            self._learn(list(fresh))
        count = np.fromiter(map(len, split), np.int64, len(split))
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, int(count.sum()))
        lengths = self.lengths[words]
        ids = self.store[ragged(self.starts[words], lengths)]
        upto = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(count)]
        return np.split(ids, upto[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, joined by spaces: such a file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def slices(texts: list[str | None], chars: int = SLICE_CHARS) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``chars`` characters; a longer text is a list of its own."""
    part: list[str | None] = []
    size = 0
    for text in texts:
        n = len(text) if text else 0
        if part and size + n > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += n
    if part:
        yield part


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def tokenizer_json(path: str | None = None) -> str:
    """Content of a vocabulary file; the default is the word vocabulary below TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_column(spark: SparkSession, text: Column | str, path: str | None = None) -> Column:
    """The ids of a text column as binary. The vocabulary is read once, on the machine that plans the job."""
    prepare(spark)
    content = spark.sparkContext.broadcast(tokenizer_json(path))  # one vocabulary, whatever the input

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(content.value)
        for texts in batches:
            yield pd.Series([ids.tobytes() for part in slices(texts.tolist()) for ids in own.encode(part)], dtype=object)

    return encode(text)


def decode_column(spark: SparkSession, ids: Column | str, path: str | None = None) -> Column:
    """The text of a binary column of ids."""
    prepare(spark)
    content = spark.sparkContext.broadcast(tokenizer_json(path))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(content.value)
        for values in batches:
            yield pd.Series([own.decode(np.frombuffer(v or b"", "<u4")) for v in values], dtype=object)

    return decode(ids)
