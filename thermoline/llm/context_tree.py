"""Language-model scores of texts by context-tree weighting over byte contexts.

The model: the next byte is eight binary decisions. For each decision there is a tree of
contexts, from the empty one to the last ``DEPTH`` bytes. Every node has counts of zeros
and ones and their Krichevsky-Trofimov estimate, and a node's weighted probability is half
that estimate plus half the product of its children's. This mixes the estimates of all
depths without choosing an order. Scores use the mixture as learned; a context without
training data has no estimate of its own, so its parent's stands in. The code length of a
text in bits is its log10 probability divided by -log10(2).

Texts are modelled as token sequences: A to Z are lower-cased, words are runs without
ASCII white space, and an end follows the last word. A word is coded as its bytes and a
space, the end as a line feed, so every token sequence has exactly one coding and the
probabilities of all sequences sum to one at most.

How the work is spread: tasks gather documents into blocks and note each block's
different byte runs and words with their training counts. These are dealt to shards by
the last two context bytes (words by hash), so a subtree's counts from all documents meet
in one shard. The shards compute the trees and answer each block with one number per run
or word it asked about, and each block then scores its own texts. No model has to fit in
one machine, and a frequent word or passage is one entry per block however often it
occurs. Only the two top levels span shards: 65,280 nodes at most, summed by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.llm.setup import prepare
from thermoline.llm.words import BASE, token_bounds, token_bytes, token_hashes
from thermoline.session import fresh_folder

#: Context bytes of the deepest nodes.
DEPTH = 5
#: Bytes of text that make a block, and that are looked at together within one.
BLOCK_BYTES, STEP_BYTES = 16_000_000, 1_000_000
LOG_2, LOG_PI, LOG_10 = np.log(2), np.log(np.pi), np.log(10)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series at x + 8."""
    y = x + 8
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * y**2)) / y**2) / y**2) / y
    below = np.ones_like(x)
    for i in range(8):
        below = below * (x + i) / (y if i < 7 else 1)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(below) - 7 * np.log(y)


def log_kt(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return log_gamma(ones + 0.5) + log_gamma(total - ones + 0.5) - log_gamma(total + 1.0) - LOG_PI


def summed(keys: np.ndarray, *weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Different keys in order, the place of each key among them, and each weight summed by key."""
    different, place = np.unique(keys, return_inverse=True)
    return different, place, [np.bincount(place, w, len(different)) for w in weights]


@dataclass
class Level:
    """Nodes of one depth, ascending by context << 8 | bits read so far (behind a leading 1)."""

    nodes: np.ndarray
    ones: np.ndarray
    total: np.ndarray
    log_weighted: np.ndarray
    place: np.ndarray

    def above(self) -> np.ndarray:
        """The nodes' parents: the same decision without the oldest context byte."""
        return (self.nodes >> 16 << 8) | (self.nodes & 255)


def subtree(keys: np.ndarray, counts: np.ndarray, depth: int, top: int = 2) -> list[Level]:
    """Levels ``depth`` to ``top`` of the trees over byte runs with training counts.

    A run is context << 8 | next byte, the newest context byte being the highest.
    """
    levels: list[Level] = []
    bits = np.arange(8)[:, None]
    for d in range(depth, top - 1, -1):
        runs, _, (count,) = summed((keys >> 8 * (depth - d + 1) << 8) | (keys & 255), counts)
        byte = runs & 255
        nodes = (runs >> 8 << 8) | (1 << bits) | (byte >> (8 - bits))
        one = byte >> (7 - bits) & 1
        node, place, (ones, total) = summed(nodes.ravel(), (one * count).ravel(), np.tile(count, 8))
        own = log_kt(ones, total)
        if levels:
            below = np.bincount(np.searchsorted(node, levels[-1].above()), levels[-1].log_weighted, len(node))
            own = np.logaddexp(own, below) - LOG_2
        levels.append(Level(node, ones, total, own, place))
    return levels


@dataclass
class Mixture:
    """Per node: the part of P(1) mixed so far, the weight left for deeper nodes, and P(1) if it ends here."""

    nodes: np.ndarray
    mixed: np.ndarray
    left: np.ndarray
    final: np.ndarray

    def descend(self, level: Level, deepest: bool) -> Mixture:
        up = np.searchsorted(self.nodes, level.above())
        mixed, left = self.mixed[up], self.left[up]
        estimate = (level.ones + 0.5) / (level.total + 1)
        own = 1.0 if deepest else np.exp(log_kt(level.ones, level.total) - LOG_2 - level.log_weighted)
        final = np.where(level.total > 0, mixed + left * estimate, self.final[up])
        return Mixture(level.nodes, mixed + left * own * estimate, left * (1 - own), final)


def top_levels(nodes: np.ndarray, ones: np.ndarray, total: np.ndarray, below: np.ndarray) -> Mixture:
    """Mixture of the one-byte contexts from their counts and their children's summed log weights."""
    first = Level(nodes, ones, total, np.logaddexp(log_kt(ones, total), below) - LOG_2, nodes)
    node, place, (ones, total, below) = summed(nodes & 255, ones, total, first.log_weighted)
    root = Level(node, ones, total, np.logaddexp(log_kt(ones, total), below) - LOG_2, place)
    start = Mixture(node, np.zeros(len(node)), np.ones(len(node)), np.full(len(node), 0.5))
    return start.descend(root, False).descend(first, False)


def run_log_probabilities(keys: np.ndarray, counts: np.ndarray, depth: int, mixture: Mixture) -> np.ndarray:
    """Log10 probability of each run's last byte after its context. ``keys`` are different and ascending."""
    levels = subtree(keys, counts, depth)
    for level in reversed(levels):
        mixture = mixture.descend(level, level is levels[0])
    one = (keys & 255) >> (7 - np.arange(8)[:, None]) & 1
    p = mixture.final[levels[0].place].reshape(8, -1)
    return np.log(np.where(one == 1, p, 1 - p)).sum(0) / LOG_10


class Stretch:
    """Byte runs and words of some texts, one entry per byte and per token."""

    def __init__(self, texts: list[bytes], depth: int):
        before = b"\n" * depth  # the context at a text's start
        raw = np.frombuffer(b"".join(before + t for t in texts), np.uint8)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        begins = np.cumsum(self.lengths + depth) - self.lengths - depth
        own = np.ones(len(raw), bool)
        own[(begins[:, None] + np.arange(depth)).ravel()] = False
        runs = np.zeros(len(raw) - depth, np.int64)
        for age in range(1, depth + 1):
            runs = runs << 8 | raw[depth - age : len(raw) - age]
        self.runs = (runs << 8 | raw[depth:])[own[depth:]]

        starts, ends = token_bounds(raw)
        tokens = own[ends - 1]
        starts, ends = starts[tokens], ends[tokens]
        self.words = token_hashes(raw, starts, ends)
        self.tokens = np.bincount(np.searchsorted(begins, starts, "right") - 1, minlength=len(texts))


def stretches(texts: list[bytes], depth: int) -> Iterator[tuple[int, int, Stretch]]:
    """The texts in order, about STEP_BYTES at a time, with the numbers of the first text and of the one after the last."""
    first, size = 0, 0
    for n, text in enumerate(texts):
        if n > first and size + len(text) > STEP_BYTES:
            yield first, n, Stretch(texts[first:n], depth)
            first, size = n, 0
        size += len(text)
    if texts:
        yield first, len(texts), Stretch(texts[first:], depth)


def shard_of(kind: str, keys: np.ndarray, depth: int, shards: int) -> np.ndarray:
    """Runs go by their two newest context bytes, words by their hash."""
    by = keys >> 8 * (depth - 1) if kind == "run" else keys
    return (by.astype(np.uint64) * np.uint64(BASE) >> np.uint64(33)).astype(np.int64) % shards


def block_keys(texts: list[bytes], held_out: np.ndarray, depth: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Different runs and words of a block, ascending, with their counts in texts to learn from."""
    found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {"run": [], "word": []}
    for first, end, part in stretches(texts, depth):
        learn = ~held_out[first:end]
        for kind, keys, sizes in (("run", part.runs, part.lengths), ("word", part.words, part.tokens)):
            different, times = np.unique(keys[np.repeat(learn, sizes)], return_counts=True)
            found[kind].append((different, times))
            if not learn.all():
                other = np.unique(keys[np.repeat(~learn, sizes)])
                found[kind].append((other, np.zeros(len(other), np.int64)))
    out = {}
    for kind, parts in found.items():
        keys, _, (counts,) = summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        out[kind] = keys, counts.astype(np.int64)
    return out


def packed(values: np.ndarray) -> bytes:
    """Integers in little space: the same byte of all values lies together, then Zstandard."""
    return zstandard.compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(value: bytes) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(value), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(columns.T).view("<i8").ravel()


BLOCK_SCHEMA = (
    "kind string, block long, shard int, keys binary, counts binary, "
    "doc_ids array<long>, held_out array<boolean>, sizes array<int>, texts binary"
)
ARROW_BLOCK = pa.schema([
    ("kind", pa.string()), ("block", pa.int64()), ("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()),
    ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
    ("sizes", pa.list_(pa.int32())), ("texts", pa.binary()),
])


def _gather(depth: int, shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Partition function: documents (doc_id, text, held_out) to blocks and what they ask the shards."""

    def rows(block: int, docs: list[tuple[int, bytes, bool]]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = (list(x) for x in zip(*docs, strict=True))
        coded = {"sizes": [len(t) for t in texts], "texts": zstandard.compress(b"".join(texts), 1)}
        asked = [{"kind": "text", "block": block, "doc_ids": ids, "held_out": held, **coded}]
        for kind, (keys, counts) in block_keys(texts, np.array(held), depth).items():
            shard = shard_of(kind, keys, depth, shards)
            for s in np.unique(shard).tolist():
                own = shard == s
                asked.append({
                    "kind": kind, "block": block, "shard": s,
                    "keys": packed(np.diff(keys[own], prepend=0)), "counts": packed(counts[own]),
                })
        yield pa.RecordBatch.from_pylist(asked, ARROW_BLOCK)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, docs = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for doc_id, text, held in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                docs.append((doc_id, token_bytes(text), held))
                size += len(docs[-1][1])
                if size >= BLOCK_BYTES:
                    yield from rows(block, docs)
                    block, size, docs = block + 1, 0, []
        if docs:
            yield from rows(block, docs)

    return gather


def _merged(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each row; different keys of all rows, each key's place among them, and their counts."""
    asked = [np.cumsum(unpacked(v)) for v in table["keys"].to_pylist()]
    counts = np.concatenate([unpacked(v) for v in table["counts"].to_pylist()])
    keys, place, (counts,) = summed(np.concatenate(asked), counts)
    return asked, keys, place, counts


def _summary(depth: int) -> Callable[[pa.Table], pa.Table]:
    """Shard function: what the levels above the shards need. Words give their number under node -1."""

    def summary(table: pa.Table) -> pa.Table:
        _, keys, _, counts = _merged(table)
        if table["kind"][0].as_py() == "word":
            values = [np.array([x]) for x in (-1, counts.sum(), (counts > 0).sum(), 0.0)]
        else:
            second = subtree(keys, counts, depth)[-1]
            node, _, sums = summed(second.above(), second.ones, second.total, second.log_weighted)
            values = [node, *sums]
        columns = [pa.array(v.astype(t)) for v, t in zip(values, (np.int64, float, float, float), strict=True)]
        return pa.table(columns, ["node", "ones", "total", "below"])

    return summary


def _answers(depth: int, mixture: Mixture) -> Callable[[pa.Table], pa.Table]:
    """Shard function: per block, log10 probabilities of the runs or training counts of the words it asked about."""

    def answers(table: pa.Table) -> pa.Table:
        asked, keys, place, counts = _merged(table)
        is_run = table["kind"][0].as_py() == "run"
        values = run_log_probabilities(keys, counts, depth, mixture).astype("<f4") if is_run else counts.astype(np.int64)
        parts = np.split(values[place], np.cumsum([len(a) for a in asked])[:-1])
        return pa.table({
            "block": table["block"], "kind": table["kind"], "shard": table["shard"],
            "answers": pa.array([p.tobytes() if is_run else packed(p) for p in parts], pa.binary()),
        })

    return answers


SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, n_bytes long"
)


def _scores(depth: int, shards: int, tokens: int, words: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Block function: scores of its texts from the shards' answers."""

    def scores(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        texts = []
        for row in blocks.select(["sizes", "texts"]).to_pylist():
            raw, ends = zstandard.decompress(row["texts"]), np.cumsum(row["sizes"]).tolist()
            texts += [raw[end - size : end] for size, end in zip(row["sizes"], ends, strict=True)]
        held = np.array([h for row in blocks["held_out"].to_pylist() for h in row], bool)
        known: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for kind, (keys, _) in block_keys(texts, held, depth).items():
            shard = shard_of(kind, keys, depth, shards)
            values = np.zeros(len(keys))
            for row in answers.filter(pc.equal(answers["kind"], kind)).select(["shard", "answers"]).to_pylist():
                values[shard == row["shard"]] = (
                    np.frombuffer(row["answers"], "<f4") if kind == "run" else unpacked(row["answers"])
                )
            known[kind] = keys, values
        columns: list[list[np.ndarray]] = []
        for _, _, part in stretches(texts, depth):
            of_byte = np.repeat(np.arange(len(part.lengths)), part.lengths)
            of_token = np.repeat(np.arange(len(part.tokens)), part.tokens)
            log_p = known["run"][1][np.searchsorted(known["run"][0], part.runs)]
            count = known["word"][1][np.searchsorted(known["word"][0], part.words)]
            base = np.log10((count + 0.5) / (tokens + 0.5 * (words + 1)))
            size = len(part.lengths)
            columns.append([
                part.tokens, np.bincount(of_token, count > 0, size), np.full(size, tokens),
                np.bincount(of_token, base, size), np.bincount(of_byte, log_p, size), part.lengths,
            ])
        ids = pa.array([i for row in blocks["doc_ids"].to_pylist() for i in row], pa.int64())
        types = (np.int64, np.int64, np.int64, float, float, np.int64)
        values = [pa.array(np.concatenate(c).astype(t)) for c, t in zip(zip(*columns, strict=True), types, strict=True)]
        return pa.table([ids, pa.array(held), *values], [c.split()[0] for c in SCORE_SCHEMA.split(", ")])

    return scores


def context_tree_scores(docs: DataFrame, held_out: Column, depth: int = DEPTH) -> DataFrame:
    """Scores of all texts of ``docs`` (doc_id, text), learned from rows where ``held_out`` is not true.

    Returns per row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur
    in training), ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    frequencies), ``score`` (log10 probability under the context trees) and ``n_bytes``
    (the coded length, for code length per byte). Null and empty texts hold only the end.
    Rows that repeat are learned from and scored as often as they occur; other columns
    are ignored. Without training rows every byte costs eight bits. No rows give no rows.

    Words are told apart by 63-bit hashes: among a billion different words, about 0.05
    pairs are expected to share one.
    """
    if depth < 2 or depth > 6:
        raise ValueError("depth must be from 2 to 6 bytes")
    spark = docs.sparkSession
    prepare(spark)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = fresh_folder(spark, "context-tree")
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    gathered = rows.mapInArrow(_gather(depth, shards), BLOCK_SCHEMA)
    gathered.write.partitionBy("kind").option("compression", "zstd").parquet(folder)
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    asked = stored.filter("kind <> 'text'").select("kind", "shard", "block", "keys", "counts").groupBy("kind", "shard")

    # One-byte contexts have 256 * 255 nodes at most, so this table is bounded whatever the input.
    top = (
        asked.applyInArrow(_summary(depth), "node long, ones double, total double, below double")
        .groupBy("node").agg(F.sum("ones"), F.sum("total"), F.sum("below")).orderBy("node").collect()
    )
    totals = next((r for r in top if r[0] == -1), (-1, 0, 0, 0))
    nodes, ones, total, below = np.array([tuple(r) for r in top if r[0] >= 0]).reshape(-1, 4).T
    mixture = top_levels(nodes.astype(np.int64), ones, total, below)

    answers = asked.applyInArrow(
        _answers(depth, mixture), "block long, kind string, shard int, answers binary"
    )
    blocks = stored.filter("kind = 'text'").select("block", "doc_ids", "held_out", "sizes", "texts")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scores(depth, shards, int(totals[1]), int(totals[2])), SCORE_SCHEMA
    )
