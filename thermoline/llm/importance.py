"""Quality selection by importance resampling with hashed n-gram models.

Two generative models over hashed words and word pairs are counted: one on the texts
labelled good (the target) and one on all texts (the raw corpus). A text's importance
weight is the ratio of its probabilities under the two. Adding Gumbel noise to the log
weights and keeping the largest ``k`` draws ``k`` texts without replacement, in proportion
to their weights.

Long and short texts are judged alike: a log weight is the mean over a text's n-grams times a
scale. The scale turns differences between log weights into differences between the log odds of being
good, as labelled texts kept out of the target counts show them. So a text near the cut is really
drawn by chance, and one far above it is nearly sure to stay. ``k`` is the number of texts above
the weight that best separates the same labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.llm.setup import prepare
from thermoline.llm.words import BASE, token_bounds, token_bytes, token_hashes

BUCKET_BITS = 16
#: Labelled texts that the target counts and the cut are taken from, about so many at most.
LABELLED_TEXTS = 50_000
#: Share of wrong labels that the scale of weights allows for.
MISLABELLED = 0.001
#: Characters whose n-grams are hashed at a time.
STEP_BYTES = 1_000_000
#: Values that one step of the search for the k-th largest brings to the driver, at most.
FEW = 10_000


def ngram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of some texts, and the text that each belongs to."""
    coded = [token_bytes(t) for t in texts]
    raw = np.frombuffer(b"".join(coded), np.uint8)
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, ends = token_bounds(raw)
    owner = np.searchsorted(np.cumsum([len(c) for c in coded]), starts, "right")
    word = token_hashes(raw, starts, ends).astype(np.uint64)
    keep = raw[ends - 1] != 10  # the end is no word
    word, owner = word[keep], owner[keep]
    pair = word[:-1] * np.uint64(3) + word[1:] * np.uint64(BASE)
    both = owner[:-1] == owner[1:]
    hashed = np.concatenate([word, pair[both]]) * np.uint64(BASE) >> np.uint64(64 - BUCKET_BITS)
    return hashed.astype(np.int64), np.concatenate([owner, owner[:-1][both]])


def _steps(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    first, size = 0, 0
    for n, text in enumerate(texts):
        size += len(text) if text else 0
        if size > STEP_BYTES:
            yield first, n + 1
            first, size = n + 1, 0
    yield first, len(texts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partition function: (text, target) to n-gram counts per bucket."""
    raw, target = (np.zeros(1 << BUCKET_BITS, np.int64) for _ in range(2))
    for batch in batches:
        texts, is_target = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), bool)
        for first, end in _steps(texts):
            bucket, owner = ngram_buckets(texts[first:end])
            raw += np.bincount(bucket, minlength=len(raw))
            target += np.bincount(bucket[is_target[first:end][owner]], minlength=len(raw))
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])], ["bucket", "raw", "target"])


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Log ratio of target and raw probability of each bucket, from ``docs`` (text, target).

    Counts cover every row; the result has 2**BUCKET_BITS values whatever the input.
    """
    counted = docs.select(F.col("text").cast("string"), F.coalesce("target", F.lit(False))).mapInArrow(
        _count, "bucket long, raw long, target long"
    )
    raw, target = (np.ones(1 << BUCKET_BITS) for _ in range(2))
    for row in counted.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect():
        raw[row[0]] += row[1]
        target[row[0]] += row[2]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def mean_log_ratio(ratios: np.ndarray, text: Column | str, docs: DataFrame) -> Column:
    """Mean log ratio of a text's n-grams; null for texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)  # 2**BUCKET_BITS values

    @F.pandas_udf("double")
    def weigh(values: pd.Series) -> pd.Series:
        texts, found = values.tolist(), []
        for first, end in _steps(texts):
            bucket, owner = ngram_buckets(texts[first:end])
            total = np.bincount(owner, shared.value[bucket], end - first)
            ngrams = np.bincount(owner, minlength=end - first)
            found += [t / n if n else None for t, n in zip(total.tolist(), ngrams.tolist(), strict=True)]
        return pd.Series(found, dtype="float64")

    return F.when(F.isnan(weighed := weigh(text)), None).otherwise(weighed)


def gumbel(key: Column | str, seed: int) -> Column:
    """Gumbel noise that depends on ``key`` and ``seed`` only, so repeated runs draw alike."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.ln(-F.ln(uniform))


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that separates good from bad with the fewest errors, midway between its neighbours.

    Without both kinds nothing can be told apart, and the cut keeps everything.
    """
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    good_below = np.concatenate([[0], np.cumsum(good)])
    bad_above = np.concatenate([np.cumsum(~good[::-1])[::-1], [0]])
    below = int(np.argmin(good_below + bad_above))
    edges = np.concatenate([[-np.inf], weights, [np.inf]])
    return float((edges[below] + edges[below + 1]) / 2)


def odds_scale(weights: np.ndarray, good: np.ndarray) -> float:
    """How much the log odds of being good grow with the weight, by logistic regression.

    A share MISLABELLED of the labels is taken to be wrong, which keeps the scale finite where the
    weights separate them perfectly. Without both kinds it is 1.
    """
    if good.all() or not good.any() or not (spread := weights.std()):
        return 1.0
    x = np.stack([(weights - weights.mean()) / spread, np.ones(len(weights))], 1)
    likely = np.where(good, 1 - MISLABELLED, MISLABELLED)
    fitted = np.zeros(2)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        curvature = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curvature, x.T @ (likely - chance))
        fitted += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return float(max(fitted[0], 0.0) / spread)


def kth_largest(values: DataFrame, column: str, k: int, few: int = FEW) -> float:
    """The exact k-th largest value, by counting in ever narrower ranges. ``k`` is 1 to the number of rows."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    rows = values.select(F.col(column).alias("value"))
    while True:
        inside = rows.filter(F.col("value").between(low, high))
        if low == high:
            return low
        width = (high - low) / 1000
        nth = F.least(F.floor((F.col("value") - low) / width), F.lit(999)).cast("int")
        found = inside.groupBy(nth.alias("bin")).agg(F.count("*"), F.min("value"), F.max("value")).orderBy(F.desc("bin")).collect()
        for _, count, bin_low, bin_high in found:
            if k <= count:
                break
            k -= count
        if count <= few:
            top = rows.filter(F.col("value").between(bin_low, bin_high)).orderBy(F.desc("value")).collect()
            return top[k - 1][0]
        low, high = bin_low, bin_high


@dataclass
class Selection:
    """Log ratios of the n-gram buckets, the scale of log weights, and the least noisy weight that is kept."""

    ratios: np.ndarray
    scale: float
    least: float
    seed: int

    def weigh(self, docs: DataFrame) -> DataFrame:
        """``docs`` (doc_id, text, ...) with columns ``log_weight`` and ``selected``."""
        chosen = F.coalesce(F.col("log_weight") + gumbel("doc_id", self.seed) >= self.least, F.lit(False))
        return docs.withColumn("log_weight", mean_log_ratio(self.ratios, "text", docs) * self.scale).withColumn("selected", chosen)


def learn_selection(docs: DataFrame, labels: DataFrame, labelled_texts: int = LABELLED_TEXTS, seed: int = 17) -> Selection:
    """Which rows of ``docs`` (doc_id, text) to keep, given ``labels`` (doc_id, good boolean).

    The k-th largest noisy weight decides, and rows that tie with it are kept. Texts that
    are null, empty or without words have a null weight and are not selected. Labels that
    contradict one another for a doc_id count as good if any is; null labels and labels
    without a document are ignored. If no label tells good from bad, every text with words
    is kept. Other columns are ignored.

    The raw model, the weights and ``k`` cover all rows. Labels are used up to about
    ``labelled_texts`` documents, chosen by hash, a quarter of them for the cut and the scale; that
    bounds the table of labels that every task gets. Rows that repeat a labelled id are judged once.
    """
    spark = docs.sparkSession
    prepare(spark)
    known = labels.filter("doc_id IS NOT NULL AND good IS NOT NULL").groupBy("doc_id").agg(F.max("good").alias("good"))
    one_in = max(1, -(-known.count() // labelled_texts))
    known = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(one_in)) == 0)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(known), "doc_id", "left")
    kept_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    ratios = log_ratios(rows.select("text", (F.col("good") & ~kept_out).alias("target")))
    weighed = rows.select("doc_id", "good", mean_log_ratio(ratios, "text", docs).alias("mean")).filter("mean IS NOT NULL").checkpoint()

    judged = weighed.filter(F.col("good").isNotNull() & kept_out).groupBy("doc_id").agg(F.max("mean").alias("mean"), F.max("good").alias("good")).toPandas()
    means, good = judged["mean"].to_numpy(float), judged["good"].to_numpy(bool)
    cut, scale = (best_cut(means, good), odds_scale(means, good)) if len(judged) else (-np.inf, 1.0)
    k = weighed.filter(F.col("mean") >= cut).count()
    noisy = weighed.select((F.col("mean") * scale + gumbel("doc_id", seed)).alias("noisy"))
    return Selection(ratios, scale, kth_largest(noisy, "noisy", k) if k else np.inf, seed)
