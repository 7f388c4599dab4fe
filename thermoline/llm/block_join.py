"""Nearest neighbours by inner product: a block matrix join on int8 vectors.

Each vector is rounded to int8 with a scale of its own, once for each tile. Products of whole tiles of
rounded vectors are exact in float32 arithmetic and give every inner product with a bound
on its error: |<x, y> - <x', y'>| <= |x - x'| |y| + |x'| |y - y'|. A candidate whose upper
bound lies below the k-th best lower bound cannot be among the k nearest. The others are
computed from the original vectors in double precision, and heaps merge the tiles' lists.
No neighbour is missed, so recall is 1.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.llm.vectors import own_column, ranked, tiles, top_lists

#: Products of int8 vectors up to this width are exact in float32.
EXACT_WIDTH = (1 << 24) // (127 * 127)
#: Pairs recomputed at a time.
PAIRS = 100_000


class Rounded(NamedTuple):
    """Vectors beside their int8 form, whose components are held in a type that multiplies fast and exactly."""

    vectors: np.ndarray
    small: np.ndarray
    scale: np.ndarray
    #: Lengths of the vectors, of the rounded ones, and of what rounding took away.
    length: np.ndarray
    small_length: np.ndarray
    lost: np.ndarray


def rounded(vectors: np.ndarray) -> Rounded:
    scale = np.abs(vectors).max(1) / 127
    small = np.rint(vectors / np.where(scale > 0, scale, 1)[:, None]).astype(np.int8)
    back = small * scale[:, None]
    length, small_length, lost = (np.linalg.norm(v, axis=1) for v in (vectors, back, vectors - back))
    number = np.float32 if vectors.shape[1] <= EXACT_WIDTH else np.float64
    return Rounded(vectors, small.astype(number), scale, length, small_length, lost)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, summed from the first component on, so equal vectors have equal results."""
    total = np.zeros(len(a))
    for column in range(a.shape[1]):
        total += a[:, column] * b[:, column]
    return total


def survivors(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: Rounded, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query, candidate) that may be among the k nearest, with their exact inner products."""
    a, b = rounded(queries), candidates
    about = (a.small @ b.small.T) * a.scale[:, None] * b.scale
    error = (a.lost[:, None] * b.length + a.small_length[:, None] * b.lost) * (1 + 1e-9)
    error += 1e-12 * (a.small_length + a.lost)[:, None] * b.length  # rounding of the double-precision sums
    about[own_column(query_ids, ids)] = -np.inf
    low = about - error
    least = np.partition(low, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(queries), -np.inf)
    who, which = np.nonzero((about + error >= least[:, None]) & (about > -np.inf))
    scores = [
        inner_products(queries[who[at : at + PAIRS]], b.vectors[which[at : at + PAIRS]]) for at in range(0, len(who), PAIRS)
    ]
    return who, which, np.concatenate([np.zeros(0), *scores])


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the largest inner product with each query.

    ``is_query`` says which rows are queries; a query is no neighbour of itself. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, with ties to the smaller
    vec_id, and fewer than ``k`` rows where there are fewer candidates. Null vectors, zero
    vectors and vectors with null or non-finite components take no part. Rows that
    repeat a vec_id count once, with the smallest vector; rows without one are left out;
    shorter vectors are filled up with zeros. Other columns are ignored. No rows give no
    rows.
    """
    usable = F.exists("embedding", lambda x: x != 0)  # null components are sorted out in the blocks
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"),
        is_query.alias("asked"),
    )
    lists = top_lists(tiles(rows, F.col("asked")), survivors, k, "double", ready=rounded)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(b.to_pylist() for b in batches)
        for query_id, own in groupby(rows, key=lambda r: r["query_id"]):
            hits = ((-h["score"], h["vec_id"]) for r in own for h in r["best"])
            best = [{"score": -s, "vec_id": i} for s, i in heapq.nsmallest(k, hits)]
            yield pa.RecordBatch.from_pylist([{"query_id": query_id, "best": best}], schema)

    hit = pa.struct([("score", pa.float64()), ("vec_id", pa.int64())])
    schema = pa.schema([("query_id", pa.int64()), ("best", pa.list_(hit))])
    merged = lists.repartition("query_id").sortWithinPartitions("query_id").select("query_id", "best").mapInArrow(
        merge, "query_id long, best array<struct<score: double, vec_id: long>>"
    )
    return ranked(merged)
