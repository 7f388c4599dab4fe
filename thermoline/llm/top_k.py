"""Exact top-k search on integer vectors with tiled matrix products.

Every tile of queries and a shard of candidates is one matrix product. Partial selection
keeps each query's best of the tile, and the lists are merged in a tree: groups of
``FAN_IN`` shards first, then groups of those, so no task sees more than a few lists of a
query.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.llm.vectors import BLOCK_ROWS, own_column, ranked, tiles, top_lists

FAN_IN = 32
#: Integers up to this size are exact in double precision.
EXACT = 2.0**53
LONG = np.iinfo(np.int64)


def integer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of integer-valued matrices, exact; results beyond 64 bits become the nearest 64-bit value."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a).dot(whole(b).T), LONG.min + 1, LONG.max).astype(np.int64)


def best_of_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query, candidate) that score at least as high as the query's k-th best, with their scores."""
    scores = integer_products(queries, vectors)
    open_pair = np.ones(scores.shape, bool)
    open_pair[own_column(query_ids, ids)] = False
    scores[~open_pair] = LONG.min
    least = np.partition(scores, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(queries), LONG.min)
    who, which = np.nonzero(open_pair & (scores >= least[:, None]))
    return who, which, scores[who, which]


def exact_top(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` highest integer inner products of each query with the rows of ``vectors`` (vec_id, embedding).

    Components x count as floor(scale * x). ``is_query`` says which rows are queries; a
    query is no candidate of its own. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, with ties to the smaller vec_id, and fewer than ``k`` rows where there are
    fewer candidates. Null vectors and vectors with null or non-finite components take no
    part; zero vectors do. Rows that repeat a vec_id count once, with the smallest vector;
    rows without one are left out; shorter vectors are filled up with zeros. Other columns
    are ignored. No rows give no rows.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: _floor(x * scale))
    rows = vectors.filter("vec_id IS NOT NULL AND embedding IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("id"), whole.alias("vector"), is_query.alias("asked")
    )
    lists = top_lists(tiles(rows, F.col("asked")), best_of_tile, k, "long")
    shards = max(1, -(-rows.count() // BLOCK_ROWS))
    while True:
        lists = lists.groupBy("query_id", F.floor(F.col("block") / FAN_IN).alias("block")).agg(
            F.flatten(F.collect_list("best")).alias("best")
        )
        by_score = F.transform("best", lambda h: F.struct((-h["score"]).alias("below"), h["vec_id"].alias("vec_id")))
        first = F.slice(F.array_sort(by_score), 1, k)
        lists = lists.select("query_id", "block", F.transform(
            first, lambda h: F.struct((-h["below"]).alias("score"), h["vec_id"].alias("vec_id"))
        ).alias("best"))
        shards = -(-shards // FAN_IN)
        if shards == 1:
            return ranked(lists)


def _floor(x: Column) -> Column:
    """Floor as a double: large values and values that are not finite stay as they are."""
    return F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)
