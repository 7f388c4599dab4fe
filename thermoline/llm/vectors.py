"""Vectors in blocks: the common ground of the searches that multiply tiles of queries and candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.llm.setup import prepare

#: Rows of a block. A tile of two blocks is worked on in strips of STRIP queries.
BLOCK_ROWS, STRIP = 8192, 128


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending, and vectors of a table (id, vector) without unusable vectors.

    Null vectors and those with null or non-finite components are left out. Shorter
    vectors are filled up with zeros, which changes no inner product. Of rows with the
    same id, the one with the smallest vector counts.
    """
    table = table.filter(pc.is_valid(table["vector"])).combine_chunks()
    ids = table["id"].to_numpy().astype(np.int64)
    if not len(ids):
        return ids, np.zeros((0, 1))
    lists = table["vector"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    vectors = np.zeros((len(ids), max(1, int(sizes.max()))))
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    sound = np.isfinite(vectors).all(1)
    ids, vectors = ids[sound], vectors[sound]
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort([*vectors.T[::-1], ids])
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
    return ids[order], vectors[order]


def _block(table: pa.Table) -> pa.Table:
    """One block; its vectors travel in single precision where that holds them exactly."""
    ids, vectors = matrix(table)
    with np.errstate(over="ignore"):
        single = vectors.astype(np.float32)
    vectors = single if (single == vectors).all() else vectors
    return pa.table({
        "block": table["block"][:1], "ids": [ids.tobytes()], "vectors": [vectors.tobytes()],
        "width": pa.array([vectors.shape[1]], pa.int32()), "number": [vectors.dtype.name],
    })


def blocks(vectors: DataFrame, rows: int = BLOCK_ROWS) -> DataFrame:
    """``vectors`` (id, vector) as blocks of about ``rows`` rows, numbered from 0."""
    count = max(1, -(-vectors.count() // rows))
    numbered = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)))
    return numbered.groupBy("block").applyInArrow(_block, "block long, ids binary, vectors binary, width int, number string")


def tiles(vectors: DataFrame, is_query: Column) -> DataFrame:
    """Every block of queries beside every block of candidates.

    The queries are a stated part of the rows and are compared with all rows, block by
    block: one row per pair of blocks, whatever the vectors hold.
    """
    prepare(vectors.sparkSession)
    found = blocks(vectors)
    last = F.lit(max(0, -(-vectors.count() // BLOCK_ROWS) - 1)).cast("long")
    asked = blocks(vectors.filter(is_query)).select(
        *(F.col(c).alias(f"query_{c}") for c in ("ids", "vectors", "width", "number")),
        F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block")
    )
    return asked.join(found, "block")


def _read(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{prefix}ids"], np.int64)
    vectors = np.frombuffer(row[f"{prefix}vectors"], row[f"{prefix}number"]).reshape(len(ids), row[f"{prefix}width"])
    return ids, vectors.astype(np.float64)


#: Rows, columns and scores of a strip's candidates for the top list: (query ids, queries, ids, candidates, k).
Select = Callable[[np.ndarray, np.ndarray, np.ndarray, Any, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def top_lists(
    tile_rows: DataFrame, select: Select, k: int, score_type: str, ready: Callable[[np.ndarray], Any] = np.asarray
) -> DataFrame:
    """The best ``k`` candidates of each tile's queries: (query_id, block, best), best first, ties to smaller ids.

    ``ready`` turns a tile's candidate vectors, once, into what ``select`` takes for each strip of queries.
    """
    value = {"long": (pa.int64(), np.int64), "double": (pa.float64(), float)}[score_type]

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            query_ids, queries = _read(row, "query_")
            ids, vectors = _read(row)
            width = min(queries.shape[1], vectors.shape[1])
            if not len(ids) or not len(query_ids):
                continue
            candidates = ready(vectors[:, :width])
            for at in range(0, len(query_ids), STRIP):
                own = query_ids[at : at + STRIP]
                who, which, score = select(own, queries[at : at + STRIP, :width], ids, candidates, k)
                order = np.lexsort((which, -score, who))  # candidates lie in order of their ids
                who, which, score = who[order], which[order], score[order]
                first = np.searchsorted(who, np.arange(len(own) + 1))
                keep = np.arange(len(who)) - first[who] < k
                sizes = np.bincount(who[keep], minlength=len(own))
                best = pa.StructArray.from_arrays(
                    [pa.array(score[keep].astype(value[1]), value[0]), pa.array(ids[which[keep]])], ["score", "vec_id"]
                )
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), pa.array(np.full(len(own), row["block"])), pa.ListArray.from_arrays(offsets, best)],
                    ["query_id", "block", "best"],
                )

    return tile_rows.mapInArrow(
        lists, f"query_id long, block long, best array<struct<score: {score_type}, vec_id: long>>"
    )


def own_column(query_ids: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where queries meet their own row among the candidates."""
    at = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
    rows = np.flatnonzero(ids[at] == query_ids)
    return rows, at[rows]


def ranked(lists: DataFrame) -> DataFrame:
    """Lists (query_id, best) as rows query_id, rank from 1, vec_id, score."""
    return lists.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score"
    )
