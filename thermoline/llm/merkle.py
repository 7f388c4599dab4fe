"""A manifest of a dataset: one digest for all rows, and for each row a short proof that it belongs to them.

Rows are leaves of a hash tree. Each group of rows (for example one source) has a tree of its own,
and the roots of these trees are the leaves of a last one, whose root stands for the dataset.
Every RUN neighbours have one parent, the hash of their joined digests.

Proofs are made for many neighbouring leaves at once, as an octopus multiproof:

1. A partition of leaves works out which nodes it lacks: those beside its own range, at each
   level. What lies within its range it can derive.
2. It fetches them in one join, so it moves a few nodes for each level instead of a proof for each leaf.
3. It derives the nodes that its leaves share, and reads each leaf's proof off them.

A partition holds at most LEAVES leaves, and a group that builds nodes at most RUN ** LEVELS,
however large a source is.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoline.llm.setup import prepare
from thermoline.session import fresh_folder

#: Children of a node.
RUN = 3
#: Levels that are built in one step.
LEVELS = 7
#: Leaves whose proofs are derived together.
LEAVES = 4096
#: Number of the tree over the roots of all others.
TOP = -1

PROOF = "array<struct<before: string, after: string>>"


def row_digest(*fields: Column | str) -> Column:
    """Digest of a row's fields in order; each as its length in bytes, a colon and its text, or ``-`` if null."""
    columns = [F.col(f) if isinstance(f, str) else f for f in fields]
    texts = [c.cast("string") for c in columns]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to; a changed leaf leads elsewhere."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digests(proof: Column | str) -> Column:
    """The digests in a proof, joined from the leaf upwards and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with their place in an order, from 0, as ``name``. They are sorted in ranges, never in one task."""
    spark, folder = rows.sparkSession, fresh_folder(rows.sparkSession, f"merkle-{name}")
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    in_range = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ranges.withColumns({"range": F.spark_partition_id(), "in_range": in_range}).write.parquet(folder)
    stored = spark.read.parquet(folder)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("range").count()  # one row for each range, of which there are at most as many as shuffle partitions
    starts = sizes.select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    return stored.join(F.broadcast(starts), "range").withColumn(name, F.col("start") + F.col("in_range")).drop("range", "in_range", "start")


def _width(size: Column, level: int | Column) -> Column:
    """Nodes at a level above ``size`` leaves."""
    return F.ceil(size / F.pow(F.lit(RUN), F.lit(level) if isinstance(level, int) else level))


def _parents(nodes: str) -> Column:
    """Digests above an array of neighbouring digests that begins with a run."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(RUN))
    return F.transform(starts, lambda n: F.sha2(F.array_join(F.slice(nodes, n, F.lit(RUN)), ""), 256))


def _positioned(nodes: str, level: int, start: Column) -> Column:
    """Neighbouring digests as nodes of a level; none if ``nodes`` is null."""
    node = F.transform(nodes, lambda digest, n: F.struct(F.lit(level).alias("level"), (start + n).alias("pos"), digest.alias("digest")))
    return F.coalesce(node, F.array())


def build(leaves: DataFrame, most: int) -> DataFrame:
    """All nodes (tree, size, level, pos, digest) over ``leaves`` of the same columns; ``most`` is the size of the largest tree."""
    spark, folder = leaves.sparkSession, fresh_folder(leaves.sparkSession, "merkle-nodes")
    leaves.write.parquet(os.path.join(folder, "step=0"))
    nodes, level = spark.read.parquet(folder).drop("step"), 0
    while -(-most // RUN**level) > 1:
        below = nodes.filter((F.col("level") == level) & (_width(F.col("size"), level) > 1))
        children = F.transform(F.sort_array(F.collect_list(F.struct("pos", "digest"))), lambda n: n["digest"])
        built = below.groupBy("tree", "size", F.floor(F.col("pos") / RUN**LEVELS).alias("block")).agg(children.alias("level0"))
        for up in range(1, LEVELS + 1):
            built = built.withColumn(f"level{up}", F.when(_width(F.col("size"), level + up - 1) > 1, _parents(f"level{up - 1}")))
        found = [_positioned(f"level{up}", level + up, F.col("block") * RUN ** (LEVELS - up)) for up in range(1, LEVELS + 1)]
        level += LEVELS
        built.select("tree", "size", F.inline(F.concat(*found))).write.parquet(os.path.join(folder, f"step={level}"))
        nodes = spark.read.parquet(folder).drop("step")
    return nodes


def missing_nodes(ranges: DataFrame) -> DataFrame:
    """The fewest nodes (part, tree, level, pos) that partitions need besides their own.

    ``ranges`` has the leaves ``low`` to ``high`` that a partition ``part`` holds of a ``tree`` of
    ``size`` leaves. A range lacks at most RUN - 1 nodes on either side at each level.
    """
    levels = ranges.withColumn("level", F.explode(F.sequence(F.lit(0), F.ceil(F.log(F.col("size")) / F.log(F.lit(RUN))).cast("int"))))
    step = F.pow(F.lit(RUN), "level")
    at = levels.withColumns({
        "low": F.floor(F.col("low") / step), "high": F.floor(F.col("high") / step), "width": _width(F.col("size"), F.col("level")),
    }).filter("width > 1")
    left = F.transform(F.array(*map(F.lit, range(1, RUN))), lambda n: F.when(n <= F.col("low") % RUN, F.col("low") - n))
    to_end = F.least(F.lit(RUN - 1) - F.col("high") % RUN, F.col("width") - 1 - F.col("high"))
    right = F.transform(F.array(*map(F.lit, range(1, RUN))), lambda n: F.when(n <= to_end, F.col("high") + n))
    return at.select("part", "tree", "level", F.explode(F.concat(left, right)).alias("pos")).filter("pos IS NOT NULL")


def joined_digest(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def climb(known: list[str], first: int, size: int, fetched: Callable[[int, int], str]) -> tuple[list[tuple[int, list[str]]], str]:
    """The levels above neighbouring leaves, and the root.

    ``known`` are the digests of leaves from ``first`` on, of ``size`` in the tree. Each level has
    the position it starts at and its nodes in whole runs; ``fetched`` gives nodes that ``known`` lacks.
    """
    levels = []
    while size > 1:
        level, end = len(levels), first + len(known)
        start, stop = first - first % RUN, min(-(-end // RUN) * RUN, size)
        row = [*(fetched(level, n) for n in range(start, first)), *known, *(fetched(level, n) for n in range(end, stop))]
        levels.append((start, row))
        known = [joined_digest(row[n : n + RUN]) for n in range(0, len(row), RUN)]
        first, size = start // RUN, -(-size // RUN)
    return levels, known[0]


def siblings(levels: list[tuple[int, list[str]]], leaves: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level, what stands before and after the ancestor of each of ``leaves`` in its run."""
    steps = []
    for level, (start, row) in enumerate(levels):
        runs = [row[n : n + RUN] for n in range(0, len(row), RUN)]
        before = np.array(["".join(run[:n]) for run in runs for n in range(len(run))], object)
        after = np.array(["".join(run[n + 1 :]) for run in runs for n in range(len(run))], object)
        ancestors = leaves // RUN**level - start
        steps.append((before[ancestors], after[ancestors]))
    return steps


def expand(key: tuple, leaves: pa.Table, fetched: pa.Table, trees: int) -> pa.Table:
    """The proofs of one partition's leaves, from the nodes it fetched."""
    if not len(leaves):
        return pa.table({"kept": leaves["kept"], "leaf": [], "subroot": [], "root": [], "proof": []})
    leaves = leaves.sort_by("place")
    nodes = dict(zip(zip(*(fetched[c].to_pylist() for c in ("tree", "level", "pos")), strict=True), fetched["digest"].to_pylist(), strict=True))
    tree, pos = leaves["tree"].to_numpy(), leaves["pos"].to_numpy()
    digests, sizes = leaves["digest"].to_pylist(), leaves["size"].to_numpy()
    bounds = [*np.flatnonzero(np.diff(tree, prepend=-2)).tolist(), len(tree)]
    own, roots = [], []
    for low, high in zip(bounds, bounds[1:], strict=False):
        number = int(tree[low])
        levels, root = climb(digests[low:high], int(pos[low]), int(sizes[low]), lambda level, n, t=number: nodes[t, level, n])
        own.append(siblings(levels, pos[low:high]))
        roots.append(root)
    levels, root = climb(roots, int(tree[0]), trees, lambda level, n: nodes[TOP, level, n])
    shared = siblings(levels, tree[bounds[:-1]])
    before, after, lengths = [], [], []
    for n, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
        for side, steps in ((before, 0), (after, 1)):
            columns = [s[steps] for s in own[n]] + [np.full(high - low, s[steps][n], object) for s in shared]
            side.extend(np.stack(columns, 1).ravel().tolist() if columns else [])
        lengths += [len(own[n]) + len(shared)] * (high - low)
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    proofs = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), steps)
    subroots = np.repeat(np.array(roots, object), np.diff(bounds))
    return pa.table({
        "kept": leaves["kept"], "leaf": leaves["digest"], "subroot": pa.array(subroots, pa.string()),
        "root": pa.array([root] * len(leaves), pa.string()), "proof": proofs,
    })


def prove(rows: DataFrame, leaf: Column, group: str = "source", key: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """The manifest of ``rows``: ``key``, the columns ``keep``, and ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is a row's digest, see ``row_digest``. Rows of one ``group`` form a tree in the order of
    ``key``, and groups follow one another in their own order; nulls come first, and rows that share
    a key are ordered by their digest. ``proof`` leads from the leaf to the root, see ``folded``.
    Repeated rows are leaves of their own. Other columns are ignored. No rows give no rows.
    """
    spark = rows.sparkSession
    prepare(spark)
    folder = fresh_folder(spark, "merkle-leaves")
    kept = F.struct(*[F.col(c) for c in dict.fromkeys((key, *keep))]).alias("kept")
    rows.select(F.col(group).alias("grouped"), F.col(key).alias("key"), leaf.alias("digest"), kept).write.parquet(os.path.join(folder, "rows"))
    leaves = numbered(spark.read.parquet(os.path.join(folder, "rows")), ["grouped", "key", "digest"], "place")
    groups = leaves.groupBy("grouped").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    groups = numbered(groups, ["first"], "tree").withColumnRenamed("grouped", "of")
    trees, most = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    leaves.join(groups, F.col("grouped").eqNullSafe(F.col("of"))).select(
        "place", "tree", (F.col("place") - F.col("first")).alias("pos"), "size", "digest", "kept",
        F.floor(F.col("place") / LEAVES).alias("part"),
    ).write.parquet(os.path.join(folder, "placed"))
    placed = spark.read.parquet(os.path.join(folder, "placed"))
    level = F.lit(0).alias("level")
    nodes = build(placed.select("tree", "size", level, "pos", "digest"), most)
    roots = nodes.filter(_width(F.col("size"), F.col("level")) == 1)
    top = F.lit(TOP).cast("long").alias("tree")
    tops = build(roots.select(top, F.lit(trees).cast("long").alias("size"), level, F.col("tree").alias("pos"), "digest"), trees)

    held = placed.groupBy("part", "tree", "size").agg(F.min("pos").alias("low"), F.max("pos").alias("high"))
    held_trees = held.groupBy("part").agg(F.min("tree").alias("low"), F.max("tree").alias("high"))
    lacking = missing_nodes(held.unionByName(held_trees.select("part", top, F.lit(trees).cast("long").alias("size"), "low", "high")))
    fetched = lacking.join(nodes.unionByName(tops), ["tree", "level", "pos"]).select("part", "tree", "level", "pos", "digest")
    schema = f"kept {placed.schema['kept'].dataType.simpleString()}, leaf string, subroot string, root string, proof {PROOF}"
    expanded = spark.read.parquet(os.path.join(folder, "placed")).groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(
        functools.partial(expand, trees=trees), schema
    )
    return expanded.select("kept.*", "leaf", "subroot", "root", "proof")
