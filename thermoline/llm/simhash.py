"""SimHash near-duplicate groups with pivot distance tables.

A text's fingerprint has a bit set where more than half of the hashes of its word
shingles have it. Two fingerprints are linked when at most ``max_bits`` bits differ.

Finding the links:

* Equal fingerprints are one node, so exact copies are never compared with one another.
* The 64 bits are cut into ``max_bits + 2`` blocks. Fingerprints at most ``max_bits`` apart
  agree on at least two whole blocks, so each pair of blocks is a key under which only
  fingerprints that agree on both meet. No link is lost.
* Under a key, each fingerprint has a row of precomputed Hamming distances to reference
  fingerprints. By the triangle inequality, two fingerprints whose distances to any
  reference differ by more than ``max_bits`` cannot be linked. Rows are sorted by the first
  distance, which ends the search early; the largest difference over all references
  discards most of the rest; survivors are verified on the fingerprints.
* Keys with more than ``GROUP`` fingerprints are cut into parts, and each pair of parts
  meets in a group of its own, so memory is bounded and hot keys spread over the cluster.
* A group passes on only links that join two of its components: fewer links than
  fingerprints, however dense it is. That keeps every component whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.llm.components import components
from thermoline.llm.setup import prepare

#: Fingerprints that one part of a hot key holds; a group holds two parts at most.
GROUP = 8192
#: Number of reference fingerprints in the distance table.
REFERENCES = 16
#: Shingles whose bits are counted at a time.
COUNTED = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as an unsigned integer; 0 for a text without words.

    A to Z are lower-cased, words are runs without ASCII white space, shingles are
    joined by one space, and a text with fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42))
    hashes = np.fromiter(digests, np.uint64, max(1, len(words) - shingle_words + 1))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED):
        part = hashes[at : at + COUNTED].astype(">u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash of a text column as BIGINT with the same bits."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return simhash(text)


def references(count: int = REFERENCES) -> np.ndarray:
    """Fixed reference fingerprints, spread at random."""
    return np.random.default_rng(64).integers(0, 1 << 64, count, np.uint64)


def linked_pairs(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of each group as closely as all its links would.

    ``group`` is ascending. Returns the two ends of at most one link fewer than there are
    fingerprints in a group.
    """
    table = np.bitwise_count(prints[:, None] ^ references()[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], group))
    group, prints, table = group[order], prints[order], table[order]
    part = np.arange(len(prints))  # the component of each row, named by one of its rows

    def find(row: int) -> int:
        while part[row] != row:
            part[row] = row = part[part[row]]
        return row

    left, right = [], []
    active = np.arange(len(prints))
    for step in range(1, len(prints)):
        active = active[active + step < len(prints)]
        other = active + step
        near = (group[active] == group[other]) & (table[other, 0] - table[active, 0] <= max_bits)
        active = active[near]  # rows further on are further away still
        if not len(active):
            break
        a = active[part[active] != part[active + step]]
        a = a[np.abs(table[a] - table[a + step]).max(1, initial=0) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        for x, y in zip(a.tolist(), (a + step).tolist(), strict=True):
            low, high = sorted((find(x), find(y)))
            if low != high:
                part[high] = low
                left.append(x)
                right.append(y)
        if len(a):
            while (part[part] != part).any():
                part = part[part]
    return prints[left], prints[right]


def _links_in_order(max_bits: int):
    """Partition function: rows (group key, fingerprint) sorted by key to links (a, b)."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(frame: pd.DataFrame) -> pa.RecordBatch:
            columns = [frame[c].to_numpy() for c in ("pair", "key", "i", "j")]
            new = np.logical_or.reduce([np.diff(c, prepend=c[:1]) != 0 for c in columns])
            a, b = linked_pairs(np.cumsum(new), frame["print"].to_numpy().view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch.to_pandas()], ignore_index=True)
            last = held.iloc[-1]
            # The last group may go on in the next batch.
            open_group = np.logical_and.reduce([held[c].to_numpy() == last[c] for c in ("pair", "key", "i", "j")])
            if not open_group.all():
                yield found(held[~open_group])
                held = held[open_group]
        if len(held):
            yield found(held)

    return links


def near_links(prints: DataFrame, max_bits: int = 3, group: int = GROUP) -> DataFrame:
    """Links (a, b) between different fingerprints (column ``print``) that connect what all links connect."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [
        F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for low, high in zip(edges, edges[1:])
    ]
    keys = [
        F.struct(F.lit(n).alias("pair"), F.shiftleft(blocks[x], 32).bitwiseOR(blocks[y]).alias("key"))
        for n, (x, y) in enumerate(combinations(range(len(blocks)), 2))
    ]
    keyed = prints.select("print", F.inline(F.array(*keys)))
    hot = keyed.groupBy("pair", "key").count().filter(F.col("count") > group)
    parts = hot.select("pair", "key", F.ceil(F.col("count") / group).cast("long").alias("parts"))
    dealt = (
        keyed.join(parts, ["pair", "key"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
        .withColumn("own", F.pmod(F.xxhash64("print"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("pair", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "print")
    )
    by = ["pair", "key", "i", "j"]
    return dealt.repartition(*by).sortWithinPartitions(*by).mapInArrow(_links_in_order(max_bits), "a long, b long")


def print_groups(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``prints`` (different fingerprints in ``print``, ...) with the fingerprint that names their group as ``component``."""
    groups = components(near_links(prints.select("print"), max_bits), "a", "b")
    return prints.join(groups, prints["print"] == groups["node"], "left").select(
        *(prints[c] for c in prints.columns), F.coalesce("component", "print").alias("component")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Near-duplicate group of each row of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    doc_id that can be reached over links, the row's own included. Texts that are null,
    empty or without words have fingerprint zero and are linked like any other. Rows that
    repeat a doc_id stay rows of their own; rows with a null doc_id keep their
    fingerprint and get the component of the texts like theirs, null if none has an id.
    Other columns are ignored. No rows give no rows.
    """
    spark = docs.sparkSession
    prepare(spark)
    marked = docs.select("doc_id", fingerprint_column("text", shingle_words).alias("print")).checkpoint()
    nodes = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    named = print_groups(nodes, max_bits)
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(lowest, "component").select("print", "component_id")
    return marked.join(by_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` (doc_id, text, ...) for each near-duplicate group, with all its columns.

    It is a row with the smallest doc_id of the group; a null doc_id comes last. Rows are
    told apart by doc_id and text, so a doc_id that several texts share loses only the
    texts that are copies. Of rows that repeat both, one stays.
    """
    prepare(docs.sparkSession)
    text_hash = F.xxhash64("text")
    marked = docs.select("doc_id", text_hash.alias("text_hash"), fingerprint_column("text", shingle_words).alias("print")).checkpoint()
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    groups = print_groups(marked.groupBy("print").agg(F.min(row).alias("first")), max_bits)
    firsts = groups.groupBy("component").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash")
    )
    rows = marked.groupBy("doc_id", "text_hash").count()
    is_first = rows["doc_id"].eqNullSafe(firsts["first_id"]) & (rows["text_hash"] == firsts["first_hash"])
    # Nearly all rows are the only one of their group. The others are few, and only repeated rows are compared whole.
    others = rows.join(firsts.withColumn("is_first", F.lit(True)), is_first, "left").filter("is_first IS NULL OR count > 1")
    others = others.select(F.col("doc_id").alias("other_id"), F.col("text_hash").alias("other_hash"), "is_first").checkpoint()
    same = docs["doc_id"].eqNullSafe(others["other_id"]) & (text_hash == others["other_hash"])
    repeated = docs.join(others.filter("is_first"), same, "left_semi").withColumn("text_hash", text_hash)
    return docs.join(others, same, "left_anti").unionByName(repeated.dropDuplicates(["doc_id", "text_hash"]).drop("text_hash"))
