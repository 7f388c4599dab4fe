"""The keyed table of micro-batches: what it holds, and how much of it a batch reads."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from thermoline.sinks.snapshots import SnapshotTable

SCHEMA = "id STRING, total DOUBLE"


@pytest.fixture()
def root():
    return os.path.join(tempfile.mkdtemp(prefix="thermoline-test-"), "table")


def test_every_batch_sees_what_earlier_ones_left(spark, root):
    """Ten batches with runs merged in threes, one of them without changes, and a replay in the middle."""
    table = SnapshotTable(spark, root, ["id"], spark.createDataFrame([("first", 0.0)], SCHEMA), merge_every=3, slot_rows=2)
    held, states = {"first": 0.0}, []
    for n in range(10):
        states.append(dict(held))
        if n != 4:
            changed = {f"k{(n * m) % 7}": float(n) for m in range(4)}
            held |= changed
            table.upsert(spark.createDataFrame(list(changed.items()), SCHEMA), n)
    for n, state in enumerate(states):
        assert {r.id: r.total for r in table.before(n).collect()} == state, n
    assert {r.id: r.total for r in table.latest().collect()} == held
    table.upsert(spark.createDataFrame([("k0", 8.0), ("k1", 8.0), ("k3", 8.0), ("k2", 8.0)], SCHEMA), 8)
    assert {r.id: r.total for r in table.latest().collect()} == held


def test_a_batch_reads_its_own_keys_and_few_others(spark, root):
    """However many keys the table holds, one key costs about the rows of one slot for each run."""
    for keys in (2_000, 20_000):
        table = SnapshotTable(spark, root + str(keys), ["id"], SCHEMA, slot_rows=100)
        table.upsert(spark.range(keys).select(F.col("id").cast("string").alias("id"), F.lit(1.0).alias("total")), 0)
        one = spark.createDataFrame([("77",)], "id STRING")
        read = table.before(1, one)
        assert 0 < read.count() < 300
        assert read.filter("id = '77'").first().total == 1.0
        assert table.before(1, one.limit(0)).count() == 0
        files = read.select(F.input_file_name()).distinct().count()
        assert files == 1
