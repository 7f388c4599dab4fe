"""Running aggregates with small buckets against a brute-force fold.

A bucket width of a few rows makes every key span many buckets, which is the
path that keeps a hot key out of a single task.
"""

from __future__ import annotations

import math
import random

import pytest

from tests.frames import assert_same_bag, spark_rows
from thermoline.operators import last_value, running

# The order, threshold and lateness fixture: rows in arrival order.
FIXTURE = [
    (0, "a", 61.5, 10000),
    (1, "b", 60.0, 11000),
    (2, "a", 58.0, 13000),
    (3, "a", 70.25, 12500),
    (4, "b", 59.5, 5000),
    (5, "c", float("nan"), 14000),
]


def _brute(rows):
    sums, folds, counts = [], [], []
    state: dict = {}
    for line_id, key, t, ts in sorted(rows):
        if key not in state:
            state[key] = {"sum": t, "first_ts": ts, "fold": t, "n": 1}
        else:
            s = state[key]
            s["sum"] = s["sum"] + t
            s["fold"] = s["fold"] + 10.0
            s["n"] += 1
        s = state[key]
        sums.append((line_id, key, s["sum"], s["first_ts"]))
        folds.append((line_id, key, s["fold"], ts))
        counts.append((line_id, key, s["n"]))
    return sums, folds, counts


def _random_rows(n, seed):
    rnd = random.Random(seed)
    keys = ["hot"] * 8 + ["a", "b", "c", "", "d "]
    rows = []
    line_id = 0
    for _ in range(n):
        line_id += rnd.randint(1, 3)
        t = rnd.choice([float("nan")] + [round(rnd.uniform(-20, 90), 3)] * 40)
        rows.append((line_id, rnd.choice(keys), t, rnd.randint(0, 10**12)))
    return rows


@pytest.mark.parametrize("rows,width", [(FIXTURE, 1), (FIXTURE, 2), (FIXTURE, 1 << 20), (_random_rows(400, 3), 7), (_random_rows(400, 4), 64)])
def test_running_aggregates_match_fold(spark, rows, width):
    df = spark.createDataFrame(rows, "line_id bigint, id string, temperature double, ts_ms bigint").repartition(5)
    sums, folds, counts = _brute(rows)
    assert_same_bag(spark_rows(running.running_sum(df, bucket_width=width)), sums, "sum")
    got_folds = spark_rows(running.running_reduce(df, bucket_width=width))
    assert_same_bag(got_folds, folds, "fold")
    got_counts = spark_rows(running.running_count(df, ["id"], ["line_id"], "n", bucket_width=width).select("line_id", "id", "n"))
    assert_same_bag(got_counts, counts, "count")


def test_fixture_values(spark):
    df = spark.createDataFrame(FIXTURE, "line_id bigint, id string, temperature double, ts_ms bigint")
    s = {r.line_id: (r.temperature, r.ts_ms) for r in running.running_sum(df).collect()}
    assert s[2] == (119.5, 10000) and s[3] == (189.75, 10000) and s[4] == (119.5, 11000)
    assert math.isnan(s[5][0])
    f = {r.line_id: (r.temperature, r.ts_ms) for r in running.running_reduce(df).collect()}
    assert f[2] == (71.5, 13000) and f[3] == (81.5, 12500) and f[4] == (70.0, 5000)
    last = {r.id: r.temperature for r in last_value.last_value_per_key(df).collect()}
    assert last["a"] == 70.25 and last["b"] == 59.5


def test_running_word_count_with_small_buckets(spark):
    rnd = random.Random(5)
    vocab = ["the"] * 10 + ["a", "b", "", "C", "c"]
    rows = [(line, pos, rnd.choice(vocab)) for line in range(0, 300, 2) for pos in range(rnd.randint(0, 6))]
    df = spark.createDataFrame(rows, "line_id bigint, pos int, word string")
    seen: dict = {}
    expected = []
    for line, pos, w in sorted(rows):
        seen[w] = seen.get(w, 0) + 1
        expected.append((line, pos, w, seen[w]))
    assert_same_bag(spark_rows(running.running_word_count(df, bucket_width=9)), expected, "words")


@pytest.mark.parametrize("width", [1, 3, 50, 1 << 20])
def test_previous_value_across_buckets(spark, width):
    rows = _random_rows(300, 8)
    df = spark.createDataFrame(rows, "line_id bigint, id string, temperature double, ts_ms bigint").repartition(3)
    last: dict = {}
    expected = []
    for line_id, key, _, ts in sorted(rows):
        expected.append((line_id, key, last.get(key)))
        last[key] = ts
    got = running.previous_value(df, "id", "line_id", "ts_ms", "prev", bucket_width=width).select("line_id", "id", "prev")
    assert_same_bag(spark_rows(got), expected, f"width {width}")
