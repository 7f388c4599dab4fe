"""Lateness against the running maximum event time, with small ranges."""

from __future__ import annotations

import random

from tests.frames import assert_same_bag, spark_rows
from thermoline.operators.lateness import with_lateness


def test_lateness_matches_a_sequential_scan(spark):
    rnd = random.Random(9)
    rows, line_id, start = [], 0, 1_772_400_000_000
    for _ in range(300):
        line_id += rnd.randint(1, 4)
        rows.append((line_id, rnd.choice("abc"), start + rnd.randint(0, 20_000), "x.txt"))
    df = spark.createDataFrame(rows, "line_id bigint, id string, ts_ms bigint, file string").repartition(4)
    expected, best = [], None
    for lid, key, ts, _ in rows:
        lateness = 0 if best is None else max(best - ts, 0)
        expected.append((lid, key, ts, ts, True, best, lateness, lateness > 1000))
        best = ts if best is None else max(best, ts)
    for width in (1, 13, 1 << 20):
        assert_same_bag(spark_rows(with_lateness(df, bucket_width=width)), expected, f"width {width}")


def test_far_future_and_seconds_do_not_make_later_readings_late(spark):
    # Made-up readings of 2 March 2026: a damaged timestamp far ahead, and a sensor that reports seconds.
    t, file = 1_772_409_600_000, "landing/dt=2026-03-02/a.txt"
    rows = [(1, "a", t, file), (2, "b", 1000 * t, file), (3, "a", t + 500, file), (4, "s", t // 1000 + 5, file), (5, "a", t + 1000, file)]
    df = spark.createDataFrame(rows, "line_id bigint, id string, ts_ms bigint, file string")
    expected = [
        (1, "a", t, t, True, None, 0, False),
        (2, "b", 1000 * t, 1000 * t, False, t, 0, False),
        (3, "a", t + 500, t + 500, True, t, 0, False),
        (4, "s", t // 1000 + 5, t + 5000, True, t + 500, 0, False),
        (5, "a", t + 1000, t + 1000, True, t + 5000, 4000, True),
    ]
    assert_same_bag(spark_rows(with_lateness(df)), expected, "plausible")


def test_resent_lines_with_hot_values(spark):
    from thermoline.operators.lateness import resent_lines

    # Made-up lines: many empty and header lines, a few re-sent readings.
    values = ["", "id,temperature,timestamp", "a,1,2", "", "b,2,3", "a,1,2", "", "id,temperature,timestamp", "c,3,4", ""]
    df = spark.createDataFrame([(i, "f", i + 1, v) for i, v in enumerate(values)], "line_id bigint, file string, line_no int, value string")
    first: dict = {}
    expected = []
    for i, v in enumerate(values):
        if v in first:
            expected.append((i, "f", i + 1, v, first[v]))
        else:
            first[v] = i
    for width in (1, 3, 1 << 20):
        assert_same_bag(spark_rows(resent_lines(df, bucket_width=width)), expected, f"width {width}")
