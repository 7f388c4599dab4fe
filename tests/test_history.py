"""Reports on sensors' history and on their stores, over small made-up readings."""

from __future__ import annotations

import math
import os
import random

import numpy as np

from tests.frames import data_dir
from thermoline.operators import history, last_value, udf
from thermoline.plans import sensor_jobs, word_jobs

START_MS, HOUR = 1_772_409_600_000, 3_600_000
PERIOD = ("2026-03-02", "2026-03-09")


def _timed(spark, rows):
    """``rows`` of (line_id, id, temperature, ts_ms) within the period."""
    frame = spark.createDataFrame(rows, "line_id bigint, id string, temperature double, ts_ms bigint")
    return history.in_period(frame, *PERIOD)


def test_period_reads_seconds_and_leaves_out_faulty_times(spark):
    rows = [(0, "a", 1.0, START_MS), (1, "a", 1.0, START_MS // 1000), (2, "a", 1.0, START_MS - 1),
            (3, "a", 1.0, START_MS + 168 * HOUR), (4, "a", 1.0, 2**63 - 1), (5, "a", 1.0, -(2**63))]
    assert {r.line_id: r.event_ms for r in _timed(spark, rows).collect()} == {0: START_MS, 1: START_MS}


def test_warming_runs_equal_a_plain_loop(spark):
    rng = random.Random(3)
    rows = [
        (i, rng.choice("ab"), rng.choice([50.0, 60.0, 61.0, 75.5, 80.0, float("nan")]), START_MS + rng.randrange(120) * 7_500)
        for i in range(400)
    ] + [(1000 + i, "always", 90.0 + i, START_MS + i * HOUR) for i in range(5)]
    expected = {}
    for sensor in ("a", "b", "always"):
        run = None
        for line_id, _, temperature, ts in sorted((r for r in rows if r[1] == sensor), key=lambda r: (r[3], r[0])):
            if temperature > 60:
                run = run or [line_id, ts, None, 0, 0.0]
                run[3], run[4] = run[3] + 1, max(run[4], temperature)
            elif run:
                run[2] = ts
                expected[run[0]], run = tuple(run[1:]), None
        if run:
            expected[run[0]] = tuple(run[1:])
    found = history.warming_episodes(_timed(spark, rows)).selectExpr(
        "line_id", "unix_millis(started) s", "unix_millis(ended) e", "readings", "peak").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


def test_curves_equal_least_squares(spark):
    rng = random.Random(5)
    times = [START_MS + rng.randrange(7 * 24 * 60) * 60_000 for _ in range(300)]
    value = [20 + 5 * math.cos(2 * math.pi * (t % (24 * HOUR)) / (24 * HOUR)) + rng.gauss(0, 0.5) for t in times]
    value[17] += 40
    rows = [(i, "a", v, t) for i, (v, t) in enumerate(zip(value, times, strict=True))]
    rows += [(900, "a", float("nan"), START_MS), (901, "a", float("inf"), START_MS), (902, "few", 500.0, START_MS)]
    timed = _timed(spark, rows)
    curves = history.daily_curves(timed)
    angle = np.array([t % (24 * HOUR) for t in times]) * 2 * np.pi / (24 * HOUR)
    terms = np.column_stack([np.ones(len(times)), np.cos(angle), np.sin(angle)])
    fit = np.linalg.lstsq(terms, np.array(value), rcond=None)[0]
    spread = np.sqrt(np.mean((np.array(value) - terms @ fit) ** 2))
    [row] = curves.collect()
    assert np.allclose([row.a, row.b, row.c, row.spread], [*fit, spread])
    [odd] = history.unusual_readings(timed, curves).collect()
    assert odd.line_id == 17 and np.isclose(odd.expected, terms[17] @ fit)


def test_stores_are_judged_against_the_last_reading(spark):
    last = spark.createDataFrame(
        [("same", 1, 61.5), ("nan", 2, float("nan")), ("old", 3, 5.0), ("new", 4, 7.0), ("zero", 5, -0.0)],
        "id string, line_id bigint, temperature double")
    table = spark.createDataFrame([("same", 61.5), ("nan", None), ("old", 4.0), ("gone", 1.0), ("zero", 0.0)], "sensor string, temp double")
    entries = spark.createDataFrame(
        [("same", "61.5"), ("nan", "NaN"), ("old", "5"), ("left", "2.0"), ("zero", "0.0")], "field string, value string")
    found = {r.sensor: (r.sql_state, r.hash_state) for r in last_value.reconcile_stores(last, table, entries).collect()}
    assert found == {
        "same": ("current", "current"), "nan": ("current", "current"), "old": ("stale", "stale"), "new": ("missing", "missing"),
        "gone": ("retired", "missing"), "left": ("missing", "retired"), "zero": ("current", "stale"),
    }


def test_upserts_leave_nothing_stale(spark):
    folder = data_dir("sf0.001")
    last = sensor_jobs.last_readings(spark, folder)
    entries = sensor_jobs.hash_after_upsert(spark, folder).filter("key = 'sensor'")
    states = last_value.reconcile_stores(last, sensor_jobs.sql_table_after_upsert(spark, folder), entries)
    assert states.filter("last_temperature IS NOT NULL AND (sql_state <> 'current' OR hash_state <> 'current')").count() == 0
    assert states.filter("sql_state = 'stale' OR hash_state = 'stale'").count() == 0


class CountingMapper:
    """Appends each line it is called with to a file of its own."""

    def __init__(self, folder):
        self.folder = folder

    def map(self, value):
        with open(os.path.join(self.folder, f"calls-{os.getpid()}"), "a") as calls:
            calls.write(value + "\n")
        if value == "bad":
            raise udf.LineRejected("bad_line")
        return (value,)


def test_stored_results_call_the_function_once_per_line(spark, tmp_path):
    lines = spark.createDataFrame([(i, "bad" if i % 5 == 0 else f"v{i}") for i in range(20)], "line_id bigint, value string")
    mapped = udf.map_records(lines, CountingMapper(str(tmp_path)), "v string", results=str(tmp_path / "results"))
    assert mapped.records.count() == 16 and mapped.rejected.count() == 4
    assert sum(len(p.read_text().splitlines()) for p in tmp_path.glob("calls-*")) == 20


def test_labelled_jobs_write_their_lines(spark, tmp_path):
    folder = data_dir("sf0.001")
    jobs = [sensor_jobs.status_text, sensor_jobs.mixed_text, sensor_jobs.readings_text, word_jobs.word_count_text, word_jobs.text_lines_labelled]
    for n, job in enumerate(jobs):
        rows = sorted(r.line for r in job(spark, folder, str(tmp_path / str(n))).select("line").collect())
        assert rows == sorted(r.value for r in spark.read.option("lineSep", "\n").text(str(tmp_path / str(n))).collect()) and rows


def test_hourly_totals_add_only_the_hours_that_occur(spark):
    """Carried totals of other sensors and hours stay as they are, so they are not written again."""
    hour = 1_772_409_600_000
    timed = spark.createDataFrame([("a", 1.0, hour + 5), ("a", 4.0, hour + 9), ("b", float("nan"), hour)], "id STRING, temperature DOUBLE, event_ms BIGINT")
    held = [("a", 0, 3, 2, -1.0, 2.0, 1.0), ("a", 1, 1, 1, 9.0, 9.0, 9.0), ("c", 0, 1, 1, 9.0, 9.0, 9.0)]
    carried = spark.createDataFrame(held, "id STRING, h INT, readings BIGINT, finite BIGINT, minimum DOUBLE, maximum DOUBLE, total DOUBLE")
    carried = carried.selectExpr("id", f"timestamp_millis({hour} + h * 3600000) AS hour", "readings", "finite", "minimum", "maximum", "total")
    totals = history.hourly_totals(timed, carried)
    assert totals.columns == carried.columns
    assert sorted((r.id, *tuple(r)[2:]) for r in totals.collect()) == [("a", 5, 4, -1.0, 4.0, 6.0), ("b", 1, 0, None, None, None)]
