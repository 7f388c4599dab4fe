"""A caller's own folds against a plain loop, on tables and on streams, with one sensor that spans several ranges."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

from tests.frames import assert_same_bag, spark_rows
from tests.test_streams import _land, _stream
from thermoline.operators import running
from thermoline.operators.fold import WARMEST, Fold, Reading, fold_states, last_states, reduce_readings, warmer
from thermoline.plans import stream_jobs

READINGS = "line_id long, id string, temperature double, ts_ms long"


def add_ten(so_far, following):
    return Reading(so_far.temperature + 10, following.ts_ms)


def spread(so_far, following):
    """The order of the readings matters to it."""
    return Reading(so_far.temperature / 2 + following.temperature, so_far.ts_ms ^ following.ts_ms)


#: ``add_ten`` by way of a state on which it is associative: first temperature, last time, number of steps.
ADD_TEN = Fold(
    lambda a, b: (a[0], b[1], a[2] + b[2] + 1), True, lambda r: (*r, 0), lambda s: (s[0] + 10 * s[2], s[1]), "first double, ts_ms long, steps long"
)


def loop(rows, function):
    held, out = {}, []
    for line_id, sensor, temperature, ts_ms in sorted(rows):
        following = Reading(temperature, ts_ms)
        held[sensor] = function(held[sensor], following) if sensor in held else following
        out.append((line_id, sensor, *held[sensor]))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    values = np.where(rng.random(600) < 0.1, np.nan, rng.integers(-3, 40, 600) / 2)
    values[5], values[6] = -0.0, 0.0
    return [(n * 3, "hot" if n % 3 else f"s{n % 21}", float(v), 1000 + n) for n, v in enumerate(values)]


@pytest.mark.parametrize(("fold", "function"), [
    (warmer, warmer), (WARMEST, warmer), (add_ten, add_ten), (ADD_TEN, add_ten), (spread, spread), (Fold(min, associative=True), min),
])
def test_folds_equal_a_plain_loop(spark, rows, fold, function):
    if function is min:  # NaN has no place in an order
        rows = [r for r in rows if r[2] == r[2]]
    got = reduce_readings(spark.createDataFrame(rows, READINGS).repartition(5), fold, bucket_width=100)
    assert_same_bag(spark_rows(got), loop(rows, function), str(fold))


def test_adding_a_step_equals_the_running_fold(spark, rows):
    table = spark.createDataFrame(rows, READINGS)
    assert_same_bag(spark_rows(reduce_readings(table, add_ten)), spark_rows(running.running_reduce(table)), "fold")


@pytest.mark.parametrize("fold", [WARMEST, ADD_TEN, Fold(spread)])
def test_states_carry_a_fold_on(spark, rows, fold):
    first, second = (spark.createDataFrame(part, READINGS) for part in (rows[:250], rows[250:]))
    carried = last_states(fold_states(first, fold, bucket_width=100))
    got = fold_states(second, fold, carried, bucket_width=100).select("line_id", "id", "reading.*")
    function = {id(WARMEST): warmer, id(ADD_TEN): add_ten}.get(id(fold), spread)
    assert_same_bag(spark_rows(got), [r for r in loop(rows, function) if r[0] >= 750], "carried")


def test_no_readings_give_no_results(spark):
    empty = spark.createDataFrame([], READINGS)
    assert reduce_readings(empty, WARMEST).count() == reduce_readings(empty, warmer).count() == 0


@pytest.mark.parametrize("fold", [WARMEST, Fold(spread)])
def test_a_fold_on_a_stream_survives_a_restart(spark, fold):
    workdir = tempfile.mkdtemp(prefix="thermoline-test-")
    # Made-up readings; two of them are invalid.
    lines = ["a,1.5,1", "b,7,2", "a,warm,3", "a,3,4", "a,2,5", "b,NaN,6", "", "a,3,8", "c,1,9", "b,9,10"]
    landing, out, ck = (os.path.join(workdir, name) for name in ("landing", "out", "ck"))
    files = _land(spark, landing, lines, 2)
    later = [path.replace("landing", "later") for path in files[3:]]
    os.makedirs(os.path.dirname(later[0]))
    for path, away in zip(files[3:], later, strict=True):
        os.rename(path, away)
    stream_jobs.running_fold_job(_stream(spark, landing), fold, out, ck)
    for path, away in zip(files[3:], later, strict=True):
        os.rename(away, path)
    outputs = stream_jobs.running_fold_job(_stream(spark, landing), fold, out, ck)
    rows = [(n, p[0], float(p[1]), int(p[2])) for n, line in enumerate(lines) if len(p := line.split(",")) == 3 and p[1] != "warm"]
    assert_same_bag(spark_rows(outputs.read(spark, "running").drop("batch")), loop(rows, fold.combine), "stream")
    assert outputs.read(spark, "quarantine").count() == 2
