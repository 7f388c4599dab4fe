"""Running folds with a caller's own function: one result for each row, in arrival order within each key.

A caller gives a function that makes one reading from two, the result so far and the next
reading. Two ways lead to the results:

* **Any function.** Rows are sorted by key and sequence, and a task walks through them batch by batch,
  holding one result. A key's readings depend on one another, so they stay in one task.
* **An associative function**, for which ``f(f(a, b), c) = f(a, f(b, c))``. This is a parallel prefix scan:

  1. Each key is cut into ranges of the sequence, and every range is folded on its own.
  2. The results of a key's ranges, a few rows, are folded in order. This gives what comes before each range.
  3. That is combined with each result of the range.

  A key that sends a large share of all rows is spread over the cluster.

Many functions are not associative on readings but on richer states. ``Fold`` takes a function that
makes such a state from a reading, one that combines two states, and one that reads the result off.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermoline.operators.running import DEFAULT_BUCKET_WIDTH
from thermoline.session import fresh_folder, ship_library


class Reading(NamedTuple):
    """What a caller's function gets and returns."""

    temperature: float
    ts_ms: int


VALUES = "temperature DOUBLE, ts_ms BIGINT"


def _same(value: Any) -> Any:
    return value


class Fold(NamedTuple):
    """A fold over readings.

    ``combine`` makes one state from two, the earlier one first. ``start`` makes a state from a
    reading and ``result`` a reading from a state; by default states are readings. States are tuples with the
    fields of ``schema``. Set ``associative`` only if ``combine`` is: ranges are then folded side by side.
    """

    combine: Callable[[Any, Any], Any]
    associative: bool = False
    start: Callable[[Reading], Any] = _same
    result: Callable[[Any], Any] = _same
    schema: str = VALUES


def warmer(so_far: Reading, following: Reading) -> Reading:
    """The warmer of two readings, the earlier one if they are equal. NaN is below every number."""
    colder = so_far.temperature != so_far.temperature and following.temperature == following.temperature
    return following if colder or following.temperature > so_far.temperature else so_far


#: Each sensor's highest temperature so far, and when it was first reached.
WARMEST = Fold(warmer, associative=True)


def _tuples(structs: pa.StructArray, make: Callable[..., Any]) -> list:
    """Structs of an Arrow column, each passed to ``make``; None for null ones."""
    fields = [structs.field(n).to_pylist() for n in range(structs.type.num_fields)]
    return [make(*row) if known else None for row, known in zip(zip(*fields, strict=True), structs.is_valid().to_pylist(), strict=True)]


def _replaced(batch: pa.RecordBatch, **columns: list) -> pa.RecordBatch:
    """A batch with new rows in some of its struct columns."""
    arrays = dict(zip(batch.schema.names, batch.columns, strict=True))
    for name, rows in columns.items():
        kind = batch.schema.field(name).type
        values = [[None if row is None else row[n] for row in rows] for n in range(kind.num_fields)]
        fields = [pa.array(v, field.type) for v, field in zip(values, kind, strict=True)]
        arrays[name] = pa.StructArray.from_arrays(fields, fields=list(kind), mask=pa.array([row is None for row in rows], pa.bool_()))
    return pa.RecordBatch.from_arrays(list(arrays.values()), schema=batch.schema)


def _state_maker(fold: Fold) -> Callable[..., Any]:
    """States of readings are readings again, so that functions can use their names."""
    return Reading if fold.schema == VALUES else lambda *fields: fields


def _scan(rows: DataFrame, keys: Sequence[str], order: Sequence[str], fold: Fold, before: bool = False) -> DataFrame:
    """Fold ``rows`` within ``keys`` in an order; ``state`` becomes the fold up to each row, or with ``before`` up to the row before.

    Rows have ``state`` or, where that is null, ``reading``. The task that walks through a key holds one state.
    """
    make = _state_maker(fold)

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            given, readings = _tuples(batch.column("state"), make), _tuples(batch.column("reading"), Reading)
            states = []
            for key, known, reading in zip(zip(*(batch.column(k).to_pylist() for k in keys), strict=True), given, readings, strict=True):
                earlier = state if key == last else None
                following = fold.start(reading) if known is None else known
                state, last = following if earlier is None else fold.combine(earlier, following), key
                states.append(earlier if before else state)
            yield _replaced(batch, state=states)

    ship_library(rows.sparkSession)
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(walk, rows.schema)


def _joined(rows: DataFrame, fold: Fold) -> DataFrame:
    """Combine the state ``before`` a row's range with its ``state``, and read the result off as ``reading``."""
    make = _state_maker(fold)

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(_tuples(batch.column("before"), make), _tuples(batch.column("state"), make), strict=True)
            states = [state if before is None else fold.combine(before, state) for before, state in pairs]
            yield _replaced(batch, state=states, reading=[fold.result(state) for state in states])

    ship_library(rows.sparkSession)
    return rows.mapInArrow(join, rows.schema).drop("before")


def fold_states(
    readings: DataFrame, fold: Fold, carried: DataFrame | None = None, bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """``(line_id, id, reading, state)``: result and state after each reading.

    ``carried`` has one row ``(id, state)`` for each key that was folded before. With an associative fold the
    ranges' results are written below the shared work folder first, since they are used twice.
    """
    spark = readings.sparkSession
    state = F.lit(None).cast(StructType.fromDDL(fold.schema))
    rows = readings.select("line_id", "id", F.struct("temperature", "ts_ms").alias("reading"), state.alias("state"))
    earlier = None if carried is None else carried.select("id", F.col("state").cast(StructType.fromDDL(fold.schema)).alias("state"))
    nothing = F.lit(None).cast(StructType.fromDDL(VALUES)).alias("reading")
    if not fold.associative:
        if earlier is not None:
            known = earlier.join(rows.select("id").distinct(), "id", "left_semi")
            rows = rows.unionByName(known.select(F.lit(None).cast("long").alias("line_id"), "id", nothing, "state"))
        walked = _scan(rows, ["id"], ["line_id"], fold).filter("line_id IS NOT NULL")  # nulls come first
        return _joined(walked.withColumn("before", state), fold)

    ranged = rows.withColumn("range", F.floor(F.col("line_id") / F.lit(bucket_width)))
    folder = os.path.join(fresh_folder(spark, "fold"), "ranges")
    _scan(ranged, ["id", "range"], ["line_id"], fold).write.parquet(folder)
    folded = spark.read.schema(ranged.schema).parquet(folder)
    ends = folded.groupBy("id", "range").agg(F.max_by("state", "line_id").alias("state"))
    if earlier is not None:
        known = earlier.join(ends.select("id").distinct(), "id", "left_semi")
        ends = ends.unionByName(known.select("id", F.lit(None).cast("long").alias("range"), "state"))
    earlier_ranges = _scan(ends.withColumn("reading", nothing), ["id"], ["range"], fold, before=True)
    earlier_ranges = earlier_ranges.select("id", "range", F.col("state").alias("before"))
    return _joined(folded.join(earlier_ranges, ["id", "range"], "left"), fold).select("line_id", "id", "reading", "state")


def results(folded: DataFrame) -> DataFrame:
    """``(line_id, id, temperature, ts_ms)`` of ``fold_states``."""
    return folded.select("line_id", "id", "reading.*")


def reduce_readings(
    readings: DataFrame, function: Callable[[Reading, Reading], Any] | Fold, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Apply a caller's reduce function to each sensor's readings in arrival order; every step is a row.

    The first reading of a sensor passes unchanged, and each later one gives the function's
    result for the previous result and itself. A ``Fold`` says more about the function, see there.
    """
    fold = function if isinstance(function, Fold) else Fold(function)
    return results(fold_states(readings, fold, bucket_width=bucket_width))


def last_states(folded: DataFrame) -> DataFrame:
    """``(id, state)`` after the last reading of each sensor in ``fold_states``."""
    return folded.groupBy("id").agg(F.max_by("state", "line_id").alias("state"))
