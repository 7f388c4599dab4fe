"""Applying a caller's own per-record functions to a frame of lines.

The functions run in Python workers through ``mapInPandas``: Arrow batches of
rows go to Python, and each task calls the function for its rows. This is the
slow path compared with column expressions; the library's own rules are column
expressions, and these operators are for logic a caller cannot express that way.

* ``map_records``: one record per line. The function is a plain callable or an
  object with a ``map`` method.
* ``map_records_with_setup``: as ``map_records``, with per-task ``open(context)``
  before the first row and ``close()`` after the last, also when the task fails;
  each row records the index of the task that mapped it.
* ``flat_map_records``: zero or more records per line, with the same hooks.

A function rejects a line by raising ``LineRejected(reason)``; rejected lines
go to a quarantine output instead of failing the job. Any other exception
fails the task. Hooks run once per task attempt, so a retried task runs them
again.

Both outputs are lazy, and using both calls the function twice for each line. With
``results``, a new folder, what the function gave is first written there once, and both
outputs read it. Streams need no folder: use the outputs inside ``foreachBatch``.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any, NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from thermoline.functions.line_rules import LineRejected, parse_sensor_line, split_fields
from thermoline.session import ship_library

REASON = "reason"
#: Records that are held before they are given out.
PIECE = 10_000


class MappedLines(NamedTuple):
    """Records the function produced, and the lines it rejected with a reason."""

    records: DataFrame
    rejected: DataFrame


def _schema(schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def _call(fn: Any) -> Callable[[Any], Any]:
    return fn.map if hasattr(fn, "map") else fn


def _instance(fn: Any) -> Any:
    """A private copy per task, so hooks of one task never see another's state."""
    if isinstance(fn, type):
        return fn()
    return copy.copy(fn)


def _run(lines: DataFrame, fn: Any, record: StructType, input_col: str, hooks: bool, flat: bool, with_task: bool):
    passthrough = lines.schema
    fields = list(passthrough.fields)
    if flat:
        fields.append(StructField("pos", IntegerType(), True))
    fields += [StructField(f.name, f.dataType, True) for f in record.fields]
    fields += [StructField(_nan_flag(n), BooleanType(), True) for n in _float_fields(record)]
    if with_task:
        fields.append(StructField("task", IntegerType(), True))
    fields.append(StructField(REASON, StringType(), True))
    out_schema = StructType(fields)
    in_names = [f.name for f in passthrough.fields]
    rec_names = [f.name for f in record.fields]
    out_names = [f.name for f in out_schema.fields]
    float_names = _float_fields(record)
    rec_types = {f.name: f.dataType for f in record.fields}

    def results_of(call: Callable[[Any], Any], values: list) -> Iterator[tuple[int, Any, int | None, str | None]]:
        """Row number, record, position and rejection of everything the function gives, one at a time."""
        for i, value in enumerate(values):
            try:
                produced = call(value)
                for pos, item in enumerate(produced if flat else (produced,)):
                    yield i, item if isinstance(item, (tuple, list)) else (item,), pos, None
            except LineRejected as rejected:
                yield i, None, None, rejected.reason

    def table_of(pdf: pd.DataFrame, results: list, task: int) -> pd.DataFrame:
        source, records, positions, reasons = zip(*results, strict=True)
        out = {n: pdf[n].take(list(source)).reset_index(drop=True) for n in in_names}
        if flat:
            out["pos"] = pd.array(positions, dtype="Int32")
        for j, n in enumerate(rec_names):
            column = [None if r is None else r[j] for r in records]
            if n in float_names:
                out[_nan_flag(n)] = [v is not None and v != v for v in column]
            out[n] = _typed(column, rec_types[n])
        if with_task:
            out["task"] = pd.array([None if r is None else task for r in records], dtype="Int32")
        out[REASON] = pd.Series(reasons, dtype=object)
        return pd.DataFrame({n: out[n] for n in out_names})

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        task = ctx.partitionId() if ctx is not None else 0
        obj = _instance(fn)
        if hooks and hasattr(obj, "open"):
            obj.open(ctx)
        try:
            call = _call(obj)
            for pdf in batches:
                results = results_of(call, pdf[input_col].tolist())
                while piece := list(islice(results, PIECE)):
                    yield table_of(pdf, piece, task)
        finally:
            if hooks and hasattr(obj, "close"):
                obj.close()

    ship_library(lines.sparkSession)
    mapped = lines.mapInPandas(apply, out_schema)
    # Arrow turns NaN from pandas into NULL; the flags carry NaN across.
    for n in float_names:
        mapped = mapped.withColumn(n, F.when(F.col(_nan_flag(n)), F.lit(float("nan"))).otherwise(F.col(n)))
    return mapped.drop(*[_nan_flag(n) for n in float_names])


def _typed(values: list, data_type: Any) -> Any:
    """A pandas column for ``values`` that Arrow converts exactly: nullable
    integers stay exact (a float column would round longs above 2**53)."""
    if isinstance(data_type, LongType):
        return pd.array(values, dtype="Int64")
    if isinstance(data_type, IntegerType):
        return pd.array(values, dtype="Int32")
    if isinstance(data_type, (DoubleType, FloatType)):
        return pd.Series([float("nan") if v is None else v for v in values], dtype="float64")
    return pd.Series(values, dtype=object)


def _nan_flag(name: str) -> str:
    return f"_{name}_is_nan"


def _float_fields(record: StructType) -> list[str]:
    return [f.name for f in record.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def _split(
    mapped: DataFrame, lines: DataFrame, keep: list[str], record_cols: list[str], results: str | None = None
) -> MappedLines:
    if results:
        mapped.write.parquet(results)
        mapped = mapped.sparkSession.read.schema(mapped.schema).parquet(results)
    records = mapped.filter(F.col(REASON).isNull()).select(*keep, *record_cols)
    rejected = mapped.filter(F.col(REASON).isNotNull()).select(*lines.columns, REASON)
    return MappedLines(records, rejected)


def map_records(
    lines: DataFrame, fn: Any, schema: StructType | str, input_col: str = "value", keep: tuple[str, ...] = ("line_id",),
    results: str | None = None,
) -> MappedLines:
    """Apply ``fn`` to each line's ``input_col``: one record of ``schema`` per line."""
    record = _schema(schema)
    mapped = _run(lines, fn, record, input_col, hooks=False, flat=False, with_task=False)
    return _split(mapped, lines, list(keep), record.fieldNames(), results)


def map_records_with_setup(
    lines: DataFrame, fn: Any, schema: StructType | str, input_col: str = "value", keep: tuple[str, ...] = ("line_id",),
    results: str | None = None,
) -> MappedLines:
    """``map_records`` with per-task ``open``/``close`` hooks and a ``task`` column."""
    record = _schema(schema)
    mapped = _run(lines, fn, record, input_col, hooks=True, flat=False, with_task=True)
    return _split(mapped, lines, list(keep), [*record.fieldNames(), "task"], results)


def flat_map_records(
    lines: DataFrame, fn: Any, schema: StructType | str, input_col: str = "value", keep: tuple[str, ...] = ("line_id",),
    results: str | None = None,
) -> MappedLines:
    """Apply ``fn`` giving zero or more records per line; ``pos`` numbers them from 0.

    Records are passed on in pieces of PIECE, so a function that yields them one by one can
    give any number for a line. If it rejects the line after that, the records given before stay.
    """
    record = _schema(schema)
    mapped = _run(lines, fn, record, input_col, hooks=True, flat=True, with_task=False)
    return _split(mapped, lines, list(keep), ["pos", *record.fieldNames()], results)


READING_SCHEMA = "id STRING, temperature DOUBLE, ts_ms BIGINT"
FIELD_SCHEMA = "field STRING"


class SensorLineParser:
    """A map function object for sensor lines, with per-task hooks.

    ``open`` and ``close`` count the lines a task parsed; a caller's own
    function object follows the same shape (for example, opening a lookup
    client in ``open`` and closing it in ``close``).
    """

    def __init__(self) -> None:
        self.lines = 0

    def open(self, context: Any) -> None:
        self.lines = 0

    def map(self, value: str) -> tuple[str, float, int]:
        self.lines += 1
        return parse_sensor_line(value)

    def close(self) -> None:
        self.lines = 0


class FieldSplitter:
    """A flat-map function object emitting the raw comma-separated fields of a line."""

    def open(self, context: Any) -> None:
        pass

    def map(self, value: str) -> list[str]:
        return split_fields(value)

    def close(self) -> None:
        pass
