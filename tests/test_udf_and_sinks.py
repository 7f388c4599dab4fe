"""User-function hooks, and the store writers."""

from __future__ import annotations

import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_bag, spark_rows
from thermoline.functions.line_rules import LineRejected, parse_sensor_line
from thermoline.operators import readings, udf, words
from thermoline.sinks.upsert import HashUpsert, JdbcUpsert, merge_statement, table_statement

LINES = ["a,61.5,1", "b,60,2", "bad", "c,NaN,3", "", "d,1e400,4", "e,warm,5", "f,1,2,extra"] * 5


def _lines(spark, partitions=4):
    df = spark.createDataFrame([(i, "f", i + 1, v) for i, v in enumerate(LINES)], "line_id bigint, file string, line_no int, value string")
    return df.repartition(partitions)


class RecordingParser:
    """Writes a marker file for every open and close it runs."""

    def __init__(self, folder: str, fail_on: str | None = None):
        self.folder = folder
        self.fail_on = fail_on

    def _mark(self, kind: str) -> None:
        with open(os.path.join(self.folder, f"{kind}-{uuid.uuid4().hex}"), "w") as f:
            f.write(json.dumps({"kind": kind}))

    def open(self, context) -> None:
        self._mark("open")

    def map(self, value: str):
        if self.fail_on is not None and value == self.fail_on:
            raise RuntimeError("failing on purpose")
        return parse_sensor_line(value)

    def close(self) -> None:
        self._mark("close")


def _marks(folder: str, kind: str) -> int:
    return sum(1 for f in os.listdir(folder) if f.startswith(kind + "-"))


def test_map_function_forms_equal_parse_rule(spark):
    lines = _lines(spark)
    expected = spark_rows(readings.parse_readings(lines))

    class WithMap:
        def map(self, value):
            return parse_sensor_line(value)

    for fn in (parse_sensor_line, WithMap()):
        mapped = udf.map_records(lines, fn, udf.READING_SCHEMA)
        assert_same_bag(spark_rows(mapped.records), expected, "records")
        bad = {r.line_id: r.reason for r in mapped.rejected.collect()}
        assert bad == {r.line_id: r.reason for r in readings.quarantine_lines(lines).collect()}


def test_setup_and_teardown_once_per_task(spark):
    folder = tempfile.mkdtemp(prefix="hooks-")
    lines = _lines(spark, partitions=3)
    mapped = udf.map_records_with_setup(lines, RecordingParser(folder), udf.READING_SCHEMA)
    rows = mapped.records.collect()
    assert _marks(folder, "open") == 3 and _marks(folder, "close") == 3
    assert {r.task for r in rows} <= {0, 1, 2}
    assert_same_bag([tuple(r)[:4] for r in rows], spark_rows(readings.parse_readings(lines)), "records")


def test_teardown_runs_when_task_fails(spark):
    folder = tempfile.mkdtemp(prefix="hooks-")
    lines = _lines(spark, partitions=1)
    mapped = udf.map_records_with_setup(lines, RecordingParser(folder, fail_on="b,60,2"), udf.READING_SCHEMA)
    with pytest.raises(Exception):
        mapped.records.collect()
    assert _marks(folder, "open") >= 1 and _marks(folder, "close") == _marks(folder, "open")


def test_flat_map_equals_field_split(spark):
    lines = _lines(spark)
    got = udf.flat_map_records(lines, udf.FieldSplitter(), udf.FIELD_SCHEMA).records
    assert_same_bag(spark_rows(got), spark_rows(words.explode_fields(lines)), "fields")


def test_rejection_reason_from_function(spark):
    def only_a(value):
        if not value.startswith("a"):
            raise LineRejected("not_a")
        return (value,)

    mapped = udf.map_records(_lines(spark), only_a, "v string")
    assert {r.reason for r in mapped.rejected.collect()} == {"not_a"}
    assert mapped.records.count() == 5


class FileHash:
    """A key-value hash double backed by files, reachable from executors."""

    def __init__(self, folder: str):
        self.folder = folder
        self.pending: list = []

    def pipeline(self):
        return self

    def hset(self, name, field, value):
        self.pending.append((name, field, value))

    def execute(self):
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
            json.dump(self.pending, f)
        self.pending = []

    def close(self):
        pass


def _hash_contents(folder):
    entries = {}
    for name in sorted(os.listdir(folder), key=lambda n: os.path.getmtime(os.path.join(folder, n))):
        with open(os.path.join(folder, name)) as f:
            for key, field, value in json.load(f):
                entries[(key, field)] = value
    return entries


def test_hash_upsert_writes_and_replays(spark):
    folder = tempfile.mkdtemp(prefix="hash-")
    entries = spark.createDataFrame([("sensor", f"s{i}", str(i * 1.5)) for i in range(50)], "key string, field string, value string")
    sink = HashUpsert(lambda: FileHash(folder), batch_size=7)
    sink.upsert(entries.repartition(4), 0)
    first = _hash_contents(folder)
    sink.upsert(entries.repartition(3), 0)
    assert _hash_contents(folder) == first
    assert first[("sensor", "s2")] == "3.0" and len(first) == 50


def test_merge_statements():
    assert merge_statement("temp", "temp_staging", "sensor", ["sensor", "temp"], "mysql") == (
        "INSERT INTO temp (sensor, temp) SELECT sensor, temp FROM temp_staging "
        "ON DUPLICATE KEY UPDATE temp = VALUES(temp)"
    )
    ansi = merge_statement("temp", "s_temp", "sensor", ["sensor", "temp"], "ansi")
    assert ansi.startswith("MERGE INTO temp t USING s_temp s ON t.sensor = s.sensor")
    with pytest.raises(ValueError):
        merge_statement("t", "s", "k", ["k"], "other")


class RecordedWrites:
    """Stands in for a frame of updates: notes what is written over JDBC, and can fail."""

    columns = ["sensor", "temp"]

    def __init__(self, log, fails=False):
        self.log, self.fails = log, fails

    @property
    def write(self):
        return self

    def jdbc(self, url, table, mode, properties):
        if self.fails:
            raise ConnectionError("the database went away")
        self.log.append(f"{mode} {table}")


def test_sql_batches_stage_their_rows_apart():
    """Two jobs on one table use staging tables of different names, and drop them also after a failure."""
    log: list[str] = []
    jobs = [JdbcUpsert("jdbc:mysql://db/x", run_statements=lambda rows, statements: log.extend(statements)) for _ in range(2)]
    for job in jobs:
        job.upsert(RecordedWrites(log), 3)
    created = [s.split()[2] for s in log if s.startswith("CREATE")]
    assert len(set(created)) == 2 and all(name.startswith("temp_staging_3_") for name in created)
    for n, name in enumerate(created):
        assert [s.split(" (")[0] for s in log[4 * n : 4 * n + 4]] == [
            f"CREATE TABLE {name}", f"append {name}", "INSERT INTO temp", f"DROP TABLE {name}",
        ]
        assert f"FROM {name} ON DUPLICATE KEY" in log[4 * n + 2]
    log.clear()
    with pytest.raises(ConnectionError):
        jobs[0].upsert(RecordedWrites(log, fails=True), 4)
    assert [s.split()[0] for s in log] == ["CREATE", "DROP"]


def test_sql_keys_compare_exactly():
    assert table_statement("temp", "sensor", ["sensor", "temp"], "mysql") == (
        "CREATE TABLE temp (sensor VARCHAR(255) CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin NOT NULL PRIMARY KEY, temp DOUBLE)"
    )
    assert 'COLLATE "C" NOT NULL PRIMARY KEY, temp DOUBLE PRECISION' in table_statement("t", "sensor", ["sensor", "temp"], "postgresql")


def many_numbers(value):
    """Gives a million records for one line and two for others."""
    yield from range(1_000_000 if value == "many" else 2)


def test_a_function_may_give_a_million_records_for_a_line(spark):
    """Records are passed on in pieces while the function is still giving more."""
    lines = spark.createDataFrame([(0, "few"), (1, "many"), (2, "few")], "line_id long, value string").coalesce(1)
    records = udf.flat_map_records(lines, many_numbers, "n long").records
    counts = {r.line_id: tuple(r)[1:] for r in records.groupBy("line_id").agg(F.count("*"), F.max("pos"), F.sum("n")).collect()}
    assert counts == {0: (2, 1, 1), 1: (1_000_000, 999_999, 499_999_500_000), 2: (2, 1, 1)}
    assert udf.flat_map_records(lines, lambda v: [], "n long").records.count() == 0


def endless(value):
    n = 0
    while True:
        n += 1
        yield n


def test_records_are_not_gathered_before_they_are_passed_on(spark):
    lines = spark.createDataFrame([(0, "x")], "line_id long, value string")
    assert len(udf.flat_map_records(lines, endless, "n long").records.take(5)) == 5


def test_large_longs_and_nan_survive_the_python_path(spark):
    lines = spark.createDataFrame(
        [(0, "f", 1, "a,NaN,9223372036854775807"), (1, "f", 2, "b,1.5,-9223372036854775808"), (2, "f", 3, "bad")],
        "line_id bigint, file string, line_no int, value string",
    )
    got = {r.line_id: (r.temperature, r.ts_ms) for r in udf.map_records(lines, parse_sensor_line, udf.READING_SCHEMA).records.collect()}
    assert got[0][1] == 9223372036854775807 and got[0][0] != got[0][0]
    assert got[1] == (1.5, -9223372036854775808) and 2 not in got


def test_map_function_on_a_stream_equals_the_table(spark):
    folder = tempfile.mkdtemp(prefix="udf-stream-")
    table = _lines(spark, partitions=3)
    table.write.mode("overwrite").parquet(os.path.join(folder, "in"))
    stream = spark.readStream.schema(table.schema).parquet(os.path.join(folder, "in"))
    mapped = udf.map_records(stream, parse_sensor_line, udf.READING_SCHEMA).records
    q = (
        mapped.writeStream.format("parquet").option("path", os.path.join(folder, "out"))
        .option("checkpointLocation", os.path.join(folder, "ck")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    got = spark.read.parquet(os.path.join(folder, "out"))
    expected = udf.map_records(table, parse_sensor_line, udf.READING_SCHEMA).records
    assert_same_bag(spark_rows(got), spark_rows(expected), "stream")


def test_command_line_file_word_count(spark):
    from thermoline.cli import main

    folder = tempfile.mkdtemp(prefix="cli-")
    os.makedirs(os.path.join(folder, "in", "sub"))
    with open(os.path.join(folder, "in", "a.txt"), "w") as f:
        f.write("hello world\nhello   php\n")
    with open(os.path.join(folder, "in", "sub", "b.txt"), "w") as f:
        f.write("the the\n")
    main(["file-word-count", os.path.join(folder, "in"), os.path.join(folder, "out")])
    lines = sorted(r.value for r in spark.read.text(os.path.join(folder, "out")).collect())
    assert lines == sorted(["WordWithCount(hello,2)", "WordWithCount(world,1)", "WordWithCount(,2)", "WordWithCount(php,1)", "WordWithCount(the,2)"])
