"""Streams over several landed files: many micro-batches, and restarts.

Input lines are built here and landed as Parquet files, oldest first, so each
file is one micro-batch. A restart resumes from the checkpoint and reads only
files that landed since.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_bag, spark_rows
from thermoline.operators import readings, running, words
from thermoline.plans import stream_jobs, text_jobs
from thermoline.sinks.snapshots import SnapshotTable
from thermoline.sources.text import read_text_folder, stream_text_folder
from thermoline.streaming.runner import BatchOutputs

LINES_SCHEMA = "line_id BIGINT, file STRING, line_no INT, value STRING"

SENSOR_LINES = [
    "a,61.5,10000", "b,60.0,11000", "a,58.0,13000", "bad line", "a,70.25,12500", "b,59.5,5000",
    "c,NaN,14000", " a ,1e1,7", "a,warm,1", "", "c,12,1", "hot,1,1", "hot,2,2", "hot,3,3", "hot,NaN,4", "hot,5,5",
]
TEXT = ["hello world", "hello java", "hello   php", "", " \t ", "a b a", "the the the", "x\u000by"]


def _land(spark, folder, values, per_file):
    os.makedirs(folder, exist_ok=True)
    files = []
    for start in range(0, len(values), per_file):
        rows = [(i, "f", i + 1, values[i]) for i in range(start, min(start + per_file, len(values)))]
        path = os.path.join(folder, f"part-{start:05d}")
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(path + ".tmp")
        src = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
        os.rename(os.path.join(path + ".tmp", src), path + ".parquet")
        t = time.time() - 1000 + start
        os.utime(path + ".parquet", (t, t))
        files.append(path + ".parquet")
    return files


def _stream(spark, folder):
    return spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", "1").parquet(folder)


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="thermoline-test-")


def _table(spark, values):
    return spark.createDataFrame([(i, "f", i + 1, v) for i, v in enumerate(values)], LINES_SCHEMA)


@pytest.mark.parametrize("per_file", [1, 3])
def test_running_streams_equal_tables_across_batches_and_restart(spark, workdir, per_file):
    landing = os.path.join(workdir, "landing")
    half = len(SENSOR_LINES) // 2 // per_file * per_file
    _land(spark, landing, SENSOR_LINES[:half], per_file)
    ck, out = os.path.join(workdir, "ck"), os.path.join(workdir, "out")
    stream_jobs.running_sum_job(_stream(spark, landing), out, ck)
    # Restart with the same checkpoint after more files landed.
    rest = os.path.join(workdir, "rest")
    _land(spark, rest, SENSOR_LINES, per_file)
    for f in sorted(os.listdir(rest)):
        if int(f.split("-")[1].split(".")[0]) >= half:
            os.rename(os.path.join(rest, f), os.path.join(landing, f))
    outputs = stream_jobs.running_sum_job(_stream(spark, landing), out, ck)
    table = readings.parse_readings(_table(spark, SENSOR_LINES))
    got = outputs.read(spark, "running").drop("batch")
    assert_same_bag(spark_rows(got), spark_rows(running.running_sum(table)), "running sum")
    quarantine = outputs.read(spark, "quarantine").drop("batch")
    assert quarantine.count() == len(SENSOR_LINES) - table.count()


def test_running_reduce_and_word_streams_over_many_batches(spark, workdir):
    landing = os.path.join(workdir, "sensors")
    _land(spark, landing, SENSOR_LINES, 2)
    outputs = stream_jobs.running_reduce_job(_stream(spark, landing), os.path.join(workdir, "o1"), os.path.join(workdir, "c1"))
    table = readings.parse_readings(_table(spark, SENSOR_LINES))
    assert_same_bag(spark_rows(outputs.read(spark, "running").drop("batch")), spark_rows(running.running_reduce(table)), "fold")

    text = os.path.join(workdir, "text")
    _land(spark, text, TEXT, 2)
    outputs = stream_jobs.running_word_count_job(_stream(spark, text), os.path.join(workdir, "o2"), os.path.join(workdir, "c2"))
    expected = running.running_word_count(words.explode_words(_table(spark, TEXT)))
    assert_same_bag(spark_rows(outputs.read(spark, "counts").drop("batch")), spark_rows(expected), "words")
    printed = {r.value for r in outputs.read(spark, "counts_text").collect()}
    assert "WordWithCount(hello,3)" in printed and "WordWithCount(,2)" in printed

    totals = stream_jobs.word_totals_job(_stream(spark, text), os.path.join(workdir, "o3"), os.path.join(workdir, "c3"))
    assert totals.read(spark, "totals").select("batch").distinct().count() > 1
    expected = words.word_count_lines(_table(spark, TEXT))
    assert_same_bag(spark_rows(stream_jobs.latest_word_totals(totals, spark)), spark_rows(expected), "totals")


def test_text_folder_scan_and_stream(spark, workdir):
    folder = os.path.join(workdir, "texts")
    files = {"corpus/a/doc-1.txt": ["hello world", "", "  x  ", "☃ snow"], "corpus/b c+d.txt": ["one"], "top.txt": ["a"] * 50}
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
    expected = [(name, i + 1, v) for name, lines in files.items() for i, v in enumerate(lines)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        assert_same_bag(spark_rows(read_text_folder(spark, folder)), expected, "scan")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    ck = os.path.join(workdir, "ck")
    out = os.path.join(workdir, "out")
    outputs = stream_jobs.text_stream_job(spark, stream_text_folder(spark, folder, 1), folder, out, ck)
    more = os.path.join(folder, "later.txt")
    with open(more, "w", encoding="utf-8") as f:
        f.write("late line\n")
    outputs = stream_jobs.text_stream_job(spark, stream_text_folder(spark, folder, 1), folder, out, ck)
    got = outputs.read(spark, "lines").drop("batch")
    assert_same_bag(spark_rows(got), expected + [("later.txt", 1, "late line")], "stream")


def test_snapshot_upsert_replay_changes_nothing(spark, workdir):
    initial = spark.createDataFrame([("a", 1.0), ("z", None)], "sensor string, temp double")
    store = SnapshotTable(spark, os.path.join(workdir, "temp"), ["sensor"], initial)
    store.upsert(spark.createDataFrame([("a", 2.0), ("b", 3.0)], "sensor string, temp double"), 0)
    batch1 = spark.createDataFrame([("b", 4.0)], "sensor string, temp double")
    store.upsert(batch1, 1)
    first = sorted(spark_rows(store.latest()), key=str)
    store.upsert(batch1, 1)
    assert sorted(spark_rows(store.latest()), key=str) == first
    assert first == sorted([("a", 2.0), ("b", 4.0), ("z", None)], key=str)


def test_sensor_upsert_stream_keeps_late_rows(spark, workdir):
    landing = os.path.join(workdir, "landing")
    # Made-up readings: sensor a arrives last with an old timestamp.
    values = ["a,61.5,10000", "b,60.0,11000", "a,58.0,13000", "a,70.25,12500", "b,59.5,5000", "c,NaN,14000"]
    _land(spark, landing, values, 2)
    initial = spark.createDataFrame([("z", 1.0), ("c", 2.0)], "sensor string, temp double")
    store = SnapshotTable(spark, os.path.join(workdir, "temp"), ["sensor"], initial)
    stream_jobs.sensor_upsert_job(_stream(spark, landing), store, stream_jobs.sql_rows, os.path.join(workdir, "ck"), os.path.join(workdir, "out"))
    got = sorted(spark_rows(store.latest()), key=str)
    assert got == sorted([("a", 70.25), ("b", 59.5), ("c", None), ("z", 1.0)], key=str)
    printed = {r.value for r in spark.read.text(os.path.join(workdir, "out", "print_text")).collect()}
    assert "print->> Sensor(b,59.5,5000)" in printed


def test_running_word_count_from_a_text_folder_stream(spark, workdir):
    folder = os.path.join(workdir, "landing")
    os.makedirs(folder)
    docs = [["hello world", "hello java"], ["hello   php", "", "the the"], ["a\tb", "the a"], ["hello"]]

    def land(i, lines):
        path = os.path.join(folder, f"doc-{i:02d}.txt")
        with open(path, "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
        t = time.time() - 1000 + i
        os.utime(path, (t, t))

    for i in range(3):
        land(i, docs[i])
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    stream_jobs.text_folder_word_count_job(spark, folder, out, ck, max_files_per_trigger=2)
    land(3, docs[3])
    outputs = stream_jobs.text_folder_word_count_job(spark, folder, out, ck, max_files_per_trigger=2)
    seen: dict = {}
    expected = []
    for i, lines in enumerate(docs):
        for n, line in enumerate(lines, start=1):
            tokens = [""] if line == "" else (line.rstrip(" \t").split("\t") if "\t" in line else line.rstrip(" ").split(" "))
            for pos, word in enumerate(tokens):
                seen[word] = seen.get(word, 0) + 1
                expected.append((f"doc-{i:02d}.txt", n, pos, word, seen[word]))
    got = outputs.read(spark, "counts").drop("batch")
    assert_same_bag(spark_rows(got.select("file", "line_no", "pos", "word", "count")), expected, "text folder words")
    printed = {r.value for r in outputs.read(spark, "counts_text").collect()}
    assert "WordWithCount(hello,4)" in printed


def test_upsert_ignores_the_order_in_which_files_land(spark, workdir):
    landing = os.path.join(workdir, "landing")
    # Made-up readings; the file with the greatest line ids is read first.
    files = _land(spark, landing, ["a,1,1", "b,2,2", "a,3,3", "c,4,4", "a,5,5", "b,NaN,6"], 2)
    for age, path in enumerate(files):
        os.utime(path, (1_700_000_000 - age, 1_700_000_000 - age))
    initial = spark.createDataFrame([("b", 9.0), ("z", 1.0)], "sensor string, temp double")
    store = SnapshotTable(spark, os.path.join(workdir, "temp"), ["sensor"], initial, merge_every=2)
    stream_jobs.sensor_upsert_job(_stream(spark, landing), store, stream_jobs.sql_rows, os.path.join(workdir, "ck"))
    assert sorted(spark_rows(store.latest()), key=str) == sorted([("a", 5.0), ("b", None), ("c", 4.0), ("z", 1.0)], key=str)
    assert sorted(spark_rows(store.before(0)), key=str) == sorted(spark_rows(initial), key=str)


def test_byte_order_marks_and_line_ends_of_text_files(spark, workdir):
    folder = os.path.join(workdir, "in")
    os.makedirs(folder)
    contents = {"marked": b"\xef\xbb\xbfa,1\nb\n", "open": b"\xef\xbb\xbfa,1\nb", "only": b"\xef\xbb\xbf\nx\n", "plain": b"a\nb", "crlf": b"a\r\n\r\nb\r\n"}
    for name, raw in contents.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(raw)
    expected = {"marked": ["\ufeffa,1", "b"], "open": ["\ufeffa,1", "b"], "only": ["\ufeff", "x"], "plain": ["a", "b"], "crlf": ["a", "", "b"]}
    rows = [(name, n, v) for name, lines in expected.items() for n, v in enumerate(lines, 1)]
    assert_same_bag(spark_rows(read_text_folder(spark, folder)), rows, "scan")
    counts = dict(spark_rows(text_jobs.file_word_count(spark, folder)))
    assert (counts["\ufeffa,1"], counts["\ufeff"], counts["a"], counts["b"]) == (2, 1, 2, 4)


def test_sensor_files_load_once_and_keep_landing_order(spark, workdir):
    folder = os.path.join(workdir, "in")
    os.makedirs(folder)

    def land(n, text):
        path = os.path.join(folder, f"{9 - n}.txt")
        with open(path, "w") as f:
            f.write(text)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))

    land(0, "a,1,1\nbad\n\n")
    land(1, "a,2,2\na,2,2\n")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    stream_jobs.sensor_folder_load_job(spark, folder, out, ck, 1)
    stream_jobs.land_text_folder(spark, folder, out, ck + "-lines", 1)
    land(2, "a,3,3\n")
    outputs = stream_jobs.sensor_folder_load_job(spark, folder, out, ck, 1)
    lines = stream_jobs.land_text_folder(spark, folder, out, ck + "-lines", 1)
    report = spark_rows(stream_jobs.folder_load_report(outputs, spark))
    assert sorted(report) == [("7.txt", 1, 1, 0), ("8.txt", 2, 2, 0), ("9.txt", 3, 1, 2)]
    landed = spark.read.parquet(os.path.join(out, "lines")).orderBy("line_id")
    assert [r.value for r in landed.collect()] == ["a,1,1", "bad", "", "a,2,2", "a,2,2", "a,3,3"]
    initial = spark.createDataFrame([], "sensor string, temp double")
    store = SnapshotTable(spark, os.path.join(workdir, "temp"), ["sensor"], initial)
    stream_jobs.sensor_upsert_job(lines, store, stream_jobs.sql_rows, os.path.join(workdir, "ck-upsert"))
    assert spark_rows(store.latest()) == [("a", 3.0)]


def test_outputs_leave_a_batch_in_memory_if_the_caller_keeps_it(spark, workdir):
    """Otherwise the caller's next step computes the whole batch again."""
    outputs = BatchOutputs(workdir, {"all": (lambda b, _: b, "parquet"), "odd": (lambda b, _: b.filter("id % 2 = 1"), "parquet")})
    kept, other = spark.range(5).persist(), spark.range(7)
    try:
        outputs(kept, 0)
        assert kept.storageLevel.useMemory
    finally:
        kept.unpersist()
    outputs(other, 1)
    assert not other.storageLevel.useMemory
    assert (outputs.read(spark, "all").count(), outputs.read(spark, "odd").count()) == (12, 5)
