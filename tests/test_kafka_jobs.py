"""Topic jobs against a plain-Python reading of the archive.

The archive is small enough to read into pandas in the test; the expected rows
are built with Python's UTF-8 decoder and the Python form of the parse rule.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_bag, data_dir, spark_rows
from thermoline.functions.jvm_text import format_jvm_double
from thermoline.functions.line_rules import LineRejected, parse_sensor_line
from thermoline.operators import history
from thermoline.plans import kafka_jobs, stream_jobs, stream_tables
from thermoline.sinks import outputs
from thermoline.sources import kafka, offsets, tables


def _messages(folder: str) -> pd.DataFrame:
    pdf = pd.read_parquet(os.path.join(folder, "sensor_messages.parquet"))
    first = pdf.drop_duplicates(["topic", "partition", "offset"]).copy()
    first["text"] = [None if v is None else bytes(v).decode("utf-8", "replace") for v in first["value"]]
    return first


def _parsed(first: pd.DataFrame):
    rows, bad = [], []
    for r in first.itertuples(index=False):
        if r.text is None:
            bad.append((r.partition, r.offset, None, "null_value"))
            continue
        try:
            i, t, ts = parse_sensor_line(r.text)
            rows.append((r.partition, r.offset, r.timestamp, i, t, ts))
        except LineRejected as e:
            bad.append((r.partition, r.offset, r.text, e.reason))
    return rows, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_readings_and_rejects(spark, scale):
    folder = data_dir(scale)
    rows, bad = _parsed(_messages(folder))
    assert_same_bag(spark_rows(kafka_jobs.topic_readings(spark, folder)), [(p, o, i, t, ts) for p, o, _, i, t, ts in rows], "readings")
    assert_same_bag(spark_rows(kafka_jobs.topic_rejects(spark, folder)), bad, "rejects")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_quality_report(spark, scale):
    folder = data_dir(scale)
    all_rows = pd.read_parquet(os.path.join(folder, "sensor_messages.parquet"))
    first = _messages(folder)
    rows, bad = _parsed(first)
    expected = {"repeat": len(all_rows) - len(first), "valid": len(rows)}
    for *_, reason in bad:
        expected[reason] = expected.get(reason, 0) + 1
    expected = [(k, v) for k, v in expected.items() if v > 0]
    assert_same_bag(spark_rows(kafka_jobs.topic_quality(spark, folder)), expected, "quality")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_last_reading_and_forward(spark, scale):
    folder = data_dir(scale)
    rows, _ = _parsed(_messages(folder))
    per_partition: dict = {}
    for p, o, ts_create, i, t, ts in rows:
        k = (i, p)
        if k not in per_partition or o > per_partition[k][0]:
            per_partition[k] = (o, ts_create, t, ts)
    best: dict = {}
    for (i, p), (o, ts_create, t, ts) in per_partition.items():
        rank = (ts_create, p)
        if i not in best or rank > best[i][0]:
            best[i] = (rank, (i, p, o, t, ts))
    assert_same_bag(spark_rows(kafka_jobs.topic_last_readings(spark, folder)), [v for _, v in best.values()], "last")
    forward = [(p, o, f"Sensor({i},{format_jvm_double(t)},{ts})") for p, o, _, i, t, ts in rows]
    assert_same_bag(spark_rows(kafka_jobs.topic_forward_records(spark, folder)), forward, "forward")


def test_topic_source_decodes_once_per_offset(spark):
    folder = data_dir("odd")
    first = _messages(folder)
    got = spark_rows(kafka_jobs.topic_messages(spark, folder).select("partition", "offset", "value"))
    assert_same_bag(got, list(zip(first["partition"], first["offset"], first["text"])), "source")
    assert not any(isinstance(v, float) and math.isnan(v) for _, _, v in got)


def test_repeats_in_later_batches_are_printed_once(spark, tmp_path):
    # Made-up messages; create times lie hours apart, and some messages are archived again.
    batches = [[(0, 0), (0, 9)], [(1, -3), (0, 0)], [(2, -3), (3, 5)], [(2, -3), (1, -3), (4, 0)]]
    landing = tmp_path / "in"
    for n, rows in enumerate(batches):
        made = [(None, f"m{o}".encode(), "sensor", p % 2, o, datetime(2026, 3, 2) + timedelta(hours=h), 0) for o, h in rows for p in (0, 1)]
        frame = spark.createDataFrame(made, tables.SENSOR_MESSAGES_SCHEMA)
        frame.coalesce(1).write.mode("append").parquet(str(landing))
        for f in landing.glob("*.parquet"):
            if f.stat().st_mtime > 1_600_000_000 + 1000:
                os.utime(f, (1_600_000_000 + n, 1_600_000_000 + n))
    stream = spark.readStream.schema(tables.SENSOR_MESSAGES_SCHEMA).option("maxFilesPerTrigger", "1").parquet(str(landing))
    printed = stream_jobs.kafka_print_job(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = spark_rows(printed.read(spark, "messages").select("partition", "offset", "value"))
    assert_same_bag(got, [(p, o, f"m{o}") for p in (0, 1) for o in range(5)], "printed")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_partition_moves(spark, scale):
    folder = data_dir(scale)
    rows, _ = _parsed(_messages(folder))
    per: dict = {}
    for p, o, ts_create, i, t, ts in rows:
        entry = per.setdefault((i, p), [o, o, (o, ts_create), 0])
        entry[0] = min(entry[0], o)
        entry[1] = max(entry[1], o)
        entry[2] = min(entry[2], (o, ts_create))
        entry[3] += 1
    partitions: dict = {}
    for i, p in per:
        partitions.setdefault(i, set()).add(p)
    expected = [(i, p, e[0], e[1], e[2][1], e[3]) for (i, p), e in per.items() if len(partitions[i]) > 1]
    got = spark_rows(kafka_jobs.topic_partition_moves(spark, folder))
    assert_same_bag(got, expected, "moves")
    assert len(expected) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_temperatures_equal_a_plain_count(spark, scale):
    hours: dict = {}
    for _, _, sent, sensor, temperature, ts in _parsed(_messages(data_dir(scale)))[0]:
        event_ms = ts * 1000 if abs(ts) < 10**11 else ts
        if abs(event_ms - int(sent.timestamp() * 1000)) <= 7 * 86_400_000:
            hours.setdefault((sensor, event_ms // 3_600_000 * 3600), []).append(temperature)
    expected = []
    for (sensor, hour), all_values in hours.items():
        values = [v for v in all_values if math.isfinite(v)]
        stats = (min(values), max(values), math.fsum(values) / len(values)) if values else (None, None, None)
        expected.append((sensor, hour, len(all_values), *stats))
    found = stream_tables.topic_hourly_stream(spark, data_dir(scale)).withColumn("hour", F.unix_seconds("hour"))
    assert_same_bag(spark_rows(found), expected, "hours")


def test_late_readings_correct_hours_of_earlier_batches(spark, tmp_path):
    # Made-up messages: one sensor, one hour, over three batches, the last with a repeated message and a faulty time.
    sent = datetime(2026, 3, 2, 5)
    ms = 1_772_409_600_000
    batches = [[(0, f"a,10,{ms}")], [(1, f"a,40,{ms + 5}")], [(0, f"a,10,{ms}"), (2, f"a,NaN,{ms // 1000}"), (3, "a,1,99999999999999")]]
    landing = tmp_path / "in"
    for n, rows in enumerate(batches):
        made = [(None, text.encode(), "sensor", 0, offset, sent, 0) for offset, text in rows]
        spark.createDataFrame(made, tables.SENSOR_MESSAGES_SCHEMA).coalesce(1).write.parquet(str(landing / str(n)))
        for f in (landing / str(n)).glob("*.parquet"):
            os.utime(f, (1_600_000_000 + n, 1_600_000_000 + n))
    stream = spark.readStream.schema(tables.SENSOR_MESSAGES_SCHEMA).option("maxFilesPerTrigger", "1").parquet(str(landing / "*"))
    totals = stream_jobs.topic_hourly_job(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    [row] = history.hourly_temperatures(totals.latest()).collect()
    assert tuple(row)[2:] == (3, 10.0, 40.0, 25.0)
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected")).collect()
    assert [(r.offset, r.reason) for r in rejected] == [(3, "faulty_time")]


class OptionRecorder:
    """Stands in for Spark's stream readers and writers and notes what they are asked for."""

    def __init__(self):
        self.asked: dict = {}

    @property
    def readStream(self):
        return self

    @property
    def write(self):
        return self

    def save(self):
        self.asked["saved"] = True

    def select(self, *columns):
        self.asked["columns"] = columns
        return self

    def format(self, name):
        self.asked["format"] = name
        return self

    def option(self, key, value):
        self.asked[key] = value
        return self

    def load(self):
        return self.asked


def test_topic_options():
    asked = kafka.subscribe(OptionRecorder(), "broker:9092", failOnDataLoss="false")
    assert asked == {
        "format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "sensor", "startingOffsets": "latest",
        "groupIdPrefix": "consumer-test", "failOnDataLoss": "false",
    }
    records = OptionRecorder()
    outputs.TopicPublisher("broker:9092")(records, 0)
    assert records.asked == {"columns": ("topic", "key", "value"), "format": "kafka", "kafka.bootstrap.servers": "broker:9092", "saved": True}


def _topic_files(spark, folder, batches):
    """Lands made-up messages (offset, text), one file for each micro-batch."""
    for n, rows in enumerate(batches):
        made = [(None, text.encode(), "sensor", offset % 2, offset // 2, datetime(2026, 3, 2), 0) for offset, text in rows]
        spark.createDataFrame(made, tables.SENSOR_MESSAGES_SCHEMA).coalesce(1).write.parquet(str(folder / str(n)))
        for f in (folder / str(n)).glob("*.parquet"):
            os.utime(f, (1_600_000_000 + n, 1_600_000_000 + n))
    return spark.readStream.schema(tables.SENSOR_MESSAGES_SCHEMA).option("maxFilesPerTrigger", "1").parquet(str(folder / "*"))


def test_forwarding_publishes_each_message_once(spark, tmp_path):
    """Messages repeat within a batch, in the next one and in a much later one."""
    batches = [[(0, "a,1,1"), (1, "b,2,2"), (0, "a,1,1")], [(1, "b,2,2"), (4, "a,5,5")], [(2, "a,3,3"), (3, "bad")], [(0, "a,1,1"), (4, "a,5,5"), (3, "bad"), (5, "b,6,6")]]
    sent = []
    stream = _topic_files(spark, tmp_path / "in", batches)
    written = stream_jobs.kafka_forward_job(
        stream, str(tmp_path / "out"), str(tmp_path / "ck"), lambda records, n: sent.extend(r.value.decode() for r in records.collect())
    )
    expected = ["Sensor(a,1.0,1)", "Sensor(b,2.0,2)", "Sensor(a,3.0,3)", "Sensor(a,5.0,5)", "Sensor(b,6.0,6)"]
    assert sorted(sent) == sorted(expected)
    assert sorted(r.value for r in written.read(spark, "forward").collect()) == sorted(expected)
    assert written.read(spark, "rejected").count() == 1
    assert spark.read.parquet(str(tmp_path / "out" / "_offsets" / "batch=3")).count() == 2


def test_offsets_are_kept_as_ranges(spark, monkeypatch):
    """Many consecutive offsets take a few rows, gaps are kept, and blocks of offsets make no difference."""
    monkeypatch.setattr(offsets, "BLOCK", 1000)
    schema = "topic STRING, partition INT, offset BIGINT, value STRING"
    rng = random.Random(4)
    ranges, seen = spark.createDataFrame([], offsets.RANGES_SCHEMA), set()
    for start, stop in ((0, 9000), (4000, 12_000), (30_000, 30_010), (11_990, 12_500)):
        drawn = [(p, o) for p in (0, 1) for o in range(start, stop) if o % 5000 or p]
        copies = drawn + rng.sample(drawn, 5)
        batch = spark.createDataFrame([("t", p, o, f"{p}:{o}") for p, o in copies], schema)
        fresh = offsets.unread(batch, ranges)
        got = [(r.partition, r.offset) for r in fresh.collect()]
        assert len(got) == len(set(got)) and set(got) == set(drawn) - seen
        seen |= set(drawn)
        ranges = spark.createDataFrame(offsets.with_read(ranges, fresh).collect(), offsets.RANGES_SCHEMA)
    held = sorted((r.partition, r.first, r.last) for r in ranges.collect())
    assert held == [(0, 1, 4999), (0, 5001, 9999), (0, 10_001, 12_499), (0, 30_001, 30_009), (1, 0, 12_499), (1, 30_000, 30_009)]


def test_publishing_landed_readings_survives_a_failure(spark, tmp_path):
    """The topic fails in the middle of the second batch. After a restart no record is missing, and finished batches are not sent again."""
    for n, text in enumerate(["a,1,1", "b,2,2", "nothing", "c,3,3"]):
        path = tmp_path / "in" / str(n)
        spark.createDataFrame([(n, "f", n, text)], tables.READING_LINES_SCHEMA).coalesce(1).write.parquet(str(path))
        for f in path.glob("*.parquet"):
            os.utime(f, (1_600_000_000 + n, 1_600_000_000 + n))
    sent, failures = [], [1]

    def topic(records, batch_id):
        sent.extend((r.topic, r.key, r.value.decode()) for r in records.collect())
        if batch_id in failures:
            failures.remove(batch_id)
            raise ConnectionError("the broker went away")

    def run():
        stream = spark.readStream.schema(tables.READING_LINES_SCHEMA).option("maxFilesPerTrigger", "1").parquet(str(tmp_path / "in" / "*"))
        return stream_jobs.reading_publish_job(stream, topic, str(tmp_path / "out"), str(tmp_path / "ck"))

    with pytest.raises(Exception, match="the broker went away"):
        run()
    written = run()
    assert Counter(sent) == {
        ("sensor-test", None, "Sensor(a,1.0,1)"): 1, ("sensor-test", None, "Sensor(b,2.0,2)"): 2, ("sensor-test", None, "Sensor(c,3.0,3)"): 1,
    }
    notes = written.read(spark, "sent", stream_jobs.SENT_SCHEMA).orderBy("batch").collect()
    assert [tuple(r)[:3] for r in notes] == [(1, 0, 0), (1, 1, 1), (0, None, None), (1, 3, 3)]
    assert written.read(spark, "quarantine").count() == 1


def test_output_topic_records(spark):
    folder = data_dir("sf0.001")
    lines = {r.line_id: r.value for r in tables.reading_lines(spark, folder).collect()}
    expected = []
    for line_id, value in lines.items():
        try:
            sensor, temperature, ts = parse_sensor_line(value)
        except LineRejected:
            continue
        expected.append((line_id, "sensor-test", None, f"Sensor({sensor},{format_jvm_double(temperature)},{ts})".encode()))
    assert_same_bag(spark_rows(kafka_jobs.output_topic_records(spark, folder)), expected, "records")
