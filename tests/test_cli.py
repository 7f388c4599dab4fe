"""Jobs started from the command line, with files for the store and the topic."""

from __future__ import annotations

import json
import os
import uuid
from datetime import datetime

from thermoline import cli
from thermoline.sources import kafka, tables


class FileStore:
    """A key-value store that keeps what it is sent in files."""

    def __init__(self):
        self.sent = []

    def pipeline(self):
        return self

    def hset(self, name, field, value):
        self.sent.append([name, field, value])

    def execute(self):
        with open(os.path.join(os.environ["FILE_STORE"], uuid.uuid4().hex), "w") as f:
            json.dump(self.sent, f)
        self.sent = []


def _sent(folder):
    return sorted(tuple(e) for p in folder.iterdir() for e in json.loads(p.read_text()))


def _args(*argv):
    return cli._parser().parse_args([str(a) for a in argv])


def test_sensor_jobs_read_text_folders(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("oven,61,5\nattic,60,6\nbad\n")
    cli.run(spark, _args("sensor-status-split", tmp_path / "in", tmp_path / "ck", tmp_path / "out", "--text"))
    printed = sorted(r.value for r in spark.read.text(str(tmp_path / "out" / "status_text")).collect())
    assert printed == ["stream->> (attic,60.0,healthy)", "stream->> (oven,61.0,warming)"]


def test_topic_jobs_subscribe_and_upsert(spark, tmp_path, monkeypatch):
    # Made-up messages stand in for a broker.
    made = [(None, b"oven,61,5", "sensor", 0, 1, datetime(2026, 3, 2), 0), (None, b"oven,62,6", "sensor", 0, 2, datetime(2026, 3, 2), 0)]
    spark.createDataFrame(made, tables.SENSOR_MESSAGES_SCHEMA).write.parquet(str(tmp_path / "topic"))
    asked = []

    def subscribe(session, *options):
        asked.append(options)
        return session.readStream.schema(tables.SENSOR_MESSAGES_SCHEMA).parquet(str(tmp_path / "topic"))

    monkeypatch.setattr(kafka, "subscribe", subscribe)
    (tmp_path / "store").mkdir()
    # Python workers take the variable from the client that is shipped to them.
    folder = str(tmp_path / "store")
    monkeypatch.setattr(cli.importlib, "import_module", lambda name: type("Clients", (), {"connect": staticmethod(lambda: _store_at(folder))}))
    cli.run(spark, _args("topic-hash-upsert", "broker:9092", tmp_path / "ck", tmp_path / "out", "--client", "clients:connect"))
    assert asked == [("broker:9092", "sensor", "latest")]
    assert _sent(tmp_path / "store") == [("sensor", "oven", "62.0")]


def _store_at(folder):
    os.environ["FILE_STORE"] = folder
    return FileStore()
