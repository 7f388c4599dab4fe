"""Streaming jobs: sensor routing, field splitting, running aggregates, word
counts, event time, topic echo and forwarding, and the store upserts.

Each job takes an input stream, an output folder and a checkpoint folder, runs
until everything present is processed (``availableNow``), and returns a
handle to read its outputs. Restarting a job with the same checkpoint resumes
after the last committed micro-batch: nothing is lost or written twice.

Line streams carry ``line_id`` (arrival order) and ``value``; topic streams
have the Kafka source row schema.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from thermoline.operators import event_time as et
from thermoline.operators import fold as folds
from thermoline.operators import history, labelled, last_value, readings, routing, running, udf, words
from thermoline.operators.fold import Fold
from thermoline.sinks.outputs import Publisher, text_lines
from thermoline.sinks.snapshots import SnapshotTable
from thermoline.sources import kafka, offsets
from thermoline.sources.text import LANDED_SCHEMA, landed_files, number_batch_lines, order_batch_lines, stream_text_folder
from thermoline.streaming import running_state
from thermoline.streaming.runner import BatchOutputs, is_written, run_until_done

LINES_SCHEMA = "line_id BIGINT, file STRING, line_no INT, value STRING"
LAST_SCHEMA = "id STRING, line_id BIGINT, temperature DOUBLE, ts_ms BIGINT"
READINGS_SCHEMA_COLS = ["line_id", "id", "temperature", "ts_ms"]


def _classified(batch: DataFrame) -> DataFrame:
    return readings.classify_lines(batch)


def _valid(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select("line_id", "id", "temperature", "ts_ms")


def _rejected(classified: DataFrame) -> DataFrame:
    cols = [c for c in ("line_id", "file", "line_no", "value") if c in classified.columns]
    return classified.filter(F.col("reason").isNotNull()).select(*cols, "reason")


def _run_outputs(stream: DataFrame, outputs: BatchOutputs, checkpoint: str, mode: str = "append") -> BatchOutputs:
    run_until_done(stream.writeStream.outputMode(mode).foreachBatch(outputs), checkpoint)
    return outputs


def sensor_status_split(lines: DataFrame, out_root: str, checkpoint: str) -> BatchOutputs:
    """Route each sensor line: status records and the mixed alert/reading records,
    their labelled text (``stream->``, ``stream2->``) and the quarantine, all from
    one read and one parse of each micro-batch."""
    outputs = BatchOutputs(
        out_root,
        {
            "status": (lambda b, _: routing.comap_status(_valid(b)), "parquet"),
            "mixed": (lambda b, _: routing.comap_mixed(_valid(b)), "parquet"),
            "status_text": (lambda b, _: text_lines(labelled.status_lines(routing.comap_status(_valid(b)))), "text"),
            "mixed_text": (lambda b, _: text_lines(labelled.mixed_lines(routing.comap_mixed(_valid(b)))), "text"),
            "quarantine": (lambda b, _: _rejected(b), "parquet"),
        },
    )
    return _run_outputs(_classified(lines), outputs, checkpoint)


def sensor_field_flatmap(lines: DataFrame, out_root: str, checkpoint: str, fn: Any = udf.FieldSplitter) -> BatchOutputs:
    """Every raw field of every line through a flat-map function with per-task
    hooks, as rows and as ``print=>`` labelled text."""
    fields = udf.flat_map_records(lines.select("line_id", "value"), fn, udf.FIELD_SCHEMA).records
    outputs = BatchOutputs(
        out_root,
        {
            "fields": (lambda b, _: b, "parquet"),
            "fields_text": (lambda b, _: text_lines(b, "field", "print=>"), "text"),
        },
    )
    return _run_outputs(fields, outputs, checkpoint)


def _run_with_totals(
    stream: DataFrame, outputs: BatchOutputs, checkpoint: str, totals_schema: str, key: str,
    rows_of: Callable[[DataFrame], DataFrame],
    run: Callable[[DataFrame, DataFrame], DataFrame],
    add: Callable[[DataFrame, DataFrame], DataFrame],
) -> BatchOutputs:
    """Run a running aggregate over micro-batches, carrying one row of totals per key.

    Totals of earlier batches lie in a snapshot table below the outputs, one version per
    batch. ``run`` computes a batch's rows from them with the operators that tables use, so
    a hot key is split by ranges of the sequence, and ``add`` gives the next totals. A
    replayed batch reads the same earlier version and rewrites the same outputs. A
    ``quarantine`` output is written from the same read of the batch.
    """
    spark = stream.sparkSession
    totals = SnapshotTable(spark, os.path.join(outputs.root, "_totals"), [key], totals_schema)
    quarantine = BatchOutputs(outputs.root, {"quarantine": (lambda b, _: _rejected(b), "parquet")})

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows = rows_of(batch)
            carried = totals.before(batch_id, rows.select(key))
            outputs(run(rows, carried), batch_id)
            if "reason" in batch.columns:
                quarantine(batch, batch_id)
            totals.upsert(add(rows, carried), batch_id)
        finally:
            batch.unpersist()

    run_until_done(stream.writeStream.foreachBatch(write), checkpoint)
    return outputs


def running_sum_job(lines: DataFrame, out_root: str, checkpoint: str) -> BatchOutputs:
    """Running temperature sum per sensor, one output per reading, with quarantine."""
    return _run_with_totals(
        _classified(lines), BatchOutputs(out_root, {"running": (lambda b, _: b, "parquet")}), checkpoint,
        "id STRING, total DOUBLE, ts_ms BIGINT", "id", _valid,
        lambda rows, carried: running.running_sum(rows, carried=carried), running.sum_totals,
    )


def running_reduce_job(lines: DataFrame, out_root: str, checkpoint: str) -> BatchOutputs:
    """Running fold per sensor, one output per reading, with quarantine."""
    return _run_with_totals(
        _classified(lines), BatchOutputs(out_root, {"running": (lambda b, _: b, "parquet")}), checkpoint,
        "id STRING, rows BIGINT, first DOUBLE", "id", _valid,
        lambda rows, carried: running.running_reduce(rows, carried=carried), running.reduce_totals,
    )


def running_fold_job(lines: DataFrame, fold: Fold, out_root: str, checkpoint: str) -> BatchOutputs:
    """A caller's own fold per sensor, one output per reading, with quarantine.

    The state of each sensor is carried from batch to batch, so batch boundaries and restarts change nothing.
    """
    spark = lines.sparkSession
    outputs = BatchOutputs(out_root, {"running": (lambda b, _: folds.results(b), "parquet")})
    quarantine = BatchOutputs(out_root, {"quarantine": (lambda b, _: _rejected(b), "parquet")})
    kept = StructType([StructField("id", StringType()), StructField("state", StructType.fromDDL(fold.schema))])
    states = SnapshotTable(spark, os.path.join(out_root, "_states"), ["id"], kept)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        valid = _valid(batch)
        folded = folds.fold_states(valid, fold, states.before(batch_id, valid.select("id"))).persist()
        try:
            outputs(folded, batch_id)
            quarantine(batch, batch_id)
            states.upsert(folds.last_states(folded), batch_id)
        finally:
            folded.unpersist()
            batch.unpersist()

    run_until_done(_classified(lines).writeStream.foreachBatch(write), checkpoint)
    return outputs


def _word_count_outputs(out_root: str) -> BatchOutputs:
    return BatchOutputs(
        out_root,
        {
            "counts": (lambda b, _: b, "parquet"),
            "counts_text": (lambda b, _: text_lines(words.word_with_count_text(b)), "text"),
        },
    )


def running_word_count_job(lines: DataFrame, out_root: str, checkpoint: str) -> BatchOutputs:
    """Each word's running total at every occurrence, as rows and as
    ``WordWithCount(word,count)`` text."""
    return _run_with_totals(
        lines.select("line_id", "value"), _word_count_outputs(out_root), checkpoint,
        "word STRING, count BIGINT", "word", words.explode_words,
        lambda rows, carried: running.running_word_count(rows, carried=carried), running.count_totals,
    )


def word_totals_job(lines: DataFrame, out_root: str, checkpoint: str) -> BatchOutputs:
    """Current word totals in update mode: each batch writes the totals it changed."""
    totals = running_state.word_totals_stream(words.explode_words(lines.select("value"), keep=()))
    outputs = BatchOutputs(out_root, {"totals": (lambda b, _: b, "parquet")})
    return _run_outputs(totals, outputs, checkpoint, mode="update")


def text_folder_word_count_job(
    spark: SparkSession, folder: str, out_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> BatchOutputs:
    """Running word totals over text files landing in ``folder``, one row per token.

    Text lines carry no sequence number, and streams reject row ids, so each
    micro-batch is ordered inside ``foreachBatch``: files by landing time,
    lines by number. Outputs ``counts`` ``(file, line_no, pos, word, count)`` and
    ``counts_text`` (``WordWithCount(word,count)``).
    """

    def tokens(batch: DataFrame) -> DataFrame:
        return words.explode_words(order_batch_lines(batch, spark, folder), keep=("line_id", "file", "line_no"))

    def run(rows: DataFrame, carried: DataFrame) -> DataFrame:
        counted = running.running_count(rows, ["word"], ["line_id", "pos"], carried=carried)
        return counted.select("file", "line_no", "pos", "word", "count")

    return _run_with_totals(
        stream_text_folder(spark, folder, max_files_per_trigger), _word_count_outputs(out_root), checkpoint,
        "word STRING, count BIGINT", "word", tokens, run, running.count_totals,
    )


def latest_word_totals(outputs: BatchOutputs, spark: SparkSession) -> DataFrame:
    """The latest total of each word over all batches of ``word_totals_job``."""
    totals = outputs.read(spark, "totals", "word STRING, count BIGINT")
    return totals.groupBy("word").agg(F.max_by("count", "batch").alias("count"))


def event_time_job(lines: DataFrame, out_root: str, checkpoint: str, unit: str = "ms") -> BatchOutputs:
    """Readings with event time and a one-second watermark; late readings are kept."""
    classified = _classified(lines.select("line_id", "file", "line_no", "value"))
    timed = et.with_watermark(et.with_event_time(classified, unit=unit))
    outputs = BatchOutputs(
        out_root,
        {
            "readings": (lambda b, _: b.filter(F.col("reason").isNull()).select(*READINGS_SCHEMA_COLS, "event_time"), "parquet"),
            "quarantine": (lambda b, _: _rejected(b), "parquet"),
        },
    )
    return _run_outputs(timed, outputs, checkpoint)


def text_stream_job(spark: SparkSession, stream: DataFrame, folder: str, out_root: str, checkpoint: str) -> BatchOutputs:
    """Lines of a text folder stream with file and line number, each line once."""
    outputs = BatchOutputs(out_root, {"lines": (lambda b, _: number_batch_lines(b, spark, folder), "parquet")})
    return _run_outputs(stream, outputs, checkpoint)


def land_text_folder(
    spark: SparkSession, folder: str, out_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Turn text files into a table of lines with ``line_id``, and return that table as a stream.

    Files get their place in landing order, over all batches and restarts, so ``line_id`` is
    arrival order: a file's place times 2**31 plus the line number. The places are kept in a
    ledger, ``files``, with one row for each landed file that has lines; earlier lines are never read again.
    """
    outputs = BatchOutputs(out_root, {"lines": (lambda b, _: b, "parquet"), "files": (None, "parquet")})

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            landed = 0
            if batch_id:
                landed = outputs.read(spark, "files", LANDED_SCHEMA).filter(F.col("batch") < batch_id).agg(F.max("place")).first()[0] or 0
            ledger = os.path.join(outputs.folder("files"), f"batch={batch_id}")
            landed_files(batch, spark, folder, landed).write.mode("overwrite").parquet(ledger)
            outputs(order_batch_lines(batch, spark, folder, spark.read.schema(LANDED_SCHEMA).parquet(ledger)), batch_id)
        finally:
            batch.unpersist()

    run_until_done(stream_text_folder(spark, folder, max_files_per_trigger).writeStream.foreachBatch(write), checkpoint)
    return spark.readStream.schema(LINES_SCHEMA).parquet(os.path.join(outputs.folder("lines"), "batch=*"))


LOADED_SCHEMA = "file STRING, line_no INT, id STRING, temperature DOUBLE, ts_ms BIGINT"
REJECTED_SCHEMA = "file STRING, line_no INT, value STRING, reason STRING"


def sensor_folder_load_job(
    spark: SparkSession, folder: str, out_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> BatchOutputs:
    """Load landed text files of sensor lines, each once: ``readings`` and ``quarantine``, with file and line number."""
    outputs = BatchOutputs(
        out_root,
        {
            "readings": (lambda b, _: b.filter("reason IS NULL").select("file", "line_no", "id", "temperature", "ts_ms"), "parquet"),
            "quarantine": (lambda b, _: _rejected(b), "parquet"),
        },
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        outputs(_classified(number_batch_lines(batch, spark, folder)), batch_id)

    run_until_done(stream_text_folder(spark, folder, max_files_per_trigger).writeStream.foreachBatch(write), checkpoint)
    return outputs


def folder_load_report(outputs: BatchOutputs, spark: SparkSession) -> DataFrame:
    """``(file, lines, readings, rejected)`` of the files that ``sensor_folder_load_job`` loaded."""
    loaded = outputs.read(spark, "readings", LOADED_SCHEMA).select("file", F.lit(True).alias("valid"))
    rejected = outputs.read(spark, "quarantine", REJECTED_SCHEMA).select("file", F.lit(False).alias("valid"))
    return loaded.unionByName(rejected).groupBy("file").agg(
        F.count("*").alias("lines"), F.count_if("valid").alias("readings"), F.count_if(~F.col("valid")).alias("rejected")
    )


def _run_unseen(decoded: DataFrame, out_root: str, checkpoint: str, write_fresh: Callable[[DataFrame, int], None]) -> None:
    """Write the outputs of each message once, also when an archive repeats it in a later micro-batch.

    Every batch notes which offsets have been read so far, as ranges, and the next one leaves
    out what lies in them. How far apart two copies arrive makes no difference.
    """
    spark, folder = decoded.sparkSession, os.path.join(out_root, "_offsets")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        earlier = spark.read.schema(offsets.RANGES_SCHEMA)
        ranges = earlier.parquet(os.path.join(folder, f"batch={batch_id - 1}")) if batch_id else spark.createDataFrame([], offsets.RANGES_SCHEMA)
        fresh = offsets.unread(batch, ranges).persist()
        try:
            write_fresh(fresh, batch_id)
            read = offsets.with_read(ranges, fresh)
            read.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))
        finally:
            fresh.unpersist()
            batch.unpersist()

    run_until_done(decoded.writeStream.foreachBatch(write), checkpoint)


def kafka_print_job(records: DataFrame, out_root: str, checkpoint: str) -> BatchOutputs:
    """Each message of the topic as text behind the label ``kafka -> ``."""

    def printed(messages: DataFrame) -> DataFrame:
        return messages.filter(F.col("value").isNotNull()).select(
            "partition", "offset", "value", labelled.labelled(F.col("value"), "kafka -> ").alias("line")
        )

    outputs = BatchOutputs(
        out_root,
        {"messages": (lambda b, _: b, "parquet"), "messages_text": (lambda b, _: text_lines(b), "text")},
    )
    _run_unseen(kafka.messages(records, dedupe=False), out_root, checkpoint, lambda fresh, n: outputs(printed(fresh), n))
    return outputs


def kafka_forward_job(
    records: DataFrame, out_root: str, checkpoint: str, publish: Publisher | None = None, topic: str = kafka.OUTPUT_TOPIC
) -> BatchOutputs:
    """Parse topic messages and forward ``Sensor(...)`` text to the output topic.

    Writes the forwarded records, ``print->`` labelled text and the rejected messages. ``publish``
    gets the records of each micro-batch. A message that the archive repeats is published
    once; a batch that is replayed after a failure is published again.
    """
    outputs = BatchOutputs(
        out_root,
        {
            "forward": (lambda b, _: b.filter("reason IS NULL").select("partition", "offset", F.col("sensor").alias("value")), "parquet"),
            "forward_text": (lambda b, _: text_lines(b.filter("reason IS NULL"), "sensor", "print->"), "text"),
            "rejected": (lambda b, _: b.filter("reason IS NOT NULL").select("partition", "offset", "value", "reason"), "parquet"),
        },
    )
    sensor = readings.sensor_text(F.col("id"), F.col("temperature"), F.col("ts_ms"))

    def write(fresh: DataFrame, batch_id: int) -> None:
        rendered = kafka.classify_messages(fresh).withColumn("sensor", F.when(F.col("reason").isNull(), sensor)).persist()
        try:
            outputs(rendered, batch_id)
            if publish:
                valid = rendered.filter("reason IS NULL").select("partition", "offset", F.col("sensor").alias("value"))
                publish(kafka.outgoing_records(valid, topic), batch_id)
        finally:
            rendered.unpersist()

    _run_unseen(kafka.messages(records, dedupe=False), out_root, os.path.join(checkpoint, "outputs"), write)
    return outputs


SENT_SCHEMA = "records BIGINT, first_line BIGINT, last_line BIGINT"


def reading_publish_job(
    lines: DataFrame, publish: Publisher, out_root: str, checkpoint: str, topic: str = kafka.OUTPUT_TOPIC
) -> BatchOutputs:
    """Publish the ``Sensor(...)`` text of each landed reading to a topic, without a key.

    ``sent`` notes for each micro-batch how many records went out and from which lines, once all
    of them did. A replayed batch that is noted there is not sent again; one that
    failed midway is, so a restart may resend records but loses none. Rejected lines go to ``quarantine``.
    """
    spark = lines.sparkSession
    outputs = BatchOutputs(out_root, {"sent": (lambda b, _: b, "parquet")})
    quarantine = BatchOutputs(out_root, {"quarantine": (lambda b, _: _rejected(b), "parquet")})

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        records = kafka.outgoing_records(readings.render_readings(_valid(batch)), topic).persist()
        try:
            quarantine(batch, batch_id)
            if not is_written(spark, os.path.join(outputs.folder("sent"), f"batch={batch_id}")):
                publish(records, batch_id)
                sent = records.agg(F.count("*").alias("records"), F.min("line_id").alias("first_line"), F.max("line_id").alias("last_line"))
                outputs(sent, batch_id)
        finally:
            records.unpersist()
            batch.unpersist()

    run_until_done(_classified(lines).writeStream.foreachBatch(write), checkpoint)
    return outputs


def topic_hourly_job(records: DataFrame, out_root: str, checkpoint: str) -> SnapshotTable:
    """Keep hourly temperatures per sensor from the topic; late readings correct hours already written.

    Returns the table of totals, below ``out_root``, which ``history.hourly_temperatures`` reads.
    Messages that are invalid or timed far from when they were sent go to ``rejected``.
    """
    spark = records.sparkSession
    day = F.unix_date(F.col("hour").cast("date"))
    totals = SnapshotTable(spark, os.path.join(out_root, "hourly"), ["id", "hour"], history.HOURLY_SCHEMA, slot_by=day)
    rejected = BatchOutputs(
        out_root, {"rejected": (lambda b, _: b.filter("reason IS NOT NULL").select("partition", "offset", "value", "reason"), "parquet")}
    )

    def write(fresh: DataFrame, batch_id: int) -> None:
        judged = history.with_plausible_times(kafka.classify_messages(fresh))
        bad_text = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
        judged = judged.select("partition", "offset", "id", "temperature", "event_ms", bad_text, "reason").persist()
        try:
            rejected(judged, batch_id)
            valid = judged.filter("reason IS NULL")
            carried = totals.before(batch_id, valid.select("id", history.reading_hour().alias("hour")))
            totals.upsert(history.hourly_totals(valid, carried), batch_id)
        finally:
            judged.unpersist()

    _run_unseen(kafka.messages(records, dedupe=False), out_root, checkpoint, write)
    return totals


def _line_upsert_batch(last: SnapshotTable, store: Any, entries, out_root: str | None):
    """foreachBatch body: for the sensors of the batch, the last reading of all batches into ``store``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            valid = _valid(batch)
            updates = last_value.last_value_per_key(valid)
            last.upsert_max(updates, batch_id, "line_id")
            store.upsert(entries(last.before(batch_id + 1, updates).join(updates.select("id"), "id", "left_semi")), batch_id)
            if out_root:
                printed = labelled.labelled_lines(readings.render_readings(valid), "print->")
                text_lines(printed).write.mode("overwrite").text(os.path.join(out_root, "print_text", f"batch={batch_id}"))
                _rejected(batch).write.mode("overwrite").parquet(os.path.join(out_root, "quarantine", f"batch={batch_id}"))
        finally:
            batch.unpersist()

    return write


def sensor_upsert_job(lines: DataFrame, store: Any, entries, checkpoint: str, out_root: str | None = None) -> None:
    """Stream sensor lines into a keyed store.

    Lines are parsed, event time (milliseconds) and a one-second watermark are
    declared on the stream, and each sensor's last reading (by arrival) is upserted;
    no stateful step follows the watermark, so late readings are written too. The last
    readings are kept beside the checkpoint, so files that land out of order change nothing. ``entries`` turns last readings into store rows.
    With ``out_root`` the ``print->`` text and the quarantine are written too.
    """
    classified = readings.classify_lines(lines.select("line_id", "value"))
    timed = et.with_watermark(et.with_event_time(classified))
    spark = lines.sparkSession
    last = SnapshotTable(spark, os.path.join(checkpoint, "last_readings"), ["id"], LAST_SCHEMA)
    write = _line_upsert_batch(last, store, entries, out_root)
    run_until_done(timed.writeStream.foreachBatch(write), os.path.join(checkpoint, "stream"))


CANDIDATES_SCHEMA = "id STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, temperature DOUBLE, ts_ms BIGINT"


def topic_candidates(spark: SparkSession, root: str) -> SnapshotTable:
    """The latest reading of each sensor in each topic partition; those of one sensor lie together."""
    return SnapshotTable(spark, root, ["id", "partition"], CANDIDATES_SCHEMA, slot_by=F.xxhash64("id"))


def _best_per_id(candidates: DataFrame) -> DataFrame:
    rank = F.struct(F.col("timestamp"), F.col("partition"))
    return candidates.groupBy("id").agg(
        *[F.max_by(c, rank).alias(c) for c in ("partition", "offset", "temperature", "ts_ms")]
    )


def topic_upsert_job(
    records: DataFrame, candidates: SnapshotTable, store: Any, entries, checkpoint: str,
    out_root: str | None = None,
) -> None:
    """Stream topic messages into a keyed store with the topic's order rule.

    The latest offset per (sensor, partition) is kept in ``candidates``; each
    batch upserts, for the sensors it touched, the candidate with the latest
    message timestamp (ties to the greater partition). The store's final state
    does not depend on batch boundaries or on the order of the archive, nor on
    repeated messages, whose offset is no greater than itself.
    """
    decoded = kafka.messages(records, dedupe=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = kafka.classify_messages(batch).persist()  # parsed once: a filter on the outcome would parse again
        try:
            parsed = classified.filter(F.col("reason").isNull())
            per_partition = parsed.groupBy("id", "partition").agg(
                F.max("offset").alias("offset"),
                *[F.max_by(c, "offset").alias(c) for c in ("timestamp", "temperature", "ts_ms")],
            )
            candidates.upsert_max(per_partition, batch_id, "offset")
            touched = per_partition.select("id").distinct()
            best = _best_per_id(candidates.before(batch_id + 1, touched).join(touched, "id", "left_semi"))
            store.upsert(entries(best), batch_id)
            if out_root:
                classified.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason") \
                    .write.mode("overwrite").parquet(os.path.join(out_root, "rejected", f"batch={batch_id}"))
        finally:
            classified.unpersist()

    run_until_done(decoded.writeStream.foreachBatch(write), checkpoint)


def sql_rows(last: DataFrame) -> DataFrame:
    return last_value.sql_table_rows(last)


def hash_rows(hash_name: str = "sensor"):
    def entries(last: DataFrame) -> DataFrame:
        return last_value.hash_entries(last, hash_name)

    return entries


__all__ = [
    "sensor_status_split", "sensor_field_flatmap", "running_sum_job", "running_reduce_job",
    "running_fold_job", "running_word_count_job", "word_totals_job", "latest_word_totals", "event_time_job",
    "text_stream_job", "kafka_print_job", "kafka_forward_job", "reading_publish_job", "sensor_upsert_job", "topic_upsert_job",
    "sql_rows", "hash_rows",
]
