"""Running streams to completion and writing several outputs per micro-batch.

``run_until_done`` starts a query with the ``availableNow`` trigger: it reads
everything present at start, in as many micro-batches as the source's limits
allow, and stops. A later run with the same checkpoint reads only what arrived
since.

``BatchOutputs`` is a ``foreachBatch`` function that writes several outputs of
one micro-batch from a single read of it. Each output of batch ``n`` goes to
its own folder ``<root>/<name>/batch=<n>`` with overwrite, so a batch that is
replayed after a failure rewrites the same folder and nothing is duplicated.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

Transform = Callable[[DataFrame, int], DataFrame] | None


def run_until_done(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a configured writer with the ``availableNow`` trigger and wait for it."""
    run_all_until_done([(writer, checkpoint)])


def run_all_until_done(writers: list[tuple[DataStreamWriter, str]]) -> None:
    """Start several writers with the ``availableNow`` trigger, then wait for all.

    Queries that read the same source each keep their own checkpoint and run
    side by side. When one fails, the others are stopped.
    """
    queries = []
    try:
        for writer, checkpoint in writers:
            queries.append(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        while any(query.isActive for query in queries):
            for query in queries:
                query.awaitTermination(1)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def stream_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[int]:
    """Shuffle partitions for the streaming queries started inside the block.

    A stateful query keeps the partition count it first started with (it is
    stored in the checkpoint), and AQE does not resize streaming state, so the
    count is chosen up front: by default the cluster's parallelism, one state
    partition per core. The session's setting is restored afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    chosen = partitions or spark.sparkContext.defaultParallelism
    spark.conf.set(key, str(chosen))
    try:
        yield chosen
    finally:
        spark.conf.set(key, previous)


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether a job has completely written ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "_SUCCESS"))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


class BatchOutputs:
    """``foreachBatch`` writer of named outputs derived from one micro-batch.

    ``outputs`` maps a name to ``(transform, format)``; ``transform`` turns the
    micro-batch into that output. The micro-batch is persisted while the
    outputs are written, so the source is read once per batch; one that the caller
    has persisted stays so, for the caller's further steps. An output with
    no transform names a folder that a caller's own batch function writes in
    the same layout, so that ``read`` finds it.
    """

    def __init__(self, root: str, outputs: dict[str, tuple[Transform, str]]):
        self.root = root
        self.outputs = outputs

    def folder(self, name: str) -> str:
        return os.path.join(self.root, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        held = batch.storageLevel.useMemory or batch.storageLevel.useDisk
        if not held:
            batch.persist()
        try:
            for name, (transform, fmt) in self.outputs.items():
                if transform is None:
                    continue
                out = transform(batch, batch_id)
                out.write.mode("overwrite").format(fmt).save(os.path.join(self.folder(name), f"batch={batch_id}"))
        finally:
            if not held:
                batch.unpersist()

    def read(self, spark: SparkSession, name: str, schema: str | None = None) -> DataFrame:
        """All batches of one output, as a table (the ``batch`` column included).

        Outputs written under the same root by a companion query (for example a
        quarantine) are read as Parquet.
        """
        fmt = self.outputs[name][1] if name in self.outputs else "parquet"
        reader = spark.read.format(fmt)
        if schema:
            reader = reader.schema(schema + ", batch BIGINT")
        return reader.load(self.folder(name))
