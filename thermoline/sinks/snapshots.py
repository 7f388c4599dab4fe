"""A keyed table in shared storage that every micro-batch changes, and that a batch reads for its own keys only.

Each batch writes the rows it changes as a run of its own. Whenever ``merge_every`` runs of one
level are complete they are merged into one run of the next level, so that a read meets few
runs, and merging costs in proportion to the changes and not to the table.

Rows lie in slots by a hash of their key, or by another number the caller names. A run has as
many slots as its rows call for. A batch that names its keys reads the slots these fall into: what it
reads depends on its own keys, not on how many others the table holds.

Batches are numbered from 0. A replayed batch sees what earlier ones left and writes its own run
anew. Runs are not removed here, since a replay may need them: that is for a retention job which
knows the stream's last committed batch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from thermoline.operators.last_value import merge_into_table

#: Slots of the largest runs; smaller runs have a power of two below it.
MOST_SLOTS = 4096
PLACE = [StructField("level", IntegerType()), StructField("v", LongType()), StructField("slots", IntegerType()), StructField("slot", IntegerType())]


class SnapshotTable:
    """See the module's description.

    ``initial`` is what the table holds before batch 0, or the schema of a table that starts
    empty. ``slot_by`` replaces the hash of the key where keys that are used together share a
    number, such as the day of a history.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: Sequence[str], initial: DataFrame | StructType | str, merge_every: int = 16,
        slot_by: Column | None = None, slot_rows: int = 100_000,
    ):
        self.spark = spark
        self.root = root
        self.key = list(key)
        self.initial = initial if isinstance(initial, DataFrame) else None
        self.schema = StructType.fromDDL(initial) if isinstance(initial, str) else getattr(initial, "schema", initial)
        self.merge_every = merge_every
        self.slot_number = F.pmod(F.xxhash64(*self.key) if slot_by is None else slot_by, F.lit(MOST_SLOTS)).cast("int")
        self.slot_rows = slot_rows

    def _folder(self, level: int, version: int) -> str:
        return os.path.join(self.root, f"level={level}", f"v={version}")

    def _path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(*parts))

    def _exists(self, *parts: str) -> bool:
        path = self._path(*parts)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def _complete(self, level: int, version: int) -> bool:
        return self._exists(self._folder(level, version), "_SUCCESS")

    def _next_batch(self) -> int:
        """One more than the number of the last batch that changed the table."""
        path = self._path(self.root, "level=0")
        if not self._exists(self.root, "level=0"):
            return 0
        statuses = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        numbers = [int(m.group(1)) for s in statuses if (m := re.fullmatch(r"v=(\d+)", s.getPath().getName()))]
        return max((n + 1 for n in numbers if self._complete(0, n)), default=0)

    def _runs(self, first: int, stop: int, below: int | None = None) -> list[str]:
        """Folders of the largest complete runs that hold the changes of batches from ``first`` to before ``stop``."""
        folders = []
        while stop > first:
            level = 0
            while stop % self.merge_every ** (level + 1) == 0 and stop - self.merge_every ** (level + 1) >= first and level + 1 != below:
                level += 1
            while level and not self._complete(level, stop - 1):
                level -= 1
            if self._complete(level, stop - 1):  # a batch without changes has no run
                folders.append(self._folder(level, stop - 1))
            stop -= self.merge_every**level
        return folders

    def _changes(self, folders: list[str], keys: DataFrame | None = None) -> DataFrame:
        """The newest row of each key in some runs; with ``keys``, only of the slots these lie in."""
        rows = self.spark.read.schema(StructType([*self.schema.fields, *PLACE])).option("basePath", self.root).parquet(*folders)
        if keys is not None:
            numbers = [r[0] for r in keys.select(self.slot_number).distinct().collect()]  # at most MOST_SLOTS
            if len(numbers) < MOST_SLOTS:
                by_size = {n: sorted({number % n for number in numbers}) or [-1] for n in (1 << b for b in range(MOST_SLOTS.bit_length()))}
                rows = rows.filter(" OR ".join(f"slots = {n} AND slot IN ({', '.join(map(str, slots))})" for n, slots in by_size.items()))
        if len(folders) == 1:
            return rows.select(*self.schema.names)
        others = [c for c in self.schema.names if c not in self.key]
        newest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*others), "v").alias("newest"))
        return newest.select(*self.key, "newest.*").select(*self.schema.names)

    def latest(self) -> DataFrame:
        """The table after all batches."""
        return self.before(self._next_batch())

    def before(self, batch_id: int, keys: DataFrame | None = None) -> DataFrame:
        """The table as batch ``batch_id`` found it.

        With ``keys``, a frame that has the key's columns, the result has the rows of these keys and
        of some others that share their slots.
        """
        folders = self._runs(0, batch_id)
        if not folders:
            return self.spark.createDataFrame([], self.schema) if self.initial is None else self.initial
        changes = self._changes(folders, keys)
        return changes if self.initial is None else merge_into_table(self.initial, changes, *self.key)

    def _write(self, rows: DataFrame, level: int, version: int) -> None:
        rows = rows.select(*self.schema.names).persist()
        try:
            slots = min(MOST_SLOTS, 1 << max(0, -(-rows.count() // self.slot_rows) - 1).bit_length())
            placed = rows.withColumns({"slots": F.lit(slots), "slot": self.slot_number % slots})
            placed.hint("rebalance", "slot").write.mode("overwrite").partitionBy("slots", "slot").parquet(self._folder(level, version))
        finally:
            rows.unpersist()

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Add or replace the rows of ``updates``, which has each key once."""
        self._write(updates, 0, batch_id)
        level = 1
        while (batch_id + 1) % self.merge_every**level == 0:
            folders = self._runs(batch_id + 1 - self.merge_every**level, batch_id + 1, below=level)
            self._write(self._changes(folders), level, batch_id)
            level += 1

    def upsert_max(self, updates: DataFrame, batch_id: int, order: str) -> None:
        """Merge keeping, per key, the row with the greater ``order`` value."""
        held = self.before(batch_id, updates).join(updates.select(*self.key), self.key, "left_semi")
        both = held.unionByName(updates.select(*held.columns))
        others = [c for c in held.columns if c not in self.key]
        self.upsert(both.groupBy(*self.key).agg(*[F.max_by(c, order).alias(c) for c in others]), batch_id)
