"""Upserting each micro-batch's last value per key into a keyed store.

Every writer here receives updates already reduced to one row per key, so
parallel writers never touch one key twice in a batch, and replaying a batch
writes the same values again: the store ends in the same state.

* ``SnapshotTable`` in ``snapshots``: a keyed Parquet table in shared storage.
* ``JdbcUpsert``: writes the updates to a staging table of their own with Spark's JDBC
  writer (from the executors, in parallel), then runs one set-based merge
  statement from the driver.
* ``HashUpsert``: sets hash fields of a key-value store, one pipelined client
  per partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, Row

from thermoline.session import ship_library


#: Column definitions of the key by SQL dialect. Ids must compare exactly: upper and lower case, accents and
#: trailing spaces all tell them apart, which common collations ignore.
EXACT_KEY = {
    "mysql": "VARCHAR(255) CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin",
    "postgresql": 'VARCHAR(255) COLLATE "C"',
    "ansi": "VARCHAR(255)",
}
DOUBLE = {"mysql": "DOUBLE", "postgresql": "DOUBLE PRECISION", "ansi": "DOUBLE PRECISION"}


def _known(dialect: str) -> None:
    if dialect not in EXACT_KEY:
        raise ValueError(f"unknown dialect {dialect!r}")


def table_statement(table: str, key: str, columns: list[str], dialect: str = "ansi") -> str:
    """The statement that creates ``table`` with an exactly compared key and otherwise numbers.

    ``ansi`` names no collation; there, the database's default must compare exactly.
    """
    _known(dialect)
    kinds = [f"{c} {EXACT_KEY[dialect]} NOT NULL PRIMARY KEY" if c == key else f"{c} {DOUBLE[dialect]}" for c in columns]
    return f"CREATE TABLE {table} ({', '.join(kinds)})"


def merge_statement(table: str, staging: str, key: str, columns: list[str], dialect: str = "ansi") -> str:
    """The statement that merges ``staging`` into ``table`` by ``key``.

    ``mysql`` uses ``INSERT ... ON DUPLICATE KEY UPDATE``, which needs a unique key on ``key``; the
    others use ``MERGE``.
    """
    _known(dialect)
    others = [c for c in columns if c != key]
    cols = ", ".join(columns)
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in others)
        return f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"
    sets = ", ".join(f"{c} = s.{c}" for c in others)
    values = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{key} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})"
    )


class JdbcUpsert:
    """Merge reduced updates into a SQL table over JDBC.

    Executors write each batch to a staging table of its own, which is merged with one statement
    and dropped. Its name is new for each batch and run, so jobs that share a table never
    mix their rows. ``create_table`` makes the target table.

    Connection details are arguments; the JDBC driver must be on the classpath. ``run_statements``
    replaces how statements reach the database.
    """

    def __init__(
        self, url: str, table: str = "temp", key: str = "sensor", user: str | None = None, password: str | None = None,
        driver: str | None = None, dialect: str = "mysql", run_statements: Callable[[DataFrame, list[str]], None] | None = None,
    ):
        _known(dialect)
        self.url = url
        self.table = table
        self.key = key
        self.dialect = dialect
        self.run_statements = run_statements or self._run_statements
        self.properties = {k: v for k, v in {"user": user, "password": password, "driver": driver}.items() if v}

    def staging_table(self, batch_id: int) -> str:
        """A new name for the staging table of a batch."""
        return f"{self.table}_staging_{batch_id}_{uuid.uuid4().hex[:12]}"

    def create_table(self, rows: DataFrame) -> None:
        """Create the target table for rows like ``rows``."""
        self.run_statements(rows, [table_statement(self.table, self.key, rows.columns, self.dialect)])

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        staging = self.staging_table(batch_id)
        self.run_statements(updates, [table_statement(staging, self.key, updates.columns, self.dialect)])
        try:
            updates.write.jdbc(self.url, staging, mode="append", properties=self.properties)
            self.run_statements(updates, [merge_statement(self.table, staging, self.key, updates.columns, self.dialect)])
        finally:
            self.run_statements(updates, [f"DROP TABLE {staging}"])

    def _run_statements(self, rows: DataFrame, statements: list[str]) -> None:
        """Run statements in one transaction from the driver."""
        jvm = rows.sparkSession.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            for statement in statements:
                conn.createStatement().executeUpdate(statement)
            conn.commit()
        finally:
            conn.close()


class HashUpsert:
    """Set hash fields ``(key, field) = value`` in a key-value store.

    ``client_factory`` builds a client on the executor (for example a Redis
    client from the caller's connection settings); the client needs
    ``pipeline()`` returning an object with ``hset(name, field, value)`` and
    ``execute()``, and optionally ``close()``.
    """

    def __init__(self, client_factory: Callable[[], Any], batch_size: int = 1000):
        self.client_factory = client_factory
        self.batch_size = batch_size

    def _write_partition(self, rows: Iterable[Row]) -> None:
        client = self.client_factory()
        try:
            pipe = client.pipeline()
            pending = 0
            for row in rows:
                pipe.hset(row["key"], row["field"], row["value"])
                pending += 1
                if pending >= self.batch_size:
                    pipe.execute()
                    pending = 0
            if pending:
                pipe.execute()
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    def upsert(self, entries: DataFrame, batch_id: int) -> None:
        ship_library(entries.sparkSession)
        entries.select("key", "field", "value").foreachPartition(self._write_partition)
