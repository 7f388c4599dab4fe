"""Session settings and the shared work folder.

Jobs that materialise intermediate output (streaming sinks, checkpoints, table
snapshots) write below the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage on a cluster. Only a local session without that
setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 256 << 20) -> int:
    """A shuffle partition count giving about ``partition_bytes`` per partition.

    AQE merges partitions that turn out small, but it does not split large ones
    (other than skewed ones), so the count is sized for the largest shuffle: at
    100 TB of input and 256 MB per partition that is about 400,000.
    """
    return max(1, -(-input_bytes // partition_bytes))


def build_session(
    app_name: str = "thermoline", master: str | None = None, shuffle_partitions: int | None = None, **conf: str
) -> SparkSession:
    """A session with the settings these jobs assume (UTC, ANSI, AQE, RocksDB state).

    ``shuffle_partitions`` sets ``spark.sql.shuffle.partitions``; see
    ``shuffle_partitions_for`` to derive it from the input size.
    """
    builder = SparkSession.builder.appName(app_name)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Private folders of local sessions that run without spark.checkpoint.dir.
_LOCAL_ROOTS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``. A local session without it gets a new
    private folder, reused by later calls in the same application; a cluster
    session without it is an error, because executor-local folders do not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running streaming jobs")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="thermoline-")
    return _LOCAL_ROOTS[app]


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the work root for one run of a job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


# Applications that already received this package as a Python file.
_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession | None = None) -> None:
    """Make this package importable in the session's Python workers.

    Operators that run Python on executors (pandas UDFs, ``mapInPandas``,
    per-record streaming state, partition writers) refer to functions of this
    package by module name. The package is zipped once per application and
    added with ``addPyFile``, which Spark copies to every executor; a package
    installed on the executors is used the same way.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="thermoline-py-"), "thermoline"),
        "zip",
        root_dir=os.path.dirname(package_dir),
        base_dir=os.path.basename(package_dir),
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
