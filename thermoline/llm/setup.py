"""What the operators need from a session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from thermoline.session import ship_library, work_root

ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare(spark: SparkSession) -> None:
    """Puts this package on the workers, checkpoints in the shared folder, and a bound on Arrow batches.

    Spark bounds batches by rows only, which says little about texts. Settings that the
    session has are left as they are.
    """
    ship_library(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))
    if spark.conf.get(ARROW_BYTES, None) is None:
        spark.conf.set(ARROW_BYTES, "4m")
