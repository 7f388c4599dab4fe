"""Folders of text files as tables or streams of lines, with file and line number.

Spark's text source returns lines without their position. The position is
rebuilt from the file split each line was read from:

* within one split, lines are read in order by one task, so their
  ``monotonically_increasing_id`` values are consecutive;
* a summary with one row per split (its first id and line count) gives, by a
  window over the splits of each file, the number of lines in earlier splits.

``line_no`` = lines in earlier splits + position within the split + 1. No file
is ever read whole by one task: a large file is split like any other input.
The summary has one row per split, so it is bounded by the input's size over
``spark.sql.files.maxPartitionBytes`` plus the number of files. Spark chooses how
to join it once its size is known.

Spark's reader drops a byte-order mark at the start of a file. Such a file is longer than its
lines and line feeds, which the same summary shows, and its first line gets the mark back.
Compressed files have no such lengths to compare, and lose it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


BYTE_ORDER_MARK = "\ufeff"
COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def _root_pattern(spark: SparkSession, folder: str) -> str:
    """Regex matching the folder prefix of ``_metadata.file_path`` values."""
    jvm = spark.sparkContext._jvm
    raw = jvm.org.apache.hadoop.fs.Path(folder).toUri().getRawPath().rstrip("/")
    return "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?\\Q" + raw + "/\\E"


def relative_path(spark: SparkSession, folder: str, file_path: str = "_path") -> F.Column:
    """Path of a file relative to ``folder``, decoded from the URI form Spark reports."""
    encoded = F.regexp_replace(F.col(file_path), _root_pattern(spark, folder), "")
    return F.url_decode(F.regexp_replace(encoded, "\\+", "%2B"))


def _raw_lines(reader_df: DataFrame) -> DataFrame:
    return reader_df.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_size").alias("_size"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )


def number_lines(raw: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """``(file, line_no, value)`` from raw lines carrying path, file size, split start and row id."""
    splits = raw.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"),
        F.sum(F.octet_length("value") + F.lit(1)).alias("_bytes"), F.max("_size").alias("_size"),
    )
    # The last line may lack its line feed, so a mark of three bytes leaves two or three over.
    left_over = F.col("_size") - F.sum("_bytes").over(Window.partitionBy("_path"))
    marked = (F.col("_block") == 0) & (left_over >= 2) & ~F.col("_path").rlike(COMPRESSED)
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), marked.alias("_marked")
    )
    line = F.when(F.endswith("value", F.lit("\r")), F.left("value", F.length("value") - 1)).otherwise(F.col("value"))
    first = F.col("_marked") & (F.col("_row") == F.col("_first"))
    value = F.when(first, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(line)
    line_no = (F.col("_before") + F.col("_row") - F.col("_first") + F.lit(1)).cast("int")
    return raw.join(splits, ["_path", "_block"]).select(
        relative_path(spark, folder).alias("file"), line_no.alias("line_no"), value.alias("value")
    )


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder`` as ``(file, line_no, value)``."""
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    return number_lines(_raw_lines(reader), spark, folder)


def stream_text_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files landing in ``folder`` as a stream, with path, split and value.

    Positions are assigned per micro-batch by ``number_lines`` (a batch always
    holds whole files), for example inside ``foreachBatch``.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(folder)
    return lines.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        "value",
    )


def number_batch_lines(batch: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Line numbers for one micro-batch of ``stream_text_folder``."""
    raw = batch.select("_path", "_block", "_size", F.monotonically_increasing_id().alias("_row"), "value")
    return number_lines(raw, spark, folder)


LANDED_SCHEMA = "file STRING, landed TIMESTAMP, place BIGINT"


def landed_files(batch: DataFrame, spark: SparkSession, folder: str, earlier: int = 0) -> DataFrame:
    """``(file, landed, place)`` of one micro-batch's files: when they landed, and their place in that order after ``earlier`` files.

    Files that landed at the same time are ordered by path. The window runs over one row
    for each file of the batch.
    """
    files = batch.select(relative_path(spark, folder).alias("file"), F.col("_mtime").alias("landed")).distinct()
    place = F.row_number().over(Window.orderBy("landed", "file")).cast("bigint")
    return files.withColumn("place", place + F.lit(earlier))


def order_batch_lines(batch: DataFrame, spark: SparkSession, folder: str, files: DataFrame | None = None) -> DataFrame:
    """``(line_id, file, line_no, value)`` for one micro-batch, in landing order.

    ``line_id`` is the file's place times 2**31 plus the line number. Places are taken from ``files``,
    by default those within the batch.
    """
    files = landed_files(batch, spark, folder) if files is None else files
    line_id = F.col("place") * F.lit(1 << 31) + F.col("line_no").cast("bigint")
    lines = number_batch_lines(batch, spark, folder)
    return lines.join(files, "file").select(line_id.alias("line_id"), "file", "line_no", "value")
