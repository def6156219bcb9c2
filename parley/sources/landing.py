"""The landing area: registry of landed log files and their raw lines.

A landing area is described by two tables:

* ``log_files`` -- file_id, path, compression ('gzip' or 'txt'), landed_at and
  load_id (null while no load has taken the file in);
* ``log_lines`` -- file_id, line_no (1-based position in the file) and value.

Arrival order, which decides which of two lines with the same event id wins, is
the order of (landed_at, file_id, line_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley import schemas
from parley.operators.joins import bounded

ARRIVAL_COLUMNS = ("landed_at", "file_id", "line_no")


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table read with its fixed schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def landed_lines(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Every raw line with its file's path, compression and landed_at.

    The registry has one row per file, so it is broadcast when its size allows;
    the lines themselves are never shuffled here.
    """
    files = log_files.select("file_id", "path", "compression", "landed_at")
    files = bounded(files, derived=False)  # a registry scan or a checkpoint: counting is cheap
    return log_lines.join(files, "file_id", "left")


def waiting_lines(waiting: DataFrame, log_lines: DataFrame) -> DataFrame:
    """The lines of the ``waiting`` files, like ``landed_lines``; other lines are left out."""
    files = bounded(waiting.select(F.col("file_id").alias("_file"), "path", "compression", "landed_at"), derived=False)
    return log_lines.join(files, F.col("file_id").eqNullSafe(F.col("_file"))).drop("_file")


def scan_log(log_files: DataFrame, log_lines: DataFrame, compression: str) -> DataFrame:
    """Lines of the files with the given compression, with their arrival rank.

    Output: file_id, line_no, path, value exactly as stored, and arrival, the
    rank 1, 2, 3, ... of the line over the output in arrival order.  The rank
    is the number of lines in earlier files plus the line's position (line_no
    counts a file's lines from 1), so only a per-file line count, one row per
    file, is ordered; the lines themselves are neither sorted nor shuffled.
    """
    files = log_files.filter(F.col("compression") == compression).select(
        "file_id", "path", "landed_at")
    lines = log_lines.join(bounded(files.select("file_id"), derived=False), "file_id", "left_semi")
    sizes = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    offsets = (
        sizes.join(files, "file_id")
        .withColumn("offset", F.coalesce(F.sum("lines").over(
            Window.orderBy("landed_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select("file_id", "path", "offset")
    )
    return (
        lines.join(bounded(offsets), "file_id")
        .select("file_id", "line_no", "path", "value",
                (F.col("offset") + F.col("line_no")).cast("bigint").alias("arrival"))
    )
