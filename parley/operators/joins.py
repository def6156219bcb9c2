"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.session import ensure_checkpoint_dir, work_dir

# Rows a side may have to be broadcast to every executor.  Sides here are narrow
# (a key and one or two values), so this bounds a broadcast to tens of MB.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
_CONF_KEY = "parley.broadcast.maxRows"
# Spark otherwise keeps a query's shuffle files until the driver happens to collect garbage.
_DELETE_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def max_broadcast_rows(spark: SparkSession) -> int:
    value = spark.conf.get(_CONF_KEY, None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_ROWS


def run_together(spark: SparkSession, steps: Sequence[Callable[[], object]]) -> list:
    """The results of steps that don't need each other, run at the same time, as each is too small to fill a cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small derived table by checkpointing it to the shared folder.

    The checkpoint is reliable (it survives the loss of executors), so the table
    is computed once even though it is counted and then joined.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_table(df: DataFrame, name: str, made: list[str] | None = None, row_group_bytes: int | None = None) -> DataFrame:
    """Write a large intermediate table as Parquet under the shared checkpoint folder and
    read it back: columnar and compressed, it survives executor loss and cuts the lineage.

    The shuffle files of the write are deleted when it ends, so those of several such
    tables never lie on disk together.  The new folder's path is appended to ``made`` so
    that the caller can remove it once nothing reads it any more (see ``remove_made``).
    A file is read by as many tasks as it has row groups, whose size ``row_group_bytes`` sets.
    """
    spark = df.sparkSession
    path, before = work_dir(spark, name), spark.conf.get(_DELETE_SHUFFLED)
    spark.conf.set(_DELETE_SHUFFLED, "true")
    try:
        (df.write.option("parquet.block.size", row_group_bytes) if row_group_bytes else df.write).parquet(path)
    finally:
        spark.conf.set(_DELETE_SHUFFLED, before)
    if made is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_made(spark, made: list[str]) -> None:
    """Delete the intermediate folders this run wrote with materialize_table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    while made:
        path = jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(conf).delete(path, True)


def stored_among(keys: DataFrame, stored: Sequence[DataFrame], *, derived: bool = True, at_most: int | None = None) -> DataFrame:
    """Those rows of the tables ``stored`` whose columns equal a row of ``keys``.

    Few keys are broadcast, and the stored rows are not moved.  For more, each stored
    table is joined on its own, so one that is bucketed by the keys stays where it is,
    and the keys are what is held in memory, a partition at a time.
    """
    keys = bounded(keys, derived=derived, beyond="shuffle_hash", at_most=at_most)
    found = [rows.select(*keys.columns).join(keys, keys.columns, "left_semi") for rows in stored]
    return reduce(DataFrame.union, found)


def bounded(df: DataFrame, max_rows: int | None = None, *, derived: bool = True, beyond: str | None = None,
            at_most: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged, or with the join hint ``beyond``.

    With ``derived`` the table is checkpointed first so that counting it does
    not compute it twice.  A caller who knows that it has ``at_most`` so many rows
    spares both where that is few enough.  Beyond the bound the caller's join stays a
    shuffle join, with adaptive execution splitting skewed partitions.
    """
    limit = max_broadcast_rows(df.sparkSession) if max_rows is None else max_rows
    if at_most is not None and at_most <= limit:
        return F.broadcast(df)
    if derived:
        df = materialize(df)
    if df.count() <= limit:
        return F.broadcast(df)
    return df.hint(beyond) if beyond else df
