"""Intermediate tables leave nothing on disk but themselves."""

import glob
import os
import tempfile
import time

from parley.operators.joins import bounded, materialize_table


def _shuffled(spark):
    root = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())
    return set(glob.glob(f"{root}/**/blockmgr-*/*/shuffle_*", recursive=True))


def test_shuffle_files_go_with_the_write(spark):
    before = _shuffled(spark)
    rows = spark.range(10_000).selectExpr("id % 100 k").repartition(7, "k").groupBy("k").count()
    made = materialize_table(rows, "counted")
    until = time.time() + 10
    while _shuffled(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not _shuffled(spark) - before
    assert made.count() == 100 and spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_a_known_size_is_not_counted(spark):
    spark.sparkContext.setJobGroup("known-size", "bounded")
    bounded(spark.range(10).distinct(), at_most=10)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("known-size")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
