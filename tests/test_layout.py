"""Sinks and layout: a report folder is replaced on rewrite; clustering orders files by site."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from parley import jobs
from parley.plans import incremental
from parley.plans.maintenance import cluster_by_site


def _lines(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as part:
                lines += part.read().splitlines()
    return lines


def test_report_rewrite_replaces_folder(spark, data_dir, scratch):
    out = os.path.join(scratch, "report")
    big = jobs.site_summary(spark, os.path.join(data_dir, "sf0.01"))
    small = big.filter(F.col("site_id") < 10_000_100)
    incremental.write_report(big, out)
    incremental.write_report(small, out)
    assert _lines(out) == [r.value for r in incremental.metrics.site_report(small).collect()]


def test_clustered_files_hold_ordered_site_ranges(spark, data_dir, scratch):
    path = os.path.join(data_dir, "sf0.01")
    # Keep the range partitions apart (adaptive execution would merge this small
    # output into one file) so that ordering across files is exercised.
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        paths = cluster_by_site(jobs.table(spark, path, "messages"), jobs.table(spark, path, "statuses"), scratch)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = []
    for name in sorted(os.listdir(paths["messages"])):
        if name.startswith("part-"):
            table = pq.read_table(os.path.join(paths["messages"], name), columns=["site_id", "timestamp"])
            keys = list(zip(table.column("site_id").to_pylist(), table.column("timestamp").to_pylist()))
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
    assert len(ranges) > 1
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    rewritten = spark.read.parquet(paths["messages"])
    assert sorted(rewritten.collect()) == sorted(jobs.table(spark, path, "messages").collect())
