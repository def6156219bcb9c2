"""The command line: load files into a store, report, and refuse in strict mode."""

import gzip
import os
from datetime import datetime

from parley import schemas
from parley.__main__ import main

# Events made up for the test: one site, an offline then an online operator.
FIRST = [
    '{"id":"s1","type":"status","from":"op1","site_id":"5","timestamp":10,"data":{"status":"offline"}}',
    '{"id":"m1","type":"message","from":"v1","site_id":"5","timestamp":20}',
    '{"id":"s2","type":"status","from":"op2","site_id":"5","timestamp":30,"data":{"status":"online"}}',
]
SECOND = ['{"id":"m2","type":"message","from":"v2","site_id":"5","timestamp":40}', '{"id":"m3","type":"mess']


def _files(spark, folder, contents):
    rows = []
    for i, lines in enumerate(contents, start=1):
        path = os.path.join(folder, f"f{i}.jsonl.gz")
        with open(path, "wb") as out:
            out.write(gzip.compress(("\n".join(lines) + "\n").encode()))
        rows.append((i, path, "gzip", datetime(2026, 1, i), None))
    registry = os.path.join(folder, f"registry-{len(contents)}")
    spark.createDataFrame(rows, schemas.LOG_FILES).write.parquet(registry)
    return registry


def _report(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as part:
                lines += part.read().splitlines()
    return lines


def test_load_analyze_and_strict(spark, scratch):
    store, report = os.path.join(scratch, "store"), os.path.join(scratch, "report")
    first = _files(spark, scratch, [FIRST])
    assert main(["load-and-analyze", "--store", store, "--registry", first, "--report", report], spark) == 0
    assert _report(report) == ["5,messages=0,emails=1,operators=2,visitors=1"]
    both = _files(spark, scratch, [FIRST, SECOND])
    assert main(["load", "--store", store, "--registry", both, "--strict"], spark) == 2
    assert main(["load", "--store", store, "--registry", both], spark) == 0
    assert main(["analyze", "--store", store, "--report", report], spark) == 0
    assert _report(report) == ["5,messages=1,emails=1,operators=2,visitors=2"]
