"""Loads into a store: reports, final labels across loads, replays, retries, strict mode."""

import gzip
import json
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from parley import jobs, schemas
from parley.operators import metrics
from parley.plans import incremental
from parley.sources.store import Store

T0 = datetime(2026, 1, 1)


def event(kind, id_, sender, site, ts, status=None, **extra):
    body = {"id": id_, "type": kind, "from": sender, "site_id": site, "timestamp": ts}
    if status is not None:
        body["data"] = {"status": status}
    elif kind == "message":
        body["data"] = {"message": "hello"}
    body.update(extra)
    return json.dumps(body)


# A day at site 12, made up for the test: type, sender, timestamp, status.  The
# operator is online from 100 on, also after going offline at 200.
DAY = [
    ("message", "ada", 50, None), ("status", "olga", 60, "offline"), ("message", "ada", 99, None),
    ("message", "bo", 250, None), ("status", "olga", 200, "offline"), ("status", "olga", 100, "online"),
    ("message", "cy", 100, None),
]


def day_lines(drop_type_of_first=False):
    lines = []
    for i, (kind, sender, ts, status) in enumerate(DAY):
        body = json.loads(event(kind, f"ev-{i}", sender, "12", ts, status))
        if drop_type_of_first and i == 0:
            del body["type"]
        lines.append(json.dumps(body))
    return lines


class Landing:
    """A landing area built in memory: registry rows and their lines."""

    def __init__(self, spark):
        self.spark = spark
        self.files = []
        self.lines = []

    def add(self, lines, compression="txt", path=None):
        file_id = len(self.files) + 1
        self.files.append((file_id, path or f"landing/f{file_id}.jsonl", compression,
                           T0 + timedelta(hours=file_id), None))
        self.lines += [(file_id, i + 1, v) for i, v in enumerate(lines)]
        return file_id

    def frames(self):
        return (self.spark.createDataFrame(self.files, schemas.LOG_FILES),
                self.spark.createDataFrame(self.lines, schemas.LOG_LINES))


def report(store):
    return [r.value for r in metrics.site_report(incremental.store_summary(store)).collect()]


def load(store, landing, **kw):
    files, lines = landing.frames()
    return incremental.load_incremental(store, files, lines, **kw)


def test_reports_of_a_day(spark, scratch):
    for drop, expected in [(False, "12,messages=2,emails=2,operators=1,visitors=3"),
                           (True, "12,messages=2,emails=1,operators=1,visitors=3")]:
        store = Store(spark, os.path.join(scratch, f"store-{drop}"))
        landing = Landing(spark)
        landing.add(day_lines(drop))
        assert load(store, landing) == 1
        assert report(store) == [expected]


EDGE_CASES = [
    '{"id":"s1","type":"status","from":"op1","site_id":"2","timestamp":100,"data":{"status":"online"}}',
    '{"id":"s2","type":"status","from":"op1","site_id":"2","timestamp":200,"data":{"status":"offline"}}',
    '{"id":"m1","type":"message","from":"v1","site_id":"2","timestamp":99.5}',
    '{"id":"m2","type":"message","from":"v1","site_id":"2","timestamp":100}',
    '{"id":"m3","type":"message","from":"v2","site_id":"002","timestamp":300}',
    '{"id":"m1","type":"message","from":"v9","site_id":"77","timestamp":1}',
    '{"id":"s1","type":"message","from":"v1","site_id":"10","timestamp":500}',
    '{"id":"s3","type":"status","from":"op2","site_id":"10","timestamp":50,"data":{"status":"Online"}}',
    '{"id":"s4","type":"presence","from":"op1","site_id":"9","timestamp":10,"data":{"status":"online"}}',
    '{"id":"m4","type":"message","from":"v3","site_id":11,"timestamp":5}',
    '{"id":"s2","type":"status","from":"op7","site_id":"11","timestamp":1,"data":{"status":"online"}}',
    '{"id":"m5","type":"message","from":"v2","site_id":"2","timestamp":500}',
    '{"id":"s5","type":"status","from":"op3","site_id":"2","timestamp":400,"data":{"status":"online"}}',
]


def test_edge_cases(spark, scratch):
    store = Store(spark, scratch)
    landing = Landing(spark)
    landing.add(EDGE_CASES)
    load(store, landing)
    assert report(store) == [
        "2,messages=3,emails=1,operators=2,visitors=2",
        "9,messages=0,emails=0,operators=1,visitors=0",
        "10,messages=0,emails=1,operators=1,visitors=1",
        "11,messages=0,emails=1,operators=0,visitors=1",
    ]


LOAD_A = [
    '{"id":"s1","type":"status","from":"op1","site_id":"1","timestamp":10,"data":{"status":"offline"}}',
    '{"id":"m1","type":"message","from":"v1","site_id":"1","timestamp":100}',
]
LOAD_B = [
    '{"id":"s2","type":"status","from":"op2","site_id":"1","timestamp":50,"data":{"status":"online"}}',
    '{"id":"m1","type":"message","from":"v1","site_id":"1","timestamp":100}',
    '{"id":"m2","type":"message","from":"v2","site_id":"1","timestamp":100}',
]


def test_labels_are_final_across_loads(spark, scratch):
    store = Store(spark, os.path.join(scratch, "split"))
    landing = Landing(spark)
    landing.add(LOAD_A)
    assert load(store, landing) == 1
    assert report(store) == ["1,messages=0,emails=1,operators=1,visitors=1"]
    landing.add(LOAD_B)
    assert load(store, landing) == 2
    assert report(store) == ["1,messages=1,emails=1,operators=2,visitors=2"]
    landing.add(LOAD_B)  # the same file delivered again
    assert load(store, landing) == 3
    assert report(store) == ["1,messages=1,emails=1,operators=2,visitors=2"]

    together = Store(spark, os.path.join(scratch, "together"))
    both = Landing(spark)
    both.add(LOAD_A)
    both.add(LOAD_B)
    assert load(together, both) == 1
    assert report(together) == ["1,messages=2,emails=0,operators=2,visitors=2"]


def test_replay_adds_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    store = jobs.open_store(spark, folder, "replay")
    files, lines = jobs.table(spark, folder, "log_files"), jobs.table(spark, folder, "log_lines")
    first = incremental.load_incremental(store, files, lines)
    after_first = sorted(incremental.labeled_messages(store).collect())
    incremental.load_incremental(store, files, lines)
    assert sorted(incremental.labeled_messages(store).collect()) == after_first
    assert store.read("chats").filter(f"load_id > {first}").count() == 0
    assert all(r.chat is not None for r in after_first)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summed_site_figures_equal_recomputed_summary(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    store = jobs.open_store(spark, path, "figures")
    assert sorted(incremental.store_summary(store).collect()) == \
        sorted(incremental.store_summary_recomputed(store).collect())
    incremental.load_incremental(store, jobs.table(spark, path, "log_files"), jobs.table(spark, path, "log_lines"))
    assert sorted(incremental.store_summary(store).collect()) == \
        sorted(incremental.store_summary_recomputed(store).collect())


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_after", ["quarantine", "messages", "statuses", "chats"])
def test_retry_after_stop_equals_clean_load(spark, data_dir, stop_after):
    folder = os.path.join(data_dir, "sf0.001")
    files, lines = jobs.table(spark, folder, "log_files"), jobs.table(spark, folder, "log_lines")
    clean = jobs.open_store(spark, folder, "clean")
    n = incremental.load_incremental(clean, files, lines)

    retried = jobs.open_store(spark, folder, "retried")

    def stop(step, load_id):
        if step == stop_after:
            raise Stop(step)

    with pytest.raises(Stop):
        incremental.load_incremental(retried, files, lines, on_step=stop)
    assert retried.last_load_id() == n - 1  # the stopped load is not visible
    assert incremental.load_incremental(retried, files, lines) == n
    for table in ("messages", "statuses", "sites", "chats", "quarantine", "files"):
        assert sorted(retried.read(table).collect()) == sorted(clean.read(table).collect()), table


def test_strict_load_refuses_and_stores_nothing(spark, scratch):
    store = Store(spark, scratch)
    landing = Landing(spark)
    landing.add(LOAD_A)
    load(store, landing)
    landing.add(LOAD_B + ['{"id":"x","type":"mess', '{"id":"y","type":"message","from":"v","site_id":"a"}'])
    with pytest.raises(incremental.LoadRefused) as refused:
        load(store, landing, strict=True)
    assert [(r.line_no, r.reason) for r in refused.value.lines.collect()] == [(4, "malformed")]
    assert store.last_load_id() == 1
    assert report(store) == ["1,messages=0,emails=1,operators=1,visitors=1"]


def write_file(path, lines, compress):
    data = ("\n".join(lines) + "\n").encode("utf-8")
    if compress:
        data = gzip.compress(data)
    with open(path, "wb") as out:
        out.write(data)


def test_report_text_in_site_order_across_files(spark, data_dir, scratch):
    path = os.path.join(data_dir, "sf0.1")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        incremental.write_report(jobs.site_summary(spark, path), scratch)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    parts = sorted(n for n in os.listdir(scratch) if n.startswith("part-"))
    lines = []
    for name in parts:
        with open(os.path.join(scratch, name), encoding="utf-8") as part:
            lines += part.read().splitlines()
    assert lines == [r.value for r in jobs.site_report(spark, path).collect()]
    sites = [int(line.split(",")[0]) for line in lines]
    assert sites == sorted(sites) and len(sites) == len(set(sites))


def test_empty_message_only_and_status_only_files(spark, scratch):
    store = Store(spark, scratch)
    landing = Landing(spark)
    landing.add([])
    assert load(store, landing) == 1
    assert report(store) == []
    landing.add(['{"id":"m1","type":"message","from":"v1","site_id":"3","timestamp":20}'])
    assert load(store, landing) == 2
    landing.add(['{"id":"s1","type":"status","from":"o1","site_id":"3","timestamp":10,"data":{"status":"online"}}',
                 '{"id":"s2","type":"status","from":"o2","site_id":"4","timestamp":10,"data":{"status":"offline"}}'])
    assert load(store, landing) == 3
    # The message was labeled by load 2, before the earlier online status arrived.
    assert report(store) == ["3,messages=0,emails=1,operators=1,visitors=1",
                             "4,messages=0,emails=0,operators=1,visitors=0"]
    messages = store.read("messages").count()
    labels = store.read("chats").groupBy().agg({"chat": "count"}).first()[0]
    assert messages == labels == 1


def test_result_independent_of_partitioning(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    results = []
    for shuffle, split in (("8", "134217728"), ("3", "65536")):
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            results.append((sorted(jobs.load_incremental(spark, path).collect()),
                            sorted(jobs.report_from_logs(spark, path).collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert results[0] == results[1]


def test_load_by_path(spark, scratch):
    for name, events in (("b log", LOAD_B), ("a log", LOAD_A)):
        with open(os.path.join(scratch, name), "wb") as out:
            out.write(gzip.compress("\n".join(events).encode()))
    store = Store(spark, os.path.join(scratch, "store"))
    with pytest.raises(FileNotFoundError):
        incremental.load_paths(store, [os.path.join(scratch, "* log"), os.path.join(scratch, "none*")])
    assert store.last_load_id() == 0
    assert incremental.load_paths(store, [os.path.join(scratch, "b log"), os.path.join(scratch, "* log")]) == 1
    assert report(store) == ["1,messages=2,emails=0,operators=2,visitors=2"]
    assert [r.path.rpartition("/")[2] for r in store.read("files").orderBy("file_id").collect()] == ["b log", "a log"]
    assert incremental.load_paths(store, [os.path.join(scratch, "* log")]) == 2
    assert store.read("messages").count() == 2 and store.read("chats").count() == 2


def test_many_tasks_judge_the_lines_of_one_gzip_file(spark, scratch, monkeypatch):
    """Only decompressing the file takes a single task."""
    path = os.path.join(scratch, "one log")
    with gzip.open(path, "wt") as out:
        out.writelines(event("message", f"m{i}", f"v{i}", "1", i) + "\n" for i in range(5000))  # made up for the test
    tasks = []
    monkeypatch.setattr(incremental, "LINES_BYTES", 10_000, raising=False)
    monkeypatch.setattr(incremental, "load_incremental", lambda store, registry, lines: tasks.extend(
        lines.groupBy(F.spark_partition_id()).count().collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        incremental.load_paths(Store(spark, os.path.join(scratch, "store")), [path])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(tasks) > 1 and sum(t["count"] for t in tasks) == 5000
