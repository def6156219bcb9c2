"""Taking loads back, and looking up stored keys without moving the store."""

import os

import pytest

from parley import jobs, schemas
from parley.operators import dedup
from parley.plans import incremental
from parley.sources.key_index import EVENT_IDS, SENDERS, _by_bucket
from parley.sources.store import Store
from test_loads import LOAD_A, LOAD_B, Landing, load, report

TABLES = ("messages", "statuses", "sites", "chats", "quarantine", "files")


def contents(store):
    return {t: sorted(map(str, store.read(t).collect())) for t in TABLES} | {"report": report(store)}


@pytest.fixture()
def few_broadcast(spark):
    """Three rows are too many to broadcast."""
    spark.conf.set("parley.broadcast.maxRows", "2")
    spark.conf.set("parley.index.buckets", "3")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    for key in ("parley.broadcast.maxRows", "parley.index.buckets", "spark.sql.autoBroadcastJoinThreshold"):
        spark.conf.unset(key)


def lines(first, last):
    """Events made up for the test: per number, a message and a status with the same id."""
    out = []
    for i in range(first, last):
        out.append(f'{{"id":"e{i}","type":"message","from":"v{i % 7}","site_id":"{i % 3}","timestamp":{i}}}')
        out.append(f'{{"id":"e{i}","type":"status","from":"o{i % 5}","site_id":"{i % 3}","timestamp":{i},"data":{{"status":"online"}}}}')
    return out


def test_undo_leaves_the_store_as_before(spark, scratch):
    store, landing = Store(spark, scratch), Landing(spark)
    landing.add(LOAD_A)
    load(store, landing)
    before = contents(store)
    landing.add(LOAD_B + ["junk"])
    assert load(store, landing) == 2
    after = contents(store)
    assert incremental.undo_last_load(store) == 2 and contents(store) == before
    assert contents(Store(spark, scratch)) == before  # also for other readers
    assert spark.read.parquet(store.partition_path("messages", 2)).count() == 0
    assert load(store, landing) == 2 and contents(store) == after
    assert [incremental.undo_last_load(store) for _ in range(3)] == [2, 1, 0] and report(store) == []


def test_undo_that_stops_is_all_or_nothing(spark, scratch, monkeypatch):
    store, landing = Store(spark, scratch), Landing(spark)
    for events in (LOAD_A, LOAD_B):
        landing.add(events)
        load(store, landing)
    after = contents(store)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "write", stop)
    with pytest.raises(RuntimeError):
        incremental.undo_last_load(store)
    again = Store(spark, scratch)
    assert again.last_load_id() == 1
    assert load(again, landing) == 2 and contents(again) == after


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_undo_of_existing_tables(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    tables = {t: jobs.table(spark, path, t) for t in ("messages", "statuses", "chats", "log_files")}
    last = max(t.agg({"load_id": "max"}).first()[0] or 0 for t in tables.values())
    labels = {r.message_id: r for r in tables["chats"].filter(f"load_id < {last}").collect()}
    want = {(r.system_id, r.load_id, labels[r.system_id].chat if r.system_id in labels else None,
             labels[r.system_id].load_id if r.system_id in labels else None)
            for r in tables["messages"].filter(f"load_id < {last}").collect()}
    got = jobs.undo_last_load(spark, path).collect()
    assert {(r.system_id, r.load_id, r.chat, r.label_load_id) for r in got} == want and len(got) == len(want)


def test_files_of_a_load_taken_back_wait_again(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    files = jobs.table(spark, path, "log_files")
    store = jobs.open_store(spark, path, "waiting")
    last = store.last_load_id()
    incremental.undo_last_load(store)
    again = files.filter(f"load_id = {last}")
    found = incremental.waiting_files(store, files, again.selectExpr("file_id", "1L line_no", "'' value"))
    assert found.count() == again.count() > 0
    assert incremental.next_load_id(store, files) == last


def test_large_load_shuffles_only_its_own_rows(spark, scratch, few_broadcast):
    store, landing = Store(spark, scratch), Landing(spark)
    landing.add(lines(0, 40))
    load(store, landing)
    for index, columns in ((EVENT_IDS, ["system_id"]), (SENDERS, ["site_id", "from_id"])):
        stored = store.state().stored_keys(index, "message")
        assert [rows.count() > 0 for rows in stored] == [True, False]  # all keys are indexed
        batch = spark.range(30, 60).selectExpr("concat('e', id) system_id", "id % 3 site_id", "concat('v', id % 7) from_id")
        if index is EVENT_IDS:
            assert {r.system_id for r in dedup.absent_from(batch, stored).collect()} == {f"e{i}" for i in range(40, 60)}
        keys = batch.select(*columns).hint("shuffle_hash")
        plan = stored[0].join(keys, columns, "left_semi")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
        assert "Exchange" not in plan[: plan.index("FileScan")]  # the store's side comes first


def test_indexed_store_equals_one_without_index(spark, scratch, request):
    def run(name):
        store, landing = Store(spark, os.path.join(scratch, name)), Landing(spark)
        for part in ((0, 30), (20, 50), (45, 46), (0, 60)):
            landing.add(lines(*part))
            load(store, landing)
        taken_back = incremental.undo_last_load(store)
        landing.add(lines(50, 80))
        assert load(store, landing) == taken_back == 4
        return contents(store)

    plain = run("plain")
    request.getfixturevalue("few_broadcast")
    assert run("indexed") == plain


def test_senders_are_shuffled_once_into_their_buckets(spark):
    events = [("message", 1, "a"), ("message", 1, "a"), ("status", 1, "a"), ("message", 2, "a"), ("message", None, None), ("message", None, None)]
    rows = spark.createDataFrame(events, "kind string, site_id long, from_id string")
    keys = _by_bucket(rows, SENDERS, 3)
    assert keys._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert keys.rdd.getNumPartitions() == 3
    assert sorted(map(str, map(tuple, keys.collect()))) == sorted(map(str, set(events)))
