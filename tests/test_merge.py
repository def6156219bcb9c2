"""Merging two stores, against dictionaries."""

import os

from parley import jobs
from parley.plans import incremental
from parley.plans.merge import merge_stores
from parley.sources.store import Store
from test_loads import Landing, load


def rows(store):
    return {r.system_id: tuple(r) for r in incremental.labeled_messages(store).collect()}


def line(id_, sender, site, time):
    """An event made up for the test: a message, or an online status if the sender is an operator."""
    data = ',"data":{"status":"online"}' if sender[0] == "o" else ""
    kind = "status" if data else "message"
    return f'{{"id":"{id_}","type":"{kind}","from":"{sender}","site_id":"{site}","timestamp":{time}{data}}}'


def test_merge_keeps_the_first_store_and_adds_what_it_lacks(spark, scratch):
    stores = []
    for name, loads in (("a", [[line("1", "v1", 1, 5), line("2", "o1", 1, 9)], [line("3", "v1", 1, 10)]]),
                        ("b", [[line("1", "v9", 2, 1), line("2", "v2", 1, 5)], [line("2", "o9", 3, 1), line("4", "v3", 3, 7), line("5", "o9", 3, 1), "junk"]])):
        store, landing = Store(spark, os.path.join(scratch, name)), Landing(spark)
        for events in loads:
            landing.add(events)
            load(store, landing)
        stores.append(store)
    a, b = stores
    before = rows(a), rows(b)
    merged = merge_stores(Store(spark, os.path.join(scratch, "merged")), a, b)
    got = {i: (r[1], r[4], r[5], r[6]) for i, r in rows(merged).items()}
    assert got == {"1": ("v1", 1, False, 1), "3": ("v1", 2, True, 2), "2": ("v2", 3, False, 3), "4": ("v3", 4, True, 4)}
    assert {(r.system_id, r.from_id, r.load_id) for r in merged.read("statuses").collect()} == {("2", "o1", 1), ("5", "o9", 4)}
    assert merged.read("quarantine").select("load_id", "value").collect() == [(4, "junk")]
    assert sorted(incremental.store_summary(merged).collect()) == sorted(incremental.store_summary_recomputed(merged).collect())
    assert (rows(a), rows(b)) == before
    again = merge_stores(Store(spark, os.path.join(scratch, "again")), merged, b)
    assert rows(again) == rows(merged)
    landing = Landing(spark)
    landing.files, landing.lines = [(0, "-", "txt", None, None)] * 9, []
    landing.add([line("6", "v1", 1, 1)])
    assert load(again, landing) == again.last_load_id() == 7


def test_merge_of_tables_matches_dictionaries(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    store = jobs.open_store(spark, path, "merge-test")
    n = incremental.next_load_id(store, jobs.table(spark, path, "log_files"))
    second = {r.system_id: tuple(r[:4]) + (r.load_id + n - 1, r.chat, r.label_load_id + n - 1)
              for r in jobs.rebuild_store_from_logs(spark, path).collect()}
    got = jobs.merge_stores(spark, path).collect()
    assert {r.system_id: tuple(r) for r in got} == second | rows(store) and len(got) == len(second | rows(store))
