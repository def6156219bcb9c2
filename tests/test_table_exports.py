"""Importing a database's text exports into a store that later loads add to."""

import os
from datetime import datetime

import pytest

from parley.__main__ import main
from parley.plans import incremental
from parley.plans.table_exports import import_export, stored_events
from parley.sources.store import Store
from test_loads import Landing, load

# Rows made up for the test, with odd text and a summer, a winter and a repeated local time.
EXPORTS = {
    "messages.csv": 'system_id,from_id,site_id,timestamp\n'
                    '"m1","a, ""b""\r\n c ",5,2024-07-01 12:00:00.000001\n'
                    '"m2","",5,2024-01-01 12:00:00.000000\n'
                    '" m3 ","v\\",6,2024-10-27 02:30:00.500000\n',
    # The columns of a table may come in any order.
    "statuses.csv": 'from_id,system_id,status,site_id,timestamp\n"o1","m1",1,5,2024-07-01 13:00:00.000000\n"o1","s2",0,5,2024-07-01 14:00:00.000000\n',
    "chats.csv": 'message_id,site_id,chat\n"m1",5,1\n"m2",5,0\n"gone",5,1\n',
}


@pytest.fixture()
def exports(scratch):
    for name, text in EXPORTS.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return scratch


def test_import_keeps_text_times_and_labels(spark, exports):
    store = Store(spark, os.path.join(exports, "store"))
    import_export(store, exports, "Europe/Berlin")
    rows = stored_events(store).selectExpr("kind", "system_id", "from_id", "site_id", "cast(timestamp as timestamp_ntz) t", "status", "chat").collect()
    assert {tuple(r) for r in rows} == {
        ("message", "m1", 'a, "b"\r\n c ', 5, datetime(2024, 7, 1, 10, 0, 0, 1), None, True),  # not judged anew: nobody was online by then
        ("message", "m2", "", 5, datetime(2024, 1, 1, 11), None, False),
        ("message", " m3 ", "v\\", 6, datetime(2024, 10, 27, 0, 30, 0, 500000), None, None),
        ("status", "m1", "o1", 5, datetime(2024, 7, 1, 11), True, None),
        ("status", "s2", "o1", 5, datetime(2024, 7, 1, 12), False, None)}
    assert store.read("chats").count() == 2
    assert sorted(incremental.store_summary(store).collect()) == sorted(incremental.store_summary_recomputed(store).collect())
    with pytest.raises(ValueError):
        import_export(store, exports, "Europe/Berlin")


def test_later_loads_add_to_an_import(spark, exports):
    root = os.path.join(exports, "store")
    assert main(["import", "--store", root, "--exports", exports, "--zone", "Europe/Berlin"], spark) == 0
    store, landing = Store(spark, root), Landing(spark)
    landing.add(['{"id":"m1","type":"message","from":"other","site_id":"5","timestamp":1}',
                 '{"id":"m4","type":"message","from":"v","site_id":"5","timestamp":1800000000}'])
    assert load(store, landing) == 2
    got = {r.system_id: (r.from_id, r.load_id, r.chat, r.label_load_id) for r in incremental.labeled_messages(store).collect()}
    # The message that came without a label gets one from the first load after it.
    assert got == {"m1": ('a, "b"\r\n c ', 1, True, 1), "m2": ("", 1, False, 1), " m3 ": ("v\\", 1, False, 2), "m4": ("v", 2, True, 2)}
