"""Combining two separately kept stores into a new one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley import schemas
from parley.operators.dedup import absent_from
from parley.operators.joins import remove_made, materialize_table, run_together
from parley.plans.rebuild import stats_by_load
from parley.session import no_rows
from parley.sources.key_index import EVENT_IDS
from parley.sources.store import Store


def write_tables(store: Store, tables: dict[str, DataFrame], loads: DataFrame) -> None:
    """Write an empty store's tables at once, each row under its load_id, and commit the ``loads`` (load_id).

    ``tables`` holds at least messages, statuses and chats.  Sites and site figures follow
    from these.  Nothing of the store is visible before the last write.
    """
    def write(name: str) -> None:
        rows = tables[name] if name in tables else no_rows(store.spark, schemas.STORE_TABLES[name])
        _write_by_load(store, name, rows.select(*[f.name for f in schemas.STORE_TABLES[name].fields]))

    run_together(store.spark, [lambda name=name: write(name) for name in ("messages", "statuses", "chats", "files", "quarantine")])
    messages, statuses, chats = (store.read_written(t) for t in ("messages", "statuses", "chats"))
    sites = messages.select("site_id", "load_id").unionByName(statuses.select("site_id", "load_id"))
    _write_by_load(store, "sites", sites.groupBy("site_id").agg(F.min("load_id").alias("load_id")))
    _write_by_load(store, "site_stats", stats_by_load(messages, statuses, chats))
    # Any load may have left messages without a label; the next load looks for them.
    markers = loads.select("load_id").distinct().selectExpr(
        "'load' kind", "0L unlabeled_from", "current_timestamp() committed_at", "uuid() mark", "load_id")
    _write_by_load(store, "_loads", markers)
    store.refresh()


def _write_by_load(store: Store, name: str, rows: DataFrame) -> None:
    (rows.hint("rebalance", "load_id").write.mode("overwrite").partitionBy("load_id").parquet(store.table_path(name)))


def _loads_of(*tables: DataFrame) -> DataFrame:
    out = tables[0].select("load_id")
    for table in tables[1:]:
        out = out.union(table.select("load_id"))
    return out.distinct()


def merge_stores(target: Store, first: Store, second: Store, first_number: int | None = None) -> Store:
    """Fill the empty store ``target`` with all of ``first`` and what ``second`` adds to it; both stay as they are.

    An event of the second store is left out, with its label, if the first has an event of its
    kind with the same id, whatever its content.  Labels stay as each store gave them.  The
    second store's loads 1, 2, 3, ... become ``first_number`` (default: the first store's next
    number) and those after it.  So does what it says of its files and rejected lines.
    """
    last = first.last_load_id()
    shift = (last + 1 if first_number is None else first_number) - 1
    state, made = first.state(), []

    def added(kind: str, table: str) -> DataFrame:
        return absent_from(second.read(table), state.stored_keys(EVENT_IDS, kind), batch_materialized=True)

    new = {"messages": materialize_table(added("message", "messages"), "merged-messages", made), "statuses": added("status", "statuses")}
    kept = new["messages"].select(F.col("system_id").alias("message_id"))
    new["chats"] = second.read("chats").join(kept, "message_id", "left_semi")
    for table in ("files", "quarantine"):
        new[table] = second.read(table)
    moved = {name: rows.withColumn("load_id", F.col("load_id") + shift) for name, rows in new.items()}
    tables = {name: first.read(name).unionByName(rows) for name, rows in moved.items()}
    numbers = [(c.load_id,) for c in first.committed()] + [(c.load_id + shift,) for c in second.committed()]
    loads = target.spark.createDataFrame(numbers, "load_id long").union(_loads_of(*(first.read(t) for t in ("messages", "statuses", "chats"))))
    write_tables(target, tables, loads)
    remove_made(target.spark, made)
    return target
