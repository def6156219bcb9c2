"""Rebuilding a store from landed files, one load per file, in a single pass.

Loading the files one after another (load k takes the k-th file in landing
order) has a closed form, so no loop over files is needed:

* arrival order is load order, so a message or status is stored by the load of
  the first accepted line with its id, and never again;
* every load labels all unlabeled messages, so a message is labeled by its own
  load, with the online statuses of that load and earlier ones: it is a chat
  when its site's earliest online status among loads up to its own is not later
  than the message.

That earliest time per (site, load) is a running minimum over a site's loads,
a table with at most one row per site and load.  Each store table is then
written once, partitioned by load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.operators import dedup
from parley.operators.joins import bounded, remove_made
from parley.plans.load import judge_lines
from parley.sources.landing import ARRIVAL_COLUMNS
from parley.sources.store import Store


def file_loads(log_files: DataFrame, log_lines: DataFrame, first_load_id: int = 1) -> DataFrame:
    """The files that have lines, numbered as consecutive loads in landing order.

    One row per file; the numbering window runs over the file registry only.
    """
    with_lines = log_files.join(log_lines.select("file_id").distinct(), "file_id", "left_semi")
    order = Window.orderBy("landed_at", "file_id")
    return with_lines.select("file_id", "path", "compression", "landed_at",
                             (F.row_number().over(order) + F.lit(first_load_id - 1))
                             .cast("long").alias("load_id"))


def labels_by_own_load(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Labels for messages that are each labeled by their own load.

    messages: system_id, site_id, timestamp, load_id; statuses: site_id, status,
    timestamp, load_id.  Output: message_id, site_id, chat, load_id.
    """
    online = (statuses.filter(F.col("status")).groupBy("site_id", "load_id")
              .agg(F.min("timestamp").alias("_load_first")))
    keys = messages.select("site_id", "load_id").distinct().join(online, ["site_id", "load_id"], "full")
    upto = Window.partitionBy("site_id").orderBy("load_id").rowsBetween(Window.unboundedPreceding, 0)
    first_by_load = keys.select("site_id", "load_id", F.min("_load_first").over(upto).alias("first_online"))
    return (messages.join(bounded(first_by_load), ["site_id", "load_id"], "left")
            .select(F.col("system_id").alias("message_id"), "site_id",
                    F.coalesce(F.col("first_online") <= F.col("timestamp"), F.lit(False)).alias("chat"),
                    "load_id"))


def stats_by_load(messages: DataFrame, statuses: DataFrame, chats: DataFrame) -> DataFrame:
    """site_stats rows of every load at once: per (site, load), the events and labels it
    stored, its least online time, and the senders whose first event it stored."""
    keys = ["site_id", "load_id"]

    def first_seen(events: DataFrame, name: str) -> DataFrame:
        return (events.groupBy("site_id", "from_id").agg(F.min("load_id").alias("load_id"))
                .groupBy(*keys).agg(F.count(F.lit(1)).alias(name)))

    parts = [
        messages.select(*keys).unionByName(statuses.select(*keys)).groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("events")),
        chats.groupBy(*keys).agg(F.count_if(F.col("chat")).alias("chats"),
                                 F.count_if(~F.col("chat")).alias("emails")),
        statuses.filter(F.col("status")).groupBy(*keys).agg(F.min("timestamp").alias("first_online")),
        first_seen(statuses, "new_operators"),
        first_seen(messages, "new_visitors"),
    ]
    joined = parts[0]
    for part in parts[1:]:
        joined = joined.join(part, keys, "full")
    counts = ("events", "chats", "emails", "new_operators", "new_visitors")
    return joined.select("site_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
                         "first_online", "load_id")


def rebuild_store(store: Store, log_files: DataFrame, log_lines: DataFrame) -> int:
    """Write a new store from the landed files, load k being the k-th file; return the last load."""
    files = bounded(file_loads(log_files, log_lines))
    lines = log_lines.join(files, "file_id")
    made: list[str] = []
    judged = judge_lines(lines.withColumnRenamed("load_id", "_load"), keep_all_values=False, made=made)
    judged = judged.join(files.select("file_id", "path", "load_id"), "file_id")
    decoded = judged.filter(F.col("reason") == "ok")

    msgs = dedup.first_arrival(decoded.filter(F.col("kind") == "message"), ["system_id"],
                               ARRIVAL_COLUMNS, ["from_id", "site_id", "timestamp", "load_id"])
    stats = dedup.first_arrival(decoded.filter(F.col("kind") == "status"), ["system_id"],
                                ARRIVAL_COLUMNS, ["from_id", "site_id", "status", "timestamp", "load_id"])
    tables = {
        "quarantine": judged.filter(F.col("reason") != "ok").select(
            "file_id", "line_no", "path", "value", "reason", "load_id"),
        "files": files.select("file_id", "path", "compression", "landed_at", "load_id"),
        "messages": msgs.select("system_id", "from_id", "site_id", "timestamp", "load_id"),
        "statuses": stats.select("system_id", "from_id", "site_id", "status", "timestamp", "load_id"),
    }
    for name in ("quarantine", "files", "messages", "statuses"):
        # Each load's rows go to few tasks, and so to few files; a large load is split.
        (tables[name].hint("rebalance", "load_id").write.mode("overwrite").partitionBy("load_id")
         .parquet(store.table_path(name)))
    stored_m = store.read_written("messages")
    stored_s = store.read_written("statuses")
    # A site enters the store with the first load holding any of its events.
    sites = (stored_m.select("site_id", "load_id").unionByName(stored_s.select("site_id", "load_id"))
             .groupBy("site_id").agg(F.min("load_id").alias("load_id")))
    sites.write.mode("overwrite").partitionBy("load_id").parquet(store.table_path("sites"))
    (labels_by_own_load(stored_m, stored_s).hint("rebalance", "load_id").write.mode("overwrite").partitionBy("load_id")
     .parquet(store.table_path("chats")))
    stats_by_load(stored_m, stored_s, store.read_written("chats")).write.mode("overwrite") \
        .partitionBy("load_id").parquet(store.table_path("site_stats"))
    markers = files.select(F.lit("load").alias("kind"), F.lit(None).cast("long").alias("unlabeled_from"),
                           F.current_timestamp().alias("committed_at"), "load_id")
    markers.write.mode("overwrite").partitionBy("load_id").parquet(store.table_path("_loads"))
    store.refresh()
    remove_made(store.spark, made)
    return store.last_load_id()

