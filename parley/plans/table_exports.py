"""Taking over a single-machine event database from text exports of its tables.

An export is a folder with the folders (or files) ``messages.csv``, ``statuses.csv`` and
``chats.csv``: comma-separated, with a header line, text in quotes and inner quotes
doubled, true and false as 1 and 0, and times without a zone, as the old host's clock
showed them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley import schemas
from parley.plans.merge import write_tables
from parley.sources.store import Store, path_exists

LOAD = 1


def read_export(spark: SparkSession, path: str, schema: T.StructType, zone: str) -> DataFrame:
    """One exported table with the columns of ``schema``, found by their names in the header.

    Text comes back exactly, line breaks and white space included; empty text is not null.
    A local time that occurred twice, as clocks were set back, means the earlier one.
    A value of the wrong type stops the read.  As values may hold line breaks, a file is
    read by one task, so a large table should be exported as several files.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("lineSep", "\n").option("quote", '"').option("escape", '"')
           .option("emptyValue", "").option("nullValue", uuid4().hex)  # what stands for null occurs in no text
           .option("maxColumns", 1000).csv(path))

    def typed(field: T.StructField) -> F.Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            value = F.to_utc_timestamp(value.cast("timestamp_ntz").cast("timestamp"), zone)
        elif isinstance(field.dataType, T.BooleanType):
            value = value.cast("int").cast("boolean")
        return value.cast(field.dataType).alias(field.name)

    return raw.select(*(typed(f) for f in schema.fields))


def import_export(store: Store, folder: str, zone: str) -> None:
    """Fill the empty ``store`` with an exported database, all of it as load 1; later loads add to it.

    Labels stay as they were given.  Those of messages that no longer exist are dropped.
    Nothing is visible before all is written, so an import that stopped can be run again.
    """
    if store.committed():
        raise ValueError(f"{store.root} has loads already; import into an empty store")
    tables = {}
    for name, schema in (("messages", schemas.MESSAGES), ("statuses", schemas.STATUSES), ("chats", schemas.CHATS)):
        path = f"{folder.rstrip('/')}/{name}.csv"
        if not path_exists(store.spark, path):
            raise FileNotFoundError(path)
        kept = T.StructType([f for f in schema.fields if f.name != "load_id"])
        tables[name] = read_export(store.spark, path, kept, zone).withColumn("load_id", F.lit(LOAD).cast("long"))
    known = tables["messages"].select(F.col("system_id").alias("message_id"))
    tables["chats"] = tables["chats"].join(known, "message_id", "left_semi")
    write_tables(store, tables, store.spark.createDataFrame([(LOAD,)], "load_id long"))


def stored_events(store: Store) -> DataFrame:
    """Every stored event: kind, system_id, from_id, site_id, timestamp, status (null for messages) and chat, the message's label."""
    labels = store.read("chats").select(F.col("message_id").alias("system_id"), "chat")
    messages = store.read("messages").join(labels, "system_id", "left").selectExpr(
        "'message' kind", "system_id", "from_id", "site_id", "timestamp", "cast(null as boolean) status", "chat")
    return messages.unionByName(store.read("statuses").selectExpr(
        "'status' kind", "system_id", "from_id", "site_id", "timestamp", "status", "cast(null as boolean) chat"))
