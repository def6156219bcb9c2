"""Keys that a store holds, kept apart from its event tables and split by a hash of the key.

A load asks which of its event ids, and of its (site, sender) pairs, are already
stored. A few million keys are broadcast and looked up by a scan. For more, both
sides must be brought together by key, and the store's side would be by far the
larger one. The index is a bucketed table, which Spark joins bucket by bucket:
only the load's own keys are shuffled.

The index follows the store at a distance. Loads that it lacks are read from the
event tables, and once these hold more rows than may be broadcast, their keys are
added as one segment. So each key is shuffled once, and small loads write no
files here. A segment counts only while the very load it reaches up to is
committed. If that load is taken back, its segment is ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import md5
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators.joins import max_broadcast_rows

if TYPE_CHECKING:
    from parley.sources.store import Store

# Buckets of a new index. Each is read by one task of a load's join.
DEFAULT_BUCKETS = 256
_CONF_KEY = "parley.index.buckets"


@dataclass(frozen=True)
class KeyIndex:
    name: str
    keys: tuple[str, ...]
    types: tuple[str, ...]


EVENT_IDS = KeyIndex("event_ids", ("system_id",), ("string",))
SENDERS = KeyIndex("senders", ("site_id", "from_id"), ("bigint", "string"))
INDEXES = (EVENT_IDS, SENDERS)


def _buckets(store: Store) -> int:
    return int(store.spark.conf.get(_CONF_KEY, None) or DEFAULT_BUCKETS)


def _path(store: Store, index: KeyIndex) -> str:
    """The index's folder; another number of buckets makes another index, and each erasure another one of senders."""
    erasures = len(store.erasures()) if index == SENDERS else 0
    return f"{store.root}/_keys/{index.name}-{_buckets(store)}" + (f"-{erasures}" if erasures else "")


def _table(store: Store, index: KeyIndex) -> str:
    """The name of the index in the session's catalog, which is told of it and its segments first."""
    path = _path(store, index)
    name = f"parley_{index.name}_{md5(path.encode()).hexdigest()}"
    columns = ", ".join(f"{k} {t}" for k, t in zip(index.keys, index.types))
    location = path.replace("'", "\\'")
    store.spark.sql(f"create table if not exists {name} (kind string, {columns}, segment string) using parquet "
                    f"partitioned by (segment) clustered by ({', '.join(index.keys)}) into {_buckets(store)} buckets location '{location}'")
    if store.finished(path):  # the folder holds segments
        store.spark.sql(f"msck repair table {name}")
    return name


def _segments(store: Store, index: KeyIndex) -> list[tuple[int, str]]:
    """(last load, name) of the finished segments whose last load is still committed, in order."""
    finished = set(store.finished(f"{_path(store, index)}-finished"))
    names = [(c.load_id, f"{c.load_id}-{c.mark}") for c in store.committed()]
    return [(n, name) for n, name in names if name in finished]


def _event_keys(store: Store, index: KeyIndex, kind: str, after: int, through: int) -> DataFrame:
    rows = store.read("messages" if kind == "message" else "statuses", through)
    return rows.filter(F.col("load_id") > F.lit(after)).select(*index.keys)


def stored_keys(store: Store, index: KeyIndex, kind: str, through: int) -> list[DataFrame]:
    """The keys of the stored events of a kind up to load `through`: those indexed, if any, and the others."""
    segments = [(n, name) for n, name in _segments(store, index) if n <= through]
    if not segments:
        return [_event_keys(store, index, kind, -1, through)]
    indexed = (store.spark.table(_table(store, index))
               .filter((F.col("kind") == kind) & F.col("segment").isin([name for _, name in segments])).select(*index.keys))
    return [indexed, _event_keys(store, index, kind, segments[-1][0], through)]


def _by_bucket(rows: DataFrame, index: KeyIndex, buckets: int) -> DataFrame:
    """The distinct keys of events, a partition for each bucket, in one shuffle."""
    keys = rows.select("kind", *index.keys).repartition(buckets, *index.keys)
    return keys if index == EVENT_IDS else keys.distinct()  # an event id is stored once per kind, so only senders repeat


def extend_indexes(store: Store, added: int) -> None:
    """Add the keys of committed loads to the indexes that lack more events than may be broadcast.

    If this stops half way, the segment does not count, and the next load tries again.
    The latest load has at most ``added`` events. The store object keeps a bound of the
    events that the indexes lack, so these are counted only where they may be too many.
    """
    if store.unindexed is not None:
        store.unindexed += added
        if store.unindexed <= max_broadcast_rows(store.spark):
            return
    commit = store.committed()[-1]
    last, name = commit.load_id, f"{commit.load_id}-{commit.mark}"
    for index in INDEXES:
        segments = _segments(store, index)
        after = segments[-1][0] if segments else -1
        new = [_event_keys(store, index, kind, after, last).withColumn("kind", F.lit(kind)) for kind in ("message", "status")]
        rows = new[0].unionByName(new[1])
        store.unindexed = rows.count()
        if store.unindexed <= max_broadcast_rows(store.spark):
            return  # both lack the same loads
        keys = _by_bucket(rows, index, _buckets(store))
        table = _table(store, index)
        store.spark.sql(f"insert overwrite table {table} partition (segment = '{name}') select * from {{keys}}", keys=keys)
        store.finish(f"{_path(store, index)}-finished", name)
    store.unindexed = 0


def clear_senders(store: Store) -> None:
    """Empty all indexes of senders from before the latest erasure, which nobody reads any more."""
    store.unindexed = None
    folder = f"{store.root}/_keys"
    for name in store.finished(folder):
        if name.startswith(f"{SENDERS.name}-") and not name.endswith("-finished"):
            store.spark.createDataFrame([], "kind string").write.mode("overwrite").parquet(f"{folder}/{name}")
