"""The event store: Parquet tables partitioned by load, with a commit marker per load.

Layout under the store's root folder::

    messages/load_id=N/part-*.parquet     events a load added
    statuses/load_id=N/...
    chats/load_id=N/...                   labels a load wrote
    sites/load_id=N/...                   sites a load saw first
    site_stats/load_id=N/...              per-site figures of a load (report, first online)
    quarantine/load_id=N/...              lines a load set aside, with the reason
    files/load_id=N/...                   landed files a load took in
    _loads/load_id=N/...                  commit marker, written last
    _undone/N-<mark>                      names a commit that was taken back
    _keys/...                             stored keys by bucket (see parley.sources.key_index)
    erased/request=N/...                  ids of erased messages (see parley.plans.erasure)

Load N writes each of its partitions in overwrite mode, so a load that stopped
part way and is run again replaces whatever it wrote before instead of adding to
it.  Readers only see loads whose marker exists, and a load only reads earlier
loads, so a stopped load is invisible and a retried one computes the same rows.
One writer at a time is assumed.

Taking the latest load back needs one step, too: a file that names the mark of its
commit. The next load has the same number and another mark.

A store can also be opened over existing tables (``Store.over``): their loads
count as committed and are read where they are, never rewritten, and new loads
go under the store's root.
"""

from __future__ import annotations

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley import schemas
from parley.plans.load import StoreState
from parley.session import no_rows
from parley.sources import key_index

LOADS = T.StructType([
    T.StructField("kind", T.StringType()),
    # Least load_id of a stored message without a label after this load; null if none.
    T.StructField("unlabeled_from", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    # Tells this commit from others under the same number.
    T.StructField("mark", T.StringType()),
    # The stream batch that the load stands for; null if it was made by hand.
    T.StructField("batch", T.StringType()),
    T.StructField("load_id", T.LongType()),
])

_BASE_MARK = "base"


class Commit(NamedTuple):
    load_id: int
    unlabeled_from: int | None = None
    mark: str = ""
    batch: str | None = None


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def is_written(spark: SparkSession, folder: str) -> bool:
    """True once a write to ``folder`` has finished; the folder itself exists earlier."""
    return path_exists(spark, f"{folder}/_SUCCESS")


class Store:
    """A store rooted at ``root`` (any Hadoop file system path)."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self._base_loads: tuple[int, int | None] | None = None
        self._committed: list[Commit] | None = None
        # A bound of the number of events that the key indexes lack, once it is known.
        self.unindexed: int | None = None
        self._hide_undone_base()

    def _hide_undone_base(self) -> None:
        """Leave out the base loads that were taken back, which are always the latest ones."""
        undone = [n for n, mark in self.undone() if mark == _BASE_MARK] if self.base else []
        if undone:
            self.base = {name: rows.filter(F.col("load_id") < F.lit(min(undone))) for name, rows in self.base.items()}
            self._base_loads = None

    @classmethod
    def over(cls, spark: SparkSession, root: str, messages: DataFrame, statuses: DataFrame,
             chats: DataFrame, files: DataFrame | None = None) -> "Store":
        """A store whose earlier loads are the given tables (each with a load_id column).

        The tables stay where they are and are only read; loads after them are
        written under ``root``.  ``files`` is a registry of landed files, whose
        rows with a load_id count as taken by that load.
        """
        base = {"messages": messages, "statuses": statuses, "chats": chats}
        if files is not None:
            base["files"] = files.filter(F.col("load_id").isNotNull())
        return cls(spark, root, base)

    def base_loads(self) -> tuple[int, int | None]:
        """(greatest load_id of the base tables, 0) -- computed once per store object.

        The second value marks the base as possibly holding unlabeled messages in
        any load: base tables are not partitioned by load, so there is nothing to
        prune and they are anti-joined with their labels lazily, inside the job
        that labels them.
        """
        if self._base_loads is None:
            if not self.base:
                self._base_loads = (0, None)
            else:
                ids = None
                for df in self.base.values():
                    part = df.select("load_id")
                    ids = part if ids is None else ids.union(part)
                self._base_loads = (ids.agg(F.max("load_id")).first()[0] or 0, 0)
        return self._base_loads

    # -- paths -------------------------------------------------------------
    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def partition_path(self, table: str, load_id: int) -> str:
        return f"{self.table_path(table)}/load_id={int(load_id)}"

    # -- reading -----------------------------------------------------------
    def _read_all(self, table: str, schema: T.StructType) -> DataFrame:
        path = self.table_path(table)
        if not path_exists(self.spark, path):
            return no_rows(self.spark, schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)

    def loads(self) -> DataFrame:
        """Committed loads: kind, unlabeled_from, committed_at, load_id."""
        return self._read_all("_loads", LOADS)

    def committed(self) -> list[Commit]:
        """The committed loads, in load order (one row per load).

        The base tables, if any, appear as one entry: their greatest load.
        """
        if self._committed is None:
            self._committed = []
            if path_exists(self.spark, self.table_path("_loads")):
                undone = set(self.undone())
                rows = self.loads().select("load_id", "unlabeled_from", F.coalesce("mark", F.lit("")), "batch").orderBy("load_id").collect()
                self._committed = [Commit(*r) for r in rows if (r[0], r[2]) not in undone]
        own = list(self._committed)
        if self.base:
            return [Commit(*self.base_loads(), mark=_BASE_MARK)] + own
        return own

    def last_load_id(self) -> int:
        done = self.committed()
        return done[-1].load_id if done else 0

    def batch_of(self, load_id: int) -> str | None:
        """The stream batch that a committed load stands for."""
        return next((c.batch for c in self.committed() if c.load_id == load_id), None)

    def undone(self) -> list[tuple[int, str]]:
        """(load_id, mark) of every commit that was taken back."""
        names = (name.partition("-") for name in self.finished(self.table_path("_undone")))
        return [(int(n), mark) for n, _, mark in names]

    def finished(self, folder: str) -> list[str]:
        """The names noted in ``folder`` with ``finish``."""
        path, fs = _hadoop_path(self.spark, folder)
        return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []

    def finish(self, folder: str, name: str) -> None:
        """Note in ``folder`` that the step ``name`` is complete: an empty file, there or not there."""
        path, fs = _hadoop_path(self.spark, f"{folder}/{name}")
        fs.create(path, True).close()

    def read(self, table: str, through: int | None = None) -> DataFrame:
        """Rows of ``table`` from committed loads up to ``through`` (default: all committed).

        The bound is a filter on the partition column, so earlier loads are read
        and later or unfinished ones are pruned without being listed in full.
        """
        if through is None:
            through = self.last_load_id()
        schema = schemas.STORE_TABLES[table]
        rows = self._read_all(table, schema)
        if table in self.base:
            rows = self.base[table].select(*[f.name for f in schema.fields]).unionByName(rows)
        return rows.filter(F.col("load_id") <= F.lit(through))

    def read_load(self, table: str, load_id: int) -> DataFrame:
        """The rows load ``load_id`` wrote to ``table``, committed or not (for the load itself)."""
        path = self.partition_path(table, load_id)  # listed alone, however many loads there are
        if not path_exists(self.spark, path):
            return no_rows(self.spark, schemas.STORE_TABLES[table])
        return self.spark.read.schema(schemas.STORE_TABLES[table]).option("basePath", self.table_path(table)).parquet(path)

    def stats(self, through: int | None = None) -> DataFrame:
        """site_stats rows of the committed loads up to ``through``.

        For a store opened over existing tables, their figures are computed once
        and kept as the stats of their last load.
        """
        if not self.has_figures():
            from parley.plans.site_stats import full_stats
            stats = full_stats(self.base["messages"], self.base["statuses"], self.base["chats"])
            self.write("site_stats", self.base_loads()[0], stats)
        return self.read("site_stats", through)

    def has_figures(self) -> bool:
        """False while the tables that the store was opened over have no site figures yet."""
        return not self.base or is_written(self.spark, self.partition_path("site_stats", self.base_loads()[0]))

    def first_online(self, through: int) -> DataFrame:
        """site_id, first_online over the statuses of the committed loads up to ``through``.

        Read from the per-load site figures; while a base store has no figures
        yet, its part is the least online time of its statuses instead (no full
        figures are computed just for this).
        """
        from parley.operators.presence import first_online
        from parley.plans.site_stats import first_online_from_stats
        if not self.base:
            return first_online_from_stats(self.stats(through))
        last, _ = self.base_loads()
        if self.has_figures():
            return first_online_from_stats(self.stats(through))
        own = self._read_all("site_stats", schemas.SITE_STATS).filter(
            (F.col("load_id") > F.lit(last)) & (F.col("load_id") <= F.lit(through)))
        both = (first_online(self.base["statuses"].filter(F.col("load_id") <= F.lit(through)))
                .unionByName(first_online_from_stats(own)))
        return both.groupBy("site_id").agg(F.min("first_online").alias("first_online"))

    def known_sites(self, through: int) -> DataFrame:
        """site_id of every site with a stored event in the committed loads up to ``through``.

        Read from the per-load site figures (one row per site and load), not from
        the event tables; a base store without figures yet contributes its own
        site columns.
        """
        stats = self._read_all("site_stats", schemas.SITE_STATS).filter(F.col("events") > 0)
        if not self.base:
            return stats.filter(F.col("load_id") <= F.lit(through)).select("site_id").distinct()
        last, _ = self.base_loads()
        if self.has_figures():
            return stats.filter(F.col("load_id") <= F.lit(through)).select("site_id").distinct()
        own = stats.filter((F.col("load_id") > F.lit(last)) & (F.col("load_id") <= F.lit(through)))
        base = [self.base[t].filter(F.col("load_id") <= F.lit(through)).select("site_id").distinct()
                for t in ("messages", "statuses")]
        return base[0].union(base[1]).union(own.select("site_id").distinct()).distinct()

    def read_written(self, table: str) -> DataFrame:
        """Every row written to ``table``, committed or not (for the writer itself)."""
        return self._read_all(table, schemas.STORE_TABLES[table])

    def state(self, through: int | None = None) -> StoreState:
        """The store as load ``through + 1`` sees it."""
        done = [c for c in self.committed() if through is None or c.load_id <= through]
        last = done[-1].load_id if done else 0
        unlabeled_from = done[-1].unlabeled_from if done else None
        messages = self.read("messages", last)
        chats = self.read("chats", last)
        if unlabeled_from is None:
            unlabeled = no_rows(self.spark, schemas.MESSAGES)
        else:
            # A label is written by its message's load or a later one, so only
            # loads from unlabeled_from on can hold unlabeled messages.
            recent = F.col("load_id") >= F.lit(unlabeled_from)
            labeled = chats.filter(recent).select(F.col("message_id").alias("system_id"))
            unlabeled = messages.filter(recent).join(labeled, "system_id", "left_anti")
        return StoreState(messages=messages, statuses=self.read("statuses", last), chats=chats,
                          last_load_id=last, unlabeled=unlabeled,
                          keys=lambda index, kind: self._taken_keys(index, kind, last))

    def _taken_keys(self, index: key_index.KeyIndex, kind: str, through: int) -> list[DataFrame]:
        """The stored keys, and with event ids those of erased messages, which stay taken."""
        keys = key_index.stored_keys(self, index, kind, through)
        return [*keys, self.erased_ids()] if index == key_index.EVENT_IDS and kind == "message" and self.erasures() else keys

    def erasures(self) -> list[str]:
        """The numbers of the erasures so far: 1, 2, 3, ..."""
        return self.finished(self.table_path("_erasures"))

    def erased_ids(self) -> DataFrame:
        """system_id of every message that was erased."""
        return self._read_all("erased", T.StructType([T.StructField("system_id", T.StringType())])).select("system_id")

    # -- writing -----------------------------------------------------------
    def write(self, table: str, load_id: int, rows: DataFrame) -> None:
        """Replace load ``load_id``'s partition of ``table`` with ``rows``."""
        columns = [f.name for f in schemas.STORE_TABLES[table].fields if f.name != "load_id"]
        (rows.select(*columns).write.mode("overwrite")
         .parquet(self.partition_path(table, load_id)))

    def commit(self, load_id: int, kind: str = "load", unlabeled_from: int | None = None, batch: str | None = None) -> None:
        """Publish load ``load_id``: from now on readers see its rows."""
        commit = Commit(load_id, unlabeled_from, uuid4().hex, batch)
        marker = self.spark.range(0, 1, numPartitions=1).select(
            F.lit(kind).alias("kind"), F.lit(unlabeled_from).cast("long").alias("unlabeled_from"), F.lit(commit.mark).alias("mark"),
            F.lit(batch).cast("string").alias("batch"), F.current_timestamp().alias("committed_at"))
        marker.write.mode("overwrite").parquet(self.partition_path("_loads", load_id))
        if self._committed is not None and all(c.load_id < load_id for c in self._committed):
            self._committed.append(commit)
        else:
            self._committed = None

    def take_back(self, commit: Commit) -> None:
        """Hide the latest load from all readers, then empty its partitions.

        Should this stop before the end, the load is either still there in full, or gone
        with some of its files left behind, which nobody reads and the next load replaces.
        """
        self.finish(self.table_path("_undone"), f"{commit.load_id}-{commit.mark}")
        self.refresh()
        self.unindexed = None  # the load's segment, if any, no longer counts
        if commit.mark == _BASE_MARK:
            self._hide_undone_base()
            return
        for table, schema in schemas.STORE_TABLES.items():
            self.write(table, commit.load_id, self.spark.createDataFrame([], schema))

    def is_committed(self, load_id: int) -> bool:
        if self.base and load_id <= self.base_loads()[0]:
            return True
        # The marker's one file appears when its write is complete, the folder before.
        path, fs = _hadoop_path(self.spark, f"{self.partition_path('_loads', load_id)}/part-*")
        if not fs.globStatus(path) or load_id not in [n for n, _ in self.undone()]:
            return bool(fs.globStatus(path))
        self.refresh()  # committed again since it was taken back?
        return load_id in [c.load_id for c in self.committed()]

    def refresh(self) -> None:
        """Forget the cached list of committed loads (after another writer committed)."""
        self._committed = None
