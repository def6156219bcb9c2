"""Planning one load: which lines it rejects, which events and labels it adds.

A load takes a set of landed lines and adds to the store:

* the lines that cannot be events, with their reason (quarantine);
* per kind, the first accepted line of every id in arrival order, unless the
  store already holds that id for that kind (insert-if-absent);
* a label for every message that has none yet, decided with the statuses
  known by then (stored ones plus this load's).  Labels are final: a message
  labeled before keeps its label, even when this load brings an earlier online
  status for its site.

Everything here is lazy DataFrames except the judged lines, which are
checkpointed once so that the lines are parsed a single time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators import dedup, presence, validate
from parley.operators.joins import bounded, materialize_table
from parley.sources.key_index import EVENT_IDS, KeyIndex
from parley.sources.landing import ARRIVAL_COLUMNS

JUDGED_COLUMNS = ("file_id", "line_no", "landed_at", "reason", "kind", "system_id",
                  "from_id", "site_id", "status", "timestamp", "value")


@dataclass
class StoreState:
    """The store as a load sees it: every row committed before the load."""

    messages: DataFrame
    statuses: DataFrame
    chats: DataFrame
    last_load_id: int
    # Stored messages without a label.  None means: find them with an anti join
    # of messages and chats.
    unlabeled: DataFrame | None = None
    # Tables of the stored keys of an index and event kind.  None means: the event tables themselves.
    keys: Callable[[KeyIndex, str], Sequence[DataFrame]] | None = None

    def stored_keys(self, index: KeyIndex, kind: str) -> Sequence[DataFrame]:
        if self.keys is not None:
            return self.keys(index, kind)
        return [(self.messages if kind == "message" else self.statuses).select(*index.keys)]

    def unlabeled_messages(self) -> DataFrame:
        if self.unlabeled is not None:
            return self.unlabeled
        labeled = self.chats.select(F.col("message_id").alias("system_id"))
        return self.messages.join(labeled, "system_id", "left_anti")


def greatest_load_id(*tables: DataFrame) -> int:
    """Greatest load_id over the given tables (0 when all are empty)."""
    values = [t.agg(F.max("load_id")).first()[0] for t in tables]
    return max([v for v in values if v is not None], default=0)


def judge_lines(lines: DataFrame, keep_all_values: bool = False,
                made: list[str] | None = None, spread: bool = True) -> DataFrame:
    """Judged lines (file_id, line_no, landed_at, reason, the decoded columns and value),
    written once as a Parquet table so that the lines are parsed a single time.

    The raw text is kept only for rejected lines unless ``keep_all_values``, and
    a file's path is not repeated on every line, so the table stays a small
    fraction of the input.
    """
    judged = validate.judge(lines, spread)
    value = F.col("value") if keep_all_values else F.when(F.col("reason") != "ok", F.col("value"))
    return materialize_table(judged.select(*[c for c in JUDGED_COLUMNS if c != "value"],
                                           value.alias("value")), "judged-lines", made)


@dataclass
class LoadPlan:
    load_id: int
    judged: DataFrame
    state: StoreState
    files: DataFrame
    _first: DataFrame | None = None
    # Intermediate folders written for this load (removed by the load once committed).
    made: list[str] | None = None
    _lines: int | None = None

    def line_count(self) -> int:
        """The number of the load's lines, which bounds that of its events, ids and senders."""
        if self._lines is None:
            self._lines = self.judged.count()
        return self._lines

    @property
    def decoded(self) -> DataFrame:
        return self.judged.filter(F.col("reason") == "ok")

    def first_events(self) -> DataFrame:
        """First arrival per (kind, system_id) among the load's accepted lines, computed
        once for both kinds and checkpointed."""
        if self._first is None:
            self._first = materialize_table(dedup.first_arrival(
                self.decoded, ["kind", "system_id"], ARRIVAL_COLUMNS,
                ["from_id", "site_id", "status", "timestamp"]), "first-events", self.made)
        return self._first

    def rejected(self) -> DataFrame:
        """Quarantine rows: file_id, line_no, path, value, reason, load_id."""
        paths = bounded(self.files.select("file_id", "path"), derived=False)
        return (self.judged.filter(F.col("reason") != "ok").join(paths, "file_id", "left")
                .select("file_id", "line_no", "path", "value", "reason",
                        F.lit(self.load_id).cast("long").alias("load_id")))

    def first_messages(self) -> DataFrame:
        """First arrival per message id among the load's lines (the store is not consulted)."""
        return self.first_events().filter(F.col("kind") == "message").drop("kind", "status")

    def first_statuses(self) -> DataFrame:
        return self.first_events().filter(F.col("kind") == "status").drop("kind")

    def new_messages(self) -> DataFrame:
        """Messages the load adds: system_id, from_id, site_id, timestamp, load_id."""
        fresh = dedup.absent_from(self.first_messages(), self.state.stored_keys(EVENT_IDS, "message"),
                                  batch_materialized=True, at_most=self.line_count())
        return fresh.select("system_id", "from_id", "site_id", "timestamp",
                            F.lit(self.load_id).cast("long").alias("load_id"))

    def new_statuses(self) -> DataFrame:
        """Statuses the load adds: system_id, from_id, site_id, status, timestamp, load_id."""
        fresh = dedup.absent_from(self.first_statuses(), self.state.stored_keys(EVENT_IDS, "status"),
                                  batch_materialized=True, at_most=self.line_count())
        return fresh.select("system_id", "from_id", "site_id", "status", "timestamp",
                            F.lit(self.load_id).cast("long").alias("load_id"))


def plan_load(state: StoreState, lines: DataFrame, load_id: int, files: DataFrame, spread: bool = True) -> LoadPlan:
    """Plan load ``load_id`` of ``lines`` (file_id, line_no, value, landed_at) onto ``state``;
    ``files`` is the registry of the lines' files (file_id, path, ...).  ``spread`` as in validate.judge."""
    made: list[str] = []
    return LoadPlan(load_id=load_id, judged=judge_lines(lines, made=made, spread=spread), state=state, files=files, made=made)


def new_labels(state: StoreState, new_messages: DataFrame, new_statuses: DataFrame,
               load_id: int, first_online_before: DataFrame | None = None, first_is_small: bool = False) -> DataFrame:
    """Labels written by load ``load_id``: message_id, site_id, chat, load_id.

    Candidates are the stored messages without a label plus the new messages;
    the known statuses are the stored ones plus the new ones.  When the stored
    statuses' first online time per site is at hand (``first_online_before``:
    site_id, first_online), the stored statuses are not read again.  ``first_is_small``
    says that these times come from per-site figures, not from all stored statuses.
    """
    cols = ["system_id", "site_id", "timestamp"]
    candidates = state.unlabeled_messages().select(*cols).unionByName(new_messages.select(*cols))
    if first_online_before is None:
        known = (state.statuses.select("site_id", "status", "timestamp")
                 .unionByName(new_statuses.select("site_id", "status", "timestamp")))
        return presence.label(candidates, known, load_id)
    first = (first_online_before.select("site_id", "first_online")
             .unionByName(presence.first_online(new_statuses))
             .groupBy("site_id").agg(F.min("first_online").alias("first_online")))
    return presence.label_with_first_online(candidates, first, load_id, derived=not first_is_small)


def new_sites(state: StoreState, new_messages: DataFrame, new_statuses: DataFrame,
              known_sites: DataFrame | None = None) -> DataFrame:
    """Sites of the new events that the store has never seen: site_id.

    ``known_sites`` (site_id) names the stored sites when at hand, so the event
    tables need not be scanned for them.
    """
    fresh = new_messages.select("site_id").distinct().union(new_statuses.select("site_id").distinct()).distinct()
    if known_sites is None:
        known_sites = (state.messages.select("site_id").distinct()
                       .union(state.statuses.select("site_id").distinct()))
    return fresh.join(known_sites, "site_id", "left_anti")
