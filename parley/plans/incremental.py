"""Loading landed log files into the store, one load at a time.

``load_incremental`` adds every waiting line to the store as load N, where N is
one more than the greatest load number used so far.  It writes the quarantined
lines, the files taken and the new messages and statuses, then the sites they
bring and the labels computed from the rows just written, and finally the commit
marker.
Each write replaces load N's partition, so running the load again after it
stopped at any point ends exactly as one uninterrupted load would.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators import metrics, validate
from parley.operators.joins import materialize, materialize_table, remove_made
from parley.plans import load as plan
from parley.plans import site_stats
from parley.plans.erasure import complete_erasure
from parley.sources import logfiles
from parley.sources.key_index import SENDERS, extend_indexes
from parley.sources.landing import waiting_lines
from parley.sources.store import Store

REFUSED_REASONS = ("malformed", "bad_value")
# Decompressed lines that are read by one task at a time.
LINES_BYTES = 16 << 20


class LoadRefused(Exception):
    """A strict load met lines it will not skip; nothing was written."""

    def __init__(self, load_id: int, lines: DataFrame, count: int):
        super().__init__(f"load {load_id} refused: {count} malformed or bad-value line(s)")
        self.load_id = load_id
        self.lines = lines
        self.count = count


def waiting_files(store: Store, log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Registry rows of the files that have lines and that no committed load took yet.

    A file with lines that the registry lacks has a row, too, with nothing but its file_id.
    """
    taken = store.read("files").select("file_id")
    with_lines = log_lines.select("file_id").distinct()
    return with_lines.join(taken, "file_id", "left_anti").join(log_files, "file_id", "left")


def next_load_id(store: Store, log_files: DataFrame) -> int:
    undone = [n for n, _ in store.undone()]
    registry = log_files.filter(~F.col("load_id").isin(undone)).agg(F.max("load_id")).first()[0] or 0
    return 1 + max(store.last_load_id(), registry)


def _write_together(store: Store, load_id: int, step: Callable[[str], None], tables: dict[str, Callable[[], DataFrame]]) -> None:
    """Write tables that don't need each other at the same time, as each is too small to fill a cluster."""
    with ThreadPoolExecutor(len(tables)) as pool:
        writes = {name: pool.submit(inheritable_thread_target(store.spark)(lambda name=name, rows=rows: store.write(name, load_id, rows())))
                  for name, rows in tables.items()}
    for name, write in writes.items():
        write.result()
        step(name)


def load_incremental(store: Store, log_files: DataFrame, log_lines: DataFrame, *,
                     strict: bool = False, load_id: int | None = None, batch: str | None = None,
                     on_step: Callable[[str, int], None] | None = None) -> int:
    """Load the waiting lines as one load; return its number.

    ``strict`` refuses the load (raising LoadRefused, writing nothing) when a
    line is malformed or has a bad value; otherwise such lines are quarantined.
    ``load_id`` fixes the load number (a stream maps each batch to one); when
    that load is already committed nothing is done.  ``batch`` names the stream
    batch and is kept with the commit.  ``on_step`` is called with
    the name of each step and the load number once the step's rows are durably
    written (for progress reporting).
    """
    complete_erasure(store)
    n = load_id if load_id is not None else next_load_id(store, log_files)

    def step(name: str) -> None:
        if on_step is not None:
            on_step(name, n)

    if store.is_committed(n):
        return n
    state = store.state(through=n - 1)
    files = materialize(waiting_files(store, log_files, log_lines))
    # The waiting files are few, so their lines are picked without moving any.
    lines = waiting_lines(files, validate.spread_narrow_input(log_lines))
    files = files.filter(F.col("path").isNotNull())
    load = plan.plan_load(state, lines, n, files, spread=False)

    if strict:
        refused = (load.judged.filter(F.col("reason").isin(*REFUSED_REASONS))
                   .select("file_id", "line_no", "reason"))
        count = refused.count()
        if count:
            raise LoadRefused(n, refused, count)

    load.first_events()
    load.line_count()
    _write_together(store, n, step, {
        "quarantine": load.rejected,
        "files": lambda: files.withColumn("load_id", F.lit(n).cast("long")),
        "messages": load.new_messages,
        "statuses": load.new_statuses,
    })
    # Sites and labels are computed from the rows as written, never from the
    # lazily recomputed anti join (which would find them stored and come out empty).
    written_messages, written_statuses = store.read_load("messages", n), store.read_load("statuses", n)
    known, before = store.known_sites(n - 1), store.first_online(n - 1)
    _write_together(store, n, step, {
        "sites": lambda: plan.new_sites(state, written_messages, written_statuses, known).withColumn("load_id", F.lit(n).cast("long")),
        "chats": lambda: plan.new_labels(state, written_messages, written_statuses, n, first_online_before=before,
                                         first_is_small=store.has_figures()),
    })
    stats = site_stats.load_stats(written_messages, written_statuses, store.read_load("chats", n),
                                  state.stored_keys(SENDERS, "message"), state.stored_keys(SENDERS, "status"), load.line_count())
    store.write("site_stats", n, stats)
    step("site_stats")
    store.commit(n, batch=batch)
    step("commit")
    extend_indexes(store, load.line_count())
    remove_made(store.spark, load.made)
    return n


def load_paths(store: Store, paths: Iterable[str | tuple[str, str]], **options) -> int:
    """Load the log files that ``paths`` name as one load; return its number.

    For users without a registry of landed files.  A path may be a glob, and is gzip unless
    a pair (path, 'txt') says otherwise.  Lines arrive in the order in which the files are
    named.  A path without a file stops the load before it begins.  ``options`` are those of
    ``load_incremental``.
    """
    taken = store.read("files").agg(F.max("file_id")).first()[0] or 0
    registry = logfiles.register_as(store.spark, paths, taken)
    made: list[str] = []
    try:
        # One task decompresses a gzip file, but many judge its lines.
        lines = materialize_table(logfiles.read_registered(store.spark, registry), "log-lines", made, row_group_bytes=LINES_BYTES)
        return load_incremental(store, registry, lines, **options)
    finally:
        remove_made(store.spark, made)


def undo_last_load(store: Store) -> int:
    """Take the latest load back out of the store; return its number, or 0 if there is none.

    Its events and labels go, its files wait to be loaded again, and messages that only
    it labeled are unlabeled again.  The next load gets the number anew.
    """
    if not store.last_load_id():
        return 0
    commit = store.committed()[-1]
    store.take_back(commit)
    return commit.load_id


def labeled_messages(store: Store) -> DataFrame:
    """Every stored message with its label: system_id, from_id, site_id, timestamp,
    load_id, chat and label_load_id (null while unlabeled)."""
    labels = store.read("chats").select(F.col("message_id").alias("system_id"), "chat",
                                        F.col("load_id").alias("label_load_id"))
    return store.read("messages").join(labels, "system_id", "left")


def store_summary(store: Store) -> DataFrame:
    """site_summary over the committed store, summed from the per-load site figures."""
    return site_stats.summary_from_stats(store.stats())


def store_summary_recomputed(store: Store) -> DataFrame:
    """site_summary over the committed store, recomputed from its event and label tables."""
    return metrics.site_summary(store.read("messages"), store.read("statuses"), store.read("chats"))


def write_report(summary: DataFrame, path: str) -> None:
    """Write the report lines as text, in ascending site order, replacing any earlier report.

    The lines are range-partitioned by site and sorted, so the part files, read
    in name order, hold the lines in site order without funnelling them through
    one task.
    """
    report = metrics.site_report(summary)
    report.select("value").write.mode("overwrite").text(path)
