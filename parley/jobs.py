"""Ready-to-run jobs over a table folder.

A table folder holds the landing area and a store as one Parquet table each:
``log_files.parquet``, ``log_lines.parquet``, ``messages.parquet``,
``statuses.parquet`` and ``chats.parquet``.  Every job takes a session and
such a folder and returns a DataFrame.  Jobs that load data never write into
the folder: they bring its store into a new store under the session's shared
checkpoint folder and load there.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley import schemas
from parley.operators import audit, dedup, metrics, presence, sessions, validate
from parley.plans import incremental, load as plan
from parley.plans.merge import merge_stores as merge
from parley.plans.rebuild import rebuild_store
from parley.session import apply_required_conf, work_dir
from parley.sources import landing
from parley.sources.store import Store

# Period of site_summary_between: March 2026, UTC.
PERIOD_START = datetime(2026, 3, 1, tzinfo=timezone.utc)
PERIOD_END = datetime(2026, 4, 1, tzinfo=timezone.utc)
# The load after which site_report_as_of_load shows the report.
REPORTED_LOAD = 5

_SCHEMAS = {
    "log_files": schemas.LOG_FILES,
    "log_lines": schemas.LOG_LINES,
    "messages": schemas.MESSAGES,
    "statuses": schemas.STATUSES,
    "chats": schemas.CHATS,
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a table folder, read with its fixed schema."""
    apply_required_conf(spark)
    return landing.read_table(spark, f"{folder.rstrip('/')}/{name}.parquet", _SCHEMAS[name])


def _store_tables(spark, folder):
    return (table(spark, folder, "messages"), table(spark, folder, "statuses"),
            table(spark, folder, "chats"))


def _lines_with_files(spark, folder) -> DataFrame:
    """Every waiting line with its file's path and landed_at (arrival order)."""
    return landing.landed_lines(table(spark, folder, "log_files"), table(spark, folder, "log_lines"))


# -- scans and line judgement ---------------------------------------------------

def scan_text_log(spark, folder):
    return landing.scan_log(table(spark, folder, "log_files"), table(spark, folder, "log_lines"), "txt")


def scan_gzip_log(spark, folder):
    return landing.scan_log(table(spark, folder, "log_files"), table(spark, folder, "log_lines"), "gzip")


def validate_events(spark, folder):
    return validate.validate_events(table(spark, folder, "log_lines"))


def rejected_events(spark, folder):
    return validate.rejected_events(table(spark, folder, "log_lines"))


def decode_events(spark, folder):
    return validate.decode_events(table(spark, folder, "log_lines"))


def route_events(spark, folder):
    return validate.route_events(table(spark, folder, "log_lines"))


def project_messages(spark, folder):
    return validate.project_messages(validate.decode_events(table(spark, folder, "log_lines")))


def project_statuses(spark, folder):
    return validate.project_statuses(validate.decode_events(table(spark, folder, "log_lines")))


def _first_arrivals(spark, folder, kind):
    decoded = validate.decode_events(_lines_with_files(spark, folder), keep=landing.ARRIVAL_COLUMNS)
    first = dedup.dedup_kind(decoded, kind, landing.ARRIVAL_COLUMNS)
    columns = dedup.MESSAGE_COLUMNS if kind == "message" else dedup.STATUS_COLUMNS
    return first.select(*columns, "file_id", "line_no")


def dedup_messages(spark, folder):
    return _first_arrivals(spark, folder, "message")


def dedup_statuses(spark, folder):
    return _first_arrivals(spark, folder, "status")


# -- presence and labels --------------------------------------------------------

def filter_online_statuses(spark, folder):
    return presence.online_statuses(table(spark, folder, "statuses")).select(
        "system_id", "from_id", "site_id", "timestamp", "load_id")


def first_online_per_site(spark, folder):
    return presence.first_online_per_site(table(spark, folder, "statuses"))


def asof_last_online(spark, folder):
    return presence.asof_last_online(table(spark, folder, "messages"), table(spark, folder, "statuses"))


def classify_messages(spark, folder):
    return presence.classify_messages(table(spark, folder, "messages"), table(spark, folder, "statuses"))


def label_drift_audit(spark, folder):
    return audit.label_drift_audit(*_store_tables(spark, folder))


def unlabeled_messages(spark, folder):
    return audit.unlabeled_messages(table(spark, folder, "messages"), table(spark, folder, "chats"))


def sites_never_online(spark, folder):
    return metrics.sites_never_online(table(spark, folder, "messages"), table(spark, folder, "statuses"))


def operator_sessions(spark, folder):
    return sessions.operator_sessions(table(spark, folder, "statuses"))


def site_coverage_gaps(spark, folder):
    return sessions.site_coverage_gaps(table(spark, folder, "messages"), table(spark, folder, "statuses"))


def operators_online_at_message(spark, folder):
    return sessions.operators_online_at_message(*_store_tables(spark, folder))


def visitor_conversations(spark, folder):
    return sessions.visitor_conversations(table(spark, folder, "messages"), table(spark, folder, "chats"))


def visitor_cohorts(spark, folder):
    return sessions.visitor_cohorts(table(spark, folder, "messages"))


# -- per-site metrics -------------------------------------------------------------

def site_summary(spark, folder):
    return metrics.site_summary(*_store_tables(spark, folder))


def site_report(spark, folder):
    return metrics.site_report(site_summary(spark, folder))


def site_report_as_of_load(spark, folder):
    """The report as it stood right after load REPORTED_LOAD."""
    stored = [rows.filter(F.col("load_id") <= REPORTED_LOAD) for rows in _store_tables(spark, folder)]
    return metrics.site_report(metrics.site_summary(*stored))


def analyze_stored(spark, folder):
    """The report over the stored tables and stored labels, reading no log.

    The report lines are written as text, in site order, to a new folder under
    the shared checkpoint folder; the returned rows are the report.  No stored
    table changes.
    """
    summary = site_summary(spark, folder)
    incremental.write_report(summary, work_dir(spark, "analyze_stored"))
    return metrics.site_report(summary)


def emails_per_site(spark, folder):
    return metrics.emails_per_site(table(spark, folder, "chats"))


def chats_per_site(spark, folder):
    return metrics.chats_per_site(table(spark, folder, "chats"))


def operators_per_site(spark, folder):
    return metrics.operators_per_site(table(spark, folder, "statuses"))


def visitors_per_site(spark, folder):
    return metrics.visitors_per_site(table(spark, folder, "messages"))


def site_dimension(spark, folder):
    return metrics.site_dimension(table(spark, folder, "messages"), table(spark, folder, "statuses"))


def site_summary_by_load(spark, folder):
    return metrics.site_summary_by_load(*_store_tables(spark, folder))


def site_summary_between(spark, folder):
    return metrics.site_summary_between(*_store_tables(spark, folder), PERIOD_START, PERIOD_END)


def hourly_site_activity(spark, folder):
    return metrics.hourly_site_activity(*_store_tables(spark, folder))


def visitor_activity(spark, folder):
    return metrics.visitor_activity(table(spark, folder, "messages"), table(spark, folder, "chats"))


def operator_activity(spark, folder):
    return metrics.operator_activity(table(spark, folder, "statuses"))


def approx_visitors_per_site(spark, folder):
    return metrics.approx_distinct_senders(table(spark, folder, "messages"), "visitors_estimate")


def approx_operators_per_site(spark, folder):
    return metrics.approx_distinct_senders(table(spark, folder, "statuses"), "operators_estimate")


def approx_site_summary(spark, folder):
    return metrics.approx_site_summary(*_store_tables(spark, folder))


def shared_id_kinds(spark, folder):
    return audit.shared_id_kinds(table(spark, folder, "messages"), table(spark, folder, "statuses"))


def store_integrity_check(spark, folder):
    return audit.store_integrity_check(*_store_tables(spark, folder))


def load_history(spark, folder):
    return audit.load_history(table(spark, folder, "log_files"), *_store_tables(spark, folder))


# -- the landing area -------------------------------------------------------------

def pending_log_files(spark, folder):
    return audit.pending_log_files(table(spark, folder, "log_files"), table(spark, folder, "log_lines"))


def redelivered_files(spark, folder):
    return audit.redelivered_files(table(spark, folder, "log_files"))


def rejected_reason_counts(spark, folder):
    judged = validate.judge(table(spark, folder, "log_lines"))
    return audit.rejected_reason_counts(judged, table(spark, folder, "log_files"))


def per_file_event_counts(spark, folder):
    judged = validate.judge(table(spark, folder, "log_lines"))
    return audit.per_file_event_counts(judged, table(spark, folder, "log_files"))


def conflicting_duplicate_ids(spark, folder):
    decoded = validate.decode_events(_lines_with_files(spark, folder), keep=landing.ARRIVAL_COLUMNS)
    return audit.conflicting_duplicate_ids(decoded)


def replayed_event_ids(spark, folder):
    decoded = plan.judge_lines(_lines_with_files(spark, folder)).filter(F.col("reason") == "ok")
    return audit.replayed_event_ids(decoded, table(spark, folder, "messages"), table(spark, folder, "statuses"))


# -- the next load, planned without writing --------------------------------------------

def _next_load(spark, folder) -> plan.LoadPlan:
    """The load that would take every waiting line, over the folder's store."""
    messages, statuses, chats = _store_tables(spark, folder)
    log_files = table(spark, folder, "log_files")
    last = plan.greatest_load_id(messages, statuses, chats, log_files)
    state = plan.StoreState(messages=messages, statuses=statuses, chats=chats, last_load_id=last)
    lines = landing.landed_lines(log_files, table(spark, folder, "log_lines"))
    return plan.plan_load(state, lines, last + 1, log_files)


def append_new_messages(spark, folder):
    return _next_load(spark, folder).new_messages()


def append_new_statuses(spark, folder):
    return _next_load(spark, folder).new_statuses()


def append_new_sites(spark, folder):
    load = _next_load(spark, folder)
    return plan.new_sites(load.state, load.new_messages(), load.new_statuses())


def append_new_labels(spark, folder):
    load = _next_load(spark, folder)
    return plan.new_labels(load.state, load.new_messages(), load.new_statuses(), load.load_id)


def late_arrivals(spark, folder):
    load = _next_load(spark, folder)
    return audit.late_arrivals(load.new_messages(), load.new_statuses(),
                               load.state.messages, load.state.statuses)


def load_audit(spark, folder):
    load = _next_load(spark, folder)
    new_messages, new_statuses = load.new_messages(), load.new_statuses()
    return audit.load_audit(
        load.load_id, load.judged, load.first_messages(), load.first_statuses(),
        new_messages, new_statuses, plan.new_sites(load.state, new_messages, new_statuses),
        plan.new_labels(load.state, new_messages, new_statuses, load.load_id))


def report_diff_after_load(spark, folder):
    load = _next_load(spark, folder)
    state = load.state
    new_messages, new_statuses = load.new_messages(), load.new_statuses()
    labels = plan.new_labels(state, new_messages, new_statuses, load.load_id)
    before = metrics.site_summary(state.messages, state.statuses, state.chats)
    after = metrics.site_summary(state.messages.unionByName(new_messages),
                                 state.statuses.unionByName(new_statuses),
                                 state.chats.unionByName(labels))
    return audit.report_diff(before, after)


def report_from_logs(spark, folder):
    """All waiting lines as one load into an empty store, reported per site."""
    judged = plan.judge_lines(_lines_with_files(spark, folder))
    decoded = judged.filter(F.col("reason") == "ok")
    msgs = dedup.dedup_kind(decoded, "message", landing.ARRIVAL_COLUMNS)
    stats = dedup.dedup_kind(decoded, "status", landing.ARRIVAL_COLUMNS)
    return metrics.site_summary(msgs, stats, presence.label(msgs, stats, 1))


# -- loads into a store -------------------------------------------------------------

def open_store(spark: SparkSession, folder: str, name: str) -> Store:
    """A store over the folder's stored tables, its new loads written under the shared
    checkpoint folder; the folder itself is only read."""
    messages, statuses, chats = _store_tables(spark, folder)
    return Store.over(spark, work_dir(spark, name), messages, statuses, chats,
                      table(spark, folder, "log_files"))


def _load(spark, folder, name, **kwargs) -> Store:
    store = open_store(spark, folder, name)
    incremental.load_incremental(store, table(spark, folder, "log_files"),
                                 table(spark, folder, "log_lines"), **kwargs)
    return store


def load_incremental(spark, folder):
    """Load the waiting files as one new load; every stored message with its label."""
    return incremental.labeled_messages(_load(spark, folder, "load_incremental"))


def undo_last_load(spark, folder):
    """Take the latest stored load back; every message left in the store with its label."""
    store = open_store(spark, folder, "undo_last_load")
    incremental.undo_last_load(store)
    return incremental.labeled_messages(store)


def load_and_analyze(spark, folder):
    """Load the waiting files, write the report next to the store, return the summary."""
    store = _load(spark, folder, "load_and_analyze")
    summary = incremental.store_summary(store)
    incremental.write_report(summary, f"{store.root}/_report")
    return summary


def label_unlabeled_stored(spark, folder):
    """A load of no lines: labels the stored messages left without one."""
    store = open_store(spark, folder, "label_unlabeled_stored")
    log_files = table(spark, folder, "log_files")
    empty = spark.createDataFrame([], schemas.LOG_LINES)
    n = incremental.load_incremental(store, log_files, empty)
    return store.read("chats").filter(F.col("load_id") == n)


def strict_load(spark, folder):
    """Lines that make a strict load refuse the input (the store is left unchanged)."""
    store = open_store(spark, folder, "strict_load")
    try:
        incremental.load_incremental(store, table(spark, folder, "log_files"),
                                     table(spark, folder, "log_lines"), strict=True)
    except incremental.LoadRefused as refused:
        return refused.lines
    return spark.createDataFrame([], "file_id long, line_no long, reason string")


def quarantine_bad_lines(spark, folder):
    store = _load(spark, folder, "quarantine_bad_lines")
    return store.read("quarantine").filter(F.col("load_id") == store.last_load_id())


def sink_event_tables(spark, folder):
    """The rows the next load writes into the event tables, read back from the store."""
    store = _load(spark, folder, "sink_event_tables")
    n = store.last_load_id()
    msgs = store.read("messages").filter(F.col("load_id") == n)
    stats = store.read("statuses").filter(F.col("load_id") == n)
    return (msgs.select(F.lit("message").alias("kind"), "system_id", "from_id", "site_id",
                        F.lit(None).cast("boolean").alias("status"), "timestamp", "load_id")
            .unionByName(stats.select(F.lit("status").alias("kind"), "system_id", "from_id", "site_id",
                                      "status", "timestamp", "load_id")))


def sink_report_text(spark, folder):
    """Write the report of the folder's store as text; the lines read back from the files."""
    path = work_dir(spark, "sink_report_text")
    incremental.write_report(site_summary(spark, folder), path)
    return spark.read.text(path)


def cluster_by_site(spark, folder):
    """Rewrite messages and statuses clustered by site and time; the rewritten messages."""
    from parley.plans.maintenance import cluster_by_site as rewrite
    root = work_dir(spark, "cluster_by_site")
    paths = rewrite(table(spark, folder, "messages"), table(spark, folder, "statuses"), root)
    return spark.read.schema(schemas.MESSAGES).parquet(paths["messages"])


def rebuild_store_from_logs(spark, folder):
    """A new store loaded from the waiting files alone, one load per file, in landing order."""
    store = Store(spark, work_dir(spark, "rebuild_store_from_logs"))
    rebuild_store(store, table(spark, folder, "log_files"), table(spark, folder, "log_lines"))
    return incremental.labeled_messages(store)


def merge_stores(spark, folder):
    """A new store of the folder's stored events and those of a store rebuilt from its waiting files."""
    first = open_store(spark, folder, "merge_first")
    log_files = table(spark, folder, "log_files")
    second = Store(spark, work_dir(spark, "merge_second"))
    rebuild_store(second, log_files, table(spark, folder, "log_lines"))
    merged = Store(spark, work_dir(spark, "merge_stores"))
    return incremental.labeled_messages(merge(merged, first, second, incremental.next_load_id(first, log_files)))
