"""Audits of the landing area, of a planned load and of the store.

All are aggregations or joins between the raw lines, their judgement and the
store; none collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators import presence
from parley.operators.joins import bounded
from parley.schemas import REASONS


def first_deliveries(log_files: DataFrame) -> DataFrame:
    """Per path (exact text), its first delivery by (landed_at, file_id): path,
    original_landed_at, original_file_id, original_load_id.

    A minimum per path, aggregated partially, so a path delivered over and over
    does not gather its deliveries in one task.
    """
    first = F.min(F.struct("landed_at", "file_id", "load_id")).alias("_first")
    return (log_files.groupBy("path").agg(first)
            .select("path", F.col("_first.landed_at").alias("original_landed_at"),
                    F.col("_first.file_id").alias("original_file_id"),
                    F.col("_first.load_id").alias("original_load_id")))


def _with_first_delivery(log_files: DataFrame) -> DataFrame:
    """Registry rows with their path's first delivery and ``redelivered`` (not the first)."""
    return (log_files.join(bounded(first_deliveries(log_files)), "path")
            .withColumn("redelivered", F.col("file_id") != F.col("original_file_id")))


def redelivered_files(log_files: DataFrame) -> DataFrame:
    """Files delivered again under a path that landed before: file_id, path, landed_at,
    original_file_id, original_load_id (of the path's first delivery)."""
    return (_with_first_delivery(log_files).filter(F.col("redelivered"))
            .select("file_id", "path", "landed_at", "original_file_id", "original_load_id"))


def pending_log_files(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Files no load has taken: file_id, path, compression, landed_at, lines, redelivered."""
    sizes = log_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    return (_with_first_delivery(log_files).filter(F.col("load_id").isNull())
            .join(sizes, "file_id", "left")
            .select("file_id", "path", "compression", "landed_at",
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "redelivered"))


def rejected_reason_counts(judged: DataFrame, log_files: DataFrame) -> DataFrame:
    """Lines per (file_id, reason), 'ok' included, with the file's path."""
    counts = judged.groupBy("file_id", "reason").agg(F.count(F.lit(1)).alias("lines"))
    return (counts.join(log_files.select("file_id", "path"), "file_id", "left")
            .select("file_id", "path", "reason", "lines"))


def per_file_event_counts(judged: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per file of the lines: lines, accepted messages and statuses, rejects, event time span."""
    ok = F.col("reason") == "ok"
    counts = judged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok & (F.col("kind") == "message")).alias("messages"),
        F.count_if(ok & (F.col("kind") == "status")).alias("statuses"),
        F.count_if(~ok).alias("rejected"),
        F.min(F.when(ok, F.col("timestamp"))).alias("first_event"),
        F.max(F.when(ok, F.col("timestamp"))).alias("last_event"))
    return (counts.join(log_files.select("file_id", "path"), "file_id", "left")
            .select("file_id", "path", "lines", "messages", "statuses", "rejected",
                    "first_event", "last_event"))


def conflicting_duplicate_ids(decoded: DataFrame) -> DataFrame:
    """Ids carried with more than one distinct content: kind, system_id, lines, variants,
    winner_file_id, winner_line_no (first in arrival order).

    The distinct count groups by the content first, so exact copies collapse
    on the map side however many there are.
    """
    content = F.struct("from_id", "site_id", "timestamp", "status")
    return (decoded.groupBy("kind", "system_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(content).alias("variants"),
        F.min(F.struct("landed_at", "file_id", "line_no")).alias("_winner"))
        .filter(F.col("variants") >= 2)
        .select("kind", "system_id", "lines", "variants",
                F.col("_winner.file_id").alias("winner_file_id"),
                F.col("_winner.line_no").alias("winner_line_no")))


def _stored_matches(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows whose id occurs among ``events`` (the store's id column is scanned,
    not shuffled, when the events' ids are few enough to broadcast)."""
    ids = bounded(events.select("system_id").distinct())
    return stored.join(ids, "system_id", "left_semi")


def replayed_event_ids(decoded: DataFrame, messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Accepted lines whose id is already stored for their kind: kind, file_id, line_no,
    system_id, same_content (all stored fields equal)."""
    def replays(kind: str, stored: DataFrame, fields: list[str]) -> DataFrame:
        events = decoded.filter(F.col("kind") == kind)
        hits = _stored_matches(events, stored).select(
            "system_id", *[F.col(c).alias(f"_stored_{c}") for c in fields])
        same = reduce(lambda a, b: a & b,
                      [F.col(c).eqNullSafe(F.col(f"_stored_{c}")) for c in fields])
        return (events.join(hits, "system_id")
                .select("kind", "file_id", "line_no", "system_id", same.alias("same_content")))

    return (replays("message", messages, ["from_id", "site_id", "timestamp"])
            .unionByName(replays("status", statuses, ["from_id", "site_id", "timestamp", "status"])))


def late_arrivals(new_messages: DataFrame, new_statuses: DataFrame,
                  messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """New events older than the latest stored event of their site: kind, system_id,
    site_id, timestamp, site_latest."""
    latest = (messages.select("site_id", "timestamp").unionByName(statuses.select("site_id", "timestamp"))
              .groupBy("site_id").agg(F.max("timestamp").alias("site_latest")))
    new = (new_messages.select(F.lit("message").alias("kind"), "system_id", "site_id", "timestamp")
           .unionByName(new_statuses.select(F.lit("status").alias("kind"), "system_id", "site_id", "timestamp")))
    return (new.join(bounded(latest), "site_id")
            .filter(F.col("timestamp") < F.col("site_latest"))
            .select("kind", "system_id", "site_id", "timestamp", "site_latest"))


def _rule(name: str, violations: DataFrame) -> DataFrame:
    """One (rule, violations) row from a one-column, one-row count."""
    return violations.select(F.lit(name).alias("rule"),
                             F.coalesce(F.col(violations.columns[0]), F.lit(0)).cast("long").alias("violations"))


def store_integrity_check(messages: DataFrame, statuses: DataFrame, chats: DataFrame) -> DataFrame:
    """Seven rows (rule, violations): duplicate ids and labels, nulls, orphan labels,
    labels on the wrong site and unlabeled messages."""
    def repeated_values(df: DataFrame, column: str) -> DataFrame:
        return (df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.count_if(F.col("_n") > 1).alias("n")))

    def null_rows(df: DataFrame) -> DataFrame:
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])
        return df.agg(F.count_if(any_null).alias("n"))

    nulls = (null_rows(messages).unionByName(null_rows(statuses)).unionByName(null_rows(chats))
             .agg(F.sum("n").alias("n")))
    message_keys = messages.select(F.col("system_id").alias("message_id"),
                                   F.col("site_id").alias("_message_site"))
    orphan = chats.join(message_keys.select("message_id"), "message_id", "left_anti").agg(
        F.count(F.lit(1)).alias("n"))
    mismatch = (chats.join(message_keys, (chats.message_id == message_keys.message_id)
                           & (chats.site_id != message_keys._message_site), "left_semi")
                .agg(F.count(F.lit(1)).alias("n")))
    unlabeled = (messages.join(chats.select(F.col("message_id").alias("system_id")), "system_id", "left_anti")
                 .agg(F.count(F.lit(1)).alias("n")))
    rules = [
        _rule("duplicate_message_id", repeated_values(messages, "system_id")),
        _rule("duplicate_status_id", repeated_values(statuses, "system_id")),
        _rule("duplicate_label", repeated_values(chats, "message_id")),
        _rule("null_value", nulls),
        _rule("label_without_message", orphan),
        _rule("label_site_mismatch", mismatch),
        _rule("message_without_label", unlabeled),
    ]
    return reduce(DataFrame.unionByName, rules)


def shared_id_kinds(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Ids stored both as a message and as a status, with each row's site."""
    return (messages.select("system_id", F.col("site_id").alias("message_site_id"))
            .join(statuses.select("system_id", F.col("site_id").alias("status_site_id")), "system_id"))


def load_history(log_files: DataFrame, messages: DataFrame, statuses: DataFrame,
                 chats: DataFrame) -> DataFrame:
    """Per load_id: files, messages, statuses, labels, chats, first and last landed_at."""
    files = (log_files.filter(F.col("load_id").isNotNull()).groupBy("load_id")
             .agg(F.count(F.lit(1)).alias("files"), F.min("landed_at").alias("first_landed"),
                  F.max("landed_at").alias("last_landed")))
    m = messages.groupBy("load_id").agg(F.count(F.lit(1)).alias("messages"))
    s = statuses.groupBy("load_id").agg(F.count(F.lit(1)).alias("statuses"))
    c = chats.groupBy("load_id").agg(F.count(F.lit(1)).alias("labels"),
                                     F.count_if(F.col("chat")).alias("chats"))
    joined = files.join(m, "load_id", "full").join(s, "load_id", "full").join(c, "load_id", "full")
    zero = [F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
            for n in ("files", "messages", "statuses", "labels", "chats")]
    return joined.select("load_id", *zero, "first_landed", "last_landed")


def label_drift_audit(messages: DataFrame, statuses: DataFrame, chats: DataFrame) -> DataFrame:
    """Stored labels the rule would now decide otherwise: message_id, site_id, timestamp,
    label_load_id, stored_chat, first_online."""
    msgs = messages.select(F.col("system_id").alias("message_id"), "timestamp",
                           F.col("site_id").alias("_message_site"))
    labeled = chats.join(msgs, "message_id")
    # The rule decides by the message's own site.
    first = presence.first_online(statuses).withColumnRenamed("site_id", "_message_site")
    with_first = labeled.join(bounded(first), "_message_site", "left")
    now = presence.chat_flag()
    return (with_first.filter(F.col("chat") != now)
            .select("message_id", "site_id", "timestamp", F.col("load_id").alias("label_load_id"),
                    F.col("chat").alias("stored_chat"), "first_online"))


def unlabeled_messages(messages: DataFrame, chats: DataFrame) -> DataFrame:
    """Stored messages without a stored label, unchanged."""
    return messages.join(chats.select(F.col("message_id").alias("system_id")), "system_id", "left_anti")


def _counts_row(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """Fold (metric, n) rows into one row with a column per metric (0 when absent)."""
    tall = reduce(DataFrame.unionByName, parts)
    return tall.agg(*[F.coalesce(F.sum(F.when(F.col("metric") == n, F.col("n"))), F.lit(0))
                      .cast("long").alias(n) for n in names])


def load_audit(load_id: int, judged: DataFrame, first_messages: DataFrame, first_statuses: DataFrame,
               new_messages: DataFrame, new_statuses: DataFrame, new_sites: DataFrame,
               new_labels: DataFrame) -> DataFrame:
    """One row accounting for every line of a load.

    repeated: accepted lines that lose to an earlier line of the same kind and
    id; already_stored: first lines of an id the store already holds.  The
    reason counts sum to lines, and ok = repeated + already_stored +
    new_messages + new_statuses.
    """
    def count(df: DataFrame, metric: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(metric).alias("metric"), "n")

    reasons = judged.groupBy(F.col("reason").alias("metric")).agg(F.count(F.lit(1)).alias("n"))
    parts = [reasons, count(judged, "lines"), count(first_messages, "first_messages"),
             count(first_statuses, "first_statuses"), count(new_messages, "new_messages"),
             count(new_statuses, "new_statuses"), count(new_sites, "new_sites"),
             count(new_labels, "new_labels")]
    names = ["lines", *REASONS, "first_messages", "first_statuses", "new_messages", "new_statuses",
             "new_sites", "new_labels"]
    row = _counts_row(parts, names)
    firsts = F.col("first_messages") + F.col("first_statuses")
    return row.select(
        F.lit(load_id).cast("long").alias("load_id"), "lines", *REASONS,
        (F.col("ok") - firsts).alias("repeated"),
        (firsts - F.col("new_messages") - F.col("new_statuses")).alias("already_stored"),
        "new_messages", "new_statuses", "new_sites", "new_labels")


def report_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sites whose four counts change: site_id and each count before and after."""
    names = ("chats", "emails", "operators", "visitors")
    b = before.select("site_id", *[F.col(n).alias(f"{n}_before") for n in names])
    a = after.select("site_id", *[F.col(n).alias(f"{n}_after") for n in names])
    joined = b.join(a, "site_id", "full")
    cols = []
    for n in names:
        cols += [F.coalesce(F.col(f"{n}_before"), F.lit(0)).cast("long").alias(f"{n}_before"),
                 F.coalesce(F.col(f"{n}_after"), F.lit(0)).cast("long").alias(f"{n}_after")]
    filled = joined.select("site_id", *cols)
    changed = reduce(lambda x, y: x | y, [F.col(f"{n}_before") != F.col(f"{n}_after") for n in names])
    return filled.filter(changed)

