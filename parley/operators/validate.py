"""Judging raw lines: validation reason, routing and typed event columns.

Each line gets exactly one reason, the first that applies:

1. ``malformed``   -- not exactly one JSON object (blank, cut short, an array,
   trailing text, junk); white space around the object is allowed.
2. ``missing_key`` -- ``type``, ``id``, ``from`` or ``site_id`` absent, or a status
   (``type`` other than exactly "message") without ``data``.
3. ``bad_value``   -- a status whose ``data`` is not an object.
4. ``missing_key`` -- a status whose ``data`` has no ``status``, or no ``timestamp``.
5. ``bad_value``   -- ``site_id`` not a 64-bit integer, or ``timestamp`` not a finite
   number of epoch seconds within the years 1-9999.
6. ``null_field``  -- ``id`` or ``from`` is JSON null.
7. ``ok``.

Keys are case-sensitive, unknown keys are ignored and a repeated key keeps its
last value.  All of it is one projection of built-in expressions: no shuffle,
no Python per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import events as E
from parley.session import apply_required_conf

DECODED_COLUMNS = ("kind", "system_id", "from_id", "site_id", "status", "timestamp")


def spread_narrow_input(lines: DataFrame) -> DataFrame:
    """Lines spread over every core when they come in fewer partitions than cores.

    Parsing is the expensive step, and a single small file or a gzip file is
    read by one task.  Inputs that already arrive in many partitions (any large
    input) are left as they are, so they are never shuffled here.
    """
    target = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < target:
        return lines.repartition(target)
    return lines


def judge(lines: DataFrame, spread: bool = True) -> DataFrame:
    """Add ``reason`` and the decoded event columns to a DataFrame with a ``value`` column.

    Decoded columns (kind, system_id, from_id, site_id, status, timestamp) are
    only meaningful where reason is 'ok'; ``route_kind`` is the kind of every
    line that is a JSON object (null when ``type`` is absent).  Other input
    columns pass through unchanged.  Without ``spread``, the lines are judged in
    the partitions that they come in.
    """
    apply_required_conf(lines.sparkSession)
    passthrough = [c for c in lines.columns]
    marked = (spread_narrow_input(lines) if spread else lines).withColumn("_marked", E.parse_marked(F.col("value")))
    parsed = marked.withColumn("_ev", E.only_object(F.col("_marked"), F.col("value")))
    members = parsed.select(
        *passthrough, "_ev",
        F.col("_ev.type").alias("_type"),
        F.col("_ev.id").alias("_id"),
        F.col("_ev.from").alias("_from"),
        F.col("_ev.site_id").alias("_site"),
        F.col("_ev.timestamp").alias("_ts"),
        F.col("_ev.data").alias("_data"),
    )
    kind = E.event_kind(F.col("_type"))
    typed = members.select(
        *passthrough, "_ev", "_type", "_id", "_from", "_site", "_ts", "_data",
        kind.alias("route_kind"),
        E.site_number(F.col("_site")).alias("_site_no"),
        E.event_seconds(F.col("_ts")).alias("_secs"),
        E.is_object(F.col("_data")).alias("_data_is_object"),
        E.object_member(F.col("_data"), "status").alias("_dstatus"),
    )
    is_status = F.col("route_kind") == "status"
    reason = (
        F.when(F.col("_ev").isNull(), "malformed")
        .when(F.col("_type").isNull() | F.col("_id").isNull() | F.col("_from").isNull()
              | F.col("_site").isNull(), "missing_key")
        .when(is_status & F.col("_data").isNull(), "missing_key")
        .when(is_status & ~F.col("_data_is_object"), "bad_value")
        .when(is_status & F.col("_dstatus").isNull(), "missing_key")
        .when(F.col("_ts").isNull(), "missing_key")
        .when(F.col("_site_no").isNull() | F.col("_secs").isNull(), "bad_value")
        .when(F.is_variant_null(F.col("_id")) | F.is_variant_null(F.col("_from")), "null_field")
        .otherwise("ok")
    )
    return typed.select(
        *passthrough,
        reason.alias("reason"),
        F.col("route_kind"),
        F.col("route_kind").alias("kind"),
        E.id_text(F.col("_id"), F.col("value"), "id").alias("system_id"),
        E.id_text(F.col("_from"), F.col("value"), "from").alias("from_id"),
        F.col("_site_no").alias("site_id"),
        F.when(is_status, E.is_online(F.col("_dstatus"))).alias("status"),
        E.seconds_to_timestamp(F.col("_secs")).alias("timestamp"),
    )


def validate_events(lines: DataFrame) -> DataFrame:
    """One row per line: file_id, line_no, reason."""
    return judge(lines.select("file_id", "line_no", "value")).select("file_id", "line_no", "reason")


def decode_events(lines: DataFrame, keep: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """Accepted lines only, as typed events: ``keep`` columns then kind, system_id,
    from_id, site_id, status (null for messages) and timestamp.  Repeated ids are kept."""
    return (judge(lines).filter(F.col("reason") == "ok")
            .select(*keep, *DECODED_COLUMNS))


def route_events(lines: DataFrame) -> DataFrame:
    """Every line that is one JSON object: file_id, line_no, kind ('message', 'status',
    or null when the type key is absent).  Other keys play no part."""
    return (judge(lines.select("file_id", "line_no", "value"))
            .filter(F.col("reason") != "malformed")
            .select("file_id", "line_no", F.col("route_kind").alias("kind")))


def project_messages(decoded: DataFrame, keep: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """Accepted message lines: ``keep`` columns, system_id, from_id, site_id, timestamp."""
    return (decoded.filter(F.col("kind") == "message")
            .select(*keep, "system_id", "from_id", "site_id", "timestamp"))


def project_statuses(decoded: DataFrame, keep: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """Accepted status lines: ``keep`` columns, system_id, from_id, site_id, status, timestamp."""
    return (decoded.filter(F.col("kind") == "status")
            .select(*keep, "system_id", "from_id", "site_id", "status", "timestamp"))


def rejected_events(lines: DataFrame) -> DataFrame:
    """Lines that cannot become events: file_id, line_no, value as stored, reason."""
    return (judge(lines.select("file_id", "line_no", "value"))
            .filter(F.col("reason") != "ok")
            .select("file_id", "line_no", "value", "reason"))
