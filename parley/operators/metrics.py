"""Per-site counts and the report.

Every count here is an aggregate that Spark combines partially before the
shuffle, so a very large site adds rows to map-side buffers, not to one task.
Distinct counts group by (site, sender) first, which spreads a large site's
senders over all tasks before the per-site count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.report import report_line

COUNT_COLUMNS = ("emails", "chats", "operators", "visitors")
# A theta sketch keeps up to 2 ** 14 hashes. It is exact up to that many senders, and beyond
# them its relative standard error is below 0.8 percent.
SKETCH_LOG_ENTRIES = 14


def label_counts(chats: DataFrame) -> DataFrame:
    """site_id, emails, chats: stored labels per site by value."""
    return chats.groupBy("site_id").agg(
        F.count_if(~F.col("chat")).alias("emails"),
        F.count_if(F.col("chat")).alias("chats"))


def emails_per_site(chats: DataFrame) -> DataFrame:
    return label_counts(chats).select("site_id", "emails")


def chats_per_site(chats: DataFrame) -> DataFrame:
    return label_counts(chats).select("site_id", "chats")


def distinct_senders(events: DataFrame, name: str) -> DataFrame:
    """site_id and the exact number of distinct from_id (exact text) per site."""
    return events.groupBy("site_id").agg(F.count_distinct("from_id").alias(name))


def operators_per_site(statuses: DataFrame) -> DataFrame:
    return distinct_senders(statuses, "operators")


def visitors_per_site(messages: DataFrame) -> DataFrame:
    return distinct_senders(messages, "visitors")


def site_dimension(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Distinct site_id over both event tables (each side deduplicated before the union)."""
    return (messages.select("site_id").distinct()
            .union(statuses.select("site_id").distinct()).distinct())


def _zero(*names: str) -> list[Column]:
    return [F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]


def site_summary(messages: DataFrame, statuses: DataFrame, chats: DataFrame) -> DataFrame:
    """site_id, emails, chats, operators, visitors for every site with a stored event.

    The two distinct-sender tables together name every site of the event
    tables, so no separate site scan is needed; labels of sites absent from
    both are dropped by the left join.  All joins are between per-site tables.
    """
    senders = visitors_per_site(messages).join(operators_per_site(statuses), "site_id", "full")
    return (senders.join(label_counts(chats), "site_id", "left")
            .select("site_id", *_zero(*COUNT_COLUMNS)))


def site_report(summary: DataFrame) -> DataFrame:
    """site_id and the report line, ordered by site_id as numbers."""
    return (summary.select("site_id", report_line(F.col("site_id"), F.col("chats"), F.col("emails"),
                                                   F.col("operators"), F.col("visitors")).alias("value"))
            .orderBy("site_id"))


def site_summary_by_load(messages: DataFrame, statuses: DataFrame, chats: DataFrame) -> DataFrame:
    """Per (site_id, load_id): stored messages, statuses, chats and emails of that load."""
    m = messages.groupBy("site_id", "load_id").agg(F.count(F.lit(1)).alias("messages"))
    s = statuses.groupBy("site_id", "load_id").agg(F.count(F.lit(1)).alias("statuses"))
    c = chats.groupBy("site_id", "load_id").agg(F.count_if(F.col("chat")).alias("chats"),
                                                F.count_if(~F.col("chat")).alias("emails"))
    keys = ["site_id", "load_id"]
    return (m.join(s, keys, "full").join(c, keys, "full")
            .select(*keys, *_zero("messages", "statuses", "chats", "emails")))


def site_summary_between(messages: DataFrame, statuses: DataFrame, chats: DataFrame,
                         start, end) -> DataFrame:
    """site_summary over the events with start <= timestamp < end, labels as stored."""
    in_range = (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))
    msgs = messages.filter(in_range)
    stats = statuses.filter(in_range)
    labels = (chats.select(F.col("message_id").alias("system_id"), "chat")
              .join(msgs.select("system_id", "site_id"), "system_id"))
    senders = visitors_per_site(msgs).join(operators_per_site(stats), "site_id", "full")
    return (senders.join(label_counts(labels), "site_id", "left")
            .select("site_id", *_zero(*COUNT_COLUMNS)))


def sites_never_online(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """site_id, messages, statuses for sites with no online status at all."""
    m = messages.groupBy("site_id").agg(F.count(F.lit(1)).alias("messages"))
    s = statuses.groupBy("site_id").agg(F.count(F.lit(1)).alias("statuses"),
                                        F.count_if(F.col("status")).alias("online"))
    return (m.join(s, "site_id", "full")
            .filter(F.coalesce(F.col("online"), F.lit(0)) == 0)
            .select("site_id", *_zero("messages", "statuses")))


def visitor_activity(messages: DataFrame, chats: DataFrame) -> DataFrame:
    """Per (site_id, from_id) of messages: messages, chats, emails, unlabeled, first and last message."""
    labels = chats.select(F.col("message_id").alias("system_id"), "chat")
    joined = messages.select("system_id", "site_id", "from_id", "timestamp").join(labels, "system_id", "left")
    return joined.groupBy("site_id", "from_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("chat")).alias("chats"),
        F.count_if(~F.col("chat")).alias("emails"),
        F.count_if(F.col("chat").isNull()).alias("unlabeled"),
        F.min("timestamp").alias("first_message"),
        F.max("timestamp").alias("last_message"))


def operator_activity(statuses: DataFrame) -> DataFrame:
    """Per (site_id, from_id) of statuses: statuses, online, first online time, last status time."""
    return statuses.groupBy("site_id", "from_id").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count_if(F.col("status")).alias("online"),
        F.min(F.when(F.col("status"), F.col("timestamp"))).alias("first_online"),
        F.max("timestamp").alias("last_status"))


def approx_distinct_senders(events: DataFrame, name: str) -> DataFrame:
    """site_id and an estimate of the distinct from_id per site, as a double.

    One theta sketch per site is merged across tasks, so senders are not shuffled.  A
    sketch with room for all senders of its site counts them exactly.
    """
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg(from_id, {SKETCH_LOG_ENTRIES}))")
    return events.groupBy("site_id").agg(F.greatest(sketch, F.lit(1)).cast("double").alias(name))


def approx_site_summary(messages: DataFrame, statuses: DataFrame, chats: DataFrame) -> DataFrame:
    """Exact chats and emails with estimated operators and visitors, for the sites of site_summary."""
    senders = (approx_distinct_senders(messages, "visitors_estimate")
               .join(approx_distinct_senders(statuses, "operators_estimate"), "site_id", "full"))
    return (senders.join(label_counts(chats), "site_id", "left")
            .select("site_id", *_zero("emails", "chats"),
                    F.coalesce("operators_estimate", F.lit(0.0)).alias("operators_estimate"),
                    F.coalesce("visitors_estimate", F.lit(0.0)).alias("visitors_estimate")))


def hourly_site_activity(messages: DataFrame, statuses: DataFrame, chats: DataFrame) -> DataFrame:
    """Per site and UTC hour: messages, chats, emails (stored labels), distinct visitors,
    statuses and online statuses -- when visitors write and whether operators are there.

    hour is the start of the hour.  One row per (site, hour) with a stored event.
    """
    hour = F.date_trunc("hour", F.col("timestamp")).alias("hour")
    labels = chats.select(F.col("message_id").alias("system_id"), "chat")
    m = (messages.select("system_id", "site_id", "from_id", hour).join(labels, "system_id", "left")
         .groupBy("site_id", "hour").agg(
             F.count(F.lit(1)).alias("messages"),
             F.count_if(F.col("chat")).alias("chats"),
             F.count_if(~F.col("chat")).alias("emails"),
             F.count_distinct("from_id").alias("visitors")))
    s = (statuses.select("site_id", "status", hour).groupBy("site_id", "hour").agg(
        F.count(F.lit(1)).alias("statuses"), F.count_if(F.col("status")).alias("online_statuses")))
    return (m.join(s, ["site_id", "hour"], "full")
            .select("site_id", "hour", *_zero("messages", "chats", "emails", "visitors", "statuses",
                                                "online_statuses")))
