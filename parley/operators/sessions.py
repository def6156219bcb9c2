"""When operators were really online, and what visitors wrote meanwhile.

A stored chat label only says that some operator of the site had been online at
some time before.  Here statuses become sessions, which end, and messages are held
against the sessions of their own time.

Everything runs over time slices (see ``presence.time_slices``): a running figure
is worked out within each slice of a site, and what earlier slices add to it comes
from a table with one row per slice.  So no task sorts more than one slice of one
site, however large the site is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.operators.presence import DAY_SECONDS, MAX_ROWS_PER_SLICE, time_slices

# Messages of a visitor that lie further apart than this belong to two conversations.
PAUSE_SECONDS = 24 * 3600


def operator_sessions(statuses: DataFrame, bucket_seconds: int = DAY_SECONDS,
                      max_rows_per_slice: int = MAX_ROWS_PER_SLICE) -> DataFrame:
    """site_id, from_id, started, ended, next_started: each operator's online sessions per site.

    An online status starts a session, and the operator's next status there ends it, online
    or not (null if there is none).  Statuses at the same time count as one, online if any of
    them is.  next_started is the start of the operator's next session there, null if none.
    """
    once = statuses.groupBy("site_id", "from_id", "timestamp").agg(F.bool_or("status").alias("online"))
    sliced = time_slices(once.withColumn("start", F.when(F.col("online"), F.col("timestamp"))),
                         bucket_seconds * 1_000_000, max_rows_per_slice)
    keys = ["site_id", "from_id", "bucket", "slice"]

    # In descending order, the rows before a row are those after it in time.
    later_slices = (Window.partitionBy("site_id", "from_id").orderBy(F.desc("bucket"), F.desc("slice"))
                    .rowsBetween(Window.unboundedPreceding, -1))
    per_slice = sliced.groupBy(*keys).agg(F.min("timestamp").alias("time"), F.min("start").alias("start"))
    carry = per_slice.select(*keys, F.min("time").over(later_slices).alias("later"), F.min("start").over(later_slices).alias("later_start"))
    later = Window.partitionBy(*keys).orderBy(F.desc("timestamp")).rowsBetween(Window.unboundedPreceding, -1)
    within = sliced.select(*keys, "start", F.min("timestamp").over(later).alias("next"), F.min("start").over(later).alias("next_start"))
    return (within.filter(F.col("start").isNotNull()).join(carry, keys)
            .select("site_id", "from_id", F.col("start").alias("started"), F.coalesce("next", "later").alias("ended"),
                    F.coalesce("next_start", "later_start").alias("next_started")))


def _timeline(messages: DataFrame, sessions: DataFrame, bucket_seconds: int, max_rows_per_slice: int) -> DataFrame:
    """Messages and changes of the number of operators online, each with the state of its site.

    ``change`` is null for messages.  ``operators`` is the number online at the row's time, and
    ``since`` the time of the last change: for a message at or before it, for a change before it.
    """
    ends = sessions.filter(F.col("ended").isNotNull())
    changes = (sessions.select("site_id", F.col("started").alias("timestamp"), F.lit(1).alias("change"))
               .unionByName(ends.select("site_id", F.col("ended").alias("timestamp"), F.lit(-1).alias("change")))
               .groupBy("site_id", "timestamp").agg(F.sum("change").alias("change")).filter(F.col("change") != 0))
    rows = messages.select("system_id", "from_id", "site_id", "timestamp").unionByName(changes, allowMissingColumns=True)
    changed = F.when(F.col("change").isNotNull(), F.col("timestamp"))
    sliced = time_slices(rows.withColumn("changed", changed), bucket_seconds * 1_000_000, max_rows_per_slice)

    keys = ["site_id", "bucket", "slice"]
    earlier_slices = Window.partitionBy("site_id").orderBy("bucket", "slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = sliced.groupBy(*keys).agg(F.sum("change").alias("change"), F.max("changed").alias("changed"))
    carry = per_slice.select(*keys, F.sum("change").over(earlier_slices).alias("online_before"),
                             F.max("changed").over(earlier_slices).alias("changed_before"))
    # A change comes before the messages of the same time.
    order = Window.partitionBy(*keys).orderBy("timestamp", F.col("change").isNull())
    so_far, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    within = sliced.withColumn("online", F.sum("change").over(so_far)).withColumn("since", F.max("changed").over(before))
    return within.join(carry, keys).select(
        "system_id", "from_id", "site_id", "timestamp", "change",
        (F.coalesce("online", F.lit(0)) + F.coalesce("online_before", F.lit(0))).cast("long").alias("operators"),
        F.coalesce("since", "changed_before").alias("since"))


def operators_online_at_message(messages: DataFrame, statuses: DataFrame, chats: DataFrame, bucket_seconds: int = DAY_SECONDS,
                                max_rows_per_slice: int = MAX_ROWS_PER_SLICE) -> DataFrame:
    """system_id, site_id, timestamp, operators online at the site then, and the message's stored label ``chat``."""
    sessions = operator_sessions(statuses, bucket_seconds, max_rows_per_slice)
    found = _timeline(messages, sessions, bucket_seconds, max_rows_per_slice).filter(F.col("change").isNull())
    labels = chats.select(F.col("message_id").alias("system_id"), "chat")
    return found.join(labels, "system_id", "left").select("system_id", "site_id", "timestamp", "operators", "chat")


def site_coverage_gaps(messages: DataFrame, statuses: DataFrame, bucket_seconds: int = DAY_SECONDS,
                       max_rows_per_slice: int = MAX_ROWS_PER_SLICE) -> DataFrame:
    """site_id, gap_start, gap_end, messages, visitors: when a site had nobody online, once it ever had.

    gap_end is null if nobody came back.  messages and visitors count what was written to the
    site from gap_start on and before gap_end.
    """
    sessions = operator_sessions(statuses, bucket_seconds, max_rows_per_slice)
    rows = _timeline(messages, sessions, bucket_seconds, max_rows_per_slice)
    is_message = F.col("change").isNull()
    # The last operator leaves, the first one comes back, or a message falls in between.
    gap = (F.when(~is_message & (F.col("operators") == 0), F.col("timestamp"))
           .when(~is_message & (F.col("operators") == F.col("change")), F.col("since"))
           .when(is_message & (F.col("operators") == 0), F.col("since")))
    return (rows.withColumn("gap_start", gap).filter(F.col("gap_start").isNotNull()).groupBy("site_id", "gap_start")
            .agg(F.max(F.when(F.col("operators") > 0, F.col("timestamp"))).alias("gap_end"),
                 F.count_if(is_message).alias("messages"), F.count_distinct("from_id").alias("visitors")))


def visitor_conversations(messages: DataFrame, chats: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """site_id, from_id, started, ended, messages, chats, emails: a visitor's messages at a site, cut at long pauses.

    A message that comes exactly ``pause_seconds`` after the one before still belongs.  Within
    a stretch of that length there is no such pause, so each stretch is summed up first, and
    only these sums are put in order.
    """
    labels = chats.select(F.col("message_id").alias("system_id"), "chat")
    stretch = F.floor(F.unix_micros("timestamp") / F.lit(pause_seconds * 1_000_000)).alias("stretch")
    who = ["site_id", "from_id"]
    parts = (messages.select("system_id", *who, "timestamp", stretch).join(labels, "system_id", "left").groupBy(*who, "stretch")
             .agg(F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count(F.lit(1)).alias("messages"),
                  F.count_if(F.col("chat")).alias("chats"), F.count_if(~F.col("chat")).alias("emails")))
    in_order = Window.partitionBy(*who).orderBy("stretch")
    pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(in_order))
    cut = parts.withColumn("cut", (pause > pause_seconds * 1_000_000).cast("int"))
    numbered = cut.withColumn("conversation", F.coalesce(F.sum("cut").over(in_order), F.lit(0)))
    return numbered.groupBy(*who, "conversation").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        *[F.sum(c).alias(c) for c in ("messages", "chats", "emails")]).drop("conversation")


def visitor_cohorts(messages: DataFrame) -> DataFrame:
    """site_id, cohort, month, visitors, messages: who first wrote to a site in month ``cohort`` and wrote in ``month``."""
    month = F.trunc("timestamp", "month").alias("month")
    monthly = messages.select("site_id", "from_id", month).groupBy("site_id", "from_id", "month").agg(F.count(F.lit(1)).alias("messages"))
    first = F.min("month").over(Window.partitionBy("site_id", "from_id"))
    return (monthly.withColumn("cohort", first).groupBy("site_id", "cohort", "month")
            .agg(F.count(F.lit(1)).alias("visitors"), F.sum("messages").alias("messages")))
