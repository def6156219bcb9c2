"""Operator presence: online statuses, first-online times and chat/email labels.

A message is a chat exactly when its site has some online status at or before
it, from any operator and with no look-back limit; going offline later never
turns a message back into an email.  Equivalently the site's first online time
is not later than the message, so labeling needs one row per site, not an as-of
join per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.operators.joins import bounded

DAY_SECONDS = 86_400


def online_statuses(statuses: DataFrame) -> DataFrame:
    """Statuses that report online; offline rows are dropped whatever their time."""
    return statuses.filter(F.col("status"))


def first_online(statuses: DataFrame) -> DataFrame:
    """site_id, first_online: the least online timestamp per site (partially aggregated)."""
    return (online_statuses(statuses).groupBy("site_id")
            .agg(F.min("timestamp").alias("first_online")))


def first_online_per_site(statuses: DataFrame) -> DataFrame:
    """site_id, first_online and operator_count (distinct senders of online statuses)."""
    return (online_statuses(statuses).groupBy("site_id")
            .agg(F.min("timestamp").alias("first_online"),
                 F.count_distinct("from_id").alias("operator_count")))


def with_first_online(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Messages with their site's first online time (null if never online).

    The per-site table is broadcast when its size allows, so the messages are
    not shuffled and a very large site does not skew a join task.
    """
    return messages.join(bounded(first_online(statuses)), "site_id", "left")


def chat_flag() -> F.Column:
    return F.coalesce(F.col("first_online") <= F.col("timestamp"), F.lit(False))


def classify_messages(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """system_id, site_id, chat for every message, from all given statuses."""
    return (with_first_online(messages.select("system_id", "site_id", "timestamp"), statuses)
            .select("system_id", "site_id", chat_flag().alias("chat")))


def label(candidates: DataFrame, statuses: DataFrame, load_id: int) -> DataFrame:
    """Labels for candidate messages: message_id, site_id, chat, load_id."""
    return label_with_first_online(candidates, first_online(statuses), load_id)


def label_with_first_online(candidates: DataFrame, first: DataFrame, load_id: int, *, derived: bool = True) -> DataFrame:
    """Labels for candidate messages given each site's first online time (site_id, first_online).

    ``derived`` as in ``bounded``: false where the times are cheap to read twice."""
    return (candidates.select("system_id", "site_id", "timestamp").join(bounded(first, derived=derived), "site_id", "left")
            .select(F.col("system_id").alias("message_id"), "site_id",
                    chat_flag().alias("chat"), F.lit(load_id).cast("long").alias("load_id")))


# Rows a (site, time bucket) may hold before the as-of join cuts it into slices,
# and how many slices a crowded bucket is cut into.
MAX_ROWS_PER_SLICE = 2_000_000
SLICES_PER_CROWDED_BUCKET = 256


def time_slices(rows: DataFrame, bucket_us: int, max_rows: int) -> DataFrame:
    """Add ``bucket`` (fixed-width time bucket) and ``slice`` (a finer cut of crowded buckets).

    A bucket of a site holding more than ``max_rows`` rows is cut into up to
    SLICES_PER_CROWDED_BUCKET slices at approximate quantiles of time (one
    partially aggregated sketch per crowded bucket).  Cuts depend on the time
    only, so equal times share a slice and slices are ordered by time.
    """
    rows = rows.withColumn("_us", F.unix_micros("timestamp")) \
        .withColumn("bucket", F.floor(F.col("_us") / F.lit(bucket_us)))
    counts = rows.groupBy("site_id", "bucket").agg(F.count(F.lit(1)).alias("_rows"))
    crowded = bounded(counts.filter(F.col("_rows") > max_rows).select("site_id", "bucket"))
    if crowded.limit(1).count() == 0:
        return rows.withColumn("slice", F.lit(0)).drop("_us")
    grid = F.array(*[F.lit(i / SLICES_PER_CROWDED_BUCKET) for i in range(1, SLICES_PER_CROWDED_BUCKET)])
    cuts = (rows.join(crowded, ["site_id", "bucket"], "left_semi")
            .groupBy("site_id", "bucket")
            .agg(F.percentile_approx("_us", grid, 10_000).alias("_cuts")))
    return (rows.join(bounded(cuts), ["site_id", "bucket"], "left")
            .withColumn("slice", F.coalesce(
                F.size(F.filter(F.col("_cuts"), lambda cut: cut <= F.col("_us"))), F.lit(0)))
            .drop("_us", "_cuts"))


def asof_last_online(messages: DataFrame, statuses: DataFrame,
                     bucket_seconds: int = DAY_SECONDS,
                     max_rows_per_slice: int = MAX_ROWS_PER_SLICE) -> DataFrame:
    """Backward as-of join: per message, the site's latest online time at or before it.

    Output: system_id, site_id, timestamp, last_online (null when none).

    Time is cut into slices: fixed-width buckets, with crowded buckets of a site
    cut further at quantiles of time.  Within a (site, slice) a running maximum
    over the messages and online statuses sorted by time (statuses first on
    ties, so an equal time counts) gives the latest online time so far in the
    slice; the latest online time of all earlier slices is carried in from a
    per-(site, slice) table.  No task sorts more than one slice of one site, so
    a very large site, or a burst within one bucket, spreads over many tasks.
    """
    bucket_us = bucket_seconds * 1_000_000
    rows = (messages.select("system_id", "site_id", "timestamp",
                            F.lit(None).cast("timestamp").alias("online_ts"), F.lit(1).alias("side"))
            .unionByName(online_statuses(statuses).select(
                F.lit(None).cast("string").alias("system_id"), "site_id", "timestamp",
                F.col("timestamp").alias("online_ts"), F.lit(0).alias("side"))))
    sliced = time_slices(rows, bucket_us, max_rows_per_slice)

    keys = ["site_id", "bucket", "slice"]
    per_slice = sliced.groupBy(*keys).agg(F.max("online_ts").alias("slice_last"))
    earlier = Window.partitionBy("site_id").orderBy("bucket", "slice") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select(*keys, F.max("slice_last").over(earlier).alias("carried"))

    so_far = Window.partitionBy(*keys).orderBy("timestamp", "side") \
        .rowsBetween(Window.unboundedPreceding, 0)
    within = (sliced.withColumn("within", F.max("online_ts").over(so_far))
              .filter(F.col("side") == 1))
    return (within.join(carry, keys, "left")
            .select("system_id", "site_id", "timestamp",
                    F.greatest("within", "carried").alias("last_online")))
