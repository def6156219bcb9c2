"""Per-site figures kept per load, so the report and the labels need no full-store pass.

Every load writes one row per site it touched to the store's ``site_stats``
table:

* events -- messages and statuses the load stored;
* chats, emails -- labels the load wrote, by value;
* first_online -- least time of the online statuses the load stored;
* new_operators, new_visitors -- status and message senders of the site that
  the load stored for the first time.

Sums (and the minimum of first_online) over the loads up to N give the site
summary as of load N exactly, and the first online time every label needs.
First-time senders are found among the stored (site_id, from_id) pairs without
shuffling the store (see ``parley.operators.joins.stored_among``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators.joins import stored_among

COUNT_COLUMNS = ("events", "chats", "emails", "new_operators", "new_visitors")


def _senders(batch: DataFrame, stored: Sequence[DataFrame], name: str, at_most: int | None) -> DataFrame:
    """The (site_id, from_id) pairs of ``batch``, and again those that ``stored`` has, with ``kind`` and ``seen``.

    ``batch`` is a load's rows as written, cheap to read twice, so its pairs are
    counted directly rather than checkpointed before the size check.
    """
    pairs = batch.select("site_id", "from_id").distinct()
    rows = pairs.withColumn("seen", F.lit(False))
    if stored:
        rows = rows.union(stored_among(pairs, stored, derived=False, at_most=at_most).withColumn("seen", F.lit(True)))
    return rows.withColumn("kind", F.lit(name))


def load_stats(messages: DataFrame, statuses: DataFrame, labels: DataFrame,
               stored_visitors: Sequence[DataFrame], stored_operators: Sequence[DataFrame],
               at_most: int | None = None) -> DataFrame:
    """site_stats rows of one load: the rows it stored (messages, statuses, labels) against the
    (site_id, from_id) pairs stored before it.  ``at_most`` bounds the number of its events, if known."""
    senders = (_senders(statuses, stored_operators, "new_operators", at_most)
               .union(_senders(messages, stored_visitors, "new_visitors", at_most))
               .groupBy("kind", "site_id", "from_id").agg(F.max("seen").alias("seen")).filter(~F.col("seen")))
    parts = [
        messages.select("site_id", F.lit(1).alias("events")),
        statuses.select("site_id", F.lit(1).alias("events"), F.when(F.col("status"), F.col("timestamp")).alias("first_online")),
        labels.select("site_id", F.col("chat").cast("int").alias("chats"), (~F.col("chat")).cast("int").alias("emails")),
        senders.select("site_id", *[(F.col("kind") == c).cast("int").alias(c) for c in ("new_operators", "new_visitors")]),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy("site_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNT_COLUMNS],
                                       F.min("first_online").alias("first_online"))


def full_stats(messages: DataFrame, statuses: DataFrame, chats: DataFrame) -> DataFrame:
    """site_stats rows standing for a whole store at once (every sender is new)."""
    return load_stats(messages, statuses, chats, [], [])


def summary_from_stats(stats: DataFrame) -> DataFrame:
    """site_summary from site_stats rows: one row per site with a stored event."""
    totals = stats.groupBy("site_id").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    return totals.filter(F.col("events") > 0).select(
        "site_id", F.col("emails").cast("long"), F.col("chats").cast("long"),
        F.col("new_operators").cast("long").alias("operators"),
        F.col("new_visitors").cast("long").alias("visitors"))


def first_online_from_stats(stats: DataFrame) -> DataFrame:
    """site_id, first_online over site_stats rows (sites never online are absent)."""
    return (stats.filter(F.col("first_online").isNotNull()).groupBy("site_id")
            .agg(F.min("first_online").alias("first_online")))
