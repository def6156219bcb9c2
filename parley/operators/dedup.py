"""First-arrival deduplication and insert-if-absent against stored ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators.joins import stored_among

MESSAGE_COLUMNS = ("system_id", "from_id", "site_id", "timestamp")
STATUS_COLUMNS = ("system_id", "from_id", "site_id", "status", "timestamp")


def first_arrival(rows: DataFrame, key: Sequence[str], order: Sequence[str],
                  payload: Sequence[str]) -> DataFrame:
    """One row per ``key``: the ``payload`` of the row that is first by ``order``.

    Written as ``min(struct(order..., payload...))`` per key rather than a
    row_number window: the minimum is partially aggregated before the shuffle,
    so an id repeated millions of times (a re-delivered file, a replaying
    sender) is reduced on the map side instead of landing in one task.
    ``order`` must be unique per row so that the winner is deterministic.
    """
    fields = [*order, *[c for c in payload if c not in order and c not in key]]
    packed = F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")
    out = rows.groupBy(*key).agg(packed)
    return out.select(*key, *[F.col(f"_first.{c}").alias(c) for c in fields])


def dedup_kind(decoded: DataFrame, kind: str, order: Sequence[str]) -> DataFrame:
    """First arrival per system_id among accepted events of one kind.

    Rejected lines and events of the other kind claim no id, so a status may share
    an id with a message.
    """
    columns = MESSAGE_COLUMNS if kind == "message" else STATUS_COLUMNS
    events = decoded.filter(F.col("kind") == kind)
    return first_arrival(events, ["system_id"], order, [c for c in columns if c != "system_id"])


def absent_from(batch: DataFrame, stored_ids: Sequence[DataFrame], key: str = "system_id",
                *, batch_materialized: bool = False, at_most: int | None = None) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is in none of the tables ``stored_ids`` (exact comparison).

    The batch is usually far smaller than the store, so the stored ids are first
    reduced to those that the batch has (see ``stored_among``), and only these few
    are anti-joined to the batch.  With ``batch_materialized`` the batch is
    already a checkpoint and is only counted, not copied again.  ``at_most`` is a number
    of rows that it is known not to exceed, if any.
    """
    hits = stored_among(batch.select(key), stored_ids, derived=not batch_materialized, at_most=at_most)
    return batch.join(hits, key, "left_anti")
