"""Store maintenance: rewriting event tables clustered by site and time."""

from __future__ import annotations

from pyspark.sql import DataFrame


def cluster(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Rewrite ``df`` to ``path`` with rows of one site and nearby times stored together.

    Range partitioning on (site_id, timestamp) samples the composite key, so a
    very large site is split by time over several files instead of landing in
    one.  Sorting within each file gives Parquet tight min/max statistics on
    site_id and timestamp, which lets readers skip row groups of other sites.
    """
    keys = ([partition_by] if partition_by else []) + ["site_id", "timestamp"]
    writer = df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def cluster_by_site(messages: DataFrame, statuses: DataFrame, root: str) -> dict[str, str]:
    """Write clustered copies of messages and statuses under ``root``; their paths by table."""
    paths = {"messages": f"{root.rstrip('/')}/messages", "statuses": f"{root.rstrip('/')}/statuses"}
    cluster(messages, paths["messages"])
    cluster(statuses, paths["statuses"])
    return paths
