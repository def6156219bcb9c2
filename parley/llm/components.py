"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators.joins import materialize_table, remove_made


def components(edges: DataFrame, made: list[str]) -> DataFrame:
    """(node, component) for every node of `edges(a, b)`; a component is named by its smallest node.

    Each round links every node's neighbours to the smallest of them, first
    those above the node, then those below, until nothing changes. A node's
    smallest neighbour is a partial aggregate, so a hub is never in one task. A
    round's edges are deleted once the next ones are written. The last ones are
    added to `made`, for the caller to delete when the result isn't read any more.
    """
    edges = edges.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct()
    last: list[str] = []
    edges, before = materialize_table(edges, "edges", last), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            made += last
            return edges.selectExpr("a node", "b component").union(edges.selectExpr("b node", "b component").distinct())
        before = state
        both = edges.union(edges.selectExpr("b a", "a b"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        upper = both.where("b > a").join(least, "a").selectExpr("b a", "least b")  # a's larger neighbours
        lower = upper.where("a <> b").distinct()
        least = lower.groupBy("a").agg(F.min("b").alias("least"))
        edges = (lower.join(least, "a").selectExpr("b a", "least b").union(least.selectExpr("a", "least b"))
                 .where("a <> b").distinct())
        done, last = last, []
        edges = materialize_table(edges, "edges", last)
        remove_made(edges.sparkSession, done)
