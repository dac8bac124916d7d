"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.storage import stored


def _place(column: str) -> Column:
    return F.struct(F.xxhash64(column).alias("order"), F.col(column).alias("node"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``component`` for every node of the undirected ``edges``.

    ``component`` is one of the component's own nodes.  Each round joins every
    node to the neighbour (or itself) whose hash comes first, then merges joined
    nodes and drops the edges inside them.  As the order is random, long chains
    shrink by a fixed share in each round, and stars vanish after two.  Edges with a null end, loops and repeated edges
    change nothing; a table without edges gives no rows.

    Each round's tables are written out, so that a lost executor repeats one
    round at most, and hot nodes are plain join keys that Spark can split.
    """
    both = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    links = stored(both.where("x <> y").distinct(), "components")
    found = None
    while not links.isEmpty():
        directed = links.select("x", _place("y").alias("near")).union(links.select(F.col("y").alias("x"), _place("x").alias("near")))
        first = directed.groupBy("x").agg(F.min("near").alias("near"))
        merged = stored(first.select(F.col("x").alias("from"), F.least("near", _place("x"))["node"].alias("to")), "components")
        if found is None:
            found = merged.select(F.col("from").alias("node"), F.col("to").alias("component"))
        else:
            found = found.join(merged, found["component"] == merged["from"], "left")
            found = stored(found.select("node", F.coalesce("to", "component").alias("component")), "components")
        left = links.join(merged, links["x"] == merged["from"]).select(F.col("to").alias("x"), "y")
        both = left.join(merged, left["y"] == merged["from"]).select("x", F.col("to").alias("y")).where("x <> y")
        links = stored(both.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct(), "components")
    return found if found is not None else links.select(F.col("x").alias("node"), F.col("y").alias("component"))
