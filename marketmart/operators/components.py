"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.session import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (columns ``a``, ``b``).

    Each round gives all nodes a random order, hooks every node to its first
    neighbour in that order and merges what is hooked. That takes a number of
    rounds in proportion to the logarithm of the nodes even for long chains.
    No node's neighbours are ever gathered: rounds are made of aggregates with
    partial results and of joins on stored tables, whose large keys Spark can
    split. NULL ends are ignored.
    """
    links = edges.where("a is not null and b is not null").select("a", "b")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    names = stored(nodes.select("node", F.col("node").alias("root")), "component-nodes")
    links = stored(links.where("a <> b").distinct(), "component-links")
    turn = 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = [F.struct(F.xxhash64(F.lit(turn), c).alias("order"), F.col(c).alias("node")) for c in ("a", "b")]
        hooks = stored(both.groupBy("a").agg(F.least(F.first(order[0]), F.min(order[1])).alias("to"))
                       .select(F.col("a").alias("from"), F.col("to.node").alias("to")).where("from <> to"), "component-hooks")
        links = stored(_moved(_moved(links, "a", hooks), "b", hooks).where("a <> b").distinct(), "component-links")
        names = stored(_moved(names, "root", hooks), "component-nodes")
        turn += 1
    smallest = names.groupBy("root").agg(F.min("node").alias("component"))
    return names.join(smallest, "root").select("node", "component")


def _moved(table: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
    """``table`` with ``column`` replaced by the node it is hooked to, if any."""
    return (table.join(hooks, table[column] == hooks["from"], "left")
            .withColumn(column, F.coalesce("to", column)).drop("from", "to"))
