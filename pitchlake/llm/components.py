"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node.

    In each round a node takes the smallest name among its neighbours' and its
    own, then the name that this name's node has, so long chains shrink fast.
    Rounds go on until no name changes.  Each round is written to the shared
    checkpoint folder, so a lost executor costs one round at most.
    """
    links = links.select("a", "b").filter("a <> b").distinct()
    both = materialize(links.union(links.select("b", "a")), "links")
    names = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("component")), "components")
    while True:
        near = both.join(names, both["b"] == names["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = names.join(near, names["node"] == near["a"]).select(
            "node", F.least("component", "near").alias("name"), F.col("component").alias("before"))
        through = names.select(F.col("node").alias("name"), F.col("component").alias("next"))
        after = materialize(lower.join(through, "name").select(
            "node", F.least("name", "next").alias("component"), "before"), "components")
        names = after.select("node", "component")
        if after.filter("component <> before").isEmpty():
            return names
