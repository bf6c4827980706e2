"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genrepulse.llm.common import ScratchTables


def connected_components(links: DataFrame, scratch: ScratchTables) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``).

    A component is named by its smallest node.  Every round each node takes
    the smallest name among its neighbours and then the name of the node it is
    named after, which halves the way to the smallest node; a node with
    very many links costs no more than its partial minima.
    """
    edges = scratch.write(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    )
    named = scratch.write(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
            "node", F.least("node", "least").alias("component"), F.lit(True).alias("changed")
        )
    )
    while named.where("changed").limit(1).count():
        around = (
            edges.join(named.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        stepped = named.join(around, "node").select(
            "node", F.least("component", "near").alias("next"), F.col("component").alias("previous")
        )
        head = named.select(F.col("node").alias("next"), F.col("component").alias("further"))
        renamed = scratch.write(
            stepped.join(head, "next").select(
                "node",
                F.least("next", "further").alias("component"),
                (F.least("next", "further") != F.col("previous")).alias("changed"),
            )
        )
        scratch.drop(named)
        named = renamed
    return named.select("node", "component")
