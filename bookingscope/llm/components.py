"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.llm.staging import staged


def _edges(links: DataFrame) -> DataFrame:
    """Edges (a, b) oriented from the larger to the smaller end, each once."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _hang_on_smallest(links: DataFrame, only_above: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among it and them.

    ``links`` lists (node, neighbour).  The smallest neighbour is aggregated
    before the join, so a node with very many neighbours needs no task of
    its own.
    """
    smallest = links.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    smallest = smallest.select("node", F.least("node", "lowest").alias("lowest"))
    hung = links.join(smallest, "node")
    moved = hung.where("neighbour > node") if only_above else hung
    moved = moved.select(F.col("neighbour").alias("a"), F.col("lowest").alias("b"))
    if only_above:
        return moved
    return moved.unionByName(smallest.select(F.col("node").alias("a"), F.col("lowest").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is its smallest reachable node.

    Alternates the large-star and small-star steps until the edges form one
    star per component.  Each round is written to the shared folder.  Nodes
    are long integers; an empty edge list gives no rows.
    """
    current = staged(_edges(edges), "component-edges")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = current.select(F.col("a").alias("node"), F.col("b").alias("neighbour")).unionByName(
            current.select(F.col("b").alias("node"), F.col("a").alias("neighbour"))
        )
        large = _edges(_hang_on_smallest(both, only_above=True))
        down = large.select(F.col("a").alias("node"), F.col("b").alias("neighbour"))
        current = staged(_edges(_hang_on_smallest(down, only_above=False)), "component-edges")
