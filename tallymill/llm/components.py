"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tallymill.llm.scratch import Scratch
from tallymill.operators.skew import skew_join
from tallymill.sources.workspace import checkpoint_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` to the smallest id in its component, given edges from an ``id`` to a smaller ``root``.

    The smallest id of a component has no output row. In each iteration, a vertex's smallest neighbour becomes its
    parent. The edge to the parent is shortcut to the grandparent, and the vertex's other edges are rewired to the
    parents of their endpoints (Liu and Tarjan, 2019). Path lengths halve and the edge count never grows. Each
    iteration is materialised, so losing an executor requires recomputing only one iteration.
    """
    edges = checkpoint_to_parquet(edges.select("id", "root"))
    scratch = Scratch.sized_like(edges)
    while True:
        parents = edges.groupBy("id").agg(
            F.min("root").alias("parent"), count("*").alias("n_links")
        )
        parents = scratch.table(parents)
        root_parents = parents.select(
            col("id").alias("root"), col("parent").alias("above")
        )
        joined_edges = skew_join(edges, root_parents, ["root"])
        unconverged = (
            joined_edges.dropna(subset="above")
            .select("id")
            .union(parents.filter("n_links > 1").select("id"))
        )
        if unconverged.count() == 0:
            return edges
        edges_with_parents = skew_join(
            joined_edges, parents, ["id"], key_rows="n_links"
        )
        src = when(col("root") == col("parent"), col("id")).otherwise(col("parent"))
        dst = coalesce("above", "root")
        new_edges = edges_with_parents.filter(src != dst).select(
            greatest(src, dst).alias("id"), least(src, dst).alias("root")
        )
        edges = scratch.table(new_edges.distinct())
