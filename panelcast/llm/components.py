"""Connected components of a document graph, computed using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.workspace import broadcast_if_small, stage, staged_result


@staged_result
def connected_components(links: DataFrame) -> DataFrame:
    """Return doc_id and component_id (the minimum reachable id) for every document connected to a smaller id.

    `links` is an edge list with two id columns. Each iteration reattaches a node and its other smaller neighbours to
    its minimum neighbour, or to that neighbour's own minimum if it has a smaller one. This path halving repeats until
    every component is a star. Adjacency lists are never collected, so components can be arbitrarily large.
    """
    id_cols = links.columns
    edges = links.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("lower")
    ).where("node != lower")
    while True:
        edges = stage(edges.distinct())
        parents = stage(edges.groupBy("node").agg(F.min("lower").alias("lowest")))
        grandparents = broadcast_if_small(parents).toDF("lowest", "beyond")
        joined_edges = edges.join(broadcast_if_small(parents), "node").join(
            grandparents, "lowest", "left"
        )
        if joined_edges.where("lower != lowest or beyond is not null").isEmpty():
            return parents.toDF("doc_id", "component_id")
        source_node = F.when(
            F.col("lower") == F.col("lowest"), F.col("node")
        ).otherwise(F.col("lower"))
        edges = joined_edges.select(
            source_node.alias("node"), F.coalesce("beyond", "lowest").alias("lower")
        )
