"""Connected components of an edge list, by hooking and shortcutting (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.joins import join_lookup
from riskframe.sources.files import ScratchSpace


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``node`` > ``parent``, dropping self-loops and duplicates."""
    id_cols = edges.columns
    oriented = edges.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("parent")
    )
    return oriented.filter("node != parent").distinct()


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's ``lowest`` id (own or a neighbour's), parent count and ``degree``."""
    endpoints = edges.select(
        F.explode(F.array("node", "parent")).alias("end"), "parent"
    )
    return endpoints.groupBy("end").agg(
        F.min("parent").alias("lowest"),
        F.count_if(F.col("end") != F.col("parent")).alias("parents"),
        F.count("*").alias("degree"),
    )


def _join_min_neighbour(
    edges: DataFrame, nodes: DataFrame, key: str, salt_col: str
) -> DataFrame:
    lookup = nodes.select(
        F.col("end").alias(key), F.col("lowest").alias(f"{key}_lowest"), "degree"
    )
    return join_lookup(edges, lookup, key, weight="degree", spread=salt_col).drop(
        "degree"
    )


def connected_components(raw_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest id in its connected component.

    ``raw_edges`` has two id columns. In each iteration a node hooks onto its minimum neighbour's
    minimum neighbour, and its other edges are rewired to their endpoints' minimum neighbours. The
    edge count never grows, and every component converges to a star in a polylogarithmic number of
    iterations. Each iteration is materialized, so losing an executor recomputes only part of one.
    Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    edges = scratch.table(_canonicalize_edges(raw_edges))
    while True:
        nodes = scratch.table(_compute_node_stats(edges))
        if nodes.filter("parents > 0 AND degree > 1").isEmpty():
            return edges.toDF("node", "root")
        joined = _join_min_neighbour(
            _join_min_neighbour(edges, nodes, "node", "parent"), nodes, "parent", "node"
        )
        is_hook = F.col("parent") == F.col("node_lowest")
        upper_end = (
            F.when(is_hook, F.col("node"))
            .otherwise(F.col("node_lowest"))
            .alias("upper")
        )
        edges = scratch.table(
            _canonicalize_edges(joined.select(upper_end, "parent_lowest"))
        )
