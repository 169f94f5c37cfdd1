"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, a path
of n nodes converges in about log n iterations, and no component is ever collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from coverbook.operators.joins import lookup_join
from coverbook.sources.workspace import materialize_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`, the smallest node reachable from it.

    The smallest node of each component is omitted from the result, as are isolated nodes.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("lesser")
    )
    directed_edges = materialize_parquet(
        directed_edges.where(col("node") != col("lesser")).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize_parquet(
            _small_star(_large_star(directed_edges)).distinct()
        )
    return directed_edges.withColumnRenamed("lesser", "component")


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lesser").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbor, if it has a smaller one."""
    joined_df = lookup_join(
        edges, _get_min_neighbors(edges).withColumnRenamed("node", "lesser"), ["lesser"]
    )
    return joined_df.select("node", coalesce("least", "lesser").alias("lesser"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    source_node = when(col("lesser") == col("least"), col("node")).otherwise(
        col("lesser")
    )
    return lookup_join(edges, _get_min_neighbors(edges), ["node"]).select(
        source_node.alias("node"), col("least").alias("lesser")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(
        posexplode(array("lesser", "node")).alias("is_greater", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.max("is_greater").alias("has_lesser")
    )
    return degrees.where((col("has_lesser") == 1) & (col("degree") > 1)).isEmpty()
