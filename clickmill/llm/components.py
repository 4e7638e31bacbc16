"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
)

from clickmill.llm.staging import materialize_and_free_shuffles
from clickmill.operators.lookup import get_broadcast_budget, build_lookup, join_lookups

# Estimated size of one (node, root) entry in a hash table.
_NODE_BYTES = 48


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each `node` of the edges (`a`, `b`) to its `root`, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a
    star around its root. This converges in a logarithmic number of iterations even for long
    chains, and the edge count never grows. Neighbourhoods are reduced to their minimum with
    map-side aggregation and high-degree nodes are broadcast, so no task gets a whole component.
    """
    ordered_df = input_edges_df.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges_df = materialize_and_free_shuffles(
        ordered_df.filter("high <> low").distinct()
    )
    while True:
        bidirectional_df = edges_df.unionAll(edges_df.select("low", "high")).toDF(
            "node", "other"
        )
        roots_df = materialize_and_free_shuffles(_find_min_neighbours(bidirectional_df))
        is_internal = (col("root") < col("node")) & (col("degree") > 1)
        n_nodes, n_internal = roots_df.agg(count("*"), count_if(is_internal)).first()
        if not n_internal:
            return roots_df.select("node", "root")
        low_to_high_df = edges_df.select("low", "high").toDF("node", "other")
        large_star_df = _join_roots(low_to_high_df, roots_df, n_nodes).select(
            "other", "root"
        )
        edges_df = materialize_and_free_shuffles(_small_star(large_star_df, n_nodes))


def with_component_root(
    df: DataFrame, node_col: str, components_df: DataFrame
) -> DataFrame:
    """Add the `root` of each row's unique node in `node_col`. Isolated nodes are their own root."""
    joined_df = df.join(
        components_df.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined_df.withColumn("root", coalesce("root", node_col))


def _small_star(edges_df: DataFrame, n_nodes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    high_to_low_df = edges_df.toDF("node", "other")
    relinked_node = when(col("other") == col("root"), col("node")).otherwise(
        col("other")
    )
    with_roots_df = _join_roots(
        high_to_low_df, _find_min_neighbours(high_to_low_df), n_nodes
    )
    return with_roots_df.select(
        relinked_node.alias("high"), col("root").alias("low")
    ).distinct()


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(
        least("node", F.min("other")).alias("root"), count("*").alias("degree")
    )


def _join_roots(edges_df: DataFrame, roots_df: DataFrame, n_nodes: int) -> DataFrame:
    if n_nodes * _NODE_BYTES <= get_broadcast_budget(edges_df.sparkSession):
        return edges_df.join(broadcast(roots_df.drop("degree")), "node")
    return join_lookups(edges_df, build_lookup(roots_df, ["node"], demand="degree"))
