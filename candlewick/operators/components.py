"""Connected components of a large graph.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). They shorten paths geometrically and never add edges. Neighbours
are only aggregated or joined, never collected, so a high-degree node does not overload a task.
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

from candlewick.operators.lookups import broadcast_if_small
from candlewick.session import written_out


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `(node, root)` for a two-column edge list; `root` is the component's smallest node.

    Root nodes have no row of their own.
    """
    endpoint_cols = edges_df.columns
    links_df = _links(
        edges_df.select(
            greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
        )
    )
    while not _is_star_forest(links_df):
        links_df = _links(_small_star(_large_star(links_df)))
    return links_df


def _links(edges_df: DataFrame) -> DataFrame:
    return written_out(edges_df.filter(col("node") != col("root")).distinct())


def _is_star_forest(links_df: DataFrame) -> bool:
    """Check that every node with an outgoing edge has exactly one, and has no incoming edges."""
    endpoints_df = links_df.select(
        posexplode(array("root", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees_df.filter((col("points") == 1) & (col("links") > 1)).isEmpty()


def _min_root_per_node(links_df: DataFrame) -> DataFrame:
    return broadcast_if_small(
        links_df.groupBy("node").agg(F.min("root").alias("smallest"))
    )


def _large_star(links_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_roots_df = _min_root_per_node(links_df).withColumnRenamed("node", "root")
    return links_df.join(min_roots_df, "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return links_df.join(_min_root_per_node(links_df), "node").select(
        source_node.alias("node"), col("smallest").alias("root")
    )
