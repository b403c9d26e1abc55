"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.scratch import Store
from tillhouse.operators.rows import lookup


def connected_components(pairs_df: DataFrame, store: Store) -> DataFrame:
    """Return ``id`` and ``component_id`` for every non-root node. A component's root and ID are its smallest node ID.

    ``pairs_df`` is an edge list with two ID columns. The iteration count is logarithmic in the longest path length.
    Each step computes minima with map-side aggregation, so no task ever holds all neighbours of a node.
    """
    id_cols = pairs_df.columns
    edges_df = store(
        pairs_df.select(
            F.greatest(*id_cols).alias("high"), F.least(*id_cols).alias("low")
        ).filter("high > low")
    )
    while not _is_star_forest(edges_df):
        edges_df = store(_small_star(_large_star(edges_df)))
    return edges_df.selectExpr("high AS id", "low AS component_id")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = (
        edges_df.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return lookup(edges_df, min_neighbour_df, ["low"], ["smallest"]).selectExpr(
        "high", "COALESCE(smallest, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    joined_df = lookup(edges_df, min_neighbour_df, ["high"], ["smallest"], how="inner")
    return joined_df.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a leaf (a single edge, outgoing) or a root (only incoming edges)."""
    endpoints_df = edges_df.selectExpr("STACK(2, high, 1, low, 0) AS (id, points)")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees_df.filter("points = 1 AND edges > 1").count() == 0
