"""Connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond", 2014. Each
step is an aggregation and a salted join, so a node's neighbours are never collected in a single task.
"""

from __future__ import annotations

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

from wellstrata.functions.expressions import ColumnOrName
from wellstrata.operators.lookup import salted_join
from wellstrata.sources.scratch import IterationCheckpointer


def find_star_components(raw_edges: DataFrame) -> DataFrame:
    """Return each connected non-root `node` with its `root`, the minimum node id in its component.

    `raw_edges` has two columns of node ids. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    checkpointer = IterationCheckpointer("stars")
    edges, _ = checkpointer.advance(_canonicalize_edges(raw_edges, *raw_edges.columns))
    while not _is_star_forest(edges):
        for step in (_small_star, _large_star):
            edges, _ = checkpointer.advance(step(edges))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = salted_join(
        edges, _get_min_neighbours(edges).toDF("low", "least"), ["low"], row_id=["high"]
    )
    return _canonicalize_edges(joined_df, "high", coalesce("least", "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined_df = salted_join(edges, _get_min_neighbours(edges), ["high"], row_id=["low"])
    return _canonicalize_edges(
        joined_df,
        when(col("low") == col("least"), col("high")).otherwise(col("low")),
        "least",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("smaller"), count("*").alias("neighbours")
    )
    return degrees.filter("smaller > 0 and neighbours > 1").count() == 0


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _canonicalize_edges(
    raw_edges: DataFrame, src: ColumnOrName, dst: ColumnOrName
) -> DataFrame:
    """Orient each edge from its larger to its smaller endpoint, then drop self-loops and duplicates."""
    oriented_edges = raw_edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return oriented_edges.filter("high != low").distinct()
