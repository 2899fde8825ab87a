"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from wellstrata.functions.expressions import ColumnOrName
from wellstrata.operators.lookup import salted_join
from wellstrata.sources.scratch import IterationCheckpointer


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for every non-root node, where the root is the smallest node in its component.

    `input_edges` has two columns of node ids. Each iteration moves both endpoints of every edge towards smaller nodes,
    until each component is a star (the connect, shortcut and alter steps of Liu and Tarjan, "Simple Concurrent
    Labeling Algorithms for Connected Components", 2019). Path lengths halve with each iteration, the edge count
    never grows, and no node's neighbours are collected in a single task.
    """
    checkpointer = IterationCheckpointer("components")
    edges, counts = checkpointer.advance(
        _canonicalize_edges(input_edges, *input_edges.columns, lit(True)),
        moved=count_if("moved"),
    )
    while counts["moved"]:
        edges, counts = checkpointer.advance(
            _contract_edges(edges.drop("moved")), moved=count_if("moved")
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("high").agg(F.min("low"))
    with_high_parent = salted_join(
        edges, parents.toDF("high", "high_parent"), ["high"], row_id=["low"]
    )
    with_parents = salted_join(
        with_high_parent,
        parents.toDF("low", "low_parent"),
        ["low"],
        row_id=["high"],
        keys_from=edges,
    )
    # A node keeps the edge to its own parent so that it stays connected; its other edges move to the parent.
    new_high = when(col("low") == col("high_parent"), col("high")).otherwise(
        col("high_parent")
    )
    new_low = coalesce("low_parent", "low")
    return _canonicalize_edges(
        with_parents,
        new_high,
        new_low,
        (new_high != col("high")) | (new_low != col("low")),
    )


def _canonicalize_edges(
    edges: DataFrame, src: ColumnOrName, dst: ColumnOrName, moved: Column
) -> DataFrame:
    """Orient each edge from its larger to its smaller endpoint, dropping self-loops and duplicates."""
    oriented = edges.select(
        greatest(src, dst).alias("high"),
        least(src, dst).alias("low"),
        moved.alias("moved"),
    )
    return (
        oriented.filter(col("high") != col("low"))
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
