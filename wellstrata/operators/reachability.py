"""Shortest-path hop counts in many independent directed graphs, some of which may be very large and very deep.

A plain breadth-first search needs one Spark job per hop. Here a graph that fits into a block is searched by one task.
Larger graphs are contracted first: each pass replaces a fixed fraction of the low-degree nodes with shortcut edges, so
chains and trees shrink to one block in a logarithmic number of passes. Distances to the contracted nodes are computed
afterwards, in reverse order. A large, densely connected core is searched block by block.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    greatest,
    isnull,
    lit,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wellstrata.operators.lookup import salted_join
from wellstrata.sources.scratch import (
    frees_stages,
    new_intermediate_folder,
    materialize,
    materialize_counted,
)
from wellstrata.sources.sinks import write_parquet

NODES_PER_BLOCK = 5_000

# A node is contracted only if that requires at most this many shortcut edges.
_MAX_SHORTCUTS = 64
# Contraction stops when a pass selects less than this fraction of the nodes, or the edge count grows by this factor.
_LEAST_PROGRESS, _MOST_GROWTH = 0.01, 3

# A tentative distance to a node. It is `pending` until the node's own block has expanded it.
_DISTANCE_SCHEMA = pa.schema(
    {
        "graph": pa.string(),
        "node": pa.int64(),
        "hops": pa.int64(),
        "pending": pa.bool_(),
    }
)


@frees_stages
def hop_counts(
    edges: DataFrame, starts: DataFrame, nodes_per_block: int = NODES_PER_BLOCK
) -> DataFrame:
    """Return `(graph, node, hops)` for nodes reachable from `starts(graph, node)` via `edges(graph, source, target)`.

    Node ids start at 0 within each graph. The result is exact for any numbering, but a large core takes
    fewer passes when adjacent nodes have nearby ids.
    """
    pruned = edges.where("source != target").join(
        starts.toDF("graph", "target"), ["graph", "target"], "left_anti"
    )
    links = pruned.select(
        "graph", "source", "target", lit(1).cast("bigint").alias("length")
    )
    links, stats = materialize_counted(
        links, "links", last_node=F.max(greatest("source", "target"))
    )
    max_nodes = stats["last_node"] + 1
    link_count = stats["rows"]
    levels = []
    while max_nodes > nodes_per_block and link_count <= _MOST_GROWTH * stats["rows"]:
        degrees, node_counts = materialize_counted(_degrees(links), "degrees")
        max_nodes = degrees.groupBy("graph").count().agg(F.max("count")).first()[0] or 0
        if max_nodes <= nodes_per_block:
            break
        selected, counts = materialize_counted(
            _select_nodes_to_contract(links, degrees, draw=len(levels)), "bypassed"
        )
        if counts["rows"] < _LEAST_PROGRESS * node_counts["rows"]:
            break
        links, in_edges = _contract_nodes(links, selected)
        links, counts = materialize_counted(links, "links")
        link_count = counts["rows"]
        levels.append(in_edges)

    reached = _search_blocks(
        links,
        starts,
        nodes_per_block if max_nodes > nodes_per_block else stats["last_node"] + 1,
    )
    for in_edges in reversed(levels):
        paths = salted_join(
            in_edges,
            reached.toDF("graph", "source", "hops"),
            ["graph", "source"],
            ["target"],
            "inner",
        )
        shortest = paths.groupBy("graph", "target").agg(
            F.min(col("hops") + col("length")).alias("hops")
        )
        reached = reached.union(materialize(shortest, "hops"))
    return reached


def _degrees(links: DataFrame) -> DataFrame:
    ends = links.select(
        "graph", posexplode(array("source", "target")).alias("is_target", "node")
    )
    return ends.groupBy("graph", "node").agg(
        F.sum("is_target").alias("ins"), F.sum(1 - ends.is_target).alias("outs")
    )


def _select_nodes_to_contract(
    links: DataFrame, degrees: DataFrame, draw: int
) -> DataFrame:
    """Select an independent set of low-degree nodes. Start nodes have no incoming edges, so they never qualify."""
    num_shortcuts = col("ins") * greatest("outs", lit(1))
    candidates = degrees.where(num_shortcuts.between(1, _MAX_SHORTCUTS)).select(
        "graph", "node"
    )
    conflicts = links
    for end in ("source", "target"):
        conflicts = conflicts.join(
            candidates.toDF("graph", end), ["graph", end], "left_semi"
        )
    priorities = (
        struct(xxhash64(lit(draw), end), col(end).alias("node"))
        for end in ("source", "target")
    )
    excluded = greatest(*priorities)
    return candidates.join(
        conflicts.select("graph", excluded["node"].alias("node")),
        ["graph", "node"],
        "left_anti",
    )


def _contract_nodes(links: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace `nodes` with shortcut edges; return the resulting edges and the removed nodes' incoming edges."""
    for end in ("source", "target"):
        links = links.join(
            nodes.toDF("graph", end).withColumn("bypassed_" + end, lit(True)),
            ["graph", end],
            "left",
        )
    flagged = materialize(links, "marked-links")
    columns = ("graph", "source", "target", "length")
    in_edges, out_edges = (
        flagged.where("bypassed_" + end).select(*columns)
        for end in ("target", "source")
    )
    out_via = out_edges.withColumnRenamed("source", "via")
    paths = (
        in_edges.toDF("graph", "source", "via", "before")
        .join(out_via, ["graph", "via"])
        .where("source != target")
    )
    shortcuts = paths.withColumn("length", col("before") + col("length")).select(
        *columns
    )
    retained = flagged.where(
        isnull("bypassed_source") & isnull("bypassed_target")
    ).select(*columns)
    return (
        retained.union(shortcuts)
        .groupBy("graph", "source", "target")
        .agg(F.min("length").alias("length")),
        in_edges,
    )


def _search_blocks(edges: DataFrame, starts: DataFrame, block_size: int) -> DataFrame:
    """Partition each graph into blocks of consecutive node ids, and search them until the distances converge.

    Each pass follows all paths within the active blocks, writes only the updated distances, and passes those that
    cross a block boundary to the next pass.
    """
    spark = edges.sparkSession
    schema = from_arrow_schema(_DISTANCE_SCHEMA)

    def with_block(df: DataFrame, node_column: str) -> DataFrame:
        return df.withColumn("block", floor(col(node_column) / block_size))

    def search_block(
        key: tuple[pa.Scalar, ...], links: pa.Table, distances: pa.Table
    ) -> pa.Table:
        graph, block = (part.as_py() for part in key)
        updates = _relax_distances(links.to_pydict(), distances.to_pydict())
        is_pending = [node // block_size != block for node in updates]
        return pa.table(
            [[graph] * len(updates), list(updates), list(updates.values()), is_pending],
            _DISTANCE_SCHEMA,
        )

    pending = starts.select(
        "graph", "node", lit(0).cast("bigint").alias("hops"), lit(True).alias("pending")
    )
    expanded, folders = pending.limit(0), []
    while True:
        active_blocks = with_block(pending, "node").select("graph", "block").distinct()
        links, distances = (
            df.join(active_blocks, ["graph", "block"], "left_semi").groupBy(
                "graph", "block"
            )
            for df in (
                with_block(edges, "source"),
                with_block(expanded.unionByName(pending), "node"),
            )
        )
        updates = links.cogroup(distances).applyInArrow(search_block, schema)
        shortest = updates.groupBy("graph", "node", "pending").agg(
            F.min("hops").alias("hops")
        )
        folders.append(new_intermediate_folder(spark, "hops"))
        counts = write_parquet(shortest, folders[-1], pending=count_if("pending"))
        expanded = spark.read.schema(schema).parquet(*folders).where(~col("pending"))
        if not counts["pending"]:
            return materialize(
                expanded.groupBy("graph", "node").agg(F.min("hops").alias("hops")),
                "hops",
            )
        pending = spark.read.schema(schema).parquet(folders[-1]).where("pending")


def _relax_distances(
    links: dict[str, list], distances: dict[str, list]
) -> dict[int, int]:
    """Run Dijkstra's algorithm from one block's pending nodes and return the hop counts that improved."""
    adjacency = defaultdict(list)
    for source, target, length in zip(
        links["source"], links["target"], links["length"]
    ):
        adjacency[source].append((target, length))
    # Each node's shortest distance is popped first. Ties favour the already expanded entry, so cycles terminate.
    queue = sorted(zip(distances["hops"], distances["pending"], distances["node"]))
    visited, improved = set(), {}
    while queue:
        hops, is_pending, node = heapq.heappop(queue)
        if is_pending and node not in visited:
            improved[node] = hops
            for target, length in adjacency[node]:
                if target not in visited:
                    heapq.heappush(queue, (hops + length, True, target))
        visited.add(node)
    return improved
