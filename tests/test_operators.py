"""Tests comparing DataFrame operators with plain Python, using a hot key and a large-scale partition count."""

from collections import Counter
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, count_if, desc, spark_partition_id, when

from tests.support.comparing import assert_rows
from wellstrata.operators.components import find_component_roots
from wellstrata.operators.dedup import keep_first, keep_last
from wellstrata.operators.lookup import salted_join, range_join, prefilter_by_key
from wellstrata.operators.numbering import number_rows, number_within_groups
from wellstrata.operators.ranking import paginate_per_group, top_n_per_group
from wellstrata.operators.reachability import hop_counts
from wellstrata.operators.reshape import complete_grid
from wellstrata.sources.literals import literal_table
from wellstrata.sources.scratch import materialize_counted

pytestmark = pytest.mark.usefixtures("many_partitions")

# (id, key, score): the key "hot" holds a third of the rows, one key is null, and scores tie.
ROWS = [
    (n, "hot" if n % 3 == 0 else None if n % 50 == 1 else f"k{n % 400}", n * 7919 % 101)
    for n in range(9_000)
]


@pytest.fixture
def rows(spark):
    return literal_table(spark, ROWS, "id bigint, key string, score int").repartition(
        5, "id"
    )


def expected_ranked_rows() -> list[tuple]:
    sorted_rows = sorted(ROWS, key=lambda row: (str(row[1]), row[2], row[0]))
    return [
        (*row, rank)
        for _, group in groupby(sorted_rows, itemgetter(1))
        for rank, row in enumerate(group, 1)
    ]


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_keep_first_and_last_return_complete_rows(rows):
    group_sizes = Counter(key for _, key, _ in ROWS)
    first_rows = [
        (*row, group_sizes[row[1]])
        for *row, rank in expected_ranked_rows()
        if rank == 1
    ]
    assert_rows(
        keep_first(rows, ["key"], ["score", "id"], copies=count("*")), first_rows
    )
    last_ids = {(key, score): row_id for row_id, key, score in ROWS}
    assert_rows(
        keep_last(rows, ["key", "score"], ["id"], ["id"]),
        [(*key, n) for key, n in last_ids.items()],
    )


def test_row_numbers_are_consecutive_in_sort_order(rows):
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    expected = [
        (*row, row_number, len(ROWS)) for row_number, row in enumerate(sorted_rows, 10)
    ]
    assert_rows(
        number_rows(rows, [desc("score"), "id"], "number", start=10, total="total"),
        expected,
    )


def test_row_numbers_and_counts_are_correct_after_task_retries(rows):
    expected = [(*row, row[0] + 1) for row in ROWS]
    assert_rows(number_rows(fail_first_attempt(rows), ["id"], "number"), expected)
    materialized_df, counts = materialize_counted(
        fail_first_attempt(rows), "test", hot=count_if(col("key") == "hot")
    )
    assert (counts, materialized_df.count()) == ({"rows": 9_000, "hot": 3_000}, 9_000)


def test_row_numbers_restart_in_each_group(rows):
    assert_rows(
        number_within_groups(rows, ["key"], ["score", "id"], "place"),
        expected_ranked_rows(),
    )


def test_large_group_is_numbered_across_partitions(spark):
    df = spark.range(900_000).withColumn("group", col("id") >= 7)
    numbered_df = number_within_groups(df, ["group"], ["id"], "place").withColumn(
        "task", spark_partition_id()
    )
    is_mismatch = col("place") != col("id") + when(col("group"), -6).otherwise(1)
    partition_stats = (
        numbered_df.groupBy("task")
        .agg(count("*").alias("rows"), count_if(is_mismatch).alias("wrong"))
        .collect()
    )
    assert sum(stats.wrong for stats in partition_stats) == 0
    assert max(stats.rows for stats in partition_stats) < 450_000


@pytest.mark.parametrize("limit", [3, 2_000])
def test_top_n_per_group(rows, limit):
    expected = [row for row in expected_ranked_rows() if row[-1] <= limit]
    assert_rows(
        top_n_per_group(rows, ["key"], ["score", "id"], limit, "place"), expected
    )


def test_pagination_returns_positions_and_group_total(rows):
    group_sizes = Counter(key for _, key, _ in ROWS)
    expected = [
        (*row, group_sizes[row[1]])
        for row in expected_ranked_rows()
        if 11 <= row[-1] <= 20
    ]
    page_df = paginate_per_group(rows, ["key"], ["score", "id"], page=2, page_size=10)
    assert_rows(page_df.select("id", "key", "score", "position", "total"), expected)
    with pytest.raises(ValueError, match="must be positive"):
        paginate_per_group(rows, ["key"], ["id"], page=0, page_size=10)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, rows, how):
    lookup_df = literal_table(
        spark,
        [("hot", 1), ("k2", 2), (None, 3), ("unused", 4)],
        "key string, value int",
    )
    assert_rows(
        salted_join(rows, lookup_df, ["key"], ["id"], how),
        rows.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(120_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"], ["id"])
    partition_sizes = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("count"))
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 120_000 / 4


def test_prefilter_by_key_keeps_all_matching_rows(spark, rows):
    keys_df = literal_table(spark, [("k2",), ("k2",), ("hot",)], "name string")
    assert_rows(
        prefilter_by_key(rows, "key", keys_df),
        [row for row in ROWS if row[1] in ("k2", "hot")],
    )


def test_range_join_bounds_are_inclusive(spark):
    ranges = [(-20, -1, "below"), (16, 16, "single"), (17, 70, "long")]
    joined_df = range_join(
        spark.range(-25, 75),
        literal_table(spark, ranges, "first int, last int, label string"),
        "id",
    )
    labels = {n: label for first, last, label in ranges for n in range(first, last + 1)}
    assert_rows(joined_df, [(n, labels.get(n)) for n in range(-25, 75)])


def test_complete_grid_distinguishes_missing_rows_from_null_values(spark):
    df = literal_table(
        spark,
        [("a", 1, None), ("a", 3, 5), ("a", 9, 7)],
        "key string, at int, value int",
    )
    expected = [("a", 1, True, None), ("a", 2, False, None), ("a", 3, True, 5)]
    assert_rows(complete_grid(df, ["key"], "at", [1, 2, 3], "present"), expected)


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = Random(1).sample(range(10_000), 3_400)
    chain = nodes[:300]
    star = nodes[300:3_390]
    ring = nodes[3_390:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_rows(
        find_component_roots(
            literal_table(spark, edges * 2, "one bigint, other bigint")
        ),
        expected,
    )


@pytest.mark.parametrize("nodes_per_block", [16, 1_000])
def test_hop_counts_are_independent_of_block_size(spark, nodes_per_block):
    # A chain with a shortcut through a distant block and a back edge, plus a second graph with an unreachable node.
    chain_edges = [*((n, n + 1) for n in range(40)), (0, 99), (99, 10), (40, 0)]
    edges = [("a", *edge) for edge in chain_edges] + [("b", 1, 0)]
    hops_df = hop_counts(
        literal_table(spark, edges, "graph string, source bigint, target bigint"),
        literal_table(spark, [("a", 0), ("b", 0)], "graph string, node bigint"),
        nodes_per_block,
    )
    assert_rows(
        hops_df,
        [
            *(("a", n, n if n < 10 else n - 8) for n in range(41)),
            ("a", 99, 1),
            ("b", 0, 0),
        ],
    )
