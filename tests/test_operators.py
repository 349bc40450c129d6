"""Tests for the generic operators on worst-case inputs: long chains, hubs and hot keys."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfline.operators.components import connected_components
from shelfline.operators.conform import conform_to_schema
from shelfline.operators.distances import shortest_distances
from shelfline.operators.ranking import latest_per_key
from shelfline.operators.similarity import (
    assign_buckets,
    compute_signatures,
    find_similar_texts,
)
from shelfline.operators.skew import salted_join, with_group_aggregates
from shelfline.operators.walks import find_terminal_nodes
from shelfline.schemas import DATE, DOUBLE, LONG, TEXT, schema_of
from shelfline.session import changed_settings
from shelfline.sources.tables import load_table
from tests.brute_force import find_similar_pairs
from tests.support import assert_rows_equal, collect_rows


def test_conform_adds_drops_reorders_and_casts_columns(spark):
    input_df = spark.createDataFrame(
        [(None, "x", 3)], "name string, extra string, count int"
    )
    schema = schema_of(
        count=LONG, note=TEXT, name=TEXT, price=DOUBLE, day=DATE, source=TEXT
    )
    conformed_df = conform_to_schema(input_df, schema, source="web")
    assert conformed_df.schema.simpleString() == schema.simpleString()
    assert_rows_equal(conformed_df, [(3, "", None, 0.0, None, "web")])


def test_latest_per_key_ignores_row_order_and_duplicates(spark, odd_dir):
    books_df = load_table(spark, odd_dir, "bronze_books")
    shuffled_df = (
        books_df.union(books_df).repartition(5).sortWithinPartitions(F.rand(1))
    )
    assert_rows_equal(
        latest_per_key(shuffled_df, "isbn"), latest_per_key(books_df, "isbn")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, hot_keys, how):
    keys = ["hot"] * 40 + [None] * 20 + ["lonely"] * 10 + ["cold", "absent"]
    left_df = spark.createDataFrame(
        [(key, n % 3) for n, key in enumerate(keys)], "key string, n int"
    )
    right_rows = [
        ("hot", 1),
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("cold", 4),
        ("unused", 5),
    ]
    right_df = spark.createDataFrame(right_rows, "key string, value int")
    assert_rows_equal(
        salted_join(left_df, right_df, ["key"], how), left_df.join(right_df, "key", how)
    )


def test_salted_join_spreads_identical_rows_across_partitions(spark, hot_keys):
    skewed_df = spark.range(8_000, numPartitions=40).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with changed_settings(spark, shuffle_join_conf):
        joined_df = with_group_aggregates(
            skewed_df, ["key"], F.count("*").alias("size")
        )
        partition_counts = Counter(
            collect_rows(joined_df.filter("size = 4000").select(F.spark_partition_id()))
        )
    assert partition_counts.total() == 4_000
    assert max(partition_counts.values()) < 1_600


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


def test_connected_components_handles_long_chain_and_hub(spark):
    chain = random.Random(1).sample(range(1_000), 1_000)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, n) for n in range(2_000, 2_500)),
        (7_000, 7_000),
    ]
    expected = [(n, 0) for n in range(1, 1_000)]
    expected += [(n, 2_000) for n in [*range(2_001, 2_500), 5_000]]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


@pytest.mark.parametrize("shape", ["random", "lasso"])
def test_terminal_nodes_match_sequential_traversal(spark, shape):
    rng = random.Random(2)
    if shape == "random":
        successors = {node: rng.randrange(303) for node in range(300)} | {
            400: 400,
            401: 400,
        }
    else:
        order = rng.sample(range(200), 200)
        successors = dict(zip(order, [*order[1:], order[136]]))

    def traverse(node):
        visited = {}
        while node in successors and node not in visited:
            visited[node], node = None, successors[node]
        return len(visited), list(visited)[-1], None if node in visited else node

    result_df = find_terminal_nodes(
        spark.createDataFrame(list(successors.items()), "node int, to int")
    )
    assert_rows_equal(result_df, [(node, *traverse(node)) for node in successors])


def test_shortest_distances_match_bfs_across_blocks(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(1_500)] + [
        (rng.randrange(1_600), rng.randrange(1_600)) for _ in range(6)
    ]
    depths, frontier, depth = {}, {0, 700, 9_999}, 0
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            b for a, b in edges if a in frontier
        } - depths.keys(), depth + 1
    result_df = shortest_distances(
        spark.createDataFrame(
            [(f"{a:04}", f"{b:04}") for a, b in edges], "node string, to string"
        ),
        spark.createDataFrame(
            [("0000",), ("0700",), ("0700",), ("9999",)], "node string"
        ),
        edges_per_block=150,
    )
    assert_rows_equal(
        result_df, [(f"{node:04}", depth) for node, depth in depths.items()]
    )


def test_splitting_oversized_buckets_preserves_all_pairs(spark):
    rng = random.Random(4)
    suffixes = [
        "".join(rng.choices("abcdef", k=rng.randint(2, 12))) for _ in range(300)
    ]
    texts = [f"the complete illustrated guide to {suffix}" for suffix in suffixes]
    left_df = spark.createDataFrame(zip(texts[:160]), "text string")
    right_df = spark.createDataFrame(zip(texts[140:]), "text string")
    result_df = find_similar_texts(left_df, right_df, 0.8, crowded=1)
    assert_rows_equal(
        result_df, find_similar_texts(left_df, right_df, 0.8, crowded=1_000)
    )
    actual = set(collect_rows(result_df))
    expected = find_similar_pairs(texts[:160], texts[140:], 0.8)
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected) > 100


def test_shared_prefix_buckets_have_bounded_size_and_no_text_columns(spark):
    prefix = "the complete illustrated guide to the birds and trees of the northern isles volume "
    titles_df = spark.range(20_000).selectExpr(
        f"'{prefix}' || id AS text", "id % 2 = 0 AS even"
    )
    left_df, right_df = (
        titles_df.filter(condition).select("text") for condition in ("even", "NOT even")
    )
    bucketed_df = assign_buckets(
        compute_signatures(left_df, right_df, 0.95), 0.95, crowded=500
    )
    assert "string" not in dict(bucketed_df.dtypes).values()
    pair_counts_df = bucketed_df.groupBy("bucket").agg(
        F.expr("count_if(is_left) * count_if(NOT is_left) AS n")
    )
    assert 0 < pair_counts_df.agg(F.max("n")).first()[0] < 600 * 600
