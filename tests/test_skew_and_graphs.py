"""Test the skew-handling, graph and sampling operators against simple reference implementations."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from caseload.operators import graph, sampling, skew
from tests import brute_force
from tests.made_up import frame
from tests.support import assert_rows_equal


@pytest.fixture
def skewed(spark):
    """Return rows where a third share one key, a sixth have a null key, and many tie on time."""
    return spark.range(0, 900, numPartitions=3).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 6 != 1 THEN id % 250 END AS key",
        "pmod(hash(id), 4) AS time",
        "nullif(pmod(hash(id, 1), 3), 0) AS value",
    )


def test_detects_only_skewed_keys_as_hot(skewed, as_if_large):
    assert sorted(skew.detect_hot_keys(skewed, ["key"]).values()) == [8, 15]
    assert skew.detect_hot_keys(skewed, ["id"]) == {}


def test_detects_hot_key_from_sample(spark):
    df = spark.range(1_500_000).selectExpr("if(id % 3 = 0, -1, id DIV 1000) AS key")
    (num_splits,) = skew.detect_hot_keys(df, ["key"]).values()
    assert 4 <= num_splits <= 7


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(-1, 100).selectExpr("id AS key", "id * 2 AS found")
    salted_df = skew.join(skewed, lookup_df, ["key"], how, spread_by=["id"])
    assert_rows_equal(salted_df, skewed.join(lookup_df, "key", how).collect())


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, as_if_large, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = skew.join(
        skewed, spark.range(-1, 0).toDF("key"), ["key"], "inner", spread_by=["id"]
    )
    assert joined_df.select(F.spark_partition_id()).distinct().count() > 2


def test_skew_aware_window_matches_regular_window(skewed, as_if_large):
    window = Window.partitionBy("key").orderBy("time", "id")
    increment = F.col("value").isNotNull().cast("int")
    expected_df = skewed.select(
        "*",
        F.sum(increment).over(window),
        F.lag("value").over(window),
        F.lead("value").over(window),
    )
    actual_df = skew.with_window_columns(
        skewed,
        ["key"],
        ["time", "id"],
        {"n": increment},
        {"before": "value"},
        {"after": "value"},
    )
    assert_rows_equal(actual_df, expected_df.collect())


def test_connected_components_of_chains_stars_and_random_edges(spark, as_if_large):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(400)] + [(1100, n) for n in range(1000, 1200)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    components_df = graph.connected_components(
        frame(spark, "a bigint, b bigint", *edges, (-5, -7), (-7, -5))
    )
    min_vertex_df = components_df.select(
        "vertex", F.min("vertex").over(Window.partitionBy("component"))
    )
    non_loop_edges = [edge for edge in [*edges, (-5, -7)] if edge[0] != edge[1]]
    assert_rows_equal(
        min_vertex_df, brute_force.connected_components(non_loop_edges).items()
    )


def test_connected_components_converges_in_two_iterations_on_skewed_star(
    spark, as_if_large, monkeypatch
):
    steps = []
    original_best_neighbours = graph._best_neighbours

    def spy_best_neighbours(edges_df, step, hot):
        steps.append(step)
        return original_best_neighbours(edges_df, step, hot)

    monkeypatch.setattr(graph, "_best_neighbours", spy_best_neighbours)
    # The centre has the highest id, so ranking by id does not help.
    components_df = graph.connected_components(
        spark.range(20_000).selectExpr("id AS a", "20000L AS b")
    )
    assert_rows_equal(
        components_df.groupBy("component").count().select("count"), [(20_001,)]
    )
    assert steps == [0, 1]


def test_traversal_ends_at_minimum_node_of_cycle(spark):
    rng = random.Random(2)
    successor = {n: n + 1 for n in range(40)} | {40: 22}
    successor |= {n: 100 + (n + 1) % 16 for n in range(100, 116)} | {200: 200}
    successor |= {n: rng.randrange(300, 400) for n in range(300, 400)}
    edges_df = frame(spark, "node int, successor int", *successor.items())
    assert_rows_equal(
        graph.follow_to_cycles(edges_df),
        [(n, *brute_force.find_hub_and_hops(successor, n)) for n in successor],
    )


def test_stratified_sample_selects_lowest_hashes_per_stratum(skewed, as_if_large):
    stratum_window = Window.partitionBy("key")
    reference_df = skewed.withColumns(
        {
            "place": F.row_number().over(
                stratum_window.orderBy(F.xxhash64(F.lit(3), "id"))
            ),
            "n": F.count("*").over(stratum_window),
        }
    ).filter("place <= ceil(n / 4)")
    expected_df = reference_df.select(
        "id",
        "n",
        F.expr("n / ceil(n / 4)").cast("double"),
        F.row_number().over(stratum_window.orderBy("id")),
    )
    sample_df = sampling.stratified_sample(
        skewed.repartition(7), ["key"], "id", one_in=4, seed=3
    )
    assert_rows_equal(
        sample_df.select("id", "stratum_rows", "weight", "draw"), expected_df.collect()
    )
