"""Test the dual-tree top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseload.llm import cover_tree, queries, top_k
from caseload.llm.cover_tree import NO_LOWER_BOUND, DualTreeSearch
from caseload.sources import folder
from tests.llm.corpus import table
from tests.support import assert_rows_equal

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def expected_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            id_: sum(a * b for a, b in zip(vectors[query_id], vector))
            for id_, vector in vectors.items()
            if id_ != query_id
        }
        top_ids = sorted(scores, key=lambda id_: (-scores[id_], id_))[:k]
        results += [
            (query_id, rank, id_, scores[id_]) for rank, id_ in enumerate(top_ids, 1)
        ]
    return results


def clustered(count: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 100, (12, 6))
    return np.floor(centres[rng.integers(0, 12, count)] + rng.normal(0, 3, (count, 6)))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = np.vstack([clustered(600), np.zeros((50, 6))])
    root, order = cover_tree.build_cover_tree(points, leaf_size=8)
    assert sorted(order) == list(range(len(points)))
    stack = [root]
    while stack:
        node = stack.pop()
        node_points = points[order[node.start : node.stop]]
        assert cover_tree.distances(node_points, node.centre).max() <= node.radius
        assert node.children or node.stop - node.start <= 8
        if node.children:
            assert (node.children[0].centre == node.centre).all()
            centres = np.array([child.centre for child in node.children])
            separations = [
                cover_tree.distances(centres[:n], centres[n]).min()
                for n in range(1, len(centres))
            ]
            assert min(separations) >= max(child.radius for child in node.children)
        stack += node.children


def test_radius_bounds_prune_most_pairs_of_clustered_vectors():
    points, ids = clustered(3000), np.arange(3000)
    search = DualTreeSearch(k=5, leaf_size=16)
    hits = search.run(
        points[::10], ids[::10], np.full(300, NO_LOWER_BOUND), points, ids
    )
    expected = expected_top_k(
        dict(enumerate(points.astype(int).tolist())), ids[::10].tolist(), 5
    )
    assert_rows_equal(
        zip(*(column.tolist() for column in hits)),
        [(q, v, s) for q, _, v, s in expected],
    )
    assert search.scored < 0.2 * 300 * 3000


@pytest.mark.parametrize("kind", ["clustered", "a third alike"])
def test_search_is_exact_with_small_blocks(spark, kind):
    points = clustered(900)
    if kind != "clustered":
        points = np.random.default_rng(6).integers(-2, 3, (900, 6))
        points[::3] = 2
    vectors = dict(enumerate(points.astype(int).tolist(), -450))
    vectors_df = table(spark, VECTOR_SCHEMA, list(vectors.items()))
    config = top_k.BlockingConfig(
        data_rows=80, query_rows=10, sample_rows=200, leaf_size=8
    )
    result_df = top_k.search(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 7, config
    )
    assert_rows_equal(
        result_df, expected_top_k(vectors, [id_ for id_ in vectors if id_ % 20 == 0], 7)
    )


def test_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.01]),
        (0, [1.0, -0.01]),
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (5, [0.5]),
        (6, []),
        (7, [2.0**21 + 0.25, 1.0, 1.0]),
        (None, [1.0]),
        (8, [2.0**21 + 0.75, -0.02]),
    ]
    df = table(spark, "vec_id long, embedding array<float>", rows).withColumn(
        "score", F.lit("x")
    )
    df = df.withColumn("vector", top_k.quantize("embedding"))
    vectors = {
        0: [64, -1],
        5: [32],
        6: [],
        7: [2**27 + 16, 64, 64],
        8: [2**27 + 48, -2],
    }
    assert_rows_equal(top_k.search(df, df), expected_top_k(vectors, list(vectors), 20))
    assert top_k.search(df.limit(0), df).collect() == []
    assert top_k.search(df, df.limit(0)).collect() == []


def test_scores_saturate_at_int64_limits():
    scores = cover_tree.exact_scores(
        np.array([[2.0**62]]), np.array([[4.0], [-4.0], [1.0]])
    )
    assert scores.tolist() == [[2**63 - 1, -(2**63), 2**62]]


def test_query_matches_brute_force_top_k(spark, sample_dir):
    rows = folder.read_raw_table(spark, sample_dir, "embeddings").collect()
    vectors = {row.vec_id: [math.floor(64 * x) for x in row.embedding] for row in rows}
    expected = expected_top_k(vectors, [id_ for id_ in vectors if id_ % 20 == 0], 20)
    assert_rows_equal(queries.nearest_vectors(spark, sample_dir), expected)
