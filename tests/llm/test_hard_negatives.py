"""Test hard negative mining against brute-force scoring, including pruning by the tree's bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseload.llm import queries
from caseload.llm.anchor_tree import LabelledVectors, WindowSearch, build_spanning_tree
from caseload.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.corpus import table
from tests.support import assert_rows_equal

VECTOR_SCHEMA = "vec_id long, label int, vector array<long>"


def expected_hard_negatives(
    anchors: list[tuple], rows: list[tuple], config: MiningConfig = MiningConfig()
) -> list[tuple]:
    expected = []
    for anchor_id, anchor_label, anchor_vector in anchors:
        scored = sorted(
            (
                -max(
                    min(sum(a * b for a, b in zip(anchor_vector, vector)), 2**63 - 1),
                    1 - 2**63,
                ),
                vec_id,
                label,
            )
            for vec_id, label, vector in rows
        )
        positives = [
            (vec_id, -s)
            for s, vec_id, label in scored
            if label == anchor_label and vec_id != anchor_id
        ]
        for positive_id, positive_score in positives[: config.positives]:
            window = range(
                config.least_percent * positive_score,
                config.most_percent * positive_score + 1,
            )
            negatives = [
                (i, -s)
                for s, i, label in scored
                if label != anchor_label and -100 * s in window
            ]
            for rank, (negative_id, negative_score) in enumerate(
                negatives[: config.negatives], start=1
            ):
                expected.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return expected


def clustered(count: int, seed: int, noise: int = 3) -> np.ndarray:
    centres = np.random.default_rng(0).integers(-100, 100, (12, 16))
    rng = np.random.default_rng(seed)
    return centres[rng.integers(12, size=count)] + rng.integers(
        -noise, noise, (count, 16)
    )


def test_builds_minimum_spanning_tree():
    points = clustered(40, seed=1, noise=30)
    components, total_length = list(range(40)), 0.0
    edges = sorted(
        (math.dist(points[a], points[b]), a, b) for a in range(40) for b in range(a)
    )
    for length, a, b in edges:
        if components[a] != components[b]:
            components, total_length = [
                components[a] if c == components[b] else c for c in components
            ], total_length + length
    tree = build_spanning_tree(points)
    assert tree.edge.sum() == pytest.approx(total_length)
    assert (tree.depth[1:] == tree.depth[tree.parent[1:]] + 1).all()


def test_bounds_prune_most_pairs_for_clustered_anchors_without_losing_matches():
    anchors = LabelledVectors(clustered(600, seed=2), np.arange(600) % 3)
    candidates = LabelledVectors(
        clustered(MiningConfig().block_rows, 3, noise=60), np.arange(16384) % 3
    )
    scores = anchors.vectors @ candidates.vectors.T
    lower_bounds, upper_bounds = MiningConfig().windows(np.sort(scores)[:, -5:])
    search = WindowSearch(
        anchors, build_spanning_tree(anchors.vectors), lower_bounds, upper_bounds, 10
    )
    actual = search.run(candidates).T.tolist()

    expected = []
    for anchor, anchor_scores in enumerate(scores):
        order = np.argsort(-anchor_scores, kind="stable")
        order = order[candidates.labels[order] != anchors.labels[anchor]]
        for window, (low, high) in enumerate(
            zip(lower_bounds[anchor], upper_bounds[anchor])
        ):
            top_rows = order[
                (anchor_scores[order] >= low) & (anchor_scores[order] <= high)
            ][:10]
            expected += [
                [5 * anchor + window, row, anchor_scores[row]] for row in top_rows
            ]
    assert actual == expected
    assert search.rescored < 0.15 * scores.size


def test_multiple_trees_and_blocks_with_skewed_labels_and_vectors(spark):
    points = clustered(600, seed=4, noise=40)
    points[::3] = points[0]
    rows = [
        (n - 50, n % 7 * (n % 2), vector) for n, vector in enumerate(points.tolist())
    ]
    vectors_df = table(spark, VECTOR_SCHEMA, rows)
    config = MiningConfig(tree_anchors=25, block_rows=150)
    actual_df = mine_hard_negatives(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, config
    )
    assert_rows_equal(actual_df, expected_hard_negatives(rows[::10], rows))


def test_window_boundaries_and_edge_case_rows(spark):
    valid_rows = [
        (0, 1, [1]),
        (1, 1, [100]),
        (2, 1, [0, 5]),
        (3, 1, [-100]),
        *((10 + n, 2, [x, 1]) for n, x in enumerate([29, 30, 90, 90, 91, 0, -50])),
        (20, 3, []),
        (21, 4, [0, 0, 2**40]),
        (22, 4, [0, 0, 2**40]),
        (23, 5, [0, 1, 2**22 + 1]),
    ]
    excluded_rows = [
        (None, 2, [50]),
        (30, None, [50]),
        (31, 2, None),
        (32, 2, [50, None]),
        (1, 1, [7]),
    ]
    vectors_df = table(spark, VECTOR_SCHEMA, valid_rows * 2 + excluded_rows)
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["id", "group", "score", "cell"], F.lit("extra"))
    )
    expected = expected_hard_negatives(valid_rows, valid_rows)
    assert [row[1:4] for row in expected if row[0] == 0] == [
        (1, 1, 12),
        (1, 2, 13),
        (1, 3, 11),
        (2, 1, 15),
        (2, 2, 20),
        (2, 3, 21),
        (2, 4, 22),
        (2, 5, 23),
    ]
    actual_df = mine_hard_negatives(vectors_df, vectors_df)
    assert_rows_equal(actual_df, expected)
    for anchors_df in (vectors_df.limit(0), vectors_df.filter("vec_id = 20")):
        empty_df = mine_hard_negatives(anchors_df, vectors_df)
        assert (empty_df.dtypes, empty_df.collect()) == (actual_df.dtypes, [])


def test_embedding_negatives_match_brute_force(spark, large_dir):
    embeddings_df = queries.embeddings(spark, large_dir)
    rows = [
        (row.vec_id, row.label, [math.floor(256 * x) for x in row.embedding])
        for row in embeddings_df.collect()
    ]
    anchors = [row for row in rows if row[0] % 100 == 0]
    assert_rows_equal(
        queries.mine_sample_negatives(embeddings_df),
        expected_hard_negatives(anchors, rows),
    )
