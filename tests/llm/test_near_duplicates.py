"""Test near-duplicate clustering against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
from pyspark.sql import functions as F

from caseload.llm import near_duplicates, queries
from caseload.llm.batches import SLICE_BYTES
from caseload.llm.near_duplicates import SimilarityConfig
from caseload.llm.prefix_filter import build_prefix_buckets
from tests.brute_force import group_by, connected_components
from tests.llm.corpus import table, words_of
from tests.support import assert_rows_equal

TEXT_SCHEMA = "doc_id long, text string"


def expected_clusters(rows: list[tuple]) -> list[tuple]:
    shingle_sets = []
    for id_, text, *_ in rows:
        words = words_of(text)
        starts = range(max(len(words) - 4, 1)) if words else ()
        shingle_sets.append((id_, {tuple(words[i : i + 5]) for i in starts}))
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(
            [s for s in shingle_sets if s[0] is not None and s[1]], 2
        )
        if 100 * (overlap := len(set_a & set_b))
        >= 75 * (len(set_a) + len(set_b) - overlap)
    ]
    cluster_ids = connected_components(edges)
    return [
        (
            id_,
            len(shingles),
            cluster_ids.get(id_, id_),
            cluster_ids.get(id_, id_) == id_,
        )
        for id_, shingles in shingle_sets
    ]


def span(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_texts_longer_than_slice_are_compared_in_full(spark):
    # The second text shares exactly 75% of the first text's shingles; the third shares one fewer.
    texts = [span(0, 800_004), span(0, 600_004), span(200_001, 800_004)]
    assert min(map(len, texts)) > SLICE_BYTES
    result_df = near_duplicates.near_duplicates(
        table(spark, TEXT_SCHEMA, list(enumerate(texts)))
    )
    assert_rows_equal(
        result_df,
        [(0, 800_000, 0, True), (1, 600_000, 0, False), (2, 599_999, 2, True)],
    )


def test_threshold_boundary_transitive_matches_and_short_texts(spark):
    texts = [
        span(0, 104),
        span(0, 79),  # 75 of 100 shingles
        span(0, 104, "x"),
        span(0, 78, "x"),  # 74 of 100 shingles
        *(
            span(10 * n, 10 * n + 104, "y") for n in (4, 0, 3, 1, 2)
        ),  # only adjacent spans match
        "a b",
        "A\tB ",
        "a b c",
        "É",
        "é",
        "a a a a a a",
        "a a a a a a a a a",
    ]
    rows = list(enumerate(texts))
    expected = expected_clusters(rows)
    assert [row[2] for row in expected] == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        4,
        4,
        9,
        9,
        11,
        12,
        13,
        14,
        14,
    ]
    assert_rows_equal(
        near_duplicates.near_duplicates(table(spark, TEXT_SCHEMA, rows)), expected
    )


def test_large_clusters_and_matches_that_require_tiling(spark, as_if_large):
    rng, passage = random.Random(8), span(0, 200, "p")
    # The standalone passage leads nearly every bucket of the pairs containing it, but matches none.
    texts = [passage]
    for n in range(25):
        texts += [
            f"{passage} {span(0, 70, f'a{n}.')}",
            f"{passage} {span(0, 70, f'a{n}.')} end",
        ]
    for n in range(150):
        words = span(0, 120, "g").split()
        for _ in range(rng.choice([1, 1, 2, 3, 4])):
            words[rng.randrange(120)] = f"typo{n}"
        texts.append(" ".join(words))
    texts += [span(0, 30, "copy")] * 100
    rows = list(enumerate(texts))
    config = SimilarityConfig(band_rows=2, tile=8)
    assert_rows_equal(
        near_duplicates.near_duplicates(table(spark, TEXT_SCHEMA, rows), config),
        expected_clusters(rows),
    )


def test_templated_pages_are_pruned_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "_shingles",
        shingles_spy := Mock(wraps=near_duplicates._shingles),
    )
    monkeypatch.setattr(
        near_duplicates, "_tiles", tiles_spy := Mock(wraps=near_duplicates._tiles)
    )
    rows = [(n, f"{span(0, 204, 't')} {span(0, 54, f'u{n}.')}") for n in range(600)]
    result_df = near_duplicates.near_duplicates(table(spark, TEXT_SCHEMA, rows))
    assert_rows_equal(result_df, [(n, 254, n, True) for n, _ in rows])
    assert shingles_spy.called
    for call in tiles_spy.call_args_list:
        assert call.args[0].groupBy("bucket").count().filter("count > 65").isEmpty()


def test_oversized_buckets_preserve_all_matches(spark):
    rng = random.Random(10)
    parts = [span(0, rng.randint(8, 30), f"p{n}.") for n in range(40)]
    texts = [
        " ".join([span(0, 150, "t"), *sorted(rng.sample(parts, rng.randint(2, 5)))])
        for _ in range(400)
    ]
    rows = list(enumerate(texts))
    expected = expected_clusters(rows)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 380
    result_df = near_duplicates.near_duplicates(
        table(spark, TEXT_SCHEMA, rows), SimilarityConfig(crowd=0)
    )
    assert_rows_equal(result_df, expected)


def test_prefix_buckets_contain_every_matching_pair(spark):
    rng = random.Random(11)
    shingle_sets = [
        {*range(rng.randint(20, 24)), *rng.sample(range(100, 160), rng.randint(0, 12))}
        for _ in range(300)
    ]
    rows = [(n, n // 2, sorted(shingles)) for n, shingles in enumerate(shingle_sets)]
    rows = table(spark, "doc_id long, component long, shingles array<long>", rows)
    buckets = group_by(
        build_prefix_buckets(rows, 75, 50)[0].collect(), lambda row: row.bucket
    ).values()
    candidate_pairs = {
        pair
        for bucket in buckets
        for pair in combinations(sorted(r.doc_id for r in bucket), 2)
    }
    matching_pairs = {
        (a, b)
        for a, b in combinations(range(300), 2)
        if a // 2 != b // 2
        and 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    }
    assert matching_pairs and matching_pairs <= candidate_pairs


def test_tiles_cover_each_cross_component_pair_once(spark):
    members = [(0, 7, n, 0 if n < 40 else n // 2) for n in range(60)]
    members += [(1, 8, n, 0) for n in range(9)]
    members = table(
        spark, "band int, bucket long, doc_id long, component long", members
    )
    members = members.withColumn("weight", F.lit(1))
    signatures_df = spark.range(60).select(
        F.col("id").alias("doc_id"), F.lit(b"").alias("signature")
    )
    pairs = [
        tuple(sorted((a.doc_id, b.doc_id)))
        for tile in near_duplicates._tiles(
            members, signatures_df, size=6, hot={}
        ).collect()
        for a in tile.left
        for b in tile.right
        if tile.i != tile.j or a.doc_id < b.doc_id
    ]
    assert sorted(pairs) == [(a, b) for a, b in combinations(range(60), 2) if b >= 40]


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs_early():
    config = SimilarityConfig(miss_probability=0.01)
    rng = np.random.default_rng(9)
    pairs = np.tile(np.arange(20_000), (2, 1))
    zeros = np.zeros((20_000, config.hashes), bool)

    def retention_rate(jaccard: float, num_batches: int) -> float:
        mismatches = rng.random(zeros.shape) >= jaccard
        min_matches = config.least_matches()[:num_batches]
        retained_pairs = near_duplicates.prune_pairs(
            zeros, mismatches, pairs, min_matches, config.batch_hashes
        )
        return retained_pairs.shape[1] / 20_000

    assert retention_rate(0.75, config.batches) >= 0.995
    assert (
        retention_rate(0.5, config.batches) < 0.001 and retention_rate(0.2, 1) < 0.002
    )
    assert (1 - 0.75**config.band_rows) ** config.bands <= 0.005


def test_edge_case_documents(odd_docs, odd_rows, no_docs):
    long_doc_df = odd_docs.filter("doc_id = 5").withColumn(
        "doc_id", F.lit(9).cast("long")
    )
    docs_df = odd_docs.union(
        long_doc_df.withColumn("text", F.concat("text", F.lit(" more")))
    )
    rows = [*odd_rows, (9, f"{odd_rows[4][1]} more")]
    assert_rows_equal(near_duplicates.near_duplicates(docs_df), expected_clusters(rows))
    deduplicated_df = near_duplicates.without_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(id_,) for id_ in (1, 2, 3, 4, 5, 6, 7, None)],
    )
    assert near_duplicates.without_near_duplicates(no_docs).collect() == []


def test_query_matches_brute_force_clusters(spark, sample_dir):
    rows = queries.documents(spark, sample_dir).select("doc_id", "text").collect()
    assert_rows_equal(
        queries.near_duplicate_classes(spark, sample_dir), expected_clusters(rows)
    )
