"""Test source mixing against a reference that allocates per-source targets iteratively."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from caseload.llm import mixing, queries
from caseload.llm.mixing import MixConfig
from tests.brute_force import group_by
from tests.llm.corpus import DOCUMENT_SCHEMA, uses_python_udf, table, words_of
from tests.support import assert_rows_equal


def targets(
    source_sizes: dict[str | None, int], recipe: MixConfig
) -> dict[str | None, float]:
    names = sorted(source_sizes, key=lambda name: (name is None, name or ""))
    weights = {
        name: recipe.weights[n % len(recipe.weights)] for n, name in enumerate(names)
    }
    capped: dict[str | None, float] = {}
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = recipe.budget * sum(source_sizes.values()) - sum(
            capped.values()
        )
        shares = {
            name: remaining_budget * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            n: recipe.epochs * source_sizes[n]
            for n in uncapped_weights
            if shares[n] > recipe.epochs * source_sizes[n]
        }
        if not newly_capped:
            return {name: float(target) for name, target in (capped | shares).items()}
        capped |= newly_capped


def assert_fair_mix(report: list, rows: list[tuple], recipe: MixConfig) -> None:
    source_sizes = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(words_of(text))
    expected_targets = targets(source_sizes, recipe)
    assert_rows_equal(
        [(row.doc_id, row.size, row.source_size, row.target) for row in report],
        [
            (
                doc_id,
                len(words_of(text)),
                source_sizes[source],
                expected_targets[source],
            )
            for doc_id, text, _, source in rows
        ],
    )
    assert all(
        row.taken in [n * row.size for n in range(recipe.epochs + 1)] for row in report
    )
    assert sum(row.taken for row in report) <= recipe.budget * sum(
        source_sizes.values()
    )
    for source, source_rows in group_by(report, lambda row: row.source).items():
        entry_counts = Counter((row.doc_id, row.size) for row in source_rows)
        max_entry_size = max(size * count for (_, size), count in entry_counts.items())
        assert (
            abs(sum(row.taken for row in source_rows) - expected_targets[source])
            <= max_entry_size
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(4)
    sources = ["hot"] * 8 + [
        "b",
        "b",
        "c",
        "c",
        "D",
        "é",
        "\U0001f600",
        "\uff21",
        "",
        None,
    ]
    return [
        (n, "w " * rng.randint(0, 40), "en", rng.choice(sources)) for n in range(1500)
    ]


@pytest.mark.parametrize(
    "recipe", [MixConfig(), MixConfig((1, 5), 0.3, 1), MixConfig((2,), 9.0, 3)]
)
def test_each_source_is_within_one_document_of_target(spark, rows, as_if_large, recipe):
    report_df = mixing.plan_mix(table(spark, DOCUMENT_SCHEMA, rows), recipe).report()
    assert not uses_python_udf(report_df)
    assert_fair_mix(report_df.collect(), rows, recipe)


def test_plan_is_independent_of_partitioning_and_prefixes_follow_weights(
    spark, rows, configure
):
    docs_df = table(spark, DOCUMENT_SCHEMA, rows)
    plan = mixing.plan_mix(docs_df)
    report = plan.report().collect()
    configure("spark.sql.shuffle.partitions", 7)
    assert_rows_equal(mixing.plan_mix(docs_df.repartition(5)).report(), report)

    scheduled_rows = plan.schedule.join(plan.rows, "entry").orderBy("words").collect()
    assert [row.finish for row in scheduled_rows] == sorted(
        row.finish for row in scheduled_rows
    )
    assert scheduled_rows[-1].words == sum(row.taken for row in report)
    prefix_sizes = Counter()
    for row in scheduled_rows[:300]:
        prefix_sizes[row.source] += row.size
    # Weights are assigned in code point order, so sources "", "D" and "b" get 3, 1 and 2.
    assert (
        abs(prefix_sizes[""] / 3 - prefix_sizes["D"]) <= 40
        and abs(prefix_sizes["b"] / 2 - prefix_sizes["D"]) <= 40
    )


def test_mixed_row_order_matches_weighted_fair_queueing(spark, rows):
    docs_df = table(spark, DOCUMENT_SCHEMA, rows)
    recipe = MixConfig()
    sort_keys = dict(
        docs_df.select(
            "doc_id", F.xxhash64(mixing._entry_key("text"), F.lit(0))
        ).collect()
    )
    doc_sizes = {doc_id: len(words_of(text)) for doc_id, text, *_ in rows}
    queues = group_by(
        sorted(rows, key=lambda row: sort_keys[row[0]]), lambda row: row[3]
    )
    expected_targets = targets(
        {s: sum(doc_sizes[row[0]] for row in queue) for s, queue in queues.items()},
        recipe,
    )

    schedule = []
    for rank, source in enumerate(
        sorted(queues, key=lambda name: (name is None, name or ""))
    ):
        source_words = 0
        for epoch, (doc_id, *_) in product(range(recipe.epochs), queues[source]):
            if doc_sizes[doc_id] and source_words < expected_targets[source]:
                source_words += doc_sizes[doc_id]
                schedule.append(
                    (
                        source_words / recipe.weights[rank % 3],
                        sort_keys[doc_id],
                        doc_id,
                        epoch,
                    )
                )
    expected, total_words = [], 0
    for *_, doc_id, epoch in sorted(schedule):
        if (total_words := total_words + doc_sizes[doc_id]) <= recipe.budget * sum(
            doc_sizes.values()
        ):
            expected.append((doc_id, epoch, total_words))
    actual_df = mixing.mixed(docs_df, numbered=True).select(
        "doc_id", "mix_epoch", "mix_position"
    )
    assert actual_df.collect() == expected


def test_query_mixes_entire_corpus(spark, tiny_dir):
    rows = (
        queries.documents(spark, tiny_dir)
        .select("doc_id", "text", "lang", "source")
        .collect()
    )
    assert_fair_mix(queries.source_mix(spark, tiny_dir).collect(), rows, MixConfig())


def test_handles_edge_case_documents(odd_docs, odd_rows, no_docs):
    report = mixing.plan_mix(odd_docs).report().collect()
    assert_fair_mix(report, odd_rows, MixConfig())
    mixed_df = mixing.mixed(odd_docs)
    assert mixed_df.columns == odd_docs.columns
    expected_counts = Counter()
    for row in report:
        expected_counts[row.doc_id] += row.size and row.taken // row.size
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
        == +expected_counts
    )
    assert mixing.mixed(no_docs).collect() == []
