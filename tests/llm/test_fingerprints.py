"""Test Merkle tree fingerprints and tree diffs against pure-Python references."""

import hashlib
import random
from difflib import SequenceMatcher

import pytest
from pyspark.sql import functions as F

from caseload.llm import fingerprints
from tests.llm.corpus import prose, uses_python_udf, table
from tests.support import assert_rows_equal

PARAGRAPHS = [prose(random.Random(n), 30).replace("\n", " ") for n in range(80)]


def expected_root_hash(text: str | None) -> str:
    def hash_node(node_type: str, content: str) -> str:
        return hashlib.sha256(f"{node_type}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += (leaf_hash := hash_node("paragraph", paragraph))
        if not paragraph or leaf_hash[0] in "01":
            sections.append("")
    return hash_node(
        "root", "".join(hash_node("section", leaves) for leaves in sections if leaves)
    )


def compare_variants(spark, variants: dict[str, list[str]]) -> dict:
    rows = [
        (name, "\n".join(PARAGRAPHS), "\n".join(new)) for name, new in variants.items()
    ]
    pairs_df = table(spark, "name string, old string, new string", rows)
    trees_df = pairs_df.withColumns(
        {name: fingerprints.merkle_tree(name) for name in ("old", "new")}
    )
    old, new = F.col("old"), F.col("new")
    diffs_df = fingerprints.with_tree_diff(trees_df, "old", "new", "diff").select(
        "name",
        "diff.likeness",
        F.col("diff.added.paragraph").alias("added"),
        F.col("diff.removed.paragraph").alias("removed"),
        F.size(F.array_except(new.sections.hash, old.sections.hash)).alias("sections"),
    )
    return {row.name: row for row in diffs_df.collect()}


def test_edge_case_root_hashes_match_reference(odd_docs, odd_rows, no_docs):
    roots_df = fingerprints.fingerprint(odd_docs).select("doc_id", "fingerprint")
    assert not uses_python_udf(roots_df)
    assert_rows_equal(
        roots_df, [(doc_id, expected_root_hash(text)) for doc_id, text, *_ in odd_rows]
    )
    assert fingerprints.fingerprint(no_docs).collect() == []


def test_tree_diff_locates_edited_paragraphs(spark):
    old = PARAGRAPHS
    diffs = compare_variants(
        spark,
        {
            "same": old,
            "changed": [*old[:40], old[40] + "!", *old[41:]],
            "inserted": ["New start", *old],
            "deleted": old[:7] + old[8:],
            "half": old[:40],
            "last line feed": [*old, ""],
            "other": ["Nothing", "alike"],
            "swapped": [*old[:20], old[21], old[20], *old[22:]],
            "repeated": [*old[:31], *old[30:]],
            "moved": [*old[3:], *old[:3]],
        },
    )
    assert {name: (row.added, row.removed) for name, row in diffs.items()} == {
        "same": ([], []),
        "changed": ([40], [40]),
        "inserted": ([0], []),
        "deleted": ([], [7]),
        "half": ([], list(range(40, 80))),
        "last line feed": ([80], []),
        "other": ([0, 1], list(range(80))),
        "swapped": ([20], [21]),
        "repeated": ([31], []),
        "moved": ([77, 78, 79], [0, 1, 2]),
    }
    assert all(diffs[name].sections <= 2 for name in ("changed", "inserted", "deleted"))
    similarity = {name: row.likeness for name, row in diffs.items()}
    assert 1 == similarity["same"] > similarity["last line feed"] > 0.95
    assert (
        1
        > similarity["changed"]
        > 0.95
        > similarity["half"]
        > 0.5
        > similarity["other"]
        == 0
    )


def generate_edited_versions(lines: list[str], count: int) -> list[list[str]]:
    rng, versions = random.Random(1), []
    for n in range(count):
        version = list(lines)
        for _ in range(rng.randint(0, 4)):
            target_idx, source_idx = (rng.randrange(len(version)) for _ in range(2))
            new_line = rng.choice([f"new {n}", version[source_idx], None])
            line = new_line if n % 2 else version.pop(source_idx)
            version[target_idx : target_idx + (line is None)] = [line] * (
                line is not None
            )
        versions.append(version)
    return versions


@pytest.mark.parametrize("kind", ["distinct", "repetitive"])
def test_tree_diff_is_consistent_with_difflib(spark, kind):
    old = (
        PARAGRAPHS
        if kind == "distinct"
        else random.Random(2).choices(["", "a", "b", "c"], k=30)
    )
    versions = generate_edited_versions(old, 200)
    rows = [(n, "\n".join(old), "\n".join(new)) for n, new in enumerate(versions)]
    trees_df = table(spark, "n int, old string, new string", rows).withColumns(
        {name: fingerprints.merkle_tree(name) for name in ("old", "new")}
    )
    tree_matches = difflib_matches = 0
    for n, diff in (
        fingerprints.with_tree_diff(trees_df, "old", "new")
        .select("n", "edits")
        .collect()
    ):
        unchanged_lines = [
            [
                line
                for i, line in enumerate(lines)
                if i not in {edit.paragraph for edit in edits}
            ]
            for lines, edits in ((old, diff.removed), (versions[n], diff.added))
        ]
        assert unchanged_lines[0] == unchanged_lines[1]
        assert (
            (old == versions[n])
            == (not diff.removed + diff.added)
            == (diff.likeness == 1)
        )
        assert 0 <= diff.likeness <= 1
        blocks = SequenceMatcher(
            None, old, versions[n], autojunk=False
        ).get_matching_blocks()
        tree_matches = tree_matches + len(unchanged_lines[0])
        difflib_matches = difflib_matches + sum(block.size for block in blocks)
    assert tree_matches >= (0.999 if kind == "distinct" else 0.95) * difflib_matches


def test_tree_diff_handles_very_long_and_empty_texts(spark):
    lines = [f"line {n}" for n in range(100_000)]
    rows = [
        ("\n".join(lines), "\n".join(lines[1:] + lines[:1])),
        (None, ""),
        (None, "a"),
    ]
    trees_df = table(spark, "old string, new string", rows).withColumns(
        {name: fingerprints.merkle_tree(name) for name in ("old", "new")}
    )
    diffs_df = fingerprints.with_tree_diff(trees_df, "old", "new", "diff")
    actual_df = diffs_df.select("diff.removed.paragraph", "diff.added.paragraph")
    assert_rows_equal(actual_df, [([0], [99_999]), ([], []), ([0], [0])])


def test_edited_paragraph_stays_similar_without_punctuation_or_spaces(spark):
    rng = random.Random(0)
    latin_text = " ".join(
        "".join(rng.choices("abcdef", k=rng.randint(2, 9))) for _ in range(300)
    )
    cjk_text = "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(3000))
    rows = [
        ("new start", latin_text, f"well then {latin_text}"),
        ("new end", cjk_text, cjk_text[:2000] + cjk_text[:1999:-1]),
        (
            "short",
            "seven small words make this one line",
            "seven small words make that",
        ),
        ("unrelated", latin_text, cjk_text),
    ]
    pairs_df = table(spark, "name string, old string, new string", rows)
    trees_df = pairs_df.withColumns(
        {name: fingerprints.merkle_tree(name) for name in ("old", "new")}
    )
    similarity = fingerprints.with_tree_diff(trees_df, "old", "new").select(
        "name", "edits.likeness"
    )
    similarity = dict(similarity.collect())
    assert 1 > similarity["new start"] > 0.9 > similarity["new end"] > 0.6
    assert similarity["short"] > similarity["unrelated"] == 0
