"""Merkle trees over the paragraphs and sections of a text, in built-in expressions alone.

A paragraph is a line, and its hash a leaf. A section ends after a blank paragraph or after one
whose own hash says so, which means that an inserted paragraph moves no other section's borders.
A section's hash covers its leaves, and the root covers the sections. Equal roots mean equal texts,
and `with_edits` follows the branches that differ, child by child and in order, to the edited
paragraphs.

    root: string
    sections: array of
        hash: string
        paragraphs: array of
            hash: string, length: int, phrases: array of int

A leaf also keeps a short hash of each of its phrases, which tells a paragraph that was edited from
one that was replaced, with or without punctuation or spaces. No shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.alignment import split_array, with_alignment
from caseload.llm.columns import let, text_or_empty, unique_column_name

# A paragraph ends a section if its hash starts with one of these digits: one in eight does.
_SECTION_BOUNDARY_DIGITS = ("0", "1")
# Ten characters and the rest of the word. After an edit, the cuts soon meet at a space again.
_PHRASE_PATTERN = r"(?s).{1,10}[^ ]{0,14} ?"


def _hash(kind: str, content: Column) -> Column:
    """The kind is hashed too, so that no leaf can pass for an inner node."""
    return F.sha2(F.concat(F.lit(f"{kind}:"), content), 256)


def _build_leaf(paragraph: Column) -> Column:
    phrases = F.regexp_extract_all(paragraph, F.lit(_PHRASE_PATTERN), 0)
    return F.struct(
        _hash("paragraph", paragraph).alias("hash"),
        F.length(paragraph).alias("length"),
        F.transform(phrases, lambda phrase: F.hash(phrase)).alias("phrases"),
    )


def _build_sections(leaves: Column) -> Column:
    def ends_after(leaf: Column, _: Column) -> Column:
        return (leaf.length == 0) | F.substring(leaf.hash, 1, 1).isin(
            *_SECTION_BOUNDARY_DIGITS
        )

    def section(own: Column) -> Column:
        return F.struct(
            _hash("section", F.array_join(own.hash, "")).alias("hash"),
            own.alias("paragraphs"),
        )

    return F.transform(split_array(leaves, ends_after), section)


def merkle_tree(text: str) -> Column:
    """The tree of each whole text. Null counts as empty, which is one blank paragraph."""

    def rooted(sections: Column) -> Column:
        root = _hash("root", F.array_join(sections.hash, ""))
        return F.struct(root.alias("root"), sections.alias("sections"))

    return let(
        let(
            F.transform(F.split(text_or_empty(text), "\n"), _build_leaf),
            _build_sections,
        ),
        rooted,
    )


def fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """For each row: `doc_id`, the `fingerprint`, which is the root, and the `tree` under it.

    Null and empty texts have the same fingerprint, and very long ones are hashed whole. Repeated
    rows each get theirs, an empty table gives no rows, and other columns are ignored.
    """
    trees = docs.select("doc_id", merkle_tree(text).alias("tree"))
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _unmatched_indices(values: Column, paired: Column) -> Column:
    """The places in an array that are not among some of them."""
    return F.array_except(F.transform(values, lambda _, place: place), paired)


def _expand_unmatched_sections(sections: Column, paired: Column) -> Column:
    """The leaves of the sections that are not `paired`, with their numbers.

    A leaf's `key` also says between which paired sections it lies, so that it cannot be paired
    across one of them.
    """

    def leaves(bound: Column) -> Column:
        def of_section(number: Column, rank: Column) -> Column:
            def leaf(own: Column, place: Column) -> Column:
                key = F.concat_ws(":", number - rank, own.hash)
                where = _named_struct(
                    section=number, paragraph=bound["starts"][number] + place
                )
                return _named_struct(key=key, where=where, phrases=own.phrases)

            return F.transform(sections[number].paragraphs, leaf)

        return F.flatten(F.transform(bound["unpaired"], of_section))

    ranks = F.transform(
        sections, lambda own: F.sequence(F.lit(1), F.size(own.paragraphs))
    )
    starts = F.array_compact(
        F.transform(F.flatten(ranks), lambda rank, at: F.when(rank == 1, at))
    )
    return let(
        _named_struct(unpaired=_unmatched_indices(sections, paired), starts=starts),
        leaves,
    )


def with_tree_diff(
    rows: DataFrame, old: str, new: str, name: str = "edits"
) -> DataFrame:
    """Add how two columns of trees differ: paragraphs `removed` and `added`, and their `likeness`.

    The sections are lined up in order, then the leaves of those that found no partner. What is left
    is edited, and is given as its `section` and `paragraph` number, from 0. Without these
    paragraphs both texts are the same, so different roots give at least one edit. A paragraph that
    has moved or is repeated is an edit too.

    Likeness is the share of both trees' leaves and phrases that was not edited. It is 1 for equal
    texts alone. A phrase that edited paragraphs have on both sides counts as not edited. Where a
    tree is null, so are the three fields. Every row is compared on its own, and keeps its columns.
    """
    trees = {"old": F.col(old).sections, "new": F.col(new).sections}
    pairs, *held = (
        unique_column_name(rows, own) for own in ("pairs", "old_leaves", "new_leaves")
    )
    sides = dict(zip(trees, held))
    rows = with_alignment(rows, trees["old"].hash, trees["new"].hash, pairs)
    rows = rows.withColumns(
        {sides[s]: _expand_unmatched_sections(trees[s], F.col(pairs)[s]) for s in sides}
    )
    rows = with_alignment(rows, *(F.col(own)["key"] for own in held), pairs)
    rows = rows.withColumns(
        {sides[s]: _unmatched_leaves(F.col(sides[s]), F.col(pairs)[s]) for s in sides}
    )
    removed, added = map(F.col, held)
    whole = sum(
        _total_leaf_size(F.flatten(sections.paragraphs)) for sections in trees.values()
    )
    likeness = 1 - _edit_cost(removed, added) / whole
    edits = _named_struct(
        removed=removed["where"], added=added["where"], likeness=likeness
    )
    return rows.withColumn(name, edits).drop(pairs, *held)


def _unmatched_leaves(leaves: Column, paired: Column) -> Column:
    return F.transform(_unmatched_indices(leaves, paired), lambda place: leaves[place])


def _total_leaf_size(leaves: Column) -> Column:
    return F.size(leaves) + F.size(F.flatten(leaves.phrases))


def _edit_cost(removed: Column, added: Column) -> Column:
    """The size of the edited leaves of both sides, less the phrases that they share."""
    phrases = [F.flatten(leaves.phrases) for leaves in (removed, added)]
    # Repeats of phrases are taken to be shared as often as the distinct phrases are.
    repeats = F.least(
        *(F.try_divide(F.size(p), F.size(F.array_distinct(p))) for p in phrases)
    )
    shared = F.size(F.array_intersect(*phrases)) * F.coalesce(repeats, F.lit(0))
    return _total_leaf_size(removed) + _total_leaf_size(added) - 2 * shared
