"""Diff-style alignment of two key arrays, using only built-in Spark expressions.

The common prefix and suffix are matched first. In between, the n-th occurrence of a key on one
side is matched with its n-th occurrence on the other. When moved elements cause matches to cross,
the longest blocks take priority. Every step is a sort or a scan except the last, which compares
each moved block with the blocks already selected.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.columns import let


def split_array(
    values: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into consecutive runs, ending each where `is_boundary(value, next)` holds."""

    def run_end(value: Column, index: Column) -> Column:
        is_last = index == F.size(values) - 1
        return F.when(is_last | is_boundary(value, F.get(values, index + 1)), index + 1)

    def slice_runs(offsets: Column) -> Column:
        ends = F.slice(offsets, 2, F.size(offsets) - 1)
        return F.transform(
            ends, lambda end, i: F.slice(values, offsets[i] + 1, end - offsets[i])
        )

    return let(
        F.array_prepend(F.array_compact(F.transform(values, run_end)), 0), slice_runs
    )


def with_alignment(
    df: DataFrame, old: Column, new: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with the zero-based (`old`, `new`) index pairs that align two string arrays.

    Indices increase on both sides. Every index is matched if and only if the arrays are equal.
    """
    min_size = F.least(F.size(old), F.size(new))

    def common_prefix_length(left: Column, right: Column) -> Column:
        matches = F.array_append(
            F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False
        )
        return F.array_position(matches, False) - 1

    def build_entries(prefix_len: Column) -> Column:
        suffix_len = F.least(
            common_prefix_length(F.reverse(old), F.reverse(new)), min_size - prefix_len
        )
        return let(
            suffix_len,
            lambda suffix_len: _sorted_entries(old, new, prefix_len, suffix_len),
        )

    # Spark resolves one level of nested lambdas per pass, so each step is a separate projection.
    df = df.withColumn(output_col, common_prefix_length(old, new))
    for step in (build_entries, _match_occurrences, _remove_crossing_pairs):
        df = df.withColumn(output_col, let(F.col(output_col), step))
    return df


def _sorted_entries(
    old: Column, new: Column, prefix_len: Column, suffix_len: Column
) -> Column:
    """Combine the keys of both sides into one sorted array of entries.

    An entry in the common prefix or suffix gets a `pin` value shared only with its counterpart.
    """

    def side_entries(keys: Column, side: int) -> Column:
        def to_entry(key: Column, index: Column) -> Column:
            from_end = F.size(keys) - index
            pin = (
                F.when(index < prefix_len, index + 1)
                .when(from_end <= suffix_len, -from_end)
                .otherwise(0)
            )
            fields = {"pin": pin, "key": key, "side": F.lit(side), "place": index}
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return F.transform(keys, to_entry)

    sides = (
        let(keys, partial(side_entries, side=side))
        for side, keys in enumerate((old, new))
    )
    return F.sort_array(F.concat(*sides))


def _match_occurrences(entries: Column) -> Column:
    """Pair the n-th occurrences of each key on both sides, sorted by new index."""

    def to_pair(old: Column, new: Column) -> Column:
        return F.when(
            (old + new).isNotNull(), F.struct(new.alias("new"), old.alias("old"))
        )

    def match_group(group: Column) -> Column:
        old = F.filter(group, lambda entry: entry["side"] == 0)
        new = F.filter(group, lambda entry: entry["side"] == 1)
        return F.zip_with(old["place"], new["place"], to_pair)

    groups = split_array(
        entries, lambda a, b: (a["pin"] != b["pin"]) | (a["key"] != b["key"])
    )
    return F.sort_array(F.array_compact(F.flatten(F.transform(groups, match_group))))


def _remove_crossing_pairs(pairs: Column) -> Column:
    """Greedily keep the longest non-crossing blocks. `pairs` must be sorted by new index."""

    def with_rank(pair: Column, rank: Column) -> Column:
        return F.struct(
            pair["old"].alias("old"), pair["new"].alias("new"), rank.alias("rank")
        )

    def to_block(run: Column) -> Column:
        return F.struct(
            (-F.size(run)).alias("order"), run[0].alias("first"), run.alias("pairs")
        )

    def add_if_compatible(acc: Column, candidate: Column) -> Column:
        def preserves_order(other: Column) -> Column:
            a, b = other["first"], candidate["first"]
            return (a["old"] < b["old"]) == (a["new"] < b["new"])

        return F.when(
            F.forall(acc, preserves_order), F.concat(acc, F.array(candidate))
        ).otherwise(acc)

    def select_pairs(blocks: Column) -> Column:
        return F.sort_array(
            F.flatten(
                F.aggregate(blocks, F.slice(blocks, 1, 0), add_if_compatible)["pairs"]
            )
        )

    sorted_by_old = F.sort_array(F.transform(pairs, with_rank))
    runs = let(
        sorted_by_old,
        lambda ranked: split_array(ranked, lambda a, b: b["rank"] != a["rank"] + 1),
    )
    return let(F.sort_array(F.transform(runs, to_block)), select_pairs)
