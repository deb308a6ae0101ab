"""Picking rows of a wide table without sorting or shuffling all of them.

Whole records take many times the space in a sort or a shuffle that they take as Parquet. So what
concerns them is worked out from their key columns alone, and broadcast as bits of bounded number.

`at_places` is exact and needs one scan. `repeated` and `shared` mark keys in a Bloom filter, and
give the marked rows and the others. A few rows are marked by chance, and more once there are
several million keys to mark, so the marked ones still need their join or window. No row that needs
it is among the others. The rows are read several times, and must be the same each time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from caseload.functions.sqltext import quote
from caseload.sources import scratch

# Rows of the filter, each of 64 bits. With a million keys in it, one other key in 200 is marked.
_WORDS = 1 << 18
# Rows of an exact list, each for 64 consecutive places. So many take about 64 MB as a broadcast.
_MOST_PLACE_WORDS = 1 << 20


@dataclass(frozen=True)
class RowSelection:
    """A choice among the rows of a table, which any number of scans can apply.

    Attributes:
        column: The column that numbers the rows.
        dropped: The list of the numbers that are not chosen. None if the places are not distinct
            integers, or if those to drop are too many to broadcast.
    """

    column: str
    dropped: DataFrame | None = None


def build_row_selection(
    rows: DataFrame, place: str, kept: DataFrame, store: bool = False
) -> RowSelection:
    """Choose the rows whose number in the column `place` is among those that `kept` has there.

    Runs a job over both. Each job that applies the choice repeats that work, unless `store` puts
    the list in the working space. A cluster that has none does without.
    """
    if not isinstance(rows.schema[place].dataType, IntegralType):
        return RowSelection(place)
    word, bit = _bitmap_word_and_bit_sql(place)
    marks = rows.selectExpr(word, bit, "0L").union(kept.selectExpr(word, "0L", bit))
    words = (
        marks.toDF("_word", "given", "kept")
        .groupBy("_word")
        .agg(
            F.expr("bit_or(given) & ~bit_or(kept) AS _bits"),
            F.expr(
                "_word IS NULL OR count_if(given != 0) > bit_count(bit_or(given)) AS unclear"
            ),
        )
    )
    if store and scratch.has_workspace(rows.sparkSession):
        words = scratch.materialize(words.filter("_bits != 0 OR unclear"), "places")
    size, unclear = words.selectExpr(
        "count_if(_bits != 0)", "count_if(unclear)"
    ).first()
    if unclear or size > _MOST_PLACE_WORDS:
        return RowSelection(place)
    return RowSelection(place, words.filter("_bits != 0").drop("unclear"))


def apply_row_selection(rows: DataFrame, places: RowSelection) -> DataFrame | None:
    """The chosen rows, or None if their places cannot pick them."""
    if places.dropped is None:
        return None
    word, bit = _bitmap_word_and_bit_sql(places.column)
    listed = F.expr(f"_word = {word} AND (_bits & {bit}) != 0")
    return rows.join(F.broadcast(places.dropped), listed, "anti")


def repeated(
    rows: DataFrame, keys: Sequence[str], among: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may occur more than once, in `rows` or else `among`, and the others."""
    counts = _hash_keys(rows if among is None else among, keys).groupBy("_hash").count()
    return _split_by_key_hashes(rows, keys, counts.filter("count > 1"))


def split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], other: DataFrame, subset: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may occur in `other`, under the same names and types, and the others.

    Keys that only `other` has would fill the filter for nothing, and are left out. That takes a
    pass over the rows, unless the keys of `other` are known to be a `subset` of theirs.
    """
    if subset:
        return _split_by_key_hashes(rows, keys, _hash_keys(other, keys))
    own, theirs = (_hash_keys(side, keys).distinct() for side in (rows, other))
    return _split_by_key_hashes(
        rows, keys, own.join(theirs.hint("merge"), "_hash", "semi")
    )


def _bitmap_word_and_bit_sql(place: str) -> tuple[str, str]:
    """SQL for the row of an exact list that a place falls in, and for its bit in that row."""
    number = f"bigint({quote(place)})"
    return f"shiftright({number}, 6)", f"shiftleft(1L, int({number} & 63))"


def _hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quote, keys))})"


def _hash_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.selectExpr(f"{_hash(keys)} AS _hash")


def _bloom_word_and_mask_sql(hashed: str) -> tuple[str, str]:
    """SQL for the word of the filter that a hash falls in, and for its three bits in that word."""
    bits = (
        f"shiftleft(1L, int(shiftright({hashed}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return f"({hashed} & {_WORDS - 1})", f"({' | '.join(bits)})"


def _split_by_key_hashes(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    word, bits = _bloom_word_and_mask_sql("_hash")
    words = hashes.groupBy(F.expr(f"{word} AS _word")).agg(
        F.expr(f"bit_or({bits}) AS _bits")
    )
    word, bits = _bloom_word_and_mask_sql(_hash(keys))
    marked = F.expr(f"_word = {word} AND (~_bits & {bits}) = 0")
    return tuple(rows.join(F.broadcast(words), marked, how) for how in ("semi", "anti"))
