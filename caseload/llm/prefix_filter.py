"""Exact blocking by prefix filtering, for sets that all overlap heavily (Xiao et al., 2008).

Each set is sorted by ascending shingle frequency. The overlap of two sets cannot exceed the length
of either suffix starting at their first common shingle, and a Jaccard similarity of t requires an
overlap of t / (1 + t) times their combined size. Each shingle in a set therefore has a `reach`: the
size of the largest set that could still match if this were their first common shingle. Only a short
prefix of each set has enough reach to match any other set.

Pages generated from the same template differ in their rarest shingles. Their prefixes therefore
share no bucket, or only buckets where the size bound fails, so they are pruned without any pairwise
comparison.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.operators import skew
from caseload.sources import scratch


def build_prefix_buckets(
    shingle_sets: DataFrame, percent: int, hot_key_threshold: int
) -> tuple[DataFrame, int]:
    """Build buckets so that every cross-cluster pair at least `percent` similar shares one.

    `shingle_sets` has a `doc_id`, its cluster as `component`, and its distinct `shingles`, and is
    scanned several times. The materialized result lists each `bucket`'s members as `doc_id` and
    `weight`, with the id of the smallest set as `first`, and is returned with its row count.
    Shingles with more than `hot_key_threshold` rows are treated as hot keys and split.
    """
    exploded = shingle_sets.selectExpr(
        "doc_id",
        "component",
        "xxhash64(shingles) AS set",
        "size(shingles) AS size",
        "shingles",
    ).selectExpr("doc_id", "component", "set", "size", "explode(shingles) AS shingle")
    hot_keys = skew.detect_hot_keys(exploded, ["shingle"], most=hot_key_threshold)
    prefixes, row_count = scratch.materialize_with_count(
        _select_prefix_shingles(exploded, percent, hot_keys), "prefixes"
    )

    bounds = prefixes.groupBy("shingle").agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        _has_multiple_components(),
    )
    members = skew.join(
        prefixes, bounds.filter("mixed"), ["shingle"], "inner", ["doc_id"], hot_keys
    )
    members = members.filter("reach >= smallest AND size <= farthest").drop("mixed")
    members, row_count = scratch.materialize_with_count(members, "reached", row_count)

    # Adjacent shingles usually have the same members, so deduplicate buckets by membership hash.
    buckets = members.groupBy("shingle").agg(
        F.sum(F.xxhash64("doc_id", "set").cast("decimal(20)")).alias("roll"),
        F.min(F.struct("size", "doc_id"))["doc_id"].alias("first"),
        _has_multiple_components(),
    )
    distinct_buckets = buckets.filter("mixed").groupBy("roll", "first")
    distinct_buckets = distinct_buckets.agg(F.min("shingle").alias("shingle"))
    result = skew.join(
        members, distinct_buckets, ["shingle"], "inner", ["doc_id"], hot_keys
    ).selectExpr("shingle AS bucket", "doc_id", "1 + size div 1000 AS weight", "first")
    return (
        scratch.materialize_with_count(result, "rare", row_count)
        if row_count
        else (result, 0)
    )


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("mixed")


def _select_prefix_shingles(
    exploded: DataFrame, percent: int, hot_keys: skew.HotKeys
) -> DataFrame:
    """Return each set's prefix: the shingles whose `reach` is large enough to allow a match.

    A shingle found in only one cluster cannot contribute to a cross-cluster overlap, so it is
    treated as the rarest.
    """
    frequencies = (
        exploded.groupBy("shingle")
        .agg(F.count("*").alias("holders"), _has_multiple_components())
        .filter("mixed")
    )
    with_frequency = skew.join(
        exploded, frequencies.drop("mixed"), ["shingle"], "inner", ["doc_id"], hot_keys
    )
    by_frequency_desc = Window.partitionBy("doc_id", "set").orderBy(
        F.desc("holders"), "shingle"
    )
    suffix_length = F.row_number().over(by_frequency_desc).cast("long")
    reach = F.floor(suffix_length * (100 + percent) / percent) - F.col("size")
    return with_frequency.withColumn("reach", reach).filter(
        f"100 * reach >= {percent}L * size"
    )
