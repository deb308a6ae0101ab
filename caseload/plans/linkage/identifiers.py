"""Deterministic record linkage on shared identifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.dictionary import IDENTIFIERS
from caseload.functions import text
from caseload.operators import skew
from caseload.operators.columns import stack_columns
from caseload.operators.graph import connected_components
from caseload.sources import scratch


def normalized_identifier_exprs() -> list[str]:
    """Return SQL expressions that normalize each identifier and map placeholders to null."""
    return [f"{text.normalize_identifier(name)} AS {name}" for name in IDENTIFIERS]


def link_to_first_record(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each later `src_seq` to `first_seq`, the first record with the same keys.

    A group of n records yields n - 1 links, with the same connectivity as linking every pair.
    """
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.min("src_seq").alias("first_seq"), F.max("src_seq").alias("last_seq"))
        .filter("first_seq < last_seq")
    )
    # Force a sort-merge join, or Spark could broadcast either side based on compressed file size.
    linked = skew.join(
        df, duplicate_keys.hint("merge"), keys, "inner", spread_by=["src_seq"]
    )
    return linked.filter("src_seq > first_seq").select("src_seq", "first_seq")


def link_duplicate_cases(export: DataFrame) -> DataFrame:
    """Cluster records that are transitively connected by shared identifiers.

    `cluster_id` is the cluster's lowest `src_seq`, and `numbers` counts its distinct notification
    numbers. Only linked records enter the graph; the rest become singleton clusters.
    """
    records = scratch.materialize(
        export.selectExpr("src_seq", *normalized_identifier_exprs()), "identifiers"
    )
    unpivoted = stack_columns(records, IDENTIFIERS, keep=["src_seq"]).filter(
        "value IS NOT NULL"
    )
    links = link_to_first_record(unpivoted, ["column_name", "value"])
    components = connected_components(links.toDF("a", "b")).withColumnRenamed(
        "vertex", "src_seq"
    )

    members = scratch.materialize(
        records.select("src_seq", "nu_notific").join(
            components.hint("merge"), "src_seq"
        ),
        "members",
    )
    clusters = (
        members.groupBy("component")
        .agg(
            F.min("src_seq").alias("cluster_id"),
            F.count("*").alias("cluster_size"),
            F.count_distinct("nu_notific").alias("numbers"),
        )
        .hint("merge")
    )
    linked = skew.join(
        members.drop("nu_notific"), clusters, ["component"], "inner", ["src_seq"]
    )
    return records.join(linked.hint("merge"), "src_seq", "left").selectExpr(
        "src_seq",
        "coalesce(cluster_id, src_seq) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
        "coalesce(numbers, bigint(nu_notific IS NOT NULL)) AS numbers",
    )
