"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.operators import skew
from caseload.sources import scratch

_SLOT_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) rows uniformly from each stratum of n rows.

    Adds `draw` (the row number within the stratum's sample, ordered by the unique `id_col`),
    `stratum_rows` and the sampling `weight`. Rows with the lowest seeded hash of their id are
    selected, so the sample does not depend on the input partitioning.

    To avoid sorting a whole stratum, the hash range is split into buckets. Cumulative counts locate
    the bucket in which the quota is reached, and only that bucket is ranked to find the stratum's
    cutoff. The input is then joined to the cutoffs, one row per stratum. Spark broadcasts that table
    if it is small, so only the sampled rows are shuffled.
    """
    id_hash = F.xxhash64(F.lit(seed), F.col(id_col))
    hashed = df.select(
        *strata, F.struct(id_hash.alias("hash"), id_col).alias("_ticket")
    )
    hashed = hashed.withColumn("_slot", F.shiftright("_ticket.hash", 64 - _SLOT_BITS))
    bucket_keys = [*strata, "_slot"]

    stratum_window = Window.partitionBy(*strata)
    cutoff_buckets = (
        hashed.groupBy(*bucket_keys)
        .count()
        .withColumn(
            "_before",
            F.sum("count").over(stratum_window.orderBy("_slot")) - F.col("count"),
        )
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn("_quota", F.expr(f"(stratum_rows + {one_in - 1}) DIV {one_in}"))
        .filter("_before < _quota AND _quota <= _before + count")
    )
    rank_in_bucket = F.row_number().over(stratum_window.orderBy("_ticket"))
    cutoffs = (
        skew.join_lookup(
            hashed, scratch.materialize(cutoff_buckets, "slots"), bucket_keys
        )
        .withColumn("_place", F.col("_before") + rank_in_bucket)
        .filter("_place = _quota")
        .selectExpr(
            *strata,
            "_ticket AS _last",
            "stratum_rows",
            "stratum_rows / _quota AS weight",
        )
    )
    joined = skew.join_lookup(df, scratch.materialize(cutoffs, "cut-offs"), strata)
    sampled = joined.filter(
        F.struct(id_hash.alias("hash"), id_col) <= F.col("_last")
    ).drop("_last")
    sampled = scratch.materialize(sampled, "drawn")
    return skew.with_window_columns(
        sampled, strata, [id_col], running={"draw": F.lit(1)}
    )
