"""Audit the notification number key for duplicates and for data lost during deduplication."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload import dictionary
from caseload.functions import text
from caseload.functions.stats import sum_if
from caseload.layout import NOTIFICATIONS
from caseload.operators.aggregate import group_count
from caseload.operators.rows import union_all

KEY = NOTIFICATIONS.key


def key_counts(sources: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """Count each source's rows, null keys, distinct keys, duplicates and maximum rows per key."""
    has_key = F.col(key).isNotNull()

    def summarize_source(source: str, df: DataFrame) -> DataFrame:
        return group_count(df, [key], "copies").select(
            F.lit(source).alias("source"),
            sum_if(F.lit(True), "copies").alias("total_rows"),
            sum_if(~has_key, "copies").alias("null_keys"),
            F.count(key).alias("distinct_keys"),
            sum_if(has_key, F.col("copies") - 1).alias("surplus"),
            F.coalesce(F.max(F.when(has_key, F.col("copies"))), F.lit(0)).alias(
                "max_copies"
            ),
        )

    return union_all(summarize_source(source, df) for source, df in sources.items())


def _first_seq(column: str, code: str) -> Column:
    return F.min(F.when(F.col(column) == code, F.col("src_seq")))


def duplicate_conflicts(export: DataFrame) -> DataFrame:
    """Return the row count, distinct version count and data loss flags for each duplicate key.

    Deduplication keeps the first record, so an admission or death that appears only in later
    records is lost.
    """
    version = F.struct("hospital", "uti", "classi_fin", "evolucao")
    key_stats_df = export.groupBy(KEY).agg(
        F.count("*").alias("copies"),
        F.min("src_seq").alias("kept_seq"),
        F.count_distinct(version).alias("versions"),
        _first_seq("hospital", dictionary.YES).alias("admitted_seq"),
        _first_seq("evolucao", dictionary.DEATH_CODE).alias("death_seq"),
    )
    return key_stats_df.filter("copies > 1").selectExpr(
        KEY,
        "copies",
        "kept_seq",
        "versions",
        "(admitted_seq > kept_seq) IS TRUE AS lost_admission",
        "(death_seq > kept_seq) IS TRUE AS lost_death",
    )


def key_collisions(export: DataFrame) -> DataFrame:
    """Find keys whose distinct raw values survive deduplication but collide once normalised.

    Where `loaded_rows` is above 1, the loaded table will fail its uniqueness check.
    """
    raw_keys_df = (
        export.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count("*").alias("copies"),
            F.min("src_seq").alias("kept_seq"),
            _first_seq("hospital", dictionary.YES).alias("admitted_seq"),
        )
    )
    normalized_keys_df = raw_keys_df.groupBy(
        F.expr(text.normalize(KEY)).alias(KEY)
    ).agg(
        F.count("*").alias("spellings"),
        F.sum("copies").alias("raw_rows"),
        F.min("kept_seq").alias("first_seq"),
        F.count_if(F.col("admitted_seq") == F.col("kept_seq")).alias("loaded_rows"),
    )
    return normalized_keys_df.filter("spellings > 1")
