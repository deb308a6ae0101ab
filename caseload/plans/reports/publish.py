"""Public releases of counts and records, protected by small-cell suppression and k-anonymity."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions import cohorts
from caseload.functions.dates import month_start
from caseload.operators import skew
from caseload.operators.rows import union_all
from caseload.plans.reports.severity import severity_counts
from caseload.sources import scratch
from caseload.sources.table import overwrite_table

log = logging.getLogger(__name__)

# Columns that could re-identify a released record, and the subset retained at each level.
QUASI_IDENTIFIERS = ("sg_uf", "co_mun_res", "onset_month", "grupo_risco", "cs_sexo")
GENERALIZATION_LEVELS = (
    QUASI_IDENTIFIERS,
    ("sg_uf", "onset_month", "grupo_risco", "cs_sexo"),
    ("grupo_risco", "cs_sexo"),
)
SENSITIVE_COLUMNS = ("classi_fin", "uti", "evolucao")


def suppressed_counts(cases: DataFrame, limit: int = 5) -> DataFrame:
    """Count cases and deaths by municipality, month and diagnosis, suppressing those below `limit`.

    Deaths are also suppressed whenever the case count is. Otherwise a death count of zero is
    published, since it identifies no one.
    """
    month = month_start("dt_sin_pri").alias("onset_month")
    counts = severity_counts(cases, ["co_mun_res", month, "classi_fin"])
    suppress_cases = F.col("cases") < limit
    suppress_deaths = suppress_cases | F.col("deaths").between(1, limit - 1)
    return counts.select(
        "co_mun_res",
        "onset_month",
        "classi_fin",
        F.when(~suppress_cases, F.col("cases")).alias("cases"),
        F.when(~suppress_deaths, F.col("deaths")).alias("deaths"),
        suppress_deaths.alias("suppressed"),
    )


def publish_counts(cases: DataFrame, target: str, limit: int = 5) -> DataFrame:
    """Fully overwrite the release at `target`. Suppressed counts are never written."""
    return overwrite_table(suppressed_counts(cases, limit), target)


def deidentified_cases(cases: DataFrame, limit: int = 5) -> DataFrame:
    """Return case records without direct identifiers, k-anonymised with k = `limit`.

    A record is released at the first generalisation `level` where its group has at least `limit`
    rows not yet released: by municipality, then by state and month, then by age band and sex only.
    Quasi-identifiers dropped at that level are null, and records that qualify for no level are
    withheld. Levels are assigned on aggregated counts, so the records are joined only once.
    """
    enriched = cases.withColumns(
        {"onset_month": month_start("dt_sin_pri"), "grupo_risco": cohorts.age_band()}
    )
    # Struct equality is null-safe for fields, so null is matched like any other value.
    records = enriched.select(
        F.struct(*QUASI_IDENTIFIERS).alias("cell"), *SENSITIVE_COLUMNS, "src_seq"
    )
    pending = scratch.materialize(records.groupBy("cell").count(), "cells")
    assignments = []
    for level, retained_cols in enumerate(GENERALIZATION_LEVELS):
        cells = pending.select(
            "cell",
            "count",
            F.struct(*(f"cell.{n}" for n in retained_cols)).alias("group"),
        )
        group_sizes = cells.groupBy("group").agg(F.sum("count").alias("group_size"))
        cells_with_size = cells.join(group_sizes, "group")
        released = cells_with_size.filter(F.col("group_size") >= limit)
        assignments.append(
            released.select("cell", F.lit(level).alias("level"), "group_size")
        )
        pending = cells_with_size.filter(F.col("group_size") < limit)

    def mask_by_level(col_name: str) -> Column:
        levels = [
            level
            for level, retained_cols in enumerate(GENERALIZATION_LEVELS)
            if col_name in retained_cols
        ]
        return F.when(F.col("level").isin(levels), F.col(f"cell.{col_name}")).alias(
            col_name
        )

    assignments = scratch.materialize(union_all(assignments), "levels")
    joined = skew.join(records, assignments, ["cell"], "inner", ["src_seq"])
    return joined.select(
        "level",
        *map(mask_by_level, QUASI_IDENTIFIERS),
        "group_size",
        *SENSITIVE_COLUMNS,
    )


def publish_cases(cases: DataFrame, target: str, limit: int = 5) -> DataFrame:
    """Overwrite the de-identified release at `target` and log the record count per level."""
    records = deidentified_cases(cases, limit)
    # Sort before writing, since source order could re-identify a record from adjacent rows.
    release = overwrite_table(records.sortWithinPartitions(*records.columns), target)
    counts_by_level = dict(sorted(release.groupBy("level").count().collect()))
    withheld_count = cases.count() - sum(counts_by_level.values())
    log.info(
        "Released records by level: %s; withheld: %d", counts_by_level, withheld_count
    )
    return release
