"""Aggregation of case notifications into one episode per patient."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.dictionary import DEATH
from caseload.functions import cohorts, text
from caseload.plans.linkage.identifiers import link_duplicate_cases
from caseload.plans.loading.cleaning import convert_types

_MERGED_COLUMNS = (
    "dt_sin_pri",
    "dt_interna",
    "dt_evoluca",
    "classi_fin",
    "evolucao",
    "uti",
)


def _last_non_null(name: str) -> Column:
    return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("src_seq")))


def patient_episodes(export: DataFrame) -> DataFrame:
    """Merge each linked patient's admission records into one episode, so transfers count once.

    An episode spans the earliest onset and admission dates to the latest outcome date. It reports
    intensive care or death if any record does; otherwise the diagnosis and outcome are the last
    non-null values. Column names are preserved so that case reports can also run on patients.
    """
    unit = F.expr(text.normalize_identifier("co_uni_not")).alias("unit")
    admissions = convert_types(
        export.select("src_seq", "hospital", unit, *_MERGED_COLUMNS)
    )
    patients = link_duplicate_cases(export).selectExpr(
        "src_seq", "cluster_id AS patient_id"
    )
    outcome = F.when(F.bool_or(cohorts.died()), DEATH).otherwise(
        _last_non_null("evolucao")
    )
    return (
        admissions.filter("hospital")
        .join(patients, "src_seq")
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("unit").alias("units"),
            F.min("dt_sin_pri").alias("dt_sin_pri"),
            F.min("dt_interna").alias("dt_interna"),
            F.max("dt_evoluca").alias("dt_evoluca"),
            _last_non_null("classi_fin").alias("classi_fin"),
            outcome.alias("evolucao"),
            F.bool_or("uti").alias("uti"),
        )
    )
