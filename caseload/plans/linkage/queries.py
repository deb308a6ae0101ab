"""Record linkage queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from caseload.plans.linkage import episodes, identifiers, similarity
from caseload.sources import folder


def link_duplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster export records by shared notification, card and lab request numbers."""
    return identifiers.link_duplicate_cases(folder.export(spark, data_dir))


def patient_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per admitted patient in the export, merged from their linked records."""
    return episodes.patient_episodes(folder.export(spark, data_dir))


def link_cases_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export records that fuzzy-match an earlier record without sharing an identifier."""
    return similarity.link_cases_without_ids(folder.export(spark, data_dir))
