"""Entry points that run the data quality checks and audits on a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from caseload import dictionary
from caseload.plans.quality import checks, exports, keys, outliers, stored
from caseload.sources import folder, scratch
from caseload.sources.table import Table, overwrite_table

log = logging.getLogger(__name__)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five standard checks on the case table and return a count and status for each."""
    result = checks.check_table(spark, folder.path(data_dir, folder.CASES))
    if not result.passed:
        output_path = scratch.new_scratch_path(spark, "offending-labels")
        overwrite_table(result.offending_labels, output_path)
        log.warning("All offending labels are in %s", output_path)
    return result.report


def quality_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back every case that fails a standard check, with the invalid value."""
    failures = checks.find_failing_records(folder.cases(spark, data_dir))
    return overwrite_table(failures, scratch.new_scratch_path(spark, "failures"))


def consistency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passing, failing and indeterminate cases for each date, age and admission rule."""
    return checks.consistency_rules(folder.cases(spark, data_dir))


def source_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw source's schema against the columns required by the load."""
    sources = (folder.EXPORT, folder.LEGACY_EXPORT, folder.REVISIONS)
    schemas = {
        name: folder.read_raw_table(spark, data_dir, name).schema for name in sources
    }
    return exports.check_source_schemas(spark, schemas)


def conversion_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in each column that lenient type conversion turns into null."""
    return exports.conversion_loss(folder.export(spark, data_dir))


def unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in either export that are missing from the code books."""
    return exports.unlisted_codes(
        {n: folder.read(spark, data_dir, n) for n in folder.EXPORT_YEARS}
    )


def load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, non-admitted and loaded raw rows by state."""
    return exports.load_funnel(folder.export(spark, data_dir))


def null_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly null rates per column and flag where a monthly load would prune differently."""
    return exports.null_drift_by_month(folder.export(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column to identify categorical and constant columns."""
    return exports.column_cardinality(folder.export(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder identifiers and hot municipality and unit codes in the raw export."""
    columns = [*dictionary.IDENTIFIERS, "co_mun_res", "co_uni_not"]
    return exports.frequent_values(folder.export(spark, data_dir), columns)


def key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, distinct and duplicate notification numbers in each source and the case table."""
    sources = (folder.EXPORT, folder.LEGACY_EXPORT, folder.REVISIONS, folder.CASES)
    return keys.key_counts(
        {name: folder.read(spark, data_dir, name) for name in sources}
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the export and the admissions and deaths lost to deduplication."""
    return keys.duplicate_conflicts(folder.export(spark, data_dir))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notification numbers in the export that differ only in case or padding."""
    return keys.key_collisions(folder.export(spark, data_dir))


def categorical_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count categorical values in the case table and flag labels missing from the code books."""
    return stored.categorical_value_counts(folder.cases(spark, data_dir))


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipality and unit codes in the case table with no match in the lookup tables."""
    return stored.orphan_codes(
        folder.cases(spark, data_dir),
        folder.municipalities(spark, data_dir),
        folder.units(spark, data_dir),
    )


def completeness_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each notifying unit's completeness for the fields required by the reports."""
    return stored.completeness_by_unit(
        folder.cases(spark, data_dir), folder.units(spark, data_dir)
    )


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Write and return a 2% sample for manual review, stratified by state and diagnosis."""
    table = Table.in_scratch(spark, "sample")
    table.replace(stored.audit_sample(folder.cases(spark, data_dir), seed=seed))
    return table.read().select(
        "sg_uf", "classi_fin", "draw", "src_seq", "nu_notific", "stratum_rows", "weight"
    )


def unusual_reporting_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank notifying units by deviation from their peers in blanks, codes and entry delays."""
    return outliers.rank_outlier_units(
        folder.export(spark, data_dir), folder.units(spark, data_dir)
    )
