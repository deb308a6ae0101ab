"""Readers for a data directory that holds the six source tables, each as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from caseload.sources.parquet import read_export, read_table, scan_parquet

EXPORT = "notifications"
LEGACY_EXPORT = "legacy_notifications"
REVISIONS = "revisions"
CASES = "stored_cases"
MUNICIPALITIES = "municipalities"
UNITS = "health_units"
TABLES = (EXPORT, LEGACY_EXPORT, REVISIONS, CASES, MUNICIPALITIES, UNITS)

EXPORT_YEARS = {EXPORT: 2024, LEGACY_EXPORT: 2021}


def path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory, keeping its original column names."""
    return scan_parquet(spark, path(data_dir, table))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory and lowercase its column names."""
    return read_export(spark, path(data_dir, table))


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export for the current year."""
    return read(spark, data_dir, EXPORT)


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw change feed messages."""
    return read(spark, data_dir, REVISIONS)


def cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed case table used by reports and data quality checks."""
    return read_table(spark, path(data_dir, CASES))


def municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table of municipalities, with their states, regions and populations."""
    return read_raw_table(spark, data_dir, MUNICIPALITIES)


def units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table of notifying health units, with their types and ICU bed counts."""
    return read_raw_table(spark, data_dir, UNITS)
