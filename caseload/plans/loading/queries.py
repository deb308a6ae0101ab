"""Load queries over a data directory. Each writes a table to scratch storage and reads it back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caseload.functions import dates
from caseload.operators.columns import conform_to_schema
from caseload.operators.rows import create_local_df
from caseload.plans.loading import cleaning, full, history, quarantine, revisions
from caseload.plans.quality import checks
from caseload.plans.reports import severity
from caseload.sources import folder, scratch
from caseload.sources.table import Table


def _load_case_table(spark: SparkSession, data_dir: str) -> Table:
    target = scratch.new_scratch_path(spark, "cases")
    full.load_cases(spark, folder.path(data_dir, folder.EXPORT), target)
    return Table(spark, target)


def select_with_null_fallback(
    loaded_df: DataFrame, export_df: DataFrame, *columns: str
) -> DataFrame:
    """Select columns from a loaded table, using typed nulls for any that the load dropped."""
    return conform_to_schema(
        loaded_df, cleaning.convert_types(export_df.select(*columns)).schema
    )


def etl_load_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the raw export and return the main columns of every loaded case."""
    return select_with_null_fallback(
        _load_case_table(spark, data_dir).read(),
        folder.export(spark, data_dir),
        "src_seq",
        "nu_notific",
        "dt_sin_pri",
        "dt_interna",
        "dose_1_cov",
        "sg_uf",
        "fab_cov_1",
        "co_mun_res",
        "id_mn_resi",
        "nu_idade_n",
        "tp_idade",
        "obes_imc",
        "cs_sexo",
        "cs_raca",
        "cs_escol_n",
        "classi_fin",
        "evolucao",
        "hospital",
        "uti",
        "diabetes",
        "renal",
    )


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and return its row, column and dropped-column counts."""
    target = scratch.new_scratch_path(spark, "cases")
    summary = full.load_cases(spark, folder.path(data_dir, folder.EXPORT), target)
    metrics = {
        "row_count": summary.rows,
        "column_count": summary.columns,
        "dropped_count": len(summary.dropped),
    }
    return create_local_df(
        spark, [metrics], "row_count bigint, column_count int, dropped_count int"
    )


def etl_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, then list the table's columns with its row count and size."""
    return full.audit_table(_load_case_table(spark, data_dir))


def load_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, then run the data quality checks on the loaded table."""
    return checks.check_cases(_load_case_table(spark, data_dir).read()).report


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, then run both severity reports on the loaded table."""
    return severity.standard_reports(_load_case_table(spark, data_dir).read())


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned records without sparse columns and return the decision for each column."""
    prepared = cleaning.prepare_table(folder.export(spark, data_dir))
    Table.in_scratch(spark, "pruned").replace(prepared.rows)
    return prepared.decisions.drop("total_rows")


def multi_year_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current and older exports into one table partitioned by year."""
    target = scratch.new_scratch_path(spark, "years")
    sources = {
        year: folder.path(data_dir, name) for name, year in folder.EXPORT_YEARS.items()
    }
    full.load_years(spark, sources, target)
    return (
        Table(spark, target)
        .read()
        .select(
            "export_year",
            "src_seq",
            "nu_notific",
            "dt_sin_pri",
            "nu_idade_n",
            "obes_imc",
            "cs_sexo",
            "classi_fin",
            "evolucao",
            "uti",
            "trat_cov",
            "ave_suino",
        )
    )


def upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a copy of the case table and return the resulting cases."""
    table = Table.in_scratch(spark, "cases")
    source = Table(spark, folder.path(data_dir, folder.CASES))
    revisions.write_bucketed_by_key(source.read(), table, source.size())
    revisions.upsert_revisions(table, folder.revisions(spark, data_dir))
    return table.read().select(
        "src_seq",
        "rev_id",
        "nu_notific",
        "dt_sin_pri",
        "co_mun_res",
        "classi_fin",
        "evolucao",
        "uti",
        "diabetes",
    )


def replace_touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to month-partitioned cases and return per-partition change counts."""
    table = Table.in_scratch(spark, "months")
    revisions.write_partitioned_by_month(folder.cases(spark, data_dir), table)
    return revisions.replace_touched_months(table, folder.revisions(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each case in the change feed, with its validity interval."""
    table = Table.in_scratch(spark, "history")
    table.replace(history.revision_history(folder.revisions(spark, data_dir)))
    return table.read().select(
        "nu_notific",
        "version",
        "rev_id",
        "valid_from",
        "valid_to",
        "is_current",
        "classi_fin",
        "evolucao",
        "uti",
    )


def severity_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Rebuild the comorbidity report from the change feed as of a given point in time."""
    versions = history.revision_history(folder.revisions(spark, data_dir))
    report = severity.severity_by_comorbidity(history.cases_as_of(versions, as_of))
    return report.select(dates.date_literal(as_of).alias("as_of"), "*")


def field_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields later messages fill, change or clear, and the mean delay in days."""
    versions = history.revision_history(folder.revisions(spark, data_dir))
    return history.field_corrections(scratch.materialize(versions, "history"))


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cases in the change feed are new, withdrawn or changed since the export."""
    return history.export_diff(
        folder.export(spark, data_dir), folder.revisions(spark, data_dir)
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw export and return the quarantined records with their failure reasons."""
    table = Table.in_scratch(spark, "screened")
    quarantine.validate_and_store_records(
        folder.read_raw_table(spark, data_dir, folder.EXPORT), table
    )
    return quarantine.read_quarantined_records(table).selectExpr(
        "src_seq AS src_seq", "nu_notific AS nu_notific", "reasons"
    )
