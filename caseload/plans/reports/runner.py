"""Runner for reports that analysts maintain as SQL files."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from caseload.sources.parquet import read_table
from caseload.sources.sql import SqlFileResult, run_sql, run_sql_files

# View name that the SQL files use to reference the case table.
VIEW_NAME = "cases"

_SQL_DIR = Path(__file__).resolve().parent / "stored"
AGE_REPORT = _SQL_DIR / "age_report.sql"
COMORBIDITY_REPORT = _SQL_DIR / "comorbidity_report.sql"
COHORT_BY_STATE = _SQL_DIR / "cohort_by_state.sql"
STANDARD_REPORT_FILES = (f"file:{AGE_REPORT}", f"file:{COMORBIDITY_REPORT}")


def run_report_files(
    spark: SparkSession,
    table_path: str,
    files: Sequence[str] = STANDARD_REPORT_FILES,
    view: str = VIEW_NAME,
    double_literals: bool = False,
) -> list[SqlFileResult]:
    """Run the SQL files and return one result per file, in order.

    A failing file is reported and does not stop the others. A missing table raises an error before
    any file is read, and no file can modify the table.
    """
    return run_sql_files(
        spark, files, {view: read_table(spark, table_path)}, double_literals
    )


def cohort_by_state(
    cases: DataFrame, diagnoses: Sequence[str], age_unit: str, min_age: int
) -> DataFrame:
    """Compute severity by diagnosis and state from `min_age` up, using a parameterised SQL file."""
    params = {"diagnoses": list(diagnoses), "age_unit": age_unit, "least_age": min_age}
    query = COHORT_BY_STATE.read_text(encoding="utf-8")
    return run_sql(cases.sparkSession, query, {VIEW_NAME: cases}, params)
