"""Test helpers for comparing results with reference SQL or Python values, and inspecting plans."""

import math
import re
import shutil
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from caseload.operators.skew import HOT_KEY_THRESHOLD_SETTING

# Force small inputs through the large-data code paths: hot key handling and shuffle joins.
LARGE_DATA_SETTINGS = {
    HOT_KEY_THRESHOLD_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"""CREATE VIEW "{path.stem}" AS FROM read_parquet('{files}')"""
        )
    return connection


def _order(row: tuple) -> tuple:
    """Return a sort key with non-float columns first, so rounding error cannot misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        *exact_values,
        *(f"{value:.6e}" for value in row if isinstance(value, float)),
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the result of running `sql` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype))
            for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, spark_types))
        assert_rows_equal(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession, details: bool = False) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the operator tree of each query run in the block.

    With `details`, each tree is followed by its operators' arguments, such as the paths they read.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    job_description = uuid.uuid4().hex
    plans = []
    spark.sparkContext.setJobDescription(job_description)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList()
    matching_executions = (
        e
        for e in map(executions.apply, range(executions.size()))
        if e.description() == job_description
    )
    plan_descriptions = (e.physicalPlanDescription() for e in matching_executions)
    plans.extend(
        plan if details else plan.partition("\n\n")[0] for plan in plan_descriptions
    )


def count_scans(path: str | Path, plans: Iterable[str]) -> int:
    """Count the scans of a file or directory in plans from `executed_plans` with `details=True`."""
    scans = []
    for plan in plans:
        tree, *operators = map(str.strip, plan.split("\n\n"))
        scan_ids = re.findall(
            r"Scan parquet +(\(\d+\))", tree.partition("== Initial Plan ==")[0]
        )
        scans += [
            operator for operator in operators if operator.startswith(tuple(scan_ids))
        ]
    return sum(f"[file:{path}]" in scan for scan in scans)


def simulate_interrupted_partition_swap(table_path: Path) -> None:
    """Delete one partition of a test table to simulate a writer killed during a partition swap."""
    shutil.rmtree(min(table_path.glob("*=*")))
