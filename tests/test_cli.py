"""End-to-end CLI tests, from export to reports, and tests for running analyst-supplied SQL."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from caseload import cli, dictionary
from caseload.errors import TableNotFoundError
from caseload.plans.reports import publish, runner
from caseload.sources import folder
from caseload.sources.parquet import read_table
from caseload.sources.sql import run_sql, with_double_literals
from tests.support import assert_rows_equal


@pytest.fixture
def run(spark):
    """Return a function that runs a CLI command and asserts its exit code."""

    def run_command(*args: object, exit_code: int = cli.SUCCESS) -> None:
        assert cli.main(list(map(str, args)), spark) == exit_code

    return run_command


def test_end_to_end_from_export_to_release(spark, run, sample_dir, tmp_path, capsys):
    table_path = tmp_path / "cases"
    export_path = folder.path(sample_dir, folder.EXPORT)
    run(
        "load",
        "--source",
        export_path,
        "--table",
        table_path,
        "--protect",
        "pcr_flu",
        "--report",
    )
    assert "comorbidity" in capsys.readouterr().out
    assert "pcr_flu" in read_table(spark, table_path).columns
    # The export has notification numbers that collide after normalization.
    run("check", "--table", table_path, exit_code=cli.FINDINGS)
    run("audit", "--table", table_path)

    revisions_path = folder.path(sample_dir, folder.REVISIONS)
    run("revise", "--source", revisions_path, "--table", table_path, "--by-month")
    run("report", "--table", table_path, "--output", tmp_path / "reports")
    assert read_table(spark, tmp_path / "reports" / "2_comorbidity_report").count() == 4

    for limit in (1, 5):
        run(
            "release",
            "--table",
            table_path,
            "--output",
            tmp_path / "public",
            "--limit",
            limit,
        )
    expected_df = publish.suppressed_counts(read_table(spark, table_path), 5)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "public")), expected_df.collect()
    )
    all_files_df = spark.read.parquet(*map(str, tmp_path.glob("*public*/**/*.parquet")))
    assert all_files_df.filter("cases < 5 OR deaths BETWEEN 1 AND 4").isEmpty()

    run("release", "--table", table_path, "--output", tmp_path / "public", "--records")
    assert (
        spark.read.parquet(str(tmp_path / "public")).agg(F.min("group_size")).first()[0]
        >= 5
    )
    run("release", "--table", table_path, "--output", table_path, exit_code=cli.FAILURE)


def test_check_writes_all_invalid_labels_and_failing_records(
    spark, run, tiny_dir, tmp_path
):
    cases_df = folder.cases(spark, tiny_dir)
    cases_df.withColumn("evolucao", F.expr("'stray ' || src_seq")).write.parquet(
        str(tmp_path / "t")
    )
    output_args = ("--output", tmp_path / "out", "--failures", tmp_path / "failures")
    run("check", "--table", tmp_path / "t", *output_args, exit_code=cli.FINDINGS)
    labels_df = read_table(spark, tmp_path / "out" / "offending_labels")
    for output_df in (labels_df, read_table(spark, tmp_path / "failures")):
        assert (
            output_df.filter("column_name = 'evolucao'").count()
            == cases_df.count()
            > 250
        )


def test_incremental_multi_year_and_screened_loads(spark, run, tiny_dir, tmp_path):
    export_path, legacy_path = (
        folder.path(tiny_dir, name) for name in folder.EXPORT_YEARS
    )
    batch_path = tmp_path / "delivered"
    stream_path = tmp_path / "streamed"
    run("deliver", "--table", batch_path, f"1={export_path}", f"2={export_path}")
    run("audit", "--table", batch_path)
    run("stream", "load", "--source", export_path, "--table", stream_path)
    batch_df, stream_df = (
        read_table(spark, path).select("src_seq") for path in (batch_path, stream_path)
    )
    assert_rows_equal(batch_df, stream_df.collect())
    run(
        "load-years",
        "--table",
        tmp_path / "years",
        f"2024={export_path}",
        f"2021={legacy_path}",
    )
    run("screen", "--source", export_path, "--table", tmp_path / "screened")


def test_queries_are_listed_and_run_by_name(spark, run, tiny_dir, tmp_path, capsys):
    run("list")
    assert "outbreak_alerts" in capsys.readouterr().out
    run("query", "key_counts", "--data-dir", tiny_dir, "--output", tmp_path)
    assert read_table(spark, tmp_path).count() == 4


@pytest.mark.parametrize("command", ["check", "audit", "report"])
def test_command_fails_when_table_is_missing(run, tmp_path, caplog, command):
    run(command, "--table", tmp_path / "none", exit_code=cli.FAILURE)
    assert "there is no" in caplog.text


def test_report_runner_continues_after_failed_sql_files(spark, tiny_dir, tmp_path):
    sql_by_name = {
        "first": "-- any comment\nSELECT count(*) FROM patients; -- done\n",
        "invalid": "SELECT FROM WHERE (",
        "empty": "",
        "fails_on_a_row": "SELECT 1 / (src_seq - src_seq) FROM patients",
        "writes": f"INSERT OVERWRITE DIRECTORY '{tmp_path}/written' USING parquet SELECT 1",
        "defines": "DROP VIEW patients",
        "last": "WITH t AS (SELECT explode(array(1, 3, 2)) AS n) SELECT n FROM t ORDER BY n DESC",
    }
    for name, sql in sql_by_name.items():
        (tmp_path / name).write_text(sql)
    sql_files = [tmp_path / "missing", *(tmp_path / name for name in sql_by_name)]
    results = runner.run_report_files(
        spark, folder.path(tiny_dir, folder.CASES), sql_files, view="patients"
    )

    assert [result.status for result in results] == [
        "missing",
        "ok",
        *["failed"] * 5,
        "ok",
    ]
    assert_rows_equal(results[1].rows, [(folder.cases(spark, tiny_dir).count(),)])
    assert [row.n for row in results[-1].rows.collect()] == [3, 2, 1]
    assert not (tmp_path / "written").exists()
    with pytest.raises(TableNotFoundError):
        runner.run_report_files(spark, str(tmp_path / "none"), sql_files)


def test_double_literals_flag_gives_full_precision_rates(
    spark, run, tiny_dir, tmp_path
):
    (tmp_path / "rate.sql").write_text(
        "SELECT avg(if(uti, 1.0, 0.0)) AS rate FROM cases"
    )
    table_path = folder.path(tiny_dir, folder.CASES)
    output_dir = tmp_path / "results"
    run(
        "report",
        "--table",
        table_path,
        tmp_path / "rate.sql",
        "--double-literals",
        "--output",
        output_dir,
    )
    cases_df = folder.cases(spark, tiny_dir)
    expected_rate = cases_df.filter("uti").count() / cases_df.count()
    assert_rows_equal(read_table(spark, output_dir / "1_rate"), [(expected_rate,)])


def test_only_decimal_literals_are_converted_to_doubles():
    assert with_double_literals("f(1.0, .5,2.) - 30.25") == "f(1.0D, .5D,2.D) - 30.25D"
    unchanged_sql = (
        r"SELECT '1.0', 'it\'s 1.0', `v 1.0`, t1.c2, 7, 1.5e3, 1.0BD, INTERVAL 1.5 SECONDS"
        " /* 1.0 */ FROM t TABLESAMPLE (0.5 PERCENT) -- it's 1.0"
    )
    assert with_double_literals(unchanged_sql) == unchanged_sql


def test_bound_parameters_prevent_sql_injection(spark, tiny_dir):
    cases_df = folder.cases(spark, tiny_dir)
    # Synthetic SQL injection payload.
    payload = "3' OR '1' = '1"
    assert (
        runner.cohort_by_state(
            cases_df, [dictionary.COVID, payload], payload, 0
        ).collect()
        == []
    )
    assert_rows_equal(run_sql(spark, "SELECT ?", {}, [payload]), [(payload,)])
    with pytest.raises(AnalysisException):
        run_sql(spark, "DROP VIEW cases", {"cases": cases_df})
