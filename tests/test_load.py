"""Tests for the load and table update jobs, using synthetic records that each cover one rule."""

import logging
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caseload import dictionary
from caseload.errors import MissingColumnsError, TableNotFoundError, UnsafeTargetError
from caseload.layout import NOTIFICATIONS, Layout
from caseload.operators import profile, sieve
from caseload.plans.loading import (
    cleaning,
    deliveries,
    full,
    quarantine,
    queries,
    revisions,
)
from caseload.plans.quality import checks
from caseload.plans.reports import severity
from caseload.plans.steps import queries as steps
from caseload.sources import folder, scratch
from caseload.sources.files import Location
from caseload.sources.parquet import read_export
from caseload.sources.table import Table
from caseload.twins import expand_fragments
from tests import made_up
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    executed_plans,
    simulate_interrupted_partition_swap,
    get_physical_plan,
    count_scans,
)

FIELDS = (
    "nu_notific",
    "hospital",
    "uti",
    "classi_fin",
    "evolucao",
    "co_mun_res",
    "tp_idade",
    "nu_idade_n",
)
# Each tuple holds the values of FIELDS, followed by the number of comorbidities.
EDGE_RECORDS = [
    ("n01", "1", "1", "5", "1", "261160", "3", "16", 0),
    ("n02", "1", "2", "5", "1", "261160", "3", "17", 1),
    ("n03", "1", "1", "5", "2", "261160", "3", "59", 2),
    ("n04", "1", "1", "5", "2", "261160", "3", "60", 3),
    (
        "n05",
        "1",
        "9",
        "5",
        "9",
        "261160",
        "2",
        "70",
        0,
    ),  # age unit takes precedence over value
    ("n06", "1", None, "5", "1", "261160", "1", None, 0),
    (
        "n07",
        "1",
        "2",
        "5",
        "3",
        "261160",
        "3",
        "abc",
        10,
    ),  # invalid age: elderly; not a death
    (
        "n08",
        "1",
        "2",
        "5",
        "2",
        " 261160 ",
        None,
        "30",
        1,
    ),  # matches the city once trimmed
    ("n09", "1", "1", "5", "2", "999999", "3", "80", 2),
    ("n10", "1", "1", "1", "2", "261160", "3", "80", 4),
    ("n11", "2", "1", "5", "2", "261160", "3", "40", 0),  # not admitted
    (
        "n12",
        " 1",
        "1",
        "5",
        "2",
        "261160",
        "3",
        "40",
        0,
    ),  # whitespace-padded codes are invalid
    (
        "n01",
        "1",
        "2",
        "5",
        "2",
        "261160",
        "3",
        "90",
        5,
    ),  # dropped as a duplicate of the first n01
    (
        "n11",
        "1",
        "1",
        "5",
        "2",
        "261160",
        "3",
        "40",
        0,
    ),  # also a duplicate, so no n11 is loaded
    (
        " N10",
        "1",
        "2",
        "4",
        "1",
        "261160",
        "3",
        "40",
        0,
    ),  # kept; duplicates n10 once normalised
    (None, "1", "2", "7", "1", "261160", "3", "40", 0),
    (
        None,
        "1",
        "2",
        "5",
        "1",
        "261160",
        "3",
        "40",
        0,
    ),  # null keys are deduplicated together
]
EXPECTED_LOADED_IDS = [*range(1, 11), 15, 16]
MINIMAL_LAYOUT = Layout(key="nu_notific", admitted="hospital", flags=("hospital",))
MINIMAL_SCHEMA = "src_seq bigint, nu_notific string, hospital string"


def make_edge_records() -> list[dict]:
    return [
        {"src_seq": seq, **dict(zip(FIELDS, record))}
        | {
            flag: "1" if i < record[-1] else "2"
            for i, flag in enumerate(dictionary.COMORBIDITIES)
        }
        for seq, record in enumerate(EDGE_RECORDS, start=1)
    ]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return made_up.write_export(
        tmp_path_factory.mktemp("edge") / "export.parquet", make_edge_records()[::-1]
    )


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("loaded"))
    return full.load_cases(spark, source, target), Table(spark, target).read()


def places(table: Table) -> list[int]:
    return sorted(row.src_seq for row in table.read().select("src_seq").collect())


def test_load_deduplicates_filters_admissions_and_prunes_columns(loaded):
    summary, cases_df = loaded
    assert sorted(row.src_seq for row in cases_df.collect()) == EXPECTED_LOADED_IDS
    assert cases_df.columns == [
        "src_seq",
        *FIELDS,
        *dictionary.COMORBIDITIES,
        "puerpera",
    ]
    assert (summary.rows, summary.columns) == (
        len(EXPECTED_LOADED_IDS),
        len(cases_df.columns),
    )
    assert summary.dropped["febre"] == 100.0 and summary.size_bytes > 0


def test_severity_reports_on_edge_records(loaded):
    by_age = [
        ("pediatrico", 3, 1 / 3, 0.0),
        ("adulto", 2, 0.5, 0.5),
        ("idoso", 3, 1 / 3, 2 / 3),
    ]
    by_comorbidity = [
        ("0", 3, 1 / 3, 0.0),
        ("1", 2, 0.0, 0.5),
        ("2", 2, 1.0, 1.0),
        ("3+", 2, 0.5, 0.5),
    ]
    assert_rows_equal(severity.severity_by_age(loaded[1]), by_age)
    assert_rows_equal(severity.severity_by_comorbidity(loaded[1]), by_comorbidity)
    assert_rows_equal(
        severity.severity_by_age(loaded[1], dictionary.INFLUENZA),
        [("idoso", 1, 1.0, 1.0)],
    )


def test_key_checks_can_fail_after_successful_load(loaded):
    result = checks.check_cases(loaded[1])
    assert not result.passed
    assert_rows_equal(
        result.report.filter("NOT passed").select("check_name", "violations"),
        [("unique", 1), ("not_null", 1)],
    )
    assert checks.check_cases(loaded[1].filter("src_seq < 15")).passed


def test_failed_check_reports_invalid_labels(loaded):
    invalid_df = (
        loaded[1].withColumn("evolucao", F.lower("evolucao")).drop("classi_fin")
    )
    result = checks.check_cases(invalid_df)
    assert_rows_equal(
        result.offending_labels,
        [
            ("evolucao", "cura", 5),
            ("evolucao", "óbito", 5),
            ("evolucao", "óbito por outras causas", 1),
        ],
    )
    assert_rows_equal(
        result.report.filter("column_name = 'classi_fin'"),
        [("accepted_values", "classi_fin", None, False)],
    )


def test_missing_columns_are_reported_and_only_affected_reports_are_skipped(
    loaded, caplog
):
    pruned_df = loaded[1].drop("diabetes", "neurologic")
    with pytest.raises(MissingColumnsError, match="diabetes, neurologic"):
        severity.severity_by_comorbidity(pruned_df)
    assert {row.report for row in severity.standard_reports(pruned_df).collect()} == {
        "age"
    }
    assert "diabetes, neurologic" in caplog.text
    assert severity.standard_reports(pruned_df.drop("uti")).collect() == []


def test_load_rejects_invalid_inputs(spark, source, tmp_path):
    with pytest.raises(MissingColumnsError, match="obes_imc, uti"):
        cleaning.prepare_table(read_export(spark, source).drop("uti", "obes_imc"))
    with pytest.raises(UnsafeTargetError):
        full.load_cases(spark, source, source)
    with pytest.raises(TableNotFoundError):
        full.load_cases(spark, str(tmp_path / "none.parquet"), str(tmp_path / "cases"))
    with pytest.raises(TableNotFoundError):
        full.audit_table(Table(spark, str(tmp_path / "cases")))
    with pytest.raises(TableNotFoundError):
        checks.check_table(spark, str(tmp_path / "cases"))


def test_failed_load_preserves_existing_table_and_rerun_overwrites_it(
    spark, source, loaded, tmp_path, monkeypatch
):
    target = folder.path(tmp_path, folder.CASES)
    table = Table(spark, target)
    spark.range(100, 103).toDF("src_seq").withColumn("old", F.lit(1)).write.parquet(
        target
    )

    def failing_replace(self, df):
        original_replace(
            self,
            df.withColumn(
                "src_seq", F.expr("if(src_seq < 15, 1, raise_error('stop'))")
            ),
        )

    original_replace = Table.replace
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stop"):
        patch.setattr(Table, "replace", failing_replace)
        full.load_cases(spark, source, target)
    assert places(table) == [100, 101, 102]
    for _ in range(2):
        full.load_cases(spark, source, target)
    assert places(table) == EXPECTED_LOADED_IDS and "old" not in table.read().columns
    assert spark.read.parquet(target).count() == len(EXPECTED_LOADED_IDS)
    report_df = severity.severity_by_comorbidity(folder.cases(spark, str(tmp_path)))
    assert_rows_equal(report_df, severity.severity_by_comorbidity(loaded[1]).collect())


def test_deduplication_is_deterministic_without_sequence_column(spark, source):
    export_df = read_export(spark, source).drop("src_seq")
    layout = replace(NOTIFICATIONS, max_null_pct=100)
    first_df, second_df = (
        cleaning.prepare_table(export_df.repartition(n), layout).rows for n in (1, 5)
    )
    assert_rows_equal(first_df, second_df.collect())
    assert first_df.filter("nu_notific = 'n01'").count() == 1
    assert first_df.select("src_seq").distinct().count() == first_df.count()


def test_audit_matches_loaded_schema_and_counts(spark, sample_dir):
    audit = sorted(
        queries.etl_load_audit(spark, sample_dir).collect(),
        key=lambda row: row.position,
    )
    with connect_duckdb(sample_dir) as connection:
        cleaned = connection.sql(expand_fragments("FROM {{cleaned_export}}"))
        types = {
            name.lower(): str(dtype)
            for name, dtype in zip(cleaned.columns, cleaned.types)
        }
        dropped_columns = connection.sql(
            expand_fragments("SELECT {{dropped}}")
        ).fetchall()[0][0]
        row_count = len(cleaned.fetchall())
    retained_columns = [
        name
        for name in folder.export(spark, sample_dir).columns
        if name not in dropped_columns
    ]
    duckdb_to_spark_type = {"VARCHAR": "string", "INTEGER": "int"}
    expected = [
        (
            name,
            i,
            duckdb_to_spark_type.get(types[name], types[name].lower()),
            row_count,
            len(retained_columns),
        )
        for i, name in enumerate(retained_columns, 1)
    ]
    assert [row[:5] for row in audit] == expected
    assert audit[0].table_bytes > 0


def test_prepared_table_matches_reference_sql(spark, odd_dir):
    prepared = cleaning.prepare_table(folder.export(spark, odd_dir))
    assert prepared.dropped and "renal" not in prepared.dropped
    with connect_duckdb(odd_dir) as connection:
        expected = connection.sql(expand_fragments("FROM {{cleaned_export}}")).select(
            *prepared.rows.columns
        )
        assert_rows_equal(prepared.rows, expected.fetchall())


def test_cleaned_records_match_reference_sql_on_all_columns(spark, odd_dir):
    cleaned_df = steps.clean_records(spark, odd_dir)
    assert cleaned_df.columns == folder.export(spark, odd_dir).columns
    with connect_duckdb(odd_dir) as connection:
        expected = connection.sql(expand_fragments("FROM {{cleaned_export}}")).select(
            *cleaned_df.columns
        )
        assert_rows_equal(cleaned_df, expected.fetchall())


def test_load_years_merges_schemas_and_logs_missing_columns(spark, tmp_path, caplog):
    old_df = made_up.frame(
        spark,
        "nu_notific string, hospital int, beds int, sg_old string",
        ("a", 1, 3, " X"),
        ("b", 1, 4, " Y"),
    )
    new_df = made_up.frame(
        spark, "nu_notific string, hospital string, beds string", ("a", "1", " Many")
    )
    sources = {2021: str(tmp_path / "old"), 2024: str(tmp_path / "new")}
    old_df.write.parquet(sources[2021])
    new_df.write.parquet(sources[2024])
    for _ in range(2):
        full.load_years(spark, sources, str(tmp_path / "cases"))
    table = Table(spark, str(tmp_path / "cases"))
    assert_rows_equal(
        table.read().select("export_year", "nu_notific", "beds", "sg_old"),
        [(2024, "a", "many", None), (2021, "b", "4", " Y")],
    )
    assert "2024 export lacks 1 columns: sg_old" in caplog.text
    assert len(list((tmp_path / "cases").glob("export_year=*"))) == 2


def test_incremental_load_resumes_after_failure_and_matches_full_load(
    spark, source, tmp_path
):
    export_df = read_export(spark, source)
    table = Table(spark, str(tmp_path))
    batches = {
        1: export_df.filter("src_seq > 12"),
        2: export_df.filter("src_seq BETWEEN 6 AND 12"),
        3: export_df.filter("src_seq < 6"),
    }
    failing_df = batches[2].filter("raise_error('lost') IS NULL")
    with pytest.raises(Exception, match="lost"):
        deliveries.load_deliveries(table, batches | {2: failing_df})
    assert (deliveries.list_completed_deliveries(table), places(table)) == (
        [1],
        [13, 14, 15, 16],
    )

    assert deliveries.load_deliveries(table, batches) == [2, 3]
    assert deliveries.load_deliveries(table, batches) == []
    assert places(table) == EXPECTED_LOADED_IDS
    assert sorted(pq.read_table(tmp_path)["src_seq"].to_pylist()) == EXPECTED_LOADED_IDS


def test_bucket_lost_in_interrupted_swap_is_rebuilt_from_deliveries(
    spark, source, tmp_path
):
    export_df = read_export(spark, source)
    table = Table(spark, str(tmp_path))
    batches = {1: export_df.filter("src_seq > 1"), 2: export_df.filter("src_seq = 1")}
    deliveries.load_deliveries(table, {1: batches[1]})
    simulate_interrupted_partition_swap(tmp_path)
    assert deliveries.load_deliveries(table, batches) == [2]
    assert places(table) == EXPECTED_LOADED_IDS


def test_incremental_load_computes_duplicates_within_delivery_once(
    spark, source, tmp_path
):
    export_df = read_export(spark, source).select("src_seq", *FIELDS)
    table = Table(spark, str(tmp_path))
    with executed_plans(spark, details=True) as plans:
        deliveries.load_deliveries(table, {1: export_df}, MINIMAL_LAYOUT)
    # One scan each for the keys, the sequence numbers and the records to keep.
    assert count_scans(source, plans) == 3
    assert places(table) == EXPECTED_LOADED_IDS


def test_incremental_load_scans_previous_delivery_keys_once(spark, source, tmp_path):
    export_df = read_export(spark, source).select("src_seq", *FIELDS)
    batches = {
        1: export_df.filter("src_seq % 3 = 1"),
        2: export_df.filter("src_seq % 3 != 1"),
    }
    table = Table(spark, str(tmp_path))
    deliveries.load_deliveries(table, {1: batches[1]}, MINIMAL_LAYOUT)
    with executed_plans(spark, details=True) as plans:
        deliveries.load_deliveries(table, batches, MINIMAL_LAYOUT)
    assert count_scans(tmp_path / "_deliveries" / "1", plans) == 1
    assert places(table) == EXPECTED_LOADED_IDS


@pytest.mark.parametrize("words", [1, 1 << 18])
def test_incremental_load_handles_null_keys_irregular_sequences_and_empty_deliveries(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    # Enough duplicate keys to saturate a one-word filter, so that it matches every record.
    filler_rows = [(100 + n, f"many {n}", "2") for n in range(200)]
    first = [
        (5, None, "1"),
        (6, "tie", "1"),
        (None, "unplaced", "1"),
        (7, "placed", "1"),
        (8, "", "1"),
        (9, "blocked", "2"),
        (10, "removed", "1"),
        (11, "thrice", "1"),
        *filler_rows,
    ]
    second = [
        (1, None, "1"),
        (6, "tie", "1"),
        (2, "unplaced", "1"),
        (None, "placed", "1"),
        (12, "", "1"),
        (13, "blocked", "1"),
        (3, "removed", None),
        (14, "thrice", "1"),
        *filler_rows,
    ]
    last = [
        (15, "thrice", "1"),
        (16, "copied", "1"),
        (16, "copied", "1"),
        (4, None, "1"),
    ]
    batches = {
        delivery_id: made_up.frame(spark, MINIMAL_SCHEMA, *rows)
        for delivery_id, rows in enumerate([[], first, second, [], last])
    }
    table = Table(spark, str(tmp_path))
    deliveries.load_deliveries(table, batches, MINIMAL_LAYOUT)
    assert_rows_equal(
        table.read().select("src_seq", "nu_notific", "delivery"),
        [
            (1, None, 2),
            (6, "tie", 1),
            (2, "unplaced", 2),
            (None, "placed", 2),
            (8, "", 1),
            (11, "thrice", 1),
            (16, "copied", 4),
        ],
    )


def test_validation_splits_records_without_modifying_them(spark, odd_dir, tmp_path):
    export_df = folder.read_raw_table(spark, odd_dir, folder.EXPORT).select(
        "SRC_SEQ", *map(str.upper, FIELDS), "DT_SIN_PRI"
    )
    table = Table(spark, str(tmp_path))
    counts = quarantine.validate_and_store_records(export_df, table)
    accepted_df = quarantine.read_accepted_records(table)
    quarantined_df = quarantine.read_quarantined_records(table)
    assert counts == {
        "accepted": accepted_df.count(),
        "quarantined": quarantined_df.count(),
    }
    assert accepted_df.columns == export_df.columns and min(counts.values()) > 0
    assert_rows_equal(
        accepted_df.union(quarantined_df.drop("reasons")), export_df.collect()
    )


def test_load_with_quarantine_excludes_invalid_records(spark, tmp_path):
    records = [record | {"dt_sin_pri": "2024-03-05"} for record in make_edge_records()]
    source = made_up.write_export(tmp_path / "export.parquet", records)
    cases_path = str(tmp_path / "cases")
    quarantine_path = str(tmp_path / "screened")
    full.load_cases_with_quarantine(spark, source, cases_path, quarantine_path)
    assert places(Table(spark, cases_path)) == [1, 2, 3, 4, 5, 6, 8, 9, 10, 15]
    assert_rows_equal(
        quarantine.read_quarantined_records(Table(spark, quarantine_path)).select(
            "src_seq", "reasons"
        ),
        [
            (7, "bad_age"),
            (12, "bad_hospital"),
            (16, "no_key,bad_diagnosis"),
            (17, "no_key"),
        ],
    )


def make_change_messages(spark, *rows):
    schema = (
        "rev_id bigint, changed_at timestamp_ntz, tp_oper string, nu_notific string, "
        "hospital string, dt_sin_pri string"
    )
    return made_up.frame(
        spark,
        schema,
        *(
            (rev_id, f"2025-01-{day:02d}T00:00:00", *rest)
            for rev_id, day, *rest in rows
        ),
    )


def stored(spark):
    rows = [
        (1, "a", "2023-01-09"),
        (2, "a", "2023-02-09"),
        (3, "b", "2023-03-09"),
        (4, None, None),
        (5, "c", "2023-04-09"),
    ]
    return made_up.frame(
        spark, "src_seq bigint, nu_notific string, dt_sin_pri date", *rows
    )


def test_upsert_reports_merge_counts_and_is_idempotent(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "caseload")
    table = Table(spark, str(tmp_path))
    table.replace(stored(spark))
    changes_df = make_change_messages(
        spark,
        (1, 2, "U", " A", "1", "09/05/2023"),
        (2, 1, "D", "a", None, None),
        (3, 1, "D", "b", None, None),
        (4, 1, "U", "c", "2", None),
        (5, 1, "I", "d", "1", None),
        (6, 1, "I", " ", "1", None),
    )
    expected = [
        (4, None, None, None),
        (None, "a", date(2023, 5, 9), 1),
        (None, "d", None, 5),
    ]
    for expected_counts in (
        revisions.MergeCounts(4, 2, 1),
        revisions.MergeCounts(2, 2, 1),
    ):
        assert revisions.upsert_revisions(table, changes_df) == expected_counts
        assert_rows_equal(
            table.read().select("src_seq", "nu_notific", "dt_sin_pri", "rev_id"),
            expected,
        )
    assert "removed=4" in caplog.text


def test_single_row_upsert_rewrites_only_one_file(spark, sample_dir, tmp_path):
    table = Table(spark, str(tmp_path))
    cases_df = folder.cases(spark, sample_dir)
    revisions.write_bucketed_by_key(cases_df, table)
    files_before = set(table.read().inputFiles())
    counts = revisions.upsert_revisions(
        table, make_change_messages(spark, (1, 1, "I", "new", "1", None))
    )
    assert counts == revisions.MergeCounts(removed=0, added=1, ignored=0)
    assert (
        len(files_before - set(table.read().inputFiles())) == 1 < len(files_before) / 4
    )
    assert spark.read.parquet(str(tmp_path)).count() == cases_df.count() + 1
    null_key_df = make_change_messages(spark, (2, 1, "I", None, "1", None))
    assert revisions.upsert_revisions(table, null_key_df) == revisions.MergeCounts(
        0, 0, 1
    )


def test_only_affected_month_partitions_are_rewritten(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    revisions.write_partitioned_by_month(stored(spark), table)
    files_before = set(table.read().inputFiles())
    report = revisions.replace_touched_months(
        table, make_change_messages(spark, (1, 1, "U", "a", "1", "2023-03-20"))
    )

    january, february, march, april = (date(2023, month, 1) for month in (1, 2, 3, 4))
    assert_rows_equal(
        report,
        [
            (january, 1, 1, 0, 0, True),
            (february, 1, 1, 0, 0, True),
            (march, 1, 0, 1, 2, True),
            (april, 1, 0, 0, 1, False),
            (None, 1, 0, 0, 1, False),
        ],
    )
    assert len(files_before & set(table.read().inputFiles())) == 2
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_overwrite_plan_has_no_sort_or_window(spark, source, tmp_path):
    spark.range(3).write.parquet(target := str(tmp_path / "cases"))
    with executed_plans(spark) as plans:
        full.load_cases(spark, source, target)
    write_plans = [plan for plan in plans if "InsertInto" in plan]
    assert write_plans and not any(
        "Sort" in plan or "Window" in plan for plan in write_plans
    )
    assert places(Table(spark, target)) == EXPECTED_LOADED_IDS


def test_full_load_computes_duplicates_once(spark, source, tmp_path):
    export_df = read_export(spark, source).select("src_seq", *FIELDS)
    table = Table(spark, str(tmp_path))
    with executed_plans(spark, details=True) as plans:
        full.store_cases(export_df, table, MINIMAL_LAYOUT)
    # One scan each for the keys, the sequence numbers, the null counts and the rows to write.
    assert count_scans(source, plans) == 4
    assert places(table) == EXPECTED_LOADED_IDS


def test_load_deduplicates_on_cluster_without_scratch_directory(
    spark, source, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_workspaces", {})
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    table = Table(spark, str(tmp_path))
    full.store_cases(
        read_export(spark, source).select("src_seq", *FIELDS), table, MINIMAL_LAYOUT
    )
    assert places(table) == EXPECTED_LOADED_IDS


def test_load_cleans_up_scratch_files_on_success_and_failure(spark, source, tmp_path):
    export_df = read_export(spark, source).select("src_seq", *FIELDS)
    scratch_dir = Location(
        spark, scratch.new_scratch_path(spark, "unused").rpartition("/")[0]
    )
    files_before = scratch_dir.names()
    full.store_cases(export_df, Table(spark, str(tmp_path / "cases")), MINIMAL_LAYOUT)
    with pytest.raises(UnsafeTargetError):
        full.store_cases(export_df, Table(spark, str(tmp_path)), MINIMAL_LAYOUT)
    assert scratch_dir.names() == files_before


@pytest.mark.parametrize(
    ("records", "integers", "expected"),
    [
        ([], (), []),
        (
            [(2, None, "1"), (1, None, "1"), (3, "", "1"), (4, "a", None)],
            (),
            [(1, None), (3, "")],
        ),
        (
            [(1, "a", "1"), (1, "a", "1"), (1, "b", "1"), (2, "b", "1")],
            (),
            [(1, "a"), (1, "b")],
        ),
        ([(None, "a", "1"), (1, "a", "1"), (2, "b", "1")], (), [(None, "a"), (2, "b")]),
        (
            [(1, "07", "1"), (2, "7", "1"), (3, "8", "1")],
            ("nu_notific",),
            [(1, 7), (3, 8)],
        ),
    ],
    ids=["no rows", "null keys", "repeated places", "null place", "converted key"],
)
def test_deduplication_handles_edge_case_keys_and_sequences(
    spark, tmp_path, records, integers, expected
):
    export_df = made_up.frame(spark, MINIMAL_SCHEMA, *records)
    table = Table(spark, str(tmp_path))
    full.store_cases(export_df, table, replace(MINIMAL_LAYOUT, integers=integers))
    assert_rows_equal(table.read().select("src_seq", "nu_notific"), expected)


def test_null_profile_does_not_shuffle_values_or_null_masks(spark, source):
    raw_df = read_export(spark, source)
    plan = get_physical_plan(cleaning.cleaned_null_profile(raw_df))
    assert "min_by" not in plan and "_nulls_" not in plan and "Sort" not in plan


def test_null_profile_of_wide_export_uses_two_vectorized_scans(spark, tmp_path):
    # The last ten records have duplicate keys, including null. Records with an even src_seq are admitted.
    note_exprs = [f"if(id < {n}, NULL, '') AS note_{n}" for n in range(193)]
    spark.range(200, numPartitions=1).selectExpr(
        "id AS src_seq",
        "string(nullif(id % 190, 0)) AS nu_notific",
        "string(1 + id % 2) AS hospital",
        *note_exprs,
    ).write.parquet(source := str(tmp_path / "export"))
    profile_df = cleaning.cleaned_null_profile(
        read_export(spark, source), MINIMAL_LAYOUT
    )
    scans = [
        line
        for line in get_physical_plan(profile_df).splitlines()
        if "FileScan" in line and "note_" in line
    ]
    assert len(scans) == 2 and all("Batched: true" in scan for scan in scans)
    expected = {"src_seq": 0, "nu_notific": 1, "hospital": 0}
    expected |= {f"note_{n}": min((n + 1) // 2, 95) for n in range(193)}
    assert_rows_equal(
        profile_df.drop("null_pct"),
        [(name, count, 95) for name, count in expected.items()],
    )


@pytest.mark.parametrize(
    "place", ["src_seq", "-src_seq", "src_seq % 15", "double(src_seq)"]
)
def test_null_profile_matches_cleaned_records_for_any_sequence(spark, source, place):
    raw_df = read_export(spark, source).withColumn("src_seq", F.expr(place))
    cleaned_df = cleaning.clean_records(cleaning.convert_types(raw_df))
    assert_rows_equal(
        cleaning.cleaned_null_profile(raw_df),
        profile.null_profile(cleaned_df).collect(),
    )
