"""Test that tables are stored as plain Parquet, replaced in full and never overwrite unrelated files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from caseload.errors import CaseloadError, TableNotFoundError, UnsafeTargetError
from caseload.sources import scratch
from caseload.sources.files import Location, check_no_path_overlap
from caseload.sources.parquet import read_table
from caseload.sources.table import Table
from tests.made_up import frame
from tests.support import (
    assert_rows_equal,
    executed_plans,
    simulate_interrupted_partition_swap,
)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


def make_failing_df(spark):
    return spark.range(0, 1000, numPartitions=4).filter(
        "id < 900 OR raise_error('stop') IS NULL"
    )


def test_replace_overwrites_rows_and_schema_and_removes_old_files(
    spark, table, tmp_path
):
    table.replace(spark.range(3).withColumn("part", F.col("id")), partition_by="part")
    table.replace(frame(spark, "name string", ("a",), ("b",)))
    for df in (table.read(), spark.read.parquet(table.location.uri)):
        assert df.columns == ["name"]
        assert_rows_equal(df, [("a",), ("b",)])
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


@pytest.mark.parametrize("file", ["cases.parquet", "cases.parquet/data_0.parquet"])
def test_replace_overwrites_parquet_written_by_another_tool(spark, tmp_path, file):
    (tmp_path / file).parent.mkdir(exist_ok=True)
    pq.write_table(pa.table({"old": [1, 2]}), tmp_path / file)
    Table(spark, str(tmp_path / "cases.parquet")).replace(spark.range(1))
    assert pq.read_table(tmp_path / "cases.parquet").to_pydict() == {"id": [0]}


def test_replace_accepts_query_on_same_table(spark, table):
    table.replace(spark.range(5))
    table.replace(table.read().filter("id > 2"))
    assert_rows_equal(table.read(), [(3,), (4,)])


def test_failed_writes_leave_table_unchanged_and_clean_up(spark, table, tmp_path):
    table.replace(spark.range(3))
    paths_before = set(tmp_path.rglob("*"))
    for _ in range(3):
        with pytest.raises(Exception, match="stop"):
            table.replace(make_failing_df(spark).coalesce(1))
        assert_rows_equal(spark.read.parquet(table.location.uri), [(0,), (1,), (2,)])
    assert set(tmp_path.rglob("*")) == paths_before
    assert all(
        catalog_table.isTemporary for catalog_table in spark.catalog.listTables()
    )


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_replace_writes_data_only_once(spark, table, partition_by):
    def get_bytes_written() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesWritten() for stats in fs_stats)

    df = spark.range(200_000).selectExpr("xxhash64(id) AS id", "id % 3 AS part")
    table.replace(df.limit(5), partition_by)
    bytes_before = get_bytes_written()
    table.replace(df.filter("part > 0"), partition_by)
    assert 0.9 < (get_bytes_written() - bytes_before) / table.size() < 1.1
    assert spark.read.parquet(table.location.uri).count() == 133_333


def test_replace_preserves_column_metadata_and_accepts_empty_input(spark, table):
    tagged_df = spark.range(2).select(
        F.col("id").alias("a b.c", metadata={"categorical": True})
    )
    table.replace(spark.range(3))
    for df in (tagged_df, tagged_df.filter("`a b.c` < 0")):
        table.replace(df)
        assert table.read().schema["a b.c"].metadata == {"categorical": True}
        assert_rows_equal(table.read(), df.collect())


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_task_retries_write_each_row_exactly_once(spark, table, partition_by):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    df = spark.range(0, 50_000, numPartitions=2).withColumn("part", F.col("id") % 7)
    for _ in range(2):
        table.replace(df.mapInArrow(fail_first_attempt, df.schema), partition_by)
        assert_rows_equal(
            table.read().selectExpr("count(id)", "count(DISTINCT id)"),
            [(50_000, 50_000)],
        )


def test_partially_written_table_is_unreadable_until_replaced(spark, table, tmp_path):
    table.replace(spark.range(3))
    (tmp_path / "table" / "_temporary").mkdir()
    with pytest.raises(TableNotFoundError, match="stopped"):
        read_table(spark, table.location.uri)
    table.replace(spark.range(1))
    assert table.read().count() == 1


def test_interrupted_repartitioning_keeps_one_complete_staged_copy(
    spark, table, tmp_path
):
    class InterruptedTable(Table):
        def _write(self, df, partitioning):
            raise KeyboardInterrupt

    table.replace(spark.range(3))
    df = spark.range(7).withColumn("part", F.col("id") % 2)
    for _ in range(3):
        with pytest.raises(KeyboardInterrupt):
            InterruptedTable(spark, table.location.uri).replace(df, "part")
    (staging_dir,) = tmp_path.glob("_table.*")
    assert read_table(spark, str(staging_dir)).count() == 7
    table.replace(df, "part")
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


def test_read_fails_when_partition_is_missing(spark, table, tmp_path):
    table.replace(spark.range(7).withColumn("part", F.col("id") % 2), "part")
    simulate_interrupted_partition_swap(tmp_path / "table")
    with pytest.raises(TableNotFoundError, match="part=0"):
        table.read()


def test_replace_rejects_directory_containing_other_tables(spark, tmp_path):
    pq.write_table(pa.table({"code": [1]}), tmp_path / "municipalities.parquet")
    with pytest.raises(UnsafeTargetError):
        Table(spark, str(tmp_path)).replace(spark.range(1))


@pytest.mark.parametrize("name", ["notes.txt", "data.csv"])
def test_replace_rejects_target_with_non_parquet_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep me")
    for target in (tmp_path, tmp_path / name):
        with pytest.raises(UnsafeTargetError):
            Table(spark, str(target)).replace(spark.range(1))
    assert [path.name for path in tmp_path.iterdir()] == [name]


def test_rejects_overlapping_paths(spark):
    check_no_path_overlap(spark, "/a/cases", "/a/cases.parquet")
    for target in ("/a/cases", "file:/a/cases/", "/a/b/../cases", "/a", "/a/cases/new"):
        with pytest.raises(UnsafeTargetError):
            check_no_path_overlap(spark, target, "/a/cases")


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(spark, table):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    schema = "month date, value int"
    table.replace(
        frame(spark, schema, (january, 1), (february, 2), (march, 3), (None, 4)),
        "month",
    )
    january_file = (
        table.read()
        .filter(F.col("month") == january)
        .select(F.input_file_name())
        .first()[0]
    )

    table.replace_partitions(
        frame(spark, schema, (february, 5)), [february, march, None]
    )
    assert_rows_equal(table.read(), [(january, 1), (february, 5)])
    assert january_file in table.read().inputFiles()
    assert_rows_equal(
        spark.read.parquet(table.location.uri).select("value"), [(1,), (5,)]
    )

    table.replace_partitions(frame(spark, schema), [january, february])
    assert (table.read().count(), table.read().columns) == (0, ["month", "value"])


def test_supports_paths_with_spaces_and_accents(spark, tmp_path):
    table = Table(spark, str(tmp_path / "casos de São Paulo"))
    table.replace(frame(spark, "year int, value int", (2024, 1)), partition_by="year")
    assert_rows_equal(read_table(spark, table.location.uri), [(2024, 1)])
    assert table.size() > 0
    table.replace(spark.range(1))
    assert_rows_equal(read_table(spark, table.location.uri), [(0,)])
    assert [path.name for path in tmp_path.iterdir()] == ["casos de São Paulo"]


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    if spark.conf.get(scratch.CHECKPOINT_SETTING, None) is None:
        pytest.skip("this session names no shared folder")
    checkpoint_dir = Location(spark, spark.conf.get(scratch.CHECKPOINT_SETTING))
    files = scratch.materialize(spark.range(3), "rows").inputFiles()
    assert files and all(
        Location(spark, file).uri.startswith(f"{checkpoint_dir}/") for file in files
    )


def test_scope_deletes_only_its_own_scratch_files(spark):
    outer_df = scratch.materialize(spark.range(3), "rows")
    with scratch.scope(spark):
        scoped_df, count = scratch.materialize_with_count(spark.range(5), "rows")
        files = [Path(file.removeprefix("file:")) for file in scoped_df.inputFiles()]
    assert count == 5 and files and not any(file.exists() for file in files)
    assert outer_df.count() == 3
    assert (
        scratch.materialize_with_count(outer_df.filter("id < 0").distinct(), "rows")[1]
        == 0
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="other", getCheckpointDir=lambda: None
    )
    with pytest.raises(CaseloadError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "rows"
        )


def test_writing_few_partitions_avoids_sort_without_session_config(
    spark, table, configure
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    configure(config_key, 4)
    spark.conf.unset(config_key)
    df = spark.range(30).withColumn("part", F.col("id") % 3)
    with executed_plans(spark) as plans:
        table.replace(df, partition_by="part")
        table.replace(df, partition_by="part")
        table.replace(df.union(df))
    assert len(plans) >= 3 and not any("Sort" in plan for plan in plans)
    assert table.read().count() == 60 and spark.conf.get(config_key, None) is None
