"""Full loads that overwrite the case table, and an audit of the written table."""

import logging
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.sqltext import literal, quote
from caseload.layout import NOTIFICATIONS, Layout
from caseload.operators.columns import require_columns, replace_columns
from caseload.operators.rows import dedup_by_key, union_all
from caseload.plans.loading import cleaning, quarantine
from caseload.sources import scratch
from caseload.sources.files import check_no_path_overlap
from caseload.sources.parquet import read_export, scan_parquet
from caseload.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSummary:
    """Metrics read back from the written table, and the null percentage of each dropped column."""

    rows: int
    columns: int
    size_bytes: int
    dropped: Mapping[str, float]


def load_cases(
    spark: SparkSession, source: str, target: str, layout: Layout = NOTIFICATIONS
) -> LoadSummary:
    """Read and prepare a raw export, then overwrite the case table at `target`.

    The target may be any Parquet table and is rewritten as plain Parquet. All errors propagate.
    The existing table is kept until the write completes, and a rerun needs no clean-up.
    """
    check_no_path_overlap(spark, target, source)
    return store_cases(scan_parquet(spark, source), Table(spark, target), layout)


def load_cases_with_quarantine(
    spark: SparkSession,
    source: str,
    target: str,
    validation_path: str,
    layout: Layout = NOTIFICATIONS,
) -> LoadSummary:
    """Like `load_cases`, but quarantine invalid records in the table at `validation_path`."""
    check_no_path_overlap(spark, target, source, validation_path)
    check_no_path_overlap(spark, validation_path, source)
    validation_table = Table(spark, validation_path)
    quarantine.validate_and_store_records(scan_parquet(spark, source), validation_table)
    return store_cases(
        quarantine.read_accepted_records(validation_table), Table(spark, target), layout
    )


def store_cases(
    export_df: DataFrame, table: Table, layout: Layout = NOTIFICATIONS
) -> LoadSummary:
    """Like `load_cases`, but take the export as a DataFrame."""
    with scratch.scope(table.spark):
        prepared = cleaning.prepare_table(export_df, layout, store_repeats=True)
        table.replace(prepared.rows)
    return _build_load_summary(table, prepared.dropped)


def _build_load_summary(table: Table, dropped: Mapping[str, float]) -> LoadSummary:
    df = table.read()
    summary = LoadSummary(df.count(), len(df.columns), table.size(), dropped)
    log.info(
        "Stored %d rows and %d columns (%.2f MiB) at %s",
        summary.rows,
        summary.columns,
        summary.size_bytes / 2**20,
        table.location,
    )
    return summary


def audit_table(table: Table) -> DataFrame:
    """List each column's position and type, with the table's row count, column count and size."""
    df = table.read()
    column_structs = ", ".join(
        f"({literal(column.name)}, {position}, {literal(column.dataType.simpleString())})"
        for position, column in enumerate(df.schema, start=1)
    )
    return df.agg(F.count("*").alias("row_count")).selectExpr(
        f"inline(array({column_structs})) AS (column_name, position, data_type)",
        "row_count",
        f"{len(df.columns)} AS column_count",
        f"{table.size()}L AS table_bytes",
    )


def load_years(
    spark: SparkSession,
    sources: Mapping[int, str],
    target: str,
    layout: Layout = NOTIFICATIONS,
) -> LoadSummary:
    """Load yearly exports, whose schemas may differ, into one table partitioned by year.

    Columns are matched by name and none are dropped. If a key appears in several exports, the
    record from the latest year is kept.
    """
    check_no_path_overlap(spark, target, *sources.values())
    exports = {
        year: read_export(spark, sources[year])
        for year in sorted(sources, reverse=True)
    }
    for year, names in find_missing_columns(exports).items():
        log.warning(
            "The %d export lacks %d columns: %s", year, len(names), ", ".join(names)
        )
    table = Table(spark, target)
    table.replace(combine_years(exports, layout), partition_by="export_year")
    return _build_load_summary(table, {})


def find_missing_columns(exports: Mapping[int, DataFrame]) -> dict[int, list[str]]:
    """Map each year to the columns found only in other exports, omitting years that lack none."""
    all_columns = dict.fromkeys(name for df in exports.values() for name in df.columns)
    missing_by_year = {
        year: sorted(all_columns.keys() - set(df.columns))
        for year, df in exports.items()
    }
    return {year: names for year, names in missing_by_year.items() if names}


def combine_years(
    exports: Mapping[int, DataFrame], layout: Layout = NOTIFICATIONS
) -> DataFrame:
    """Union and clean the yearly raw exports, adding an `export_year` column."""
    typed_by_year = {}
    for year, export_df in exports.items():
        require_columns(export_df, [layout.key, layout.admitted], f"the {year} export")
        typed_by_year[year] = cleaning.convert_types(export_df, layout)

    # Cast a column to string if its type differs between years and no conversion rule applies.
    types_by_column = defaultdict(set)
    for df in typed_by_year.values():
        for name, data_type in df.dtypes:
            types_by_column[name].add(data_type)
    string_casts = {
        name: f"CAST({quote(name)} AS STRING)"
        for name in types_by_column
        if len(types_by_column[name]) > 1
    }

    yearly_dfs = (
        replace_columns(
            df,
            {name: string_casts[name] for name in df.columns if name in string_casts},
        )
        .withColumn("_order", cleaning.dedup_priority(df, layout))
        .withColumn("export_year", F.lit(year))
        for year, df in typed_by_year.items()
    )
    combined_df = cleaning.mark_layout_categoricals(
        union_all(yearly_dfs, fill_missing=True), layout
    )
    deduped_df = dedup_by_key(
        combined_df, [layout.key], [F.desc("export_year"), "_order"]
    ).drop("_order")
    return cleaning.normalize_admitted_records(deduped_df, layout)
