"""Profile raw exports to show how they will be loaded and what data will be silently lost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructField, StructType

from caseload import dictionary
from caseload.functions.dates import month_start
from caseload.functions.sqltext import is_in, literal, quote
from caseload.layout import NOTIFICATIONS, Layout
from caseload.operators import profile
from caseload.operators.columns import lowercase_names, stack_columns
from caseload.operators.convert import text_sql
from caseload.operators.rows import create_local_df, union_all
from caseload.plans.loading import cleaning


def check_source_schemas(
    spark: SparkSession,
    schemas: Mapping[str, StructType],
    layout: Layout = NOTIFICATIONS,
) -> DataFrame:
    """List each source's actual and required columns, with the role the layout assigns to each.

    `raw_name` and `position` are null for a required column that is missing.
    """
    rows = []
    for source, schema in schemas.items():
        fields_by_name = dict(
            zip(lowercase_names(schema.names), enumerate(schema, start=1))
        )
        for name in dict.fromkeys([*fields_by_name, *layout.required]):
            position, raw_field = fields_by_name.get(name, (None, None))
            field = StructField(name, raw_field.dataType if raw_field else NullType())
            rows.append(
                {
                    "source": source,
                    "column_name": name,
                    "raw_name": raw_field and raw_field.name,
                    "position": position,
                    "required": name in layout.required,
                    "role": layout.role(field),
                }
            )
    return create_local_df(
        spark,
        rows,
        "source string, column_name string, raw_name string, position int, required boolean, "
        "role string",
    )


def conversion_loss(export: DataFrame, layout: Layout = NOTIFICATIONS) -> DataFrame:
    """Count the null, converted, unknown-coded and unparseable values in each converted column."""
    fields = {c.name: c for c in export.schema if cleaning.conversion_sql(c, layout)}

    def count_unknown_sql(name: str) -> str:
        is_unknown = f"{text_sql(fields[name])} = {literal(dictionary.UNKNOWN)}"
        return f"count_if({is_unknown})" if layout.allows_unknown(name) else "0L"

    metrics = {
        "kind": lambda name: literal(layout.role(fields[name])),
        "filled": lambda name: f"count({quote(name)})",
        "converted": lambda name: f"count({cleaning.conversion_sql(fields[name], layout)})",
        "unknown_code": count_unknown_sql,
    }
    counts_df = profile.aggregate_columns(
        export, list(fields), metrics, scan_width=profile.COLUMNS_PER_SCAN // 2
    )
    return counts_df.selectExpr(
        "column_name",
        "kind",
        "total_rows - filled AS raw_null",
        "converted",
        "unknown_code",
        "filled - converted - unknown_code AS unreadable",
        "try_divide(filled - converted - unknown_code, filled) AS loss_rate",
    )


def unlisted_codes(
    exports: Mapping[str, DataFrame], layout: Layout = NOTIFICATIONS
) -> DataFrame:
    """Count raw codes not listed on the form by source and column, with their share and first row.

    A high share suggests that the code book no longer matches the source. Left undetected, the
    column would be converted to nulls and pruned.
    """
    return union_all(
        _count_unlisted_codes(export, layout).select(F.lit(source).alias("source"), "*")
        for source, export in exports.items()
    )


def _count_unlisted_codes(export: DataFrame, layout: Layout) -> DataFrame:
    code_exprs = {
        c.name: text_sql(c)
        for c in export.schema
        if layout.role(c) in ("flag", "coded")
    }
    unlisted_df = export.selectExpr(
        layout.sequence,
        *(
            f"if({is_in(code_sql, layout.listed_codes(name))}, NULL, {code_sql}) AS {name}"
            for name, code_sql in code_exprs.items()
        ),
    )
    counts_df = (
        stack_columns(unlisted_df, list(code_exprs), keep=[layout.sequence])
        .filter("value IS NOT NULL")
        .groupBy("column_name", F.col("value").alias("code"))
        .agg(F.count("*").alias("row_count"), F.min(layout.sequence).alias("first_seq"))
    )
    non_null_counts_df = profile.aggregate_columns(
        export, list(code_exprs), {"filled": lambda name: f"count({name})"}
    )
    # Safe to broadcast: one row per column, regardless of the size of the export.
    return counts_df.join(F.broadcast(non_null_counts_df), "column_name").selectExpr(
        "column_name", "code", "row_count", "row_count / filled AS share", "first_seq"
    )


def load_funnel(
    export: DataFrame, group_col: str = "sg_uf", layout: Layout = NOTIFICATIONS
) -> DataFrame:
    """Count raw rows by load outcome: dropped as a duplicate, dropped as not admitted, or loaded.

    Duplicates are the raw count minus the deduplicated count, which avoids joining each row back
    to the record retained for its key.
    """
    deduplicated_df = cleaning.convert_types(
        cleaning.deduplicate_records(export, layout).select(group_col, layout.admitted),
        layout,
    )
    stages_df = union_all(
        [
            export.select(group_col, F.lit(True).alias("raw")),
            deduplicated_df.select(
                group_col,
                F.lit(False).alias("raw"),
                F.col(layout.admitted).alias("admitted"),
            ),
        ],
        fill_missing=True,
    )
    return stages_df.groupBy(group_col).agg(
        F.expr("count_if(raw) AS raw_rows"),
        F.expr("count_if(raw) - count_if(NOT raw) AS duplicates"),
        F.expr("count_if(NOT admitted) AS not_admitted"),
        F.expr("count_if(NOT raw AND admitted IS NULL) AS admission_unknown"),
        F.expr("count_if(admitted) AS loaded"),
    )


def null_drift_by_month(export: DataFrame, layout: Layout = NOTIFICATIONS) -> DataFrame:
    """Compare each column's null rate per notification month with its overall null rate.

    `flips` is true where loading that month alone would change whether the column is pruned.
    """
    raw_df = cleaning.validate_export(export, layout)
    notification_date = F.expr(
        cleaning.conversion_sql(raw_df.schema["dt_notific"], layout)
    )
    monthly_df = cleaning.cleaned_null_profile(
        raw_df, layout, {"month": month_start(notification_date)}
    )
    # Window partitions stay small: they hold one row per month, not individual records.
    totals_df = monthly_df.selectExpr(
        "*",
        "sum(null_count) OVER (PARTITION BY column_name) AS all_nulls",
        "sum(total_rows) OVER (PARTITION BY column_name) AS all_rows",
    )
    sparse_in_month = profile.exceeds_pct(
        "null_count", "total_rows", layout.max_null_pct
    )
    sparse_overall = profile.exceeds_pct("all_nulls", "all_rows", layout.max_null_pct)
    return totals_df.select(
        "month",
        "column_name",
        "total_rows",
        "null_pct",
        F.expr("all_nulls * 100D / all_rows AS overall_pct"),
        (sparse_in_month != sparse_overall).alias("flips"),
    )


def column_cardinality(export: DataFrame, precision: int = 13) -> DataFrame:
    """Return each column's exact `non_null` count and HyperLogLog distinct count (~1% error)."""

    def hll_sketch_sql(name: str) -> str:
        # Hash first so the sketch accepts any data type and does not skip empty strings.
        hash_sql = f"if({quote(name)} IS NULL, NULL, xxhash64({quote(name)}))"
        return f"hll_sketch_agg({hash_sql}, {precision})"

    metrics = {
        "non_null": lambda name: f"count({quote(name)})",
        "sketch": hll_sketch_sql,
    }
    sketches_df = (
        profile.aggregate_columns_by_partition(export, export.columns, metrics)
        .groupBy("column_name")
        .agg(
            F.sum("non_null").alias("non_null"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    # Union the sketch with itself, since an unmerged sketch's estimator depends on row order.
    estimate_sql = "hll_sketch_estimate(hll_union(sketch, sketch))"
    columns_df = create_local_df(
        export.sparkSession,
        ({"column_name": name} for name in export.columns),
        "column_name string",
    )
    return columns_df.join(sketches_df, "column_name", "left").selectExpr(
        "column_name",
        "coalesce(non_null, 0) AS non_null",
        f"coalesce({estimate_sql}, 0) AS approx_distinct",
    )


def frequent_values(
    export: DataFrame, columns: Sequence[str], inverse_support: int = 500
) -> DataFrame:
    """Find the heavy hitters in each column, such as placeholder values and hot keys.

    Returns every value with a frequency above `1 / inverse_support`, and none below half that
    threshold. The fixed-size sketches overestimate by at most a quarter of the gap between the two
    bounds, and only the sketches are shuffled.
    """
    top_k = 4 * inverse_support
    max_tracked = 32 * inverse_support
    metrics = {
        "sketch": lambda name: f"approx_top_k_accumulate({quote(name)}, {max_tracked})"
    }
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        profile.aggregate_columns_by_partition(export, columns, metrics)
        .groupBy("column_name")
        .agg(F.sum("total_rows").alias("total_rows"), F.expr(top_k_sql).alias("top"))
        .selectExpr("column_name", "inline(top) AS (value, approx_rows)", "total_rows")
        .filter(f"value IS NOT NULL AND approx_rows * {inverse_support} > total_rows")
    )
