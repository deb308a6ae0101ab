"""Case history from the change feed: SCD Type 2 versions, point-in-time snapshots and diffs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload import dictionary
from caseload.functions import dates
from caseload.functions.sqltext import literal
from caseload.operators import skew
from caseload.operators.rows import dedup_by_key
from caseload.plans.loading import messages
from caseload.plans.loading.messages import KEY

_TRACKED_FIELDS = sorted(name for name in dictionary.CORE_FIELDS if name != KEY)


def revision_history(revisions: DataFrame) -> DataFrame:
    """Return every version of each case, with all its fields and its validity interval.

    A version is valid from its edit time (`valid_from`) until the case's next message (`valid_to`),
    which may be a withdrawal. Tied edit times produce zero-length intervals. The intervals are
    computed on a four-column projection, so full records are shuffled only once, by `rev_id`, for
    both the deduplication and the join.
    """
    keyed_df = messages.normalize_case_key(revisions)
    intervals = skew.with_window_columns(
        keyed_df.select(KEY, *messages.ORDER_COLUMNS, "tp_oper").distinct(),
        [KEY],
        messages.ORDER_COLUMNS,
        running={"version": (~messages.is_withdrawal()).cast("int")},
        following={"valid_to": "changed_at"},
        hot=skew.detect_hot_keys(keyed_df, [KEY]),
    ).select("rev_id", "version", "valid_to")
    records = messages.convert_core_fields(keyed_df.filter(~messages.is_withdrawal()))
    return (
        dedup_by_key(records, ["rev_id"], ["received_at"])
        .join(intervals, "rev_id")
        .selectExpr(
            KEY,
            "int(version) AS version",
            "rev_id",
            "changed_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
            *_TRACKED_FIELDS,
        )
    )


def cases_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the admitted cases, for reproducing past reports."""
    as_of_lit = dates.date_literal(as_of)
    is_valid = (F.col("valid_from") <= as_of_lit) & (
        F.col("is_current") | (F.col("valid_to") > as_of_lit)
    )
    return history.filter(is_valid & F.col("hospital"))


def export_diff(export_df: DataFrame, revisions: DataFrame) -> DataFrame:
    """Classify each case in the feed as new, withdrawn, changed or same relative to the export.

    The latest message is compared with the first export record for its key after type conversion,
    so the same date in a different format is not a change. Both sides are deduplicated by key
    during the shuffle, and the join reuses that partitioning.
    """
    records = messages.normalize_case_key(
        export_df.select("src_seq", KEY, *_TRACKED_FIELDS)
    )
    old_df = messages.convert_core_fields(
        dedup_by_key(records, [KEY], ["src_seq"])
    ).alias("old")
    new_df = messages.latest(revisions).alias("new")

    diff_exprs = (
        f"if(old.{name} <=> new.{name}, NULL, {literal(name)})"
        for name in _TRACKED_FIELDS
    )
    compared_df = new_df.join(old_df, KEY, "left").withColumn(
        "differing", F.expr(f"concat_ws(',', {', '.join(diff_exprs)})")
    )
    change_type = (
        F.when(messages.is_withdrawal(), "withdrawn")
        .when(F.col("src_seq").isNull(), "new")
        .when(F.col("differing") != "", "changed")
        .otherwise("same")
    )
    return compared_df.withColumn("change", change_type).selectExpr(
        KEY,
        "rev_id",
        "src_seq",
        "change",
        "if(change = 'changed', differing, NULL) AS changed_fields",
    )


def field_corrections(history: DataFrame) -> DataFrame:
    """Count how often each field is `filled`, `changed` or `cleared` between consecutive versions.

    Together with `mean_days` between the versions, this shows which fields in a recent report are
    still subject to revision, and for how long. The self-join key (case, version) is unique, so
    cases with many versions do not cause skew.
    """
    previous_df = history.withColumn("version", F.col("version") + 1)
    version_pairs = history.alias("new").join(
        previous_df.alias("old"), [KEY, "version"]
    )
    edit_structs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, ({literal(name)} AS field,"
        f" old.{name} IS NULL AS was_null, new.{name} IS NULL AS is_null))"
        for name in _TRACKED_FIELDS
    )
    edits_df = version_pairs.selectExpr(
        "datediff(new.valid_from, old.valid_from) AS days",
        f"inline(array({edit_structs}))",
    )
    return (
        edits_df.filter("field IS NOT NULL")
        .groupBy("field")
        .agg(
            F.count_if("was_null").alias("filled"),
            F.expr("count_if(NOT was_null AND NOT is_null) AS changed"),
            F.count_if("is_null").alias("cleared"),
            F.avg("days").alias("mean_days"),
        )
    )
