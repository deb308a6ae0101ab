"""Streaming jobs that track case outcomes, retracting results after late messages or corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseload import dictionary
from caseload.functions import cohorts
from caseload.functions.sqltext import literal
from caseload.operators import skew
from caseload.operators.rows import dedup_by_key
from caseload.plans.loading import messages
from caseload.plans.loading.messages import KEY, ORDER_COLUMNS
from caseload.sources import buckets, scratch
from caseload.sources.table import Table
from caseload.streaming.feed import Feed, cached, get_latest_per_case

_CUTOFF_FILE = "_listed_before"


def _fields(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Select and cast the given columns of messages that have a case key."""
    return messages.convert_core_fields(
        messages.normalize_case_key(
            raw_df.select(KEY, *ORDER_COLUMNS, "tp_oper", *columns)
        )
    )


def severity_by_comorbidity(
    feed: Feed, target: str, diagnosis: str = dictionary.COVID
) -> StreamingQuery:
    """Maintain the national report, counting each case once based on its latest message.

    The state store holds each case's contribution, and a narrow companion table lists the eligible
    cases. Each batch recomputes the subtotals of the buckets it touches, and the report sums over
    all buckets. Counts are recomputed rather than adjusted, so a replay cannot double count.
    """
    report_table = Table(feed.spark, target)
    cases_table = report_table.companion("cases")
    subtotals_table = report_table.companion("subtotals")

    def get_case_states(raw_df: DataFrame) -> DataFrame:
        is_eligible = messages.is_admitted_upsert() & F.col("classi_fin").eqNullSafe(
            diagnosis
        )
        required_cols = (
            "hospital",
            "classi_fin",
            *cohorts.SEVERITY_COLUMNS,
            *dictionary.COMORBIDITIES,
        )
        severity_df = _fields(raw_df, *required_cols).select(
            KEY,
            *ORDER_COLUMNS,
            F.when(is_eligible, cohorts.comorbidity_bucket()).alias("n_comorbidades"),
            cohorts.in_icu().alias("in_icu"),
            cohorts.died().alias("died"),
        )
        return get_latest_per_case(severity_df).drop(*ORDER_COLUMNS)

    def process_batch(batch_df: DataFrame) -> None:
        eligible_df = batch_df.filter("n_comorbidades IS NOT NULL")
        _refresh_bucket_counts(
            subtotals_table,
            cases_table,
            buckets.upsert(cases_table, batch_df.select(KEY), eligible_df),
        )
        report_df = (
            subtotals_table.read()
            .groupBy("n_comorbidades")
            .agg(
                F.expr("sum(cases) AS total_casos"),
                F.expr("sum(icu) / sum(cases) AS taxa_uti"),
                F.expr("sum(deaths) / sum(cases) AS taxa_letalidade"),
            )
        )
        buckets.overwrite_report(report_table, report_df)

    return feed.keep_current(get_case_states, process_batch, target, [cases_table])


def _refresh_bucket_counts(
    subtotals_table: Table, cases_table: Table, changed_buckets: list[int]
) -> None:
    """Recompute the counts of the changed buckets, or of all buckets if no subtotals exist."""
    bucket = F.col(buckets.BUCKET_COLUMN).alias("bucket")
    counts_df = (
        cases_table.read_state()
        .groupBy(bucket, "n_comorbidades")
        .agg(
            F.expr("count(1) AS cases"),
            F.expr("count_if(in_icu) AS icu"),
            F.expr("count_if(died) AS deaths"),
        )
    )
    if subtotals_table.exists():
        is_changed = buckets.in_buckets(changed_buckets, "bucket")
        counts_df = counts_df.filter(is_changed).unionByName(
            subtotals_table.read().filter(~is_changed)
        )
    # At most four rows per bucket. Write a single file so the table is never partially present.
    subtotals_table.replace(counts_df.repartition(1))


def outcome_changes(feed: Feed, target: str) -> StreamingQuery:
    """Maintain a table of the messages that set, correct or clear a case's outcome.

    A late message can sort before a no-op message and turn it into a change, so the outcome of
    every message is retained. This history lives in a companion table because one case may have too
    many messages for a state store entry. Each batch recomputes the changes of its own cases.
    """
    changes_table = Table(feed.spark, target)
    history_table = changes_table.companion("messages")

    def extract_outcomes(raw_df: DataFrame) -> DataFrame:
        outcome = F.when(~messages.is_withdrawal(), F.col("evolucao")).alias(
            "new_outcome"
        )
        return _fields(raw_df, "evolucao").select("rev_id", KEY, "changed_at", outcome)

    def process_batch(batch_df: DataFrame) -> None:
        buckets.create_table_if_missing(history_table, batch_df, KEY)
        with cached(batch_df.select(KEY).distinct()) as keys_df:
            key_batch = buckets.KeyBatch(history_table, keys_df)
            history_df = dedup_by_key(
                key_batch.stored().unionByName(batch_df), ["rev_id"]
            )
            history_df, row_count = scratch.materialize_with_count(
                history_df, "messages"
            )
            key_batch.replace_by(history_df)
            buckets.upsert(
                changes_table,
                keys_df,
                _get_outcome_transitions(
                    history_df, skew.detect_hot_keys(history_df, [KEY], row_count)
                ),
            )

    return feed.keep_current(
        extract_outcomes, process_batch, target, [changes_table, history_table]
    )


def _get_outcome_transitions(
    history_df: DataFrame, hot_keys: skew.HotKeys
) -> DataFrame:
    """Filter complete case histories to messages whose outcome differs from the previous one."""
    lag_columns = {"old_outcome": "new_outcome"}
    lagged_df = skew.with_window_columns(
        history_df, [KEY], ORDER_COLUMNS, previous=lag_columns, hot=hot_keys
    )
    death_code = literal(dictionary.DEATH)
    return lagged_df.filter("NOT old_outcome <=> new_outcome").selectExpr(
        "rev_id",
        KEY,
        "changed_at",
        "old_outcome",
        "new_outcome",
        f"int(new_outcome <=> {death_code}) - int(old_outcome <=> {death_code}) AS death_delta",
    )


def overdue_cases(feed: Feed, target: str, days: int = 60) -> StreamingQuery:
    """Maintain a table of admitted cases that have no outcome `days` days after being opened.

    The current time is the feed's maximum event time (`changed_at`). The state store holds it along
    with each case's first event time and latest message, and a companion table holds all open
    cases. Each batch updates the cases it touches and those that became overdue as time advanced.
    """
    overdue_table = Table(feed.spark, target)
    open_table = overdue_table.companion("open")
    location = overdue_table.location

    def get_case_states(raw_df: DataFrame) -> DataFrame:
        selected_df = raw_df.select(
            KEY, *ORDER_COLUMNS, "tp_oper", "hospital", "evolucao", "co_uni_not"
        )
        is_open = messages.is_admitted_upsert() & F.col("evolucao").isNull()
        # Also group every message under an empty sentinel key, which tracks the max event time.
        group_keys = F.expr(f"explode(array_distinct(array(coalesce({KEY}, ''), '')))")
        return (
            messages.convert_core_fields(selected_df)
            .withColumn(KEY, group_keys)
            .groupBy(KEY)
            .agg(
                F.min("changed_at").alias("opened_at"),
                F.max(
                    F.struct(*ORDER_COLUMNS, is_open.alias("is_open"), "co_uni_not")
                ).alias("latest"),
            )
        )

    def process_batch(batch_df: DataFrame) -> None:
        cases_df = batch_df.filter(F.col(KEY) != "")
        open_df = cases_df.filter("latest.is_open").select(
            KEY, "opened_at", "latest.rev_id", "latest.co_uni_not"
        )
        buckets.upsert(open_table, cases_df.select(KEY), open_df)

        saved_cutoff = (
            location.read_text(_CUTOFF_FILE) if location.has(_CUTOFF_FILE) else ""
        )
        previous_cutoff = F.lit(saved_cutoff).try_cast("timestamp_ntz")
        batch_cutoff = F.expr(f"max(latest.changed_at) - INTERVAL {days} DAYS")
        cutoff = (
            batch_df.agg(
                F.greatest(batch_cutoff, previous_cutoff).cast("string")
            ).first()[0]
            or ""
        )
        is_overdue = F.col("opened_at") < F.lit(cutoff).try_cast("timestamp_ntz")
        is_new = previous_cutoff.isNull() | (F.col("opened_at") >= previous_cutoff)
        overdue_df = (
            open_table.read()
            .filter(is_new)
            .unionByName(open_df)
            .filter(is_overdue)
            .distinct()
        )
        overdue_df = scratch.materialize(overdue_df, "due")
        buckets.upsert(
            overdue_table,
            overdue_df.select(KEY).union(cases_df.select(KEY)),
            overdue_df,
        )
        location.write_text(_CUTOFF_FILE, cutoff)

    return feed.keep_current(
        get_case_states, process_batch, target, [overdue_table, open_table]
    )
