"""Fuzzy linkage on demographic and clinical fields, for records that share no identifier.

Birth date, sex, residence and onset alone are not selective enough: in a large city, many infants
agree on all four. Admission date and symptom pattern are therefore compared too. Two records match
if they agree on five of the six fields and the sixth is similar or missing, which tolerates one
typo or missing value per pair.

Candidate pairs are never enumerated. Each record gets one match key on all fields and six
leave-one-out keys. Similarity is not transitive, so the first record with a key cannot represent
the others. Instead, the distinct values of the excluded field are assigned to overlapping blocks,
such that two values share a block if and only if they are similar. The first record in a block can
then represent the whole block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.dictionary import IDENTIFIERS, SYMPTOMS
from caseload.functions import parsing, text
from caseload.functions.sqltext import literal
from caseload.operators import sieve, skew
from caseload.plans.linkage.identifiers import (
    link_duplicate_cases,
    normalized_identifier_exprs,
)
from caseload.sources import scratch

# Personal fields must be non-null to agree. For clinical fields, two nulls also count as agreeing.
PERSONAL_FIELDS = ("birth", "sex", "residence", "onset")
CLINICAL_FIELDS = ("admission", "symptoms")
MATCH_FIELDS = PERSONAL_FIELDS + CLINICAL_FIELDS

# A group is the records that share a match key, identified by its first record. The value keys
# subdivide a group by the value of the excluded field.
_GROUP_KEYS = ("left_out", "group_seq")
_VALUE_KEYS = (*_GROUP_KEYS, "value")


def _date_blocks_sql(max_days: int) -> str:
    """Return SQL for blocking keys shared by dates at most `max_days` apart."""
    return f"transform(sequence(0, {max_days}), n -> string(unix_date(try_cast(value AS DATE)) + n))"


def _edit_distance_blocks_sql(max_edits: int) -> str:
    """Return SQL for blocking keys shared by equal-length strings at most `max_edits` edits apart.

    At equal length, every deletion is paired with an insertion. Deleting a character from both
    strings therefore counts as two edits, and masking the same position in both counts as one.
    """
    block_exprs = []
    for num_deletions in range(max_edits // 2 + 1):
        variants = "array(value)"
        for replacement in [""] * num_deletions + ["?"] * (
            max_edits - 2 * num_deletions
        ):
            edited = f"overlay(t PLACING {literal(replacement)} FROM i FOR 1)"
            single_edits = f"transform(sequence(1, length(t)), i -> {edited})"
            variants = (
                f"array_distinct(flatten(transform({variants}, t -> {single_edits})))"
            )
        block_exprs.append(variants)
    return f"concat({', '.join(block_exprs)})"


# Two non-null values of a field are considered similar if they share one of these blocking keys.
BLOCKING_EXPRS = {
    "birth": _edit_distance_blocks_sql(2),
    "sex": "array(value)",
    "residence": "array(left(value, 2))",
    "onset": _date_blocks_sql(7),
    "admission": _date_blocks_sql(30),
    "symptoms": _edit_distance_blocks_sql(3),
}


def _build_match_profiles(export: DataFrame) -> DataFrame:
    symptom_codes = ", ".join(
        f"if({name} IN ('1', '2'), {name}, '-')" for name in SYMPTOMS
    )
    field_exprs = {
        "birth": f"string({parsing.to_date('dt_nasc')})",
        "sex": "if(cs_sexo IN ('1', '2'), cs_sexo, NULL)",
        "residence": text.normalize_identifier("co_mun_res"),
        "onset": f"string({parsing.to_date('dt_sin_pri')})",
        "admission": f"string({parsing.to_date('dt_interna')})",
        "symptoms": f"nullif(concat({symptom_codes}), {literal('-' * len(SYMPTOMS))})",
        "age": f"concat({parsing.to_int('string(nu_idade_n)')}, '/', {text.strip('tp_idade')})",
    }
    aliased_exprs = (f"{sql} AS {name}" for name, sql in field_exprs.items())
    return export.selectExpr("src_seq", *normalized_identifier_exprs(), *aliased_exprs)


def _match_key_sql(excluded_field: str) -> str:
    """Return SQL for a match key that omits at most one field; null if a required field is null."""
    parts = [literal(excluded_field)]
    for field in MATCH_FIELDS:
        # When a personal field is excluded, symptoms must be non-null to count as agreeing.
        is_required = field in PERSONAL_FIELDS or (
            field == "symptoms" and excluded_field in PERSONAL_FIELDS
        )
        if field != excluded_field:
            parts.append(field if is_required else f"coalesce({field}, '')")
    if excluded_field == "birth":
        parts.append("age")
    return f"concat({', chr(31), '.join(parts)})"


def _shuffle_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str = "src_seq",
    hot: skew.HotKeys | None = None,
) -> DataFrame:
    """Inner join without broadcasting either side, since both grow with the export.

    Spark estimates size from the compressed files, and does not account for each row exploding into
    seven match keys or hundreds of blocks.
    """
    return skew.join(df, lookup.hint("merge"), keys, "inner", [spread_by], hot)


def _filter_shared_keys(
    df: DataFrame, keys: Sequence[str], first_col: str, *aggs: Column
) -> DataFrame:
    """Keep rows whose key has multiple records, adding its lowest `src_seq` as `first_col`."""
    groups = df.groupBy(*keys).agg(
        F.min("src_seq").alias(first_col), F.max("src_seq").alias("last_seq"), *aggs
    )
    duplicate_keys = groups.filter(f"{first_col} < last_seq").drop("last_seq")
    return _shuffle_join(df, duplicate_keys, keys)


def _build_group_members(profiles: DataFrame) -> DataFrame:
    """Return one row per record and shared match key, with the excluded field's `value` or ''.

    `blank_seq` is the first record in the group that has no such value.
    """
    value_exprs = {"none": "''"} | {
        field: f"coalesce({field}, '')" for field in MATCH_FIELDS
    }
    key_structs = ", ".join(
        f"struct({_match_key_sql(name)} AS match_key, {literal(name)} AS left_out, {value} AS value)"
        for name, value in value_exprs.items()
    )
    match_keys = profiles.selectExpr("src_seq", f"inline(array({key_structs}))")
    # Most keys are unique. Pre-filter them by hash to avoid shuffling the long key strings.
    match_keys, _ = sieve.repeated(
        match_keys.filter("match_key IS NOT NULL"), ["match_key"]
    )
    blank_seq = F.expr("min(if(value = '', src_seq, NULL)) AS blank_seq")
    members = _filter_shared_keys(
        scratch.materialize(match_keys, "mentions"),
        ["match_key"],
        "group_seq",
        blank_seq,
    )
    return members.drop("match_key")


def _assign_value_blocks(members: DataFrame) -> DataFrame:
    """Pair the first record of each value with the `first_seq` of each block containing the value.

    A blank matches every value without making those values match each other, so blanks are paired
    separately.
    """
    values = members.groupBy(*_VALUE_KEYS, "blank_seq").agg(
        F.min("src_seq").alias("src_seq")
    )
    targets_sql = "array_compact(array(if(value = '', group_seq, src_seq), blank_seq))"
    self_and_blank_links = values.selectExpr(
        *_VALUE_KEYS, "src_seq", f"explode({targets_sql}) AS first_seq"
    )

    non_blank = values.filter("value != ''")
    candidates = scratch.materialize(
        _filter_shared_keys(non_blank, _GROUP_KEYS, "known_seq"), "values"
    )
    when_clauses = " ".join(
        f"WHEN {literal(field)} THEN {sql}" for field, sql in BLOCKING_EXPRS.items()
    )
    blocks = candidates.selectExpr(
        *_VALUE_KEYS, "src_seq", f"explode(CASE left_out {when_clauses} END) AS block"
    )
    block_links = _filter_shared_keys(
        blocks, [*_GROUP_KEYS, "block"], "first_seq"
    ).drop("block")
    return self_and_blank_links.unionByName(block_links).distinct()


def _build_match_links(profiles: DataFrame) -> DataFrame:
    """Link each `src_seq` to a lower matching `first_seq`, preserving all-pairs connectivity."""
    members = scratch.materialize(_build_group_members(profiles), "members")
    value_links = scratch.materialize(_assign_value_blocks(members), "near")
    earliest = value_links.groupBy(*_VALUE_KEYS).agg(
        F.min("first_seq").alias("first_seq")
    )
    member_links = _shuffle_join(members, earliest, _VALUE_KEYS)
    ordered_value_links = value_links.selectExpr(
        "greatest(src_seq, first_seq)", "least(src_seq, first_seq)"
    )
    links = member_links.select("src_seq", "first_seq").union(ordered_value_links)
    return links.filter("src_seq > first_seq").distinct()


def link_cases_without_ids(export: DataFrame) -> DataFrame:
    """Find records that match an earlier record without sharing an identifier with it.

    For each match key, a record is paired with its earliest match (`matched_seq`), and the first
    record of each value is also paired with the first record of each of its blocks. Pairs that share
    an identifier are already known and are excluded. Together with those, the returned pairs connect
    any two matching records.

    `differs_in` names the one field on which the pair disagrees, or is null if all six agree.
    `already_linked` is true if the pair is transitively linked by identifiers through other records.
    """
    clusters = (
        link_duplicate_cases(export).select("src_seq", "cluster_id").hint("merge")
    )
    profiles = scratch.materialize(
        _build_match_profiles(export).join(clusters, "src_seq"), "profiles"
    )
    links = scratch.materialize(_build_match_links(profiles), "links")

    earlier = profiles.select(
        F.col("src_seq").alias("first_seq"), F.struct("*").alias("earlier")
    )
    pairs = _shuffle_join(links, earlier, ["first_seq"])
    # A late record with a blank is paired with every earlier value, so `src_seq` can be skewed too.
    hot = skew.detect_hot_keys(links, ["src_seq"])
    pairs = _shuffle_join(pairs, profiles, ["src_seq"], "first_seq", hot)
    shares_identifier = " OR ".join(f"{name} = earlier.{name}" for name in IDENTIFIERS)
    differences = ", ".join(
        f"if({field} <=> earlier.{field}, NULL, {literal(field)})"
        for field in MATCH_FIELDS
    )
    return pairs.filter(f"({shares_identifier}) IS NOT TRUE").selectExpr(
        "src_seq",
        "first_seq AS matched_seq",
        "nu_notific",
        "earlier.nu_notific AS matched_nu_notific",
        f"coalesce({differences}) AS differs_in",
        "cluster_id = earlier.cluster_id AS already_linked",
    )
