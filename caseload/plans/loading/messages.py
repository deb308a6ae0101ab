"""Schema and helpers for change feed messages, which create, update or withdraw a case.

Messages can be late, out of order or duplicated. The case key is the normalised notification
number, and each case's messages are ordered by edit time and then by revision ID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from caseload import dictionary
from caseload.functions import text
from caseload.layout import NOTIFICATIONS
from caseload.operators.convert import normalize_strings
from caseload.operators.rows import dedup_by_key
from caseload.plans.loading.cleaning import convert_types

KEY = NOTIFICATIONS.key
ORDER_COLUMNS = ("changed_at", "rev_id")

SCHEMA = StructType(
    [
        StructField("rev_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        StructField("tp_oper", StringType()),
        *(StructField(name, StringType()) for name in dictionary.CORE_FIELDS),
    ]
)


def normalize_case_key(raw_df: DataFrame) -> DataFrame:
    """Normalise the case key and drop records where it is null or blank."""
    return raw_df.withColumn(KEY, F.expr(text.normalize(KEY))).filter(F.col(KEY) != "")


def convert_core_fields(raw_df: DataFrame) -> DataFrame:
    """Convert and normalise the core fields present, leaving the operation code unchanged."""
    return normalize_strings(convert_types(raw_df), exclude=["tp_oper"])


def latest(raw_df: DataFrame) -> DataFrame:
    """Return the latest message for each case, converting types only after deduplication."""
    return convert_core_fields(
        dedup_by_key(
            normalize_case_key(raw_df), [KEY], [F.desc(name) for name in ORDER_COLUMNS]
        )
    )


def is_withdrawal() -> Column:
    return F.col("tp_oper") == dictionary.WITHDRAWN


def is_admitted_upsert() -> Column:
    """Return whether a typed message upserts an admitted case into the case table; never null."""
    return ~is_withdrawal() & F.col(NOTIFICATIONS.admitted).eqNullSafe(True)
