"""Small synthetic corpora with the edge cases that every operator must handle."""

import random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENT_SCHEMA, prose, table


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, and duplicates."""
    rng = random.Random(1)
    duplicate_row = (6, prose(rng, 40), "en", "b")
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\n ", "en", None),
        (4, "Één  WORD\u00a0here\n\n日本語 🙂", "nl", "é"),
        (5, prose(rng, 30_000), "en", "b"),
        duplicate_row,
        duplicate_row,
        (None, prose(rng, 20), "en", "a"),
        (7, "one", "en", "Z"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession, odd_rows: list[tuple]) -> DataFrame:
    """Return the edge-case rows plus columns whose names collide with those the operators use."""
    colliding_names = (
        "size score ids n_tokens entry copies place rows kept component_id n_shingles tree "
        "fingerprint in_target tokenizer counts taken target toxic"
    )
    extra_columns = dict.fromkeys(colliding_names.split(), F.lit("extra"))
    return table(spark, DOCUMENT_SCHEMA, odd_rows).withColumns(extra_columns)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, [])
