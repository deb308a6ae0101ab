"""Test the similarity searches against equivalent SQL queries that compare every pair."""

import random

import pytest

from caseload.llm import queries
from caseload.twins import get_equivalent_sql
from tests.llm.corpus import prose, table, write_edge_case_embeddings
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory) -> str:
    """Write edge-case embeddings and texts: blank, short, case variants and a near-duplicate chain."""
    data_dir = tmp_path_factory.mktemp("corpus")
    words = prose(random.Random(2), 200).split()
    chain = [" ".join(words[start : start + 100]) for start in range(100, 0, -10)]
    texts = [
        None,
        "",
        " \n",
        " \n",
        "One two",
        "one\tTWO",
        "É",
        "é",
        "a " * 5,
        "a " * 9,
        *chain,
    ]
    docs_df = table(spark, "doc_id long, text string", list(enumerate(texts)))
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    write_edge_case_embeddings(spark, data_dir)
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize(
    "query", [queries.nearest_vectors, queries.near_duplicate_classes]
)
def test_query_matches_equivalent_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), get_equivalent_sql(query), data_dir)
