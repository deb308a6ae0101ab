"""Test that each pipeline stage is applied to the full output of the previous stage."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from caseload.llm import mixing, queries
from caseload.sources import scratch
from tests.llm.test_near_duplicates import expected_clusters


def run_stages(spark, docs_df, data_dir: str) -> list[DataFrame]:
    results, columns = [], docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = scratch.materialize(stage(spark, docs_df, data_dir), name)
        results.append(docs_df)
    return results


def ids(docs_df) -> Counter:
    return Counter(row.doc_id for row in docs_df.select("doc_id").collect())


def test_first_stage_drops_toxic_documents_and_keeps_clean_ones(spark, large_dir):
    docs_df = queries.documents(spark, large_dir)
    labels_df = queries.labels(spark, large_dir)
    clean_df = corpus_pipeline.drop_toxic(spark, docs_df, large_dir)
    joined_df = labels_df.join(
        clean_df.select("doc_id", F.lit(1).alias("stays")), "doc_id", "left"
    )
    retention_rates = dict(
        joined_df.groupBy("toxic").agg(F.count("stays") / F.count("*")).collect()
    )
    assert retention_rates[0] > 0.98 and retention_rates[1] < 0.1


def test_stage_outputs_on_sample_corpus(spark, sample_dir):
    docs_df = queries.documents(spark, sample_dir)
    clean_df, deduplicated_df, mixed_df, encoded_df = run_stages(
        spark, docs_df, sample_dir
    )

    non_toxic_df = queries.toxicity_scores(spark, sample_dir).filter("predicted = 0")
    assert ids(clean_df) == ids(non_toxic_df) != ids(docs_df)
    clusters = expected_clusters(clean_df.select("doc_id", "text").collect())
    assert (
        ids(deduplicated_df)
        == Counter(id_ for id_, _, _, is_kept in clusters if is_kept)
        != ids(clean_df)
    )
    mix = mixing.plan_mix(deduplicated_df)
    scheduled_df = (
        mix.schedule.join(mix.rows, "entry").orderBy("words").select("doc_id")
    )
    assert (
        encoded_df.orderBy("mix_order").select("doc_id").collect()
        == scheduled_df.collect()
    )
    planned_rows = mix.report().filter("taken > 0").collect()
    assert (
        ids(encoded_df)
        == ids(mixed_df)
        == {row.doc_id: row.taken // row.size for row in planned_rows}
    )
    checksums_df = docs_df.select("doc_id", F.sha2("text", 256).alias("decoded_sha256"))
    assert encoded_df.join(checksums_df, checksums_df.columns, "anti").isEmpty()


@pytest.mark.parametrize("corpus", ["odd_docs", "no_docs"])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, request, tmp_path, corpus):
    docs_df = request.getfixturevalue(corpus)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    docs_df.select("doc_id", F.lit(0).alias("toxic")).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    id_counts = ids(corpus_pipeline.run(spark, str(tmp_path)))
    # Blank texts have no words to sample, and the small sources are upsampled 2x.
    assert set(id_counts) == ({4, 5, 6, 7, None} if corpus == "odd_docs" else set())
    assert all(id_counts[id_] == 2 for id_ in id_counts.keys() - {5, 6})
