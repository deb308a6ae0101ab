"""Corpus pipeline: filter toxic documents, remove near duplicates, mix sources and tokenize.

Each stage consumes the previous stage's full output. The first three return the columns of
`documents`. In every stage, texts are never truncated, null text is treated as empty, and empty
input gives empty output. Extra columns are passed through until the final stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm import bpe, mixing, near_duplicates, queries, toxicity
from caseload.sources import scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled subset.

    A score equal to the threshold is flagged. Duplicate rows are kept or dropped together. If the
    labels contain only one class, all documents are kept or all dropped, and a warning is logged.
    """
    return toxicity.without_toxic(docs, queries.toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    A pair exactly at the similarity threshold counts as a match. Blank texts match nothing and are
    kept. Rows that share an id are deduplicated to one.
    """
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice according to the source mix, and return them in mix order.

    Blank texts contribute no words. Duplicate rows are sampled equally often, and ordering ties are
    broken by the seeded shuffle.
    """
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `source`, token `ids` and a hash of the decoded text.

    `mix_order` is the row's position in its input files, so sorting by it restores the mix order.
    Duplicate rows are each encoded.
    """
    mix_order = F.struct(
        F.substring_index(F.input_file_name(), "/", -1).alias("file"),
        F.input_file_block_start().alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    keep_cols = ("doc_id", "source", "mix_order")
    encoded_df = bpe.encode(
        docs.withColumn("mix_order", mix_order),
        bpe.load(),
        keep=keep_cols,
        decoded=True,
    )
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir), name)
    return docs
