"""Entry points that run each operator with its production parameters on a data directory.

`documents` has `doc_id`, `text`, `lang` and `source`; `labels` has `quality` and `toxic` labels for
a subset of them; `pages` has `page_id`, `url` and `html`; `embeddings` has `vec_id`, `embedding`
and `label`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm import (
    bpe,
    hard_negatives,
    html_extraction,
    lm_scoring,
    mixing,
    near_duplicates,
    quality_rules,
    token_counts,
    top_k,
    toxicity,
    url_filter,
    whitening,
)
from caseload.llm.url_filter import ALLOW, BLOCK, Policy, Rule
from caseload.sources import folder, scratch

URL_POLICY = Policy(
    rules=(
        Rule(BLOCK, "net", "/"),
        Rule(ALLOW, "example.net", "/en/"),
        Rule(BLOCK, "example.com", "/de/"),
        Rule(ALLOW, "org", "/fr/"),
    )
)
QUERY_EVERY, ANCHOR_EVERY = 20, 100


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder.read_raw_table(spark, data_dir, "documents")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder.read_raw_table(spark, data_dir, "labels")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder.read_raw_table(spark, data_dir, "embeddings")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the `docs` labelled in `data_dir`, excluding the holdout set."""
    return toxicity.train(docs, labels(docs.sparkSession, data_dir).filter(~held_out()))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        documents(spark, data_dir), bpe.load(), packed=True, decoded=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = folder.read_raw_table(spark, data_dir, "pages")
    return html_extraction.extract(pages, html_extraction.default_model())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page using the URL rules, falling back to host reputation.

    Labels are keyed by `doc_id`, so the join key is parsed from the end of the URL path. A page is
    bad if its document is toxic or low quality. Pages without a matching label are unlabelled.
    """
    pages = folder.read_raw_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(
        "url", r"://[^?#]*/([0-9]+)(\.\w+|/)?([?#]|\z)", 1
    ).try_cast("long")
    doc_labels = labels(spark, data_dir).select(
        "doc_id", F.expr("toxic = 1 OR quality = 0").alias("bad")
    )
    url_labels = pages.select("url", doc_id.alias("doc_id")).join(doc_labels, "doc_id")
    return url_filter.classify_urls(
        pages, url_filter.reputation(url_labels, URL_POLICY), URL_POLICY
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    return mixing.plan_mix(documents(spark, data_dir)).report()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = embeddings(spark, data_dir).withColumn(
        "vector", top_k.quantize("embedding")
    )
    return top_k.search(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, k=20
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the good documents and the corpus."""
    good_labels = labels(spark, data_dir).filter("quality = 1 AND toxic = 0")
    return lm_scoring.cross_entropy_difference(documents(spark, data_dir), good_labels)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains it."""
    return near_duplicates.near_duplicates(documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = documents(spark, data_dir)
    score = toxicity.score("text", toxicity_model(docs, data_dir))
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token totals by source, language and tokenizer, net of documents labelled toxic."""
    counts = token_counts.count_tokens(documents(spark, data_dir), [bpe.load()])
    counts = scratch.materialize(counts, "counts")
    toxic_counts = counts.join(
        labels(spark, data_dir).filter("toxic = 1"), "doc_id", "semi"
    )
    ledger = token_counts.TokenLedger(spark, scratch.new_scratch_path(spark, "ledger"))
    ledger.commit("ingest", inserted=counts)
    ledger.commit("drop toxic", deleted=toxic_counts)
    return ledger.totals()


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's top eight whitened components, with fit diagnostics.

    Components are quantized to fixed point as floor(1024 * c) + 100000. `deviation` is the exact
    squared distance from the mean, times `n` squared; it is null on 64-bit overflow.
    """
    quantized = F.transform(
        top_k.quantize("embedding", 1024), lambda x: F.try_add(x, F.lit(100_000))
    )
    vectors = embeddings(spark, data_dir).select("vec_id", quantized.alias("vector"))
    model = whitening.fit(vectors, components=8)
    whitened_df = vectors.select(
        "vec_id",
        _squared_deviation("vector", model).alias("deviation"),
        whitening.whiten("vector", model).alias("whitened"),
    )
    whitened_df = scratch.materialize(whitened_df, "whitened")
    error = whitening.identity_error(whitened_df, len(model.variances))
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return whitened_df.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        explained[F.col("pos")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def _squared_deviation(vector_col: str, model: whitening.WhiteningModel) -> Column:
    def scaled_diff(x: Column, total: Column) -> Column:
        scaled = F.try_multiply(F.coalesce(x, F.lit(0)), F.lit(model.count))
        return F.try_subtract(scaled, total.try_cast("long"))

    diffs = F.zip_with(
        vector_col, F.lit(model.sums.tolist()).cast("array<double>"), scaled_diff
    )
    zero = F.lit(0).cast("long")
    return F.aggregate(diffs, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each document by a weighted vote of the quality rules.

    Documents with fewer than 10 words or more than 20% repeated words fail regardless of the vote.
    """
    scored = quality_rules.assess_quality(documents(spark, data_dir)).documents
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return scored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("quality") >= quality_rules.THRESHOLD)).alias("kept"),
        "quality",
    )


def mine_sample_negatives(embeddings_df: DataFrame) -> DataFrame:
    """Mine ten hard negatives for each of the five positives of every hundredth embedding."""
    vectors = embeddings_df.withColumn("vector", top_k.quantize("embedding", 256))
    return hard_negatives.mine_hard_negatives(
        vectors.filter(F.col("vec_id") % ANCHOR_EVERY == 0), vectors
    )
