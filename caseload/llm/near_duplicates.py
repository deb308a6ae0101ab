"""Near-duplicate clustering with MinHash LSH, sequential Bayesian pruning and exact verification.

Documents whose signatures match on a band are candidates. A pair's signatures are then compared one
batch at a time, and the pair is pruned as soon as the posterior probability that it meets the
threshold is too low (Satuluri and Parthasarathy, 2012). The remaining pairs are verified on their
full shingle sets, so there are no false positives, and a true link is missed with at most the
configured probability.

Buckets are never truncated or expanded into all their pairs:

1. Documents with identical shingle sets are deduplicated.
2. Each member of a bucket is compared with the bucket's leader (`first`). This clusters a group of
   near duplicates of any size in a linear number of comparisons.
3. A bucket that still holds many clusters, as happens with templated pages, is replaced by buckets
   keyed on its members' rarest shingles. This step is exact and excludes documents that cannot have
   a link; see `prefix_filter`.
4. Members that are still in different clusters are compared in tiles of bounded size. Text is
   joined only for members of an unpruned pair, and each tile emits only the links needed to merge
   its clusters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.llm.batches import (
    to_byte_buffer,
    hash_ngrams,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    mix_bits,
    slices,
    split_words,
)
from caseload.llm.columns import text_or_empty, unique_column_name
from caseload.llm.prefix_filter import build_prefix_buckets
from caseload.operators import skew
from caseload.operators.columns import select_columns
from caseload.operators.graph import connected_components
from caseload.sources import scratch

_SHINGLE_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 16
_TILE_KEYS = ("bucket", "i", "j")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity for two sets to be linked, in percent.
        shingle_words: Number of words per shingle.
        miss_probability: Maximum false negative probability for a pair exactly at the threshold.
            Half of this budget sets the number of bands, and half sets the pruning bounds. More
            similar pairs are far less likely to be missed.
        band_rows: Number of hashes per LSH band.
        batches: Number of batches a signature is split into.
        batch_hashes: Number of hashes compared between checks of the posterior.
        tile: Approximate number of bucket members on each side of one task's comparison. A member
            has an extra unit of weight for every thousand shingles.
        crowd: Maximum number of members outside a bucket's largest cluster that are compared
            directly, without prefix filtering.
    """

    percent: int = 75
    shingle_words: int = 5
    miss_probability: float = 1e-5
    band_rows: int = 4
    batches: int = 6
    batch_hashes: int = 32
    tile: int = 1024
    crowd: int = 64

    @property
    def bands(self) -> int:
        mismatch_prob = max(1 - (self.percent / 100) ** self.band_rows, 1e-300)
        return math.ceil(math.log(self.miss_probability / 2) / math.log(mismatch_prob))

    @property
    def hashes(self) -> int:
        return max(self.batches * self.batch_hashes, self.bands * self.band_rows)

    def links(self, overlap: int | np.ndarray, size: int, other_size: int | np.ndarray):
        """Return whether sets with these sizes and this overlap meet the Jaccard threshold."""
        return (overlap > 0) & (
            100 * overlap >= self.percent * (size + other_size - overlap)
        )

    def least_matches(self) -> list[int]:
        """Return the minimum number of matching hashes needed to keep a pair after each batch.

        Under a uniform prior, m matches among n hashes give a Beta(m + 1, n - m + 1) posterior,
        whose mass above the threshold t is P(Binomial(n + 1, t) <= m).
        """
        t = self.percent / 100
        # The factor 1 - t turns the bound on the posterior into a bound on the miss probability.
        min_posterior = self.miss_probability / 2 / self.batches * (1 - t)
        bounds = []
        for batch in range(1, self.batches + 1):
            n = batch * self.batch_hashes
            pmf = [
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
                for m in range(n + 1)
            ]
            bounds.append(int(np.searchsorted(np.cumsum(pmf), min_posterior)))
        return bounds


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig(), text: str = "text"
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. Each text is represented
    by its set of distinct shingles; a text shorter than one shingle counts as a single shingle.
    `component_id` is the smallest `doc_id` in the connected component, and only that document is
    kept. The similarity threshold is inclusive.

    A null or blank text has an empty set and no links. Long texts are not truncated. Rows that
    share an id are treated as one document with the links of all their texts, and each row is
    returned. A row with a null id has no links and no component, and is kept. Empty input returns
    no rows, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty(text).alias("text"))
    sketches = scratch.materialize(_compute_sketches(texts, config), "sketches")
    components = _find_components(texts, sketches, config)
    joined = skew.join(
        sketches.select("doc_id", "n_shingles"),
        components,
        ["doc_id"],
        "left",
        ["n_shingles"],
    )
    component = F.coalesce("component_id", "doc_id")
    is_kept = component.eqNullSafe(F.col("doc_id"))
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def without_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig(), text: str = "text"
) -> DataFrame:
    """Deduplicate to one row per `near_duplicates` cluster, preserving all columns.

    Among kept rows that share an id, the one whose text sorts last is retained. All rows with a
    null id are retained.
    """
    clusters = near_duplicates(docs, config, text).filter(F.col("doc_id").isNotNull())
    id_stats = clusters.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n")
    )
    flagged_ids = scratch.materialize(id_stats.filter("NOT kept OR n > 1"), "dropped")
    duplicate_ids = flagged_ids.filter("kept").select("doc_id")
    unique_docs = select_columns(
        docs.join(flagged_ids.select("doc_id"), "doc_id", "anti"), docs.columns
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    rank_col = unique_column_name(docs, "place")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc(text)))
    first_per_id = (
        docs.withColumn(rank_col, row_number)
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return unique_docs.unionByName(first_per_id.join(duplicate_ids, "doc_id", "semi"))


def _hash_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles."""
    for row_slice in slices(texts):
        words = split_words(texts[row_slice])
        word_hashes = hash_strings(words.distinct)[words.index]
        shingles = hash_ngrams(word_hashes, width)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < width:
                yield hash_ngrams(word_hashes[start:end], max(end - start, 1))
            else:
                doc_shingles = np.sort(shingles[start : end - width + 1])
                yield doc_shingles[
                    np.append(True, doc_shingles[1:] != doc_shingles[:-1])
                ]


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count, set `digest` and `signature` of 16-bit MinHash values."""
    seeds = np.arange(1, config.hashes + 1, dtype=np.uint64)
    # An odd multiplier permutes the 32-bit integers, and the shingle hashes are already uniform.
    multipliers = mix_bits(seeds).astype(np.uint32) | 1

    def compute_sketch(shingles: np.ndarray) -> tuple[int, bytes | None, bytes | None]:
        if not len(shingles):
            return 0, None, None
        hashes32 = mix_bits(shingles).astype(np.uint32)[:, None]
        minima = [
            (hashes32[offset : offset + _SHINGLE_BATCH_SIZE] * multipliers).min(axis=0)
            for offset in range(0, len(hashes32), _SHINGLE_BATCH_SIZE)
        ]
        signature = np.min(minima, axis=0).astype("<u2").tobytes()
        return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), signature

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shingle_sets = _hash_shingle_sets(batch["text"], config.shingle_words)
            sizes, digests, signatures = zip(*map(compute_sketch, shingle_sets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "signature": pa.array(signatures, pa.binary()),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    return texts.mapInArrow(sketch_batches, schema)


def _find_components(
    texts: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the `component_id` of each `doc_id` that has a link."""
    signatures, duplicate_links = _deduplicate_sets(sketches)
    members = _find_shared_buckets(signatures, config)
    members, member_count = scratch.materialize_with_count(members, "members")
    # The remaining steps only need documents that share a bucket.
    candidate_ids = members.select("doc_id").distinct()
    signatures = scratch.materialize(
        signatures.join(candidate_ids, "doc_id", "semi"), "signatures"
    )
    texts = scratch.materialize(
        texts.join(candidate_ids, "doc_id", "semi").distinct(), "texts"
    )

    followers = members.filter("doc_id != first")
    links = _links_to_leaders(followers, member_count, signatures, texts, config)
    clusters, doc_count = _cluster_links(links.union(duplicate_links))

    followers = scratch.materialize(
        _with_component(followers, clusters), "followers", member_count + doc_count
    )
    unresolved, dense_docs = _find_unresolved_members(followers, member_count, config)
    if dense_docs is not None:
        dense_docs = scratch.materialize(texts.join(dense_docs, "doc_id"), "texts")
        shingle_sets = _shingles(dense_docs, config.shingle_words)
        prefix_members, prefix_count = build_prefix_buckets(
            shingle_sets, config.percent, config.tile // 4
        )
        if prefix_count:
            prefix_members = prefix_members.filter("doc_id != first")
            links = _links_to_leaders(
                prefix_members, prefix_count, signatures, dense_docs, config
            )
            clusters, doc_count = _merge_clusters(clusters, doc_count, links)
            unresolved = unresolved.unionByName(
                _with_component(prefix_members, clusters).withColumn("band", F.lit(0))
            )
            member_count += prefix_count
    unresolved, member_count = scratch.materialize_with_count(
        unresolved, "open", member_count
    )
    if member_count:
        hot_buckets = skew.detect_hot_keys(
            unresolved, ["bucket"], member_count, config.tile // 4
        )
        tiles = _tiles(unresolved, signatures, config.tile, hot_buckets)
        clusters, doc_count = _merge_clusters(
            clusters, doc_count, _find_bridging_links(tiles, texts, config)
        )

    min_ids = clusters.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    hot_keys = skew.detect_hot_keys(clusters, ["component"], doc_count)
    return skew.join(
        clusters, min_ids, ["component"], "inner", ["doc_id"], hot_keys
    ).drop("component")


def _deduplicate_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a `doc_id`, `signature` and `weight` per distinct set, and links to its duplicates."""
    sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = sketches.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("first"),
        F.count("*").alias("copies"),
        F.any_value("signature").alias("signature"),
    )
    distinct_sets = scratch.materialize(distinct_sets, "sets")
    duplicate_sets = distinct_sets.filter("copies > 1").select("digest", "first")
    doc_digests = sketches.select("digest", "doc_id")
    return (
        distinct_sets.selectExpr(
            "first AS doc_id", "signature", "1 + n_shingles div 1000 AS weight"
        ),
        skew.join(doc_digests, duplicate_sets, ["digest"], "inner", ["doc_id"]).select(
            "first", "doc_id"
        ),
    )


def _links_to_leaders(
    followers: DataFrame,
    rows: int,
    signatures: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the verified links (`a`, `b`) from each bucket's leader to its other members."""
    pairs = followers.selectExpr("first AS a", "doc_id AS b").distinct()
    pairs, pair_count = scratch.materialize_with_count(pairs, "stars", rows)
    hot_keys = skew.detect_hot_keys(pairs, ["a"], pair_count)
    candidates = _filter_by_signature(
        _join_pair_values(pairs, signatures, "signature", hot_keys), config
    )
    candidates = scratch.materialize(candidates, "survivors")
    return _verify_pairs(_join_pair_values(candidates, texts, "text", hot_keys), config)


def _cluster_links(
    links: DataFrame, max_rows: int | None = None
) -> tuple[DataFrame, int]:
    """Materialize the `component` of each linked `doc_id` and return it with its row count."""
    clusters = connected_components(links.toDF("a", "b")).selectExpr(
        "vertex AS doc_id", "component"
    )
    return scratch.materialize_with_count(clusters, "classes", max_rows)


def _merge_clusters(
    classes: DataFrame, doc_count: int, links: DataFrame
) -> tuple[DataFrame, int]:
    """Apply new links to the output of `_cluster_links`, recomputing only the affected clusters."""
    links, link_count = scratch.materialize_with_count(links, "bridges")
    if not link_count:
        return classes, doc_count
    for endpoint in ("a", "b"):
        joined = links.join(
            classes.withColumnRenamed("doc_id", endpoint), endpoint, "left"
        )
        links = joined.withColumn(endpoint, F.coalesce("component", endpoint)).select(
            "a", "b"
        )
    merged, _ = _cluster_links(links, 2 * link_count)
    label_map = merged.toDF("component", "name")
    hot_keys = skew.detect_hot_keys(classes, ["component"], doc_count)
    relabeled = skew.join(
        classes, label_map, ["component"], "left", ["doc_id"], hot_keys
    )
    relabeled = relabeled.selectExpr("doc_id", "coalesce(name, component) AS component")
    combined = relabeled.unionByName(merged.join(classes, "doc_id", "anti"))
    return scratch.materialize_with_count(
        combined, "classes", doc_count + 2 * link_count
    )


def _find_unresolved_members(
    members: DataFrame, rows: int, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Split multi-cluster buckets into members of sparse ones and documents of dense ones, if any.

    A bucket is dense if more than `config.crowd` members are outside its largest cluster.
    """
    cluster_sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
    mixed_buckets = cluster_sizes.agg(
        (F.sum("count") - F.max("count")).alias("others")
    ).filter("others > 0")
    hot_keys = skew.detect_hot_keys(members, ["bucket"], rows, config.tile // 4)
    unresolved = skew.join(
        members, mixed_buckets, ["bucket"], "inner", ["doc_id"], hot_keys
    )
    unresolved = scratch.materialize(unresolved, "open", rows)
    sparse_members = unresolved.filter(F.col("others") <= config.crowd).drop("others")
    dense_docs = unresolved.filter(F.col("others") > config.crowd).select(
        "doc_id", "component"
    )
    return sparse_members, (
        None
        if dense_docs.isEmpty()
        else scratch.materialize(dense_docs.distinct(), "crowded", rows)
    )


def _shingles(texts: DataFrame, width: int) -> DataFrame:
    """Materialize the `doc_id`, `component` and hashed `shingles` of each text."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"]):
                shingle_sets = [
                    hashes.view(np.int64)
                    for hashes in _hash_shingle_sets(batch["text"][row_slice], width)
                ]
                id_batch = batch[row_slice].select(["doc_id", "component"])
                yield id_batch.append_column(
                    "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
                )

    hashed = texts.mapInArrow(
        hash_texts, "doc_id long, component long, shingles array<long>"
    )
    return scratch.materialize(hashed, "shingles")


def _find_shared_buckets(signatures: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of each LSH `bucket` with multiple documents, and its leader (`first`)."""
    band_bytes = 2 * config.band_rows
    band = F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1)))
    bucket_key = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    banded = signatures.withColumn("band", band).select(
        "doc_id", "weight", "band", bucket_key.alias("bucket")
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    return skew.join(banded, shared_buckets, ["bucket"], "inner", ["doc_id"])


def _with_component(members: DataFrame, classes: DataFrame) -> DataFrame:
    joined = members.drop("first").join(classes, "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _join_pair_values(
    pairs: DataFrame, values: DataFrame, column: str, hot: skew.HotKeys
) -> DataFrame:
    """Join `column` from both documents onto each pair, as `of_a` and `of_b`.

    `a` is a bucket leader and may be a hot key, while `b` has at most one leader per band.
    """
    leaders, followers = (
        values.selectExpr(f"doc_id AS {side}", f"{column} AS of_{side}")
        for side in "ab"
    )
    return skew.join(pairs.join(followers, "b"), leaders, ["a"], "inner", ["b"], hot)


def _signature_matrix(signatures: pa.Array, config: SimilarityConfig) -> np.ndarray:
    return to_byte_buffer(signatures)[0].view("<u2").reshape(-1, config.hashes)


def prune_pairs(
    left: np.ndarray,
    right: np.ndarray,
    pairs: np.ndarray,
    min_matches: list[int],
    batch_size: int,
) -> np.ndarray:
    """Filter `pairs`, a 2 x N array of row indices, to those with enough matches at every batch."""
    matches = np.zeros(pairs.shape[1], np.int64)
    for step, threshold in enumerate(min_matches):
        columns = slice(step * batch_size, (step + 1) * batch_size)
        matches += np.count_nonzero(
            left[pairs[0], columns] == right[pairs[1], columns], axis=1
        )
        pairs = pairs[:, matches >= threshold]
        matches = matches[matches >= threshold]
    return pairs


def _filter_by_signature(pairs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the pairs (`a`, `b`) whose signatures, `of_a` and `of_b`, pass Bayesian pruning."""
    min_matches = config.least_matches()

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                _signature_matrix(batch[name], config) for name in ("of_a", "of_b")
            )
            index_pairs = np.tile(np.arange(len(batch)), (2, 1))
            kept_indices = prune_pairs(
                left, right, index_pairs, min_matches, config.batch_hashes
            )[0]
            yield batch.select(["a", "b"]).take(kept_indices)

    return pairs.mapInArrow(prune_batches, "a long, b long")


def _cross_cluster_candidates(
    band: int,
    members: pa.Table,
    left_size: int,
    same: bool,
    config: SimilarityConfig,
    least: list[int],
) -> np.ndarray:
    """Return a tile's cross-cluster pairs that pass pruning, as a 2 x N array of row indices.

    The first `left_size` members are compared with the rest or, in a single-block tile (`same`),
    with each other. A pair that shares several buckets is handled only in the earliest band.
    """
    cluster_ids = members["component"].to_numpy()
    right_start = 0 if same else left_size
    hashes = _signature_matrix(members["signature"].combine_chunks(), config)
    cross_cluster = cluster_ids[:left_size, None] != cluster_ids[right_start:]
    pairs = np.array(np.nonzero(np.triu(cross_cluster) if same else cross_cluster)) + [
        [0],
        [right_start],
    ]
    candidates = [pairs[:, :0]]
    for offset in range(0, pairs.shape[1], _PAIR_BATCH_SIZE):
        chunk = pairs[:, offset : offset + _PAIR_BATCH_SIZE]
        chunk = prune_pairs(hashes, hashes, chunk, least, config.batch_hashes)
        band_start = band * config.band_rows
        hash_matches = hashes[chunk[0], :band_start] == hashes[chunk[1], :band_start]
        in_earlier_band = (
            hash_matches.reshape(chunk.shape[1], band, config.band_rows)
            .all(axis=2)
            .any(axis=1)
        )
        candidates.append(chunk[:, ~in_earlier_band])
    return np.concatenate(candidates, axis=1)


def _find_bridging_links(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough verified links (`a`, `b`) to connect all linked members of each tile."""
    min_matches = config.least_matches()

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_coords = zip(*(batch[name].to_pylist() for name in ("band", "i", "j")))
            for row, (band, i, j) in enumerate(tile_coords):
                sides = [
                    batch[side][row].values
                    for side in ("left", "right")[: 1 + (i != j)]
                ]
                members = pa.Table.from_struct_array(pa.concat_arrays(sides))
                pairs = _cross_cluster_candidates(
                    band, members, len(sides[0]), i == j, config, min_matches
                )
                if len(indices := np.unique(pairs)):
                    tile = batch.select([*_TILE_KEYS, "band"]).take(
                        np.full(len(indices), row)
                    )
                    selected = members.take(indices).combine_chunks().to_batches()[0]
                    columns = [
                        *tile.columns,
                        *selected.columns,
                        pa.array(indices >= len(sides[0])),
                    ]
                    yield pa.record_batch(
                        columns, [*tile.column_names, *selected.column_names, "right"]
                    )

    def verify_tile(members: pa.Table) -> pa.Table:
        members = members.sort_by("right")
        band, i, j = (members[name][0].as_py() for name in ("band", "i", "j"))
        left_size = len(members) - np.count_nonzero(members["right"].to_numpy())
        pairs = _cross_cluster_candidates(
            band, members, left_size, i == j, config, min_matches
        )
        return _spanning_links(members, pairs, config)

    schema = (
        "bucket long, i long, j long, band int, doc_id long, component long, signature binary,"
        " right boolean"
    )
    candidates = tiles.mapInArrow(select_candidates, schema).join(texts, "doc_id")
    return candidates.groupBy(*_TILE_KEYS).applyInArrow(verify_tile, "a long, b long")


def _spanning_links(
    members: pa.Table, pairs: np.ndarray, config: SimilarityConfig
) -> pa.Table:
    """Return the links that merge separate clusters, given pairs sorted by their first member.

    Each member's hashed set is intersected with those of all its candidates in one vectorized step.
    Pairs that meet the threshold are then verified on the unhashed shingles.
    """
    texts = members["text"].combine_chunks().cast(pa.binary())
    width = config.shingle_words
    shingle_sets = list(_hash_shingle_sets(texts, width))
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    offsets = lengths_to_offsets(sizes)
    cluster_ids = members["component"].to_numpy().copy()
    in_source = np.zeros(len(vocabulary), np.int32)
    links = []

    sources, group_starts = np.unique(pairs[0], return_index=True)
    for source, targets in zip(sources.tolist(), np.split(pairs[1], group_starts[1:])):
        targets = targets[cluster_ids[targets] != cluster_ids[source]]
        source_shingles = shingle_ids[offsets[source] : offsets[source + 1]]
        in_source[source_shingles] = 1
        cumulative_hits = lengths_to_offsets(
            in_source[shingle_ids[concat_ranges(offsets[targets], sizes[targets])]]
        )
        in_source[source_shingles] = 0
        overlaps = np.diff(cumulative_hits[lengths_to_offsets(sizes[targets])])
        for target in targets[
            config.links(overlaps, sizes[source], sizes[targets])
        ].tolist():
            if cluster_ids[target] != cluster_ids[source]:
                a, b = (
                    shingle_set(texts[idx].as_py(), width) for idx in (source, target)
                )
                if config.links(len(a & b), len(a), len(b)):
                    cluster_ids[cluster_ids == cluster_ids[target]] = cluster_ids[
                        source
                    ]
                    links.append((source, target))
    endpoints = members["doc_id"].to_numpy()[np.array(links, np.int64).reshape(-1, 2)]
    return pa.table({"a": endpoints[:, 0].copy(), "b": endpoints[:, 1].copy()})


def _tiles(
    members: DataFrame, signatures: DataFrame, size: int, hot: skew.HotKeys
) -> DataFrame:
    """Build pairs of blocks, `left` and `right`, that cover each bucket's cross-cluster pairs.

    If a bucket's largest cluster exceeds `size`, it gets dedicated blocks, which are never compared
    with each other.
    """
    cluster_sizes = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("count")
    )
    buckets = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component")).alias("largest"),
        F.sum("count").alias("total"),
    )
    buckets = buckets.filter("total > largest.count").selectExpr(
        "bucket",
        f"if(largest.count > {size}, largest.component, NULL) AS major",
        f"ceil((total - if(largest.count > {size}, largest.count, 0)) / {size}) AS mixed",
        f"if(largest.count > {size}, ceil(largest.count / {size}), 0) AS pure",
    )
    block_assignments = skew.join(
        members, buckets, ["bucket"], "inner", ["doc_id"], hot
    ).withColumn(
        "block",
        F.expr(
            "if(component <=> major, mixed + pmod(xxhash64(doc_id), pure),"
            " pmod(xxhash64(doc_id), mixed))"
        ),
    )
    blocks = (
        block_assignments.join(signatures.select("doc_id", "signature"), "doc_id")
        .groupBy("bucket", "band", "block", "mixed", "pure")
        .agg(
            F.collect_list(F.struct("doc_id", "component", "signature")).alias(
                "members"
            )
        )
    )
    left = blocks.filter("block < mixed").selectExpr(
        "bucket",
        "band",
        "block AS i",
        "explode(sequence(block, mixed + pure - 1)) AS j",
        "members AS left",
    )
    right = blocks.selectExpr(
        "bucket",
        "explode(sequence(0L, least(block, mixed - 1))) AS i",
        "block AS j",
        "members AS right",
    )
    return left.join(right, list(_TILE_KEYS))


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return a text's distinct shingles as unhashed tuples of words."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _verify_pairs(pairs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the pairs (`a`, `b`) whose texts, `of_a` and `of_b`, meet the threshold exactly.

    Similarity is computed on the full shingle sets, and the threshold is inclusive.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_text, shingles_a = None, set()
        for batch in batches:
            is_linked = []
            for text_a, text_b in zip(
                *(batch[name].cast(pa.binary()) for name in ("of_a", "of_b"))
            ):
                # Pairs with the same `a` are usually consecutive, so reuse its shingle set.
                if (text := text_a.as_py()) != cached_text:
                    cached_text = text
                    shingles_a = shingle_set(text, config.shingle_words)
                shingles_b = shingle_set(text_b.as_py(), config.shingle_words)
                is_linked.append(
                    config.links(
                        len(shingles_a & shingles_b), len(shingles_a), len(shingles_b)
                    )
                )
            yield batch.select(["a", "b"]).filter(pa.array(is_linked, pa.bool_()))

    return pairs.mapInArrow(verify_batches, "a long, b long")
