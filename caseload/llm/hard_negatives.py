"""Mine hard negatives for contrastive training: rows of another label scoring just below a positive.

1. Find each anchor's positives among the rows with the same label. Their scores define the
   anchor's score windows.
2. Sort the anchors so that similar ones are adjacent, split them into groups, and build a minimum
   spanning tree over each group.
3. Search every candidate block with every tree. An anchor derives score bounds from its parent and
   rescores only the candidates that may fall within a window; see `anchor_tree`.

Group and block sizes are bounded regardless of label or vector skew. The result is exact. When
anchors have no near neighbours, the bounds prune nothing and every pair is scored.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.llm.anchor_tree import (
    LabelledVectors,
    SpanningTree,
    WindowSearch,
    clip_to_int64,
    select_exact_dtype,
    build_spanning_tree,
)
from caseload.llm.batches import to_padded_matrix
from caseload.llm.ordering import with_running_sums
from caseload.operators.rows import create_local_df
from caseload.sources import scratch

_RESULT_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long,"
    " negative_score long"
)
_MAX_LABEL_CELLS = 4096
_ANCHOR_BATCH_SIZE = 128
# Sort each label's anchors by the signs of this many components, which similar vectors share.
_SORT_KEY_SIGN_BITS = 24


@dataclass(frozen=True)
class MiningConfig:
    """Selection and partitioning settings for hard negative mining.

    Attributes:
        positives: Maximum number of positives per anchor.
        negatives: Maximum number of negatives per positive.
        least_percent: Minimum negative score, as a percentage of the positive's score. Rows below
            it are too easy to be useful for training.
        most_percent: Maximum negative score, as a percentage of the positive's score. Rows above
            it are likely to be mislabelled positives.
        tree_anchors: Maximum number of anchors per tree. Does not affect the result.
        block_rows: Approximate number of candidates per task. Does not affect the result.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    tree_anchors: int = 4096
    block_rows: int = 16384

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.tree_anchors, self.block_rows) < 1:
            raise ValueError("the counts and sizes of a mining must be positive")

    def windows(self, positive_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive integer bounds on a negative's score for each positive score."""
        exact_scores = positive_scores.astype(object)
        return (
            clip_to_int64(-(-self.least_percent * exact_scores // 100)),
            clip_to_int64(self.most_percent * exact_scores // 100),
        )


def mine_hard_negatives(
    anchors: DataFrame, candidates: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the top-ranked hard negatives for each anchor and positive.

    The output columns are `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and
    `negative_score`.

    Both inputs need `vec_id`, `label` and an integer `vector`. Candidates are ordered by descending
    inner product with the anchor, with ties broken by ascending id. An anchor's positives are the
    top candidates with the same label, excluding the anchor itself. The negatives for a positive
    are the top candidates with a different label within its inclusive score window, ranked from 1.

    Anchors without positives produce no rows, nor do positives with an empty window (for example,
    a score below 0). Rows with a null id, label, vector or vector component are dropped. Rows are
    deduplicated by id, keeping the greatest label (compared as a string), then the greatest vector.
    Shorter vectors are zero-padded, and scores are clipped to the int64 range. An empty input
    produces no rows, and extra columns are ignored.
    """
    anchors, num_anchors, anchor_dim = _prepare_vectors(anchors, "anchors")
    candidates, num_candidates, dim = _prepare_vectors(candidates, "candidates")
    if not num_candidates or not num_anchors:
        return create_local_df(candidates.sparkSession, [], _RESULT_SCHEMA)
    dim = max(dim, anchor_dim)
    positives = _find_positives(anchors, candidates, num_candidates, dim, config)
    trees = _build_anchor_trees(
        scratch.materialize(anchors.join(positives, "id"), "positives"), dim, config
    )
    hits = _find_negatives(scratch.materialize(trees, "trees"), candidates, dim, config)
    ranked_df = _top_k_hits(hits, ["anchor_id", "positive_id"], config.negatives)
    return ranked_df.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _prepare_vectors(df: DataFrame, name: str) -> tuple[DataFrame, int, int]:
    """Materialize the valid, deduplicated rows; return them, their count and the max dimension."""
    valid_df = df.selectExpr(
        "bigint(vec_id) AS id",
        "string(label) AS label",
        "CAST(vector AS array<long>) AS vector",
    ).filter(
        "id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    deduped_df = valid_df.groupBy("id").agg(
        F.max(F.struct("label", "vector")).alias("row")
    )
    materialized_df = scratch.materialize(deduped_df.select("id", "row.*"), name)
    num_rows, dim = materialized_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return materialized_df, num_rows, max(dim or 0, 1)


def _top_k_hits(hits: DataFrame, keys: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _num_splits(df: DataFrame, num_cells: int, split_size: int) -> Column:
    """Return a column with the number of splits of `split_size` rows needed for each `cell`."""
    row_counts = dict(df.groupBy("cell").count().collect())
    split_counts = (
        -(-row_counts.get(cell, 0) // split_size) for cell in range(num_cells)
    )
    return F.expr(f"array({', '.join(map(str, split_counts))})[cell]")


def _search_tiles(
    anchors: DataFrame,
    candidates: DataFrame,
    num_cells: int,
    config: MiningConfig,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `search_fn` to every pair of anchor `group` and candidate `block` within a `cell`.

    Anchors without a `group` column are hash-partitioned into groups by id.
    """
    num_groups = _num_splits(anchors, num_cells, config.tree_anchors)
    num_blocks = _num_splits(candidates, num_cells, config.block_rows)

    def assign_bucket(df: DataFrame, name: str, n_buckets: Column) -> DataFrame:
        return df.withColumn(name, F.pmod(F.xxhash64("id"), n_buckets).cast("int"))

    def replicate(df: DataFrame, name: str, n_buckets: Column) -> DataFrame:
        return df.filter(n_buckets > 0).withColumn(
            name, F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )

    anchors = (
        anchors
        if "group" in anchors.columns
        else assign_bucket(anchors, "group", num_groups)
    )
    anchor_tiles = replicate(anchors, "block", num_blocks).groupBy(
        "cell", "group", "block"
    )
    candidate_tiles = replicate(
        assign_bucket(candidates, "block", num_blocks), "group", num_groups
    )
    return anchor_tiles.cogroup(
        candidate_tiles.groupBy("cell", "group", "block")
    ).applyInArrow(search_fn, schema)


def _encode_labels(
    anchors: pa.Table, block: pa.Table, dim: int
) -> tuple[LabelledVectors, LabelledVectors]:
    """Encode both sides of a tile with shared label indices; labels no anchor has map to -1."""
    labels = anchors["label"].unique()
    return tuple(
        LabelledVectors(
            to_padded_matrix(table["vector"], dim, np.int64),
            pc.index_in(table["label"], labels).fill_null(-1).to_numpy(),
        )
        for table in (anchors, block)
    )


def _find_positives(
    anchors: DataFrame,
    candidates: DataFrame,
    num_candidates: int,
    dim: int,
    config: MiningConfig,
) -> DataFrame:
    """Return `id`, `positive_ids` and `positive_scores` for each anchor that has positives."""
    k = config.positives

    def search_tile(group: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(group) and len(block):
            block = block.sort_by("id")
            queries, corpus = _encode_labels(group, block, dim)
            anchor_ids = group["id"].to_numpy()
            candidate_ids = block["id"].to_numpy()
            dtype = select_exact_dtype(queries.vectors, corpus.vectors)
            for label in np.unique(queries.labels):
                corpus_idx, query_idx = (
                    np.flatnonzero(side.labels == label) for side in (corpus, queries)
                )
                vectors = corpus.vectors[corpus_idx].astype(dtype).T
                for batch in np.array_split(
                    query_idx, -(-len(query_idx) // _ANCHOR_BATCH_SIZE)
                ):
                    scores = clip_to_int64(
                        queries.vectors[batch].astype(dtype) @ vectors
                    )
                    results += [
                        _top_k_excluding_anchor(
                            anchor_id, candidate_ids[corpus_idx], row_scores, k
                        )
                        for anchor_id, row_scores in zip(anchor_ids[batch], scores)
                    ]
        return pa.table(dict(zip(("anchor_id", "id", "score"), np.hstack(results))))

    num_cells = min(1 + 4 * num_candidates // config.block_rows, _MAX_LABEL_CELLS)
    cell = F.pmod(F.xxhash64("label"), F.lit(num_cells)).cast("int")
    inputs = (df.withColumn("cell", cell) for df in (anchors, candidates))
    hits = _search_tiles(
        *inputs, num_cells, config, search_tile, "anchor_id long, id long, score long"
    )
    by_anchor = _top_k_hits(hits, ["anchor_id"], k).groupBy("anchor_id")
    return by_anchor.agg(
        F.collect_list(F.struct("id", "score")).alias("best")
    ).selectExpr(
        "anchor_id AS id", "best.id AS positive_ids", "best.score AS positive_scores"
    )


def _top_k_excluding_anchor(
    anchor_id: int, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the anchor id, id and score of the top `k` candidates. `ids` must be sorted."""
    eligible = np.flatnonzero(ids != anchor_id)
    if len(eligible) > k:
        eligible = eligible[scores[eligible] >= np.partition(scores[eligible], -k)[-k]]
    top_k = eligible[np.argsort(-scores[eligible], kind="stable")[:k]]
    return np.stack([np.full(len(top_k), anchor_id), ids[top_k], scores[top_k]])


def _build_anchor_trees(
    anchors: DataFrame, dim: int, config: MiningConfig
) -> DataFrame:
    """Add each anchor's `group` and its `parent`, `edge` and `depth` in the group's spanning tree.

    `parent` is an index into the group's anchors sorted by id.
    """

    def build_group_tree(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        tree = build_spanning_tree(to_padded_matrix(group["vector"], dim, np.int64))
        return pa.table([*group.columns, *tree], [*group.column_names, *tree._fields])

    signs = F.transform(F.slice("vector", 1, _SORT_KEY_SIGN_BITS), lambda x: x < 0)
    sort_keys = ["label", "signs", "id"]
    numbered_df = with_running_sums(
        anchors.withColumn("signs", signs), sort_keys, {"place": F.lit(1)}
    )
    group = F.expr(f"int((place - 1) div {config.tree_anchors})")
    grouped_df = numbered_df.select(*anchors.columns, group.alias("group"))
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in grouped_df.dtypes)
    schema += ", parent int, edge double, depth int"
    return grouped_df.groupBy("group").applyInArrow(build_group_tree, schema)


def _find_negatives(
    trees: DataFrame, candidates: DataFrame, dim: int, config: MiningConfig
) -> DataFrame:
    """Return the `id` and `score` of the top negatives per anchor, positive and candidate block."""
    columns = ("anchor_id", "positive_id", "positive_score", "id", "score")

    def search_tile(group: pa.Table, block: pa.Table) -> pa.Table:
        if not len(group) or not len(block):
            return pa.table(dict.fromkeys(columns, np.zeros(0, np.int64)))
        group, block = group.sort_by("id"), block.sort_by("id")
        queries, corpus = _encode_labels(group, block, dim)
        positive_ids, positive_scores = (
            to_padded_matrix(group[name], config.positives, np.int64)
            for name in ("positive_ids", "positive_scores")
        )
        lower, upper = config.windows(positive_scores)
        num_positives = pc.list_value_length(group["positive_ids"]).to_numpy()
        is_padding = np.arange(config.positives) >= num_positives[:, None]
        lower[is_padding], upper[is_padding] = 1, 0

        tree = SpanningTree(*(group[name].to_numpy() for name in SpanningTree._fields))
        window_idx, row_idx, scores = WindowSearch(
            queries, tree, lower, upper, config.negatives
        ).run(corpus)
        anchor_ids = group["id"].to_numpy()[window_idx // config.positives]
        hits = (
            anchor_ids,
            positive_ids.flat[window_idx],
            positive_scores.flat[window_idx],
            block["id"].take(row_idx),
            scores,
        )
        return pa.table(dict(zip(columns, hits)))

    inputs = (df.withColumn("cell", F.lit(0)) for df in (trees, candidates))
    return _search_tiles(
        *inputs, 1, config, search_tile, ", ".join(f"{name} long" for name in columns)
    )
