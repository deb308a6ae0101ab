"""Exact top-k inner-product search with cover trees over both the queries and the data.

The top level of the tree distributes the work: centres from a bounded sample partition the data
into cells, each with a covering radius, and large cells are split into blocks. A query first
searches one block of its own cell to get a lower bound on its k-th best score, and is then routed
only to cells whose upper bound reaches it. Each task builds cover trees over a block of queries and
a block of data and runs a dual-tree search. The sample affects only partitioning, never the result.

If the vectors have no cluster structure, nothing is pruned and every query searches every block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.llm.batches import to_padded_matrix, lengths_to_offsets
from caseload.llm.columns import finite_vector
from caseload.llm.cover_tree import (
    NO_LOWER_BOUND,
    DualTreeSearch,
    distances,
    score_upper_bound,
    net,
)
from caseload.sources import scratch

_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class BlockingConfig:
    """Partitioning settings for the search. They do not affect the result.

    Attributes:
        data_rows: Target number of data vectors per task.
        query_rows: Target number of queries per task.
        most_cells: Maximum number of centres, all of which are serialized with each task.
        sample_rows: Maximum number of vectors sampled to choose the centres.
        leaf_size: Maximum vectors per leaf. A pair of leaves is scored with one matrix product.
    """

    data_rows: int = 16384
    query_rows: int = 4096
    most_cells: int = 1024
    sample_rows: int = 8192
    leaf_size: int = 1024


def quantize(vector_col: str, scale: int = 64) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any is null or non-finite."""
    return F.transform(finite_vector(vector_col), lambda x: F.floor(x * scale))


def _prepare_vectors(vectors: DataFrame, label: str) -> tuple[DataFrame, int, int]:
    """Materialize valid, deduplicated (`id`, `vector`) rows; return them, count and max length."""
    df = vectors.select(F.col("vec_id").cast("long").alias("id"), "vector")
    df = df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    df = df.groupBy("id").agg(
        F.max(F.col("vector").cast("array<long>")).alias("vector")
    )
    df = scratch.materialize(df, label)
    count, dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return df, count, max(dim or 0, 1)


def search(
    queries: DataFrame,
    data: DataFrame,
    k: int = 20,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`, such as `quantize` produces. A query never
    matches the row with its own id. Ties are broken by the smaller id, and a query with fewer than
    `k` candidates returns all of them. Shorter vectors are zero-padded, and scores saturate at the
    64-bit limits.

    Rows with a null id, vector or vector component are dropped. Rows are deduplicated by id,
    keeping the greatest vector. Empty input returns no rows, and other columns are ignored.
    """
    queries, query_count, query_dim = _prepare_vectors(queries, "queries")
    data, data_count, dim = _prepare_vectors(data, "vectors")
    if not data_count or not query_count:
        return data.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    dim = max(dim, query_dim)
    sample = data.orderBy(F.xxhash64("id"), "id").limit(blocking.sample_rows).toArrow()
    sample = to_padded_matrix(sample["vector"], dim)
    centres = sample[
        net(sample, min(-(-data_count // blocking.data_rows), blocking.most_cells))[0]
    ]

    data = scratch.materialize(_assign_cells(data, centres), "cells")
    cell_stats = data.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    sizes = np.zeros(len(centres), np.int64)
    radii = np.zeros(len(centres))
    for cell, size, radius in cell_stats:
        sizes[cell], radii[cell] = size, radius
    num_blocks = _num_splits(sizes, blocking.data_rows)
    data = data.select(
        "cell", F.pmod(F.xxhash64("id"), num_blocks).alias("block"), "id", "vector"
    )

    assigned = scratch.materialize(
        _assign_cells(queries, centres).drop("distance"), "homes"
    )
    seed_queries = assigned.withColumns(
        {"floor": F.lit(int(NO_LOWER_BOUND)), "first_block": F.lit(0)}
    )
    seed_hits = _top_k_hits(
        _search_blocks(
            seed_queries, data.filter("block = 0"), F.lit(1), centres, k, blocking
        ),
        k,
    )
    seed_hits = scratch.materialize(seed_hits, "first")
    lower_bounds = seed_hits.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    queries = assigned.withColumnRenamed("cell", "home").join(
        lower_bounds, "id", "left"
    )
    queries = queries.withColumn(
        "floor", F.coalesce("floor", F.lit(int(NO_LOWER_BOUND)))
    )
    routed = _route_queries(queries, centres, radii, sizes > 0)
    routed = routed.withColumn("first_block", F.expr("int(cell = home)"))
    other_hits = _search_blocks(
        routed.filter(F.col("first_block") < num_blocks),
        data,
        num_blocks,
        centres,
        k,
        blocking,
    )
    return _top_k_hits(other_hits.unionByName(seed_hits.drop("rank")), k)


def _num_splits(sizes: np.ndarray, target_rows: int) -> Column:
    """Return the number of splits for each row's `cell`, at about `target_rows` rows per split."""
    return F.lit(np.maximum(np.round(sizes / target_rows), 1).astype(int).tolist())[
        F.col("cell")
    ]


def _assign_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the `cell` of each vector's nearest centre and its `distance` from that centre."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                rows = batch[start : start + _ROW_BATCH_SIZE]
                points = to_padded_matrix(rows["vector"], centres.shape[1])
                cell = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(
                    axis=1
                )
                rows = rows.append_column("cell", pa.array(cell, pa.int32()))
                yield rows.append_column(
                    "distance", pa.array(distances(points, centres[cell]))
                )

    return vectors.mapInArrow(
        assign, "id long, vector array<long>, cell int, distance double"
    )


def _route_queries(
    queries: DataFrame, centres: np.ndarray, radii: np.ndarray, non_empty: np.ndarray
):
    """Replicate each query to every `cell` that may contain a score at or above its `floor`."""
    centre_norms = np.linalg.norm(centres, axis=1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                rows = batch[start : start + _ROW_BATCH_SIZE]
                points = to_padded_matrix(rows["vector"], centres.shape[1])
                query_norms = np.linalg.norm(points, axis=1)[:, None]
                bounds = score_upper_bound(
                    points @ centres.T, query_norms, 0.0, centre_norms, radii
                )
                is_candidate = non_empty & (
                    bounds.clip(NO_LOWER_BOUND) >= rows["floor"].to_numpy()[:, None]
                )
                cells = pa.ListArray.from_arrays(
                    lengths_to_offsets(is_candidate.sum(axis=1)).astype(np.int32),
                    np.nonzero(is_candidate)[1].astype(np.int32),
                )
                yield rows.append_column("cells", cells)

    schema = "id long, vector array<long>, home int, floor long, cells array<int>"
    routes = scratch.materialize(queries.mapInArrow(route, schema), "routes")
    return routes.withColumn("cell", F.explode("cells"))


def _search_blocks(
    queries: DataFrame,
    data: DataFrame,
    num_blocks: Column,
    centres: np.ndarray,
    k: int,
    blocking: BlockingConfig,
) -> DataFrame:
    """Return each query's top hits in blocks [`first_block`, `num_blocks`) of its `cell`."""
    query_counts = np.zeros(len(centres), np.int64)
    for cell, count in queries.groupBy("cell").count().collect():
        query_counts[cell] = count
    num_groups = _num_splits(query_counts, blocking.query_rows)
    replicated_queries = queries.select(
        "cell",
        F.explode(F.sequence("first_block", num_blocks - 1)).alias("block"),
        F.pmod(F.xxhash64("id"), num_groups).cast("int").alias("group"),
        "id",
        "vector",
        "floor",
    )
    replicated_data = data.filter(
        F.col("cell").isin(np.flatnonzero(query_counts).tolist())
    ).select(
        "cell",
        F.col("block").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), num_groups - 1)).alias("group"),
        "id",
        "vector",
    )

    def search_block(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        hits = (np.zeros(0, np.int64),) * 3
        if len(query_block) and len(data_block):
            hits = DualTreeSearch(k, blocking.leaf_size).run(
                to_padded_matrix(query_block["vector"], centres.shape[1]),
                query_block["id"].to_numpy(),
                query_block["floor"].to_numpy(),
                to_padded_matrix(data_block["vector"], centres.shape[1]),
                data_block["id"].to_numpy(),
            )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), hits)))

    group_keys = ("cell", "block", "group")
    cogrouped = replicated_queries.groupBy(*group_keys).cogroup(
        replicated_data.groupBy(*group_keys)
    )
    return cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
