"""PCA whitening of embeddings: project onto the top components and scale each to unit variance.

The covariance matrix is never materialized. Jacobi-Davidson only needs its products with a few
vectors, and each product is one pass over the data: a task centres its blocks X and sums X'(X v).
The vectors are packed into blocks and materialized once, so a pass shuffles no input rows and
losing an executor costs only its share of one pass. The driver holds a few dozen vectors.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.batches import to_padded_matrix
from caseload.llm.columns import finite_vector
from caseload.llm.jacobi_davidson import Eigenpairs, largest_eigenpairs, rounding_error
from caseload.sources import scratch
from caseload.sources.files import Location

_BLOCK_VALUES = 1 << 18
# Minimum values per task. Below this, task startup overhead outweighs the computation.
_TASK_VALUES = 1 << 20
# Maximum partial sums to collect to the driver. Any more are first tree-reduced on the executors.
_MOST_PARTS = 64
# A variance below this fraction of the largest in the same solve has lost too much precision.
_MIN_PRECISE_VARIANCE_RATIO = 1e-4


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening model.

    Attributes:
        count: The number of input vectors.
        sums: The per-dimension sum of the vectors.
        total_variance: The trace of the population covariance matrix (divisor `count`).
        variances: The largest eigenvalues of the covariance matrix, in descending order.
        components: The matching unit eigenvectors as columns, each with its largest entry positive.
        residuals: The norm of `covariance @ component - variance * component` for each component.
    """

    count: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray
    residuals: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - self.sums / max(self.count, 1)
        return centred @ self.components / np.sqrt(self.variances)


class _VectorBlocks:
    """A DataFrame's finite vectors, materialized as matrix blocks of bounded size."""

    def __init__(self, df: DataFrame, vector_col: str):
        vectors = df.select(finite_vector(vector_col).alias("vector"))
        packed = vectors.mapInArrow(
            _pack_blocks, "rows long, width long, type string, values binary"
        )
        materialized = scratch.materialize(packed, "blocks")
        sizes = materialized.agg(F.sum("rows"), F.max("width")).first()
        self.count, self.width = (size or 0 for size in sizes)
        self._tasks = 1 + self.count * self.width // _TASK_VALUES
        self._stored = materialized.coalesce(self._tasks)

    def total(self, term: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum `term` over all blocks in one pass and return the flattened result."""
        width = self.width

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
            terms = (
                term(_unpack_block(block.to_pylist()[0], width)) for block in blocks
            )
            total = sum(terms, start=term(np.zeros((0, width))))
            yield pa.record_batch({"part": [total.tobytes()]})

        def merge_partial_sums(table: pa.Table) -> pa.Table:
            total = sum(map(np.frombuffer, table["part"].to_pylist()))
            return pa.table({"part": [total.tobytes()]})

        partial_sums = self._stored.mapInArrow(sum_partition, "part binary")
        num_groups = self._tasks
        while num_groups > _MOST_PARTS:
            num_groups = -(-num_groups // _MOST_PARTS)
            group_id = F.pmod(
                F.xxhash64(F.spark_partition_id(), "part"), F.lit(num_groups)
            )
            partial_sums = partial_sums.withColumn("group", group_id).groupBy("group")
            partial_sums = partial_sums.applyInArrow(merge_partial_sums, "part binary")
        return sum(np.frombuffer(row.part) for row in partial_sums.collect())


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack vectors into matrix blocks, downcasting to float32 when that is lossless."""
    for batch in batches:
        vectors = batch["vector"].drop_null()
        width = int(vectors.value_lengths().to_numpy().max(initial=0))
        rows_per_block = max(_BLOCK_VALUES // max(width, 1), 1)
        for start in range(0, len(vectors), rows_per_block):
            matrix = to_padded_matrix(vectors[start : start + rows_per_block], width)
            with np.errstate(over="ignore"):
                matrix_f32 = matrix.astype(np.float32)
            matrix = matrix_f32 if (matrix_f32 == matrix).all() else matrix
            metadata = {
                "rows": [len(matrix)],
                "width": [width],
                "type": [matrix.dtype.str],
            }
            yield pa.record_batch(metadata | {"values": [matrix.tobytes()]})


def _unpack_block(block: dict, width: int) -> np.ndarray:
    matrix = np.zeros((block["rows"], width))
    values = np.frombuffer(block["values"], block["type"])
    matrix[:, : block["width"]] = values.reshape(block["rows"], block["width"])
    return matrix


@dataclass(frozen=True)
class _Covariance:
    """Covariance operator of the stored rows, deflated by the orthonormal columns of `removed`."""

    blocks: _VectorBlocks
    mean: np.ndarray
    removed: np.ndarray

    def trace(self) -> float:
        return float(self._average(lambda rows: np.square(rows).sum())[0])

    def times(self, columns: np.ndarray) -> np.ndarray:
        return self._average(lambda rows: rows.T @ (rows @ columns)).reshape(
            columns.shape
        )

    def without(self, axes: np.ndarray) -> "_Covariance":
        return replace(self, removed=np.linalg.qr(np.hstack([self.removed, axes]))[0])

    def _average(self, term: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        mean, removed = self.mean, self.removed

        def centred_term(rows: np.ndarray) -> np.ndarray:
            rows -= mean
            if removed.size:
                rows -= rows @ removed @ removed.T
            return term(rows)

        return self.blocks.total(centred_term) / self.blocks.count


def fit(
    df: DataFrame, components: int = 8, vector_col: str = "vector"
) -> WhiteningModel:
    """Fit the top principal `components` of all vectors, to double precision.

    Vectors that are null, or contain a null or non-finite value, are skipped. Shorter vectors are
    zero-padded, duplicates are all counted, and other columns are ignored. Time and memory grow
    linearly with vector length.

    Zero-variance directions cannot be whitened, so rank-deficient input yields fewer components,
    and empty input or identical vectors yield none. If variances tie, the components are an
    arbitrary orthonormal basis of their eigenspace. A corrupt vector with a billion times the norm
    of the others dominates the first component, but the remaining components stay accurate.
    """
    if components < 1:
        raise ValueError("whitening needs at least one component")
    blocks = _VectorBlocks(df, vector_col)
    count, width = blocks.count, blocks.width
    if not width:
        return WhiteningModel(
            count, np.zeros(0), 0.0, np.zeros(0), np.zeros((0, 0)), np.zeros(0)
        )
    sums = blocks.total(lambda rows: np.ascontiguousarray(rows.T).sum(axis=1))
    covariance = _Covariance(blocks, sums / count, np.zeros((width, 0)))
    trace = covariance.trace()
    variances, axes, residuals = _leading_eigenpairs(
        covariance, trace, min(components, width)
    )
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    return WhiteningModel(count, sums, trace, variances, axes, residuals)


def _leading_eigenpairs(covariance: _Covariance, trace: float, k: int) -> Eigenpairs:
    """Compute up to `k` leading eigenpairs, each accurate relative to its own eigenvalue.

    The solver's precision is relative to the largest variance, so much smaller eigenpairs are
    solved again after deflating the larger components. Typical embeddings need only one solve.
    """
    width = covariance.blocks.width
    eigenvalues = np.zeros(0)
    residuals = np.zeros(0)
    # Rounding error in the mean gives even identical vectors a small apparent variance.
    noise_floor = rounding_error(width, np.abs(covariance.mean).max()) ** 2
    while trace > noise_floor:
        pairs = largest_eigenpairs(covariance.times, width, k - len(eigenvalues))
        is_precise = pairs.values > max(
            noise_floor, _MIN_PRECISE_VARIANCE_RATIO * pairs.values[0]
        )
        eigenvalues = np.append(eigenvalues, pairs.values[is_precise])
        residuals = np.append(residuals, pairs.residuals[is_precise])
        covariance = covariance.without(pairs.vectors[:, is_precise])
        if len(eigenvalues) == k or not is_precise.any():
            break
        # Each component is only accurate to its residual, so deflation leaves this much variance.
        noise_floor += (
            rounding_error(width, pairs.values[0]) ** 2 / pairs.values[is_precise]
        ).sum()
        trace = covariance.trace()
    return Eigenpairs(eigenvalues, covariance.removed, residuals)


def whiten(vector_col: str, model: WhiteningModel) -> Column:
    """Centre each vector, project it onto the components and divide by their standard deviations.

    Returns null for vectors that `fit` would skip. Missing dimensions are treated as zeros, and
    dimensions beyond the model's width are ignored. Requires no shuffle.
    """
    width, components = model.components.shape

    @F.arrow_udf("array<double>")
    def whitened(vectors: pa.Array) -> pa.Array:
        values = model.apply(to_padded_matrix(vectors, width)).ravel()
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * components
        return pa.ListArray.from_arrays(offsets, values, mask=vectors.is_null())

    return whitened(F.slice(finite_vector(vector_col), 1, width))


def identity_error(
    rows: DataFrame, components: int, whitened_col: str = "whitened"
) -> float:
    """Return the maximum absolute deviation of a vector column's covariance from the identity.

    The error is near 0 on the training data and measures drift on other data. Null vectors are
    ignored. Returns 0 if there are no vectors or no components.
    """
    values = F.col(whitened_col)
    errors = [
        F.abs(F.covar_pop(values[i], values[j]) - int(i == j))
        for i, j in combinations_with_replacement(range(components), 2)
    ]
    return (
        (rows.agg(F.array_max(F.array(*errors))).first()[0] or 0.0) if errors else 0.0
    )


def save(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Write a model to a JSON file without loss of precision.

    Vectors are comparable only if the same model whitened them, and refitting may rotate tied
    components. Persist the model used to build an index, and reuse it for queries and new rows.
    """
    Location(spark, path).write_text(
        "", json.dumps(asdict(model), default=np.ndarray.tolist)
    )


def load(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by `save`."""
    fields = json.loads(Location(spark, path).read_text())
    arrays = {
        name: np.array(val, float)
        for name, val in fields.items()
        if isinstance(val, list)
    }
    model = WhiteningModel(**fields | arrays)
    shape = len(model.sums), len(model.variances)
    return replace(model, components=model.components.reshape(shape))
