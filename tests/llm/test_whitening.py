"""Tests for the Jacobi-Davidson eigensolver and PCA whitening, using dense decompositions as reference."""

import math
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseload.errors import ConvergenceError
from caseload.llm import queries, whitening
from caseload.llm.jacobi_davidson import largest_eigenpairs, minres
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id long, vector array<double>"
SPECTRA = {
    "falling": 1 / np.arange(1, 301),
    "flat": 1 + np.linspace(0.1, 0, 200),
    "tied": np.repeat([5.0, 3.0, 1.0], [5, 6, 89]),
    "nearly tied": np.append(2 + 1e-9 * np.arange(12)[::-1], np.linspace(1, 0, 88)),
    "low rank": np.append([4.0, 2.0, 1.0], np.zeros(61)),
    "steep": 10.0 ** -np.arange(64),
    "small": np.array([3.0, 2.0, 1.0]),
    "zero": np.zeros(20),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues), len(eigenvalues)))
    )[0]
    return (basis * eigenvalues) @ basis.T


def reference_whitening(
    points: np.ndarray, components: int
) -> tuple[np.ndarray, np.ndarray]:
    centered = points - points.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centered.T @ centered / len(points))
    top_eigenvalues = eigenvalues[::-1][:components]
    eigenvectors = eigenvectors[:, ::-1][:, :components]
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(components)]
    )
    return (
        centered @ eigenvectors / np.sqrt(top_eigenvalues),
        top_eigenvalues / eigenvalues.sum(),
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision_with_bounded_block_size(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    block_sizes = []

    def matmul(block):
        block_sizes.append(block.shape[1])
        return matrix @ block

    eigenvalues, eigenvectors, _ = largest_eigenpairs(matmul, len(matrix), 8)
    tolerance = 1e-13 * SPECTRA[name][0]
    assert np.abs(eigenvalues - SPECTRA[name][:8]).max() <= tolerance
    assert (
        np.linalg.norm(matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0).max()
        <= tolerance
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )
    assert max(block_sizes) <= 16 and len(block_sizes) < 150


def test_eigensolver_raises_when_max_iterations_exceeded():
    with pytest.raises(ConvergenceError):
        largest_eigenpairs(
            make_matrix_with_spectrum(SPECTRA["flat"]).__matmul__, 200, 8, most_rounds=2
        )


def test_minres_solves_batched_indefinite_systems():
    matrix = make_matrix_with_spectrum(np.arange(1.0, 13))
    shifts = np.array([0.0, 4.5, 20.0, 1.5])
    rhs = np.random.default_rng(2).normal(size=(12, 4)) * [1, 1, 1, 0]
    solution = minres(lambda block: matrix @ block - block * shifts, rhs, 40, 1e-13)
    assert np.allclose(matrix @ solution - solution * shifts, rhs, atol=1e-10)


def test_fit_keeps_precision_with_large_mean_and_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_TASK_VALUES", 500)
    monkeypatch.setattr(whitening, "_MOST_PARTS", 2)
    points = (
        np.random.default_rng(3).integers(-50, 50, (200, 6)) * np.arange(1.0, 7) + 1e9
    )
    df = table(spark, VECTOR_SCHEMA, list(enumerate(points.tolist())))
    model = whitening.fit(df, components=3)
    whitened_df = df.select(
        "vec_id", whitening.whiten("vector", model).alias("whitened")
    )
    expected, explained_ratio = reference_whitening(points - 1e9, 3)
    assert np.allclose(
        [row.whitened for row in sorted(whitened_df.collect())], expected, atol=1e-8
    )
    assert np.allclose(model.explained, explained_ratio, rtol=1e-12)
    assert whitening.identity_error(whitened_df, 3) < 1e-12
    assert whitening.identity_error(whitened_df.filter("whitened[0] > 0"), 3) > 0.5


@pytest.mark.parametrize("scales", [[1e9], [1e8, 1e4]])
def test_outliers_do_not_degrade_precision_of_smaller_components(spark, scales):
    points = np.random.default_rng(4).normal(size=(150, 40))
    points[: len(scales)] *= np.array(scales)[:, None]
    model = whitening.fit(table(spark, VECTOR_SCHEMA, list(enumerate(points.tolist()))))
    left_vectors, singular_values, _ = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    assert model.variances == pytest.approx(singular_values[:8] ** 2 / 150, rel=1e-7)
    assert np.abs(
        model.apply(points).T @ left_vectors[:, :8]
    ) / 150**0.5 == pytest.approx(np.eye(8), abs=1e-5)


def test_rounding_error_does_not_add_spurious_components(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(100, 3)) * [1e6, 1e3, 1] @ rng.normal(size=(3, 30))
    model = whitening.fit(table(spark, VECTOR_SCHEMA, list(enumerate(points.tolist()))))
    assert np.cov(model.apply(points).T, bias=True) == pytest.approx(
        np.eye(3), abs=1e-8
    )


def test_pads_short_vectors_and_skips_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0, 0.0]),
        (1, [1.0, 2.0, 0.0]),
        (None, [4.0]),
        (2, []),
        (3, [0.0, 7.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan] * 9),
        (7, [1.0, -math.inf]),
    ]
    df = table(spark, VECTOR_SCHEMA, valid_rows + invalid_rows).withColumn(
        "values", F.lit("extra")
    )
    model = whitening.fit(df)
    actual = dict(df.select("vec_id", whitening.whiten("vector", model)).collect())
    expected, _ = reference_whitening(
        np.array([(v + [0.0] * 3)[:3] for _, v in valid_rows]), 2
    )
    assert model.count == 5 and all(
        actual[vec_id] is None for vec_id, _ in invalid_rows
    )
    assert np.allclose([actual[vec_id] for vec_id, _ in valid_rows], expected)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.1, 0.7]], [[0.1, 0.7]] * 7])
def test_zero_variance_input_yields_no_components(spark, tmp_path, vectors):
    df = table(spark, VECTOR_SCHEMA, list(enumerate(vectors)))
    assert not len(whitening.fit(df).variances)
    df.toDF("vec_id", "embedding").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_whitened_embeddings_query_matches_dense_decomposition(spark, sample_dir):
    input_rows = sorted(queries.embeddings(spark, sample_dir).collect())
    points = (
        np.floor(1024 * np.array([row.embedding for row in input_rows])).astype(int)
        + 100_000
    )
    expected, explained_ratio = reference_whitening(points.astype(float), 8)
    actual = (
        queries.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    columns = {
        name: actual[name].to_numpy().reshape(-1, 8) for name in actual.column_names
    }
    assert (columns["component"] == np.arange(1, 9)).all() and (
        columns["n"] == len(points)
    ).all()
    deviations = np.square(len(points) * points - points.sum(axis=0)).sum(axis=1)
    assert (columns["deviation"] == deviations[:, None]).all()
    assert np.abs(columns["whitened"] - expected).max() < 1e-10
    assert np.allclose(columns["explained"], explained_ratio, rtol=1e-12)
    assert columns["identity_error"].max() < 1e-12


def test_loaded_model_whitens_new_rows_like_original_model(spark, tmp_path):
    points = np.random.default_rng(6).normal(size=(90, 5)) * [9, 5, 3, 2, 1]
    path = tmp_path / "m"
    df = table(spark, VECTOR_SCHEMA, list(enumerate(points.tolist())))
    model = whitening.fit(df.filter("vec_id < 60"), components=3)
    whitening.save(spark, model, str(path))
    loaded = whitening.load(spark, str(path))
    assert all(map(np.array_equal, astuple(loaded), astuple(model)))
    holdout_df = df.filter("vec_id >= 60").select(
        "vec_id", whitening.whiten("vector", loaded)
    )
    assert np.allclose(
        [whitened for _, whitened in sorted(holdout_df.collect())],
        model.apply(points[60:]),
    )


@pytest.mark.parametrize("vectors", [[], [[0.1, 0.7]] * 2])
def test_model_without_components_round_trips(spark, tmp_path, vectors):
    model = whitening.fit(table(spark, VECTOR_SCHEMA, list(enumerate(vectors))))
    whitening.save(spark, model, str(tmp_path / "model.json"))
    loaded = whitening.load(spark, str(tmp_path / "model.json"))
    assert all(map(np.array_equal, astuple(loaded), astuple(model)))
