"""Matrix-free solver for the largest eigenpairs of a positive semi-definite matrix.

Implements block Jacobi-Davidson (Sleijpen and van der Vorst, 1996). Rayleigh-Ritz extracts the best
approximate eigenpairs from a small search subspace. Pairs whose residual has reached rounding error
are locked, and the subspace is kept orthogonal to them. Each remaining pair expands the subspace
with a correction t, computed by a few MINRES iterations on

    (I - QQ')(A - shift)(I - QQ') t = -residual,

where Q holds the locked and active vectors. Each matrix product is a full pass over the data, so a
block's correction equations are solved together and share one product per iteration.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from caseload.errors import ConvergenceError

# Multiplies the matrix by a block of column vectors.
LinearOperator = Callable[[np.ndarray], np.ndarray]

_EPSILON = np.finfo(float).eps


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, their unit eigenvectors as columns, and residual norms."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def rounding_error(dim: int, matrix_norm: float) -> float:
    """Estimate the residual due to float64 rounding for a matrix of this dimension and norm."""
    return 8 * _EPSILON * dim**0.5 * matrix_norm


def largest_eigenpairs(
    matmat: LinearOperator,
    dim: int,
    k: int,
    inner_steps: int = 6,
    most_rounds: int = 300,
) -> Eigenpairs:
    """Return the `k` largest eigenpairs of a `dim` x `dim` matrix, or all of them if `k > dim`.

    The block size is `2 * k`, so that a small gap after the k-th eigenvalue does not slow
    convergence. The search subspace holds three blocks and restarts from the best two.
    """
    k, block_size = min(k, dim), min(2 * k, dim)
    locked = np.zeros((dim, 0))
    values = np.zeros(0)
    locked_norms = np.zeros(0)
    basis = _orthonormalize_against(
        np.random.default_rng(0).normal(size=(dim, block_size)), locked
    )
    image = matmat(basis)
    for _ in range(most_rounds):
        ritz_values, basis, image = _rayleigh_ritz(basis, image)
        residuals = _project_out(image - basis * ritz_values, locked)
        norms = np.linalg.norm(residuals, axis=0)
        converged = norms <= rounding_error(
            dim, np.abs(np.append(values, ritz_values)).max()
        )
        # Only lock pairs in descending order, so that a smaller one never displaces a larger one.
        n_to_lock = min(int(np.cumprod(converged).sum()), k - len(values))
        locked = np.hstack([locked, basis[:, :n_to_lock]])
        values = np.append(values, ritz_values[:n_to_lock])
        locked_norms = np.append(locked_norms, norms[:n_to_lock])
        if len(values) == k:
            order = np.argsort(-values, kind="stable")
            return Eigenpairs(values[order], locked[:, order], locked_norms[order])

        active = slice(n_to_lock, n_to_lock + block_size - len(values))
        # An eigenvalue lies within the residual norm of each Ritz value. Shifting to the upper
        # bound keeps a poor initial guess from converging to an interior eigenvalue.
        shifts = (ritz_values + norms)[active]
        deflation_basis = np.hstack([locked, basis[:, active]])
        corrections = _solve_correction_equations(
            matmat, deflation_basis, shifts, residuals[:, active], inner_steps
        )
        basis, image = (
            columns[:, n_to_lock : n_to_lock + 2 * block_size]
            for columns in (basis, image)
        )
        full_basis = np.hstack([locked, basis])
        new_vectors = _orthonormalize_against(corrections, full_basis)
        if new_vectors.size:
            basis, image = np.hstack([basis, new_vectors]), np.hstack(
                [image, matmat(new_vectors)]
            )
        else:
            # Only rounding error accumulated over restarts remains. Recompute the product to clear it.
            basis = _orthonormalize_against(
                np.hstack([basis, residuals[:, active]]), locked
            )
            image = matmat(basis)
    raise ConvergenceError(
        f"{len(values)} of {k} eigenpairs settled in {most_rounds} rounds"
    )


def _rayleigh_ritz(basis: np.ndarray, image: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the Ritz values (descending), the Ritz vectors, and the matrix times those vectors."""
    projected = basis.T @ image
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], image @ rotation[:, ::-1]


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning 0 where the denominator is 0."""
    return numerator / np.where(denominator == 0, np.inf, denominator)


def _orthonormalize_against(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize `vectors` against an orthonormal `basis`, dropping dependent directions."""
    vectors = _safe_divide(vectors, np.linalg.norm(vectors, axis=0))
    directions, singular_values, _ = np.linalg.svd(
        _project_out(vectors, basis), full_matrices=False
    )
    return np.linalg.qr(_project_out(directions[:, singular_values > 1e-8], basis))[0]


def _solve_correction_equations(
    matmat: LinearOperator,
    deflation_basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(vectors, deflation_basis)
        return _project_out(matmat(vectors) - vectors * shifts, deflation_basis)

    return minres(
        apply_projected_operator, -_project_out(residuals, deflation_basis), max_iter
    )


def minres(
    matmat: LinearOperator, rhs: np.ndarray, max_iter: int, rtol: float = 1e-4
) -> np.ndarray:
    """Solve one symmetric system for each column of `rhs` (Paige and Saunders, 1975).

    `matmat` applies each column's own matrix, which may be indefinite. It is called `max_iter`
    times, or until every residual norm is at most `rtol` times the norm of its right-hand side.
    """
    rhs_norm = np.linalg.norm(rhs, axis=0)
    solution, v_prev, direction, prev_direction = np.zeros((4, *rhs.shape))
    beta, sine, prev_sine = np.zeros((3, len(rhs_norm)))
    cosine, prev_cosine = np.ones((2, len(rhs_norm)))
    v = _safe_divide(rhs, rhs_norm)
    residual = rhs_norm
    for _ in range(max_iter):
        if (np.abs(residual) <= rtol * rhs_norm).all():
            break
        v_next = matmat(v) - beta * v_prev
        alpha = (v * v_next).sum(axis=0)
        v_next -= alpha * v
        beta_next = np.linalg.norm(v_next, axis=0)

        # Apply the last two Givens rotations to the new Lanczos column, then compute the next one.
        superdiag2 = prev_sine * beta
        superdiag1 = prev_cosine * beta
        superdiag1, alpha = (
            cosine * superdiag1 + sine * alpha,
            cosine * alpha - sine * superdiag1,
        )
        pivot = np.hypot(alpha, beta_next)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(alpha, pivot)
        sine = _safe_divide(beta_next, pivot)

        next_direction = _safe_divide(
            v - superdiag1 * direction - superdiag2 * prev_direction, pivot
        )
        prev_direction = direction
        direction = next_direction
        solution = solution + cosine * residual * direction
        residual = -sine * residual
        v_prev = v
        v = _safe_divide(v_next, beta_next)
        beta = beta_next
    return solution
