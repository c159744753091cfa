"""Eigendecomposition of a positive semidefinite matrix using pivoted Cholesky and one-sided Jacobi rotations.

If ``A = L L'`` and rotations from the right make the columns of ``L`` orthogonal, their squared norms are the
eigenvalues of ``A`` and their directions its eigenvectors. The rotations need not be stored, and small eigenvalues are
as accurate as large ones even when the dimensions have very different scales. See Veselić and Hari, "A note on a
one-sided Jacobi algorithm" (1989), and Demmel and Veselić, "Jacobi's method is more accurate than QR" (1992).
"""

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# A dimension is treated as linearly dependent if its residual variance is at most this fraction of its total variance.
_RANK_TOLERANCE = 2.0**-40
# Convergence is quadratic and typically takes about ten sweeps.
_MAX_SWEEPS = 60


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    columns = orthogonalize_columns(pivoted_cholesky(matrix))
    norms = np.linalg.norm(columns, axis=0)
    signs = np.where(
        columns.max(axis=0, initial=0) >= -columns.min(axis=0, initial=0), 1, -1
    )
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, (columns * signs / norms)[:, order]


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Return ``L`` with ``L L' = matrix`` and ``rank(matrix)`` columns. It is triangular with rows in pivot order."""
    factor = np.zeros_like(matrix)
    residual = matrix.diagonal().copy()
    for rank in range(len(matrix)):
        residual[residual <= _RANK_TOLERANCE * matrix.diagonal()] = 0
        pivot = residual.argmax()
        if not residual[pivot]:
            return factor[:, :rank]
        column = (matrix[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]) / np.sqrt(
            residual[pivot]
        )
        factor[:, rank] = np.where(residual > 0, column, 0)
        residual -= factor[:, rank] ** 2
        residual[pivot] = 0
    return factor


def orthogonalize_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal. Disjoint pairs are rotated in one vectorized step."""
    columns = factor.T.copy()
    tolerance = _EPSILON * max(len(factor), 4)
    for _ in range(_MAX_SWEEPS):
        if not sum(
            _apply_jacobi_rotations(columns, *pairs, tolerance)
            for pairs in _round_robin_pairs(len(columns))
        ):
            return columns.T
    raise ArithmeticError("the Jacobi rotations did not converge")


def _apply_jacobi_rotations(
    columns: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray, tolerance: float
) -> int:
    """Orthogonalize each pair in place using the smaller rotation angle. Return the number of pairs rotated."""
    left = columns[left_idx]
    right = columns[right_idx]
    a = np.vecdot(left, left)
    b = np.vecdot(right, right)
    dot = np.vecdot(left, right)
    needs_rotation = np.abs(dot) > tolerance * np.sqrt(a) * np.sqrt(b)
    angle = np.where(
        needs_rotation, np.arctan2(np.where(a >= b, 2, -2) * dot, np.abs(a - b)) / 2, 0
    )[:, None]
    cos, sin = np.cos(angle), np.sin(angle)
    columns[left_idx], columns[right_idx] = (
        cos * left + sin * right,
        cos * right - sin * left,
    )
    return np.count_nonzero(needs_rotation)


def _round_robin_pairs(n_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every pair of column indices exactly once, in rounds of disjoint pairs."""
    indices = np.arange(n_columns + n_columns % 2)
    for _ in range(len(indices) - 1):
        left_idx = indices[: len(indices) // 2]
        right_idx = indices[::-1][: len(indices) // 2]
        in_bounds = np.maximum(left_idx, right_idx) < n_columns
        yield left_idx[in_bounds], right_idx[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)
