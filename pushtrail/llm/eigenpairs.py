"""Eigenvalues and eigenvectors of a symmetric matrix within chosen intervals, by contour integration.

Counts of eigenvalues below a point (the inertia of the shifted matrix) cut the axis into
intervals, each around eigenvalues that lie close together.  An integral of the resolvent
along a circle around an interval projects any vectors onto the eigenvectors in it; the
integral is a weighted sum over a few complex shifts, each one linear system.  The matrix
restricted to these vectors is small, and its eigenpairs are those sought.  At the end the
number found must equal the count.
"""

from __future__ import annotations

import numpy as np

#: Points of the half circle at which the shifted systems are solved.
POINTS = 8
#: Eigenvalues nearer than this share of the largest are sought together.
TOGETHER = 1e-9


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v[0] += np.copysign(norm, v[0])
        v /= np.linalg.norm(v)
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def counts_below(diagonal: np.ndarray, beside: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each point: the negative pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - points
    below = (pivot < 0).astype(int)
    for d, b in zip(diagonal[1:], beside, strict=True):
        pivot = d - points - b * b / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def eigenvalue_bounds(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A narrow lower and upper bound of every eigenvalue, in falling order, by halving intervals."""
    size = len(matrix)
    parts = tridiagonal(matrix)
    radius = np.abs(matrix).sum(axis=1).max() * (1 + 1e-9) + np.finfo(float).tiny
    low, high = np.full(size, -radius), np.full(size, radius)
    above = np.arange(size, 0, -1)  # eigenvalues not above the k-th largest one
    while True:
        middle = (low + high) / 2
        if (high - low <= 4 * np.finfo(float).eps * radius).all() or ((middle == low) | (middle == high)).all():
            return low, high
        reached = counts_below(*parts, middle) >= above
        low, high = np.where(reached, low, middle), np.where(reached, middle, high)


def _within(matrix: np.ndarray, low: float, high: float, count: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenpairs between ``low`` and ``high``, repeated until they are as exact as doubles allow."""
    size, middle, radius = len(matrix), (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(POINTS)
    angles = np.pi / 2 * (points + 1)
    columns = min(size, count + 2 + count // 2)
    random, best = np.random.default_rng(1), np.inf
    basis = random.standard_normal((size, columns))
    while True:
        projected = np.zeros_like(basis)
        for angle, weight in zip(angles, weights, strict=True):
            turn = np.exp(1j * angle)
            solved = np.linalg.solve((middle + radius * turn) * np.eye(size) - matrix, basis.astype(complex))
            projected += weight / 2 * (radius * turn * solved).real
        basis, _ = np.linalg.qr(projected)
        values, small = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ small
        inside = (values > low) & (values < high)
        error = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0).max(initial=0) / scale
        # More turns help until rounding is all that is left.
        if inside.sum() == count and error >= best / 2:
            return values[inside], basis[:, inside]
        if inside.sum() == count:
            best = min(best, error)
        elif columns < size:
            # Some are missing: search among more vectors.
            columns, best = columns + 1, np.inf
            basis = np.hstack([basis, random.standard_normal((size, 1))])


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` largest positive eigenvalues in falling order and their unit eigenvectors as columns.

    Eigenvalues that rounding cannot tell from zero are left out.
    """
    size = len(matrix)
    if not size or not np.abs(matrix).any():
        return np.zeros(0), np.zeros((size, 0))
    low, high = eigenvalue_bounds(matrix)
    middle, scale = (low + high) / 2, high[0]
    positive = int((middle > size * 1e-14 * scale).sum())
    values, vectors, start = [], [], 0
    while start < min(wanted, positive):
        end = start + 1
        while end < size and middle[end - 1] - middle[end] <= TOGETHER * scale:
            end += 1
        ends = np.r_[np.inf, middle, -np.inf]  # the k-th largest one stands at k + 1
        room = min(ends[start] - ends[start + 1], ends[end] - ends[end + 1], scale) / 2
        found = _within(matrix, middle[end - 1] - room, middle[start] + room, end - start, scale)
        values.append(found[0])
        vectors.append(found[1])
        start = end
    # Vectors of different intervals are made orthogonal to the last digit.
    basis, _ = np.linalg.qr(np.hstack(vectors))
    values, small = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:wanted], (basis @ small)[:, ::-1][:, :wanted]
