"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections turn the matrix into a tridiagonal one, counts of sign changes (Sturm) close in on
each wanted eigenvalue by bisection, and inverse iteration gives the vectors. Vectors of eigenvalues that
lie close together are made orthogonal to each other in every step.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, q) with a = q t q', where q is orthogonal."""
    a, n = a.copy(), len(a)
    q = np.eye(n)
    for k in range(n - 2):
        x = a[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        if size == 0:
            continue
        v = x / size
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are less than each ``x``: the negative pivots."""
    least = np.finfo(np.float64).tiny / EPS
    pivot = diagonal[0] - x
    below = (pivot < 0).astype(np.int64)
    for d, e in zip(diagonal[1:], off, strict=True):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - x - e * e / pivot
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` greatest eigenvalues, falling."""
    n = len(diagonal)
    around = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low = np.full(count, (diagonal - around).min())
    high = np.full(count, (diagonal + around).max() * (1 + 4 * EPS) + np.finfo(np.float64).tiny)
    place = n - np.arange(count)          # the k-th greatest has n - k eigenvalues up to it
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        beyond = count_below(diagonal, off, middle) >= place
        low, high = np.where(beyond, low, middle), np.where(beyond, middle, high)


def _solve(diagonal: np.ndarray, off: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; tiny pivots count as ``least``."""
    n = len(diagonal)
    rows, b = np.zeros((n, 3)), b.copy()
    now = np.array([diagonal[0], off[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        below = np.array([off[i], diagonal[i + 1], off[i + 1] if i + 2 < n else 0.0])
        if abs(below[0]) > abs(now[0]):
            now, below = below, now
            b[i], b[i + 1] = b[i + 1], b[i]
        if abs(now[0]) < least:
            now[0] = least
        factor = below[0] / now[0]
        rows[i] = now
        b[i + 1] -= factor * b[i]
        now = np.array([below[1] - factor * now[1], below[2] - factor * now[2], 0.0])
    if abs(now[0]) < least:
        now[0] = least
    rows[n - 1] = now
    x = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        x[i] = (b[i] - rows[i, 1] * x[i + 1] - rows[i, 2] * x[i + 2]) / rows[i, 0]
    return x[:n]


def leading_eigen(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues, falling, and their unit eigenvectors as columns."""
    n = len(a)
    count = min(count, n)
    if not count or not a.any():
        return np.zeros(count), np.eye(n)[:, :count]
    diagonal, off, q = tridiagonal(a)
    values = leading_values(diagonal, off, count)
    scale = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0), np.finfo(np.float64).tiny)
    random, found = np.random.default_rng(0), np.zeros((n, count))
    first = 0
    for k in range(count):
        if k and values[k - 1] - values[k] > 1e-3 * scale:
            first = k                     # a new cluster begins
        x = random.normal(size=n)
        for _ in range(5):
            x = _solve(diagonal - values[k], off, x / np.linalg.norm(x), EPS * scale)
            for _ in range(2):
                x -= found[:, first:k] @ (found[:, first:k].T @ x)
        found[:, k] = x / np.linalg.norm(x)
    vectors = q @ found
    return np.einsum("ik,ik->k", vectors, a @ vectors), vectors
