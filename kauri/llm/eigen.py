"""Leading eigenvalues and eigenvectors of a symmetric matrix that fits in memory."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Householder reflections that leave only the diagonal and the one beside it: both of them, and the reflections."""
    a, mirrors = matrix.astype(np.float64).copy(), []
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        mirrors.append(mirror / length if length else mirror)
        v, rest = mirrors[-1], a[k:, k:]
        side = np.concatenate([[0.0], v])
        w = rest @ side
        w -= side * (side @ w)
        rest -= 2 * (np.outer(side, w) + np.outer(w, side))
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each point: the negative terms of its Sturm sequence."""
    least = EPS * EPS * (np.abs(diagonal).max() or 1.0)
    term, count = np.full(len(points), np.inf), np.zeros(len(points), np.int64)
    for d, squared in zip(diagonal, np.append(0.0, beside**2)):
        term = d - points - squared / term
        term = np.where(np.abs(term) < least, -least, term)
        count += term < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, largest first, each found by bisection."""
    around = np.abs(np.append(beside, 0.0)) + np.abs(np.append(0.0, beside))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    most_below = len(diagonal) - 1 - np.arange(k)
    for _ in range(200):
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        above = count_below(diagonal, beside, middle) <= most_below
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchanges; a pivot of 0 counts as a tiny one."""
    n, tiny = len(diagonal), EPS * (max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0)) or 1.0)
    main, up, up2, x = diagonal - shift, np.append(beside, 0.0), np.zeros(n), right.copy()
    for i in range(n - 1):
        below = beside[i]
        if abs(below) > abs(main[i]):
            main[i], below = below, main[i]
            up[i], main[i + 1] = main[i + 1], up[i]
            up2[i], up[i + 1] = up[i + 1], 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        factor = below / (main[i] or tiny)
        main[i + 1] -= factor * up[i]
        up[i + 1] -= factor * up2[i]
        x[i + 1] -= factor * x[i]
    for i in range(n - 1, -1, -1):
        known = (up[i] * x[i + 1] if i + 1 < n else 0.0) + (up2[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = (x[i] - known) / (main[i] if abs(main[i]) > tiny else tiny)
    return x


def leading_components(matrix: np.ndarray, k: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their unit eigenvectors (one per column), largest first.

    Vectors come from inverse iteration. Those whose eigenvalues lie close together are made orthogonal to
    each other in every step, since each alone would lean towards its neighbours.
    """
    scale = np.abs(matrix).max(initial=0.0) or 1.0
    diagonal, beside, mirrors = tridiagonalise(matrix / scale)
    k = min(k, len(matrix))
    values = leading_eigenvalues(diagonal, beside, k)
    rng, vectors, cluster = np.random.default_rng(seed), np.zeros((len(matrix), k)), 0
    norm = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0))
    for j, value in enumerate(values):
        if j and values[j - 1] - value > 1e-3 * norm:
            cluster = j
        close = vectors[:, cluster:j]
        vector = rng.standard_normal(len(matrix))
        for _ in range(5):
            vector = solve_shifted(diagonal, beside, value, vector / np.abs(vector).max())
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= close @ (close.T @ vector)
            vector /= np.linalg.norm(vector)
        vectors[:, j] = vector
    for at, mirror in reversed(list(enumerate(mirrors, 1))):
        vectors[at:] -= 2 * np.outer(mirror, mirror @ vectors[at:])
    return values * scale, vectors
