"""Singular values and right singular vectors of a small square matrix by its bidiagonal form.

Householder reflections make the matrix bidiagonal. The qd algorithm with shifts that never
pass the smallest value finds the squared singular values, and a factorisation twisted at the
row with the smallest pivot gives each vector.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny
#: Values closer than this, relative to the larger one, have their vectors made orthogonal.
_CLUSTER = 1e-3


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper neighbours and right factor ``v``, such that ``matrix @ v`` has the
    singular values and left vectors of the bidiagonal."""
    a, n = np.array(matrix, float), len(matrix)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(u)
        return u / length if length else u

    for i in range(n):
        u = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(u, u @ a[i:, i:])
        if i < n - 2:
            u = reflector(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ u, u)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform; also the values whose reciprocals bound the smallest eigenvalue."""
    d, new_q, new_e, passed = q[0] - shift, [], [], []
    for i, upper in enumerate(e):
        passed.append(d)
        new_q.append(d + upper)
        ratio = q[i + 1] / new_q[-1] if new_q[-1] else 0.0
        new_e.append(upper * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, [*passed, d]


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, in falling order."""
    found, waiting = [], [((diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0)]
    while waiting:
        q, e, moved = waiting.pop()
        while len(q) > 1:
            # Neighbours that no longer matter split the matrix.
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS ** 2 * (moved + min(q[i], q[i + 1])) or e[i] < _TINY), None)
            if cut is not None:
                waiting.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            q, e, passed = _qd_step(q, e, 0.0)
            if min(passed) <= 0:  # a singular matrix: the next split removes the zero
                q[-1] = max(q[-1], 0.0)
                e[-1] = 0.0 if q[-1] == 0 else e[-1]
                continue
            shift = (1 - 4 * EPS * len(q)) / sum(1 / p for p in passed)
            shifted_q, shifted_e, left = _qd_step(q, e, shift)
            if min(left) >= 0 and shift > EPS * moved:
                q, e, moved = shifted_q, shifted_e, moved + shift
        found += [moved + v for v in q]
    return np.sort(np.maximum(found, 0.0))[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers from the top and from the bottom, and the pivot of each row where they may meet."""
    n, q, e, off = len(diagonal), diagonal ** 2, upper ** 2, diagonal[:-1] * upper
    down, up, s, p = np.zeros(n - 1), np.zeros(n - 1), np.empty(n), np.empty(n)
    floor = EPS * _TINY ** 0.5 + EPS ** 2 * value
    s[0], p[-1] = -value, q[-1] - value
    for i in range(n - 1):
        pivot = s[i] + q[i]
        pivot = pivot if abs(pivot) > floor else -floor
        down[i] = off[i] / pivot
        s[i + 1] = e[i] * s[i] / pivot - value
    for i in range(n - 2, -1, -1):
        pivot = e[i] + p[i + 1]
        pivot = pivot if abs(pivot) > floor else -floor
        up[i] = off[i] / pivot
        p[i] = q[i] * (p[i + 1] / pivot if e[i] else 1) - value
    return down, up, s + p + value


def _error(diagonal: np.ndarray, upper: np.ndarray, value: float, x: np.ndarray) -> float:
    """How far ``x`` is from being a right singular vector for the squared value."""
    image = diagonal * x
    image[:-1] += upper * x[1:]
    back = diagonal * image - value * x
    back[1:] += upper * image[:-1]
    return np.linalg.norm(back)


def singular_vectors(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular vectors, as columns, for the given squared values in falling order."""
    n, found = len(diagonal), []
    exact = 4 * n * EPS * max(squares, default=0.0)
    for i, value in enumerate(squares):
        near = [v for v, other in zip(found, squares) if other - value <= _CLUSTER * other]
        down, up, pivots = _twisted(diagonal, upper, value)
        best, least = None, np.inf
        for twist in np.argsort(np.abs(pivots), kind="stable"):
            z = np.zeros(n)
            z[twist] = 1.0
            for j in range(twist - 1, -1, -1):
                z[j] = -down[j] * z[j + 1]
            for j in range(twist, n - 1):
                z[j + 1] = -up[j] * z[j]
            z /= np.linalg.norm(z)
            left = z.copy()
            for _ in range(2):
                for v in near:
                    left -= (v @ left) * v
            rest = np.linalg.norm(left)
            # Of equal values' vectors, what is left beside those found may be mostly rounding.
            left /= max(rest, _TINY)
            error = _error(diagonal, upper, value, left) + EPS / max(rest, _TINY)
            if error < least:
                best, least = left, error
            if rest > 0.1 and error <= exact:
                break
        for v in near:
            best -= (v @ best) * v
        found.append(best / np.linalg.norm(best))
    return np.array(found).T.reshape(n, len(squares))


def principal_directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, all of them, and up to ``most`` right singular
    vectors as columns, leaving out those of values that are zero within rounding."""
    size = np.abs(matrix).max(initial=0)
    if not size:
        return np.zeros(len(matrix)), np.zeros((len(matrix), 0))
    diagonal, upper, v = bidiagonalise(matrix / size)
    squares = squared_singular_values(diagonal, upper)
    kept = squares[:most][squares[:most] > (EPS * len(matrix)) ** 2 * squares[0]]
    return squares * size ** 2, v @ singular_vectors(diagonal, upper, kept)
