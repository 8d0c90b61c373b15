"""Singular values and right singular vectors of a small matrix, by way of its bidiagonal form.

Householder reflections make the matrix bidiagonal. The differential qd
algorithm with shifts (dqds) then finds the squares of the singular values; it
only adds, multiplies and divides positive numbers, so small values come out
as accurately as large ones. A twisted factorisation of the bidiagonal's
product gives each vector directly, without iteration.

The matrix has as many columns as a vector has entries, however many vectors
it stands for, so this part runs in one place.
"""

from __future__ import annotations

import numpy as np

_EPS = float(np.finfo(float).eps)
_TINY = 1e-290
#: Vectors whose squared singular values are closer than this, in proportion, are made orthogonal to each other.
CLOSE = 1e-3


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and P of a square matrix that equals Q B P^T."""
    left, size = np.array(matrix, dtype=float), len(matrix)
    right = np.eye(size)

    def reflect(vector: np.ndarray) -> np.ndarray:
        """Unit vector whose reflection turns the given one onto its first axis."""
        out = vector.copy()
        out[0] += np.copysign(np.linalg.norm(vector), vector[0])
        length = np.linalg.norm(out)
        return out / length if length else out

    for k in range(size):
        own = reflect(left[k:, k])
        left[k:, k:] -= 2 * np.outer(own, own @ left[k:, k:])
        if k + 2 < size:
            own = reflect(left[k, k + 1 :])
            left[k:, k + 1 :] -= 2 * np.outer(left[k:, k + 1 :] @ own, own)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ own, own)
    return np.diag(left).copy(), np.diag(left, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One qd transform; None if the shift exceeds the smallest value."""
    rest, new_q, new_e = q[0] - shift, [], []
    for value, coupling in zip(q[1:], e):
        if rest < 0:
            return None
        grown = max(rest + coupling, _TINY)
        share = value / grown
        new_q.append(grown)
        new_e.append(coupling * share)
        rest = rest * share - shift
    return None if rest < 0 else ([*new_q, rest], new_e)


def _shift(q: list[float], e: list[float]) -> float:
    """Estimate from below of the smallest value, from the last two rows."""
    a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
    half = (a - b) / 2
    root = b - c / (half + np.copysign(np.hypot(half, np.sqrt(c)), half)) if c else min(a, b)
    return max(float(root) - e[-1], 0.0)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first, by dqds."""
    found: list[float] = []
    blocks = [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in upper], 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= _EPS**2 * (moved + min(q[k], q[k + 1])) or e[k] < _TINY), None)
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], moved))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            shift = _shift(q, e)
            while (swept := _sweep(q, e, shift)) is None:
                shift = shift / 4 if shift > _EPS * (moved + q[-1]) else 0.0
            (q, e), moved = swept, moved + shift
        found.append(moved + q[0])
    return np.array(sorted(found, reverse=True))


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float, avoid: np.ndarray) -> np.ndarray:
    """Unit vector of B^T B for one squared singular value, orthogonal to those to avoid.

    B^T B less the value is factorised from the top and from the bottom. Where
    the two meet with the least remainder, the vector is largest.
    """
    size = len(diagonal)
    q, ratio = diagonal**2, upper / diagonal[:-1]
    top, bottom = np.empty(size), np.empty(size)
    down, up = np.empty(size - 1), np.empty(size - 1)
    top[0], bottom[-1] = -value, q[-1] - value
    nudge = _EPS * _EPS * (q.max() + value) + _TINY
    for k in range(size - 1):
        pivot = top[k] + q[k]
        down[k] = q[k] * ratio[k] / (pivot if abs(pivot) > nudge else nudge)
        top[k + 1] = down[k] * ratio[k] * top[k] - value
    for k in range(size - 2, -1, -1):
        coupling = q[k] * ratio[k] ** 2
        pivot = coupling + bottom[k + 1]
        pivot = pivot if abs(pivot) > nudge else nudge
        share = q[k] / pivot
        up[k] = ratio[k] * share
        bottom[k] = (pivot - coupling if pivot == nudge else bottom[k + 1]) * share - value
    best = np.zeros(size)
    for twist in np.argsort(np.abs(top + bottom + value), kind="stable"):
        vector = np.zeros(size)
        vector[twist] = 1.0
        for k in range(twist - 1, -1, -1):
            vector[k] = -down[k] * vector[k + 1]
        for k in range(twist, size - 1):
            vector[k + 1] = -up[k] * vector[k]
        vector /= np.linalg.norm(vector)
        for _ in range(2):
            vector = vector - avoid @ (avoid.T @ vector)
        length = np.linalg.norm(vector)
        if length > np.linalg.norm(best):
            best = vector
        if length > 0.1:
            break
    best = best / np.linalg.norm(best)
    best = best - avoid @ (avoid.T @ best)
    return best / np.linalg.norm(best)


def right_singular_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares of all singular values, largest first, and the vectors of the first ones as columns.

    Vectors are left out where the singular value is zero to working precision.
    """
    diagonal, upper, right = bidiagonalise(matrix)
    size = max(np.abs(diagonal).max(), np.abs(upper).max(initial=0.0))
    if not size:
        return np.zeros(len(diagonal)), np.zeros((len(diagonal), 0))
    # Scaled to about 1, and without zeros on the diagonal, which change the matrix by less than its rounding.
    diagonal, upper = diagonal / size, upper / size
    diagonal = np.where(np.abs(diagonal) < _EPS / 8, _EPS / 8, diagonal)
    squares = squared_singular_values(diagonal, upper)
    usable = squares[: min(most, len(squares))]
    usable = usable[usable > (len(squares) * _EPS) ** 2 * squares[0]]
    vectors = np.zeros((len(diagonal), len(usable)))
    for k, value in enumerate(usable):
        near = [j for j in range(k) if usable[j] - value <= CLOSE * usable[j]]
        vectors[:, k] = _twisted(diagonal, upper, float(value), vectors[:, near])
    return squares * size**2, right @ vectors
