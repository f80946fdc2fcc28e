"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The number of negative pivots of an LDLᵀ factorisation of ``matrix - s`` is
the number of eigenvalues below ``s`` (Sylvester's law of inertia). Halving
by these counts isolates each wanted eigenvalue, Rayleigh quotient iteration
then converges cubically, and two more counts certify the eigenvalue's number.
"""

from __future__ import annotations

import numpy as np


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of ``matrix`` are larger than ``shift``.

    Pivots of one or two rows are chosen by size (Bunch and Parlett), so the
    count is reliable for indefinite matrices.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        top = int(diagonal.argmax())
        off = np.abs(a - np.diag(np.diag(a)))
        i, j = divmod(int(off.argmax()), len(a))
        if diagonal[top] >= 0.6404 * off[i, j]:
            pivot = [top]
            above += a[top, top] > 0
            if a[top, top] == 0:
                return above
        else:
            pivot = [i, j]
            above += 1  # such a block has one positive and one negative eigenvalue
        rest = np.delete(np.arange(len(a)), pivot)
        left = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - left @ np.linalg.solve(a[np.ix_(pivot, pivot)], left.T)
        a = (a + a.T) / 2
    return above


def _polish(matrix: np.ndarray, value: float, found: np.ndarray, low: float, high: float, gap: float) -> tuple[float, np.ndarray] | None:
    """The eigenpair between ``low`` and ``high``, or None if the iteration leaves them."""
    d = len(matrix)
    outside = lambda v: v - found.T @ (found @ v)
    x = outside(np.random.default_rng(0).standard_normal(d))
    x /= np.linalg.norm(x)
    for step in range(60):
        try:
            y = np.linalg.solve(matrix - value * np.eye(d), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            y = np.linalg.solve(matrix - (value + gap) * np.eye(d), x)
        y = outside(y)
        y /= np.linalg.norm(y)
        done = min(np.abs(y - x).max(), np.abs(y + x).max()) < 1e-14
        x = y
        if step >= 3:  # a few steps with the fixed shift turn x towards the isolated eigenvector first
            value = float(x @ matrix @ x)
        if done:
            break
    value = float(x @ matrix @ x)
    if not low - gap <= value <= high + gap or np.linalg.norm(matrix @ x - value * x) > 100 * gap:
        return None
    return value, x


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues closer together than double precision can tell apart are
    kept apart by making their vectors perpendicular.
    """
    d = len(matrix)
    count = min(count, d)
    bound = float(np.abs(matrix).sum(1).max())
    if bound == 0:
        return np.zeros(count), np.eye(d)[:count]
    gap = bound * d * np.finfo(float).eps
    values, vectors = [], np.empty((0, d))
    counts = {-bound - gap: d, bound + gap: 0}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(matrix, shift)
        return counts[shift]

    for number in range(1, count + 1):
        low = max(s for s, n in counts.items() if n >= number)
        high = min(s for s, n in counts.items() if n < number)
        pair = None
        while pair is None:
            alone = above(low) == number and above(high) == number - 1
            tight = high - low <= 4 * gap
            if alone or tight:
                pair = _polish(matrix, (low + high) / 2, vectors, low, high, gap)
                if pair is not None and not above(pair[0] + 4 * gap) < number <= above(pair[0] - 4 * gap):
                    pair = None
                if pair is None and tight:
                    raise ArithmeticError(f"eigenvalue {number} could not be certified")
            if pair is None:
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) >= number else (low, middle)
        values.append(pair[0])
        vectors = np.vstack([vectors, pair[1]])
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], vectors[order]
