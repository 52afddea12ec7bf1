"""Largest eigenvalues of a symmetric matrix by contour integration (the FEAST method).

A circle around an interval of eigenvalues is sampled at a few complex points
``z``. The solutions of ``(z - V) Y = X``, added up with the quadrature's weights,
keep what the vectors ``X`` have in the interval's eigenspace and damp the rest.
Rayleigh-Ritz finds the eigenpairs in the span of the result. Inertia counts, from
the signs of a symmetric factorisation, say how many eigenvalues an interval has,
so none is missed.
"""

from __future__ import annotations

import numpy as np

POINTS = 16  # of the quadrature
RATIO = 4.0  # upper end of an interval over its lower end


def above(matrix: np.ndarray, level: float) -> int:
    """How many eigenvalues are larger than ``level``: the positive pivots of ``matrix - level``.

    Pivots are of one or two rows (Bunch-Parlett); one of two rows has a
    positive and a negative eigenvalue.
    """
    a = matrix - level * np.eye(len(matrix))
    positive = 0
    while len(a):
        size = np.abs(a)
        i = int(np.argmax(np.diag(size)))
        j, k = np.unravel_index(np.argmax(size), size.shape)
        single = size[i, i] >= 0.64 * size[j, k]
        pivot = [i] if single else [j, k]
        if size[j, k] == 0:
            break
        rest = np.delete(np.arange(len(a)), pivot)
        block = a[np.ix_(pivot, pivot)]
        positive += int(block[0, 0] > 0) if single else 1
        a = a[np.ix_(rest, rest)] - a[np.ix_(rest, pivot)] @ np.linalg.solve(block, a[np.ix_(pivot, rest)])
    return positive


def in_interval(matrix: np.ndarray, low: float, high: float, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues in ``(low, high]`` and their vectors as columns."""
    size = len(matrix)
    width = min(size, 2 * count + 8)
    space = np.random.default_rng(seed).standard_normal((size, width))
    middle, radius = (low + high) / 2, (high - low) / 2
    angles = (np.arange(POINTS) + 0.5) * np.pi / POINTS  # the lower half circle gives the complex conjugates
    scale = np.abs(matrix).sum(1).max()
    for attempt in range(60):
        if attempt and attempt % 12 == 0 and width < size:  # too many eigenvalues just outside the interval
            width = min(size, 2 * width)
            space = np.random.default_rng(seed + attempt).standard_normal((size, width))
        if width < size:
            kept = np.zeros_like(space)
            for angle in angles:
                turn = np.exp(1j * angle)
                kept += (radius * turn * np.linalg.solve((middle + radius * turn) * np.eye(size) - matrix, space)).real / POINTS
            space = kept
        basis = np.linalg.qr(space)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ turned
        inside = (values > low) & (values <= high)
        wrong = np.abs(matrix @ space[:, inside] - space[:, inside] * values[inside]).max(initial=0.0)
        if inside.sum() == count and wrong <= 1e-14 * scale * np.sqrt(size):
            break
    if inside.sum() != count:
        raise ArithmeticError(f"{inside.sum()} of {count} eigenvalues found between {low} and {high}")
    return values[inside], space[:, inside]


def largest(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns.

    Those that are zero to working precision are left out, so there may be fewer.
    """
    top = np.abs(matrix).sum(1).max(initial=0.0) * 1.01  # no eigenvalue is larger
    least = top * len(matrix) * 1e-14
    values, vectors, high, found = [], [], top, 0
    while found < count and high > least:
        low = max(high / RATIO, least)
        more = above(matrix, low) - found
        while more > 2 * (count - found) and low < high * 0.999:  # a crowded interval: only its upper part is needed
            nearer = (low + high) / 2
            n = above(matrix, nearer) - found
            if n < count - found:
                break
            low, more = nearer, n
        if more:
            e, v = in_interval(matrix, low, high, more)
            values.append(e)
            vectors.append(v)
        found, high = found + more, low
    if not values:
        return np.empty(0), np.empty((len(matrix), 0))
    basis = np.linalg.qr(np.concatenate(vectors, 1))[0]  # vectors of neighbouring intervals made exactly orthogonal
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:count]
    return values[order], basis @ turned[:, order]
