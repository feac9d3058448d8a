"""Leading eigenpairs of a symmetric matrix that is only known by its products."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

EPS = np.finfo(float).eps
# A residual this many roundings above zero, relative to the largest eigenvalue, is final.
ROUNDINGS = 32
# Products that one correction may take, and vectors of the subspace for each wanted pair.
INNER_STEPS = 6
BASIS_FACTOR = 8
# Searches without a much smaller residual, once it is below this share of the largest
# eigenvalue, before rounding is taken to be what is left.
PATIENCE = 3
NEARLY = 1e-11


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Solve ``product(x) = right`` for each column by itself, all with the same few products."""
    found = np.zeros_like(right)
    before, last = np.zeros_like(right), right
    size = np.linalg.norm(right, axis=0)
    enough = EPS * size
    earlier = np.ones_like(size)
    cosine, sine = -np.ones_like(size), np.zeros_like(size)
    diagonal, above, rest = np.zeros_like(size), np.zeros_like(size), size
    way, old_way = np.zeros_like(right), np.zeros_like(right)
    for step in range(steps):
        active = size > enough
        if not active.any():
            break
        safe = np.where(active, size, 1)
        unit = np.where(active, last / safe, 0)
        image = product(unit)
        if step:
            image = image - before * (size / earlier)
        along = (unit * image).sum(0)
        before, last = last, image - last * (along / safe)
        earlier, size = safe, np.linalg.norm(last, axis=0)
        over, turned, left = above, cosine * diagonal + sine * along, sine * diagonal - cosine * along
        above, diagonal = sine * size, -cosine * size
        length = np.maximum(np.hypot(left, size), EPS)
        cosine, sine = left / length, size / length
        old_way, way = way, (unit - old_way * over - way * turned) / length
        found = found + np.where(active, way * (cosine * rest), 0)
        rest = sine * rest
    return found


def _fresh_directions(basis: np.ndarray, more: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``more`` adds to ``basis``."""
    more = more / np.maximum(np.linalg.norm(more, axis=0), EPS)
    for _ in range(2):
        more = more - basis @ (basis.T @ more)
    left, sizes, _ = np.linalg.svd(more, full_matrices=False)
    fresh = left[:, sizes > 1e-10]
    return np.linalg.qr(fresh - basis @ (basis.T @ fresh))[0]


def leading_eigenpairs(product: Product, width: int, count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Jacobi-Davidson: the pairs wanted are taken from a subspace by Rayleigh-Ritz.
    For each one not yet final the correction equation, projected off the pairs found,
    is solved roughly by MINRES, and the subspace grows by the corrections.  All
    columns share the products, so each costs one pass over the data.  Pairs are
    locked from the largest down once their residual is down to rounding.
    """
    count = min(count, width)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, min(width, 2 * count))))[0]
    image = product(basis)
    best, waited = np.inf, 0
    while True:
        small = basis.T @ image
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        pairs, images = basis @ turns[:, :count], image @ turns[:, :count]
        residuals = images - pairs * values[:count]
        sizes = np.linalg.norm(residuals, axis=0)
        open_pairs = np.flatnonzero(sizes > ROUNDINGS * EPS * max(values[0], 0))
        rounded = sizes.max() < NEARLY * values[0] and sizes.max() > best / 2
        waited = waited + 1 if rounded else 0
        best = min(best, sizes.max())
        if not len(open_pairs) or basis.shape[1] == width or waited > PATIENCE:
            return values[:count], pairs
        wanted = np.arange(open_pairs[0], count)
        if basis.shape[1] + len(wanted) > BASIS_FACTOR * count:
            kept = turns[:, : 2 * count]
            basis, image = basis @ kept, image @ kept
        shifts = values[wanted]

        def projected(x: np.ndarray) -> np.ndarray:
            x = x - pairs @ (pairs.T @ x)
            x = product(x) - x * shifts
            return x - pairs @ (pairs.T @ x)

        fresh = _fresh_directions(basis, minres(projected, -residuals[:, wanted], INNER_STEPS))
        if not fresh.shape[1]:
            return values[:count], pairs
        basis, image = np.column_stack([basis, fresh]), np.column_stack([image, product(fresh)])
