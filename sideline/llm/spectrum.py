"""Eigenvalues and eigenvectors of an integer matrix from its exact characteristic polynomial.

The polynomial is found modulo many primes by Hessenberg reduction and put together by
Chinese remaindering. A symmetric matrix has real roots only, so Descartes' rule of signs
counts those above any point exactly, multiple ones too; halving intervals isolates and
refines them. Eigenvectors are the null spaces of the shifted matrix, by inverse iteration
in decimal arithmetic of ``DIGITS`` digits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np

# Roots are found to 2**-FRACTION_BITS.
FRACTION_BITS = 96
DIGITS = 80


def primes(least_product: int) -> list[int]:
    """Primes below 2**31, largest first, whose product exceeds ``least_product``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= least_product:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every odd number between 7 and 3.2e9."""
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    powers = (pow(base, (n - 1) >> twos, n) for base in (2, 3, 5, 7))
    return all(x == 1 or any(pow(x, 1 << k, n) == n - 1 for k in range(twos)) for x in powers)


def polynomial_mod(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, constant first, of det(xI - ``matrix``) modulo ``p`` < 2**31."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(size - 2):
        pivots = np.flatnonzero(h[k + 1 :, k])
        if not len(pivots):
            continue
        swap = [k + 1 + pivots[0], k + 1]
        h[swap[::-1]] = h[swap]
        h[:, swap[::-1]] = h[:, swap]
        factor = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factor % p).sum(axis=1)) % p
    # polys[k] belongs to the leading k rows and columns.
    polys = np.zeros((size + 1, size + 1), dtype=np.int64)
    polys[0, 0] = 1
    for k in range(size):
        weights, below = np.zeros(k + 1, dtype=np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        polys[k + 1, 1:] = polys[k, :-1]
        polys[k + 1] = (polys[k + 1] - (weights[:, None] * polys[: k + 1] % p).sum(axis=0)) % p
    return polys[size]


def coefficient_bound(trace: int, size: int) -> int:
    """A bound on the coefficients' size, for a matrix without negative eigenvalues."""
    return (2 + trace // max(size, 1)) ** size


def combine(residues: dict[int, list[int]]) -> list[int]:
    """The numbers, positive or negative, that have these remainders modulo each prime."""
    product, found = math.prod(residues), 0
    for p, values in residues.items():
        rest = product // p
        found = found + np.array([int(v) for v in values], dtype=object) * (rest * pow(rest, -1, p))
    return [x - product if 2 * x > product else x for x in (int(x) % product for x in found)]


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest positive roots, falling, each as often as it occurs, of a
    polynomial (constant first, leading coefficient 1) with real roots only."""
    size = len(polynomial) - 1
    scaled = [c << (FRACTION_BITS * (size - k)) for k, c in enumerate(polynomial)]
    top = 1 << (max(1, -scaled[-2]).bit_length() if size else 1)
    zeros = next(k for k, c in enumerate(polynomial) if c)
    roots = _between(scaled, 0, size - zeros, top, 0, count)
    with localcontext(prec=DIGITS):
        return [Decimal(root) / (1 << FRACTION_BITS) for root, _ in zip(roots, range(count), strict=False)]


def _above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``: the changes of sign after shifting it to 0."""
    shifted = list(polynomial)
    for k in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, k - 1, -1):
            shifted[i] += point * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def _value(polynomial: list[int], point: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * point + c
    return value


def _between(polynomial: list[int], low: int, over_low: int, high: int, over_high: int, count: int) -> Iterator[int]:
    """The roots above ``low`` and up to ``high``, falling, unless ``count`` lie higher."""
    held = over_low - over_high
    if not held or over_high >= count:
        return
    if high - low == 1:
        yield from [high] * held
    elif held == 1:
        # A lone root is where the sign turns.
        positive = over_high % 2 == 0
        while high - low > 1:
            middle = (low + high) // 2
            value = _value(polynomial, middle)
            if value == 0 or (value > 0) == positive:
                high = middle
            else:
                low = middle
        yield high
    else:
        middle = (low + high) // 2
        over = _above(polynomial, middle)
        yield from _between(polynomial, middle, over, high, over_high, count)
        yield from _between(polynomial, low, over_low, middle, over, count)


def eigenvectors(matrix: np.ndarray, values: list[Decimal]) -> np.ndarray:
    """Unit eigenvectors, one a column, for falling eigenvalues of a symmetric matrix of
    Python integers. Those of a multiple eigenvalue are any that are orthogonal."""
    found: list[np.ndarray] = []
    draws = np.random.default_rng(1)
    with localcontext(prec=DIGITS):
        matrix = matrix * Decimal(1)
        nudge = Decimal(1).scaleb(-(FRACTION_BITS * 3 // 10))
        for value in values:
            solve = _solver(matrix - np.diag([value + nudge] * len(matrix)))
            vector = draws.integers(1, 1000, len(matrix)).astype(object) * Decimal(1)
            for _ in range(3):
                for other in found:
                    vector = vector - other * (other @ vector)
                vector = solve(vector)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array(found, dtype=np.float64).reshape(len(found), len(matrix)).T


def _solver(matrix: np.ndarray):
    """Solves linear systems with ``matrix``, factored once."""
    work, order = matrix.copy(), np.arange(len(matrix))
    for k in range(len(work)):
        swap = [k + int(np.abs(work[k:, k]).argmax()), k]
        work[swap[::-1]], order[swap[::-1]] = work[swap], order[swap]
        work[k + 1 :, k] = work[k + 1 :, k] / work[k, k]
        work[k + 1 :, k + 1 :] = work[k + 1 :, k + 1 :] - np.outer(work[k + 1 :, k], work[k, k + 1 :])

    def solve(right: np.ndarray) -> np.ndarray:
        x = right[order]
        for k in range(1, len(x)):
            x[k] -= work[k, :k] @ x[:k]
        for k in range(len(x) - 1, -1, -1):
            x[k] = (x[k] - (work[k, k + 1 :] @ x[k + 1 :] if k + 1 < len(x) else 0)) / work[k, k]
        return x

    return solve
