"""Exact spectrum of a symmetric matrix of whole numbers with no negative eigenvalue.

The characteristic polynomial is found modulo many primes, which are shared out
among the tasks, and put together by the Chinese remainder theorem.  Its roots
are then enclosed by exact sign counts, and each eigenvector is solved for at its
root in integer arithmetic, so close and repeated eigenvalues lose no digits.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Binary places to which roots and eigenvectors are worked out.
PLACES = 128


def is_prime(n: int) -> bool:
    """Whether an odd number below 2**31 is prime (Miller-Rabin with bases that decide all of them)."""
    twos = (n - 1 & 1 - n).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, n - 1 >> twos, n)
        if x not in (0, 1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(limit: int) -> list[int]:
    """Primes below 2**31, from the largest on, whose product is over ``limit``."""
    found, product, n = [], 1, 2**31 - 1
    while product <= limit:
        if is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverse of each value modulo its prime, zero for zero."""
    result, power, exponent = np.ones_like(values), values % primes, primes - 2
    while exponent.any():
        result = np.where(exponent & 1, result * power % primes, result)
        power, exponent = power * power % primes, exponent >> 1
    return result


def hessenberg(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Similar matrices that are zero below the subdiagonal, one for each prime; ``matrix`` is (prime, row, column)."""
    h, each, p = matrix.copy(), np.arange(len(primes)), primes[:, None, None]
    for k in range(1, h.shape[1] - 1):
        pivot = k + np.argmax(h[:, k:, k - 1] != 0, axis=1)
        h[each, k], h[each, pivot] = h[each, pivot], h[each, k]
        h[each, :, k], h[each, :, pivot] = h[each, :, pivot], h[each, :, k]
        factors = h[:, k + 1:, k - 1] * inverse(h[:, k, k - 1], primes)[:, None] % primes[:, None]
        h[:, k + 1:] = (h[:, k + 1:] - factors[:, :, None] * h[:, k, None, :] % p) % p
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1:] * factors[:, None, :] % p).sum(axis=2)) % primes[:, None]
    return h


def characteristic_residues(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo each prime, the constant first."""
    h, size, p = hessenberg(matrix, primes), matrix.shape[1], primes[:, None]
    minors = [np.zeros((len(primes), size + 1), dtype=np.int64)]
    minors[0][:, 0] = 1
    for k in range(size):
        following = np.roll(minors[k], 1, axis=1)
        below = np.ones_like(primes)
        for i in range(k, -1, -1):
            following = (following - h[:, i, k, None] * below[:, None] % p * minors[i]) % p
            if i:
                below = below * h[:, i, i - 1] % primes
        minors.append(following)
    return minors[-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray, primes_per_task: int = 16) -> list[int]:
    """Coefficients of det(t - matrix), the constant first, for a matrix of Python integers."""
    size = len(matrix)
    # No eigenvalue is negative, so the coefficients add up to (1 + mean eigenvalue) ** size at most.
    primes = primes_beyond(2 * (2 + sum(matrix.diagonal()) // size) ** size)
    shared = spark.sparkContext.broadcast((matrix, primes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, chosen = shared.value
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for lo in range(0, len(ids), primes_per_task):
                part = ids[lo:lo + primes_per_task]
                p = np.array([chosen[i] for i in part], dtype=np.int64)
                rests = np.stack([(whole % int(q)).astype(np.int64) for q in p])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array(characteristic_residues(rests, p).tolist(), pa.list_(pa.int64()))], ["id", "rests"])

    tasks = -(-len(primes) // primes_per_task)
    rows = spark.range(0, len(primes), 1, tasks).mapInArrow(run, "id long, rests array<long>").collect()
    product = 1
    for p in primes:
        product *= p
    total = [0] * (size + 1)
    for row in rows:
        p = primes[row.id]
        unit = product // p * pow(product // p, -1, p)
        total = [t + r * unit for t, r in zip(total, row.rests)]
    return [t - product if 2 * t > product else t for t in (t % product for t in total)]


def largest_roots(polynomial: list[int], k: int) -> list[int]:
    """The ``k`` largest positive roots, with repeats, in units of 2 ** -PLACES and rounded up.

    All roots must be real.  Then the signs of the polynomial moved by t change
    exactly as often as there are roots beyond t.
    """
    size = len(polynomial) - 1
    scaled = [c << PLACES * (size - i) for i, c in enumerate(polynomial)]

    def beyond(t: int) -> int:
        moved = scaled[:]
        for i in range(size):
            for j in range(size - 1, i - 1, -1):
                moved[j] += t * moved[j + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(t: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * t + c
        return total

    roots = []
    positive = beyond(0)
    for number in range(1, min(k, positive) + 1):
        # More than number - 1 roots lie beyond low, but not beyond high.
        low, high = 0, (-polynomial[-2] << PLACES) + 1
        n_low, n_high = positive, 0
        while high - low > 1:
            middle = (low + high) // 2
            if n_low - n_high > 1:
                n = beyond(middle)
            else:
                n = n_high if value(middle) * (-1) ** n_high >= 0 else n_low
            if n >= number:
                low, n_low = middle, n
            else:
                high, n_high = middle, n
        roots.append(high)
    return roots


def solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of a linear system in fixed-point numbers; a pivot of zero counts as the smallest number."""
    a, b, size = matrix.copy(), right.copy(), len(right)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], b[[k, pivot]] = a[[pivot, k]], b[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factors = (a[k + 1:, k] << PLACES) // a[k, k]
        a[k + 1:, k + 1:] -= np.outer(factors, a[k, k + 1:]) >> PLACES
        b[k + 1:] -= factors * b[k] >> PLACES
    x = np.zeros(size, dtype=object)
    for k in range(size - 1, -1, -1):
        x[k] = ((b[k] << PLACES) - (a[k, k + 1:] * x[k + 1:]).sum()) // a[k, k]
    return x


def eigenvectors(matrix: np.ndarray, roots: list[int], steps: int = 3) -> np.ndarray:
    """Unit eigenvectors for ``roots`` as columns of doubles, by inverse iteration; the largest entry is positive."""
    size, found = len(matrix), []
    one, draw = 1 << PLACES, random.Random(1)

    def unit(v: np.ndarray) -> np.ndarray:
        # Earlier vectors are taken out, so that a repeated eigenvalue gives vectors at right angles.
        v = (v << PLACES) // int(np.abs(v).max() or 1)
        for other in found:
            v = v - ((v * other).sum() // (other * other >> PLACES).sum() * other >> PLACES)
        return (v << PLACES) // int(np.abs(v).max() or 1)

    for root in roots:
        shifted = (matrix << PLACES) - np.diag(np.array([root] * size, dtype=object))
        v = unit(np.array([draw.randrange(-one, one) for _ in range(size)], dtype=object))
        for _ in range(steps):
            v = unit(solve(shifted, v))
        found.append(v)
    columns = np.array([[float(x / one) for x in v] for v in found]).reshape(len(found), size).T
    columns = columns / np.sqrt((columns**2).sum(axis=0))
    return columns * np.sign(columns[np.abs(columns).argmax(axis=0), np.arange(len(found))]) if found else columns
