"""Whitening of vectors along principal components found from an exact characteristic polynomial.

The scatter of integer vectors is an integer matrix. Its characteristic polynomial is
computed modulo many primes, by reduction to Hessenberg form, and put together by the
Chinese remainder theorem. All its roots are real, so the number of roots above a point
is the number of sign changes of the polynomial shifted there (Budan and Fourier), which
isolates each root to any precision. Inverse iteration finds the null vector of the
matrix less its root.

Spark adds up the scatter, and deals the primes and roots to tasks. What the driver
holds depends on the number of dimensions alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.frames import stored

#: Bits to which a root is known, and bits of the fractions that its null vector is solved in.
ROOT_BITS, SOLVE_BITS = 96, 256
_LIMB, _ROWS = 20, 1 << 13  # sums of products of so many rows of such limbs are exact in doubles
_WIDE = pa.decimal128(38, 0)


# ------------------------------------------------------------------ polynomial
def is_prime(n: int) -> bool:
    """Miller and Rabin's test, certain for n below 3,215,031,751 with these bases."""
    if n < 2 or any(n % p == 0 for p in (2, 3, 5, 7)):
        return n in (2, 3, 5, 7)
    odd = (n - 1) // ((n - 1) & (1 - n))
    twos = ((n - 1) // odd).bit_length() - 1
    return all(pow(b, odd, n) == 1 or any(pow(b, odd << t, n) == n - 1 for t in range(twos)) for b in (2, 3, 5, 7))


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo a prime below 2**31, the constant one first."""
    a, n = (matrix % p).astype(np.int64), len(matrix)
    for k in range(n - 2):
        if not (below := np.flatnonzero(a[k + 1 :, k])).size:
            continue
        if (row := k + 1 + int(below[0])) != k + 1:
            a[[k + 1, row]] = a[[row, k + 1]]
            a[:, [k + 1, row]] = a[:, [row, k + 1]]
        factor = a[k + 2 :, k] * pow(int(a[k + 1, k]), -1, p) % p
        a[k + 2 :] = (a[k + 2 :] - factor[:, None] * a[k + 1]) % p
        a[:, k + 1] = (a[:, k + 1] + (a[:, k + 2 :] * factor % p).sum(1)) % p
    # The polynomials of the leading blocks follow from each other.
    blocks = np.zeros((n + 1, n + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(n):
        weights, product = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(a[i, k]) * product % p
            product = product * int(a[i, i - 1]) % p if i else 0
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (weights[:, None] * blocks[: k + 1] % p).sum(0)) % p
    return blocks[n]


def primes_for(matrix: np.ndarray) -> list[int]:
    """Primes whose product exceeds twice every coefficient of a positive semidefinite matrix's polynomial."""
    n, trace = len(matrix), int(np.trace(matrix))
    bits = n * math.log2(1 + trace / n) + 2
    return list(islice((q for q in count((1 << 31) - 1, -2) if is_prime(q)), int(bits / 30.9) + 1))


def combine(residues: dict[int, list[int]]) -> list[int]:
    """The integers, positive or negative, with these residues modulo each prime."""
    whole = math.prod(residues)
    total = [0] * len(next(iter(residues.values())))
    for p, values in residues.items():
        rest = whole // p
        unit = rest * pow(rest, -1, p)
        total = [t + unit * int(v) for t, v in zip(total, values, strict=True)]
    return [(t + whole // 2) % whole - whole // 2 for t in total]


def roots_above(coefficients: list[int], at: int) -> int:
    """How many roots, all real and counted as often as they occur, are greater than an integer."""
    c = list(coefficients)
    for k in range(len(c) - 1):
        for i in range(len(c) - 2, k - 1, -1):
            c[i] += at * c[i + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def root(coefficients: list[int], rank: int, bits: int = ROOT_BITS) -> tuple[int, int]:
    """(m, s): the rank-th greatest root, which must be positive, is within (m, m + 1] / 2**s, and m has at least `bits` bits."""
    n, shift = len(coefficients) - 1, 0
    while True:
        scaled = [c << shift * (n - k) for k, c in enumerate(coefficients)]
        low, high = 0, sum(abs(c) for c in scaled[n - 1 :])  # no root exceeds the sum of all of them
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) >= rank else (low, middle)
        if low.bit_length() >= bits:
            return low, shift
        shift += bits - low.bit_length() + 1


def null_vector(matrix: np.ndarray, m: int, shift: int, start: np.ndarray) -> np.ndarray:
    """The unit vector that matrix - m / 2**shift nearly annihilates, by inverse iteration from a start vector."""
    n = len(matrix)
    a = np.array([[int(v) << shift for v in row] for row in matrix], object)
    a[np.arange(n), np.arange(n)] -= m
    # Fractions of SOLVE_BITS bits, relative to the largest entry.
    norm = max(int(abs(a).max()).bit_length(), 1)
    a = np.array([[(int(v) << SOLVE_BITS) >> norm for v in row] for row in a], object)
    order, factors = np.arange(n), []
    for k in range(n):
        pivot = k + int(np.argmax(abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        for f in factors:
            f[[k, pivot]] = f[[pivot, k]]
        a[k, k] = a[k, k] or 1  # the matrix is singular to within the precision
        factor = np.zeros(n, object)
        factor[k + 1 :] = (a[k + 1 :, k] << SOLVE_BITS) // a[k, k]
        a[k + 1 :, k:] -= (factor[k + 1 :, None] * a[k, k:]) >> SOLVE_BITS
        factors.append(factor)
    v = start
    for _ in range(3):
        b = np.array([int(x * (1 << 62)) << (SOLVE_BITS - 62) for x in v], object)[order]
        for k, factor in enumerate(factors):
            b[k + 1 :] -= (factor[k + 1 :] * b[k]) >> SOLVE_BITS
        for k in range(n - 1, -1, -1):
            b[k] = ((b[k] - ((a[k, k + 1 :] * b[k + 1 :]).sum() >> SOLVE_BITS)) << SOLVE_BITS) // a[k, k]
        size = max(int(abs(b).max()).bit_length() - 100, 0)
        v = np.array([float(x >> size) for x in b])
        v /= np.linalg.norm(v)
    return v


# ---------------------------------------------------------------------- Spark
def _each(spark: SparkSession, items: list, fn: Callable[[object], list], kind: str) -> list[list]:
    """fn of every item, in order, worked out by as many tasks as there are cores."""
    tasks = min(len(items), spark.sparkContext.defaultParallelism)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["id"].to_pylist()
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([fn(items[k]) for k in at])], ["id", "values"])

    return [r["values"] for r in sorted(spark.range(0, len(items), 1, tasks).mapInArrow(run, f"id long, values array<{kind}>").collect())]


def components(spark: SparkSession, scatter: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest positive eigenvalues of an integer scatter matrix, falling, and their unit vectors as columns."""
    primes = primes_for(scatter)
    residues = _each(spark, primes, lambda p: polynomial_modulo(scatter, p).tolist(), "long")
    polynomial = combine(dict(zip(primes, residues, strict=True)))
    positive = len(scatter) - next(k for k, c in enumerate(polynomial) if c)
    start = np.random.default_rng(0).standard_normal((len(scatter), limit))
    start /= np.linalg.norm(start, axis=0)

    def one(rank: int) -> list[float]:
        m, shift = root(polynomial, rank)
        return [m / (1 << shift), *null_vector(scatter, m, shift, start[:, rank - 1]).tolist()]

    found = np.array(_each(spark, list(range(1, min(limit, positive) + 1)), one, "double")).reshape(-1, len(scatter) + 1)
    values, vectors = found[:, 0], found[:, 1:].T.copy()
    for k in range(len(values)):  # vectors of one repeated root become perpendicular
        for j in range(k):
            if values[j] == values[k]:
                vectors[:, k] -= vectors[:, j] * (vectors[:, j] @ vectors[:, k])
        vectors[:, k] /= np.linalg.norm(vectors[:, k])
    return values, vectors


def exact_products(y: np.ndarray) -> np.ndarray:
    """The sums of products of all pairs of columns of integers, as Python's integers."""
    bits = int(np.abs(y).max(initial=0)).bit_length()
    limbs = [y >> s if s + _LIMB > bits else y >> s & (1 << _LIMB) - 1 for s in range(0, bits + 1, _LIMB)]
    total = np.zeros((y.shape[1],) * 2, object)
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            total += (a.T.astype(np.float64) @ b.astype(np.float64)).astype(np.int64).astype(object) << _LIMB * (i + j)
    return total


def _dot(y: np.ndarray, other: list[int]) -> np.ndarray:
    """Exact products of rows of integers with one vector of them."""
    bits = int(np.abs(y).max(initial=0)).bit_length() + max(abs(v) for v in other).bit_length() + len(other).bit_length()
    return (y @ np.array(other, np.int64)).astype(object) if bits < 63 else y.astype(object) @ np.array(other, object)


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", limit: int = 8, scale: int = 1024) -> DataFrame:
    """Every vector's coordinates along the greatest principal components, each of unit variance over all vectors.

    Vectors that are null, empty or hold null or non-finite components take no part, nor do those without the most
    frequent length (of equally frequent ones, the greatest). Components become floor(scale * x), which must be below
    2**62. Repeated rows and null ids are kept and count each.

    Returns a row for each vector and component: vec_id, component (from 1, by falling variance), n (vectors), deviation
    (summed squares of n * x - sum, NULL if no long holds it), whitened, explained (share of the whole variance) and
    identity_error (the largest entry by which the covariance of all coordinates differs from the identity). There are
    no components without variance: equal vectors and empty tables give no rows.
    """
    spark, x = vectors.sparkSession, F.col(vector_column)
    own = vectors.select(F.col(id_column).cast("long").alias("vec_id"), x.alias("vector")).where(F.size(x) > 0)
    own = own.where(F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    sizes = own.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).limit(1).collect()
    result = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if not sizes:
        return spark.createDataFrame([], result)
    d, n = sizes[0]
    own = own.where(F.size("vector") == d)

    def integers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                part = batch.slice(first, _ROWS)
                y = np.floor(scale * part["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64))
                if np.abs(y).max() >= 1 << 62:
                    raise ValueError(f"a component is beyond {(1 << 62) / scale:g}")
                yield part["vec_id"], y.astype(np.int64).reshape(-1, d)

    upper = np.triu_indices(d)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(d + len(upper[0]), object)
        for _, y in integers(batches):
            total += np.r_[_dot(y.T, [1] * len(y)), exact_products(y)[upper]]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), pa.array([Decimal(int(v)) for v in total], _WIDE)],
                                         ["cell", "total"])

    cells = own.mapInArrow(sums, "cell long, total decimal(38,0)").groupBy("cell").agg(F.sum("total")).collect()
    total = np.array([int(v) for _, v in sorted(cells)], object)
    sum_, products = total[:d], np.zeros((d, d), object)
    products[upper] = products.T[upper] = total[d:]
    # n * n times the covariance; a constant added to every component changes neither this nor the deviations.
    scatter = n * products - np.outer(sum_, sum_)
    if not (trace := int(np.trace(scatter))):
        return spark.createDataFrame([], result)
    values, axes = components(spark, scatter, limit)
    mean, project, k = np.array([int(s) / n for s in sum_]), axes / np.sqrt(values) * n, len(values)
    squared = int((sum_ * sum_).sum())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, y in integers(batches):
            square = (y.astype(object) ** 2).sum(1) if np.abs(y).max() >= 1 << 28 else (y * y).sum(1).astype(object)
            deviation = n * n * square - 2 * n * _dot(y, sum_.tolist()) + squared
            yield pa.RecordBatch.from_arrays([ids, pa.array([Decimal(int(v)) for v in deviation], _WIDE), pa.array(list((y - mean) @ project))],
                                             ["vec_id", "deviation", "w"])

    placed = stored(own.mapInArrow(place, "vec_id long, deviation decimal(38,0), w array<double>"), "whitened")
    w, pairs = F.col("w"), [(i, j) for i in range(k) for j in range(i + 1)]
    covariance = placed.agg(*[F.covar_pop(w[i], w[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs, strict=True))
    explained = F.array(*[F.lit(v / trace) for v in values.tolist()])
    return placed.select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", explained[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"))
