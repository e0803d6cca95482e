"""Whitening of embeddings along their principal components, from exact whole-number sums.

Entries are rounded down to whole numbers once.  From there on sums, products and
the covariance's characteristic polynomial are exact, so the components don't
depend on how Spark splits the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.spectrum import PLACES, characteristic_polynomial, eigenvectors, largest_roots
from panelflow.session import written_once

#: Entries of a batch that are worked on at a time.
ENTRIES = 1_000_000


def whole_vectors(column: pa.Array, size: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """(positions of the usable vectors, their entries times ``scale``, rounded down)."""
    lengths = np.asarray(column.value_lengths().fill_null(0), dtype=np.int64)
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), lengths)
    matrix = np.zeros((len(column), size))
    matrix[row, np.arange(len(entries)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = entries
    usable = np.asarray(column.is_valid()) & np.isfinite(matrix).all(axis=1)
    with np.errstate(over="ignore"):
        scaled = np.floor(matrix[usable] * scale)
    return np.flatnonzero(usable), np.clip(scaled, -(2.0**63), 2.0**63 - 1024).astype(np.int64)


def pack(vectors: np.ndarray) -> list[bytes]:
    """Each vector as bytes, with two bytes an entry where that is enough."""
    small = (np.abs(vectors.astype(np.float64)) < 2**15).all(axis=1)
    short = vectors.astype("<i2")
    return [short[i].tobytes() if s else vectors[i].tobytes() for i, s in enumerate(small)]


def unpack(packed: list[bytes], size: int) -> np.ndarray:
    vectors = np.zeros((len(packed), size), dtype=np.int64)
    small = np.fromiter((len(b) == 2 * size for b in packed), dtype=bool, count=len(packed))
    for kind, chosen in (("<i2", small), ("<i8", ~small)):
        joined = b"".join(b for b, c in zip(packed, chosen) if c)
        vectors[chosen] = np.frombuffer(joined, dtype=kind).reshape(-1, size)
    return vectors


def digits(values: np.ndarray, bits: int = 20) -> list[np.ndarray]:
    """Doubles d0, d1, ... of at most ``bits`` bits each, with values = d0 + d1 * 2**bits + ..."""
    found = []
    while not np.isin(values >> bits, (0, -1)).all():
        found.append((values & (1 << bits) - 1).astype(np.float64))
        values = values >> bits
    return [*found, values.astype(np.float64)]


def exact_products(vectors: np.ndarray) -> np.ndarray:
    """Exact sum of the outer products of up to 4096 vectors, as Python integers."""
    parts = digits(vectors)
    return sum((a.T @ b).astype(np.int64).astype(object) << 20 * (i + j) for i, a in enumerate(parts) for j, b in enumerate(parts))


def in_parts(column: pa.Array, size: int) -> Iterator[pa.Array]:
    """Slices of a batch's column that hold about ``ENTRIES`` entries each, and 4096 rows at most."""
    step = min(4096, max(1, ENTRIES // size))
    return (column.slice(lo, step) for lo in range(0, len(column), step))


@dataclass
class Components:
    """Exact sums over the distinct vectors and the directions that whiten them."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: list[float | None]

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - np.array([s / max(self.n, 1) for s in self.sums])) @ self.directions

    def deviation(self, vectors: np.ndarray) -> list[int]:
        """Squared distance of n times each vector from the sums."""
        most = self.n * int(np.abs(vectors.astype(np.float64)).max(initial=0) + 1) + max(map(abs, self.sums), default=0)
        kind = np.int64 if most**2 * len(self.sums) < 2**62 else object
        return ((vectors.astype(kind) * self.n - self.sums.astype(kind)) ** 2).sum(axis=1).tolist()


def exact_sums(distinct: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(count, sums, sums of products) over packed vectors.

    Each task adds up what it reads.  The sums travel in parts of 32 bits, which
    Spark adds as longs.
    """
    upper = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(size, dtype=object), np.zeros((size, size), dtype=object)
        for batch in batches:
            for part in in_parts(batch.column("vector"), size):
                vectors = unpack(part.to_pylist(), size)
                n += len(vectors)
                sums = sums + sum(d.sum(axis=0).astype(np.int64).astype(object) << 20 * i for i, d in enumerate(digits(vectors)))
                products = products + exact_products(vectors)
        values = [n, *sums, *products[upper]]
        columns = [[v >> 32 * i & 0xFFFFFFFF for v in values] for i in range(5)] + [[v >> 160 for v in values]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(values)), pa.int64()), *[pa.array(c, pa.int64()) for c in columns]], ["at", *[f"p{i}" for i in range(6)]])

    summed = distinct.mapInArrow(run, "at long, " + ", ".join(f"p{i} long" for i in range(6)))
    rows = summed.groupBy("at").agg(*[F.sum(f"p{i}").alias(f"p{i}") for i in range(6)]).collect()
    values = np.zeros(1 + size + len(upper[0]), dtype=object)
    for at, *parts in rows:
        values[at] = sum(p << 32 * i for i, p in enumerate(parts))
    products = np.zeros((size, size), dtype=object)
    products[upper] = values[1 + size:]
    products.T[upper] = values[1 + size:]
    return values[0], values[1:1 + size], products


def principal_components(distinct: DataFrame, size: int, k: int) -> Components:
    """The first ``k`` components of packed vectors, by falling variance."""
    n, sums, products = exact_sums(distinct, size)
    k = min(k, size)
    directions, explained = np.full((size, k), np.nan), [None] * k
    scatter = n * products - np.outer(sums, sums)
    total = sum(scatter.diagonal())
    if total:
        roots = largest_roots(characteristic_polynomial(distinct.sparkSession, scatter), k)
        variances = [float(Fraction(r, n * n << PLACES)) for r in roots]
        directions[:, :len(roots)] = eigenvectors(scatter, roots) / np.sqrt(variances)
        explained = [float(Fraction(r, total << PLACES)) for r in roots] + [0.0] * (k - len(roots))
    return Components(n, sums, directions, explained)


def identity_error(distinct: DataFrame, size: int, components: Components) -> float | None:
    """Largest entry of the whitened vectors' covariance minus the identity; None if nothing varies."""
    k = int(np.isfinite(components.directions).all(axis=0).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            for part in in_parts(batch.column("vector"), size):
                white = components.whiten(unpack(part.to_pylist(), size))[:, :k]
                total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(k * k), pa.int64()), pa.array(total.ravel())], ["at", "product"])

    if not k:
        return None
    rows = distinct.mapInArrow(run, "at long, product double").groupBy("at").agg(F.sum("product").alias("product")).collect()
    return max(abs(r["product"] / components.n - (r["at"] % (k + 1) == 0)) for r in rows)


def whiten(vectors: DataFrame, components: int = 4, scale: float = 256.0) -> DataFrame:
    """One row for each vector of ``vectors`` (vec_id, embedding) and component.

    Entries are multiplied by ``scale`` and rounded down to x, within the range of
    a long.  The n distinct vectors x, with sums S, give the covariance (divisor n)
    and its eigenvectors, numbered from 1 by falling eigenvalue.

    Columns: vec_id, component, n, deviation (squared length of n * x - S; null
    beyond 38 digits), whitened (x - S / n along the component, with variance 1
    over the distinct vectors), explained (the component's share of the variance),
    identity_error (largest entry of the whitened covariance minus the identity).

    Vectors that are null or hold null, NaN or infinite entries are left out.  A
    shorter vector counts as zero where it ends.  A component without variance has
    null as whitened.  Repeated rows and ids give repeated results; other columns
    are left out, and an empty table gives an empty one.
    """
    vectors = vectors.select("vec_id", "embedding")
    size = vectors.agg(F.max(F.when(F.col("embedding").isNotNull(), F.size("embedding")))).first()[0] or 1

    def whole(batches: Iterator[pa.RecordBatch], emit: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]):
        for batch in batches:
            step = max(1, ENTRIES // size)
            for lo in range(0, batch.num_rows, step):
                part = batch.slice(lo, step)
                yield emit(part, *whole_vectors(part.column("embedding"), size, scale))

    def packed(part: pa.RecordBatch, rows: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pack(x), pa.binary())], ["vector"])

    distinct = written_once(
        vectors.select("embedding").mapInArrow(lambda batches: whole(batches, packed), "vector binary").distinct(), "vectors")
    found = principal_components(distinct, size, components)
    error, k = identity_error(distinct, size, found), len(found.explained)

    def whitened(part: pa.RecordBatch, rows: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
        white, repeated = found.whiten(x).ravel(), np.repeat(np.arange(len(rows)), k)
        deviation = pa.array([v if v < 10**38 else None for v in found.deviation(x)], pa.decimal128(38, 0))
        return pa.RecordBatch.from_arrays([
            part.column("vec_id").take(pa.array(rows[repeated])), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
            deviation.take(pa.array(repeated)), pa.array(white, mask=np.isnan(white)),
            pa.array(found.explained * len(rows), pa.float64()),
        ], ["vec_id", "component", "deviation", "whitened", "explained"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(
        lambda batches: whole(batches, whitened),
        f"vec_id {kind}, component int, deviation decimal(38,0), whitened double, explained double",
    ).select("vec_id", "component", F.lit(found.n).cast("long").alias("n"), "deviation", "whitened", "explained",
             F.lit(error).cast("double").alias("identity_error"))
