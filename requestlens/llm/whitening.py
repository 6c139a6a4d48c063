"""Whitening of embeddings along their leading components, found by spectrum slicing.

The covariance is added up over all vectors in tasks; only this square matrix,
whose size follows the dimensions and not the vectors, is solved in one place.
How many eigenvalues lie above a number is read from the signs of an LDL^T
factorisation of the covariance shifted by it. Such counts isolate each leading
eigenvalue, Rayleigh quotient iteration then converges on it, and two more counts
beside the result certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.sources.staged import stored

COMPONENTS = 8
#: Entries become whole numbers, so that sums are exact in any order: floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Entries are held within this size, far beyond any embedding's, to stay whole numbers.
_LARGEST = 2.0**40
#: Growth limit of the factorisation: a single pivot is taken if it is at least so large a part of the largest entry.
_PIVOT = (1 + 17**0.5) / 8
_ROUNDING = np.finfo(float).eps


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than ``shift``.

    By Sylvester's law of inertia these are the positive ones of D in the
    factorisation L D L^T of the shifted matrix, with pivots of one or two rows.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        outside = np.abs(rest - np.diag(np.diag(rest)))
        one, pair = int(diagonal.argmax()), np.unravel_index(outside.argmax(), outside.shape)
        if diagonal[one] >= _PIVOT * outside[pair]:
            if diagonal[one] == 0:
                break
            rows = [one]
            above += int(rest[one, one] > 0)
        else:
            rows = list(pair)
            above += 1  # such a block has one positive and one negative eigenvalue
        sides = np.delete(rest[:, rows], rows, axis=0)
        pivot = rest[np.ix_(rows, rows)]
        rest = np.delete(np.delete(rest, rows, axis=0), rows, axis=1) - sides @ np.linalg.solve(pivot, sides.T)
        rest = (rest + rest.T) / 2
    return above


def _rayleigh_vector(matrix: np.ndarray, shift: float, known: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, at right angles to the ``known`` ones."""
    rng = np.random.default_rng(seed)
    size = len(matrix)
    vector = rng.standard_normal(size)
    value, scale = shift, np.abs(matrix).sum(axis=1).max()
    for step in range(50):
        for _ in range(2):
            vector -= known.T @ (known @ vector)
        vector /= np.linalg.norm(vector)
        if step > 2:  # the first steps keep the shift, so that the nearest eigenvalue wins
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= 4 * size**0.5 * _ROUNDING * scale:
                break
        try:
            vector = np.linalg.solve(matrix - value * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + _ROUNDING * scale) * np.eye(size), vector)
    return value, vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit vectors as rows.

    Fewer than ``count`` are returned if the others are zero but for rounding.
    Equal eigenvalues get any vectors at right angles.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + 4 * _ROUNDING)
    margin = 8 * size * _ROUNDING * top
    values, vectors = [], np.zeros((0, size))
    for number in range(1, min(count, eigenvalues_above(matrix, margin)) + 1):
        low, high, at_low, at_high = margin, top, size, 0
        if values:
            high, at_high = min(top, values[-1] + margin), number - 1
        for seed in range(100):
            # Until only this eigenvalue is left between the bounds, or equal ones.
            while high - low > margin and (at_low > number or at_high < number - 1):
                middle = (low + high) / 2
                above = eigenvalues_above(matrix, middle)
                low, at_low, high, at_high = (
                    (middle, above, high, at_high) if above >= number else (low, at_low, middle, above)
                )
            value, vector = _rayleigh_vector(matrix, (low + high) / 2, vectors, seed)
            if eigenvalues_above(matrix, value - margin) >= number > eigenvalues_above(matrix, value + margin):
                break
            middle = (low + high) / 2
            if eigenvalues_above(matrix, middle) >= number:
                low = middle
            else:
                high = middle
        else:
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _whole_numbers(column: pa.Array) -> np.ndarray:
    """The entries of a column of equally long vectors as whole numbers, one row per vector."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(np.clip(SCALE * entries, -_LARGEST, _LARGEST)).astype(np.int64) + OFFSET
    return whole.reshape(len(column), -1)


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors, and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, 0
        for batch in batches:
            if len(batch):
                count += len(batch)
                sums = sums + _whole_numbers(batch.column(0)).sum(axis=0)
        if count:
            yield pa.RecordBatch.from_pydict({"count": [count], "sums": [sums]})

    parts = vectors.select("embedding").mapInArrow(add, "count long, sums array<long>")
    rows = (
        parts.select("count", F.posexplode("sums").alias("dimension", "part"))
        .groupBy("dimension")
        .agg(F.sum("count").alias("count"), F.sum("part").alias("total"))
        .orderBy("dimension")
        .collect()
    )
    return (rows[0]["count"] if rows else 0), np.array([r["total"] for r in rows], np.int64)


class _Centre:
    """The mean of all vectors as a whole part and a remainder, so that nothing is lost near it."""

    def __init__(self, count: int, sums: np.ndarray):
        self.count = count
        self.whole = sums // count
        self.remainder = sums - count * self.whole

    def centred(self, numbers: np.ndarray) -> np.ndarray:
        return (numbers - self.whole) - self.remainder / self.count

    def deviations(self, numbers: np.ndarray) -> list[Decimal]:
        """Sum over dimensions of (count * x - total)^2, exact."""
        offsets = (numbers - self.whole).astype(object)
        remainder = self.remainder.astype(object)
        squares = (self.count * offsets - remainder) ** 2
        return [Decimal(int(x)) for x in squares.sum(axis=1)]


def _covariance(vectors: DataFrame, centre: _Centre) -> np.ndarray:
    """Covariance matrix of all vectors, from the centred entries."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = None
        for batch in batches:
            if len(batch):
                rows = centre.centred(_whole_numbers(batch.column(0)))
                products = rows.T @ rows if products is None else products + rows.T @ rows
        if products is not None:
            yield pa.RecordBatch.from_pydict({"i": list(range(len(products))), "products": list(products)})

    parts = vectors.select("embedding").mapInArrow(multiply, "i long, products array<double>")
    rows = (
        parts.select("i", F.posexplode("products").alias("j", "part"))
        .filter("j >= i")
        .groupBy("i", "j")
        .agg(F.sum("part").alias("total"))
        .collect()
    )
    matrix = np.zeros((len(centre.whole),) * 2)
    for i, j, total in rows:
        matrix[i, j] = matrix[j, i] = total / centre.count
    return matrix


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project ``vectors`` (vec_id, embedding) on their leading components, each with variance one.

    Returns a row per vector and component (from 1, by falling variance): vec_id,
    component, n (vectors used), deviation (exact sum of squares of n times the
    entries less their sums, decimal), whitened, explained (the component's share
    of the variance) and identity_error, one value for all rows: how far the
    covariance of the whitened values is from the identity at most.

    Vectors that are null or empty or hold a null or non-finite entry are left
    out, and so are those of another length than most vectors (of equally
    frequent lengths, the largest counts). Repeated rows count and stay. Components
    without variance have no rows, so equal vectors alone give an empty result, as
    an empty table does. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & (c > float("-inf")) & (c < float("inf")))
    usable = vectors.select("vec_id", "embedding").filter(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    lengths = usable.groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.filter(F.size("embedding") == (usual["length"] if usual else 0))
    count, sums = _totals(usable)
    values, axes, trace = np.zeros(0), np.zeros((0, 0)), 1.0
    centre = None
    if count:
        centre = _Centre(count, sums)
        covariance = _covariance(usable, centre)
        values, axes = leading_components(covariance, components)
        trace = float(np.trace(covariance))
    scaled = axes.T / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                numbers = _whole_numbers(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(centre.deviations(numbers), pa.decimal128(38, 0)),
                        pa.array(list(centre.centred(numbers) @ scaled), pa.list_(pa.float64())),
                    ],
                    ["vec_id", "deviation", "whitened"],
                )

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, deviation decimal(38,0), whitened array<double>"
    projected = stored(usable.mapInArrow(project, schema), "whitened")
    found = range(len(values))
    errors = [
        F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j)) for i in found for j in found if i <= j
    ]
    error = projected.agg(F.greatest(F.lit(0.0), F.lit(0.0), *errors)).first()[0]
    shares = F.array(*[F.lit(float(v) / trace) for v in values]).cast("array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
