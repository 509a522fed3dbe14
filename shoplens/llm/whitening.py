"""Whiten vectors: turn them so that their components are uncorrelated and have variance one.

The principal components come from a QR factorization of all centred vectors, not from their
covariance matrix, whose rounding would double the error. Each pass over the vectors sums
their Gram matrix on the executors and takes its Cholesky factor; the next pass solves with
the factors so far, which makes the vectors' columns more orthogonal. The first factor is of
the matrix with a small shift, so that it exists for nearly dependent columns too. The
product of the factors has the singular values and directions of the vectors themselves.

Vectors that are NULL or hold a NULL, NaN or infinite entry are left out, and so are those
of another length than most (of two equally frequent lengths, the longer counts). Repeated
rows count each time. Directions without any variance give no component, so an empty table,
a single row or only equal vectors give none. Extra columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

MOST_PASSES = 8
#: How far from orthogonal columns may be at the end, and the least share of the largest variance that counts as any.
ORTHOGONAL, LEAST_VARIANCE = 1e-11, 1e-13

PARTS = "place long, part binary"


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has only finite entries and the most frequent length."""
    infinite = [F.lit(float(x)) for x in ("nan", "inf", "-inf")]
    finite = vectors.where(F.col(column).isNotNull() & ~F.exists(column, lambda x: x.isNull() | x.cast("double").isin(*infinite)))
    size = F.size(column)
    most = finite.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return finite.where(size == most["size"]) if most else finite


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
    """The sum of a matrix over all blocks of vectors; each of its rows is summed by itself."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches):
            total = of_block(block) if total is None else total + of_block(block)
        if total is not None:
            parts = pa.array([row.astype(kind).tobytes() for row in total], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), parts], ["place", "part"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part, kind) for part in parts["part"])
        return pd.DataFrame({"place": parts["place"][:1], "part": [total.tobytes()]})

    rows = vectors.mapInArrow(partial, PARTS).groupBy("place").applyInPandas(add, PARTS).collect()
    return np.stack([np.frombuffer(row.part, kind) for row in sorted(rows)])


@dataclass(frozen=True)
class Centre:
    """The number of vectors and their sum; whole entries are centred without rounding."""

    n: int
    sums: np.ndarray

    def remove(self, block: np.ndarray) -> np.ndarray:
        if self.sums.dtype.kind == "i":
            return (self.n * block - self.sums) / self.n
        return block - self.sums / self.n


@dataclass(frozen=True)
class Whitening:
    """Unit ``directions`` in columns with their ``variances``, largest first; ``total`` is the variance of all."""

    centre: Centre
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def whitened(self, column: str) -> Column:
        """An array with the components of the vectors in a column."""
        centre, scaled = self.centre, self.directions / np.sqrt(self.variances)

        @F.pandas_udf(ArrayType(DoubleType()))
        def project(vectors: pd.Series) -> pd.Series:
            return pd.Series(list(centre.remove(np.stack(vectors)) @ scaled), dtype=object)

        # Otherwise exploding the array would compute it once more to leave out empty ones.
        return project.asNondeterministic()(column)


def _orthogonal(block: np.ndarray, centre: Centre, factors: list[np.ndarray]) -> np.ndarray:
    rows = centre.remove(block).T
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows)
    return rows.T


def fit(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Find up to ``components`` components of ``usable`` vectors; None if they don't vary.

    ``column`` has arrays of doubles or longs. The driver holds a few square matrices with a
    row for each entry of a vector, whatever the number of vectors.
    """
    only = vectors.select(column)
    if only.isEmpty():
        return None
    kind = np.int64 if only.schema[0].dataType.elementType.typeName() == "long" else np.float64
    first = _summed(only, lambda block: np.vstack([block.sum(axis=0), np.full(block.shape[1], len(block))]), kind)
    centre = Centre(int(first[1, 0]), first[0])
    width = len(centre.sums)

    def gram(factors: list[np.ndarray]) -> np.ndarray:
        def of_block(block: np.ndarray) -> np.ndarray:
            rows = _orthogonal(block, centre, factors)
            return rows.T @ rows

        return _summed(only, of_block)

    products = gram([])
    total = float(np.trace(products))
    if not total:
        return None
    factors: list[np.ndarray] = []
    shift = min(11 * width * (centre.n + width + 1) * np.finfo(float).eps / 2, 0.01) * total
    for _ in range(MOST_PASSES):
        factors.append(np.linalg.cholesky(products + shift * np.eye(width)).T)
        products = gram(factors)
        sizes = np.linalg.eigvalsh(products)
        # Directions without variance come out near 0 instead of 1.
        if np.minimum(np.abs(sizes - 1), np.abs(sizes)).max() < ORTHOGONAL:
            break
        shift = 0 if sizes[0] > 1e-8 else np.finfo(float).eps * width * 100
    values, vectors_of = np.linalg.eigh(products)
    whole = np.sqrt(np.clip(values, 0, None))[:, None] * vectors_of.T
    for factor in reversed(factors):
        whole = whole @ factor
    _, sizes, rows = np.linalg.svd(whole)
    variances = sizes**2 / centre.n
    kept = min(components, int((variances > LEAST_VARIANCE * variances[0]).sum()))
    signs = np.sign(rows[np.arange(width), np.abs(rows).argmax(axis=1)])
    return Whitening(centre, (rows * signs[:, None])[:kept].T, variances[:kept], total / centre.n)


def identity_error(vectors: DataFrame, column: str, whitening: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity matrix, at most."""
    centre, scaled = whitening.centre, whitening.directions / np.sqrt(whitening.variances)

    def of_block(block: np.ndarray) -> np.ndarray:
        rows = centre.remove(block) @ scaled
        return np.vstack([rows.T @ rows, rows.sum(axis=0)])

    summed = _summed(vectors.select(column), of_block) / centre.n
    covariance = summed[:-1] - np.outer(summed[-1], summed[-1])
    return float(np.abs(covariance - np.eye(len(covariance))).max())
