"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The components are the right singular vectors of the centred rows X. Each step multiplies X by a vector
and its transpose by the result, both distributed, and makes both new vectors orthogonal to all earlier
ones. What remains is a small bidiagonal matrix, whose singular value decomposition gives the components
and their deviations. The covariance matrix is never formed.

A left vector has an entry for each row and stays distributed: tasks rebuild it from its coefficients,
since every left vector is X times a short one. Only vectors of the embeddings' width reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockstats.llm.tables import map_arrow, stored

CONVERGED = 1e-13
SEED = 11


def finite_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, vector as doubles) of the rows that can be used: no null vector and only finite entries."""
    whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")) \
        .filter(whole & (F.size("vector") > 0))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1)


@dataclass
class Whitening:
    """``count`` rows with per-dimension ``sums``; ``components`` (one in each row) by falling ``variances``.

    ``explained`` is each component's share of the total variance.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whiten(self, vectors: DataFrame) -> DataFrame:
        """``vectors`` (with a column ``vector``) plus ``whitened``: centred, projected and of unit variance."""
        mean, scaled = self.sums / max(1, self.count), (self.components / np.sqrt(self.variances)[:, None]).T
        columns = [c for c in vectors.columns if c != "whitened"]

        def project(batches):
            for batch in batches:
                if not len(batch):
                    continue
                values = (_matrix(batch.column(columns.index("vector"))) - mean) @ scaled
                bounds = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.ravel()))],
                                      names=[*columns, "whitened"])

        schema = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in columns)
        return map_arrow(vectors.select(columns), project, f"{schema}, whitened array<double>")


class _Rows:
    """The stored rows, and products with them that are summed over all tasks."""

    def __init__(self, vectors: DataFrame):
        self._vectors = vectors.select("vector")

    def total(self, of) -> np.ndarray:
        """The sum over all batches of the vector that ``of`` makes of a batch's matrix."""

        def partial(batches):
            total = 0
            for batch in batches:
                if len(batch):
                    total = total + of(_matrix(batch.column(0)))
            if not np.isscalar(total):
                yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "part"])

        rows = map_arrow(self._vectors, partial, "place int, part double").groupBy("place").agg(F.sum("part").alias("part")).toPandas()
        return rows.sort_values("place")["part"].to_numpy()


def fit_whitening(vectors: DataFrame, most: int = 8) -> Whitening:
    """Fits on all rows of :func:`finite_vectors`, which must have one width; gives up to ``most`` components.

    There are fewer components if the rows span fewer dimensions. Repeated rows count as often as they
    occur. Without rows, or if all rows are equal, there is none.
    """
    rows = _Rows(vectors)
    moments = rows.total(lambda x: np.append(x.sum(axis=0), len(x)))
    if not len(moments):
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    sums, count = moments[:-1], int(moments[-1])
    mean = sums / count
    variance = float(rows.total(lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / count
    if variance <= 1e-28 * float(mean @ mean):
        return Whitening(count, sums, np.zeros((0, len(sums))), np.zeros(0), np.zeros(0))
    right, values = _bidiagonalise(rows, mean, most, np.sqrt(variance * count))
    kept = values[:most] > 1e-10 * values[0]
    variances = values[:most][kept] ** 2 / count
    return Whitening(count, sums, right[:most][kept], variances, variances / variance)


def _bidiagonalise(rows: _Rows, mean: np.ndarray, most: int, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (one in each row) and singular values of the centred rows, the largest first.

    Stops once the first ``most`` are exact to rounding, at the latest after a step for each dimension.
    ``norm`` is the Frobenius norm of the centred rows.
    """
    width, random = len(mean), np.random.default_rng(SEED)
    v = np.zeros((0, width))        # right vectors
    short = np.zeros((0, width))    # left vectors are the centred rows times these
    back = np.zeros((0, width))     # transposed rows times left vectors
    small = np.zeros((width, width))
    following = random.normal(size=width)
    coupling = 0.0
    while True:
        following = _orthogonal(following, v)
        v = np.vstack([v, following / np.linalg.norm(following)])
        k = len(v) - 1

        # left vector: rows times v, without its parts along earlier left vectors; once more if little is left
        part = v[k] - (coupling * short[k - 1] if k else 0)
        along = np.zeros(k)
        along[k - 1:] = coupling
        while True:
            product = rows.total(lambda x, part=part: _products(x - mean, part, short))
            inner, square, turned = product[:k], product[k], product[k + 1:] - product[:k] @ back
            part, along, left = part - inner @ short, along + inner, square - inner @ inner
            if left > square / 4 or square <= (CONVERGED * norm) ** 2:
                break
        size = np.sqrt(max(left, 0.0))
        size = size if size > CONVERGED * norm else 0.0
        small[:k, k], small[k, k] = along, size
        short = np.vstack([short, part / size if size else 0 * part])
        back = np.vstack([back, turned / size if size else 0 * turned])

        # right vector: transposed rows times the left one, without its parts along earlier right vectors
        following = _orthogonal(back[k], v)
        coupling = float(np.linalg.norm(following))
        u, values, turn = np.linalg.svd(small[:k + 1, :k + 1])
        done = len(v) == width
        if not done and k + 1 > most:
            done = bool((coupling * np.abs(u[k, :most]) <= CONVERGED * values[0]).all())
        if done:
            return turn @ v, values
        if coupling <= CONVERGED * norm:
            # the vectors so far are closed under the rows: go on in a new direction
            following, coupling = random.normal(size=width), 0.0


def _products(centred: np.ndarray, part: np.ndarray, short: np.ndarray) -> np.ndarray:
    """For y = rows times ``part``: its products with the left vectors, with itself and with the rows."""
    y = centred @ part
    back = y @ centred
    return np.concatenate([short @ back, [y @ y], back])


def _orthogonal(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - (others @ vector) @ others
    return vector


def covariance_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of ``whitened`` over all rows and the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs] or [F.lit(0.0)]).first()
    return max((abs(value - (i == j)) for (i, j), value in zip(pairs, found)), default=0.0)


def stored_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors written once to the shared folder, as every step of a fit reads them."""
    return stored(vectors, "vectors")
