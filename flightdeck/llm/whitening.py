"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The principal components of a set of vectors are the right singular vectors of
the matrix X that holds them as centred rows. The bidiagonalisation finds them
from products with X alone. It alternates between the two sides: u = Xv, then
v = Xᵀu, each made orthogonal to all earlier ones and scaled to length one. The
factors form a small matrix with two diagonals whose singular value decomposition
gives those of X.

A left vector has one entry for each row and stays distributed: it is u = Xc for a
short vector c, which the driver keeps. A pass over the rows returns the products
Xᵀ(Xc) and those of Xc with all earlier left vectors, summed over the cluster. No
pass leaves anything behind on an executor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.words import one_array
from flightdeck.session import Scratch

SCALE, SHIFT = 64, 1_000_000  # an entry c is measured as floor(64 c) + 1,000,000
_TINY = 1e-13  # relative to the largest singular value: nothing but rounding


@dataclass
class Whitening:
    """Unit components in columns, with their variances, for integer vectors."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        """Centred vectors along the components, in units of their deviation."""
        return centred(vectors, self.sums, self.rows) @ (self.components / np.sqrt(self.variances))


def centred(vectors: np.ndarray, sums: np.ndarray, rows: int) -> np.ndarray:
    """The vectors less their mean, whose whole part is taken off before rounding can set in."""
    whole = sums // rows
    return (vectors - whole).astype(float) - (sums - whole * rows) / rows


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return one_array(column).flatten().to_numpy().reshape(-1, width)


def _summed(vectors: DataFrame, width: int, work) -> np.ndarray:
    """Add up an array that ``work`` makes of the vectors of each batch."""

    def partial(batches):
        total = 0
        for batch in batches:
            if len(batch):
                total = total + work(_matrix(pa.chunked_array([batch.column("x")]), width)).ravel()
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = vectors.select("x").mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value"))
    return np.array([value for _, value in sorted(map(tuple, sums.collect()))])


class _Products:
    """Passes over the centred rows."""

    def __init__(self, vectors: DataFrame, sums: np.ndarray, rows: int):
        self._vectors, self._sums, self._rows = vectors, sums, rows

    def left(self, short: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """For u = Xc: Xᵀu, the products of u with earlier left vectors, and uᵀu."""
        sums, rows, width = self._sums, self._rows, len(self._sums)

        def work(x):
            x = centred(x, sums, rows)
            u = x @ short
            return np.concatenate([x.T @ u, (x @ earlier).T @ u, [u @ u]])

        found = _summed(self._vectors, width, work)
        return found[:width], found[width:-1], float(found[-1])


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def bidiagonalise(products, width: int, wanted: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X and their right vectors, in columns.

    Ends early once the last factor tells that all of them have settled.
    """
    random = np.random.default_rng(seed)
    right = np.empty((width, 0))  # the vectors v
    short = np.empty((width, 0))  # the vectors c of u = Xc
    diagonal, above = [], []
    v, beta = _orthogonal(random.normal(size=width), right), 0.0
    while True:
        v = v / np.linalg.norm(v)
        right = np.column_stack([right, v])
        c = v - beta * short[:, -1] if short.shape[1] else v
        scale = 0.0
        for _ in range(3):  # one pass mostly; more if u still leans on earlier vectors
            back, overlaps, square = products.left(c, short)
            size = np.sqrt(square)
            scale = max(scale, size)
            if np.linalg.norm(overlaps) <= 1e-14 * size:
                break
            c = c - short @ overlaps
        if size <= _TINY * max([scale, *diagonal]):
            size, c, back = 0.0, np.zeros(width), np.zeros(width)
        else:
            c, back = c / size, back / size
        diagonal.append(size)
        short = np.column_stack([short, c])
        v = _orthogonal(back - size * v, right)
        beta = float(np.linalg.norm(v))
        small = np.diag(diagonal) + np.diag(above, 1)
        left, values, turned = np.linalg.svd(small)
        settled = beta * np.abs(left[-1, :wanted]) <= _TINY * values[0]
        if right.shape[1] == width or (len(values) >= wanted and beta > 0 and settled.all()):
            return values[:wanted], right @ turned[:wanted].T
        if beta <= _TINY * max(diagonal):  # X maps the space found so far onto itself: go on outside it
            v, beta = _orthogonal(random.normal(size=width), right), 0.0
        above.append(beta)


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """Columns vec_id and x, for the vectors that have finite entries only."""
    entry = lambda c: (F.floor(c.cast("double") * SCALE) + SHIFT).cast("long")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return vectors.where(F.forall("embedding", finite)).select("vec_id", F.transform("embedding", entry).alias("x"))


def fit_whitening(x: DataFrame, scratch: Scratch, components: int = 16) -> tuple[Whitening, DataFrame]:
    """Fit on each distinct vector of column ``x`` once; also returns these vectors."""
    distinct = scratch.store(x.select("x").distinct(), "distinct")
    entries = distinct.select(F.posexplode("x").alias("place", "entry")).groupBy("place")
    found = sorted(map(tuple, entries.agg(F.sum("entry"), F.count("entry")).collect()))
    sums, rows = np.array([row[1] for row in found], np.int64), found[0][2]
    products = _Products(distinct, sums, rows)
    values, right = bidiagonalise(products, len(sums), min(components, len(sums)))
    total = _summed(distinct, len(sums), lambda x: (centred(x, sums, rows) ** 2).sum(keepdims=True))[0]
    varied = values > 1e-7 * max(values[0], 1e-300)
    return Whitening(rows, sums, right[:, varied], values[varied] ** 2 / rows, total / rows), distinct


def identity_error(model: Whitening, distinct: DataFrame) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""

    def work(x):
        white = model.transform(x)
        return white.T @ white

    size = len(model.variances)
    return float(np.abs(_summed(distinct, len(model.sums), work).reshape(size, size) / model.rows - np.eye(size)).max())


def whitened_embeddings(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Each vector along the first principal components, scaled to variance one.

    Columns: vec_id, component (from 1), n (distinct vectors that were fitted),
    deviation (squared distance of the vector from the mean, times n squared),
    whitened, explained (the component's share of all variance) and
    identity_error (see :func:`identity_error`).

    Vectors that are null, empty or hold null or non-finite entries, and those whose
    length is not the most frequent one, have no rows. Components without variance
    are left out. Repeated rows are fitted once and all returned.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    found = scratch.store(integer_vectors(vectors).where("size(x) > 0"), "vectors")
    columns = "vec_id long, component int, n long, deviation long, whitened double"
    lengths = found.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    model = None
    if lengths:
        found = found.where(F.size("x") == lengths.width)
        model, distinct = fit_whitening(found, scratch, components)

    def transform(batches):
        for batch in batches:
            if model is None or not len(batch) or not len(model.variances):
                continue
            x = _matrix(pa.chunked_array([batch.column("x")]), len(model.sums))
            white = model.transform(x)
            deviation = ((model.rows * x - model.sums) ** 2).sum(axis=1)
            size = white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), size))),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(white.size, model.rows)),
                    pa.array(np.repeat(deviation, size)),
                    pa.array(white.ravel()),
                ],
                ["vec_id", "component", "n", "deviation", "whitened"],
            )

    shares, error = [0.0], 0.0
    if model is not None and len(model.variances):
        shares, error = (model.variances / model.total_variance).tolist(), identity_error(model, distinct)
    explained = F.element_at(F.array(*map(F.lit, shares)), F.col("component"))
    rows = found.mapInArrow(transform, columns)
    return rows.withColumn("explained", explained).withColumn("identity_error", F.lit(error))
