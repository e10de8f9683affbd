"""A quality score from statistics of a document.

Random Fourier features turn the statistics into waves whose products stand for
a Gaussian kernel, so a ridge regression on them follows curved boundaries. The
tasks sum its normal equations; their size depends on the number of features,
not of documents. Isotonic calibration turns the regression's output into the
share of good documents among those that score alike.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.session import Scratch

STATISTICS = 14
WAVES = 256
_RIDGE = 1e-3
_SUMMING_TASKS = 32
_BINS = 500
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"!?-()")
_PUNCTUATION = b".,;:'\"!?-()"


def text_statistics(text: str | None) -> list[float]:
    """Length, variety, repetition and use of characters of a whole text."""
    data = (text or "").encode()
    words, lines = data.split(), data.splitlines()
    size, count = max(len(data), 1), max(len(words), 1)
    among = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    upper = among(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    common = Counter(words).most_common(1)[0][1] if words else 0
    return [
        np.log1p(len(data)),
        np.log1p(len(lines)),
        len(data) / count,
        max(map(len, words), default=0) ** 0.5,
        len(set(words)) / count**0.8,
        common / count,
        sum(a == b for a, b in zip(words, words[1:])) / count,
        len(set(lines)) / max(len(lines), 1),
        upper,
        among(b"0123456789"),
        among(_PUNCTUATION),
        among(_SYMBOLS) ** 0.5,
        1 - len(text or "") / size,
        len(zlib.compress(data, 1)) / (size + 20),
    ]


def document_statistics(text: Column | str = "text") -> Column:
    """The statistics of each text, as an array. A null text counts as empty."""

    @F.pandas_udf("array<double>")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(text) for text in texts])

    return compute(text)


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray  # raw outputs, ascending
    chances: np.ndarray  # the calibrated score at each

    def waves(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.mean) / self.spread, -6, 6)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / WAVES)
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.waves(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.outputs, self.chances)


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.array(column.to_pylist() if isinstance(column, pa.Array) else list(column)).reshape(-1, STATISTICS)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``: neighbours out of order are merged."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, size = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1:] = last[1] + weight, last[2] + size
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Learn from all rows of ``labelled`` (statistics, label) with label 0 or 1.

    A quarter of the rows, chosen by their content, calibrates the score and
    takes no part in the regression. Without rows every text scores 0.5.
    """
    rows = labelled.select("statistics", F.col("label").cast("double")).where("label in (0, 1)")
    rows = rows.withColumn("calibrates", F.pmod(F.xxhash64("statistics"), F.lit(4)) == 0)
    rows = Scratch(labelled.sparkSession, "quality").store(rows, "labelled")
    each = [F.col("statistics")[i] for i in range(STATISTICS)]
    first = rows.agg(*map(F.avg, each), *map(F.stddev_pop, each)).first()
    mean, spread = np.array([x or 0.0 for x in first]).reshape(2, STATISTICS)
    random = np.random.default_rng(7)
    blank = QualityModel(
        mean,
        np.maximum(spread, 1e-9),
        random.normal(0, 0.6 / np.sqrt(STATISTICS / 4), (STATISTICS, WAVES)),
        random.uniform(0, 2 * np.pi, WAVES),
        np.zeros(WAVES + 1),
        np.array([0.0]),
        np.array([0.5]),
    )
    if first[0] is None:
        return blank

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WAVES + 2, WAVES + 2))
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                label = part["label"].to_numpy()[:, None]
                z = np.hstack([blank.waves(_matrix(part["statistics"])), label])
                total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    # Few tasks suffice for rows of a few numbers, and each returns one matrix.
    fitting = rows.where("not calibrates").coalesce(_SUMMING_TASKS).mapInArrow(sums, "total binary")
    total = sum(np.frombuffer(row.total).reshape(WAVES + 2, WAVES + 2) for row in fitting.collect())
    squares, targets = total[:-1, :-1], total[:-1, -1]
    ridge = _RIDGE * max(squares[-1, -1], 1) * np.eye(WAVES + 1) + 1e-6 * np.eye(WAVES + 1)
    ridge[-1, -1] = 1e-6
    model = _with(blank, weights=np.linalg.solve(squares + ridge, targets))

    @F.pandas_udf("double")
    def raw(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.raw(_matrix(statistics)))

    bins = (
        rows.where("calibrates")
        .select("label", F.round(F.least(F.greatest(raw("statistics"), F.lit(-1.0)), F.lit(2.0)) * _BINS / 3).alias("bin"))
        .groupBy("bin")
        .agg(F.avg("label"), F.count("*"))
        .orderBy("bin")
        .collect()
    )
    if not bins:
        return model
    at, good, count = np.array(bins, float).T
    return _with(model, outputs=at * 3 / _BINS, chances=isotonic(good, count))


def _with(model: QualityModel, **changes: np.ndarray) -> QualityModel:
    return QualityModel(**{**model.__dict__, **changes})


def quality_score(model: QualityModel, statistics: Column | str = "statistics") -> Column:
    """A score from 0 to 1 for each array of statistics; higher is better."""

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(_matrix(values)))

    return score(statistics)
