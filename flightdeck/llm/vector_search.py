"""Nearest vectors by inner product, through an inverted multi-index.

Each half of a vector has its own codebook. A pair of centroids is a cell, so
two small codebooks give many cells. A query goes through the cells from the
nearest on, by the sum of both halves, until they hold enough entries, and its
exact products with these entries decide.

Long vectors have large products but lie far away. For the cells, each half of an
entry therefore has one more coordinate, which makes all of them equally long, and
a query has a 0 there: the nearest are then those with the largest products.

How far a query goes is measured on each table: exact neighbours of some sampled
vectors tell what share of the index must be visited to find nearly all of them.

Cells are put on shelves of bounded size, and a cell that is larger than a shelf
is split by the hash of the id. Queries are put in blocks in the same way, by the
cell that they start from, so those of a block visit much the same shelves. A task
compares the entries of one shelf with one block, and a shelf goes only to the
blocks that visit it.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.session import Scratch

CENTROIDS = 64  # for each half
SAMPLE = 20_000  # vectors that the codebooks are learned from; all are indexed
SHELF = 8192  # entries of a task
QUERY_BLOCK = 1024  # queries of a task, about
# The share of the index that a query visits finds this part of the neighbours of so many sampled vectors.
RECALL, MEASURED = 0.96, 500
LEAST_VISITED = 2000  # entries that every query is compared with, since so few cost next to nothing


def _codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Centroids by k-means."""
    points = np.unique(points, axis=0)
    centers = points[np.random.default_rng(3).permutation(len(points))[:size]]
    for _ in range(12):
        nearest = _nearest(points, centers)
        counts = np.bincount(nearest, minlength=len(centers))
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, points)
        centers = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centers)
    return centers


def _nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (points @ centers.T - (centers**2).sum(axis=1) / 2).argmax(axis=1)


def _halves(vectors: np.ndarray, longest: tuple[float, float]) -> list[np.ndarray]:
    """Both halves of the vectors, each with a coordinate that makes them equally long."""
    half = vectors.shape[1] // 2
    return [
        np.column_stack([part, np.sqrt(np.maximum(most - (part**2).sum(axis=1), 0))])
        for part, most in zip((vectors[:, :half], vectors[:, half:]), longest)
    ]


@dataclass(frozen=True)
class MultiIndex:
    left: np.ndarray
    right: np.ndarray
    longest: tuple[float, float]  # largest squared length of each half

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = _halves(vectors, self.longest)
        first, second = _nearest(left, self.left), _nearest(right, self.right)
        return first * len(self.right) + second

    def distances(self, query: np.ndarray) -> list[np.ndarray]:
        """How far the centroids of each half are from a query, up to a constant."""
        half = self.left.shape[1] - 1
        return [
            (centers**2).sum(axis=1) / 2 - centers[:, :-1] @ part
            for centers, part in ((self.left, query[:half]), (self.right, query[half:]))
        ]

    def share_to_visit(self, points: np.ndarray, k: int) -> float:
        """The share of the index that holds nearly all of the ``k`` nearest among ``points``."""
        cells = self.cells(points)
        sizes = np.bincount(cells, minlength=len(self.left) * len(self.right))
        shares = [np.zeros(1)]
        for own, query in enumerate(points[:MEASURED]):
            left, right = self.distances(query)
            order = np.argsort((left[:, None] + right).ravel(), kind="stable")
            reached = np.empty(len(order))
            reached[order] = np.cumsum(sizes[order]) / len(points)
            products = points @ query
            products[own] = -np.inf
            nearest = np.argsort(-products, kind="stable")[: min(k, len(points) - 1)]
            shares.append(reached[cells[nearest]])
        return float(np.quantile(np.concatenate(shares), RECALL, method="higher"))

    def visit(self, query: np.ndarray, sizes: np.ndarray, enough: float) -> list[int]:
        """The nearest cells that together hold at least ``enough`` entries."""
        near = self.distances(query)
        orders = [np.argsort(distance, kind="stable").tolist() for distance in near]
        first, second = (distance[order].tolist() for distance, order in zip(near, orders))
        visited, held, heap = [], 0, [(first[0] + second[0], 0, 0)]
        while heap and held < enough:
            _, i, j = heapq.heappop(heap)
            cell = orders[0][i] * len(self.right) + orders[1][j]
            if sizes[cell]:
                visited.append(cell)
                held += sizes[cell]
            if j + 1 < len(second):
                heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
        return visited


def _shelves(sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """A shelf of ``most`` rows for each cell, and the number of parts that its rows are split into."""
    parts = np.maximum(-(-sizes // most), 1)
    shelves, held, shelf = np.zeros(len(sizes), np.int64), 0, 0
    for cell, size in enumerate(sizes):
        if held and (held + size > most or parts[cell] > 1):
            shelf, held = shelf + 1, 0
        shelves[cell] = shelf
        held += size
    return shelves, parts


def _vectors(column: pd.Series | pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist() if isinstance(column, pa.ChunkedArray) else column.tolist()
    return np.array(rows, np.float64)


def usable_vectors(table: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor zero, is finite, and has the most common length."""
    rows = table.where(F.col(vector).isNotNull() & (F.size(vector) > 1))
    counts = rows.groupBy(F.size(vector).alias("n")).count()
    usual = counts.orderBy(F.desc("count"), "n").first()
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return rows.where(
        (F.size(vector) == (usual.n if usual else 0))
        & F.forall(vector, finite)
        & F.exists(vector, lambda x: x != 0)
    )


def nearest_vectors(entries: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest entries of each query by inner product, in double precision.

    Both tables hold vec_id and embedding. A query's own id is no candidate, and
    equal products are ordered by the smaller id. Vectors that are null, zero or
    not finite, and those of another length, take no part. Columns: query_id,
    rank (from 1), vec_id, score.
    """
    spark = entries.sparkSession
    result = "query_id long, vec_id long, score double"
    scratch = Scratch(spark, "vector-search")
    entries = usable_vectors(entries.select(F.col("vec_id").cast("long"), "embedding"), "embedding")
    sample = entries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()
    if sample.empty:
        empty = spark.createDataFrame([], result).withColumn("rank", F.lit(1))
        return empty.select("query_id", "rank", "vec_id", "score")
    points = _vectors(sample["embedding"])
    half = points.shape[1] // 2
    squares = F.transform("embedding", lambda x: x.cast("double") * x.cast("double"))
    summed = lambda part: F.aggregate(part, F.lit(0.0), lambda total, x: total + x)
    parts = F.slice(squares, 1, half), F.slice(squares, half + 1, points.shape[1] - half)
    longest = tuple(entries.agg(*(F.max(summed(part)) for part in parts)).first())
    index = MultiIndex(*(_codebook(part, CENTROIDS) for part in _halves(points, longest)), longest)

    @F.pandas_udf("long")
    def cell_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(index.cells(_vectors(vectors)))

    indexed = scratch.store(entries.withColumn("cell", cell_of("embedding")), "entries")

    def cell_sizes(rows: DataFrame) -> np.ndarray:
        sizes = np.zeros(len(index.left) * len(index.right), np.int64)
        for cell, count in rows.groupBy("cell").count().collect():  # a row for each cell at most
            sizes[cell] = count
        return sizes

    def placed(rows: DataFrame, shelves: np.ndarray, parts: np.ndarray, shelf: str, part: str) -> DataFrame:
        """Add the shelf of each row's cell, and the row's part of it."""

        @F.pandas_udf("shelf long, parts long")
        def shelf_of(cells: pd.Series) -> pd.DataFrame:
            return pd.DataFrame({"shelf": shelves[cells], "parts": parts[cells]})

        return (
            rows.withColumn("place", shelf_of("cell"))
            .withColumn(shelf, F.col("place.shelf"))
            .withColumn(part, F.pmod(F.xxhash64("vec_id"), F.col("place.parts")))
            .drop("place")
        )

    sizes = cell_sizes(indexed)
    shelves, parts = _shelves(sizes, SHELF)
    enough = max(LEAST_VISITED, index.share_to_visit(points, k) * sizes.sum(), k + 1)

    @F.pandas_udf("array<struct<shelf: long, parts: long, cells: array<long>>>")
    def visits(vectors: pd.Series) -> pd.Series:
        found = []
        for query in _vectors(vectors):
            cells = np.sort(index.visit(query, sizes, enough))
            cuts = np.flatnonzero(np.diff(shelves[cells])) + 1
            found.append(
                [{"shelf": shelves[own[0]], "parts": parts[own].max(), "cells": own} for own in np.split(cells, cuts)]
            )
        return pd.Series(found)

    queries = usable_vectors(queries.select(F.col("vec_id").cast("long"), "embedding"), "embedding")
    queries = queries.where(F.size("embedding") == points.shape[1])
    asking = scratch.store(queries.withColumn("cell", cell_of("embedding")), "queries")
    visiting = (
        placed(asking, *_shelves(cell_sizes(asking), QUERY_BLOCK), "block", "block_part")
        .withColumn("visit", F.explode(visits("embedding")))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("visit.parts") - 1)))
        .select("vec_id", "embedding", "visit.shelf", "part", "block", "block_part", "visit.cells")
    )
    visiting = scratch.store(visiting, "visiting")
    keys = ["shelf", "part", "block", "block_part"]
    shelved = placed(indexed, shelves, parts, "shelf", "part").join(
        scratch.store(visiting.select(*keys).distinct(), "visited").hint("merge"), ["shelf", "part"]
    )

    def compare(held: pa.Table, asking: pa.Table) -> pa.Table:
        found = _best(held, asking, k) if len(held) and len(asking) else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(found, kinds)], ["query_id", "vec_id", "score"])

    best = shelved.groupBy(*keys).cogroup(visiting.groupBy(*keys)).applyInArrow(compare, result)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _best(held: pa.Table, asking: pa.Table, k: int) -> tuple[list, list, list]:
    """For each query the ``k`` nearest entries of the cells that it visits."""
    held = held.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    ids, cells, vectors = held["vec_id"].to_numpy(), held["cell"].to_numpy(), _vectors(held["embedding"])
    found: tuple[list, list, list] = ([], [], [])
    for query_id, query, visited in zip(
        asking["vec_id"].to_pylist(), _vectors(asking["embedding"]), asking["cells"].to_pylist()
    ):
        rows = np.flatnonzero(np.isin(cells, visited) & (ids != query_id))
        # Summed row by row, so that equal vectors have equal products.
        scores = np.einsum("ed,d->e", vectors[rows], query)
        if len(rows) > k:
            last = np.partition(scores, -k)[-k]
            rows, scores = rows[scores >= last], scores[scores >= last]
        order = np.lexsort((ids[rows], -scores))[:k]
        found[0].extend([query_id] * len(order))
        found[1].extend(ids[rows[order]].tolist())
        found[2].extend(scores[order].tolist())
    return found
