"""Exact search for the highest inner products with a pivot-distance index.

A bounded sample of vectors serves as pivots. Every vector is filed under its nearest
pivot, sorted by its distance from it, and cut into blocks, so that each block is a ring
around a pivot. A query visits the rings in the order of how close they can come. By the
triangle inequality no vector of a ring is nearer than the difference between the
query's distance from the pivot and the ring's, which bounds its inner product. A ring
whose bound is below the query's k-th best score so far is skipped.

Which rings to visit is settled on short summaries of rings and queries; vectors are then fetched for
these visits only. The number of pivots grows with the table, so that no pivot gathers too much of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lategame.llm.storage import stored
from lategame.llm.vectors import dimension, finite, matrix

#: Fewest and most pivots. In between there is one for every eight of the square root of the vectors.
PIVOTS = (32, 4096)
RING_SIZE = 4096
QUERY_BLOCK = 256


def _pack(x: np.ndarray) -> bytes:
    """A matrix as bytes, in single precision where that loses nothing."""
    short = x.astype("<f4")
    return (short if (short == x).all() else x.astype("<f8")).tobytes()


def _unpack(data: bytes, rows: int, width: int) -> np.ndarray:
    kind = "<f4" if len(data) == 4 * rows * width else "<f8"
    return np.frombuffer(data, dtype=kind).reshape(rows, width).astype(np.float64)


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _filed(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Vectors with their nearest pivot and the distance from it, sorted by both."""

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            d = _distances(matrix(b["vector"], pivots.shape[1]), pivots)
            near = d.argmin(axis=1)
            yield b.assign(pivot=near, distance=d[np.arange(len(b)), near])

    filed = vectors.select("id", "vector").mapInPandas(
        nearest, "id long, vector array<double>, pivot int, distance double"
    )
    return filed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")


def _blocks(batches: Iterator[pd.DataFrame], size: int, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, pd.Series]]:
    """Consecutive vectors of one pivot, at most ``size``, ordered by id."""
    for batch in batches:
        for pivot, own in batch.groupby("pivot", sort=False):
            for k in range(0, len(own), size):
                b = own.iloc[k : k + size].sort_values("id")
                yield int(pivot), b["id"].to_numpy(dtype="<i8"), matrix(b["vector"], width), b["distance"]


def _rings(points: DataFrame, pivots: np.ndarray, size: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pivot, ids, x, distance in _blocks(batches, size, pivots.shape[1]):
            row = (int(ids[0]), pivot, distance.min(), distance.max(), (x * x).sum(axis=1).max(), ids.tobytes(), _pack(x))
            yield pd.DataFrame([row], columns=["ring", "pivot", "inner", "outer", "square", "ids", "points"])

    return _filed(points, pivots).mapInPandas(
        cut, "ring long, pivot int, inner double, outer double, square double, ids binary, points binary"
    )


def _questions(queries: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Blocks of queries near the same pivot, with their least and greatest distance from every pivot."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for home, ids, x, _ in _blocks(batches, QUERY_BLOCK, pivots.shape[1]):
            d = _distances(x, pivots)
            row = (int(ids[0]), home, d.min(axis=0), d.max(axis=0), (x * x).sum(axis=1).max(), len(ids), ids.tobytes(), _pack(x))
            columns = ["block", "home", "nearest", "farthest", "query_square", "members", "query_ids", "queries"]
            yield pd.DataFrame([row], columns=columns)

    return _filed(queries, pivots).mapInPandas(
        cut,
        "block long, home int, nearest array<double>, farthest array<double>, query_square double,"
        " members long, query_ids binary, queries binary",
    )


def _visit(visits: DataFrame, asked: DataFrame, rings: DataFrame, k: int, width: int) -> DataFrame:
    """The ``k`` best points of the ring for each query of the block, for all ``visits`` (``block``, ``ring``)."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, query_ids, queries, ids, points in batch.itertuples(index=False):
                asked, there = np.frombuffer(query_ids, "<i8"), np.frombuffer(ids, "<i8")
                s = _unpack(queries, len(asked), width) @ _unpack(points, len(there), width).T
                s[asked[:, None] == there] = -np.inf
                least = np.partition(s, -k, axis=1)[:, -k, None] if len(there) > k else np.full((len(asked), 1), -np.inf)
                above, ties = s > least, s == least
                # Columns are in the order of ids, so the first ties win.
                q, p = np.nonzero((above | (ties & (ties.cumsum(axis=1) <= k - above.sum(axis=1)[:, None]))) & (s > -np.inf))
                yield pd.DataFrame({"block": block, "query_id": asked[q], "vec_id": there[p], "score": s[q, p]})

    # Queries travel to the rings, which are the larger side.
    with_queries = visits.select("block", "ring").join(asked.select("block", "query_ids", "queries"), "block")
    pairs = with_queries.join(rings.select("ring", "ids", "points"), "ring")
    return pairs.select("block", "query_ids", "queries", "ids", "points").mapInPandas(scored, "block long, query_id long, vec_id long, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(queries: DataFrame, points: DataFrame, k: int = 10, pivots: int | None = None, ring: int = RING_SIZE) -> DataFrame:
    """The ``k`` points with the highest inner product for every query.

    Both tables have ``id`` (long, unique) and ``vector`` (array<double>, valid), the
    queries being points too; a query's own id is no candidate. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id. Scores are exact
    for whole numbers up to 2**53. Without points or queries the result is empty.
    """
    width = dimension(points, "vector")
    if pivots is None:
        pivots = min(max(PIVOTS[0], math.isqrt(points.count()) // 8), PIVOTS[1])
    chosen = points.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").toPandas()
    centres = matrix(chosen["vector"], width)
    rings = stored(_rings(points, centres, ring), "rings")
    asked = stored(_questions(queries, centres), "query_blocks")

    # How far apart, at least, a ring and the queries of a block are.
    apart = F.greatest(F.lit(0.0), F.col("d.nearest") - F.col("outer"), F.col("inner") - F.col("d.farthest"))
    distances = F.posexplode(F.arrays_zip("nearest", "farthest")).alias("pivot", "d")
    pairs = (
        asked.select("block", "home", "query_square", "members", distances)
        .join(rings.select("ring", "pivot", "inner", "outer", "square"), "pivot")
        .withColumn("apart", apart)
    )
    at_home = (F.col("pivot") == F.col("home")) & (F.col("apart") == 0)
    first = stored(_visit(pairs.where(at_home), asked, rings, k, width), "home_scores")

    # The k-th best score of every query so far; a block is bound by its lowest.
    kth = _ranked(first, k).groupBy("block", "query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("score"))
    floor = kth.groupBy("block").agg(F.min(F.when(F.col("n") == k, F.col("score")).otherwise(float("-inf"))).alias("floor"), F.count(F.lit(1)).alias("answered"))
    # |q - p|^2 = |q|^2 + |p|^2 - 2 q.p, so a distance from below bounds q.p from above.
    bound = (F.col("query_square") + F.col("square") - F.col("apart") * F.col("apart")) / 2 + 1
    open_pairs = pairs.where(~at_home).join(floor, "block", "left")
    promising = F.col("floor").isNull() | (F.col("answered") < F.col("members")) | (bound >= F.col("floor"))
    second = _visit(open_pairs.where(promising), asked, rings, k, width)
    return _ranked(first.union(second), k).select("query_id", "rank", "vec_id", "score")


def top_vectors_report(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """For every hundredth vector the ten others with the highest whole-number inner product.

    Components are scaled by 1024 and rounded down. Vectors that are null, empty or hold
    nulls or non-finite numbers take no part. Rows that repeat an id count once, with the
    smallest vector; rows without an id are left out.
    """
    vector = F.col("embedding").cast("array<double>")
    whole = F.transform(vector, lambda x: F.floor(x * 1024).cast("double"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.when(finite(vector), whole).alias("vector"))
    points = stored(rows.where("id IS NOT NULL AND vector IS NOT NULL").groupBy("id").agg(F.min("vector").alias("vector")), "points")
    found = search(points.where(F.col("id") % every == 0), points, k)
    return found.withColumn("score", F.col("score").cast("long"))
