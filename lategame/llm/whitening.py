"""Whiten embeddings: rotate them to uncorrelated components of unit variance.

The scatter matrix is added up over all vectors after taking off their mean, and is factored by
Cholesky decomposition with pivoting, which also tells its rank. One-sided Jacobi rotations then
make the columns of the triangular factor orthogonal. The squared norms of the rotated columns are
the eigenvalues and the normalised columns the components, to full precision even for small ones,
because the factor is never multiplied out again.

Entries are read as whole 64ths. Sums of whole numbers are exact in any order, so the result does not
depend on how the table is partitioned. The driver holds one matrix of the vectors' dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lategame.llm.storage import stored
from lategame.llm.vectors import dimension, finite, matrix

COMPONENTS = 32
#: Steps per unit of an embedding's entries.
STEPS = 64
_LONGEST = float(2**63 - 1025)


def factor(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cholesky factor of a positive semidefinite matrix, with the largest pivot first.

    Returns the factor, one column per independent dimension, and the order of its rows.
    """
    rest, order = scatter.astype(np.float64), np.arange(len(scatter))
    columns = np.zeros_like(rest)
    least = np.finfo(np.float64).eps * len(rest) * max(rest.diagonal().max(initial=0.0), 0.0)
    for k in range(len(rest)):
        pivot = k + int(np.argmax(rest.diagonal()[k:]))
        if rest[pivot, pivot] <= least:
            return columns[:, :k], order
        for m in (rest, columns):
            m[[k, pivot]] = m[[pivot, k]]
        rest[:, [k, pivot]] = rest[:, [pivot, k]]
        order[[k, pivot]] = order[[pivot, k]]
        columns[k:, k] = rest[k:, k] / np.sqrt(rest[k, k])
        rest[k:, k:] -= np.outer(columns[k:, k], columns[k:, k])
    return columns, order


def orthogonal_columns(columns: np.ndarray) -> np.ndarray:
    """``columns`` rotated among each other until every two are orthogonal.

    A turn pairs up all columns, so that each rotates with one other at a time, and a sweep lets
    every two meet once.
    """
    a = np.array(columns, dtype=np.float64)
    n = a.shape[1] + a.shape[1] % 2
    if a.shape[1] < 2:
        return a
    if n > a.shape[1]:
        a = np.hstack([a, np.zeros((len(a), 1))])
    exact, ring, turned = np.finfo(np.float64).eps * len(a), np.arange(n), True
    while turned:
        turned = False
        for _ in range(n - 1):
            p, q = ring[: n // 2], ring[n // 2 :][::-1]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            on = np.abs(xy) > exact * np.sqrt(xx * yy)
            if on.any():
                turned = True
                p, q, x, y = p[on], q[on], x[:, on], y[:, on]
                slope = (yy[on] - xx[on]) / (2 * xy[on])
                t = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1, slope))
                c = 1 / np.hypot(1, t)
                a[:, p], a[:, q] = c * (x - t * y), c * (t * x + y)
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
    return a[:, : columns.shape[1]]


def components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a scatter matrix, falling, and their unit eigenvectors as columns."""
    columns, order = factor(scatter)
    columns = orthogonal_columns(columns)
    norms = np.linalg.norm(columns, axis=0)
    by_size = np.argsort(-norms, kind="stable")
    vectors = np.zeros_like(columns)
    vectors[order] = columns / norms
    return norms[by_size] ** 2, vectors[:, by_size]


def _added(rows: DataFrame, part: Callable[[pd.DataFrame], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum over all batches of the matrix that ``part`` makes of each."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            total += part(batch)
        yield pd.DataFrame({"i": np.arange(shape[0]), "row": pd.Series(list(total), dtype=object)})

    cells = rows.mapInPandas(sums, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "v"))
    out = np.zeros(shape)
    for i, j, v in cells.groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        out[i, j] = v
    return out


def whiten(vectors: DataFrame, most: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The first ``most`` whitened components of every vector.

    Returns a row per vector and component: the id, ``component`` (from 1, by falling variance),
    ``n`` (vectors fitted), ``deviation`` (exact squared distance from the mean times n squared; null
    beyond the range of a long), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (how far the covariance of the whitened values is from the identity at most).

    Vectors that are null, empty or hold nulls or non-finite numbers are left out; shorter ones end
    in zeros. Rows may repeat and count each time. Directions without variance have no component, so
    that a single vector, or copies of one alone, give an empty result, as does an empty table.
    """
    schema = f"id {vectors.schema[id_col].dataType.simpleString()}, deviation long, whitened array<double>"
    rows = vectors.where(finite(F.col(vector_col))).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    width = dimension(rows, "vector")
    read = lambda batch: np.floor(STEPS * matrix(batch["vector"], width))

    sums = _added(rows.select("vector"), lambda b: np.vstack([read(b).sum(axis=0), np.full(width, len(b))]), (2, width))
    n, total = int(sums[1, 0]) if width else 0, sums[0]
    near = np.round(total / max(n, 1))  # a whole number per dimension, so that products stay exact
    rest = total - n * near

    def products(batch: pd.DataFrame) -> np.ndarray:
        x = read(batch) - near
        return x.T @ x

    scatter = _added(rows.select("vector"), products, (width, width)) - np.outer(rest, rest) / max(n, 1)
    sizes, axes = components(scatter)
    all_variance, sizes, axes = scatter.trace(), sizes[:most], axes[:, :most]
    scale = axes / np.sqrt(sizes / max(n, 1))

    def projected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = read(batch) - near
            far = n * x - rest
            fits = (far * far).sum(axis=1) < _LONGEST
            whole = np.where(fits[:, None], far, 0).astype(np.int64)
            deviation = pd.Series((whole * whole).sum(axis=1)).astype("Int64").where(fits)
            yield pd.DataFrame({"id": batch["id"], "deviation": deviation, "whitened": list((x - rest / n) @ scale)})

    white = stored(rows.mapInPandas(projected, schema), "whitened")
    size = len(sizes)

    def spread(batch: pd.DataFrame) -> np.ndarray:
        w = matrix(batch["whitened"], size)
        return np.vstack([w.T @ w, w.sum(axis=0)])

    moments = _added(white.select("whitened"), spread, (size + 1, size)) / max(n, 1)
    error = np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(size)).max(initial=0.0)
    shares = F.array(*[F.lit(float(s / all_variance)) for s in sizes]).cast("array<double>")
    return white.select("id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("k") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("k")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
