"""Vectors as array columns: validity, and matrices in bounded blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there, not empty and holds neither nulls nor non-finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, odd), F.lit(False))


def dimension(vectors: DataFrame, column: str) -> int:
    """The length of the longest vector; shorter ones count as ending in zeros."""
    return int(vectors.agg(F.max(F.size(column))).first()[0] or 0)


def matrix(arrays: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of doubles, filled up with zeros to ``width``."""
    if not len(arrays):
        return np.zeros((0, width))
    if (arrays.str.len() == width).all():
        return np.stack(arrays.to_numpy()).astype(np.float64)
    return np.stack([np.pad(np.asarray(a, dtype=np.float64), (0, width - len(a))) for a in arrays])
