"""Join helper: an optional broadcast hint for dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def maybe_broadcast(df: DataFrame, broadcast: bool | None) -> DataFrame:
    """Hint ``df`` for a broadcast join when ``broadcast`` is true.

    ``None`` leaves the choice to Spark: the planner's size estimate and, at run time,
    adaptive execution, which turns a sort-merge join into a broadcast join when the
    shuffled side turns out small.
    """
    return F.broadcast(df) if broadcast else df
