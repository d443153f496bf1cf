"""Guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double when ``den > 0``; NULL for a zero, negative or NULL
    denominator, so a rate is never infinite and never raises under ANSI mode."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d > 0, n.cast("double") / d.cast("double"))
