"""Case-insensitive marker matching over the two play descriptions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mentions(
    needle: str,
    *cols: Column | str,
    null_safe: bool = False,
) -> Column:
    """Whether any of ``cols`` contains ``needle``, ignoring case.

    The sides are OR-ed in SQL three-valued logic: TRUE when one side matches, NULL
    when no side matches and a side is NULL, FALSE otherwise. A made free throw whose
    other side is empty therefore has a NULL miss flag, which is what the late-game
    numbers are defined on. ``null_safe=True`` treats a NULL side as "no match", so
    the result is never NULL.
    """
    if not cols:
        cols = ("homedescription", "visitordescription")
    target = needle.lower()
    tests = []
    for c in cols:
        hit = F.lower(_as_column(c)).contains(target)
        tests.append(F.coalesce(hit, F.lit(False)) if null_safe else hit)
    return reduce(lambda a, b: a | b, tests)
