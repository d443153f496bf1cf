"""Score-margin normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A margin is an optional minus sign followed by digits and nothing else.
MARGIN_PATTERN = r"^-?[0-9]+\z"
TIE = "TIE"


def known_margin(raw: Column | str = "scoremargin") -> Column:
    """The margin a feed value states, or NULL when it states none.

    ``'TIE'`` is 0, a signed integer is its value; NULL, empty and any other text are
    unknown (NULL).
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    return (
        F.when(c == F.lit(TIE), F.lit(0))
        .when(c.rlike(MARGIN_PATTERN), c.try_cast("int"))
        .cast("int")
    )


def score_margin(raw: Column | str = "scoremargin") -> Column:
    """Home-minus-visitor margin with every unknown value read as 0 (a tie).

    Plays without a margin therefore always pass a close-game test; this is the
    definition the late-game statistics use.
    """
    return F.coalesce(known_margin(raw), F.lit(0)).cast("int")
