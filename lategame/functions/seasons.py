"""Season codes, decades and kinds of game."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decade labels in chronological order, and the label for everything else.
ERAS = ("1990s", "2000s", "2010s", "2020s")
UNKNOWN_ERA = "Other/Unknown"
UNKNOWN_ERA_ORDER = 99

# First digit of a five-digit season code and the kind of game it stands for.
GAME_KINDS = {
    "1": "preseason",
    "2": "regular",
    "3": "all_star",
    "4": "playoffs",
    "5": "play_in",
}
UNKNOWN_GAME_KIND = "unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_start_year(season_id: Column | str = "season_id") -> Column:
    """Start year of a season code: its integer value modulo 10000.

    ``'22014'`` (regular season) and ``'42014'`` (playoffs) both give 2014, so every
    kind of game is pooled into its season. Codes that are not all digits give NULL.
    """
    c = _col(season_id)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint") % 10000).cast("int")


def era(year: Column | str = "season_start_year", first: int = 1990, last: int = 2029) -> Column:
    """Decade label of a start year; years outside ``[first, last]`` and NULL are unknown."""
    y = _col(year)
    decade = (F.floor(y / 10) * 10).cast("int")
    label = F.concat(decade.cast("string"), F.lit("s"))
    return F.when(y.between(first, last), label).otherwise(F.lit(UNKNOWN_ERA))


def era_order(label: Column | str = "era") -> Column:
    """Chart position of a decade label: 1, 2, ... in time order, unknown last."""
    c = _col(label)
    expr = None
    for i, name in enumerate(ERAS, start=1):
        expr = F.when(c == name, F.lit(i)) if expr is None else expr.when(c == name, F.lit(i))
    return expr.otherwise(F.lit(UNKNOWN_ERA_ORDER)).cast("int")


def game_kind(season_id: Column | str = "season_id") -> Column:
    """Kind of game from the first digit of a five-digit season code."""
    c = _col(season_id)
    first = F.substring(c, 1, 1)
    expr = None
    for digit, name in GAME_KINDS.items():
        test = first == digit
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return F.coalesce(F.when(c.rlike(r"^[0-9]{5}\z"), expr), F.lit(UNKNOWN_GAME_KIND))
