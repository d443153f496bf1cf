"""Column expressions shared by the operators. All are native Spark expressions."""

from lategame.functions.clock import CLOCK_PATTERN, seconds_left
from lategame.functions.ratios import ratio
from lategame.functions.scores import known_margin, score_margin
from lategame.functions.seasons import era, era_order, game_kind, season_start_year
from lategame.functions.text import mentions

__all__ = [
    "CLOCK_PATTERN",
    "era",
    "era_order",
    "game_kind",
    "known_margin",
    "mentions",
    "ratio",
    "score_margin",
    "season_start_year",
    "seconds_left",
]
