"""Confidence intervals of late-game shooting rates by resampling each player's games.

Which games a resample draws matters only through their made and missed shots. So a player's games are
first counted by (made, missed), which leaves a few dozen rows however many games there are, and a
resample draws how often each of these comes up.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lategame.operators.players import PLAYER_KEYS

RESAMPLES = 4000
LEVEL = 0.95


def resampled_interval(made: np.ndarray, missed: np.ndarray, games: np.ndarray, seed: int, resamples: int = RESAMPLES) -> tuple[float, float]:
    """The middle ``LEVEL`` of made / (made + missed) over resamples of as many games as there are."""
    total = int(games.sum())
    drawn = np.random.default_rng(seed).multinomial(total, games / total, size=resamples)
    shots = drawn @ (made + missed)
    rates = (drawn @ made)[shots > 0] / shots[shots > 0]
    if not len(rates):  # nearly no game has a shot
        rates = np.array([games @ made / (games @ (made + missed))])
    low, high = np.quantile(rates, [(1 - LEVEL) / 2, (1 + LEVEL) / 2], method="inverted_cdf")
    return float(low), float(high)


def clutch_rate_intervals(rankings: DataFrame, game_log: DataFrame) -> DataFrame:
    """Clutch field-goal rate of every ranked player with attempts, and its 95 percent interval."""
    shots = [F.coalesce(c, F.lit(0)).alias(c) for c in ("fg_make", "fg_miss")]
    kinds = game_log.where("player_name IS NOT NULL").select(*PLAYER_KEYS, *shots).groupBy(*PLAYER_KEYS, "fg_make", "fg_miss").agg(F.count("*").alias("games"))

    def interval(player: pd.DataFrame) -> pd.DataFrame:
        player = player.sort_values(["fg_make", "fg_miss"])
        made, missed, games = (player[c].to_numpy() for c in ("fg_make", "fg_miss", "games"))
        first = player[list(PLAYER_KEYS)].iloc[:1]
        if not (made + missed).any():
            return first.assign(low=np.nan, high=np.nan)
        low, high = resampled_interval(made, missed, games, zlib.crc32(f"{first.iat[0, 0]}:{first.iat[0, 1]}".encode()))
        return first.assign(low=low, high=high)

    found = kinds.groupBy(*PLAYER_KEYS).applyInPandas(interval, "player_id long, player_name string, low double, high double")
    ranked = rankings.where("clutch_fg_attempts > 0").select(*PLAYER_KEYS, "clutch_fg_attempts", "clutch_fg_pct")
    return ranked.join(found, list(PLAYER_KEYS))
