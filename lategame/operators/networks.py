"""Ratings that depend on each other: influence in the passing network, and strength of teams.

Both start from counts per pair, which Spark adds up over all plays or games.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lategame.functions import season_start_year
from lategame.operators.features import MADE_SHOT
from lategame.operators.versions import latest_play_versions

# Share of a player's influence that comes from whom they pass to.
DAMPING = 0.85
# Rounds whose results are combined into a better start for the next ones.
ROUNDS = 6


def passes(plays: DataFrame) -> DataFrame:
    """``shots`` of each ``shooter`` that each ``passer`` set up, over the latest play versions."""
    made = latest_play_versions(plays).where(
        (F.col("eventmsgtype") == MADE_SHOT) & (F.col("player1_id") != F.col("player2_id")) & (F.col("player1_id") != 0) & (F.col("player2_id") != 0)
    )
    return made.groupBy(F.col("player2_id").alias("passer"), F.col("player1_id").alias("shooter")).agg(F.count("*").alias("shots"))


def _best_mix(changes: np.ndarray) -> np.ndarray:
    """Weights adding up to 1 for which the weighted changes nearly cancel, from their products."""
    scale = np.sqrt(np.maximum(changes.diagonal(), np.finfo(float).tiny))
    mix = np.linalg.lstsq(changes / np.outer(scale, scale), 1 / scale, rcond=1e-14)[0] / scale
    return mix / mix.sum()


def passing_network_rank(pairs: DataFrame, keep: Callable[[DataFrame, str], DataFrame], tolerance: float = 1e-13) -> DataFrame:
    """Assists, assisted shots and influence of every player in ``pairs`` (see :func:`passes`).

    A player's influence is a base share plus ``DAMPING`` times the influence of the shooters they pass
    to, each weighted by the player's share of the shooter's received passes. What players without
    received passes hold goes to all alike. That only scales the base share, so the rounds below
    leave it out and the result is scaled to a total of 1.

    Plain rounds close in slowly where one player takes part in most passes. So after every ``ROUNDS``
    rounds their results are mixed so that what still changes cancels as far as possible.
    ``keep(df, name)`` stores an intermediate table and reads it back, which cuts the lineage.
    """
    pairs = keep(pairs, "passes")
    received = pairs.groupBy(F.col("shooter").alias("player_id")).agg(F.sum("shots").alias("assisted_shots"))
    made = pairs.groupBy(F.col("passer").alias("player_id")).agg(F.sum("shots").alias("assists"))
    shares = pairs.join(received, F.col("shooter") == F.col("player_id")).select(
        "passer", "shooter", (F.col("shots") / F.col("assisted_shots")).alias("share")
    )
    shares = keep(shares, "pass_shares")
    now = keep(made.join(received, "player_id", "full").na.fill(0).withColumn("w0", F.lit(1.0)), "influence")
    own = ["player_id", "assists", "assisted_shots"]
    while True:
        for k in range(ROUNDS):
            passed_on = (
                shares.join(now.select("player_id", f"w{k}"), F.col("shooter") == F.col("player_id"))
                .groupBy(F.col("passer").alias("player_id"))
                .agg(F.sum(F.col("share") * F.col(f"w{k}")).alias("sum"))
            )
            weight = 1 + DAMPING * F.coalesce("sum", F.lit(0.0))
            now = keep(now.join(passed_on, "player_id", "left").withColumn(f"w{k + 1}", weight).drop("sum"), "influence")
        changes = [F.col(f"w{k + 1}") - F.col(f"w{k}") for k in range(ROUNDS)]
        products = now.agg(F.sum(f"w{ROUNDS}"), F.sum(F.abs(changes[-1])), *[F.sum(a * b) for a in changes for b in changes]).first()
        total, change = products[0] or 1.0, products[1] or 0.0
        if change <= tolerance * total:
            return now.select(*own, (F.col(f"w{ROUNDS}") / F.lit(total)).alias("influence"))
        mix = _best_mix(np.array(products[2:]).reshape(ROUNDS, ROUNDS))
        now = now.select(*own, sum((F.lit(float(m)) * F.col(f"w{k + 1}") for k, m in enumerate(mix)), F.lit(0.0)).alias("w0"))


def decided_games(games: DataFrame) -> DataFrame:
    """``game_id``, ``season_start_year``, ``home``, ``away`` and ``result`` of games whose register rows agree on a winner."""
    facts = {"season_start_year": season_start_year("season_id"), "home": F.col("team_id_home"), "away": F.col("team_id_away"), "result": F.col("wl_home")}
    known = games.groupBy("game_id").agg(*[f(c).alias(f"{n}_{name}") for name, c in facts.items() for n, f in (("low", F.min), ("high", F.max))])
    for name in facts:
        known = known.where(F.col(f"low_{name}") == F.col(f"high_{name}")).withColumnRenamed(f"low_{name}", name)
    return known.where("home <> away AND result IN ('W', 'L')").select("game_id", *facts)


def season_pairings(games: DataFrame) -> DataFrame:
    """Per season, team and opponent: ``games`` and ``wins``, from :func:`decided_games`."""
    won = (F.col("result") == "W").cast("int")
    sides = F.array(
        F.struct(F.col("home").alias("team_id"), F.col("away").alias("opponent"), won.alias("won")),
        F.struct(F.col("away").alias("team_id"), F.col("home").alias("opponent"), (1 - won).alias("won")),
    )
    return (
        decided_games(games)
        .select("season_start_year", F.explode(sides).alias("s"))
        .groupBy("season_start_year", "s.team_id", "s.opponent")
        .agg(F.count("*").alias("games"), F.sum("s.won").alias("wins"))
    )


def solve_strengths(played: np.ndarray, wins: np.ndarray) -> np.ndarray:
    """Positive strengths whose expected wins equal the actual ones.

    ``played[i, j]`` counts the games of i against j. A team beats another with probability own /
    (own + other). Each team also gets one win and one loss against a team of strength 1.
    """
    log = np.zeros(len(wins))
    for _ in range(200):
        beats = 1 / (1 + np.exp(log[None, :] - log[:, None]))
        beats_one = 1 / (1 + np.exp(-log))
        missing = wins + 1 - (played * beats).sum(axis=1) - 2 * beats_one
        spread = played * beats * (1 - beats)
        slope = np.diag(spread.sum(axis=1) + 2 * beats_one * (1 - beats_one)) - spread
        step = np.linalg.solve(slope, missing)
        log += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-13:
            break
    return np.exp(log)


def team_strength(games: DataFrame) -> DataFrame:
    """Per season and team: games, wins and a strength that allows for whom they played.

    A season has a few dozen teams, so its pairings are solved together in one task.
    """

    def solved(season: pd.DataFrame) -> pd.DataFrame:
        teams = season.groupby("team_id")[["games", "wins"]].sum()
        at = {team: k for k, team in enumerate(teams.index)}
        played = np.zeros((len(at), len(at)))
        played[season["team_id"].map(at), season["opponent"].map(at)] = season["games"]
        strength = solve_strengths(played, teams["wins"].to_numpy())
        return teams.reset_index().assign(season_start_year=season["season_start_year"].iloc[0], strength=strength)

    schema = "season_start_year int, team_id long, games long, wins long, strength double"
    return season_pairings(games).groupBy("season_start_year").applyInPandas(solved, schema)
