"""The home team's chance to win at every late-game event, learned from earlier seasons.

A logistic model of clock and margin. Late-game events have few different clocks and margins, so the
training seasons are first reduced to one row per (seconds left, margin) with its number of events and
wins: at most ``(max_seconds + 1) * (2 * max_margin + 1)`` rows whatever the size of the feed. Newton's
method runs on these, and prediction is an ordinary column expression.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lategame.functions import season_start_year

# First season that is predicted; earlier ones are learned from.
FIRST_HELD_OUT = 2015
# Weight of the assumption that clock and margin say nothing; keeps small samples from extremes.
PRIOR = 1.0


def home_results(games: DataFrame) -> DataFrame:
    """``home_won`` of each game whose register rows agree on a winner."""
    known = games.groupBy("game_id").agg(F.min("wl_home").alias("low"), F.max("wl_home").alias("high"))
    return known.where("low = high AND low IN ('W', 'L')").select("game_id", (F.col("low") == "W").alias("home_won"))


def events_with_results(clutch: DataFrame, games: DataFrame) -> DataFrame:
    """Clutch events of known seasons and games with a winner."""
    seasons = clutch.withColumn("season_start_year", season_start_year("season_id")).where("season_start_year IS NOT NULL")
    return seasons.join(home_results(games), "game_id").select(
        "game_id", "eventnum", "seconds_left", "score_margin", "home_won", "season_start_year"
    )


def _predictors() -> list[Column]:
    """What the model knows of a play: the lead counts more the less time is left."""
    margin, left = F.col("score_margin").cast("double"), F.col("seconds_left").cast("double")
    return [F.lit(1.0), margin, margin / F.sqrt(left + 15), margin * left / 300]


def fit_win_probability(events: DataFrame) -> list[float]:
    """Weights of the predictors, from events with ``home_won``; all 0 without events."""
    cells = events.groupBy("seconds_left", "score_margin").agg(F.count("*").alias("n"), F.count_if("home_won").alias("wins"))
    rows = np.array(cells.select("n", "wins", *_predictors()).collect(), dtype=np.float64).reshape(-1, 2 + len(_predictors()))
    n, wins, x = rows[:, 0], rows[:, 1], rows[:, 2:]
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (wins - n * p) - PRIOR * weights
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + PRIOR * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-10:
            break
    return weights.tolist()


def win_probability(weights: list[float]) -> Column:
    """The home team's chance to win at each event."""
    score = sum((F.lit(w) * c for w, c in zip(weights, _predictors())), F.lit(0.0))
    return 1 / (1 + F.exp(-score))


def held_out_error(predicted: DataFrame, training_mean: float) -> DataFrame:
    """Mean squared error on the predicted seasons, beside that of always giving the training mean."""
    won = F.col("home_won").cast("double")
    return predicted.agg(
        F.count_distinct("game_id").alias("games"),
        F.count("*").alias("events"),
        F.avg(F.pow(F.col("home_win_probability") - won, 2)).alias("model_error"),
        F.avg(F.pow(F.lit(training_mean) - won, 2)).alias("mean_error"),
    )


def predict_late_seasons(events: DataFrame, first: int = FIRST_HELD_OUT) -> tuple[DataFrame, DataFrame]:
    """Win chances at the events of seasons from ``first`` on, and their error (one row)."""
    earlier = events.where(F.col("season_start_year") < first)
    weights = fit_win_probability(earlier)
    mean = earlier.agg(F.avg(F.col("home_won").cast("double"))).first()[0]
    predicted = events.where(F.col("season_start_year") >= first).select(
        "game_id", "eventnum", "seconds_left", "score_margin", "home_won", win_probability(weights).alias("home_win_probability")
    )
    return predicted, held_out_error(predicted, 0.5 if mean is None else mean)
